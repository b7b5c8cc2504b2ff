"""Reachability analysis: link depth, bow-tie regions and supporter counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    min_by,
    struct,
    when,
)

from linkloom.operators.edges import drop_self_loops
from linkloom.operators.graph import open_graph
from linkloom.operators.iteration import union_iterations, iterate_with_history
from linkloom.operators.ordering import with_position
from linkloom.operators.propagation import propagate_bidirectional, propagate_minimum
from linkloom.operators.skew import skew_lookup_join
from linkloom.scratch import checkpoint

# Sketches of up to 2^9 registers have a 4.6% standard error and average `_SKETCH_WORDS` words.
_SKETCH_PRECISION = 9
_SKETCH_WORDS = 16


def link_depth(edges: DataFrame, seed_pages: DataFrame) -> DataFrame:
    """Return each page's `depth` in hops from its `nearest_start`, breaking ties by seed name.

    Both are null for a page that is unreachable from `seed_pages`.
    """
    seed_pages = with_position(seed_pages.select("page").distinct(), ["page"], "value")
    # Encode both in one integer that sorts by depth, then seed: depth * base + seed position.
    base = seed_pages.count() + 1
    with open_graph(edges) as graph:
        initial_values = graph.numbered(seed_pages, "left")
        distances, _ = propagate_minimum(
            graph, "forward", initial_values, link_length=base
        )
    depth = call_function("div", col("value"), lit(base)).cast("int")
    distances = distances.select(
        "id", depth.alias("depth"), (col("value") % base).alias("value")
    )
    distances = skew_lookup_join(
        distances,
        seed_pages.withColumnRenamed("page", "nearest_start"),
        "value",
        "left",
    )
    return graph.named(distances).select("page", "depth", "nearest_start")


def classify_bow_tie_regions(edges: DataFrame) -> DataFrame:
    """Assign each page a bow-tie `region` (Broder et al., 2000).

    The pivot is the page with the highest in-degree among pages that have out-links, and the `core`
    is its strongly connected component. `in` pages can reach the core, `out` pages are reachable
    from it, and `apart` pages have no path to or from it.
    """
    with open_graph(edges) as graph:
        candidates = graph.pages.filter(col("out_degree") > 0)
        pivot_id = candidates.agg(
            min_by("id", struct(-col("in_degree"), "page"))
        ).first()[0]
        initial_label = when(col("id") == lit(pivot_id), col("id")).alias("value")
        labels = propagate_bidirectional(graph, graph.pages.select("id", initial_label))
    is_reachable = col("above").isNotNull()
    reaches_pivot = col("below").isNotNull()
    region = (
        when(is_reachable & reaches_pivot, "core")
        .when(reaches_pivot, "in")
        .when(is_reachable, "out")
    )
    return graph.named(labels).select("page", region.otherwise("apart").alias("region"))


def estimate_supporters(edges: DataFrame, max_hops: int = 3) -> DataFrame:
    """Estimate how many other pages can reach each `page` within each number of `hops`.

    Each page holds a HyperLogLog sketch of the pages that reach it, and merges in the sketches of
    the pages that link to it (Boldi, Rosa and Vigna, 2011).
    """
    with open_graph(drop_self_loops(edges), load=_SKETCH_WORDS) as graph:
        links = graph.links_with_loops("forward")
        one_hop_sketch = hll_sketch_agg("id", _SKETCH_PRECISION).alias("sketch")
        sketches = [
            checkpoint(links.pairs.groupBy(col("dst").alias("id")).agg(one_hop_sketch))
        ]
        if max_hops > 1:
            merged_sketch = hll_union_agg("sketch").alias("sketch")
            sketches += iterate_with_history(
                sketches[0], lambda df: links.gather(df, merged_sketch), max_hops - 1
            )

    supporter_count = (hll_sketch_estimate("sketch") - 1).alias("others")
    counts = union_iterations(sketches).select(
        "id", col("iteration").alias("hops"), supporter_count
    )
    running_max = F.max("others").over(Window.partitionBy("id").orderBy("hops"))
    return graph.named(counts.select("id", "hops", running_max.alias("supporters")))
