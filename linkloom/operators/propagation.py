"""Propagate minimum values along links until convergence.

The same loop computes shortest distances (values grow with every link) and labels (they do not).
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, when

from linkloom.operators.edges import drop_self_loops, degrees
from linkloom.operators.graph import Direction, LinkGraph, Links
from linkloom.operators.iteration import STEPS_PER_CHECKPOINT, union_all, unroll
from linkloom.operators.skew import find_hot_keys, skew_lookup_join
from linkloom.scratch import (
    checkpoint,
    checkpoint_with_metrics,
    materialize,
    materialize_with_metrics,
)
from linkloom.session import run_concurrently

# Building shortcuts costs about as much as this many steps, so run that many without them first.
PLAIN_STEPS = 35
DOUBLINGS_PER_BLOCK = 3
# Shortcuts bypass a page only if few paths pass through it. The limit is higher for a page with a
# single in-link or out-link, because bypassing it adds no more links than it already has.
MAX_BRIDGED_PATHS = 16
MAX_FUNNELLED_PATHS = 1000


def propagate_minimum(
    graph: LinkGraph,
    direction: Direction,
    values: DataFrame,
    *,
    link_length: int = 0,
    max_steps: int | None = None,
    is_thin: bool = False,
) -> tuple[DataFrame, bool]:
    """Compute the minimum of `value + link_length * hops` over all paths to each page.

    `values` has an integer `value` for every `id`, null for a page with no initial value. Returns
    the same columns and a convergence flag, which is always true unless `max_steps` is given.

    A long chain would cost one step per link. If the first steps do not converge, settled pages
    are dropped and shortcuts are added to the remaining graph by path doubling. Set `is_thin` to
    start doubling immediately on a graph that is known to be chain-like.
    """
    length = lit(link_length).cast("bigint").alias("length")
    edges = graph.directed(direction).select("src", "dst", length)
    hot = graph.hot_sources(direction)
    links = graph.lay_out(_add_self_loops([edges], graph.pages), hot, F.min("length"))
    known = checkpoint(
        values.withColumn("moving", col("value").isNotNull()).repartition("id")
    )
    layers: list[DataFrame] = []
    can_double = True

    for steps in count(STEPS_PER_CHECKPOINT, STEPS_PER_CHECKPOINT):
        known, metrics = checkpoint_with_metrics(
            _advance(known, links), least=F.min(when(col("moving"), col("value")))
        )
        if metrics["least"] is None or (max_steps is not None and steps >= max_steps):
            break
        if can_double and (is_thin or steps >= PLAIN_STEPS):
            # No value can drop below the minimum value that is still propagating.
            is_unsettled = col("value").isNull() | (col("value") > metrics["least"])
            unsettled_pages = known.filter(is_unsettled).select("id")
            layers = layers or [_filter_links_by_dst(links, unsettled_pages)]
            # A cycle can yield layers indefinitely, but no shortest path exceeds the page count.
            can_double = _add_shortcuts(layers) and 2 ** len(layers) < graph.page_count
            links.release()
            links = graph.lay_out(
                materialize(_add_self_loops(layers, unsettled_pages)),
                hot,
                F.min("length"),
            )

    links.release()
    return known.drop("moving"), metrics["least"] is None


def propagate_bidirectional(
    graph: LinkGraph, values: DataFrame, *, is_thin: bool = False
) -> DataFrame:
    """Return the minimum value propagated to each `id` forward (`above`) and backward (`below`)."""
    # The last steps of a propagation leave the cluster almost idle, so run both concurrently.
    (forward_min, _), (backward_min, _) = run_concurrently(
        values.sparkSession,
        lambda: propagate_minimum(graph, "forward", values, is_thin=is_thin),
        lambda: propagate_minimum(graph, "backward", values, is_thin=is_thin),
    )
    return checkpoint(
        forward_min.toDF("id", "above").join(backward_min.toDF("id", "below"), "id")
    )


def _add_self_loops(layers: list[DataFrame], pages: DataFrame) -> DataFrame:
    """Union the layers with zero-length self-loops, so each page keeps its value between steps."""
    self_loops = pages.select("id", "id", lit(0).cast("bigint")).toDF(
        "src", "dst", "length"
    )
    return union_all([*layers, self_loops])


def _advance(known: DataFrame, links: Links) -> DataFrame:
    """Run a block of relaxation steps in which only pages that improve on `known` propagate."""
    best = known.select("id", col("value").alias("best"))
    candidate_value = F.min(col("value") + col("weight")).alias("value")
    previous_value = F.min(when(col("id") == col("dst"), col("value"))).alias("held")
    is_improved = col("best").isNull() | (col("value") < col("best"))

    def relax_edges(improved: DataFrame) -> DataFrame:
        candidates = links.gather(improved, candidate_value, previous_value).hint(
            "shuffle_hash"
        )
        return best.join(candidates, "id").filter(is_improved)

    improved = unroll(known.filter("moving"), relax_edges, STEPS_PER_CHECKPOINT).drop(
        "best"
    )
    return best.join(improved.hint("shuffle_hash"), "id", "left").select(
        "id",
        coalesce("value", "best").alias("value"),
        (~col("value").eqNullSafe(col("held"))).alias("moving"),
    )


def _filter_links_by_dst(links: Links, pages: DataFrame) -> DataFrame:
    edges = drop_self_loops(
        links.pairs.select("id", "dst", "weight").toDF("src", "dst", "length")
    )
    return materialize(skew_lookup_join(edges, pages.toDF("dst"), "dst", "semi"))


def _add_shortcuts(layers: list[DataFrame]) -> bool:
    """Append shortcut layers in which each link spans two links of the previous layer.

    Returns whether further doubling may be possible.
    """
    for _ in range(DOUBLINGS_PER_BLOCK):
        edges = layers[-1]
        hot = find_hot_keys(edges, "src", "dst")
        low_degree = degrees(edges).filter(_is_low_degree()).select("page")
        in_edges = edges.select(
            "src", col("dst").alias("page"), col("length").alias("first")
        )
        out_edges = edges.select(
            col("src").alias("page"), "dst", col("length").alias("second")
        )
        shortcuts = skew_lookup_join(
            out_edges,
            skew_lookup_join(in_edges, low_degree, "page", "semi", hot),
            "page",
            hot=hot,
        )
        length = F.min(col("first") + col("second")).alias("length")
        layer, metrics = materialize_with_metrics(
            drop_self_loops(shortcuts).groupBy("src", "dst").agg(length),
            links=F.count("*"),
        )
        if not metrics["links"]:
            return False
        layers.append(layer)
    return True


def _is_low_degree() -> Column:
    has_degree_one = least("in_degree", "out_degree") == 1
    max_paths = when(has_degree_one, MAX_FUNNELLED_PATHS).otherwise(MAX_BRIDGED_PATHS)
    return (col("in_degree").cast("double") * col("out_degree")).between(1, max_paths)
