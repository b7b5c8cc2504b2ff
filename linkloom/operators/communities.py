"""Community detection using a parallel variant of the Louvain method (Blondel et al., 2008)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from linkloom.operators.components import name_groups
from linkloom.operators.edges import drop_self_loops
from linkloom.operators.graph import Direction, LinkGraph, open_graph
from linkloom.operators.local_links import KEYS, PartitionedLinks, partition_links
from linkloom.operators.skew import skew_lookup_join
from linkloom.scratch import checkpoint_with_metrics, keeping_only_result, materialize

# Simultaneous moves can cancel out, so one iteration without progress does not imply convergence.
MAX_IDLE_ITERATIONS = 3


@keeping_only_result
def link_communities(edges: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Return each `page` with its `community` (named after its first page) and `community_size`.

    Link direction and duplicates are ignored. Pages repeatedly move to the neighbouring community
    with the highest modularity gain. Each further level contracts the communities found so far and
    moves those. Both moves and levels stop once the modularity gain is below `tolerance`.
    """
    if tolerance <= 0:
        raise ValueError(f"The tolerance must be positive, not {tolerance}")
    links = drop_self_loops(edges).select("src", "dst", lit(1).alias("weight"))
    return name_groups(_detect_communities(links, "both", tolerance), "community").drop(
        "label"
    )


def _detect_communities(
    edges: DataFrame, direction: Direction, tolerance: float
) -> DataFrame:
    """Return `page` and `label` for weighted edges that are symmetric when followed in `direction`."""
    with open_graph(edges, load=4 if direction == "both" else 2) as graph:
        links = partition_links(
            graph, direction, coalesce(F.max("weight"), lit(0)), loops=True
        )
        pages, gain = _optimise_modularity(graph, links, tolerance)
        labels = pages.select("id", "label")
        if gain < tolerance:
            return graph.named(labels)
        dst_labels = pages.select("id", "routes", col("label").alias("other"))
        src_labels = links.place(labels.join(graph.pages.select("id", "page"), "id"))
        labelled_edges = links.with_targets(links.send(src_labels), dst_labels)
        community_edges = labelled_edges.groupBy("label", "other").agg(F.sum("weight"))
        contracted = materialize(community_edges.toDF("src", "dst", "weight"))

    merged = _detect_communities(contracted, "forward", tolerance).toDF(
        "label", "merged"
    )
    return graph.named(
        skew_lookup_join(labels, merged, "label").select(
            "id", col("merged").alias("label")
        )
    )


def _optimise_modularity(
    graph: LinkGraph, links: PartitionedLinks, tolerance: float
) -> tuple[DataFrame, float]:
    """Return the pages with their `routes` and best `label`, and the total modularity gain."""
    degree = F.sum("weight").cast("double").alias("degree")
    page_attrs = graph.cache(
        links.by_source(links.pairs, degree).join(links.routes(), KEYS)
    )
    pages, totals = checkpoint_with_metrics(
        page_attrs.withColumn("label", col("id")), all=F.sum("degree")
    )
    if not totals["all"]:
        return pages, 0.0

    best_pages, best_scores = pages, []
    for iteration in count():
        moves = _local_move_step(pages, page_attrs, links, totals["all"], iteration)
        pages, metrics = checkpoint_with_metrics(
            moves, held=F.sum("held"), offer=F.sum("offer")
        )
        if not best_scores or metrics["held"] > best_scores[-1]:
            best_pages = pages
        best_scores.append(max([metrics["held"], *best_scores[-1:]]))
        is_idle = (
            iteration >= MAX_IDLE_ITERATIONS
            and best_scores[-1] - best_scores[-1 - MAX_IDLE_ITERATIONS] < tolerance
        )
        # A link counts at both endpoints, so a move's total gain is twice the gain for its page.
        if is_idle or 2 * (metrics["offer"] - metrics["held"]) < tolerance:
            return best_pages, best_scores[-1] - best_scores[0]
        pages = pages.select("id", "degree", "routes", col("choice").alias("label"))


def _local_move_step(
    pages: DataFrame,
    page_attrs: DataFrame,
    links: PartitionedLinks,
    total_degree: float,
    iteration: int,
) -> DataFrame:
    """Add each page's current (`held`) and best (`offer`) modularity share and next label (`choice`).

    Only two thirds of the pages may move per iteration; otherwise neighbours would just swap labels.
    Labels are shuffled to the links, so candidates are scored locally, co-located with `page_attrs`.
    """
    volumes = pages.groupBy("label").agg(F.sum("degree").alias("volume"))
    labels = skew_lookup_join(pages.select("id", "routes", "label"), volumes, "label")
    messages = links.with_targets(
        links.pairs, labels.withColumnRenamed("label", "option")
    )
    # A page receives its own community via its self-loop, and excludes itself when scoring it.
    is_self_loop = col("id") == col("dst")
    is_own = col("is_own")
    degree = col("degree")
    adjusted_volume = col("volume") - when(is_own, degree).otherwise(0)
    gain = (col("ties") - degree * adjusted_volume / total_degree) / total_degree

    def choose_community(df: DataFrame, attrs: DataFrame, keys: list[str]) -> DataFrame:
        candidates = df.groupBy(*keys, "option").agg(
            F.sum(when(is_self_loop, 0).otherwise(col("weight"))).alias("ties"),
            F.max("volume").alias("volume"),
            bool_or(is_self_loop).alias("is_own"),
        )
        by_page = candidates.join(attrs, keys).groupBy(*keys)
        return by_page.agg(
            F.max(when(is_own, col("option"))).alias("label"),
            F.max(when(is_own, gain)).alias("held"),
            F.max(gain).alias("offer"),
            max_by("option", struct(gain, "option")).alias("choice"),
        ).join(attrs, keys)

    is_hot = links.hot_sources.contain("id") if links.hot_sources else lit(False)
    choices = choose_community(
        messages.filter(~is_hot), page_attrs.hint("shuffle_hash"), KEYS
    )
    if links.hot_sources:
        # The few hot pages have links in every partition, so their candidates need a shuffle.
        hot_choices = choose_community(
            messages.filter(is_hot), broadcast(page_attrs.filter(is_hot)), ["id"]
        )
        choices = choices.unionByName(hot_choices)
    skip_move = pmod(xxhash64("id", lit(iteration)), lit(3)) == 0
    return choices.withColumn(
        "choice", when(skip_move, col("label")).otherwise(col("choice"))
    )
