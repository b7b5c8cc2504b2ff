"""Triangle counts, clustering coefficients and k-core decomposition, ignoring link direction."""

from itertools import chain, permutations, repeat

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from linkloom.operators.components import weak_components
from linkloom.operators.edges import drop_self_loops, both_directions, label_ends
from linkloom.operators.graph import open_graph
from linkloom.operators.iteration import STEPS_PER_CHECKPOINT, unroll
from linkloom.operators.local_links import KEYS, PartitionedLinks, partition_links
from linkloom.operators.page_ids import assign_page_ids
from linkloom.operators.skew import find_hot_keys, skew_lookup_join
from linkloom.scratch import (
    checkpoint,
    checkpoint_with_metrics,
    keeping_only_result,
    materialize,
    temporary_tables,
)

_ENDS = ("src", "dst")

# Fully propagating a cascade of decrements costs about as much as this many blocks of steps.
BLOCKS_PER_CASCADE = 5
# A block resends its updates in every step, so blocks are short while most estimates still change.
_FIRST_BLOCKS = (1, 1, 1, 2, 2, 3)


@keeping_only_result
def page_triangles(edges: DataFrame) -> DataFrame:
    """Return each page's counts of `neighbours` and `triangles`, and its `clustering` coefficient.

    Each link is oriented towards its higher-degree endpoint. Every out-degree is then below
    sqrt(2 * links), so the adjacency lists to intersect are short even for a hub.
    """
    graph = assign_page_ids(drop_self_loops(edges).select("src", "dst"))
    pairs = materialize(
        graph.edges.select(least(*_ENDS), greatest(*_ENDS)).toDF(*_ENDS).distinct()
    )
    degrees = materialize(
        both_directions(pairs).groupBy("src").count().toDF("id", "neighbours")
    )
    pages = graph.pages.select("id", "page").join(degrees, "id")
    hot_keys = find_hot_keys(both_directions(pairs), "src")
    labelled_edges = label_ends(pairs, degrees.toDF("page", "size"), hot=hot_keys)
    is_ascending = col("src_size") <= col("dst_size")
    low, high = (
        when(is_ascending, col(a)).otherwise(col(b)) for a, b in permutations(_ENDS)
    )
    adjacency = materialize(
        labelled_edges.groupBy(low.alias("src")).agg(collect_list(high).alias("above"))
    )

    oriented_edges = adjacency.withColumn("dst", explode("above"))
    triangles = skew_lookup_join(
        oriented_edges, adjacency.toDF("dst", "above_dst"), "dst", hot=hot_keys
    ).select("src", "dst", explode(array_intersect("above", "above_dst")).alias("top"))
    triangles_per_page = (
        triangles.select(explode(array("src", "dst", "top")).alias("id"))
        .groupBy("id")
        .count()
    )
    triangle_count = coalesce("count", lit(0))
    degree = col("neighbours")
    clustering = try_divide(triangle_count, degree / 2 * (degree - 1))
    return pages.join(triangles_per_page, "id", "left").select(
        "page",
        degree,
        triangle_count.alias("triangles"),
        clustering.alias("clustering"),
    )


@keeping_only_result
def core_numbers(edges: DataFrame) -> DataFrame:
    """Return each page's `neighbours` count and `core_number`, the largest k whose k-core contains it.

    A k-core is a set of pages that each have at least k neighbours in it. Estimates start at the
    degree and decrease to the h-index of the neighbours' estimates until convergence (Montresor et
    al., 2013). A chain would take one step per link, so cascades are periodically applied in bulk.

    Each page keeps a histogram (`tallies`) of its neighbours' last sent estimates (`told`), so only
    changes are sent.
    """
    with open_graph(drop_self_loops(edges).select("src", "dst"), load=4) as graph:
        links = partition_links(graph, "both")
        degrees = checkpoint(links.by_source(links.pairs, count("*").alias("core")))
        empty_histogram = array().cast("array<struct<level: bigint, count: bigint>>")
        state, total_steps = (
            degrees.withColumns({"told": lit(0), "tallies": empty_histogram}),
            0,
        )
        for steps in chain(_FIRST_BLOCKS, repeat(STEPS_PER_CHECKPOINT)):
            state, metrics = checkpoint_with_metrics(
                _advance(state, links, steps), with_news=count_if(_core_changed())
            )
            if not metrics["with_news"]:
                break
            total_steps += steps
            if total_steps % (BLOCKS_PER_CASCADE * STEPS_PER_CHECKPOINT) == 0:
                state = _propagate_core_decrements(state, links, graph.pages)
    cores = state.select(*KEYS, col("core").cast("int").alias("core_number"))
    cores = cores.join(degrees.withColumnRenamed("core", "neighbours"), KEYS)
    return graph.named(cores).select("page", "neighbours", "core_number")


def _core_changed() -> Column:
    return col("core") != col("told")


def _advance(known: DataFrame, links: PartitionedLinks, steps: int) -> DataFrame:
    """Run a block of steps, sending only the estimates that decreased since the last block."""

    def select_updates(pages: DataFrame) -> DataFrame:
        return pages.filter(_core_changed()).select(*KEYS, "told", "core")

    updates = select_updates(known)
    if steps > 1:
        updates = unroll(
            updates, lambda df: select_updates(_h_indexes(known, df, links)), steps - 1
        )
        updates = checkpoint(updates)
    sent = updates.select(*KEYS, col("core").alias("new_told"))
    recomputed = (
        _h_indexes(known, updates, links)
        .drop("told")
        .toDF(*KEYS, "new_core", "new_tallies")
    )
    for changes in (sent, recomputed):
        known = known.join(changes.hint("shuffle_hash"), KEYS, "left")
    merged_cols = [
        coalesce(f"new_{name}", name).alias(name)
        for name in ("core", "told", "tallies")
    ]
    return known.select(*KEYS, *merged_cols)


def _h_indexes(known: DataFrame, news: DataFrame, links: PartitionedLinks) -> DataFrame:
    """Recompute `tallies` and `core` for the rows of `known` that changed or receive an update.

    `core` is the h-index: the largest h such that h neighbours have an estimate of at least h.
    """
    count_deltas = expr("stack(2, core, 1L, bigint(told), -1L)").alias("level", "count")
    messages = (
        links.send(news)
        .select("home", "dst_home", "dst", count_deltas)
        .filter(col("level") > 0)
    )
    total_count = F.sum("count").alias("count")
    histogram = collect_list(struct("level", "count"))
    # A graph has few distinct estimates, so these histograms are small even for a hub.
    received = (
        links.by_target(messages, total_count, per=["level"])
        .groupBy(*KEYS)
        .agg(histogram.alias("heard"))
    )
    pages = known.join(received.hint("shuffle_hash"), KEYS, "left")
    entries = inline(concat("tallies", coalesce("heard", array())))
    level_counts = (
        pages.filter(col("heard").isNotNull() | _core_changed())
        .select(*KEYS, "told", "core", entries)
        .groupBy(*KEYS, "told", least("level", "core").alias("level"))
        .agg(total_count)
        .filter(col("count") > 0)
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*KEYS, "told").orderBy(desc("level"))
    )
    candidates = level_counts.withColumn(
        "core", least("level", cumulative_count)
    ).groupBy(*KEYS, "told")
    return candidates.agg(F.max("core").alias("core"), histogram.alias("tallies"))


def _propagate_core_decrements(
    known: DataFrame, links: PartitionedLinks, pages: DataFrame
) -> DataFrame:
    """Decrement the estimates that must decrease because a neighbour's does.

    A page's support is its number of neighbours with an equal or higher estimate. Without slack in
    its support, it decreases whenever a neighbour with the same estimate does. A connected component
    of such pages is therefore decremented as a whole if any member has too little support.
    """
    with temporary_tables(known.sparkSession):
        hot_keys = links.hot_sources
        support = expr(
            "aggregate(tallies, 0L, (n, t) -> n + if(t.level < told, 0, t.count))"
        )
        slack = known.select("id", "told", support - col("told")).toDF(
            "page", "core", "spare"
        )
        critical_pages = materialize(slack.filter(col("spare") <= 0))

        critical_links = label_ends(
            links.pairs.select("id", "dst").toDF("src", "dst"),
            critical_pages,
            hot=hot_keys,
        )
        critical_links = critical_links.filter(
            col("src_core") == col("dst_core")
        ).select("src", "dst")
        components = weak_components(materialize(critical_links))
        affected_components = (
            components.join(critical_pages.filter(col("spare") < 0), "page")
            .select("component")
            .distinct()
        )
        decrements = skew_lookup_join(
            components, affected_components, "component", "semi"
        ).select(col("page").alias("id"))
        decrements = links.place(decrements.join(pages, "id")).select(
            *KEYS, lit(1).alias("fall")
        )
        joined = known.join(decrements.hint("shuffle_hash"), KEYS, "left")
        core = least("core", col("told") - col("fall"))
        return checkpoint(joined.withColumn("core", core).drop("fall"))
