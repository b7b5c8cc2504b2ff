"""A graph representation built once and reused across the iterations of an algorithm.

Pages get integer ids. Links are aggregated, partitioned by source and cached, and are never
reshuffled: each iteration joins per-page values to them in place, aggregates the messages
map-side, and shuffles only the partial aggregates.

    with open_graph(edges) as graph:
        links = graph.links()
        totals = checkpoint(links.gather(values, F.sum("value").alias("total")))
    graph.named(totals)
"""

import math
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, col, count, xxhash64

from linkloom.operators.edges import both_directions, reverse, valid_edges
from linkloom.operators.page_ids import IndexedGraph, assign_page_ids
from linkloom.operators.skew import SALT, HotKeys, get_hot_key_threshold
from linkloom.session import session_settings

Direction = Literal["forward", "backward", "both"]

# A task holds the pages of one partition in memory. Raise this to run fewer, larger tasks.
PARTITION_EDGES_SETTING = "spark.linkloom.edgesPerPartition"
DEFAULT_PARTITION_EDGES = 4_000_000
MIN_PARTITION_EDGES = 20_000

# Salting a source adds a shuffle per iteration, so the threshold is higher than for a single join.
_TOLERATED_SKEW = 2
_DEGREES = {
    "forward": ["out_degree"],
    "backward": ["in_degree"],
    "both": ["out_degree", "in_degree"],
}


class Links:
    """Cached links: `id` (the source), `dst` and `weight`, one row per pair of pages.

    A hot source's links are salted across partitions, and its value is replicated to each of them.
    """

    keys = ["id"]

    def __init__(self, pairs: DataFrame, hot_sources: HotKeys):
        self._pairs = pairs
        self.hot_sources = hot_sources

    @property
    def pairs(self) -> DataFrame:
        """The links as a DataFrame, without the salt column."""
        return self._pairs.drop(SALT)

    def place(self, pages: DataFrame) -> DataFrame:
        """Drop `page` and repartition by `id` to co-locate the rows with their links."""
        return pages.drop("page").repartition("id")

    def send(self, values: DataFrame, how: str = "inner") -> DataFrame:
        """Join each link to its source's row in `values`, which must have one row per `id`.

        With `how="left"`, links from an unmatched source get null values.
        """
        join_keys = ["id"]
        if self.hot_sources:
            values = self.hot_sources.replicate(values, "id")
            join_keys = ["id", SALT]
        return self._pairs.join(values.hint("shuffle_hash"), join_keys, how)

    def gather(
        self, values: DataFrame, *aggregates: Column, how: str = "inner"
    ) -> DataFrame:
        """Send values along links and aggregate them into one row per receiving `id`."""
        return self.send(values, how).groupBy(col("dst").alias("id")).agg(*aggregates)

    def release(self) -> None:
        """Unpersist the links without waiting for the graph to close."""
        self._pairs.unpersist()


class LinkGraph:
    """An open graph. `pages` has `id`, `page`, `out_degree` and `in_degree`; `edges` has ids."""

    def __init__(self, indexed_graph: IndexedGraph, cleanup: ExitStack):
        self.pages = indexed_graph.pages
        self.edges = indexed_graph.edges
        self.hosted_edges = indexed_graph.hosted_edges
        self.page_count = indexed_graph.page_count
        self.edge_count = indexed_graph.edge_count
        self._numbered = indexed_graph
        self._cleanup = cleanup

    def links(
        self, direction: Direction = "forward", weight: Column | None = None
    ) -> Links:
        """Build and cache the graph's links in the given direction.

        `weight` aggregates the edges between two pages, and counts them by default. Pairs with a
        null weight are dropped.
        """
        return self.lay_out(
            self.directed(direction), self.hot_sources(direction), weight
        )

    def shares(self, weight: Column | None = None, **extra_weights: Column) -> Links:
        """Build forward links as in `links`, with weights normalised to sum to 1 per source.

        Each keyword argument adds another normalised weight column, which may contain nulls.
        """
        hot_sources = self.hot_sources("forward")
        pairs = _aggregate_edges_by_source(
            self.edges, hot_sources, weight, **extra_weights
        )
        total_cols = {name: f"{name}_total" for name in ("weight", *extra_weights)}
        if hot_sources:
            sums = [F.sum(name).alias(total) for name, total in total_cols.items()]
            pairs = Links(pairs, hot_sources).send(pairs.groupBy("id").agg(*sums))
        else:
            source_window = Window.partitionBy("id")
            sums = [
                F.sum(name).over(source_window).alias(total)
                for name, total in total_cols.items()
            ]
            pairs = pairs.select("*", *sums)
        pairs = pairs.withColumns(
            {name: col(name) / col(total) for name, total in total_cols.items()}
        )
        return Links(self.cache(pairs.drop(*total_cols.values())), hot_sources)

    def lay_out(
        self, edges: DataFrame, hot_sources: HotKeys, weight: Column | None = None
    ) -> Links:
        """Aggregate, partition and cache arbitrary edges between this graph's ids, as in `links`."""
        return Links(
            self.cache(_aggregate_edges_by_source(edges, hot_sources, weight)),
            hot_sources,
        )

    def links_with_loops(
        self, direction: Direction, weight: Column | None = None
    ) -> Links:
        """Build links as in `links`, adding a self-loop with null attributes to every page."""
        self_loops = self.pages.select(col("id").alias("src"), col("id").alias("dst"))
        edges = self.directed(direction).unionByName(
            self_loops, allowMissingColumns=True
        )
        return self.lay_out(edges, self.hot_sources(direction), weight)

    def directed(self, direction: Direction) -> DataFrame:
        """Return the edges unchanged, reversed, or in both directions."""
        if direction == "forward":
            return self.edges
        return {"backward": reverse, "both": both_directions}[direction](self.edges)

    def hot_sources(self, direction: Direction) -> HotKeys:
        """Find ids whose degree in the given direction exceeds the hot key threshold."""
        degree_cols = _DEGREES[direction]
        threshold = get_hot_key_threshold(
            self.pages.sparkSession, self.edge_count * _TOLERATED_SKEW
        )
        if all(self._numbered.largest[name] <= threshold for name in degree_cols):
            return HotKeys()
        degree = array_max(array(*degree_cols))
        hot_pages = self.pages.filter(degree > threshold).select(xxhash64("id"), degree)
        return HotKeys.sized(hot_pages.collect(), threshold)

    def cache(self, rows: DataFrame) -> DataFrame:
        """Persist `rows` until the graph is closed."""
        self._cleanup.callback(rows.unpersist)
        return rows.persist()

    def configure(self, settings: Mapping[str, str]) -> None:
        """Apply session settings until the graph is closed."""
        self._cleanup.enter_context(session_settings(self.pages.sparkSession, settings))

    def numbered(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Replace `page` with `id`. With `how="left"` every page of the graph gets a row."""
        return self.pages.select("id", "page").join(rows, "page", how).drop("page")

    def named(self, rows: DataFrame) -> DataFrame:
        """Replace `id` with `page`. This still works after the graph is closed."""
        return self.pages.select("id", "page").join(rows, "id").drop("id")


@contextmanager
def open_graph(
    edges: DataFrame, pages: DataFrame | None = None, *, load: int = 1
) -> Iterator[LinkGraph]:
    """Build a graph from an edge table, ignoring rows with a null endpoint.

    `pages` can replace `degrees(edges)` and may have extra pages or columns. `load` estimates the
    number of values sent per edge in each iteration; a higher load gets more partitions.

    The edges are scanned more than once, so materialize them first if they are costly to compute.
    Checkpoint results inside the block: the cached links are unpersisted on exit.

    Inside the block the shuffle partition count is fixed and adaptive query execution is disabled,
    as it would lose the partitioning at every checkpoint and reshuffle the pages.
    """
    spark = edges.sparkSession
    indexed_graph = assign_page_ids(valid_edges(edges), pages)
    # A task's hash table of pages cannot spill, so size by page count if it exceeds the edge count.
    graph_size = max(indexed_graph.edge_count, indexed_graph.page_count)
    settings = {
        "spark.sql.shuffle.partitions": str(partitions_for(spark, graph_size * load)),
        "spark.sql.adaptive.enabled": "false",
        # Without runtime statistics, broadcast joins would depend on unreliable size estimates.
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.constraintPropagation.enabled": "false",
        # Every iteration generates the same code; this avoids recompiling it each time.
        "spark.sql.codegen.useIdInClassName": "false",
    }
    with session_settings(spark, settings), ExitStack() as cleanup:
        yield LinkGraph(indexed_graph, cleanup)


def partitions_for(spark: SparkSession, edge_count: int) -> int:
    """Choose a partition count at which each task's edges fit in memory.

    The count is rounded up to a multiple of the core count, then capped for small graphs.
    """
    cores = spark.sparkContext.defaultParallelism
    max_partition_edges = int(
        spark.conf.get(PARTITION_EDGES_SETTING, str(DEFAULT_PARTITION_EDGES))
    )
    task_waves = math.ceil(edge_count / (cores * max_partition_edges))
    return max(2, min(task_waves * cores, edge_count // MIN_PARTITION_EDGES))


def _aggregate_edges_by_source(
    edges: DataFrame,
    hot_sources: HotKeys,
    weight: Column | None,
    **extra_weights: Column,
) -> DataFrame:
    if not hot_sources:
        # Without a hot source no pair is hot either, so one shuffle both aggregates and partitions.
        edges = edges.repartition("src")
    weights = {"weight": count("*") if weight is None else weight, **extra_weights}
    by_pair = edges.groupBy(col("src").alias("id"), "dst")
    pairs = by_pair.agg(*(aggregate.alias(name) for name, aggregate in weights.items()))
    pairs = pairs.filter(col("weight").isNotNull())
    if hot_sources:
        pairs = hot_sources.scatter(pairs, "id").repartition("id", SALT)
    return pairs
