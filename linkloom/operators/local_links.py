"""Links partitioned by host so that most messages are aggregated before any shuffle.

Pages mostly link within their own host. Each page is therefore assigned a `home` partition by host,
and an iteration shuffles one row for each page and partition that links to it. Page names affect
only partitioning: pages of very large hosts, and those without a URL, are distributed individually.

Page DataFrames have the `KEYS` columns and stay co-partitioned, so they join without a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from linkloom.operators.graph import Direction, LinkGraph
from linkloom.operators.page_ids import hashed_host
from linkloom.operators.skew import HotKeys, find_hot_keys
from linkloom.session import shuffle_partitions

KEYS = ["home", "id"]

_COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


@dataclass(frozen=True)
class _Partitioner:
    count: int
    hot_hosts: HotKeys

    def of(self, id_col: str, host: Column) -> Column:
        if self.hot_hosts:
            host = when(self.hot_hosts.contain(host), col(id_col)).otherwise(host)
        return pmod(host, lit(self.count)).cast("int")

    def deal(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self.count, "home")


@dataclass(frozen=True, eq=False)
class PartitionedLinks:
    """Cached `pairs`: `id` (the source), `dst`, `weight`, `src_home` and `dst_home`.

    A link is stored in its source's `home` partition, or in its target's if the source is hot.
    """

    pairs: DataFrame
    hot_sources: HotKeys
    _homes: _Partitioner

    keys = KEYS

    def place(self, pages: DataFrame) -> DataFrame:
        """Derive `home` from `id` and `page`, then drop `page` and repartition by `home`."""
        partition_id = self._homes.of("id", hashed_host("page"))
        return self._homes.deal(pages.withColumn("home", partition_id).drop("page"))

    def send(self, values: DataFrame, how: str = "inner") -> DataFrame:
        """Join each link to its source's row in `values`."""
        if self.hot_sources:
            all_partitions = sequence(lit(0), lit(self._homes.count - 1))
            partition_ids = when(
                self.hot_sources.contain("id"), all_partitions
            ).otherwise(array("home"))
            values = self._homes.deal(values.withColumn("home", explode(partition_ids)))
        return self.pairs.join(values.hint("shuffle_hash"), KEYS, how)

    def gather(self, values: DataFrame, *sums: Column, how: str = "inner") -> DataFrame:
        """Send values along links and sum them into one row per receiving page."""
        return self.by_target(self.send(values, how), *sums)

    def by_target(
        self, messages: DataFrame, *sums: Column, per: Sequence[str] = ()
    ) -> DataFrame:
        """Compute aliased sums or counts over link rows, grouped by target and the `per` columns."""
        partial_sums = (
            messages.groupBy("home", "dst_home", "dst", *per).agg(*sums).drop("home")
        )
        partial_sums = partial_sums.withColumnsRenamed(
            {"dst_home": "home", "dst": "id"}
        )
        totals = [
            F.sum(name).alias(name) for name in partial_sums.columns[-len(sums) :]
        ]
        return self._homes.deal(partial_sums).groupBy(*KEYS, *per).agg(*totals)

    def by_source(self, links: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate link rows by source."""
        if not self.hot_sources:
            return links.groupBy(*KEYS).agg(*aggregates)
        totals = links.groupBy(col("src_home").alias("home"), "id").agg(*aggregates)
        return self._homes.deal(totals)

    def routes(self) -> DataFrame:
        """Build a routing table whose `routes` list the partitions with a link to each target."""
        target_partitions = (
            self.pairs.select("dst_home", "dst", "home").distinct().toDF(*KEYS, "route")
        )
        by_page = self._homes.deal(target_partitions).groupBy(*KEYS)
        return by_page.agg(sort_array(collect_list("route")).alias("routes"))

    def with_targets(self, links: DataFrame, values: DataFrame) -> DataFrame:
        """Join each link to its target's row in `values`, which must have `id` and `routes`."""
        replicas = values.withColumn("home", explode("routes")).drop("routes")
        replicas = self._homes.deal(replicas.withColumnRenamed("id", "dst"))
        return links.join(replicas.hint("shuffle_hash"), ["home", "dst"])


def partition_links(
    graph: LinkGraph,
    direction: Direction,
    weight: Column | None = None,
    *,
    loops: bool = False,
) -> PartitionedLinks:
    """Build a host-partitioned `LinkGraph.links`, or `LinkGraph.links_with_loops` if `loops`."""
    links = _build_partitioned_links(graph, direction, weight, loops)
    return replace(links, pairs=graph.cache(links.pairs))


def partition_normalised_links(
    graph: LinkGraph, weight: Column | None = None
) -> PartitionedLinks:
    """Build host-partitioned forward links, with weights normalised to sum to 1 per source."""
    links = _build_partitioned_links(graph, "forward", weight, loops=False)
    if links.hot_sources:
        pairs = links.send(links.by_source(links.pairs, F.sum("weight").alias("total")))
    else:
        pairs = links.pairs.withColumn(
            "total", F.sum("weight").over(Window.partitionBy(*KEYS))
        )
    normalised = pairs.withColumn("weight", col("weight") / col("total")).drop("total")
    return replace(links, pairs=graph.cache(normalised))


def _build_partitioned_links(
    graph: LinkGraph, direction: Direction, weight: Column | None, loops: bool
) -> PartitionedLinks:
    graph.configure(_COPARTITIONED_JOIN_CONF)
    edges = graph.hosted_edges
    hot_sources = graph.hot_sources(direction)
    orientations = {"forward": [("src", "dst")], "backward": [("dst", "src")]}
    orientations = orientations.get(
        direction, orientations["forward"] + orientations["backward"]
    )
    hot_hosts = find_hot_keys(
        edges, *(f"{src_col}_host" for src_col, _ in orientations)
    )
    partitioner = _Partitioner(shuffle_partitions(edges.sparkSession), hot_hosts)

    def build_endpoint_cols(name: str, id_col: str, host: Column) -> list[Column]:
        return [
            col(id_col).alias(name),
            partitioner.of(id_col, host).alias(f"{name}_home"),
        ]

    oriented_edges = [
        struct(
            *build_endpoint_cols("src", src_col, col(f"{src_col}_host")),
            *build_endpoint_cols("dst", dst_col, col(f"{dst_col}_host")),
        )
        for src_col, dst_col in orientations
    ]
    edges = edges.select(
        inline(array(*oriented_edges)), *graph.edges.drop("src", "dst").columns
    )
    if loops:
        host = hashed_host("page")
        self_loops = graph.pages.select(
            *build_endpoint_cols("src", "id", host),
            *build_endpoint_cols("dst", "id", host),
        )
        edges = edges.unionByName(self_loops, allowMissingColumns=True)

    edges = edges.withColumnRenamed("src", "id")
    pair_keys = ["id", "dst", "src_home", "dst_home"]
    weight = (F.count("*") if weight is None else weight).alias("weight")
    partition_id = col("src_home")
    if hot_sources:
        partition_id = when(hot_sources.contain("id"), col("dst_home")).otherwise(
            partition_id
        )
    if hot_sources and find_hot_keys(
        graph.edges.select(xxhash64("src", "dst").alias("pair")), "pair"
    ):
        # Duplicates of a hot pair would skew one task, so aggregate them before repartitioning.
        pairs = partitioner.deal(
            edges.groupBy(*pair_keys).agg(weight).withColumn("home", partition_id)
        )
    else:
        pairs = (
            partitioner.deal(edges.withColumn("home", partition_id))
            .groupBy("home", *pair_keys)
            .agg(weight)
        )
    return PartitionedLinks(
        pairs.filter(col("weight").isNotNull()), hot_sources, partitioner
    )
