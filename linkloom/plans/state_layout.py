"""Write successive states without re-sorting or reshuffling the link lists."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, spark_partition_id, when

from linkloom.functions.text import join_links
from linkloom.operators.graph import LinkGraph
from linkloom.session import session_settings, shuffle_partitions
from linkloom.sources.lines import write_shards
from linkloom.sources.state import format_state_line

_LAYOUT_KEYS = ["shard", "row"]

# Lets two DataFrames co-partitioned by shard join on shard and row without a shuffle.
_COPARTITIONED_JOIN_SETTINGS = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false"
}

# Shard boundaries come from a sample of page names. The sample affects only shard balance.
_NAMES_PER_SHARD = 100


class StateLayout:
    """Assigns each page of an open graph a shard and row, and caches its name and link list there.

    Names and link lists are most of a state's text and never change, so only ranks are shuffled.
    `adjacency` has `page` and `links`, with at most one row per page.
    """

    def __init__(self, graph: LinkGraph, adjacency: DataFrame):
        self._shards = shuffle_partitions(adjacency.sparkSession)
        serialized_links = adjacency.select(
            "page", join_links(col("links")).alias("list_field")
        )
        # Sharding by page name co-locates each link list with its page id in a single shuffle.
        rows = graph.pages.select("id", "page").unionByName(
            serialized_links, allowMissingColumns=True
        )
        rows = rows.withColumn("shard", _shard_of_page(graph, self._shards))
        by_page = rows.repartitionById(self._shards, "shard").groupBy("shard", "page")
        pages = by_page.agg(
            *(F.max(col_name).alias(col_name) for col_name in ("id", "list_field"))
        )
        row_number = F.row_number().over(Window.partitionBy("shard").orderBy("page"))
        layout = pages.filter(col("id").isNotNull()).withColumn("row", row_number)
        layout = graph.cache(layout.sortWithinPartitions(*_LAYOUT_KEYS))
        self._places = graph.cache(layout.select("id", *_LAYOUT_KEYS).repartition("id"))
        self._pages = layout.drop("id")

    def write(
        self, ranks: DataFrame, output: str, compression: str | None = None
    ) -> None:
        """Write the state for `ranks` (`id`, `rank`) to a new directory, sorted by page."""
        keyed_ranks = self._places.join(ranks.select("id", "rank"), "id").drop("id")
        state = self._pages.hint("merge").join(
            self._in_place(keyed_ranks), _LAYOUT_KEYS
        )
        # Spark does not guarantee that the join preserves partitioning, so check every row.
        in_expected_partition = col("shard") == spark_partition_id()
        line = when(
            in_expected_partition, format_state_line(col("rank"), col("list_field"))
        )
        line = line.otherwise(raise_error("State lines are out of order")).alias("line")
        with session_settings(ranks.sparkSession, _COPARTITIONED_JOIN_SETTINGS):
            write_shards(
                state.sortWithinPartitions(*_LAYOUT_KEYS).select(line),
                output,
                compression,
            )

    def _in_place(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self._shards, "shard").sortWithinPartitions(
            *_LAYOUT_KEYS
        )


def _shard_of_page(graph: LinkGraph, num_shards: int) -> Column:
    """Return the range partition id of `page`, using binary search over sampled boundaries."""
    fraction = min(1.0, num_shards * _NAMES_PER_SHARD / max(graph.page_count, 1))
    sample = graph.pages.select(col("page").cast("binary")).sample(fraction, seed=0)
    sampled_names = sorted(bytes(name) for (name,) in sample.collect()) or [b""]

    def build_search_expr(low: int, high: int) -> Column:
        if high - low == 1:
            return lit(low)
        mid = (low + high) // 2
        boundary = lit(sampled_names[mid * len(sampled_names) // num_shards]).cast(
            "string"
        )
        return when(col("page") < boundary, build_search_expr(low, mid)).otherwise(
            build_search_expr(mid, high)
        )

    return build_search_expr(0, num_shards)
