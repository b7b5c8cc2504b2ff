"""Incremental updates to a stored crawl from re-fetched pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, monotonically_increasing_id

from linkloom.operators.fetches import OBSERVATION_SCHEMA, newer_observations
from linkloom.operators.pagerank import pagerank_retain
from linkloom.operators.skew import skew_lookup_join
from linkloom.operators.state import filter_rows_with_link_list
from linkloom.scratch import checkpoint, materialize_with_metrics
from linkloom.sources.folders import fail_if_exists
from linkloom.sources.published import VersionedTable
from linkloom.sources.quarantine import get_quarantine_path
from linkloom.sources.report import write_report_sharded


class CrawlTable:
    """A crawl's adjacency lists. Merges publish new versions, so they are safe to interrupt.

    A deleted page leaves a tombstone (null links, hidden from readers) so that an older fetch
    cannot restore it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, OBSERVATION_SCHEMA)

    def create(self, adjacency: DataFrame) -> None:
        """Store the original crawl. A page may have several rows."""
        null_fetch_columns = {
            "fetch_id": lit(None).cast("bigint"),
            "fetched_at": lit(None).cast("timestamp"),
        }
        self._table.publish(
            adjacency.select("page", "links").withColumns(null_fetch_columns), version=0
        )

    def merge(self, fetches: DataFrame) -> None:
        """Upsert or delete each page based on its latest fetch. Stale fetches are ignored."""
        existing = self._table.read()
        changes, metrics = materialize_with_metrics(
            newer_observations(existing, fetches), pages=count("*")
        )
        if metrics["pages"]:
            # A unique row id lets the skew join distribute even exact duplicates across partitions.
            rows = existing.withColumn("_row", monotonically_increasing_id())
            unchanged = skew_lookup_join(
                rows, changes.select("page"), "page", "anti"
            ).drop("_row")
            self._table.publish(unchanged.unionByName(changes))

    def read(self) -> DataFrame:
        """Return `page`, `links` and the last applied `fetch_id` (null for the original crawl)."""
        return filter_rows_with_link_list(self._table.read()).select(
            "page", "links", "fetch_id"
        )


def rerank(crawl: CrawlTable, fetches: DataFrame, report_path: str) -> DataFrame:
    """Merge fetches into a crawl, rank it and write a sharded report. Returns all the ranks.

    Pages whose names cannot be serialized on a single line go to `<report_path>_quarantine`.
    """
    fail_if_exists(fetches.sparkSession, report_path)
    crawl.merge(fetches)
    ranks = checkpoint(pagerank_retain(crawl.read()))
    write_report_sharded(
        ranks, report_path, strict=False, quarantine=get_quarantine_path(report_path)
    )
    return ranks
