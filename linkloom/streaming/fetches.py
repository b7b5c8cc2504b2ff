"""Streaming jobs for page fetches. Fetches are applied in event-time order, however late."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

from linkloom.operators.fetches import (
    OBSERVATION_SCHEMA,
    latest_per_page,
    link_changes,
    observations,
)
from linkloom.operators.skew import skew_lookup_join
from linkloom.operators.state import filter_rows_with_link_list
from linkloom.scratch import checkpoint
from linkloom.streaming.job import StreamJob, as_upserts, latest_by

# Fetch history is clustered into hash buckets by page, so a batch reads only the buckets it needs.
HISTORY_BUCKETS = 16_384


class CurrentLinks(StreamJob):
    """Maintain the latest link list for each page.

    A deleted page is stored as a tombstone (null links) and filtered out on read, so that an older,
    late-arriving fetch cannot restore it.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self._pages = self.table("pages", OBSERVATION_SCHEMA, latest_per_page)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._pages.commit(latest_per_page(observations(batch)), batch_id)

    def read(self) -> DataFrame:
        """Return `page`, `fetch_id`, `fetched_at` and `links`, excluding deleted pages."""
        return filter_rows_with_link_list(self._pages.read())


class LinkChanges(StreamJob):
    """Track the number of links added and removed between consecutive fetches of each page."""

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self._history = self.table(
            "history", f"{OBSERVATION_SCHEMA}, bucket INT", cluster_by="bucket"
        )
        self._changes = self.table(
            "changes",
            "fetch_id BIGINT, page STRING, previous_fetch_id BIGINT,"
            " added BIGINT, removed BIGINT, batch_id BIGINT",
            latest_by("fetch_id"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        bucket = pmod(F.hash("page"), lit(HISTORY_BUCKETS))
        new_fetches = observations(batch).distinct().withColumn("bucket", bucket)
        new_fetches = self._history.commit(new_fetches, batch_id)
        min_fetch_time = F.min(unix_micros("fetched_at"))
        buckets, min_fetch_micros = new_fetches.agg(
            collect_set("bucket"), min_fetch_time
        ).first()
        history = self._history.read().filter(col("bucket").isin(buckets))
        affected_df = checkpoint(
            skew_lookup_join(
                history, new_fetches.select("page").distinct(), "page", "semi"
            )
        )
        # Before this batch's earliest fetch, only the latest record for each page is needed.
        is_earlier = col("fetched_at") < timestamp_micros(lit(min_fetch_micros or 0))
        fetches_to_diff = latest_per_page(affected_df.filter(is_earlier)).unionByName(
            affected_df.filter(~is_earlier)
        )
        # A row needs an upsert only if its current or previous fetch is in this batch.
        related_fetch_id = explode(
            array_compact(array("fetch_id", "previous_fetch_id"))
        )
        updates = (
            link_changes(checkpoint(fetches_to_diff))
            .withColumn("cause", related_fetch_id)
            .join(new_fetches.select(col("fetch_id").alias("cause")), "cause", "semi")
            .drop("cause")
        )
        self._changes.commit(as_upserts(updates, batch_id), batch_id)

    def read(self) -> DataFrame:
        """Return `fetch_id`, `page`, `previous_fetch_id`, `added` and `removed` for each fetch."""
        return self._changes.read().drop("batch_id")
