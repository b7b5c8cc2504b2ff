"""Streaming jobs for link events: `src`, `dst`, `nofollow`, `seen_at` and `received_at`."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    lit,
    unix_date,
    unix_micros,
    when,
    window,
)

from linkloom.functions.times import utc_day, utc_hour
from linkloom.operators.edges import drop_self_loops, counted_edges, valid_edges
from linkloom.operators.pagerank import rank_edges
from linkloom.operators.sites import coalesce_unknown, get_page_sites
from linkloom.scratch import temporary_tables
from linkloom.sources.published import VersionedTable
from linkloom.sources.quarantine import get_rejected_rows
from linkloom.streaming.job import StreamJob, as_upserts, deduplicate_stream, latest_by


class InDegrees(StreamJob):
    """Maintain exact running counts of inbound links and distinct source pages for each page."""

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self._counts = self.table(
            "counts",
            "page STRING, in_degree BIGINT, linking_pages BIGINT, last_seen_at TIMESTAMP",
            self._add_up,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        edges = valid_edges(stream)
        link_events = edges.select("dst", lit(1), lit(0), "seen_at")
        new_sources = deduplicate_stream(edges.select("src", "dst"))
        increments = link_events.union(
            new_sources.select("dst", lit(0), lit(1), lit(None))
        )
        return increments.toDF("page", "in_degree", "linking_pages", "last_seen_at")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._counts.commit(self._add_up(batch), batch_id)

    def read(self) -> DataFrame:
        """Return `page`, `in_degree`, `linking_pages` and `last_seen_at`."""
        return self._counts.read()

    @staticmethod
    def _add_up(df: DataFrame) -> DataFrame:
        return df.groupBy("page").agg(
            F.sum("in_degree").alias("in_degree"),
            F.sum("linking_pages").alias("linking_pages"),
            F.max("last_seen_at").alias("last_seen_at"),
        )


class HourlySiteLinks(StreamJob):
    """Count inbound links per site and UTC hour.

    Edges that lack a timestamp or arrive more than `max_delay` after their event time are
    quarantined in `set_aside`. Lateness is evaluated per row: with a watermark, one timestamp far
    in the future would cause subsequent valid rows to be dropped.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        catalog: DataFrame,
        max_delay: timedelta = timedelta(hours=24),
    ):
        super().__init__(spark, base_dir)
        self._sites = get_page_sites(catalog).withColumnRenamed("page", "dst")
        self._max_delay_micros = max_delay // timedelta(microseconds=1)
        self._counts = self.table(
            "counts",
            "site STRING, hour_start TIMESTAMP, link_count BIGINT, nofollow_count BIGINT",
            self._add_up,
        )
        self.set_aside = self.table(
            "set_aside",
            "src STRING, dst STRING, nofollow BOOLEAN,"
            " seen_at TIMESTAMP, received_at TIMESTAMP, problem STRING",
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        edges = valid_edges(batch)
        delay = unix_micros("received_at") - unix_micros("seen_at")
        reject_reason = when(delay.isNull(), "undated").when(
            delay > self._max_delay_micros, "late"
        )
        self.set_aside.commit(get_rejected_rows(edges, reject_reason), batch_id)

        page_counts = (
            edges.filter(reject_reason.isNull())
            .groupBy("dst", utc_hour(col("seen_at")).alias("hour_start"))
            .agg(
                count("*").alias("link_count"),
                count_if("nofollow").alias("nofollow_count"),
            )
        )
        # Each page has one row per hour, so the join key is not skewed.
        enriched_df = page_counts.join(self._sites, "dst", "left").withColumn(
            "site", coalesce_unknown("site")
        )
        self._counts.commit(self._add_up(enriched_df), batch_id)

    def read(self) -> DataFrame:
        """Return `site`, `hour_start`, `link_count` and `nofollow_count`."""
        return self._counts.read()

    @staticmethod
    def _add_up(df: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in ("link_count", "nofollow_count")]
        return df.groupBy("site", "hour_start").agg(*sums)


class LinkBursts(StreamJob):
    """Maintain alerts for spikes in inbound links per page and UTC day.

    A burst has at least `min_pages` distinct sources and at least `factor` times the previous day's
    count. Late rows are counted and may raise or retract an alert, which requires unbounded state.
    Set `horizon` to a watermark delay such as `30 days` to finalize days that far behind the
    latest event time.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        min_pages: int = 10,
        factor: int = 5,
        horizon: str | None = None,
    ):
        super().__init__(spark, base_dir)
        self._min_pages = min_pages
        self._factor = factor
        self._horizon = horizon
        daily_schema = "page STRING, seen_on DATE, linking_pages BIGINT"
        self._daily = self.table("daily", daily_schema, self._add_up)
        self._alerts = self.table(
            "alerts",
            f"{daily_schema}, previous_pages BIGINT, batch_id BIGINT",
            self._standing,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        link_events = drop_self_loops(stream).filter(col("seen_at").isNotNull())
        if self._horizon:
            link_events = link_events.withWatermark("seen_at", self._horizon)
        deduped_df = deduplicate_stream(
            link_events.select("src", "dst", window("seen_at", "1 day"))
        )
        return deduped_df.select("dst", utc_day(col("window.start"))).toDF(
            "page", "seen_on"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        increments = self._add_up(batch.withColumn("linking_pages", lit(1)))
        increments = self._daily.commit(increments, batch_id)
        min_date = lit(increments.agg(F.min("seen_on")).first()[0])

        # Each page has one row per day, so neither the join nor the window is skewed.
        recent_counts = self._daily.read().filter(
            col("seen_on") >= date_sub(min_date, 1)
        )
        counts = recent_counts.join(
            increments.select("page").distinct(), "page", "semi"
        )
        prev_day_window = (
            Window.partitionBy("page")
            .orderBy(unix_date("seen_on"))
            .rangeBetween(-1, -1)
        )
        prev_count = coalesce(F.sum("linking_pages").over(prev_day_window), lit(0))
        daily_counts = counts.withColumn("previous_pages", prev_count).filter(
            col("seen_on") >= min_date
        )
        alert_candidates = daily_counts.filter(col("linking_pages") >= self._min_pages)
        self._alerts.commit(as_upserts(alert_candidates, batch_id), batch_id)

    def read(self) -> DataFrame:
        """Return `page`, `seen_on`, `linking_pages` and `previous_pages` for active alerts."""
        return self._alerts.read().drop("batch_id")

    def _standing(self, df: DataFrame) -> DataFrame:
        is_burst = col("linking_pages") >= self._factor * col("previous_pages")
        return latest_by("page", "seen_on")(df).filter(is_burst)

    @staticmethod
    def _add_up(df: DataFrame) -> DataFrame:
        return df.groupBy("page", "seen_on").agg(
            F.sum("linking_pages").alias("linking_pages")
        )


class RankRefresh(StreamJob):
    """Add each batch to the stored graph, then recompute and publish PageRank for all pages."""

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self._edges = self.table(
            "edges", "src STRING, dst STRING, copies BIGINT", self._add_up
        )
        self._pages = self.table(
            "pages", "page STRING, first_received_at TIMESTAMP", self._earliest
        )
        self._ranks = VersionedTable(
            spark,
            f"{base_dir}/ranks",
            "page STRING, rank DOUBLE, first_received_at TIMESTAMP",
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self._ranks.has(batch_id):
            return
        edges = valid_edges(batch).withColumnRenamed("received_at", "first_received_at")
        self._edges.commit(counted_edges(edges), batch_id)
        endpoints = edges.withColumn("page", explode(array("src", "dst")))
        self._pages.commit(self._earliest(endpoints), batch_id)

        # PageRank iterations modify the session config, so use the streaming query's own session.
        RankRefresh(batch.sparkSession, self.folder)._publish_ranks(batch_id)

    def read(self) -> DataFrame:
        """Return the latest published ranks as `page`, `rank` and `first_received_at`."""
        return self._ranks.read()

    def _publish_ranks(self, batch_id: int) -> None:
        with temporary_tables(self.spark):
            # Skip the merge: ranking aggregates duplicate edges by ID, much cheaper than by name.
            ranks = rank_edges(
                self._edges.read_unmerged(), weight=F.sum("copies"), by_host=True
            )
            self._ranks.publish(ranks.join(self._pages.read(), "page"), batch_id)

    @staticmethod
    def _add_up(df: DataFrame) -> DataFrame:
        return df.groupBy("src", "dst").agg(F.sum("copies").alias("copies"))

    @staticmethod
    def _earliest(df: DataFrame) -> DataFrame:
        return df.groupBy("page").agg(
            F.min("first_received_at").alias("first_received_at")
        )
