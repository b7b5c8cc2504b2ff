"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from linkloom.sources.published import IncrementalTable


class StreamJob(ABC):
    """Base class for a streaming job that maintains tables under one directory.

    To resume, start a job with the same directory and source. Spark replays the unfinished batch
    with the same ID and the tables skip committed batches, giving exactly-once semantics.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.folder = base_dir

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process available data and stop, or trigger at the interval `every`, e.g. `1 minute`."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self.apply)
            .trigger(**trigger)
            .start()
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run before `foreachBatch`, including any stateful ones."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update the tables with a prepared micro-batch. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last committed batch."""

    def table(
        self,
        name: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        cluster_by: str | None = None,
    ) -> IncrementalTable:
        """Return an `IncrementalTable` stored under the job's directory."""
        return IncrementalTable(
            self.spark, f"{self.folder}/{name}", schema, merge, cluster_by
        )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row only in its first batch, however late its duplicates arrive.

    Unlike `dropDuplicates`, an aggregation combines duplicates before the shuffle, so a heavily
    duplicated row does not cause task skew.
    """
    batch_time = col("_batch_time")
    return (
        stream.withColumn("_batch_time", current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min(batch_time) == F.max(batch_time)).alias("_is_first"))
        .filter("_is_first")
        .drop("_is_first")
    )


def as_upserts(df: DataFrame, batch_id: int) -> DataFrame:
    """Add the `batch_id` column used to order upserts."""
    return df.withColumn("batch_id", lit(batch_id).cast("bigint"))


def latest_by(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return an upsert merge function that keeps the row with the highest `batch_id` per key."""

    def merge(df: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*df.columns), "batch_id")
        return df.groupBy(*keys).agg(latest_row.alias("last")).select("last.*")

    return merge
