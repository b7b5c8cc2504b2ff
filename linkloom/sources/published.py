"""Versioned Parquet tables that are safe to read during writes.

Each write creates a numbered directory that becomes visible once committed. An interrupted job
therefore leaves the table unchanged, and rewriting a committed version is a no-op. A table supports
one writer at a time. Cleanup of old versions is left to the storage retention policy.
"""

import re
from bisect import bisect_left
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import StructType

from linkloom.sources.folders import (
    is_complete,
    list_names,
    writer_with_success_marker,
    write_once,
)

BATCHES_PER_COMPACTION = 32


class VersionedTable:
    """A table whose current snapshot is its latest committed version."""

    def __init__(self, spark: SparkSession, path: str, schema: str | StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def versions(self) -> list[int]:
        """Return the committed versions in ascending order."""
        return list(filter(self.has, self._started()))

    def has(self, version: int) -> bool:
        """Return whether a version is committed."""
        return is_complete(self.spark, self.folder(version))

    def latest(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return next(filter(self.has, reversed(self._started())), -1)

    def folder(self, version: int) -> str:
        """Return the directory path for a version."""
        return f"{self.path}/v{version:010d}"

    def publish(
        self,
        rows: DataFrame,
        version: int | None = None,
        partition_by: str | None = None,
    ) -> None:
        """Write a version (the next one by default) unless it is already committed."""
        writer = writer_with_success_marker(rows)
        version_dir = self.folder(self.latest() + 1 if version is None else version)
        write_once(
            self.spark,
            version_dir,
            lambda path: writer.parquet(path, partitionBy=partition_by),
        )

    def read(self) -> DataFrame:
        """Read the latest committed version, or return an empty DataFrame if there is none."""
        latest_version = self.latest()
        return self.read_versions([latest_version] if latest_version >= 0 else [])

    def read_versions(self, versions: list[int]) -> DataFrame:
        """Read the union of the given versions."""
        return self.spark.read.schema(self.schema).parquet(*map(self.folder, versions))

    def read_partitions(self, partition_col: str) -> DataFrame:
        """Read each `partition_col` partition from the latest version that contains it."""
        df = self.read_versions([])
        seen: set[str] = set()
        for version_dir in map(self.folder, reversed(self.versions())):
            names = list_names(self.spark, version_dir)
            if (
                unseen := {
                    name for name in names if name.startswith(f"{partition_col}=")
                }
                - seen
            ):
                reader = self.spark.read.schema(self.schema).option(
                    "basePath", version_dir
                )
                df = df.unionByName(
                    reader.parquet(*(f"{version_dir}/{name}" for name in unseen))
                )
                seen |= unseen
        return df

    def _started(self) -> list[int]:
        names = list_names(self.spark, self.path)
        return [int(name[1:]) for name in names if re.fullmatch(r"v\d{10}", name)]


class IncrementalTable:
    """A merge-on-read table that commits each batch without rewriting existing data.

    `merge` reduces the stored rows to the current table contents, for example by summing counts per
    key. It runs at read time and must accept its own output, because periodic compaction saves the
    merged result to reduce the work left for readers.

    Without `merge`, the table is append-only and uses tiered compaction: groups of batches are
    compacted into one directory, groups of those are compacted again, and so on. The number of
    directories read and the write amplification both grow logarithmically with the batch count.

    If `cluster_by` is set, files are sorted by that column so that filters on it skip most rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        cluster_by: str | None = None,
    ):
        self._batches = VersionedTable(spark, f"{path}/batches", schema)
        self._compacted = VersionedTable(spark, f"{path}/compacted", schema)
        self._merge = merge
        self._cluster_by = cluster_by

    def commit(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Commit a batch idempotently and return its stored rows. Batch IDs start at 0."""
        if batch_id and not self._batches.has(batch_id - 1):
            raise ValueError(
                f"Batch {batch_id} cannot come before batch {batch_id - 1}"
            )
        if self._batches.has(batch_id):
            # Force evaluation on replay: Spark only commits streaming state if the batch runs.
            changes.write.format("noop").mode("append").save()
        self._batches.publish(self._sorted(changes), batch_id)
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            df = self._merged(
                self._read_between(batch_id + 1 - self._span(batch_id), batch_id)
            )
            if self._cluster_by:
                df = df.repartitionByRange(self._cluster_by, xxhash64(*df.columns))
            self._compacted.publish(self._sorted(df), batch_id)
        return self._batches.read_versions([batch_id])

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self._merged(self.read_unmerged())

    def read_unmerged(self) -> DataFrame:
        """Read the stored rows without applying `merge`, for callers with their own aggregation."""
        # Batch IDs are contiguous, so a binary search finds the last without listing them all.
        upper_bound = 1
        while self._batches.has(upper_bound):
            upper_bound *= 2
        num_batches = bisect_left(
            range(upper_bound), True, key=lambda i: not self._batches.has(i)
        )
        return self._read_between(0, num_batches - 1)

    def _span(self, batch_id: int) -> int:
        """Return the number of batches covered by the compaction at `batch_id`."""
        if self._merge is not None:
            return batch_id + 1
        span = 1
        while (batch_id + 1) % (span * BATCHES_PER_COMPACTION) == 0:
            span *= BATCHES_PER_COMPACTION
        return span

    def _read_between(self, first: int, last: int) -> DataFrame:
        paths = []
        while last >= first:
            is_compacted = (
                last + 1
            ) % BATCHES_PER_COMPACTION == 0 and self._compacted.has(last)
            paths.append(
                (self._compacted if is_compacted else self._batches).folder(last)
            )
            last -= self._span(last) if is_compacted else 1
        return self._batches.spark.read.schema(self._batches.schema).parquet(*paths)

    def _merged(self, rows: DataFrame) -> DataFrame:
        return rows if self._merge is None else self._merge(rows)

    def _sorted(self, rows: DataFrame) -> DataFrame:
        return rows.sortWithinPartitions(self._cluster_by) if self._cluster_by else rows
