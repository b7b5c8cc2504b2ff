"""Replay a stored table through a streaming job in batches, for backfills and test runs.

The job is restarted for every batch, as it would be when run by a scheduler.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, percentile_approx, unix_micros

from linkloom.session import session_settings, shuffle_partitions
from linkloom.sources.folders import make_folder
from linkloom.sources.lines import read_lines_stream, write_line_files
from linkloom.streaming.job import StreamJob

BATCHES = 3
MIN_PARTITION_ROWS = 100_000


def replay_rows(
    rows: DataFrame, job: StreamJob, inbox: str, batches: int = BATCHES
) -> None:
    """Replay rows through the `inbox` directory in similarly sized batches, by `received_at`."""
    make_folder(job.spark, inbox)
    stream_df = job.spark.readStream.schema(rows.schema).parquet(inbox)
    # Streaming checkpoints every state partition after each batch and never coalesces small ones.
    partitions = max(
        job.spark.sparkContext.defaultParallelism, rows.count() // MIN_PARTITION_ROWS
    )
    settings = {
        "spark.sql.shuffle.partitions": str(
            min(partitions, shuffle_partitions(job.spark))
        )
    }
    for batch_filter in _balanced_range_filters(
        rows, unix_micros("received_at"), batches
    ):
        rows.filter(batch_filter).write.mode("append").parquet(inbox)
        with session_settings(job.spark, settings):
            job.start(stream_df).awaitTermination()


def replay_files(
    lines: DataFrame, job: StreamJob, inbox: str, batches: int = BATCHES
) -> None:
    """Replay lines through `inbox` as whole text files, with a similar file count per batch."""
    make_folder(job.spark, inbox)
    stream_df = read_lines_stream(job.spark, inbox)
    files_df = lines.select("file_name").distinct()
    for batch_filter in _balanced_range_filters(files_df, F.hash("file_name"), batches):
        write_line_files(lines.filter(batch_filter), inbox)
        job.start(stream_df).awaitTermination()


def _balanced_range_filters(
    df: DataFrame, key: Column, num_ranges: int
) -> Iterator[Column]:
    """Yield filters that split all rows into ascending `key` ranges with similar row counts."""
    quantiles = [(i + 1) / num_ranges for i in range(num_ranges)]
    boundaries = (df.agg(percentile_approx(key, quantiles)).first()[0] or [])[:-1]
    above_lower_bound = lit(True)
    for boundary in boundaries:
        yield above_lower_bound & (key <= boundary)
        above_lower_bound = key > boundary
    yield above_lower_bound | key.isNull()
