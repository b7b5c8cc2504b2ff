"""Read and write text files as DataFrames of `line_id`, `file_name` and `line`.

A large file may be stored as part files in a `file_name=<name>` partition directory, so that it
can be written in parallel. Readers treat those parts as one logical file.
"""

import re
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    url_decode,
    when,
)

from linkloom.operators.ordering import index_in_partition, with_position
from linkloom.sources.folders import get_path_depth, writer_with_success_marker

# Readers strip a BOM at the start of a file, so writers duplicate it there to preserve it.
BYTE_ORDER_MARK = "\ufeff"

_ONE_FILE_PER_TASK = {"maxRecordsPerFile": 0}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines from a file or directory. `line_id` is unique within this scan.

    Files in subdirectories other than `file_name=<name>` partitions raise `ValueError`, to avoid
    mixing separate datasets such as all the saved states of a run.
    """
    text_df = spark.read.text(path, recursiveFileLookup=True)
    max_depth = get_path_depth(spark, path) + 1
    for file_uri in text_df.inputFiles():
        logical_path = re.sub(
            r"(/file_name=[^/]+)/[^/]+$", r"\1", urlparse(file_uri).path
        )
        if logical_path.count("/") > max_depth:
            raise ValueError(
                f"{path} has files in subfolders, such as {file_uri}; name one of those"
            )
    return text_df.select(
        monotonically_increasing_id().alias("line_id"), *_line_columns()
    )


def read_lines_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream `file_name` and `line` from files as they arrive in a directory."""
    return spark.readStream.text(folder, recursiveFileLookup=True).select(
        *_line_columns()
    )


def write_line_files(lines: DataFrame, folder: str) -> None:
    """Append lines to a directory, partitioned by `file_name`."""
    lines = lines.select("file_name", "line")
    # Place the rare BOM-prefixed lines at the start of one part file, in deterministic order.
    has_bom = col("line").startswith(BYTE_ORDER_MARK)
    row_number = F.row_number().over(Window.partitionBy("file_name").orderBy("line"))
    bom_df = lines.filter(has_bom).withColumn("place", row_number)
    non_bom_df = lines.filter(~has_bom | col("line").isNull()).withColumn(
        "place", lit(None)
    )
    sorted_df = non_bom_df.union(bom_df).sortWithinPartitions(
        "file_name", asc_nulls_last("place")
    )
    writer = sorted_df.select("file_name", _preserve_bom(col("place") == 1)).write
    writer.options(**_ONE_FILE_PER_TASK).mode("append").partitionBy("file_name").text(
        folder
    )


def write_shards(lines: DataFrame, folder: str, compression: str | None = None) -> None:
    """Write `line` to a new directory, preserving sort order across the numbered part files.

    `compression` is a codec name such as `gzip`. Readers infer it from the file extension.
    """
    lines = lines.select(_preserve_bom(index_in_partition() == 0))
    writer_with_success_marker(lines).options(**_ONE_FILE_PER_TASK).text(
        folder, compression
    )


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or a directory of part files as `shard`, `line` and a 1-based `position`."""
    part_number = regexp_extract("_metadata.file_name", r"^part-\D*(\d+)", 1).try_cast(
        "int"
    )
    lines = spark.read.text(path).select(
        coalesce(part_number, lit(0)).alias("shard"),
        col("_metadata.file_block_start").alias("_block"),
        monotonically_increasing_id().alias("_row"),
        col("value").alias("line"),
    )
    return with_position(lines, ["shard", "_block", "_row"]).drop("_block", "_row")


def _preserve_bom(is_first_line: Column) -> Column:
    line = col("line")
    escaped_line = concat(lit(BYTE_ORDER_MARK), line)
    return when(
        is_first_line & line.startswith(BYTE_ORDER_MARK), escaped_line
    ).otherwise(line)


def _line_columns() -> list[Column]:
    partition = regexp_extract("_metadata.file_path", r"/file_name=([^/]+)/[^/]+$", 1)
    # The directory name is escaped twice: as a partition value and as part of a URI.
    name = when(partition != "", _unescape(partition)).otherwise(
        col("_metadata.file_name")
    )
    return [_unescape(name).alias("file_name"), col("value").alias("line")]


def _unescape(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))
