"""Report format: one `(page,rank)` line per page, highest rank first."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, when

from linkloom.functions.numbers import is_finite
from linkloom.functions.text import has_line_break
from linkloom.operators.report import ReportOrder, rank_report
from linkloom.sources.folders import fail_if_exists, write_concatenated
from linkloom.sources.lines import read_shards, write_shards
from linkloom.sources.quarantine import validate_rows


def write_report_sharded(
    ranks: DataFrame,
    path: str,
    order: ReportOrder = "numeric",
    *,
    strict: bool = True,
    quarantine: str | None = None,
) -> None:
    """Write a report to a new directory as shards that are globally sorted in file name order.

    A row is rejected if its rank is not finite, or its page is null or contains a line break.
    """
    fail_if_exists(ranks.sparkSession, path)
    write_shards(
        rank_report(_validate_report_rows(ranks, strict, quarantine), order), path
    )


def write_report_single(
    ranks: DataFrame, path: str, *, strict: bool = True, quarantine: str | None = None
) -> None:
    """Write a report to a new directory as a single file in numeric order.

    Sorted shards are written in parallel and then concatenated. Rows are validated as in
    `write_report_sharded`.
    """
    fail_if_exists(ranks.sparkSession, path)
    lines = rank_report(_validate_report_rows(ranks, strict, quarantine))
    write_concatenated(ranks.sparkSession, path, partial(write_shards, lines))


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a report as `shard`, `line`, `position`, `page` and `rank` (at printed precision)."""
    # Page names may contain commas and parentheses; the rank follows the last comma.
    pattern = r"(?s)\A\((.*),([^,]*)\)\z"
    return read_shards(spark, path).withColumns(
        {
            "page": regexp_extract("line", pattern, 1),
            "rank": regexp_extract("line", pattern, 2).cast("double"),
        }
    )


def _validate_report_rows(
    ranks: DataFrame, strict: bool, quarantine: str | None
) -> DataFrame:
    page = col("page").cast("string")
    reject_reason = when(page.isNull() | has_line_break(page), "unwritable_name")
    reject_reason = reject_reason.when(~is_finite(col("rank")), "bad_rank")
    return validate_rows(ranks, reject_reason, strict=strict, quarantine=quarantine)
