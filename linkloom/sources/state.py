"""Saved state format: `page<TAB>rank<TAB>target,...`, or `page<TAB>rank` if `links` is null.

An empty link list is serialized as `,`. Extra fields are ignored.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, forall, get, substring_index, when

from linkloom.functions.numbers import is_finite, parse_rank
from linkloom.functions.text import (
    FIELD_SEPARATOR,
    has_second_field,
    is_writable_name,
    join_links,
    split_fields,
    split_links,
)
from linkloom.operators.report import order_by_page
from linkloom.sources.folders import fail_if_exists
from linkloom.sources.lines import read_lines, write_shards
from linkloom.sources.quarantine import validate_rows


def state_parse_error() -> Column:
    """Return `no_rank` or `bad_rank` if `line` has no finite decimal rank, otherwise null."""
    line = col("line")
    return when(~has_second_field(line), "no_rank").when(
        _extract_rank(line).isNull(), "bad_rank"
    )


def parse_state(lines: DataFrame) -> DataFrame:
    """Parse `line` into `page`, `rank` and `links`, dropping lines without a valid rank."""
    fields = split_fields(col("line"))
    parsed_df = lines.filter(state_parse_error().isNull()).withColumns(
        {
            "page": fields[0],
            "rank": _extract_rank(col("line")),
            "list_field": get(fields, 2),
        }
    )
    return parsed_df.withColumn("links", split_links(col("list_field"))).drop(
        "line", "list_field"
    )


def read_state(
    spark: SparkSession,
    path: str,
    *,
    strict: bool = True,
    quarantine: str | None = None
) -> DataFrame:
    """Read a state file or directory as `line_id`, `file_name`, `page`, `rank` and `links`.

    Malformed lines are written to `quarantine`, if set. In `strict` mode they fail the read.
    """
    lines = read_lines(spark, path)
    return parse_state(
        validate_rows(lines, state_parse_error(), strict=strict, quarantine=quarantine)
    )


def format_state_line(rank: Column, list_field: Column) -> Column:
    """Format `page`, the full-precision rank and the link list as a `line` column."""
    return concat_ws(FIELD_SEPARATOR, "page", rank.cast("string"), list_field).alias(
        "line"
    )


def write_state(
    state: DataFrame, path: str, *, strict: bool = True, quarantine: str | None = None
) -> None:
    """Write state to a new directory, sorted by page, so that it round-trips losslessly.

    A row is rejected if its rank is not finite, or if its page or any link is null, empty, or
    contains a tab, comma or line break.
    """
    fail_if_exists(state.sparkSession, path)
    reject_reason = (
        when(~is_writable_name(col("page")), "unwritable_name")
        .when(~forall("links", is_writable_name), "unwritable_link")
        .when(~is_finite(col("rank")), "bad_rank")
    )
    write_parsed_state(
        validate_rows(state, reject_reason, strict=strict, quarantine=quarantine), path
    )


def write_parsed_state(
    state: DataFrame, path: str, compression: str | None = None
) -> None:
    """Write state like `write_state`, but without validation, for names parsed from text."""
    line = format_state_line(col("rank"), join_links(col("links")))
    write_shards(order_by_page(state).select(line), path, compression)


def _extract_rank(line: Column) -> Column:
    # Truncate after the second field to avoid splitting a long link list just to get the rank.
    page_and_rank = substring_index(line, FIELD_SEPARATOR, 2)
    return parse_rank(substring_index(page_and_rank, FIELD_SEPARATOR, -1))
