"""Validate text input before a run.

Both validators take `line_id`, `file_name` and `line`, and return one row per line and `finding`.
Malformed lines are copied to `quarantine`, if given, and fail validation if `strict` is set.
"""

from collections.abc import Mapping
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    col,
    exists,
    explode,
    lit,
    size,
    when,
)

from linkloom.functions.text import split_fields
from linkloom.operators.iteration import union_all
from linkloom.operators.skew import skew_lookup_join
from linkloom.scratch import materialize
from linkloom.sources.adjacency import adjacency_parse_error, parse_adjacency
from linkloom.sources.folders import fail_if_exists
from linkloom.sources.lines import read_lines
from linkloom.sources.quarantine import (
    get_quarantine_path,
    get_rejected_rows,
    validate_rows,
)
from linkloom.sources.state import parse_state, state_parse_error
from linkloom.sources.tables import write_table

# Lower bound on a rank after any iteration with the default damping factor.
MIN_RANK = 0.15


def validate_adjacency(
    lines: DataFrame, *, strict: bool = False, quarantine: str | None = None
) -> DataFrame:
    """Flag adjacency lines that are `malformed` or would silently distort the graph."""
    valid_lines = validate_rows(
        lines, adjacency_parse_error(), strict=strict, quarantine=quarantine
    )
    rows = parse_adjacency(
        valid_lines.withColumn("field_count", size(split_fields(col("line"))))
    )
    checks = {
        "extra_fields": col("field_count") > 2,
        "empty_page": col("page") == "",
        "no_links": size("links") == 0,
        "empty_link": array_contains("links", ""),
        "padded_name": _is_padded(col("page")) | exists("links", _is_padded),
    }
    rows = materialize(_apply_checks(rows, checks).drop("links"))
    return union_all(
        [
            _find_malformed_lines(lines, adjacency_parse_error()),
            _explode_failed_checks(rows),
            _find_duplicate_pages(rows),
        ]
    )


def validate_state(
    lines: DataFrame, *, strict: bool = False, quarantine: str | None = None
) -> DataFrame:
    """Flag state lines with an invalid or low rank, a duplicate page, or a missing link target."""
    rows = parse_state(
        validate_rows(lines, state_parse_error(), strict=strict, quarantine=quarantine)
    )
    rows = materialize(_apply_checks(rows, {"low_rank": col("rank") < MIN_RANK}))
    target = explode(array_distinct("links")).alias("page")
    targets = rows.select("line_id", "file_name", target)
    missing_targets = skew_lookup_join(
        targets, rows.select("page").distinct(), "page", "anti"
    )
    return union_all(
        [
            _find_malformed_lines(lines, state_parse_error()),
            _explode_failed_checks(rows),
            _find_duplicate_pages(rows),
            _to_findings(missing_targets, lit("missing_target")).distinct(),
        ]
    )


def validate_files(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    kind: Literal["adjacency", "state"] = "adjacency",
    strict: bool = False,
) -> DataFrame:
    """Validate text files and write each finding with its line to a new Parquet table."""
    fail_if_exists(spark, output)
    validator = {"adjacency": validate_adjacency, "state": validate_state}[kind]
    # Materialize to keep line ids stable; otherwise every scan of the files would reassign them.
    lines = materialize(read_lines(spark, source))
    findings = validator(lines, strict=strict, quarantine=get_quarantine_path(output))
    return write_table(findings.join(lines.drop("file_name"), "line_id"), output)


def _to_findings(df: DataFrame, finding: Column) -> DataFrame:
    return df.select("line_id", finding.alias("finding"), "file_name")


def _find_malformed_lines(lines: DataFrame, parse_error: Column) -> DataFrame:
    return _to_findings(get_rejected_rows(lines, parse_error), col("problem"))


def _apply_checks(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    failed_checks = array(
        *(when(condition, name) for name, condition in checks.items())
    )
    return df.withColumn("failed", array_compact(failed_checks))


def _explode_failed_checks(df: DataFrame) -> DataFrame:
    return _to_findings(df, explode("failed"))


def _find_duplicate_pages(df: DataFrame) -> DataFrame:
    df = df.select("line_id", "file_name", "page")
    duplicates = df.groupBy("page").count().filter(col("count") > 1)
    return _to_findings(
        skew_lookup_join(df, duplicates, "page", "semi"), lit("repeated_page")
    )


def _is_padded(name: Column) -> Column:
    return name.startswith(" ") | name.endswith(" ")
