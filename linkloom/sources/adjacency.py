"""Adjacency list format: one `page<TAB>target,...` line per page. Extra fields are ignored."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, get, lit, nullif, when

from linkloom.functions.text import (
    FIELD_SEPARATOR,
    has_second_field,
    is_writable_name,
    join_links,
    split_fields,
    split_links,
)
from linkloom.operators.state import from_edges
from linkloom.sources.folders import fail_if_exists
from linkloom.sources.lines import read_lines, write_shards
from linkloom.sources.quarantine import validate_rows


def adjacency_parse_error() -> Column:
    """Return `malformed` if `line` is blank or has nothing after the page, otherwise null."""
    return when(~has_second_field(col("line")), "malformed")


def split_adjacency(lines: DataFrame) -> DataFrame:
    """Replace `line` with `page` and the unparsed `list_field`, dropping malformed lines."""
    fields = split_fields(col("line"))
    valid_lines = lines.filter(has_second_field(col("line")))
    return valid_lines.withColumns(
        {"page": fields[0], "list_field": get(fields, 1)}
    ).drop("line")


def parse_adjacency(lines: DataFrame, *, empty_field_is_link: bool = True) -> DataFrame:
    """Parse `line` into `page` and `links`, dropping malformed lines.

    An empty list field, as in `A<TAB><TAB>x`, is parsed as a link to a page with an empty name.
    With `empty_field_is_link=False`, as in the `retain` jobs, it is parsed as a null list.
    """
    field = col("list_field")
    links = split_links(field if empty_field_is_link else nullif(field, lit("")))
    return split_adjacency(lines).withColumn("links", links).drop("list_field")


def read_adjacency(
    spark: SparkSession,
    path: str,
    *,
    strict: bool = True,
    quarantine: str | None = None,
    empty_field_is_link: bool = True,
) -> DataFrame:
    """Read an adjacency file or directory as `line_id`, `file_name`, `page` and `links`.

    Malformed lines are written to `quarantine`, if set. In `strict` mode they fail the read.
    """
    lines = read_lines(spark, path)
    lines = validate_rows(
        lines, adjacency_parse_error(), strict=strict, quarantine=quarantine
    )
    return parse_adjacency(lines, empty_field_is_link=empty_field_is_link)


def export_adjacency(
    edges: DataFrame, path: str, *, strict: bool = True, quarantine: str | None = None
) -> None:
    """Write edges to a new directory, one line per source with its targets sorted by name.

    An edge is rejected if either endpoint is null, empty, or contains a tab, comma or line break.
    """
    fail_if_exists(edges.sparkSession, path)
    is_writable = is_writable_name(col("src")) & is_writable_name(col("dst"))
    reject_reason = when(~is_writable, "unwritable_name")
    edges = validate_rows(edges, reject_reason, strict=strict, quarantine=quarantine)
    line = concat_ws(FIELD_SEPARATOR, "page", join_links(col("links")))
    write_shards(from_edges(edges).select(line.alias("line")), path)
