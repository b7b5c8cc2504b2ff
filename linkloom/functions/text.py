"""Helpers for the line-based formats: tab-separated fields and comma-separated link lists.

Values are not quoted, escaped or trimmed. Trailing empty strings in a line or list are ignored;
all others are preserved.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_size,
    lit,
    rtrim,
    split,
    when,
)

FIELD_SEPARATOR = "\t"
LINK_SEPARATOR = ","

# An empty list field is preserved only if a field follows it; readers ignore this placeholder.
_EMPTY_FIELD = FIELD_SEPARATOR + "-"


def split_fields(line: Column) -> Column:
    """Split a line into fields. A blank line has one empty field."""
    return split(_strip_trailing(line, FIELD_SEPARATOR), FIELD_SEPARATOR)


def has_second_field(line: Column) -> Column:
    """Check whether a line has another field after the page name."""
    return _strip_trailing(line, FIELD_SEPARATOR).contains(FIELD_SEPARATOR)


def split_links(field: Column) -> Column:
    """Split a list field into links: `B,C,` has two, `B,,C` three, `,` none, `` one empty link."""
    stripped = _strip_trailing(field, LINK_SEPARATOR)
    only_separators = (stripped == "") & (field != "")
    return when(only_separators, array()).otherwise(split(stripped, LINK_SEPARATOR))


def join_links(links: Column) -> Column:
    """Serialize an array of links as a list field. A null array returns null.

    A list containing only empty names is written as a single empty link, since the format cannot
    represent more. Its rank contribution is unchanged.
    """
    return (
        when(array_size(links) == 0, LINK_SEPARATOR)
        .when(array_max(links) == "", _EMPTY_FIELD)
        .otherwise(array_join(links, LINK_SEPARATOR))
    )


def is_writable_name(name: Column) -> Column:
    """Check whether a page name round-trips at any position in a line. Never returns null."""
    return name.isNotNull() & (name != "") & ~name.rlike(r"[\t,\r\n]")


def has_line_break(text: Column) -> Column:
    """Check whether text contains a newline or carriage return."""
    return text.contains("\n") | text.contains("\r")


def _strip_trailing(text: Column, separator: str) -> Column:
    # rtrim scans the whole string, so skip it for the many values that need no trimming.
    return when(text.endswith(separator), rtrim(text, lit(separator))).otherwise(text)
