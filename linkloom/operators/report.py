"""Sort ranks and format them as `(page,rank)` lines. Ties are broken by page."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, desc, lit

from linkloom.functions.numbers import Rounding, format_rank

ReportOrder = Literal["numeric", "text"]


def order_by_page(state: DataFrame) -> DataFrame:
    """Sort by the page's UTF-8 bytes."""
    return state.orderBy(*_page_sort_keys(state))


def order_by_rank(ranks: DataFrame) -> DataFrame:
    """Sort by descending rank."""
    return ranks.orderBy(desc("rank"), *_page_sort_keys(ranks))


def order_by_rank_text(ranks: DataFrame) -> DataFrame:
    """Add `rank_text`, rounded half-up, and sort by it as text, descending: 9.2 precedes 26.9."""
    return format_ranks(ranks, "half_up").orderBy(
        desc("rank_text"), *_page_sort_keys(ranks)
    )


def format_ranks(
    ranks: DataFrame, rounding: Rounding = "half_even", output_col: str = "rank_text"
) -> DataFrame:
    """Add the rank as a string with ten decimal places."""
    return ranks.withColumn(output_col, format_rank(col("rank"), rounding))


def format_report_lines(formatted_ranks: DataFrame) -> DataFrame:
    """Build one `line` per row from `page` and `rank_text`, without spaces or escaping."""
    line = concat(lit("("), "page", lit(","), "rank_text", lit(")"))
    return formatted_ranks.select(line.alias("line"))


def rank_report(ranks: DataFrame, order: ReportOrder = "numeric") -> DataFrame:
    """Return the sorted report lines. `numeric` order rounds half-even; `text` rounds half-up."""
    ranks = ranks.select("rank", *_page_sort_keys(ranks))
    if order == "numeric":
        return format_report_lines(format_ranks(order_by_rank(ranks)))
    if order == "text":
        return format_report_lines(order_by_rank_text(ranks))
    raise ValueError(f"Unknown report order {order!r}")


def _page_sort_keys(df: DataFrame) -> list[str]:
    # Rows read from text have a line id, which lets a sort split one page's rows across partitions.
    return ["page", "line_id"] if "line_id" in df.columns else ["page"]
