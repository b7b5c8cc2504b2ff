"""Queries that run individual PageRank iteration and report operators over a full table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sort_array

from linkloom.operators import report, state
from linkloom.operators.ordering import number_sorted
from linkloom.operators.rank_stats import filter_finite_ranks
from linkloom.queries import inputs


def init_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the initial rank to every adjacency row in the crawl."""
    initial_state = state.init_ranks(inputs.adjacency(spark, data_dir))
    return initial_state.select("line_id", "page", "rank", "links")


def linking_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved state rows with a non-null link list."""
    rows_with_link_list = state.filter_rows_with_link_list(
        inputs.load_state(spark, data_dir)
    )
    return rows_with_link_list.select("line_id", "page", "rank", "links")


def adjacency_to_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the crawl's adjacency lists into one row per edge."""
    return state.to_edges(inputs.adjacency(spark, data_dir).drop("file_name"))


def out_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the out-links of each crawled page."""
    return state.out_degree(inputs.adjacency(spark, data_dir))


def link_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank contribution of each link in the saved state."""
    contributions = state.compute_contributions(inputs.load_state(spark, data_dir))
    return contributions.select("line_id", "link_index", "src", "dst", "share")


def sum_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the saved state's rank contributions by target page."""
    return state.sum_contributions(link_contributions(spark, data_dir))


def apply_damping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each target's rank by applying damping to its summed contributions."""
    return state.apply_damping(sum_contributions(spark, data_dir))


def attach_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the saved state's totals to the newer crawl's link lists, sorted for comparison."""
    totals = sum_contributions(spark, data_dir)
    adjacency = inputs.adjacency(spark, data_dir)
    return state.attach_links(totals, adjacency).withColumn(
        "links", sort_array("links")
    )


def rank_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawl's state after one iteration, with link lists sorted for comparison."""
    next_state = state.rank_step(init_ranks(spark, data_dir))
    return next_state.withColumn("links", sort_array("links"))


def join_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the crawl's adjacency rows to the published ranks on page."""
    adjacency = inputs.adjacency(spark, data_dir).drop("file_name")
    joined = state.join_ranks(adjacency, inputs.saved_ranks(spark, data_dir))
    return joined.select("line_id", "page", "rank", "links")


def order_by_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved state row's position when sorted by page."""
    rows = inputs.load_state(spark, data_dir).select("line_id", "page", "rank")
    return number_sorted(report.order_by_page(rows))


def order_by_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's position when published ranks are sorted numerically."""
    return number_sorted(report.order_by_rank(_ranks(spark, data_dir)))


def order_by_rank_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's position when published ranks are sorted lexicographically."""
    return number_sorted(
        report.order_by_rank_text(_ranks(spark, data_dir)).drop("rank")
    )


def compare_report_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's numeric and lexicographic sort positions to show where they differ."""
    numeric_order = order_by_rank(spark, data_dir).withColumnRenamed(
        "position", "numeric_position"
    )
    text_order = order_by_rank_text(spark, data_dir).withColumnRenamed(
        "position", "text_position"
    )
    joined = numeric_order.join(text_order, "page")
    return joined.select("page", "rank_text", "numeric_position", "text_position")


def format_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format published ranks to ten decimal places with both half-even and half-up rounding."""
    ranks = report.format_ranks(_ranks(spark, data_dir), "half_even", "half_even_text")
    return report.format_ranks(ranks, "half_up", "half_up_text").drop("rank")


def report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format published ranks as unsorted report lines."""
    return report.format_report_lines(report.format_ranks(_ranks(spark, data_dir)))


def rank_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return numbered report lines for the saved state without writing the report."""
    return number_sorted(report.rank_report(inputs.load_state(spark, data_dir)))


def _ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_finite_ranks(inputs.saved_ranks(spark, data_dir))
