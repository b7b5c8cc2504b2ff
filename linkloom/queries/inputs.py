"""Load the crawl tables with the schemas that the operators expect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linkloom.operators import reviews
from linkloom.scratch import scratch_folder
from linkloom.sources.adjacency import parse_adjacency
from linkloom.sources.lines import write_line_files
from linkloom.sources.state import parse_state
from linkloom.sources.tables import load_table


def edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log of observed links."""
    return load_table(spark, data_dir, "link_edges")


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the page catalog."""
    return load_table(spark, data_dir, "page_catalog")


def load_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the re-fetch log."""
    return load_table(spark, data_dir, "page_fetches")


def load_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest spam verdict for each reviewed page."""
    return reviews.get_latest_verdicts(load_table(spark, data_dir, "page_reviews"))


def saved_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the published ranks as `page` and `rank`."""
    saved_ranks = load_table(spark, data_dir, "saved_ranks")
    return saved_ranks.select("page", col("rank_value").alias("rank"))


def adjacency(
    spark: SparkSession, data_dir: str, *, empty_field_is_link: bool = True
) -> DataFrame:
    """Load and parse the crawl's adjacency lines."""
    lines = load_table(spark, data_dir, "adjacency_lines")
    return parse_adjacency(lines, empty_field_is_link=empty_field_is_link)


def load_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and parse the saved state lines."""
    return parse_state(load_table(spark, data_dir, "state_lines"))


def stage_adjacency_files(spark: SparkSession, data_dir: str) -> str:
    """Stage the adjacency lines as text files in a new directory and return its path."""
    return _stage_text_files(spark, data_dir, "adjacency_lines")


def stage_state_files(spark: SparkSession, data_dir: str) -> str:
    """Stage the saved state lines as text files in a new directory and return its path."""
    return _stage_text_files(spark, data_dir, "state_lines")


def _stage_text_files(spark: SparkSession, data_dir: str, table_name: str) -> str:
    staging_dir = scratch_folder(spark, table_name)
    write_line_files(load_table(spark, data_dir, table_name), staging_dir)
    return staging_dir
