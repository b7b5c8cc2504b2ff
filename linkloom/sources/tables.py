"""Schemas and I/O for the crawl's Parquet tables, stored as `<base_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from linkloom.sources.folders import writer_with_success_marker

_LINES_SCHEMA = "line_id BIGINT, file_name STRING, line STRING"

SCHEMAS = {
    "adjacency_lines": _LINES_SCHEMA,
    "state_lines": _LINES_SCHEMA,
    "link_edges": (
        "src STRING, dst STRING, weight DOUBLE, nofollow BOOLEAN,"
        " seen_at TIMESTAMP, received_at TIMESTAMP"
    ),
    "page_fetches": (
        "fetch_id BIGINT, page STRING, outcome STRING, links ARRAY<STRING>,"
        " fetched_at TIMESTAMP, received_at TIMESTAMP"
    ),
    "saved_ranks": "page STRING, rank_value DOUBLE, ranked_on DATE",
    "page_catalog": (
        "page STRING, site STRING, topic STRING, first_seen TIMESTAMP, redirect_to STRING"
    ),
    "page_reviews": "review_id BIGINT, page STRING, is_spam BOOLEAN, reviewed_at TIMESTAMP",
    "start_pages": "topic STRING, page STRING",
}


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a table, inferring the schema from its files if it is not listed in `SCHEMAS`."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{base_dir}/{name}.parquet")


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write a DataFrame to a new Parquet directory and return the stored table."""
    writer_with_success_marker(df).parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
