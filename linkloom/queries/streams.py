"""Queries that replay a table through a streaming job in batches and return the final result."""

from pyspark.sql import DataFrame, SparkSession

from linkloom.queries import inputs
from linkloom.scratch import scratch_folder
from linkloom.sources.tables import load_table
from linkloom.streaming.fetches import CurrentLinks, LinkChanges
from linkloom.streaming.files import AdjacencyIngest
from linkloom.streaming.job import StreamJob
from linkloom.streaming.links import HourlySiteLinks, InDegrees, LinkBursts, RankRefresh
from linkloom.streaming.replay import replay_files, replay_rows


def stream_ingest_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest crawl files as they arrive and return per-file counts."""
    job = AdjacencyIngest(spark, scratch_folder(spark, "ingest"))
    lines = load_table(spark, data_dir, "adjacency_lines")
    replay_files(lines, job, scratch_folder(spark, "inbox"))
    return job.read()


def stream_current_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's current link list from the fetch stream."""
    job = CurrentLinks(spark, scratch_folder(spark, "current-links"))
    return _run_and_read_result(job, inputs.load_fetches(spark, data_dir))


def stream_link_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the links added and removed in each fetch."""
    job = LinkChanges(spark, scratch_folder(spark, "link-changes"))
    return _run_and_read_result(job, inputs.load_fetches(spark, data_dir))


def stream_in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running in-degree of each page."""
    job = InDegrees(spark, scratch_folder(spark, "in-degrees"))
    return _run_and_read_result(job, inputs.edges(spark, data_dir))


def stream_hourly_site_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count in-links per site and hour, dropping events that arrive more than a day late."""
    job = HourlySiteLinks(
        spark, scratch_folder(spark, "hourly"), inputs.catalog(spark, data_dir)
    )
    return _run_and_read_result(job, inputs.edges(spark, data_dir))


def stream_link_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for daily spikes in the number of pages linking to a target."""
    job = LinkBursts(spark, scratch_folder(spark, "bursts"))
    return _run_and_read_result(job, inputs.edges(spark, data_dir))


def stream_rank_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh ranks from the link stream and return the latest published ranking."""
    job = RankRefresh(spark, scratch_folder(spark, "rank-refresh"))
    return _run_and_read_result(job, inputs.edges(spark, data_dir))


def _run_and_read_result(job: StreamJob, rows: DataFrame) -> DataFrame:
    replay_rows(rows, job, scratch_folder(job.spark, "inbox"))
    return job.read()
