"""Jobs that read and write text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, sort_array

from linkloom.functions.text import split_fields, split_links
from linkloom.operators.fetches import has_link_list, latest_per_page
from linkloom.operators.rank_stats import filter_finite_ranks
from linkloom.plans import rank_files as jobs
from linkloom.queries import inputs
from linkloom.scratch import scratch_folder
from linkloom.sources import adjacency, report, state
from linkloom.sources.lines import read_lines, read_shards
from linkloom.sources.quarantine import get_quarantine_path

# Compress state files, since every iteration's state repeats all link lists.
STATE_COMPRESSION = "gzip"


def rank_files_retain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank adjacency files, retaining pages without in-links. Writes 11 states and one report."""
    return _run_and_read_report(spark, data_dir, "retain")


def rank_files_prune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank adjacency files, pruning pages that receive no contributions.

    Writes report shards in lexicographic order.
    """
    return _run_and_read_report(spark, data_dir, "prune")


def build_initial_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the initial state, with one state line per adjacency line."""
    output = scratch_folder(spark, "state")
    jobs.build_state(spark, inputs.stage_adjacency_files(spark, data_dir), output)
    line = col("line")
    return (
        read_lines(spark, output)
        .select(split_fields(line)[0], line)
        .toDF("page", "state_line")
    )


def advance_saved_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance the saved state by one iteration and sort each link list for comparison."""
    source = inputs.stage_state_files(spark, data_dir)
    next_state = jobs.advance_state(spark, source, scratch_folder(spark, "state"))
    return next_state.withColumn("links", sort_array("links"))


def report_saved_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the saved state as a single report file and read it back."""
    output = scratch_folder(spark, "report")
    jobs.report_state(spark, inputs.stage_state_files(spark, data_dir), output)
    return report.read_report(spark, output).select("position", "page", "line")


def continue_saved_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranks ten iterations after the saved state. Writes every state and the report."""
    source = inputs.stage_state_files(spark, data_dir)
    output = scratch_folder(spark, "run")
    jobs.continue_run(
        spark, source, output, iterations=10, compression=STATE_COMPRESSION
    )
    return jobs.read_saved_state(spark, output, 10).select("page", "rank")


def read_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the adjacency files into a typed DataFrame."""
    source = inputs.stage_adjacency_files(spark, data_dir)
    quarantine = get_quarantine_path(source)
    rows = adjacency.read_adjacency(spark, source, strict=False, quarantine=quarantine)
    return rows.select("file_name", "page", "links")


def read_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the state files into a typed DataFrame."""
    source = inputs.stage_state_files(spark, data_dir)
    rows = state.read_state(
        spark, source, strict=False, quarantine=get_quarantine_path(source)
    )
    return rows.select("page", "rank", "links")


def write_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write published ranks and each page's latest links as state files, then read them back."""
    latest_links = latest_per_page(
        inputs.load_fetches(spark, data_dir).filter(has_link_list())
    )
    rows = filter_finite_ranks(inputs.saved_ranks(spark, data_dir))
    rows = rows.join(latest_links.select("page", "links"), "page", "left")
    output = scratch_folder(spark, "state")
    state.write_state(
        rows, output, strict=False, quarantine=get_quarantine_path(output)
    )
    return state.parse_state(read_shards(spark, output)).select(
        "page", "rank", "links", "position"
    )


def write_sharded_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the published ranks as report shards in numeric order and read them back."""
    ranks = inputs.saved_ranks(spark, data_dir)
    output = scratch_folder(spark, "report")
    report.write_report_sharded(
        ranks, output, strict=False, quarantine=get_quarantine_path(output)
    )
    return report.read_report(spark, output).select("position", "line", "shard")


def export_adjacency_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the link log as adjacency files and read them back."""
    edges = inputs.edges(spark, data_dir)
    output = scratch_folder(spark, "adjacency")
    adjacency.export_adjacency(
        edges, output, strict=False, quarantine=get_quarantine_path(output)
    )
    fields = split_fields(col("line"))
    link_count = size(split_links(fields[1])).cast("bigint").alias("link_count")
    return read_lines(spark, output).select(fields[0].alias("page"), "line", link_count)


def _run_and_read_report(
    spark: SparkSession, data_dir: str, mode: jobs.Mode
) -> DataFrame:
    source = inputs.stage_adjacency_files(spark, data_dir)
    output = scratch_folder(spark, "run")
    jobs.rank_files(spark, source, output, mode=mode, compression=STATE_COMPRESSION)
    lines = report.read_report(spark, jobs.report_folder(output))
    return lines.select("page", "rank", "position", "line")
