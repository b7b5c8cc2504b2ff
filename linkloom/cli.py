"""Rank pages by their links. Spark takes its cluster settings from spark-submit as usual."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators.walks import DAMPING, INITIAL_RANK, ITERATIONS
from linkloom.plans import rank_files, rank_tables, validation
from linkloom.queries import (
    crawl,
    files,
    insights,
    models,
    ranking,
    steps,
    streams,
    structure,
)
from linkloom.session import build_session
from linkloom.sources.adjacency import export_adjacency
from linkloom.sources.folders import fail_if_exists
from linkloom.sources.lines import read_lines_stream
from linkloom.sources.quarantine import get_quarantine_path
from linkloom.sources.tables import SCHEMAS, write_table
from linkloom.streaming.fetches import CurrentLinks, LinkChanges
from linkloom.streaming.files import AdjacencyIngest
from linkloom.streaming.links import HourlySiteLinks, InDegrees, LinkBursts, RankRefresh

QUERIES = {
    name: query
    for module in (files, steps, ranking, insights, crawl, structure, streams, models)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

# Maps each streaming job to its class and source table (None for adjacency text input).
_STREAMS = {
    "adjacency": (AdjacencyIngest, None),
    "current-links": (CurrentLinks, "page_fetches"),
    "link-changes": (LinkChanges, "page_fetches"),
    "in-degrees": (InDegrees, "link_edges"),
    "hourly-site-links": (HourlySiteLinks, "link_edges"),
    "bursts": (LinkBursts, "link_edges"),
    "ranks": (RankRefresh, "link_edges"),
}

_OPTIONS = {
    "mode": {
        "choices": ["retain", "prune"],
        "default": "retain",
        "help": "keep or drop the pages that receive nothing",
    },
    "iterations": {"type": int, "default": ITERATIONS, "help": "number of rank steps"},
    "damping": {
        "type": float,
        "default": DAMPING,
        "help": "chance of following a link",
    },
    "initial": {
        "type": float,
        "default": INITIAL_RANK,
        "help": "starting rank of every page",
    },
    "src": {"default": "src", "help": "column of the linking page"},
    "dst": {"default": "dst", "help": "column of the target"},
    "format": {
        "dest": "table_format",
        "choices": ["parquet", "orc", "json", "csv"],
        "default": "parquet",
        "help": "format of the table; CSV needs a header",
    },
    "compression": {
        "choices": ["gzip", "bzip2"],
        "help": "compress the text of saved states",
    },
    "sharded": {
        "action": "store_true",
        "help": "write many ordered files in place of one",
    },
    "kind": {
        "choices": ["adjacency", "state"],
        "default": "adjacency",
        "help": "the text format",
    },
    "strict": {
        "action": "store_true",
        "help": "fail on unusable input; do not just set it aside",
    },
    "name": {
        "choices": QUERIES,
        "required": True,
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "keep": {"choices": _STREAMS, "required": True, "help": "what to keep current"},
    "every": {
        "help": "keep running at an interval like '1 minute'; otherwise stop when caught up"
    },
    "catalog": {"help": "Parquet table of pages and their sites"},
}


def _read_table(spark: SparkSession, source: str, table_format: str) -> DataFrame:
    return spark.read.load(source, table_format, header=True)


def _rank_table(
    spark: SparkSession, source: str, output: str, table_format: str, **options
) -> None:
    """Run PageRank on an edge table and write the ranks as a Parquet table."""
    rank_tables.rank_table(_read_table(spark, source, table_format), output, **options)


def _export(
    spark: SparkSession,
    source: str,
    output: str,
    table_format: str,
    src: str,
    dst: str,
    **options,
) -> None:
    """Export an edge table as adjacency files."""
    table = _read_table(spark, source, table_format)
    edges = table.select(table[src].cast("string"), table[dst].cast("string")).toDF(
        "src", "dst"
    )
    export_adjacency(edges, output, quarantine=get_quarantine_path(output), **options)


def _query(spark: SparkSession, source: str, output: str, name: str) -> None:
    """Run a built-in query over a folder of crawl tables, and write a Parquet table."""
    fail_if_exists(spark, output)
    write_table(QUERIES[name](spark, source), output)


def _stream(
    spark: SparkSession,
    source: str,
    output: str,
    keep: str,
    every: str | None,
    catalog: str | None,
) -> None:
    """Incrementally update tables from files arriving in a folder. Rerun to resume."""
    job_class, table_name = _STREAMS[keep]
    if job_class is not HourlySiteLinks:
        job = job_class(spark, output)
    elif catalog:
        job = HourlySiteLinks(spark, output, spark.read.parquet(catalog))
    else:
        raise ValueError(f"{keep} needs --catalog")
    if table_name is None:
        stream = read_lines_stream(spark, source)
    else:
        stream = spark.readStream.schema(SCHEMAS[table_name]).parquet(source)
    job.start(stream, every).awaitTermination()


_COMMANDS: dict[str, tuple[Callable[..., object], str]] = {
    "run": (rank_files.rank_files, "mode iterations damping strict compression"),
    "resume": (rank_files.resume_run, "iterations damping strict compression"),
    "continue": (rank_files.continue_run, "iterations damping strict compression"),
    "build": (rank_files.build_state, "strict compression"),
    "step": (rank_files.advance_state, "damping strict"),
    "report": (rank_files.report_state, "sharded strict"),
    "validate": (validation.validate_files, "kind strict"),
    "rank-table": (_rank_table, "format src dst iterations damping initial strict"),
    "export": (_export, "format src dst strict"),
    "query": (_query, "name"),
    "stream": (_stream, "keep every catalog"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the parser with one subcommand per job, each taking a source and an output."""
    parser = argparse.ArgumentParser(prog="linkloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    for name, (job, options) in _COMMANDS.items():
        summary = (job.__doc__ or name).splitlines()[0]
        command = commands.add_parser(
            name,
            help=summary,
            description=summary,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        command.set_defaults(job=job)
        command.add_argument("source", help="file or folder to read")
        command.add_argument("output", help="folder to write")
        for option in options.split():
            command.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    arguments = vars(build_parser().parse_args(argv))
    job = arguments.pop("job")
    try:
        job(build_session(), **arguments)
    except (FileExistsError, ValueError) as error:
        print(f"linkloom: {error}", file=sys.stderr)
        return 1
    return 0
