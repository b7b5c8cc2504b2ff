"""Link analysis on Spark: PageRank, its text formats, and web crawl processing jobs."""

from linkloom.operators.pagerank import (
    pagerank_prune,
    pagerank_retain,
    rank_edges,
    rank_history,
)
from linkloom.operators.report import rank_report
from linkloom.operators.state import from_edges, rank_step, to_edges
from linkloom.plans.rank_files import continue_run, rank_files, resume_run
from linkloom.session import build_session
from linkloom.sources.adjacency import export_adjacency, read_adjacency
from linkloom.sources.quarantine import MalformedInputError
from linkloom.sources.report import (
    read_report,
    write_report_sharded,
    write_report_single,
)
from linkloom.sources.state import read_state, write_state

__all__ = [
    "MalformedInputError",
    "build_session",
    "continue_run",
    "export_adjacency",
    "from_edges",
    "pagerank_prune",
    "pagerank_retain",
    "rank_edges",
    "rank_files",
    "rank_history",
    "rank_report",
    "rank_step",
    "read_adjacency",
    "read_report",
    "read_state",
    "resume_run",
    "to_edges",
    "write_report_sharded",
    "write_report_single",
    "write_state",
]
