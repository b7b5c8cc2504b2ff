"""PageRank jobs that read and write text files, either end to end or one stage at a time.

A `prune` run writes only a sharded `FinalRank` to its output directory. A `retain` run writes:

    Data0 ... Data10    the initial state and the state after each iteration, sorted by page
    FinalRank           the report

Each state is fully written before the next is computed, so a failure loses at most one iteration.

Every state includes all link lists, so a `compression` codec such as `gzip` saves a lot of space.
All jobs read compressed states transparently. Reports are never compressed.

Every job copies malformed lines to the Parquet table `<output>_quarantine` and continues, or fails
on them if `strict` is set. All jobs except `resume_run` fail if the output directory exists.
"""

from collections.abc import Callable
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from linkloom.operators.graph import open_graph
from linkloom.operators.iteration import check_iterations
from linkloom.operators.pagerank import pagerank_prune
from linkloom.operators.report import order_by_page
from linkloom.operators.state import (
    init_ranks,
    aggregate_page_degrees,
    merge_adjacency_lists,
    rank_step,
    to_edges,
)
from linkloom.operators.walks import (
    DAMPING,
    INITIAL_RANK,
    ITERATIONS,
    RankConfig,
    PageRankRunner,
    validate_damping,
)
from linkloom.plans.state_layout import StateLayout
from linkloom.scratch import checkpoint, temporary_tables
from linkloom.sources.adjacency import (
    adjacency_parse_error,
    read_adjacency,
    split_adjacency,
)
from linkloom.sources.folders import (
    is_complete,
    list_names,
    make_folder,
    fail_if_exists,
    write_once,
)
from linkloom.sources.lines import read_lines, write_shards
from linkloom.sources.quarantine import get_quarantine_path, validate_rows
from linkloom.sources.report import write_report_sharded, write_report_single
from linkloom.sources.state import read_state, format_state_line, write_parsed_state

Mode = Literal["retain", "prune"]

# Hook that takes an iteration number and its lazy ranks, and returns them with checks or metrics.
Guard = Callable[[int, DataFrame], DataFrame]


def state_folder(output: str, step: int) -> str:
    """Return the path of a run's state after `step` iterations."""
    return f"{output}/Data{step}"


def report_folder(output: str) -> str:
    """Return the path of a run's report."""
    return f"{output}/FinalRank"


def rank_files(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    mode: Mode = "retain",
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    strict: bool = False,
    compression: str | None = None,
) -> None:
    """Run PageRank on adjacency files and write the report, plus every state in `retain` mode."""
    fail_if_exists(spark, output)
    if mode == "retain":
        options = {"iterations": iterations, "damping": damping, "strict": strict}
        resume_run(spark, source, output, compression=compression, **options)
    elif mode == "prune":
        adjacency = read_adjacency(
            spark, source, strict=strict, quarantine=get_quarantine_path(output)
        )
        with temporary_tables(spark):
            ranks = pagerank_prune(adjacency, iterations, damping)
            write_report_sharded(ranks, report_folder(output), "text")
    else:
        raise ValueError(f"Unknown mode {mode!r}")


def resume_run(
    spark: SparkSession,
    source: str | None,
    output: str,
    *,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    strict: bool = False,
    guard: Guard | None = None,
    compression: str | None = None,
) -> int | None:
    """Resume an interrupted `retain` run, given the same arguments. A completed run is unchanged.

    `source` is read only if no state exists yet. `Data0` may also come from `build_state`.
    Returns the last completed iteration found, or None if the run started from scratch.
    """
    check_iterations(iterations)
    validate_damping(damping)
    last_step = last_complete_step(spark, output, iterations)
    if last_step != iterations:
        # Any existing report is from a run with fewer iterations; don't mistake it for this run's.
        fail_if_exists(spark, report_folder(output))
    if last_step is None:
        state = _write_initial_state(spark, source, output, strict, compression)
    else:
        state = read_saved_state(spark, output, last_step)
    if last_step == 0:
        # `build_state` does not merge multiple lines for the same page, so merge them here.
        state = init_ranks(merge_adjacency_lists(state))
    _finish_run(
        state,
        output,
        range((last_step or 0) + 1, iterations + 1),
        damping,
        guard,
        compression,
    )
    return last_step


def last_complete_step(spark: SparkSession, output: str, iterations: int) -> int | None:
    """Return the latest iteration up to `iterations` whose state was fully written, or None."""
    steps = range(iterations, -1, -1)
    return next(
        (step for step in steps if is_complete(spark, state_folder(output, step))), None
    )


def continue_run(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    strict: bool = False,
    compression: str | None = None,
) -> None:
    """Run additional iterations from any saved state, writing `Data1` onwards and the report."""
    check_iterations(iterations)
    fail_if_exists(spark, output)
    state = read_state(
        spark, source, strict=strict, quarantine=get_quarantine_path(output)
    )
    # The source may have duplicate pages, each with its own rank. The first iteration merges them.
    write_parsed_state(rank_step(state, damping), state_folder(output, 1), compression)
    first_state = read_saved_state(spark, output, 1)
    _finish_run(
        first_state, output, range(2, iterations + 1), damping, compression=compression
    )


def build_state(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    strict: bool = False,
    compression: str | None = None,
) -> None:
    """Convert each adjacency line to a state line with rank 1.0, keeping its link list verbatim."""
    fail_if_exists(spark, output)
    lines = read_lines(spark, source)
    lines = validate_rows(
        lines,
        adjacency_parse_error(),
        strict=strict,
        quarantine=get_quarantine_path(output),
    )
    state = order_by_page(split_adjacency(lines))
    state_line = format_state_line(lit(INITIAL_RANK), col("list_field"))
    write_shards(state.select(state_line), output, compression)


def advance_state(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    damping: float = DAMPING,
    strict: bool = False,
) -> DataFrame:
    """Run one iteration from a saved state, then write and return the new state."""
    fail_if_exists(spark, output)
    state = read_state(
        spark, source, strict=strict, quarantine=get_quarantine_path(output)
    )
    state = checkpoint(rank_step(state, damping))
    write_parsed_state(state, output)
    return state


def report_state(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    sharded: bool = False,
    strict: bool = False,
) -> None:
    """Write a report of a saved state, sorted by descending rank, as one file or in shards."""
    fail_if_exists(spark, output)
    state = read_state(
        spark, source, strict=strict, quarantine=get_quarantine_path(output)
    )
    _write_report(state, output, sharded)


def read_saved_state(spark: SparkSession, output: str, step: int) -> DataFrame:
    """Read a run's saved state, skipping the malformed-line check since the run wrote it."""
    return read_state(spark, state_folder(output, step), strict=False)


def _ensure_consistent_damping(
    spark: SparkSession, output: str, damping: float
) -> None:
    """Record the damping factor in a marker directory and reject restarts with a different one."""
    prefix = "_damping-"
    names = list_names(spark, output)
    recorded = {name.removeprefix(prefix) for name in names if name.startswith(prefix)}
    if conflicting := recorded - {str(float(damping))}:
        raise ValueError(
            f"The run in {output} was started with damping {conflicting.pop()}"
        )
    make_folder(spark, f"{output}/{prefix}{float(damping)}")


def _write_initial_state(
    spark: SparkSession,
    source: str | None,
    output: str,
    strict: bool,
    compression: str | None,
) -> DataFrame:
    if source is None:
        raise ValueError(
            f"{output} has no complete state, and there is no source to start from"
        )
    quarantine_path = get_quarantine_path(output)
    adjacency = read_adjacency(
        spark,
        source,
        strict=strict,
        quarantine=quarantine_path,
        empty_field_is_link=False,
    )
    # Range partitioning lets one shuffle serve both the per-page merge and the sort by page.
    initial_state = init_ranks(
        merge_adjacency_lists(
            adjacency.select("page", "links").repartitionByRange("page")
        )
    )
    write_fn = partial(write_parsed_state, initial_state, compression=compression)
    write_once(spark, state_folder(output, 0), write_fn)
    return read_saved_state(spark, output, 0)


def _finish_run(
    state: DataFrame,
    output: str,
    steps: range,
    damping: float,
    guard: Guard | None = None,
    compression: str | None = None,
) -> None:
    """Run and save the remaining iterations, then write the report. Expects one row per page."""
    spark = state.sparkSession
    _ensure_consistent_damping(spark, output, damping)
    if not steps:
        write_once(spark, report_folder(output), partial(_write_report, state))
        return

    state = checkpoint(state.select("page", "rank", "links"))
    configs = {"rank": RankConfig(damping, col("start"))}
    pages = aggregate_page_degrees(state, start=col("rank"))
    with temporary_tables(spark), open_graph(to_edges(state), pages) as graph:
        runner = PageRankRunner(graph)
        layout = StateLayout(graph, state)
        ranks = runner.start(configs)
        for step in steps:
            ranks = runner.advance(ranks, configs)
            ranks = checkpoint(guard(step, ranks) if guard else ranks)
            write_fn = partial(layout.write, ranks, compression=compression)
            write_once(spark, state_folder(output, step), write_fn)
        write_fn = partial(write_report_single, graph.named(ranks), strict=False)
        write_once(spark, report_folder(output), write_fn)


def _write_report(state: DataFrame, output: str, sharded: bool = False) -> None:
    # A sort scans its input twice, so drop the large text columns and checkpoint first.
    ranks = checkpoint(state.select("line_id", "page", "rank"))
    write_fn = write_report_sharded if sharded else write_report_single
    write_fn(ranks, output, strict=False)
