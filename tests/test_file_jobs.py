"""End-to-end tests for the text file jobs, mostly run through the CLI."""

from pathlib import Path

import pytest
from pyspark.sql.functions import assert_true, lit

from linkloom import MalformedInputError, rank_files, resume_run, write_report_single
from linkloom.cli import main
from linkloom.plans import rank_files as jobs
from linkloom.plans.validation import validate_adjacency, validate_state
from linkloom.queries import files, files_sql, ranking_sql
from linkloom.sources import folders
from linkloom.sources.lines import read_lines, write_line_files
from linkloom.sources.tables import SCHEMAS
from linkloom.streaming.files import AdjacencyIngest
from tests.brute_force import compute_ranks
from tests.comparison import assert_matches_sql, sql_rows
from tests.helpers import (
    collect_by_page,
    get_file_mtimes,
    read_part_lines,
    part_files,
    collect_rows,
    table,
    write_lines,
)

LINES = ["E\tF", "A\tC,B", "B\tC,D", "C\tA", "F\tA"]
EDGES = [(line[0], dst) for line in LINES for dst in line[2:].split(",")]


@pytest.fixture
def source(tmp_path: Path) -> str:
    return write_lines(tmp_path / "crawl.txt", [*LINES, "made-up broken line"])


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr("linkloom.cli.build_session", lambda: spark)
    return lambda *args: main([str(arg) for arg in args])


def saved_ranks(state_dir: Path) -> dict[str, float]:
    return {
        line.split("\t")[0]: float(line.split("\t")[1])
        for line in read_part_lines(state_dir)
    }


def test_retain_mode_writes_every_state_and_single_report(spark, run, source, tmp_path):
    output = tmp_path / "out"
    assert run("run", source, output) == 0

    assert read_part_lines(output / "Data0") == sorted(
        line.replace("\t", "\t1.0\t") for line in LINES
    )
    for step in range(1, 11):
        assert saved_ranks(output / f"Data{step}") == pytest.approx(
            compute_ranks(EDGES, step)
        )
    adjacency_lists = [
        line.split("\t")[2:] for line in read_part_lines(output / "Data10")
    ]
    assert adjacency_lists == [["C,B"], ["C,D"], ["A"], [], ["F"], ["A"]]
    assert len(part_files(output / "FinalRank")) == 1
    assert read_part_lines(output / "FinalRank") == [
        "(A,1.2192609746)",
        "(C,0.9666113562)",
        "(B,0.6760301287)",
        "(D,0.4405812274)",
        "(F,0.2775000000)",
        "(E,0.1500000000)",
    ]
    quarantined = spark.read.parquet(f"{output}_quarantine").select("file_name", "line")
    assert collect_rows(quarantined) == [("crawl.txt", "made-up broken line")]


def test_prune_mode_outputs_only_report(run, source, tmp_path):
    output = tmp_path / "out"
    assert run("run", source, output, "--mode", "prune", "--iterations", 2) == 0
    assert [path.name for path in output.iterdir()] == ["FinalRank"]
    expected = [
        "(A,1.8500000000)",
        "(C,1.1806250000)",
        "(B,0.9362500000)",
        "(D,0.3943750000)",
    ]
    assert read_part_lines(output / "FinalRank") == expected


def test_chained_stages_match_full_run(run, source, tmp_path):
    assert run("build", source, tmp_path / "zero") == 0
    assert run("step", tmp_path / "zero", tmp_path / "one", "--strict") == 0
    assert run("continue", tmp_path / "one", tmp_path / "more", "--iterations", 3) == 0
    assert (
        run("report", tmp_path / "more" / "Data3", tmp_path / "report", "--sharded")
        == 0
    )
    assert saved_ranks(tmp_path / "more" / "Data3") == pytest.approx(
        compute_ranks(EDGES, 4)
    )
    assert read_part_lines(tmp_path / "report") == read_part_lines(
        tmp_path / "more" / "FinalRank"
    )


def test_saved_state_preserves_links_to_empty_page_name(run, tmp_path):
    source = write_lines(tmp_path / "state.txt", ["A\t1\t\tx", "B\t2\tA", "B\t2\t\tx"])
    run("step", source, tmp_path / "one")
    run("step", tmp_path / "one", tmp_path / "two", "--strict")
    expected = {"": 0.15 + 0.85 * (1.85 + 0.075), "A": 0.15 + 0.85 * 0.075, "B": 0.15}
    assert saved_ranks(tmp_path / "two") == pytest.approx(expected)


@pytest.mark.parametrize(
    "command", ["run", "continue", "build", "step", "report", "validate"]
)
def test_jobs_fail_before_writing_output(run, source, tmp_path, capsys, command):
    assert run(command, source, tmp_path) == 1
    assert "already exists" in capsys.readouterr().err
    assert run(command, source, tmp_path / "out", "--strict") == 1
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    ("stop_in", "found"), [("Data0", None), ("Data2", 1), ("FinalRank", 3)]
)
def test_interrupted_run_resumes_from_last_complete_state(
    spark, source, tmp_path, monkeypatch, stop_in, found
):
    output = tmp_path / "out"
    write_once = jobs.write_once

    def write_until_interrupted(session, folder, write):
        if folder.endswith(stop_in):
            write_lines(Path(folder) / "part-00000", ["A\t99"])
            raise InterruptedError
        write_once(session, folder, write)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(jobs, "write_once", write_until_interrupted)
        rank_files(spark, source, str(output), iterations=3)
    completed_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(output).items()
        if stop_in not in path.parts
    }

    assert resume_run(spark, source, str(output), iterations=3) == found
    assert completed_mtimes.items() <= get_file_mtimes(output).items()
    assert saved_ranks(output / "Data3") == pytest.approx(compute_ranks(EDGES, 3))
    assert len(read_part_lines(output / "FinalRank")) == 6
    assert [
        read_part_lines(incomplete_dir)
        for incomplete_dir in output.glob("_incomplete-*")
    ] == [["A\t99"]]

    mtimes_before = get_file_mtimes(tmp_path)
    assert resume_run(spark, source, str(output), iterations=3) == 3
    with pytest.raises(ValueError, match="damping 0.85"):
        resume_run(spark, source, str(output), iterations=3, damping=0.5)
    with pytest.raises(FileExistsError):
        resume_run(spark, source, str(output), iterations=4)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_failed_iteration_preserves_earlier_states(spark, source, tmp_path):
    def fail_on_step_nine(step, ranks):
        return ranks.filter(assert_true(lit(step != 9), "lost").isNull())

    output = tmp_path / "out"
    with pytest.raises(Exception, match="lost"):
        resume_run(spark, source, str(output), guard=fail_on_step_nine)
    assert sorted(path.name for path in output.glob("[A-Z]*")) == [
        f"Data{n}" for n in range(9)
    ]
    completed_mtimes = get_file_mtimes(output)
    assert resume_run(spark, source, str(output)) == 8
    assert completed_mtimes.items() <= get_file_mtimes(output).items()
    assert saved_ranks(output / "Data10") == pytest.approx(compute_ranks(EDGES, 10))


def test_resume_from_built_state_with_duplicate_pages_matches_full_run(
    spark, run, tmp_path
):
    source = write_lines(tmp_path / "crawl.txt", ["A\tB", "A\tC", "B\tA", "C\tA"])
    assert run("build", source, tmp_path / "out" / "Data0") == 0
    assert resume_run(spark, None, str(tmp_path / "out")) == 0
    expected = ["(A,1.3690036521)", "(B,0.8154981740)", "(C,0.8154981740)"]
    assert read_part_lines(tmp_path / "out" / "FinalRank") == expected


def test_page_names_preserve_leading_byte_order_mark(spark, tmp_path, as_if_large):
    lines = [
        ("f", "\ufeffa\t\ufeffb"),
        ("f", "\ufeffb\t\ufeffa"),
        ("f", "broken"),
        ("g", "\ufeff"),
    ]
    source = str(tmp_path / "in")
    output = tmp_path / "out"
    write_line_files(
        table(spark, "file_name STRING, line STRING", lines).coalesce(1), source
    )
    assert sorted(collect_rows(read_lines(spark, source).drop("line_id"))) == sorted(
        lines
    )
    rank_files(spark, source, str(output), iterations=2)
    saved_state = jobs.read_saved_state(spark, str(output), 2)
    assert collect_by_page(saved_state) == {"\ufeffa": 1.0, "\ufeffb": 1.0}
    assert read_part_lines(output / "FinalRank") == [
        "(\ufeffa,1.0000000000)",
        "(\ufeffb,1.0000000000)",
    ]


def test_rejects_directory_with_multiple_states(run, tmp_path, capsys):
    for step in range(2):
        write_lines(tmp_path / "run" / f"Data{step}" / "part-0", ["A\t1.0"])
    assert run("report", tmp_path / "run", tmp_path / "mixed") == 1
    assert "subfolders" in capsys.readouterr().err
    assert run("report", tmp_path / "run" / "Data*", tmp_path / "both") == 0


def test_single_report_is_concatenated_in_place_when_supported(
    spark, tmp_path, monkeypatch, as_if_large
):
    def locate_with_concat_support(session, path):
        fs, hadoop_path = original_locate(session, path)
        assert fs.getRaw().hasPathCapability(hadoop_path, "fs.capability.paths.concat")
        return fs.getRaw(), hadoop_path

    original_locate = folders.locate
    monkeypatch.setattr(folders, "locate", locate_with_concat_support)
    ranks = spark.range(100).selectExpr("string(id) AS page", "double(id) AS rank")
    write_report_single(ranks, str(tmp_path / "out"))
    assert len(list((tmp_path / "out").iterdir())) == 2
    assert read_part_lines(tmp_path / "out") == [
        f"({n},{n}.0000000000)" for n in range(99, -1, -1)
    ]


def test_validation_reports_offending_lines(spark, run, tmp_path):
    source = write_lines(tmp_path / "crawl.txt", ["A\tB", "B\t,", "oops"])
    assert run("validate", source, tmp_path / "findings") == 0
    findings = spark.read.parquet(str(tmp_path / "findings")).select("line", "finding")
    assert sorted(collect_rows(findings)) == [
        ("B\t,", "no_links"),
        ("oops", "malformed"),
    ]


@pytest.mark.parametrize("validate", [validate_adjacency, validate_state])
def test_strict_validation_quarantines_before_raising(spark, tmp_path, validate):
    lines = table(
        spark, SCHEMAS["state_lines"], [(7, "f", "A\t1.0"), (9, "f", " cut off ")]
    )
    with pytest.raises(MalformedInputError):
        validate(lines, strict=True, quarantine=str(tmp_path))
    quarantined = spark.read.parquet(str(tmp_path)).select(lines.columns)
    assert collect_rows(quarantined) == [(9, "f", " cut off ")]


def test_rank_table_and_export_accept_custom_edge_columns(spark, run, tmp_path):
    calls_path = str(tmp_path / "calls")
    table(
        spark, "caller INT, callee BIGINT", [(1, 2), (1, 3), (None, 3)]
    ).write.parquet(calls_path)
    column_args = ["--src", "caller", "--dst", "callee"]

    assert (
        run(
            "rank-table",
            calls_path,
            tmp_path / "ranks",
            *column_args,
            "--iterations",
            1,
        )
        == 0
    )
    ranks = collect_by_page(spark.read.parquet(str(tmp_path / "ranks")))
    assert ranks == pytest.approx({1: 0.15, 2: 0.575, 3: 0.575})
    assert spark.read.parquet(str(tmp_path / "ranks_quarantine")).count() == 1

    csv_path = write_lines(
        tmp_path / "calls.csv", ["caller,callee", "1,3", "1,2", ",3"]
    )
    assert (
        run("export", csv_path, tmp_path / "lists", "--format", "csv", *column_args)
        == 0
    )
    assert read_part_lines(tmp_path / "lists") == ["1\t2,3"]


def test_restarted_stream_ingests_only_new_files(spark, run, tmp_path):
    input_dir = tmp_path / "inbox"
    job_dir = tmp_path / "job"
    for file_name, lines in (("first.txt", LINES), ("second.txt", ["G\tA,A", ""])):
        write_lines(input_dir / file_name, lines)
        assert run("stream", input_dir, job_dir, "--keep", "adjacency") == 0

    job = AdjacencyIngest(spark, str(job_dir))
    assert sorted(collect_rows(job.read())) == [
        ("first.txt", 5, 0, 7),
        ("second.txt", 1, 1, 2),
    ]
    assert collect_by_page(job.adjacency.read(), "links")["G"] == ["A", "A"]
    assert collect_rows(job.quarantine.read()) == [("second.txt", "", "malformed")]


def test_queries_run_by_name(spark, run, small_dir, tmp_path):
    assert run("query", small_dir, tmp_path / "out", "--name", "read_state") == 0
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")), files_sql.READ_STATE, small_dir
    )


@pytest.mark.parametrize(
    ("query", "sql", "order"),
    [
        (files.rank_files_retain, ranking_sql.PAGERANK_RETAIN, float),
        (files.rank_files_prune, ranking_sql.PAGERANK_PRUNE, "{:.10f}".format),
    ],
    ids=["retain", "prune"],
)
def test_full_run_matches_sql_on_edge_case_lines(spark, odd_dir, query, sql, order):
    report = sorted(query(spark, odd_dir).collect(), key=lambda row: row.position)
    expected = dict(sql_rows(sql, odd_dir))
    assert {row.page: row.rank for row in report} == pytest.approx(
        expected, abs=1e-10, rel=1e-12
    )
    assert [row.position for row in report] == list(range(1, len(expected) + 1))
    assert all(row.line.startswith(f"({row.page},") for row in report)
    sort_keys = [order(row.rank) for row in report]
    assert sort_keys == sorted(sort_keys, reverse=True)


def test_report_shards_are_ordered_by_position(spark, odd_dir, as_if_large):
    report = files.write_sharded_report(spark, odd_dir)
    assert_matches_sql(
        report.drop("shard"), files_sql.WRITE_SHARDED_REPORT_LINES, odd_dir
    )
    shards = [row.shard for row in sorted(report.collect())]
    assert shards == sorted(shards) and shards[0] == 0 < shards[-1]
