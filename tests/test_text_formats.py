"""Test text parsing and formatting. The malformed lines are synthetic test data."""

import gzip
import math
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Context, Decimal

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from linkloom import (
    MalformedInputError,
    export_adjacency,
    read_adjacency,
    read_report,
    read_state,
    write_report_sharded,
    write_report_single,
    write_state,
)
from linkloom.functions.numbers import parse_rank, format_rank
from linkloom.session import session_settings
from tests.helpers import (
    adjacency_table,
    edge_table,
    read_part_lines,
    part_files,
    collect_rows,
    table,
    write_lines,
)

STATE_SCHEMA = "page STRING, rank DOUBLE, links ARRAY<STRING>"
RANKS_SCHEMA = "page STRING, rank DOUBLE"


def test_adjacency_parser_drops_only_trailing_empty_strings(spark):
    expected = {
        "A\tB,C": ("A", ["B", "C"]),
        "A\tB,C,": ("A", ["B", "C"]),
        "A\tB,,C": ("A", ["B", "", "C"]),
        "A\t,B": ("A", ["", "B"]),
        "A\t,": ("A", []),
        "A\tB, C": ("A", ["B", " C"]),
        "A\tB\tX": ("A", ["B"]),
        "A\t\tX": ("A", [""]),
        "\tB": ("", ["B"]),
        '|"A"\t\\B\t\t': ('|"A"', ["\\B"]),
    }
    malformed = ["", "A", "A\t", "A\t\t", "\t"]
    assert collect_rows(adjacency_table(spark, [*expected, *malformed])) == list(
        expected.values()
    )


def test_empty_links_field_can_parse_as_null(spark):
    parsed = adjacency_table(spark, ["A\t\tX", "B\t,"], empty_field_is_link=False)
    assert collect_rows(parsed) == [("A", None), ("B", [])]


def test_parse_rank_accepts_only_finite_decimals(spark):
    accepted = {"1.5E-1": 0.15, " 2 ": 2.0, "-.5": -0.5, "+7.": 7.0, "0": 0.0}
    rejected = ["", "0,15", "NaN", "inf", "1e999", "1.3E", "1d", "0x1p3", "1\x85", "."]
    texts = table(spark, "text STRING", [(text,) for text in [*accepted, *rejected]])
    parsed = dict(collect_rows(texts.select("text", parse_rank(col("text")))))
    assert parsed == {**accepted, **dict.fromkeys(rejected)}


near_ties = st.integers(0, 10**13).map(lambda units: float(f"{units}5e-11"))


@settings(max_examples=5, deadline=None, derandomize=True)
@given(st.lists(st.floats(-1e15, 1e15) | near_ties, min_size=100, max_size=200))
@example(
    [1.00048828125, 1234.5, 0.0, 5e-11, 1.5e-10, 0.99999999995, 12345678.9, -524288.7]
)
@example(
    [2e23, 1e23, -1e16, 2.0**63, 12345678901234567890.0, 2.82879384806159e17, 1.7e308]
)
def test_format_rank_matches_decimal_rounding(spark, values):
    def format_decimal(number, rounding):
        return f"{number.quantize(Decimal('1e-10'), rounding, Context(prec=400)):f}"

    def format_expected(value):
        exact = Decimal(value)
        shortest = Decimal(repr(value))
        padded_or_exact = shortest if shortest.as_tuple().exponent >= -10 else exact
        return format_decimal(padded_or_exact, ROUND_HALF_EVEN), format_decimal(
            shortest, ROUND_HALF_UP
        )

    formatted_cols = [
        format_rank(col("rank"), rounding) for rounding in ("half_even", "half_up")
    ]
    ranks = table(spark, "rank DOUBLE", [(value,) for value in values])
    assert collect_rows(ranks.select(*formatted_cols)) == [
        format_expected(value) for value in values
    ]


@pytest.mark.parametrize(
    ("read", "good", "bad"),
    [
        (read_adjacency, "A\tB", {"": "malformed", "A\t": "malformed"}),
        (read_state, "A\t1.0", {"A": "no_rank", "A\t0,5\tB": "bad_rank"}),
    ],
)
def test_malformed_lines_raise_or_are_quarantined(spark, tmp_path, read, good, bad):
    source = write_lines(tmp_path / "in" / "a b+c%.txt", [good, *bad])
    with pytest.raises(MalformedInputError):
        read(spark, source)

    quarantine_dir = str(tmp_path / "quarantine")
    valid_df = read(
        spark, str(tmp_path / "in"), strict=False, quarantine=quarantine_dir
    )
    assert collect_rows(valid_df.select("file_name", "page")) == [("a b+c%.txt", "A")]
    assert (
        dict(collect_rows(spark.read.parquet(quarantine_dir).select("line", "problem")))
        == bad
    )


def test_state_round_trips_and_is_sorted_by_page(spark, tmp_path, as_if_large):
    valid_rows = [
        ("B", 0.1 + 0.2, []),
        ("a", 1e-300, None),
        ("\N{FULLWIDTH TILDE}", 1.2345678901234567e22, ["z", " a", "z"]),
        ("\U0001f600", -5e-324, ["B"]),
    ]
    invalid_rows = [
        ("a,b", 1.0, None),
        ("", 1.0, None),
        ("c", 1.0, ["x", None]),
        ("d", math.nan, []),
    ]
    state = table(spark, STATE_SCHEMA, invalid_rows + valid_rows[::-1])
    output = tmp_path / "state"
    with pytest.raises(MalformedInputError):
        write_state(state, str(output))

    write_state(
        state, str(output), strict=False, quarantine=str(tmp_path / "quarantine")
    )
    assert (
        sorted(
            collect_rows(read_state(spark, str(output)).select("page", "rank", "links"))
        )
        == valid_rows
    )
    assert read_part_lines(output)[:2] == ["B\t0.30000000000000004\t,", "a\t1.0E-300"]
    assert [line.split("\t")[0] for line in read_part_lines(output)] == [
        row[0] for row in valid_rows
    ]
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == len(invalid_rows)


def test_reports_preserve_order_across_partitions_and_splits(
    spark, tmp_path, as_if_large
):
    rows = [(f"p,{n})", (n * 37 % 101) / 4) for n in range(500)]
    expected = [
        f"({page},{rank:.10f})"
        for page, rank in sorted(rows, key=lambda r: (-r[1], r[0]))
    ]
    ranks = table(spark, RANKS_SCHEMA, rows)

    write_report_single(ranks, str(tmp_path / "single"))
    write_report_sharded(ranks, str(tmp_path / "sharded"))
    assert (
        len(part_files(tmp_path / "single"))
        == 1
        < len(part_files(tmp_path / "sharded"))
    )
    assert (
        read_part_lines(tmp_path / "single")
        == read_part_lines(tmp_path / "sharded")
        == expected
    )

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        report = read_report(spark, str(tmp_path / "sharded"))
    report_rows = collect_rows(report.select("position", "page", "rank"))
    assert [
        f"({page},{rank:.10f})" for _, page, rank in sorted(report_rows)
    ] == expected


def test_reports_written_by_other_tools_can_be_read(spark, tmp_path):
    write_lines(tmp_path / "parts" / "part-r-00000", ["(a,2.0000000000)"])
    write_lines(tmp_path / "parts" / "part-r-00001", ["(longer,1.0000000000)"])
    write_lines(tmp_path / "ranking.txt", read_part_lines(tmp_path / "parts"))
    for name in ("parts", "ranking.txt"):
        report = read_report(spark, str(tmp_path / name)).select(
            "position", "page", "rank"
        )
        assert sorted(collect_rows(report)) == [(1, "a", 2.0), (2, "longer", 1.0)]


def test_reads_compressed_files_with_mixed_line_endings(spark, tmp_path):
    (tmp_path / "crawl.txt.gz").write_bytes(gzip.compress(b"A\tB\r\nB\tC\rC\tA"))
    adjacency_df = read_adjacency(spark, str(tmp_path)).select("page", "links")
    assert collect_rows(adjacency_df) == [("A", ["B"]), ("B", ["C"]), ("C", ["A"])]


def test_text_order_sorts_ranks_lexicographically(spark, tmp_path):
    ranks = table(
        spark, RANKS_SCHEMA, [("big", 26.9), ("tie", 1.00048828125), ("small", 9.2)]
    )
    write_report_sharded(ranks, str(tmp_path / "report"), "text")
    expected = ["(small,9.2000000000)", "(big,26.9000000000)", "(tie,1.0004882813)"]
    assert read_part_lines(tmp_path / "report") == expected


def test_export_writes_or_quarantines_every_edge(spark, tmp_path):
    edges_df = edge_table(
        spark, [("a", "c"), ("a", "b"), ("a", "c"), ("a", None), ("a\n", "b")]
    )
    export_adjacency(
        edges_df, str(tmp_path / "out"), strict=False, quarantine=str(tmp_path / "bad")
    )
    assert read_part_lines(tmp_path / "out") == ["a\tb,c,c"]
    assert spark.read.parquet(str(tmp_path / "bad")).count() == 2


@pytest.mark.parametrize(
    "write", [write_state, write_report_single, write_report_sharded, export_adjacency]
)
def test_writers_raise_if_output_directory_exists(spark, tmp_path, write):
    with pytest.raises(FileExistsError):
        write(table(spark, STATE_SCHEMA, []), str(tmp_path))
