"""Helpers for building small test inputs and reading their results."""

from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkloom.operators.skew import HOT_ROWS_SETTING
from linkloom.sources.adjacency import parse_adjacency
from tests.comparison import sql_rows

# Force large-data code paths on tiny tables: key salting, shuffle joins and multiple partitions.
LARGE_DATA_SETTINGS = {
    HOT_ROWS_SETTING: "1",
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a JVM-backed DataFrame, so that scanning it starts no Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def edge_table(spark: SparkSession, edges: Iterable[tuple]) -> DataFrame:
    return table(spark, "src STRING, dst STRING", edges)


def adjacency_table(spark: SparkSession, lines: Iterable[str], **options) -> DataFrame:
    return parse_adjacency(
        table(spark, "line STRING", [(line,) for line in lines]), **options
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def collect_by_page(df: DataFrame, column: str = "rank") -> dict:
    rows = df.select("page", column).collect()
    assert len(rows) == len(dict(rows)), "a page occurs twice"
    return dict(rows)


def load_edges(data_dir: str) -> list[tuple[str, str]]:
    sql = "SELECT src, dst FROM link_edges WHERE src IS NOT NULL AND dst IS NOT NULL"
    return sql_rows(sql, data_dir)


def write_lines(path: Path, lines: Iterable[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def part_files(directory: Path) -> list[Path]:
    return sorted(directory.glob("part-*"))


def read_part_lines(directory: Path) -> list[str]:
    """Read the lines of a directory's part files, in file name order."""
    return "".join(
        path.read_text(encoding="utf-8") for path in part_files(directory)
    ).split("\n")[:-1]


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under a directory."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
