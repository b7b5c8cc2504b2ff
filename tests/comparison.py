"""Helpers for comparing Spark results against DuckDB."""

import math
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against a directory of Parquet tables."""
    with duckdb.connect(config={"memory_limit": "2GB", "temp_directory": ""}) as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(conn.sql(sql))


def sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Return the result of `run_sql` as a list of tuples."""
    return _to_tuples(run_sql(sql, data_dir))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that schema and rows match the query's, ignoring row order and float rounding."""
    assert_same_table(df.toArrow(), run_sql(sql, data_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two Arrow tables are equal, ignoring row order and float rounding."""
    assert _columns(actual) == _columns(
        expected
    ), f"{_columns(actual)} != {_columns(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    sorted_rows = [
        sorted(_to_tuples(table), key=_sort_key) for table in (actual, expected)
    ]
    for got, wanted in zip(*sorted_rows):
        assert all(map(_values_match, got, wanted)), f"{got} != {wanted}"


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, _type_name(field.type)) for field in table.schema]


def _type_name(dtype: pa.DataType) -> str:
    if hasattr(dtype, "value_type"):
        return f"list<{_type_name(dtype.value_type)}>"
    return (
        "timestamp"
        if pa.types.is_timestamp(dtype)
        else str(dtype).removeprefix("large_")
    )


def _sort_key(row: tuple) -> tuple:
    exact_keys = [
        value.timestamp() if hasattr(value, "timestamp") else value for value in row
    ]
    exact_keys = [
        key for key, value in zip(exact_keys, row) if not isinstance(value, float)
    ]
    return repr(exact_keys), [value for value in row if isinstance(value, float)]


def _values_match(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-13)
    return got == wanted
