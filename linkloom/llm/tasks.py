"""Helpers for running vectorised code over text columns and joining results back to their rows."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count_if,
    flatten,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkloom.llm.arrays import run_start_mask
from linkloom.scratch import DROP_SHUFFLE_FILES, materialize, materialize_result
from linkloom.session import session_settings

# Texts are processed in slices of about this many bytes to bound worker memory. A single text is
# never split, even if it is longer.
SLICE_BYTES = 1 << 20

# Composite row key: an id alone may be null or occur with several texts.
ROW_KEY = ("doc_id", "text_hash")
ROW_KEY_SCHEMA = "doc_id BIGINT, text_hash BIGINT"

Columns = Sequence[Any]


def clean_text_column() -> Column:
    """Return the `text` column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def row_key() -> list[Column]:
    """Return the expressions that compute the `ROW_KEY` columns from a documents DataFrame."""
    return [
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    ]


def keyed_texts(documents: DataFrame) -> DataFrame:
    """Select the row key and cleaned `text` of each document."""
    return documents.select(*row_key(), clean_text_column().alias("text"))


def take_row_keys(batch: pa.RecordBatch, rows: np.ndarray) -> list[pa.Array]:
    """Return the row key columns of a batch at the given row indices."""
    return [batch[name].take(rows) for name in ROW_KEY]


def list_parent_indices(lists: pa.ListArray) -> np.ndarray:
    """Return the parent row index of each list element."""
    return np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Yield consecutive, non-empty slices of a string or list array, about `SLICE_BYTES` each."""
    is_list = pa.types.is_list(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    slice_ids = np.cumsum(lengths.to_numpy(), dtype=np.int64) // SLICE_BYTES
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(slice_ids)).tolist(), len(values)]
    ):
        yield slice(start, end)


def pack_blocks(
    partition_hashes: np.ndarray, buckets: int, *columns: np.ndarray
) -> Columns:
    """Hash-partition rows, returning the bucket ids and a binary block per bucket and column."""
    high_bits = (partition_hashes >> np.uint64(32)).astype(np.uint32)
    bucket_ids = (high_bits % np.uint32(buckets)).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    starts = np.flatnonzero(run_start_mask(bucket_ids[order]))
    bounds, blocks = np.append(starts, len(order)), []
    for values in columns:
        buffers = map(
            pa.py_buffer, (bounds * values.itemsize, values.take(order).view(np.uint8))
        )
        blocks.append(
            pa.Array.from_buffers(pa.large_binary(), len(starts), [None, *buffers])
        )
    return bucket_ids[order[starts]], *blocks


def unpack_block_column(blocks: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Decode the values of one column packed by `pack_blocks`."""
    return np.frombuffer(b"".join(blocks.to_pylist()), dtype)


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from Arrow arrays, NumPy arrays or lists, cast to the schema's types."""
    arrays = [
        column.cast(dtype) if isinstance(column, pa.Array) else pa.array(column, dtype)
        for column, dtype in zip(columns, schema.types, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def scan(
    rows: DataFrame,
    schema: str,
    map_func: Callable[[pa.RecordBatch], Iterator[Columns]],
    size_column: str = "text",
) -> DataFrame:
    """Apply `map_func`, which yields output rows as lists of columns, to each slice of `rows`."""
    output_schema = arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices(batch[size_column]):
                yield from (
                    to_record_batch(columns, output_schema)
                    for columns in map_func(batch[chunk])
                )

    return rows.mapInArrow(map_batches, schema)


def with_computed_columns(
    rows: DataFrame, schema: str, compute: Callable[..., Columns], *inputs: Column
) -> DataFrame:
    """Add the columns that `compute` derives from slices of `inputs`, one output row per input row.

    The first input determines the slice size and must not contain nulls. Does not shuffle.
    """
    output_schema = arrow_schema(schema)

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_slices(batch.field(0)):
                yield to_record_batch(
                    compute(*batch[chunk].flatten()), output_schema
                ).to_struct_array()

    # Mark the UDF nondeterministic so the optimiser does not rerun it for a filter on its result.
    udf = arrow_udf(map_batches, schema).asNondeterministic()
    arguments = struct(*(column.alias(f"input_{n}") for n, column in enumerate(inputs)))
    struct_col = _temp_column_name(rows)
    return _unpack_struct(
        rows.withColumn(struct_col, udf(arguments)), struct_col, output_schema.names
    )


def join_on_row_key(
    documents: DataFrame, results: DataFrame, **defaults: Column
) -> DataFrame:
    """Left-join `results`, which must have at most one row per row key, onto `documents`.

    Unmatched documents get the values in `defaults`, or null.
    """
    names = [name for name in results.columns if name not in ROW_KEY]
    struct_col = _temp_column_name(documents)
    # Precompute the join key as a column so texts are shuffled only if they are used downstream.
    key = f"{struct_col}_key"
    lookup = results.select(
        struct(*ROW_KEY).alias(key), struct(*names).alias(struct_col)
    )
    joined = (
        documents.withColumn(key, struct(*row_key()))
        .join(lookup, key, "left")
        .drop(key)
    )
    filled = {name: coalesce(name, default) for name, default in defaults.items()}
    return _unpack_struct(joined, struct_col, names).withColumns(filled)


def checkpoint_and_free_shuffle(rows: DataFrame, *, result: bool = False) -> DataFrame:
    """Checkpoint `rows` to shared storage and immediately delete the upstream shuffle files.

    If `result` is true, the checkpoint outlives the enclosing `temporary_tables` block.
    """
    with session_settings(rows.sparkSession, DROP_SHUFFLE_FILES):
        return materialize_result(rows) if result else materialize(rows)


def merge_spans(rows: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Merge overlapping or adjacent half-open spans (`start`, `end`) within each group.

    `keys` must restrict each group to a single document.
    """
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = rows.withColumn("after_gap", col("start") > prev_max_end)
    numbered = flagged.withColumn("island", count_if("after_gap").over(window))
    bounds = F.min("start").alias("start"), F.max("end").alias("end")
    return numbered.groupBy(*keys, "island").agg(*bounds, *aggregates).drop("island")


def array_union_agg(array_col: str) -> Column:
    """Aggregate an array column into a sorted array of its distinct elements."""
    return sort_array(array_distinct(flatten(collect_set(array_col))))


def _temp_column_name(rows: DataFrame) -> str:
    return "_" * max(map(len, rows.columns), default=0) + "packed"


def _unpack_struct(rows: DataFrame, struct_col: str, names: Sequence[str]) -> DataFrame:
    return rows.withColumns({name: col(struct_col)[name] for name in names}).drop(
        struct_col
    )
