"""Row numbers, running totals and lag values, without sorting a large group in one task.

A plain window sends each group to one task, and an unpartitioned window sends the whole table.
These operators range-partition the rows instead and collect only one summary per partition.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    get,
    lag,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    when,
)

from linkloom.operators.skew import HotKeys, find_hot_keys
from linkloom.scratch import checkpoint

Order = Sequence[Column | str]

# monotonically_increasing_id stores a row's index within its partition in the low 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def index_in_partition() -> Column:
    """Return the zero-based index of a row within its partition."""
    return monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)


def with_position(
    df: DataFrame, order_by: Order, output_col: str = "position"
) -> DataFrame:
    """Add a global one-based row number in the given order."""
    return number_sorted(df.orderBy(*order_by), output_col)


def number_sorted(df: DataFrame, output_col: str = "position") -> DataFrame:
    """Add a global one-based row number to the result of an `orderBy`."""
    index_cols = {"_slice": spark_partition_id(), "_index": index_in_partition()}
    partitioned = checkpoint(df.withColumns(index_cols))
    (offset,) = _partition_offsets(partitioned, count("*"))
    return partitioned.withColumn(output_col, offset + col("_index") + 1).drop(
        "_slice", "_index"
    )


def with_running_totals(df: DataFrame, order_by: Order, **amounts: Column) -> DataFrame:
    """Add one running total column per keyword argument, including the current row."""
    ranged = df.repartitionByRange(*order_by)
    partitioned = checkpoint(ranged.withColumn("_slice", spark_partition_id()))
    offsets = _partition_offsets(
        partitioned, *(F.sum(amount) for amount in amounts.values())
    )
    window = (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: offset + F.sum(amount).over(window)
        for (name, amount), offset in zip(amounts.items(), offsets)
    }
    return partitioned.withColumns(totals).drop("_slice")


def with_group_position(
    df: DataFrame,
    group_col: str,
    order_by: Order,
    output_col: str = "position",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add a one-based row number within each group. Hot keys are spread over many tasks."""
    if hot is None:
        hot = find_hot_keys(df, group_col)
    position = (
        row_number()
        .over(Window.partitionBy(group_col).orderBy(*order_by))
        .cast("bigint")
    )
    if not hot:
        return df.withColumn(output_col, position)

    hot_df = with_position(
        df.filter(hot.contain(group_col)), [group_col, *order_by], output_col
    )
    # Small enough to broadcast: one row per hot key, and at most two hot keys per partition.
    group_starts = hot_df.groupBy(col(group_col).alias("_group")).agg(
        F.min(output_col).alias("_start")
    )
    hot_df = hot_df.join(
        broadcast(group_starts), col(group_col).eqNullSafe(col("_group"))
    )
    hot_df = hot_df.withColumn(output_col, col(output_col) - col("_start") + 1).drop(
        "_group", "_start"
    )
    return (
        df.filter(~hot.contain(group_col))
        .withColumn(output_col, position)
        .unionByName(hot_df)
    )


def with_previous(
    df: DataFrame,
    group_col: str,
    order_by: Order,
    value: Column,
    output_col: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add `value` from the previous row in each group. Hot keys are spread over many tasks."""
    if hot is None:
        hot = find_hot_keys(df, group_col)
    previous = lag(value).over(Window.partitionBy(group_col).orderBy(*order_by))
    if not hot:
        return df.withColumn(output_col, previous)

    hot_df = with_position(
        df.filter(hot.contain(group_col)), [group_col, *order_by], "_place"
    )
    lagged = hot_df.select(
        (col("_place") + 1).alias("_place"),
        col(group_col).alias("_group"),
        value.alias(output_col),
    )
    hot_df = (
        hot_df.join(lagged, "_place", "left")
        .withColumn(
            output_col, when(col(group_col).eqNullSafe(col("_group")), col(output_col))
        )
        .drop("_place", "_group")
    )
    return (
        df.filter(~hot.contain(group_col))
        .withColumn(output_col, previous)
        .unionByName(hot_df)
    )


def top_rows(df: DataFrame, order_by: Order, n: int) -> DataFrame:
    """Return the first `n` rows with their `position`. Each task emits at most `n` rows."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.withColumn("position", row_number().over(Window.orderBy(*order_by)))


def top_n_per_group(
    df: DataFrame, group_col: str, order_by: Order, n: int
) -> DataFrame:
    """Return the first `n` rows of each group with their `position`.

    Spark also applies a small limit on `row_number` before the shuffle, so each task shuffles at
    most `n` rows for a hot key.
    """
    position = row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)


def _partition_offsets(partitioned: DataFrame, *aggregates: Column) -> list[Column]:
    """Return each aggregate summed over all partitions before the current row's partition."""
    summaries = {
        row[0]: row[1:]
        for row in partitioned.groupBy("_slice").agg(*aggregates).collect()
    }
    zeros = (0,) * len(aggregates)
    ordered = [
        summaries.get(partition_id, zeros)
        for partition_id in range(max(summaries, default=0))
    ]
    return [
        get(lit(list(accumulate(total or 0 for total in totals))), "_slice")
        for totals in zip(zeros, *ordered)
    ]
