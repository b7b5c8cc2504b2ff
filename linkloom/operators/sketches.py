"""Approximate frequent items, computed in a single pass with bounded memory."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, spark_partition_id

from linkloom.session import shuffle_partitions

# Each task builds a sketch. Above this many partitions, there are too many to merge in one task.
MAX_DIRECT_MERGE = 500

# Spark's upper limit on the number of items tracked per sketch.
MAX_TRACKED = 1_000_000


def estimate_frequent_items(
    rows: DataFrame, cols: list[Column], count: int, max_tracked: int
) -> DataFrame:
    """Return one row with `row_count` and an array of the most frequent items for each of `cols`.

    Each array holds up to `count` structs of `item` and `count`. The error in each item count is
    at most about 3.5 / `max_tracked` of the total row count.
    """
    col_names = [f"top_{index}" for index in range(len(cols))]
    sketches = [
        call_function("approx_top_k_accumulate", col, lit(max_tracked)).alias(name)
        for col, name in zip(cols, col_names)
    ]
    num_partitions = shuffle_partitions(rows.sparkSession)
    if num_partitions <= MAX_DIRECT_MERGE:
        merged = rows.agg(F.count("*").alias("row_count"), *sketches)
    else:
        bucketed = rows.withColumn(
            "_branch", spark_partition_id() % math.isqrt(num_partitions)
        )
        partial_sketches = bucketed.groupBy("_branch").agg(
            F.count("*").alias("row_count"), *sketches
        )
        # Merging requires at least one sketch, so add an empty one in case the input has no rows.
        empty_sketches = rows.limit(0).agg(F.count("*"), *sketches)
        merge_exprs = [
            call_function("approx_top_k_combine", F.col(name), lit(max_tracked)).alias(
                name
            )
            for name in col_names
        ]
        total_rows = F.sum("row_count").alias("row_count")
        merged = (
            partial_sketches.drop("_branch")
            .union(empty_sketches)
            .agg(total_rows, *merge_exprs)
        )

    top_k_cols = [
        call_function("approx_top_k_estimate", F.col(name), lit(count)).alias(name)
        for name in col_names
    ]
    return merged.select("row_count", *top_k_cols)
