"""Intersection sizes for given pairs of arbitrarily large sets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    log2,
    pmod,
    size,
    xxhash64,
)

from linkloom.operators.skew import find_hot_keys, skew_lookup_join
from linkloom.scratch import materialize

BLOCK_MEMBERS = 256


def count_shared(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Add the intersection size `shared` to each pair of sets and drop disjoint pairs.

    `pairs` has distinct rows of `a`, `b`, `size_a` and `size_b`. `members` has distinct rows of two
    columns: a set and one of its members. Sets are intersected as arrays. Both sets of a pair are
    hashed into the same number of blocks, determined by the larger set. Only the non-empty blocks
    of `a` are compared, so `a` should be the smaller set.
    """
    max_size = greatest("size_a", "size_b", lit(BLOCK_MEMBERS))
    block_count = F.pow(lit(2), ceil(log2(max_size / BLOCK_MEMBERS))).cast("bigint")
    columns = ["a", "b", "size_a", "size_b"]
    pairs = materialize(pairs.select(*columns, block_count.alias("blocks")))

    set_block_counts = pairs.select(
        explode(array("a", "b")).alias("set"), "blocks"
    ).distinct()
    block = pmod(xxhash64("member"), "blocks").alias("block")
    grouped = skew_lookup_join(
        members.toDF("set", "member"), set_block_counts, "set"
    ).groupBy("set", "blocks", block)
    member_arrays = materialize(grouped.agg(collect_list("member")))

    hot = find_hot_keys(pairs, "a", "b")
    blocks_a = member_arrays.toDF("a", "blocks", "block", "of_a")
    blocks_b = member_arrays.toDF("b", "blocks", "block", "of_b")
    pairs = skew_lookup_join(pairs, blocks_a, "a", hot=hot, also_on=["blocks"])
    pairs = skew_lookup_join(pairs, blocks_b, "b", hot=hot, also_on=["blocks", "block"])
    intersection_size = F.sum(size(array_intersect("of_b", "of_a"))).alias("shared")
    return pairs.groupBy(*columns).agg(intersection_size).filter(col("shared") > 0)
