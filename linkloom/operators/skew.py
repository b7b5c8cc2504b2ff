"""Hot key detection and salting to mitigate data skew."""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from linkloom.operators.sketches import MAX_TRACKED, estimate_frequent_items
from linkloom.scratch import materialize_with_metrics
from linkloom.session import shuffle_partitions

# Keys with a row count at or below this setting are not worth salting.
HOT_ROWS_SETTING = "spark.linkloom.hotKeyRows"
DEFAULT_HOT_ROWS = 25_000

# Join output per key may exceed the row limit by this factor, since it need not be shuffled.
PAIRS_PER_ROW = 40

SALT = "_salt"

# This many counters per potential hot key bounds the sketch error to a fifth of the threshold.
_TRACKED_PER_KEY = 16

# On recomputation, a floating-point sum may differ in its last bit, and a map in its entry order.
_UNSTABLE_TYPE = re.compile("double|float|map<")


@dataclass(frozen=True)
class HotKeys:
    """The number of salt buckets for each hot key, indexed by key hash. Falsy when empty."""

    salts: Mapping[int, int] = field(default_factory=dict)

    @classmethod
    def sized(cls, key_counts: Iterable[tuple[int, int]], threshold: int) -> "HotKeys":
        """Split each key hash with over `threshold` rows into buckets of at most `threshold` / 4.

        Buckets are hash-partitioned, so they must be small to keep partitions balanced. Bucket
        counts are powers of two, so resolving a row's count takes only a few set lookups.
        """
        hot_by_count = sorted(
            (count, key) for key, count in key_counts if count > threshold
        )
        return cls(
            {
                key: 2 ** math.ceil(math.log2(4 * n / threshold))
                for n, key in hot_by_count
            }
        )

    def __bool__(self) -> bool:
        return bool(self.salts)

    def contain(self, *keys: Column | str) -> Column:
        """Return a predicate matching rows where every column in `keys` holds a hot value."""
        return reduce(and_, (xxhash64(key).isin(sorted(self.salts)) for key in keys))

    def scatter(self, df: DataFrame, *keys: Column | str) -> DataFrame:
        """Add a salt column that distributes each hot key's rows across its buckets.

        The salt is a hash of the row, so it is deterministic across task retries. Duplicate rows
        get the same salt, so aggregate them first.
        """
        return _add_salt(df, self._parts(keys))

    def replicate(self, df: DataFrame, *keys: Column | str) -> DataFrame:
        """Replicate each hot key's rows once per salt value that `scatter` can assign."""
        return _replicate_per_salt(df, self._parts(keys))

    def _parts(self, keys: Sequence[Column | str]) -> Column:
        """Return the minimum bucket count over `keys`, as each bounds the composite key's rows."""
        if not self:
            return lit(1)
        hashes_by_count = defaultdict(list)
        for key, count in sorted(self.salts.items()):
            hashes_by_count[count].append(key)
        *smaller_counts, max_count = sorted(hashes_by_count)
        num_buckets = when(~self.contain(*keys), 1)
        for count in smaller_counts:
            for key in keys:
                num_buckets = num_buckets.when(
                    xxhash64(key).isin(hashes_by_count[count]), count
                )
        return num_buckets.otherwise(max_count)


def get_min_hot_rows(spark: SparkSession) -> int:
    """Return the row count up to which a key is never hot, regardless of its share of the table."""
    return max(1, int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS))))


def get_hot_key_threshold(spark: SparkSession, total_rows: int) -> int:
    """Return the row count above which a key is hot: at least half the average partition size.

    A table therefore has fewer than two hot keys per partition, regardless of its size.
    """
    return max(get_min_hot_rows(spark), total_rows // (2 * shuffle_partitions(spark)))


def find_hot_keys(df: DataFrame, *keys: str) -> HotKeys:
    """Find the values that are hot in any of the `keys` columns, normally in a single scan."""
    spark = df.sparkSession
    key_hashes = [xxhash64(key) for key in keys]
    max_hot_keys = 2 * shuffle_partitions(spark)
    sketch_size = max(1000, max_hot_keys * _TRACKED_PER_KEY)
    if sketch_size <= MAX_TRACKED:
        total_rows, *frequent_items = estimate_frequent_items(
            df, key_hashes, max_hot_keys, sketch_size
        ).first()
        threshold = get_hot_key_threshold(spark, total_rows)
    else:
        # No sketch is accurate enough for this many partitions, so fall back to exact counts.
        threshold = get_hot_key_threshold(spark, df.count())
        is_hot = col("count") > threshold
        frequent_items = [
            df.groupBy(key).count().filter(is_hot).collect() for key in key_hashes
        ]
    return HotKeys.sized(
        (entry for entries in frequent_items for entry in entries), threshold
    )


def skew_lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
    *,
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Join a possibly skewed `df` to a `lookup` table with one or a few rows per key.

    `how` is `inner`, `left`, `semi` or `anti`. A composite key is salted only if all its columns
    are hot; `also_on` adds join keys that do not affect salting. Unless `hot` is given, `df` is
    scanned first to detect hot keys, so it should be materialized.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"A salted join cannot be {how!r}")
    join_keys = [on] if isinstance(on, str) else list(on)
    if hot is None:
        hot = find_hot_keys(df, *join_keys)
    if not hot:
        return df.join(lookup, [*join_keys, *also_on], how)
    # Equal numbers of different types hash differently, so cast the lookup keys to match.
    cast_keys = [
        col(key).try_cast(df.schema[key].dataType.simpleString()) for key in join_keys
    ]
    df, lookup = hot.scatter(df, *join_keys), hot.replicate(lookup, *cast_keys)
    return df.join(lookup, [*join_keys, *also_on, SALT], how).drop(SALT)


def salted_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join two materialized tables where the output may be far larger than the input.

    Handles any number of hot keys. Each is salted in proportion to its output row count, and
    partitions are not coalesced even when their input is small.
    """
    spark = left.sparkSession
    tagged_keys = left.select(key, lit(True).alias("own")).union(
        right.select(key, lit(False))
    )
    left_count = count_if("own")
    right_count = count_if(~col("own"))
    num_buckets = least(
        left_count,
        ceil(left_count / (PAIRS_PER_ROW * get_min_hot_rows(spark)) * right_count),
    )
    hot_keys = tagged_keys.groupBy(key).agg(
        least(num_buckets, lit(4 * shuffle_partitions(spark)))
    )
    hot_keys = hot_keys.toDF(key, "_parts").filter(col("_parts") > 1)
    hot_keys, metrics = materialize_with_metrics(hot_keys, keys=F.count("*"))

    join_keys = [key]
    if metrics["keys"]:
        num_buckets = coalesce("_parts", lit(1)).cast("int")
        join_keys = [key, SALT]
        left = _add_salt(
            skew_lookup_join(left, hot_keys, key, "left"), num_buckets
        ).drop("_parts")
        right = _replicate_per_salt(
            skew_lookup_join(right, hot_keys, key, "left"), num_buckets
        ).drop("_parts")
    return (
        left.repartition(shuffle_partitions(spark), *join_keys)
        .join(right, join_keys)
        .drop(SALT)
    )


def _add_salt(df: DataFrame, num_buckets: Column) -> DataFrame:
    stable_cols = [
        name for name, dtype in df.dtypes if not _UNSTABLE_TYPE.search(dtype)
    ]
    return df.withColumn(
        SALT, pmod(xxhash64(struct(*stable_cols)), num_buckets).cast("int")
    )


def _replicate_per_salt(df: DataFrame, num_buckets: Column) -> DataFrame:
    return df.withColumn(SALT, explode(sequence(lit(0), num_buckets - 1)))
