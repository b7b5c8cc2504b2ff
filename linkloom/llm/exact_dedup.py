"""Exact deduplication by tree-merging sorted digest runs, using only built-in Spark functions.

Each input partition produces one sorted run of distinct digests, each with its preferred document
ID. Runs are then merged in a binomial tree. In round r, partition p sends its run to
`p - p mod fan_in^r`, which merges up to `fan_in` runs and keeps one ID per text. Runs are
partitioned by digest, so even the root run is distributed across tasks, and each text contributes
at most `fan_in` entries to a merge regardless of its duplicate count.

Matching digests do not guarantee matching texts. Each merge also compares a `witness` column (byte
length and an independent checksum), and the final groups are verified byte for byte.
"""

import string
from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    octet_length,
    sha2,
    spark_partition_id,
    struct,
    translate,
    when,
)

from linkloom.llm.tasks import (
    ROW_KEY,
    join_on_row_key,
    row_key,
    checkpoint_and_free_shuffle,
)
from linkloom.operators.skew import skew_lookup_join
from linkloom.scratch import materialize_with_metrics, temporary_tables

_GROUP_KEYS = ["digest", "witness"]


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the UTF-8 encoded text as lowercase hex."""
    return sha2(text, 256)


def mark_exact_duplicates(
    documents: DataFrame,
    *,
    keep: Literal["smallest", "largest"] = "smallest",
    normalise: Callable[[Column], Column] = lower_ascii,
    digest: Callable[[Column], Column] = sha256,
    fan_in: int = 4,
) -> DataFrame:
    """Group documents by normalised text and add `digest`, `keep_id`, `group_size` and `kept`.

    Null and empty texts form one group. Duplicate rows each count towards `group_size` and get the
    same result. A null ID is kept only if its group has no non-null ID. Existing columns are
    preserved unless they share a name with an output column. Empty input produces empty output.
    """
    if keep not in ("smallest", "largest") or fan_in < 2:
        raise ValueError("keep must be 'smallest' or 'largest', and fan_in at least 2")
    text = normalise(coalesce(col("text").cast("string"), lit("")))
    texts = documents.select(*row_key(), text.alias("text"))
    length_and_checksum = struct(
        octet_length("text").alias("bytes"), crc32("text").alias("checksum")
    )
    texts = texts.withColumns(
        {"digest": digest(col("text")), "witness": length_and_checksum}
    )

    with temporary_tables(documents.sparkSession):
        assignments = _assign_duplicate_groups(texts, keep, fan_in)
        collisions = checkpoint_and_free_shuffle(
            _find_hash_collisions(texts, assignments)
        )
        if not collisions.isEmpty():
            # Resolve hash collisions by merging these groups again with the full text as `witness`.
            colliding = skew_lookup_join(texts, collisions, "digest", "semi")
            resolved = _assign_duplicate_groups(
                colliding.withColumn("witness", col("text")), keep, fan_in
            )
            non_colliding = skew_lookup_join(assignments, collisions, "digest", "anti")
            assignments = checkpoint_and_free_shuffle(
                non_colliding, result=True
            ).unionByName(resolved)
    marked = join_on_row_key(documents, assignments)
    return marked.withColumn("kept", col("doc_id").eqNullSafe(col("keep_id")))


def merge_runs(entries: DataFrame, run_count: int, fan_in: int) -> DataFrame:
    """Merge the runs numbered 0 to `run_count - 1` into one entry per `digest` and `witness`.

    Each entry has a `run`, a `group_size` and a `best` struct. Merging sums `group_size` and keeps
    the minimum `best`. Spark uses sort-based aggregation for the minimum of a struct, so each round
    merges in digest order.
    """
    stride = fan_in
    while True:
        target_run = (col("run") - col("run") % stride).alias("run")
        entries = entries.groupBy(target_run, *_GROUP_KEYS).agg(
            F.min("best").alias("best"), F.sum("group_size").alias("group_size")
        )
        if stride >= run_count:
            return entries.drop("run")
        stride *= fan_in


def _assign_duplicate_groups(texts: DataFrame, keep: str, fan_in: int) -> DataFrame:
    """Return each row key with the `digest`, `keep_id` and `group_size` of its duplicate group."""
    leaves = texts.select(*ROW_KEY, *_GROUP_KEYS, spark_partition_id().alias("run"))
    leaves, metrics = materialize_with_metrics(leaves, last_run=F.max("run"))
    doc_id = col("doc_id")
    rank = doc_id if keep == "smallest" else bitwise_not(doc_id)
    sort_key = struct(doc_id.isNull().alias("unnamed"), rank.alias("rank"), doc_id)
    entries = leaves.withColumns({"best": sort_key, "group_size": lit(1)})
    groups = merge_runs(entries, (metrics["last_run"] or 0) + 1, fan_in)
    groups = groups.select(
        *_GROUP_KEYS, col("best.doc_id").alias("keep_id"), "group_size"
    )
    assignments = skew_lookup_join(leaves, groups, _GROUP_KEYS).select(
        *ROW_KEY, "digest", "keep_id", "group_size"
    )
    return checkpoint_and_free_shuffle(assignments.distinct(), result=True)


def _find_hash_collisions(texts: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return the digests of groups that contain more than one distinct text."""
    duplicate_keys = assignments.filter(col("group_size") > 1).select(
        struct(*ROW_KEY).alias("row")
    )
    members = texts.select(struct(*ROW_KEY).alias("row"), *_GROUP_KEYS, "text")
    groups = members.join(duplicate_keys, "row", "semi").groupBy(*_GROUP_KEYS)
    compared = groups.agg((F.min("text") != F.max("text")).alias("differs"))
    return compared.filter("differs").select("digest")
