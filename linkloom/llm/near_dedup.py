"""Detect near-duplicate documents with min-max hashing and locality-sensitive hashing (LSH).

Each permutation of a shingle set yields a minimum and a maximum. Either one matches between two
sets with probability equal to their Jaccard similarity, and the two are slightly anticorrelated,
so half the permutations give a signature of the usual length with lower variance. Signatures are
split into bands, and documents with an identical band share a bucket.

Buckets are never expanded into all their pairs, and are never truncated:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each member of a bucket is compared with the bucket's first member, the pivot.
3. In buckets where that does not link all members, they are indexed by their rarest shingles
   (prefix filtering). Two similar sets must share one of those, which prunes most outliers without
   a comparison. The rest are compared with the most representative document for each such shingle.
4. All remaining candidate pairs from the index that span different components are compared.

The connected components are therefore the same as those of an all-pairs comparison within every
bucket. Every link is verified against the full shingle sets.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    monotonically_increasing_id,
    row_number,
    size,
    struct,
)

from linkloom.llm.arrays import (
    run_start_mask,
    mix64,
    lengths_to_offsets,
    permutation_multipliers,
    concat_ranges,
    segment_sums,
)
from linkloom.llm.tasks import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    Columns,
    join_on_row_key,
    keyed_texts,
    scan,
    checkpoint_and_free_shuffle,
)
from linkloom.llm.words import NON_SPACE, RollingHash, TokenizedTexts
from linkloom.operators.components import weak_components
from linkloom.operators.skew import SALT, HotKeys, find_hot_keys, skew_lookup_join
from linkloom.scratch import temporary_tables

_SKETCH = f"{ROW_KEY_SCHEMA}, n_shingles BIGINT, digest BINARY, buckets ARRAY<BIGINT>"


def mark_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    bands: int = 32,
    rows_per_band: int = 5,
) -> DataFrame:
    """Add `n_shingles`, `component_id` (the smallest id in the connected component) and `kept`.

    Documents are linked if their shingle sets have a Jaccard similarity of at least `threshold`.
    With the default bands, a pair at exactly 0.8 has a false negative rate of 3 in a million.
    Words are split on ASCII whitespace, with A-Z lower-cased, and shingles are 64-bit hashes.

    A text with fewer than `shingle_words` words is a single shingle. Null and blank texts have no
    shingles; like rows with a null id, they are never linked and are always kept. Rows with the
    same id share a component. Other columns pass through unless their names collide with the new
    ones. Empty input gives empty output.
    """
    if (
        not 0 < threshold <= 1
        or bands % 2
        or min(shingle_words, bands, rows_per_band) < 1
    ):
        raise ValueError(
            "Needs 0 < threshold <= 1, an even number of bands and positive sizes"
        )
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    texts = keyed_texts(documents)
    with temporary_tables(documents.sparkSession):
        sketches = checkpoint_and_free_shuffle(
            _compute_sketches(texts, shingle_words, bands, rows_per_band)
        )
        linkable = sketches.filter((col("n_shingles") > 0) & col("doc_id").isNotNull())
        distinct_sets = _distinct_sets(linkable)
        representatives = distinct_sets.select("digest", col("doc_id").alias("dst"))
        hot = find_hot_keys(sketches, "digest", "doc_id")
        exact_links = skew_lookup_join(
            linkable.select("digest", "doc_id"), representatives, "digest", hot=hot
        )
        exact_links = (
            exact_links.filter(col("doc_id") != col("dst"))
            .drop("digest")
            .toDF("src", "dst")
        )

        members = _bucket_members(distinct_sets)
        shingles = checkpoint_and_free_shuffle(
            _candidate_shingles(texts, distinct_sets, members, shingle_words)
        )
        components = _find_duplicate_components(
            exact_links, members, shingles, min_similarity
        )
        assignments = _with_component(
            sketches.select(*ROW_KEY, "n_shingles"), components, hot
        )
        assignments = checkpoint_and_free_shuffle(assignments.distinct(), result=True)
    marked = join_on_row_key(
        documents, assignments.withColumnRenamed("component", "component_id")
    )
    return marked.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as one flat array, plus the offsets."""
    words = TokenizedTexts(texts, NON_SPACE)
    lengths = np.minimum(words.counts, shingle_words)
    counts = np.where(words.counts > 0, words.counts - lengths + 1, 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    shingles = RollingHash(words.hashes()).between(
        starts, starts + np.repeat(lengths, counts)
    )
    offsets = lengths_to_offsets(counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_new = run_start_mask(shingles)
    is_new[offsets[:-1][counts > 0]] = True
    return shingles[is_new], lengths_to_offsets(segment_sums(is_new, offsets))


def min_max_signatures(
    shingles: np.ndarray, offsets: np.ndarray, count: int
) -> np.ndarray:
    """Return one column per set: its minima under `count` permutations, then its maxima."""
    non_empty = np.flatnonzero(np.diff(offsets))
    signatures = np.zeros((2, count, len(offsets) - 1), np.uint32)
    high_bits = (shingles >> np.uint64(32)).astype(np.uint32)
    for i, multiplier in enumerate(permutation_multipliers(count).astype(np.uint32)):
        permuted = high_bits * multiplier
        signatures[0, i, non_empty] = np.minimum.reduceat(permuted, offsets[non_empty])
        signatures[1, i, non_empty] = np.maximum.reduceat(permuted, offsets[non_empty])
    return signatures.reshape(2 * count, -1)


def _compute_sketches(
    texts: DataFrame, shingle_words: int, bands: int, rows_per_band: int
) -> DataFrame:
    """Compute each row's shingle set size, 128-bit set digest and LSH bucket for every band."""

    def sketch_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        shingles, offsets = shingle_sets(batch["text"], shingle_words)
        signatures = min_max_signatures(shingles, offsets, bands * rows_per_band // 2)
        # A band is all minima or all maxima, so its values come from different permutations.
        buckets = permutation_multipliers(bands)[:, None]
        for values in signatures.reshape(bands, rows_per_band, -1).swapaxes(0, 1):
            buckets = mix64(buckets + values)
        buckets = pa.FixedSizeListArray.from_arrays(
            buckets.T.ravel().view(np.int64), bands
        )
        digest_halves = np.column_stack(
            [segment_sums(shingles, offsets), segment_sums(mix64(shingles), offsets)]
        )
        digests = [digest.tobytes() for digest in digest_halves]
        yield batch["doc_id"], batch["text_hash"], np.diff(offsets), digests, buckets

    return scan(texts, _SKETCH, sketch_batch)


def _distinct_sets(sketches: DataFrame) -> DataFrame:
    """Deduplicate shingle sets, giving each a `node` id and the row key of its first document."""
    first = F.min(struct(*ROW_KEY, "buckets")).alias("first")
    node = monotonically_increasing_id().alias("node")
    return checkpoint_and_free_shuffle(
        sketches.groupBy("digest").agg(first).select(node, "digest", "first.*")
    )


def _bucket_members(distinct_sets: DataFrame) -> DataFrame:
    """Return each `node` of every multi-node `bucket`, with its smallest node as `pivot`."""
    entries = distinct_sets.select("node", explode("buckets").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(F.count("*"), F.min("node"))
    shared_buckets = buckets.toDF("bucket", "count", "pivot").filter(col("count") > 1)
    return checkpoint_and_free_shuffle(
        skew_lookup_join(entries, shared_buckets, "bucket")
    )


def _candidate_shingles(
    texts: DataFrame, distinct_sets: DataFrame, members: DataFrame, shingle_words: int
) -> DataFrame:
    """Return the `doc_id` and full `shingles` set, only for nodes that share a bucket."""

    def shingle_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        shingles, offsets = shingle_sets(batch["text"], shingle_words)
        shingle_lists = pa.ListArray.from_arrays(offsets, shingles.view(np.int64))
        yield batch["node"], batch["doc_id"], shingle_lists

    row_key = struct(*ROW_KEY).alias("row")
    candidates = distinct_sets.join(members, "node", "semi").select(row_key, "node")
    candidate_texts = (
        texts.select(row_key, "text").join(candidates, "row").dropDuplicates(["row"])
    )
    schema = "node BIGINT, doc_id BIGINT, shingles ARRAY<BIGINT>"
    return scan(
        candidate_texts.select("node", "row.doc_id", "text"), schema, shingle_batch
    )


def _find_duplicate_components(
    exact_links: DataFrame, members: DataFrame, shingles: DataFrame, least: Fraction
) -> DataFrame:
    """Return the connected `component` of each document id (`page`) that has a link."""
    hot = find_hot_keys(members, "pivot", "bucket")
    pivot_comparisons = _compare(
        _canonicalise_pairs(members.select("node", "pivot")), shingles, least, hot
    )
    mismatches = (
        pivot_comparisons.filter(~col("similar")).select("a", "b").toDF("pivot", "node")
    )
    large_bucket_members = members.filter(col("count") > 2)
    unresolved_buckets = (
        large_bucket_members.join(mismatches, ["pivot", "node"], "semi")
        .select("bucket")
        .distinct()
    )
    unresolved_nodes = skew_lookup_join(
        large_bucket_members, unresolved_buckets, "bucket", "semi", hot
    ).select("node")
    prefixes = _prefix_shingles(shingles.join(unresolved_nodes, "node", "semi"), least)

    def compare_new_pairs(pairs: DataFrame, already_compared: DataFrame) -> DataFrame:
        pairs = checkpoint_and_free_shuffle(
            _canonicalise_pairs(pairs).join(already_compared, ["a", "b"], "anti")
        )
        if pairs.isEmpty():
            return already_compared.limit(0)
        return _compare(pairs, shingles, least, find_hot_keys(pairs, "a", "b"))

    hot = find_hot_keys(prefixes, "shingle", "doc_id")
    comparisons = pivot_comparisons.union(
        compare_new_pairs(_representative_pairs(prefixes, hot), pivot_comparisons)
    )
    components = weak_components(
        checkpoint_and_free_shuffle(exact_links.union(_links(comparisons)))
    )

    labelled_prefixes = checkpoint_and_free_shuffle(
        _with_component(prefixes, components, hot)
    )
    cross_links = _links(
        compare_new_pairs(_cross_component_pairs(labelled_prefixes, hot), comparisons)
    )
    if cross_links.isEmpty():
        return components
    return weak_components(cross_links.union(components.select("page", "component")))


def _canonicalise_pairs(pairs: DataFrame) -> DataFrame:
    endpoints = F.least(*pairs.columns).alias("a"), greatest(*pairs.columns).alias("b")
    return pairs.select(*endpoints).filter(col("a") != col("b")).distinct()


def _compare(
    pairs: DataFrame, shingles: DataFrame, least: Fraction, hot: HotKeys
) -> DataFrame:
    """Flag node pairs `a` < `b` as `similar` if their exact Jaccard similarity reaches `least`.

    The nodes' document ids are returned as `src` and `dst`.
    """
    for node_col, id_col in ("b", "dst"), ("a", "src"):
        pairs = skew_lookup_join(
            pairs, shingles.toDF(node_col, id_col, f"of_{node_col}"), node_col, hot=hot
        )
    n_shared = size(array_intersect("of_a", "of_b")).cast("bigint")
    total_size = size("of_a").cast("bigint") + size("of_b")
    is_similar = (
        n_shared * (least.numerator + least.denominator) >= total_size * least.numerator
    )
    return checkpoint_and_free_shuffle(
        pairs.select("a", "b", "src", "dst", is_similar.alias("similar"))
    )


def _links(comparisons: DataFrame) -> DataFrame:
    return comparisons.filter("similar").select("src", "dst")


def _prefix_shingles(shingles: DataFrame, least: Fraction) -> DataFrame:
    """Return each `shingle` that could be the rarest one a `node` shares with a similar set.

    In ascending frequency order, their whole intersection would then lie at or after this shingle.
    That gives an upper bound, `reach`, on the other set's size. The smaller of two such sets has
    `size <= reach`.
    """
    entries = checkpoint_and_free_shuffle(shingles).select(
        "node",
        "doc_id",
        size("shingles").alias("size"),
        explode("shingles").alias("shingle"),
    )
    shared_shingles = entries.groupBy("shingle").count().filter(col("count") > 1)
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "shingle")
    ranked = skew_lookup_join(entries, shared_shingles, "shingle").withColumn(
        "remaining", row_number().over(frequency_window).cast("bigint")
    )
    overlap_weight = least.numerator + least.denominator
    max_other_size = expr(f"remaining * {overlap_weight} div {least.numerator}") - col(
        "size"
    )
    in_prefix = col("remaining") <= max_other_size
    return checkpoint_and_free_shuffle(
        ranked.filter(in_prefix)
        .withColumn("reach", max_other_size)
        .drop("count", "remaining")
    )


def _representative_pairs(prefixes: DataFrame, hot: HotKeys) -> DataFrame:
    """Pair each node with the representative of each of its prefix shingles, if sizes allow.

    The representative is the node with the smallest share of rarer shingles.
    """
    slack = (col("reach") / col("size")).alias("slack")
    representatives = prefixes.groupBy("shingle").agg(
        F.max(struct(slack, "node", "size", "reach")).alias("other")
    )
    size_filter = (col("other.size") <= col("reach")) & (
        col("size") <= col("other.reach")
    )
    pairs = skew_lookup_join(prefixes, representatives, "shingle", hot=hot).filter(
        size_filter
    )
    return pairs.select("node", col("other.node").alias("other"))


def _cross_component_pairs(labelled_prefixes: DataFrame, hot: HotKeys) -> DataFrame:
    """Return all pairs from different components that pass the prefix and size filters.

    Components are joined before their members, so pairs within a component are never generated.
    """
    smaller = labelled_prefixes.filter(col("size") <= col("reach"))
    smaller = smaller.select("shingle", "component", "size", "node", "reach")
    join_keys = ["shingle", "other_component", "other_size"]
    smaller = smaller.toDF(*join_keys, "other", "other_reach")

    max_other_size = F.least("reach", "size")
    groups = labelled_prefixes.groupBy("shingle", "component").agg(
        F.max(max_other_size).alias("most")
    )
    component_pairs = skew_lookup_join(
        groups, smaller.select(*join_keys).distinct(), "shingle", hot=hot
    ).filter(
        (col("component") != col("other_component"))
        & (col("other_size") <= col("most"))
    )
    probes = hot.scatter(labelled_prefixes, "shingle").join(
        hot.replicate(component_pairs, "shingle"), ["shingle", "component", SALT]
    )
    probes = probes.drop(SALT).filter(col("other_size") <= max_other_size)
    pairs = hot.scatter(smaller, "shingle").join(
        hot.replicate(probes, "shingle"), [*join_keys, SALT]
    )
    return pairs.filter(col("size") <= col("other_reach")).select("node", "other")


def _with_component(rows: DataFrame, components: DataFrame, hot: HotKeys) -> DataFrame:
    component_lookup = components.select(col("page").alias("doc_id"), "component")
    joined = skew_lookup_join(rows, component_lookup, "doc_id", "left", hot)
    return joined.withColumn("component", coalesce("component", "doc_id"))
