"""Detect benchmark contamination in training documents using winnowing fingerprints.

Documents and benchmark items are fingerprinted with the minimum k-gram hash of each sliding window
of words. Identical windows select the same hash, so joining on fingerprints finds every shared span
at least one window long. Each candidate match is then expanded to the windows that selected it,
those windows are compared exactly, and the matching ones are merged into spans.

The benchmark can be arbitrarily large. Tasks receive only a Bloom filter of its fingerprints, which
avoids shuffling the fingerprints of uncontaminated text. Thousands of items may share a template,
so each match carries only a hash of its item set, and item sets are deduplicated per document.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from linkloom.llm.arrays import lengths_to_offsets, concat_ranges
from linkloom.llm.key_filter import BloomFilter
from linkloom.llm.tasks import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    Columns,
    join_on_row_key,
    keyed_texts,
    take_row_keys,
    merge_spans,
    scan,
    checkpoint_and_free_shuffle,
    clean_text_column,
)
from linkloom.llm.words import ALPHANUMERIC, RollingHash, Selection, TokenizedTexts
from linkloom.operators.skew import find_hot_keys, skew_lookup_join, salted_join
from linkloom.scratch import temporary_tables

# Fingerprint schema. `words` begins at `start` and covers the `width`-word windows that selected it.
_PRINT = "fingerprint BIGINT, width INT, start INT, words ARRAY<STRING>"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 10,
    gram_words: int = 6,
) -> DataFrame:
    """Add the `n_words`, `hit_spans`, `n_hit`, `item_ids` and `contaminated` columns.

    A word is a hit if it is part of a match with `window_words` consecutive words of a benchmark
    item (`item_id`, `text`), or with an entire shorter item. Matching ignores ASCII case and
    punctuation. `hit_spans` holds zero-based, end-exclusive word offsets, and `item_ids` is
    deduplicated and sorted.

    Null and empty texts have no words in either input. An item with a null ID produces hits but is
    omitted from `item_ids`. Each row is evaluated on its full text regardless of ID, so duplicate
    rows get the same result. An empty benchmark produces no hits.
    """
    if not 1 <= gram_words <= window_words:
        raise ValueError("gram_words must be between 1 and window_words")
    with temporary_tables(documents.sparkSession):
        item_fingerprints = checkpoint_and_free_shuffle(
            _winnow_items(benchmark, window_words, gram_words)
        )
        scanned = checkpoint_and_free_shuffle(
            _winnow_documents(documents, item_fingerprints, gram_words)
        )
        word_counts = scanned.filter(col("fingerprint").isNull()).select(
            *ROW_KEY, "n_words"
        )
        doc_fingerprints = scanned.filter(col("fingerprint").isNotNull()).drop(
            "n_words"
        )

        hot_keys = find_hot_keys(doc_fingerprints, "fingerprint")
        candidates = skew_lookup_join(
            doc_fingerprints,
            item_fingerprints.select("fingerprint").distinct(),
            "fingerprint",
            "semi",
            hot_keys,
        )
        item_windows = checkpoint_and_free_shuffle(
            _expand_to_windows(item_fingerprints).select("window", "item_id").distinct()
        )
        item_sets = _hash_item_sets(item_windows)
        matches = skew_lookup_join(
            checkpoint_and_free_shuffle(_expand_to_windows(candidates).distinct()),
            item_sets,
            "window",
        )
        matches = checkpoint_and_free_shuffle(matches.drop("window"))
        spans_and_counts = merge_spans(matches, ROW_KEY).unionByName(
            word_counts, allowMissingColumns=True
        )
        matched_items = _matched_items(matches, item_sets, item_windows)

        span = when(col("start").isNotNull(), struct("start", "end"))
        by_row = spans_and_counts.unionByName(
            matched_items, allowMissingColumns=True
        ).groupBy(*ROW_KEY)
        results = by_row.agg(
            F.max("n_words").alias("n_words"),
            sort_array(collect_list(span)).alias("hit_spans"),
            coalesce(F.sum(col("end") - col("start")), lit(0)).alias("n_hit"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
        results = checkpoint_and_free_shuffle(results, result=True)
    return join_on_row_key(documents, results).withColumn(
        "contaminated", col("n_hit") > 0
    )


def _hash_item_sets(item_windows: DataFrame) -> DataFrame:
    """Return one row per `window` with `item_set`, a 128-bit hash of the items containing it."""
    hash_parts = (F.hex(bit_xor(xxhash64(lit(seed), "item_id"))) for seed in range(2))
    return item_windows.groupBy("window").agg(
        concat_ws(":", *hash_parts).alias("item_set")
    )


def _matched_items(
    matches: DataFrame, item_sets: DataFrame, item_windows: DataFrame
) -> DataFrame:
    """Expand the item sets matched by each row into (row key, `item_id`) pairs."""
    representatives = item_sets.groupBy("item_set").agg(F.min("window").alias("window"))
    members = checkpoint_and_free_shuffle(
        skew_lookup_join(item_windows, representatives, "window").drop("window")
    )
    matched_sets = checkpoint_and_free_shuffle(
        matches.select(*ROW_KEY, "item_set").distinct()
    )
    return salted_join(matched_sets, members, "item_set").drop("item_set")


def _winnow_items(
    benchmark: DataFrame, window_words: int, gram_words: int
) -> DataFrame:
    """Fingerprint every benchmark item, capping the window width at the item's length."""

    def fingerprint_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        words = TokenizedTexts(batch["text"], ALPHANUMERIC)
        hashes = RollingHash(words.hashes())
        widths = np.minimum(words.counts, window_words)
        for width in np.unique(widths[widths > 0]).tolist():
            fingerprints, selection = _winnow(words, hashes, width, gram_words)
            indices = np.flatnonzero(
                widths[words.locate(selection.position)[0]] == width
            )
            rows, columns = _build_fingerprint_columns(
                words, width, fingerprints, selection, indices
            )
            yield batch["item_id"].take(rows), *columns

    items = benchmark.select("item_id", clean_text_column().alias("text"))
    return scan(items, f"item_id {items.dtypes[0][1]}, {_PRINT}", fingerprint_batch)


def _winnow_documents(
    documents: DataFrame, item_fingerprints: DataFrame, gram_words: int
) -> DataFrame:
    """Return one `n_words` row per document, plus one row per candidate fingerprint."""
    widths = [
        row.width for row in item_fingerprints.select("width").distinct().collect()
    ]
    bloom_filter = BloomFilter(item_fingerprints, "fingerprint")

    def fingerprint_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        words = TokenizedTexts(batch["text"], ALPHANUMERIC)
        hashes = RollingHash(words.hashes())
        yield batch["doc_id"], batch["text_hash"], words.counts, *[
            pa.nulls(len(batch))
        ] * 4
        for width in widths:
            fingerprints, selection = _winnow(words, hashes, width, gram_words)
            rows, columns = _build_fingerprint_columns(
                words,
                width,
                fingerprints,
                selection,
                bloom_filter.passing(fingerprints),
            )
            yield *take_row_keys(batch, rows), words.counts[rows], *columns

    return scan(
        keyed_texts(documents),
        f"{ROW_KEY_SCHEMA}, n_words BIGINT, {_PRINT}",
        fingerprint_batch,
    )


def _winnow(
    words: TokenizedTexts, hashes: RollingHash, width: int, gram_words: int
) -> tuple[np.ndarray, Selection]:
    gram_words = min(gram_words, width)
    gram_hashes = hashes.grams(gram_words)
    selection = words.minimisers(gram_hashes, gram_words, width)
    return gram_hashes[selection.position].view(np.int64), selection


def _build_fingerprint_columns(
    words: TokenizedTexts,
    width: int,
    fingerprints: np.ndarray,
    selection: Selection,
    kept: np.ndarray,
) -> tuple[np.ndarray, Columns]:
    """Return source row indices and `_PRINT` columns for the fingerprints indexed by `kept`."""
    first_word = selection.first[kept]
    lengths = selection.last[kept] + width - first_word
    word_lists = pa.ListArray.from_arrays(
        lengths_to_offsets(lengths), words.strings(concat_ranges(first_word, lengths))
    )
    rows, starts = words.locate(first_word)
    return rows, (fingerprints[kept], np.full(len(kept), width), starts, word_lists)


def _expand_to_windows(fingerprints: DataFrame) -> DataFrame:
    """Explode each fingerprint into one row per `window` that selected it, with `start` and `end`."""
    shift = explode(sequence(lit(0), size("words") - col("width")))
    start = col("start") + col("shift")
    window = array_join(F.slice("words", col("shift") + 1, col("width")), " ")
    expanded = fingerprints.withColumn("shift", shift).withColumns(
        {"window": window, "start": start, "end": start + col("width")}
    )
    return expanded.drop("fingerprint", "width", "words", "shift")
