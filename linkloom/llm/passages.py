"""Shared steps of the two passage deduplicators: anchor pairing, verification and span removal.

Each method samples *anchors* from every text. An anchor has a `key` and a word `position`, and
covers the windows of `length` words that start from `first` to `last`. Equal windows get equal
keys. A nonzero `context` is a hash of all words in those windows. Anchors are deduplicated by
context within a text, and a verified span is removed everywhere it occurs in that text.

Anchors are sorted and each is paired only with its neighbour, so a passage with a million copies
produces a chain of a million pairs and no document becomes a hot key. The candidate pairs are then
verified against the texts.

Similarity, unlike equality, is not transitive: variants of a passage may each resemble the original
but not each other. A near-duplicate method therefore adds a search for what this pairing misses.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    floor,
    greatest,
    lead,
    least,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from linkloom.llm.arrays import (
    run_start_mask,
    mix64,
    lengths_to_offsets,
    segment_indices,
    concat_ranges,
    duplicate_indices,
    true_runs,
)
from linkloom.llm.tasks import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    Columns,
    with_computed_columns,
    arrow_schema,
    join_on_row_key,
    unpack_block_column,
    pack_blocks,
    keyed_texts,
    take_row_keys,
    merge_spans,
    to_record_batch,
    scan,
    checkpoint_and_free_shuffle,
    iter_slices,
    array_union_agg,
    clean_text_column,
)
from linkloom.llm.words import NON_SPACE, RollingHash, Selection, TokenizedTexts
from linkloom.operators.skew import find_hot_keys, skew_lookup_join
from linkloom.scratch import temporary_tables
from linkloom.session import session_settings

_ANCHOR = "key BIGINT, context BIGINT, doc_id BIGINT, position INT, to_first SHORT, to_last SHORT"
_PAIRED = f"{_ANCHOR}, other_context BIGINT, other_id BIGINT, other_position INT, role TINYINT"
_EXCERPT = (
    "doc_id BIGINT, source_id BIGINT, source_hash BIGINT, start INT, excerpt STRING"
)
_MATCH = f"{ROW_KEY_SCHEMA}, source_id BIGINT, source_hash BIGINT, start INT, end INT"

_NEIGHBOUR = {
    "other_context": "context",
    "other_id": "doc_id",
    "other_position": "position",
}

# The opening rows of a sorted partition are paired with a copy of the previous one's closing row.
# Rows of a hot key that was salted across several buckets still have to be sorted.
_INNER, _OPENING, _CLOSING, _SPREAD = range(4)

# A packed anchor has the fields of `_ANCHOR`, plus a flag for whether its key is salted.
_RECORD = np.dtype("i8, i8, i8, i4, i2, i2, ?")
# A key is salted if it occurs more than this many times in one slice of texts.
_ANCHORS_PER_SLICE = 16

_EXCERPTS_AT_ONCE = 2000

# The checkpointed tables are mostly hashes, which gain nothing from Parquet dictionary encoding.
_PLAIN_TABLES = {"parquet.enable.dictionary": "false"}

# Takes tokenized texts and their rolling hash; yields the anchor keys and positions of each band.
Sampler = Callable[
    [TokenizedTexts, RollingHash], Iterator[tuple[np.ndarray, Selection]]
]
# Takes the word hashes of two texts' aligned regions and their offsets; returns duplicate spans.
Verifier = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
# Takes the texts and the matches between neighbours; returns the matches that are still missing.
Search = Callable[[DataFrame, DataFrame], DataFrame]


def cut_repeats(
    documents: DataFrame,
    length: int,
    sample: Sampler,
    verify: Verifier,
    search: Search | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Remove from each `text` the verified passages that also occur in a document with a lower id.

    Adds `removed_spans` (0-based word offsets, end exclusive), `n_removed` (word count), `source_ids`
    (the documents the spans were verified against) and `shares_passage` (also true for the sources).
    `search` is required unless `verify` accepts exact matches only. If `buckets` is set, anchors are
    shuffled to that many buckets in packed blocks, which gives the same pairs and is cheaper for a
    dense sample.
    """
    if length > np.iinfo(np.int16).max:
        raise ValueError(
            "The shortest passage to look for must have under 32,768 words"
        )
    texts = _deduplicate_hot_ids(
        keyed_texts(documents).filter(col("doc_id").isNotNull())
    )
    spark = documents.sparkSession
    with temporary_tables(spark), session_settings(spark, _PLAIN_TABLES):
        # Drop the anchor and excerpt tables before the search writes its own.
        with temporary_tables(spark):
            find_anchors = partial(_extract_anchors, sample=sample, length=length)
            if buckets:
                paired = _pair_in_buckets(texts, find_anchors, buckets)
                refined = _pair_in_buckets(
                    *_exhaustive_anchor_search(
                        texts, _ambiguous_anchors(paired), length
                    ),
                    buckets,
                )
            else:
                paired = pair_neighbours(
                    scan(texts.drop("text_hash"), _ANCHOR, find_anchors)
                )
                ambiguous_texts, find_anchors = _exhaustive_anchor_search(
                    texts, _ambiguous_anchors(paired), length
                )
                refined = pair_neighbours(
                    checkpoint_and_free_shuffle(
                        scan(ambiguous_texts, _ANCHOR, find_anchors)
                    )
                )
            seeds = paired.unionByName(refined).filter(col("other_id") != col("doc_id"))
            excerpts = checkpoint_and_free_shuffle(
                _extract_excerpts(texts, _merge_seeds(seeds, length))
            )
            matches = checkpoint_and_free_shuffle(
                _verify_matches(texts, excerpts, verify, length), result=True
            )
        if search:
            matches = matches.union(search(texts, matches))
        match_summary = checkpoint_and_free_shuffle(
            _aggregate_matches(matches), result=True
        )

    defaults = {"removed_spans": array(), "n_removed": lit(0), "source_ids": array()}
    annotated = join_on_row_key(
        documents, match_summary, **defaults, shares_passage=lit(False)
    )
    inputs = clean_text_column(), col("removed_spans"), col("text").isNull()
    return with_computed_columns(annotated, "text STRING", _remove_spans, *inputs)


def pair_neighbours(anchors: DataFrame) -> DataFrame:
    """Sort anchors by key, context and document, and pair each with its predecessor if keys match.

    Anchors that tie on all three share the first one's neighbour. Most anchors with a unique key are
    dropped. Range partitioning spreads a hot key over many tasks.
    """
    sort_cols = ["key", "context", "doc_id"]
    sorted_anchors = anchors.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols, "position"
    )
    schema = arrow_schema(_PAIRED)
    paired = sorted_anchors.mapInArrow(
        lambda batches: _pair_sorted_partition(batches, schema), _PAIRED
    )
    paired = checkpoint_and_free_shuffle(
        paired.withColumn("part", spark_partition_id())
    )

    # There is one closing row per partition, so they fit in a single task and can be broadcast.
    closing = paired.filter(col("role") == _CLOSING).select(
        lead("part").over(Window.orderBy("part")).alias("part"),
        "key",
        *(col(name).alias(alias) for alias, name in _NEIGHBOUR.items()),
    )
    opening = paired.filter(col("role") == _OPENING).drop(*_NEIGHBOUR)
    boundary_pairs = opening.join(broadcast(closing), ["part", "key"], "left")
    return (
        paired.filter(col("role") == _INNER)
        .unionByName(boundary_pairs)
        .drop("role", "part")
    )


def _pair_in_buckets(
    texts: DataFrame,
    find_anchors: Callable[[pa.RecordBatch], Iterator[Columns]],
    buckets: int,
) -> DataFrame:
    """Pair anchors from `find_anchors` like `pair_neighbours`, with a global sort for hot keys only."""
    anchor_schema = arrow_schema(_ANCHOR)
    schema = arrow_schema(_PAIRED)

    def pack_anchors(batch: pa.RecordBatch) -> Iterator[Columns]:
        key, context, doc_id, *position_cols = map(
            np.concatenate, zip(*find_anchors(batch))
        )
        order = duplicate_indices(key)
        counts = np.diff(np.flatnonzero(run_start_mask(key[order])), append=len(order))
        hot_idx = order[np.repeat(counts > _ANCHORS_PER_SLICE, counts)]
        is_salted = np.zeros(len(key), bool)
        is_salted[hot_idx] = True
        # Leave one anchor of a salted key in its bucket, to flag the key for other slices' anchors.
        partition_keys = key.astype(np.uint64)
        salted_idx = hot_idx[~run_start_mask(key[hot_idx])]
        partition_keys[salted_idx] = mix64(
            (key[salted_idx] + doc_id[salted_idx]).view(np.uint64)
        )
        records = np.rec.fromarrays(
            [key, context, doc_id, *position_cols, is_salted], dtype=_RECORD
        )
        yield pack_blocks(partition_keys, buckets, np.asarray(records))

    def pair_bucket(blocks: pa.Table) -> pa.Table:
        records = unpack_block_column(blocks["anchors"], _RECORD)
        *columns, is_salted = (records[name] for name in _RECORD.names)
        key, context, doc_id, position = columns[:4]
        order = duplicate_indices(key)
        group = np.cumsum(run_start_mask(key[order]))
        is_hot = np.isin(group, group[is_salted[order]], kind="table")
        hot_idx = np.union1d(np.flatnonzero(is_salted), order[is_hot])
        local_idx = order[~is_hot]
        local_idx = local_idx[
            np.lexsort(
                [values[local_idx] for values in (position, doc_id, context, key)]
            )
        ]
        sorted_anchors = to_record_batch(
            [values[local_idx] for values in columns], anchor_schema
        )
        placeholder_cols = [
            *[pa.nulls(len(hot_idx))] * len(_NEIGHBOUR),
            np.full(len(hot_idx), _SPREAD),
        ]
        unpaired = to_record_batch(
            [*(values[hot_idx] for values in columns), *placeholder_cols], schema
        )
        return pa.Table.from_batches(
            [*_pair_sorted_partition(iter([sorted_anchors]), schema), unpaired]
        )

    packed = scan(
        texts.drop("text_hash"), "bucket BIGINT, anchors BINARY", pack_anchors
    )
    rows = checkpoint_and_free_shuffle(
        packed.groupBy("bucket").applyInArrow(pair_bucket, _PAIRED)
    )
    hot_pairs = pair_neighbours(
        rows.filter(col("role") == _SPREAD).select(*anchor_schema.names)
    )
    return (
        rows.filter(col("role").isin(_INNER, _OPENING))
        .drop("role")
        .unionByName(hot_pairs)
    )


def _deduplicate_hot_ids(texts: DataFrame) -> DataFrame:
    """Deduplicate rows with a hot id, so that joins on id do not send every copy to one task."""
    hot_keys = find_hot_keys(texts, "doc_id")
    if not hot_keys:
        return texts
    is_hot = hot_keys.contain("doc_id")
    return texts.filter(~is_hot).union(texts.filter(is_hot).distinct())


def _pair_sorted_partition(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Pair a sorted partition's anchors, carrying each batch's last row and its neighbour forward."""
    carryover = None
    for batch in filter(len, batches):
        num_carried = len(carryover) if carryover else 0
        rows = pa.concat_batches([carryover, batch]) if carryover else batch
        key, context, doc_id = (
            rows[name].to_numpy() for name in ("key", "context", "doc_id")
        )
        run_start = np.where(
            run_start_mask(key, context, doc_id), np.arange(len(rows)), 0
        )
        prev_idx = np.maximum.accumulate(run_start) - 1
        has_neighbour = (prev_idx >= 0) & (key[prev_idx] == key)
        may_match_next = key[np.minimum(np.arange(len(rows)) + 1, len(rows) - 1)] == key
        may_repeat = ~run_start_mask(key) | may_match_next | (prev_idx < 0)

        output_idx = num_carried + np.flatnonzero(may_repeat[num_carried:])
        neighbours = rows.take(
            pa.array(prev_idx[output_idx], mask=~has_neighbour[output_idx])
        )
        neighbour_cols = [neighbours[name] for name in _NEIGHBOUR.values()]
        roles = np.where(prev_idx[output_idx] < 0, _OPENING, _INNER)
        yield to_record_batch(
            [*rows.take(output_idx).columns, *neighbour_cols, roles], schema
        )
        carryover = rows.take(
            [row for row in (prev_idx[-1], len(rows) - 1) if row >= 0]
        )
    if carryover:
        yield to_record_batch(
            [*carryover[-1:].columns, *[[None]] * 3, [_CLOSING]], schema
        )


def _extract_anchors(
    batch: pa.RecordBatch, sample: Sampler, length: int
) -> Iterator[Columns]:
    """Yield anchors, encoding `first` and `last` as offsets back from the position to save space."""
    words = TokenizedTexts(batch["text"], NON_SPACE)
    hashes = RollingHash(words.hashes())
    for band, (keys, selection) in enumerate(sample(words, hashes)):
        rows, positions = words.locate(selection.position)
        to_first, to_last = (
            selection.position - selection.first,
            selection.position - selection.last,
        )
        contexts = hashes.between(selection.first, selection.last + length).view(
            np.int64
        )
        contexts = (contexts + 2 * to_first) | 1
        duplicates, keep_mask = duplicate_indices(contexts), np.ones(len(rows), bool)
        keep_mask[duplicates] = run_start_mask(contexts[duplicates], rows[duplicates])
        # Contexts on a single band are enough to find every exact duplicate.
        hash_cols = keys[keep_mask].view(np.int64), contexts[keep_mask] * (band == 0)
        position_cols = (values[keep_mask] for values in (positions, to_first, to_last))
        yield *hash_cols, batch["doc_id"].to_numpy()[rows[keep_mask]], *position_cols


def _ambiguous_anchors(paired: DataFrame) -> DataFrame:
    """Return the anchors whose neighbour may not be their best match.

    A neighbour with the same context covers all of an anchor's windows, and a key with two anchors
    has only one possible pair. That leaves the first anchor per context for keys with three or more.
    """
    with_context = paired.filter(col("context") != 0)
    is_ambiguous = (count("*") > 2) & (F.min("context") != F.max("context"))
    is_shared = F.min("doc_id") != F.max("doc_id")
    ambiguous_keys = (
        with_context.groupBy("key")
        .agg((is_ambiguous & is_shared).alias("crowded"))
        .filter("crowded")
    )
    first_per_context = with_context.filter(
        ~col("context").eqNullSafe(col("other_context"))
    )
    return skew_lookup_join(first_per_context, ambiguous_keys, "key", "semi")


def _exhaustive_anchor_search(
    texts: DataFrame, anchors: DataFrame, length: int
) -> tuple[DataFrame, Callable[[pa.RecordBatch], Iterator[Columns]]]:
    """Return the anchors' texts and a function yielding one anchor per window, keyed by its hash."""

    def find_anchors(batch: pa.RecordBatch) -> Iterator[Columns]:
        words = TokenizedTexts(batch["text"], NON_SPACE)
        rows, ranges = _flatten_requests(batch)
        first = ranges["first"].to_numpy()
        last = np.minimum(ranges["last"].to_numpy(), words.counts[rows] - length)
        counts = np.maximum(last - first + 1, 0)
        rows = np.repeat(rows, counts)
        positions = concat_ranges(first, counts)
        starts = words.offsets[rows] + positions
        keys = (
            RollingHash(words.hashes()).between(starts, starts + length).view(np.int64)
        )
        zeros = np.zeros(len(keys), np.int64)
        yield keys, zeros, batch["doc_id"].take(rows), positions, zeros, zeros

    first, last = _window_range(col("position"))
    requests = anchors.select("doc_id", first.alias("first"), last.alias("last"))
    return _with_requests(texts.drop("text_hash"), requests), find_anchors


def _window_range(position: Column) -> tuple[Column, Column]:
    return position - col("to_first"), position - col("to_last")


def _merge_seeds(seeds: DataFrame, length: int) -> DataFrame:
    """Return the word ranges (`start`, `end`) that may recur in a later `target_id` at a `shift`.

    Seeds on the same alignment diagonal of two texts are merged, so a long copy becomes one region.
    """
    is_earlier = col("doc_id") < col("other_id")
    position = col("position")
    other_position = col("other_position")
    first, last = _window_range(when(is_earlier, position).otherwise(other_position))
    spans = seeds.select(
        least("doc_id", "other_id").alias("doc_id"),
        greatest("doc_id", "other_id").alias("target_id"),
        when(is_earlier, other_position - position)
        .otherwise(position - other_position)
        .alias("shift"),
        first.alias("start"),
        (last + length).alias("end"),
    )
    # Spans that start within `length` words of each other overlap, so pre-aggregate before sorting.
    diagonal = ["doc_id", "target_id", "shift"]
    start_bin = floor(col("start") / length)
    binned = spans.repartition("doc_id").groupBy(*diagonal, start_bin.alias("cell"))
    bounds = F.min("start").alias("start"), F.max("end").alias("end")
    return merge_spans(binned.agg(*bounds), diagonal)


def _extract_excerpts(texts: DataFrame, regions: DataFrame) -> DataFrame:
    """Extract each region's text, with the later document's id and the `start` in that document."""

    def extract_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        words = TokenizedTexts(batch["text"], NON_SPACE)
        rows, requests = _flatten_requests(batch)
        shift = requests["shift"].to_numpy()
        start = np.maximum(requests["start"].to_numpy(), np.maximum(-shift, 0))
        end = np.minimum(requests["end"].to_numpy(), words.counts[rows])
        non_empty = np.flatnonzero(start < end)
        for chunk in np.array_split(non_empty, 1 + len(non_empty) // _EXCERPTS_AT_ONCE):
            text_starts = words.offsets[rows[chunk]]
            excerpts = words.strings(
                text_starts + start[chunk], text_starts + end[chunk] - 1
            )
            source_keys = take_row_keys(batch, rows[chunk])
            yield requests["target_id"].take(chunk), *source_keys, (start + shift)[
                chunk
            ], excerpts

    return scan(_with_requests(texts, regions), _EXCERPT, extract_batch)


def _verify_matches(
    texts: DataFrame, excerpts: DataFrame, verify: Verifier, length: int
) -> DataFrame:
    """Align each excerpt with the later document's words and return the spans `verify` confirms."""

    def verify_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        words = TokenizedTexts(batch["text"], NON_SPACE)
        hashes = words.hashes()
        is_confirmed = np.zeros(len(words), bool)
        all_rows, all_requests = _flatten_requests(batch)
        for chunk in iter_slices(all_requests["excerpt"]):
            rows = all_rows[chunk]
            requests = all_requests[chunk]
            source_words = TokenizedTexts(requests["excerpt"], NON_SPACE)
            start = requests["start"].to_numpy()
            # An excerpt may extend past either end of the text.
            skipped = np.maximum(-start, 0)
            lengths = np.maximum(
                np.minimum(words.counts[rows] - start, source_words.counts) - skipped, 0
            )
            offsets = lengths_to_offsets(lengths)
            target_idx = concat_ranges(words.offsets[rows] + start + skipped, lengths)
            source_hashes = source_words.hashes()[
                concat_ranges(source_words.offsets[:-1] + skipped, lengths)
            ]
            span_starts, span_ends = verify(hashes[target_idx], source_hashes, offsets)

            is_confirmed[
                concat_ranges(
                    target_idx[span_starts], span_ends - span_starts - length + 1
                )
            ] = True
            source_keys = requests.select(["source_id", "source_hash"]).take(
                segment_indices(offsets, span_starts)
            )
            rows, starts = words.locate(target_idx[span_starts])
            yield *take_row_keys(
                batch, rows
            ), *source_keys.columns, starts, starts + span_ends - span_starts

        span_starts, span_ends = _find_repeated_spans(
            words, RollingHash(hashes), is_confirmed, length
        )
        rows, starts = words.locate(span_starts)
        yield *take_row_keys(batch, rows), *[
            pa.nulls(len(rows))
        ] * 2, starts, starts + span_ends - span_starts

    return scan(_with_requests(texts, excerpts), _MATCH, verify_batch)


def _find_repeated_spans(
    words: TokenizedTexts, hashes: RollingHash, is_confirmed: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word spans where a confirmed window recurs within the same text."""
    starts = words.window_starts(length)
    window_keys = hashes.grams(length)[starts].view(np.int64) + words.rows()[starts]
    order = duplicate_indices(window_keys)
    group = np.cumsum(run_start_mask(window_keys[order]))
    starts = starts[order]
    is_repeated = np.zeros(len(words), bool)
    is_repeated[starts] = np.isin(group, group[is_confirmed[starts]], kind="table")
    run_starts, run_ends = true_runs(is_repeated & ~is_confirmed, words.offsets)
    return run_starts, run_ends + length - 1


def _with_requests(texts: DataFrame, requests: DataFrame) -> DataFrame:
    """Inner join the texts with an array of the distinct requests for each id."""
    request_set = collect_set(struct(*requests.drop("doc_id").columns)).alias(
        "requests"
    )
    return texts.join(
        requests.repartition("doc_id").groupBy("doc_id").agg(request_set), "doc_id"
    )


def _flatten_requests(batch: pa.RecordBatch) -> tuple[np.ndarray, pa.RecordBatch]:
    counts = pc.list_value_length(batch["requests"]).to_numpy()
    flattened = pa.RecordBatch.from_struct_array(batch["requests"].flatten())
    return np.repeat(np.arange(len(batch)), counts), flattened


def _aggregate_matches(matches: DataFrame) -> DataFrame:
    spans = merge_spans(matches, ROW_KEY, collect_set("source_id").alias("source_ids"))
    sources = matches.select("source_id", "source_hash").dropna().toDF(*ROW_KEY)
    span = when(col("start").isNotNull(), struct("start", "end"))
    by_row = spans.unionByName(sources, allowMissingColumns=True).groupBy(*ROW_KEY)
    return by_row.agg(
        sort_array(collect_list(span)).alias("removed_spans"),
        F.sum(col("end") - col("start")).alias("n_removed"),
        array_union_agg("source_ids").alias("source_ids"),
        lit(True).alias("shares_passage"),
    )


def _remove_spans(texts: pa.Array, spans: pa.Array, is_null: pa.Array) -> Columns:
    """Remove each span of words along with its trailing whitespace."""
    counts = pc.list_value_length(spans).to_numpy()
    words = TokenizedTexts(texts.filter(counts > 0), NON_SPACE)
    rows = np.repeat(np.arange(len(words.counts)), counts[counts > 0])
    span_starts, span_ends = (
        words.offsets[rows] + bounds.to_numpy() for bounds in spans.flatten().flatten()
    )
    text_ends = words.byte_offsets[1:] - 1
    span_byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[span_ends], text_ends[rows]
    )

    # Each retained segment runs from a text start or span end to the next span start or text end.
    starts = np.sort(np.concatenate([words.byte_offsets[:-1], span_byte_ends])).tolist()
    ends = np.sort(np.concatenate([words.starts[span_starts], text_ends])).tolist()
    segments = pa.array(
        [words.data[start:end] for start, end in zip(starts, ends)], texts.type
    )
    by_text = pa.ListArray.from_arrays(
        lengths_to_offsets(counts[counts > 0] + 1), segments
    )
    deduplicated = pc.binary_join(by_text, pa.scalar("", texts.type))
    return [
        pc.if_else(is_null, None, pc.replace_with_mask(texts, counts > 0, deduplicated))
    ]
