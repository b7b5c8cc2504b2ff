"""Exhaustive search for the near-duplicate passages that neighbour pairing misses.

Similarity, unlike equality, is not transitive, so the source of a passage may be any earlier
document. Three steps prune the candidates without introducing false negatives:

1. Tag each shingle that also occurs in another document. Only *regions* that consist mostly of
   shared shingles can contain a passage or its source, which excludes short lines however frequent.
2. A region that may still have words to remove is a *target*. Compare it with the earliest region
   containing each of its shingles, which resolves the variants of one original in linear time.
3. Compare whatever is still unmatched with every distinct earlier region that contains one of its
   rarest shingles (prefix filtering). The prefix is long enough that no similar region is missed.

Two similar spans only need to join on the rarest shingle they share. A *frequent* shingle, which
occurs in many regions, therefore produces a candidate pair only if both regions have a span made up
mostly of shingles as frequent. It also skips a variant whose original matches at least as well.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    octet_length,
    struct,
    xxhash64,
)

from linkloom.llm.arrays import (
    run_start_mask,
    depth,
    unique_row_indices,
    mix64,
    lengths_to_offsets,
    segment_indices,
    lookup_indices,
    previous_occurrences,
    concat_ranges,
    duplicate_indices,
    lookup_values,
)
from linkloom.llm.likeness import SpanMatcher, distinguishing_tokens
from linkloom.llm.tasks import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    Columns,
    arrow_schema,
    unpack_block_column,
    pack_blocks,
    take_row_keys,
    list_parent_indices,
    to_record_batch,
    scan,
    checkpoint_and_free_shuffle,
)
from linkloom.llm.token_tallies import FEW_SOURCES, count_token_sources
from linkloom.llm.words import NON_SPACE, RollingHash, TokenizedTexts
from linkloom.operators.ordering import with_running_totals
from linkloom.operators.skew import skew_lookup_join, salted_join
from linkloom.scratch import temporary_tables

_PACKED = "bucket BIGINT, marks BINARY, doc_ids BINARY"
_MARKED = "doc_id BIGINT, marks ARRAY<INT>"
_STRETCH = f"{ROW_KEY_SCHEMA}, origin INT, tokens ARRAY<BIGINT>, open_words ARRAY<INT>"
_FOUND = "source_id BIGINT, source_hash BIGINT, start INT, end INT"

# A tag is 30 bits of a shingle's hash plus two flags: occurs in another document, in an earlier one.
# Tag collisions can only widen a region, since regions are compared on full hashes.
_SHARED, _SEEN = 1, 2
_FLAGS = _SHARED | _SEEN

# Approximate amount of text whose shingles go to one bucket. Bounds worker memory.
_BUCKET_BYTES = 1 << 23
# Each target's full list of sources is split into blocks of about this many shingles.
_BLOCK_TOKENS = 1 << 17
# Approximate maximum shingles in the batch of blocks that one task compares. Bounds worker memory.
_BATCH_TOKENS = 1 << 22


def bucket_count(texts: DataFrame) -> int:
    """Return the number of buckets needed for the shingles or anchors of the `text` column."""
    total_bytes = (
        texts.agg(F.sum(octet_length(col("text").cast("string")))).first()[0] or 0
    )
    return 1 + total_bytes // _BUCKET_BYTES


def remaining_passages(
    texts: DataFrame,
    matches: DataFrame,
    likeness: SpanMatcher,
    buckets: int | None = None,
) -> DataFrame:
    """Return additional matches covering every word of a duplicate passage that `matches` misses."""
    buckets = buckets or bucket_count(texts)
    with temporary_tables(texts.sparkSession):
        regions = _stretches(
            texts, _shared_shingle_tags(texts, likeness, buckets), matches, likeness
        )
        regions = checkpoint_and_free_shuffle(
            regions.withColumn("target", xxhash64(*ROW_KEY, "origin"))
        )
        targets = checkpoint_and_free_shuffle(
            regions.filter(F.size("open_words") > 0), result=True
        )
        earliest = regions.groupBy("tokens").agg(
            F.min(struct(*ROW_KEY, "target")).alias("first")
        )
        source_cols = "source_id", "source_hash", "source", "source_tokens"
        sources = checkpoint_and_free_shuffle(
            earliest.select("first.*", "tokens").toDF(*source_cols), result=True
        )

    target_stats, source_stats = count_token_sources(targets, sources, buckets)
    initial_pairs = target_stats.select("target", explode("firsts").alias("source"))
    new_matches = _compare(initial_pairs, targets, sources, likeness)
    probes = checkpoint_and_free_shuffle(
        _target_probe_tokens(targets, target_stats, new_matches, likeness)
    )
    source_stats = checkpoint_and_free_shuffle(
        _source_index_tokens(sources, source_stats, likeness)
    )
    is_earlier = col("source_id") < col("doc_id")
    extra_pairs = (
        salted_join(probes, source_stats, "token")
        .filter(is_earlier)
        .select("target", "source")
    )
    extra_pairs = extra_pairs.distinct().join(
        initial_pairs, ["target", "source"], "anti"
    )
    new_matches = new_matches.union(_compare(extra_pairs, targets, sources, likeness))
    absolute_bounds = {bound: col("origin") + col(bound) for bound in ("start", "end")}
    return new_matches.withColumns(absolute_bounds).select(*matches.columns)


def _shared_shingle_tags(
    texts: DataFrame, likeness: SpanMatcher, buckets: int | None = None
) -> DataFrame:
    """Return one list of shared shingle tags per document id, shuffling tags in packed blocks."""
    buckets = buckets or bucket_count(texts)
    block_schema = arrow_schema(_PACKED)
    schema = arrow_schema(_MARKED)

    def pack_tags(batch: pa.RecordBatch) -> Iterator[Columns]:
        words = TokenizedTexts(batch["text"], NON_SPACE)
        positions = words.window_starts(likeness.shingle_words)
        tokens = RollingHash(words.hashes()).grams(likeness.shingle_words)[positions]
        ids = batch["doc_id"].to_numpy()[words.rows()[positions]]
        tags = _to_shingle_tags(tokens)
        order = duplicate_indices(tokens)
        keep_mask = np.ones(len(tokens), bool)
        keep_mask[order] = run_start_mask(tokens[order], ids[order])
        tags[order] |= _compute_flags(tokens[order], ids[order])
        # Shingles already flagged as seen need no co-location, so partition them by id to avoid skew.
        partition_keys = tokens
        seen = order[(tags[order] & _SEEN) > 0]
        partition_keys[seen] = mix64(ids[seen].view(np.uint64))
        yield pack_blocks(
            partition_keys[keep_mask], buckets, tags[keep_mask], ids[keep_mask]
        )

    def find_shared_tags(blocks: pa.Table) -> pa.Table:
        tags, ids = _unpack_blocks(blocks)
        keys, tags = tags & ~_FLAGS, tags.copy()
        order = duplicate_indices(keys)
        tags[order] |= _compute_flags(keys[order], ids[order])
        shared = np.flatnonzero((tags & _SHARED) > 0)
        # One row per id and bucket would scale with their product, so pack the output as well.
        by_id = pack_blocks(
            mix64(ids[shared].view(np.uint64)), buckets, tags[shared], ids[shared]
        )
        return pa.Table.from_batches([to_record_batch(by_id, block_schema)])

    def collect_tags(blocks: pa.Table) -> pa.Table:
        tags, ids = _unpack_blocks(blocks)
        order = np.argsort(ids, kind="stable")
        starts = np.flatnonzero(run_start_mask(ids[order]))
        tag_lists = pa.ListArray.from_arrays(np.append(starts, len(order)), tags[order])
        return pa.Table.from_batches(
            [to_record_batch([ids[order[starts]], tag_lists], schema)]
        )

    packed = scan(texts.drop("text_hash"), _PACKED, pack_tags)
    shared = packed.groupBy("bucket").applyInArrow(find_shared_tags, _PACKED)
    return checkpoint_and_free_shuffle(
        shared.groupBy("bucket").applyInArrow(collect_tags, _MARKED)
    )


def _unpack_blocks(blocks: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return unpack_block_column(blocks["marks"], np.int32), unpack_block_column(
        blocks["doc_ids"], np.int64
    )


def _to_shingle_tags(tokens: np.ndarray) -> np.ndarray:
    return tokens.astype(np.int32) & ~_FLAGS


def _compute_flags(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Compute each row's flags from the ids that share its key. Equal keys must be adjacent."""
    is_first = run_start_mask(keys)
    starts = np.flatnonzero(is_first)
    group = np.cumsum(is_first) - 1
    min_id, max_id = (
        ufunc.reduceat(ids, starts)[group] for ufunc in (np.minimum, np.maximum)
    )
    return (min_id < max_id) * np.int32(_SHARED) | (min_id < ids) * np.int32(_SEEN)


def _stretches(
    texts: DataFrame, tags: DataFrame, matches: DataFrame, likeness: SpanMatcher
) -> DataFrame:
    """Return each region with its word offset (`origin`) and, for targets, unmatched `open_words`.

    Shingles unique to a document are replaced by the index of their first occurrence in the region.
    Regions that differ only in those shingles become equal and deduplicate to a single source.
    """

    def find_regions(batch: pa.RecordBatch) -> Iterator[Columns]:
        words = TokenizedTexts(batch["text"], NON_SPACE)
        positions = words.window_starts(likeness.shingle_words)
        tokens = (
            RollingHash(words.hashes())
            .grams(likeness.shingle_words)[positions]
            .view(np.int64)
        )
        token_rows = words.rows()[positions]
        offsets = np.searchsorted(positions, words.offsets)

        # Put the row index in the upper 32 bits so that one lookup covers all lists in the batch.
        shared_tags = np.sort(
            list_parent_indices(batch["marks"]) * 2**32
            + batch["marks"].flatten().to_numpy()
        )
        flags = _lookup_flags(
            token_rows * 2**32 + _to_shingle_tags(tokens), shared_tags
        )
        bounds = list(likeness.stretches(tokens, flags > 0, offsets))
        if not bounds:
            return
        starts, ends = np.transpose(bounds)
        rows, sizes = token_rows[starts], ends - starts
        token_idx = concat_ranges(starts, sizes)
        region_offsets = lengths_to_offsets(sizes)
        tokens, flags = tokens[token_idx], flags[token_idx]

        matched = batch["cut"].flatten()
        text_starts = words.offsets[list_parent_indices(batch["cut"])]
        matched_bounds = (
            text_starts + matched.field(bound).to_numpy() for bound in ("start", "end")
        )
        is_unmatched = depth(*matched_bounds, len(words)) == 0
        cum_unmatched = lengths_to_offsets(is_unmatched)
        shingle_starts = positions[token_idx]
        has_unmatched = (
            cum_unmatched[shingle_starts]
            < cum_unmatched[shingle_starts + likeness.shingle_words]
        )
        is_target = likeness.may_cover(
            previous_occurrences(tokens), flags == _FLAGS, has_unmatched, region_offsets
        )
        lengths = (sizes + likeness.shingle_words - 1) * is_target
        word_idx = np.flatnonzero(
            is_unmatched[concat_ranges(positions[starts], lengths)]
        )
        unmatched_words = (
            np.searchsorted(word_idx, lengths_to_offsets(lengths)),
            concat_ranges(0, lengths)[word_idx],
        )

        unshared = np.flatnonzero(flags == 0)
        region_idx = segment_indices(region_offsets, unshared)
        keys = mix64(tokens[unshared].view(np.uint64)).view(np.int64) + region_idx
        tokens[unshared] = (
            unshared[lookup_indices(keys, keys)] - region_offsets[region_idx]
        )
        list_columns = (
            pa.ListArray.from_arrays(*parts)
            for parts in ((region_offsets, tokens), unmatched_words)
        )
        yield *take_row_keys(batch, rows), starts - offsets[rows], *list_columns

    spans = collect_set(struct("start", "end", "text_hash")).alias("cut")
    matched_spans = matches.repartition("doc_id").groupBy("doc_id").agg(spans)
    row_spans = F.filter("cut", lambda span: span["text_hash"] == col("text_hash"))
    tagged = texts.join(tags, "doc_id").join(matched_spans, "doc_id", "left")
    return scan(
        tagged.withColumn("cut", coalesce(row_spans, array())), _STRETCH, find_regions
    )


def _lookup_flags(tags: np.ndarray, sorted_tags: np.ndarray) -> np.ndarray:
    """Return the highest flag value for each tag in `sorted_tags`, or 0 if it is absent."""
    # Most lookups miss, so prefilter with a bitmap of the low bits to skip the binary search.
    low_mask = 2 ** (len(sorted_tags).bit_length() + 5) - 1
    bitmap = np.zeros(low_mask + 1, bool)
    flags = np.zeros(len(tags), np.int8)
    bitmap[sorted_tags & (low_mask & ~_FLAGS)] = True
    candidate_idx = np.flatnonzero(bitmap[tags & low_mask])
    candidates = tags[candidate_idx]
    nearest = sorted_tags[
        np.searchsorted(sorted_tags, candidates | _FLAGS, side="right") - 1
    ]
    flags[candidate_idx] = (nearest & _FLAGS) * ((nearest & ~_FLAGS) == candidates)
    return flags


def _span_mask(spans: pa.ListScalar, size: int) -> np.ndarray:
    """Return a boolean mask over `size` words that is true inside any of the spans."""
    return depth(*_struct_fields_to_numpy(spans, "start", "end"), size) > 0


def _target_probe_tokens(
    targets: DataFrame,
    target_stats: DataFrame,
    initial_matches: DataFrame,
    likeness: SpanMatcher,
) -> DataFrame:
    """Return each target's probe tokens. A source must contain one to add to `initial_matches`."""

    def select_tokens(row: pa.StructScalar) -> np.ndarray:
        tokens, unmatched_words, known, counts = _list_columns_to_numpy(
            row, "tokens", "open_words", "known", "counts"
        )
        if row["cut"].is_valid:
            is_matched = _span_mask(
                row["cut"], len(tokens) + likeness.shingle_words - 1
            )
            unmatched_words = unmatched_words[~is_matched[unmatched_words]]
        if not len(unmatched_words):
            return known[:0]
        order = unique_row_indices(known, counts)
        ranking, counts = known[order], counts[order]
        prefix = likeness.prefix(tokens, ranking, unmatched_words)
        rare, frequent = np.split(
            prefix, [np.searchsorted(counts, FEW_SOURCES, side="right")]
        )
        if not len(frequent):
            return rare
        find_spans = partial(likeness.useful, open_words=unmatched_words)
        ranks = lookup_indices(tokens, ranking)
        is_frequent = (len(rare) <= ranks) & (ranks < len(prefix))
        frequent = _prune_candidate_tokens(
            is_frequent, tokens, counts[ranks] * (ranks >= 0), find_spans
        )
        if len(frequent) and likeness.may_keep_gaps(tokens, ranks >= 0):
            # A variant may match words that its original does not, so probe inherited tokens too.
            frequent = np.append(frequent, ~frequent)
        return np.append(rare, frequent)

    matched_spans = initial_matches.groupBy("target").agg(
        collect_set(struct("start", "end")).alias("cut")
    )
    rows = targets.join(target_stats, "target").join(matched_spans, "target", "left")
    return _explode_tokens(rows, ["doc_id", "target"], select_tokens).distinct()


def _source_index_tokens(
    sources: DataFrame, source_stats: DataFrame, likeness: SpanMatcher
) -> DataFrame:
    """Return the tokens from `source_stats` under which each source is indexed for targets to probe.

    A token is bitwise inverted if an earlier source already covers every match it would produce.
    """

    def select_tokens(row: pa.StructScalar) -> np.ndarray:
        tokens, known, counts = _list_columns_to_numpy(
            row, "source_tokens", "known", "counts"
        )
        is_frequent = counts > FEW_SOURCES
        rare = known[~is_frequent]
        frequent = known[is_frequent]
        counts = counts[is_frequent]
        if not len(frequent):
            return rare
        token_counts = lookup_values(tokens, frequent, counts)
        required = _prune_candidate_tokens(
            token_counts > 0, tokens, token_counts, likeness.stretches
        )
        if len(required) and row["original_tokens"].is_valid:
            new_tokens = distinguishing_tokens(
                tokens, *_list_columns_to_numpy(row, "original_tokens")
            )
            max_count = lookup_values(new_tokens, frequent, counts).max(initial=0)
            required = np.where(
                lookup_values(required, frequent, counts) <= max_count,
                required,
                ~required,
            )
        return np.append(rare, required)

    # Any earlier source is a valid original. The first to contain most of the tokens is a good guess.
    originals = sources.select("source", "source_tokens").toDF(
        "original", "original_tokens"
    )
    is_variant = col("original").isNotNull()
    variants = skew_lookup_join(source_stats.filter(is_variant), originals, "original")
    rows = variants.unionByName(
        source_stats.filter(~is_variant), allowMissingColumns=True
    )
    return _explode_tokens(
        rows.join(sources, "source"), ["source_id", "source"], select_tokens
    )


def _prune_candidate_tokens(
    is_candidate: np.ndarray,
    tokens: np.ndarray,
    counts: np.ndarray,
    find_spans: Callable[[np.ndarray, np.ndarray], Iterable[tuple[int, int]]],
) -> np.ndarray:
    """Return the candidates that `find_spans` covers even when much rarer tokens count as unshared."""
    _, levels = np.frexp(counts)
    candidate_levels = np.flatnonzero(np.bincount(levels[is_candidate]))[:, None]
    is_covered = np.zeros(len(candidate_levels) * len(tokens), bool)
    for start, end in find_spans(tokens, levels >= candidate_levels):
        is_covered[start:end] = True
    is_covered = (
        is_covered.reshape(len(candidate_levels), -1) & (levels == candidate_levels)
    ).any(axis=0)
    covered = np.sort(tokens[is_candidate & is_covered])
    return covered[run_start_mask(covered)]


def _compare(
    pairs: DataFrame, targets: DataFrame, sources: DataFrame, likeness: SpanMatcher
) -> DataFrame:
    """Verify candidate pairs and return the matching spans as word offsets from the target's origin.

    Pairs are shuffled as ids only. A source's shingles are sent once to each batch that needs them.
    """
    target_cols = [*ROW_KEY, "target", "origin"]
    schema_ddl = f"{targets.select(*target_cols).schema.toNullable().toDDL()}, {_FOUND}"
    schema = arrow_schema(schema_ddl)

    def verify_batch(blocks: pa.Table, batch_sources: pa.Table) -> pa.Table:
        source_index = _index_sources(batch_sources)
        matches = []
        for row in blocks.to_struct_array():
            target_tokens, unmatched_words, candidates = _list_columns_to_numpy(
                row, "tokens", "open_words", "sources"
            )
            _, keys, token_lists = zip(
                *sorted(source_index[source] for source in candidates.tolist())
            )
            source_tokens = np.concatenate(token_lists)
            offsets = lengths_to_offsets(list(map(len, token_lists)))
            for source, start, end in likeness.cover(
                target_tokens, source_tokens, offsets, unmatched_words
            ):
                matches.append(
                    (
                        *(row[name].as_py() for name in target_cols),
                        *keys[source],
                        start,
                        end,
                    )
                )
        batches = (
            [to_record_batch(list(map(list, zip(*matches))), schema)] if matches else []
        )
        return pa.Table.from_batches(batches, schema)

    blocks, num_batches = _batch_source_blocks(
        checkpoint_and_free_shuffle(pairs), targets, sources
    )
    required = checkpoint_and_free_shuffle(
        blocks.select("batch", explode("sources").alias("source")).distinct()
    )
    sides = blocks.join(targets, "target"), skew_lookup_join(
        required, sources, "source"
    )
    target_groups, source_groups = (
        side.repartitionById(num_batches, "batch").groupBy("batch") for side in sides
    )
    return checkpoint_and_free_shuffle(
        target_groups.cogroup(source_groups).applyInArrow(verify_batch, schema_ddl)
    )


def _batch_source_blocks(
    pairs: DataFrame, targets: DataFrame, sources: DataFrame
) -> tuple[DataFrame, int]:
    """Return each `target`'s `sources` in blocks assigned to a `batch`, and the number of batches."""
    sizes = sources.select("source", "source_id", F.size("source_tokens").alias("size"))
    target_window = Window.partitionBy("target").orderBy("source_id", "source")
    block = floor(F.sum("size").over(target_window) / _BLOCK_TOKENS)
    blocks = checkpoint_and_free_shuffle(
        skew_lookup_join(pairs, sizes, "source")
        .withColumn("block", block)
        .groupBy("target", "block")
        .agg(collect_list("source").alias("sources"), F.sum("size").alias("size"))
        .join(targets.select("target", F.size("tokens").alias("own")), "target")
        .select("target", "sources", (col("size") + col("own")).alias("size"))
        .withColumn("least", array_min("sources"))
    )
    # Comparing costs far more than reading, so even a few blocks are spread over all cores.
    total_tokens = blocks.agg(F.sum("size")).first()[0] or 0
    cores = pairs.sparkSession.sparkContext.defaultParallelism
    batch_tokens = min(_BATCH_TOKENS, 1 + total_tokens // (2 * cores))
    # Source ids are hashes, so the minimum acts as a MinHash that groups blocks with similar sources.
    blocks = with_running_totals(blocks, ["least", "target"], reached=col("size"))
    batch = ((col("reached") - col("size")) / batch_tokens).cast("int").alias("batch")
    return blocks.select("target", "sources", batch), 1 + total_tokens // batch_tokens


def _index_sources(
    sources: pa.Table,
) -> dict[int, tuple[int, tuple[int, int], np.ndarray]]:
    """Map each source to its (rank, row key, tokens), ranking by row key and then tokens.

    Placeholders for unshared shingles are bitwise inverted so that they cannot match a target's.
    """
    entries = []
    for row in sources.to_struct_array():
        (tokens,) = _list_columns_to_numpy(row, "source_tokens")
        key = row["source_id"].as_py(), row["source_hash"].as_py()
        # Flipping the sign bit makes the big-endian bytes sort in numeric order.
        sort_key = (tokens ^ np.iinfo(np.int64).min).astype(">i8").tobytes()
        tokens = np.where((0 <= tokens) & (tokens < len(tokens)), ~tokens, tokens)
        entries.append((key, sort_key, row["source"].as_py(), tokens))
    ranked = enumerate(sorted(entries))
    return {source: (rank, key, tokens) for rank, (key, _, source, tokens) in ranked}


def _list_columns_to_numpy(row: pa.StructScalar, *names: str) -> list[np.ndarray]:
    return [row[name].values.to_numpy() for name in names]


def _struct_fields_to_numpy(structs: pa.ListScalar, *names: str) -> list[np.ndarray]:
    return [structs.values.field(name).to_numpy(zero_copy_only=False) for name in names]


def _explode_tokens(
    rows: DataFrame,
    kept: list[str],
    select_tokens: Callable[[pa.StructScalar], np.ndarray],
) -> DataFrame:
    """Emit one row per `token` returned by `select_tokens`, passing the `kept` columns through."""
    schema_ddl = f"{rows.select(*kept).schema.toNullable().toDDL()}, token BIGINT"
    schema = arrow_schema(schema_ddl)

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            token_lists = [select_tokens(row) for row in batch.to_struct_array()]
            parent_rows = batch.select(kept).take(
                np.repeat(range(len(batch)), list(map(len, token_lists)))
            )
            yield to_record_batch(
                [*parent_rows.columns, np.concatenate(token_lists)], schema
            )

    return rows.mapInArrow(explode_batches, schema_ddl)
