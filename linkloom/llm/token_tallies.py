"""Source count and earliest source for the tokens of each span (identified by `stretch`).

Tokens are shuffled into buckets as packed blocks, and their counts are shuffled back to the spans
the same way. A hot token that would skew one bucket is salted across many, and its partial counts
are summed and joined back.
"""

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, struct

from linkloom.llm.arrays import run_start_mask, mix64, duplicate_indices, segment_sums
from linkloom.llm.tasks import (
    Columns,
    arrow_schema,
    unpack_block_column,
    pack_blocks,
    list_parent_indices,
    to_record_batch,
    scan,
    checkpoint_and_free_shuffle,
    iter_slices,
)
from linkloom.operators.skew import skew_lookup_join
from linkloom.scratch import temporary_tables

# Up to this many sources of a shingle are compared directly. Above it, pruning is worth the cost.
FEW_SOURCES = 16

# A token is salted across buckets if it occurs in more than this many spans within one slice.
_STRETCHES_PER_SLICE = 128

_HELD = {
    "token": "i8",
    "doc_id": "i8",
    "stretch": "i8",
    "is_target": "?",
    "is_spread": "?",
}
_TALLIED = {
    "stretch": "i8",
    "is_target": "?",
    "token": "i8",
    "count": "i8",
    "first": "i8",
}
_TALLY = "n_sources", "first_id", "first_source", "last_id"
_HOLDERS = "doc_ids", "stretches", "are_targets"
_SPREAD = (
    "spread_token BIGINT, n_sources BIGINT, first_id BIGINT, first_source BIGINT, last_id BIGINT,"
    " doc_ids ARRAY<BIGINT>, stretches ARRAY<BIGINT>, are_targets ARRAY<BOOLEAN>"
)
_LISTED = (
    "stretch BIGINT, is_target BOOLEAN,"
    " known ARRAY<BIGINT>, counts ARRAY<BIGINT>, firsts ARRAY<BIGINT>"
)

_IDS = np.iinfo(np.int64)


def count_token_sources(
    targets: DataFrame, sources: DataFrame, buckets: int
) -> tuple[DataFrame, DataFrame]:
    """Return one row per target and per source with tokens that could produce a candidate pair.

    `known` lists those tokens and `counts` holds their source counts. Target rows also have
    `firsts`, the earliest sources of those tokens. Source rows have their likely `original`, if
    any: the other source that is most often the earliest for their high-frequency tokens.
    """
    target_spans = targets.select("doc_id", "target", lit(True), "tokens")
    source_spans = sources.select("source_id", "source", lit(False), "source_tokens")
    spans = target_spans.union(source_spans).toDF(
        "doc_id", "stretch", "is_target", "tokens"
    )
    block_ddl = _block_schema(_TALLIED)
    block_schema, stats_schema, output_schema = map(
        arrow_schema, (block_ddl, _SPREAD, _LISTED)
    )

    def pack_by_span(columns: list[np.ndarray]) -> pa.RecordBatch:
        return to_record_batch(
            pack_blocks(columns[0].view(np.uint64), buckets, *columns), block_schema
        )

    def aggregate_bucket(blocks: pa.Table) -> pa.Table:
        token, *span_cols, is_salted = _unpack_blocks(blocks, _HELD)
        order = duplicate_indices(token)
        group = np.cumsum(run_start_mask(token[order]))
        is_hot = np.isin(group, group[is_salted[order]], kind="table")
        hot_idx = np.append(
            order[is_hot & ~is_salted[order]], np.flatnonzero(is_salted)
        )
        final_counts, partial_counts = (
            to_record_batch(
                _aggregate_by_token(token[idx], *(values[idx] for values in span_cols)),
                stats_schema,
            )
            for idx in (order[~is_hot], hot_idx[np.argsort(token[hot_idx])])
        )
        tables = pa.table(pack_by_span(_distribute_counts(final_counts))), pa.table(
            partial_counts
        )
        return pa.concat_tables(tables, promote_options="default")

    def distribute_hot_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                pack_by_span(_distribute_counts(batch[chunk]))
                for chunk in iter_slices(batch["stretches"])
            )

    def collect_by_span(blocks: pa.Table) -> pa.Table:
        return pa.table(
            to_record_batch(
                _collect_count_lists(*_unpack_blocks(blocks, _TALLIED)), output_schema
            )
        )

    with temporary_tables(targets.sparkSession):
        packed = scan(
            spans,
            _block_schema(_HELD),
            partial(_pack_tokens, buckets=buckets),
            "tokens",
        )
        aggregated = checkpoint_and_free_shuffle(
            packed.groupBy("bucket").applyInArrow(
                aggregate_bucket, f"{block_ddl}, {_SPREAD}"
            )
        )
        hot_counts = _merge_partial_counts(
            aggregated.filter(col("bucket").isNull()).select(*stats_schema.names)
        )
        hot_counts = hot_counts.mapInArrow(distribute_hot_counts, block_ddl)
        blocks = (
            aggregated.filter(col("bucket").isNotNull())
            .select(*hot_counts.columns)
            .union(hot_counts)
        )
        span_counts = checkpoint_and_free_shuffle(
            blocks.groupBy("bucket").applyInArrow(collect_by_span, _LISTED), result=True
        )

    span_id = col("stretch")
    original = get("firsts", 0).alias("original")
    return (
        span_counts.filter("is_target").select(
            span_id.alias("target"), "known", "counts", "firsts"
        ),
        span_counts.filter("NOT is_target").select(
            span_id.alias("source"), "known", "counts", original
        ),
    )


def _block_schema(dtypes: Mapping[str, str]) -> str:
    return ", ".join(["bucket BIGINT", *(f"{name} BINARY" for name in dtypes)])


def _unpack_blocks(blocks: pa.Table, dtypes: Mapping[str, str]) -> list[np.ndarray]:
    return [unpack_block_column(blocks[name], dtype) for name, dtype in dtypes.items()]


def _pack_tokens(batch: pa.RecordBatch, buckets: int) -> Iterator[Columns]:
    """Pack each span's distinct tokens, dropping the small placeholder ids of unshared shingles."""
    token_lists = batch["tokens"]
    tokens, rows = token_lists.flatten().to_numpy(), list_parent_indices(token_lists)
    keep_mask = (tokens < 0) | (tokens >= token_lists.value_lengths().to_numpy()[rows])
    order = duplicate_indices(tokens)
    keep_mask[order[~run_start_mask(tokens[order], rows[order])]] = False
    order = order[keep_mask[order]]
    counts = np.diff(np.flatnonzero(run_start_mask(tokens[order])), append=len(order))
    hot_idx = order[np.repeat(counts > _STRETCHES_PER_SLICE, counts)]
    is_salted = np.zeros(len(tokens), bool)
    is_salted[hot_idx] = True

    # Leave one occurrence of each salted token in its original bucket, so occurrences from other
    # slices are also treated as hot.
    span_cols = [np.asarray(batch[name]) for name in ("doc_id", "stretch", "is_target")]
    partition_hashes = tokens.astype(np.uint64)
    salted_idx = hot_idx[~run_start_mask(tokens[hot_idx])]
    partition_hashes[salted_idx] = mix64(
        (tokens[salted_idx] + span_cols[1].sum()).view(np.uint64)
    )
    rows = rows[keep_mask]
    columns = (
        tokens[keep_mask],
        *(values[rows] for values in span_cols),
        is_salted[keep_mask],
    )
    yield pack_blocks(partition_hashes[keep_mask], buckets, *columns)


def _aggregate_by_token(
    token: np.ndarray, doc_id: np.ndarray, stretch: np.ndarray, is_target: np.ndarray
) -> Columns:
    """Aggregate occurrences into the `_SPREAD` columns. Rows for each token must be contiguous.

    Computes each token's source count, earliest source, and maximum target doc id (`last_id`).
    """
    starts = np.flatnonzero(run_start_mask(token))
    offsets = np.append(starts, len(token))
    first_id = np.minimum.reduceat(np.where(is_target, _IDS.max, doc_id), starts)
    is_excluded = is_target | (doc_id > np.repeat(first_id, np.diff(offsets)))
    return (
        token[starts],
        segment_sums(~is_target, offsets),
        first_id,
        np.minimum.reduceat(np.where(is_excluded, _IDS.max, stretch), starts),
        np.maximum.reduceat(np.where(is_target, doc_id, _IDS.min), starts),
        *(
            pa.ListArray.from_arrays(offsets, values)
            for values in (doc_id, stretch, is_target)
        ),
    )


def _merge_partial_counts(partial_counts: DataFrame) -> DataFrame:
    """Replace the partial aggregates in a materialized `_SPREAD` table with per-token totals."""
    totals = partial_counts.groupBy("spread_token").agg(
        F.sum("n_sources").alias("n_sources"),
        F.min(struct("first_id", "first_source")).alias("first"),
        F.max("last_id").alias("last_id"),
    )
    totals = totals.select("spread_token", "n_sources", "first.*", "last_id")
    return skew_lookup_join(partial_counts.drop(*_TALLY), totals, "spread_token")


def _distribute_counts(tallies: pa.RecordBatch) -> list[np.ndarray]:
    """Explode token aggregates into the `_TALLIED` columns, one row per span that needs them.

    Targets receive the earliest source directly, so among sources a rare token is emitted only for
    the remaining ones that precede a target.
    """
    rows = list_parent_indices(tallies["stretches"])
    doc_id, span_id, is_target = (
        np.asarray(tallies[name].flatten()) for name in _HOLDERS
    )
    token, count, first_id, first_source, last_id = (
        tallies[name].to_numpy()[rows] for name in ("spread_token", *_TALLY)
    )
    is_frequent = (count > FEW_SOURCES) & (first_id < last_id)
    is_extra_source = (span_id != first_source) & (doc_id < last_id)
    selected = np.flatnonzero(
        np.where(is_target, first_id < doc_id, is_frequent | is_extra_source)
    )
    return [
        values[selected] for values in (span_id, is_target, token, count, first_source)
    ]


def _collect_count_lists(
    stretch: np.ndarray,
    is_target: np.ndarray,
    token: np.ndarray,
    count: np.ndarray,
    first: np.ndarray,
) -> Columns:
    """Group token counts by span into the `_LISTED` columns. Requires all rows of each span."""
    order = np.lexsort([is_target, stretch])
    starts = np.flatnonzero(run_start_mask(stretch[order], is_target[order]))
    is_candidate = (count > FEW_SOURCES) & (first != stretch)
    first_sources = []
    for rows in np.split(order, starts[1:]):
        if is_target[rows[0]]:
            first_sources.append(np.unique(first[rows]))
        else:
            originals, votes = np.unique(
                first[rows[is_candidate[rows]]], return_counts=True
            )
            first_sources.append(originals[votes == votes.max(initial=0)][:1])
    offsets = np.append(starts, len(order))
    list_cols = (
        pa.ListArray.from_arrays(offsets, values[order]) for values in (token, count)
    )
    return stretch[order[starts]], is_target[order[starts]], *list_cols, first_sources
