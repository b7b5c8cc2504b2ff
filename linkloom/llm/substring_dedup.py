"""Near-duplicate passage removal using compact windows.

Tokens are word shingles. For a given hash function, the Cartesian tree of a text has the minimum
token at its root and the ranges on either side as subtrees. Every passage that contains a node and
stays within its subtree has that node as its MinHash, so one compact window (left, node, right)
represents all of them. Only subtrees at least as wide as the minimum passage are needed: about two
nodes per that many tokens. See Peng, Wang and Deng, "Near-Duplicate Sequence Search at Scale",
SIGMOD 2023.

An interval join over the compact windows of several hash functions finds the passages that share a
full signature. Passages from two documents that match on all hashes of any band become candidates
and are verified by exact Jaccard similarity. This resolves most duplicates with one comparison per
signature; `passage_search` finds the rest, across spans of any length.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from linkloom.llm.arrays import (
    run_start_mask,
    depth,
    mix64,
    lengths_to_offsets,
    segment_indices,
    permutation_multipliers,
    concat_ranges,
    to_rank_keys,
    duplicate_indices,
    remaining_lengths,
    sliding_argmin,
    segment_sums,
    true_runs,
)
from linkloom.llm.likeness import SpanMatcher
from linkloom.llm.passage_search import bucket_count, remaining_passages
from linkloom.llm.passages import cut_repeats
from linkloom.llm.words import RollingHash, Selection, TokenizedTexts


class CompactWindows(NamedTuple):
    """Cartesian tree nodes, with the first and last token position of each node's subtree."""

    left: np.ndarray
    node: np.ndarray
    right: np.ndarray


def cut_near_repeats(
    documents: DataFrame,
    *,
    min_words: int = 50,
    shingle_words: int = 5,
    threshold: float = 0.8,
    bands: int = 3,
    hashes_per_band: int = 2,
) -> DataFrame:
    """Remove passages from `text` with an exact or near duplicate in a document with a smaller id.

    A span of at least `min_words` words is a duplicate if its full shingle set has a Jaccard
    similarity of at least `threshold` with a span in the earlier document that contains its first
    and last shingle. That span can be any length from `min_words` up. All duplicates are found,
    regardless of how many documents contain parts of them. Only words that separate two copies of
    the same passage are retained.

    MinHash signatures resolve most duplicates early: similar windows of `min_words` words are
    merged into a passage, which is trimmed to its outermost shared shingles and removed if it still
    has `min_words` words. `bands` and `hashes_per_band` control how much is left for the exhaustive
    search.

    Adds the columns of `passages.cut_repeats`. Words are split on ASCII whitespace and compared
    case-insensitively (A-Z). Null, empty and too-short texts, and rows with a null id, are
    unchanged. Rows with the same id are not compared with each other, so duplicate rows get the
    same result. Other columns pass through unless their names collide with the added columns.
    Empty input produces empty output.
    """
    if not (
        1 <= shingle_words <= min_words
        and 0 < threshold <= 1 <= min(bands, hashes_per_band)
    ):
        raise ValueError(
            "Needs 1 <= shingle_words <= min_words, 0 < threshold <= 1 and a hash"
        )
    width = min_words - shingle_words + 1
    band_multipliers = permutation_multipliers(bands * hashes_per_band).reshape(
        bands, -1
    )

    def compute_signatures(
        words: TokenizedTexts, hashes: RollingHash
    ) -> Iterator[tuple[np.ndarray, Selection]]:
        positions = words.window_starts(shingle_words)
        tokens = hashes.grams(shingle_words)[positions]
        offsets = np.searchsorted(positions, words.offsets)
        starts = np.flatnonzero(remaining_lengths(offsets) >= width)
        for band, multipliers in enumerate(band_multipliers):
            trees = [
                compact_windows(tokens * m, offsets, starts, width) for m in multipliers
            ]
            nodes, first, last = join_intervals(trees, width)
            keys = np.full(len(first), band, np.uint64)
            for node in nodes:
                keys = mix64(keys + tokens[node])
            yield keys, Selection(
                positions[nodes[0]], positions[first], positions[last]
            )

    def verify_candidates(
        target: np.ndarray, source: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.diff(offsets)
        differs = segment_sums(target != source, offsets) > 0
        positions = concat_ranges(offsets[:-1][differs], lengths[differs])
        inexact_pairs = (
            target[positions],
            source[positions],
            lengths_to_offsets(lengths[differs]),
        )
        starts, ends = similar_passages(
            *inexact_pairs, shingle_words, min_words, threshold
        )
        starts = np.concatenate([positions[starts], offsets[:-1][~differs]])
        ends = np.concatenate([positions[ends - 1] + 1, offsets[1:][~differs]])
        long_enough = ends - starts >= min_words
        return starts[long_enough], ends[long_enough]

    matcher = SpanMatcher(shingle_words, width, threshold)
    buckets = bucket_count(documents)
    search = partial(remaining_passages, likeness=matcher, buckets=buckets)
    return cut_repeats(
        documents, min_words, compute_signatures, verify_candidates, search, buckets
    )


def compact_windows(
    hashes: np.ndarray, offsets: np.ndarray, starts: np.ndarray, width: int
) -> CompactWindows:
    """Return each sequence's Cartesian tree nodes whose subtrees span at least `width` tokens.

    These are the minima of the `width`-token windows that begin at `starts`. A subtree is bounded
    by the nearest smaller token on each side, which is an ancestor and therefore also selected.
    """
    ranks = to_rank_keys(hashes)
    nodes = sliding_argmin(ranks, width)[starts]
    nodes = nodes[run_start_mask(nodes)]
    row = segment_indices(offsets, nodes)
    ranks = ranks[nodes]
    # Index -1 (no smaller node) selects the appended sentinel.
    before = np.append(nodes, -1)[_previous_smaller(ranks, row)]
    after = np.append(nodes[::-1], len(hashes))[
        _previous_smaller(ranks[::-1], row[::-1])
    ][::-1]
    left = np.maximum(before + 1, offsets[row])
    right = np.minimum(after, offsets[row + 1]) - 1
    return CompactWindows(left, nodes, right)


def join_intervals(
    trees: Sequence[CompactWindows], width: int
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Intersect compact windows across hash functions, as ranges of `width`-token window starts.

    Returns each intersection's node for every hash function, and its first and last start position.
    """
    firsts = [np.maximum(tree.left, tree.node - width + 1) for tree in trees]
    lasts = [np.minimum(tree.node, tree.right - width + 1) for tree in trees]
    first = np.sort(np.concatenate(firsts))
    first = first[run_start_mask(first)]
    covering = [segment_indices(tree_firsts, first) for tree_firsts in firsts]
    last = np.min(
        [tree_lasts[index] for tree_lasts, index in zip(lasts, covering)], axis=0
    )
    return [tree.node[index] for tree, index in zip(trees, covering)], first, last


def similar_passages(
    target: np.ndarray,
    source: np.ndarray,
    offsets: np.ndarray,
    shingle_words: int,
    window_words: int,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return trimmed spans of `target` covered by windows similar to their aligned `source` ones."""
    size = len(target)
    width = window_words - shingle_words + 1
    remaining = remaining_lengths(offsets)
    positions = np.flatnonzero(remaining >= shingle_words)
    shingles = [
        RollingHash(words).grams(shingle_words)[positions] for words in (target, source)
    ]
    tokens = np.stack(shingles, axis=1).ravel()
    order = duplicate_indices(tokens)
    tokens, positions, is_target = (
        tokens[order],
        positions[order >> 1],
        (order & 1) == 0,
    )

    def count_duplicates(subset: np.ndarray | slice) -> np.ndarray:
        """Count the tokens in each window whose previous occurrence is in the same window."""
        pos = positions[subset]
        repeats = np.flatnonzero(
            ~run_start_mask(tokens[subset])[1:] & (np.diff(pos) < width)
        )
        return depth(
            np.maximum(pos[repeats + 1] - width + 1, 0), pos[repeats] + 1, size
        )

    union = 2 * width - count_duplicates(slice(None))
    target_idx = np.flatnonzero(is_target)
    source_idx = np.flatnonzero(~is_target)
    overlap = (
        2 * width - count_duplicates(target_idx) - count_duplicates(source_idx) - union
    )
    similar = np.flatnonzero(
        (remaining >= window_words) & (overlap >= threshold * union - 1e-9)
    )
    starts, ends = true_runs(depth(similar, similar + width, size) > 0, offsets)

    segment_ids = np.repeat(
        np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets)
    )
    group = np.cumsum(run_start_mask(tokens, segment_ids[positions]))
    in_source = np.zeros(len(group) + 1, bool)
    in_source[group[source_idx]] = True
    shared = np.sort(positions[target_idx[in_source[group[target_idx]]]])
    first = np.searchsorted(shared, starts)
    stop = np.searchsorted(shared, ends)
    return shared[first], shared[stop - 1] + shingle_words


def _previous_smaller(values: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Return the index of the nearest smaller value to the left in the same row, or -1."""
    positions = np.arange(len(values))
    row_starts = np.maximum.accumulate(positions * run_start_mask(row))
    # Sparse table: level k holds the minimum of the 2 ** k values ending at each index, so one
    # comparison can skip them all.
    levels = [values]
    for level in range(1, int((positions - row_starts).max(initial=0)).bit_length()):
        minima, step = levels[-1], 1 << (level - 1)
        levels.append(
            np.append(minima[:step], np.minimum(minima[step:], minima[:-step]))
        )
    pointer = positions - 1
    for level, minima in reversed(list(enumerate(levels))):
        pointer -= (minima.take(pointer, mode="clip") > values) * (1 << level)
    return np.where(pointer < row_starts, -1, pointer)
