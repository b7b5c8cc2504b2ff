"""Vectorized helpers for flattened ragged arrays, where `offsets` marks each segment's start."""

import numpy as np

_LOW_32_MASK = np.uint64(0xFFFFFFFF)
_SMALL_SORT_THRESHOLD = 256

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_MULTIPLIER_1
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIER_2
    values ^= values >> np.uint64(31)
    return values


def permutation_multipliers(count: int) -> np.ndarray:
    """Return deterministic odd multipliers that each permute well-mixed hashes differently."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA) | np.uint64(1)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, start + 1, ...` of the given lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def remaining_lengths(offsets: np.ndarray) -> np.ndarray:
    """Count the elements from each position (inclusive) to the end of its segment."""
    return np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of integers or booleans. Empty segments sum to 0."""
    prefix_sums = np.cumsum(values)
    return np.diff(
        np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[offsets]
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row. The first row is always true."""
    differs = np.zeros(len(columns[0]), bool)
    differs[:1] = True
    for column in columns:
        differs[1:] |= column[1:] != column[:-1]
    return differs


def unique_row_indices(*columns: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each distinct row."""
    order = np.lexsort(columns)
    return order[run_start_mask(*(column[order] for column in columns))]


def lookup_indices(queries: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each query integer's first occurrence in `keys`, or -1 if missing."""
    if not len(keys):
        return np.full(len(queries), -1)
    # The first key in each hash slot is found directly. The few collisions need a binary search.
    bits = len(keys).bit_length() + 2
    key_slots, query_slots = (_slots(values, bits) for values in (keys, queries))
    table = np.full(1 << bits, len(keys))
    np.minimum.at(table, key_slots, np.arange(len(keys)))
    indices = table[query_slots]
    is_found = keys.take(indices, mode="clip") == queries
    unresolved = (~is_found & (indices < len(keys))).nonzero()[0]
    indices = np.where(is_found, indices, -1)
    if len(unresolved) and len(
        collisions := (keys[table[key_slots]] != keys).nonzero()[0]
    ):
        collisions = collisions[keys[collisions].argsort(kind="stable")]
        nearest = collisions.take(
            keys[collisions].searchsorted(queries[unresolved]), mode="clip"
        )
        indices[unresolved] = np.where(
            keys[nearest] == queries[unresolved], nearest, -1
        )
    return indices


def _slots(values: np.ndarray, bits: int) -> np.ndarray:
    return (values.astype(np.uint64) * GOLDEN_GAMMA >> (64 - bits)).view(np.int64)


def lookup_values(
    queries: np.ndarray, keys: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return the value for each query key, or 0 if it is not in `keys`."""
    return np.concatenate([values, [0]])[lookup_indices(queries, keys)]


def previous_occurrences(values: np.ndarray) -> np.ndarray:
    """Return the index of each integer's previous occurrence, or -1 if there is none."""
    order = duplicate_indices(values)
    previous = np.full(len(values), -1)
    if len(order):
        previous[order[1:]] = np.where(
            values[order[1:]] == values[order[:-1]], order[:-1], -1
        )
    return previous


def duplicate_indices(values: np.ndarray) -> np.ndarray:
    """Return all indices of repeated integers, grouped by value and ascending within a group."""
    if len(values) > _SMALL_SORT_THRESHOLD:
        # Sorting hashes with indices in the low bits is much faster, and correct unless they collide.
        index_mask = np.uint64(2 ** len(values).bit_length() - 1)
        packed = values.astype(np.uint64)
        packed *= GOLDEN_GAMMA
        packed &= ~index_mask
        packed |= np.arange(len(values), dtype=np.uint64)
        packed.sort()
        packed = packed[_adjacent_duplicate_indices(packed & ~index_mask)]
        order = (packed & index_mask).view(np.int64)
        if np.array_equal(
            run_start_mask(packed & ~index_mask), run_start_mask(values[order])
        ):
            return order
    order = np.argsort(values, kind="stable")
    return order[_adjacent_duplicate_indices(values[order])]


def _adjacent_duplicate_indices(values: np.ndarray) -> np.ndarray:
    """Return the indices of values that equal an adjacent value."""
    equals_previous = np.zeros(len(values) + 1, bool)
    equals_previous[1:-1] = values[1:] == values[:-1]
    return (equals_previous[1:] | equals_previous[:-1]).nonzero()[0]


def true_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of runs of true values, split at segment boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def depth(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Count the half-open intervals that cover each of `size` positions."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size])


def to_rank_keys(hashes: np.ndarray) -> np.ndarray:
    """Build unique sort keys from the upper 32 bits of each hash, breaking ties by index."""
    return (hashes & ~_LOW_32_MASK) | np.arange(len(hashes), dtype=np.uint64)


def sliding_argmin(rank_keys: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window over keys from `to_rank_keys`."""
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        rank_keys = np.minimum(rank_keys[:-step], rank_keys[step:])
        span += step
    return (rank_keys & _LOW_32_MASK).view(np.int64)
