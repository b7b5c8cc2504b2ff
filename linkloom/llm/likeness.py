"""Find the spans of a target shingle sequence that are similar to a span of a source sequence.

Spans are half-open intervals measured in shingles. `open_words` holds the positions of the
*uncovered* words: those that are not yet part of any matched passage.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from linkloom.llm.arrays import (
    run_start_mask,
    depth,
    lengths_to_offsets,
    segment_indices,
    lookup_indices,
    previous_occurrences,
    concat_ranges,
    segment_sums,
    true_runs,
    lookup_values,
)

# Tolerance for rounding error in long sums of weights, so that a bound never prunes a valid span.
_EPSILON = 1e-3

_MAX_CELLS_PER_BATCH = 1 << 18


class _TokenSequence:
    """A sequence of token ids below `vocab_size`, indexed for matching against another sequence.

    Extending two spans along a common run never lowers their similarity, so the only candidate
    span boundaries are the positions where such a run starts (`opens`) or ends (`closes`).
    `pads` marks the last window of `width` tokens, and each window whose set would gain a token
    and lose none by sliding forward.
    """

    def __init__(
        self, tokens: np.ndarray, other_tokens: np.ndarray, vocab_size: int, width: int
    ):
        self.tokens = tokens
        self.kinds = vocab_size
        self.previous = _previous_occurrences_bounded(tokens, vocab_size)
        other_counts = np.bincount(other_tokens, minlength=vocab_size)
        counts = other_counts[tokens]
        bigram_counts = _bigram_counts(tokens, other_tokens, other_counts > 1)
        self.is_shared = counts > 0
        self.opens = counts > np.append(0, bigram_counts)
        self.closes = counts > np.append(bigram_counts, 0)

        positions = np.arange(len(tokens))
        repeats = (self.previous >= 0).nonzero()[0]
        self.following = np.full(len(tokens), len(tokens) + width)
        self.following[self.previous[repeats]] = repeats
        recurs = self.following < positions + width
        is_new = self.previous <= positions - width
        self.pads = np.append(recurs[:-width] & is_new[width:], True)
        self.window_sizes = _window_distinct_counts(self.previous, width)
        # A plateau is a run of start positions that all give a span the same token set.
        self.plateaus = lengths_to_offsets(~recurs)

    def new_places(self, start: int, end: int) -> np.ndarray:
        """Return the position of each token's first occurrence within the span."""
        return start + (self.previous[start:end] < start).nonzero()[0]


@dataclass(frozen=True)
class SpanMatcher:
    """Match spans of at least `width` shingles whose Jaccard similarity is at least `threshold`.

    The target span (the one to remove) must also start and end with a shingle of the source span.
    """

    shingle_words: int
    width: int
    threshold: float

    def stretches(
        self,
        tokens: np.ndarray,
        is_shared: np.ndarray,
        offsets: np.ndarray | None = None,
    ) -> Iterator[tuple[int, int]]:
        """Return the regions of a text that contain every span with enough shared tokens to match.

        With `offsets`, `tokens` holds several concatenated texts. Otherwise `is_shared` may have
        several rows, and the text is repeated once per row.
        """
        previous = previous_occurrences(tokens)
        if offsets is None:
            n_copies = len(np.atleast_2d(is_shared))
            offsets = len(tokens) * np.arange(n_copies + 1)
            previous = np.tile(previous, n_copies)
        else:
            previous -= np.repeat(offsets[:-1], np.diff(offsets))
        rows = np.arange(len(offsets) - 1).repeat(np.diff(offsets))
        is_shared = is_shared.ravel()
        surplus = self._surplus(is_shared, previous)
        # A prohibitive penalty at each boundary stops spans from crossing between texts.
        starts, ends = self._possible_spans(
            is_shared, surplus, 2 * len(tokens) * rows[is_shared]
        )
        is_candidate = surplus[self.width :] >= surplus[: -self.width] - _EPSILON
        windows = np.flatnonzero(
            is_candidate & (rows[: len(is_candidate)] == rows[self.width - 1 :])
        )
        coverage = depth(
            np.append(starts, windows), np.append(ends, windows + self.width), len(rows)
        )
        return zip(*true_runs(coverage > 0, offsets))

    def may_cover(
        self,
        previous: np.ndarray,
        is_shared: np.ndarray,
        is_uncovered: np.ndarray,
        offsets: np.ndarray,
    ) -> np.ndarray:
        """Check, per text, if a source with only its shared tokens could match an uncovered word.

        Texts are concatenated. For each token, `previous` gives its previous occurrence, and
        `is_uncovered` is true if any of its words is uncovered.
        """
        rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        surplus = self._surplus(is_shared, previous - offsets[rows])
        starts, ends = self._possible_spans(
            is_shared, surplus, 2 * len(rows) * rows[is_shared]
        )
        uncovered_cumsum = lengths_to_offsets(is_uncovered)
        candidate_rows = segment_indices(
            offsets, starts[uncovered_cumsum[starts] < uncovered_cumsum[ends]]
        )
        return np.bincount(candidate_rows, minlength=len(offsets) - 1) > 0

    def prefix(
        self, tokens: np.ndarray, ranking: np.ndarray, open_words: np.ndarray
    ) -> np.ndarray:
        """Return the shortest prefix of `ranking` that is safe to use for prefix filtering.

        Any source that could match an uncovered word must contain one of its tokens.
        `ranking` holds every token that occurs in any source.
        """
        if not len(open_words) or not len(ranking):
            return ranking[:0]
        ranks = lookup_values(tokens, ranking, np.arange(1, len(ranking) + 1))
        previous = previous_occurrences(tokens)
        low, high = 0, len(ranking)
        middle = 0
        while low < high:
            is_shared = ranks > middle
            starts, ends = self._possible_spans(
                is_shared, self._surplus(is_shared, previous)
            )
            has_uncovered = self._over_open(starts, ends, open_words)
            if has_uncovered.any():
                # Later iterations have fewer shared tokens, so their spans stay within this region.
                region = slice(starts[has_uncovered][0], ends[has_uncovered].max())
                ranks = ranks[region]
                previous = previous[region]
                open_words = open_words - region.start
                low = middle + 1
            else:
                high = middle
            middle = (low + high) // 2
        return ranking[:low]

    def useful(
        self, tokens: np.ndarray, is_shared: np.ndarray, open_words: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Return the regions containing every span with an uncovered word and enough shared tokens.

        Including a whole run of shared tokens never hurts a span, so each counts once per run.
        If `is_shared` has several rows, the text is repeated once per row and concatenated.
        """
        size, is_shared = len(tokens), is_shared.ravel()
        offsets = np.arange(0, len(is_shared) + 1, size)
        positions = np.arange(len(is_shared))
        previous = np.resize(previous_occurrences(tokens), len(positions))
        row_starts = positions // size * size
        run_starts = np.maximum(
            np.maximum.accumulate(positions * run_start_mask(is_shared)), row_starts
        )
        surplus = self._surplus(
            is_shared & (row_starts + previous < run_starts), previous
        )
        starts, ends = self._possible_spans(
            is_shared, surplus, 2 * row_starts[is_shared]
        )
        has_uncovered = self._over_open(
            starts - row_starts[starts], ends - row_starts[starts], open_words
        )
        return zip(
            *true_runs(
                depth(starts[has_uncovered], ends[has_uncovered], len(positions)) > 0,
                offsets,
            )
        )

    def may_keep_gaps(self, tokens: np.ndarray, is_shared: np.ndarray) -> bool:
        """Return whether `passages` could preserve a gap between two copies of a passage."""
        shared_cumsum = lengths_to_offsets(is_shared)
        window_starts = np.flatnonzero(
            shared_cumsum[self.width :] - shared_cumsum[: -self.width] == self.width
        )
        return bool(
            (
                previous_occurrences(tokens)[window_starts[window_starts > self.width]]
                >= 0
            ).any()
        )

    def cover(
        self,
        target: np.ndarray,
        sources: np.ndarray,
        offsets: np.ndarray,
        open_words: np.ndarray,
    ) -> Iterator[tuple[int, int, int]]:
        """Yield each source's index and `passages` for the words earlier sources left uncovered."""
        if len(target) < self.width:
            return
        # Encode each token as its first position in the target, or -1 if it is not in the target.
        token_ids = lookup_indices(np.append(target, sources), target)
        token_ids, source_token_ids = token_ids[: len(target)], token_ids[len(target) :]
        previous = _previous_occurrences_bounded(token_ids, len(target))
        sizes = np.diff(offsets)
        min_distinct = _window_distinct_counts(previous, self.width).min()
        candidates = np.flatnonzero(
            self._suffices(segment_sums(source_token_ids >= 0, offsets), min_distinct)
        )
        min_ends = self._least_ends(len(target), open_words)
        batch_size = max(_MAX_CELLS_PER_BATCH // len(target), 1)
        for batch_start in range(0, len(candidates), batch_size):
            batch = candidates[batch_start : batch_start + batch_size]
            positions = concat_ranges(offsets[batch], sizes[batch])
            batch_sources = (
                sources[positions],
                source_token_ids[positions],
                lengths_to_offsets(sizes[batch]),
            )
            max_ends = self._reaches_by_source(token_ids, previous, *batch_sources)
            for row in np.flatnonzero((max_ends >= min_ends).any(axis=1)).tolist():
                if (max_ends[row] >= min_ends).any():
                    source_index = int(batch[row])
                    source = sources[offsets[source_index] : offsets[source_index + 1]]
                    for start, end in self.passages(
                        target, source, open_words, max_ends[row]
                    ):
                        yield source_index, start, end
                        open_words = open_words[
                            (open_words < start) | (open_words >= end)
                        ]
                        min_ends = self._least_ends(len(target), open_words)
                    if not len(open_words):
                        return

    def passages(
        self,
        target: np.ndarray,
        source: np.ndarray,
        open_words: np.ndarray,
        max_ends: np.ndarray,
    ) -> Iterator[tuple[int, int]]:
        """Return target word ranges that match the source, with every matchable uncovered word.

        If the target has two copies of a passage that the source has only once, the words between
        them are not an edit of that passage, so they are excluded from the ranges.
        `max_ends` bounds the end of a matching span from each target start position.
        """
        if min(len(target), len(source)) < self.width:
            return iter(())
        combined = np.concatenate([target, source])
        vocab_size = len(combined)
        token_ids = lookup_indices(combined, combined)
        encoded_pair = token_ids[: len(target)], token_ids[len(target) :]
        source_seq = _TokenSequence(*encoded_pair[::-1], vocab_size, self.width)
        n_shared = np.count_nonzero(source_seq.is_shared & (source_seq.previous < 0))
        if not self._suffices(n_shared, source_seq.window_sizes.min()):
            return iter(())
        target_seq = _TokenSequence(*encoded_pair, vocab_size, self.width)
        spans = list(
            self._alike_spans(target_seq, source_seq, n_shared, open_words, max_ends)
        )
        if not spans:
            return iter(())
        is_matched = (
            depth(*np.transpose(spans), len(target) + self.shingle_words - 1) > 0
        )
        for (start, end), (next_start, next_end) in pairwise(
            _iter_true_runs(target_seq.is_shared)
        ):
            if (
                min(end - start, next_end - next_start) >= self.width
                and target[next_start] in target[:end]
            ):
                if (
                    target[next_start]
                    not in source[np.argmax(source == target[end - 1]) + 1 :]
                ):
                    is_matched[end + self.shingle_words - 1 : next_start] = False
        return _iter_true_runs(is_matched)

    def _least_ends(self, size: int, open_words: np.ndarray) -> np.ndarray:
        """Return each start's minimum end for a span to be long enough and have an uncovered word."""
        starts = np.arange(size)
        next_uncovered = np.append(open_words, size + self.shingle_words)[
            open_words.searchsorted(starts)
        ]
        return np.maximum(starts + self.width, next_uncovered - self.shingle_words + 2)

    def _reaches_by_source(
        self,
        target: np.ndarray,
        previous: np.ndarray,
        sources: np.ndarray,
        source_token_ids: np.ndarray,
        offsets: np.ndarray,
    ) -> np.ndarray:
        """Return an upper bound on the end of a matching span for each source and target start.

        `target` and `source_token_ids` hold token ids, encoded as in `cover`.
        """
        n_sources = len(offsets) - 1
        rows = np.repeat(np.arange(n_sources), np.diff(offsets))
        in_target = np.flatnonzero(source_token_ids >= 0)
        source_only = np.flatnonzero(source_token_ids < 0)
        is_new = np.zeros(len(sources), bool)
        last_seen = np.append(source_only, -1)[
            previous_occurrences(sources[source_only])
        ]
        is_new[source_only] = last_seen < offsets[rows[source_only]]

        # Source-only tokens between a span's first and last token also lower its similarity.
        costs = self.threshold * is_new.cumsum()[in_target]
        cells = rows[in_target] * len(target) + source_token_ids[in_target]
        last_costs, first_costs = np.full(
            (2, n_sources * len(target)), [[-1.0], [len(sources)]]
        )
        np.maximum.at(last_costs, cells, costs)
        np.minimum.at(first_costs, cells, costs)
        is_shared = (
            (last_costs >= 0).reshape(n_sources, -1).take(target, axis=1).ravel()
        )
        surplus = self._surplus(is_shared, np.tile(previous, n_sources))

        # Spans start and end on shared tokens, which are sparse in most pairs.
        shared = np.flatnonzero(is_shared)
        rows = shared // len(target)
        cells = rows * len(target) + target[shared - rows * len(target)]
        # A prohibitive penalty at each boundary stops spans from crossing between sources.
        start_scores, end_scores = (
            surplus[shared + shift] - 2 * len(target) * rows for shift in (0, 1)
        )
        penalised_ends = _furthest_span_ends(
            start_scores - last_costs[cells], end_scores - first_costs[cells]
        )
        end_indices = np.minimum(
            _furthest_span_ends(start_scores, end_scores), penalised_ends
        )
        max_ends = np.zeros(n_sources * len(target), np.int64)
        max_ends[shared] = np.append(0, shared + 1)[end_indices] - rows * len(target)
        return max_ends.reshape(n_sources, -1)

    def _alike_spans(
        self,
        target: _TokenSequence,
        source: _TokenSequence,
        n_shared: int,
        open_words: np.ndarray,
        max_ends: np.ndarray,
    ) -> Iterator[tuple[int, int]]:
        """Yield matching target spans, in words, that include every matchable uncovered word."""
        covered_end = 0
        for start, max_end in self._starts(target, n_shared, open_words, max_ends):
            remaining = open_words[open_words.searchsorted(max(start, covered_end)) :]
            if not len(remaining):
                return
            min_end = max(start + self.width, remaining[0] - self.shingle_words + 2)
            ends = min_end + target.closes[min_end - 1 : max_end].nonzero()[0]
            if len(ends) and (end := self._furthest_end(target, source, start, ends)):
                covered_end = end + self.shingle_words - 1
                yield start, covered_end

    def _starts(
        self,
        target: _TokenSequence,
        n_shared: int,
        open_words: np.ndarray,
        max_ends: np.ndarray,
    ) -> Iterator[tuple[int, int]]:
        """Yield each candidate start of a maximal matching span, with an upper bound on its end."""
        size = len(target.tokens)
        starts = np.flatnonzero(
            target.opens & (max_ends >= self._least_ends(size, open_words))
        )
        starts = starts[self._suffices(n_shared, target.window_sizes[starts])]
        for start, max_end in zip(starts.tolist(), max_ends[starts].tolist()):
            # In periodic text, a span has the same token set if it starts one period earlier.
            previous = target.previous[start]
            if (
                previous < 0
                or target.following[previous:start].max() >= start + self.width
            ):
                yield start, max_end

    def _furthest_end(
        self,
        target: _TokenSequence,
        source: _TokenSequence,
        start: int,
        ends: np.ndarray,
    ) -> int:
        """Return the last of `ends` at which the span from `start` matches a source span, or 0."""
        first_seen = target.new_places(start, ends[-1])
        sizes = first_seen.searchsorted(ends)
        ends = ends[
            self._suffices(target.is_shared[first_seen].cumsum()[sizes - 1], sizes)
        ]
        if not len(ends):
            return 0
        in_target = np.zeros(target.kinds, bool)
        in_target[target.tokens[start : ends[-1]]] = True

        # The source span must contain the target span's first token, and starts with a common run
        # unless it needs padding.
        anchors = np.flatnonzero(source.tokens == target.tokens[start])
        positions = np.arange(min(anchors[-1], len(source.tokens) - self.width) + 1)
        has_anchor = anchors[anchors.searchsorted(positions)] < positions + self.width
        is_run_start = source.opens[positions] & in_target[source.tokens[positions]]
        positions = positions[is_run_start | has_anchor & source.pads[positions]]
        best_end = 0
        for group_start, group_end in pairwise(
            [*np.flatnonzero(run_start_mask(source.plateaus[positions])), None]
        ):
            source_starts = positions[group_start:group_end]
            best_end = (
                self._end_against(target, source, start, ends, source_starts, in_target)
                or best_end
            )
            if not len(ends := ends[ends > best_end]):
                break
        return best_end

    def _end_against(
        self,
        target: _TokenSequence,
        source: _TokenSequence,
        start: int,
        ends: np.ndarray,
        source_starts: np.ndarray,
        in_target: np.ndarray,
    ) -> int:
        """Like `_furthest_end`, but only try spans from `source_starts`, all on one plateau."""
        source_first_seen = source.new_places(source_starts[0], len(source.tokens))
        min_ends = source_starts + self.width
        source_ends = np.append(
            min_ends, min_ends[0] + 1 + source.closes[min_ends[0] :].nonzero()[0]
        )
        sizes = np.flatnonzero(np.bincount(source_first_seen.searchsorted(source_ends)))
        sizes = sizes[
            self._suffices(
                in_target[source.tokens[source_first_seen]].cumsum()[sizes - 1], sizes
            )
        ]
        if not len(sizes):
            return 0

        # Count shared tokens with a 2D prefix sum: one row per target end, one column per source
        # end. Each token is counted from the row and column in which it first appears.
        token_columns = np.full(target.kinds, len(sizes))
        token_columns[source.tokens[source_first_seen]] = sizes.searchsorted(
            np.arange(len(source_first_seen)), side="right"
        )
        n_columns = len(sizes) + 1
        batch_size = max(_MAX_CELLS_PER_BATCH // n_columns, 1)
        for stop in range(len(ends), 0, -batch_size):
            batch = ends[max(stop - batch_size, 0) : stop]
            target_first_seen = target.new_places(start, batch[-1])
            cells = (
                batch.searchsorted(target_first_seen, side="right") * n_columns
                + token_columns[target.tokens[target_first_seen]]
            )
            counts = np.bincount(cells, minlength=len(batch) * n_columns).reshape(
                -1, n_columns
            )
            n_shared = counts[:, :-1].cumsum(axis=0).cumsum(axis=1)
            is_similar = self._suffices(
                n_shared,
                target_first_seen.searchsorted(batch)[:, None] + sizes - n_shared,
            )
            min_columns = np.maximum(
                token_columns[target.tokens[start]],
                token_columns[target.tokens[batch - 1]],
            )
            matching_ends = batch[
                (is_similar & (np.arange(len(sizes)) >= min_columns[:, None])).any(
                    axis=1
                )
            ]
            if len(matching_ends):
                return int(matching_ends[-1])
        return 0

    def _suffices(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        return intersection >= self.threshold * union - 1e-9

    def _surplus(self, is_shared: np.ndarray, previous: np.ndarray) -> np.ndarray:
        """Return prefix sums with no net decrease over a span whose set has enough shared tokens."""
        weights = np.where(
            is_shared, 1 - self.threshold, (previous < 0) * -self.threshold
        )
        return np.concatenate([[0.0], weights.cumsum()])

    def _possible_spans(
        self,
        is_shared: np.ndarray,
        surplus: np.ndarray,
        penalties: np.ndarray | int = 0,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest span from each shared token to another with no net loss of surplus."""
        shared = is_shared.nonzero()[0]
        end_indices = _furthest_span_ends(
            surplus[shared] - penalties, surplus[shared + 1] - penalties
        )
        ends = shared[end_indices - 1] + 1
        is_long_enough = ends - shared >= self.width
        return shared[is_long_enough], ends[is_long_enough]

    def _over_open(
        self, starts: np.ndarray, ends: np.ndarray, open_words: np.ndarray
    ) -> np.ndarray:
        """Return whether each span contains an uncovered word."""
        word_ends = ends + self.shingle_words - 1
        return open_words.searchsorted(starts) < open_words.searchsorted(word_ends)


def distinguishing_tokens(variant: np.ndarray, original: np.ndarray) -> np.ndarray:
    """Return the tokens a span needs at least one of to match `variant` better than `original`.

    If the variant only replaces tokens or inserts new ones, each of its spans has a counterpart in
    the original that contains all its other tokens and whose set is no larger. Otherwise, all
    tokens are returned.
    """
    first_seen = lookup_indices(np.append(variant, original), original)
    positions = np.arange(len(variant))
    first_seen, counts = first_seen[positions], np.bincount(first_seen[len(variant) :])
    anchors = np.flatnonzero((first_seen >= 0) & (counts[first_seen] == 1))
    if not len(anchors):
        return variant
    nearest = anchors[np.maximum(anchors.searchsorted(positions, side="right") - 1, 0)]
    aligned = first_seen[nearest] + positions - nearest
    is_unchanged = (0 <= aligned) & (aligned < len(original))
    is_unchanged &= original.take(aligned, mode="clip") == variant
    steps = np.diff(aligned[is_unchanged])
    previous = previous_occurrences(variant)
    repeats = np.flatnonzero(previous >= 0)
    in_order = ((0 < steps) & (steps <= np.diff(positions[is_unchanged]))).all()
    edits_are_unique = (is_unchanged[repeats] & is_unchanged[previous[repeats]]).all()
    return variant[~is_unchanged] if in_order and edits_are_unique else variant


def _furthest_span_ends(start_scores: np.ndarray, end_scores: np.ndarray) -> np.ndarray:
    """For each start score, return the index just past the last end score at least as high."""
    suffix_max = np.maximum.accumulate(end_scores[::-1])
    return len(suffix_max) - suffix_max.searchsorted(start_scores - _EPSILON)


def _window_distinct_counts(previous: np.ndarray, width: int) -> np.ndarray:
    """Count the distinct tokens in each sliding window of `width` tokens."""
    repeats = (previous >= 0).nonzero()[0]
    repeats = repeats[repeats - previous[repeats] < width]
    if not len(repeats):
        return np.full(len(previous) - width + 1, width)
    duplicate_counts = depth(
        np.maximum(repeats - width + 1, 0), previous[repeats] + 1, len(previous)
    )
    return width - duplicate_counts[: len(previous) - width + 1]


def _bigram_counts(
    tokens: np.ndarray, other_tokens: np.ndarray, is_repeated: np.ndarray
) -> np.ndarray:
    """Count how often each bigram of `tokens` occurs in `other_tokens`.

    `is_repeated` marks the token ids that occur more than once in `other_tokens`.
    """
    successors = np.full(len(is_repeated), -1)
    successors[other_tokens[:-1]] = other_tokens[1:]
    counts = (successors[tokens[:-1]] == tokens[1:]).astype(np.int64)
    positions, other_positions = (
        is_repeated[seq[:-1]].nonzero()[0] for seq in (tokens, other_tokens)
    )
    bigrams = tokens[positions] * len(is_repeated) + tokens[positions + 1]
    other_bigrams = np.sort(
        other_tokens[other_positions] * len(is_repeated)
        + other_tokens[other_positions + 1]
    )
    counts[positions] = other_bigrams.searchsorted(
        bigrams, side="right"
    ) - other_bigrams.searchsorted(bigrams)
    return counts


def _iter_true_runs(mask: np.ndarray) -> Iterator[tuple[int, int]]:
    return zip(*true_runs(mask, np.array([0, len(mask)])))


def _previous_occurrences_bounded(token_ids: np.ndarray, vocab_size: int) -> np.ndarray:
    """Like `previous_occurrences`, for ids below `vocab_size`. Only repeated ids are sorted."""
    previous = np.full(len(token_ids), -1)
    repeated = (np.bincount(token_ids)[token_ids] > 1).nonzero()[0]
    if len(repeated):
        order = repeated[
            token_ids[repeated]
            .astype(np.min_scalar_type(vocab_size))
            .argsort(kind="stable")
        ]
        previous[order[1:]] = np.where(
            token_ids[order[1:]] == token_ids[order[:-1]], order[:-1], -1
        )
    return previous
