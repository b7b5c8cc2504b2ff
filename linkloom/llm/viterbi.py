"""Single-pass tokenization of a character stream into vocabulary pieces."""

from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from typing import Any

_MAX_CACHE_ENTRIES = 300_000

# Unigram model penalty for an unknown character, subtracted from the lowest piece score.
_UNKNOWN_PENALTY = 10.0


class MemoCache(dict):
    """Memoization cache for a single-argument function. Cleared when full."""

    def __init__(self, compute: Callable[[Any], Any]):
        super().__init__()
        self._compute = compute

    def __missing__(self, key: Hashable) -> Any:
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        value = self[key] = self._compute(key)
        return value


class StreamingViterbi:
    """A Viterbi decoder that emits pieces as soon as no further input can change them.

    Each character boundary has one backpointer: the last piece of the best path to it. Only a
    window of the text is buffered, namely the longest suffix that is a proper prefix of a piece.
    Later pieces start inside the window, so all surviving paths end at one of its boundaries, and
    everything before the point where those paths converge is committed.

    In a unigram model, the best path maximises the sum of `scores`. In a BPE model (`is_bpe`),
    scores only define merge priority, and maximising their sum would not match the tokenization
    used in training. Transitions are constrained instead: a piece may follow another only if
    running BPE on their concatenation yields exactly those two pieces. Exactly one path consists of
    such transitions, and it is the standard BPE segmentation.
    """

    def __init__(self, scores: Mapping[str, float], is_bpe: bool):
        self._scores = scores
        self._merges = is_bpe
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._longest = max(map(len, scores))
        self._prefixes = {
            piece[:end] for piece in scores for end in range(1, len(piece))
        }
        self._steps = MemoCache(self._step)
        self._may_follow = MemoCache(self._stay_apart)

    def split(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield the pieces of the best path. Each out-of-vocabulary character is its own piece."""
        steps = self._steps
        is_valid_transition = self._may_follow
        is_bpe = self._merges
        window = ""
        backpointers = [""]
        path_scores = [0.0]
        next_check = 2 * self._longest
        for character in characters:
            window, candidates = steps[window + character]
            if is_bpe:
                for piece in candidates:
                    if is_valid_transition[backpointers[-len(piece)], piece]:
                        break
            else:
                piece = self._likeliest(candidates, path_scores)
            backpointers.append(piece)

            if len(backpointers) > next_check:
                convergence_point = _find_convergence_point(backpointers, len(window))
                yield from _backtrack(backpointers, convergence_point)
                del backpointers[:convergence_point], path_scores[:convergence_point]
                # Back off exponentially when paths do not converge, to keep the runtime linear.
                next_check = 2 * max(len(backpointers), self._longest)
        yield from _backtrack(backpointers, len(backpointers) - 1)

    def _step(self, text: str) -> tuple[str, list[str]]:
        """Return the next window and the pieces that are suffixes of `text`, longest first."""
        suffixes = [text[start:] for start in range(len(text))]
        window = next((suffix for suffix in suffixes if suffix in self._prefixes), "")
        return window, [
            piece for piece in suffixes if piece in self._scores or len(piece) == 1
        ]

    def _likeliest(self, candidates: list[str], path_scores: list[float]) -> str:
        """Return the last piece of the best path to the next boundary.

        Appends that path's score to `path_scores`.
        """
        candidate_scores = [
            path_scores[-len(piece)] + self._scores.get(piece, self._unknown_score)
            for piece in candidates
        ]
        path_scores.append(max(candidate_scores))
        return candidates[candidate_scores.index(path_scores[-1])]

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        """Check whether running BPE on the concatenated pair reproduces the pair.

        Merges are applied highest score first, with ties going to the leftmost.
        """
        get_score = self._scores.get
        neg_inf = float("-inf")
        parts = list("".join(pair))
        merge_scores = [
            get_score(left + right, neg_inf) for left, right in zip(parts, parts[1:])
        ]
        while merge_scores and (best := max(merge_scores)) > neg_inf:
            index = merge_scores.index(best)
            parts[index] += parts.pop(index + 1)
            del merge_scores[index]
            if index:
                merge_scores[index - 1] = get_score(
                    parts[index - 1] + parts[index], neg_inf
                )
            if index < len(merge_scores):
                merge_scores[index] = get_score(
                    parts[index] + parts[index + 1], neg_inf
                )
        return parts == [piece for piece in pair if piece]


def _find_convergence_point(backpointers: list[str], window_length: int) -> int:
    """Return the last boundary shared by the paths to all boundaries in the window."""
    heads = set(range(len(backpointers) - 1 - window_length, len(backpointers)))
    while len(heads) > 1:
        heads.remove(last := max(heads))
        heads.add(last - len(backpointers[last]))
    return heads.pop()


def _backtrack(backpointers: list[str], end: int) -> list[str]:
    pieces = []
    while end:
        pieces.append(backpointers[end])
        end -= len(backpointers[end])
    return pieces[::-1]
