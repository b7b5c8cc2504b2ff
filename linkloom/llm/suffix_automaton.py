"""Single-pass search for all substrings that a text shares with a set of templates."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple


class Match(NamedTuple):
    """A match of `length` tokens, at `start` in the text and `template_start` in the template."""

    template: int
    start: int
    template_start: int
    length: int


class SuffixAutomaton:
    """Generalised suffix automaton that accepts all substrings of the given token sequences.

    Each state represents the substrings with the same set of end positions. Its suffix link points
    to the state of their longest suffix that also ends at other positions.
    """

    def __init__(self, templates: Sequence[Sequence[str]]):
        self.templates = [list(tokens) for tokens in templates]
        self._moves: list[dict[str, int]] = [{}]
        self._link, self._longest = [-1], [0]
        prefixes = []
        for template, tokens in enumerate(templates):
            state = 0
            for end, token in enumerate(tokens, 1):
                state = self._extend(state, token)
                prefixes.append((state, template, end))

        self._ends: list[set[tuple[int, int]]] = [set() for _ in self._moves]
        for state, template, end in prefixes:
            while state > 0:
                self._ends[state].add((template, end))
                state = self._link[state]

    def matching_statistics(self, tokens: Sequence[str]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each token."""
        state = length = 0
        for token in tokens:
            while state and token not in self._moves[state]:
                state = self._link[state]
                length = self._longest[state]
            if token in self._moves[state]:
                state = self._moves[state][token]
                length = length + 1
            yield state, length

    def maximal_matches(self, tokens: list[str], min_length: int) -> Iterator[Match]:
        """Yield all matches of at least `min_length` tokens that cannot extend left or right."""
        for end, (state, length) in enumerate(self.matching_statistics(tokens), 1):
            seen_ends: set[tuple[int, int]] = set()
            # Follow suffix links to find shorter matches masked by a longer one in another template.
            while length >= min_length:
                for template, template_end in self._ends[state] - seen_ends:
                    lookahead = self.templates[template][
                        template_end : template_end + 1
                    ]
                    if not lookahead or lookahead != tokens[end : end + 1]:
                        yield Match(
                            template, end - length, template_end - length, length
                        )
                seen_ends = self._ends[state]
                state = self._link[state]
                length = self._longest[state]

    def _extend(self, last: int, token: str) -> int:
        if token in self._moves[last]:
            return self._direct_successor(last, token)
        new_state = self._add_state({}, 0, self._longest[last] + 1)
        while last >= 0 and token not in self._moves[last]:
            self._moves[last][token] = new_state
            last = self._link[last]
        if last >= 0:
            self._link[new_state] = self._direct_successor(last, token)
        return new_state

    def _direct_successor(self, state: int, token: str) -> int:
        """Return the successor exactly one token longer, cloning a longer state if necessary."""
        target = self._moves[state][token]
        if self._longest[target] == self._longest[state] + 1:
            return target
        transitions = dict(self._moves[target])
        clone = self._add_state(
            transitions, self._link[target], self._longest[state] + 1
        )
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._link[state]
        return clone

    def _add_state(
        self, transitions: dict[str, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1
