"""Detect license mentions and notices in documents.

All license templates are indexed in one word-level generalised suffix automaton. Running a text
through it gives the longest match at each word, from which all maximal matches are derived. Matches
that appear in the same order in the text and the template are chained across small gaps, so a
notice is still detected when a name, year or version differs. A chain's coverage is the fraction
of template words it matches.

The scan requires no shuffle.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby, takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_union, col, sort_array

from linkloom.llm.arrays import concat_ranges, true_runs
from linkloom.llm.license_notices import NOTICES, PHRASES
from linkloom.llm.suffix_automaton import Match, SuffixAutomaton
from linkloom.llm.tasks import Columns, with_computed_columns, clean_text_column
from linkloom.llm.words import ALPHANUMERIC, RollingHash, TokenizedTexts

# Limits the size of the automaton, which is sent to every task and uses under 1 KB per word.
MAX_TEMPLATE_WORDS = 200_000

_SEED_BITS = np.uint64(22)

_RESULT_SCHEMA = """
    n_words BIGINT,
    mentions ARRAY<STRUCT<start: BIGINT, label: STRING>>,
    notices ARRAY<STRUCT<start: BIGINT, end: BIGINT, label: STRING, coverage: DOUBLE,
        covered: ARRAY<STRUCT<start: BIGINT, end: BIGINT>>>>,
    score DOUBLE
"""

Templates = Sequence[tuple[str, str]]


class Chain(NamedTuple):
    """Linked list of matches ordered in both text and template; `before` is the chain preceding `last`."""

    words: int
    start: int
    last: Match
    before: "Chain | None"

    @property
    def end(self) -> int:
        """The exclusive end of the last match, as a word offset in the text."""
        return self.last.start + self.last.length

    def covered(self) -> list[tuple[int, int]]:
        """Return the template spans covered by the matches."""
        spans, chain = [], self
        while chain:
            start = chain.last.template_start
            spans.append((start, start + chain.last.length))
            chain = chain.before
        return spans[::-1]


def scan_licenses(
    documents: DataFrame,
    phrases: Templates = PHRASES,
    notices: Templates = NOTICES,
    *,
    min_match: int = 3,
    max_gap: int = 12,
    min_coverage: float = 0.7,
) -> DataFrame:
    """Add `n_words`, `mentions`, `notices`, `score` and `labels`, using zero-based word offsets.

    `mentions` lists every full match of `phrases`. `notices` lists chains that cover at least
    `min_coverage` of a notice template, built from matches of at least `min_match` words that are
    at most `max_gap` words apart. Overlapping chains are resolved by most matched words, then
    highest coverage, then template order. `score` is the highest coverage of any notice template,
    and `labels` is the union of the mention and notice labels.

    Matching ignores ASCII case and punctuation. Null and empty texts produce no words, empty lists
    and a score of 0. Results depend only on the full text. Existing columns are preserved unless
    they share a name with an output column.
    """
    scanner = _LicenseScanner(phrases, notices, min_match, max_gap, min_coverage)
    scanned = with_computed_columns(
        documents, _RESULT_SCHEMA, scanner.scan, clean_text_column()
    )
    labels = array_union(col("mentions")["label"], col("notices")["label"])
    return scanned.withColumn("labels", sort_array(labels))


def chain_matches(matches: Sequence[Match], max_gap: int) -> list[Chain]:
    """Return the highest-coverage chain ending at each match. Matches must share one template."""
    chains: list[Chain] = []
    for match in sorted(matches, key=lambda m: (m.start + m.length, m)):
        best = Chain(match.length, match.start, match, None)
        for chain in takewhile(
            lambda prev: match.start - prev.end <= max_gap, reversed(chains)
        ):
            template_gap = (
                match.template_start - chain.last.template_start - chain.last.length
            )
            overlap = max(0, -template_gap, chain.end - match.start)
            added_words = match.length - overlap
            if (
                added_words > 0
                and template_gap <= max_gap
                and chain.words + added_words > best.words
            ):
                starts = match.start + overlap, match.template_start + overlap
                trimmed_match = Match(match.template, *starts, added_words)
                best = Chain(
                    chain.words + added_words, chain.start, trimmed_match, chain
                )
        chains.append(best)
    return chains


class _LicenseScanner:
    def __init__(
        self,
        phrases: Templates,
        notices: Templates,
        min_match: int,
        max_gap: int,
        min_coverage: float,
    ):
        self._min_match = min_match
        self._max_gap = max_gap
        self._min_coverage = min_coverage
        self._phrase_count = len(phrases)
        self._labels, texts = zip(*phrases, *notices)
        words = TokenizedTexts(pa.array(texts), ALPHANUMERIC)
        if len(words) > MAX_TEMPLATE_WORDS or not words.counts.all() or min_match < 1:
            raise ValueError(
                f"Templates need a word each, and {MAX_TEMPLATE_WORDS} at most in all"
            )
        self._sizes = words.counts.tolist()
        self._automaton = SuffixAutomaton(
            _extract_tokens(words, words.offsets[:-1], words.offsets[1:])
        )

        # Index the templates' n-gram hashes by minimum match length for prefiltering.
        hashes = RollingHash(words.hashes())
        min_lengths = np.minimum(words.counts, min_match)
        self._seeds = {}
        for length in np.unique(min_lengths).tolist():
            starts = words.window_starts(length)
            starts = starts[min_lengths[words.locate(starts)[0]] == length]
            self._seeds[length] = _slots(hashes.grams(length)[starts])

    def scan(self, texts: pa.Array) -> Columns:
        words = TokenizedTexts(texts, ALPHANUMERIC)
        matches: list[list[Match]] = [[] for _ in range(len(texts))]
        for row, start, tokens in self._stretches(words):
            for match in self._automaton.maximal_matches(tokens, min(self._seeds)):
                if match.length >= min(self._min_match, self._sizes[match.template]):
                    matches[row].append(match._replace(start=start + match.start))
        return words.counts, *zip(*map(self._summary, matches))

    def _stretches(self, words: TokenizedTexts) -> Iterator[tuple[int, int, list[str]]]:
        """Return the candidate spans to scan. No match outside them can reach the minimum length."""
        hashes = RollingHash(words.hashes())
        candidate_mask = np.zeros(len(words), bool)
        for length, seeds in self._seeds.items():
            starts = np.flatnonzero(
                np.isin(_slots(hashes.grams(length)), seeds, kind="table")
            )
            candidate_mask[starts[:, None] + np.arange(length)] = True
        starts, ends = true_runs(candidate_mask, words.offsets)
        rows, word_offsets = words.locate(starts)
        return zip(
            rows.tolist(), word_offsets.tolist(), _extract_tokens(words, starts, ends)
        )

    def _summary(self, matches: list[Match]) -> tuple[list, list, float]:
        mentions, chains = [], []
        for template, template_matches in groupby(
            sorted(matches), key=lambda match: match.template
        ):
            if template < self._phrase_count:
                full_matches = (
                    match
                    for match in template_matches
                    if match.length == self._sizes[template]
                )
                mentions += [
                    (match.start, self._labels[template]) for match in full_matches
                ]
            else:
                chains += chain_matches(list(template_matches), self._max_gap)

        notices, used_positions = [], set()
        for chain in sorted(
            chains, key=lambda chain: (-chain.words, -self._coverage(chain))
        ):
            coverage = self._coverage(chain)
            span = range(chain.start, chain.end)
            if coverage >= self._min_coverage and used_positions.isdisjoint(span):
                used_positions.update(span)
                label = self._labels[chain.last.template]
                notices.append(
                    (chain.start, chain.end, label, coverage, chain.covered())
                )
        return (
            sorted(mentions),
            sorted(notices),
            max(map(self._coverage, chains), default=0.0),
        )

    def _coverage(self, chain: Chain) -> float:
        return chain.words / self._sizes[chain.last.template]


def _slots(gram_hashes: np.ndarray) -> np.ndarray:
    return (gram_hashes >> (np.uint64(64) - _SEED_BITS)).view(np.int64)


def _extract_tokens(
    words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> list[list[str]]:
    tokens = iter(
        words.strings(concat_ranges(starts, ends - starts)).to_numpy(
            zero_copy_only=False
        )
    )
    return [[next(tokens) for _ in range(count)] for count in (ends - starts).tolist()]
