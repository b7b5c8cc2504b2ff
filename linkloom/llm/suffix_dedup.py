"""Exact duplicate passage removal using a sparse suffix array.

Only suffixes that start at a minimiser are indexed: the position of the minimum k-gram hash in a
window of `min_words` words. These positions are content-defined, so two copies of a passage select
the same ones, about one word in thirteen. The suffixes are sorted by the hash of their first k
words, each is compared with its neighbour, and matches are extended left and right in the texts.

When three or more suffixes share a prefix but occur in different contexts, the neighbour may not
give the longest match. The array is made dense in those regions, so no duplicate is missed.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from linkloom.llm.arrays import true_runs
from linkloom.llm.passages import cut_repeats
from linkloom.llm.words import RollingHash, Selection, TokenizedTexts


def cut_exact_repeats(documents: DataFrame, *, min_words: int = 50) -> DataFrame:
    """Remove from `text` all spans of `min_words` or more found in a document with a smaller id.

    Adds the columns of `passages.cut_repeats`. Words are split on ASCII whitespace and compared
    case-insensitively (A-Z). The first document containing a passage keeps every occurrence of it.

    Null, empty and too-short texts, and rows with a null id, are unchanged. Rows with the same id
    are not compared with each other, so duplicate rows get the same result. Other columns pass
    through unless their names collide with the added columns. Empty input produces empty output.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    prefix_words = (min_words + 1) // 2

    def sample_suffixes(
        words: TokenizedTexts, hashes: RollingHash
    ) -> Iterator[tuple[np.ndarray, Selection]]:
        prefix_hashes = hashes.grams(prefix_words)
        minimisers = words.minimisers(prefix_hashes, prefix_words, min_words)
        yield prefix_hashes[minimisers.position], minimisers

    def extend_matches(
        target: np.ndarray, source: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend each match left and right up to the first mismatched word."""
        starts, ends = true_runs(target == source, offsets)
        long_enough = ends - starts >= min_words
        return starts[long_enough], ends[long_enough]

    return cut_repeats(documents, min_words, sample_suffixes, extend_matches)
