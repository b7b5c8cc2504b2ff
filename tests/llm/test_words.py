import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from linkloom.llm.key_filter import BloomFilter
from linkloom.llm.tasks import SLICE_BYTES, iter_slices
from linkloom.llm.words import ALPHANUMERIC, NON_SPACE, RollingHash, TokenizedTexts
from tests.llm.corpus import ascii_lower, grams, plain_words, spaced_words

TEXTS = st.lists(st.text("aAbé😀_ \n\x00", max_size=60), min_size=1, max_size=6)


@given(TEXTS)
@settings(deadline=None)
def test_words_and_offsets_match_reference_regexes(texts):
    for alphabet, split in ((NON_SPACE, spaced_words), (ALPHANUMERIC, plain_words)):
        words = TokenizedTexts(pa.array(["skipped", *texts])[1:], alphabet)
        indices = np.arange(len(words))
        expected = [word for text in texts for word in split(text)]
        assert words.strings(indices).to_pylist() == expected
        assert words.counts.tolist() == [len(split(text)) for text in texts]
        spans = zip(words.rows(), *words.code_points(indices))
        assert [
            ascii_lower(texts[row][start:end]) for row, start, end in spans
        ] == expected
        hashes = words.hashes().tolist()
        assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * index + "b" + "a" * (99 - index) for index in range(100)]
    assert len(set(TokenizedTexts(pa.array(variants), NON_SPACE).hashes())) == 100


@given(st.lists(st.lists(st.sampled_from("ab"), max_size=30), min_size=1, max_size=5))
@settings(deadline=None)
def test_identical_windows_select_same_minimiser(texts):
    words = TokenizedTexts(pa.array(map(" ".join, texts)), NON_SPACE)
    flat_words = [word for text in texts for word in text]
    choices = [
        (tuple(flat_words[start : start + 5]), position - start)
        for position, first, last in zip(
            *words.minimisers(RollingHash(words.hashes()).grams(2), 2, 5)
        )
        for start in range(first, last + 1)
    ]
    assert [window for window, _ in choices] == [
        gram for text in texts for gram in grams(text, 5)
    ]
    assert len(set(choices)) == len(dict(choices))


def test_slices_cover_batch_without_splitting_texts():
    texts = pa.array(["a" * (SLICE_BYTES // 3)] * 7 + ["b" * (3 * SLICE_BYTES), ""])
    chunks = [texts[row_slice] for row_slice in iter_slices(texts)]
    assert len(chunks) > 2 and pa.concat_arrays(chunks) == texts
    assert not list(iter_slices(texts[:0]))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = np.random.default_rng(1).integers(-(2**63), 2**63, 100_000)
    bloom_filter = BloomFilter(
        spark.createDataFrame(pa.table({"key": keys[:1000]})), "key"
    )
    hit_indices = bloom_filter.passing(keys)
    assert hit_indices[:1000].tolist() == list(range(1000)) and len(hit_indices) < 1100
