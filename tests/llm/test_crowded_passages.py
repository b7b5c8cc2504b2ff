"""Tests for passages partially shared by many documents. All texts and edits are synthetic."""

import random
from functools import partial

import numpy as np
import pytest

from linkloom.llm import arrays, likeness, passage_search, passages
from linkloom.llm.tasks import keyed_texts, scan
from linkloom.session import session_settings
from tests.helpers import collect_rows, table
from tests.llm.corpus import (
    make_documents_df,
    edit_words,
    grams,
    generate_text,
    spaced_words,
)

SIMILARITY_CONFIG = likeness.SpanMatcher(5, 46, 0.8)


def brute_force_cuts(rows):
    """Return the (doc_id, word index) pairs to remove, comparing each text to all earlier ones."""
    vocab, previous_docs, removed = {}, [], set()
    for doc_id, text in rows:
        shingles = grams(spaced_words(text), 5)
        tokens = np.array(
            [vocab.setdefault(shingle, len(vocab)) for shingle in shingles]
        )
        if previous_docs:
            sources = np.concatenate(previous_docs), arrays.lengths_to_offsets(
                list(map(len, previous_docs))
            )
            spans = SIMILARITY_CONFIG.cover(
                tokens, *sources, np.arange(len(tokens) + 4)
            )
            removed |= {
                (doc_id, pos) for _, start, end in spans for pos in range(start, end)
            }
        previous_docs.append(tokens)
    return removed


def get_cuts_and_pair_count(spark, monkeypatch, rows):
    """Return the (doc_id, word index) pairs the search removes and its candidate pair count."""
    original_compare = passage_search._compare
    pair_counts = []

    def compare_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_compare(pairs_df, *args)

    monkeypatch.setattr(passage_search, "_compare", compare_spy)
    texts_df = keyed_texts(make_documents_df(spark, rows))
    matches_df = table(spark, passages._MATCH, [])
    result_df = passage_search.remaining_passages(
        texts_df, matches_df, SIMILARITY_CONFIG
    )
    spans = collect_rows(result_df.select("doc_id", "start", "end"))
    return {
        (doc_id, pos) for doc_id, start, end in spans for pos in range(start, end)
    }, sum(pair_counts)


def test_variants_and_boilerplate_avoid_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(1)
    original = generate_text("original", 150)
    boilerplate = generate_text("line", 14)
    texts = [
        original,
        *(edit_words(original, rng.sample(range(150), 7), n) for n in range(150)),
    ]
    for n in range(60):
        texts += [f"{generate_text(n, 60, 'de')} {boilerplate}"] * 2
    for n in range(60):
        texts += [f"{boilerplate} {generate_text(n, 3, 'es')} {'again ' * 90}"]
    rows = list(enumerate(texts))
    removed, pair_count = get_cuts_and_pair_count(spark, monkeypatch, rows)
    assert removed == brute_force_cuts(rows)
    assert pair_count < 3 * len(rows)


def test_search_matches_brute_force_with_many_variants(spark, monkeypatch, as_if_large):
    rng = random.Random(2)
    original = generate_text("original", 130).split()
    texts = []
    for n in range(160):
        words = list(original)
        for pos in rng.sample(range(120), min(n, rng.randrange(8))):
            words[pos : pos + rng.choice([0, 1, 1, 2])] = [rng.choice("ab")]
        texts.append(" ".join(words))
    texts.append(" ".join([*original[:80], "between", *original[:80]]))
    rows = list(enumerate(texts))
    assert get_cuts_and_pair_count(spark, monkeypatch, rows)[0] == brute_force_cuts(
        rows
    )


def test_original_covers_variant_spans_except_distinguishing_tokens():
    rng, narrowed_count = random.Random(3), 0

    def get_span_sets(tokens):
        size = len(tokens)
        return [set(tokens[a:b]) for a in range(size) for b in range(a + 5, size + 1)]

    for _ in range(1000):
        vocab = range(rng.choice([5, 12, 100]))
        original = rng.choices(vocab, k=rng.randint(5, 12))
        variant = list(original)
        for pos in rng.choices(range(len(original)), k=2):
            variant[pos : pos + rng.randrange(3)] = rng.choices(vocab, k=pos % 3 + 1)
        distinguishing = set(
            likeness.distinguishing_tokens(
                np.array(variant), np.array(original)
            ).tolist()
        )
        narrowed_count += distinguishing != set(variant)
        for span in get_span_sets(variant):
            matches = (
                span - distinguishing <= other and len(other) <= len(span)
                for other in get_span_sets(original)
            )
            assert span <= distinguishing or any(matches)
    assert narrowed_count > 200


def test_candidate_ranges_contain_every_span_with_enough_shared_tokens():
    rng = random.Random(4)
    matcher = likeness.SpanMatcher(2, 6, 0.7)
    for _ in range(1000):
        tokens = np.array(rng.choices(range(rng.choice([4, 9, 40])), k=18))
        is_shared = tokens % 4 > 0
        word_pos = rng.randrange(19)
        candidate_ranges = list(matcher.useful(tokens, is_shared, np.array([word_pos])))
        for a in np.flatnonzero(is_shared[: word_pos + 1]):
            for b in range(max(a + 6, word_pos), 19):
                span = np.unique(tokens[a:b])
                if is_shared[b - 1] and 10 * np.count_nonzero(span % 4) >= 7 * len(
                    span
                ):
                    assert any(
                        start <= a and b <= end for start, end in candidate_ranges
                    )


def test_concatenated_texts_yield_same_ranges_as_individual_texts():
    rng = np.random.default_rng(5)
    matcher = likeness.SpanMatcher(2, 6, 0.8)
    texts = [rng.integers(0, rng.choice([3, 50]), rng.integers(40)) for _ in range(200)]
    offsets = arrays.lengths_to_offsets(list(map(len, texts)))
    tokens = np.concatenate(texts)
    expected = [
        (offset + start, offset + end)
        for offset, text in zip(offsets, texts)
        for start, end in matcher.stretches(text, text % 3 > 0)
    ]
    assert list(matcher.stretches(tokens, tokens % 3 > 0, offsets)) == expected


@pytest.mark.parametrize("step", [1, pow(int(arrays.GOLDEN_GAMMA), -1, 2**64)])
def test_previous_occurrences_with_and_without_hash_collisions(step):
    values = np.tile(np.arange(3, dtype=np.uint64) * np.uint64(step), 400)
    assert arrays.previous_occurrences(values).tolist() == [-1, -1, -1, *range(1197)]


def test_bucketed_anchor_pairing_matches_global_sort(spark):
    def sample_anchors(words, hashes):
        prefix_hashes = hashes.grams(4)
        minimisers = words.minimisers(prefix_hashes, 4, 10)
        yield prefix_hashes[minimisers.position], minimisers

    boilerplate = generate_text("line", 20)
    rows = [
        (n, f"{generate_text(n % 70, 25)} {boilerplate * (n < 60 or n % 9 == 0)}")
        for n in range(150)
    ]
    texts_df = keyed_texts(make_documents_df(spark, [*rows, (150, None)])).coalesce(1)
    extract_anchors = partial(
        passages._extract_anchors, sample=sample_anchors, length=10
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "30"}
    ):
        bucketed_df = passages._pair_in_buckets(texts_df, extract_anchors, 5)
        sorted_df = passages.pair_neighbours(
            scan(texts_df, passages._ANCHOR, extract_anchors)
        )
    actual, expected = (
        sorted(collect_rows(pairs_df.select(*sorted_df.columns).dropna()))
        for pairs_df in (bucketed_df, sorted_df)
    )
    assert actual == expected and len(expected) > 400
