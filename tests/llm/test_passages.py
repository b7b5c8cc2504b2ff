import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkloom.llm import passages
from linkloom.llm.arrays import mix64, lengths_to_offsets, remaining_lengths
from linkloom.llm.likeness import SpanMatcher
from linkloom.llm.substring_dedup import (
    compact_windows,
    cut_near_repeats,
    similar_passages,
)
from linkloom.llm.suffix_dedup import cut_exact_repeats
from linkloom.operators.skew import HOT_ROWS_SETTING
from linkloom.session import session_settings
from tests.llm.corpus import (
    collect_by_id,
    collect_and_check,
    make_documents_df,
    edit_words,
    grams,
    edge_case_rows,
    generate_text,
    spaced_words,
    word_indices_in_spans,
)


def find_repeated_passages(rows, length):
    """Find duplicate windows of `length` words by brute force.

    Map each document ID to the word indices covered by windows that occur in an earlier
    document, and a flag for whether it shares a window with any other document.
    """
    ids_by_window = {}
    for doc_id, text in rows:
        for window in grams(spaced_words(text), length):
            ids_by_window.setdefault(window, set()).add(doc_id)
    result = {}
    for doc_id, text in rows:
        id_sets = [
            ids_by_window[window] for window in grams(spaced_words(text), length)
        ]
        duplicate_starts = [
            start for start, ids in enumerate(id_sets) if min(ids) < doc_id
        ]
        removed = {
            start + offset for start in duplicate_starts for offset in range(length)
        }
        result[doc_id] = removed, any(len(ids) > 1 for ids in id_sets)
    return result


def low_entropy_rows():
    """Generate texts from a two-word vocabulary, so most similar passages are not duplicates."""
    rng = random.Random(3)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(90))) for _ in range(60)]
    return list(enumerate(texts + texts[:3] * 8 + ["a " * 80, "a b " * 40, "A\n" * 50]))


@pytest.fixture
def tiny_batches(spark, as_if_large):
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        yield


def test_exact_dedup_matches_brute_force(spark, tiny_batches):
    rows = low_entropy_rows()
    by_id = collect_by_id(
        cut_exact_repeats(make_documents_df(spark, rows), min_words=14), rows
    )
    for (doc_id, text), (removed, shared) in zip(
        rows, find_repeated_passages(rows, 14).values()
    ):
        row = by_id[doc_id]
        assert (word_indices_in_spans(row["removed_spans"]), row["n_removed"]) == (
            removed,
            len(removed),
        )
        assert row["shares_passage"] == shared
        assert row["text"].split() == [
            w for n, w in enumerate(text.split()) if n not in removed
        ]
        assert all(source < doc_id for source in row["source_ids"])


def test_near_dedup_removes_all_exact_duplicates(spark, tiny_batches):
    rows = low_entropy_rows()
    by_id = collect_by_id(
        cut_near_repeats(make_documents_df(spark, rows), min_words=14), rows
    )
    for doc_id, (removed, _) in find_repeated_passages(rows, 14).items():
        assert removed <= word_indices_in_spans(by_id[doc_id]["removed_spans"])


@pytest.mark.parametrize("cut_repeats", [cut_exact_repeats, cut_near_repeats])
def test_removes_duplicate_passages_and_preserves_edge_case_rows(spark, cut_repeats):
    passage = generate_text(1, 50, "de")
    short = generate_text(2, 49)
    long = generate_text(3, 200)
    duplicate_rows = [
        (
            1,
            f"{generate_text(4, 30)} {passage} {generate_text(5, 9)} {short} {generate_text(6, 9)} {long}",
        ),
        (2, f"Früh,\n{passage}\tspät. {passage} \n"),
        (3, f"{generate_text(7, 30)} {short} {generate_text(8, 30)}"),
        (
            4,
            f"{generate_text(9, 20)} {edit_words(long, [45, 100, 160])} {generate_text(10, 20)}",
        ),
        (5, f"{generate_text(11, 40_000)} {passage}"),
        *[(6, passage)] * 2,
        (7, "again and " * 100_000),
        (8, "and again " * 150_000),
    ]
    rows = duplicate_rows + edge_case_rows()
    docs_df = make_documents_df(spark, rows, "start", "key", "n_removed", "source_id")
    result = collect_and_check(cut_repeats(docs_df), rows)
    by_id = {row["doc_id"]: row for row in result}
    assert (by_id[1]["text"], by_id[1]["shares_passage"]) == (
        duplicate_rows[0][1],
        True,
    )
    assert (by_id[2]["text"], by_id[2]["source_ids"]) == ("Früh,\nspät. ", [1])
    assert (by_id[3]["n_removed"], by_id[3]["shares_passage"]) == (0, False)
    spans = [(66, 120), (121, 180)] if cut_repeats is cut_exact_repeats else [(20, 220)]
    assert [tuple(span.values()) for span in by_id[4]["removed_spans"]] == spans
    assert by_id[5]["removed_spans"] == [{"start": 40_000, "end": 40_050}]
    assert [row["text"] for row in result if row["doc_id"] == 6] == ["", ""]
    assert (by_id[7]["n_removed"], by_id[8]["n_removed"]) == (0, 300_000)
    other_rows = [row for row in result if row["doc_id"] not in range(1, 9)]
    assert {(row["doc_id"], row["text"]) for row in other_rows} == set(edge_case_rows())
    assert not any(row["shares_passage"] or row["n_removed"] for row in other_rows)


def test_removes_variants_similar_only_to_original(spark, as_if_large):
    """Each variant window differs from the original by one word and from other variants by two."""
    original = generate_text("original", 200)
    rows = [(0, f"{generate_text('before', 23)} {original}")]
    for n in range(5, 45):
        variant = edit_words(original, range(n, 200, 50), n)
        rows.append(
            (
                n,
                f"{generate_text(n, n % 3 * 500)} {variant} {generate_text(-n, n % 2 * 30)}",
            )
        )
    by_id = collect_by_id(cut_near_repeats(make_documents_df(spark, rows)), rows)
    assert (by_id[0]["n_removed"], by_id[0]["shares_passage"]) == (0, True)
    removed = {
        n: word_indices_in_spans(by_id[n]["removed_spans"]) for n in range(5, 45)
    }
    assert all(
        indices <= set(range(n % 3 * 500, n % 3 * 500 + 200))
        for n, indices in removed.items()
    )
    assert sum(map(len, removed.values())) >= 0.99 * 200 * len(removed)


def test_finds_source_among_documents_with_shared_boilerplate(spark, as_if_large):
    """All passages share one line, and each near duplicate differs by one word outside it."""
    line = generate_text("line", 30)
    rows = [
        (n, f"{generate_text(n, 10, 'de')} {line} {generate_text(n, 10, 'es')}")
        for n in range(120)
    ]
    rows += [
        (1000 + n, edit_words(text, [5 + n % 2 * 38], n)) for n, text in rows[30:90]
    ]
    shingles = {doc_id: set(grams(spaced_words(text), 5)) for doc_id, text in rows}
    expected = {
        doc_id: [
            n
            for n, b in shingles.items()
            if n < doc_id and 5 * len(a & b) >= 4 * len(a | b)
        ]
        for doc_id, a in shingles.items()
    }
    assert sum(map(len, expected.values())) == 60
    by_id = collect_by_id(cut_near_repeats(make_documents_df(spark, rows)), rows)
    assert sum(row["n_removed"] == 50 for row in by_id.values()) == 60
    assert {doc_id: row["source_ids"] for doc_id, row in by_id.items()} == expected


def test_removes_passages_similar_only_over_full_span(spark):
    """Each synthetic edit replaces words in the middle of a passage with new ones."""
    similar = [
        (80, 2, 2),
        (60, 2, 2),
        (80, 0, 2),
        (70, 0, 6),
        (80, 3, 0),
        (300, 25, 25),
    ]
    dissimilar = [(56, 2, 2), (80, 8, 8)]
    rows, expected = [], {}
    for n, (length, deleted, inserted) in enumerate(similar + dissimilar):
        words = generate_text(n, length).split()
        rows.append(
            (
                n,
                f"{generate_text(n, 30, 'de')} {' '.join(words)} {generate_text(n, 9, 'es')}",
            )
        )
        words[length // 2 - 1 : length // 2 - 1 + deleted] = generate_text(
            f"new {n}", inserted
        ).split()
        prefix = generate_text(100 + n, 17, "de")
        suffix = generate_text(100 + n, 40, "es")
        rows.append((100 + n, f"{prefix} {' '.join(words)} {suffix}"))
        if n < len(similar):
            expected[100 + n] = [{"start": 17, "end": 17 + len(words)}], [n]
    by_id = collect_by_id(cut_near_repeats(make_documents_df(spark, rows)), rows)
    actual = {
        n: (r["removed_spans"], r["source_ids"])
        for n, r in by_id.items()
        if r["n_removed"]
    }
    assert actual == expected


@pytest.mark.parametrize("threshold", [0.6, 0.8, 1.0])
def test_variable_length_spans_match_brute_force(threshold):
    rng = random.Random(threshold)
    matcher = SpanMatcher(2, 8, threshold)

    def list_spans(tokens):
        return [
            (a, b) for a in range(len(tokens)) for b in range(a + 8, len(tokens) + 1)
        ]

    def make_variant(target, vocab):
        variant = (
            rng.choices(vocab, k=rng.randrange(5)) + target + rng.choices(vocab, k=3)
        )
        for index in rng.choices(range(len(variant)), k=3):
            variant[index : index + rng.randrange(2)] = rng.choices(vocab, k=index % 3)
        rotation = rng.choice([0, rng.randrange(len(variant))])
        return variant[rotation:] + variant[:rotation]

    for _ in range(1500):
        vocab = range(rng.choice([4, 8, 14, 40]))
        target = rng.choices(vocab, k=rng.randint(8, 16))
        sources = [make_variant(target, vocab) for _ in range(rng.randint(1, 3))]
        source_sets = {
            frozenset(source[a:b]) for source in sources for a, b in list_spans(source)
        }
        expected = set()
        for a, b in list_spans(target):
            span_set, endpoints = set(target[a:b]), {target[a], target[b - 1]}
            if any(
                endpoints <= s and len(span_set & s) / len(span_set | s) >= threshold
                for s in source_sets
            ):
                expected.update(range(a, b + 1))

        uncovered = np.unique(
            rng.choices(range(len(target) + 1), k=rng.choice([2, 60]))
        )
        offsets = lengths_to_offsets([len(source) for source in sources])
        matches = matcher.cover(
            np.array(target), np.concatenate(sources), offsets, uncovered
        )
        covered = {index for _, start, end in matches for index in range(start, end)}
        assert expected & set(uncovered) <= covered <= expected
        if expected & set(uncovered):
            prefix = matcher.prefix(np.array(target), np.unique(target), uncovered)
            assert np.isin(prefix, np.concatenate(sources)).any()


@given(
    st.lists(st.lists(st.integers(0, 9), max_size=25), min_size=1), st.integers(1, 6)
)
@settings(deadline=None)
def test_compact_windows_match_cartesian_subtrees_meeting_min_width(sequences, width):
    values = [value for sequence in sequences for value in sequence]
    offsets = lengths_to_offsets([len(sequence) for sequence in sequences])

    def find_subtrees(left, right):
        if right - left + 1 < width:
            return []
        node = min(range(left, right + 1), key=values.__getitem__)
        return [
            *find_subtrees(left, node - 1),
            (left, node, right),
            *find_subtrees(node + 1, right),
        ]

    starts = np.flatnonzero(remaining_lengths(offsets) >= width)
    actual = compact_windows(
        np.array(values, np.uint64) << np.uint64(40), offsets, starts, width
    )
    expected = [
        tree for a, b in zip(offsets, offsets[1:]) for tree in find_subtrees(a, b - 1)
    ]
    assert list(zip(*actual)) == expected


@given(st.lists(st.tuples(st.integers(1, 3), st.integers(1, 3)), max_size=40))
@settings(deadline=None)
def test_verifies_windows_by_jaccard_similarity(pairs):
    sequences = [[pair[side] for pair in pairs] for side in (0, 1)]
    target, source = (grams(words, 2) for words in sequences)
    covered = set()
    for start in range(len(pairs) - 7):
        a = set(target[start : start + 7])
        b = set(source[start : start + 7])
        if 10 * len(a & b) >= 6 * len(a | b):
            covered.update(range(start, start + 7))
    expected = []
    for start in sorted(index for index in covered if index - 1 not in covered):
        end = next(index for index in range(start, len(pairs)) if index not in covered)
        shared = [index for index in range(start, end) if target[index] in source]
        expected.append((shared[0], shared[-1] + 2))

    hashes = [mix64(np.array(words, np.uint64)) for words in sequences]
    assert (
        list(
            zip(*similar_passages(*hashes, lengths_to_offsets([len(pairs)]), 2, 8, 0.6))
        )
        == expected
    )


@pytest.mark.parametrize(
    ("hot_rows", "most_texts"), [(25_000, 121), (1, 3)], ids=["mild", "hot"]
)
def test_duplicate_rows_do_not_cause_join_fanout(
    spark, monkeypatch, hot_rows, most_texts
):
    passage, sizes = generate_text("passage", 90), []
    first, second, third = (
        (n, f"{generate_text(n, 30, 'de')} {passage} {generate_text(n, 30, 'es')}")
        for n in (1, 2, 3)
    )
    rows = [first, second] * 60 + [third]
    with_requests = passages._with_requests

    def record_join_size(texts, requests):
        joined_df = with_requests(texts, requests)
        sizes.append(joined_df.selectExpr("count(*)", "max(size(requests))").first())
        return joined_df

    monkeypatch.setattr(passages, "_with_requests", record_join_size)
    with session_settings(spark, {HOT_ROWS_SETTING: str(hot_rows)}):
        result = collect_and_check(
            cut_exact_repeats(make_documents_df(spark, rows)), rows
        )
    assert {(row["doc_id"], row["n_removed"]) for row in result} == {
        (1, 0),
        (2, 90),
        (3, 90),
    }
    assert all(
        n_rows <= most_texts and max_requests < 20 for n_rows, max_requests in sizes
    ), sizes
