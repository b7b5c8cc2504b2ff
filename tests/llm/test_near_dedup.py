import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from linkloom.llm import near_dedup
from linkloom.llm.near_dedup import (
    mark_near_duplicates,
    min_max_signatures,
    shingle_sets,
)
from tests.llm.corpus import (
    collect_and_check,
    make_documents_df,
    edit_words,
    grams,
    edge_case_rows,
    generate_text,
    spaced_words,
)


def shingles(text, length):
    words = spaced_words(text)
    return set(grams(words, min(length, len(words)))) if words else set()


def check_components(marked_df, rows, length):
    doc_shingles = [
        (doc_id, shingles(text, length)) for doc_id, text in rows if doc_id is not None
    ]
    components = {doc_id: {doc_id} for doc_id, _ in rows}
    for (a, shingles_a), (b, shingles_b) in combinations(doc_shingles, 2):
        overlap = len(shingles_a & shingles_b)
        if (
            overlap
            and 9 * overlap >= 4 * (len(shingles_a) + len(shingles_b))
            and b not in components[a]
        ):
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    for row in collect_and_check(marked_df, rows):
        assert row["n_shingles"] == len(shingles(row["text"], length))
        assert row["component_id"] == min(components[row["doc_id"]])
        assert row["kept"] == (row["doc_id"] == row["component_id"])


def test_components_match_brute_force(spark, as_if_large):
    rng = random.Random(1)
    base = generate_text("base", 46)
    chain_words = generate_text("chain", 300).split()
    texts = [
        *(base, base.upper(), base.replace(" ", "\n "), "word", " WORD ", "word word"),
        # Jaccard similarity to the base text of exactly 0.8, and just below it.
        *(" ".join(base.split()[:37]), " ".join(base.split()[10:])),
        *(" ".join(chain_words[start : start + 50]) for start in range(0, 200, 5)),
        # Variants that share their edits, so that no single member is similar to most others.
        *(
            edit_words(generate_text("cloud", 60), rng.sample(range(1, 58, 4), 4))
            for _ in range(90)
        ),
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *edge_case_rows()]
    documents_df = make_documents_df(spark, rows, "kept", "node", "component", "bucket")
    check_components(mark_near_duplicates(documents_df, shingle_words=2), rows, 2)


def test_large_cluster_needs_few_comparisons_per_document(spark, monkeypatch):
    rng = random.Random(2)
    base = generate_text("base", 200)
    pair_counts = []
    rows = [
        (n, edit_words(base, rng.sample(range(200), n % 9), n)) for n in range(1, 601)
    ]
    original_compare = near_dedup._compare

    def compare_spy(*args):
        pairs_df = original_compare(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(near_dedup, "_compare", compare_spy)
    check_components(mark_near_duplicates(make_documents_df(spark, rows)), rows, 5)
    assert sum(pair_counts) < 15 * len(rows)


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    word_lists = [[f"{seed}w{pos}" for pos in range(100)] for seed in range(200)]
    texts = [
        " ".join(part) for words in word_lists for part in (words[:90], words[10:])
    ]
    signatures = min_max_signatures(*shingle_sets(pa.array(texts), 1), 80)
    is_match = signatures[:, 0::2] == signatures[:, 1::2]
    assert np.mean(is_match.reshape(2, -1), axis=1) == pytest.approx(
        [0.8, 0.8], abs=0.015
    )
    assert is_match.reshape(32, 5, -1).all(axis=1).mean() == pytest.approx(
        0.8**5, abs=0.025
    )
