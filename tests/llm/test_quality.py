import numpy as np
import pytest

from linkloom.llm.quality import (
    classify_quality,
    fit_ranking,
    minimise_pairwise_loss,
    score_quality,
)
from tests.helpers import table
from tests.llm.corpus import (
    collect_by_id,
    collect_and_check,
    make_documents_df,
    edge_case_rows,
    generate_text,
)


def make_sample_text(seed):
    """Generate synthetic text, corrupted in one of three ways for every fourth seed."""
    words = generate_text(seed, 20 + seed % 70).split()
    if seed % 4:
        return " ".join(words)
    corrupted = (
        [f"{word.upper()}!!" for word in words],
        words[:3] * 20,
        " | ".join(words).split(),
    )
    return " ".join(corrupted[seed % 3])


ROWS = [(doc_id, make_sample_text(doc_id)) for doc_id in range(400)]


def test_recovers_known_ranking_weights():
    rng = np.random.default_rng(1)
    weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(20_000, 3))
    first_wins = rng.random(20_000) < 1 / (1 + np.exp(-differences @ weights))
    observed = np.where(first_wins[:, None], differences, -differences)
    assert minimise_pairwise_loss(observed, ridge=1e-6) == pytest.approx(
        weights, abs=0.08
    )


def test_classifies_held_out_documents(spark):
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(200)]
    labels += [(1, 1), (2, 0), (3, None), (None, 1), (777, 0), (9000, 0)]
    labels = table(spark, "doc_id BIGINT, quality INT", labels)
    rows = ROWS + edge_case_rows()
    extra_cols = "quality", "score", "strength"
    scored_df = classify_quality(
        make_documents_df(spark, rows, *extra_cols), labels, pass_mark=0.3
    )
    result = collect_and_check(scored_df, rows)
    assert all(0 <= row["score"] <= 1 for row in result)
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in result)
    held_out = [row for row in result if row["doc_id"] in range(200, 400)]
    assert (
        np.mean([row["predicted"] == (row["doc_id"] % 4 > 0) for row in held_out])
        >= 0.98
    )


def test_threshold_is_tuned_on_all_labels_regardless_of_training_sample_size(spark):
    """The synthetic labels mark most corrupted texts as good, which a balanced sample hides."""
    rows = [
        (doc_id, make_sample_text(1 if doc_id < 900 else 0)) for doc_id in range(1000)
    ]
    labels = [(doc_id, int(doc_id < 970)) for doc_id in range(1000)]
    labels = table(spark, "doc_id BIGINT, quality INT", labels)
    by_id = collect_by_id(
        classify_quality(make_documents_df(spark, rows), labels, max_examples=20), rows
    )
    assert by_id[0]["strength"] > by_id[999]["strength"]
    assert (
        sum(row["predicted"] == (doc_id < 970) for doc_id, row in by_id.items()) == 970
    )


def test_quantile_threshold_rejects_expected_fraction(spark):
    docs_df = make_documents_df(spark, ROWS)
    pairs = [(doc_id + 1, doc_id) for doc_id in range(0, 200, 4)] + [
        (None, 1),
        (5, 999),
    ]
    weights = fit_ranking(
        docs_df, table(spark, "winner_id BIGINT, loser_id BIGINT", pairs)
    )
    by_id = collect_by_id(score_quality(docs_df, weights, 0.25), ROWS)
    assert {n for n, row in by_id.items() if not row["predicted"]} == set(
        range(0, 400, 4)
    )


def test_all_documents_tie_and_pass_without_negative_labels(spark):
    labels = table(spark, "doc_id BIGINT, quality INT", [(1, 1)])
    scored_df = classify_quality(make_documents_df(spark, ROWS[:9]), labels)
    (result,) = scored_df.select("score", "predicted").distinct().collect()
    assert result.predicted == 1
