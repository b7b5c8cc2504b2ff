import numpy as np
import pytest

from linkloom.llm.language import fit_mixtures, identify_languages, train_language_model
from tests.helpers import get_executed_plan, table
from tests.llm.corpus import (
    SYLLABLES,
    collect_by_id,
    make_documents_df,
    edge_case_rows,
    generate_text,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(seed, 100, lang), lang)
        for lang in SYLLABLES
        for seed in range(20)
    ]
    rows += [(None, "en"), ("", "de"), (generate_text(0, 500, "es"), None)]
    return train_language_model(table(spark, "text STRING, lang STRING", rows))


def test_predicts_languages_and_shares_for_held_out_texts(spark, model):
    english = generate_text("new", 300, "en")
    spanish = generate_text("new", 100, "es")
    rows = [
        (1, generate_text("new", 8, "de")),
        (2, f"{spanish} {english}"),
        (3, f"{english} ciónado {english}"),
        (4, "12 + 34 = 46 😀"),
        (5, "совсем другой язык"),
        (
            6,
            f"{generate_text('head', 5000, 'de')} {generate_text('tail', 30_000, 'es')}",
        ),
        *edge_case_rows(),
    ]
    result_df = identify_languages(
        make_documents_df(spark, rows, "lang", "score"), model
    )
    assert get_executed_plan(result_df.filter("accepted")).count("ArrowEvalPython") == 1
    rows_by_id = collect_by_id(result_df, rows)
    assert rows_by_id[1]["languages"] == [{"lang": "de", "share": 1.0}]
    english_share = len(english.encode()) / len(rows[1][1].encode())
    shares = {entry["lang"]: entry["share"] for entry in rows_by_id[2]["languages"]}
    assert shares == pytest.approx(
        {"en": english_share, "es": 1 - english_share}, abs=0.02
    )
    assert rows_by_id[2]["score"] == pytest.approx(english_share, abs=0.03)
    assert rows_by_id[3]["languages"] == [{"lang": "en", "share": 1.0}]
    assert [rows_by_id[n]["lang_pred"] for n in (1, 2, 3, 6)] == [
        "de",
        "en",
        "en",
        "es",
    ]
    assert [rows_by_id[n]["accepted"] for n in range(1, 7)] == [
        True,
        True,
        True,
        False,
        False,
        True,
    ]
    for doc_id in (4, 9000, 9001, 9002):
        assert (rows_by_id[doc_id]["lang_pred"], rows_by_id[doc_id]["score"]) == (
            "und",
            0.0,
        )


def test_ties_break_alphabetically_and_empty_model_predicts_und(spark):
    rows = [(1, "same words")]
    for examples, expected in ([("same words", "zz"), ("same words", "aa")], "aa"), (
        [],
        "und",
    ):
        model = train_language_model(table(spark, "text STRING, lang STRING", examples))
        assert (
            identify_languages(make_documents_df(spark, rows), model).first().lang_pred
            == expected
        )


def test_mixture_weights_maximise_likelihood():
    likelihoods = np.random.default_rng(1).random((2, 200)) ** 4
    weights, log_likelihood = fit_mixtures(
        likelihoods, np.array([200]), np.ones((2, 1), bool)
    )
    grid = np.linspace(0, 1, 1001)
    grid_scores = np.log(np.column_stack([grid, 1 - grid]) @ likelihoods).sum(axis=1)
    assert (weights[0, 0], log_likelihood[0]) == pytest.approx(
        (grid[grid_scores.argmax()], grid_scores.max()), abs=0.01
    )
