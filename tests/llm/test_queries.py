"""Tests for the built-in text queries and the corpus pipeline on sample and edge-case tables."""

import hashlib
import zlib

import pytest

import corpus_pipeline
from linkloom.llm import queries, queries_sql
from linkloom.llm.tasks import checkpoint_and_free_shuffle
from linkloom.sources.tables import load_table
from tests.comparison import assert_matches_sql
from tests.llm.corpus import edit_words, edge_case_rows, generate_text, write_table

QUERIES = [
    queries.near_repeats_cut,
    queries.exact_repeats_cut,
    queries.exact_copies,
    queries.near_copies,
    queries.piece_ids,
    queries.personal_data_spans,
    queries.license_labels,
    queries.benchmark_overlap,
    queries.quality_scores,
    queries.document_languages,
    corpus_pipeline.run,
]


def write_corpus(output_dir, rows=(), items=()):
    """Write the `documents`, `labels` and `benchmark` tables.

    `documents` has extra columns whose names collide with those the operators use.
    """
    schema = {"doc_id": "int64"} | dict.fromkeys(
        ["text", "lang", "kept", "score", "row"], "string"
    )
    write_table(
        output_dir, "documents", schema, [(*row, "a", "b", None) for row in rows]
    )
    write_table(output_dir, "labels", {"doc_id": "int64", "quality": "int32"}, [])
    return write_table(
        output_dir, "benchmark", {"item_id": "int64", "text": "string"}, items
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_copies, queries_sql.EXACT_DUPLICATES),
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP),
        (queries.near_copies, queries_sql.NEAR_DUPLICATES),
    ],
    ids=["exact_copies", "benchmark_overlap", "near_copies"],
)
def test_query_matches_reference_sql(spark, medium_dir, query, sql):
    assert_matches_sql(query(spark, medium_dir), sql, medium_dir)


@pytest.mark.parametrize(
    ("query", "truth", "agreement", "fold", "folds"),
    [
        (queries.quality_scores, "labels", "predicted = quality", 0, 5),
        (queries.document_languages, "documents", "lang_pred = lang", 2, 4),
    ],
    ids=["quality", "language"],
)
def test_held_out_accuracy(spark, medium_dir, query, truth, agreement, fold, folds):
    joined_df = query(spark, medium_dir).join(
        load_table(spark, medium_dir, truth), "doc_id"
    )
    rows = joined_df.selectExpr("doc_id", "held_out", f"{agreement} AS right").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % folds == fold) for row in rows
    )
    held_out = [row.right for row in rows if row.held_out]
    assert sum(held_out) >= 0.97 * len(held_out) > 0


def test_pii_span_and_license_label_output_format(spark, tmp_path):
    # The email and IP addresses are synthetic.
    text = "é a@example.org 10.0.0.1 MIT License, CC-BY. All rights reserved."
    data_dir = write_corpus(
        tmp_path, [(1, text, "en"), (2, None, None), (3, text[25:], "en")]
    )
    spans = "email:2:15,ip:16:24"
    assert sorted(map(tuple, queries.personal_data_spans(spark, data_dir).collect()))[
        :2
    ] == [
        (
            1,
            1,
            1,
            0,
            0,
            hashlib.sha256(spans.encode()).hexdigest(),
            f"term:0:1,{spans}",
        ),
        (2, 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]
    assert sorted(map(tuple, queries.license_labels(spark, data_dir).collect()))[
        :2
    ] == [
        (1, 15, 2, 8, 10, "cc-by,mit", "all-rights-reserved,cc-by,mit", 1.0),
        (2, 0, 0, None, None, "", "", 0.0),
    ]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


def test_pipeline_stages_drop_expected_rows(spark, tmp_path):
    text = generate_text(1, 200)
    benchmark_text = generate_text("made-up test item", 12)
    rows = [
        (1, text, "en"),
        (2, text.upper(), "en"),
        (3, edit_words(text, [100]), "en"),
        (4, f"{generate_text(4, 50)} {benchmark_text}", "en"),
        (5, "1 2 3", "en"),
        (6, generate_text(6, 80, "de"), "de"),
        (7, generate_text(7, 80, "de"), None),
        *((*row, "en") for row in edge_case_rows()),
    ]
    data_dir = write_corpus(tmp_path, rows, [(1, benchmark_text)])
    dropped_by_stage = [[5, 9000, 9001, 9002, None], [1, 9020], [3], [4], []]

    docs_df = load_table(spark, data_dir, "documents")
    remaining_ids = [row[0] for row in rows]
    input_dtypes = docs_df.dtypes
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, dropped_by_stage, strict=True
    ):
        assert docs_df.dtypes == input_dtypes
        docs_df = checkpoint_and_free_shuffle(stage(spark, docs_df, data_dir))
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        actual = docs_df.select("doc_id", "kept", "score").collect()
        assert sorted(map(tuple, actual), key=repr) == sorted(
            ((n, "a", "b") for n in remaining_ids), key=repr
        )
    assert docs_df.filter("round_trip AND n_tokens > 0").count() == len(remaining_ids)
