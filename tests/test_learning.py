"""Tests that the models beat simple baselines on held-out data without label leakage."""

import math
import shutil
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from linkloom.learning.spam import spam_scores
from linkloom.learning.topics import infer_topics
from linkloom.queries import models
from linkloom.queries.inputs_sql import VERDICTS
from tests.brute_force import get_pages, build_adjacency
from tests.comparison import run_sql, sql_rows
from tests.helpers import edge_table, load_edges, collect_rows, table

DATED_LINKS = """SELECT src, dst, min(seen_at) < TIMESTAMPTZ '2025-03-01 00:00:00+00'
    FROM link_edges WHERE src <> dst AND seen_at IS NOT NULL GROUP BY ALL"""


def with_table_replaced(data_dir, output_dir, table_name, sql) -> str:
    shutil.copytree(data_dir, output_dir)
    pq.write_table(run_sql(sql, data_dir), output_dir / f"{table_name}.parquet")
    return str(output_dir)


def test_spam_scores_meet_auc_threshold_on_held_out_labels(spark, medium_dir):
    labels = dict(
        sql_rows(f"WITH {VERDICTS} SELECT page, is_spam FROM verdicts", medium_dir)
    )
    rows = collect_rows(models.learn_spam_pages(spark, medium_dir))
    assert sorted(row[0] for row in rows) == sorted(get_pages(load_edges(medium_dir)))
    assert all(0 <= score <= 1 for _, _, score in rows)
    assert all(
        (split == "unlabelled") == (page not in labels) for page, split, _ in rows
    )

    held_out = [(labels[page], score) for page, split, score in rows if split == "test"]
    positive_scores = [score for is_spam, score in held_out if is_spam]
    negative_scores = [score for is_spam, score in held_out if not is_spam]
    assert np.greater.outer(positive_scores, negative_scores).mean() >= 0.8


@pytest.mark.parametrize(
    ("query", "name", "changed"),
    [
        (
            models.learn_spam_pages,
            "page_reviews",
            "is_spam <> (reviewed_at >= TIMESTAMPTZ '2025-03-01 00:00:00+00') AS is_spam",
        ),
        (
            models.learn_page_topics,
            "page_catalog",
            "if(first_seen >= TIMESTAMPTZ '2024-11-01 00:00:00+00', topic || '!', topic) AS topic",
        ),
    ],
    ids=["spam", "topics"],
)
def test_held_out_labels_do_not_affect_predictions(
    spark, odd_dir, tmp_path, query, name, changed
):
    sql = f"SELECT * REPLACE ({changed}) FROM {name}"
    altered_dir = with_table_replaced(odd_dir, tmp_path / "altered", name, sql)
    assert sorted(collect_rows(query(spark, altered_dir))) == sorted(
        collect_rows(query(spark, odd_dir))
    )


def test_models_handle_empty_labels(spark):
    edges = edge_table(spark, [("a", "a")])
    catalog = table(spark, "page STRING, site STRING", [])
    labels = table(spark, "page STRING, is_spam BOOLEAN, topic STRING", [])
    assert collect_rows(spam_scores(edges, catalog, labels)) == [("a", 0.5)]
    assert collect_rows(infer_topics(edges, catalog, labels)) == [("a", None)]


def test_topic_predictions_beat_majority_class_baseline(spark, medium_dir):
    labels = dict(sql_rows("SELECT page, topic FROM page_catalog", medium_dir))
    rows = collect_rows(models.learn_page_topics(spark, medium_dir))
    train_label_counts = Counter(
        labels[page] for page, split, _ in rows if split == "train"
    )
    assert sorted(row[0] for row in rows) == sorted(get_pages(load_edges(medium_dir)))
    assert {topic for _, _, topic in rows} <= train_label_counts.keys()

    held_out = [(labels[page], topic) for page, split, topic in rows if split == "test"]
    majority_class = train_label_counts.most_common(1)[0][0]
    assert (
        np.mean(
            [
                int(label == topic) - int(label == majority_class)
                for label, topic in held_out
            ]
        )
        >= 0.4
    )


def test_link_prediction_returns_top_ten_new_targets_per_source(
    spark, odd_dir, as_if_large
):
    train_adjacency = build_adjacency(
        (src, dst) for src, dst, is_train in sql_rows(DATED_LINKS, odd_dir) if is_train
    )
    all_targets = set().union(*train_adjacency.values())
    predictions_by_src = defaultdict(list)
    for src, *prediction in sorted(
        collect_rows(models.learn_new_links(spark, odd_dir))
    ):
        predictions_by_src[src].append(prediction)

    assert predictions_by_src.keys() <= train_adjacency.keys()
    for src, known_targets in train_adjacency.items():
        candidates = all_targets - known_targets - {src}
        positions, targets, scores = zip(*predictions_by_src[src])
        assert positions == tuple(range(1, min(10, len(candidates)) + 1))
        assert len(set(targets)) == len(targets) and set(targets) <= candidates
        assert all(map(math.isfinite, scores)) and list(scores) == sorted(
            scores, reverse=True
        )


def test_link_prediction_beats_popularity_baseline(spark, medium_dir):
    links = sql_rows(DATED_LINKS, medium_dir)
    train_adjacency = build_adjacency(
        (src, dst) for src, dst, is_train in links if is_train
    )
    held_out_links = {(src, dst) for src, dst, is_train in links if not is_train}
    in_degrees = Counter(dst for targets in train_adjacency.values() for dst in targets)
    pages_by_popularity = sorted(in_degrees, key=lambda page: (-in_degrees[page], page))
    baseline = {
        (src, dst)
        for src, known_targets in train_adjacency.items()
        for dst in [
            page
            for page in pages_by_popularity
            if page != src and page not in known_targets
        ][:10]
    }
    predicted = set(
        collect_rows(models.learn_new_links(spark, medium_dir).select("src", "dst"))
    )
    assert len(predicted & held_out_links) >= 2 * len(baseline & held_out_links)


def test_linked_pages_have_similar_embeddings(spark, small_dir):
    links = list({(src, dst) for src, dst in load_edges(small_dir) if src != dst})
    embeddings = dict(collect_rows(models.learn_page_vectors(spark, small_dir)))
    matrix = np.array(list(embeddings.values()))
    assert embeddings.keys() == get_pages(links) and matrix.shape[1] == 32
    assert np.linalg.norm(matrix, axis=1) == pytest.approx(1, abs=1e-5)
    assert max(Counter(map(tuple, matrix)).values()) <= len(matrix) / 10

    linked_similarity = np.mean(
        [np.dot(embeddings[src], embeddings[dst]) for src, dst in links]
    )
    all_pairs_similarity = (matrix @ matrix.T)[~np.eye(len(matrix), dtype=bool)].mean()
    assert linked_similarity - all_pairs_similarity >= 0.3
