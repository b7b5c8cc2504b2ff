import random
from collections import Counter

import pytest

from linkloom.learning.topics import infer_topics
from linkloom.operators import graph
from linkloom.operators.iteration import STEPS_PER_CHECKPOINT
from tests.helpers import edge_table, table
from tests.traffic.web import (
    generate_web_graph,
    build_neighbour_sets,
    collect_with_shuffle_bytes,
)


def compute_majority_topics(
    edges: list[tuple[str, str]], labels: dict[str, str]
) -> dict[str, str]:
    seeds = {page: (topic, 1.0) for page, topic in labels.items()}
    adjacency, assignments, previous_count = build_neighbour_sets(edges), seeds, None
    while previous_count != len(assignments):
        previous_count = len(assignments)
        for _ in range(STEPS_PER_CHECKPOINT):
            inferred = {}
            for page, neighbours in adjacency.items():
                votes = Counter()
                for topic, weight in (
                    assignments[other] for other in neighbours if other in assignments
                ):
                    votes[topic] += weight
                if votes:
                    _, top_topic = max(
                        (round(total, 9), topic) for topic, total in votes.items()
                    )
                    inferred[page] = top_topic, max(votes.values()) / (
                        votes.total() + 1
                    )
            assignments = inferred | seeds
    return {page: topic for page, (topic, _) in assignments.items()}


@pytest.mark.parametrize(("topics", "bytes_per_edge"), [(6, 400), (30, 600)])
def test_votes_for_multiple_topics_are_packed_into_one_row(
    spark, monkeypatch, topics, bytes_per_edge
):
    monkeypatch.setattr(graph, "partitions_for", lambda *_: 8)
    edges = generate_web_graph(hosts=2, pages=400)
    seed_pages = random.Random(5).sample(sorted(build_neighbour_sets(edges)), 300)
    labels = {page: f"topic{n % topics}" for n, page in enumerate(seed_pages)}
    edges_df = edge_table(spark, edges)
    catalog = table(spark, "page STRING, site STRING", [])
    labels_df = table(spark, "page STRING, topic STRING", labels.items())
    rows, shuffle_bytes = collect_with_shuffle_bytes(
        spark, lambda: infer_topics(edges_df, catalog, labels_df)
    )
    assert dict(rows) == compute_majority_topics(edges, labels)
    assert shuffle_bytes / len(edges) < bytes_per_edge
