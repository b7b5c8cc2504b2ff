import numpy as np

from linkloom.learning.vectors import page_embeddings
from tests.helpers import edge_table
from tests.traffic.web import generate_web_graph, collect_with_shuffle_bytes


def test_vectors_are_aggregated_before_shuffle(spark):
    edges = generate_web_graph()
    rows, shuffle_bytes = collect_with_shuffle_bytes(
        spark, lambda: page_embeddings(edge_table(spark, edges))
    )
    vectors = dict(rows)
    assert np.allclose(np.linalg.norm(list(vectors.values()), axis=1), 1)
    assert np.mean([np.dot(vectors[src], vectors[dst]) for src, dst in edges]) > 0.8
    assert shuffle_bytes / len(edges) < 200
