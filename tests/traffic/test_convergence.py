import pytest

from linkloom.operators import graph
from linkloom.operators.convergence import rank_until_converged
from tests.brute_force import compute_ranks
from tests.helpers import edge_table, table
from tests.traffic.web import generate_web_graph, collect_with_shuffle_bytes


def test_intra_host_contributions_are_aggregated_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(graph, "partitions_for", lambda *_: 8)
    edges = generate_web_graph()
    edges_df = edge_table(spark, edges)
    rows, shuffle_bytes = collect_with_shuffle_bytes(
        spark, lambda: rank_until_converged(edges_df)
    )
    assert {page: rank for page, rank, _ in rows} == pytest.approx(
        compute_ranks(edges, 100), rel=0.001
    )
    assert shuffle_bytes / len(edges) < 180


def test_converged_pages_send_no_updates_while_new_pages_converge(spark):
    base_edges = generate_web_graph(hosts=100, links=3)
    # A rank sink (a cycle with inbound links but no outbound links) converges slowly.
    edges = [
        *base_edges,
        ("a", "b"),
        ("b", "a"),
        *((f"fan{n}", "a") for n in range(10)),
    ]
    edges_df = edge_table(spark, edges)
    initial_ranks = table(
        spark, "page STRING, rank DOUBLE", compute_ranks(base_edges, 100).items()
    )
    rows, shuffle_bytes = collect_with_shuffle_bytes(
        spark, lambda: rank_until_converged(edges_df, 0.01, start=initial_ranks)
    )
    assert {page: rank for page, rank, _ in rows} == pytest.approx(
        compute_ranks(edges, 100), rel=0.01
    )
    assert shuffle_bytes / len(edges) < 300
