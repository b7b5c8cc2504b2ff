from linkloom.operators.communities import link_communities
from linkloom.session import session_settings
from tests.helpers import LARGE_DATA_SETTINGS, edge_table, collect_rows
from tests.traffic.web import generate_web_graph, collect_with_shuffle_bytes


def test_iterations_do_not_shuffle_edges(spark):
    edges = generate_web_graph()
    edges_df = edge_table(spark, edges)
    rows, shuffle_bytes = collect_with_shuffle_bytes(
        spark, lambda: link_communities(edges_df, 0.05)
    )
    assert (
        sum(page.split("/")[2] == label.split("/")[2] for page, label, _ in rows) >= 760
    )
    assert shuffle_bytes / len(edges) < 250


def test_splitting_hot_page_does_not_change_communities(spark, monkeypatch):
    monkeypatch.setattr("linkloom.operators.graph.partitions_for", lambda *_: 4)
    edges = [(f"p{n}", f"p{n // 3 * 3 + (n + 1) % 3}") for n in range(18)]
    edges_df = edge_table(spark, edges + [(f"p{n}", "portal") for n in range(18)])
    baseline = sorted(collect_rows(link_communities(edges_df, 0.05)))
    with session_settings(spark, LARGE_DATA_SETTINGS):
        assert sorted(collect_rows(link_communities(edges_df, 0.05))) == baseline
