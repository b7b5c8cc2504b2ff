from collections import Counter

from linkloom.plans.encoded_graph import EncodedGraph
from tests.brute_force import get_pages
from tests.helpers import edge_table
from tests.traffic.web import generate_web_graph, collect_with_shuffle_bytes


def test_load_does_not_shuffle_edges_by_page_name(spark, tmp_path):
    edges = generate_web_graph(links=24)
    graph = EncodedGraph(spark, str(tmp_path))

    def load_graph():
        graph.load(edge_table(spark, edges), 1)
        return graph.links()

    rows, shuffle_bytes = collect_with_shuffle_bytes(spark, load_graph)
    page_names = sorted(get_pages(edges))
    assert {
        (page_names[src], page_names[dst]): count for src, dst, count in rows
    } == Counter(edges)
    assert shuffle_bytes / len(edges) < 90
