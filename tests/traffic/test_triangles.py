from linkloom.operators.density import page_triangles
from tests.helpers import edge_table
from tests.traffic.web import (
    generate_web_graph,
    build_neighbour_sets,
    collect_with_shuffle_bytes,
)


def test_triangles_are_counted_without_shuffling_edges_as_urls(spark):
    edges = generate_web_graph()
    rows, shuffle_bytes = collect_with_shuffle_bytes(
        spark, lambda: page_triangles(edge_table(spark, edges))
    )
    adjacency = build_neighbour_sets(edges)
    assert {row[0]: row[1:3] for row in rows} == {
        page: (
            len(neighbours),
            sum(len(neighbours & adjacency[neighbour]) for neighbour in neighbours)
            // 2,
        )
        for page, neighbours in adjacency.items()
    }
    assert shuffle_bytes / len(edges) < 160
