from linkloom.learning import spam
from tests.helpers import edge_table
from tests.traffic.web import (
    build_page_catalog,
    generate_web_graph,
    build_neighbour_sets,
    collect_with_shuffle_bytes,
)


def test_neighbours_are_counted_without_shuffling_page_names(spark):
    edges = generate_web_graph()
    pages = build_page_catalog(spark, edges).selectExpr(
        "*", "endswith(page, '0') AS is_spam"
    )

    def count_neighbours():
        counts = spam._neighbour_counts(edge_table(spark, edges), pages)
        return counts.select("page", "neighbours", "outside", "spam_sources")

    rows, shuffle_bytes = collect_with_shuffle_bytes(spark, count_neighbours)
    edge_set = set(edges)
    assert {page: counts for page, *counts in rows} == {
        page: [
            len(neighbours),
            sum(
                neighbour.split("/")[2] != page.split("/")[2]
                for neighbour in neighbours
            ),
            sum(
                neighbour.endswith("0") and (neighbour, page) in edge_set
                for neighbour in neighbours
            ),
        ]
        for page, neighbours in build_neighbour_sets(edges).items()
    }
    assert shuffle_bytes / len(edges) < 150
