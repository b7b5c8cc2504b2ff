from linkloom.operators.personalized import estimate_personal_ranks
from tests.helpers import edge_table
from tests.traffic.web import (
    build_page_catalog,
    generate_web_graph,
    collect_with_shuffle_bytes,
)


def test_scores_are_aggregated_locally_across_steps(spark):
    edges = generate_web_graph()
    edges_df = edge_table(spark, edges)
    origins = build_page_catalog(spark, edges)
    rows, shuffle_bytes = collect_with_shuffle_bytes(
        spark, lambda: estimate_personal_ranks(edges_df, origins, 3)
    )
    assert (
        sum(origin == page and score >= 0.15 for origin, page, score in rows)
        == origins.count()
    )
    assert shuffle_bytes / len(edges) < 1200
