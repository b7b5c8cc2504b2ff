from itertools import combinations

from linkloom.operators.farms import link_farms
from tests.helpers import edge_table
from tests.traffic.web import (
    build_page_catalog,
    generate_web_graph,
    collect_with_shuffle_bytes,
)


def test_farm_detection_does_not_shuffle_edges_by_page_name(spark):
    farm_pages = [f"https://farm{n}.example/" for n in range(6)]
    target = "https://shop.example/"
    edges = [*generate_web_graph(links=24), *combinations([*farm_pages, target], 2)]
    edges_df = edge_table(spark, edges)
    catalog = build_page_catalog(spark, edges)
    rows, shuffle_bytes = collect_with_shuffle_bytes(
        spark, lambda: link_farms(edges_df, catalog)
    )
    assert sorted(row[:2] for row in rows) == [(target, page) for page in farm_pages]
    assert shuffle_bytes / len(edges) < 110
