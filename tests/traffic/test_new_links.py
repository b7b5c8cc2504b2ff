import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, timestamp_seconds

from linkloom.learning import new_links
from tests.helpers import edge_table, collect_rows
from tests.traffic.web import (
    build_page_catalog,
    generate_web_graph,
    collect_with_shuffle_bytes,
)


def test_list_prefix_candidates_match_per_position_candidates(spark, monkeypatch):
    edges = generate_web_graph()
    seen_at = timestamp_seconds(pmod(F.hash("src", "dst"), lit(10)))
    edges_df = edge_table(spark, edges).withColumn("seen_at", seen_at)
    catalog = build_page_catalog(spark, edges).filter("right(page, 1) != '0'")
    rows, shuffle_bytes = collect_with_shuffle_bytes(
        spark, lambda: new_links.predict_links(edges_df, catalog)
    )
    monkeypatch.setattr(new_links, "_HEAD_POSITIONS", 0)
    expected = {
        row[:3]: row[3]
        for row in collect_rows(new_links.predict_links(edges_df, catalog))
    }
    assert {row[:3]: row[3] for row in rows} == pytest.approx(expected)
    assert shuffle_bytes / len(edges) < 300
