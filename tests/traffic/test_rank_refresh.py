import pytest
from pyspark.sql.functions import now

from linkloom.streaming.links import RankRefresh
from tests.brute_force import compute_ranks
from tests.helpers import edge_table
from tests.traffic.web import generate_web_graph, collect_with_shuffle_bytes


def test_small_batch_does_not_shuffle_stored_edges_by_page_name(spark, tmp_path):
    edges = generate_web_graph(links=24)
    job = RankRefresh(spark, str(tmp_path))

    def refresh_ranks(batch_edges, batch_id):
        job.apply(
            edge_table(spark, batch_edges).withColumn("received_at", now()), batch_id
        )
        return job.read().select("page", "rank")

    refresh_ranks(edges, 0)
    rows, shuffle_bytes = collect_with_shuffle_bytes(
        spark, lambda: refresh_ranks(edges[:10], 1)
    )
    assert dict(rows) == pytest.approx(compute_ranks(edges + edges[:10], 10))
    assert shuffle_bytes / len(edges) < 90
