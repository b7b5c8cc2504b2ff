from linkloom.operators.density import core_numbers
from tests.brute_force import compute_core_numbers
from tests.helpers import edge_table
from tests.traffic.web import generate_web_graph, collect_with_shuffle_bytes


def test_only_changed_estimates_are_shuffled(spark):
    edges = generate_web_graph()
    rows, shuffle_bytes = collect_with_shuffle_bytes(
        spark, lambda: core_numbers(edge_table(spark, edges))
    )
    assert {page: core for page, _, core in rows} == compute_core_numbers(edges)
    assert shuffle_bytes / len(edges) < 200
