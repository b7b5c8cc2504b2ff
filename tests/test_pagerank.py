"""Tests for PageRank against its invariants and reference values computed in exact arithmetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, pmod, xxhash64

from linkloom import (
    from_edges,
    pagerank_prune,
    pagerank_retain,
    rank_edges,
    rank_report,
    rank_step,
)
from linkloom.operators import page_ids, personalized
from linkloom.operators.convergence import NotConvergedError, rank_until_converged
from linkloom.operators.state import init_ranks
from linkloom.queries import ranking
from tests.brute_force import compute_ranks
from tests.comparison import sql_rows
from tests.helpers import (
    adjacency_table,
    collect_by_page,
    edge_table,
    load_edges,
    collect_rows,
    table,
)

# Disjoint graphs ranked in one run. The lowercase prefix identifies each page's graph.
CLOSED = ["cA\tcB,cC", "cB\tcC", "cC\tcA"]
MIXED = ["mA\tmB,mC", "mB\tmC,mD", "mC\tmA", "mE\tmF", "mF\tmA"]
CHAIN = ["hA\thB", "hB\thC"]
DUPLICATE_LINKS = ["rA\trB,rB,rA", "rB\trA"]
GRAPHS = CLOSED + MIXED + CHAIN + DUPLICATE_LINKS

BOTH_MODES_AFTER_ONE = {
    **{"cA": 1.0, "cB": 0.575, "cC": 1.425, "rA": 1.2833333333, "rB": 0.7166666667},
    **{
        "mA": 1.85,
        "mB": 0.575,
        "mC": 1.0,
        "mD": 0.575,
        "mF": 1.0,
        "hB": 1.0,
        "hC": 1.0,
    },
}
BOTH_MODES_AFTER_TEN = {
    **{"cA": 1.1667391764, "cB": 0.6432494118, "cC": 1.1900114118},
    **{"rA": 1.1802336196, "rB": 0.8197663804},
}
EXPECTED_RETAINED_RANKS = {
    **{"mA": 1.2192609746, "mB": 0.6760301287, "mC": 0.9666113562, "mD": 0.4405812274},
    **{"mE": 0.15, "mF": 0.2775, "hA": 0.15, "hB": 0.2775, "hC": 0.385875},
}
EXPECTED_PRUNED_RANKS = {
    "mA": 0.7741570943,
    "mB": 0.4928866392,
    "mC": 0.7086447135,
    "mD": 0.3657580742,
}


@pytest.mark.parametrize(
    ("rank", "iterations", "expected"),
    [
        (pagerank_retain, 1, {**BOTH_MODES_AFTER_ONE, "mE": 0.15, "hA": 0.15}),
        (pagerank_prune, 1, BOTH_MODES_AFTER_ONE),
        (pagerank_retain, 10, {**BOTH_MODES_AFTER_TEN, **EXPECTED_RETAINED_RANKS}),
        (pagerank_prune, 10, {**BOTH_MODES_AFTER_TEN, **EXPECTED_PRUNED_RANKS}),
    ],
)
def test_ranks_match_reference_values(spark, rank, iterations, expected):
    ranks = rank(adjacency_table(spark, GRAPHS), iterations)
    assert collect_by_page(ranks) == pytest.approx(expected, abs=1e-9)


def test_text_and_numeric_sort_order_hubs_differently(spark):
    spokes = {"H": [f"h{n}" for n in range(30)], "G": [f"g{n}" for n in range(4)]}
    edges = [(hub, spoke) for hub in spokes for spoke in spokes[hub]]
    ranks = rank_edges(
        edge_table(spark, edges + [(spoke, hub) for hub, spoke in edges])
    )
    expected_top_rows = [("(H,11.7011059097)",), ("(G,2.1070109562)",)]
    assert collect_rows(rank_report(ranks, "numeric"))[:2] == expected_top_rows
    assert collect_rows(rank_report(ranks, "text"))[:2] == expected_top_rows[::-1]


def test_modes_differ_on_duplicate_pages_and_empty_adjacency_lists(spark):
    adjacency = adjacency_table(spark, ["A\tB", "A\tC", "B\tA", "C\tA", "D\t,"])
    expected_retained = {"A": 1.85, "B": 0.575, "C": 0.575, "D": 0.15}
    assert collect_by_page(pagerank_retain(adjacency, 1)) == pytest.approx(
        expected_retained
    )
    assert collect_by_page(pagerank_prune(adjacency, 1)) == pytest.approx(
        {"A": 1.85, "B": 1.85, "C": 1.85}
    )


def test_applies_custom_damping_and_initial_rank(spark):
    ranks = rank_edges(
        edge_table(spark, [("a", "b"), ("a", None)]), 1, damping=0.5, initial=4
    )
    assert collect_by_page(ranks) == {"a": 0.5, "b": 2.5}


@pytest.mark.parametrize("options", [{"iterations": 0}, {"damping": 1.5}])
def test_rejects_invalid_options(spark, options):
    with pytest.raises(ValueError):
        rank_edges(edge_table(spark, [("a", "b")]), **options)


names = st.sampled_from(["", "a", "A", " a", "|", "b", "c", "d"])


@settings(max_examples=4, deadline=None, derandomize=True)
@given(st.lists(st.tuples(names, names), min_size=5, max_size=25))
def test_loop_and_single_steps_match_brute_force(spark, edges):
    expected = pytest.approx(compute_ranks(edges, 2))
    edges_df = edge_table(spark, edges)
    assert collect_by_page(rank_edges(edges_df.union(edges_df), 2)) == expected
    assert (
        collect_by_page(rank_step(rank_step(init_ranks(from_edges(edges_df)))))
        == expected
    )


def test_hash_collisions_do_not_merge_pages(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(
        page_ids, "hashed_id", lambda name: pmod(xxhash64(name), lit(7))
    )
    edges = load_edges(odd_dir)
    assert collect_by_page(rank_edges(edge_table(spark, edges), 3)) == pytest.approx(
        compute_ranks(edges, 3)
    )


def test_converged_ranks_are_within_tolerance_for_every_page(spark, odd_dir):
    expected = compute_ranks(load_edges(odd_dir), 300)
    assert collect_by_page(
        ranking.rank_until_converged(spark, odd_dir)
    ) == pytest.approx(expected, rel=0.001)


def test_raises_when_ranks_do_not_converge(spark):
    edges = edge_table(spark, [("in", "a"), ("a", "b"), ("b", "a")])
    with pytest.raises(NotConvergedError):
        rank_until_converged(edges, max_iterations=10)


def test_rank_update_approximates_old_and_new_converged_ranks(spark, small_dir):
    old_edges = sql_rows(
        """SELECT src, dst FROM link_edges WHERE src IS NOT NULL AND dst IS NOT NULL
        AND received_at < TIMESTAMPTZ '2025-03-25 00:00:00+00'""",
        small_dir,
    )
    result = ranking.approx_rank_update(spark, small_dir)
    expected_old = compute_ranks(old_edges, 200)
    expected_new = compute_ranks(load_edges(small_dir), 200)
    assert collect_by_page(result.filter("NOT is_new"), "old_rank") == pytest.approx(
        expected_old, rel=0.01
    )
    assert collect_by_page(result, "new_rank") == pytest.approx(expected_new, rel=0.01)


def test_ranks_all_topics_across_multiple_batches(spark, monkeypatch):
    monkeypatch.setattr(personalized, "TOPICS_PER_RUN", 2)
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d")]
    seeds = table(spark, "topic STRING, page STRING", [(page, page) for page in "abd"])
    ranks = personalized.rank_by_topic(edge_table(spark, edges), seeds, iterations=2)
    expected = {
        (topic, page): rank
        for topic in "abd"
        for page, rank in compute_ranks(edges, 2, {topic: 1.0}).items()
        if rank > 0
    }
    assert {row[:2]: row[2] for row in collect_rows(ranks)} == pytest.approx(expected)
