"""Tests against hand-computed results and invariants that hold for any graph."""

from datetime import UTC, date, datetime, timedelta
from itertools import combinations, pairwise
from math import exp

import pytest

from linkloom.learning.topics import infer_topics
from linkloom.operators import flow, rank_stats, state, variants
from linkloom.operators.density import page_triangles
from linkloom.operators.fetches import recrawl_schedule
from linkloom.operators.hits import hubs_and_authorities
from linkloom.operators.rank_changes import explain_rank_changes
from linkloom.operators.reach import classify_bow_tie_regions
from linkloom.queries import ranking
from linkloom.sources.tables import SCHEMAS
from tests.brute_force import compute_ranks
from tests.helpers import (
    adjacency_table,
    collect_by_page,
    edge_table,
    collect_rows,
    table,
)
from tests.odd_tables import START, write_tables

EDGES = [tuple(edge) for edge in "AB AC AC BC BD CA EA".split()]


def ranks_table(spark, **ranks):
    return table(spark, "page STRING, rank DOUBLE", ranks.items())


def pages_table(spark, names):
    return table(spark, "page STRING", [(name,) for name in names])


def assert_rows(result, expected):
    assert sorted(collect_rows(result)) == [pytest.approx(row) for row in expected]


@pytest.mark.parametrize("weight", [0.5, 1e308])
def test_equal_weights_match_unweighted_ranks(spark, weight):
    edges = table(
        spark, "src STRING, dst STRING, weight DOUBLE", [(*e, weight) for e in EDGES]
    )
    assert collect_by_page(variants.rank_weighted(edges, 3)) == pytest.approx(
        compute_ranks(EDGES, 3)
    )


def test_rank_is_distributed_by_edge_weight(spark):
    rows = [("A", "B", 3.0), ("A", "C", None), ("A", "D", -1.0)]
    ranks = variants.rank_weighted(
        table(spark, "src STRING, dst STRING, weight DOUBLE", rows), 1
    )
    assert collect_by_page(ranks) == pytest.approx(
        {"A": 0.15, "B": 0.7875, "C": 0.3625, "D": 0.15}
    )


def test_normalized_ranks_redistribute_dangling_mass(spark):
    ranks = variants.rank_normalized(edge_table(spark, ["AB"]), 1)
    assert collect_by_page(ranks) == pytest.approx({"A": 0.2875, "B": 0.7125})
    ranks = variants.rank_normalized(edge_table(spark, EDGES), 3)
    assert sum(collect_by_page(ranks).values()) == pytest.approx(1)


def test_endorsed_rank_ignores_duplicate_nofollow_and_self_links(spark):
    rows = [("A", *link) for link in zip("BBCDA", [False, None, None, True, False])]
    edges = table(spark, "src STRING, dst STRING, nofollow BOOLEAN", rows)
    expected = {"A": 0.15, "B": 0.575, "C": 0.575, "D": 0.15}
    assert collect_by_page(variants.rank_endorsed(edges, 1)) == pytest.approx(expected)


def test_distrust_propagates_backward_and_excluded_spam_contributes_no_rank(spark):
    edges = edge_table(spark, ["AS", "BS", "CA", "SD"])
    spam_pages = pages_table(spark, "SS")
    expected_distrust = {"S": 0.15, "A": 0.06375, "B": 0.06375, "C": 0.0541875, "D": 0}
    assert collect_by_page(
        variants.distrust_rank(edges, spam_pages, 4), "distrust"
    ) == pytest.approx(expected_distrust)
    expected_remaining = {"C": 0.15, "B": 0.15, "A": 0.2775, "S": 0.513375, "D": 0.15}
    ranks = variants.rank_excluding_sources(edges, spam_pages, 4)
    assert collect_by_page(ranks, "remaining_rank") == pytest.approx(expected_remaining)
    assert collect_by_page(ranks) == pytest.approx(
        {**expected_remaining, "D": 0.58636875}
    )


def test_links_resolve_to_final_redirect_target(spark, tmp_path):
    catalog = [(page, None, None, None, target) for page, target in ("BC", "CD", "LL")]
    edge_rows = [(*edge, 1.0, False, START, START) for edge in ("AB", "AD", "AL")]
    data_dir = write_tables(tmp_path, link_edges=edge_rows, page_catalog=catalog)
    ranks = ranking.rank_through_redirects(spark, data_dir)
    assert collect_by_page(ranks) == pytest.approx({"A": 0.15, "D": 0.235, "L": 0.1925})


def test_monthly_ranks_use_cumulative_snapshots(spark, monkeypatch):
    monkeypatch.setattr(variants, "MONTHS_PER_RUN", 4)
    rows = [
        (*edge, datetime(2025, month, 1, tzinfo=UTC))
        for month, edge in enumerate(EDGES, 1)
    ]
    edges = table(spark, "src STRING, dst STRING, seen_at TIMESTAMP", rows)
    expected = [
        (date(2025, month, 1), *page_and_rank)
        for month in range(1, 8)
        for page_and_rank in sorted(compute_ranks(EDGES[:month], 3).items())
    ]
    assert_rows(variants.rank_by_month(edges, iterations=3), expected)


def test_hits_scores_converge_to_golden_ratio(spark):
    scores = hubs_and_authorities(edge_table(spark, ["AC", "AD", "BC"]))
    inverse_phi = (5**0.5 - 1) / 2
    expected = [
        ("A", inverse_phi, 0),
        ("B", 1 - inverse_phi, 0),
        ("C", 0, inverse_phi),
        ("D", 0, 1 - inverse_phi),
    ]
    assert_rows(scores, expected)


def test_classifies_bow_tie_regions(spark):
    regions = collect_by_page(
        classify_bow_tie_regions(edge_table(spark, [*EDGES, "EF", "XY"])), "region"
    )
    expected = {"ABC": "core", "E": "in", "D": "out", "FXY": "apart"}
    assert regions == {
        page: region for pages, region in expected.items() for page in pages
    }


def test_rank_flows_between_sites(spark):
    catalog = table(spark, "page STRING, site STRING", ["As", "Bs", "Ct"])
    ranks = ranks_table(spark, A=3.0, B=1.0)
    flows = flow.site_rank_flows(edge_table(spark, EDGES), ranks, catalog)
    expected = [("s", 1, 2.5, 0), ("t", 0, 0, 2.5)]
    assert_rows(flows.select("site", "kept", "sent", "received"), expected)


def test_top_contributors_after_one_iteration(spark):
    contributors = flow.top_contributors(
        edge_table(spark, EDGES), count=1, iterations=1
    )
    assert collect_by_page(contributors, "sent") == pytest.approx(
        {"A": 1, "B": 1 / 3, "C": 2 / 3, "D": 1 / 2}
    )
    assert collect_by_page(contributors, "src") == {
        "A": "C",
        "B": "A",
        "C": "A",
        "D": "B",
    }


def test_tied_ranks_get_same_percentile(spark):
    percentiles = rank_stats.rank_percentiles(
        ranks_table(spark, A=5.0, B=2.0, C=2.0, D=1.0, E=None)
    )
    expected = [("A", 1, 0.5), ("B", 2, 0.9), ("C", 2, 0.9), ("D", 4, 1.0)]
    assert_rows(percentiles.select("page", "place", "cumulative_share"), expected)


def test_rank_correlations_match_spearman_coefficients(spark):
    rows = [("A", 1.0, 90, 1), ("B", 2.0, 5, 3), ("C", 3.0, 4, 2), ("D", 99.0, 0, 4)]
    pages = table(spark, "page STRING, rank DOUBLE, reversed INT, swapped INT", rows)
    correlations = rank_stats.rank_agreement(pages, ["reversed", "swapped"])
    assert_rows(correlations, [("reversed", 4, -1), ("swapped", 4, 0.8)])


def test_out_degree_and_join_ranks_handle_duplicate_pages(spark):
    adjacency = adjacency_table(spark, ["A\tB,B", "A\tC", "B\t,", "C\tA"])
    assert collect_by_page(state.out_degree(adjacency), "out_degree") == {
        "A": 3,
        "B": 0,
        "C": 1,
    }
    joined = state.join_ranks(adjacency, ranks_table(spark, A=2.0, B=3.0, Z=1.0))
    assert sorted(collect_rows(joined)) == [
        ("A", ["B", "B"], 2.0),
        ("A", ["C"], 2.0),
        ("B", [], 3.0),
    ]


def test_topic_labels_propagate_without_hop_limit(spark):
    edges = edge_table(spark, [*pairwise("abcdefghijklm"), "XY"])
    labels = table(
        spark, "page STRING, topic STRING", [("a", "rare"), ("X", "z"), ("Y", "z")]
    )
    topics = infer_topics(edges, table(spark, "page STRING, site STRING", []), labels)
    assert collect_by_page(topics, "predicted_topic")["m"] == "rare"


def test_counts_triangles_in_clique_with_pendant_vertex(spark):
    triangles = page_triangles(
        edge_table(spark, [*combinations("ABCD", 2), "BA", "AA", "EA"])
    )
    clique_rows = [(page, 3, 3, 1.0) for page in "BCD"]
    assert sorted(collect_rows(triangles)) == [
        ("A", 4, 3, 0.5),
        *clique_rows,
        ("E", 1, 0, None),
    ]


def test_rank_change_is_attributed_to_sources(spark):
    old_edges = edge_table(spark, ["AT", "BT"])
    new_edges = edge_table(spark, ["AT", "AB", "CT"])
    attribution = explain_rank_changes(old_edges, new_edges, iterations=1).filter(
        "page = 'T'"
    )
    assert_rows(attribution, [("T", 1.85, 1.425, 0.85, 0.85, 0.85, 0.425)])


def test_recrawl_schedule_prioritizes_frequently_changing_pages(spark):
    def make_fetch(fetch_id, page, day, outcome, links=None):
        return fetch_id, page, outcome, links, START + timedelta(days=day)

    fetches = [
        make_fetch(1, "A", 0, "ok", ["x", "y"]),
        make_fetch(2, "A", 5, "ok", ["y", None, "x"]),
        make_fetch(3, "A", 10, "gone"),
        make_fetch(4, "B", 15, "ok", []),
        make_fetch(5, "C", 30, "error"),
    ]
    fetches = table(spark, SCHEMAS["page_fetches"], fetches)
    schedule = recrawl_schedule(fetches, ranks_table(spark, A=2.0))
    change_prob_a = 1 - exp(-20 * 2 / 40)
    change_prob_b = 1 - exp(-15 / 30)
    expected = [
        ("A", 1, 2 / 40, change_prob_a, 2 * change_prob_a, 1),
        ("B", 0, 1 / 30, change_prob_b, 0.15 * change_prob_b, 2),
    ]
    assert_rows(schedule, expected)
