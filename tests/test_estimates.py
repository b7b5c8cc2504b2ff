"""Check that approximate results are within their documented error bounds."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import ceil, col, lit, when

from linkloom.operators import sketches
from linkloom.operators.profile import estimate_top_targets
from linkloom.operators.sites import estimate_referrers
from linkloom.operators.skew import find_hot_keys
from linkloom.queries import insights, ranking, structure
from linkloom.queries.inputs_sql import SAVED_RANKS, LINKS_WITH_SITES, VERDICTS
from tests.brute_force import get_pages, compute_ranks, find_reachable, build_adjacency
from tests.comparison import sql_rows
from tests.helpers import collect_by_page, load_edges, collect_rows


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_personalised_pagerank(spark, data_dir):
    edges = load_edges(data_dir)
    spam_rows = sql_rows(
        f"WITH {VERDICTS} SELECT page FROM verdicts WHERE is_spam", data_dir
    )
    estimates = defaultdict(dict)
    for origin, page, score in collect_rows(
        ranking.approx_personal_ranks(spark, data_dir)
    ):
        estimates[origin][page] = score
    assert estimates.keys() == {page for (page,) in spam_rows} & get_pages(edges)

    n_accurate = 0
    for origin, scores in estimates.items():
        exact = compute_ranks(edges, 10, {origin: 1.0})
        assert origin in scores
        assert all(score >= 0.02 and exact[page] > 0 for page, score in scores.items())
        is_complete = all(
            page in scores for page, score in exact.items() if score >= 0.05
        )
        n_accurate += is_complete and all(
            abs(scores[page] - exact[page]) <= 0.02 for page in scores
        )
    assert n_accurate >= 0.98 * len(estimates)


def test_supporters(spark, data_dir):
    reversed_edges = [(dst, src) for src, dst in load_edges(data_dir) if src != dst]
    in_links = build_adjacency(reversed_edges)
    pages = get_pages(reversed_edges)
    estimates = {
        row[:2]: row[2]
        for row in collect_rows(structure.approx_supporters(spark, data_dir))
    }
    assert len(estimates) == 3 * len(pages)
    assert all(
        estimates[page, 1] <= estimates[page, 2] <= estimates[page, 3] for page in pages
    )
    for hops in (1, 2, 3):
        pairs = [
            (estimates[page, hops], len(find_reachable(in_links, page, hops)) - 1)
            for page in pages
        ]
        assert all(abs(estimate - exact) <= 0.5 * exact for estimate, exact in pairs)
        n_accurate = sum(
            abs(estimate - exact) <= 0.2 * exact for estimate, exact in pairs
        )
        assert n_accurate >= 0.99 * len(pages)


def test_rank_quantiles(spark, data_dir):
    sql = f"""WITH {SAVED_RANKS} SELECT coalesce(topic, '(unknown)'), list(rank ORDER BY rank)
        FROM saved LEFT JOIN page_catalog USING (page) GROUP BY 1"""
    topic_ranks = dict(sql_rows(sql, data_dir))
    rows = collect_rows(insights.approx_rank_quantiles(spark, data_dir))
    assert {row[:2] for row in rows} == {
        (t, p) for t in topic_ranks for p in (500, 900, 990, 999)
    }
    for topic, per_mille, count, rank in rows:
        positions = [
            pos for pos, value in enumerate(topic_ranks[topic], 1) if value == rank
        ]
        assert count == len(topic_ranks[topic])
        assert (
            min(abs(pos - count * per_mille / 1000) for pos in positions)
            <= count / 1000 + 1
        )


def test_top_targets(spark, data_dir):
    exact = Counter(dst for _, dst in load_edges(data_dir))
    total = exact.total()
    rows = collect_rows(structure.approx_top_targets(spark, data_dir))
    assert {row[0] for row in rows} >= {
        page for page in exact if exact[page] >= 0.002 * total
    }
    for page, estimate, edge_count in rows:
        assert edge_count == total
        assert abs(estimate - exact[page]) <= 0.001 * total <= exact[page]


@pytest.mark.parametrize("direct_merge", [500, 1], ids=["one level", "two levels"])
def test_top_targets_with_sketch_overflow(spark, monkeypatch, direct_merge):
    monkeypatch.setattr(sketches, "MAX_DIRECT_MERGE", direct_merge)
    id_col = col("id")
    dst = when(id_col % 500 == 0, "top").when(id_col % 1100 == 1, "low")
    edges_df = spark.range(300_000).select(
        lit("s"), dst.otherwise(id_col.cast("string"))
    )
    edges_df = edges_df.toDF("src", "dst")
    assert collect_by_page(
        estimate_top_targets(edges_df), "in_degree"
    ) == pytest.approx({"top": 600}, abs=150)
    assert len(find_hot_keys(edges_df, "src", "dst").salts) == 1
    assert not find_hot_keys(edges_df.filter("dst = 'none'"), "dst")


def test_referrers(spark, data_dir):
    sql = f"""WITH {LINKS_WITH_SITES} SELECT dst_site, count(DISTINCT src), count(DISTINCT src_site)
        FROM sited WHERE src_site <> dst_site GROUP BY 1"""
    exact = {
        site: pytest.approx(counts, rel=0.05)
        for site, *counts in sql_rows(sql, data_dir)
    }
    rows = collect_rows(structure.approx_referring_sites(spark, data_dir))
    assert {site: counts for site, *counts in rows} == exact


def test_large_referrer_counts_ignore_duplicates_and_row_order(spark, as_if_large):
    catalog_df = (
        spark.range(60_001).select("id", ceil(col("id") / 3)).toDF("page", "site")
    )
    edges_df = catalog_df.select(
        col("page").alias("src"), lit(0).cast("bigint").alias("dst")
    )
    (estimate,) = collect_rows(estimate_referrers(edges_df, catalog_df))
    assert estimate == pytest.approx((0, 60_000, 20_000), rel=0.03)
    assert collect_rows(
        estimate_referrers(edges_df.union(edges_df).repartition(3), catalog_df)
    ) == [estimate]
