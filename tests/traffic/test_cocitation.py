import random
from collections import defaultdict

from linkloom.operators import cocitation
from tests.helpers import edge_table, collect_rows
from tests.traffic.web import generate_web_graph, collect_with_shuffle_bytes


def compute_top_cocited_pages(edges):
    sources_by_page, rows = defaultdict(set), []
    for src, dst in edges:
        if src != dst:
            sources_by_page[dst].add(src)
    for page, sources in sources_by_page.items():
        candidates = sorted(
            (-shared_count / len(sources | other_sources), other, shared_count)
            for other, other_sources in sources_by_page.items()
            if other != page and (shared_count := len(sources & other_sources)) >= 2
        )
        for position, (neg_jaccard, other, shared_count) in enumerate(
            candidates[:5], start=1
        ):
            rows.append((page, position, other, shared_count, -neg_jaccard))
    return sorted(rows)


def test_pairs_from_low_degree_sources_are_counted_locally(spark):
    edges = generate_web_graph()
    edges_df = edge_table(spark, edges)
    rows, shuffle_bytes = collect_with_shuffle_bytes(
        spark, lambda: cocitation.related_pages(edges_df)
    )
    assert sorted(rows) == compute_top_cocited_pages(edges)
    assert shuffle_bytes / len(edges) < 300


def test_low_and_high_degree_source_counts_combine_across_skewed_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(cocitation, "SMALL_SOURCE_LINKS", 10)
    monkeypatch.setattr(cocitation, "FIRST_PARTNERS", 2)
    monkeypatch.setattr(cocitation, "BLOCK_PAGES", 8)
    monkeypatch.setattr(cocitation, "PAIRS_PER_TASK", 500)
    rng = random.Random(2)
    sample_sizes = [120, 100, 60, 40, 15, *(rng.randint(1, 9) for _ in range(200))]
    edges = [
        (f"s{source}", f"t{target}")
        for source, size in enumerate(sample_sizes)
        for target in [0, *rng.sample(range(160), size)]
    ]
    edges += [
        (f"copy of {src}", dst) for src, dst in edges if src in ("s0", "s3", "s9")
    ]
    related = cocitation.related_pages(edge_table(spark, edges))
    assert sorted(collect_rows(related)) == compute_top_cocited_pages(edges)
