"""Compare graph algorithms with brute-force references on worst-case topologies."""

import random
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from linkloom.operators import (
    cocitation,
    density,
    farms,
    overlaps,
    page_ids,
    propagation,
)
from linkloom.operators.communities import link_communities
from linkloom.operators.components import strong_components, weak_components
from linkloom.operators.farms import link_farms
from linkloom.operators.links import backlink_blocks, resolve_redirects
from linkloom.operators.mirrors import mirror_groups
from linkloom.operators.reach import link_depth
from linkloom.queries import inputs, structure, structure_sql
from linkloom.queries.inputs_sql import VERDICTS
from tests.brute_force import (
    compute_core_numbers,
    compute_modularity,
    get_pages,
    find_reachable,
    find_strong_components,
    build_adjacency,
)
from tests.comparison import assert_matches_sql, sql_rows
from tests.helpers import collect_by_page, edge_table, load_edges, collect_rows, table
from tests.odd_tables import START, write_tables


def make_chain_edges(prefix: str, length: int) -> list[tuple[str, str]]:
    return list(pairwise(f"{prefix}{n}" for n in range(length + 1)))


def write_graph_tables(data_dir, edges, **extra_tables) -> str:
    edge_events = [(*edge, 1.0, False, START, START) for edge in edges]
    return write_tables(data_dir, link_edges=edge_events, **extra_tables)


@pytest.fixture
def blocks(monkeypatch) -> list:
    """Return a list that records one entry per block of propagation steps."""
    calls, advance = [], propagation._advance
    monkeypatch.setattr(
        propagation, "_advance", lambda *args: calls.append(1) or advance(*args)
    )
    return calls


def test_link_depth_converges_quickly_on_long_chains(spark, blocks):
    pagination = make_chain_edges("p", 500)
    edges = (
        make_chain_edges("a", 1000)
        + pagination
        + [(b, a) for a, b in pagination]
        + [(a, "a0") for a, _ in pagination]
    )
    start_pages = table(spark, "page STRING", [("a0",), ("p0",)])
    depths = link_depth(edge_table(spark, [*edges, ("outside", "a7")]), start_pages)
    expected = {(page, int(page[1:]), f"{page[0]}0") for page in get_pages(edges)}
    assert set(collect_rows(depths)) == expected | {("outside", None, None)}
    assert len(blocks) < 12


def test_shortcutting_terminates_on_cycles(spark, monkeypatch):
    monkeypatch.setattr(propagation, "PLAIN_STEPS", 5)
    calls = []
    add_shortcuts = propagation._add_shortcuts
    monkeypatch.setattr(
        propagation, "_add_shortcuts", lambda df: calls.append(1) or add_shortcuts(df)
    )
    # Consecutive layers are fully connected, which is too dense for shortcut edges.
    dense_edges = [
        (f"{n}.{a}", f"{n + 1}.{b}")
        for n in range(32)
        for a in range(5)
        for b in range(5)
    ]
    edges_df = edge_table(spark, [*dense_edges, ("x", "y"), ("y", "z"), ("z", "x")])
    depths = collect_by_page(
        link_depth(edges_df, table(spark, "page STRING", [("0.0",)])), "depth"
    )
    assert (depths["32.4"], depths["x"], len(calls)) == (32, None, 3)


def test_link_depth_is_unaffected_by_early_shortcuts_and_id_collisions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(propagation, "PLAIN_STEPS", 5)
    monkeypatch.setattr(
        page_ids, "hashed_id", lambda name: pmod(xxhash64(name), lit(999))
    )
    rng = random.Random(2)
    edges = [
        (f"n{n}", f"n{n + rng.randint(-3, 4)}") for n in range(900) for _ in range(3)
    ]
    start_pages = [("topic", f"n{n}") for n in range(0, 900, 70)]
    data_dir = write_graph_tables(tmp_path, edges, start_pages=start_pages)
    assert_matches_sql(
        structure.link_depth(spark, data_dir), structure_sql.LINK_DEPTH, data_dir
    )


def test_weak_components_converge_quickly_on_long_chains(spark, blocks):
    edges = make_chain_edges("a", 700) + make_chain_edges("b", 2) + [("c0", "c0")]
    sizes = {"a": 701, "b": 3, "c": 1}
    expected = {(page, f"{page[0]}0", sizes[page[0]]) for page in get_pages(edges)}
    assert set(collect_rows(weak_components(edge_table(spark, edges)))) == expected
    assert len(blocks) < 15


def test_strong_components_on_edge_case_data(spark, odd_dir, as_if_large):
    result_df = structure.strong_components(spark, odd_dir)
    assert sorted(collect_rows(result_df)) == sorted(
        find_strong_components(load_edges(odd_dir))
    )


def test_strong_components_on_long_cycles_and_chains(spark, blocks):
    edges = (
        make_chain_edges("ring", 299)
        + [("ring299", "ring0"), ("ring5", "tail0")]
        + make_chain_edges("tail", 200)
    )
    edges += [("tail200", "trap0"), *make_chain_edges("trap", 99), ("trap99", "trap0")]
    result_df = strong_components(edge_table(spark, edges))
    assert sorted(collect_rows(result_df)) == sorted(find_strong_components(edges))
    assert len(blocks) < 30


def test_strong_components_on_nested_subgraphs(spark):
    rng = random.Random(3)
    edges = [
        (f"n{n}", f"n{n + rng.randint(-2, 3)}") for n in range(40) for _ in range(2)
    ]
    result_df = strong_components(edge_table(spark, edges))
    assert sorted(collect_rows(result_df)) == sorted(find_strong_components(edges))


def test_hot_page_backlinks_are_split_into_sorted_blocks(spark, as_if_large):
    sources = [f"s{n:02d}" for n in range(23)]
    edges = [(src, "portal") for src in [*sources[::-1], "s05", "portal"]] + [
        ("s00", "quiet")
    ]
    expected = [("portal", n + 1, sources[5 * n :][:5], 23) for n in range(5)]
    result_df = backlink_blocks(edge_table(spark, edges), block_size=5)
    assert sorted(collect_rows(result_df)) == [*expected, ("quiet", 1, ["s00"], 1)]


def test_redirect_chains_of_any_length_resolve(spark):
    loops = [("self", "self"), ("x", "y"), ("y", "z"), ("z", "x"), ("into", "x")]
    rows = [*make_chain_edges("r", 100), *loops, ("plain", None)]
    catalog = table(spark, "page STRING, redirect_to STRING", rows)
    expected = {(f"r{n}", "r100", 100 - n) for n in range(100)}
    expected |= {(page, None, None) for page, _ in loops}
    assert set(collect_rows(resolve_redirects(catalog))) == expected


@pytest.mark.parametrize("first_partners", [2, 200])
def test_related_pages_are_exact_regardless_of_initial_candidate_count(
    spark, tmp_path, monkeypatch, first_partners
):
    monkeypatch.setattr(cocitation, "FIRST_PARTNERS", first_partners)
    rng = random.Random(5)
    out_degrees = [150, 150, 90, 40, 15, *(rng.randint(1, 8) for _ in range(40))]
    edges = [
        (f"s{source}", f"t{target}")
        for source, out_degree in enumerate(out_degrees)
        for target in rng.sample(range(160), out_degree)
    ]
    edges += [
        (f"copy of {src}", dst) for src, dst in edges if src in ("s0", "s3", "s9")
    ]
    data_dir = write_graph_tables(tmp_path, edges)
    related = cocitation.related_pages(inputs.edges(spark, data_dir))
    assert_matches_sql(related, structure_sql.RELATED_PAGES, data_dir)


def test_candidate_pairs_are_pruned_for_overlapping_hubs(spark, tmp_path, monkeypatch):
    pair_counts = []
    count_shared = cocitation.count_shared

    def count_shared_spy(pairs, members):
        shared = count_shared(pairs, members)
        pair_counts.append(shared.count())
        return shared

    monkeypatch.setattr(cocitation, "count_shared", count_shared_spy)
    rng = random.Random(7)
    edges = [
        (f"hub{hub}", f"t{n}")
        for hub in range(40)
        for n in rng.sample(range(1000), 500)
    ]
    data_dir = write_graph_tables(tmp_path, edges)
    related = structure.related_pages(spark, data_dir)
    assert_matches_sql(related, structure_sql.RELATED_PAGES, data_dir)
    assert sum(pair_counts) < 60 * 1000


def test_mirror_groups_have_one_row_per_page(spark):
    targets = {f"copy{n:03d}": range(10) for n in range(300)}
    targets |= {"near": range(1, 11), "nearer": range(2, 12), "alone": range(50, 60)}
    edges_df = edge_table(
        spark, [(src, f"t{n}") for src, dst_ids in targets.items() for n in dst_ids]
    )
    expected = [(page, "copy000", 302) for page in targets if page != "alone"]
    assert sorted(collect_rows(mirror_groups(edges_df))) == expected


def test_core_numbers_match_reference_and_converge_quickly_on_chains(
    spark, monkeypatch, as_if_large
):
    calls, h_indexes = [], density._h_indexes
    monkeypatch.setattr(
        density, "_h_indexes", lambda *args: calls.append(1) or h_indexes(*args)
    )
    rng = random.Random(4)
    edges = [(f"n{rng.randrange(n + 1)}", f"n{n // 2}") for n in range(240)]
    edges += [
        *make_chain_edges("tail", 600),
        ("tail0", "n0"),
        *make_chain_edges("ring", 9),
        ("ring9", "ring0"),
    ]
    edges += [
        *combinations("abcdef", 2),
        *(("portal", f"leaf{n}") for n in range(1500)),
    ]
    assert collect_by_page(
        density.core_numbers(edge_table(spark, edges)), "core_number"
    ) == compute_core_numbers(edges)
    assert len(calls) <= 40


def test_no_mirror_is_missed_near_the_threshold(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(overlaps, "BLOCK_MEMBERS", 5)
    rng = random.Random(11)
    edges = [
        (f"page{size}-{copy}", f"t{target}")
        for size in (9, 10, 12, 25)
        for copy in range(15)
        for target in rng.sample(range(size), size - rng.randint(0, size // 4))
    ]
    data_dir = write_graph_tables(tmp_path, edges)
    mirrors = structure.approx_mirror_pages(spark, data_dir)
    assert_matches_sql(mirrors, structure_sql.APPROX_MIRROR_PAGES, data_dir)


def test_communities_are_dense_and_connected(spark, small_dir):
    edges = [(src, dst) for src, dst in load_edges(small_dir) if src != dst]
    rows = collect_rows(structure.link_communities(spark, small_dir))
    community_by_page = {page: label for page, label, _ in rows}
    assert community_by_page.keys() == get_pages(edges)
    assert compute_modularity(edges, community_by_page) >= 0.4

    neighbours = build_adjacency(edges + [(dst, src) for src, dst in edges])
    for label, size in {row[1:] for row in rows}:
        members = {
            page for page in community_by_page if community_by_page[page] == label
        }
        assert (min(members), len(members)) == (label, size)
        assert members <= find_reachable(neighbours, label)


def test_communities_merge_while_modularity_improves(spark):
    ring = [*make_chain_edges("p", 399), ("p399", "p0")]
    community_by_page = collect_by_page(
        link_communities(edge_table(spark, ring)), "community"
    )
    # The optimal partition of this ring (20 contiguous segments) has modularity 0.9.
    assert compute_modularity(ring, community_by_page) > 0.885


def test_farm_non_members_are_pruned_until_convergence(spark, monkeypatch):
    calls, prune = [], farms._without_bystanders
    monkeypatch.setattr(
        farms, "_without_bystanders", lambda *args: calls.append(1) or prune(*args)
    )
    farm_pages = [f"farm{n}" for n in range(6)]
    chain_edges = make_chain_edges("queue", 4)
    edges = [*combinations(farm_pages, 2), *chain_edges, ("queue0", "farm0")]
    edges += [(page, "shop") for page in get_pages(edges)]
    sites = table(
        spark, "page STRING, site STRING", [(page, page) for page in get_pages(edges)]
    )
    result_df = link_farms(edge_table(spark, edges), sites)
    assert (collect_by_page(result_df, "target"), len(calls)) == (
        dict.fromkeys(farm_pages, "shop"),
        6,
    )


def test_farm_detection_ignores_popular_pages_and_single_site_cliques(
    spark, as_if_large
):
    farm_pages = [f"farm{n % 4}/{n}" for n in range(8)]
    site_clique = [f"club/{n}" for n in range(8)]
    referrers = [f"fan{n}/" for n in range(40)]
    edges = [
        *combinations(farm_pages, 2),
        *combinations(site_clique, 2),
        *pairwise([*referrers, referrers[0]]),
    ]
    edges += [(page, "shop/") for page in [*farm_pages, referrers[0], referrers[20]]]
    edges += [(page, "portal/") for page in site_clique + referrers]
    sites = [(page, page.split("/")[0]) for page in get_pages(edges)]

    result_df = link_farms(
        edge_table(spark, edges), table(spark, "page STRING, site STRING", sites)
    )
    assert collect_by_page(result_df, "target") == dict.fromkeys(farm_pages, "shop/")
    assert set(collect_rows(result_df.drop("target", "page", "site"))) == {
        (8, 4, 24 / 28, 0.8)
    }


def test_farm_members_are_mostly_labelled_as_spam(spark, medium_dir):
    spam_labels = dict(
        sql_rows(f"WITH {VERDICTS} SELECT page, is_spam FROM verdicts", medium_dir)
    )
    members = {row.page for row in structure.link_farms(spark, medium_dir).collect()}
    member_labels = [spam_labels[page] for page in members & spam_labels.keys()]
    assert sum(member_labels) >= 0.75 * len(member_labels)
    assert sum(member_labels) >= 0.3 * sum(spam_labels.values())
