"""Analysis of PageRank contributions between pages and sites."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    posexplode,
    try_divide,
    when,
)

from linkloom.functions.numbers import round_for_comparison
from linkloom.operators.edges import counted_edges, degrees, valid_edges
from linkloom.operators.graph import open_graph
from linkloom.operators.ordering import top_n_per_group
from linkloom.operators.pagerank import pagerank_retain
from linkloom.operators.rank_stats import filter_finite_ranks, get_top_ranked
from linkloom.operators.sites import is_cross_site, get_links_with_sites
from linkloom.operators.skew import find_hot_keys, skew_lookup_join
from linkloom.operators.state import sum_contributions
from linkloom.operators.walks import DAMPING, ITERATIONS, RankConfig, PageRankRunner
from linkloom.scratch import checkpoint


def incoming_totals(
    edges: DataFrame, ranks: DataFrame, damping: float = DAMPING
) -> DataFrame:
    """Run one PageRank iteration from saved `ranks` over the current edges to reveal stale ranks.

    Each page in either input gets its `saved_rank`, the `total` of its incoming contributions, the
    resulting `next_rank` and its `out_degree`.
    """
    saved_ranks = filter_finite_ranks(ranks).select(
        "page", col("rank").alias("saved_rank")
    )
    hot = find_hot_keys(edges, "src")
    contributions = skew_lookup_join(
        counted_edges(edges), _rank_per_edge(edges, ranks), "src", hot=hot
    )
    totals = sum_contributions(
        contributions.withColumn("share", col("per_edge") * col("copies"))
    )
    total = coalesce("total", lit(0.0))
    return (
        degrees(edges)
        .join(totals, "page", "left")
        .join(saved_ranks, "page", "full")
        .select(
            "page",
            "saved_rank",
            total.alias("total"),
            RankConfig(damping).next_rank(total).alias("next_rank"),
            coalesce("out_degree", lit(0)).alias("out_degree"),
        )
    )


def inbound_link_stats(
    edges: DataFrame, targets: DataFrame, ranks: DataFrame
) -> DataFrame:
    """Add `in_links`, `linking_pages` and `incoming_rank` to `targets`, dropping unlinked ones."""
    hot = find_hot_keys(edges, "src", "dst")
    target_keys = targets.select(col("page").alias("dst"))
    inbound_edges = skew_lookup_join(
        counted_edges(edges), target_keys, "dst", "semi", hot
    )
    contribution = coalesce("per_edge", lit(0.0)) * col("copies")
    totals = (
        skew_lookup_join(
            inbound_edges, _rank_per_edge(edges, ranks), "src", "left", hot
        )
        .groupBy(col("dst").alias("page"))
        .agg(
            F.sum("copies").alias("in_links"),
            F.count("*").alias("linking_pages"),
            F.sum(contribution).alias("incoming_rank"),
        )
    )
    return targets.join(totals, "page")


def site_rank_flows(
    edges: DataFrame, ranks: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Sum the rank `kept` within each `site`, `sent` to other sites and `received` from them.

    Only links with a known site at both endpoints count, but rank is divided over all links.
    """
    hot = find_hot_keys(edges, "src")
    links = skew_lookup_join(
        get_links_with_sites(edges, catalog),
        _rank_per_edge(edges, ranks),
        "src",
        "left",
        hot,
    )
    contribution = coalesce("per_edge", lit(0.0)) * col("copies")
    endpoints = links.select(
        "*", posexplode(array("src_site", "dst_site")).alias("end", "site")
    )
    is_source = col("end") == 0
    flow_conditions = {
        "kept": is_source & ~is_cross_site(),
        "sent": is_source & is_cross_site(),
        "received": ~is_source & is_cross_site(),
    }
    return endpoints.groupBy("site").agg(
        *(
            F.sum(when(condition, contribution).otherwise(0.0)).alias(name)
            for name, condition in flow_conditions.items()
        )
    )


def top_contributors(
    edges: DataFrame,
    count: int = 3,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
) -> DataFrame:
    """Return each page's top `count` sources by rank `sent` in the final iteration.

    `rank_share` is the fraction of the page's rank that the source contributed.
    """
    rank_configs = {"rank": RankConfig(damping)}
    with open_graph(edges) as graph:
        runner = PageRankRunner(graph)
        prev_ranks = (
            runner.start(rank_configs)
            if iterations == 1
            else runner.run(rank_configs, iterations - 1)
        )
        source_ranks = prev_ranks.join(
            graph.pages.select("id", col("page").alias("src")), "id"
        )
        contributions = runner.links.send(source_ranks).select(
            col("dst").alias("id"), "src", (col("rank") * col("weight")).alias("sent")
        )
        top_sources = top_n_per_group(
            contributions,
            "id",
            [round_for_comparison(col("sent")).desc(), "src"],
            count,
        )
        top_sources = checkpoint(
            top_sources.join(runner.advance(prev_ranks, rank_configs), "id")
        )
    rank_share = try_divide(damping * col("sent"), "rank")
    return graph.named(top_sources).select(
        "page", "position", "src", "sent", rank_share.alias("rank_share")
    )


def crawl_frontier(adjacency: DataFrame, count: int = 1000) -> DataFrame:
    """Return the `count` highest-ranked link targets that have no row in `adjacency`."""
    ranks = pagerank_retain(adjacency).filter(col("page") != "")
    return get_top_ranked(
        ranks.join(adjacency.select("page").distinct(), "page", "anti"), count
    )


def _rank_per_edge(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    out_degrees = valid_edges(edges).groupBy(col("src").alias("page")).count()
    per_edge = (col("rank") / col("count")).alias("per_edge")
    return out_degrees.join(filter_finite_ranks(ranks), "page").select(
        col("page").alias("src"), per_edge
    )
