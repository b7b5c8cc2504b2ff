"""Ranking queries over the crawl and the link log."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from linkloom.operators import (
    convergence,
    hits,
    pagerank,
    personalized,
    sites,
    variants,
)
from linkloom.operators.edges import sequence_edges
from linkloom.operators.links import follow_redirects, resolve_redirects
from linkloom.plans.rank_tables import (
    MonthlyRanks,
    PublishedRanks,
    rank_table,
    update_converged_ranks,
)
from linkloom.queries import inputs
from linkloom.scratch import scratch_folder, materialize
from linkloom.sources.tables import load_table, write_table

RUN_DATE = date(2025, 4, 6)
LAST_SETTLED = datetime(2025, 3, 25, tzinfo=UTC)


def pagerank_retain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank on the crawl, retaining pages without in-links."""
    return pagerank.pagerank_retain(
        inputs.adjacency(spark, data_dir, empty_field_is_link=False)
    )


def pagerank_prune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank on the crawl, pruning pages that receive no contributions."""
    return pagerank.pagerank_prune(inputs.adjacency(spark, data_dir))


def rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the crawl's rank history, partitioned by iteration so each can be read separately."""
    history = pagerank.rank_history(
        inputs.adjacency(spark, data_dir, empty_field_is_link=False)
    )
    return write_table(
        history, scratch_folder(spark, "history"), partition_by="iteration"
    )


def rank_edge_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank on the link log and write the result to a table."""
    return rank_table(inputs.edges(spark, data_dir), scratch_folder(spark, "ranks"))


def rank_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weighted PageRank, with contributions proportional to edge weight."""
    return variants.rank_weighted(inputs.edges(spark, data_dir))


def rank_endorsed_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank on deduplicated edges, excluding self-loops and nofollow links."""
    return variants.rank_endorsed(inputs.edges(spark, data_dir))


def rank_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank normalized to probabilities that sum to 1."""
    return variants.rank_normalized(inputs.edges(spark, data_dir))


def warm_start_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank using the published ranks as initial values."""
    return variants.rank_with_warm_start(
        inputs.edges(spark, data_dir), inputs.saved_ranks(spark, data_dir)
    )


def damping_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank with four damping factors to show each page's sensitivity to damping."""
    return variants.run_damping_sweep(inputs.edges(spark, data_dir))


def compare_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranks with and without pruning, and the iteration at which each page is pruned."""
    return variants.compare_modes(inputs.edges(spark, data_dir))


def convergence_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rank change and the rank mass lost to dangling pages in each iteration."""
    return convergence.convergence_trace(inputs.edges(spark, data_dir))


def rank_until_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iterate PageRank until the ranks are within 0.1% of their limit."""
    return convergence.rank_until_converged(
        inputs.edges(spark, data_dir), tolerance=0.001
    )


def approx_rank_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranks to a 1% tolerance without the last week of links, then update to include it."""
    edges = inputs.edges(spark, data_dir)
    previous_ranks = convergence.rank_until_converged(
        edges.filter(col("received_at") < LAST_SETTLED), 0.01
    )
    return update_converged_ranks(
        edges, write_table(previous_ranks, scratch_folder(spark, "ranks")), 0.01
    )


def rank_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute topic-sensitive PageRank, teleporting only to each topic's start pages."""
    start_pages = load_table(spark, data_dir, "start_pages")
    return personalized.rank_by_topic(inputs.edges(spark, data_dir), start_pages)


def trusted_rank_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each rank that comes from start pages and reviewed non-spam pages."""
    non_spam = inputs.load_verdicts(spark, data_dir).filter(~col("is_spam"))
    trusted = (
        load_table(spark, data_dir, "start_pages")
        .select("page")
        .union(non_spam.select("page"))
    )
    return variants.trusted_rank_share(inputs.edges(spark, data_dir), trusted)


def approx_personal_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate personalized PageRank from each known spam page to find the pages it boosts."""
    spam = inputs.load_verdicts(spark, data_dir).filter("is_spam")
    return personalized.estimate_personal_ranks(inputs.edges(spark, data_dir), spam)


def distrust_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate distrust from known spam along reversed edges to prioritize pages for review."""
    spam = inputs.load_verdicts(spark, data_dir).filter("is_spam")
    return variants.distrust_rank(inputs.edges(spark, data_dir), spam)


def rank_without_spam(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's rank with and without the out-links of known spam pages."""
    spam = inputs.load_verdicts(spark, data_dir).filter("is_spam")
    return variants.rank_excluding_sources(inputs.edges(spark, data_dir), spam)


def rank_through_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank after resolving each link to the final target of its redirect chain."""
    redirects = resolve_redirects(inputs.catalog(spark, data_dir))
    edges = materialize(follow_redirects(inputs.edges(spark, data_dir), redirects))
    return pagerank.rank_edges(edges, weight=F.sum("copies"))


def rank_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute site-level PageRank from cross-site links."""
    return sites.rank_sites(
        inputs.edges(spark, data_dir), inputs.catalog(spark, data_dir)
    )


def rank_within_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank within each site using only its internal links."""
    return sites.rank_within_sites(
        inputs.edges(spark, data_dir), inputs.catalog(spark, data_dir)
    )


def rank_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return month-end rank snapshots, partitioned by month."""
    monthly_ranks = MonthlyRanks(spark, scratch_folder(spark, "monthly"))
    monthly_ranks.backfill(inputs.edges(spark, data_dir))
    return monthly_ranks.read()


def upsert_rank_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newly computed ranks into a copy of the published table."""
    table = PublishedRanks(spark, scratch_folder(spark, "published"))
    table.create(load_table(spark, data_dir, "saved_ranks"))
    table.merge(pagerank.rank_edges(inputs.edges(spark, data_dir)), RUN_DATE)
    return table.read()


def rank_ordered_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank on products, linking each to the next product in the same order."""
    items = load_table(spark, data_dir, "lineitem")
    edges = materialize(
        sequence_edges(items, "l_orderkey", "l_linenumber", "l_partkey")
    )
    return pagerank.rank_edges(edges, weight=F.sum("copies")).toDF("partkey", "rank")


def hubs_and_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute HITS hub and authority scores to complement PageRank."""
    return hits.hubs_and_authorities(inputs.edges(spark, data_dir))
