"""Reports that summarise, explain and compare rankings."""

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators import flow, rank_stats, sites
from linkloom.operators.pagerank import rank_edges, run_pagerank
from linkloom.operators.walks import RankConfig
from linkloom.queries import inputs


def top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 highest-ranked pages in the link log, with their sites."""
    ranks = run_pagerank(inputs.edges(spark, data_dir), {"rank": RankConfig()})
    top_ranked = sites.top_pages(ranks, inputs.catalog(spark, data_dir))
    return top_ranked.select("page", "position", "rank", "in_degree", "site")


def top_pages_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three pages per site by published rank."""
    ranks = inputs.saved_ranks(spark, data_dir)
    return sites.top_pages_per_site(ranks, inputs.catalog(spark, data_dir))


def site_rank_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank on the link log and aggregate the ranks by site."""
    ranks = rank_edges(inputs.edges(spark, data_dir))
    return sites.site_rank_totals(ranks, inputs.catalog(spark, data_dir))


def site_rank_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's internal, outbound and inbound published rank flow, to find rank sinks."""
    edges = inputs.edges(spark, data_dir)
    ranks = inputs.saved_ranks(spark, data_dir)
    return flow.site_rank_flows(edges, ranks, inputs.catalog(spark, data_dir))


def rank_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's position, percentile and cumulative share of published rank."""
    return rank_stats.rank_percentiles(inputs.saved_ranks(spark, data_dir))


def approx_rank_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of published rank per topic, for bucketing pages into tiers."""
    ranks = inputs.saved_ranks(spark, data_dir)
    catalog = inputs.catalog(spark, data_dir)
    topic_ranks = ranks.join(catalog, "page", "left").select(
        sites.coalesce_unknown("topic"), "rank"
    )
    return rank_stats.rank_quantiles(topic_ranks, "topic")


def top_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three source pages that contribute the most rank to each page."""
    return flow.top_contributors(inputs.edges(spark, data_dir))


def incoming_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the published rank that each page receives over current links."""
    return flow.incoming_totals(
        inputs.edges(spark, data_dir), inputs.saved_ranks(spark, data_dir)
    )


def rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 gainers and top 100 losers relative to the published ranks."""
    new_ranks = rank_edges(inputs.edges(spark, data_dir))
    return rank_stats.rank_movers(inputs.saved_ranks(spark, data_dir), new_ranks)


def rank_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Spearman correlation of recomputed ranks with published ranks and in-degree."""
    new_ranks = run_pagerank(inputs.edges(spark, data_dir), {"rank": RankConfig()})
    saved_ranks = inputs.saved_ranks(spark, data_dir).withColumnRenamed(
        "rank", "saved_rank"
    )
    return rank_stats.rank_agreement(
        new_ranks.join(saved_ranks, "page", "left"), ["in_degree", "saved_rank"]
    )
