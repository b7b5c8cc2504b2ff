"""Queries that analyze link graph structure and detect patterns that inflate rank."""

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators import (
    cocitation,
    communities,
    components,
    density,
    farms,
    mirrors,
    profile,
    reach,
    sites,
)
from linkloom.queries import inputs
from linkloom.sources.tables import load_table


def graph_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the link log's size, duplicate edges, self-loops, dangling pages and skew."""
    return profile.graph_profile(inputs.edges(spark, data_dir))


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pages with each in-degree and out-degree."""
    return profile.degree_distribution(inputs.edges(spark, data_dir))


def page_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the out-degree and in-degree of every page in the crawl."""
    return profile.compute_page_degrees(inputs.adjacency(spark, data_dir))


def approx_top_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pages that receive at least 0.2% of all links, with estimated counts."""
    return profile.estimate_top_targets(inputs.edges(spark, data_dir))


def weak_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weakly connected components, between which no rank can propagate."""
    return components.weak_components(inputs.edges(spark, data_dir))


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strongly connected components and flag those that are rank sinks."""
    return components.strong_components(inputs.edges(spark, data_dir))


def bow_tie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by bow-tie region: `core`, `in`, `out` or `apart`."""
    return reach.classify_bow_tie_regions(inputs.edges(spark, data_dir))


def link_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's shortest-path distance from the start pages."""
    start_pages = load_table(spark, data_dir, "start_pages")
    return reach.link_depth(inputs.edges(spark, data_dir), start_pages)


def approx_supporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many pages can reach each page within one, two and three hops."""
    return reach.estimate_supporters(inputs.edges(spark, data_dir))


def link_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of densely linked pages."""
    return communities.link_communities(inputs.edges(spark, data_dir))


def related_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's top five related pages by co-citation similarity."""
    return cocitation.related_pages(inputs.edges(spark, data_dir))


def approx_mirror_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find page pairs with near-duplicate out-links, such as mirrors that contribute rank twice."""
    return mirrors.mirror_pages(inputs.edges(spark, data_dir))


def mirror_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pages with near-duplicate out-links, returning one row per page."""
    return mirrors.mirror_groups(inputs.edges(spark, data_dir))


def page_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's triangle count and clustering coefficient to tell cliques from hubs."""
    return density.page_triangles(inputs.edges(spark, data_dir))


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's core number: the largest k for which it belongs to the k-core."""
    return density.core_numbers(inputs.edges(spark, data_dir))


def link_farms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect link farms: dense groups of pages across several sites that all boost one target."""
    return farms.link_farms(
        inputs.edges(spark, data_dir), inputs.catalog(spark, data_dir)
    )


def site_link_exchanges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of sites with reciprocal links."""
    return sites.site_link_exchanges(
        inputs.edges(spark, data_dir), inputs.catalog(spark, data_dir)
    )


def approx_referring_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of external pages and sites that link to each site."""
    return sites.estimate_referrers(
        inputs.edges(spark, data_dir), inputs.catalog(spark, data_dir)
    )
