"""Crawl maintenance queries: file validation, re-fetch merges and fetch scheduling."""

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators import fetches, flow, links, rank_changes
from linkloom.operators.state import merge_adjacency_lists, to_edges
from linkloom.plans.encoded_graph import EncodedGraph
from linkloom.plans.recrawl import CrawlTable, rerank
from linkloom.plans.validation import validate_adjacency, validate_state
from linkloom.queries import inputs
from linkloom.scratch import scratch_folder
from linkloom.sources.tables import load_table, write_table


def validate_adjacency_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag adjacency lines that would fail a run or distort its graph."""
    lines = load_table(spark, data_dir, "adjacency_lines")
    return validate_adjacency(lines, quarantine=scratch_folder(spark, "quarantine"))


def validate_state_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag lines of the saved state that need review before a run resumes from it."""
    lines = load_table(spark, data_dir, "state_lines")
    return validate_state(lines, quarantine=scratch_folder(spark, "quarantine"))


def merge_recrawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the re-fetches into the stored crawl and return one row per page."""
    crawl = CrawlTable(spark, scratch_folder(spark, "crawl"))
    crawl.create(
        merge_adjacency_lists(inputs.adjacency(spark, data_dir), order="line_id")
    )
    crawl.merge(inputs.load_fetches(spark, data_dir))
    return crawl.read()


def rerank_after_recrawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranks after merging the re-fetches. Also writes the crawl table and a report."""
    crawl = CrawlTable(spark, scratch_folder(spark, "crawl"))
    crawl.create(inputs.adjacency(spark, data_dir))
    return rerank(
        crawl, inputs.load_fetches(spark, data_dir), scratch_folder(spark, "report")
    )


def explain_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down ranks before and after the re-fetches by lost, gained and retained backlinks."""
    old_adjacency = inputs.adjacency(spark, data_dir)
    crawl = CrawlTable(spark, scratch_folder(spark, "crawl"))
    crawl.create(old_adjacency)
    crawl.merge(inputs.load_fetches(spark, data_dir))
    return rank_changes.explain_rank_changes(
        to_edges(old_adjacency), to_edges(crawl.read())
    )


def schedule_recrawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prioritize fetched pages for recrawl by rank and probability of having changed."""
    ranks = inputs.saved_ranks(spark, data_dir)
    return fetches.recrawl_schedule(inputs.load_fetches(spark, data_dir), ranks)


def encode_link_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the link log in monthly batches into a stored graph with stable integer ids."""
    graph = EncodedGraph(spark, scratch_folder(spark, "graph"))
    graph.load_by_month(inputs.edges(spark, data_dir))
    return graph.named_links()


def crawl_link_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links added and removed between the saved state and the newer crawl."""
    return links.link_diff(
        inputs.load_state(spark, data_dir), inputs.adjacency(spark, data_dir)
    )


def link_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the validity intervals of each link and write them to a table."""
    lifetimes = fetches.link_lifetimes(inputs.load_fetches(spark, data_dir))
    return write_table(lifetimes, scratch_folder(spark, "lifetimes"))


def backlink_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each page's backlinks to a table in blocks of 1,000."""
    blocks = links.backlink_blocks(inputs.edges(spark, data_dir))
    return write_table(blocks, scratch_folder(spark, "backlinks"))


def resolve_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each redirect chain to its final target."""
    return links.resolve_redirects(inputs.catalog(spark, data_dir))


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deleted pages that still have in-links, and the published rank wasted on them."""
    gone_pages = fetches.find_gone_pages(inputs.load_fetches(spark, data_dir))
    edges = inputs.edges(spark, data_dir)
    ranks = inputs.saved_ranks(spark, data_dir)
    return flow.inbound_link_stats(edges, gone_pages, ranks).withColumnRenamed(
        "incoming_rank", "wasted_rank"
    )


def crawl_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1,000 highest-ranked pages that are linked to but not yet crawled."""
    return flow.crawl_frontier(
        inputs.adjacency(spark, data_dir, empty_field_is_link=False)
    )
