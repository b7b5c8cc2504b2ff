"""A single PageRank iteration over adjacency lists, and its component operators.

These use the saved state schema, where a page may have multiple rows, each with its own rank and
link list. To run multiple iterations, use `linkloom.operators.pagerank`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    flatten,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from linkloom.operators.edges import counted_edges
from linkloom.operators.skew import skew_lookup_join
from linkloom.operators.walks import DAMPING, INITIAL_RANK, validate_damping


def init_ranks(adjacency: DataFrame, initial_rank: float = INITIAL_RANK) -> DataFrame:
    """Set the initial rank on every row. No rows are added for pages that are only link targets."""
    return adjacency.withColumn("rank", lit(float(initial_rank)))


def filter_rows_with_link_list(state: DataFrame) -> DataFrame:
    """Keep rows with a non-null link list, including empty lists."""
    return state.filter(col("links").isNotNull())


def to_edges(adjacency: DataFrame) -> DataFrame:
    """Explode link lists into edges: 1-based `link_index`, `src`, `dst` and any other columns."""
    other_cols = [name for name in adjacency.columns if name not in ("page", "links")]
    exploded = adjacency.select(
        *other_cols, "page", posexplode("links").alias("_index", "dst")
    )
    return exploded.select(
        *other_cols,
        (col("_index") + 1).alias("link_index"),
        col("page").alias("src"),
        "dst"
    )


def from_edges(edges: DataFrame) -> DataFrame:
    """Build one adjacency list per source page, sorted by target name.

    Each list must fit in one row, so use this only when the output needs complete lists. Duplicate
    links are shuffled as a count and expanded afterwards.
    """
    targets = sort_array(collect_list(struct("dst", "copies")))
    repeated = transform(
        targets, lambda link: array_repeat(link.dst, link.copies.cast("int"))
    )
    by_source = counted_edges(edges).groupBy(col("src").alias("page"))
    return by_source.agg(flatten(repeated).alias("links"))


def merge_adjacency_lists(adjacency: DataFrame, order: str | None = None) -> DataFrame:
    """Concatenate each page's link lists into one row; `links` is null if all its lists are null.

    Lists are sorted by the `order` column if given, otherwise by their contents. The merged list
    must fit in one row, so use this only when the output needs complete lists.
    """
    if order is None:
        link_lists = sort_array(collect_list("links"))
    else:
        keyed_links = when(col("links").isNotNull(), struct(order, "links"))
        link_lists = sort_array(collect_list(keyed_links))["links"]
    return adjacency.groupBy("page").agg(
        when(size(link_lists) > 0, flatten(link_lists)).alias("links")
    )


def link_count() -> Column:
    """Return the number of links in a row, including duplicates, or 0 if the list is null."""
    return coalesce(array_size("links"), lit(0))


def out_degree(adjacency: DataFrame) -> DataFrame:
    """Return the `out_degree` of each `page` across all its rows, including duplicate links."""
    return adjacency.groupBy("page").agg(F.sum(link_count()).alias("out_degree"))


def aggregate_page_degrees(adjacency: DataFrame, **measures: Column) -> DataFrame:
    """Compute `out_degree` and `in_degree` per `page` with a link list or in-link, in one scan.

    Each keyword argument adds a column that sums it over the page's rows with a non-null list.
    """
    measures = {"out_degree": link_count(), **measures}
    exploded_pages = posexplode(concat(array("page"), "links")).alias("place", "page")
    occurrences = adjacency.withColumns(measures).select(exploded_pages, *measures)
    is_source = col("place") == 0
    sum_exprs = [
        F.sum(when(is_source, col(name)).otherwise(0)).alias(name) for name in measures
    ]
    return occurrences.groupBy("page").agg(
        *sum_exprs, count_if(~is_source).alias("in_degree")
    )


def compute_contributions(state: DataFrame) -> DataFrame:
    """Explode a state into edges, each with an equal `share` of its source row's rank."""
    contribution = try_divide("rank", link_count())
    return to_edges(state.withColumn("share", contribution).drop("rank"))


def sum_contributions(contributions: DataFrame) -> DataFrame:
    """Sum the incoming rank contributions of each `page` as `total`."""
    return contributions.groupBy(col("dst").alias("page")).agg(
        F.sum("share").alias("total")
    )


def join_ranks(adjacency: DataFrame, ranks: DataFrame) -> DataFrame:
    """Inner join ranks to adjacency rows on `page`, dropping pages missing from either side."""
    return skew_lookup_join(adjacency, ranks.select("page", "rank"), "page")


def attach_links(totals: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Return `page`, `total` and `links` for pages with incoming contributions or a link list."""
    link_lists = merge_adjacency_lists(filter_rows_with_link_list(adjacency))
    total = coalesce("total", lit(0.0))
    return totals.join(link_lists, "page", "full").select(
        "page", total.alias("total"), "links"
    )


def apply_damping(totals: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Replace `total` with `rank`, computed as (1 - damping) + damping * total."""
    validate_damping(damping)
    rank = (1 - damping) + damping * col("total")
    return totals.withColumn("total", rank).withColumnRenamed("total", "rank")


def rank_step(state: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Compute the next state, one row per page. Drops pages with no link list and no in-links."""
    sources = filter_rows_with_link_list(state).select("page", "rank", "links")
    return apply_damping(
        attach_links(sum_contributions(compute_contributions(sources)), sources),
        damping,
    )
