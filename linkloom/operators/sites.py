"""Site-level link and rank metrics. A `catalog` has one row per `page`, with its `site`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    least,
    lit,
    try_divide,
    when,
    xxhash64,
)

from linkloom.operators.edges import drop_self_loops, counted_edges, label_ends
from linkloom.operators.ordering import top_n_per_group
from linkloom.operators.pagerank import rank_edges
from linkloom.operators.rank_stats import filter_finite_ranks, get_top_ranked
from linkloom.operators.skew import find_hot_keys, skew_lookup_join
from linkloom.scratch import checkpoint, materialize

UNKNOWN = "(unknown)"

# HLL sketches of up to 2^14 registers have a 0.8% standard error and are exact for small counts.
_SKETCH_PRECISION = 14


def coalesce_unknown(col_name: str) -> Column:
    """Replace nulls in a catalog column with `(unknown)`."""
    return coalesce(col_name, lit(UNKNOWN)).alias(col_name)


def get_page_sites(catalog: DataFrame) -> DataFrame:
    """Return `page` and `site` for pages with a non-null site."""
    return catalog.select("page", "site").filter(col("site").isNotNull())


def get_links_with_sites(edges: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return `src`, `dst`, `copies`, `src_site` and `dst_site` where both sites are known."""
    hot_keys = find_hot_keys(edges, "src", "dst")
    return label_ends(counted_edges(edges), get_page_sites(catalog), hot=hot_keys)


def is_cross_site() -> Column:
    """Return a predicate matching links whose source and destination sites differ."""
    return col("src_site") != col("dst_site")


def rank_sites(edges: DataFrame, catalog: DataFrame) -> DataFrame:
    """Run PageRank on the site graph built from cross-site links. Returns `site` and `rank`."""
    site_links = (
        get_links_with_sites(edges, catalog)
        .filter(is_cross_site())
        .groupBy(col("src_site").alias("src"), col("dst_site").alias("dst"))
        .agg(F.sum("copies").alias("copies"))
    )
    return rank_edges(materialize(site_links), weight=F.sum("copies")).toDF(
        "site", "rank"
    )


def rank_within_sites(edges: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute each page's `rank` from intra-site links, and its `site_share` of the site total.

    No rank flows between sites, so all sites are ranked as a single graph regardless of size.
    """
    internal_links = (
        get_links_with_sites(edges, catalog)
        .filter(~is_cross_site())
        .select("src", "dst", "copies")
    )
    ranks = rank_edges(materialize(internal_links), weight=F.sum("copies"))
    ranks = checkpoint(ranks.join(get_page_sites(catalog), "page"))
    site_totals = ranks.groupBy("site").agg(F.sum("rank").alias("total"))
    site_share = (col("rank") / col("total")).alias("site_share")
    return skew_lookup_join(ranks, site_totals, "site").select(
        "page", "site", "rank", site_share
    )


def site_rank_totals(ranks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each site's `page_count`, `total_rank`, `max_rank` and global `rank_share`."""
    global_rank_sum = ranks.agg(F.sum("rank")).scalar()
    return (
        ranks.join(get_page_sites(catalog), "page", "left")
        .groupBy(coalesce_unknown("site"))
        .agg(
            count("*").alias("page_count"),
            F.sum("rank").alias("total_rank"),
            F.max("rank").alias("max_rank"),
        )
        .withColumn("rank_share", try_divide("total_rank", global_rank_sum))
    )


def top_pages(ranks: DataFrame, catalog: DataFrame, n: int = 100) -> DataFrame:
    """Return the top `n` pages from freshly computed ranks, with their `position` and `site`."""
    top_ranked = checkpoint(get_top_ranked(ranks, n))
    # Broadcast the small set of top pages to avoid shuffling the catalog.
    top_page_sites = get_page_sites(catalog).join(
        broadcast(top_ranked.select("page")), "page", "semi"
    )
    return top_ranked.join(top_page_sites, "page", "left")


def top_pages_per_site(ranks: DataFrame, catalog: DataFrame, n: int = 3) -> DataFrame:
    """Return the `n` highest-ranked pages of each site, with their `position`."""
    ranks_with_site = filter_finite_ranks(ranks).join(get_page_sites(catalog), "page")
    top_ranked = top_n_per_group(ranks_with_site, "site", [desc("rank"), "page"], n)
    return top_ranked.select("site", "position", "page", "rank")


def site_link_exchanges(edges: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find reciprocally linked sites, counting distinct links each way and mutual page pairs."""
    is_ascending = col("src") < col("dst")
    page_pairs = (
        drop_self_loops(edges)
        .groupBy(least("src", "dst").alias("src"), greatest("src", "dst").alias("dst"))
        .agg(bool_or(is_ascending).alias("there"), bool_or(~is_ascending).alias("back"))
    )
    page_pairs = label_ends(
        page_pairs, get_page_sites(catalog), hot=find_hot_keys(edges, "src", "dst")
    )

    has_forward = col("there")
    has_reverse = col("back")
    src_is_a = col("src_site") < col("dst_site")
    return (
        page_pairs.filter(is_cross_site())
        .groupBy(
            least("src_site", "dst_site").alias("site_a"),
            greatest("src_site", "dst_site").alias("site_b"),
        )
        .agg(
            count_if(when(src_is_a, has_forward).otherwise(has_reverse)).alias(
                "links_ab"
            ),
            count_if(when(src_is_a, has_reverse).otherwise(has_forward)).alias(
                "links_ba"
            ),
            count_if(has_forward & has_reverse).alias("mutual_page_pairs"),
        )
        .filter((col("links_ab") > 0) & (col("links_ba") > 0))
    )


def estimate_referrers(edges: DataFrame, catalog: DataFrame) -> DataFrame:
    """Estimate external `referring_pages` and `referring_sites` per `site` using HyperLogLog."""
    return (
        get_links_with_sites(edges, catalog)
        .filter(is_cross_site())
        .groupBy(col("dst_site").alias("site"))
        .agg(
            _estimate_distinct("src").alias("referring_pages"),
            _estimate_distinct("src_site").alias("referring_sites"),
        )
    )


def _estimate_distinct(col_name: str) -> Column:
    # Hash the values first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64(col_name), _SKETCH_PRECISION)
    # Union the sketch with itself to make the estimate independent of input order.
    return hll_sketch_estimate(hll_union(sketch, sketch))
