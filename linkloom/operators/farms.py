"""Link farm detection: pages on several sites that link to each other and to a common target.

A target's supporters are the pages that link to it, and a tie is a cross-site link between two of
them. Legitimate supporters rarely have ties unless they are popular pages. Supporters are therefore
flagged when they are densely tied and those ties account for a large share of their in-links.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    least,
    lit,
    try_divide,
    xxhash64,
)

from linkloom.operators.edges import (
    drop_self_loops,
    both_directions,
    distinct_links,
    label_ends,
)
from linkloom.operators.page_ids import assign_page_ids
from linkloom.operators.sites import is_cross_site, get_page_sites
from linkloom.operators.skew import (
    HotKeys,
    find_hot_keys,
    skew_lookup_join,
    salted_join,
)
from linkloom.scratch import keeping_only_result, materialize, materialize_with_metrics

# A supporter is pruned if its tie count is below MIN_TIES or below MIN_TIE_SHARE of its in-degree.
MIN_TIES = 2
MIN_TIE_SHARE = 0.25


@keeping_only_result
def link_farms(
    edges: DataFrame,
    catalog: DataFrame,
    min_members: int = 5,
    min_sites: int = 3,
    min_density: float = 0.1,
) -> DataFrame:
    """Detect link farms and return one row per `target` and member `page`.

    Each row has the member's `site`, and the farm's `member_count`, `site_count`, `density` (the
    fraction of member pairs linked across sites) and `in_link_share` (the fraction of the target's
    sources that are members).
    """
    graph = assign_page_ids(drop_self_loops(edges).select("src", "dst"))
    links = materialize(distinct_links(graph.edges))
    pages = graph.pages.select("id", "page").join(
        get_page_sites(catalog), "page", "left"
    )
    pages = materialize(pages.join(_link_profiles(links), "id"))
    ties, metrics = materialize_with_metrics(
        _supporter_edges(links, pages), ties=count("*")
    )
    hot = find_hot_keys(ties, "target", "src", "dst")
    # Pruning a supporter lowers its neighbours' tie counts, so repeat until convergence.
    prev_metrics = None
    while metrics != prev_metrics:
        prev_metrics = metrics
        ties, metrics = materialize_with_metrics(
            _without_bystanders(ties, pages, hot), ties=count("*")
        )

    members = materialize(_supporter_stats(ties, pages, hot).drop("in_degree"))
    member_count = col("member_count")
    farms = (
        members.groupBy("target")
        .agg(
            count("*").alias("member_count"),
            count_distinct("site").alias("site_count"),
            try_divide(avg("ties"), count("*") - 1).alias("density"),
        )
        .filter((member_count >= min_members) & (col("site_count") >= min_sites))
        .filter(col("density") >= min_density)
    )

    # Members link to each other, so each could be misreported as the target of a smaller farm.
    max_farm_sizes = (
        skew_lookup_join(members, farms, "target", hot=hot)
        .groupBy("id")
        .agg(F.max(member_count).alias("host"))
    )
    targets = pages.join(max_farm_sizes, "id", "left").select(
        col("id").alias("target"), col("page").alias("name"), "in_degree", "host"
    )
    farms = farms.join(targets, "target").filter(
        member_count >= coalesce("host", lit(0))
    )
    return skew_lookup_join(members, farms, "target", hot=hot).select(
        col("name").alias("target"),
        "page",
        "site",
        "member_count",
        "site_count",
        "density",
        (member_count / col("in_degree")).alias("in_link_share"),
    )


def _link_profiles(links: DataFrame) -> DataFrame:
    """Return the out-degree, in-degree and target bitmask (`bits`) of each `id`."""
    endpoints = links.select(
        expr("stack(2, src, dst, dst, null)").alias("id", "target")
    )
    return endpoints.groupBy("id").agg(
        count("target").alias("out_degree"),
        count_if(col("target").isNull()).alias("in_degree"),
        bit_or(_target_bit()).alias("bits"),
    )


def _target_bit() -> Column:
    return expr("shiftleft(1L, int(target & 63))")


def _supporter_edges(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Return linked cross-site pairs (`src`, `dst`), with one row per common `target`."""
    hot = find_hot_keys(links, "src", "dst")
    page_attrs = pages.filter(col("site").isNotNull() & (col("out_degree") > 0)).select(
        col("id").alias("page"), xxhash64("site").alias("site"), "out_degree", "bits"
    )
    endpoints = [
        expr(
            f"struct({endpoint}_out_degree AS links, {endpoint} AS id, {endpoint}_bits AS bits)"
        )
        for endpoint in ("src", "dst")
    ]
    low_degree = least(*endpoints)
    high_degree = greatest(*endpoints)
    # Take candidate targets only from the lower-degree endpoint to limit join fan-out.
    pairs = materialize(
        label_ends(links, page_attrs, hot=hot)
        .filter(is_cross_site())
        .select(low_degree["id"], high_degree["id"], high_degree["bits"])
        .toDF("src", "dst", "bits")
        .distinct()
    )
    targets = links
    if hot_sources := find_hot_keys(links, "src"):
        targets = materialize(
            skew_lookup_join(
                links, pairs.select("src").distinct(), "src", "semi", hot_sources
            )
        )
    candidates = salted_join(pairs, targets.toDF("src", "target"), "src")
    # The other endpoint's bitmask filters out most candidates before the shuffle.
    candidates = candidates.filter(col("bits").bitwiseAND(_target_bit()) != 0).drop(
        "bits"
    )
    return skew_lookup_join(
        candidates, links.toDF("dst", "target"), ["dst", "target"], "semi", hot
    )


def _supporter_stats(ties: DataFrame, pages: DataFrame, hot: HotKeys) -> DataFrame:
    """Count `ties` per `target` and supporter, and join the supporter's row from `pages`."""
    by_supporter = both_directions(ties).groupBy("target", col("src").alias("id"))
    return skew_lookup_join(
        by_supporter.agg(count("*").alias("ties")), pages, "id", hot=hot
    )


def _without_bystanders(ties: DataFrame, pages: DataFrame, hot: HotKeys) -> DataFrame:
    required_ties = greatest(lit(MIN_TIES), MIN_TIE_SHARE * col("in_degree"))
    suspects = (
        _supporter_stats(ties, pages, hot)
        .filter(col("ties") >= required_ties)
        .select("target", "id")
    )
    for endpoint in ("src", "dst"):
        ties = skew_lookup_join(
            ties, suspects.toDF("target", endpoint), ["target", endpoint], "semi", hot
        )
    return ties
