"""Predict the links that pages will add.

A new link is modelled as a draw from a mixture of three distributions over targets:

- `popular`: any page, in proportion to its in-degree
- `internal`: a page on the same site, in proportion to its in-degree
- `familiar`: a page that the site already links to, in proportion to those links

The mixture weights are fitted by expectation-maximisation, using older links to predict a holdout
of the newest ones. Scores depend only on the site and the target, so a page's best candidates come
from the top of two sorted lists, which avoids a cross join of pages and targets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    get,
    least,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    unix_micros,
    xxhash64,
)

from linkloom.operators.edges import drop_self_loops, label_ends
from linkloom.operators.ordering import (
    top_n_per_group,
    with_group_position,
    with_position,
)
from linkloom.operators.page_ids import assign_page_ids
from linkloom.operators.sites import get_page_sites
from linkloom.operators.skew import HotKeys, find_hot_keys, skew_lookup_join
from linkloom.scratch import checkpoint, keeping_only_result, materialize
from linkloom.session import shuffle_partitions

HABITS = ("popular", "internal", "familiar")
HELD_OUT_SHARE = 0.2
FITTING_STEPS = 5

_POSITIONS_PER_ROW = 1000
# Most pages need at most this many top-ranked candidates, which are collected into one array.
_HEAD_POSITIONS = 100


@keeping_only_result
def predict_links(edges: DataFrame, catalog: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` new targets for each `src`, with `position`, `dst` and `score`.

    `edges` must have a `seen_at` column. Every page with an incoming link is a candidate.
    """
    graph = assign_page_ids(drop_self_loops(edges).filter(col("seen_at").isNotNull()))
    names = graph.pages.select("id", "page")
    sites = names.join(get_page_sites(catalog), "page").select("id", xxhash64("site"))
    links = graph.edges.groupBy("src", "dst").agg(
        F.min(unix_micros("seen_at")).alias("since")
    )
    hot = find_hot_keys(graph.edges, "src", "dst")
    links = materialize(label_ends(links, sites.toDF("page", "site"), "left", hot))

    # Join target names first: a few popular names repeat often, so they are cheap to shuffle.
    predictions = skew_lookup_join(
        materialize(_top_candidates(links, count)), names.toDF("dst", "dst_name"), "dst"
    )
    return predictions.join(names.toDF("src", "src_name"), "src").select(
        col("src_name").alias("src"), "position", col("dst_name").alias("dst"), "score"
    )


def _top_candidates(links: DataFrame, count: int) -> DataFrame:
    hot = find_hot_keys(links, "dst", "src_site", "dst_site")
    weights = _fit_weights(links, hot)
    popularity, by_site = _link_probabilities(links, hot)
    sort_order = [desc("score"), "dst"]
    overall = popularity.select(
        "dst", (col("popular") * weights["popular"]).alias("score")
    )
    overall = with_position(overall, sort_order)
    by_site = by_site.select(
        "site", "dst", _mixture_probability(weights).alias("score")
    )
    by_site = materialize(with_group_position(by_site, "site", sort_order, hot=hot))

    depths = links.groupBy("src").agg((F.count("*") + 1 + count).alias("depth"))
    high_degree_sources = materialize(
        depths.filter(col("depth") > _HEAD_POSITIONS).select("src")
    )
    hot = find_hot_keys(links, "src")
    low_degree_top_n = _low_degree_candidates(
        skew_lookup_join(links, high_degree_sources, "src", "anti", hot),
        overall,
        by_site,
        count,
    )
    high_degree_top_n = _high_degree_candidates(
        materialize(skew_lookup_join(links, high_degree_sources, "src", "semi", hot)),
        overall,
        by_site,
        count,
    )
    return low_degree_top_n.unionByName(high_degree_top_n)


def _low_degree_candidates(
    links: DataFrame, overall: DataFrame, by_site: DataFrame, count: int
) -> DataFrame:
    """Select the top candidates for low-degree sources, using arrays in one row per source."""
    in_head = col("position") <= _HEAD_POSITIONS
    sorted_targets = sort_array(
        collect_list(struct((-col("score")).alias("cost"), "dst"))
    )
    global_top = overall.filter(in_head).agg(sorted_targets.alias("common"))
    site_top = by_site.filter(in_head).groupBy("site").agg(sorted_targets.alias("own"))
    sources = links.groupBy("src", col("src_site").alias("site"))
    sources = sources.agg(collect_list("dst").alias("known"))
    sources = skew_lookup_join(
        sources, site_top, "site", "left", find_hot_keys(links, "src_site")
    )

    depth = size("known") + 1 + count
    top_slices = [
        F.slice(coalesce(name, array()), 1, depth) for name in ("own", "common")
    ]
    sources = sources.crossJoin(broadcast(global_top))
    candidates = sources.withColumn("offers", sort_array(concat(*top_slices)))
    candidates = candidates.select(
        "src", "known", "offers.cost", col("offers.dst").alias("targets")
    )
    new_targets = array_except("targets", array_append("known", col("src")))
    top_n = candidates.select(
        "*", posexplode(F.slice(new_targets, 1, max(count, 0))).alias("index", "dst")
    )
    # If a target is in both lists, its first occurrence has the higher score.
    cost = get("cost", array_position("targets", col("dst")).cast("int") - 1)
    return top_n.select(
        "src", "dst", (-cost).alias("score"), (col("index") + 1).alias("position")
    )


def _high_degree_candidates(
    links: DataFrame, overall: DataFrame, by_site: DataFrame, count: int
) -> DataFrame:
    """Select the top candidates for sources of any degree, using one row per list position."""
    positions = _candidate_positions(links, count)
    hot = find_hot_keys(positions, "site", "position")
    # Force a sort-merge join: Spark cannot estimate the exploded size and might broadcast it.
    positions = positions.hint("merge")
    matches = skew_lookup_join(positions, overall, "position", hot=hot).unionByName(
        skew_lookup_join(positions, by_site, ["site", "position"], hot=hot)
    )
    candidates = (
        drop_self_loops(matches)
        .groupBy("src", "dst")
        .agg(F.max("score").alias("score"))
    )
    candidates = candidates.join(links.select("src", "dst"), ["src", "dst"], "anti")
    return top_n_per_group(candidates, "src", [desc("score"), "dst"], count)


def _link_probabilities(links: DataFrame, hot: HotKeys) -> tuple[DataFrame, DataFrame]:
    """Return the `popular` probability per `dst`, and all three per (`site`, `dst`) pair."""
    in_degrees = (
        links.groupBy("dst", "dst_site").count().toDF("dst", "site", "internal")
    )
    popularity = in_degrees.select(
        "dst", (col("internal") / max(links.count(), 1)).alias("popular")
    )
    site_links = (
        links.groupBy("dst", "src_site").count().toDF("dst", "site", "familiar")
    )
    sums = [F.sum(component).alias(component) for component in ("internal", "familiar")]
    counts = in_degrees.unionByName(site_links, allowMissingColumns=True).filter(
        col("site").isNotNull()
    )
    counts = materialize(counts.groupBy("site", "dst").agg(*sums))
    totals = counts.groupBy("site").agg(struct(*sums).alias("total"))
    probabilities = {
        component: coalesce(col(component) / col(f"total.{component}"), lit(0.0))
        for component in ("internal", "familiar")
    }
    by_site = skew_lookup_join(
        skew_lookup_join(counts, popularity, "dst", hot=hot), totals, "site", hot=hot
    )
    return popularity, by_site.withColumns(probabilities).drop("total")


def _fit_weights(links: DataFrame, hot: HotKeys) -> dict[str, float]:
    cutoff = links.agg(percentile_approx("since", 1 - HELD_OUT_SHARE)).first()[0] or 0
    popularity, by_site = _link_probabilities(links.filter(col("since") <= cutoff), hot)
    holdout = links.filter(col("since") > cutoff)
    holdout = holdout.groupBy(col("src_site").alias("site"), "dst").count()
    holdout = holdout.join(by_site.drop("popular"), ["site", "dst"], "left")
    holdout = checkpoint(
        skew_lookup_join(holdout, popularity, "dst", hot=hot)
        .select("count", *HABITS)
        .fillna(0)
    )

    weights = dict.fromkeys(HABITS, 1 / len(HABITS))
    for _ in range(FITTING_STEPS):
        scale = col("count") / _mixture_probability(weights)
        expected_counts = holdout.agg(
            *(F.sum(scale * col(c) * weights[c]) for c in HABITS)
        ).first()
        # Add-one smoothing keeps every component weight positive.
        counts = [(expected_count or 0.0) + 1 for expected_count in expected_counts]
        weights = {component: n / sum(counts) for component, n in zip(HABITS, counts)}
    return weights


def _mixture_probability(weights: dict[str, float]) -> Column:
    return sum(col(component) * weight for component, weight in weights.items())


def _candidate_positions(links: DataFrame, count: int) -> DataFrame:
    """Return `src`, `site` and enough list positions to skip self-loops and existing targets."""
    depth = (F.count("*") + 1 + count).alias("depth")
    sources = links.groupBy("src", col("src_site").alias("site")).agg(depth)
    # Explode in two stages to spread a high-degree page's positions across many tasks.
    range_starts = sequence(lit(1), "depth", lit(_POSITIONS_PER_ROW))
    ranges = sources.withColumn("first", explode(range_starts))
    ranges = checkpoint(
        ranges.repartition(shuffle_partitions(links.sparkSession), "src", "first")
    )
    range_end = least(col("first") + (_POSITIONS_PER_ROW - 1), "depth")
    return ranges.select(
        "src", "site", explode(sequence("first", range_end)).alias("position")
    )
