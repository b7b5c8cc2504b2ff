"""Variants of the standard PageRank algorithm. All take an edge table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    map_from_arrays,
    when,
)

from linkloom.functions.numbers import is_finite
from linkloom.functions.times import utc_month
from linkloom.operators.edges import counted_edges, reverse, valid_edges
from linkloom.operators.graph import LinkGraph, open_graph
from linkloom.operators.iteration import union_iterations, check_iterations, union_all
from linkloom.operators.pagerank import rank_edges, run_pagerank
from linkloom.operators.skew import find_hot_keys, skew_lookup_join
from linkloom.operators.walks import (
    DAMPING,
    INITIAL_RANK,
    ITERATIONS,
    RankConfig,
    PageRankRunner,
)
from linkloom.scratch import (
    checkpoint,
    checkpoint_with_metrics,
    keeping_only_result,
    materialize,
    materialize_with_metrics,
)

MONTHS_PER_RUN = 6

# Summing weights up to this value cannot overflow at any realistic row count.
_SAFE_WEIGHT = 1e280


def rank_weighted(edges: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """Run weighted PageRank, distributing rank in proportion to each link's `weight`.

    Null weights are treated as 1, and negative or non-finite weights as 0.
    """
    oversized_edges = edges.filter(
        is_finite(col("weight")) & (col("weight") > _SAFE_WEIGHT)
    )
    weight = coalesce("weight", lit(1.0))
    if not oversized_edges.isEmpty():
        # Only ratios matter, so scale each affected source by its max weight to avoid overflow.
        scales = oversized_edges.groupBy("src").agg(F.max("weight").alias("scale"))
        scaled_weight = (weight / coalesce("scale", lit(1.0))).alias("weight")
        edges = skew_lookup_join(
            edges.select("src", "dst", "weight"), scales, "src", "left"
        )
        edges = checkpoint(edges.select("src", "dst", scaled_weight))
    total_weight = F.sum(when(is_finite(weight) & (weight > 0), weight))
    return rank_edges(edges, iterations, weight=total_weight)


def rank_endorsed(edges: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """Run PageRank on deduplicated links, ignoring self-loops and `nofollow` links."""
    is_endorsement = (col("src") != col("dst")) & ~col("nofollow").eqNullSafe(True)
    return rank_edges(edges, iterations, weight=F.max(when(is_endorsement, 1)))


def rank_with_warm_start(
    edges: DataFrame, ranks: DataFrame, iterations: int = ITERATIONS
) -> DataFrame:
    """Warm-start from previous `ranks`, defaulting to 1. Returns `start_rank` and `rank`."""
    initial_ranks = ranks.filter(is_finite(col("rank"))).select(
        "page", col("rank").alias("start_rank")
    )
    start_rank = coalesce("start_rank", lit(INITIAL_RANK))
    final_ranks = run_pagerank(
        edges,
        {"rank": RankConfig(initial=start_rank)},
        iterations,
        attributes=initial_ranks,
    )
    return final_ranks.join(initial_ranks, "page", "left").select(
        "page", start_rank.alias("start_rank"), "rank"
    )


def rank_normalized(
    edges: DataFrame, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Compute ranks that sum to 1, redistributing the rank of dangling pages uniformly."""
    check_iterations(iterations)
    with open_graph(edges) as graph:
        uniform_prob = 1 / max(graph.page_count, 1)
        configs = {"rank": RankConfig(damping, initial=uniform_prob, jump=uniform_prob)}
        runner = PageRankRunner(graph)
        state = runner.start(configs)
        dangling_mass = F.sum(when(col("out_degree") == 0, col("rank")))
        for _ in range(iterations):
            state, metrics = checkpoint_with_metrics(state, dangling=dangling_mass)
            dangling_share = damping * uniform_prob * (metrics["dangling"] or 0.0)
            state = runner.advance(state, configs).withColumn(
                "rank", col("rank") + dangling_share
            )
        state = checkpoint(state)
    return graph.named(state).select("page", "rank")


def run_damping_sweep(
    edges: DataFrame,
    damping_percents: Sequence[int] = (50, 70, 85, 95),
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Compute `damping_percent`, `page` and `rank` for multiple damping factors in one run."""
    configs = {
        f"at_{percent}": RankConfig(percent / 100) for percent in damping_percents
    }
    rank_by_percent = map_from_arrays(lit(list(damping_percents)), array(*configs))
    ranks = run_pagerank(edges, configs, iterations)
    ranks = ranks.select(
        "page", explode(rank_by_percent).alias("damping_percent", "rank")
    )
    return ranks.select("damping_percent", "page", "rank")


def compare_modes(edges: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """Return each page's `retain_rank`, `prune_rank` and the iteration it is pruned (`lost_at`)."""
    configs = {"retain_rank": RankConfig(), "prune_rank": RankConfig(prune=True)}
    with open_graph(edges) as graph:
        history = union_iterations(PageRankRunner(graph).trace(configs, iterations))
    iteration = col("iteration")
    comparison = history.groupBy("id").agg(
        *(
            F.max(when(iteration == iterations, col(name))).alias(name)
            for name in configs
        ),
        F.min(when(col("prune_rank").isNull(), iteration)).alias("lost_at"),
    )
    return graph.named(comparison)


def trusted_rank_share(
    edges: DataFrame, trusted_pages: DataFrame, iterations: int = ITERATIONS
) -> DataFrame:
    """Return `rank`, the `trusted_rank` from `trusted_pages`, and their ratio `trusted_share`."""
    seeds = trusted_pages.select("page").distinct().withColumn("trust", lit(1.0))
    seed_weight = coalesce("trust", lit(0.0))
    configs = {
        "rank": RankConfig(),
        "trusted_rank": RankConfig(initial=seed_weight, jump=seed_weight),
    }
    trusted_share = col("trusted_rank") / col("rank")
    ranks = run_pagerank(edges, configs, iterations, attributes=seeds)
    return ranks.select("page", *configs, trusted_share.alias("trusted_share"))


def distrust_rank(
    edges: DataFrame, spam: DataFrame, iterations: int = ITERATIONS
) -> DataFrame:
    """Compute `distrust` as personalized PageRank on the reversed graph, seeded with `spam` pages.

    Legitimate pages rarely link to spam, so pages that lead to it are worth reviewing.
    """
    seeds = spam.select("page").distinct().withColumn("blame", lit(1.0))
    seed_weight = coalesce("blame", lit(0.0))
    configs = {"distrust": RankConfig(initial=seed_weight, jump=seed_weight)}
    return run_pagerank(reverse(edges), configs, iterations, attributes=seeds).select(
        "page", "distrust"
    )


def rank_excluding_sources(
    edges: DataFrame, excluded: DataFrame, iterations: int = ITERATIONS
) -> DataFrame:
    """Return each page's `rank`, and its `remaining_rank` if `excluded` pages contributed none."""
    flags = (
        excluded.select(col("page").alias("src"))
        .distinct()
        .withColumn("mute", lit(True))
    )
    flagged_edges = materialize(
        skew_lookup_join(
            counted_edges(edges), flags, "src", "left", find_hot_keys(edges, "src")
        )
    )
    with open_graph(flagged_edges) as graph:
        baseline_runner = PageRankRunner(graph, graph.shares(F.sum("copies")))
        filtered_runner = PageRankRunner(
            graph, graph.shares(F.sum(when(col("mute").isNull(), col("copies"))))
        )
        baseline_ranks = baseline_runner.run({"rank": RankConfig()}, iterations)
        remaining_ranks = filtered_runner.run(
            {"remaining_rank": RankConfig()}, iterations
        )
    return graph.named(baseline_ranks.join(remaining_ranks, "id")).select(
        "page", "rank", "remaining_rank"
    )


@keeping_only_result
def rank_by_month(
    edges: DataFrame, months: Sequence[date] | None = None, iterations: int = ITERATIONS
) -> DataFrame:
    """Return `month_start`, `page` and `rank` using edges with `seen_at` up to each UTC month end.

    `months` holds month start dates and defaults to every month with an edge. The graph is built
    once, and months are ranked in batches with one column per month.
    """
    by_month = valid_edges(edges).groupBy(
        "src", "dst", utc_month(col("seen_at")).alias("month")
    )
    # Safe to collect: the number of distinct months is bounded regardless of the edge count.
    edge_counts, metrics = materialize_with_metrics(
        by_month.count().dropna(), months=collect_set("month")
    )
    month_starts = sorted(
        {
            day.replace(day=1)
            for day in (metrics["months"] if months is None else months)
        }
    )

    with open_graph(
        edge_counts, load=max(1, min(len(month_starts), MONTHS_PER_RUN))
    ) as graph:
        endpoints = graph.edges.select(
            explode(array("src", "dst")).alias("id"), "month"
        )
        first_seen = endpoints.groupBy("id").agg(F.min("month").alias("debut"))
        batch_ranks = [
            _rank_months(
                graph, month_starts[offset : offset + MONTHS_PER_RUN], iterations
            )
            for offset in range(0, len(month_starts), MONTHS_PER_RUN)
        ]
    schema_template = first_seen.select(
        "id", col("debut").alias("month_start"), lit(0.0).alias("rank")
    )
    ranks = union_all([schema_template.limit(0), *batch_ranks]).join(first_seen, "id")
    ranks = graph.named(ranks.filter(col("month_start") >= col("debut")))
    return ranks.select("month_start", "page", "rank")


def _rank_months(graph: LinkGraph, months: list[date], iterations: int) -> DataFrame:
    cumulative_counts = {
        f"by_{index}": F.sum(when(col("month") <= month, col("count")))
        for index, month in enumerate(months)
    }
    configs = {f"rank_{name}": RankConfig(shares=name) for name in cumulative_counts}
    links = graph.shares(**cumulative_counts)
    ranks = PageRankRunner(graph, links).run(configs, iterations)
    links.release()
    month_to_rank = map_from_arrays(lit(months), array(*configs))
    return ranks.select("id", explode(month_to_rank).alias("month_start", "rank"))
