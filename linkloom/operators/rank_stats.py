"""Top pages, percentiles and comparisons of rankings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    covar_pop,
    create_map,
    desc,
    explode,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from linkloom.functions.numbers import round_for_comparison, is_finite
from linkloom.operators.iteration import union_all
from linkloom.operators.ordering import top_rows, with_running_totals
from linkloom.operators.skew import skew_lookup_join
from linkloom.scratch import checkpoint

# Maximum error of approximate quantiles, as a fraction of the group size.
QUANTILE_ERROR = 0.0001


def filter_finite_ranks(ranks: DataFrame) -> DataFrame:
    """Keep the rows whose `rank` is finite."""
    return ranks.filter(is_finite(col("rank")))


def get_top_ranked(ranks: DataFrame, n: int) -> DataFrame:
    """Return the top `n` rows of freshly computed ranks with their `position`."""
    return top_rows(ranks, [round_for_comparison(col("rank")).desc(), "page"], n)


def rank_percentiles(ranks: DataFrame) -> DataFrame:
    """Return each page's `place`, `percentile` and `cumulative_share` of the total rank.

    Shares accumulate in descending rank order. Tied pages get equal values.
    """
    ranks = filter_finite_ranks(ranks)
    frequency = col("count")
    rank_mass = col("count") * col("rank")
    running_totals = with_running_totals(
        ranks.groupBy("rank").count(),
        [desc("rank")],
        pages_so_far=frequency,
        rank_so_far=rank_mass,
    )
    page_count, rank_sum = ranks.agg(count("*"), F.sum("rank")).first()
    higher_count = col("pages_so_far") - frequency
    return skew_lookup_join(ranks, running_totals, "rank").select(
        "page",
        (higher_count + 1).alias("place"),
        ((page_count - higher_count) / page_count).alias("percentile"),
        try_divide("rank_so_far", lit(rank_sum or 0.0)).alias("cumulative_share"),
    )


def rank_quantiles(
    ranks: DataFrame, group_col: str, per_mille: Sequence[int] = (500, 900, 990, 999)
) -> DataFrame:
    """Return `page_count` and the approximate `rank` quantile for each group and `per_mille`."""
    fractions = [quantile / 1000 for quantile in per_mille]
    grouped = filter_finite_ranks(ranks).groupBy(group_col)
    summary = grouped.agg(
        lit(list(per_mille)).alias("per_mille"),
        count("*").alias("page_count"),
        percentile_approx("rank", fractions, round(1 / QUANTILE_ERROR)).alias("rank"),
    )
    quantiles = summary.select(
        group_col, "page_count", inline(arrays_zip("per_mille", "rank"))
    )
    return quantiles.select(group_col, "per_mille", "page_count", "rank")


def rank_movers(old: DataFrame, new: DataFrame, n: int = 100) -> DataFrame:
    """Return the `n` pages with the largest relative rank change per direction, `up` and `down`."""
    old = (
        filter_finite_ranks(old)
        .filter(col("rank") > 0)
        .select("page", col("rank").alias("old_rank"))
    )
    changes = old.join(new.select("page", col("rank").alias("new_rank")), "page")
    changes = checkpoint(changes.withColumn("ratio", col("new_rank") / col("old_rank")))
    ratio = round_for_comparison(col("ratio"))
    directions = {"up": (ratio > 1, ratio.desc()), "down": (ratio < 1, ratio.asc())}
    return union_all(
        top_rows(changes.filter(condition), [sort_key, "page"], n).select(
            "page",
            lit(direction).alias("direction"),
            "position",
            "old_rank",
            "new_rank",
            "ratio",
        )
        for direction, (condition, sort_key) in directions.items()
    )


def rank_agreement(pages: DataFrame, baselines: Sequence[str]) -> DataFrame:
    """Return the `spearman` correlation of `rank` with each `baseline`, over `page_count` pages.

    Only pages with a finite baseline are included. The result is null if either side is constant.
    """
    values = array(*(col(name).cast("double") for name in baselines))
    baseline_map = map_from_arrays(lit(list(baselines)), values)
    pairs = pages.select(
        "page", "rank", explode(baseline_map).alias("baseline", "other")
    )
    sides = create_map(lit("x"), round_for_comparison(col("rank")), lit("y"), "other")
    series = pairs.filter(is_finite(col("other"))).select(
        "page", "baseline", explode(sides).alias("side", "value")
    )
    pivot_cols = [
        F.max(when(col("side") == side, col("place"))).alias(side) for side in "xy"
    ]
    paired_ranks = (
        _compute_fractional_ranks(series).groupBy("baseline", "page").agg(*pivot_cols)
    )
    results = array(*map(_correlation, baselines))
    return paired_ranks.agg(results.alias("results")).select(inline("results"))


def _compute_fractional_ranks(series: DataFrame) -> DataFrame:
    """Rank each value within its baseline and side as `place`, giving ties their average rank.

    All series share one sort. This offsets each by a constant, which does not affect correlation.
    """
    keyed = checkpoint(
        series.select("page", struct("baseline", "side", "value").alias("level"))
    )
    running_totals = with_running_totals(
        keyed.groupBy("level").count(), ["level"], last=col("count")
    )
    average_rank = (col("last") - (col("count") - 1) / 2).alias("place")
    return skew_lookup_join(keyed, running_totals, "level").select(
        "page", "level.baseline", "level.side", average_rank
    )


def _correlation(baseline: str) -> Column:
    x, y = (when(col("baseline") == baseline, col(side)) for side in "xy")
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    correlation = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return struct(
        lit(baseline).alias("baseline"),
        count(x).alias("page_count"),
        when(has_variance, correlation).alias("spearman"),
    )
