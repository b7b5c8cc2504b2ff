"""Page and link history derived from repeated fetches.

A fetch has `fetch_id`, `page`, `outcome`, `links` and `fetched_at`, and may be delivered more than
once. A page's fetches are ordered by event time and then id, regardless of arrival order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    exp,
    explode_outer,
    lit,
    max_by,
    posexplode,
    size,
    struct,
    unix_micros,
    when,
)

from linkloom.functions.numbers import round_for_comparison
from linkloom.operators.ordering import with_position, with_previous
from linkloom.operators.rank_stats import filter_finite_ranks
from linkloom.operators.skew import HotKeys, find_hot_keys
from linkloom.scratch import checkpoint

FETCH_ORDER = ("fetched_at", "fetch_id")
OBSERVATION_SCHEMA = (
    "page STRING, fetch_id BIGINT, fetched_at TIMESTAMP, links ARRAY<STRING>"
)

_MICROS_PER_DAY = 86_400e6


def has_link_list() -> Column:
    """Return a predicate matching successful fetches with non-null `links`."""
    return (col("outcome") == "ok") & col("links").isNotNull()


def observations(fetches: DataFrame) -> DataFrame:
    """Return fetches that succeeded with a link list or found the page gone.

    `links` has no null elements, and is null for a gone page.
    """
    links = when(has_link_list(), array_compact("links"))
    usable_fetches = fetches.filter(has_link_list() | (col("outcome") == "gone"))
    return usable_fetches.select("page", "fetch_id", "fetched_at", links.alias("links"))


def latest_per_page(fetches: DataFrame) -> DataFrame:
    """Return the latest row for each page. Map-side aggregation avoids skew from hot pages."""
    value_cols = [name for name in fetches.columns if name != "page"]
    latest = max_by(struct(*value_cols), struct(*FETCH_ORDER))
    return fetches.groupBy("page").agg(latest.alias("last")).select("page", "last.*")


def find_gone_pages(fetches: DataFrame) -> DataFrame:
    """Return pages whose latest conclusive fetch was `gone`, with its time as `checked_at`.

    Any `ok` fetch shows that a page exists, even one without a link list.
    """
    conclusive_fetches = fetches.filter(col("outcome").isin("ok", "gone"))
    latest = latest_per_page(conclusive_fetches.select("page", *FETCH_ORDER, "outcome"))
    gone_pages = latest.filter(col("outcome") == "gone")
    return gone_pages.select("page", col("fetched_at").alias("checked_at"))


def newer_observations(stored: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return each page's latest observation, unless `stored` already has that fetch or a newer one.

    `stored` has the schema of `observations`, with a null `fetch_id` for rows of the original crawl.
    """
    order_key = struct(*FETCH_ORDER)
    applied = stored.filter(col("fetch_id").isNotNull()).select(
        "page", order_key.alias("applied")
    )
    latest = latest_per_page(observations(fetches)).join(applied, "page", "left")
    return latest.filter(col("applied").isNull() | (order_key > col("applied"))).drop(
        "applied"
    )


def find_hot_pages(observations_df: DataFrame) -> HotKeys:
    """Find pages that account for a large share of the observations, weighted by link count."""
    return find_hot_keys(observations_df.select("page", explode_outer("links")), "page")


def link_changes(observations_df: DataFrame) -> DataFrame:
    """Count the links `added` and `removed` by each observation since `previous_fetch_id`."""
    return _diff_observations(observations_df, find_hot_pages(observations_df)).select(
        "fetch_id",
        "page",
        "previous_fetch_id",
        size("added").cast("bigint").alias("added"),
        size("removed").cast("bigint").alias("removed"),
    )


def link_lifetimes(fetches: DataFrame) -> DataFrame:
    """Build an SCD Type 2 link history, with one row per `valid_from` to `valid_to` interval."""
    observations_df = observations(fetches)
    hot = find_hot_pages(observations_df)
    events = _diff_observations(observations_df, hot).select(
        "page",
        *FETCH_ORDER,
        size("added").alias("added"),
        posexplode(concat("added", "removed")).alias("index", "dst"),
    )
    # A link's events alternate, so the event after an addition is always its removal.
    newest_first = ["dst", *map(desc, FETCH_ORDER)]
    events = with_previous(
        events, "page", newest_first, struct("dst", "fetched_at"), "next", hot
    )
    return events.filter(col("index") < col("added")).select(
        col("fetch_id").alias("first_fetch_id"),
        "dst",
        col("page").alias("src"),
        col("fetched_at").alias("valid_from"),
        when(col("next.dst") == col("dst"), col("next.fetched_at")).alias("valid_to"),
    )


def recrawl_schedule(
    fetches: DataFrame,
    ranks: DataFrame,
    prior_days: float = 30,
    default_rank: float = 0.15,
) -> DataFrame:
    """Assign each observed page a `position` in the next crawl, by descending `priority`.

    A page's `changes` are assumed to occur at a constant daily `change_rate`, smoothed with a prior
    of one change in `prior_days`. `stale_chance` is the probability that its links have changed as
    of the latest fetch overall. Priority is that probability times the page's rank, or times
    `default_rank` if it has no finite rank.
    """
    observations_df = observations(fetches)
    fetched_micros = unix_micros("fetched_at")
    has_changes = size("added") + size("removed") > 0
    diffs_by_page = _diff_observations(
        observations_df, find_hot_pages(observations_df)
    ).groupBy("page")
    page_stats = diffs_by_page.agg(
        count_if(col("previous_fetch_id").isNotNull() & has_changes).alias("changes"),
        F.min(fetched_micros).alias("first"),
        F.max(fetched_micros).alias("last"),
    )

    as_of_micros = fetches.agg(F.max(fetched_micros)).first()[0] or 0
    observed_days = (col("last") - col("first")) / _MICROS_PER_DAY
    change_rate = (col("changes") + 1) / (observed_days + prior_days)
    stale_prob = 1 - exp(-change_rate * (as_of_micros - col("last")) / _MICROS_PER_DAY)
    scored = page_stats.join(filter_finite_ranks(ranks), "page", "left").select(
        "page",
        "changes",
        change_rate.alias("change_rate"),
        stale_prob.alias("stale_chance"),
        (stale_prob * coalesce("rank", lit(default_rank))).alias("priority"),
    )
    return with_position(
        checkpoint(scored), [round_for_comparison(col("priority")).desc(), "page"]
    )


def _diff_observations(observations_df: DataFrame, hot: HotKeys) -> DataFrame:
    """Deduplicate observations and list the targets `added` and `removed` since the previous one."""
    targets = coalesce(array_distinct("links"), array())
    deduplicated = observations_df.select(
        "page", *FETCH_ORDER, targets.alias("targets")
    ).distinct()
    snapshot = struct("fetch_id", "targets")
    lagged = with_previous(deduplicated, "page", FETCH_ORDER, snapshot, "before", hot)
    prev_targets = coalesce("before.targets", array())
    return lagged.select(
        "page",
        *FETCH_ORDER,
        col("before.fetch_id").alias("previous_fetch_id"),
        array_except("targets", prev_targets).alias("added"),
        array_except(prev_targets, "targets").alias("removed"),
    )
