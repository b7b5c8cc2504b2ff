"""PageRank convergence metrics and iteration until convergence."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_if, lag, lit, when

from linkloom.functions.numbers import is_finite
from linkloom.operators.graph import open_graph
from linkloom.operators.iteration import STEPS_PER_CHECKPOINT, Step, union_iterations
from linkloom.operators.local_links import (
    KEYS,
    PartitionedLinks,
    partition_normalised_links,
)
from linkloom.operators.walks import (
    DAMPING,
    INITIAL_RANK,
    ITERATIONS,
    RankConfig,
    PageRankRunner,
)
from linkloom.scratch import checkpoint, checkpoint_with_metrics

# Push deltas above this fraction of the residual allowed on any page, since small deltas add up.
_PUSH_THRESHOLD_RATIO = 0.25


class NotConvergedError(RuntimeError):
    """Raised when the ranks do not converge within the iteration limit."""


def convergence_trace(
    edges: DataFrame, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Return convergence metrics per `iteration`, to check whether the iteration count is enough.

    `rank_sum` is the total rank after the iteration, `dangling_rank` is the rank lost from pages
    with no out-links, and `total_change` and `max_change` summarise the absolute rank deltas.
    """
    with open_graph(edges) as graph:
        history = union_iterations(
            PageRankRunner(graph).trace({"rank": RankConfig(damping)}, iterations)
        )
    previous_rank = lag("rank", 1, INITIAL_RANK).over(
        Window.partitionBy("id").orderBy("iteration")
    )
    abs_delta = F.abs(F.col("rank") - F.col("before"))
    dangling_rank = when(F.col("out_degree") == 0, F.col("before")).otherwise(0.0)
    return (
        history.withColumn("before", previous_rank)
        .groupBy("iteration")
        .agg(
            F.sum("rank").alias("rank_sum"),
            F.sum(dangling_rank).alias("dangling_rank"),
            F.sum(abs_delta).alias("total_change"),
            F.max(abs_delta).alias("max_change"),
        )
    )


def rank_until_converged(
    edges: DataFrame,
    tolerance: float = 0.001,
    damping: float = DAMPING,
    *,
    start: DataFrame | None = None,
    max_iterations: int = 300,
) -> DataFrame:
    """Return `page`, `rank` and the `iterations` used, with each rank within `tolerance` of its limit.

    The tolerance is relative, and holds for every page. Pass earlier ranks as `start` to warm-start.
    Raises `NotConvergedError` if the ranks do not converge within `max_iterations`.

    Only the first step sends full ranks. Later steps send deltas, which accumulate as a residual
    (`pending`) until they exceed the push threshold, so converged pages add no shuffle traffic.

    Let M be the damped transition matrix, and let b be 1 - damping on every page. The limit
    is (1 + M + M^2 + ...) b, and the distance to it is (M + M^2 + ...) pending. As M is
    non-negative, a residual of at most tolerance * (b + Mb) / 2 on every page guarantees an error
    of at most tolerance * limit on every page.
    """
    if tolerance <= 0 or damping >= 1:
        raise ValueError(
            "Ranks settle only with a positive tolerance and a damping below 1"
        )
    initial_rank = lit(INITIAL_RANK)
    if start is not None:
        start = start.filter(is_finite(F.col("rank"))).select(
            "page", F.col("rank").alias("start")
        )
        initial_rank = coalesce("start", initial_rank)

    with open_graph(edges) as graph:
        links = partition_normalised_links(graph)
        state = _first_step(
            PageRankRunner(graph, links, start),
            RankConfig(damping, initial_rank),
            tolerance,
        )
        push_deltas = _delta_push_step(
            links, damping, _PUSH_THRESHOLD_RATIO * tolerance * (1 - damping) / 2
        )
        unconverged_count = count_if(F.abs("pending") > F.col("allowed"))
        block_size = STEPS_PER_CHECKPOINT
        for steps in range(1 + block_size, max_iterations + 1, block_size):
            state, metrics = checkpoint_with_metrics(
                push_deltas(state), unsettled=unconverged_count
            )
            if not metrics["unsettled"]:
                return graph.named(state).select(
                    "page", "rank", lit(steps).alias("iterations")
                )
    raise NotConvergedError(
        f"Ranks are not within {tolerance} after {max_iterations} steps"
    )


def _first_step(
    runner: PageRankRunner, config: RankConfig, tolerance: float
) -> DataFrame:
    """Run one step and return each page's `rank`, residual (`pending`) and `allowed` residual."""
    configs = {"rank": config, "floor": RankConfig(config.damping, 1 - config.damping)}
    initial_state = runner.start(configs)
    previous_ranks = initial_state.select(*KEYS, F.col("rank").alias("before"))
    state = runner.advance(initial_state, configs).join(
        previous_ranks.hint("shuffle_hash"), KEYS
    )
    residual = (F.col("rank") - F.col("before")).alias("pending")
    max_residual = (tolerance * F.col("floor") / 2).alias("allowed")
    return checkpoint(state.select(*KEYS, "rank", residual, max_residual))


def _delta_push_step(links: PartitionedLinks, damping: float, threshold: float) -> Step:
    """Build a block of steps that push deltas above `threshold` and leave the rest pending."""
    delta = F.col("change")
    should_push = F.abs(delta) > threshold
    unpushed = when(~should_push, delta)
    incoming_delta = F.sum(damping * delta * F.col("weight")).alias("change")
    steps = range(STEPS_PER_CHECKPOINT)
    gain_names = [f"gain_{n}" for n in steps]
    residual_names = [f"kept_{n}" for n in steps]
    residual_cols = [
        *(unpushed.alias(name) for name in residual_names[:-1]),
        delta.alias(residual_names[-1]),
    ]
    cols_per_step = [
        (delta.alias(name), residual_col)
        for name, residual_col in zip(gain_names, residual_cols)
    ]
    rank = _null_safe_sum("rank", *gain_names).alias("rank")
    residual = _null_safe_sum(unpushed, *residual_names).alias("pending")

    def push_deltas(state: DataFrame) -> DataFrame:
        deltas = state = state.withColumnRenamed("pending", "change")
        for step_cols in cols_per_step:
            # The next step and the totals both read this; a lazy checkpoint reuses the shuffle.
            deltas = links.gather(
                deltas.filter(should_push), incoming_delta
            ).checkpoint(eager=False)
            # `home` is constant within a partition, so sorting is faster with `id` as the first key.
            state = state.join(deltas.select(*KEYS, *step_cols), ["id", "home"], "left")
        return state.select(*KEYS, rank, residual, "allowed")

    return push_deltas


def _null_safe_sum(*cols: Column | str) -> Column:
    return sum(coalesce(col, lit(0.0)) for col in cols)
