"""DataFrame iteration helpers that checkpoint to truncate lineage and survive executor loss."""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from linkloom.scratch import checkpoint, checkpoint_with_metrics

Step = Callable[[DataFrame], DataFrame]

STEPS_PER_CHECKPOINT = 5


def unroll(state: DataFrame, step: Step, iterations: int) -> DataFrame:
    """Chain steps into one plan. A step must use its input once, or the plan doubles each time."""
    for _ in range(iterations):
        state = step(state)
    return state


def checkpoint_block_sizes(iterations: int) -> list[int]:
    """Split `iterations` into block sizes of at most `STEPS_PER_CHECKPOINT`."""
    check_iterations(iterations)
    return [
        min(STEPS_PER_CHECKPOINT, remaining)
        for remaining in range(iterations, 0, -STEPS_PER_CHECKPOINT)
    ]


def iterate(state: DataFrame, step: Step, iterations: int) -> DataFrame:
    """Run `iterations` steps, checkpointing after each block, and return the final state."""
    for block_size in checkpoint_block_sizes(iterations):
        state = checkpoint(unroll(state, step, block_size))
    return state


def iterate_until_stable(
    state: DataFrame, step: Step, convergence_metric: Column
) -> DataFrame:
    """Run checkpointed blocks of steps until the aggregate `convergence_metric` stops changing."""
    prev_metrics, metrics = None, {}
    while metrics != prev_metrics:
        prev_metrics = metrics
        state, metrics = checkpoint_with_metrics(
            unroll(state, step, STEPS_PER_CHECKPOINT), value=convergence_metric
        )
    return state


def iterate_with_history(
    state: DataFrame, step: Step, iterations: int
) -> list[DataFrame]:
    """Run `iterations` steps and return the checkpointed state after each one."""
    check_iterations(iterations)
    states = []
    for _ in range(iterations):
        state = checkpoint(step(state))
        states.append(state)
    return states


def union_iterations(states: Iterable[DataFrame]) -> DataFrame:
    """Union successive states, adding a 1-based `iteration` column."""
    return union_all(
        state.withColumn("iteration", lit(iteration))
        for iteration, state in enumerate(states, start=1)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same columns, matching them by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def check_iterations(iterations: int) -> None:
    """Raise `ValueError` if `iterations` is less than 1."""
    if iterations < 1:
        raise ValueError(f"At least one iteration is needed, not {iterations}")
