"""Checkpoint and materialize intermediate results so they survive executor loss.

All data is written to the application's own directory under `spark.checkpoint.dir`.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from linkloom.sources.folders import locate

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Delete a job's shuffle files when it ends instead of waiting for driver garbage collection.
DROP_SHUFFLE_FILES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

# Table paths for each active `temporary_tables` scope, outermost first.
_temp_table_scopes: ContextVar[tuple[list[str], ...]] = ContextVar(
    "temporary_blocks", default=()
)


def scratch_root(spark: SparkSession) -> str:
    """Return the application's checkpoint directory. Only local mode may leave it unconfigured."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_dir and context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        context.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="linkloom-"))
    return context.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in shared storage without creating it."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage, preserving partitioning and order."""
    scratch_root(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint iteration state and compute aggregate metrics in the same job.

    The DataFrame is cached first so that the checkpoint records its actual size. It would
    otherwise inherit a size estimate, which a self-join squares on every iteration until
    arithmetic on the huge value stalls query planning.
    """
    rows.persist()
    try:
        observed, observation = _observe(rows, metrics)
        return checkpoint(observed), observation.get
    finally:
        rows.unpersist()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a Parquet table so later scans read only the data they need."""
    return _write(rows, _temp_table_scopes.get())


def materialize_result(rows: DataFrame) -> DataFrame:
    """Like `materialize`, but the table outlives the innermost `temporary_tables` scope."""
    return _write(rows, _temp_table_scopes.get()[:-1])


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and compute aggregate metrics in the same job."""
    observed, observation = _observe(rows, metrics)
    return materialize(observed), observation.get


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Track the tables that `materialize` creates in this scope and delete them on exit.

    Use it around work that writes its results elsewhere or ends with `materialize_result`.
    """
    table_dirs: list[str] = []
    token = _temp_table_scopes.set((*_temp_table_scopes.get(), table_dirs))
    try:
        yield
    finally:
        _temp_table_scopes.reset(token)
        for table_dir in table_dirs:
            fs, path = locate(spark, table_dir)
            fs.delete(path, True)


def keeping_only_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame function to materialize its result and delete intermediate tables."""

    @wraps(job)
    def wrapper(rows: DataFrame, *args: Any, **kwargs: Any) -> DataFrame:
        with temporary_tables(rows.sparkSession):
            return materialize_result(job(rows, *args, **kwargs))

    return wrapper


def _write(rows: DataFrame, blocks: tuple[list[str], ...]) -> DataFrame:
    spark = rows.sparkSession
    table_dir = scratch_folder(spark, "table")
    if blocks:
        blocks[-1].append(table_dir)
    rows.write.parquet(table_dir)
    return spark.read.schema(rows.schema).parquet(table_dir)


def _observe(
    rows: DataFrame, metrics: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    aliased_metrics = [metric.alias(name) for name, metric in metrics.items()]
    return rows.observe(observation, *aliased_metrics), observation
