"""SparkSession configuration and utilities."""

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import SparkSession

# These settings are tuned for the library's workload but are not required for correctness.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    # Iterative jobs accumulate checkpoints. Let Spark delete them once they are unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs run many small query plans; keep their generated code cached across iterations.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Streaming state holds every distinct link and quickly outgrows the default on-heap state store.
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Maps (session, config key) to the original value (keyed by None), then each active override.
_overrides: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_overrides_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which `settings` may override."""
    conf = SparkConf().setAppName("linkloom")
    conf.setAll(list({**RECOMMENDED_SETTINGS, **(settings or {})}.items()))
    if master:
        conf.setMaster(master)
    spark = SparkSession.builder.config(conf=conf).getOrCreate()
    spark.conf.set(
        STATE_STORE_SETTING,
        spark.conf.get(STATE_STORE_SETTING, ROCKSDB_STATE_STORE_PROVIDER),
    )
    return spark


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override runtime settings, restoring the previous values on exit.

    Contexts in different threads may overlap and exit in any order. The most recent active
    override takes precedence, and the original value is restored when the last context exits.
    """
    token = object()
    try:
        with _overrides_lock:
            for key, value in settings.items():
                values = _overrides.setdefault(
                    (spark, key), {None: spark.conf.get(key, None)}
                )
                values[token] = value
                spark.conf.set(key, value)
        yield
    finally:
        with _overrides_lock:
            for key in settings:
                _remove_override(spark, key, token)


def _remove_override(spark: SparkSession, key: str, token: object) -> None:
    values = _overrides.get((spark, key), {})
    if token not in values:
        return
    del values[token]
    effective_value = next(reversed(values.values()))
    if effective_value is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, effective_value)
    if len(values) == 1:
        del _overrides[spark, key]


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently in the caller's job group and return the results."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        with_job_group = inheritable_thread_target(spark)
        futures = [pool.submit(copy_context().run, with_job_group(job)) for job in jobs]
        return [future.result() for future in futures]
