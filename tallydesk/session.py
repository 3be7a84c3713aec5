"""Helpers for creating a Spark session and running independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial, wraps
from threading import Lock
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Performance tuning only; results do not depend on any session setting.
SETTINGS = {
    # Split skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join when the build-side partitions are small, to avoid sorting the facts.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Write timestamps as INT64, which is smaller and has statistics for predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Reuse generated code when the same plan runs for every file, batch or pass of a job.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Keep generated methods within the JVM's JIT compilation size limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Do not send the Python call site of every column to the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the Spark session. The master and resources come from ``spark-submit``."""
    builder = SparkSession.builder.appName("tallydesk")
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer prune it, so it runs no tasks."""
    return spark.createDataFrame([], schema).limit(0)


def once(method: Callable[..., Result]) -> Callable[..., Result]:
    """Memoize a method so it runs once per instance and arguments, even across threads."""

    @wraps(method)
    def wrapper(instance: Any, *args: Any) -> Result:
        cache = vars(instance).setdefault("_calls", {})
        lock, results = cache.setdefault((method, args), (Lock(), []))
        with lock:
            if not results:
                results.append(method(instance, *args))
        return results[0]

    return wrapper


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Result]) -> list[Result]:
    """Run independent ``tasks`` concurrently so that small jobs do not leave the cluster idle.

    Results are returned in task order. Exceptions propagate only after all tasks have finished.
    """
    with ThreadPoolExecutor() as pool:
        with_session = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, with_session(task)) for task in tasks
        ]
    return [future.result() for future in futures]


def parallel_map(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item using `run_concurrently`."""
    return run_concurrently(spark, *(partial(func, item) for item in items))
