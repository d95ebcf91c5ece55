"""Spark session setup and the settings that the jobs are tuned for."""

import warnings
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Settings that only take effect when a session is created.
_STATIC_SETTINGS = {
    "spark.ui.enabled": "false",
    # The jobs share most of their plans, and the default codegen cache is too small for even one.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map=_STATIC_SETTINGS | dict(settings or {})
    )
    return apply_tuning_defaults(
        (builder.master(master) if master else builder).getOrCreate()
    )


def apply_tuning_defaults(spark: SparkSession) -> SparkSession:
    """Apply performance settings that do not affect results, keeping any values already set."""
    cores = str(spark.sparkContext.defaultParallelism)
    defaults = {
        # Split skewed join partitions at run time, even if that adds a shuffle.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # By default, partition discovery launches one task per date directory.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": cores,
        # A task writing about a week of date partitions can keep one writer each and skip the sort.
        "spark.sql.maxConcurrentOutputFileWriters": "10",
    }
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    for name in ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled"):
        if spark.conf.get(name) != "true":
            warnings.warn(f"{name} is off, so each hot join key will land in one task")
    return spark


@contextmanager
def override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override performance settings that do not affect results."""
    with ExitStack() as stack:
        for name, value in settings.items():
            # If a concurrent override has already set this value, it is the one to restore it.
            if (previous_value := spark.conf.get(name)) != value:
                stack.callback(spark.conf.set, name, previous_value)
                spark.conf.set(name, value)
        yield


def run_concurrently[T, R](
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run independent Spark jobs concurrently in the caller's job group and scheduler pool."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
