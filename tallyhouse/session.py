"""Spark session configuration and concurrent job submission."""

import warnings
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

# Joins on order lines rely on adaptive query execution to handle customer or product skew.
SKEW_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed partitions even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions Spark only tracks average block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
}

SETTINGS = {
    **SKEW_SETTINGS,
    # Use a hash join to avoid sorting lines when every dimension partition is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The order gap stream keeps per-customer state that is too large for the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # A single load compiles more stages than fit in the default 100-entry cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The deployment sets master, memory and shuffle partitions."""
    builder = SparkSession.builder.appName("tallyhouse")
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def warn_if_skew_handling_disabled(spark: SparkSession) -> None:
    """Warn about any ``SKEW_SETTINGS`` that are unset or disabled in a cluster session."""
    if is_local_mode(spark):
        return
    if disabled := [
        key for key in SKEW_SETTINGS if spark.conf.get(key, None) in (None, "false")
    ]:
        warnings.warn(
            f"A hot key may end up in one task. Set {', '.join(disabled)}.",
            stacklevel=3,
        )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark action per item in parallel, so small jobs do not idle the cluster.

    Results are returned in input order. The first failure is raised after all actions finish.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
    return [future.result() for future in futures]
