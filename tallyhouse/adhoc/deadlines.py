"""Run Spark actions with a timeout and cancel their jobs when it expires."""

from collections.abc import Callable
from concurrent.futures import Future, wait
from contextvars import ContextVar, copy_context
from threading import Thread
from time import monotonic
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from tallyhouse.sources.storage import materialize

Result = TypeVar("Result")

# How often cancellation is retried, and how long the caller waits for the action to exit.
_CANCEL_INTERVAL_SECONDS = 0.25
_GRACE_PERIOD_SECONDS = 5.0

_current_deadline: ContextVar[float] = ContextVar("deadline", default=float("inf"))


class DeadlineExceeded(TimeoutError):
    """Raised when an action times out and its jobs are cancelled."""


def run_with_timeout(
    spark: SparkSession, timeout: float | None, action: Callable[[], Result]
) -> Result:
    """Return the result of ``action``, or raise after ``timeout`` seconds. ``None`` sets no limit.

    The action runs in a thread with a unique job tag, so cancellation does not affect other jobs.
    An unresponsive action (e.g. one still in query planning) is left running in the background,
    and any jobs it submits later are also cancelled.
    """
    if timeout is None:
        return action()
    if timeout <= 0:
        raise ValueError("A deadline is a positive number of seconds.")
    sc = spark.sparkContext
    job_tag = f"deadline-{uuid4().hex}"
    future = Future()
    expires_at = monotonic() + timeout

    def run_action() -> None:
        try:
            _current_deadline.set(expires_at)
            sc.addJobTag(job_tag)
            sc.setInterruptOnCancel(True)
            future.set_result(action())
        except BaseException as error:
            future.set_exception(error)

    def cancel_jobs() -> None:
        # AQE submits jobs incrementally, so a single cancellation could land between two jobs.
        while not future.done():
            sc.cancelJobsWithTag(job_tag)
            wait([future], _CANCEL_INTERVAL_SECONDS)

    thread_target = inheritable_thread_target(spark)(run_action)
    Thread(target=copy_context().run, args=[thread_target], daemon=True).start()
    if wait([future], timeout).done:
        return future.result()
    Thread(target=cancel_jobs, daemon=True).start()
    wait([future], _GRACE_PERIOD_SECONDS)
    raise DeadlineExceeded(f"The query was cancelled after {timeout:g} seconds.")


def raise_if_deadline_exceeded() -> None:
    """Raise if the current deadline has passed, so that callers do not retry cancelled jobs."""
    if monotonic() > _current_deadline.get():
        raise DeadlineExceeded("The query was cancelled at its deadline.")


def materialize_with_timeout(df: DataFrame, timeout: float) -> DataFrame:
    """Materialize ``df`` within ``timeout`` seconds or raise. Keeps row order and column names."""
    renamed = df.toDF(*(f"column_{i}" for i in range(len(df.columns))))
    indexed = renamed.withColumn("row_order", monotonically_increasing_id())
    materialized = run_with_timeout(
        df.sparkSession, timeout, lambda: materialize(indexed)
    )
    return materialized.orderBy("row_order").drop("row_order").toDF(*df.columns)
