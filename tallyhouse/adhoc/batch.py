"""Run a column of SQL queries as a batch. Rejected or failed queries do not stop the others.

Queries that differ only in their lookup keys run first, as one join per lookup group. Only the
driver can plan a query, so the remaining distinct queries are fetched one page at a time. Their
results are never collected to the driver. Adjacent queries run as a single union so that Spark can
reuse their common shuffles.

A query's status is committed only after its result is fully written, and references the output
directory (``part``) that holds it. Unreferenced rows are ignored, so interrupted runs can resume.

If a deadline is set, a union that exceeds it is cancelled. Any concurrent query could have caused
the timeout, so a query is marked as failed only if it also times out when retried in isolation.
"""

from dataclasses import dataclass, replace
from itertools import chain, islice
from uuid import uuid4

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    isnull,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.adhoc.console import QueryRejectedError, SqlConsole, summarize_error
from tallyhouse.adhoc.deadlines import (
    DeadlineExceeded,
    raise_if_deadline_exceeded,
    run_with_timeout,
)
from tallyhouse.adhoc.key_lookups import LookupGroup, find_lookup_groups
from tallyhouse.functions.sql_text import may_be_nondeterministic
from tallyhouse.operators.lookups import join_lookup, get_last_per_key
from tallyhouse.operators.reshaping import union_all
from tallyhouse.session import run_concurrently
from tallyhouse.sources.storage import make_folder, scratch_folder

# The product of these limits caps how many plans (and their broadcasts) the driver holds at once.
TEXTS_PER_JOB = 8
MAX_CONCURRENT_JOBS = 3
# A lookup group smaller than one page does not justify the job overhead of a join.
MIN_FAMILY_SIZE = TEXTS_PER_JOB * MAX_CONCURRENT_JOBS

_QUERY_ERRORS = (QueryRejectedError, PySparkException, Py4JJavaError)
_RESULT_SCHEMA = pa.schema(
    {
        "text_id": pa.string(),
        "part": pa.string(),
        "row_order": pa.int64(),
        "row_json": pa.string(),
    }
)
_STATUS_SCHEMA = pa.schema(
    {
        "text_id": pa.string(),
        "part": pa.string(),
        "column_count": pa.int64(),
        "message": pa.string(),
        "settled": pa.bool_(),
    }
)


@dataclass(frozen=True)
class BatchResult:
    """Output of ``run_batch``. The DataFrames join on ``text_id``, a hash of the SQL text."""

    outcomes: DataFrame
    """Each request with ``succeeded``, plus ``row_count`` and ``column_count`` or a ``message``."""
    rows: DataFrame
    """Each result row as ``row_json``. Sorting by ``row_order`` restores the query's order."""


@dataclass(frozen=True)
class _Attempt:
    text_id: str
    rows: DataFrame | None = None
    column_count: int | None = None
    message: str | None = None
    part: str | None = None
    settled: bool = True

    def failed(self, error: Exception) -> "_Attempt":
        """Return a failed attempt. Invalid queries are final; other errors may be transient."""
        is_permanent = isinstance(error, QueryRejectedError | AnalysisException)
        return _Attempt(
            self.text_id, message=summarize_error(error), settled=is_permanent
        )


def run_batch(
    console: SqlConsole,
    requests: DataFrame,
    output_dir: str | None = None,
    deadline: float | None = None,
) -> BatchResult:
    """Run each distinct query in the ``sql`` column of ``requests`` once, to completion.

    Outcomes are persisted in ``output_dir``, and queries with a final status from an earlier run
    are skipped. The directory must therefore be used for only one snapshot of the tables. Query ids
    depend on the SQL settings, and potentially nondeterministic queries get a new id on every run.
    ``deadline`` is the per-query timeout in seconds.
    """
    spark = console.spark
    output_dir = output_dir or scratch_folder(console.spark)
    results_path = f"{output_dir}/results"
    statuses_path = f"{output_dir}/statuses"
    run_salt = when(may_be_nondeterministic(col("sql")), uuid4().hex)
    cache_key = concat_ws("", lit(console.settings_digest()), "sql", run_salt)
    requests = requests.withColumn("text_id", sha2(cache_key, 256))
    queries = requests.select("text_id", "sql").fillna("").distinct()

    def get_pending_queries() -> DataFrame:
        final_statuses = _read(spark, statuses_path, _STATUS_SCHEMA).where("settled")
        return queries.join(final_statuses, "text_id", "left_anti")

    for group in find_lookup_groups(get_pending_queries(), MIN_FAMILY_SIZE):
        if (
            group_statuses := _run_lookup_group(console, group, results_path, deadline)
        ) is not None:
            group_statuses.write.parquet(statuses_path, mode="append")

    pending_queries = get_pending_queries().orderBy("sql").toLocalIterator()
    jobs = iter(lambda: list(islice(pending_queries, TEXTS_PER_JOB)), [])
    while page := list(islice(jobs, MAX_CONCURRENT_JOBS)):
        status_records = list(
            map(vars, _run_page(console, page, results_path, deadline))
        )
        page_statuses = spark.createDataFrame(
            pa.Table.from_pylist(status_records, _STATUS_SCHEMA)
        )
        page_statuses.coalesce(1).write.parquet(statuses_path, mode="append")

    status_log = _read(spark, statuses_path, _STATUS_SCHEMA).join(
        queries, "text_id", "left_semi"
    )
    statuses = get_last_per_key(status_log, ["text_id"], ["settled"])
    results = _read(spark, results_path, _RESULT_SCHEMA)
    join_keys = ["text_id", "part"]
    succeeded = isnull("message")
    summary = statuses.join(
        results.groupBy(join_keys).count(), join_keys, "left"
    ).select(
        "text_id",
        succeeded.alias("succeeded"),
        when(succeeded, zeroifnull("count")).alias("row_count"),
        "column_count",
        "message",
    )
    rows = join_lookup(results, statuses, join_keys, "left_semi").drop("part")
    return BatchResult(join_lookup(requests, summary, "text_id"), rows)


def _run_lookup_group(
    console: SqlConsole, group: LookupGroup, results_path: str, deadline: float | None
) -> DataFrame | None:
    """Write a lookup group's results as one part and return its statuses.

    Returns None to fall back to regular execution, where each query gets its own result or error.
    """

    def run() -> DataFrame | None:
        if (matches := group.look_up(console)) is None:
            return None
        part = uuid4().hex
        rows = matches.select("text_id", "row_order", _row_to_json(col("row")))
        rows.withColumn("part", lit(part)).write.parquet(f"{results_path}/{part}")
        return group.members.select(
            "text_id",
            lit(part).alias("part"),
            lit(len(matches.schema["row"].dataType)).cast("long").alias("column_count"),
            lit(None).cast("string").alias("message"),
            lit(True).alias("settled"),
        )

    try:
        return run_with_timeout(console.spark, deadline, run)
    except (*_QUERY_ERRORS, DeadlineExceeded):
        return None


def _run_page(
    console: SqlConsole,
    page: list[list[Row]],
    results_path: str,
    deadline: float | None,
) -> list[_Attempt]:
    """Run a page of jobs concurrently, then retry queries from timed-out jobs sequentially."""
    timed_out_queries = []

    def run_job(job: list[Row]) -> list[_Attempt]:
        def plan_and_execute() -> list[_Attempt]:
            return _execute_attempts(
                [_plan_query(console, *query) for query in job], results_path
            )

        return run_with_timeout(console.spark, deadline, plan_and_execute)

    def run_or_defer(job: list[Row]) -> list[_Attempt]:
        try:
            return run_job(job)
        except DeadlineExceeded:
            timed_out_queries.extend(job)
            return []

    def retry_in_isolation(query: Row) -> list[_Attempt]:
        try:
            return run_job([query])
        except DeadlineExceeded as error:
            return [_Attempt(query.text_id).failed(error)]

    completed = run_concurrently(console.spark, run_or_defer, page)
    return list(chain(*completed, *map(retry_in_isolation, timed_out_queries)))


def _read(spark: SparkSession, path: str, schema: pa.Schema) -> DataFrame:
    make_folder(spark, path)
    return spark.read.schema(from_arrow_schema(schema)).parquet(
        path, recursiveFileLookup=True
    )


def _row_to_json(row: Column) -> Column:
    return to_json(row, {"ignoreNullFields": "false"}).alias("row_json")


def _plan_query(console: SqlConsole, text_id: str, sql: str) -> _Attempt:
    try:
        result = console.query(sql)
        rows = result.select(
            lit(text_id).alias("text_id"),
            monotonically_increasing_id().alias("row_order"),
            _row_to_json(struct("*")),
        )
    except _QUERY_ERRORS as error:
        return _Attempt(text_id).failed(error)
    return _Attempt(text_id, rows, len(result.columns))


def _execute_attempts(attempts: list[_Attempt], results_path: str) -> list[_Attempt]:
    """Write all results as one part. If the union fails, retry each attempt individually."""
    results = [attempt.rows for attempt in attempts if attempt.rows is not None]
    if not results:
        return attempts
    part = uuid4().hex
    try:
        rows = union_all(results).hint("rebalance", "text_id")
        rows.withColumn("part", lit(part)).write.parquet(f"{results_path}/{part}")
    except _QUERY_ERRORS as error:
        raise_if_deadline_exceeded()
        if len(attempts) == 1:
            return [attempts[0].failed(error)]
        return [
            retry
            for attempt in attempts
            for retry in _execute_attempts([attempt], results_path)
        ]
    return [replace(attempt, rows=None, part=part) for attempt in attempts]
