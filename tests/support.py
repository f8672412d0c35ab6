"""Helpers that write test input and compare results."""

import json
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from math import isclose
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources import schema

ALL_TABLES = (
    *schema.STORED_TABLES,
    *schema.STAGED_TABLES,
    schema.EXPORT_LINES,
    schema.SQL_REQUESTS,
    schema.SAVED_QUERIES,
)

# Disable partition coalescing and automatic broadcast joins so small inputs behave like large ones.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def arrow_table(data: Iterable[Sequence], spark_schema: StructType) -> pa.Table:
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in data]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def make_dataframe(
    spark: SparkSession, schema_ddl: str, data: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(data, StructType.fromDDL(schema_ddl)))


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write every declared table to ``folder`` as Parquet. Tables not passed in are empty."""
    folder.mkdir(exist_ok=True)
    for table in ALL_TABLES:
        data = arrow_table(tables.pop(table.name, []), table.schema)
        pq.write_table(data, folder / f"{table.name}.parquet")
    assert not tables, f"not declared: {list(tables)}"
    return str(folder)


def write_text_files(
    folder: Path, lines: Iterable[Sequence], line_ending: str = "\n"
) -> str:
    """Write rows in the ``export_lines`` schema to text files, one per file name."""
    folder.mkdir(exist_ok=True)
    for file_name, _, text in sorted(lines):
        with open(folder / file_name, "a", encoding="utf-8", newline="") as file:
            file.write(text + line_ending)
    return str(folder)


def make_export_lines(file_name: str, lines: Iterable[str]) -> list[tuple]:
    return [(file_name, line_no, text) for line_no, text in enumerate(lines, 1)]


def rows(result: DataFrame) -> list[tuple]:
    """Collect ``result`` as a list of tuples, preserving row order."""
    return list(zip(*(column.to_pylist() for column in result.toArrow().columns)))


def table_files(folder: str) -> dict[str, list[Path]]:
    """List each table's Parquet files in ``folder`` as an external reader would."""
    table_paths = {path.stem: [path] for path in Path(folder).glob("*.parquet")}
    for latest_manifest in sorted(Path(folder).glob("versions/*.json"))[-1:]:
        for name, entry in json.loads(latest_manifest.read_text())["tables"].items():
            table_paths[name] = [Path(folder, part) for part in entry["parts"]]

    def list_files(path: Path) -> list[Path]:
        return sorted(path.rglob("*.parquet")) if path.is_dir() else [path]

    return {
        name: sum(map(list_files, paths), []) for name, paths in table_paths.items()
    }


def sql_result(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB on the tables in ``folder`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name, files in table_files(folder).items():
            if name in sql.lower():
                connection.read_parquet(list(map(str, files))).create_view(name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def sql_rows(folder: str, sql: str) -> list[tuple]:
    return sql_result(folder, sql)[1]


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Compare rows as multisets. Floats get a small tolerance; other values must match exactly."""

    def sort_key(row: Sequence) -> list[str]:
        return [
            f"{value + 0.0:.9g}" if isinstance(value, float) else str(value)
            for value in row
        ]

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return isclose(left, right, rel_tol=1e-12)
        return left == right

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, folder: str, sql: str) -> None:
    columns, expected = sql_result(folder, sql)
    assert result.columns == columns
    assert_same_rows(rows(result), expected)


def plan(result: DataFrame) -> str:
    return result._jdf.queryExecution().executedPlan().toString()


def final_plan(result: DataFrame) -> str:
    """Execute ``result`` and return the final physical plan after adaptive query execution."""
    result.collect()
    return plan(result).split("== Initial Plan ==")[0]


def assert_scalable(result: DataFrame) -> None:
    """Assert that the plan has no Cartesian products, nested loop joins or Python UDFs."""
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|Python|InPandas|InArrow", plan(result)
    )


@contextmanager
def before_each_write(inspect: Callable[[DataFrame], None]) -> Iterator[None]:
    """Call ``inspect`` on the DataFrame before each Parquet write, including intermediate ones."""
    original_write = DataFrameWriter.parquet

    def inspect_and_write(writer, *args, **kwargs):
        inspect(writer._df)
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", inspect_and_write):
        yield


@contextmanager
def jobs_run(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs run in the block."""
    job_ids, tag = [], uuid4().hex
    spark.sparkContext.addJobTag(tag)
    try:
        yield job_ids
    finally:
        spark.sparkContext.removeJobTag(tag)
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids.extend(spark._jsc.sc().statusTracker().getJobIdsForTag(tag))


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
