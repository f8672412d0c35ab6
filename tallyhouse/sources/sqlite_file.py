"""Read the six stored tables from a SQLite file that uses their business names.

Spark ships no JDBC connector for SQLite. Each task instead opens the file read-only and fetches
one id range, so the file must be on a file system mounted on all executors.
"""

import sqlite3
from collections.abc import Iterator
from contextlib import closing
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import LongType

from tallyhouse.functions.money import PRICE_TYPE
from tallyhouse.sources.database import Database
from tallyhouse.sources.id_ranges import range_conditions
from tallyhouse.sources.schema import BUSINESS_NAMES, SchemaMismatch, Table

ROWS_PER_BATCH = 10_000

# Arrow types matching SQLite's storage types. All other types, including dates, are stored as text.
_ARROW_TYPES = {LongType(): pa.int64(), PRICE_TYPE: pa.float64()}


def open_sqlite_file(spark: SparkSession, path: str) -> Database:
    """Open the SQLite file at ``path`` as a database with the declared table schemas."""
    uri = f"{Path(path).resolve(strict=True).as_uri()}?mode=ro"
    return Database(spark, lambda table: _read(spark, uri, table))


def _read(spark: SparkSession, uri: str, table: Table) -> DataFrame:
    name, columns = BUSINESS_NAMES[table]
    select_sql = f"SELECT {', '.join(columns)} FROM {name}"
    arrow_types = [
        _ARROW_TYPES.get(data_type, pa.string()) for data_type in table.types.values()
    ]
    arrow_schema = pa.schema(zip(table.columns, arrow_types))

    def fetch_one(sql: str) -> tuple:
        with closing(sqlite3.connect(uri, uri=True)) as connection:
            return connection.execute(sql).fetchone()

    try:
        fetch_one(f"{select_sql} WHERE 1 = 0")
    except sqlite3.DatabaseError as error:
        raise SchemaMismatch(
            f"{table.name} cannot be read as {name}: {error}"
        ) from None
    num_partitions = spark.sparkContext.defaultParallelism
    conditions = range_conditions(fetch_one, name, columns[0], num_partitions)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(sqlite3.connect(uri, uri=True)) as connection:
            for index in (
                index for batch in batches for index in batch["id"].to_pylist()
            ):
                cursor = connection.execute(f"{select_sql} WHERE {conditions[index]}")
                while rows := cursor.fetchmany(ROWS_PER_BATCH):
                    yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    ranges_df = spark.range(len(conditions), numPartitions=len(conditions))
    return ranges_df.mapInArrow(read_partition, from_arrow_schema(arrow_schema)).select(
        table.typed_columns
    )
