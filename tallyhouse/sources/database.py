"""Access a database: a folder of versioned or plain (``<name>.parquet``) Parquet tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cached_property
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    lit,
    unix_micros,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tallyhouse.session import run_concurrently, warn_if_skew_handling_disabled
from tallyhouse.sources import schema
from tallyhouse.sources.buckets import BucketedLines, open_buckets
from tallyhouse.sources.name_index import open_index
from tallyhouse.sources.schema import STORED_TABLES, Table, require_schema
from tallyhouse.sources.versions import Draft, Snapshot, open_snapshot


class Database:
    """The declared tables as lazily loaded DataFrames.

    ``source`` loads each table, so the same plans run on a Parquet folder, on catalog tables
    (``lambda table: spark.table(table.name)``) or over JDBC. ``snapshot`` is set only when the
    tables exactly match those in a folder, and gives access to its buckets and index.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Callable[[Table], DataFrame],
        snapshot: Snapshot | None = None,
    ):
        warn_if_skew_handling_disabled(spark)
        self.spark, self.snapshot = spark, snapshot
        self._source = source
        self._loaded: dict[Table, DataFrame] = {}
        self._loading: dict[Table, Lock] = {}

    @classmethod
    def of(cls, snapshot: Snapshot, verify: bool = False) -> Database:
        """Create a database from a snapshot. See ``open_database``."""

        def read_table(table: Table) -> DataFrame:
            if verify:
                reader = snapshot.spark.read.option("mergeSchema", True)
                stored_df = reader.parquet(*snapshot.locations(table.name))
                require_schema(table, stored_df.schema)
            return snapshot.read(table.name, table.schema)

        return cls(snapshot.spark, read_table, snapshot)

    def __getitem__(self, table: Table) -> DataFrame:
        with self._loading.setdefault(table, Lock()):
            if table not in self._loaded:
                self._loaded[table] = self._source(table)
        return self._loaded[table]

    def load(self, *tables: Table) -> list[DataFrame]:
        """Eagerly load ``tables`` in parallel."""
        return run_concurrently(self.spark, self.__getitem__, tables)

    def with_tables(self, overrides: Mapping[Table, DataFrame]) -> Database:
        """Return a database with the given tables replaced and all others unchanged."""
        return Database(
            self.spark,
            lambda table: overrides[table] if table in overrides else self[table],
        )

    @cached_property
    def bucketed_lines(self) -> BucketedLines | None:
        return self.snapshot and open_buckets(self.snapshot)

    @cached_property
    def name_index(self) -> DataFrame | None:
        return self.snapshot and open_index(self.snapshot)

    @property
    def regions(self) -> DataFrame:
        return self[schema.REGION]

    @property
    def countries(self) -> DataFrame:
        return self[schema.COUNTRY]

    @property
    def customers(self) -> DataFrame:
        return self[schema.CUSTOMER]

    @property
    def categories(self) -> DataFrame:
        return self[schema.CATEGORY]

    @property
    def products(self) -> DataFrame:
        return self[schema.PRODUCT]

    @property
    def lines(self) -> DataFrame:
        return self[schema.ORDER_DETAIL]


def open_database(
    spark: SparkSession, folder: str, verify: bool = False, version: int | None = None
) -> Database:
    """Read the tables in ``folder`` at a single ``version``, using their declared schemas.

    Defaults to the current version. With ``verify``, all file footers are first validated against
    the declared schema, because Parquet would silently read a missing column as nulls.
    """
    return Database.of(open_snapshot(spark, folder, version), verify)


def write_table(
    df: DataFrame,
    folder: str,
    name: str,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> DataFrame:
    """Publish a derived table to ``folder`` and read it back. Other tables are unchanged."""
    with Draft(df.sparkSession, folder) as draft:
        return draft.write(name, df, partition_by, compression)


def file_identity() -> Column:
    """Build a ``file`` column from the source file's path, size and modification time."""
    path, size, mtime = (
        col(f"_metadata.file_{x}") for x in ("path", "size", "modification_time")
    )
    return concat_ws(" ", path, size, unix_micros(mtime)).alias("file")


def table_files(snapshot: Snapshot, *tables: Table) -> DataFrame:
    """List the ``path`` and ``file_identity`` of each file in ``tables`` without opening it."""
    paths = [path for table in tables for path in snapshot.locations(table.name)]
    files = snapshot.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    return files.select("path", file_identity())


def files_digest(files: DataFrame) -> str:
    """Return a hash of ``table_files`` that changes when a file is added, removed or rewritten."""
    return files.agg(F.hex(zeroifnull(bit_xor(xxhash64("file"))))).first()[0]


def database_digest(db: Database, tables: Iterable[Table] = STORED_TABLES) -> str:
    """Return the ``files_digest`` of ``tables`` in a folder-backed database."""
    return files_digest(table_files(db.snapshot, *tables))


def empty_dataframe(spark: SparkSession, table_schema: StructType) -> DataFrame:
    """Create an empty DataFrame without starting a Python worker."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in table_schema
    ]
    return spark.range(0).select(*null_columns).limit(0)
