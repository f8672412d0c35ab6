"""Checks for the unique key, not-null and foreign key constraints that Parquet cannot enforce."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    zeroifnull,
)

from tallyhouse.operators.bitmaps import count_distinct_in_word, bitmap_word_index
from tallyhouse.operators.lookups import join_lookup
from tallyhouse.operators.reshaping import union_all
from tallyhouse.sources.database import Database
from tallyhouse.sources.schema import STORED_TABLES, Table


class IntegrityError(ValueError):
    """Raised when tables about to be published violate a constraint."""


def find_missing_parents(
    db: Database, tables: Iterable[Table], child_db: Database | None = None
) -> DataFrame:
    """Return each foreign key value in ``tables`` that has no parent row, with its row count.

    Child tables are read from ``child_db`` if provided, otherwise from ``db``.
    """
    return union_all(
        _find_orphans((child_db or db)[child], db, child, parent)
        for child in tables
        for parent in child.parents
    )


def key_and_null_counts(db: Database, tables: Iterable[Table]) -> DataFrame:
    """Count nulls in each column of ``tables``, and duplicates in each primary key."""
    counts = union_all(_column_counts(db[table], table) for table in tables)
    metrics = ("row_count", "null_rows", "repeated_keys", "surplus_rows")
    totals = (zeroifnull(F.sum(metric)).alias(metric) for metric in metrics)
    return counts.groupBy("table_name", "column_name").agg(*totals)


def require_keys_and_references(
    db: Database,
    keyed_tables: Iterable[Table] = STORED_TABLES,
    child_tables: Iterable[Table] = STORED_TABLES,
    child_db: Database | None = None,
) -> None:
    """Raise if ``keyed_tables`` have duplicate keys or ``child_tables`` have orphaned rows.

    See ``find_missing_parents`` for ``child_db``. Both checks run as one job.
    """
    checks = [_count_duplicate_rows(db[table], table) for table in keyed_tables]
    if child_tables := [table for table in child_tables if table.parents]:
        orphans = find_missing_parents(db, child_tables, child_db).groupBy(
            "child_table", "child_column"
        )
        checks.append(orphans.agg(F.sum("orphan_rows"), lit("orphans")))
    if not checks:
        return
    # Safe to collect: there are at most two result rows per declared column.
    violations = union_all(
        df.toDF("table", "column", "n", "flaw") for df in checks
    ).where("n > 0")
    messages = [
        f"{table}.{column} has {n} {issue}"
        for table, column, n, issue in violations.collect()
    ]
    if messages:
        raise IntegrityError("; ".join(sorted(messages)))


def _count_duplicates_per_word(df: DataFrame, table: Table) -> DataFrame:
    """Count duplicates per bitmap word. Packing keys as bits cuts the shuffle 64x for dense ids."""
    key = col(table.key)
    duplicate_count = (count(key) - count_distinct_in_word(key)).alias("surplus")
    return df.groupBy(bitmap_word_index(key).alias("word")).agg(duplicate_count)


def _count_duplicate_rows(df: DataFrame, table: Table) -> DataFrame:
    counts = _count_duplicates_per_word(df, table)
    return counts.agg(
        lit(table.name), lit(table.key), F.sum("surplus"), lit("repeated keys")
    )


def _find_orphans(
    df: DataFrame, db: Database, child: Table, parent: Table
) -> DataFrame:
    """Find foreign keys missing from ``parent``, aggregating before the anti join to avoid skew."""
    key_counts = df.where(col(parent.key).isNotNull()).groupBy(parent.key).count()
    return key_counts.join(db[parent], parent.key, "left_anti").select(
        lit(child.name).alias("child_table"),
        lit(parent.key).alias("child_column"),
        col(parent.key).alias("missing_id"),
        col("count").alias("orphan_rows"),
    )


def _find_duplicate_keys(df: DataFrame, table: Table) -> DataFrame:
    """Return each duplicate key and its ``count``, checking only bitmap words with duplicates."""
    candidate_words = _count_duplicates_per_word(df, table).where("surplus > 0")
    keys = df.select(table.key, bitmap_word_index(col(table.key)).alias("word"))
    key_counts = (
        join_lookup(keys, candidate_words, "word", "left_semi")
        .groupBy(table.key)
        .count()
    )
    return key_counts.where(col("count") > 1)


def _column_counts(df: DataFrame, table: Table) -> DataFrame:
    """Return one row of null counts per column, plus one row of duplicate counts for the key."""
    column_stats = [
        struct(
            lit(column).alias("column_name"),
            count("*").alias("row_count"),
            count_if(isnull(column)).alias("null_rows"),
        )
        for column in table.columns
    ]
    null_counts = df.agg(array(*column_stats).alias("counts")).select(inline("counts"))
    duplicate_counts = _find_duplicate_keys(df, table).agg(
        lit(table.key).alias("column_name"),
        count("*").alias("repeated_keys"),
        F.sum(col("count") - 1).alias("surplus_rows"),
    )
    return union_all([null_counts, duplicate_counts]).withColumn(
        "table_name", lit(table.name)
    )
