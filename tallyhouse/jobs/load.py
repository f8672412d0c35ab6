"""Load an export into the six normalized tables, all at once or one table at a time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import listings
from tallyhouse.plans.normalize import build_order_lines, build_table, normalize
from tallyhouse.plans.publishing import publish, publish_rows
from tallyhouse.plans.reports import Reports
from tallyhouse.sources import schema
from tallyhouse.sources.database import Database, open_database, write_table
from tallyhouse.sources.export_files import (
    LIST_FIELDS,
    read_landed_records,
    read_lines,
    read_records,
)
from tallyhouse.sources.storage import materialize, output_folder, scratch_scope


def scan_export(spark: SparkSession, export_folder: str) -> DataFrame:
    """Parse export files into positional fields, with each record's file name and line number."""
    return read_records(spark, export_folder)


def land_export(
    spark: SparkSession, export_folder: str, target: str | None = None
) -> DataFrame:
    """Ingest raw export lines into the ``export_lines`` table for downstream jobs."""
    raw_lines_df = read_lines(spark, export_folder)
    return write_table(
        raw_lines_df, output_folder(spark, target), schema.EXPORT_LINES.name
    )


def normalize_export(
    spark: SparkSession, export_folder: str, target: str | None = None
) -> DataFrame:
    """Load export files into the six tables, validate them, and replace the previous load.

    The tables are published atomically, and only if all checks pass. Returns every written row
    as text.
    """
    return listings.all_rows(_load_export(spark, export_folder, target))


def export_to_top_country(
    spark: SparkSession, export_folder: str, target: str | None = None
) -> DataFrame:
    """Load export files, then report each region's top country by sales from the new tables."""
    return Reports(_load_export(spark, export_folder, target)).top_country_per_region()


def build_region(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Build and publish the region table from the landed export."""
    return _build_table(read_landed_records(spark, folder), schema.REGION, target)


def build_country(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Build and publish the country table from the landed export, with a region foreign key."""
    return _build_table(
        _read_records_without_lists(spark, folder), schema.COUNTRY, target
    )


def build_customer(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Build and publish the customer table from the landed export, one row per valid record."""
    return _build_table(
        _read_records_without_lists(spark, folder), schema.CUSTOMER, target
    )


def build_category(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Build and publish the category table, keeping the last description in the landed export."""
    return _build_table(read_landed_records(spark, folder), schema.CATEGORY, target)


def build_product(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Build and publish the product table, keeping the last valid price in the landed export."""
    return _build_table(read_landed_records(spark, folder), schema.PRODUCT, target)


def build_order_detail(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Build and publish the order lines from the landed export, assigning IDs in export order."""
    return _build_table(
        materialize(read_landed_records(spark, folder)), schema.ORDER_DETAIL, target
    )


def resume_dimension_load(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    tables: Sequence[str] = (
        schema.COUNTRY.name,
        schema.CUSTOMER.name,
        schema.PRODUCT.name,
    ),
) -> DataFrame:
    """Rebuild the selected dimension tables, each against its parent table stored in ``folder``.

    No rebuild reads another's output. ``target`` may equal ``folder`` only for a single table.
    Returns every written row as text.
    """
    selected_tables = [schema.get_stored_table(name) for name in dict.fromkeys(tables)]
    target = output_folder(
        spark, target, *([folder] if len(selected_tables) > 1 else [])
    )
    with scratch_scope(spark):
        source_db = open_database(spark, folder)
        records_df = materialize(read_landed_records(spark, folder))
        rebuilt_db = Database(
            spark, lambda table: build_table(table, records_df, source_db)
        )
        published_db = publish(
            rebuilt_db,
            target,
            selected_tables,
            generated_keys=True,
            source=source_db.snapshot,
        )
        return listings.all_rows(published_db, selected_tables)


def resume_order_load(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Rebuild the order lines against the customers and products stored in ``folder``.

    Only the order lines are replaced, so ``target`` may equal ``folder``.
    """
    db = open_database(spark, folder)
    lines_df = build_order_lines(
        read_landed_records(spark, folder), db.customers, db.products
    )
    target = output_folder(spark, target)
    return publish_rows(
        lines_df, target, schema.ORDER_DETAIL, generated_keys=True, source=db.snapshot
    )


def key_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Map each natural key in the five dimension tables to the surrogate key a load would use."""
    return listings.natural_keys(open_database(spark, folder))


def _load_export(
    spark: SparkSession, export_folder: str, target: str | None
) -> Database:
    target = output_folder(spark, target)
    with scratch_scope(spark):
        tables = normalize(read_records(spark, export_folder))
        return publish(tables, target, references=True, generated_keys=True)


def _read_records_without_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize the scalar fields that several tables need, so the raw text is scanned once."""
    return materialize(read_landed_records(spark, folder).drop(*LIST_FIELDS))


def _build_table(
    records_df: DataFrame, table: schema.Table, target: str | None
) -> DataFrame:
    folder = output_folder(records_df.sparkSession, target)
    return publish_rows(
        normalize(records_df)[table], folder, table, generated_keys=True
    )
