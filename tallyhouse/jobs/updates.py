"""Incrementally update a stored database from the landed export or from staged changes.

A merge reads ``folder`` and publishes all its output atomically as one version of ``target``, so
an interrupted job is safe to rerun.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set

from tallyhouse.operators.merging import (
    UNCHANGED,
    apply_changes,
    merge_rows,
    with_actions,
)
from tallyhouse.plans import changes, histories
from tallyhouse.plans.publishing import Publication, publish_rows
from tallyhouse.plans.reports import QUARTERLY_KEY, Reports
from tallyhouse.sources.database import Database, open_database, write_table
from tallyhouse.sources.export_files import read_landed_records
from tallyhouse.sources.schema import (
    CUSTOMER,
    ORDER_DETAIL,
    PRODUCT,
    STAGED_ORDERS,
    WRITE_OPTIONS,
    Table,
)
from tallyhouse.sources.storage import materialize, output_folder, is_same_folder
from tallyhouse.sources.versions import Draft, unversioned_path

QUARTERLY_REPORT = "quarterly_sales"


def merge_export_products(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Upsert the export's products by name. Returns the merged table with each row's action."""
    db = open_database(spark, folder)
    target = output_folder(spark, target, folder)
    return _upsert_with_audit(
        db,
        PRODUCT,
        changes.product_changes(db, read_landed_records(spark, folder)),
        target,
    )


def merge_export_customers(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Upsert the export's customers by name. Returns the merged table with each row's action."""
    db = open_database(spark, folder)
    target = output_folder(spark, target, folder)
    return _upsert_with_audit(
        db,
        CUSTOMER,
        changes.customer_changes(db, read_landed_records(spark, folder)),
        target,
    )


def append_export_orders(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Append the export's order lines that are not yet stored, and return them.

    If ``target`` equals ``folder``, only the new lines are written. The job is idempotent in
    either case, because lines that were already appended are skipped on a rerun.
    """
    target = output_folder(spark, target)
    with Publication(spark, folder) as publication:
        db = Database.of(publication.base)
        new_lines_df = changes.new_order_lines(db, read_landed_records(spark, folder))
        if not is_same_folder(spark, folder, target):
            publish_rows(db.lines.unionByName(new_lines_df), target, ORDER_DETAIL)
        elif ORDER_DETAIL.name not in publication.base.tables:
            # Keep the table unversioned, because streaming jobs read its folder directly.
            writer = new_lines_df.write.options(**WRITE_OPTIONS[ORDER_DETAIL])
            writer.parquet(unversioned_path(folder, ORDER_DETAIL.name), mode="append")
        elif not new_lines_df.isEmpty():
            publication.append(ORDER_DETAIL, new_lines_df)
    return new_lines_df


def upsert_staged_orders(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Quarantine invalid staged lines and upsert the latest valid version of each ``order_id``.

    Returns the merged table with each row's action.
    """
    db = open_database(spark, folder)
    target = output_folder(spark, target, folder)
    validated_df = materialize(
        changes.validate_staged(db, STAGED_ORDERS, db[STAGED_ORDERS])
    )
    latest_df = changes.latest_versions(changes.accepted(validated_df))
    merged_df = materialize(merge_rows(db.lines, latest_df, ORDER_DETAIL.key))
    with Publication(spark, target) as publication:
        publication.write("refused_orders", changes.refused(validated_df))
        changes_df = merged_df.where(col("action") != UNCHANGED)
        publication.write(f"{ORDER_DETAIL.name}_changes", changes_df)
        publication.replace(db.with_tables({ORDER_DETAIL: merged_df}), [ORDER_DETAIL])
    return merged_df


def refresh_quarterly_sales(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Apply staged order lines to the quarterly report in ``target`` and return the changed rows.

    If the report does not exist, it is first built from the stored lines. After that, only affected
    customers are re-aggregated and only affected year partitions are overwritten.
    """
    db = open_database(spark, folder)
    with Draft(spark, output_folder(spark, target)) as draft:
        if QUARTERLY_REPORT not in draft.base.tables:
            draft.write_slices(
                QUARTERLY_REPORT, Reports(db).quarterly_customer_sales(), "Year"
            )
        report_df = draft.snapshot.read(QUARTERLY_REPORT)
        revisions_df = materialize(changes.quarterly_revisions(db, report_df))
        if affected_years := revisions_df.agg(collect_set("Year")).first()[0]:
            updated_df = apply_changes(report_df, revisions_df, QUARTERLY_KEY).dropna()
            draft.write_slices(QUARTERLY_REPORT, updated_df, "Year", affected_years)
    return revisions_df.select(
        *QUARTERLY_KEY, "OldTotal", col("Total").alias("NewTotal")
    )


def customer_history(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Apply staged customer changes, writing each version with its validity period (SCD Type 2)."""
    history_df = histories.customer_history(open_database(spark, folder))
    return write_table(history_df, output_folder(spark, target), "customer_history")


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Reconstruct each product's price history from the export, since a load does not retain it."""
    return histories.product_price_history(read_landed_records(spark, folder))


def _upsert_with_audit(
    db: Database, table: Table, changes_df: DataFrame, target: str
) -> DataFrame:
    """Write the changes to an audit table, then publish ``table`` with the changes applied."""
    with Publication(db.spark, target) as publication:
        changes_df = publication.write(f"{table.name}_changes", changes_df)
        merged_db = db.with_tables(
            {table: apply_changes(db[table], changes_df, table.key)}
        )
        publication.replace(merged_db, [table])
    return with_actions(publication.database[table], changes_df, table.key)
