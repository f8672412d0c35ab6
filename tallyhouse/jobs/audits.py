"""Data quality checks for the landed export, the stored tables and their staged changes."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import (
    export_audits,
    histories,
    integrity,
    name_matches,
    reference_ledger,
    table_audits,
)
from tallyhouse.sources.database import open_database, write_table
from tallyhouse.sources.export_files import read_landed_records, parse_records
from tallyhouse.sources.schema import EXPORT_LINES, STAGED_TABLES, STORED_TABLES
from tallyhouse.sources.storage import materialize, output_folder


def check_foreign_keys(
    spark: SparkSession, folder: str, ledger: str | None = None
) -> DataFrame:
    """Find orphaned foreign keys in the stored and staged tables.

    A ``ledger`` folder makes the check incremental: per-file state is saved there, and later runs
    read only new files. Processed files are rescanned only for ids deleted from a parent table.
    """
    db = open_database(spark, folder)
    tables = STORED_TABLES + STAGED_TABLES
    if ledger is None:
        return integrity.find_missing_parents(db, tables)
    return reference_ledger.missing_parents(
        db, tables, output_folder(spark, ledger, folder)
    )


def check_keys_and_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls and repeated keys in every column of the stored and staged tables."""
    db = open_database(spark, folder)
    return integrity.key_and_null_counts(db, STORED_TABLES + STAGED_TABLES)


def parse_export_items(spark: SparkSession, folder: str) -> DataFrame:
    """Explode the export's list fields into typed rows, with nulls for invalid values."""
    return export_audits.parse_all_items(read_landed_records(spark, folder))


def rejected_export_lines(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Quarantine export records that produce no customer row, with the rejection reason."""
    rejected_df = export_audits.rejected_records(
        read_landed_records(spark, folder, "line_text")
    )
    return write_table(
        rejected_df, output_folder(spark, target), "rejected_export_lines"
    )


def rejected_export_items(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Quarantine export purchases that produce no order line, with the rejection reason."""
    rejected_df = export_audits.rejected_purchases(
        materialize(read_landed_records(spark, folder))
    )
    return write_table(
        rejected_df, output_folder(spark, target), "rejected_export_items"
    )


def reconcile_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each export file's records and items against the rows a load produces."""
    lines_df = open_database(spark, folder)[EXPORT_LINES]
    return export_audits.reconcile_files(lines_df, materialize(parse_records(lines_df)))


def repricing_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the change in each product's sales caused by loading only its latest price."""
    return export_audits.repricing_effect(
        materialize(read_landed_records(spark, folder))
    )


def relocation_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Compare sales by customer country at order time and by current country, which reports use."""
    return histories.relocation_effect(open_database(spark, folder))


def suggest_name_matches(
    spark: SparkSession, folder: str, max_distance: int = 1
) -> DataFrame:
    """Fuzzy-match unknown export names to stored customers and products.

    Matching ignores ASCII case and allows an edit distance up to ``max_distance`` (0 or 1).
    """
    db = open_database(spark, folder)
    return name_matches.suggestions(
        db, read_landed_records(spark, folder), max_distance
    )


def country_region_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find countries that the export maps to multiple regions, and which takes precedence."""
    return export_audits.country_region_conflicts(read_landed_records(spark, folder))


def namesake_customers(spark: SparkSession, folder: str) -> DataFrame:
    """List customers with duplicate names, which loads and reports treat as one customer."""
    return table_audits.customers_with_duplicate_names(open_database(spark, folder))


def repeated_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate order lines and the amount by which they inflate sales."""
    return table_audits.duplicate_order_lines(open_database(spark, folder))


def reconcile_report_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Break down sales by missing dimension to explain why the reports' grand totals differ."""
    return table_audits.sales_by_missing_reference(open_database(spark, folder))


def late_order_entries(
    spark: SparkSession, folder: str, grace_days: int = 7
) -> DataFrame:
    """Find order lines that arrived more than ``grace_days`` late, restating past figures."""
    return table_audits.late_arriving_lines(open_database(spark, folder), grace_days)


def uncovered_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Find returns of more units than the customer had bought of that product."""
    return table_audits.returns_exceeding_purchases(open_database(spark, folder))


def unusual_quantities(
    spark: SparkSession, folder: str, min_lines: int = 20, factor: int = 50
) -> DataFrame:
    """Flag order lines whose quantity is an outlier for their product."""
    return table_audits.quantity_outliers(
        open_database(spark, folder), min_lines, factor
    )


def customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customer rows into buyers or households by matching names and addresses."""
    return table_audits.customer_identity_groups(open_database(spark, folder))
