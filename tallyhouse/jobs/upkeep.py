"""Database-wide maintenance jobs: refresh, repair, deduplicate and archive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tallyhouse.operators.merging import INSERTED, UNCHANGED, with_actions
from tallyhouse.operators.reshaping import union_all
from tallyhouse.plans import changes, retention, upkeep
from tallyhouse.plans.listings import all_rows, as_text, table_summaries
from tallyhouse.plans.normalize import normalize
from tallyhouse.plans.publishing import Publication, publish
from tallyhouse.plans.reports import write_reports
from tallyhouse.sources.database import (
    Database,
    empty_dataframe,
    open_database,
    write_table,
)
from tallyhouse.sources.export_files import read_landed_records, read_records
from tallyhouse.sources.schema import (
    CUSTOMER_MERGES,
    DIMENSIONS,
    ORDER_ARCHIVE,
    ORDER_DETAIL,
    STORED_TABLES,
    Table,
)
from tallyhouse.sources.storage import (
    TEXT_CODEC,
    materialize,
    output_folder,
    scratch_scope,
)


def load_export_incrementally(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    export_folder: str | None = None,
) -> DataFrame:
    """Merge an export into all six stored tables, preserving ids, and write them to ``target``.

    Reads the files in ``export_folder`` if given, otherwise the ``export_lines`` table. Nothing is
    published unless validation passes. Returns every written row as text, with its merge action.
    """
    db = open_database(spark, folder)
    target = output_folder(spark, target, folder)
    merged, changed = changes.merge_export(
        db, _read_export_records(spark, folder, export_folder)
    )
    published = publish(merged, target, references=changed)
    labelled = {t: with_actions(published[t], changed[t], t.key) for t in DIMENSIONS}
    # New lines have higher ids than all existing ones, so no join is needed to identify them.
    is_new = (
        col(ORDER_DETAIL.key) >= changed.lines.agg(F.min(ORDER_DETAIL.key)).scalar()
    )
    action = when(is_new, INSERTED).otherwise(UNCHANGED)
    labelled[ORDER_DETAIL] = published.lines.withColumn("action", action)
    return union_all(as_text(df, table, "action") for table, df in labelled.items())


def repair_database(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Copy the stored tables to ``target``, quarantining orphaned rows and their dependents.

    Each quarantined row is written in full, with its reason, to ``<table>_quarantine``. Returns
    the outcome of every row, read back from the output.
    """
    db = open_database(spark, folder)
    target = output_folder(spark, target, folder)
    with scratch_scope(spark), Publication(spark, target) as publication:
        quarantine = upkeep.write_repaired_tables(db, publication)
    repaired = publication.database

    def get_outcomes(table: Table) -> DataFrame:
        df = union_all(
            [repaired[table].withColumn("outcome", lit(upkeep.KEPT)), quarantine[table]]
        )
        id_columns = [
            lit(table.name).alias("table_name"),
            col(table.key).alias("row_id"),
        ]
        return df.select(*id_columns, "outcome", "broken_column")

    return union_all(map(get_outcomes, STORED_TABLES))


def review_reload(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    export_folder: str | None = None,
) -> DataFrame:
    """Write and return a diff of what a full export reload would add, drop, change and renumber.

    Reads the files in ``export_folder`` if given, otherwise the ``export_lines`` table.
    """
    target = output_folder(spark, target)
    with scratch_scope(spark):
        reloaded = normalize(_read_export_records(spark, folder, export_folder))
        reloaded.load(*STORED_TABLES)
        diff_df = upkeep.compare_loads(open_database(spark, folder), reloaded)
        return write_table(diff_df, target, "reload_review", compression=TEXT_CODEC)


def refresh_database_and_reports(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    export_folder: str | None = None,
) -> DataFrame:
    """Apply staged changes, merge the export, quarantine orphaned rows and build the reports.

    The six tables, the rejected and quarantined rows and the ten reports form one version of
    ``target``. Reads the export like ``load_export_incrementally``. Returns a summary per output.
    """
    db = open_database(spark, folder)
    target = output_folder(spark, target, folder)
    with scratch_scope(spark), Publication(spark, target, "refresh") as publication:
        updated, rejected = changes.apply_staged(db)
        for table, df in rejected.items():
            publication.write(f"{table.name}_refused", df)
        # Materialize both updated tables because the merge reads them several times.
        updated = db.with_tables(
            {table: materialize(updated[table]) for table in rejected}
        )
        merged, _ = changes.merge_export(
            updated, _read_export_records(spark, folder, export_folder)
        )
        quarantine = upkeep.write_repaired_tables(merged, publication)
        reports_df = write_reports(publication.database, publication)
    quarantine_counts = [
        df.agg(lit(table.name).alias("name"), count("*").alias("row_count"))
        for table, df in quarantine.items()
    ]
    summaries = {
        "table": table_summaries(publication.database).withColumnRenamed(
            "table_name", "name"
        ),
        "quarantine": union_all(quarantine_counts),
        "report": reports_df.withColumnRenamed("report", "name"),
    }
    summary_df = union_all(
        df.withColumn("kind", lit(kind)) for kind, df in summaries.items()
    )
    return summary_df.select(
        "kind", "name", "row_count", "max_id", "text_length", "control_total"
    )


def consolidate_customers(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Deduplicate customers and reassign their order lines to the surviving record.

    ``customer_merges`` in ``target`` maps each removed id to its survivor. Returns that mapping,
    the customers and the order lines as text.
    """
    db = open_database(spark, folder)
    target = output_folder(spark, target, folder)
    with scratch_scope(spark):
        tables = retention.merge_duplicate_customers(
            db, _read_existing_rows(db, CUSTOMER_MERGES)
        )
        return _publish_database_copy(db, tables, target)


def archive_old_orders(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    before: date = date(2022, 1, 1),
) -> DataFrame:
    """Archive order lines older than ``before`` and delete customers whose lines are all archived.

    Deleted customers remain in ``folder`` and in earlier versions of ``target``, so use a new
    target and retire the old folder. Returns customers, lines and ``order_archive`` as text.
    """
    db = open_database(spark, folder)
    target = output_folder(spark, target, folder)
    with scratch_scope(spark):
        tables = retention.archive_before(
            db, _read_existing_rows(db, ORDER_ARCHIVE), before
        )
        return _publish_database_copy(db, tables, target)


def _read_existing_rows(db: Database, table: Table) -> DataFrame:
    """Read ``table``, or return an empty DataFrame if no earlier run has written it."""
    return (
        db[table]
        if db.snapshot.holds(table.name)
        else empty_dataframe(db.spark, table.schema)
    )


def _publish_database_copy(
    db: Database, changed: dict[Table, DataFrame], target: str
) -> DataFrame:
    """Publish both changed and unchanged tables so that ``target`` can replace the database."""
    unchanged = [
        t for t in STORED_TABLES if t not in changed and db.snapshot.holds(t.name)
    ]
    return all_rows(
        publish(db.with_tables(changed), target, [*changed, *unchanged]), changed
    )


def _read_export_records(
    spark: SparkSession, folder: str, export_folder: str | None
) -> DataFrame:
    if export_folder:
        return read_records(spark, export_folder)
    return materialize(read_landed_records(spark, folder))
