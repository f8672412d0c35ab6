"""Jobs that publish, read, compare and roll back numbered database versions.

Every job reads the current snapshot of its ``folder`` and stays pinned to it for the whole run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit

from tallyhouse.functions.money import round_money
from tallyhouse.operators.reshaping import union_all
from tallyhouse.plans import changes
from tallyhouse.plans.listings import as_text
from tallyhouse.plans.publishing import Publication, changed_rows, publish
from tallyhouse.plans.sales import lines_with_amounts
from tallyhouse.sources import buckets, compaction, name_index, versions
from tallyhouse.sources.database import Database, database_digest, open_database
from tallyhouse.sources.schema import (
    CUSTOMER,
    ORDER_DETAIL,
    PRODUCT,
    STAGED_TABLES,
    STORED_TABLES,
    Table,
    get_stored_table,
)
from tallyhouse.sources.storage import output_folder, is_same_folder, scratch_scope
from tallyhouse.sources.versions import Draft, Snapshot, open_snapshot


def publish_database(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    label: str | None = None,
) -> DataFrame:
    """Publish the six tables as the next version of ``target`` and return the version summary.

    Duplicate keys or nulls abort the whole publish. Reruns are idempotent: skipped by default if
    the current version came from the same files, or, given a ``label``, if any version has it.
    """
    db = open_database(spark, folder, verify=True)
    target = output_folder(spark, target, folder)
    origin = f"copy of {database_digest(db)}"
    version = _find_published_version(spark, target, label, origin)
    version = version or publish(db, target, label=label or origin).snapshot.version
    return _describe_version(spark, target, version)


def publish_staged_changes(
    spark: SparkSession, folder: str, target: str, label: str | None = None
) -> DataFrame:
    """Apply the changes staged in ``folder`` to the database in ``target``, as its next version.

    ``target`` may equal ``folder``. Writes only customers, order lines and their rejected rows.
    Reruns behave as in ``publish_database``. Returns the version summary.
    """
    source_db = open_database(spark, folder)
    origin = f"changes of {database_digest(source_db, STAGED_TABLES)}"
    if version := _find_published_version(spark, target, label, origin):
        return _describe_version(spark, target, version)
    with scratch_scope(spark), Publication(
        spark, target, label or origin
    ) as publication:
        base_db = Database.of(publication.base).with_tables(
            {t: source_db[t] for t in STAGED_TABLES}
        )
        updated, rejected = changes.apply_staged(base_db)
        publication.replace(updated, rejected)
        for table, df in rejected.items():
            publication.write(f"{table.name}_refused", df)
    return _describe_version(spark, target, publication.snapshot.version)


def append_table(
    spark: SparkSession,
    folder: str,
    target: str,
    table: str = ORDER_DETAIL.name,
    label: str | None = None,
) -> DataFrame:
    """Append one table's rows from ``folder`` to the same table in ``target``, as a new version.

    Any null, duplicate key or foreign key violation rejects the whole batch. Reruns behave as in
    ``publish_database``. Returns the version summary.
    """
    source_db = open_database(spark, folder, verify=True)
    table_def = get_stored_table(table)
    origin = f"rows of {database_digest(source_db, [table_def])}"
    if version := _find_published_version(spark, target, label, origin):
        return _describe_version(spark, target, version)
    with Publication(spark, target, label or origin) as publication:
        publication.append(table_def, source_db[table_def], references=True)
    return _describe_version(spark, target, publication.snapshot.version)


def roll_back(
    spark: SparkSession, folder: str, version: int, label: str | None = None
) -> DataFrame:
    """Restore an earlier ``version`` as the next version and return the new version's summary.

    Requires only ``folder`` and copies no data. Reruns behave as in ``publish_database``.
    """
    origin = f"rollback to {version}"
    if published_version := _find_published_version(spark, folder, label, origin):
        return _describe_version(spark, folder, published_version)
    with Draft(spark, folder, label or origin) as draft:
        draft.restore(open_snapshot(spark, folder, version))
    return _describe_version(spark, folder, draft.snapshot.version)


def read_version(
    spark: SparkSession, folder: str, version: int, table: str = ORDER_DETAIL.name
) -> DataFrame:
    """Read a stored table as of an earlier ``version`` (time travel)."""
    return open_database(spark, folder, version=version)[get_stored_table(table)]


def list_versions(spark: SparkSession, folder: str) -> DataFrame:
    """List every table of every version, with its row count and data folders."""
    tables_df = versions.version_history(spark, folder).select(
        "*", explode("tables").alias("name", "entry")
    )
    return tables_df.select(
        "version",
        "label",
        "published_at",
        col("name").alias("table_name"),
        col("entry.rows").alias("row_count"),
        col("entry.parts").alias("folders"),
    ).orderBy(desc("version"), "table_name")


def version_changes(spark: SparkSession, folder: str, version: int) -> DataFrame:
    """List the rows that ``version`` inserted, updated and deleted, as text."""
    new = open_snapshot(spark, folder, version)
    old = (
        open_snapshot(spark, folder, version - 1)
        if version > 1
        else Snapshot(spark, folder)
    )
    changes_df = union_all(
        as_text(changed_rows(old, new, t), t, "action") for t in STORED_TABLES
    )
    return changes_df.select(lit(version).cast("bigint").alias("version"), "*")


def publish_database_versions(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Run a trial release in an empty ``target``: publish, apply staged changes, then roll back.

    A rerun resumes where the previous run stopped. Returns the changes in all three versions.
    """
    target, labels = output_folder(spark, target, folder), [
        "stored",
        "changed",
        "restored",
    ]
    current = open_snapshot(spark, target)
    if current.version and (current.version, current.label) not in enumerate(labels, 1):
        raise ValueError(f"{target} already holds other versions.")
    publish_database(spark, folder, target, labels[0])
    publish_staged_changes(spark, folder, target, labels[1])
    roll_back(spark, target, 1, labels[2])
    return union_all(version_changes(spark, target, version) for version in (1, 2, 3))


def compact_database(
    spark: SparkSession, folder: str, whole: bool = False
) -> DataFrame:
    """Compact the small parts left by appends in ``folder`` and summarize its latest version.

    Large older parts are untouched. With ``whole``, every table with appends is fully rewritten so
    that its buckets or index cover all rows. No version is published if nothing needs compaction.
    """
    with Draft(spark, folder, "compaction") as draft:
        compaction.compact_tables(draft, whole)
    return _describe_version(spark, folder, open_snapshot(spark, folder).version)


def unneeded_folders(spark: SparkSession, folder: str, keep: int = 10) -> DataFrame:
    """List the folders not referenced by the latest ``keep`` versions, for the caller to delete.

    Do not run this during a publish, because uncommitted parts are listed too. Streams started
    before a compaction need a new target once that compaction's input parts are deleted.
    """
    paths = versions.find_unreferenced_folders(spark, folder, keep)
    return spark.range(1).select(
        explode(lit(paths).cast("array<string>")).alias("path")
    )


def bucket_order_lines(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    count: int | None = None,
) -> DataFrame:
    """Store lines and products in ``count`` matching buckets so that report joins avoid a shuffle.

    ``target`` may equal ``folder``, and later versions preserve the bucketing. Returns the line
    count and total sales of each product sold, computed with the bucketed join.
    """
    with Publication(spark, output_folder(spark, target), "buckets") as publication:
        _import_tables(publication, folder, [PRODUCT, ORDER_DETAIL])
        buckets.bucket_lines(publication, count)
    sales = lines_with_amounts(publication.database).groupBy(PRODUCT.key)
    return sales.agg(
        F.count("*").alias("line_count"), round_money(F.sum("amount")).alias("total")
    )


def index_customer_names(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write and return a sorted index of full names so that customer lookups avoid a full scan.

    ``target`` may equal ``folder``, and later versions keep the index up to date.
    """
    with Publication(spark, output_folder(spark, target), "name index") as publication:
        _import_tables(publication, folder, [CUSTOMER])
        name_index.build_name_index(publication)
    return publication.database.name_index


def _import_tables(
    publication: Publication, folder: str, required: list[Table]
) -> None:
    """Import all six tables or, when publishing in place, only unversioned ``required`` tables."""
    db = open_database(publication.spark, folder)
    base = publication.base
    if is_same_folder(db.spark, folder, base.folder):
        publication.replace(
            db, [table for table in required if table.name not in base.tables]
        )
    else:
        publication.replace(db)


def _find_published_version(
    spark: SparkSession, target: str, label: str | None, origin: str
) -> int | None:
    """Return the version committed by an earlier run of the same publication, if any."""
    current = open_snapshot(spark, target)
    if current.label == (label or origin):
        return current.version
    if label is None or not current.version:
        return None
    matching_df = versions.version_history(spark, target).where(col("label") == label)
    return matching_df.agg(F.max("version")).first()[0]


def _describe_version(spark: SparkSession, folder: str, version: int) -> DataFrame:
    return list_versions(spark, folder).where(col("version") == version)
