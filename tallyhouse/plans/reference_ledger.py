"""Validate foreign keys incrementally, skipping data that has already been checked.

For each foreign key and each child table file, the ledger records the parent state that the file
was validated against and the orphans found. It also stores the parent's ids. The work done by
the next check depends on what has changed:

- New or rewritten files are scanned, and the orphans of deleted files are dropped from the ledger.
- If parent ids were only added, existing orphans may be resolved but no new ones can appear. The
  recorded orphans are rechecked without scanning any previously checked files.
- If parent ids were deleted, previously checked files are searched for only those ids. The filter
  is pushed down so statistics and Bloom filters skip row groups, and only matches are shuffled.

Ledger updates are committed as a single version, so an interrupted check leaves it unchanged.
"""

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit

from tallyhouse.operators.reshaping import union_all
from tallyhouse.session import run_concurrently
from tallyhouse.sources.database import (
    Database,
    file_identity,
    files_digest,
    table_files,
)
from tallyhouse.sources.schema import Table
from tallyhouse.sources.storage import glob_literal, materialize
from tallyhouse.sources.versions import Draft

MAX_IDS_IN_FILTER = 1_000


@dataclass(frozen=True)
class _ParentSnapshot:
    state: str
    """The digest of the parent table's current files."""
    earlier: str | None = None
    """The digest from the previous check, if it differs from the current one."""
    lost: DataFrame | None = None
    """The ids deleted since the previous check, if any, in column ``missing_id``."""


def missing_parents(
    db: Database, tables: Iterable[Table], ledger_folder: str
) -> DataFrame:
    """Find orphans in stored tables incrementally, keeping state in ``ledger_folder``.

    This is the incremental counterpart of ``integrity.find_missing_parents``.
    """
    foreign_keys = [(child, parent) for child in tables for parent in child.parents]
    parents = list(dict.fromkeys(parent for _, parent in foreign_keys))
    with Draft(db.spark, ledger_folder) as draft:
        snapshots = run_concurrently(
            db.spark, lambda table: _snapshot_parent_ids(db, table, draft), parents
        )
        snapshot_by_parent = dict(zip(parents, snapshots))
        orphan_counts = run_concurrently(
            db.spark,
            lambda pair: _check_foreign_key(
                db, *pair, snapshot_by_parent[pair[1]], draft
            ),
            foreign_keys,
        )
    return union_all(orphan_counts)


def _snapshot_parent_ids(db: Database, parent: Table, draft: Draft) -> _ParentSnapshot:
    name = f"{parent.name}_ids"
    digest = files_digest(table_files(db.snapshot, parent))
    previous_digest = (
        draft.base.tables[name].facts["state"] if name in draft.base.tables else None
    )
    if previous_digest == digest:
        return _ParentSnapshot(digest)
    ids = draft.write(name, db[parent].select(parent.key))
    draft.amend(name, lambda entry: replace(entry, facts={"state": digest}))
    if previous_digest is None:
        return _ParentSnapshot(digest)
    deleted_ids = draft.base.read(name).dropna().join(ids, parent.key, "left_anti")
    missing_ids = materialize(deleted_ids.toDF("missing_id"))
    return _ParentSnapshot(
        digest, previous_digest, None if missing_ids.isEmpty() else missing_ids
    )


def _check_foreign_key(
    db: Database, child: Table, parent: Table, snapshot: _ParentSnapshot, draft: Draft
) -> DataFrame:
    name = f"{child.name}_{parent.key}"
    files = table_files(db.snapshot, child)
    digests = {"child": files_digest(files), "parent": snapshot.state}
    if name not in draft.base.tables:
        ledger_entries = draft.write(
            name, _build_ledger_entries(db, db[child], files, parent, snapshot)
        )
    elif draft.base.tables[name].facts != digests:
        valid_entries = draft.base.read(name).where(
            col("parent_state").isin(snapshot.state, snapshot.earlier)
        )
        ledger_entries = draft.write(
            name,
            _update_ledger_entries(db, valid_entries, files, child, parent, snapshot),
        )
    else:
        return _sum_orphan_rows(draft.base.read(name), child, parent)
    draft.amend(name, lambda entry: replace(entry, facts=digests))
    return _sum_orphan_rows(ledger_entries, child, parent)


def _update_ledger_entries(
    db: Database,
    valid_entries: DataFrame,
    files: DataFrame,
    child: Table,
    parent: Table,
    snapshot: _ParentSnapshot,
) -> DataFrame:
    """Refresh the entries, collecting only the unchecked file paths Spark needs for its scan."""
    unchecked_files = files.join(
        valid_entries.where(isnull("missing_id")), "file", "left_anti"
    )
    paths = [row.path for row in unchecked_files.select("path").collect()]
    retained_entries = _filter_orphans(
        valid_entries.join(files, "file", "left_semi"), db, parent
    )
    if snapshot.lost is not None:
        checked_files = valid_entries.where(
            isnull("missing_id") & (valid_entries.parent_state == snapshot.earlier)
        )
        new_orphans = _count_references_to(snapshot.lost, db[child], parent)
        retained_entries = union_all(
            [retained_entries, new_orphans.join(checked_files, "file", "left_semi")]
        )
    updated_entries = retained_entries.withColumn("parent_state", lit(snapshot.state))
    if not paths:
        return updated_entries
    rows = db.spark.read.schema(child.schema).parquet(*map(glob_literal, paths))
    return updated_entries.unionByName(
        _build_ledger_entries(db, rows, unchecked_files, parent, snapshot)
    )


def _build_ledger_entries(
    db: Database,
    rows: DataFrame,
    files: DataFrame,
    parent: Table,
    snapshot: _ParentSnapshot,
) -> DataFrame:
    """Build one marker row per checked file, plus one row per file and missing parent id."""
    orphans = _filter_orphans(_count_references(rows, parent), db, parent)
    return union_all([orphans, files.select("file")]).withColumn(
        "parent_state", lit(snapshot.state)
    )


def _count_references(rows: DataFrame, parent: Table) -> DataFrame:
    """Count references per file and id, so a hot key reaches the join as one row per file."""
    references = rows.select(
        file_identity(), col(parent.key).alias("missing_id")
    ).dropna()
    return references.groupBy("file", "missing_id").agg(count("*").alias("orphan_rows"))


def _count_references_to(ids: DataFrame, rows: DataFrame, parent: Table) -> DataFrame:
    candidates = rows.where(_id_pushdown_filter(col(parent.key), ids))
    return _count_references(candidates, parent).join(ids, "missing_id", "left_semi")


def _id_pushdown_filter(key: Column, ids: DataFrame) -> Column:
    """Build a pushdown predicate: an IN list for a few ``ids``, otherwise their min/max range."""
    id_values = [row.missing_id for row in ids.take(MAX_IDS_IN_FILTER + 1)]
    if len(id_values) <= MAX_IDS_IN_FILTER:
        return key.isin(id_values)
    return key.between(*ids.agg(F.min("missing_id"), F.max("missing_id")).first())


def _filter_orphans(
    ledger_entries: DataFrame, db: Database, parent: Table
) -> DataFrame:
    return ledger_entries.join(
        db[parent].select(parent.key).toDF("missing_id"), "missing_id", "left_anti"
    )


def _sum_orphan_rows(
    ledger_entries: DataFrame, child: Table, parent: Table
) -> DataFrame:
    label_columns = [
        lit(child.name).alias("child_table"),
        lit(parent.key).alias("child_column"),
    ]
    orphans = (
        ledger_entries.dropna()
        .groupBy("missing_id")
        .agg(F.sum("orphan_rows").alias("orphan_rows"))
    )
    return orphans.select(*label_columns, "missing_id", "orphan_rows")
