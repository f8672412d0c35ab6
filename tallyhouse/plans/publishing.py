"""Publish stored tables as a new version using the write-audit-publish pattern.

Each table is computed once. Row and null counts are observed during the write, so those checks
need no extra scan. Primary and foreign keys are validated against the written files, reading one
column per check. Violations are raised before the commit, so readers never see invalid rows.

Each table's key range is also observed during the write. Appended keys outside the stored range,
such as those of new order lines, need no scan of existing rows. Otherwise, the uniqueness check
includes only the existing keys within the appended range.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from tallyhouse.operators.merging import INSERTED, differences
from tallyhouse.plans.integrity import IntegrityError, require_keys_and_references
from tallyhouse.session import run_concurrently
from tallyhouse.sources import buckets, name_index
from tallyhouse.sources.database import Database, empty_dataframe
from tallyhouse.sources.schema import (
    CUSTOMER,
    ORDER_DETAIL,
    PRODUCT,
    STORED_TABLES,
    WRITE_OPTIONS,
    Table,
)
from tallyhouse.sources.versions import Draft, ManifestEntry, Snapshot


class Publication(Draft):
    """A draft that validates the declared tables written to it.

    Existing buckets and the name index are rebuilt when their source tables are replaced.
    """

    @property
    def database(self) -> Database:
        """The tables as they will be published, read from the written files."""
        return Database.of(self.snapshot)

    def replace(
        self,
        db: Database,
        tables: Iterable[Table] = STORED_TABLES,
        references: Database | bool = False,
        generated_keys: bool = False,
    ) -> None:
        """Write ``tables`` from ``db``, raising on duplicate keys or nulls in required columns.

        ``references`` enables foreign key checks: ``True`` for all rows, or a database for only
        its rows. ``generated_keys`` marks the keys as row numbers, which skips the uniqueness
        check and its shuffle. All sources are opened before anything is written.
        """
        tables = list(tables)
        self.depend_on(db.snapshot)
        db.load(*tables)
        entries = run_concurrently(
            self.spark,
            lambda table: self._stage(table, db[table], generated_keys),
            tables,
        )
        for table, entry in zip(tables, entries):
            self.put(table.name, entry)
        staged_db = self.database
        child_db = staged_db if references is True else references or None
        require_keys_and_references(
            staged_db,
            [] if generated_keys else tables,
            tables if child_db else [],
            child_db,
        )
        self._keep_layouts(tables)

    def append(self, table: Table, rows: DataFrame, references: bool = False) -> None:
        """Append to a published table, raising on duplicate keys or nulls in required columns.

        Only ``rows`` are written. If ``references`` is set, their foreign keys are validated too.
        """
        current_db = self.database
        current_entry = self.snapshot.tables.get(table.name)
        if current_entry is None:
            raise ValueError(f"Publish {table.name} before appending to it.")
        new_entry = self._stage(table, rows)
        new_rows = rows_to_check = self.base.read_parts(new_entry.parts, table.schema)
        if current_entry.may_hold_keys(*new_entry.key_range):
            rows_to_check = new_rows.union(
                current_db[table].where(col(table.key).between(*new_entry.key_range))
            )
        key_check_db, child_db = (
            current_db.with_tables({table: df}) for df in (rows_to_check, new_rows)
        )
        require_keys_and_references(
            key_check_db, [table], [table] if references else [], child_db
        )
        self.put(table.name, current_entry.followed_by(new_entry))

    def _stage(
        self, table: Table, rows: DataFrame, generated_keys: bool = False
    ) -> ManifestEntry:
        part = self.new_part(table.name)
        observation = Observation()
        observed = rows.select(table.columns).observe(
            observation,
            count("*").alias("*"),
            zeroifnull(F.min(table.key)).alias("lowest key"),
            zeroifnull(F.max(table.key)).alias("highest key"),
            *(count(column).alias(column) for column in table.required),
        )
        observed.write.options(**WRITE_OPTIONS.get(table, {})).parquet(
            self.base.path(part)
        )
        metrics = observation.get
        null_counts = {
            column: metrics["*"] - metrics[column] for column in table.required
        }
        violations = [
            f"{table.name}.{column} has {n} nulls"
            for column, n in null_counts.items()
            if n
        ]
        if generated_keys and metrics["highest key"] != metrics["*"]:
            violations.append(
                f"{table.name}.{table.key} does not run from 1 to {metrics['*']}"
            )
        if violations:
            raise IntegrityError("; ".join(violations))
        key_range = [metrics["lowest key"], metrics["highest key"]]
        return ManifestEntry(
            table.schema.toDDL(), [part], metrics["*"], key_range=key_range
        )

    def _keep_layouts(self, replaced_tables: list[Table]) -> None:
        if buckets.bucket_count(self.base) and ORDER_DETAIL in replaced_tables:
            buckets.bucket_lines(self)
        elif buckets.bucket_count(self.base) and PRODUCT in replaced_tables:
            buckets.bucket_products(self)
        if name_index.is_indexed(self.base) and CUSTOMER in replaced_tables:
            name_index.build_name_index(self)


def publish(
    db: Database,
    folder: str,
    tables: Iterable[Table] = STORED_TABLES,
    label: str | None = None,
    references: Database | bool = False,
    generated_keys: bool = False,
    source: Snapshot | None = None,
) -> Database:
    """Replace ``tables`` in ``folder`` in a single version and return the published database.

    See ``Publication.replace`` for validation. ``source`` is the snapshot that the tables were
    computed from; see ``Draft.depend_on``.
    """
    with Publication(db.spark, folder, label) as publication:
        publication.depend_on(source)
        publication.replace(db, tables, references, generated_keys)
    return publication.database


def publish_rows(
    rows: DataFrame,
    folder: str,
    table: Table,
    generated_keys: bool = False,
    source: Snapshot | None = None,
) -> DataFrame:
    """Publish a single table with ``publish`` and read it back. Other tables are unchanged."""
    db = Database(rows.sparkSession, lambda _: rows)
    return publish(db, folder, [table], generated_keys=generated_keys, source=source)[
        table
    ]


def only(db: Database, tables: Iterable[Table]) -> Database:
    """Return a view of ``db`` in which every table not in ``tables`` is empty."""
    selected = set(tables)
    return Database(
        db.spark,
        lambda t: db[t] if t in selected else empty_dataframe(db.spark, t.schema),
    )


def changed_rows(old: Snapshot, new: Snapshot, table: Table) -> DataFrame:
    """Diff ``table`` between two snapshots of a folder, tagging changed rows with an ``action``.

    Keys are unique, so parts shared by both snapshots contain no changes and are skipped.
    A table missing from a snapshot is treated as empty.
    """
    old_parts, new_parts = (
        (
            set(snapshot.tables[table.name].parts)
            if table.name in snapshot.tables
            else set()
        )
        for snapshot in (old, new)
    )
    removed, added = (
        new.read_parts(p, table.schema)
        for p in (old_parts - new_parts, new_parts - old_parts)
    )
    if old_parts <= new_parts:
        return added.withColumn("action", lit(INSERTED))
    return differences(removed, added, table.key)
