"""Versioned Parquet tables with atomic multi-table commits.

Data is always written to a new folder, a *part*, which is invisible to readers until committed.
Each version is a small manifest listing the parts of every table, and creating that manifest is
the commit::

    versions/0000000007.json
    tables/order_detail/<write id>/part-*.parquet

An interrupted write therefore leaves the latest version intact, readers get snapshot isolation,
and versions share unchanged parts. A table that is not in the manifest is read from
``<name>.parquet``, so a folder of unversioned tables is version 0.

Writers use optimistic concurrency control: a commit is rejected if another writer has changed a
table that it writes or reads. Concurrent writes are therefore serializable.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, datetime
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallyhouse.sources.storage import (
    create_once,
    glob_names,
    exists,
    list_names,
    resolve_path,
    read_text,
    is_same_folder,
)

_MANIFEST_PATTERN = re.compile(r"\d{10}\.json")
_SLICE = "slice"


class VersionConflict(ValueError):
    """Raised when a concurrent commit changed a table that this draft reads or writes."""


@dataclass(frozen=True)
class ManifestEntry:
    """Metadata for one table in one version. All paths are relative to the database root."""

    schema: str
    parts: Sequence[str]
    rows: int | None = None
    """The row count, if it was collected during the write."""
    facts: Mapping[str, int | str] = field(default_factory=dict)
    """Table properties readers can rely on, such as a bucket count. Cleared on table overwrite."""
    aids: Mapping[str, str] = field(default_factory=dict)
    """Paths of auxiliary data derived from the table, such as an index. Also cleared on overwrite."""
    key_range: Sequence[int] | None = None
    """Lower and upper key bounds, if they were collected during the write."""
    rewrites: Sequence[Mapping[str, Sequence[str]]] = field(default_factory=list)
    """Rewrite history, oldest first: ``old`` parts replaced by ``new`` parts with the same rows."""

    def may_hold_keys(self, min_key: int, max_key: int) -> bool:
        return not self.key_range or (
            min_key <= self.key_range[1] and max_key >= self.key_range[0]
        )

    def followed_by(self, appended: ManifestEntry) -> ManifestEntry:
        """Return a copy extended with the parts of ``appended``, which must have row and key stats."""
        bounds = self.key_range and sorted([*self.key_range, *appended.key_range])
        return replace(
            self,
            parts=[*self.parts, *appended.parts],
            rows=None if self.rows is None else self.rows + appended.rows,
            key_range=bounds and [bounds[0], bounds[-1]],
        )

    def rewritten(self, old: Sequence[str], new: Sequence[str]) -> ManifestEntry:
        """Return a copy with the ``old`` parts replaced by ``new`` parts containing the same rows."""
        parts = [*(part for part in self.parts if part not in old), *new]
        rewrite = {"old": list(old), "new": list(new)}
        return replace(self, parts=parts, rewrites=[*self.rewrites, rewrite])

    def parts_continuing(self, processed_parts: Collection[str]) -> set[str]:
        """Return parts covering each row exactly once, reverting rewrites of ``processed_parts``."""
        affected_parts = set(processed_parts)
        parts = set(self.parts)
        rewrites_to_revert = []
        for rewrite in self.rewrites:
            if affected_parts.intersection(rewrite["old"]):
                affected_parts.update(rewrite["new"])
                rewrites_to_revert.append(rewrite)
        for rewrite in reversed(rewrites_to_revert):
            if parts.issuperset(rewrite["new"]):
                parts = parts.difference(rewrite["new"]).union(rewrite["old"])
        return parts


@dataclass(frozen=True)
class Snapshot:
    """A view of the tables in ``folder`` at a specific version."""

    spark: SparkSession
    folder: str
    version: int = 0
    tables: Mapping[str, ManifestEntry] = field(default_factory=dict)
    label: str | None = None
    used: set[str] = field(default_factory=set, repr=False, compare=False)
    """Names of the tables whose paths were accessed, tracked for conflict detection."""

    def holds(self, name: str) -> bool:
        return name in self.tables or exists(
            self.spark, unversioned_path(self.folder, name)
        )

    def locations(self, name: str) -> list[str]:
        """Return the paths of the data files or folders of table ``name``."""
        self.used.add(name)
        if name not in self.tables:
            return [unversioned_path(self.folder, name)]
        return [self.path(part) for part in self.tables[name].parts]

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read table ``name``. ``schema`` is only required for an unversioned table."""
        reader = self.spark.read.schema(schema or self.tables[name].schema)
        return reader.parquet(*self.locations(name))

    def read_parts(self, parts: Collection[str], schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*map(self.path, parts))

    def path(self, part: str) -> str:
        _, name, *_ = part.split("/")
        self.used.add(name)
        return f"{self.folder}/{part}"


class Draft:
    """A transaction that commits the next version of ``folder`` when its ``with`` block succeeds.

    On error, the parts written by this draft are deleted. Different tables may be written from
    different threads. ``label`` records the origin of the version.
    """

    def __init__(self, spark: SparkSession, folder: str, label: str | None = None):
        self.spark = spark
        self.base = open_snapshot(spark, folder)
        self._label = label
        self._changed: dict[str, ManifestEntry | None] = {}
        self._own_parts: list[str] = []
        self._sources = [self.base]

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        if exc_type:
            self._discard()
        elif self._changed:
            self._commit()

    @property
    def snapshot(self) -> Snapshot:
        """The base snapshot with this draft's changes applied, whether pending or committed."""
        merged = {**self.base.tables, **self._changed}
        tables = {name: entry for name, entry in merged.items() if entry}
        return replace(
            self.base, version=self.base.version + 1, tables=tables, label=self._label
        )

    def depend_on(self, source: Snapshot | None) -> None:
        """Check tables read through ``source`` for conflicts at commit time, as for ``base``.

        Snapshots of other folders are ignored.
        """
        if source and is_same_folder(self.spark, source.folder, self.base.folder):
            self._sources.append(source)

    def write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        compression: str | None = None,
    ) -> DataFrame:
        """Overwrite table ``name`` with ``rows`` and read the written data back."""
        part = self.new_part(name)
        partition_columns = list(partition_by) or None
        rows.write.parquet(
            self.base.path(part), partitionBy=partition_columns, compression=compression
        )
        self.put(name, ManifestEntry(rows.schema.toNullable().toDDL(), [part]))
        return self.base.read_parts([part], rows.schema).select(rows.columns)

    def write_slices(
        self,
        name: str,
        rows: DataFrame,
        column: str,
        values: Collection[int] | None = None,
    ) -> None:
        """Like ``write``, but partition by an integer ``column``, with one part per value.

        If ``values`` is given, overwrite only those partitions and leave the rest unchanged.
        """
        retained_parts, folder = [], self.new_part(name)
        if values is not None:
            rows = rows.where(col(column).isin(list(values)))
            replaced_suffixes = tuple(f"/{_SLICE}={value}" for value in values)
            existing_parts = self.snapshot.tables[name].parts
            retained_parts = [
                part for part in existing_parts if not part.endswith(replaced_suffixes)
            ]
        partitioned_df = rows.withColumn(_SLICE, col(column)).hint("rebalance", _SLICE)
        partitioned_df.write.parquet(self.base.path(folder), partitionBy=_SLICE)
        written_partitions = glob_names(
            self.spark, self.base.path(folder), f"{_SLICE}=*"
        )
        parts = [
            *retained_parts,
            *(f"{folder}/{partition}" for partition in written_partitions),
        ]
        self.put(name, ManifestEntry(rows.schema.toNullable().toDDL(), parts))

    def new_part(self, name: str) -> str:
        """Reserve a new part path in table ``name`` for the caller to write to directly."""
        part = f"tables/{name}/{uuid4().hex}"
        self._own_parts.append(part)
        return part

    def put(self, name: str, entry: ManifestEntry) -> None:
        self._changed[name] = entry

    def amend(
        self, name: str, update_entry: Callable[[ManifestEntry], ManifestEntry]
    ) -> None:
        self.put(name, update_entry(self.snapshot.tables[name]))

    def restore(self, earlier: Snapshot) -> None:
        """Restore exactly the tables of an ``earlier`` version. This is a metadata-only operation."""
        self._changed = dict.fromkeys(self.base.tables) | dict(earlier.tables)

    def _commit(self) -> None:
        """Commit the draft, rebasing and retrying if another writer claims the version number first."""
        self.base.used.update(self._changed)
        while not (conflicting_tables := self._outdated()):
            if _create_manifest(self.snapshot):
                return
            self.base = open_snapshot(self.spark, self.base.folder)
        self._discard()
        names = ", ".join(sorted(conflicting_tables))
        raise VersionConflict(
            f"By version {self.base.version}, another writer changed {names}."
        )

    def _outdated(self) -> set[str]:
        return {
            name
            for source in self._sources
            for name in source.used
            if source.tables.get(name) != self.base.tables.get(name)
        }

    def _discard(self) -> None:
        for part in self._own_parts:
            file_system, path = resolve_path(self.spark, self.base.path(part))
            file_system.delete(path, True)


def unversioned_path(folder: str, name: str) -> str:
    """Return the path of an unversioned table, which may be a single file or a folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def version_numbers(spark: SparkSession, folder: str) -> list[int]:
    """List the published version numbers of ``folder``, oldest first."""
    manifest_folder = f"{folder.rstrip('/')}/versions"
    names = list_names(spark, manifest_folder) if exists(spark, manifest_folder) else []
    return sorted(
        int(name.removesuffix(".json"))
        for name in names
        if _MANIFEST_PATTERN.fullmatch(name)
    )


def open_snapshot(
    spark: SparkSession, folder: str, version: int | None = None
) -> Snapshot:
    """Open ``folder`` at ``version``. Defaults to the latest, falling back to unversioned tables."""
    folder, versions = folder.rstrip("/"), version_numbers(spark, folder)
    if version is None and not versions:
        return Snapshot(spark, folder)
    version = versions[-1] if version is None else version
    if version not in versions:
        raise ValueError(f"{folder} has no version {version}.")
    manifest = json.loads(read_text(spark, _manifest_path(folder, version)))
    tables = {
        name: ManifestEntry(**entry) for name, entry in manifest["tables"].items()
    }
    return Snapshot(spark, folder, version, tables, manifest["label"])


def version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per published ``version``, with its ``label``, ``published_at`` and ``tables``."""
    entry_schema = (
        "struct<parts: array<string>, rows: bigint, aids: map<string, string>>"
    )
    schema = f"version bigint, label string, published_at timestamp, tables map<string, {entry_schema}>"
    manifest_paths = (
        [f"{folder.rstrip('/')}/versions"] if version_numbers(spark, folder) else []
    )
    return spark.read.json(manifest_paths, schema, mode="FAILFAST")


def find_unreferenced_folders(spark: SparkSession, folder: str, keep: int) -> list[str]:
    """List the paths not referenced by the latest ``keep`` versions, without deleting them.

    The result includes uncommitted parts, so only call this when no write is in progress.
    """
    if keep < 1:
        raise ValueError("The current version is always kept.")
    folder, referenced_parts = folder.rstrip("/"), set()
    retained_snapshots = [
        open_snapshot(spark, folder, n) for n in version_numbers(spark, folder)[-keep:]
    ]
    for entry in (
        entry for snapshot in retained_snapshots for entry in snapshot.tables.values()
    ):
        referenced_parts.update(
            part.split(f"/{_SLICE}=")[0]
            for part in (*entry.parts, *entry.aids.values())
        )
    unreferenced_paths = []
    for name in glob_names(spark, f"{folder}/tables"):
        parts = {
            f"tables/{name}/{write_id}"
            for write_id in glob_names(spark, f"{folder}/tables/{name}")
        }
        unreferenced_paths += [f"{folder}/{part}" for part in parts - referenced_parts]
        is_replaced = retained_snapshots and all(
            name in snapshot.tables for snapshot in retained_snapshots
        )
        if is_replaced and exists(spark, unversioned_path(folder, name)):
            unreferenced_paths.append(unversioned_path(folder, name))
    return sorted(unreferenced_paths)


def _create_manifest(snapshot: Snapshot) -> bool:
    manifest = {
        "version": snapshot.version,
        "label": snapshot.label,
        "published_at": datetime.now(UTC).isoformat(),
        "tables": {
            name: asdict(entry) for name, entry in sorted(snapshot.tables.items())
        },
    }
    path = _manifest_path(snapshot.folder, snapshot.version)
    return create_once(snapshot.spark, path, json.dumps(manifest))


def _manifest_path(folder: str, version: int) -> str:
    return f"{folder}/versions/{version:010d}.json"
