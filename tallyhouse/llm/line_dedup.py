"""Deduplicate lines across documents using an incremental index that supports inserts and deletes.

A line's *key* is a 128-bit hash of the line after trimming ASCII whitespace and lowercasing A-Z.
When a key occurs in two or more documents, only its *owner*, the smallest ``doc_id``, keeps the
matching lines. Lines shorter than ``MIN_KEY_LENGTH`` code points are always kept.

The index is a folder with one subfolder per version, each storing only that version's delta:

- ``references``: which documents contain which keys.
- ``counts``: the exact document count and the owner of each key.
- ``filters``: two cuckoo filters per key shard, one for keys with a count of at least 1 and one
  for keys with at least 2. Only keys that pass a filter are looked up in the counts, which removes
  false positives. The counts also determine when a key is added to or removed from a filter.
- ``sizing.json``: the key count and capacity of the filters.

Filters that exceed their capacity are rebuilt from the counts, sized for twice their keys and
resharded as needed. This bounds both the keys per task and the false positive rate.

The index neither stores nor modifies text. Deleting a document reassigns its lines to the next
owner, so results are the same as if the document had never been inserted.

A null or empty text is treated as one empty line. Rows with the same id count as one document. All
rows with a null id count as one document, which sorts last. Long texts and lines are not truncated.
Other columns are ignored, regardless of name. Empty input is a no-op and produces no rows.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass, replace
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tallyhouse.llm.arrays import Batches, expand_ranges, iter_text_blocks
from tallyhouse.llm.cuckoo import CuckooFilter
from tallyhouse.llm.frames import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    broadcast_if_small,
    use_low_resource_conf,
    doc_id_nulls_last,
    join_null_safe,
    select_keyed_texts,
    let,
    checkpoint_to_storage,
)
from tallyhouse.operators.lookups import (
    join_lookup,
    get_last_per_key,
    get_max_rows_per_key,
)
from tallyhouse.sources.storage import create_once, glob_names, is_complete, read_text

MIN_KEY_LENGTH = 10
KEYS_PER_SHARD = 2**18

_KEY_COLUMNS = ["high", "low"]
_SHARD_COLUMNS = ["at_least", "shard"]
_LEVELS = _SEEN, _SHARED = 1, 2
_SCHEMAS = {
    "references": "high long, low long, holder long, step int",
    "counts": "high long, low long, n_docs long, n_before long, owner long",
    "filters": "at_least int, shard long, buckets long, fingerprints binary",
}


@dataclass(frozen=True)
class _FilterSizing:
    """Filter key counts and capacities for one index version. Each list has one entry per level."""

    n_keys: list[int]
    room: list[int]
    shards: int = 1
    built: int = 0
    """The version of the last full filter rebuild."""

    def room_per_filter(self, level: int) -> int:
        """Return the capacity of one shard's filter, with headroom for random skew."""
        mean_capacity = self.room[_LEVELS.index(level)] / self.shards
        return ceil(mean_capacity + 4 * sqrt(mean_capacity))


class LineIndex:
    """A line index stored in ``folder``, which need not exist yet. Supports one writer at a time.

    Each task processes at most roughly ``keys_per_shard`` keys. Uncommitted versions are ignored.
    """

    def __init__(
        self, spark: SparkSession, folder: str, keys_per_shard: int = KEYS_PER_SHARD
    ):
        self._spark = spark
        self._folder = folder
        self._keys_per_shard = keys_per_shard
        self._versions = [
            version
            for version in self._begun_versions()
            if is_complete(spark, self._path(version, "filters"))
        ]
        self._sizing = _FilterSizing([0, 0], [0, 0])
        for version in self._versions[-1:]:
            sizing_json = read_text(spark, self._path(version, "sizing.json"))
            self._sizing = _FilterSizing(**json.loads(sizing_json))

    def insert(self, docs: DataFrame) -> None:
        """Add the lines of ``docs`` to the index. Inserts are idempotent."""
        references = (
            _hash_lines(docs).select(*_KEY_COLUMNS, _holder_sort_key()).distinct()
        )
        if self._versions:
            references = references.join(
                self._references_of(docs), references.columns, "left_anti"
            )
        self._add(references)

    def delete(self, docs: DataFrame) -> None:
        """Remove documents from the index by ``doc_id``. Unknown ids are ignored."""
        version, counts = self._recount(self._references_of(docs), step=-1)
        counts = checkpoint_to_storage(counts)
        owner_deleted = col("owner") == col("lowest")
        orphaned_keys = broadcast_if_small(
            counts.where(owner_deleted & (col("n_docs") > 0)).select(_KEY_COLUMNS)
        )
        live_references = _live(
            self._read("references", version).join(
                orphaned_keys, _KEY_COLUMNS, "left_semi"
            )
        )
        new_owners = live_references.groupBy(_KEY_COLUMNS).agg(
            F.min("holder").alias("heir")
        )
        owner = when(owner_deleted, col("heir")).otherwise(col("owner"))
        self._commit(
            version,
            counts.join(new_owners, _KEY_COLUMNS, "left").withColumn("owner", owner),
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, deduplicated ``text``, ``n_lines`` and ``dropped_lines`` for each row.

        ``n_lines`` is the original line count, and line numbers are zero-based. Only inserted
        documents contribute to a key's count.
        """
        lines = checkpoint_to_storage(_hash_lines(docs))
        shared_keys = self._look_up(
            lines.select(_KEY_COLUMNS).distinct(), _SHARED, lines.count()
        )
        duplicate_lines = (
            join_lookup(lines, shared_keys, _KEY_COLUMNS)
            .where(_holder_sort_key() != col("owner"))
            .groupBy(ROW_KEY)
            .agg(sort_array(collect_set("line_no")).alias("dropped"))
        )
        dropped_line_nos = coalesce("dropped", array().cast("array<int>"))

        def remove_duplicate_lines(all_lines: Column) -> Column:
            retained_line_nos = array_except(
                sequence(lit(0), size(all_lines) - 1), dropped_line_nos
            )
            text = concat_ws(
                "\n", transform(retained_line_nos, lambda line_no: all_lines[line_no])
            )
            return struct(
                text.alias("text"), size(all_lines).cast("long").alias("n_lines")
            )

        cleaned = inline(array(let(split("text", "\n"), remove_duplicate_lines)))
        joined = join_null_safe(
            select_keyed_texts(docs),
            checkpoint_to_storage(duplicate_lines),
            ROW_KEY,
            "left",
        )
        return joined.select("doc_id", cleaned, dropped_line_nos.alias("dropped_lines"))

    def compact(self, folder: str) -> LineIndex:
        """Copy the index to a new ``folder``, dropping its history and resizing its filters."""
        compacted = LineIndex(self._spark, folder, self._keys_per_shard)
        if compacted._versions:
            raise ValueError(f"{folder} already holds an index.")
        compacted._add(_live(self._read("references")))
        return compacted

    def _add(self, references: DataFrame) -> None:
        version, counts = self._recount(references, step=1)
        self._commit(version, counts.withColumn("owner", least("owner", "lowest")))

    def _recount(self, references: DataFrame, step: int) -> tuple[int, DataFrame]:
        """Start a version that adds or removes ``references``, and recompute their key counts."""
        version = max(self._begun_versions(), default=0) + 1
        changes = self._write(
            version, "references", references.withColumn("step", lit(step))
        )
        min_doc_id = F.min("holder").alias("lowest")
        deltas = changes.groupBy(_KEY_COLUMNS).agg(
            F.sum("step").alias("step"), min_doc_id
        )
        previous_count = coalesce("n_docs", lit(0))
        counts = deltas.join(
            self._look_up(deltas.select(_KEY_COLUMNS), _SEEN, changes.count()),
            _KEY_COLUMNS,
            "left",
        )
        return version, counts.withColumns(
            {"n_before": previous_count, "n_docs": previous_count + col("step")}
        )

    def _commit(self, version: int, counts: DataFrame) -> None:
        """Write the counts, then the affected filters. Writing the filters commits the version."""
        counts = self._write(
            version,
            "counts",
            counts.select(*_KEY_COLUMNS, "n_docs", "n_before", "owner"),
        )
        sizing = self._sized_for(counts, version)
        create_once(
            self._spark, self._path(version, "sizing.json"), json.dumps(asdict(sizing))
        )
        if sizing.built == version and self._versions:
            latest_counts = get_last_per_key(
                self._read("counts", version), _KEY_COLUMNS, ["version"]
            )
            counts = latest_counts.withColumn("n_before", lit(0))
        is_member, was_member = (
            col(count_col) >= col("at_least") for count_col in ("n_docs", "n_before")
        )
        counts_by_level = counts.withColumn("at_least", explode(lit(list(_LEVELS))))
        changed_keys = counts_by_level.where(is_member != was_member)
        changes = changed_keys.select(
            "at_least", _shard_id(sizing), "low", is_member.alias("enters")
        )
        cogrouped = changes.groupBy(_SHARD_COLUMNS).cogroup(
            self._filters(sizing, *_LEVELS).groupBy(_SHARD_COLUMNS)
        )
        filters = cogrouped.applyInArrow(
            _make_filter_updater(sizing), _SCHEMAS["filters"]
        )
        self._write(version, "filters", filters)
        self._versions.append(version)
        self._sizing = sizing

    def _sized_for(self, counts: DataFrame, version: int) -> _FilterSizing:
        """Return the filter sizing after applying the updated ``counts``."""
        delta_exprs = [
            f"count_if(n_docs >= {n}) - count_if(n_before >= {n})" for n in _LEVELS
        ]
        n_keys = list(
            map(sum, zip(self._sizing.n_keys, counts.selectExpr(*delta_exprs).first()))
        )
        if all(n <= capacity for n, capacity in zip(n_keys, self._sizing.room)):
            return replace(self._sizing, n_keys=n_keys)
        capacities = [
            max(2 * n, capacity) for n, capacity in zip(n_keys, self._sizing.room)
        ]
        return _FilterSizing(
            n_keys, capacities, ceil(capacities[0] / self._keys_per_shard), version
        )

    def _look_up(self, keys: DataFrame, min_docs: int, max_keys: int) -> DataFrame:
        """Return ``n_docs`` and ``owner`` for the ``keys`` in at least ``min_docs`` documents.

        ``keys`` must be distinct. When they far outnumber the indexed keys, they are salted and
        each filter is replicated once per salt value (``lane``).
        """
        counts = self._read("counts").drop("n_before")
        sizing = self._sizing
        if not self._versions:
            return counts.drop("version").limit(0)
        n_salts = max_keys // (sizing.shards * self._keys_per_shard) + 1
        salt = pmod(F.hash("low"), lit(n_salts)).alias("lane")
        probes = keys.select(_shard_id(sizing), salt, *_KEY_COLUMNS)
        all_salts = explode(sequence(lit(0), lit(n_salts - 1)))
        filters = self._filters(sizing, min_docs).withColumn("lane", all_salts)
        cogrouped = probes.groupBy("shard", "lane").cogroup(
            filters.groupBy("shard", "lane")
        )
        candidate_keys = cogrouped.applyInArrow(_probe, "high long, low long")
        matched_counts = counts.join(
            broadcast_if_small(checkpoint_to_storage(candidate_keys)),
            _KEY_COLUMNS,
            "left_semi",
        )
        latest_counts = get_last_per_key(
            matched_counts, _KEY_COLUMNS, ["version"]
        ).drop("version")
        return latest_counts.where(col("n_docs") >= min_docs)

    def _references_of(self, docs: DataFrame) -> DataFrame:
        doc_ids = broadcast_if_small(docs.select(_holder_sort_key()))
        return _live(self._read("references").join(doc_ids, "holder", "left_semi"))

    def _filters(self, sizing: _FilterSizing, *levels: int) -> DataFrame:
        is_current = col("at_least").isin(*levels) & (col("version") >= sizing.built)
        return get_max_rows_per_key(
            self._read("filters").where(is_current), _SHARD_COLUMNS, "version"
        )

    def _read(self, table: str, *uncommitted_versions: int) -> DataFrame:
        return self._read_versions(table, [*self._versions, *uncommitted_versions])

    def _read_versions(self, table: str, versions: list[int]) -> DataFrame:
        reader = self._spark.read.schema(f"{_SCHEMAS[table]}, version int")
        return reader.parquet(*(self._path(version, table) for version in versions))

    def _write(self, version: int, table: str, rows: DataFrame) -> DataFrame:
        versioned_rows = rows.withColumn("version", lit(version))
        with use_low_resource_conf(self._spark):
            versioned_rows.write.parquet(self._path(version, table))
        return self._read_versions(table, [version])

    def _begun_versions(self) -> list[int]:
        names = glob_names(self._spark, self._folder, "change-[0-9]*")
        return sorted(int(name.removeprefix("change-")) for name in names)

    def _path(self, version: int, table: str) -> str:
        return f"{self._folder}/change-{version:06d}/{table}"


def _holder_sort_key() -> Column:
    return doc_id_nulls_last("holder")


def _shard_id(sizing: _FilterSizing) -> Column:
    return pmod("high", lit(sizing.shards)).alias("shard")


def _live(references: DataFrame) -> DataFrame:
    """Return the references with more inserts than deletes."""
    net_counts = references.groupBy(*_KEY_COLUMNS, "holder").agg(
        F.sum("step").alias("step")
    )
    return net_counts.where("step > 0").drop("step")


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return the row key, ``line_no`` and hash key of each line that meets ``MIN_KEY_LENGTH``."""

    def hash_batches(batches: Batches) -> Batches:
        for block in iter_text_blocks(batches):
            lines = pc.split_pattern(pc.ascii_lower(block["text"]), "\n")
            line_nos = expand_ranges(0, lines.value_lengths().to_numpy())
            trimmed = pc.ascii_trim_whitespace(lines.flatten())
            eligible_indices = np.flatnonzero(
                pc.utf8_length(trimmed).to_numpy() >= MIN_KEY_LENGTH
            )
            line_bytes = (
                trimmed.take(eligible_indices)
                .cast(pa.binary())
                .to_numpy(zero_copy_only=False)
            )
            hash_halves = np.frombuffer(
                b"".join(map(xxhash.xxh3_128_digest, line_bytes)), "<i8"
            )
            row_keys = block.select(ROW_KEY).take(line_nos.rows[eligible_indices])
            columns = [
                line_nos.values[eligible_indices].astype(np.int32),
                hash_halves[::2],
                hash_halves[1::2],
            ]
            yield pa.record_batch(
                [*row_keys.columns, *columns], [*ROW_KEY, "line_no", *_KEY_COLUMNS]
            )

    schema = f"{ROW_KEY_SCHEMA}, line_no int, high long, low long"
    return select_keyed_texts(docs).mapInArrow(hash_batches, schema)


def _load_filter(stored: pa.Table, capacity: int = 0) -> CuckooFilter:
    if not stored.num_rows:
        return CuckooFilter.with_room_for(capacity)
    return CuckooFilter.from_bytes(
        stored["fingerprints"][0].as_py(), stored["buckets"][0].as_py()
    )


def _probe(keys: pa.Table, stored: pa.Table) -> pa.Table:
    return keys.select(_KEY_COLUMNS).filter(
        _load_filter(stored).contains(keys["low"].to_numpy())
    )


def _make_filter_updater(
    sizing: _FilterSizing,
) -> Callable[[tuple, pa.Table, pa.Table], pa.Table]:
    def update_filter(key: tuple, changes: pa.Table, stored: pa.Table) -> pa.Table:
        """Return the shard's updated filter, or an empty table if the shard has no changes."""
        hashes = changes["low"].to_numpy()
        is_insert = changes["enters"].to_numpy()
        cuckoo_filter = _load_filter(stored, sizing.room_per_filter(key[0].as_py()))
        cuckoo_filter.remove(hashes[~is_insert])
        cuckoo_filter.insert(np.sort(hashes[is_insert]))
        shard_row = changes.select(_SHARD_COLUMNS).slice(0, 1)
        filter_columns = {
            "buckets": len(cuckoo_filter.table),
            "fingerprints": cuckoo_filter.table.tobytes(),
        }
        for name, value in filter_columns.items():
            shard_row = shard_row.append_column(
                name, pa.repeat(value, shard_row.num_rows)
            )
        return shard_row

    return update_filter
