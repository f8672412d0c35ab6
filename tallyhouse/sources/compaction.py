"""Compact the small parts created by appends, without changing the data.

A part is skipped while it is more than four times the size of all later parts combined. This keeps
the part count logarithmic and avoids rewriting historical data for each daily append. When the
oldest part is also merged, the table's buckets or index are rebuilt over all rows.

The manifest records the inputs and outputs of each merge, so streams resume where they left off.
"""

from collections.abc import Sequence
from dataclasses import replace

from tallyhouse.sources import buckets, name_index
from tallyhouse.sources.schema import (
    CUSTOMER,
    DIMENSIONS,
    ORDER_DETAIL,
    PRODUCT,
    WRITE_OPTIONS,
    Table,
)
from tallyhouse.sources.storage import glob_names, size_in_bytes
from tallyhouse.sources.versions import Draft, ManifestEntry

SIZE_RATIO = 4
TARGET_FILE_BYTES = 256 * 2**20


def compact_tables(draft: Draft, full: bool = False) -> None:
    """Compact each of the six tables that is published. With ``full``, merge all their parts."""
    # Compact order lines first, because rebucketing them also rebuckets the products.
    for table in (ORDER_DETAIL, *DIMENSIONS):
        if table.name in draft.snapshot.tables:
            _compact_table(draft, table, full)


def find_merge_start(sizes: Sequence[int]) -> int:
    """Return the index to merge from, given sizes oldest first. The last index means no merge."""
    remaining_size = sum(sizes)
    for index, size in enumerate(sizes):
        remaining_size -= size
        if size <= SIZE_RATIO * remaining_size:
            return index
    return len(sizes) - 1


def _compact_table(draft: Draft, table: Table, full: bool) -> None:
    snapshot = draft.snapshot
    n_bucketed = buckets.count_bucketed_parts(snapshot, table)
    n_indexed = name_index.count_indexed_parts(snapshot) if table is CUSTOMER else 0
    parts = snapshot.tables[table.name].parts
    n_base_parts = n_bucketed or n_indexed or 1
    tiers = [parts[:n_base_parts], *([part] for part in parts[n_base_parts:])]
    if len(tiers) == 1:
        return
    sizes = [
        sum(size_in_bytes(draft.spark, snapshot.path(p)) for p in tier)
        for tier in tiers
    ]
    # Even one unbucketed product forces every report to shuffle the order lines.
    start = 0 if full or (n_bucketed and table is PRODUCT) else find_merge_start(sizes)
    if start == len(tiers) - 1:
        return
    draft.amend(table.name, lambda entry: _drop_stale_rewrites(entry, draft, table))
    if n_bucketed and start == 0:
        (buckets.bucket_products if table is PRODUCT else buckets.bucket_lines)(draft)
    else:
        _merge_parts(
            draft,
            table,
            [part for tier in tiers[start:] for part in tier],
            sum(sizes[start:]),
        )
    if n_indexed and start == 0:
        name_index.build_name_index(draft)


def _merge_parts(
    draft: Draft, table: Table, parts: list[str], total_bytes: int
) -> None:
    """Merge ``parts`` into one, coalescing small files without a shuffle."""
    merged_part = draft.new_part(table.name)
    df = draft.base.read_parts(parts, table.schema).coalesce(
        total_bytes // TARGET_FILE_BYTES + 1
    )
    df.write.options(**WRITE_OPTIONS.get(table, {})).parquet(
        draft.base.path(merged_part)
    )
    draft.amend(table.name, lambda entry: entry.rewritten(parts, [merged_part]))


def _drop_stale_rewrites(
    entry: ManifestEntry, draft: Draft, table: Table
) -> ManifestEntry:
    """Drop rewrite records with deleted source parts, since no stream can resume from them."""
    table_dir = f"tables/{table.name}"
    existing_parts = {
        f"{table_dir}/{name}"
        for name in glob_names(draft.spark, draft.base.path(table_dir))
    }
    valid_rewrites = [
        rewrite
        for rewrite in entry.rewrites
        if existing_parts.issuperset(rewrite["old"])
    ]
    return replace(entry, rewrites=valid_rewrites)
