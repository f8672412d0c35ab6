"""A persisted index that maps customer full names to ids.

The full name is derived from two columns, so filtering on it requires a full customer table scan.
The index stores it as a column and is globally sorted by it, so Parquet statistics can prune the
row groups and pages that cannot contain the name. Customers with the same name each have a row,
and the id is part of the sort key, so a very common name is spread across several files.
"""

from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.functions.text import full_name
from tallyhouse.sources.schema import CUSTOMER
from tallyhouse.sources.versions import Draft, Snapshot

INDEX_WRITE_OPTIONS = {
    "parquet.block.size": 8 * 2**20,
    "parquet.page.row.count.limit": 1000,
}

_INDEX, _COVERED = "name_index", "indexed_parts"
_SCHEMA = f"name string, {CUSTOMER.key} bigint"
_MAX_SPACES = 32


def is_indexed(snapshot: Snapshot) -> bool:
    """Return whether the customer table in ``snapshot`` has a name index."""
    return (
        CUSTOMER.name in snapshot.tables
        and _INDEX in snapshot.tables[CUSTOMER.name].aids
    )


def count_indexed_parts(snapshot: Snapshot) -> int:
    """Return the number of leading customer parts covered by the index, or 0 without an index."""
    return snapshot.tables[CUSTOMER.name].facts[_COVERED] if is_indexed(snapshot) else 0


def build_name_index(draft: Draft) -> None:
    """Index the draft's customers. The index is committed with the table, so it is never stale."""
    part = draft.new_part(CUSTOMER.name)
    index_df = _build_index_entries(draft.snapshot.read(CUSTOMER.name)).orderBy(
        "name", CUSTOMER.key
    )
    index_df.write.options(**INDEX_WRITE_OPTIONS).parquet(draft.base.path(part))
    draft.amend(
        CUSTOMER.name,
        lambda entry: replace(
            entry, facts={_COVERED: len(entry.parts)}, aids={_INDEX: part}
        ),
    )


def open_index(snapshot: Snapshot) -> DataFrame | None:
    """Return each customer's ``name`` and id, or None without an index. Unindexed parts are scanned."""
    if not is_indexed(snapshot):
        return None
    entry = snapshot.tables[CUSTOMER.name]
    index_df = snapshot.read_parts([entry.aids[_INDEX]], _SCHEMA)
    if unindexed_parts := entry.parts[entry.facts[_COVERED] :]:
        return index_df.union(
            _build_index_entries(snapshot.read_parts(unindexed_parts, CUSTOMER.schema))
        )
    return index_df


def matches_full_name(name: str) -> Column:
    """Build a predicate that matches customers by full name, for a table without an index.

    The name is split into first and last name at each space, which allows predicate pushdown.
    """
    space_positions = [i for i, char in enumerate(name) if char == " "]
    if len(space_positions) > _MAX_SPACES:
        return full_name() == lit(name)
    first_name, last_name = map(col, CUSTOMER.named_by)
    conditions = [
        (first_name == name[:i]) & (last_name == name[i + 1 :]) for i in space_positions
    ]
    return reduce(or_, conditions, lit(False))


def _build_index_entries(customers_df: DataFrame) -> DataFrame:
    return customers_df.select(full_name().alias("name"), CUSTOMER.key)
