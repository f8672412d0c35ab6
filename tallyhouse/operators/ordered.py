"""Row numbers, running totals and lag/lead for groups of any size.

A window function processes a whole group in one task. This module range-partitions the rows into
evenly sized *slices*, so a large group spans many of them. Each slice is processed independently
and then adjusted by a *carry* value computed from the group's other slices.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    from_json,
    get,
    greatest,
    inline,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    nvl,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, DataType, LongType

from tallyhouse.sources.storage import materialize

_SLICE_COL = "_slice"
_ROW_COL = "_row"
_BLOCK_COL = "_block"
_SAMPLES_PER_SLICE = 32


def row_in_partition() -> Column:
    """Return the 0-based row index in a partition: the low 33 bits of Spark's monotonic id."""
    return monotonically_increasing_id().bitwiseAND(2**33 - 1)


def add_sequential_ids(
    df: DataFrame, order_by: Sequence[Column | str], id_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive ids ``after + 1, after + 2, ...`` by ``order_by``, which must have no ties."""
    sliced = _sort_into_slices(df, order_by)
    row_id = _compute_slice_offsets(sliced) + col(_ROW_COL) + (after + 1)
    return sliced.withColumn(id_col, row_id).drop(_SLICE_COL, _ROW_COL)


def add_sequential_ids_by_block(
    df: DataFrame, block: Column, order_by: Sequence[str], id_col: str
) -> DataFrame:
    """Add ids like ``add_sequential_ids`` to a materialized ``df``, without rematerializing it.

    ``block`` must split ``order_by`` into ascending ranges of bounded size. Only the block counts
    are globally sorted. Queries that do not use the ids read only ``df``, as Spark prunes the rest.
    """
    blocked = df.withColumn(_BLOCK_COL, block)
    block_sizes = SortedGroups.of(blocked.groupBy(_BLOCK_COL).count(), [], [_BLOCK_COL])
    end_offsets = block_sizes.scan(end=running_total(col("count"))).rows
    start_offsets = end_offsets.groupBy(_BLOCK_COL).agg(
        F.min(col("end") - col("count")).alias(id_col)
    )
    row_id = zeroifnull(id_col) + F.row_number().over(
        Window.partitionBy(_BLOCK_COL).orderBy(*order_by)
    )
    return (
        blocked.join(start_offsets, _BLOCK_COL, "left")
        .withColumn(id_col, row_id)
        .drop(_BLOCK_COL)
    )


@dataclass(frozen=True)
class Scan:
    """A window function split into three phases so it can be evaluated across slices."""

    summary: Column
    """Computes the partial aggregate for one slice of a group."""
    carry: Callable[[Column, WindowSpec], Column]
    """Computes each slice's carry value from the group's partial aggregates."""
    finish: Callable[[Column, WindowSpec], Column]
    """Combines the carry value, null if there is none, with the rows of the slice."""


def running_total(value: Column) -> Scan:
    """Return a scan for the cumulative sum of a non-null ``value``, including the current row."""
    return Scan(
        summary=F.sum(value),
        carry=lambda slice_total, window: F.sum(slice_total).over(
            _cumulative_frame(window, -1)
        ),
        finish=lambda carry, window: F.sum(value).over(_cumulative_frame(window, 0))
        + nvl(carry, lit(0)),
    )


def running_max(value: Column) -> Scan:
    """Return a scan for the cumulative maximum of ``value``, including the current row."""
    return Scan(
        summary=F.max(value),
        carry=lambda slice_max, window: F.max(slice_max).over(
            _cumulative_frame(window, -1)
        ),
        finish=lambda carry, window: greatest(
            F.max(value).over(_cumulative_frame(window, 0)), carry
        ),
    )


def row_number() -> Scan:
    """Return a scan for the 1-based row number within each group."""
    return running_total(lit(1))


def lag(value: Column) -> Scan:
    """Return a scan for the previous row's ``value``; null in the first row of a group."""
    return _offset_scan(value, F.lag, max_by)


def lead(value: Column) -> Scan:
    """Return a scan for the next row's ``value``; null in the last row of a group."""
    return _offset_scan(value, F.lead, min_by)


@dataclass(frozen=True)
class SortedGroups:
    """Rows tagged with a slice id, so that any number of scans and filters share one shuffle."""

    _rows: DataFrame
    _keys: list[str]
    _order: list[Column | str]
    _cut_groups: DataFrame | None
    """The group keys at the slice boundaries; ``None`` if there is only one slice."""

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
    ) -> SortedGroups:
        """Group by non-null ``keys`` and sort by ``order_by``, which must have no ties.

        Sorts ascending with nulls first; negate a numeric column to sort it descending.
        """
        df = materialize(df)
        sort_key = _positional_struct([*keys, *order_by])
        bounds = _compute_slice_bounds(df, sort_key)
        boundary_groups = None
        to_key_array = partial(
            _json_array_literal, element=df.select(sort_key).schema[0].dataType
        )
        sliced = df.withColumn(_SLICE_COL, lit(0))
        # Assign slice ids by binary search: each level of bounds halves the previous level's slices.
        for level in reversed(range(len(bounds).bit_length())):
            pivot = get(
                to_key_array(bounds[2**level - 1 :: 2 ** (level + 1)]), _SLICE_COL
            )
            sliced = sliced.withColumn(
                _SLICE_COL, 2 * col(_SLICE_COL) + (sort_key >= pivot).cast("int")
            )
        if bounds:
            bounds_df = df.sparkSession.range(1).select(inline(to_key_array(bounds)))
            boundary_groups = bounds_df.select(bounds_df.columns[: len(keys)]).toDF(
                *keys
            )
        return cls(sliced, list(keys), list(order_by), boundary_groups)

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(_SLICE_COL)

    def where(self, condition: Column) -> SortedGroups:
        """Filter rows by ``condition``. Subsequent scans see only the matching rows."""
        return replace(self, _rows=self._rows.where(condition))

    def scan(self, **scans: Scan) -> SortedGroups:
        """Add one new column per scan."""
        row_window = Window.partitionBy(_SLICE_COL, *self._keys).orderBy(*self._order)
        columns = {
            name: scan.finish(col(name), row_window) for name, scan in scans.items()
        }
        return replace(self, _rows=self._with_carries(scans).withColumns(columns))

    def _with_carries(self, scans: dict[str, Scan]) -> DataFrame:
        """Add one carry column per scan.

        Both broadcasts are bounded, as only a slice's first and last group can span other slices.
        """
        if self._cut_groups is None:
            return self._rows.withColumns(dict.fromkeys(scans, lit(None)))
        spanning_rows = self._rows.withColumn(_ROW_COL, _positional_struct(self._order))
        slice_keys = [_SLICE_COL, *self._keys]
        if self._keys:
            spanning_rows = spanning_rows.join(
                broadcast(self._cut_groups), self._keys, "left_semi"
            )
        carry_window = Window.partitionBy(self._keys).orderBy(_SLICE_COL)
        carries = (
            spanning_rows.groupBy(slice_keys)
            .agg(*(scan.summary.alias(name) for name, scan in scans.items()))
            .withColumns(
                {
                    name: scan.carry(col(name), carry_window)
                    for name, scan in scans.items()
                }
            )
        )
        joined = self._rows.join(broadcast(carries), slice_keys, "left")
        return joined.select(*self._rows.columns, *scans)


def _compute_slice_bounds(df: DataFrame, sort_key: Column) -> list[str]:
    """Return ascending sort keys, as JSON, that split a materialized ``df`` into even slices.

    There is one slice per file, capped at the number of shuffle partitions and rounded up to a
    power of two. The bounds come from a few sampled rows per slice and affect only load balancing.
    Rows are sampled by a hash of the sort key, as a seeded sample would depend on file order.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    target_slices = min(len(df.inputFiles()), shuffle_partitions)
    if target_slices <= 1:
        return []
    num_slices = 2 ** (target_slices - 1).bit_length()
    is_sampled = (
        pmod(xxhash64(sort_key), max(df.count(), 1)) < _SAMPLES_PER_SLICE * num_slices
    )
    sorted_keys = transform(
        sort_array(collect_list(sort_key)), lambda key: to_json(key)
    )
    sample = df.where(is_sampled).agg(sorted_keys).first()[0]
    return (
        [sample[n * len(sample) // num_slices] for n in range(1, num_slices)]
        if sample
        else []
    )


def _positional_struct(columns: Sequence[Column | str]) -> Column:
    fields = (col(column) if isinstance(column, str) else column for column in columns)
    return struct(*(field.alias(f"_{n}") for n, field in enumerate(fields)))


def _json_array_literal(values: Iterable[str], element: DataType) -> Column:
    """Build an array literal from one JSON string, avoiding a JVM round trip per element."""
    return from_json(
        lit(f"[{','.join(values)}]"), ArrayType(element), {"mode": "FAILFAST"}
    )


def _sort_into_slices(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort into slices and materialize them, as sampled range bounds could vary between passes."""
    position_cols = {_SLICE_COL: spark_partition_id(), _ROW_COL: row_in_partition()}
    return materialize(df.orderBy(*order_by).withColumns(position_cols))


def _compute_slice_offsets(sliced: DataFrame) -> Column:
    """Return each slice's starting row offset. Collects at most one count per shuffle partition."""
    if len(sliced.inputFiles()) <= 1:
        return lit(0)
    sizes = dict(sliced.groupBy(_SLICE_COL).count().collect())
    preceding_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0)))
    return get(
        _json_array_literal(
            map(str, accumulate(preceding_sizes, initial=0)), LongType()
        ),
        _SLICE_COL,
    )


def _cumulative_frame(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


def _offset_scan(
    value: Column, offset_fn: Callable[..., Column], boundary_agg: Callable[..., Column]
) -> Scan:
    def finish(carry: Column, window: WindowSpec) -> Column:
        is_boundary = offset_fn(_SLICE_COL).over(window).isNull()
        return when(is_boundary, carry).otherwise(offset_fn(value).over(window))

    return Scan(
        boundary_agg(value, _ROW_COL),
        lambda summary, window: offset_fn(summary).over(window),
        finish,
    )
