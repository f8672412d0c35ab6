"""Row-wise operators for unioning DataFrames, adding columns and exploding rows."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    explode,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    split,
    struct,
)

from tallyhouse.functions.text import strip_if_padded

COPIES_PER_BLOCK = 100_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each expensive expression only once.

    Catalyst copies a projected expression into every filter that references it. It does not do
    this for generator output, so the values pass through a one-element ``inline``.
    """
    values = struct(*(value.alias(name) for name, value in columns.items()))
    other_columns = [name for name in rows.columns if name not in columns]
    return rows.select(*other_columns, inline(F.array(values)))


def explode_parallel_lists(
    rows: DataFrame,
    keep: Sequence[str],
    list_columns: Mapping[str, str],
    separator: str,
    to_longest: bool = False,
) -> DataFrame:
    """Explode lists into one row per position, with trimmed values and a 1-based ``item_no``.

    ``list_columns`` maps each output column to its delimited source column. Output is truncated
    to the shortest list, treating a null list as empty; ``to_longest`` pads with nulls instead.
    """
    arrays = [split(source, separator) for source in list_columns.values()]
    if to_longest:
        arrays = [coalesce(array, F.array().cast("array<string>")) for array in arrays]
    zipped = arrays_zip(
        *(array.alias(name) for name, array in zip(list_columns, arrays))
    )
    items = rows.select(*keep, posexplode(zipped).alias("position", "item"))
    if not to_longest:
        items = items.where(
            reduce(and_, (col("item")[name].isNotNull() for name in list_columns))
        )
    return items.select(
        *keep,
        (col("position") + 1).cast("bigint").alias("item_no"),
        *(strip_if_padded(col("item")[name]).alias(name) for name in list_columns),
    )


def repeat_rows(
    rows: DataFrame, count_col: str, index_col: str, block: int = COPIES_PER_BLOCK
) -> DataFrame:
    """Repeat each row ``count_col`` times, numbering the copies from 1 in ``index_col``.

    Copies are distributed across tasks in blocks, so no single task expands a very large count.
    """
    block_starts = sequence(lit(1).cast("bigint"), count_col, lit(block))
    blocks = rows.where(col(count_col) > 0).withColumn(index_col, explode(block_starts))
    indices = sequence(index_col, least(col(index_col) + (block - 1), col(count_col)))
    # Blocks are tiny until exploded, so AQE would coalesce partitions without an explicit count.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return blocks.repartition(num_partitions, *blocks.columns).withColumn(
        index_col, explode(indices)
    )
