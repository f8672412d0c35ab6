"""Per-key aggregations and skew-tolerant many-to-one lookup joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, struct


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` that was grouped by the join key.

    Adaptive query execution only splits a skewed partition when both sides of the join come
    directly from a shuffle. A lookup that is already partitioned by the key would not be shuffled
    again, so it is rebalanced first. Spark still broadcasts it if it is small enough at runtime.
    """
    return df.join(
        lookup_df.hint("rebalance"), on if isinstance(on, str) else list(on), how
    )


def get_last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key when sorted by ``order_by``.

    Uses an aggregate instead of a window, so rows are partially aggregated before the shuffle.
    """
    payload_cols = [column for column in df.columns if column not in (*keys, *order_by)]
    last_row = F.max(struct(*order_by, *payload_cols))
    return (
        df.groupBy(*keys)
        .agg(last_row.alias("last"))
        .select(*keys, "last.*")
        .select(df.columns)
    )


def get_max_rows_per_key(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the rows with the maximum ``value_col`` for each key, including ties."""
    max_values = df.groupBy(*keys).agg(F.max(value_col).alias(value_col))
    return join_lookup(df, max_values, [*keys, value_col], "left_semi").select(
        df.columns
    )


def get_max_id(df: DataFrame, id_col: str) -> int:
    """Return the maximum value of ``id_col``, or 0 for an empty table."""
    return df.agg(coalesce(F.max(id_col), lit(0))).first()[0]
