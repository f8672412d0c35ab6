"""Compute exact medians without loading all of a group's values into one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.operators.ordered import SortedGroups, running_total


def histogram_medians(
    histogram: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the ``median`` of the decimal column ``value_col`` for each key.

    For an even count, the two middle values are averaged. ``histogram`` has one row per key and
    value, with the value's ``count`` and the ``total`` count of the key.
    """
    cumulative = SortedGroups.of(histogram, keys, [value_col]).scan(
        through=running_total(col("count"))
    )
    preceding_count = col("through") - col("count")
    is_median_bin = col("total").between(2 * preceding_count, 2 * col("through"))
    median = (F.min(value_col) + F.max(value_col)) / 2
    return (
        cumulative.rows.where(is_median_bin).groupBy(*keys).agg(median.alias("median"))
    )
