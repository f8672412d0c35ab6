"""Ranking operators, descending by default. Ties follow SQL RANK unless stated otherwise."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number

from tallyhouse.operators.lookups import join_lookup
from tallyhouse.operators.ordered import SortedGroups, running_total


def rank_small_groups(df: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Add ``rank`` within groups that fit in one task, such as the countries of a region."""
    window = Window.partitionBy(*keys).orderBy(desc(measure))
    return df.withColumn("rank", F.rank().over(window).cast("bigint"))


def top_n_with_ties(
    df: DataFrame, keys: Sequence[str], measure: str, n: int, few_groups: bool = False
) -> DataFrame:
    """Return the rows of each group whose ``rank`` is at most ``n``.

    Supports large groups and any number of ties. The first pass finds the qualifying measure
    values from the top ``n`` rows of each group. Spark applies that limit in each task before the
    shuffle, by default for ``n`` up to 1,000. The second pass joins ``df`` to those values, so tied
    rows are never grouped together. ``df`` is read twice, so its measures must be deterministic.

    Set ``few_groups`` when the number of groups is known to be small. This broadcasts the
    qualifying values and avoids shuffling ``df``.
    """
    window = Window.partitionBy(*keys).orderBy(desc(measure))
    join_keys = [*keys, measure]
    numbered = df.select(join_keys).withColumn("rank", row_number().over(window))
    top_rows = numbered.where(col("rank") <= n)
    # The rank of tied rows is their minimum row number.
    ranks = top_rows.groupBy(join_keys).agg(F.min("rank").cast("bigint"))
    aliases = [f"_leading_{index}" for index in range(len(join_keys))]
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in zip(join_keys, aliases)
    ]
    ranks = ranks.toDF(*aliases, "rank").hint(
        "broadcast" if few_groups else "rebalance"
    )
    return df.join(ranks, conditions).drop(*aliases)


def rank_large_groups(df: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Rank rows by a non-null ``measure`` within groups of any size.

    Adds ``rank`` and ``cumulative``, the sum of the measure over all rows ranked the same or
    better. Ties are aggregated first, so only distinct values are sorted. ``df`` is read twice.
    """
    ties = df.groupBy(*keys, measure).agg(
        count("*").alias("tied_rows"), F.sum(measure).alias("tied_total")
    )
    running_totals = SortedGroups.of(ties, keys, [-col(measure)]).scan(
        rows_so_far=running_total(col("tied_rows")),
        cumulative=running_total(col("tied_total")),
    )
    rank = col("rows_so_far") - col("tied_rows") + 1
    ranks = running_totals.rows.select(*keys, measure, rank.alias("rank"), "cumulative")
    return join_lookup(df, ranks, [*keys, measure])


def top_n_rows(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, numbered in ``place``. Ties add no rows."""
    row_num = row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return df.orderBy(*order_by).limit(n).withColumn("place", row_num)
