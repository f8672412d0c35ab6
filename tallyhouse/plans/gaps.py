"""Time gaps between a customer's consecutive orders.

Order dates are deduplicated before sorting, so per-customer state is bounded at 366 dates a year,
regardless of how many order lines the customer has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    lag,
    nvl,
    size,
    sort_array,
    when,
    zeroifnull,
)

from tallyhouse.functions.dates import days_between, longest_gap
from tallyhouse.operators.reshaping import compute_once


def collect_order_days() -> Column:
    """Aggregate a customer's distinct order dates into a sorted ``days`` array."""
    return sort_array(collect_set("order_date")).alias("days")


def longest_gaps(lines: DataFrame) -> DataFrame:
    """Return each customer's earliest longest gap between lines, and its number of ``ties``.

    A customer whose n lines all share one date has n - 1 identical gaps of 0 days.
    """
    histories = lines.groupBy("customer_id").agg(
        collect_order_days(), count("*").alias("lines")
    )
    first_order_date = col("days")[0]
    return with_longest_gap(histories.where("lines > 1")).select(
        "customer_id",
        nvl("gap_start", first_order_date).alias("gap_start"),
        nvl("gap_end", first_order_date).alias("gap_end"),
        zeroifnull("gap_days").alias("gap_days"),
        when(size("days") == 1, col("lines") - 1).otherwise(1).alias("ties"),
    )


def with_longest_gap(customers: DataFrame) -> DataFrame:
    """Add ``gap_start``, ``gap_end`` and ``gap_days`` from ``days``; null for a single day."""
    start = col("gap.gap_start")
    end = col("gap.gap_end")
    return (
        compute_once(customers, gap=longest_gap("days"))
        .withColumns(
            {"gap_start": start, "gap_end": end, "gap_days": days_between(start, end)}
        )
        .drop("gap")
    )


def distinct_order_days(lines: DataFrame) -> DataFrame:
    """Return one row per customer and ``order_date``, partitioned by customer for the next step."""
    histories = lines.groupBy("customer_id").agg(collect_order_days())
    return histories.select("customer_id", explode("days").alias("order_date"))


def previous_order_days(lines: DataFrame) -> DataFrame:
    """Return each customer's distinct order dates with ``previous_date``; null for the first."""
    date_window = Window.partitionBy("customer_id").orderBy("order_date")
    return distinct_order_days(lines).withColumn(
        "previous_date", lag("order_date").over(date_window)
    )


def all_gaps(lines: DataFrame) -> DataFrame:
    """Return each pair of a customer's consecutive order dates and the ``gap_days`` between them."""
    return (
        previous_order_days(lines)
        .where(col("previous_date").isNotNull())
        .withColumn("gap_days", days_between("previous_date", "order_date"))
    )
