"""Customer ranking, retention and churn analysis."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, col, collect_set, explode, lit

from tallyhouse.functions.dates import (
    days_between,
    absolute_quarter_index,
    quarter_start,
)
from tallyhouse.functions.money import safe_divide, round_money
from tallyhouse.operators.ranking import rank_large_groups
from tallyhouse.plans.gaps import collect_order_days, with_longest_gap
from tallyhouse.plans.reports import quarterly_columns
from tallyhouse.plans.sales import (
    customers_with_names,
    quarterly_totals,
    total_by,
    lines_with_amounts,
)
from tallyhouse.sources.database import Database
from tallyhouse.sources.storage import materialize


def rank_changes(db: Database) -> DataFrame:
    """Rank customers by rounded quarterly sales and compute the quarter-over-quarter rank change."""
    unrounded_totals = quarterly_totals(lines_with_amounts(db))
    totals = materialize(unrounded_totals.withColumn("amount", F.round("amount", 0)))
    # Window partitions stay small because each customer has at most one row per quarter.
    quarter_window = Window.partitionBy("customer_id").orderBy(
        absolute_quarter_index("order_date")
    )
    return (
        rank_large_groups(totals, ["order_date"], "amount")
        .withColumn(
            "PreviousRank", F.max("rank").over(quarter_window.rangeBetween(-1, -1))
        )
        .select(
            *quarterly_columns(),
            col("rank").alias("CustomerRank"),
            "PreviousRank",
            (col("PreviousRank") - col("rank")).alias("RankGain"),
        )
    )


def revenue_concentration(db: Database) -> DataFrame:
    """Rank customers by sales and compute the cumulative share of total sales at each rank."""
    totals = materialize(total_by(lines_with_amounts(db), "customer_id"))
    total_sales = totals.agg(F.sum("amount")).scalar()
    return rank_large_groups(totals, [], "amount").select(
        "customer_id",
        round_money("amount").alias("total"),
        col("rank").alias("sales_rank"),
        safe_divide(col("cumulative"), total_sales).alias("cumulative_share"),
    )


def cohort_retention(db: Database) -> DataFrame:
    """Compute quarterly retention for customer cohorts defined by first order quarter.

    Each customer's set and each cohort's window partition is bounded by the number of quarters.
    """
    quarters = collect_set(quarter_start("order_date")).alias("quarters")
    quarters_later = (
        absolute_quarter_index("quarter") - absolute_quarter_index("cohort_start")
    ).cast("bigint")
    return (
        db.lines.groupBy("customer_id")
        .agg(quarters)
        .withColumn("cohort_start", array_min("quarters"))
        .withColumn("quarter", explode("quarters"))
        .groupBy("cohort_start", quarters_later.alias("quarters_later"))
        .count()
        # Every customer is active in their first quarter, so the maximum count is the cohort size.
        .withColumn(
            "cohort_size", F.max("count").over(Window.partitionBy("cohort_start"))
        )
        .select(
            "cohort_start",
            "quarters_later",
            "cohort_size",
            col("count").alias("active_customers"),
            safe_divide(col("count"), col("cohort_size")).alias("retention"),
        )
    )


def overdue_customers(db: Database, as_of: date) -> DataFrame:
    """Return customers whose inactivity at ``as_of`` exceeds their longest previous order gap."""
    lines_to_date = db.lines.where(col("order_date") <= as_of)
    return (
        with_longest_gap(lines_to_date.groupBy("customer_id").agg(collect_order_days()))
        .withColumn("last_order_date", array_max("days"))
        .withColumn("silent_days", days_between("last_order_date", lit(as_of)))
        .where(col("silent_days") > col("gap_days"))
        .join(customers_with_names(db), "customer_id")
        .select(
            "customer_id",
            "name",
            "last_order_date",
            col("gap_days").alias("longest_gap_days"),
            "silent_days",
        )
    )
