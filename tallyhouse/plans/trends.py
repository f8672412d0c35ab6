"""Sales reports by geography, product and time.

Time windows run over daily or monthly aggregates, so the date range bounds their partition size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    grouping,
    trunc,
    unix_date,
    when,
    year,
)

from tallyhouse.functions.dates import (
    ALL_YEARS,
    calendar_year,
    absolute_month_index,
    year_rollup_periods,
)
from tallyhouse.functions.money import safe_divide, round_money
from tallyhouse.operators.ranking import top_n_with_ties
from tallyhouse.plans.sales import (
    enriched_lines,
    product_totals,
    total_by,
    lines_with_amounts,
    with_category,
    with_country,
    with_customer,
    with_region,
)
from tallyhouse.sources.database import Database


def sales_rollup(db: Database) -> DataFrame:
    """Roll up lines, customers and sales by city, country, region and overall, yearly and all-time.

    Sales are pre-aggregated to one row per customer and year. Each customer has one city, so
    counting those rows (only the customer's first year for all-time) avoids a distinct count.
    """
    yearly_sales = (
        lines_with_amounts(db)
        .groupBy("customer_id", year("order_date").alias("year"))
        .agg(count("*").alias("lines"), F.sum("amount").alias("amount"))
        .withColumn("first_year", F.min("year").over(Window.partitionBy("customer_id")))
    )
    should_count_customer = (col("period") != ALL_YEARS) | (
        col("year") == col("first_year")
    )
    keys = ["period", "region_name", "country_name", "city"]
    level = (
        when(grouping("city") == 0, "city")
        .when(grouping("country_name") == 0, "country")
        .when(grouping("region_name") == 0, "region")
        .otherwise("all")
    )
    return (
        with_region(db, with_customer(db, yearly_sales))
        .withColumn("period", explode(year_rollup_periods("year")))
        .groupingSets([keys[:depth] for depth in range(1, len(keys) + 1)], *keys)
        .agg(
            level.alias("level"),
            F.sum("lines").alias("line_count"),
            count_if(should_count_customer).alias("customer_count"),
            round_money(F.sum("amount")).alias("total"),
        )
        .select("level", *keys, "line_count", "customer_count", "total")
    )


def top_products_per_category(db: Database, n: int) -> DataFrame:
    """Return the top ``n`` products per category and year by unrounded sales, including ties."""
    sales = with_category(
        db, product_totals(db, calendar_year("order_date").alias("order_year"))
    )
    return top_n_with_ties(sales, ["order_year", "category_id"], "amount", n).select(
        "order_year",
        "category_id",
        "category_name",
        "product_id",
        "product_name",
        col("quantity").cast("bigint").alias("units"),
        round_money("amount").alias("total"),
        col("rank").alias("product_rank"),
    )


def monthly_category_totals(db: Database, lines: DataFrame | None = None) -> DataFrame:
    """Sum sales per existing category and ``month_start``, and add the category's columns."""
    month = trunc("order_date", "month").alias("month_start")
    return with_category(
        db, total_by(lines_with_amounts(db, lines), "category_id", month)
    )


def monthly_sales_growth(db: Database) -> DataFrame:
    """Return monthly sales per category with month-over-month and year-over-year growth.

    Growth is null if the baseline month has no lines or its sales are zero or negative.
    """
    month_window = Window.partitionBy("category_name").orderBy(
        absolute_month_index("month_start")
    )

    def growth_rate(lag_months: int) -> Column:
        baseline = F.max("amount").over(
            month_window.rangeBetween(-lag_months, -lag_months)
        )
        return when(baseline > 0, safe_divide(col("amount") - baseline, baseline))

    return total_by(monthly_category_totals(db), "category_name", "month_start").select(
        "category_name",
        "month_start",
        round_money("amount").alias("total"),
        growth_rate(1).alias("month_growth"),
        growth_rate(12).alias("year_growth"),
    )


def trailing_sales_by_country(db: Database, days: int) -> DataFrame:
    """Return daily sales per country with trailing ``days``-day and year-to-date totals."""
    sales = with_country(db, enriched_lines(db))
    daily_sales = total_by(sales, "country_name", "order_date")
    epoch_day = unix_date("order_date")
    trailing_window = (
        Window.partitionBy("country_name").orderBy(epoch_day).rangeBetween(1 - days, 0)
    )
    ytd_window = Window.partitionBy("country_name", year("order_date")).orderBy(
        epoch_day
    )
    return daily_sales.select(
        "country_name",
        "order_date",
        round_money("amount").alias("day_total"),
        round_money(F.sum("amount").over(trailing_window)).alias("trailing_total"),
        round_money(F.sum("amount").over(ytd_window)).alias("year_total"),
    )
