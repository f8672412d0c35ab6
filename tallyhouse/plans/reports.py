"""The standard reports.

Where rounding happens differs from report to report and decides their ranks: countries are
ranked before rounding, customers after it, and months by the sum of rounded lines.
"""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, month

from tallyhouse.functions.dates import calendar_year, month_name, quarter_label
from tallyhouse.functions.money import AMOUNT_TYPE, round_money
from tallyhouse.operators.ranking import top_n_rows, rank_small_groups, top_n_with_ties
from tallyhouse.operators.reshaping import repeat_rows, union_all
from tallyhouse.plans.gaps import longest_gaps
from tallyhouse.plans.sales import (
    customer_totals,
    find_customer_ids_by_name,
    customers_with_names,
    quarterly_totals,
    total_by,
    lines_with_amounts,
    with_country,
    with_customer,
    with_region,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.database import Database
from tallyhouse.sources.storage import materialize, scratch_scope
from tallyhouse.sources.versions import Draft

TOP_N = 5
MAX_IDS_IN_FILTER = 1_000
QUARTERLY_KEY = ["Quarter", "Year", "CustomerID"]


class Reports:
    """The standard reports of one database."""

    def __init__(self, db: Database):
        self._db = db

    def store_shared_totals(self) -> None:
        """Before a batch of reports, sum the lines once for all those that only need sums."""
        self._by_quarter = materialize(self._by_quarter)
        self._by_customer = materialize(customer_totals(self._db, self._by_quarter))

    @cached_property
    def _by_quarter(self) -> DataFrame:
        return quarterly_totals(lines_with_amounts(self._db))

    @cached_property
    def _by_customer(self) -> DataFrame:
        return customer_totals(self._db, lines_with_amounts(self._db))

    def customer_order_history(self, name: str) -> DataFrame:
        """Every valued order line of the customers called exactly ``name``."""
        return lines_with_amounts(self._db, get_customer_lines(self._db, name)).select(
            lit(name).alias("Name"),
            col("product_name").alias("ProductName"),
            col("order_date").cast("string").alias("OrderDate"),
            col("unit_price").cast("double").alias("ProductUnitPrice"),
            col("quantity").alias("QuantityOrdered"),
            round_money("amount").alias("Total"),
        )

    def customer_total(self, name: str) -> DataFrame:
        """The sales of the customers called exactly ``name``; no row if they have none."""
        sales = lines_with_amounts(self._db, get_customer_lines(self._db, name))
        total = total_by(sales, lit(name).alias("Name"))
        return total.select("Name", round_money("amount").alias("Total"))

    def sales_by_customer(self) -> DataFrame:
        """Sales per customer name, largest first. Namesakes are pooled."""
        return format_totals_report(total_by(self._by_customer, "name"), "name", "Name")

    def sales_by_region(self) -> DataFrame:
        """Sales per region name, largest first."""
        totals = total_by(with_region(self._db, self._by_customer), "region_name")
        return format_totals_report(totals, "region_name", "Region")

    def sales_by_country(self) -> DataFrame:
        """Sales per country name in whole units, largest first. The region need not exist."""
        totals = total_by(with_country(self._db, self._by_customer), "country_name")
        return format_totals_report(totals, "country_name", "Country", places=0)

    def country_rank_in_region(self) -> DataFrame:
        """The countries of each region, ranked by their unrounded sales."""
        totals = total_by(
            with_region(self._db, self._by_customer), "region_name", "country_name"
        )
        return _format_country_ranking(
            rank_small_groups(totals, ["region_name"], "amount"), "TotalRank"
        )

    def top_country_per_region(self) -> DataFrame:
        """The best-selling country of each region. Exact ties all stay."""
        totals = total_by(
            with_region(self._db, self._by_customer), "region_name", "country_name"
        )
        leaders = rank_small_groups(totals, ["region_name"], "amount").where("rank = 1")
        return _format_country_ranking(leaders, "CountryRegionalRank")

    def quarterly_customer_sales(self) -> DataFrame:
        """Sales per customer id and calendar quarter, in whole units."""
        report = self._by_quarter.select(*quarterly_columns())
        return report.orderBy("Year", "Quarter", "CustomerID")

    def top_customers_per_quarter(self, places: int = TOP_N) -> DataFrame:
        """The best customers of each quarter by their rounded sales. Ties at the cut stay."""
        return format_leaderboard(quarterly_leaders(self._by_quarter, places))

    def monthly_sales_rank(self) -> DataFrame:
        """The months of the year ranked by sales, all years pooled. Each line is rounded first."""
        rounded = lines_with_amounts(self._db).withColumn(
            "amount", F.round("amount", 0)
        )
        months = total_by(rounded, month("order_date").alias("month"))
        return (
            rank_small_groups(months, [], "amount")
            .orderBy("rank", "month")
            .select(
                month_name("month").alias("Month"),
                col("amount").cast("double").alias("Total"),
                col("rank").alias("TotalRank"),
            )
        )

    def longest_order_gap(self) -> DataFrame:
        """Each customer's longest stretch between two order lines, longest first.

        Gaps lie between lines, not days. A customer whose n lines all share one date has n - 1
        gaps of 0 days that tie in every respect, and each of them is reported.
        """
        db = self._db
        gaps = with_country(db, with_customer(db, longest_gaps(db.lines)))
        report = gaps.select(
            col("customer_id").alias("CustomerID"),
            col("first_name").alias("FirstName"),
            col("last_name").alias("LastName"),
            col("country_name").alias("Country"),
            col("gap_end").cast("string").alias("OrderDate"),
            col("gap_start").cast("string").alias("PreviousOrderDate"),
            col("gap_days").cast("double").alias("MaxDaysWithoutOrder"),
            "ties",
        )
        # Sorting on the tie number too lets many identical rows spread over several tasks.
        return (
            repeat_rows(report, "ties", "tie_no")
            .orderBy(desc("MaxDaysWithoutOrder"), desc("CustomerID"), "tie_no")
            .drop("ties", "tie_no")
        )

    def customer_names(self) -> DataFrame:
        """The distinct customer names in code point order, with or without orders."""
        names = customers_with_names(self._db).select(col("name").alias("Name"))
        return names.distinct().orderBy("Name")

    def top_customers(self, places: int = TOP_N) -> DataFrame:
        """The customers with the highest sales. Namesakes stay apart; the lower id wins a tie."""
        return top_n_rows(
            self._by_customer, [desc("amount"), "customer_id"], places
        ).select("place", "customer_id", "name", round_money("amount").alias("total"))

    def top_products_by_price(self, places: int = TOP_N) -> DataFrame:
        """The most expensive products, sold or not. The lower id wins a tie."""
        dearest = top_n_rows(
            self._db.products, [desc("unit_price"), "product_id"], places
        )
        return dearest.select("place", "product_id", "product_name", "unit_price")


# The reports that take no parameter, and the column whose sum serves as their control total.
PUBLISHED_REPORTS = {
    Reports.sales_by_customer: "Total",
    Reports.sales_by_region: "Total",
    Reports.sales_by_country: "Total",
    Reports.country_rank_in_region: "CountryTotal",
    Reports.top_country_per_region: "CountryTotal",
    Reports.quarterly_customer_sales: "Total",
    Reports.top_customers_per_quarter: "Total",
    Reports.monthly_sales_rank: "Total",
    Reports.longest_order_gap: "MaxDaysWithoutOrder",
    Reports.customer_names: None,
}


def write_reports(db: Database, draft: Draft) -> DataFrame:
    """Write the ``PUBLISHED_REPORTS`` to ``draft``. Seven share one pass over the order lines.

    Returns the rows and the control total of each report as it was written.
    """
    reports = Reports(db)

    def write(report: Callable[[Reports], DataFrame]) -> DataFrame:
        measure = PUBLISHED_REPORTS[report]
        figure = col(measure) if measure else lit(None)
        return draft.write(report.__name__, report(reports)).agg(
            lit(report.__name__).alias("report"),
            count("*").alias("row_count"),
            F.sum(figure.cast(AMOUNT_TYPE)).cast("double").alias("control_total"),
        )

    with scratch_scope(db.spark):
        reports.store_shared_totals()
        return union_all(run_concurrently(db.spark, write, PUBLISHED_REPORTS))


def get_customer_lines(
    db: Database, name: str, max_ids: int = MAX_IDS_IN_FILTER
) -> DataFrame:
    """The order lines of all customers called ``name``, which is only ever a value.

    Up to ``max_ids`` namesakes become a filter that reaches the Parquet scan, so the other lines
    are never shuffled. A more common name is resolved by a join.
    """
    namesakes = find_customer_ids_by_name(db, name)
    ids = [row.customer_id for row in namesakes.take(max_ids + 1)]
    if len(ids) <= max_ids:
        return db.lines.where(col("customer_id").isin(ids))
    return db.lines.join(namesakes, "customer_id", "left_semi").select(db.lines.columns)


def format_totals_report(
    totals: DataFrame, key: str, heading: str, places: int = 2
) -> DataFrame:
    """Show exact totals as a two-column report, sorted by their rounded ``Total``."""
    report = totals.select(
        col(key).alias(heading), round_money("amount", places).alias("Total")
    )
    return report.orderBy(desc("Total"), heading)


def quarterly_columns() -> list[Column]:
    """How ``quarterly_totals`` are shown: ``Quarter``, ``Year``, ``CustomerID`` and ``Total``."""
    return [
        quarter_label("order_date").alias("Quarter"),
        calendar_year("order_date").alias("Year"),
        col("customer_id").alias("CustomerID"),
        round_money("amount", 0).alias("Total"),
    ]


def quarterly_leaders(totals: DataFrame, places: int) -> DataFrame:
    """The ``quarterly_totals`` that rank ``places`` or better once rounded to whole units."""
    rounded = totals.withColumn("whole_units", F.round("amount", 0))
    # The calendar bounds the number of quarters.
    leaders = top_n_with_ties(
        rounded, ["order_date"], "whole_units", places, few_groups=True
    )
    return leaders.drop("whole_units")


def format_leaderboard(leaders: DataFrame) -> DataFrame:
    """Show ``quarterly_leaders`` in order of time and rank."""
    report = leaders.select(*quarterly_columns(), col("rank").alias("CustomerRank"))
    return report.orderBy("Year", "Quarter", "CustomerRank", "CustomerID")


def _format_country_ranking(ranked: DataFrame, rank_heading: str) -> DataFrame:
    return ranked.select(
        col("region_name").alias("Region"),
        col("country_name").alias("Country"),
        round_money("amount", 0).alias("CountryTotal"),
        col("rank").alias(rank_heading),
    ).orderBy("Region", rank_heading, "Country")
