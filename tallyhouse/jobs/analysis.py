"""Trends, customer behaviour and product affinities, beyond the standard reports."""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import customers, products, trends
from tallyhouse.plans.reports import TOP_N
from tallyhouse.sources.database import open_database

# The last day of the latest closed fiscal year.
YEAR_END = date(2024, 12, 31)


def sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up sales by city, country, region and overall, per year and across all years."""
    return trends.sales_rollup(open_database(spark, folder))


def top_products_per_category(
    spark: SparkSession, folder: str, places: int = TOP_N
) -> DataFrame:
    """Find the best-selling products per category and year, including ties."""
    return trends.top_products_per_category(open_database(spark, folder), places)


def monthly_sales_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute month-over-month and year-over-year growth in each category's monthly sales."""
    return trends.monthly_sales_growth(open_database(spark, folder))


def trailing_sales_by_country(
    spark: SparkSession, folder: str, days: int = 28
) -> DataFrame:
    """Return each country's daily sales with trailing and year-to-date totals."""
    return trends.trailing_sales_by_country(open_database(spark, folder), days)


def customer_rank_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all customers per quarter and compute the quarter-over-quarter rank change."""
    return customers.rank_changes(open_database(spark, folder))


def customer_revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all customers by sales, with the cumulative share of total sales at each rank."""
    return customers.revenue_concentration(open_database(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute quarterly customer retention, with cohorts defined by first order quarter."""
    return customers.cohort_retention(open_database(spark, folder))


def overdue_customers(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Find customers who have been inactive for longer than their longest gap between orders."""
    return customers.overdue_customers(open_database(spark, folder), as_of)


def idle_products(
    spark: SparkSession, folder: str, year: int = YEAR_END.year
) -> DataFrame:
    """List the products with no sales in ``year``, including those that never sold."""
    return products.unsold_products(open_database(spark, folder), year)


def products_bought_together(
    spark: SparkSession, folder: str, min_customers: int = 3
) -> DataFrame:
    """Find product pairs that at least ``min_customers`` customers each bought on a single day."""
    return products.co_purchased_pairs(open_database(spark, folder), min_customers)


def frequent_product_sets(
    spark: SparkSession,
    folder: str,
    support: Fraction = Fraction(1, 500),
    min_baskets: int = 3,
) -> DataFrame:
    """Find frequent itemsets of any size. A basket is one customer's purchases on one day."""
    return products.frequent_product_sets(
        open_database(spark, folder), support, min_baskets
    )


def product_flow_rank(
    spark: SparkSession, folder: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score products with PageRank over the graph of customers' consecutive purchases."""
    return products.product_page_rank(open_database(spark, folder), iterations, damping)
