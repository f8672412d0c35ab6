"""Standard sales reports over a stored database."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import listings
from tallyhouse.plans.reports import TOP_N, Reports, write_reports
from tallyhouse.sources.database import open_database
from tallyhouse.sources.storage import output_folder
from tallyhouse.sources.versions import Draft

# Default customer for the single-customer reports.
KEY_ACCOUNT = "Tavrin O'Quellmar"


def customer_order_history(
    spark: SparkSession, folder: str, name: str = KEY_ACCOUNT
) -> DataFrame:
    """List the given customer's order lines with their amounts."""
    return _open_reports(spark, folder).customer_order_history(name)


def customer_total(
    spark: SparkSession, folder: str, name: str = KEY_ACCOUNT
) -> DataFrame:
    """Return total sales for the given customer."""
    return _open_reports(spark, folder).customer_total(name)


def sales_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return total sales by customer name, in descending order."""
    return _open_reports(spark, folder).sales_by_customer()


def sales_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Return total sales by region, in descending order."""
    return _open_reports(spark, folder).sales_by_region()


def sales_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return total sales by country, rounded to whole currency units, in descending order."""
    return _open_reports(spark, folder).sales_by_country()


def country_rank_in_region(spark: SparkSession, folder: str) -> DataFrame:
    """Rank countries by sales within each region."""
    return _open_reports(spark, folder).country_rank_in_region()


def top_country_per_region(spark: SparkSession, folder: str) -> DataFrame:
    """Return the country with the highest sales in each region."""
    return _open_reports(spark, folder).top_country_per_region()


def quarterly_customer_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return total sales by customer and calendar quarter."""
    return _open_reports(spark, folder).quarterly_customer_sales()


def top_customers_per_quarter(
    spark: SparkSession, folder: str, places: int = TOP_N
) -> DataFrame:
    """Return the top customers by sales in each quarter, including ties."""
    return _open_reports(spark, folder).top_customers_per_quarter(places)


def monthly_sales_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank calendar months by total sales across all years."""
    return _open_reports(spark, folder).monthly_sales_rank()


def longest_order_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's longest gap between consecutive orders."""
    return _open_reports(spark, folder).longest_order_gap()


def customer_names(spark: SparkSession, folder: str) -> DataFrame:
    """List the customer names that the single-customer reports accept."""
    return _open_reports(spark, folder).customer_names()


def top_customers(spark: SparkSession, folder: str, places: int = TOP_N) -> DataFrame:
    """Return the customers with the highest sales."""
    return _open_reports(spark, folder).top_customers(places)


def top_products_by_price(
    spark: SparkSession, folder: str, places: int = TOP_N
) -> DataFrame:
    """Return the most expensive products."""
    return _open_reports(spark, folder).top_products_by_price(places)


def preview_rows(spark: SparkSession, folder: str, count: int = 5) -> DataFrame:
    """Return the ``count`` rows with the lowest IDs from each stored table."""
    return listings.preview(open_database(spark, folder), count)


def publish_reports(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Refresh every report that takes no parameters, each in its own folder under ``target``.

    The reports are published atomically. Returns each written report's row count and control total.
    """
    with Draft(spark, output_folder(spark, target)) as draft:
        return write_reports(open_database(spark, folder), draft)


def _open_reports(spark: SparkSession, folder: str) -> Reports:
    return Reports(open_database(spark, folder))
