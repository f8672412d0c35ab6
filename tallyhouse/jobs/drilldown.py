"""Intermediate load and report steps as standalone jobs, to trace a figure to its source rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, length, month

from tallyhouse.functions.dates import calendar_year, month_name, quarter_label
from tallyhouse.functions.money import round_money
from tallyhouse.functions.text import strip
from tallyhouse.jobs.reports import KEY_ACCOUNT
from tallyhouse.operators.lookups import get_max_rows_per_key
from tallyhouse.operators.ordered import add_sequential_ids
from tallyhouse.operators.ranking import top_n_rows, rank_small_groups, top_n_with_ties
from tallyhouse.operators.reshaping import repeat_rows
from tallyhouse.plans import gaps, normalize, sales
from tallyhouse.plans.reports import TOP_N, get_customer_lines
from tallyhouse.plans.sales import total_by, lines_with_amounts
from tallyhouse.sources.database import open_database
from tallyhouse.sources.export_files import (
    EXPORT_ORDER,
    RECORD_ORDER,
    read_landed_records,
)
from tallyhouse.sources.schema import CUSTOMER, EXPORT_LINES, ORDER_DETAIL


def trimmed_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each export line as trimmed by the load, with the number of characters removed."""
    trimmed_text = strip("line_text")
    chars_removed = (length("line_text") - length(trimmed_text)).cast("bigint")
    lines_df = open_database(spark, folder)[EXPORT_LINES]
    return lines_df.select(
        *RECORD_ORDER,
        trimmed_text.alias("line_text"),
        chars_removed.alias("trimmed_characters")
    )


def complete_records(spark: SparkSession, folder: str) -> DataFrame:
    """List the records with all eleven fields, a first and last name, and a region."""
    parsed_df = normalize.parse_customer_names(read_landed_records(spark, folder))
    complete_df = parsed_df.where(col("dates").isNotNull() & (col("region") != ""))
    return complete_df.select(*RECORD_ORDER, "name", "country", "region")


def listed_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first and last name that the load parses from each record."""
    parsed_df = normalize.parse_customer_names(read_landed_records(spark, folder))
    return parsed_df.select(*RECORD_ORDER, "first_name", "last_name")


def listed_places(spark: SparkSession, folder: str) -> DataFrame:
    """List the distinct (country, region) pairs in the export."""
    return normalize.extract_locations(read_landed_records(spark, folder)).distinct()


def listed_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Zip each record's categories with their descriptions, truncating to the shorter list."""
    return normalize.listed_items(
        read_landed_records(spark, folder), "category", "description"
    )


def listed_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the parsed price and quantity at each list position, or null if invalid."""
    records_df = read_landed_records(spark, folder)
    return normalize.listed_items(records_df, "price", "quantity", to_longest=True)


def listed_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the parsed date at each list position, or null if invalid."""
    return normalize.listed_items(read_landed_records(spark, folder), "order_date")


def last_listed_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Find each product's last occurrence in the export with a category and a valid price."""
    latest_df = normalize.get_latest_listings(
        normalize.extract_prices(read_landed_records(spark, folder))
    )
    return latest_df.select("product_name", "unit_price", "category", *EXPORT_ORDER)


def matched_records(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each export record to a stored customer by name."""
    parsed_df = normalize.parse_customer_names(read_landed_records(spark, folder))
    matched_df = normalize.resolve(
        parsed_df, "name", CUSTOMER, open_database(spark, folder).customers
    )
    return matched_df.select(*RECORD_ORDER, "name", "customer_id")


def customer_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Return every customer id with the full name used in reports."""
    return sales.customers_with_names(open_database(spark, folder)).select(
        "customer_id", "name"
    )


def customer_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the country and region to which each customer's sales are attributed."""
    db = open_database(spark, folder)
    locations_df = sales.with_region(db, db.customers)
    return locations_df.select("customer_id", "city", "country_name", "region_name")


def customer_lines(
    spark: SparkSession, folder: str, name: str = KEY_ACCOUNT
) -> DataFrame:
    """List the named customer's order lines as stored, including those with unknown products."""
    return get_customer_lines(open_database(spark, folder), name)


def line_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the unrounded amount of every order line whose product exists."""
    lines_df = lines_with_amounts(open_database(spark, folder))
    return lines_df.select("order_id", "unit_price", "quantity", "amount")


def rounded_line_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return every line's amount rounded to cents and to whole units, as in the reports."""
    return lines_with_amounts(open_database(spark, folder)).select(
        "order_id",
        round_money("amount").alias("to_cents"),
        round_money("amount", 0).alias("to_units"),
    )


def named_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return order lines with a known customer and product, enriched with names and amounts."""
    lines_df = sales.enriched_lines(open_database(spark, folder))
    return lines_df.select(
        "order_id", "name", "product_name", "order_date", "quantity", "amount"
    )


def lines_by_recency(spark: SparkSession, folder: str) -> DataFrame:
    """List all order lines, sorted by date descending and then by order id."""
    return open_database(spark, folder).lines.orderBy(desc("order_date"), "order_id")


def sales_journal(spark: SparkSession, folder: str) -> DataFrame:
    """Number all order lines consecutively by date, so late-arriving lines sort chronologically."""
    lines_df = open_database(spark, folder).lines
    numbered_df = add_sequential_ids(lines_df, ["order_date", "order_id"], "entry_no")
    return numbered_df.select("entry_no", *lines_df.columns)


def lines_per_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Count the order lines included in each quarter of the quarterly reports."""
    keys = [
        calendar_year("order_date").alias("Year"),
        quarter_label("order_date").alias("Quarter"),
    ]
    lines_df = lines_with_amounts(open_database(spark, folder))
    return lines_df.groupBy(*keys).agg(count("*").alias("line_count"))


def lines_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Count the order lines included in each month of the monthly ranking."""
    lines_df = lines_with_amounts(open_database(spark, folder))
    counts_df = lines_df.groupBy(month("order_date").alias("month")).count()
    return counts_df.select(
        month_name("month").alias("Month"), col("count").alias("line_count")
    )


def monthly_rounding_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Compare monthly totals when rounding before summing, as the ranking does, and after."""
    return (
        lines_with_amounts(open_database(spark, folder))
        .groupBy(month("order_date").alias("month"))
        .agg(
            F.sum(F.round("amount", 0)).cast("double").alias("rounded_first"),
            round_money(F.sum("amount")).alias("rounded_last"),
        )
        .select(month_name("month").alias("Month"), "rounded_first", "rounded_last")
    )


def sales_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Compute total sales for every product that has order lines."""
    totals_df = sales.product_totals(open_database(spark, folder))
    return totals_df.select("product_id", round_money("amount").alias("total"))


def yearly_sales_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the calendar years by sales."""
    year = calendar_year("order_date").alias("order_year")
    totals_df = total_by(lines_with_amounts(open_database(spark, folder)), year)
    ranked_df = rank_small_groups(totals_df, [], "amount")
    return ranked_df.select("order_year", round_money("amount").alias("total"), "rank")


def month_rank_in_year(spark: SparkSession, folder: str) -> DataFrame:
    """Rank months by sales within each year, unlike the monthly ranking, which combines years."""
    keys = [
        calendar_year("order_date").alias("order_year"),
        month("order_date").alias("month"),
    ]
    totals_df = total_by(lines_with_amounts(open_database(spark, folder)), *keys)
    return rank_small_groups(totals_df, ["order_year"], "amount").select(
        "order_year",
        month_name("month").alias("month_name"),
        round_money("amount").alias("total"),
        "rank",
    )


def top_customers_per_country(
    spark: SparkSession, folder: str, places: int = TOP_N
) -> DataFrame:
    """Find the top customers by sales in each country, including ties."""
    db = open_database(spark, folder)
    totals_df = sales.with_country(
        db, sales.customer_totals(db, lines_with_amounts(db))
    )
    return top_n_with_ties(totals_df, ["country_name"], "amount", places).select(
        "country_name", "customer_id", round_money("amount").alias("total"), "rank"
    )


def largest_lines(spark: SparkSession, folder: str, places: int = TOP_N) -> DataFrame:
    """Find the order lines with the largest amounts."""
    lines_df = lines_with_amounts(open_database(spark, folder))
    top_lines_df = top_n_rows(lines_df, [desc("amount"), "order_id"], places)
    return top_lines_df.select("place", *ORDER_DETAIL.columns, "amount")


def order_days(spark: SparkSession, folder: str) -> DataFrame:
    """List each customer's distinct order dates, each with the previous order date."""
    return gaps.previous_order_days(open_database(spark, folder).lines)


def repeat_order_days(spark: SparkSession, folder: str) -> DataFrame:
    """Count returning customers (those who also ordered on an earlier date) per order date."""
    returning_df = order_days(spark, folder).where(col("previous_date").isNotNull())
    return returning_df.groupBy("order_date").agg(
        count("*").alias("returning_customers")
    )


def order_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """List every gap between a customer's consecutive order dates, with its length in days."""
    return gaps.all_gaps(open_database(spark, folder).lines)


def order_gap_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Return each returning customer's first order date and their shortest and longest gap."""
    return (
        order_gaps(spark, folder)
        .groupBy("customer_id")
        .agg(
            F.min("previous_date").alias("first_order_date"),
            F.min("gap_days").alias("shortest_gap_days"),
            F.max("gap_days").alias("longest_gap_days"),
        )
    )


def tied_longest_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """List each customer's longest gaps, including ties. The report shows only the earliest."""
    max_gaps_df = get_max_rows_per_key(
        order_gaps(spark, folder), ["customer_id"], "gap_days"
    )
    same_day_df = gaps.longest_gaps(open_database(spark, folder).lines).where(
        "gap_days = 0"
    )
    column_mapping = {"gap_start": "previous_date", "gap_end": "order_date"}
    same_day_ties_df = repeat_rows(same_day_df, "ties", "tie_no").withColumnsRenamed(
        column_mapping
    )
    return max_gaps_df.unionByName(same_day_ties_df.drop("ties", "tie_no"))


def earliest_longest_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the earliest longest gap per customer id, as in the report, including unknown ids."""
    return gaps.longest_gaps(open_database(spark, folder).lines).drop("ties")
