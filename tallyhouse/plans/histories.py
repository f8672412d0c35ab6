"""SCD Type 2 histories of customers and prices: one row per version, with its validity period."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, struct

from tallyhouse.functions.dates import calendar_year
from tallyhouse.functions.money import round_money
from tallyhouse.operators.lookups import get_last_per_key
from tallyhouse.operators.merging import merge_rows
from tallyhouse.operators.ordered import SortedGroups, lead, lag, row_number
from tallyhouse.operators.reshaping import union_all
from tallyhouse.plans.changes import accepted, latest_versions, validate_staged
from tallyhouse.plans.normalize import listed_items
from tallyhouse.plans.sales import lines_with_amounts
from tallyhouse.sources.database import Database
from tallyhouse.sources.export_files import EXPORT_ORDER
from tallyhouse.sources.schema import (
    CUSTOMER,
    ORDER_DETAIL,
    STAGED_CUSTOMERS,
    STAGED_ORDERS,
)


def customer_history(db: Database) -> DataFrame:
    """Build each customer's history from the stored row and every staged row that changes it.

    ``valid_from`` is null for the stored row and ``valid_to`` for the current one. Timestamp ties
    are broken by attribute values, so the result does not depend on arrival order.
    """
    staged = accepted(validate_staged(db, STAGED_CUSTOMERS, db[STAGED_CUSTOMERS]))
    changes = get_last_per_key(
        staged, ["customer_id", "changed_at"], CUSTOMER.attributes
    )
    timeline = db.customers.unionByName(changes, allowMissingColumns=True)
    attributes = struct(*CUSTOMER.attributes)
    versions = (
        SortedGroups.of(timeline, ["customer_id"], ["changed_at"])
        .scan(earlier_values=lag(attributes))
        .where(~attributes.eqNullSafe(col("earlier_values")))
        .scan(version=row_number(), valid_to=lead(col("changed_at")))
    )
    valid_from = col("changed_at").alias("valid_from")
    return versions.rows.select(
        "customer_id", "version", *CUSTOMER.attributes, valid_from, "valid_to"
    )


def relocation_effect(db: Database) -> DataFrame:
    """Aggregate yearly sales by the customer's country as of the order date and current country.

    Staged order lines are merged into the stored ones. Lines and versions are each aggregated to
    one row per customer and day before the union, so the number of days bounds each window.
    """
    staged = latest_versions(
        accepted(validate_staged(db, STAGED_ORDERS, db[STAGED_ORDERS]))
    )
    sales = lines_with_amounts(db, merge_rows(db.lines, staged, ORDER_DETAIL.key))
    daily_sales = sales.groupBy("customer_id", col("order_date").alias("day")).agg(
        count("*").alias("lines"), F.sum("amount").alias("amount")
    )
    versioned_country = struct("version", "country_id")
    daily_versions = (
        customer_history(db)
        .groupBy("customer_id", col("valid_from").cast("date").alias("day"))
        .agg(
            F.min(versioned_country).alias("first"),
            F.max(versioned_country).alias("last"),
        )
    )
    # The range frame includes all rows of the day, so a country change applies to same-day orders.
    as_of_window = Window.partitionBy("customer_id").orderBy("day")
    full_window = as_of_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    as_of_version = coalesce(
        F.max("last").over(as_of_window), F.min("first").over(full_window)
    )
    group_keys = {
        "order_year": calendar_year("day"),
        "country_id_then": as_of_version["country_id"],
        "country_id_now": F.max("last").over(full_window)["country_id"],
    }
    return (
        union_all([daily_sales, daily_versions])
        .withColumns(group_keys)
        .dropna(subset=["lines", "country_id_now"])
        .groupBy(*group_keys)
        .agg(
            F.sum("lines").alias("line_count"),
            count_distinct("customer_id").alias("customer_count"),
            round_money(F.sum("amount")).alias("total"),
        )
    )


def product_price_history(records: DataFrame) -> DataFrame:
    """Return one row per product and period of unchanged price, using each day's last listing.

    Window partitions stay small because each product has at most one row per day.
    """
    listings = listed_items(records, "product", "price", "order_date").dropna()
    daily_prices = get_last_per_key(listings, ["product", "order_date"], EXPORT_ORDER)
    date_window = Window.partitionBy("product").orderBy("order_date")
    return (
        daily_prices.withColumn("earlier_price", F.lag("price").over(date_window))
        .where(~col("price").eqNullSafe(col("earlier_price")))
        .select(
            col("product").alias("product_name"),
            col("order_date").alias("valid_from"),
            F.lead("order_date").over(date_window).alias("valid_to"),
            col("price").alias("unit_price"),
        )
    )


def current_prices(listings: DataFrame) -> DataFrame:
    """Return each product's last listing in export order, with the sum of all its ``entries``.

    The output has the same schema as the input, so this function can also merge batch results.
    """
    latest_listing = F.max(struct(*EXPORT_ORDER, "unit_price", "category_name"))
    return (
        listings.groupBy("product_name")
        .agg(latest_listing.alias("last"), F.sum("entries").alias("entries"))
        .select("product_name", "last.*", "entries")
    )
