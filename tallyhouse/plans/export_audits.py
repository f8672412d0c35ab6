"""Audit reports for data that a load silently drops or changes.

Names are resolved against the same tables that the load would build, which keeps the audits
consistent with the load rules.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    isnull,
    least,
    split,
    when,
)

from tallyhouse.functions.money import line_amount, round_money
from tallyhouse.functions.text import has_multiple_words, strip
from tallyhouse.plans.normalize import (
    LIST_COLUMNS,
    listed_items,
    extract_locations,
    normalize,
    resolve,
    with_full_name,
)
from tallyhouse.plans.sales import total_quantity
from tallyhouse.sources.database import Database
from tallyhouse.sources.export_files import EXPORT_ORDER, LIST_SEPARATOR, RECORD_ORDER
from tallyhouse.sources.schema import COUNTRY, CUSTOMER, PRODUCT
from tallyhouse.sources.storage import materialize


def parse_all_items(records: DataFrame) -> DataFrame:
    """Parse typed items up to each record's longest list. Invalid or missing values are null."""
    return listed_items(records, *LIST_COLUMNS, to_longest=True).select(
        *EXPORT_ORDER, *LIST_COLUMNS
    )


def rejected_records(records: DataFrame) -> DataFrame:
    """Return records that yield no customer, with the reason. Requires the ``line_text`` column."""
    countries = normalize(materialize(extract_locations(records).distinct())).countries
    rejected = _validate_records(records, countries).where(col("reason").isNotNull())
    return rejected.select(
        *RECORD_ORDER, "reason", strip("line_text").alias("line_text")
    )


def rejected_purchases(records: DataFrame) -> DataFrame:
    """Return source purchases that yield no order line, with the rejection reason."""
    rejected = _validate_purchases(records, normalize(records)).where(
        col("reason").isNotNull()
    )
    return rejected.select(*EXPORT_ORDER, "product", "reason")


def reconcile_files(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Reconcile source and loaded counts per file in ``lines``, including header-only files."""
    loaded_db = normalize(records)
    record_stats = (
        _validate_records(records, loaded_db.countries)
        .groupBy("file_name")
        .agg(count("*").alias("records"), count_if(isnull("reason")).alias("customers"))
    )
    purchase_stats = (
        _validate_purchases(records, loaded_db)
        .groupBy("file_name")
        .agg(
            count("*").alias("listed_items"),
            count_if(isnull("reason")).alias("order_lines"),
            round_money(F.sum(when(isnull("reason"), line_amount()))).alias(
                "loaded_total"
            ),
        )
    )
    files = lines.select("file_name").distinct()
    return (
        files.join(record_stats, "file_name", "left")
        .join(purchase_stats, "file_name", "left")
        .fillna(0)
    )


def repricing_effect(records: DataFrame) -> DataFrame:
    """Compare each product's sales at its listed prices with sales at its single loaded price."""
    customers, products = normalize(records).load(CUSTOMER, PRODUCT)
    listed_total = F.sum(line_amount("price"))
    loaded_total = F.sum(line_amount())
    repriced_lines = when(col("price") != col("unit_price"), col("lines")).otherwise(0)
    return (
        _explode_purchases(records, customers, "price")
        .dropna()
        .groupBy(col("product").alias("product_name"), "price")
        .agg(count("*").alias("lines"), total_quantity())
        .join(products, "product_name")
        .groupBy("product_name")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum(repriced_lines).alias("repriced_lines"),
            round_money(listed_total).alias("listed_total"),
            round_money(loaded_total).alias("loaded_total"),
            round_money(loaded_total - listed_total).alias("difference"),
        )
    )


def country_region_conflicts(records: DataFrame) -> DataFrame:
    """Find countries with multiple regions. Customers are assigned to the last region by name."""
    country_window = Window.partitionBy("country")
    location_counts = extract_locations(records).groupBy("country", "region").count()
    return (
        location_counts.withColumn("regions", count("*").over(country_window))
        .withColumn(
            "gets_customers", col("region") == F.max("region").over(country_window)
        )
        .where(col("regions") > 1)
        .select(
            col("country").alias("country_name"),
            col("region").alias("region_name"),
            col("count").alias("records"),
            "gets_customers",
        )
    )


def _validate_records(records: DataFrame, countries: DataFrame) -> DataFrame:
    """Add each record's first rejection ``reason``, or null if it yields a customer."""
    reason = (
        when(col("name") == "", "blank")
        .when(isnull("country"), "too_short")
        .when(~has_multiple_words("name"), "one_word_name")
        .when(isnull("country_id"), "unknown_country")
    )
    resolved = resolve(with_full_name(records), "country", COUNTRY, countries, "left")
    return resolved.withColumn("reason", reason)


def _validate_purchases(records: DataFrame, loaded_db: Database) -> DataFrame:
    """Return each purchase with its first rejection ``reason``, or null if it yields a line."""
    customers, products = loaded_db.load(CUSTOMER, PRODUCT)
    reason = (
        when(isnull("full_items"), "short_record")
        .when(isnull("customer_id"), "unknown_customer")
        .when(col("item_no") > col("full_items"), "short_list")
        .when(isnull("product_id"), "unknown_product")
        .when(isnull("quantity"), "bad_quantity")
        .when(isnull("order_date"), "bad_date")
    )
    prices = products.withColumnRenamed("product_name", "product")
    purchases = _explode_purchases(records, customers).join(prices, "product", "left")
    return purchases.withColumn("reason", reason)


def _explode_purchases(
    records: DataFrame, customers: DataFrame, *columns: str
) -> DataFrame:
    """Explode product entries with their nullable customer, quantity, date and extra ``columns``.

    ``full_items`` is the length of the shorter of the record's quantity and date lists.
    """
    lengths = [
        array_size(split(name, LIST_SEPARATOR)) for name in ("quantities", "dates")
    ]
    resolved = resolve(
        with_full_name(records), "name", CUSTOMER, customers, "left"
    ).withColumn("full_items", when(col("dates").isNotNull(), least(*lengths)))
    columns = ("product", "quantity", "order_date", *columns)
    items = listed_items(
        resolved, *columns, keep=["customer_id", "full_items"], to_longest=True
    )
    return items.where(col("product").isNotNull())
