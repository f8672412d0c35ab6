"""Data quality audits for stored rows that are valid but suspicious."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    isnull,
    lit,
    max_by,
    nullif,
    nvl,
    posexplode,
    struct,
    when,
)

from tallyhouse.functions.dates import days_between, quarter_start
from tallyhouse.functions.money import line_amount, round_money
from tallyhouse.functions.text import ascii_lower
from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.lookups import join_lookup
from tallyhouse.operators.medians import histogram_medians
from tallyhouse.operators.sizing import hint_hash_join
from tallyhouse.plans.changes import accepted, validate_staged
from tallyhouse.plans.sales import (
    customers_with_names,
    total_quantity,
    with_customer,
    with_region,
)
from tallyhouse.sources.database import Database
from tallyhouse.sources.schema import ORDER_DETAIL, STAGED_ORDERS
from tallyhouse.sources.storage import materialize

# Represents any 64-bit quantity, and its deviation from the median, without loss of precision.
_QUANTITY_DECIMAL_TYPE = "decimal(23,2)"


def customers_with_duplicate_names(db: Database) -> DataFrame:
    """Return customers who share a name, with the id that a load assigns all their orders to."""
    customers = customers_with_names(db)
    duplicate_names = (
        customers.groupBy("name")
        .agg(
            count("*").alias("namesakes"),
            F.max("customer_id").alias("resolved_id"),
            max_by("country_id", "customer_id").alias("resolved_country"),
        )
        .where(col("namesakes") > 1)
    )
    return (
        join_lookup(customers, duplicate_names, "name")
        .join(db.lines.groupBy("customer_id").count(), "customer_id", "left")
        .select(
            "customer_id",
            "name",
            "namesakes",
            "resolved_id",
            (col("country_id") != col("resolved_country")).alias("other_country"),
            nvl("count", lit(0)).alias("line_count"),
        )
    )


def duplicate_order_lines(db: Database) -> DataFrame:
    """Return groups of lines that differ only by id, with the sales added by the duplicates."""
    duplicates = (
        db.lines.groupBy(ORDER_DETAIL.attributes)
        .agg(count("*").alias("copies"), F.min("order_id").alias("first_order_id"))
        .where(col("copies") > 1)
    )
    surplus = round_money(line_amount() * (col("copies") - 1))
    with_prices = duplicates.join(db.products, "product_id", "left")
    return with_prices.select(*duplicates.columns, surplus.alias("surplus_total"))


def sales_by_missing_reference(db: Database) -> DataFrame:
    """Aggregate lines and sales by first ``missing`` parent: product, customer, country or region.

    Each report drops lines missing a reference it needs, so this reconciles their grand totals.
    Lines labeled ``nothing`` appear in every report; lines without a product have no amount.
    """
    lines = db.lines.join(db.products, "product_id", "left")
    per_customer = lines.groupBy(
        "customer_id", isnull("unit_price").alias("no_product")
    ).agg(count("*").alias("lines"), F.sum(line_amount()).alias("amount"))
    missing_reference = (
        when(col("no_product"), "product")
        .when(isnull("name"), "customer")
        .when(isnull("country_name"), "country")
        .when(isnull("region_name"), "region")
        .otherwise("nothing")
    )
    return (
        with_region(db, with_customer(db, per_customer, "left"), "left")
        .groupBy(missing_reference.alias("missing"))
        .agg(
            F.sum("lines").alias("line_count"),
            round_money(F.sum("amount")).alias("total"),
        )
    )


def late_arriving_lines(db: Database, grace_days: int) -> DataFrame:
    """Return new lines first staged more than ``grace_days`` after their order date.

    A line is new if its id is not stored yet, and its earliest accepted version is used. Stored
    lines have no ingestion timestamp. ``restates_quarter`` flags lines that arrived after the
    end of their quarter.
    """
    staged = accepted(validate_staged(db, STAGED_ORDERS, db[STAGED_ORDERS]))
    first_version = F.min(struct("changed_at", *ORDER_DETAIL.attributes)).alias("first")
    entry_date = col("entered_at").cast("date")
    return (
        staged.groupBy("order_id")
        .agg(first_version)
        .join(db.lines, "order_id", "left_anti")
        .select("order_id", "first.*")
        .select(*ORDER_DETAIL.columns, col("changed_at").alias("entered_at"))
        .withColumn("days_late", days_between("order_date", entry_date))
        .where(col("days_late") > grace_days)
        .withColumn("restates_quarter", col("order_date") < quarter_start(entry_date))
    )


def returns_exceeding_purchases(db: Database) -> DataFrame:
    """Find days that end with a customer's cumulative returns of a product exceeding purchases.

    Only days on which the balance decreased are included. Aggregation is limited to
    customer-product pairs with a return, and the window runs over one row per day.
    """
    keys = ["customer_id", "product_id"]
    return_keys = materialize(
        db.lines.where(col("quantity") < 0).select(keys).distinct()
    )
    matched_lines = db.lines.join(hint_hash_join(return_keys), keys, "left_semi")
    daily = matched_lines.groupBy(*keys, "order_date").agg(total_quantity())
    balance = F.sum("quantity").over(Window.partitionBy(keys).orderBy("order_date"))
    return (
        daily.withColumn("balance", balance)
        .where((col("quantity") < 0) & (col("balance") < 0))
        .select(
            *keys,
            "order_date",
            *(col(c).cast("bigint") for c in ("quantity", "balance"))
        )
    )


def quantity_outliers(db: Database, min_lines: int, threshold: int) -> DataFrame:
    """Return lines more than ``threshold`` MADs from their product's median quantity.

    The MAD (median absolute deviation) is reported as ``spread`` and floored at 1 for the
    comparison. Products with fewer than ``min_lines`` lines are excluded. Both medians are exact
    and computed from a histogram, so the lines themselves are never sorted.
    """
    counts = materialize(db.lines.groupBy("product_id", "quantity").count())
    totals = counts.groupBy("product_id").agg(F.sum("count").alias("total"))
    histogram = join_lookup(
        counts, totals.where(col("total") >= min_lines), "product_id"
    )
    histogram = histogram.withColumn(
        "value", col("quantity").cast(_QUANTITY_DECIMAL_TYPE)
    )

    medians = histogram_medians(histogram, ["product_id"], "value")
    deviation = F.abs(col("value") - col("median")).cast(_QUANTITY_DECIMAL_TYPE)
    deviations = join_lookup(histogram, medians, "product_id").withColumn(
        "distance", deviation
    )
    deviations = materialize(deviations)
    deviation_counts = deviations.groupBy("product_id", "total", "distance").agg(
        F.sum("count").alias("count")
    )
    mads = histogram_medians(deviation_counts, ["product_id"], "distance").toDF(
        "product_id", "spread"
    )

    is_outlier = col("distance") > threshold * greatest("spread", lit(1))
    outliers = materialize(
        join_lookup(deviations, mads, "product_id").where(is_outlier)
    )
    return db.lines.join(outliers, ["product_id", "quantity"]).select(
        "order_id",
        "product_id",
        "quantity",
        col("median").cast("double").alias("median_quantity"),
        col("spread").cast("double"),
    )


def customer_identity_groups(db: Database) -> DataFrame:
    """Group customers in the same city who are transitively linked by name or address.

    Each row gets an edge to the lowest id with the same name or address rather than to every
    match, so the edge count stays linear even for very common names.
    """
    attributes = posexplode(array("name", nullif("address", lit(""))))
    candidates = (
        customers_with_names(db)
        .where(col("city") != "")
        .select("customer_id", "country_id", "city", attributes.alias("kind", "trait"))
        .where(col("trait").isNotNull())
        .withColumns({"city": ascii_lower("city"), "trait": ascii_lower("trait")})
    )
    match_keys = ["country_id", "city", "kind", "trait"]
    matches = candidates.groupBy(*match_keys).agg(
        F.min("customer_id").alias("dst"), count("*").alias("rows")
    )
    edges = join_lookup(candidates, matches.where(col("rows") > 1), match_keys)
    components = connected_components(
        edges.select(col("customer_id").alias("src"), "dst")
    )

    group_sizes = components.groupBy("component").agg(
        (count("*") + 1).alias("group_size")
    )
    members = join_lookup(components, group_sizes, "component").unionByName(
        group_sizes.withColumn("node", col("component"))
    )
    return db.customers.join(members, col("customer_id") == col("node"), "left").select(
        "customer_id",
        nvl("component", "customer_id").alias("group_id"),
        nvl("group_size", lit(1)).alias("group_size"),
    )
