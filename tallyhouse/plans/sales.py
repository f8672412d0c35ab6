"""Joins and aggregations shared by the reports.

*Sales* are rows with an exact ``amount``: priced order lines or their aggregates. Amounts are
additive, so lines are pre-aggregated per customer before the customer join. This avoids skew: a
customer with a third of all lines reaches that join as a single row.

Broadcast joins are never forced. Customers and products grow with the data, so Spark broadcasts
a table only when it is small enough, and otherwise shuffles and splits skewed partitions. Stored
tables are joined one at a time, because Spark knows the size of a table but not of a join result.
Bucketed order lines are joined to products without a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.functions.dates import quarter_start
from tallyhouse.functions.money import line_amount
from tallyhouse.functions.text import full_name
from tallyhouse.operators.sizing import hint_hash_join
from tallyhouse.sources.database import Database
from tallyhouse.sources.name_index import matches_full_name


def lines_with_amounts(db: Database, lines: DataFrame | None = None) -> DataFrame:
    """Inner join order lines to products and add each line's ``amount``.

    ``lines`` overrides the stored order lines, for example with a streaming micro-batch.
    """
    if lines is None and db.bucketed_lines:
        joined = db.bucketed_lines.with_products()
    else:
        joined = (db.lines if lines is None else lines).join(db.products, "product_id")
    return joined.withColumn("amount", line_amount())


def enriched_lines(db: Database, how: str = "inner") -> DataFrame:
    """Join order lines to products and customers and add each line's ``amount``.

    Use this when lines cannot be pre-aggregated per customer. The lines are not sorted.
    """
    if how == "inner" and db.bucketed_lines:
        return with_customer_skew_safe(db, lines_with_amounts(db))
    joined = with_customer_skew_safe(db, db.lines, how).join(
        hint_hash_join(db.products), "product_id", how
    )
    return joined.withColumn("amount", line_amount())


def purchase_lines(db: Database) -> DataFrame:
    """Filter order lines to positive quantities, which excludes returns."""
    return db.lines.where(col("quantity") > 0)


def total_by(sales: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the exact sum of ``amount``, grouped by ``keys``."""
    return sales.groupBy(*keys).agg(F.sum("amount").alias("amount"))


def total_quantity() -> Column:
    """Sum ``quantity`` as a decimal to avoid 64-bit integer overflow."""
    return F.sum(col("quantity").cast("decimal(20,0)")).alias("quantity")


def product_totals(db: Database, *keys: Column | str) -> DataFrame:
    """Aggregate sales by product and ``keys``, summing quantities before applying the price."""
    return lines_with_amounts(
        db, db.lines.groupBy("product_id", *keys).agg(total_quantity())
    )


def quarterly_totals(sales: DataFrame) -> DataFrame:
    """Aggregate sales by customer and quarter, with ``order_date`` set to the quarter start."""
    return total_by(
        sales, quarter_start("order_date").alias("order_date"), "customer_id"
    )


def customer_totals(db: Database, sales: DataFrame) -> DataFrame:
    """Aggregate sales per existing customer and add their ``name`` and ``country_id``."""
    totals = with_customer(db, total_by(sales, "customer_id"))
    return totals.select("customer_id", "name", "country_id", "amount")


def customers_with_names(db: Database) -> DataFrame:
    """Return the customers with their full ``name``."""
    return db.customers.withColumn("name", full_name())


def find_customer_ids_by_name(db: Database, name: str) -> DataFrame:
    """Return the ids of customers with exactly this full name, using the index if available."""
    if db.name_index is None:
        return db.customers.where(matches_full_name(name)).select("customer_id")
    return db.name_index.where(col("name") == name).select("customer_id")


def with_customer(db: Database, rows: DataFrame, how: str = "inner") -> DataFrame:
    """Join the customer columns and full ``name`` to ``rows`` on ``customer_id``."""
    return rows.join(customers_with_names(db), "customer_id", how)


def with_customer_skew_safe(
    db: Database, lines: DataFrame, how: str = "inner"
) -> DataFrame:
    """Like ``with_customer``, for unaggregated order lines that may be skewed by customer."""
    return lines.join(hint_hash_join(customers_with_names(db)), "customer_id", how)


def with_country(db: Database, rows: DataFrame, how: str = "inner") -> DataFrame:
    """Join the country columns to ``rows`` on ``country_id``."""
    return rows.join(db.countries, "country_id", how)


def with_region(db: Database, rows: DataFrame, how: str = "inner") -> DataFrame:
    """Join the country and region columns to ``rows``, which must have a ``country_id``."""
    return with_country(db, rows, how).join(db.regions, "region_id", how)


def with_category(db: Database, rows: DataFrame, how: str = "inner") -> DataFrame:
    """Join the category columns to ``rows`` on ``category_id``."""
    return rows.join(db.categories, "category_id", how)
