"""Product analytics: market basket analysis, purchase transitions and unsold products."""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, size

from tallyhouse.functions.money import safe_divide
from tallyhouse.operators.baskets import find_frequent_itemsets, find_frequent_pairs
from tallyhouse.operators.graphs import page_rank
from tallyhouse.operators.ordered import SortedGroups, lag
from tallyhouse.plans.sales import purchase_lines, with_category
from tallyhouse.sources.database import Database
from tallyhouse.sources.storage import materialize


def unsold_products(db: Database, year: int) -> DataFrame:
    """Return products with no sales in ``year``, with their last prior sale date, if any."""
    last_sales = (
        purchase_lines(db)
        .where(col("order_date") <= date(year, 12, 31))
        .groupBy("product_id")
        .agg(F.max("order_date").alias("last_sale_date"))
    )
    return (
        with_category(db, db.products, "left")
        .join(last_sales, "product_id", "left")
        .where(~F.year("last_sale_date").eqNullSafe(year))
        .select("product_id", "product_name", "category_name", "last_sale_date")
    )


def co_purchased_pairs(db: Database, min_customers: int) -> DataFrame:
    """Return product pairs that at least ``min_customers`` customers each bought in one day."""
    return find_frequent_pairs(_baskets(db), min_customers).select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        col("buyers").alias("customers"),
        safe_divide(col("buyers"), col("buyers_a")).alias("share_of_a"),
        safe_divide(col("buyers"), col("buyers_b")).alias("share_of_b"),
    )


def frequent_product_sets(
    db: Database, min_support: Fraction, min_baskets: int
) -> DataFrame:
    """Return product itemsets that meet both the ``min_support`` and ``min_baskets`` thresholds."""
    return find_frequent_itemsets(_baskets(db), min_support, min_baskets).select(
        col("items").alias("product_ids"),
        size("items").cast("bigint").alias("set_size"),
        "baskets",
        "support",
    )


def product_page_rank(db: Database, iterations: int, damping: float) -> DataFrame:
    """Compute the PageRank of each purchased product in the purchase transition graph."""
    nodes = purchase_lines(db).select(col("product_id").alias("node")).distinct()
    scores = page_rank(
        nodes, materialize(count_transitions(purchase_lines(db))), iterations, damping
    )
    return scores.withColumnRenamed("node", "product_id")


def count_transitions(lines: DataFrame) -> DataFrame:
    """Count how often (``weight``) customers bought another product ``dst`` right after ``src``."""
    projected = lines.select(
        "customer_id", "order_date", "order_id", col("product_id").alias("dst")
    )
    sorted_groups = SortedGroups.of(
        projected, ["customer_id"], ["order_date", "order_id"]
    )
    transitions = sorted_groups.scan(src=lag(col("dst"))).rows.where(
        col("src") != col("dst")
    )
    return transitions.groupBy("src", "dst").agg(count("*").alias("weight"))


def _baskets(db: Database) -> DataFrame:
    """Return purchases as basket items, with one basket per customer and day."""
    return purchase_lines(db).select(
        col("customer_id").alias("buyer"),
        col("order_date").alias("basket"),
        col("product_id").alias("item"),
    )
