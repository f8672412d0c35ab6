"""Recommend products to each customer by popularity and category affinity.

Products are ranked by buyer count, both per category and globally; the ``shelf`` column identifies
the ranking. A customer's affinity (``pull``) for a category is the number of its products they
bought, and every customer has the same small affinity for the global ranking. A product's score
is the affinity times its share of the ranking, taking the higher of its two rankings.

The exact top k is found without cross joining customers and products: if a customer bought n
products in a ranking, its top k unpurchased products are within the first n + k. The score at
that depth is also a lower bound that prunes candidates from the customer's other rankings.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, explode, lit, nvl, when

from tallyhouse.operators.lookups import join_lookup
from tallyhouse.operators.ordered import SortedGroups, row_number
from tallyhouse.operators.reshaping import repeat_rows
from tallyhouse.plans.sales import purchase_lines
from tallyhouse.sources.database import Database
from tallyhouse.sources.storage import materialize

ALL_CATEGORIES = "all"
GLOBAL_PRIOR_WEIGHT = 5


def recommend_products(db: Database, cutoff: date, top_k: int) -> DataFrame:
    """Return the ``top_k`` products that each customer did not buy before ``cutoff``.

    Only purchases before ``cutoff`` are used, and only products in those purchases are recommended.
    """
    purchases = (
        purchase_lines(db)
        .where(col("order_date") < cutoff)
        .select("customer_id", "product_id")
    )
    categories = db.products.select("product_id", "category_id")
    history = materialize(purchases.distinct().join(categories, "product_id"))
    ranking_keys = array(col("category_id").cast("string"), lit(ALL_CATEGORIES))
    keyed_purchases = history.withColumn("shelf", explode(ranking_keys))

    affinity = when(col("shelf") == ALL_CATEGORIES, GLOBAL_PRIOR_WEIGHT).otherwise(
        count("*")
    )
    affinities = keyed_purchases.groupBy("customer_id", "shelf").agg(
        affinity.alias("pull"), (count("*") + top_k).alias("depth")
    )
    scores = (
        _candidates(affinities, _rank_by_popularity(keyed_purchases))
        .join(history, ["customer_id", "product_id"], "left_anti")
        .groupBy("customer_id", "product_id")
        .agg(F.max("score").alias("score"))
    )
    rank_window = Window.partitionBy("customer_id").orderBy(desc("score"), "product_id")
    return (
        scores.withColumn("place", F.row_number().over(rank_window))
        .where(col("place") <= top_k)
        .select("customer_id", col("place").cast("bigint"), "product_id", "score")
    )


def _candidates(affinities: DataFrame, rankings: DataFrame) -> DataFrame:
    """Score each ranking down to ``depth``, keeping products that meet the customer's lower bound."""
    score = col("pull") * col("share")
    # Each window partition has one row per ranking, so it is bounded by the number of categories.
    share_at_depth = rankings.select("shelf", col("position").alias("depth"), "share")
    with_lower_bound = (
        affinities.join(share_at_depth, ["shelf", "depth"], "left")
        .withColumn(
            "floor", F.max(nvl(score, lit(0))).over(Window.partitionBy("customer_id"))
        )
        .drop("share")
    )
    return (
        repeat_rows(with_lower_bound, "depth", "position")
        .join(rankings, ["shelf", "position"])
        .where(score >= col("floor"))
        .select("customer_id", "product_id", score.alias("score"))
    )


def _rank_by_popularity(keyed_purchases: DataFrame) -> DataFrame:
    """Return each product's ``position`` and ``share`` of buyers in each of its rankings."""
    buyer_counts = keyed_purchases.groupBy("shelf", "product_id").count()
    sorted_groups = SortedGroups.of(
        buyer_counts, ["shelf"], [-col("count"), "product_id"]
    )
    totals = sorted_groups.rows.groupBy("shelf").agg(F.sum("count").alias("total"))
    ranked = join_lookup(
        sorted_groups.scan(position=row_number()).rows, totals, "shelf"
    )
    share = (col("count") / col("total")).alias("share")
    return materialize(ranked.select("shelf", "position", "product_id", share))
