"""Predict a product's category from the tokens in its name.

Each token votes for the categories of the existing products that contain it. A vote is the square
of the category's share of the token's occurrences, so category-specific tokens weigh much more
than tokens common to all categories. The model is a joined table, so vocabulary size is unbounded.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    explode,
    lit,
    lower,
    mode,
    regexp_extract_all,
)

from tallyhouse.operators.lookups import join_lookup, get_last_per_key
from tallyhouse.plans.normalize import listed_items
from tallyhouse.sources.storage import materialize

# Added to each token's total count to down-weight tokens seen only once or twice.
SMOOTHING = 2


def find_new_product_names(records: DataFrame, products: DataFrame) -> DataFrame:
    """Return the non-empty product names in export ``records`` that are not in ``products``."""
    listed_products = listed_items(records, "product").select(
        col("product").alias("product_name")
    )
    names = listed_products.where(col("product_name") != "").distinct()
    return join_lookup(
        names, products.select("product_name").distinct(), "product_name", "anti"
    )


def predict_categories(training_df: DataFrame, names: DataFrame) -> DataFrame:
    """Learn ``category_name`` from ``product_name`` in ``training_df`` and predict it for ``names``.

    Names with no known tokens fall back to the most common category.
    """
    names = materialize(names)
    counts = (
        training_df.select("category_name", _words())
        .groupBy("word", "category_name")
        .count()
    )
    totals = counts.groupBy("word").agg((F.sum("count") + SMOOTHING).alias("total"))
    votes = join_lookup(counts, totals, "word").select(
        "word", "category_name", F.pow(col("count") / col("total"), 2).alias("vote")
    )
    scores = (
        join_lookup(names.select("product_name", _words()), votes, "word")
        .groupBy("product_name", "category_name")
        .agg(F.sum(col("vote").cast("decimal(8,7)")).alias("score"))
    )
    predictions = get_last_per_key(scores, ["product_name"], ["score", "category_name"])
    default_category = training_df.agg(
        mode("category_name", deterministic=True)
    ).scalar()
    return names.join(predictions, "product_name", "left").select(
        "product_name",
        coalesce("category_name", default_category).alias("predicted_category"),
    )


def _words() -> Column:
    tokens = regexp_extract_all(lower("product_name"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return explode(array_distinct(tokens)).alias("word")
