"""Fuzzy matching of unknown export names to stored customers and products."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from tallyhouse.functions.text import ascii_lower
from tallyhouse.operators.near_matches import find_nearest_matches
from tallyhouse.operators.reshaping import union_all
from tallyhouse.plans.normalize import ids_by_name, listed_items, parse_customer_names
from tallyhouse.session import run_concurrently
from tallyhouse.sources.database import Database
from tallyhouse.sources.schema import CUSTOMER, PRODUCT, Table
from tallyhouse.sources.storage import materialize


def suggestions(db: Database, records: DataFrame, max_distance: int) -> DataFrame:
    """Suggest the closest stored name within ``max_distance`` edits for each unmatched name.

    Matching is case-insensitive for ASCII letters. Distance ties are broken by the highest id.
    """
    export_names = {
        CUSTOMER: parse_customer_names(records)
        .where(isnotnull("country"))
        .select("name"),
        PRODUCT: listed_items(records, "product")
        .where(col("product") != "")
        .select("product"),
    }

    def suggest_matches(table: Table) -> DataFrame:
        stored = materialize(ids_by_name(table, db[table], "name").toDF("name", "id"))
        names = export_names[table].toDF("name").distinct()
        # Force a sort-merge join: names compress so well that an auto-broadcast could exceed memory.
        unmatched = materialize(names.join(stored.hint("merge"), "name", "left_anti"))
        queries, candidates = (
            df.withColumn("text", ascii_lower("name")) for df in (unmatched, stored)
        )
        return (
            queries.join(
                find_nearest_matches(queries, candidates, max_distance).hint("merge"),
                "text",
            )
            .join(stored.toDF("matched_name", "id").hint("merge"), "id")
            .select(
                lit(table.name.removeprefix("dim_")).alias("dimension"),
                col("name").alias("export_name"),
                col("distance").cast("bigint"),
                col("matches").alias("candidates"),
                col("id").alias("matched_id"),
                "matched_name",
            )
        )

    return union_all(run_concurrently(db.spark, suggest_matches, export_names))
