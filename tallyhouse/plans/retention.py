"""Data retention: deduplicate customers and archive old order lines."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when

from tallyhouse.functions.text import ascii_lower, full_name
from tallyhouse.operators.lookups import join_lookup
from tallyhouse.sources.database import Database
from tallyhouse.sources.schema import (
    CUSTOMER,
    CUSTOMER_MERGES,
    ORDER_ARCHIVE,
    ORDER_DETAIL,
    Table,
)
from tallyhouse.sources.storage import materialize


def merge_duplicate_customers(
    db: Database, previous_merges: DataFrame
) -> dict[Table, DataFrame]:
    """Merge duplicates into their highest id and return the updated customers, lines and merges.

    Duplicates match on full name, non-empty city and country, ignoring ASCII case.
    ``previous_merges`` are retained, and remapped if their survivor is merged in this run.
    """
    dedup_keys = ["name", "city", "country_id"]
    candidates = db.customers.where(col("city") != "").select(
        "customer_id", ascii_lower(full_name()), ascii_lower("city"), "country_id"
    )
    candidates = candidates.toDF("customer_id", *dedup_keys)
    survivor_id = F.max("customer_id").alias("survivor_id")
    groups = candidates.groupBy(dedup_keys).agg(survivor_id, count("*").alias("n"))
    duplicates = join_lookup(candidates, groups.where("n > 1"), dedup_keys).where(
        "customer_id != survivor_id"
    )
    merges = materialize(duplicates.select(CUSTOMER_MERGES.columns))

    def remap_customer_ids(rows: DataFrame, column: str) -> DataFrame:
        joined = rows.join(merges.toDF(column, "moved_to"), column, "left")
        return joined.withColumn(column, coalesce("moved_to", column)).select(
            rows.columns
        )

    remapped_merges = remap_customer_ids(
        previous_merges.join(merges, "customer_id", "left_anti"), "survivor_id"
    )
    return {
        CUSTOMER: db.customers.join(merges, "customer_id", "left_anti"),
        ORDER_DETAIL: remap_customer_ids(db.lines, "customer_id"),
        CUSTOMER_MERGES: merges.unionByName(remapped_merges),
    }


def archive_before(
    db: Database, previous_archive: DataFrame, cutoff_date: date
) -> dict[Table, DataFrame]:
    """Archive lines before ``cutoff_date`` and return the updated customers, lines and archive.

    Archived lines store their price and country, as neither can be looked up later. Customers
    whose lines are all archived in this run are deleted, and their id is set to null on every
    archived line, including those archived previously.
    """
    cutoff = lit(cutoff_date.isoformat()).cast("date")
    last_order_dates = db.lines.groupBy("customer_id").agg(
        F.max("order_date").alias("latest")
    )
    inactive_customers = last_order_dates.where(col("latest") < cutoff).withColumn(
        "erased", lit(True)
    )
    flagged_customers = materialize(
        db.customers.join(inactive_customers, "customer_id", "left")
    )
    lines_to_archive = (
        db.lines.where(col("order_date") < cutoff)
        .join(db.products.select("product_id", "unit_price"), "product_id", "left")
        .join(
            flagged_customers.select("customer_id", "country_id", "erased"),
            "customer_id",
            "left",
        )
    )
    erased_customers = flagged_customers.where("erased").select("customer_id", "erased")
    archive = lines_to_archive.unionByName(
        previous_archive.join(erased_customers, "customer_id", "left")
    )
    masked_customer_id = when(isnull("erased"), col("customer_id"))
    return {
        CUSTOMER: flagged_customers.where(isnull("erased")),
        ORDER_DETAIL: db.lines.where(col("order_date") >= cutoff),
        ORDER_ARCHIVE: archive.withColumn("customer_id", masked_customer_id),
    }
