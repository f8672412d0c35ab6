"""Approximate aggregations that use mergeable sketches and sampling to avoid a full shuffle."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    nvl,
    percentile_approx,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
    year,
)

from tallyhouse.functions.dates import year_rollup_periods
from tallyhouse.plans.sales import (
    lines_with_amounts,
    with_customer_skew_safe,
    with_category,
    with_country,
    with_customer,
    with_region,
)
from tallyhouse.sources.database import Database

# 2**14 buckets give a standard error of about 0.8%.
DISTINCT_SKETCH_BITS = 14
# A percentile's relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Frequent-item sketches are first merged in this many groups, so no task merges them all.
SKETCH_MERGE_GROUPS = 64


def estimate_distinct_buyers(db: Database) -> DataFrame:
    """Estimate distinct customers and products per country, for each year and across all years.

    The all-years estimates merge the yearly HyperLogLog sketches, so the lines are read once.
    """
    id_columns = {"customers": "customer_id", "products": "product_id"}
    sketches = [
        hll_sketch_agg(key, DISTINCT_SKETCH_BITS).alias(name)
        for name, key in id_columns.items()
    ]
    return (
        with_country(db, with_customer_skew_safe(db, db.lines))
        .groupBy("country_name", year("order_date").alias("year"))
        .agg(*sketches)
        .withColumn("period", explode(year_rollup_periods("year")))
        .groupBy("country_name", "period")
        .agg(
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in id_columns
            )
        )
    )


def estimate_amount_percentiles(db: Database) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of line amounts per category name."""
    amount = col("amount").cast("double")
    estimates = percentile_approx(
        amount, list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        with_category(db, lines_with_amounts(db))
        .groupBy("category_name")
        .agg(
            count("*").alias("line_count"),
            *(estimates[index].alias(name) for index, name in enumerate(PERCENTILES)),
        )
    )


def estimate_best_sellers(db: Database, share: float) -> DataFrame:
    """Find products that appear on at least ``share`` of all lines, using a frequent-items sketch.

    There are no false negatives, no product below ``share / 2`` is reported, and the count error
    is at most ``share / 4`` of all lines: the sketch never undercounts, and it overcounts by less
    than ``3.5 / max_tracked`` of all lines.
    """
    max_tracked = ceil(14 / share)
    top_k = ceil(2 / share)
    sketches = db.lines.groupBy(spark_partition_id() % SKETCH_MERGE_GROUPS).agg(
        expr(f"approx_top_k_accumulate(product_id, {max_tracked})").alias("sketch"),
        count("*").alias("lines"),
    )
    # Group by a constant so that an empty table yields no rows instead of an unreadable sketch.
    merged = sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        F.sum("lines").alias("all_lines"),
    )
    return (
        merged.select(
            inline(expr(f"approx_top_k_estimate(sketch, {top_k})")), "all_lines"
        )
        .where(col("count") >= col("all_lines") * share * 0.75)
        .toDF("product_id", "estimated_lines", "all_lines")
    )


def sample_lines(db: Database, chance: float, seed: int) -> DataFrame:
    """Sample each order line with probability ``chance``.

    Sampling is based on a hash of ``order_id``, so it does not depend on file layout or retries.
    """
    normalized_hash = shiftrightunsigned(xxhash64(lit(seed), "order_id"), 11) / 2**53
    return db.lines.where(normalized_hash < chance)


def estimate_regional_sales(
    db: Database, sample: DataFrame, chance: float
) -> DataFrame:
    """Return each region's sampled line count and total sales extrapolated from the sample."""
    aggregations = [F.sum("lines").alias("lines"), F.sum("amount").alias("amount")]
    sales = lines_with_amounts(db, sample).withColumn("lines", lit(1))
    customer_totals = with_customer(db, sales.groupBy("customer_id").agg(*aggregations))
    region_totals = (
        with_region(db, customer_totals).groupBy("region_name").agg(*aggregations)
    )
    regions = db.regions.select("region_name").distinct()
    return regions.join(region_totals, "region_name", "left").select(
        "region_name",
        nvl("lines", lit(0)).alias("sampled_lines"),
        nvl(col("amount").cast("double") / chance, lit(0)).alias("estimated_total"),
    )
