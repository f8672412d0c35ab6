"""Approximate aggregations with known error bounds, for when exact ones are too expensive."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import estimates
from tallyhouse.sources.database import open_database, write_table
from tallyhouse.sources.storage import output_folder


def approx_distinct_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct customer and product counts per country, by year and overall."""
    return estimates.estimate_distinct_buyers(open_database(spark, folder))


def approx_amount_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and the upper percentiles of line amounts in each category."""
    return estimates.estimate_amount_percentiles(open_database(spark, folder))


def approx_best_sellers(
    spark: SparkSession, folder: str, share: float = 0.001
) -> DataFrame:
    """Find the products on at least ``share`` of all order lines, with estimated counts."""
    return estimates.estimate_best_sellers(open_database(spark, folder), share)


def sampled_sales_estimate(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    chance: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Write a reproducible sample of the order lines and estimate regional sales from it."""
    db = open_database(spark, folder)
    sample_df = estimates.sample_lines(db, chance, seed)
    stored_sample_df = write_table(
        sample_df, output_folder(spark, target), "order_detail_sample"
    )
    return estimates.estimate_regional_sales(db, stored_sample_df, chance)
