"""Machine learning jobs that train on the stored tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs.analysis import YEAR_END
from tallyhouse.models import categories, forecast, lapsing, recommendations, segments
from tallyhouse.plans.sales import with_category
from tallyhouse.sources.database import open_database
from tallyhouse.sources.export_files import read_landed_records

# By default, the second half of the closed year is held out for evaluating predictions.
HOLDOUT_START = date(2024, 7, 1)


def customer_segments(
    spark: SparkSession,
    folder: str,
    as_of: date = YEAR_END,
    count: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Segment customers by recency, frequency and monetary value (RFM)."""
    rfm_df = segments.build_rfm_profiles(open_database(spark, folder), as_of)
    return segments.segment_customers(rfm_df, count, seed)


def recommend_products(
    spark: SparkSession, folder: str, cutoff: date = HOLDOUT_START, places: int = 10
) -> DataFrame:
    """Recommend new products to each customer, training on purchases before ``cutoff``."""
    return recommendations.recommend_products(
        open_database(spark, folder), cutoff, places
    )


def predict_lapsing_customers(
    spark: SparkSession,
    folder: str,
    cutoff: date = HOLDOUT_START,
    horizon_days: int = 184,
) -> DataFrame:
    """Predict each customer's churn probability: no orders in ``horizon_days`` from ``cutoff``."""
    return lapsing.predict_churn(
        open_database(spark, folder).lines, cutoff, horizon_days
    )


def forecast_monthly_sales(
    spark: SparkSession, folder: str, first_month: date = HOLDOUT_START, months: int = 6
) -> DataFrame:
    """Forecast each category's monthly sales from its trend and seasonality."""
    return forecast.forecast_sales(open_database(spark, folder), first_month, months)


def predict_product_category(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the category of each new product in the export, using only its name."""
    db = open_database(spark, folder)
    new_names_df = categories.find_new_product_names(
        read_landed_records(spark, folder), db.products
    )
    return categories.predict_categories(with_category(db, db.products), new_names_df)
