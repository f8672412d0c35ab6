"""Segment customers by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, greatest, lit, log1p

from tallyhouse.functions.dates import days_between
from tallyhouse.functions.money import round_money
from tallyhouse.plans.sales import total_by, lines_with_amounts
from tallyhouse.sources.database import Database
from tallyhouse.sources.storage import materialize


def build_rfm_profiles(db: Database, as_of: date) -> DataFrame:
    """Return each customer's recency, number of order days and total spend through ``as_of``."""
    sales = lines_with_amounts(db).where(col("order_date") <= as_of)
    return (
        total_by(sales, "customer_id", "order_date")
        .groupBy("customer_id")
        .agg(
            days_between(F.max("order_date"), lit(as_of)).alias("recency_days"),
            count("*").alias("order_days"),
            round_money(F.sum("amount")).alias("total"),
        )
    )


def segment_customers(profiles: DataFrame, num_segments: int, seed: int) -> DataFrame:
    """Add a k-means ``segment`` to the output of ``build_rfm_profiles``.

    Frequency and monetary value are heavy-tailed, so they are log-transformed; otherwise the
    largest customer would form its own cluster. All three features are then standardized.
    """
    profiles = materialize(profiles)
    features = array(
        "recency_days", log1p("order_days"), log1p(greatest("total", lit(0)))
    )
    if not profiles.agg(F.min(features) < F.max(features)).first()[0]:
        # K-means cannot be fitted to fewer than two distinct points.
        return profiles.withColumn("segment", lit(0).cast("bigint"))
    vectorized_df = profiles.withColumn("point", array_to_vector(features))
    scaler = StandardScaler(inputCol="point", outputCol="features", withMean=True)
    k_means = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01)
    model = Pipeline(stages=[scaler, k_means]).fit(vectorized_df)
    segment = col("prediction").cast("bigint").alias("segment")
    return model.transform(vectorized_df).select(*profiles.columns, segment)
