"""Predict churn: the probability that a customer places no orders in the coming months.

The model trains on historical snapshots whose outcomes are known. One is taken exactly a year
before the cutoff to match the season; the other is as recent as the prediction horizon allows.
"""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    explode,
    lit,
    log1p,
    sqrt,
    when,
)

from tallyhouse.functions.dates import days_between
from tallyhouse.plans.gaps import distinct_order_days
from tallyhouse.sources.storage import materialize

YEAR_DAYS = 365
MONTH_DAYS = 30


def predict_churn(lines: DataFrame, cutoff: date, horizon_days: int) -> DataFrame:
    """Return each customer's probability of not ordering in the ``horizon_days`` from ``cutoff``.

    Lines dated on or after ``cutoff`` are excluded.
    """
    offsets = sorted({0, horizon_days, max(YEAR_DAYS, horizon_days)})
    snapshot_dates = [cutoff - timedelta(days) for days in offsets]
    history = lines.where(col("order_date") < cutoff)
    snapshots = materialize(_build_snapshots(history, snapshot_dates, horizon_days))
    training_df = snapshots.where(col("as_of") < cutoff)
    scoring_df = snapshots.where(col("as_of") == cutoff)

    num_churned, num_examples = training_df.agg(
        count_if(col("label") == 1), count("*")
    ).first()
    if 0 < num_churned < num_examples:
        probability = _fit_logistic(training_df, _features())
    else:
        # A classifier needs both classes, so fall back to the Laplace-smoothed churn rate.
        probability = lit((num_churned + 1) / (num_examples + 2))
    return scoring_df.select(
        "customer_id", "silent_days", F.round(probability, 6).alias("lapse_chance")
    )


def _build_snapshots(
    lines: DataFrame, snapshot_dates: list[date], horizon_days: int
) -> DataFrame:
    """Aggregate each customer's orders before each date; ``label`` is 1 if they then churned."""
    age_days = days_between("order_date", "as_of")
    past_age_days = when(age_days > 0, age_days)
    return (
        distinct_order_days(lines)
        .withColumn("as_of", explode(lit(snapshot_dates)))
        .groupBy("customer_id", "as_of")
        .agg(
            F.min(past_age_days).alias("silent_days"),
            F.max(past_age_days).alias("known_days"),
            count(past_age_days).alias("order_days"),
            count_if(past_age_days <= YEAR_DAYS).alias("recent_order_days"),
            (count_if(age_days.between(1 - horizon_days, 0)) == 0)
            .cast("double")
            .alias("label"),
        )
        .where(col("order_days") > 0)
    )


def _features() -> list[Column]:
    active_days = col("known_days") - col("silent_days")
    missed_orders = col("silent_days") * col("order_days") / (active_days + MONTH_DAYS)
    raw_features = [
        "silent_days",
        "order_days",
        "recent_order_days",
        active_days,
        missed_orders,
    ]
    return [sqrt("silent_days"), *map(log1p, raw_features)]


def _fit_logistic(training_df: DataFrame, features: list[Column]) -> Column:
    """Fit the probability of ``label`` as a column expression, so executors need no model."""
    vectorized_df = training_df.select(
        "label", array_to_vector(array(*features)).alias("features")
    )
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(vectorized_df)
    terms = [
        weight * feature
        for weight, feature in zip(map(float, model.coefficients), features)
    ]
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
