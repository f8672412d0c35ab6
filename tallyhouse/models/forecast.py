"""Forecast monthly sales per category with a linear trend and multiplicative seasonality.

A single category is too noisy to estimate seasonality, so seasonal factors are pooled across
categories. Each category has its own trend, fitted by weighted least squares with time decay.
Outlier months, such as one with a mistyped quantity, are clipped first so they distort neither.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    concat,
    explode,
    greatest,
    least,
    lit,
    median,
    nvl,
    percentile,
    pmod,
    sequence,
    try_divide,
    when,
)

from tallyhouse.functions.dates import absolute_month_index
from tallyhouse.functions.money import round_money
from tallyhouse.plans.trends import monthly_category_totals
from tallyhouse.sources.database import Database
from tallyhouse.sources.storage import materialize

HALF_LIFE_MONTHS = 24


def forecast_sales(db: Database, first_month: date, horizon_months: int) -> DataFrame:
    """Forecast ``horizon_months`` per category from ``first_month``, alongside prior-year sales.

    Lines dated on or after the start of ``first_month`` are excluded.
    """
    start = lit(first_month.replace(day=1))
    history = materialize(_build_monthly_history(db, start))

    unadjusted = history.join(
        _fit_trends(history.withColumn("factor", lit(1.0))), "category_id"
    )
    seasonal_factors = unadjusted.groupBy(_season().alias("season")).agg(
        median(when(_trend() > 0, try_divide("usual", _trend()))).alias("factor")
    )

    def add_seasonal_factor(df: DataFrame) -> DataFrame:
        with_season = df.withColumn("season", _season())
        return with_season.join(seasonal_factors, "season", "left").fillna(
            {"factor": 1.0}
        )

    future = _fit_trends(add_seasonal_factor(history)).withColumn(
        "step", explode(lit(list(range(horizon_months))))
    )
    prior_year = history.withColumn("step", col("step") + 12)
    return (
        add_seasonal_factor(future)
        .join(prior_year, ["category_id", "step"], "left")
        .select(
            "category_id",
            add_months(start, "step").alias("month_start"),
            round_money(nvl("amount", lit(0))).alias("last_year_total"),
            F.round(_trend() * col("factor"), 2).alias("forecast_total"),
        )
    )


def _build_monthly_history(db: Database, start: Column) -> DataFrame:
    """Return sales per category and ``step``, the month offset from ``start``.

    ``amount`` is the exact total and ``usual`` is the clipped value used for fitting. Missing
    months are zero-filled only within a year after a sale and in the most recent year, which
    excludes the long gap that would follow an erroneously early date.
    """
    monthly_totals = monthly_category_totals(
        db, db.lines.where(col("order_date") < start)
    )
    step = absolute_month_index("month_start") - absolute_month_index(start)
    totals = materialize(
        monthly_totals.select(
            "category_id", step.alias("step"), "amount", _clip_outliers()
        )
    )
    steps = concat(
        sequence("step", least(col("step") + 11, lit(-1))),
        sequence(greatest("step", lit(-12)), lit(-1)),
    )
    month_spine = totals.select("category_id", explode(steps).alias("step")).distinct()
    return month_spine.join(totals, ["category_id", "step"], "left").fillna(
        {"usual": 0}
    )


def _clip_outliers() -> Column:
    """Clip the amount to ``[Q1 - 3 * IQR, Q3 + 3 * IQR]`` for its category."""
    amount = col("amount").cast("double")
    quartiles = percentile(amount, [0.25, 0.75]).over(Window.partitionBy("category_id"))
    margin = 3 * (quartiles[1] - quartiles[0])
    return least(greatest(amount, quartiles[0] - margin), quartiles[1] + margin).alias(
        "usual"
    )


def _fit_trends(history: DataFrame) -> DataFrame:
    """Fit ``usual = factor * (level + slope * step)`` for each category."""
    step, factor = col("step"), col("factor")
    decay = F.pow(lit(2.0), step / HALF_LIFE_MONTHS)
    weight = decay * factor * factor
    target = decay * factor * col("usual")

    def weighted_mean(weighted_value: Column) -> Column:
        return nvl(try_divide(F.sum(weighted_value), F.sum(weight)), lit(0.0))

    mean_step = weighted_mean(weight * step)
    variance = weighted_mean(weight * step * step) - mean_step * mean_step
    covariance = weighted_mean(target * step) - weighted_mean(target) * mean_step
    slope = when(variance > 1e-6, try_divide(covariance, variance)).otherwise(0.0)
    return history.groupBy("category_id").agg(
        (weighted_mean(target) - slope * mean_step).alias("level"), slope.alias("slope")
    )


def _trend() -> Column:
    return col("level") + col("slope") * col("step")


def _season() -> Column:
    return pmod("step", lit(12))
