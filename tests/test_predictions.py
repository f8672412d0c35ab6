"""Tests that models beat simple baselines on holdout data, avoid leakage and handle edge cases."""

from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from itertools import islice
from math import isfinite

import numpy as np
import pandas as pd
import pytest

from tallyhouse.jobs import predictions
from tallyhouse.jobs.load_sql import WITH_EXPORT
from tallyhouse.jobs.predictions import HOLDOUT_START
from tallyhouse.jobs.reports_sql import WITH_SALES
from tests.samples import HEADER, SHOP, make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_export_lines,
    rows,
    sql_rows,
    write_tables,
)

HOLDOUT_JOBS = [
    predictions.recommend_products,
    predictions.predict_lapsing_customers,
    predictions.forecast_monthly_sales,
]
ALL_JOBS = [
    *HOLDOUT_JOBS,
    predictions.customer_segments,
    predictions.predict_product_category,
]


@pytest.fixture(params=["sf0.01", "sf0.1"])
def folder(request, data_root):
    return str(data_root / request.param)


@pytest.mark.parametrize("job", ALL_JOBS)
def test_empty_input_returns_no_predictions(spark, empty, job):
    assert rows(job(spark, empty)) == []


@pytest.mark.parametrize("job", HOLDOUT_JOBS)
def test_holdout_data_does_not_leak_into_predictions(spark, awkward, tmp_path, job):
    tables = make_edge_case_tables()
    tables["order_detail"] = [
        line for line in tables["order_detail"] if line[3] < HOLDOUT_START
    ]
    full_data_result = sorted(rows(job(spark, awkward)))
    assert full_data_result and all(isfinite(row[-1]) for row in full_data_result)
    assert (
        sorted(rows(job(spark, write_tables(tmp_path, **tables)))) == full_data_result
    )


@pytest.mark.parametrize("lines", [1, 9])
def test_models_handle_minimal_training_data(spark, tmp_path, lines):
    folder = write_tables(
        tmp_path, **{**SHOP, "order_detail": SHOP["order_detail"][:lines]}
    )
    assert {
        row[-1] for row in rows(predictions.customer_segments(spark, folder))
    } <= set(range(5))
    churn_predictions = rows(predictions.predict_lapsing_customers(spark, folder))
    assert churn_predictions and all(0 < row[-1] < 1 for row in churn_predictions)
    forecast = rows(predictions.forecast_monthly_sales(spark, folder, date(2020, 2, 1)))
    assert len(forecast) == 6 and all(isfinite(row[-1]) for row in forecast)


def test_segments_have_low_within_cluster_variance(spark, folder):
    actual = rows(predictions.customer_segments(spark, folder))
    rfm_sql = f"""{WITH_SALES}
        SELECT customer_id, DATE '2024-12-31' - max(order_date), count(DISTINCT order_date),
               round(sum(amount), 2)::DOUBLE
        FROM sales WHERE order_date <= DATE '2024-12-31' GROUP BY 1"""
    assert_same_rows([row[:4] for row in actual], sql_rows(folder, rfm_sql))

    _, recency, frequency, monetary, labels = map(np.array, zip(*actual))
    features = np.column_stack(
        [recency, np.log1p(frequency), np.log1p(monetary.clip(0))]
    )
    features = (features - features.mean(0)) / features.std(0)
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(0) for label in range(5)])
    distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert (distances.argmin(1) == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.4 * (features**2).sum()


def split_purchases_at_cutoff(folder):
    history = defaultdict(set)
    holdout = defaultdict(set)
    purchases_sql = """SELECT customer_id, product_id, order_date FROM order_detail
                   SEMI JOIN dim_product USING (product_id) WHERE quantity > 0"""
    for customer, product, order_date in sql_rows(folder, purchases_sql):
        (history if order_date < HOLDOUT_START else holdout)[customer].add(product)
    return history, holdout


def get_validated_recommendations(spark, folder, history):
    """Validate and return each customer's recommendations: up to 10 unpurchased products, ranked by score."""
    recommendations = defaultdict(list)
    catalog = set().union(*history.values())
    for customer, *rec in sorted(rows(predictions.recommend_products(spark, folder))):
        recommendations[customer].append(rec)
    assert recommendations.keys() <= history.keys()
    for customer, purchased in history.items():
        expected_count = min(10, len(catalog) - len(purchased))
        ranks, products, scores = (
            [rec[n] for rec in recommendations[customer]] for n in range(3)
        )
        assert ranks == list(range(1, expected_count + 1))
        assert len(set(products) & catalog - purchased) == expected_count
        assert scores == sorted(scores, reverse=True)
    return {
        customer: {rec[1] for rec in recs} for customer, recs in recommendations.items()
    }


def test_recommendations_beat_popularity_baseline(spark, generated):
    history, holdout = split_purchases_at_cutoff(generated)
    recommendations = get_validated_recommendations(spark, generated, history)
    buyer_counts = Counter(
        product for purchased in history.values() for product in purchased
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        not holdout[customer].isdisjoint(
            islice((p for p in popular if p not in purchased), 10)
        )
        for customer, purchased in history.items()
    )
    assert (
        sum(
            bool(holdout[customer] & recs) for customer, recs in recommendations.items()
        )
        > 1.3 * baseline_hits
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_recommendations_with_few_candidate_products(spark, awkward):
    get_validated_recommendations(spark, awkward, split_purchases_at_cutoff(awkward)[0])


def test_recommendations_match_brute_force_scoring(spark, data_root):
    folder = str(data_root / "sf0.001")
    brute_force_sql = """
        WITH history AS (
            SELECT DISTINCT customer_id, product_id, category_id
            FROM order_detail JOIN dim_product USING (product_id)
            WHERE quantity > 0 AND order_date < '2024-07-01'
        ), shares AS (
            SELECT product_id, category_id, count(*) / sum(count(*)) OVER () AS of_all,
                   count(*) / sum(count(*)) OVER (PARTITION BY category_id) AS of_category
            FROM history GROUP BY 1, 2
        ), scores AS (
            SELECT customer_id, product_id, greatest(pull * of_category, 5 * of_all) AS score
            FROM (SELECT DISTINCT customer_id FROM history) CROSS JOIN shares
            LEFT JOIN (SELECT customer_id, category_id, count(*) AS pull FROM history GROUP BY ALL)
                 USING (customer_id, category_id)
            ANTI JOIN history USING (customer_id, product_id)
        )
        SELECT customer_id, row_number() OVER best_first AS place, product_id, score FROM scores
        WINDOW best_first AS (PARTITION BY customer_id ORDER BY score DESC, product_id)
        QUALIFY place <= 10
    """
    assert_matches_sql(
        predictions.recommend_products(spark, folder), folder, brute_force_sql
    )


def area_under_roc(scores, labels):
    ranks = pd.Series(scores).rank()[labels]
    positives = labels.sum()
    return (ranks.sum() - positives * (positives + 1) / 2) / positives / (~labels).sum()


def test_churn_probabilities_beat_auc_and_brier_score_baselines(spark, folder):
    ground_truth = sql_rows(
        folder,
        """
        SELECT customer_id, DATE '2024-07-01' - max(order_date) FILTER (order_date < '2024-07-01'),
               NOT bool_or(order_date BETWEEN '2024-07-01' AND '2024-12-31')
        FROM order_detail GROUP BY 1 HAVING min(order_date) < '2024-07-01' ORDER BY 1
        """,
    )
    predicted = sorted(rows(predictions.predict_lapsing_customers(spark, folder)))
    assert [row[:2] for row in predicted] == [row[:2] for row in ground_truth]
    _, recency_days, churned = map(np.array, zip(*ground_truth))
    probabilities = np.array([row[2] for row in predicted])
    assert area_under_roc(probabilities, churned) > area_under_roc(
        recency_days, churned
    )
    assert ((probabilities - churned) ** 2).mean() < 0.8 * churned.var()


def test_forecast_beats_seasonal_naive_baseline(spark, folder):
    monthly_sales_sql = f"""{WITH_SALES}
        SELECT category_id, date_trunc('month', order_date)::DATE, round(sum(amount), 2)::DOUBLE
        FROM sales SEMI JOIN dim_category USING (category_id) GROUP BY ALL"""
    sales = Counter({row[:2]: row[2] for row in sql_rows(folder, monthly_sales_sql)})
    forecast = rows(predictions.forecast_monthly_sales(spark, folder))
    expected_keys = {
        (category, date(2024, month, 1))
        for category, _ in sales
        for month in range(7, 13)
    }
    assert sorted(row[:2] for row in forecast) == sorted(expected_keys)
    assert all(
        prior_year == sales[key, month.replace(year=2023)]
        for key, month, prior_year, _ in forecast
    )
    baseline_error, model_error = (
        sum(abs(row[column] - sales[row[:2]]) for row in forecast) for column in (2, 3)
    )
    assert model_error < baseline_error


def test_forecast_extrapolates_linear_trend(spark, tmp_path):
    lines = [
        (n, 1, 2, date(2021 + n // 12, n % 12 + 1, 9), 100 + 10 * n) for n in range(36)
    ]
    folder = write_tables(tmp_path, **{**SHOP, "order_detail": lines})
    assert sorted(
        rows(predictions.forecast_monthly_sales(spark, folder, date(2024, 1, 1), 2))
    ) == [
        (1, date(2024, 1, 1), 170.0, 230.0),
        (1, date(2024, 2, 1), 175.0, 235.0),
    ]


def test_forecast_is_robust_to_sales_and_date_outliers(spark, tmp_path):
    regular_lines = [
        (n, 1, 2, date(2021 + n // 12, n % 12 + 1, 9), 100) for n in range(36)
    ]
    outliers = [(98, 1, 2, date(2023, 1, 9), 10**9), (99, 1, 2, date(1900, 1, 1), 1)]
    folder = write_tables(
        tmp_path, **{**SHOP, "order_detail": regular_lines + outliers}
    )
    forecast_df = predictions.forecast_monthly_sales(spark, folder, date(2024, 1, 1))
    assert {row[-1] for row in rows(forecast_df)} == {50.0}


def test_category_prediction_accuracy_exceeds_50_percent(spark, folder):
    ground_truth = sql_rows(
        folder,
        f"""{WITH_EXPORT}
        SELECT DISTINCT product, known.category_name FROM items
        LEFT JOIN new_product ON product = product_name LEFT JOIN new_category USING (category_id)
        LEFT JOIN dim_category known USING (category_name)
        WHERE product <> '' AND product NOT IN (SELECT product_name FROM dim_product)
        """,
    )
    predicted = rows(predictions.predict_product_category(spark, folder))
    assert sorted(name for name, _ in predicted) == sorted(
        name for name, _ in ground_truth
    )
    assert len(set(predicted) & set(ground_truth)) > 0.5 * sum(
        label is not None for _, label in ground_truth
    )


def test_out_of_vocabulary_name_falls_back_to_most_common_category(spark, tmp_path):
    products = {
        "red nut": 1,
        "red pin": 1,
        "bolt": 1,
        "red TEA": 2,
        "green tea": 2,
        "?": 9,
    }
    folder = write_tables(
        tmp_path,
        dim_category=[(1, "Parts", ""), (2, "Drinks", "")],
        dim_product=[
            (key, name, Decimal(1), products[name]) for key, name in enumerate(products)
        ],
        export_lines=make_export_lines(
            "a.tsv", [HEADER, "A B\t\t\t\t\tred tea; !!; ; ?; tea\tParts"]
        ),
    )
    assert sorted(rows(predictions.predict_product_category(spark, folder))) == [
        ("!!", "Parts"),
        ("red tea", "Drinks"),
        ("tea", "Drinks"),
    ]
