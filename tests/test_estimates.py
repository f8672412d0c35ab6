"""Tests that estimates stay within their error bounds relative to exact results."""

from bisect import bisect_left, bisect_right
from math import sqrt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, when

from tallyhouse import Database, open_database
from tallyhouse.jobs import estimates
from tallyhouse.jobs.reports_sql import WITH_SALES
from tallyhouse.plans.estimates import estimate_best_sellers, sample_lines
from tests.support import assert_same_rows, rows, sql_rows


@pytest.fixture(params=["large", "awkward", "empty"])
def folder(request, data_root):
    large_folder = str(data_root / "sf0.1")
    return (
        large_folder
        if request.param == "large"
        else request.getfixturevalue(request.param)
    )


def test_distinct_counts(spark, folder):
    exact = sql_rows(
        folder,
        """
        SELECT country_name, coalesce(strftime(order_date, '%Y'), 'all'),
               count(DISTINCT customer_id), count(DISTINCT product_id)
        FROM order_detail JOIN dim_customer USING (customer_id) JOIN dim_country USING (country_id)
        GROUP BY country_name, ROLLUP (strftime(order_date, '%Y'))
        """,
    )
    actual = rows(estimates.approx_distinct_buyers(spark, folder))
    for estimated, expected in zip(sorted(actual), sorted(exact), strict=True):
        assert estimated[:2] == expected[:2]
        assert estimated[2:] == pytest.approx(expected[2:], rel=0.05)


def test_percentiles(spark, folder):
    amounts_sql = f"""{WITH_SALES} SELECT category_name, list(amount::DOUBLE ORDER BY amount)
                  FROM sales JOIN dim_category USING (category_id) GROUP BY 1"""
    exact = dict(sql_rows(folder, amounts_sql))
    actual = rows(estimates.approx_amount_percentiles(spark, folder))
    assert sorted(row[:2] for row in actual) == sorted(
        (name, len(v)) for name, v in exact.items()
    )
    for name, count, *percentiles in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            assert bisect_left(exact[name], estimate) <= (quantile + 0.001) * count + 1
            assert bisect_right(exact[name], estimate) >= (quantile - 0.001) * count - 1


def assert_best_sellers(actual, exact_counts):
    total = sum(exact_counts.values())
    assert {key for key, n in exact_counts.items() if n >= total / 1000} <= {
        r[0] for r in actual
    }
    for product_id, estimate, reported_total in actual:
        assert reported_total == total
        assert exact_counts[product_id] >= total / 2000
        assert abs(estimate - exact_counts[product_id]) <= total / 4000


def test_best_sellers(spark, folder):
    counts = dict(
        sql_rows(folder, "SELECT product_id, count(*) FROM order_detail GROUP BY 1")
    )
    assert_best_sellers(rows(estimates.approx_best_sellers(spark, folder)), counts)


def test_best_sellers_when_cardinality_exceeds_sketch_capacity(spark):
    product_id = when(col("id") < 500_000, floor(F.sqrt("id"))).otherwise(col("id"))
    lines = spark.range(1_000_000, numPartitions=5).select(
        product_id.alias("product_id")
    )
    actual = rows(estimate_best_sellers(Database(spark, lambda _: lines), share=0.001))
    assert actual
    assert_best_sellers(actual, dict(rows(lines.groupBy("product_id").count())))


def test_sampled_sales_estimate(spark, folder):
    exact = sql_rows(
        folder,
        f"""{WITH_SALES}
        SELECT r.region_name, count(amount), coalesce(sum(amount::DOUBLE), 0),
               coalesce(sum(amount::DOUBLE ** 2), 0)
        FROM dim_region r LEFT JOIN located USING (region_id) GROUP BY 1
        """,
    )
    actual = sorted(rows(estimates.sampled_sales_estimate(spark, folder)))
    for estimated, (name, count, total, sum_of_squares) in zip(
        actual, sorted(exact), strict=True
    ):
        assert estimated[0] == name
        assert abs(estimated[1] - count / 10) <= 1.8 * sqrt(count) + 1
        assert abs(estimated[2] - total) <= 18 * sqrt(sum_of_squares)


def test_stored_sample_is_independent_of_partitioning(spark, generated, target):
    estimates.sampled_sales_estimate(spark, generated, target)
    shuffled = Database(
        spark, lambda table: open_database(spark, generated)[table].repartition(5)
    )
    stored_sample = sql_rows(target, "FROM order_detail_sample")
    assert_same_rows(stored_sample, rows(sample_lines(shuffled, chance=0.1, seed=0)))
