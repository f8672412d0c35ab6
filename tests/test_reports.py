"""Tests for the standard reports against hand-computed results, including row order."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tallyhouse import open_database
from tallyhouse.jobs import drilldown, reports
from tallyhouse.plans.reports import get_customer_lines
from tests.support import assert_same_rows, rows, sql_rows, write_tables

EXPECTED = {
    reports.sales_by_customer: [
        ("Al Ash", 10.25),
        ("Bea Bly", 9.75),
        ("Cy Cox", 6.0),
        ("Di O'Day", 6.0),
    ],
    reports.sales_by_region: [("East", 20.0), ("West", 12.0)],
    reports.sales_by_country: [
        ("Aland", 10.0),
        ("Borea", 10.0),
        ("Corin", 6.0),
        ("Dovia", 6.0),
    ],
    # 10.25 and 9.75 both round to 10, but countries are ranked before rounding.
    reports.country_rank_in_region: [
        ("East", "Aland", 10.0, 1),
        ("East", "Borea", 10.0, 2),
        ("West", "Corin", 6.0, 1),
        ("West", "Dovia", 6.0, 1),
    ],
    reports.top_country_per_region: [
        ("East", "Aland", 10.0, 1),
        ("West", "Corin", 6.0, 1),
        ("West", "Dovia", 6.0, 1),
    ],
    reports.quarterly_customer_sales: [
        ("Q1", 2020, 1, 10.0),
        ("Q1", 2020, 2, 10.0),
        ("Q2", 2020, 3, 6.0),
        ("Q4", 2020, 4, 3.0),
        ("Q1", 2021, 4, 3.0),
    ],
    # Customers are ranked after rounding, so here the same two totals tie.
    reports.top_customers_per_quarter: [
        ("Q1", 2020, 1, 10.0, 1),
        ("Q1", 2020, 2, 10.0, 1),
        ("Q2", 2020, 3, 6.0, 1),
        ("Q4", 2020, 4, 3.0, 1),
        ("Q1", 2021, 4, 3.0, 1),
    ],
    # Summing before rounding would give a January total of 13.
    reports.monthly_sales_rank: [
        ("January", 14.0, 1),
        ("February", 10.0, 2),
        ("April", 6.0, 3),
        ("December", 3.0, 4),
    ],
    reports.longest_order_gap: [
        (4, "Di", "O'Day", "Dovia", "2021-01-10", "2020-12-31", 10.0),
        (1, "Al", "Ash", "Aland", "2020-01-11", "2020-01-01", 10.0),
        (3, "Cy", "Cox", "Corin", "2020-04-01", "2020-04-01", 0.0),
        (3, "Cy", "Cox", "Corin", "2020-04-01", "2020-04-01", 0.0),
    ],
    reports.customer_names: [
        ("Al Ash",),
        ("Bea Bly",),
        ("Cy Cox",),
        ("Di O'Day",),
        ("Ed Eno",),
    ],
}


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_report_returns_expected_rows_in_order(spark, shop, job):
    assert rows(job(spark, shop)) == EXPECTED[job]


def test_single_customer_total_and_order_history(spark, shop):
    assert rows(reports.customer_total(spark, shop, "Di O'Day")) == [("Di O'Day", 6.0)]
    assert_same_rows(
        rows(reports.customer_order_history(spark, shop, "Di O'Day")),
        [("Di O'Day", "Pin", day, 0.5, 6, 3.0) for day in ("2020-12-31", "2021-01-10")],
    )


@pytest.mark.parametrize(
    "name", ["Ed Eno", "al ash", "Al  Ash", "x' OR '1'='1", "name"]
)
def test_customer_name_is_matched_as_exact_literal(spark, shop, name):
    assert rows(reports.customer_total(spark, shop, name)) == []
    assert rows(reports.customer_order_history(spark, shop, name)) == []


def test_customer_lookup_falls_back_to_join_above_max_ids(spark, awkward):
    db = open_database(spark, awkward)
    filtered = rows(get_customer_lines(db, reports.KEY_ACCOUNT))
    assert len({line[1] for line in filtered}) > 2
    assert_same_rows(
        rows(get_customer_lines(db, reports.KEY_ACCOUNT, max_ids=2)), filtered
    )


def test_top_customers_includes_ties_at_cutoff(spark, tmp_path):
    lines = [
        (n, n, 1, date(2020, 1, 1), total)
        for n, total in enumerate([9, 8, 7, 6, 5, 5, 4])
    ]
    db_path = write_tables(
        tmp_path, dim_product=[(1, "Nut", Decimal(1), 1)], order_detail=lines
    )
    top_customers_df = reports.top_customers_per_quarter(spark, db_path)
    assert [row[-1] for row in rows(top_customers_df)] == [1, 2, 3, 4, 5, 5]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_lines_by_recency(spark, shop):
    lines = rows(drilldown.lines_by_recency(spark, shop))
    assert [line[0] for line in lines] == [9, 8, 5, 6, 7, 4, 3, 2, 1]


def test_publish_replaces_previous_and_partially_written_reports(
    spark, shop, awkward, target
):
    reports.publish_reports(spark, awkward, target)
    partial_dir = Path(target, "tables", "sales_by_region", "unfinished")
    partial_dir.mkdir()
    (partial_dir / "part-99.parquet").write_text("cut off by a stop")
    reports.publish_reports(spark, shop, target)
    for job, expected in EXPECTED.items():
        assert_same_rows(sql_rows(target, f"FROM {job.__name__}"), expected)
