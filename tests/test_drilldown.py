"""Tests that drill-downs match the corresponding report or load, and hand-computed values."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyhouse.jobs import audits, drilldown, reports
from tests.samples import HEADER, SHOP
from tests.support import assert_same_rows, make_export_lines, rows, write_tables


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write the sample shop data with two edge cases added.

    One order line references a missing product, and one export record has mismatched list lengths.
    """
    lines = [*SHOP["order_detail"], (10, 5, 99, date(2020, 1, 5), 1)]
    export = [
        HEADER,
        "Al Ash\t1 St\tA\tAland\tEast\tNut;Pin;Nut\tParts\tSmall\t2\t1;x;3\t20200101",
    ]
    tables = {
        **SHOP,
        "order_detail": lines,
        "export_lines": make_export_lines("a.tsv", export),
    }
    return write_tables(tmp_path_factory.mktemp("drilldown"), **tables)


def test_longest_gaps_match_report(spark, folder):
    report = reports.longest_order_gap(spark, folder)
    expected = {
        (key, start, end, int(days)) for key, *_, end, start, days in rows(report)
    }
    earliest = rows(drilldown.earliest_longest_gaps(spark, folder))
    assert_same_rows(
        [(key, *map(str, dates), days) for key, *dates, days in earliest], expected
    )
    tied = rows(
        drilldown.tied_longest_gaps(spark, folder).select("customer_id", "gap_days")
    )
    assert_same_rows(tied, [(1, 10), (1, 10), (3, 0), (3, 0), (4, 10)])


def test_line_counts_exclude_missing_products(spark, folder):
    quarters = [(2020, "Q1", 4), (2020, "Q2", 3), (2020, "Q4", 1), (2021, "Q1", 1)]
    assert_same_rows(rows(drilldown.lines_per_quarter(spark, folder)), quarters)
    months = [("January", 4), ("February", 1), ("April", 3), ("December", 1)]
    assert_same_rows(rows(drilldown.lines_per_month(spark, folder)), months)


def test_listed_numbers_pads_shorter_list_with_nulls(spark, folder):
    actual = rows(
        drilldown.listed_numbers(spark, folder).select("item_no", "price", "quantity")
    )
    assert actual == [(1, Decimal(2), 1), (2, None, None), (3, None, 3)]


def test_lateness_is_independent_of_order_ids_and_other_lines(spark, tmp_path):
    first_ts = datetime(2025, 1, 20, 9)
    later_ts = datetime(2025, 3, 1)
    staged = [
        (10, 1, 1, date(2999, 1, 1), 1, first_ts),
        (90, 1, 1, date(2024, 12, 31), 1, first_ts),
        (90, 1, 1, date(2024, 12, 31), 2, later_ts),
        (11, 1, 1, date(2025, 1, 12), 1, first_ts),
        (12, 1, 1, date(2025, 1, 13), 1, first_ts),
        (12, 1, 1, date(2025, 1, 13), 5, later_ts),
        (1, 1, 2, date(2020, 1, 1), 3, later_ts),
    ]
    late_df = audits.late_order_entries(
        spark, write_tables(tmp_path, staged_orders=staged, **SHOP)
    )
    actual = rows(
        late_df.select("order_id", "entered_at", "days_late", "restates_quarter")
    )
    assert_same_rows(actual, [(11, first_ts, 8, False), (90, first_ts, 20, True)])
