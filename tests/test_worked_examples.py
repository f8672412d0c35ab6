"""Test job output against hand-calculated results. All names, addresses and invalid values are synthetic.

The ten order lines cover ties, a duplicate, a return, months with no orders and each kind of orphaned foreign key.
"""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyhouse.jobs import analysis, audits, drilldown, load, reports, updates
from tests.samples import HEADER
from tests.support import assert_same_rows, make_export_lines, rows, write_tables

JAN_1 = date(2020, 1, 1)
JAN_28 = date(2020, 1, 28)
FEB_25 = date(2020, 2, 25)
MAR_1, APR_1, MAY_1, OCT_1 = (date(2020, month, 1) for month in (3, 4, 5, 10))
NEXT_JAN = date(2021, 1, 5)
MOVED, RESENT, RETURNED = (datetime(2025, month, 1) for month in (1, 2, 3))

AL = ("Al", "Ash", "1 St", "A", 1)
BEA = ("Bea", "Bly", "2 St", "", 2)
NAMESAKE = ("Al", "Ash", "3 St", "C", 3)
FLO = ("Flo", "Fay", "4 St", "D", 99)
UPDATED_CUSTOMER = ("Al", "Ash", "9 St", "A", 1)

LINES = {
    1: (1, 2, JAN_1, 1),
    2: (1, 2, JAN_1, 1),
    3: (1, 1, JAN_28, 8),
    4: (1, 1, FEB_25, 4),
    5: (2, 2, JAN_28, 8),
    6: (2, 2, APR_1, -9),
    7: (3, 2, NEXT_JAN, 7),
    8: (4, 1, NEXT_JAN, 14),
    9: (99, 1, MAY_1, 2),
    10: (1, 99, OCT_1, 3),
}

FILE = "a.tsv"
MISMATCHED_LISTS_RECORD = (
    "Al  van Ash\t1 St\tA\tAland\tWest\tNut;Pin;Nut\tParts;Parts;Parts\tSmall;Tiny\t"
    "2;x;3\t1;4;-2\t20200101;20200230;20200301"
)
VALID_RECORD = "Bea Bly\t2 St\tB\tAland\tEast\tNut\tParts\tSmall\t2.0\t5\t20200401"
TRUNCATED_RECORD = "Solo\t3 St\tC\tAland\tEast"

TABLES = {
    "dim_region": [(1, "East")],
    "dim_country": [(1, "Aland", 1), (2, "Borea", 1), (3, "Corin", 99)],
    "dim_customer": [(1, *AL), (2, *BEA), (3, *NAMESAKE), (4, *FLO)],
    "dim_category": [(1, "Parts", "Small")],
    "dim_product": [
        (1, "Nut", Decimal("0.25"), 1),
        (2, "Pin", Decimal("0.5"), 1),
        (3, "Cog", Decimal("0.5"), 99),
    ],
    "order_detail": [(order_id, *line) for order_id, line in LINES.items()],
    "staged_customers": [
        (1, *AL, RETURNED),
        (1, *UPDATED_CUSTOMER, RESENT),
        (1, *UPDATED_CUSTOMER, MOVED),
        (1, *AL, MOVED),
        (2, *FLO, MOVED),
        (3, *AL, None),
    ],
    "export_lines": make_export_lines(
        FILE, [HEADER, f" {MISMATCHED_LISTS_RECORD}\r", VALID_RECORD, TRUNCATED_RECORD]
    ),
}

OPTIONS = {
    reports.preview_rows: {"count": 1},
    analysis.overdue_customers: {"as_of": date(2020, 12, 31)},
    analysis.idle_products: {"year": 2022},
    drilldown.customer_lines: {"name": "Al Ash"},
    drilldown.largest_lines: {"places": 2},
}

EXPECTED = {
    load.key_lookup: [
        ("region", "East", 1),
        ("country", "Aland", 1),
        ("country", "Borea", 2),
        ("country", "Corin", 3),
        ("customer", "Al Ash", 3),
        ("customer", "Bea Bly", 2),
        ("customer", "Flo Fay", 4),
        ("category", "Parts", 1),
        ("product", "Nut", 1),
        ("product", "Pin", 2),
        ("product", "Cog", 3),
    ],
    reports.top_customers: [
        (1, 1, "Al Ash", 4.0),
        (2, 3, "Al Ash", 3.5),
        (3, 4, "Flo Fay", 3.5),
        (4, 2, "Bea Bly", -0.5),
    ],
    reports.top_products_by_price: [
        (1, 2, "Pin", 0.5),
        (2, 3, "Cog", 0.5),
        (3, 1, "Nut", 0.25),
    ],
    reports.preview_rows: [
        ("dim_region", 1, "East"),
        ("dim_country", 1, "Aland\t1"),
        ("dim_customer", 1, "Al\tAsh\t1 St\tA\t1"),
        ("dim_category", 1, "Parts\tSmall"),
        ("dim_product", 1, "Nut\t0.2500\t1"),
        ("order_detail", 1, "1\t2\t2020-01-01\t1"),
    ],
    audits.parse_export_items: [
        (FILE, 2, 1, "Nut", "Parts", "Small", 2, 1, JAN_1),
        (FILE, 2, 2, "Pin", "Parts", "Tiny", None, 4, None),
        (FILE, 2, 3, "Nut", "Parts", None, 3, -2, MAR_1),
        (FILE, 3, 1, "Nut", "Parts", "Small", 2, 5, APR_1),
    ],
    audits.repricing_effect: [("Nut", 3, 1, 6.0, 8.0, 2.0)],
    audits.country_region_conflicts: [
        ("Aland", "East", 2, False),
        ("Aland", "West", 1, True),
    ],
    audits.namesake_customers: [
        (1, "Al Ash", 2, 3, True, 5),
        (3, "Al Ash", 2, 3, False, 1),
    ],
    audits.repeated_order_lines: [(1, 2, JAN_1, 1, 2, 1, 0.5)],
    audits.reconcile_report_totals: [
        ("nothing", 6, 3.5),
        ("region", 1, 3.5),
        ("country", 1, 3.5),
        ("customer", 1, 0.5),
        ("product", 1, None),
    ],
    audits.uncovered_returns: [(2, 2, APR_1, -9, -1)],
    updates.customer_history: [
        (1, 1, *AL, None, MOVED),
        (1, 2, *UPDATED_CUSTOMER, MOVED, RETURNED),
        (1, 3, *AL, RETURNED, None),
        (2, 1, *BEA, None, None),
        (3, 1, *NAMESAKE, None, None),
        (4, 1, *FLO, None, None),
    ],
    updates.product_price_history: [
        ("Nut", JAN_1, MAR_1, 2),
        ("Nut", MAR_1, APR_1, 3),
        ("Nut", APR_1, None, 2),
    ],
    analysis.sales_rollup: [
        (level, period, *rest)
        for period in ("2020", "all")
        for level, *rest in [
            ("all", None, None, None, 6, 2, 3.5),
            ("region", "East", None, None, 6, 2, 3.5),
            ("country", "East", "Aland", None, 4, 1, 4.0),
            ("country", "East", "Borea", None, 2, 1, -0.5),
            ("city", "East", "Aland", "A", 4, 1, 4.0),
            ("city", "East", "Borea", "", 2, 1, -0.5),
        ]
    ],
    analysis.monthly_sales_growth: [
        ("Parts", JAN_1, 7.0, None, None),
        ("Parts", date(2020, 2, 1), 1.0, -6 / 7, None),
        ("Parts", APR_1, -4.5, None, None),
        ("Parts", MAY_1, 0.5, None, None),
        ("Parts", date(2021, 1, 1), 7.0, None, 0.0),
    ],
    analysis.trailing_sales_by_country: [
        ("Aland", JAN_1, 1.0, 1.0, 1.0),
        ("Aland", JAN_28, 2.0, 3.0, 3.0),
        ("Aland", FEB_25, 1.0, 1.0, 4.0),
        ("Borea", JAN_28, 4.0, 4.0, 4.0),
        ("Borea", APR_1, -4.5, -4.5, -0.5),
        ("Corin", NEXT_JAN, 3.5, 3.5, 3.5),
    ],
    analysis.customer_rank_changes: [
        ("Q1", 2020, 1, 4.0, 1, None, None),
        ("Q1", 2020, 2, 4.0, 1, None, None),
        ("Q2", 2020, 99, 1.0, 1, None, None),
        ("Q2", 2020, 2, -5.0, 2, 1, -1),
        ("Q1", 2021, 3, 4.0, 1, None, None),
        ("Q1", 2021, 4, 4.0, 1, None, None),
    ],
    analysis.customer_revenue_concentration: [
        (1, 4.0, 1, 4 / 11),
        (3, 3.5, 2, 1.0),
        (4, 3.5, 2, 1.0),
        (99, 0.5, 4, 11.5 / 11),
        (2, -0.5, 5, 1.0),
    ],
    analysis.cohort_retention: [
        (JAN_1, 0, 2, 2, 1.0),
        (JAN_1, 1, 2, 1, 0.5),
        (JAN_1, 3, 2, 1, 0.5),
        (APR_1, 0, 1, 1, 1.0),
        (date(2021, 1, 1), 0, 2, 2, 1.0),
    ],
    analysis.overdue_customers: [(2, "Bea Bly", APR_1, 64, 274)],
    analysis.idle_products: [
        (1, "Nut", "Parts", NEXT_JAN),
        (2, "Pin", "Parts", NEXT_JAN),
        (3, "Cog", None, None),
    ],
    drilldown.trimmed_export_lines: [
        (FILE, 1, HEADER, 0),
        (FILE, 2, MISMATCHED_LISTS_RECORD, 2),
        (FILE, 3, VALID_RECORD, 0),
        (FILE, 4, TRUNCATED_RECORD, 0),
    ],
    drilldown.complete_records: [
        (FILE, 2, "Al van Ash", "Aland", "West"),
        (FILE, 3, "Bea Bly", "Aland", "East"),
    ],
    drilldown.listed_names: [(FILE, 2, "Al", "van Ash"), (FILE, 3, "Bea", "Bly")],
    drilldown.listed_places: [("Aland", "East"), ("Aland", "West")],
    drilldown.listed_descriptions: [
        (FILE, 2, 1, "Parts", "Small"),
        (FILE, 2, 2, "Parts", "Tiny"),
        (FILE, 3, 1, "Parts", "Small"),
    ],
    drilldown.listed_dates: [
        (FILE, 2, 1, JAN_1),
        (FILE, 2, 2, None),
        (FILE, 2, 3, MAR_1),
        (FILE, 3, 1, APR_1),
    ],
    drilldown.last_listed_prices: [("Nut", 2, "Parts", FILE, 3, 1)],
    drilldown.matched_records: [(FILE, 3, "Bea Bly", 2)],
    drilldown.customer_directory: [
        (1, "Al Ash"),
        (2, "Bea Bly"),
        (3, "Al Ash"),
        (4, "Flo Fay"),
    ],
    drilldown.customer_locations: [(1, "A", "Aland", "East"), (2, "", "Borea", "East")],
    drilldown.customer_lines: [
        (order_id, *LINES[order_id]) for order_id in (1, 2, 3, 4, 7, 10)
    ],
    drilldown.line_amounts: [
        (1, 0.5, 1, 0.5),
        (2, 0.5, 1, 0.5),
        (3, 0.25, 8, 2),
        (4, 0.25, 4, 1),
        (5, 0.5, 8, 4),
        (6, 0.5, -9, -4.5),
        (7, 0.5, 7, 3.5),
        (8, 0.25, 14, 3.5),
        (9, 0.25, 2, 0.5),
    ],
    drilldown.rounded_line_amounts: [
        (1, 0.5, 1.0),
        (2, 0.5, 1.0),
        (3, 2.0, 2.0),
        (4, 1.0, 1.0),
        (5, 4.0, 4.0),
        (6, -4.5, -5.0),
        (7, 3.5, 4.0),
        (8, 3.5, 4.0),
        (9, 0.5, 1.0),
    ],
    drilldown.named_lines: [
        (1, "Al Ash", "Pin", JAN_1, 1, 0.5),
        (2, "Al Ash", "Pin", JAN_1, 1, 0.5),
        (3, "Al Ash", "Nut", JAN_28, 8, 2),
        (4, "Al Ash", "Nut", FEB_25, 4, 1),
        (5, "Bea Bly", "Pin", JAN_28, 8, 4),
        (6, "Bea Bly", "Pin", APR_1, -9, -4.5),
        (7, "Al Ash", "Pin", NEXT_JAN, 7, 3.5),
        (8, "Flo Fay", "Nut", NEXT_JAN, 14, 3.5),
    ],
    drilldown.sales_journal: [
        (entry_no, order_id, *LINES[order_id])
        for entry_no, order_id in enumerate([1, 2, 3, 5, 4, 6, 9, 10, 7, 8], 1)
    ],
    drilldown.monthly_rounding_effect: [
        ("January", 16.0, 14.0),
        ("February", 1.0, 1.0),
        ("April", -5.0, -4.5),
        ("May", 1.0, 0.5),
    ],
    drilldown.sales_by_product: [(1, 7.0), (2, 4.0)],
    drilldown.yearly_sales_rank: [(2021, 7.0, 1), (2020, 4.0, 2)],
    drilldown.month_rank_in_year: [
        (2020, "January", 7.0, 1),
        (2020, "February", 1.0, 2),
        (2020, "May", 0.5, 3),
        (2020, "April", -4.5, 4),
        (2021, "January", 7.0, 1),
    ],
    drilldown.top_customers_per_country: [
        ("Aland", 1, 4.0, 1),
        ("Borea", 2, -0.5, 1),
        ("Corin", 3, 3.5, 1),
    ],
    drilldown.largest_lines: [(1, 5, *LINES[5], 4), (2, 7, *LINES[7], 3.5)],
    drilldown.order_days: [
        (1, JAN_1, None),
        (1, JAN_28, JAN_1),
        (1, FEB_25, JAN_28),
        (1, OCT_1, FEB_25),
        (2, JAN_28, None),
        (2, APR_1, JAN_28),
        (3, NEXT_JAN, None),
        (4, NEXT_JAN, None),
        (99, MAY_1, None),
    ],
    drilldown.repeat_order_days: [(JAN_28, 1), (FEB_25, 1), (APR_1, 1), (OCT_1, 1)],
    drilldown.order_gaps: [
        (1, JAN_28, JAN_1, 27),
        (1, FEB_25, JAN_28, 28),
        (1, OCT_1, FEB_25, 219),
        (2, APR_1, JAN_28, 64),
    ],
    drilldown.order_gap_ranges: [(1, JAN_1, 27, 219), (2, JAN_28, 64, 64)],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), **TABLES)


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_returns_expected_rows(spark, folder, job):
    assert_same_rows(rows(job(spark, folder, **OPTIONS.get(job, {}))), EXPECTED[job])
