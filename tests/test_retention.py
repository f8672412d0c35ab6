"""Merged, moved and erased customers and the whole refresh, by hand. All rows are made up."""

from datetime import date, datetime
from decimal import Decimal
from unittest.mock import patch

import pytest

from tallyhouse.jobs import audits, upkeep
from tallyhouse.plans.reports import PUBLISHED_REPORTS
from tallyhouse.sources import versions
from tests.support import (
    assert_same_rows,
    before_each_write,
    make_export_lines,
    rows,
    sql_rows,
    table_files,
    write_tables,
)
from tests.test_upkeep import EXPORT, STORED_ROWS

OLD = date(2020, 5, 1)
EVE = date(2021, 12, 31)
DAY = date(2022, 1, 1)
REFERENCE_TIME = datetime(2025, 1, 10, 12)
PRODUCT_ROWS = [(1, "Nut", Decimal("0.125"), 1)]


def texts_by_id(found, table):
    return {row_id: text for name, row_id, text in found if name == table}


def test_duplicates_give_way_to_their_highest_id(spark, tmp_path, target):
    people = [
        (1, "Al van", "Ash", "1 St", "Ärn", 9),
        (2, "AL", "van ash", "2 St", "ÄRN", 9),
        (3, "Al", "van Ash", "1 St", "ärn", 9),
        (4, "Al", "van Ash", "1 St", "Ärn", 1),
        (5, "Al", "van Ash ", "1 St", "Ärn", 9),
        (6, "Bo", "Bly", "", "", 1),
        (7, "Bo", "Bly", "", "", 1),
    ]
    lines = [(1, 1, 1, OLD, 0), (2, 1, 1, OLD, 0), (3, 99, 1, OLD, -1)]
    folder = write_tables(tmp_path / "db", dim_customer=people, order_detail=lines)
    found = rows(upkeep.consolidate_customers(spark, folder, target))
    assert texts_by_id(found, "customer_merges") == {1: "2"}
    assert sql_rows(target, "FROM dim_customer ORDER BY 1") == people[1:]
    buyers = sql_rows(target, "SELECT customer_id FROM order_detail ORDER BY 1")
    assert buyers == [(2,), (2,), (99,)]
    assert_same_rows(rows(upkeep.consolidate_customers(spark, target)), found)


def test_old_lines_move_and_silent_customers_vanish(spark, tmp_path, target):
    people = [(n, "Al", "Ash", "", "", 10 * n) for n in (1, 2, 3)]
    lines = [(1, 1, 1, OLD, 2), (2, 1, 8, EVE, 2), (3, 2, 1, OLD, 0), (4, 2, 1, DAY, 1)]
    tables = {"dim_customer": people, "order_detail": [*lines, (5, 9, 1, OLD, 1)]}
    folder = write_tables(tmp_path / "db", dim_product=PRODUCT_ROWS, **tables)
    with patch.object(versions, "create_once", side_effect=OSError), pytest.raises(
        OSError
    ):
        upkeep.archive_old_orders(spark, folder, target)
    found = rows(upkeep.archive_old_orders(spark, folder, target))
    assert len(found) == 7 and texts_by_id(found, "dim_customer").keys() == {2, 3}
    assert texts_by_id(found, "order_archive") == {
        1: "\t1\t2020-05-01\t2\t0.1250\t10",
        2: "\t8\t2021-12-31\t2\t\t10",
        3: "2\t1\t2020-05-01\t0\t0.1250\t20",
        5: "9\t1\t2020-05-01\t1\t0.1250\t",
    }
    assert_same_rows(rows(upkeep.archive_old_orders(spark, target)), found)

    # A year on, the second customer is erased from what was archived before as well.
    later = rows(upkeep.archive_old_orders(spark, target, before=date(2023, 1, 1)))
    buyers = {
        n: text.split("\t")[0]
        for n, text in texts_by_id(later, "order_archive").items()
    }
    assert buyers == {1: "", 2: "", 3: "", 4: "", 5: "9"} and len(later) == 6


def test_a_line_counts_where_its_customer_lived_that_day(spark, tmp_path):
    countries_by_hour = {1: 3, 23: 2}.items()
    moves = [
        (1, "Al", "Ash", "", "", to, REFERENCE_TIME.replace(hour=at))
        for at, to in countries_by_hour
    ]
    days = [date(2025, 1, 9), date(2025, 1, 10), date(2025, 1, 10)]
    folder = write_tables(
        tmp_path,
        dim_country=[(n, "Aland", 1) for n in (1, 2, 3)],
        dim_customer=[(1, "Al", "Ash", "", "", 7)],
        dim_product=PRODUCT_ROWS,
        staged_customers=[*moves, *((5, *row[1:]) for row in moves)],
        order_detail=[
            *((n, 1, 1, day, 1) for n, day in enumerate(days)),
            (8, 5, 1, OLD, -1),
        ],
        staged_orders=[
            (2, 1, 1, days[2], 3, REFERENCE_TIME),
            (9, 5, 1, OLD, 100, REFERENCE_TIME),
        ],
    )
    assert sorted(rows(audits.relocation_effect(spark, folder))) == [
        (2020, 3, 2, 1, 1, -0.13),
        (2025, 2, 2, 2, 1, 0.5),
        (2025, 7, 2, 1, 1, 0.13),
    ]


def test_tables_and_reports_appear_together_or_not_at_all(spark, tmp_path, target):
    folder = write_tables(
        tmp_path / "db",
        export_lines=make_export_lines("a.tsv", EXPORT),
        staged_customers=[
            (20, "Ed", "Eno", "", "", 1, REFERENCE_TIME),
            (21, "Flo", None, "", "", 1, REFERENCE_TIME),
        ],
        staged_orders=[(30, 20, 1, DAY, 4, REFERENCE_TIME)],
        **STORED_ROWS,
    )

    def stop_at_the_last_report(written):
        if written.columns == ["Name"]:
            raise InterruptedError

    with before_each_write(stop_at_the_last_report), pytest.raises(InterruptedError):
        upkeep.refresh_database_and_reports(spark, folder, target)
    assert table_files(target) == {}

    summary = upkeep.refresh_database_and_reports(spark, folder, target)
    found = {row[:2]: row[2:] for row in rows(summary)}
    assert len(found) == 22 and versions.version_numbers(spark, target) == [1]
    assert {report.__name__ for report in PUBLISHED_REPORTS} < table_files(
        target
    ).keys()
    assert found["table", "dim_customer"] == (3, 21, 25, None)
    assert found["table", "order_detail"] == (4, 32, 0, None)
    assert found["quarantine", "order_detail"] == (3, None, None, None)
    assert found["report", "sales_by_region"] == (2, None, None, 19.0)
    assert sql_rows(target, "SELECT reason FROM dim_customer_refused") == [
        ("missing_last_name",)
    ]
