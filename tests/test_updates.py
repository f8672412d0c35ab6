"""Merges persist the rows they report and are idempotent."""

from datetime import date, datetime

import pytest

from tallyhouse.jobs import reports_sql, updates, updates_sql
from tallyhouse.sources import versions
from tests.samples import SHOP, make_edge_case_tables
from tests.support import assert_same_rows, rows, sql_rows, table_files, write_tables

REFERENCE_TIME = datetime(2025, 1, 1, 12)
STORED_REPORT_SQL = "SELECT Quarter, Year, CustomerID, Total FROM quarterly_sales"


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (updates.merge_export_products, "dim_product"),
        (updates.merge_export_customers, "dim_customer"),
        (updates.upsert_staged_orders, "order_detail"),
    ],
)
def test_merge_is_idempotent(spark, awkward, tmp_path, target, job, table):
    reported = rows(job(spark, awkward, target))
    assert {row[-1] for row in reported} == {"inserted", "updated", "unchanged"}
    merged = sql_rows(target, f"FROM {table}")
    assert_same_rows(merged, [row[:-1] for row in reported])

    db_path = write_tables(
        tmp_path / "merged", **{**make_edge_case_tables(), table: merged}
    )
    assert_same_rows(
        rows(job(spark, db_path, target)), [(*row, "unchanged") for row in merged]
    )
    with pytest.raises(ValueError, match="holds the input"):
        job(spark, db_path, db_path)


def test_rejected_rows_are_quarantined_without_superseding_valid_row(
    spark, tmp_path, target
):
    day = date(2020, 1, 1)
    later_time = REFERENCE_TIME.replace(hour=13)
    staged = [
        (1, 1, 2, day, 7, REFERENCE_TIME),
        (1, 1, 2, day, None, later_time),
        (1, 99, 2, day, 8, later_time),
        (1, 1, 99, day, 9, later_time),
    ]
    db_path = write_tables(tmp_path, staged_orders=staged, **SHOP)
    merged_df = updates.upsert_staged_orders(spark, db_path, target)
    assert rows(merged_df.where("action <> 'unchanged'")) == [
        (1, 1, 2, day, 7, "updated")
    ]
    assert sql_rows(
        target, "SELECT quantity, reason FROM refused_orders ORDER BY 1"
    ) == [
        (8, "unknown_customer_id"),
        (9, "unknown_product_id"),
        (None, "missing_quantity"),
    ]


def recompute_report(tables, tmp_path):
    before_path = write_tables(tmp_path / "before", **tables)
    merged = [row[:-1] for row in sql_rows(before_path, updates_sql.MERGED_LINES)]
    after_path = write_tables(tmp_path / "after", **{**tables, "order_detail": merged})
    return sql_rows(after_path, reports_sql.QUARTERLY_CUSTOMER_SALES)


def test_incremental_refresh_matches_full_recomputation(spark, tmp_path, target):
    tables = make_edge_case_tables()
    for staged in (tables["staged_orders"][:60], tables["staged_orders"]):
        current_tables = {**tables, "staged_orders": staged}
        db_path = write_tables(tmp_path / "db", **current_tables)
        assert rows(updates.refresh_quarterly_sales(spark, db_path, target))
        assert_same_rows(
            sql_rows(target, STORED_REPORT_SQL),
            recompute_report(current_tables, tmp_path),
        )
    assert rows(updates.refresh_quarterly_sales(spark, db_path, target)) == []
    assert_same_rows(
        sql_rows(target, STORED_REPORT_SQL), recompute_report(tables, tmp_path)
    )


def test_correction_empties_year_partition_and_preserves_unaffected_years(
    spark, tmp_path, target
):
    updates.refresh_quarterly_sales(
        spark, write_tables(tmp_path / "db", **SHOP), target
    )
    files = table_files(target)["quarterly_sales"]
    unaffected_files = [file for file in files if file.parent.name.endswith("2020")]

    tables = {**SHOP, "staged_orders": [(9, 4, 2, date(2022, 5, 1), 0, REFERENCE_TIME)]}
    db_path = write_tables(tmp_path / "db", **tables)
    changes_df = updates.refresh_quarterly_sales(spark, db_path, target)
    assert sorted(rows(changes_df)) == [
        ("Q1", 2021, 4, 3.0, None),
        ("Q2", 2022, 4, None, 0.0),
    ]
    assert_same_rows(
        sql_rows(target, STORED_REPORT_SQL), recompute_report(tables, tmp_path)
    )
    assert unaffected_files and set(unaffected_files) < set(
        table_files(target)["quarterly_sales"]
    )


def test_refresh_recovers_after_failed_commit(spark, tmp_path, target, monkeypatch):
    tables = {
        **SHOP,
        "staged_orders": [(1, 1, 2, date(2020, 1, 1), 50, REFERENCE_TIME)],
    }
    updates.refresh_quarterly_sales(
        spark, write_tables(tmp_path / "db", **SHOP), target
    )
    db_path = write_tables(tmp_path / "db", **tables)

    def fail_commit(*_):
        raise OSError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped by"):
        patch.setattr(versions, "create_once", fail_commit)
        updates.refresh_quarterly_sales(spark, db_path, target)
    assert_same_rows(
        sql_rows(target, STORED_REPORT_SQL), recompute_report(SHOP, tmp_path)
    )
    updates.refresh_quarterly_sales(spark, db_path, target)
    assert_same_rows(
        sql_rows(target, STORED_REPORT_SQL), recompute_report(tables, tmp_path)
    )
