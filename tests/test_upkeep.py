"""Tests for database-wide maintenance jobs against hand-computed results. All data is synthetic."""

import re
from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyhouse import open_database
from tallyhouse.jobs import load, updates, upkeep
from tallyhouse.sources.schema import STAGED_ORDERS, STORED_TABLES
from tallyhouse.streaming.intake import build_date_range_filter
from tests.samples import HEADER
from tests.support import (
    assert_same_rows,
    before_each_write,
    make_export_lines,
    plan,
    rows,
    write_tables,
)

DAY = date(2020, 1, 1)
NOON = datetime(2025, 1, 1, 12)

STORED_ROWS = {
    "dim_region": [(1, "East"), (2, "East"), (3, "")],
    "dim_country": [(1, "Aland", 1), (2, "Borea", 7)],
    "dim_customer": [
        (1, "Al", "Ash", "1 St", "A", 1),
        (5, "Bea", "Bly", "2 St", "B", 2),
    ],
    "dim_category": [(4, "Parts", "Small")],
    "dim_product": [(1, "Nut", Decimal(1), 4)],
    "order_detail": [
        (1, 1, 1, DAY, 2),
        (2, 5, 1, DAY, 1),
        (3, 5, 8, DAY, 1),
        (4, 9, 8, DAY, 1),
    ],
}
EXPORT = [
    HEADER,
    "Al Ash\t1 St\tA\tAland\tEast\tNut;Nut\tParts\tSmall\t1\t2;2\t20200101;20200101",
    "Cy Cox\t3 St\tC\tBorea\tWest\tNut;Oil\tParts;Fluids\tTiny;Wet\t2;3\t0;1\tnever;20200102",
    "Di Doe\t4 St\tD\tCorin\t\tNut",
]


@pytest.fixture
def folder(tmp_path):
    return write_tables(
        tmp_path / "db", export_lines=make_export_lines("a.tsv", EXPORT), **STORED_ROWS
    )


def test_incremental_load_merges_all_tables_idempotently(spark, folder, tmp_path):
    target = write_tables(
        tmp_path / "merged", export_lines=make_export_lines("a.tsv", EXPORT)
    )
    merged = rows(upkeep.load_export_incrementally(spark, folder, target))
    assert_same_rows(
        [row for row in merged if row[3] != "unchanged"],
        [
            ("dim_region", 8, "West", "inserted"),
            ("dim_country", 3, "Borea\t8", "inserted"),
            ("dim_customer", 10, "Cy\tCox\t3 St\tC\t3", "inserted"),
            ("dim_category", 4, "Parts\tTiny", "updated"),
            ("dim_category", 5, "Fluids\tWet", "inserted"),
            ("dim_product", 1, "Nut\t2.0000\t4", "updated"),
            ("dim_product", 9, "Oil\t3.0000\t5", "inserted"),
            ("order_detail", 5, "1\t1\t2020-01-01\t2", "inserted"),
            ("order_detail", 6, "10\t9\t2020-01-02\t1", "inserted"),
        ],
    )
    assert len(merged) == sum(map(len, STORED_ROWS.values())) + 7
    rerun_rows = rows(upkeep.load_export_incrementally(spark, target))
    assert_same_rows(rerun_rows, [(*row[:3], "unchanged") for row in merged])


def test_incremental_load_does_not_join_or_shuffle_on_order_id(
    spark, as_on_a_cluster, folder
):
    plans = []
    with before_each_write(lambda df: plans.append(plan(df))):
        plans.append(plan(upkeep.load_export_incrementally(spark, folder)))
    assert not re.findall(r"Join \[order_id|hashpartitioning\(order_id", "".join(plans))


def test_resumed_dimension_load_resolves_keys_against_stored_parents(spark, folder):
    assert_same_rows(
        rows(load.resume_dimension_load(spark, folder)),
        [
            ("dim_country", 1, "Aland\t2"),
            ("dim_country", 2, "Corin\t3"),
            ("dim_customer", 1, "Al\tAsh\t1 St\tA\t1"),
            ("dim_customer", 2, "Cy\tCox\t3 St\tC\t2"),
            ("dim_product", 1, "Nut\t2.0000\t4"),
        ],
    )
    with pytest.raises(ValueError, match="holds the input"):
        load.resume_dimension_load(spark, folder, target=folder)


def test_repair_quarantines_orphans_and_dependent_rows(spark, folder, target):
    outcomes = rows(upkeep.repair_database(spark, folder, target))
    assert len(outcomes) == sum(map(len, STORED_ROWS.values()))
    assert_same_rows(
        [row for row in outcomes if row[2:] != ("kept", None)],
        [
            ("dim_country", 2, "missing_parent", "region_id"),
            ("dim_customer", 5, "quarantined_parent", "country_id"),
            ("order_detail", 2, "quarantined_parent", "customer_id"),
            ("order_detail", 3, "missing_parent", "product_id"),
            ("order_detail", 4, "missing_parent", "customer_id"),
        ],
    )
    assert rows(open_database(spark, target).lines) == STORED_ROWS["order_detail"][:1]


def test_reload_review_compares_by_natural_key(spark, folder):
    assert_same_rows(
        rows(upkeep.review_reload(spark, folder)),
        [
            ("dim_region", "East", 2, 1, 2, 1, "changed"),
            ("dim_region", "", 1, 0, 3, None, "dropped"),
            ("dim_region", "West", 0, 1, None, 2, "added"),
            ("dim_country", "Aland", 1, 1, 1, 1, "same"),
            ("dim_country", "Borea", 1, 1, 2, 2, "changed"),
            ("dim_customer", "Al Ash", 1, 1, 1, 1, "same"),
            ("dim_customer", "Bea Bly", 1, 0, 5, None, "dropped"),
            ("dim_customer", "Cy Cox", 0, 1, None, 2, "added"),
            ("dim_category", "Fluids", 0, 1, None, 1, "added"),
            ("dim_category", "Parts", 1, 1, 4, 2, "changed"),
            ("dim_product", "Nut", 1, 1, 1, 1, "changed"),
            ("dim_product", "Oil", 0, 1, None, 2, "added"),
            ("order_detail", "Al Ash\tNut\t2020-01-01\t2", 1, 2, 1, 2, "changed"),
            ("order_detail", "Bea Bly\tNut\t2020-01-01\t1", 1, 0, 2, None, "dropped"),
            ("order_detail", "Cy Cox\tOil\t2020-01-02\t1", 0, 1, None, 3, "added"),
            ("order_detail", None, 2, 0, 4, None, "dropped"),
        ],
    )


def test_upsert_scans_stored_lines_once(spark, as_on_a_cluster, folder):
    plans = []
    with before_each_write(lambda df: plans.append((df.inputFiles(), plan(df)))):
        result_df = updates.upsert_staged_orders(spark, folder)
    (merge_plan,) = (
        text
        for files, text in plans
        if any("db/order_detail" in file for file in files)
    )
    assert merge_plan.count("Join") == 1 and "Exchange" not in plan(result_df)


def test_late_arriving_row_adds_only_its_date_to_scan_filter(spark, tmp_path):
    staged = [(day, 1, 1, DAY, 1, NOON.replace(day=day)) for day in range(1, 29)]
    staged_df = open_database(spark, write_tables(tmp_path, staged_orders=staged))[
        STAGED_ORDERS
    ]
    filtered_df = staged_df.where(
        build_date_range_filter(staged_df.where("order_id IN (2, 27, 28)"))
    )
    assert rows(filtered_df.select("order_id")) == [(2,), (27,), (28,)]
    assert "PushedFilters: [Or(" in plan(filtered_df)
