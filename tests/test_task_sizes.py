"""Tests for per-task data volume and shuffle behavior as tables grow. All data is synthetic."""

import re
from datetime import date
from unittest.mock import patch

import pytest

from tallyhouse import Database, open_database
from tallyhouse.adhoc.console import SqlConsole
from tallyhouse.jobs import adhoc, analysis, audits, drilldown, upkeep
from tallyhouse.plans import denormalize, integrity
from tallyhouse.plans.upkeep import validate_references
from tallyhouse.sources.schema import CUSTOMER, ORDER_DETAIL, REGION
from tests.samples import HEADER
from tests.support import (
    assert_same_rows,
    before_each_write,
    final_plan,
    make_dataframe,
    make_export_lines,
    plan,
    rows,
    settings,
    table_files,
    write_tables,
)

DAY, NEXT_DAY = date(2024, 1, 1), date(2024, 1, 2)


def write_sized_database(db_path, size=3, **overrides) -> str:
    """Write a database where customer n buys product n; ``overrides`` replaces default tables."""
    defaults = {
        "dim_region": [(1, "East")],
        "dim_country": [(1, "Aland", 1)],
        "dim_category": [(1, "Tools", "Useful")],
        "dim_customer": [(n, "Al", f"Ash{n}", "Road", "Town", 1) for n in range(size)],
        "dim_product": [(n, f"Nut{n}", 2, 1) for n in range(size)],
        "order_detail": [(n, n, n, DAY, 1) for n in range(size)],
    }
    return write_tables(db_path, **defaults | overrides)


def test_name_matching_does_not_broadcast_names_or_keys(spark, tmp_path):
    db_path = write_sized_database(
        tmp_path,
        export_lines=make_export_lines("a.tsv", [HEADER, "Al Ask1\t\t\tAland"]),
    )
    captured_dfs = []
    with before_each_write(captured_dfs.append):
        captured_dfs.append(audits.suggest_name_matches(spark, db_path))
    plans = "".join(map(plan, captured_dfs))
    assert not re.findall(r"BroadcastHashJoin \[(?:growth|digest|text|name|id)#", plans)
    assert rows(captured_dfs[-1]) == [("customer", "Al Ask1", 1, 1, 1, "Al Ash1")]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_adhoc_sql_lowers_skew_join_threshold_unless_overridden(spark):
    line_exprs = [
        "xxhash64(id) order_id",
        "if(id % 4 > 0, 0, id) customer_id",
        "xxhash64(-id) quantity",
    ]
    tables = {
        ORDER_DETAIL: spark.range(2_000_000, numPartitions=8).selectExpr(*line_exprs),
        CUSTOMER: spark.range(100).toDF("customer_id"),
    }
    db = Database(spark, tables.__getitem__)
    sql = "SELECT max(order_id ^ quantity) FROM order_detail JOIN dim_customer USING (customer_id)"
    assert "skew=true" in final_plan(SqlConsole(db).query(sql))
    threshold_key = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
    assert threshold_key not in spark.conf.getAll
    with settings(spark, {threshold_key: "1g"}):
        assert SqlConsole(db).spark.conf.get(threshold_key) == "1g"


@pytest.fixture
def large_dimensions(as_on_a_cluster, monkeypatch):
    monkeypatch.setattr("tallyhouse.operators.sizing.BROADCAST_ROWS", 0)


@pytest.mark.usefixtures("large_dimensions")
def test_named_lines_avoids_sort_when_dimensions_fit_hash_join(
    spark, tmp_path, monkeypatch
):
    db_path = write_sized_database(tmp_path)
    named_df = drilldown.named_lines(spark, db_path)
    assert "Sort" not in plan(named_df)
    assert sorted(row[:3] for row in rows(named_df)) == [
        (n, f"Al Ash{n}", f"Nut{n}") for n in range(3)
    ]
    monkeypatch.setattr("tallyhouse.operators.sizing.MAX_HASHED_ROWS", 0)
    assert "ShuffledHashJoin" not in plan(drilldown.named_lines(spark, db_path))


def test_export_lists_are_built_after_final_shuffle(spark, tmp_path):
    purchases = [(1, 0), (1, 9), (1, 1), (1, 2), (2, 1), (None, 1)]
    db_path = write_sized_database(
        tmp_path, order_detail=[(n, *pair, DAY, n) for n, pair in enumerate(purchases)]
    )
    captured_dfs = []
    with before_each_write(captured_dfs.append):
        export_df = denormalize.export_lines(
            open_database(spark, db_path), chunk_size=2
        )
    assert plan(export_df).rindex("ObjectHashAggregate") < plan(export_df).index(
        "Exchange"
    )
    assert [df.count() for df in captured_dfs if "order_id" in df.columns] == [3]
    actual = sorted((*key, text.split("\t")[5:6]) for *key, text in rows(export_df))
    assert actual == [
        (0, 1, []),
        (1, 1, ["Nut0;Nut1"]),
        (1, 2, ["Nut2"]),
        (2, 1, ["Nut1"]),
    ]


def test_foreign_key_validation_against_large_parents_does_not_shuffle_lines(
    spark, tmp_path
):
    purchases = [(1, 1), (-5, 1), (1, None), (1, 0), (-5, 0)]
    db_path = write_sized_database(
        tmp_path,
        5_000,
        dim_product=[(n, f"Nut{n}", 2, min(n, 1)) for n in range(5_000)],
        order_detail=[(n, *pair, DAY, 1) for n, pair in enumerate(purchases)],
    )
    captured_dfs = []
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "3k"}):
        with before_each_write(captured_dfs.append):
            captured_dfs.append(
                validate_references(open_database(spark, db_path)).lines
            )
        assert not any(
            "hashpartitioning" in plan(df)
            for df in captured_dfs
            if "order_id" in df.columns
        )
    assert [row[-2:] for row in sorted(rows(captured_dfs[-1]))] == [
        ("kept", None),
        ("missing_parent", "customer_id"),
        ("missing_parent", "product_id"),
        ("quarantined_parent", "product_id"),
        ("missing_parent", "customer_id"),
    ]


def test_reload_review_partitions_lines_by_product_and_compares_by_text(
    spark, tmp_path, target
):
    purchases = [(1, 1), (2, 2), (1, 2), (9, 1), (1, 9), (8, 8)]
    db_path = write_sized_database(
        tmp_path / "db",
        dim_customer=[(1, "Al", "Ash\tNut", "", "", 1), (2, "Al", "Ash", "", "", 1)],
        dim_product=[(1, "Tin", 2, 1), (2, "Nut\tTin", 2, 1)],
        order_detail=[(n, *pair, DAY, 1) for n, pair in enumerate(purchases)],
    )
    captured_dfs = []
    with before_each_write(captured_dfs.append), patch(
        "tallyhouse.operators.sizing.ROWS_PER_TASK", 1
    ):
        review_df = upkeep.review_reload(spark, db_path, target)
    assert "rangepartitioning(tail" in plan(captured_dfs[-1])
    assert all(".zstd." in file.name for file in table_files(target)["reload_review"])
    expected = [
        ("Al Ash\tNut\tTin\t2024-01-01\t1", 2, 0, 1, None, "dropped"),
        ("Al Ash\tNut\tNut\tTin\t2024-01-01\t1", 1, 0, 2, None, "dropped"),
        (None, 3, 0, 5, None, "dropped"),
    ]
    assert_same_rows(
        (row[1:] for row in rows(review_df) if row[0] == "order_detail"), expected
    )


@pytest.mark.usefixtures("large_dimensions")
def test_trailing_sales_does_not_sort_by_customer_or_product(spark, tmp_path):
    sales_df = analysis.trailing_sales_by_country(spark, write_sized_database(tmp_path))
    assert not re.findall(r"Sort \[(?:customer|product)_id", plan(sales_df))
    assert rows(sales_df) == [("Aland", DAY, 6.0, 6.0, 6.0)]


def test_saved_query_shuffle_partitions_scale_with_input_size(
    spark, tmp_path, monkeypatch
):
    sql = "SELECT customer_id, sum(quantity) FROM order_detail GROUP BY 1"
    db_path = write_sized_database(tmp_path, saved_queries=[(1, False, sql)])
    captured_dfs = []
    bytes_per_partition = (tmp_path / "order_detail.parquet").stat().st_size // 20
    monkeypatch.setattr(
        "tallyhouse.adhoc.console._STORED_BYTES_PER_PARTITION", bytes_per_partition
    )
    with before_each_write(captured_dfs.append):
        assert rows(adhoc.run_saved_queries(spark, db_path)) == [(1, True, 3, 2, None)]
    assert re.search(r"hashpartitioning\(customer_id#\w+, 20\)", plan(captured_dfs[0]))


def test_duplicate_key_check_prefilters_candidates_before_counting(spark):
    keys = [-(2**63), -1, -1, -1, 0, 63, 64, 64, 200, None, None]
    regions_df = make_dataframe(
        spark, "region_id long, region_name string", ((key, None) for key in keys)
    )
    counts_df = integrity.key_and_null_counts(
        Database(spark, lambda _: regions_df), [REGION]
    )
    assert plan(counts_df).rindex("HashAggregate(keys=[region_id") < plan(
        counts_df
    ).find("LeftSemi")
    assert sorted(rows(counts_df)) == [
        ("dim_region", "region_id", 11, 2, 2, 3),
        ("dim_region", "region_name", 11, 11, 0, 0),
    ]


@pytest.mark.usefixtures("large_dimensions")
def test_returns_audit_aggregates_only_returned_products(spark, tmp_path):
    lines = [
        (1, 1, 1, DAY, 2),
        (2, 1, 1, NEXT_DAY, -3),
        (3, 1, 2, DAY, 5),
        (4, 2, 1, DAY, 5),
    ]
    returns_df = audits.uncovered_returns(
        spark, write_sized_database(tmp_path, order_detail=lines)
    )
    assert plan(returns_df).rindex("partial_sum") < plan(returns_df).find(
        "ShuffledHashJoin"
    )
    assert rows(returns_df) == [(1, 1, NEXT_DAY, -3, -1)]
