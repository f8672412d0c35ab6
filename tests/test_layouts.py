"""Tests that bucketing and the name index optimize query plans without changing results."""

import re
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, spark_partition_id

from tallyhouse import open_database
from tallyhouse.jobs import drilldown, drilldown_sql, versions
from tallyhouse.plans.publishing import Publication, publish_rows
from tallyhouse.plans.sales import (
    find_customer_ids_by_name,
    total_by,
    lines_with_amounts,
)
from tallyhouse.sources.schema import CUSTOMER, PRODUCT
from tests.samples import SHOP, make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    final_plan,
    make_dataframe,
    plan,
    rows,
    write_tables,
)
from tests.test_versions import append_lines

LINES, BUCKETS, DAY = 30_000, 16, date(2024, 1, 1)
AMBIGUOUS_NAMES = [
    (1, "Al", "van Ash"),
    (2, "Al van", "Ash"),
    (3, "al", "van Ash"),
    (4, "", ""),
]

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def make_customers(names):
    return [(*row, "", "", 1) for row in names]


def find_ids_by_name(db, name):
    return sorted(
        customer_id for (customer_id,) in rows(find_customer_ids_by_name(db, name))
    )


def get_shuffle_types(df):
    return re.findall(
        r"Exchange (\w+)", final_plan(df).replace("BroadcastExchange", "")
    )


@pytest.fixture
def bucketed(spark, tmp_path):
    """Write bucketed order lines, with a third on one hot product key and some orphan keys."""
    lines = [
        (n, 1 + n % 5, 0 if n % 3 == 0 else n % 1010, DAY, n % 7) for n in range(LINES)
    ]
    products = [(n, f"Part {n}", Decimal(n) / 8, 1) for n in range(1000)]
    tables = {**SHOP, "order_detail": lines, "dim_product": products}
    folder = write_tables(tmp_path / "o'db", **tables)
    versions.bucket_order_lines(spark, folder, folder, BUCKETS)
    return folder


def test_bucketed_join_avoids_shuffle_and_skew(spark, bucketed):
    sales_df = lines_with_amounts(open_database(spark, bucketed))
    assert get_shuffle_types(sales_df) == [] and "Sort" not in plan(sales_df)
    partition_sizes = [
        size for _, size in rows(sales_df.groupBy(spark_partition_id()).count())
    ]
    assert (
        len(partition_sizes) > BUCKETS and max(partition_sizes) < 1.5 * LINES / BUCKETS
    )
    # Reports shuffle only the partial aggregates from each task.
    assert re.search(
        r"Exchange .*\n.*partial_sum", final_plan(total_by(sales_df, "customer_id"))
    )
    assert_matches_sql(
        drilldown.named_lines(spark, bucketed), bucketed, drilldown_sql.NAMED_LINES
    )
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_bucketing_is_preserved_after_appends_and_price_updates(spark, bucketed):
    db = open_database(spark, bucketed)
    publish_rows(
        db.products.withColumn("unit_price", -col("unit_price")), bucketed, PRODUCT
    )
    repriced_db = open_database(spark, bucketed)
    assert sorted(repriced_db.lines.inputFiles()) == sorted(db.lines.inputFiles())
    assert get_shuffle_types(lines_with_amounts(repriced_db)) == []

    append_lines(spark, bucketed, [(LINES, 1, 0, DAY, 5), (LINES + 1, 2, 7, DAY, 5)])
    assert (
        plan(lines_with_amounts(open_database(spark, bucketed))).count("Exchange hash")
        == 1
    )
    amounts_df = drilldown.line_amounts(spark, bucketed)
    assert_matches_sql(amounts_df, bucketed, drilldown_sql.LINE_AMOUNTS)


@pytest.mark.parametrize("indexed", [False, True])
def test_name_lookup_pushes_down_filter_and_returns_all_matches(
    spark, tmp_path, indexed
):
    long_name_row = (5, "a " * 40, "b")
    folder = write_tables(
        tmp_path, dim_customer=make_customers([*AMBIGUOUS_NAMES, long_name_row])
    )
    if indexed:
        versions.index_customer_names(spark, folder, folder)
    db = open_database(spark, folder)
    expected = {"Al van Ash": [1, 2], " ": [4], "": [], "Al": [], "a " * 40 + " b": [5]}
    assert {name: find_ids_by_name(db, name) for name in expected} == expected
    (pushed_filters,) = re.findall(
        "PushedFilters: .*", plan(find_customer_ids_by_name(db, "Al Ash"))
    )
    assert (
        "EqualTo(name,Al Ash)" if indexed else "EqualTo(first_name,Al)"
    ) in pushed_filters


def test_name_lookup_decodes_single_index_page(spark, tmp_path):
    names = [
        (n, "Al", "Ash" if n % 3 == 0 else str(n * 7919 % 60_013))
        for n in range(60_000)
    ]
    folder = write_tables(tmp_path, dim_customer=make_customers(names))
    index_df = versions.index_customer_names(spark, folder, folder)
    arrow_tables = [
        pq.read_table(Path.from_uri(uri)) for uri in sorted(index_df.inputFiles())
    ]
    stored_names = [
        name for table in arrow_tables for name in table["name"].to_pylist()
    ]
    assert (
        stored_names == sorted(stored_names)
        and max(map(len, arrow_tables)) < len(names) / 4
    )

    matches_df = find_customer_ids_by_name(open_database(spark, folder), "Al 7919")
    assert [row.customer_id for row in matches_df.collect()] == [1]
    scan = matches_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 1000


def test_name_index_is_consistent_with_each_version(spark, tmp_path):
    folder = write_tables(tmp_path, dim_customer=make_customers(AMBIGUOUS_NAMES))
    versions.index_customer_names(spark, folder, folder)
    new_customer_df = make_dataframe(
        spark, CUSTOMER.schema.toDDL(), make_customers([(9, "Al", "van Ash")])
    )
    with Publication(spark, folder) as publication:
        publication.append(CUSTOMER, new_customer_df)
    publish_rows(new_customer_df, folder, CUSTOMER)
    versions.roll_back(spark, folder, 1)
    databases = [
        open_database(spark, folder, version=version) for version in (1, 2, 3, 4)
    ]
    assert all(db.name_index is not None for db in databases)
    assert [find_ids_by_name(db, "Al van Ash") for db in databases] == [
        [1, 2],
        [1, 2, 9],
        [9],
        [1, 2],
    ]
