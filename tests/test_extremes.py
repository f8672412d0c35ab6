"""Tests for 64-bit boundary values and data skew."""

from datetime import date
from decimal import Decimal

from pyspark.sql.functions import lit, spark_partition_id

from tallyhouse import Database, open_database
from tallyhouse.jobs import analysis, audits, reports
from tallyhouse.plans.reports import Reports
from tallyhouse.sources.schema import ORDER_DETAIL
from tests.samples import SHOP
from tests.support import rows, write_tables

LARGEST = 2**63 - 1
DAY = date(2020, 1, 1)


def test_medians_distinguish_quantities_beyond_double_precision(spark, tmp_path):
    quantities = [LARGEST] * 20 + [LARGEST - 50, LARGEST - 51, -LARGEST - 1]
    lines = [
        (order_id, 1, 1, DAY, quantity) for order_id, quantity in enumerate(quantities)
    ]
    outliers_df = audits.unusual_quantities(
        spark, write_tables(tmp_path, order_detail=lines)
    )
    assert sorted(rows(outliers_df.select("order_id", "spread"))) == [
        (21, 0.0),
        (22, 0.0),
    ]


def test_large_sales_and_returns_cancel_without_precision_loss(spark, tmp_path):
    quantities = [LARGEST, LARGEST, 1, -LARGEST, -LARGEST]
    tables = {
        "dim_product": [(1, "Nut", Decimal("12345.675"), 1)],
        "order_detail": [
            (n, 1, 1, DAY, quantity) for n, quantity in enumerate(quantities)
        ],
    }
    folder = write_tables(tmp_path, **{**SHOP, **tables})
    assert rows(reports.sales_by_region(spark, folder)) == [("East", 12345.68)]
    top_products_df = analysis.top_products_per_category(spark, folder)
    assert rows(top_products_df.select("units", "total")) == [(1, 12345.68)]


def test_tied_gaps_for_skewed_key_are_complete_and_span_partitions(
    spark, shop, as_on_a_cluster
):
    shop_db = open_database(spark, shop)
    lines = spark.range(300_001).withColumns(
        {"customer_id": lit(1), "order_date": lit(DAY)}
    )
    db = Database(
        spark, lambda table: lines if table is ORDER_DETAIL else shop_db[table]
    )
    gaps_df = Reports(db).longest_order_gap().withColumn("task", spark_partition_id())
    partition_sizes = [size for _, size in rows(gaps_df.groupBy("task").count())]
    assert sum(partition_sizes) == 300_000
    assert max(partition_sizes) < 100_000
