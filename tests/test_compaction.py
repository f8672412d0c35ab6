"""Tests that compaction rewrites a table's files without changing batch or streaming reads."""

from decimal import Decimal
from math import log
from pathlib import Path
from shutil import rmtree

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse import open_database
from tallyhouse.jobs import drilldown, drilldown_sql, reports_sql, streams, versions
from tallyhouse.plans.publishing import publish, publish_rows
from tallyhouse.plans.sales import lines_with_amounts
from tallyhouse.sources.compaction import SIZE_RATIO, find_merge_start
from tallyhouse.sources.schema import ORDER_DETAIL
from tallyhouse.sources.versions import ManifestEntry, open_snapshot, version_numbers
from tests.samples import SHOP
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    rows,
    sql_rows,
    write_tables,
)
from tests.test_layouts import find_ids_by_name, make_customers, get_shuffle_types
from tests.test_reference_ledger import unreadable
from tests.test_versions import DAY, append_lines

STEPS = ["append", "merge", "forget", "read"]


def make_order_lines(order_ids):
    return [(n, 1 + n % 3, 1 + n % 2, DAY, n * 7919 % 1009) for n in order_ids]


def publish_order_lines(spark, folder, lines):
    folder = write_tables(folder, **{**SHOP, "order_detail": lines})
    publish(open_database(spark, folder), folder, [ORDER_DETAIL])
    return folder


@given(st.lists(st.integers(1, 10**9), min_size=1, max_size=200))
def test_part_count_stays_logarithmic(append_sizes):
    part_sizes = []
    for size in append_sizes:
        part_sizes.append(size)
        merge_start = find_merge_start(part_sizes)
        part_sizes[merge_start:] = [sum(part_sizes[merge_start:])]
        assert len(part_sizes) <= 1 + log(sum(part_sizes), SIZE_RATIO)


@given(st.lists(st.tuples(st.sampled_from(STEPS), st.integers(0, 9))))
def test_reader_gets_rows_exactly_once_or_detects_missing_lineage(steps):
    entry = ManifestEntry("", ["first"])
    part_rows = {"first": [-1]}
    consumed = set()
    pruned = False
    for i, (step, position) in enumerate(steps):
        part = str(i)
        if step == "append":
            entry, part_rows[part] = entry.followed_by(ManifestEntry("", [part])), [i]
        elif step == "merge":
            old = entry.parts[position % len(entry.parts) :]
            entry, part_rows[part] = entry.rewritten(old, [part]), sum(
                map(part_rows.get, old), []
            )
        elif step == "forget" and entry.rewrites:
            pruned = bool(entry.rewrites.pop(position % len(entry.rewrites)))
        elif consumed <= (parts := entry.parts_continuing(consumed)):
            consumed = parts
            expected = sum(map(part_rows.get, entry.parts), [])
            assert sorted(sum(map(part_rows.get, consumed), [])) == sorted(expected)
        else:
            assert pruned


def test_compacts_small_appends_into_one_file_without_reading_history(spark, target):
    # Even a single-row file has a Bloom filter, so the history needs many rows to be larger
    # than three such files.
    history = spark.range(10**6).selectExpr(
        "-id", "1L", "1L", "date '2020-01-01'", "xxhash64(id)"
    )
    publish_rows(history.toDF(*ORDER_DETAIL.columns), target, ORDER_DETAIL)
    with unreadable(list(Path(target).glob("tables/order_detail/*/*.parquet"))):
        for order_id in (1, 2, 3):
            append_lines(spark, target, make_order_lines([order_id]))
        for _ in range(2):
            summary_df = versions.compact_database(spark, target)
    ((row_count, (_, merged_part)),) = rows(summary_df.select("row_count", "folders"))
    assert (
        row_count == 10**6 + 3
        and len(list(Path(target, merged_part).glob("*.parquet"))) == 1
    )
    assert version_numbers(spark, target)[-1] == 5

    checksum_sql = "SELECT count(*), sum(hash(order_detail)) FROM order_detail"
    checksum_before = sql_rows(target, checksum_sql)
    versions.compact_database(spark, target, whole=True)
    assert len(open_snapshot(spark, target).tables[ORDER_DETAIL.name].parts) == 1
    assert (
        sql_rows(target, checksum_sql) == checksum_before
        and checksum_before[0][0] == row_count
    )
    appended_rows = sql_rows(target, "FROM order_detail WHERE order_id > 0")
    assert_same_rows(appended_rows, make_order_lines([1, 2, 3]))


def test_compaction_buckets_and_indexes_appended_rows(spark, as_on_a_cluster, tmp_path):
    folder = write_tables(tmp_path / "db", **SHOP)
    versions.bucket_order_lines(spark, folder, folder, 2)
    versions.index_customer_names(spark, folder, folder)
    new_rows_by_table = {
        "dim_customer": make_customers([(50, "New", "Comer")]),
        "dim_product": [(50, "Novelty", Decimal(2), 1)],
        "order_detail": [(50, 50, 50, DAY, 3)],
    }
    source_folder = write_tables(tmp_path / "offered", **new_rows_by_table)
    for table in new_rows_by_table:
        versions.append_table(spark, source_folder, folder, table)
    assert get_shuffle_types(lines_with_amounts(open_database(spark, folder)))

    versions.compact_database(spark, folder, whole=True)
    db = open_database(spark, folder)
    assert get_shuffle_types(lines_with_amounts(db)) == [] and find_ids_by_name(
        db, "New Comer"
    ) == [50]
    assert not set(db.name_index.inputFiles()) & set(db.customers.inputFiles())
    for table, new_rows in new_rows_by_table.items():
        assert_same_rows(sql_rows(folder, f"FROM {table}"), [*SHOP[table], *new_rows])
    assert_matches_sql(
        drilldown.named_lines(spark, folder), folder, drilldown_sql.NAMED_LINES
    )


def test_stream_resumes_after_rewrites_until_source_parts_are_deleted(
    spark, tmp_path, target
):
    folder = publish_order_lines(spark, tmp_path / "db", SHOP["order_detail"])
    (first_part,) = Path(folder).glob("tables/order_detail/*")
    streams.stream_sales_by_region(spark, folder, target)
    append_lines(spark, folder, make_order_lines([20]))
    versions.compact_database(spark, folder, whole=True)
    versions.bucket_order_lines(spark, folder, folder, 2)
    append_lines(spark, folder, make_order_lines([21]))
    totals = streams.stream_sales_by_region(spark, folder, target)
    assert_matches_sql(totals, folder, reports_sql.SALES_BY_REGION)

    rmtree(first_part)
    with pytest.raises(ValueError, match="need a new target"):
        streams.stream_sales_by_region(spark, folder, target)
    totals = streams.stream_sales_by_region(spark, folder, f"{target}-new")
    assert_matches_sql(totals, folder, reports_sql.SALES_BY_REGION)


def test_compaction_skips_unversioned_tables(spark, shop):
    assert (
        rows(versions.compact_database(spark, shop))
        == []
        == version_numbers(spark, shop)
    )
