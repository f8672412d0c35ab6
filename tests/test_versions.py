"""Versioning tests: readers see a consistent snapshot of all six tables despite crashes or concurrent writes."""

import re
from datetime import date, datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, lit

from tallyhouse import open_database
from tallyhouse.jobs import load, streams, streams_sql, versions
from tallyhouse.plans.integrity import IntegrityError
from tallyhouse.plans.publishing import Publication, publish, publish_rows
from tallyhouse.sources import versions as manifests
from tallyhouse.sources.schema import CATEGORY, CUSTOMER, ORDER_DETAIL, REGION
from tallyhouse.sources.versions import Draft, VersionConflict, version_numbers
from tallyhouse.streaming.feeds import Destination, read_table_stream
from tallyhouse.streaming.live_reports import LONGEST_GAPS
from tests.samples import DIRTY_EXPORT, SHOP
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    before_each_write,
    make_dataframe,
    jobs_run,
    make_export_lines,
    rows,
    sql_rows,
    write_tables,
    write_text_files,
)
from tests.test_load import LOADED_TABLES, read_stored_tables

DAY = date(2020, 1, 1)
NOON = datetime(2025, 1, 1, 12)
STAGED_ROWS = {
    "staged_customers": [
        (1, "Al", "Ash", "1 St ", "A", 1, NOON),
        (6, "E", "F", "", "", 1, NOON),
    ],
    "staged_orders": [(20, 6, 1, DAY, 1, NOON), (21, 99, 1, DAY, 1, NOON)],
}


class SimulatedCrash(BaseException):
    """Simulates abrupt process termination."""


@pytest.fixture
def without_cleanup():
    """Disable draft cleanup, since a killed process would not run it."""
    with patch.object(Draft, "_discard"):
        yield


@pytest.fixture
def source(tmp_path):
    return write_tables(tmp_path / "source", **SHOP, **STAGED_ROWS)


@pytest.fixture
def published(spark, shop, target):
    publish(open_database(spark, shop), target)
    return target


def regions(spark, values):
    return make_dataframe(spark, REGION.schema.toDDL(), values)


def append_lines(spark, folder, values):
    with Publication(spark, folder) as publication:
        publication.append(
            ORDER_DETAIL, make_dataframe(spark, ORDER_DETAIL.schema.toDDL(), values)
        )


def read_file_contents(folder):
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


@pytest.mark.usefixtures("without_cleanup")
def test_crash_at_any_write_preserves_previous_version(spark, published, tmp_path):
    new_db = open_database(spark, write_tables(tmp_path / "new", **LOADED_TABLES))
    for crash_at in range(len(LOADED_TABLES)):
        write_counter = count()

        def inject_crash(_):
            if next(write_counter) == crash_at:
                raise SimulatedCrash

        with before_each_write(inject_crash), pytest.raises(SimulatedCrash):
            publish(new_db, published)
        assert read_stored_tables(published) == SHOP
    with patch.object(
        manifests, "create_once", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        publish(new_db, published)
    assert read_stored_tables(published) == SHOP
    publish(new_db, published)
    assert read_stored_tables(published) == LOADED_TABLES and version_numbers(
        spark, published
    ) == [1, 2]


def test_load_is_not_visible_until_committed(spark, tmp_path):
    export_dir = write_text_files(
        tmp_path / "export", make_export_lines("a.tsv", DIRTY_EXPORT)
    )
    folder = write_tables(tmp_path / "plain", **SHOP)
    snapshots = []
    reader = open_database(spark, folder)
    with before_each_write(lambda _: snapshots.append(read_stored_tables(folder))):
        load.normalize_export(spark, export_dir, folder)
    assert len(snapshots) > len(LOADED_TABLES) and all(
        tables == SHOP for tables in snapshots
    )
    assert read_stored_tables(folder) == LOADED_TABLES
    assert_same_rows(rows(reader.lines), SHOP["order_detail"])


@pytest.mark.parametrize(
    ("row", "message"),
    [
        ((3, None), "dim_region.region_name has 1 nulls"),
        ((None, "North"), "dim_region.region_id has 1 nulls"),
        ((1, "East"), "dim_region.region_id has 1 repeated keys"),
    ],
)
def test_integrity_violation_rejects_entire_version(
    spark, published, tmp_path, row, message
):
    files_before = read_file_contents(published)
    invalid_dir = write_tables(
        tmp_path / "new", **{**LOADED_TABLES, "dim_region": [*SHOP["dim_region"], row]}
    )
    with pytest.raises(IntegrityError, match=message):
        versions.publish_database(spark, invalid_dir, published)
    assert read_file_contents(published) == files_before


def test_key_validation_covers_full_int64_range(spark, target):
    ids = [-(2**63), -65, -64, -1, 0, 31, 32, 63, 64, 2**32, 2**63 - 1]
    assert publish_rows(
        regions(spark, [(n, "") for n in ids]), target, REGION
    ).count() == len(ids)
    with pytest.raises(IntegrityError, match=f"{len(ids)} repeated keys"):
        publish_rows(
            regions(spark, [(n, "") for n in ids * 2]).repartition(3), target, REGION
        )
    with pytest.raises(IntegrityError, match="does not run from 1 to 2"):
        publish_rows(
            regions(spark, [(1, ""), (3, "")]), target, REGION, generated_keys=True
        )


def test_nulls_are_counted_in_the_write_job(spark, target):
    regions_df = spark.range(1, 1001).select("id", lit("x")).toDF(*REGION.columns)
    with jobs_run(spark) as jobs:
        publish_rows(regions_df, target, REGION, generated_keys=True)
    assert len(jobs) == 1
    assert rows(versions.list_versions(spark, target).select("row_count")) == [(1000,)]


def test_table_is_computed_once_for_write_and_validation(spark, shop, target):
    db = open_database(spark, shop)
    rows_computed = spark.sparkContext.accumulator(0)

    def count_batch_rows(batches):
        for batch in batches:
            rows_computed.add(batch.num_rows)
            yield batch

    lines_df = db.lines.mapInArrow(count_batch_rows, ORDER_DETAIL.schema)
    publish(db.with_tables({ORDER_DETAIL: lines_df}), target, references=True)
    assert rows_computed.value == len(SHOP["order_detail"])


def test_version_diffs_report_changes_and_rollback(spark, source, target):
    changes = rows(versions.publish_database_versions(spark, source, target))
    assert sum(row[0] == 1 for row in changes) == sum(map(len, SHOP.values()))
    assert_same_rows(
        [row for row in changes if row[0] > 1],
        [
            (2, "dim_customer", 1, "Al\tAsh\t1 St \tA\t1", "updated"),
            (2, "dim_customer", 6, "E\tF\t\t\t1", "inserted"),
            (2, "order_detail", 20, "6\t1\t2020-01-01\t1", "inserted"),
            (3, "dim_customer", 1, "Al\tAsh\t1 St\tA\t1", "updated"),
            (3, "dim_customer", 6, "E\tF\t\t\t1", "deleted"),
            (3, "order_detail", 20, "6\t1\t2020-01-01\t1", "deleted"),
        ],
    )
    assert (
        read_stored_tables(target) == SHOP
        and versions.read_version(spark, target, 2).count() == 10
    )
    # Unchanged tables are neither rewritten nor scanned for the version diff.
    assert len(list(Path(target, "tables", "dim_product").iterdir())) == 1
    assert "dim_product" not in str(
        versions.version_changes(spark, target, 2).inputFiles()
    )
    with pytest.raises(ValueError, match="has no version 4"):
        versions.read_version(spark, target, 4)


def test_rerun_after_crash_does_not_duplicate_versions(spark, source, target):
    create_once = manifests.create_once

    def commit_then_crash(*args):
        create_once(*args)
        raise SimulatedCrash

    for version in (1, 2, 3):
        files_before = read_file_contents(target)
        with patch.object(manifests, "create_once", commit_then_crash), pytest.raises(
            SimulatedCrash
        ):
            versions.publish_database_versions(spark, source, target)
        assert version_numbers(spark, target)[-1] == version
        assert files_before.items() <= read_file_contents(target).items()
    versions.publish_database_versions(spark, source, target)
    assert version_numbers(spark, target) == [1, 2, 3]


def test_rollback_needs_only_target_and_copies_no_data(spark, tmp_path, target):
    for tables in (SHOP, LOADED_TABLES):
        folder = write_tables(tmp_path / "source", **tables)
        for _ in range(2):
            versions.publish_database(spark, folder, target)
    with jobs_run(spark) as jobs:
        for _ in range(2):
            versions.roll_back(spark, target, 1)
    assert (
        not jobs
        and read_stored_tables(target) == SHOP
        and version_numbers(spark, target) == [1, 2, 3]
    )


def test_concurrent_writes_to_different_tables_succeed(spark, published):
    with Draft(spark, published) as draft:
        draft.write(REGION.name, regions(spark, [(7, "North")]))
        publish_rows(
            open_database(spark, published).categories.limit(0), published, CATEGORY
        )
    assert draft.snapshot.version == 3
    assert read_stored_tables(published) == {
        **SHOP,
        "dim_region": [(7, "North")],
        "dim_category": [],
    }


def test_concurrent_writes_to_same_table_reject_later_commit(spark, published):
    with pytest.raises(VersionConflict, match="dim_region"), Draft(
        spark, published
    ) as draft:
        draft.write(REGION.name, regions(spark, [(7, "North")]))
        publish_rows(regions(spark, [(8, "South")]), published, REGION)
    assert sql_rows(published, "FROM dim_region") == [(8, "South")]
    assert rows(versions.unneeded_folders(spark, published)) == []


def test_order_lines_commit_conflicts_if_referenced_customers_are_deleted(
    spark, shop, published
):
    db = open_database(spark, shop)
    with pytest.raises(VersionConflict, match="customer"), Publication(
        spark, published
    ) as publication:
        publication.replace(db, [ORDER_DETAIL], references=True)
        publish_rows(db.customers.limit(0), published, CUSTOMER)
    assert version_numbers(spark, published) == [1, 2]
    assert rows(versions.unneeded_folders(spark, published)) == []


def test_resumed_load_conflicts_if_customer_keys_change(spark, tmp_path):
    folder = write_tables(
        tmp_path, **SHOP, export_lines=make_export_lines("a.tsv", DIRTY_EXPORT)
    )
    original_build = load.build_order_lines

    def build_then_rekey_customers(records, customers, products):
        lines_df = original_build(records, customers, products)
        publish_rows(
            customers.withColumn(CUSTOMER.key, -col(CUSTOMER.key)), folder, CUSTOMER
        )
        return lines_df

    with patch.object(load, "build_order_lines", build_then_rekey_customers):
        with pytest.raises(VersionConflict, match="dim_customer"):
            load.resume_order_load(spark, folder, folder)
    assert read_stored_tables(folder)["order_detail"] == SHOP["order_detail"]


def test_lists_only_folders_unreferenced_by_retained_versions(spark, tmp_path):
    folder = write_tables(tmp_path, **SHOP)
    published_dfs = [
        publish_rows(regions(spark, [(n, "")]), folder, REGION) for n in range(3)
    ]
    versions.roll_back(spark, folder, 1)
    second_version_dir = re.sub(
        "^file:/+", "/", published_dfs[1].inputFiles()[0]
    ).rpartition("/")[0]
    unreferenced_dirs = rows(versions.unneeded_folders(spark, folder, keep=2))
    assert unreferenced_dirs == [
        (f"{folder}/dim_region.parquet",),
        (second_version_dir,),
    ]
    assert all(Path(path).exists() for (path,) in unreferenced_dirs)


def test_stream_runs_after_each_version(spark, published):
    with pytest.raises(ValueError, match="after_each_version"):
        read_table_stream(spark, published, ORDER_DETAIL)
    destination = Destination(f"{published}-live", "1 second")
    query = destination.after_each_version(
        spark, published, streams.stream_longest_order_gap
    )
    try:
        query.processAllAvailable()
        append_lines(spark, published, [(10, 1, 2, date(2024, 1, 1), 1)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(
        LONGEST_GAPS.read(spark, destination.folder),
        published,
        streams_sql.LONGEST_GAPS,
    )
