"""Incremental foreign key checks with a ledger match a full check and skip unnecessary reads."""

import os
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import pytest

from tallyhouse import open_database
from tallyhouse.jobs import audits, audits_sql
from tallyhouse.plans import reference_ledger
from tallyhouse.plans.publishing import publish
from tallyhouse.plans.reference_ledger import missing_parents
from tallyhouse.sources.schema import ORDER_DETAIL
from tallyhouse.sources.versions import version_numbers
from tests.samples import SHOP
from tests.support import (
    assert_matches_sql,
    before_each_write,
    rows,
    sql_rows,
    write_tables,
)
from tests.test_streaming import TableFeed
from tests.test_versions import append_lines

DAY = date(2024, 1, 1)


@contextmanager
def unreadable(files, blank=lambda data: bytes(len(data))):
    """Temporarily corrupt files so that reads fail, preserving size and modification time."""
    originals = {file: (file.read_bytes(), file.stat()) for file in files}

    def overwrite_files(transform):
        for file, (data, file_stat) in originals.items():
            file.write_bytes(transform(data))
            os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))

    overwrite_files(blank)
    yield
    overwrite_files(lambda data: data)


def only_the_footer(data):
    """Zero out all but the Parquet footer, so statistics are readable but rows are not."""
    return data[-8 - int.from_bytes(data[-8:-4], "little") :].rjust(len(data), b"\0")


def get_orphan_rows(spark, db_path, ledger_path):
    orphans_df = missing_parents(
        open_database(spark, db_path), [ORDER_DETAIL], ledger_path
    )
    return sorted(row[1:] for row in rows(orphans_df))


@pytest.fixture
def feed(spark, tmp_path, target):
    """Return a feed with two order line files that have already been checked once."""
    feed = TableFeed(tmp_path / "a db", ORDER_DETAIL, SHOP)
    feed.deliver(SHOP["order_detail"])
    feed.deliver([(10, 77, 1, DAY, 1), (11, 77, 88, DAY, 1), (12, None, 1, DAY, 1)])
    assert get_orphan_rows(spark, feed.folder, target) == [
        ("customer_id", 77, 2),
        ("product_id", 88, 1),
    ]
    return feed


def replace_customers(feed, tmp_path, customers):
    new_file = Path(
        write_tables(tmp_path / "other", dim_customer=customers), "dim_customer.parquet"
    )
    Path(feed.folder, "dim_customer.parquet").write_bytes(new_file.read_bytes())


def test_reads_only_new_file_after_append(spark, feed, target):
    with unreadable(list(feed.files.iterdir())):
        feed.deliver([(13, 77, 99, DAY, 1)])
        expected = [
            ("customer_id", 77, 3),
            ("product_id", 88, 1),
            ("product_id", 99, 1),
        ]
        for _ in range(2):
            assert get_orphan_rows(spark, feed.folder, target) == expected
    assert version_numbers(spark, target) == [1, 2]


def test_orphans_reflect_inserted_and_deleted_parents(spark, feed, tmp_path, target):
    with unreadable(list(feed.files.iterdir())):
        replace_customers(
            feed, tmp_path, [*SHOP["dim_customer"], (77, "N", "N", "", "", 1)]
        )
        assert get_orphan_rows(spark, feed.folder, target) == [("product_id", 88, 1)]
    replace_customers(feed, tmp_path, SHOP["dim_customer"][1:])
    orphans_df = audits.check_foreign_keys(spark, feed.folder, target)
    assert {1, 77} < {row[2] for row in rows(orphans_df)}
    assert_matches_sql(orphans_df, feed.folder, audits_sql.ORPHANED_FOREIGN_KEYS)


@pytest.mark.parametrize("in_filter", [1, 1000])
def test_deleted_id_lookup_skips_files_using_parquet_statistics(
    spark, feed, tmp_path, target, monkeypatch, in_filter
):
    monkeypatch.setattr(reference_ledger, "MAX_IDS_IN_FILTER", in_filter)
    replace_customers(
        feed, tmp_path, [row for row in SHOP["dim_customer"] if row[0] not in (1, 3)]
    )
    feed.deliver([(13, 1, 1, DAY, 1)])
    with unreadable([feed.files / "1.parquet"], only_the_footer):
        actual = get_orphan_rows(spark, feed.folder, target)
    expected = sql_rows(feed.folder, audits_sql.ORPHANED_FOREIGN_KEYS)
    assert actual == sorted(row[1:] for row in expected if row[0] == ORDER_DETAIL.name)
    assert {1, 77, 88} <= {missing_id for _, missing_id, _ in actual}


def test_rechecks_rewritten_file_after_interrupted_run(spark, feed, target):
    (feed.files / "1.parquet").unlink()
    feed.deliver([(10, 1, 66, DAY, 1)])
    written_dfs = []

    def fail_on_second_write(df):
        written_dfs.append(df)
        if len(written_dfs) == 2:
            raise InterruptedError

    with before_each_write(fail_on_second_write), pytest.raises(InterruptedError):
        get_orphan_rows(spark, feed.folder, target)
    assert get_orphan_rows(spark, feed.folder, target) == [("product_id", 66, 1)]


def test_published_table_parts_are_checked_once(spark, shop, tmp_path, target):
    db_path = publish(open_database(spark, shop), str(tmp_path / "db")).snapshot.folder
    assert get_orphan_rows(spark, db_path, target) == []
    with unreadable(list(Path(db_path).glob("tables/order_detail/*/*.parquet"))):
        append_lines(spark, db_path, [(10, 1, 66, DAY, 1)])
        assert get_orphan_rows(spark, db_path, target) == [("product_id", 66, 1)]


@pytest.mark.parametrize("data", ["awkward", "empty"])
def test_initial_check_of_all_foreign_keys_matches_sql(spark, request, data, target):
    db_path = request.getfixturevalue(data)
    orphans_df = audits.check_foreign_keys(spark, db_path, target)
    assert_matches_sql(orphans_df, db_path, audits_sql.ORPHANED_FOREIGN_KEYS)
