"""Tests for reading export files and loading them into the six normalized tables."""

import gzip
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tallyhouse.jobs import audits, load, load_sql, streams
from tallyhouse.plans import normalize
from tallyhouse.plans.integrity import IntegrityError
from tallyhouse.sources import export_files
from tests.samples import DIRTY_EXPORT, HEADER, SHOP, make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    before_each_write,
    make_export_lines,
    rows,
    settings,
    sql_rows,
    write_tables,
    write_text_files,
)

LOADED_TABLES = {
    "dim_region": [(1, "Americas"), (2, "Europe")],
    "dim_country": [
        (1, "", 2),
        (2, "France", 1),
        (3, "France", 2),
        (4, "Netherlands", 2),
        (5, "Peru", 1),
    ],
    "dim_customer": [
        (1, "Ana", "O'Neil", "2 Bay", "Lima", 5),
        (2, "Bo", "van Dijk", "1 Dam", "Delft", 4),
        (3, "Bo", "van Dijk", "4 Quay", "Cusco", 5),
        (4, "Di", "Wu", "5 Elm", "Paris", 3),
        (5, "Flo", "Fay", "8 Ash", "Cayenne", 3),
        (6, "Gus", "Ito", "9 Yew", "Nowhere", 1),
    ],
    "dim_category": [
        (1, "Drinks", "Brewed"),
        (2, "Pantry", "Tins"),
        (3, "fruit", "Fresh"),
    ],
    "dim_product": [
        (1, "", Decimal("0.75"), 3),
        (2, "Jam", Decimal("4.25"), 2),
        (3, "Oil", Decimal("9"), 2),
        (4, "Tea", Decimal("2.5"), 1),
        (5, "apple", Decimal("1.1"), 3),
    ],
    "order_detail": [
        (1, 3, 4, date(2020, 1, 15), 3),
        (2, 3, 2, date(2020, 4, 1), 2),
        (3, 1, 4, date(2020, 2, 29), 1),
        (4, 1, 2, date(2020, 3, 1), 4),
        (5, 3, 4, date(2020, 12, 31), -2),
        (6, 6, 1, date(2020, 9, 1), 0),
        (7, 6, 1, date(2020, 9, 1), 0),
    ],
}


def read_stored_tables(folder):
    return {
        table: sql_rows(folder, f"FROM {table} ORDER BY 1") for table in LOADED_TABLES
    }


@pytest.fixture
def dirty_files(tmp_path):
    return write_text_files(
        tmp_path / "dirty", make_export_lines("export.tsv", DIRTY_EXPORT)
    )


@pytest.fixture
def awkward_files(tmp_path):
    return write_text_files(
        tmp_path / "awkward", make_edge_case_tables()["export_lines"]
    )


@pytest.fixture
def tiny_splits(spark):
    """Force many small input splits, including empty splits and multiple splits per task."""
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "150",
        "spark.sql.files.maxPartitionNum": "20",
    }
    with settings(spark, split_conf):
        yield


def test_reload_with_crlf_line_endings_is_idempotent(
    spark, dirty_files, tmp_path, target
):
    load.normalize_export(spark, dirty_files, target)
    assert read_stored_tables(target) == LOADED_TABLES
    crlf_dir = write_text_files(
        tmp_path / "crlf", make_export_lines("export.tsv", DIRTY_EXPORT), "\r\n"
    )
    load.normalize_export(spark, crlf_dir, target)
    assert read_stored_tables(target) == LOADED_TABLES


def test_empty_export_produces_empty_tables(spark, tmp_path):
    export_dir = write_text_files(
        tmp_path / "export", make_export_lines("header.tsv", [HEADER])
    )
    Path(export_dir, "nothing.tsv").touch()
    target = write_tables(tmp_path / "old", **SHOP)
    assert rows(load.normalize_export(spark, export_dir, target)) == []
    assert read_stored_tables(target) == dict.fromkeys(LOADED_TABLES, [])


@pytest.mark.usefixtures("tiny_splits", "as_on_a_cluster")
@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (load.scan_export, load_sql.RECORDS),
        (load.normalize_export, load_sql.LOADED_ROWS),
        (load.export_to_top_country, load_sql.LOADED_TOP_COUNTRIES),
    ],
    ids=["records", "tables", "report"],
)
def test_results_match_sql_with_many_input_splits(
    spark, awkward, awkward_files, job, sql
):
    assert_matches_sql(job(spark, awkward_files), awkward, sql)


@pytest.mark.usefixtures("tiny_splits", "as_on_a_cluster")
@pytest.mark.parametrize("broadcast_limit", [0, export_files.MAX_BROADCAST_SPLITS])
def test_landing_preserves_raw_records(
    spark, awkward_files, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(export_files, "MAX_BROADCAST_SPLITS", broadcast_limit)
    landed_df = load.land_export(spark, awkward_files).where("line_no > 1")
    assert_same_rows(
        rows(landed_df),
        [row for row in make_edge_case_tables()["export_lines"] if row[1] > 1],
    )


def test_reads_gzip_file_without_trailing_newline(spark, tmp_path):
    (tmp_path / "export.tsv.gz").write_bytes(
        gzip.compress(b"header\nAl Ash\n\nBea Bly")
    )
    records_df = load.scan_export(spark, str(tmp_path)).select("line_no", "name")
    assert_same_rows(rows(records_df), [(2, "Al Ash"), (3, ""), (4, "Bea Bly")])


def test_reads_all_files_regardless_of_name(spark, tmp_path, target):
    file_names = [
        "a.tsv",
        "_b.tsv",
        ".c.tsv",
        "d.tsv._COPYING_",
        "2025-01-01T10:30.tsv",
        "plain.gz",
    ]
    file_names += ["_SUCCESS", ".e.crc", "_" + "é" * 120]
    lines = [
        line for name in file_names for line in make_export_lines(name, DIRTY_EXPORT)
    ]
    folder = write_tables(tmp_path / "tables", export_lines=lines, **LOADED_TABLES)
    export_dir = write_text_files(tmp_path / "export", lines)
    assert_matches_sql(load.scan_export(spark, export_dir), folder, load_sql.RECORDS)
    assert_matches_sql(
        load.normalize_export(spark, export_dir), folder, load_sql.LOADED_ROWS
    )
    for _ in range(2):
        streamed_df = streams.stream_export_orders(spark, folder, target, export_dir)
        assert_matches_sql(streamed_df, folder, load_sql.RESOLVED_PURCHASES)


@pytest.mark.parametrize("name", ["more", "_more"])
def test_subdirectory_in_export_fails_load(spark, tmp_path, target, name):
    export_dir = write_text_files(
        tmp_path / "export", make_export_lines("a.tsv", DIRTY_EXPORT)
    )
    write_text_files(Path(export_dir, name), make_export_lines("b.tsv", DIRTY_EXPORT))
    with pytest.raises(ValueError, match=name):
        load.normalize_export(spark, export_dir, target)
    assert not Path(target).exists()


def test_integrity_violation_prevents_publishing(
    spark, dirty_files, tmp_path, monkeypatch
):
    original_build = normalize.build_order_lines
    monkeypatch.setattr(
        normalize,
        "build_order_lines",
        lambda *args: original_build(*args).replace(4, 99, "product_id"),
    )
    target = write_tables(tmp_path / "old", **SHOP)
    with pytest.raises(IntegrityError, match="order_detail.product_id has 3 orphans"):
        load.normalize_export(spark, dirty_files, target)
    assert read_stored_tables(target) == SHOP


def test_resume_overwrites_only_partially_written_table(spark, tmp_path):
    partial_load = {**LOADED_TABLES, "order_detail": LOADED_TABLES["order_detail"][2:4]}
    folder = write_tables(
        tmp_path,
        export_lines=make_export_lines("export.tsv", DIRTY_EXPORT),
        **partial_load,
    )
    for _ in range(2):
        load.resume_order_load(spark, folder, target=folder)
        assert read_stored_tables(folder) == LOADED_TABLES


def test_every_record_and_purchase_is_either_loaded_or_rejected(
    spark, tmp_path, target
):
    folder = write_tables(
        tmp_path, export_lines=make_export_lines("export.tsv", DIRTY_EXPORT)
    )
    audits.rejected_export_lines(spark, folder, target)
    audits.rejected_export_items(spark, folder, target)
    assert sql_rows(
        target, "SELECT line_no, reason FROM rejected_export_lines ORDER BY 1"
    ) == [
        (4, "one_word_name"),
        (7, "unknown_country"),
        (8, "unknown_country"),
        (11, "blank"),
    ]
    assert sql_rows(
        target, "SELECT line_no, reason FROM rejected_export_items ORDER BY ALL"
    ) == [
        (3, "short_list"),
        (4, "unknown_customer"),
        (5, "bad_date"),
        (5, "bad_quantity"),
        (7, "unknown_customer"),
    ]
    reconciled = rows(audits.reconcile_export_files(spark, folder))
    assert reconciled == [("export.tsv", 10, 6, 12, 7, 30.5)]


def test_order_lines_are_written_only_twice(spark, tmp_path, target):
    export_dir = write_text_files(
        tmp_path / "export", make_export_lines("a.tsv", DIRTY_EXPORT)
    )
    written_columns = []
    with before_each_write(lambda df: written_columns.append(df.columns)):
        load.normalize_export(spark, export_dir, target)
    assert sum("quantity" in columns for columns in written_columns) == 2
