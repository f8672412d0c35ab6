"""Tests that export files are read in place and exactly once, for any file name or filesystem."""

import gzip
import time
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql.functions import spark_partition_id

from tallyhouse import open_database
from tallyhouse.jobs import load, load_sql, streams
from tallyhouse.sources.export_names import ExportFolder
from tallyhouse.sources.storage import create_once, read_text
from tallyhouse.streaming import intake
from tallyhouse.streaming.deliveries import DeliveryLog
from tallyhouse.streaming.feeds import Destination, read_export_stream
from tests.samples import DIRTY_EXPORT
from tests.support import (
    assert_matches_sql,
    make_export_lines,
    rows,
    settings,
    write_tables,
    write_text_files,
)
from tests.test_load import LOADED_TABLES
from tests.test_streaming import fail_after_first_write

EDGE_CASE_FILE_NAMES = [
    "_b.tsv",
    ".c.tsv",
    "2025-01-01T10:30.tsv",
    "_50% d+[e]*$name.tsv",
    "plain.gz",
]


def export_lines_for_files(file_names):
    return [
        line for name in file_names for line in make_export_lines(name, DIRTY_EXPORT)
    ]


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "store" / "an $export").mkdir(parents=True)
    return tmp_path / "store" / "an $export"


@pytest.fixture
def deliver(tmp_path, inbox):
    """Return a function that writes export files and atomically moves them into ``inbox``."""

    def deliver_files(*file_names):
        write_text_files(tmp_path / "outbox", export_lines_for_files(file_names))
        for name in file_names:
            (tmp_path / "outbox" / name).rename(inbox / name)

    return deliver_files


@pytest.fixture(params=["local", "remote"])
def export(request, spark, inbox):
    """Return ``inbox`` as a local path, or as a ViewFs URI that only a Hadoop client can open."""
    if request.param == "local":
        return str(inbox)
    mount_table = f"store-{uuid4().hex}"
    link_key = f"fs.viewfs.mounttable.{mount_table}.link./data"
    spark._jsc.hadoopConfiguration().set(link_key, inbox.parent.as_uri())
    return f"viewfs://{mount_table}/data/{inbox.name}"


def write_export_database(folder, names):
    return write_tables(
        folder / "tables", export_lines=export_lines_for_files(names), **LOADED_TABLES
    )


def test_reads_edge_case_file_names_on_any_filesystem(spark, tmp_path, deliver, export):
    deliver("a.tsv", *EDGE_CASE_FILE_NAMES)
    expected_folder = write_export_database(tmp_path, ["a.tsv", *EDGE_CASE_FILE_NAMES])
    assert_matches_sql(
        load.scan_export(spark, export), expected_folder, load_sql.RECORDS
    )


def test_file_is_read_in_place_and_split_across_tasks(spark, inbox, export):
    file = inbox / "_2025-01-01T10:30.tsv"
    file.write_text("old\n" * 1000)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        lines = ExportFolder(spark, export).read_all()
        # A copy made during scan planning would still contain the old text.
        file.write_text("new\n" * 1000)
        partition_counts = rows(lines.groupBy(spark_partition_id(), "value").count())
    assert len(partition_counts) == 8 and {text for _, text, _ in partition_counts} == {
        "new"
    }
    assert sum(count for *_, count in partition_counts) == 1000


def test_detects_compression_from_content_for_aliased_files(spark, inbox):
    (inbox / "_packed.gz").write_bytes(gzip.compress(b"header\nAl Ash"))
    (inbox / "_unpacked.gz").write_bytes(b"header\nBea Bly")
    (inbox / "_nothing").touch()
    records = load.scan_export(spark, str(inbox)).select("file_name", "line_no", "name")
    assert sorted(rows(records)) == [
        ("_packed.gz", 2, "Al Ash"),
        ("_unpacked.gz", 2, "Bea Bly"),
    ]


def start_loading(spark, folder, export, target):
    source = read_export_stream(spark, export, target)
    sink = Destination(target, "0 seconds")
    return intake.load_export_orders(open_database(spark, folder), source, sink)


def test_running_stream_loads_each_new_file_once(
    spark, tmp_path, deliver, export, target
):
    folder = write_export_database(tmp_path, ["a.tsv", "z.tsv", *EDGE_CASE_FILE_NAMES])
    deliver("a.tsv")
    query = start_loading(spark, folder, export, target)
    try:
        for new_files in ([], EDGE_CASE_FILE_NAMES[:2], EDGE_CASE_FILE_NAMES[2:]):
            deliver(*new_files)
            query.processAllAvailable()
            loaded_df = (
                intake.EXPORT_ORDERS.read(spark, target).select("file_name").distinct()
            )
            assert {"a.tsv", *new_files} <= {name for (name,) in rows(loaded_df)}
    finally:
        query.stop()
    deliver("z.tsv")
    restarted_df = streams.stream_export_orders(spark, folder, target, export)
    assert_matches_sql(restarted_df, folder, load_sql.RESOLVED_PURCHASES)


def test_stream_polls_for_files_and_propagates_errors(
    spark, tmp_path, inbox, deliver, target
):
    query = start_loading(
        spark, write_export_database(tmp_path, []), str(inbox), target
    )
    try:
        deliver("_b.tsv")
        deadline = time.monotonic() + 120
        while intake.EXPORT_ORDERS.read(spark, target).isEmpty():
            assert not query.awaitTermination(0.2) and time.monotonic() < deadline
        (inbox / "_more").mkdir()
        with pytest.raises(ValueError, match="_more"):
            query.awaitTermination(120)
        assert not query.isActive and isinstance(query.exception(), ValueError)
    finally:
        query.stop()


def test_replayed_batch_reads_same_files(
    spark, tmp_path, inbox, deliver, target, monkeypatch
):
    folder = write_export_database(tmp_path, EDGE_CASE_FILE_NAMES)

    def run_stream():
        return streams.stream_export_orders(spark, folder, target, str(inbox))

    deliver(*EDGE_CASE_FILE_NAMES[:3])
    fail_after_first_write(monkeypatch, run_stream)
    deliver(*EDGE_CASE_FILE_NAMES[3:])
    assert_matches_sql(run_stream(), folder, load_sql.RESOLVED_PURCHASES)


def test_backlog_is_batched_by_size_with_no_overlap_between_writers(
    spark, inbox, deliver, target
):
    deliver(*EDGE_CASE_FILE_NAMES)
    max_batch_bytes = 2 * (inbox / EDGE_CASE_FILE_NAMES[0]).stat().st_size
    log_a, log_b = (
        DeliveryLog(spark, str(inbox), target, max_batch_bytes) for _ in range(2)
    )
    log_a.look()
    deliver("a.tsv")
    for delivery_log in (log_b, log_a):
        delivery_log.look()
    batches = [path.read_text().splitlines() for path in sorted(Path(target).iterdir())]
    assert [len(files) for files in batches] == [2, 2, 1, 1]
    assert len({file for files in batches for file in files}) == 6


def test_create_once_does_not_overwrite_existing_file(spark, inbox, export):
    created = [create_once(spark, f"{export}/new/1", text) for text in ("é", "later")]
    assert created == [True, False]
    assert read_text(spark, f"{export}/new/1") == "é"
    assert [
        path.name for path in (inbox / "new").iterdir() if path.suffix != ".crc"
    ] == ["1"]
