"""Streaming results match batch results regardless of arrival order, batching and restarts."""

from dataclasses import replace
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse import open_database
from tallyhouse.jobs import load_sql, reports_sql, streams, streams_sql, updates_sql
from tallyhouse.sources.schema import EXPORT_LINES, ORDER_DETAIL, STAGED_ORDERS
from tallyhouse.streaming import intake, live_reports
from tallyhouse.streaming.feeds import Destination, read_table_stream
from tallyhouse.streaming.running_table import RunningTable, latest_per_key, sum_per_key
from tests.samples import SHOP, make_edge_case_tables
from tests.support import (
    arrow_table,
    assert_matches_sql,
    before_each_write,
    make_dataframe,
    rows,
    write_tables,
    write_text_files,
)


class TableFeed:
    """A test database in which one table starts empty and each ``deliver`` call appends a file."""

    def __init__(self, db_path, table, tables):
        self.folder = write_tables(db_path, **tables)
        self.table = table
        self.files = db_path / f"{table.name}.parquet"
        self.files.unlink()
        self.files.mkdir()

    def deliver(self, records):
        filename = f"{len(list(self.files.iterdir()))}.parquet"
        pq.write_table(
            arrow_table(records, self.table.schema), self.files / f".{filename}"
        )
        (self.files / f".{filename}").rename(self.files / filename)


def fail_after_first_write(monkeypatch, run_stream):
    """Fail a micro-batch after its rows are written but before it commits, forcing a replay."""
    original_add = RunningTable.add

    def add_then_fail(*args):
        original_add(*args)
        raise OSError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by"
    ):
        patch.setattr(RunningTable, "add", add_then_fail)
        run_stream()


STREAMS = {
    streams.stream_export_orders: (EXPORT_LINES, load_sql.RESOLVED_PURCHASES),
    streams.stream_product_prices: (EXPORT_LINES, streams_sql.CURRENT_PRICES),
    streams.stream_order_upserts: (STAGED_ORDERS, updates_sql.LATEST_STAGED_LINES),
    streams.stream_hourly_intake: (STAGED_ORDERS, streams_sql.HOURLY_INTAKE),
    streams.stream_sales_by_region: (ORDER_DETAIL, reports_sql.SALES_BY_REGION),
    streams.stream_top_customers_per_quarter: (
        ORDER_DETAIL,
        reports_sql.TOP_CUSTOMERS_PER_QUARTER,
    ),
    streams.stream_longest_order_gap: (ORDER_DETAIL, streams_sql.LONGEST_GAPS),
}


@pytest.fixture
def frequent_merges(monkeypatch):
    for module in (intake, live_reports):
        for name, table in vars(module).items():
            if isinstance(table, RunningTable):
                monkeypatch.setattr(module, name, replace(table, fan_in=2))


@pytest.mark.usefixtures("frequent_merges")
@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_matches_batch_result_with_out_of_order_input_and_restart(
    spark, tmp_path, target, monkeypatch, job
):
    (table, sql), tables = STREAMS[job], make_edge_case_tables()
    shuffled_rows = Random(5).sample(tables[table.name], len(tables[table.name]))
    feed = TableFeed(tmp_path / "db", table, tables)

    for batch_index in range(4):
        feed.deliver(shuffled_rows[batch_index::4])
        if batch_index == 2:
            fail_after_first_write(monkeypatch, lambda: job(spark, feed.folder, target))
        else:
            assert_matches_sql(job(spark, feed.folder, target), feed.folder, sql)


@pytest.mark.parametrize(
    "job", [streams.stream_export_orders, streams.stream_product_prices]
)
def test_export_files_arriving_out_of_order(
    spark, awkward, tmp_path, target, monkeypatch, job
):
    lines = make_edge_case_tables()["export_lines"]

    def ingest_files(*filenames):
        export_path = write_text_files(
            tmp_path / "export", [line for line in lines if line[0] in filenames]
        )
        return job(spark, awkward, target, export_path)

    first, second, *remaining = sorted({line[0] for line in lines}, reverse=True)
    ingest_files(first)
    fail_after_first_write(monkeypatch, lambda: ingest_files(second))
    assert_matches_sql(ingest_files(*remaining), awkward, STREAMS[job][1])


def test_streams_with_same_source_can_share_target(spark, shop, target):
    for job in (streams.stream_sales_by_region, streams.stream_longest_order_gap):
        assert_matches_sql(job(spark, shop, target), shop, STREAMS[job][1])


def test_product_return_changes_top_customer_in_running_stream(spark, tmp_path, target):
    feed = TableFeed(tmp_path / "db", ORDER_DETAIL, SHOP)
    lines_df = read_table_stream(spark, feed.folder, ORDER_DETAIL)
    sink = Destination(target, "0 seconds")
    query = live_reports.track_quarterly_leaders(
        open_database(spark, feed.folder), lines_df, sink, 1
    )

    def ingest_and_get_leaders(records):
        feed.deliver(records)
        query.processAllAvailable()
        leaders_df = live_reports.QUARTERLY_LEADERS.read(spark, target).orderBy(
            "order_date"
        )
        return [row[1] for row in rows(leaders_df)]

    _, _, large_order, larger_order, other_quarter_order, *_ = SHOP["order_detail"]
    try:
        assert ingest_and_get_leaders(
            [large_order, larger_order, other_quarter_order]
        ) == [2, 3]
        assert ingest_and_get_leaders([(99, *larger_order[1:4], -30)]) == [1, 3]
    finally:
        query.stop()


def test_backlog_is_processed_in_bounded_batches(spark, tmp_path, target):
    feed = TableFeed(tmp_path / "db", ORDER_DETAIL, SHOP)
    for start in range(3):
        feed.deliver(SHOP["order_detail"][start::3])
    lines_df = read_table_stream(spark, feed.folder, ORDER_DETAIL, bytes_per_batch=1)
    query = live_reports.track_longest_gaps(lines_df, Destination(target))
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [3, 3, 3]
    gaps_df = live_reports.LONGEST_GAPS.read(spark, target)
    assert_matches_sql(gaps_df, feed.folder, streams_sql.LONGEST_GAPS)


def get_batch_ranges(batch_dirs):
    """Parse directory names into sorted, distinct (first, last) batch ID ranges."""
    return sorted(
        {tuple(map(int, Path(batch_dir).name.split("-"))) for batch_dir in batch_dirs}
    )


def test_read_uses_widest_fully_written_batch_ranges(spark, target):
    table = RunningTable("t", "key int, value int", latest_per_key("key"), fan_in=2)
    assert rows(table.read(spark, target)) == []
    for batch_id in (0, 1, 1, 2):
        batch_df = make_dataframe(spark, table.schema, [(-1, batch_id), (batch_id, 0)])
        table.add(batch_df, Destination(target), batch_id)
    Path(target, "t", "0000000000-0000000003", "_temporary").mkdir(parents=True)

    current_df = table.read(spark, target)
    assert sorted(rows(current_df)) == [(-1, 2), (0, 0), (1, 0), (2, 0)]
    assert get_batch_ranges(Path(file).parent for file in current_df.inputFiles()) == [
        (0, 1),
        (2, 2),
    ]


@pytest.mark.parametrize("fold", [None, sum_per_key("key")], ids=["appended", "summed"])
def test_compaction_bounds_directory_count_and_write_amplification(spark, target, fold):
    table = RunningTable("t", "key int, value bigint", fold, fan_in=2)
    sink = Destination(target)
    written_counts = []
    with before_each_write(lambda df: written_counts.append(df.count())):
        for batch_id in range(18):
            table.add(
                make_dataframe(spark, table.schema, [(batch_id, 1)]), sink, batch_id
            )
            assert len(list(Path(target, "t").iterdir())) <= 7
    table.add(make_dataframe(spark, table.schema, [(17, 1)]), Destination(target), 17)

    assert sorted(rows(table.read(spark, target))) == [(key, 1) for key in range(18)]
    assert get_batch_ranges(Path(target, "t").iterdir()) == [
        (0, 15),
        (16, 16),
        (16, 17),
    ]
    assert sum(written_counts) < 3 * 18


def test_directories_from_before_restart_are_compacted_but_not_deleted(spark, target):
    table = RunningTable("t", "key int", fan_in=2)
    restarted_sink = Destination(target)
    for batch_id in range(6):
        sink = restarted_sink if batch_id else Destination(target)
        table.add(make_dataframe(spark, table.schema, [(batch_id,)]), sink, batch_id)
    assert sorted(rows(table.read(spark, target))) == [(key,) for key in range(6)]
    assert get_batch_ranges(Path(target, "t").iterdir()) == [
        (0, 0),
        (0, 3),
        (4, 4),
        (4, 5),
    ]


def test_add_raises_when_earlier_batches_are_missing(spark, target):
    table = RunningTable("t", "key int")
    with pytest.raises(RuntimeError, match="lacks batches before 3"):
        table.add(make_dataframe(spark, table.schema, [(1,)]), Destination(target), 3)
