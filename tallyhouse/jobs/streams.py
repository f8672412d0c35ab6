"""Streaming jobs that process all available files and return the stored result.

When rerun with the same ``target``, each job reads only new data. To run one continuously, start
it from ``tallyhouse.streaming`` with a ``Destination`` that has a trigger interval, or pass
it to that destination's ``after_each_version``.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.reports import format_totals_report, format_leaderboard
from tallyhouse.sources.database import open_database
from tallyhouse.sources.export_files import EXPORT_ORDER
from tallyhouse.sources.schema import EXPORT_LINES, ORDER_DETAIL, STAGED_ORDERS, Table
from tallyhouse.sources.storage import output_folder
from tallyhouse.sources.versions import open_snapshot
from tallyhouse.streaming import intake, live_reports
from tallyhouse.streaming.feeds import (
    Destination,
    ExportFeed,
    read_export_stream,
    read_snapshot_stream,
)


def stream_export_orders(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    export_folder: str | None = None,
) -> DataFrame:
    """Load order lines from incoming export files, resolved against stored customers and products.

    Streams the text files in ``export_folder`` if given, otherwise the ``export_lines`` table.
    """
    db = open_database(spark, folder)
    sink = Destination(output_folder(spark, target))
    export_feed = _export(spark, folder, export_folder, sink)
    intake.load_export_orders(db, export_feed, sink).awaitTermination()
    return intake.EXPORT_ORDERS.read(spark, sink.folder)


def stream_product_prices(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    export_folder: str | None = None,
) -> DataFrame:
    """Maintain each product's latest price and category, handling out-of-order export files.

    Streams the text files in ``export_folder`` if given, otherwise the ``export_lines`` table.
    """
    sink = Destination(output_folder(spark, target))
    export_feed = _export(spark, folder, export_folder, sink)
    intake.track_product_prices(export_feed, sink).awaitTermination()
    return intake.PRODUCT_PRICES.read(spark, sink.folder).drop(*EXPORT_ORDER)


def stream_order_upserts(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Quarantine invalid staged lines on arrival and upsert the latest version of valid ones."""
    db = open_database(spark, folder)
    sink = Destination(output_folder(spark, target))
    intake.upsert_orders(
        db, _stream_table(spark, folder, STAGED_ORDERS, sink), sink
    ).awaitTermination()
    return intake.CURRENT_ORDERS.read(spark, sink.folder)


def stream_hourly_intake(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Track hourly staged order metrics: volume, duplicates, incomplete rows and backdated rows."""
    sink = Destination(output_folder(spark, target))
    intake.track_hourly_intake(
        _stream_table(spark, folder, STAGED_ORDERS, sink), sink
    ).awaitTermination()
    return intake.HOURLY_INTAKE.read(spark, sink.folder)


def stream_sales_by_region(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Maintain regional sales totals as order lines arrive."""
    db = open_database(spark, folder)
    sink = Destination(output_folder(spark, target))
    lines_df = _stream_table(spark, folder, ORDER_DETAIL, sink)
    live_reports.track_regional_sales(db, lines_df, sink).awaitTermination()
    totals_df = live_reports.REGIONAL_SALES.read(spark, sink.folder)
    return format_totals_report(totals_df, "region_name", "Region")


def stream_top_customers_per_quarter(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Maintain each quarter's top five customers by sales as order lines and returns arrive."""
    db = open_database(spark, folder)
    sink = Destination(output_folder(spark, target))
    lines_df = _stream_table(spark, folder, ORDER_DETAIL, sink)
    live_reports.track_quarterly_leaders(db, lines_df, sink).awaitTermination()
    return format_leaderboard(live_reports.QUARTERLY_LEADERS.read(spark, sink.folder))


def stream_longest_order_gap(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Maintain each customer's longest gap between orders, handling out-of-order data."""
    sink = Destination(output_folder(spark, target))
    lines_df = _stream_table(spark, folder, ORDER_DETAIL, sink)
    live_reports.track_longest_gaps(lines_df, sink).awaitTermination()
    return live_reports.LONGEST_GAPS.read(spark, sink.folder)


def _stream_table(
    spark: SparkSession, folder: str, table: Table, into: Destination
) -> DataFrame:
    return read_snapshot_stream(open_snapshot(spark, folder), table, into.folder)


def _export(
    spark: SparkSession, folder: str, export_folder: str | None, into: Destination
) -> ExportFeed:
    if export_folder is None:
        return ExportFeed(_stream_table(spark, folder, EXPORT_LINES, into))
    return read_export_stream(spark, export_folder, into.folder)
