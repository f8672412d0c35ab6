"""Streaming ingestion of exports and staged order lines.

An ``ExportFeed`` reads from either text files or the ``export_lines`` table.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_if,
    isnull,
    lit,
    ntile,
)
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.dates import hour_start
from tallyhouse.plans.changes import accepted, latest_versions, refused, validate_staged
from tallyhouse.plans.histories import current_prices
from tallyhouse.plans.normalize import extract_prices, resolve_purchases
from tallyhouse.sources.database import Database
from tallyhouse.sources.schema import STAGED_ORDERS
from tallyhouse.sources.storage import materialize, scratch_scope
from tallyhouse.streaming.feeds import Destination, ExportFeed
from tallyhouse.streaming.running_table import RunningTable, sum_per_key

MAX_DATE_RANGES = 64

_POSITION_SCHEMA = "file_name string, line_no bigint, item_no bigint"
_LINE_SCHEMA = "customer_id bigint, product_id bigint, order_date date, quantity bigint"
_STAGED_LINE_SCHEMA = f"order_id bigint, {_LINE_SCHEMA}, changed_at timestamp_ntz"

EXPORT_ORDERS = RunningTable("export_orders", f"{_POSITION_SCHEMA}, {_LINE_SCHEMA}")
PRODUCT_PRICES = RunningTable(
    "product_prices",
    f"product_name string, unit_price decimal(18,4), category_name string, {_POSITION_SCHEMA}, "
    "entries bigint",
    current_prices,
)
CURRENT_ORDERS = RunningTable("current_orders", _STAGED_LINE_SCHEMA, latest_versions)
REFUSED_ORDERS = RunningTable("refused_orders", f"{_STAGED_LINE_SCHEMA}, reason string")
SEEN_ORDERS = RunningTable("seen_orders", _STAGED_LINE_SCHEMA, sort_by="changed_at")
HOURLY_INTAKE = RunningTable(
    "hourly_intake",
    "hour_start timestamp_ntz, received bigint, distinct_rows bigint, "
    "incomplete bigint, backdated bigint",
    sum_per_key("hour_start"),
)


def load_export_orders(
    db: Database, feed: ExportFeed, sink: Destination
) -> StreamingQuery:
    """Resolve purchases in new files against ``db`` and append them to ``EXPORT_ORDERS``."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(db.spark):
            purchases = resolve_purchases(
                feed.records(batch_df), db.customers, db.products
            )
            EXPORT_ORDERS.add(purchases, sink, batch_id)

    return sink.start(EXPORT_ORDERS.name, feed.stream, write_batch, feed.look)


def track_product_prices(feed: ExportFeed, sink: Destination) -> StreamingQuery:
    """Maintain each product's latest price and category in ``PRODUCT_PRICES``.

    Each price is stored with its source position, so a late file cannot overwrite a newer price.
    """
    column_mapping = {
        "product": "product_name",
        "price": "unit_price",
        "category": "category_name",
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            listings = extract_prices(feed.records(batch_df)).withColumnsRenamed(
                column_mapping
            )
            prices = current_prices(listings.withColumn("entries", lit(1)))
            PRODUCT_PRICES.add(prices, sink, batch_id)

    return sink.start(PRODUCT_PRICES.name, feed.stream, write_batch, feed.look)


def upsert_orders(
    db: Database, staged_df: DataFrame, sink: Destination
) -> StreamingQuery:
    """Upsert order lines into ``CURRENT_ORDERS`` and append invalid rows to ``REFUSED_ORDERS``.

    The latest version is chosen by column values, not arrival order, so rows can be arbitrarily late.
    """

    def write_batch(rows: DataFrame, batch_id: int) -> None:
        with scratch_scope(db.spark):
            validated_df = materialize(validate_staged(db, STAGED_ORDERS, rows))
            REFUSED_ORDERS.add(refused(validated_df), sink, batch_id)
            CURRENT_ORDERS.add(latest_versions(accepted(validated_df)), sink, batch_id)

    return sink.start(CURRENT_ORDERS.name, staged_df, write_batch)


def track_hourly_intake(staged_df: DataFrame, sink: Destination) -> StreamingQuery:
    """Count received, distinct, incomplete and backdated staged rows per hour in ``HOURLY_INTAKE``.

    There is no watermark, so deduplication must retain every distinct row. That would outgrow a
    state store, so they are stored in ``SEEN_ORDERS`` and each batch reads only the affected days.
    """

    def write_batch(rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        timestamped_df = rows.where(col("changed_at").isNotNull())
        with scratch_scope(spark):
            row_counts = materialize(
                timestamped_df.groupBy(STAGED_ORDERS.columns).count()
            )
            seen_df = SEEN_ORDERS.read(spark, sink.folder, before=batch_id)
            unseen_df = row_counts.drop("count").subtract(
                seen_df.where(build_date_range_filter(row_counts))
            )
            new_df = materialize(unseen_df)
            SEEN_ORDERS.add(new_df, sink, batch_id)
            HOURLY_INTAKE.add(_hourly_counts(row_counts, new_df), sink, batch_id)

    return sink.start(HOURLY_INTAKE.name, staged_df, write_batch)


def build_date_range_filter(rows: DataFrame) -> Column:
    """Build a ``changed_at`` filter covering all ``rows``, with literal bounds for Parquet pushdown.

    There is one range per day in ``rows``. Above ``MAX_DATE_RANGES`` days, adjacent ranges are merged.
    """
    changed_at = col("changed_at")
    daily_bounds = rows.groupBy(changed_at.cast("date")).agg(
        F.min(changed_at).alias("a"), F.max(changed_at).alias("z")
    )
    buckets = daily_bounds.withColumn(
        "span", ntile(MAX_DATE_RANGES).over(Window.orderBy("a"))
    ).groupBy("span")
    ranges = (
        buckets.agg(F.min("a").cast("string"), F.max("z").cast("string"))
        .drop("span")
        .collect()
    )
    predicates = [
        changed_at.between(*(lit(bound).cast("timestamp_ntz") for bound in bounds))
        for bounds in ranges
    ]
    return reduce(or_, predicates, lit(False))


def _hourly_counts(copies: DataFrame, new_df: DataFrame) -> DataFrame:
    hour = hour_start("changed_at").alias("hour_start")
    is_incomplete = array_contains(array(*map(isnull, STAGED_ORDERS.columns)), True)
    distinct_counts = new_df.groupBy(hour).agg(
        count("*").alias("distinct_rows"),
        count_if(is_incomplete).alias("incomplete"),
        count_if(col("order_date") < col("changed_at").cast("date")).alias("backdated"),
    )
    received_counts = copies.groupBy(hour).agg(F.sum("count").alias("received"))
    return received_counts.join(distinct_counts, "hour_start", "left").fillna(0)
