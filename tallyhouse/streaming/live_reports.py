"""Streaming queries that update reports as order lines arrive, with no limit on lateness.

Lines are joined to customers and products inside each micro-batch, where adaptive query execution
can split skewed keys; upstream of a stateful operator it cannot. Sums are stored without rounding.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, date_from_unix_date, lit, unix_date
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.lookups import get_max_rows_per_key
from tallyhouse.plans.gaps import collect_order_days, with_longest_gap
from tallyhouse.plans.reports import TOP_N, quarterly_leaders
from tallyhouse.plans.sales import (
    customer_totals,
    quarterly_totals,
    total_by,
    lines_with_amounts,
    with_region,
)
from tallyhouse.sources.database import Database
from tallyhouse.sources.storage import materialize, scratch_scope
from tallyhouse.streaming.feeds import Destination
from tallyhouse.streaming.running_table import RunningTable, latest_per_key, sum_per_key

_QUARTERLY_TOTAL_SCHEMA = "order_date date, customer_id bigint, amount decimal(38,4)"

REGIONAL_SALES = RunningTable(
    "regional_sales",
    "region_name string, amount decimal(38,4)",
    sum_per_key("region_name"),
)
QUARTERLY_SALES = RunningTable(
    "quarterly_sales",
    _QUARTERLY_TOTAL_SCHEMA,
    sum_per_key("order_date", "customer_id"),
    sort_by="order_date",
)
QUARTERLY_LEADERS = RunningTable(
    "quarterly_leaders",
    f"{_QUARTERLY_TOTAL_SCHEMA}, rank bigint",
    lambda rankings: get_max_rows_per_key(rankings, ["order_date"], "batch_id"),
)
LONGEST_GAPS = RunningTable(
    "longest_gaps",
    "customer_id bigint, gap_start date, gap_end date, gap_days bigint",
    latest_per_key("customer_id"),
)


def track_regional_sales(
    db: Database, lines: DataFrame, sink: Destination
) -> StreamingQuery:
    """Add each batch's sales per region to ``REGIONAL_SALES``."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        sales = with_region(db, customer_totals(db, lines_with_amounts(db, batch_df)))
        REGIONAL_SALES.add(total_by(sales, "region_name"), sink, batch_id)

    return sink.start(
        REGIONAL_SALES.name, lines.drop("order_id", "order_date"), write_batch
    )


def track_quarterly_leaders(
    db: Database, lines: DataFrame, sink: Destination, places: int = TOP_N
) -> StreamingQuery:
    """Maintain each quarter's top customers in ``QUARTERLY_LEADERS``.

    A product return can move any other customer into the top ranks, so all totals are kept in
    ``QUARTERLY_SALES``. Only quarters affected by a batch are re-ranked, and their rankings are
    replaced in full.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(db.spark):
            batch_totals = materialize(
                quarterly_totals(lines_with_amounts(db, batch_df))
            )
            QUARTERLY_SALES.add(batch_totals, sink, batch_id)
            quarter_starts = batch_totals.agg(
                collect_set(unix_date("order_date"))
            ).first()[0]
        quarters = [date_from_unix_date(lit(start)) for start in quarter_starts]
        totals = QUARTERLY_SALES.read(db.spark, sink.folder)
        affected_totals = totals.where(col("order_date").isin(quarters))
        QUARTERLY_LEADERS.add(
            quarterly_leaders(affected_totals, places), sink, batch_id
        )

    return sink.start(QUARTERLY_LEADERS.name, lines.drop("order_id"), write_batch)


def track_longest_gaps(lines: DataFrame, sink: Destination) -> StreamingQuery:
    """Maintain each customer's longest gap between order dates in ``LONGEST_GAPS``.

    A late-arriving line can split any gap, so the state is the customer's set of order dates. The
    set is bounded by the number of calendar days and is aggregated map-side before the shuffle.
    """
    order_days = lines.groupBy("customer_id").agg(collect_order_days())

    def write_batch(updated_df: DataFrame, batch_id: int) -> None:
        gaps = with_longest_gap(updated_df).where(col("gap_days").isNotNull())
        LONGEST_GAPS.add(gaps, sink, batch_id)

    return sink.start(LONGEST_GAPS.name, order_days, write_batch)
