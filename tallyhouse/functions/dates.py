"""Column expressions for calendar periods and date gaps."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    concat,
    datediff,
    format_string,
    greatest,
    hour,
    lit,
    make_dt_interval,
    quarter,
    size,
    struct,
    trunc,
    try_element_at,
    zip_with,
)

ALL_YEARS = "all"

# English month names, independent of the cluster's locale.
MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()


def calendar_year(date_col: Column | str) -> Column:
    """Return the year as a bigint."""
    return F.year(date_col).cast("bigint")


def year_rollup_periods(year: Column | str) -> Column:
    """Return an array of the year's rollup periods: the four-digit year and ``all``."""
    return array(format_string("%04d", year), lit(ALL_YEARS))


def quarter_label(date_col: Column | str) -> Column:
    """Return the calendar quarter label, from ``Q1`` (January to March) to ``Q4``."""
    return concat(lit("Q"), quarter(date_col).cast("string"))


def quarter_start(date_col: Column | str) -> Column:
    """Return the first day of the calendar quarter."""
    return trunc(date_col, "quarter")


def hour_start(timestamp_col: str) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour, avoiding ``date_trunc``'s time zone conversion."""
    midnight = col(timestamp_col).cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(timestamp_col))


def month_name(month: Column | str) -> Column:
    """Return the full English name for a month number from 1 to 12."""
    return try_element_at(lit(MONTH_NAMES), month)


def absolute_month_index(date_col: Column | str) -> Column:
    """Return the months since year 0, so consecutive months differ by one across years."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def absolute_quarter_index(date_col: Column | str) -> Column:
    """Return the quarters since year 0."""
    return F.year(date_col) * 4 + quarter(date_col) - 1


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of days from ``start`` to ``end``."""
    return datediff(end, start).cast("bigint")


def longest_gap(days: Column | str) -> Column:
    """Find the longest gap in a sorted array of distinct dates, breaking ties by earliest start.

    Returns a struct with ``gap_start`` and ``gap_end``, or null for fewer than two dates.
    """
    num_gaps = greatest(size(days) - 1, lit(0))
    gaps = zip_with(
        F.slice(days, 1, num_gaps),
        F.slice(days, 2, num_gaps),
        lambda start, end: struct(
            datediff(start, end).alias("widest_first"),
            start.alias("gap_start"),
            end.alias("gap_end"),
        ),
    )
    return array_min(gaps)
