"""Strict parsers for export fields. Each expects trimmed text and returns null if it is invalid."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit, when

from tallyhouse.functions.money import PRICE_TYPE

_PLAIN_DECIMAL_PATTERN = r"^[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
_COMPACT_DATE_PATTERN = r"^(?!0000)[0-9]{8}\z"


def parse_price(text: Column) -> Column:
    """Parse a decimal with an optional sign and exponent, rounding half up to four places."""
    # Decimal casts fail or hang on extreme exponents, so check the magnitude as a double first.
    magnitude = F.abs(text.try_cast("double"))
    scientific_value = when(magnitude < 1e-5, lit(0).cast(PRICE_TYPE)).when(
        magnitude < 1e15, text.try_cast(PRICE_TYPE)
    )
    return when(
        text.rlike(_PLAIN_DECIMAL_PATTERN + r"\z"), text.try_cast(PRICE_TYPE)
    ).when(text.rlike(_PLAIN_DECIMAL_PATTERN + r"[eE][+-]?[0-9]+\z"), scientific_value)


def parse_quantity(text: Column) -> Column:
    """Parse a signed 64-bit integer from ASCII digits. ``3.0`` and ``1e2`` are invalid."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_date(text: Column) -> Column:
    """Parse a valid ``yyyyMMdd`` date in year 1 or later, independent of time zone."""
    iso_date = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(text.rlike(_COMPACT_DATE_PATTERN), iso_date.try_cast("date"))
