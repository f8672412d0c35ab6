"""Column expressions for monetary amounts.

Amounts remain decimals until output, so totals and ranks do not depend on summation order.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide
from pyspark.sql.types import DecimalType

PRICE_TYPE = DecimalType(18, 4)
AMOUNT_TYPE = DecimalType(38, 4)


def line_amount(
    price_col: str = "unit_price", quantity_col: str = "quantity"
) -> Column:
    """Return price times quantity as an exact decimal."""
    return (col(price_col) * col(quantity_col)).cast(AMOUNT_TYPE)


def round_money(amount: Column | str, places: int = 2) -> Column:
    """Round a decimal amount half away from zero, then cast it to double."""
    return F.round(amount, places).cast("double")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if the denominator is zero.

    Dividing high-precision decimals directly would keep only six decimal places.
    """
    return try_divide(numerator.cast("double"), denominator.cast("double"))
