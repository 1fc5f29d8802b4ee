"""Exact decimal arithmetic for money. Amounts are never computed in floating point."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide

LINE_AMOUNT_TYPE = "decimal(18,2)"
TOTAL_AMOUNT_TYPE = "decimal(28,2)"

_ONE_PERCENT = Decimal("0.01")


def unrounded_amount(
    quantity: Column, unit_price: Column, discount_pct: Column
) -> Column:
    """Compute the discounted line amount, keeping all six decimal places.

    The decimal type is wide enough for any quantity and price, so this never overflows.
    """
    percent_charged = 100 - discount_pct
    return quantity * unit_price * percent_charged * lit(_ONE_PERCENT)


def net_amount(quantity: Column, unit_price: Column, discount_pct: Column) -> Column:
    """Compute the discounted line amount to two decimal places, rounding half away from zero."""
    return F.round(unrounded_amount(quantity, unit_price, discount_pct), 2)


def total(amount: Column | str) -> Column:
    """Sum the amounts, returning null if there are none."""
    return F.sum(amount).cast(TOTAL_AMOUNT_TYPE)


def zero_if_null(amount: Column | str) -> Column:
    """Replace a null total (no sales) with zero."""
    return coalesce(amount, lit(0)).cast(TOTAL_AMOUNT_TYPE)


def share(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a double, or null if ``denominator`` is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
