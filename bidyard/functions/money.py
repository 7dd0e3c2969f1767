"""Exact decimal arithmetic. Bids are compared for equality, so monetary amounts are never floats."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(19, 4)
MULTIPLIER = DecimalType(5, 2)
MONEY_TOTAL = DecimalType(38, 4)
LINE_TOTAL = DecimalType(38, 6)

SMALLEST_AMOUNT = Decimal("0.0001")


def total(
    column: str, where: Column | None = None, kind: DecimalType = MONEY_TOTAL
) -> Column:
    """Sum `column` over the rows matching `where`, returning 0 if there are none."""
    amount = F.col(column) if where is None else F.when(where, F.col(column))
    return F.coalesce(F.sum(amount), F.lit(0)).cast(kind)


def average(amount: Column, count: Column) -> Column:
    """Return `amount / count` to four decimal places, rounding half away from zero.

    Spark's decimal division rounds before its result can be cast, and double rounding can push up
    a value just below the midpoint. To avoid this, the last digit is rounded using the remainder.
    """
    step = count.cast(DecimalType(19, 0)) * F.lit(SMALLEST_AMOUNT)
    remainder = amount % step
    rounding_adjustment = (
        F.when(F.abs(remainder) * 2 < step, 0).when(amount < 0, -1).otherwise(1)
    )
    return (
        (amount - remainder) / count + rounding_adjustment * F.lit(SMALLEST_AMOUNT)
    ).cast(MONEY)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator` as a double, or null if `denominator` is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp `value` between `low` and `high`. Nulls become `low`."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))
