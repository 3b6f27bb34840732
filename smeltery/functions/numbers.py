"""Exact division helpers that round once, half away from zero.

``avg`` over decimals rounds to six places before a caller can round to two, and this double rounding turns
0.00499975 into 0.01. Dividing a sum by a count keeps enough precision to round correctly in one step.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    greatest,
    least,
    lit,
    shiftright,
    try_divide,
    when,
)


def safe_mean(total: Column, count: Column, sql_type: str = "decimal(10,2)") -> Column:
    """Divide a decimal total by a count, to two decimal places by default. Return null if the count is 0."""
    return try_divide(total, count).cast(sql_type)


def percentage(count: Column, total: Column) -> Column:
    """Return ``count`` as a percentage of ``total`` to two decimal places, or null if ``total`` is 0."""
    return try_divide((count * 100).cast("decimal(19,0)"), total).cast("decimal(5,2)")


def integer_quotient(
    dividend: Column, divisor: Column, precision: int, scale: int
) -> Column:
    """Round ``dividend / divisor`` to an integer and multiply by ``10 ** -scale``; null if it overflows the precision.

    Both operands must be bigints and the divisor positive. Uses integer division because per-row decimal division
    is slow.
    """
    magnitude = call_function("div", F.abs(dividend) + shiftright(divisor, 1), divisor)
    unscaled = when(dividend < 0, -1).otherwise(1) * magnitude
    return (
        unscaled.try_cast(f"decimal({precision},0)") * Decimal(1).scaleb(-scale)
    ).cast(f"decimal({precision},{scale})")


def clip(value: Column, bound: float) -> Column:
    """Clamp the value between ``-bound`` and ``bound``."""
    return greatest(least(value, lit(bound)), lit(-bound))


def sum_or_zero(value: Column | str) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def is_true(condition: Column) -> Column:
    """Return the condition, treating null as false."""
    return coalesce(condition, lit(False))
