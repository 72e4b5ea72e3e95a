"""Monetary arithmetic that is deterministic to the cent regardless of row order.

Floating-point sums depend on row order, which changes rounded cents and rankings between runs. Decimal columns
avoid this, but double the cost of an aggregation and cannot represent infinities. Amounts therefore stay doubles
and are split into whole units and micros (millionths), both of which sum exactly. Digits beyond the sixth
decimal place are not truncated; they are summed with ordinary floating-point arithmetic.

Up to 9e9, a sum is the double nearest to the exact result. Above that it may be off in the last bit, but remains
order-independent until the amounts total 9e15 in magnitude. Beyond that, units are lost as in any sum of doubles.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nanvl, rint, when

from cartlake.functions.numbers import is_finite, nan_to_null

_MILLION = 1e6
# Bound on the relative error from parsing two decimals as doubles and multiplying or adding them.
_RELATIVE_TOLERANCE = 2.0**-50
# Scaling by a power of two is lossless and prevents overflow when very large amounts are converted to micros.
_OVERFLOW_SCALE = 2.0**-20


# Cache the expressions: Columns are immutable, and building one takes many JVM calls.
@cache
def _split_units_and_micros(column: str) -> tuple[Column, Column]:
    amount = col(column)
    units = rint(amount)
    micros = (amount - units) * _MILLION
    is_near_integer = F.abs(micros - rint(micros)) <= F.abs(amount) * (
        _MILLION * _RELATIVE_TOLERANCE
    )
    return units, when(is_near_integer, rint(micros)).otherwise(micros)


def exact_sum(
    column: str, where: Column | None = None, over: WindowSpec | None = None
) -> Column:
    """Sum a column over a group or window frame with decimal accuracy, returning a double.

    Nulls are ignored and empty input sums to 0. Infinities propagate; infinities of opposite sign give null.
    """
    zero = lit(0.0)
    sums = [
        F.sum(part if where is None else when(where, part))
        for part in _split_units_and_micros(column)
    ]
    units, micros = (
        coalesce(total if over is None else total.over(over), zero) for total in sums
    )
    scale = _MILLION * _OVERFLOW_SCALE
    return nan_to_null((units * scale + nanvl(micros, zero) * _OVERFLOW_SCALE) / scale)


def finite_sum(column: str, where: Column | None = None) -> Column:
    """Compute `exact_sum`, excluding infinite amounts."""
    is_finite_amount = is_finite(col(column))
    return exact_sum(
        column, is_finite_amount if where is None else is_finite_amount & where
    )


def exact_add(left: Column, right: Column) -> Column:
    """Add two amounts with decimal accuracy, returning a double, or null if either is null."""
    total = left + right
    rounded = rint(total * _MILLION) / _MILLION
    return when(
        F.abs(total - rounded) <= (F.abs(left) + F.abs(right)) * _RELATIVE_TOLERANCE,
        rounded,
    ).otherwise(total)


def exceeds(amount: Column, limit: Column) -> Column:
    """Return whether an amount exceeds a limit by more than the rounding error of a multiplication."""
    return amount - limit > F.abs(limit) * _RELATIVE_TOLERANCE


def line_total(quantity: Column, unit_price: Column) -> Column:
    """Return quantity times unit price, unrounded, or null if either is null or the product is NaN."""
    return nan_to_null(quantity * unit_price)


def round_metric(amount: Column) -> Column:
    """Round to cents: scale the double by 100, round half to even, scale back."""
    return rint(amount * 100) / 100
