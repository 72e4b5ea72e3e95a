"""Numeric parsing helpers. Missing or undefined results are null, never NaN."""

from __future__ import annotations

import math
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nanvl, octet_length, try_divide, when

# Spark's cast alone is too lenient: it also accepts '1d', '5f', '0x1p3' and 'NaN'.
_DECIMAL_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
_INFINITY_PATTERN = r"(?i)\A[+-]?inf(?:inity)?\z"
_INTEGER_PATTERN = r"\A\s*+[+-]?\d++\s*+\z"


def is_finite(number: Column) -> Column:
    """Return whether a number is neither infinite nor NaN, or null for null input."""
    return F.abs(number) < math.inf


def finite_or_null(number: Column) -> Column:
    """Replace non-finite values with null."""
    return when(is_finite(number), number)


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null, since Spark sorts NaN above every other number."""
    return nanvl(number, lit(None))


def coerce_numeric(text: Column) -> Column:
    """Parse a decimal number or infinity literal as a double. Return null on invalid input or overflow."""
    number = text.try_cast("double")
    # Fast path: most values are a few digits and a decimal point, which is much cheaper to check than the full regex.
    is_simple = ~text.rlike("[^0-9.]") & (
        octet_length(text) <= sys.float_info.max_10_exp
    )
    return when(
        is_simple
        | text.rlike(_INFINITY_PATTERN)
        | (text.rlike(_DECIMAL_PATTERN) & is_finite(number)),
        number,
    )


def whole_number(text: Column) -> Column:
    """Parse a signed 64-bit integer without losing precision. Return null on invalid input."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or null if the denominator is not positive."""
    return when(denominator > 0, try_divide(numerator, denominator))
