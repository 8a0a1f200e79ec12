"""Numeric helpers that represent missing or undefined values as null, never NaN or an error."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    rint,
    size,
    try_divide,
    when,
    zeroifnull,
)

from gridtally.functions import ColumnOrName, as_column


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    value = as_column(value)
    return when(F.abs(value) < math.inf, value)


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator * 100``, uncapped, or null if the denominator is zero."""
    return try_divide(numerator, denominator) * 100


def total(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null when all values are null."""
    return zeroifnull(F.sum(value))


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp a value to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    value = as_column(value)
    return when(value < low, low).when(value > high, high).otherwise(value)


def display_round(value: ColumnOrName, decimals: int) -> Column:
    """Round a double by scaling it, rounding half to even, and scaling back.

    This matches NumPy. ``bround`` uses the decimal representation instead, so its result differs
    for values such as 1.015.
    """
    scale = 10.0**decimals
    return rint(as_column(value) * scale) / scale


def row_mean(col_names: Sequence[str]) -> Column:
    """Return the row-wise mean of the given columns, ignoring nulls; null if all are null."""
    return try_divide(
        reduce(add, map(zeroifnull, col_names)), size(array_compact(array(*col_names)))
    )
