"""Unit conversions, integer arithmetic and numeric checks."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewatch.functions.columns import ColumnOrName, as_column


def is_finite(value: ColumnOrName) -> Column:
    """Return false for NaN and infinite values. Uses a range check to allow Parquet predicate pushdown."""
    return (as_column(value) > -math.inf) & (as_column(value) < math.inf)


def celsius(fahrenheit: ColumnOrName) -> Column:
    return (as_column(fahrenheit) - 32) * (5.0 / 9.0)


def cents(amount: ColumnOrName) -> Column:
    """Convert a currency amount to integer cents, rounding half away from zero."""
    return F.round(as_column(amount) * 100).cast("long")


def floor_to(value: Column, step: int) -> Column:
    """Round the integer ``value`` down to a multiple of ``step``."""
    return value - F.pmod(value, F.lit(step))


def floor_divide(value: Column, divisor: int) -> Column:
    """Perform integer floor division without casting to double."""
    return F.call_function("div", floor_to(value, divisor), F.lit(divisor))
