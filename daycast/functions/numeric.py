"""Numeric helpers that handle missing values and division by zero."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from daycast.functions.expressions import as_column


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite. Spark orders NaN above infinity, so the range check also excludes NaN."""
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return F.when(is_finite(value), as_column(value))


def total(value: Column | str) -> Column:
    """Sum the finite values in a group, returning 0 if there are none."""
    return F.coalesce(F.sum(finite_or_null(value)), F.lit(0.0))


def round_for_comparison(amount: Column | str) -> Column:
    """Round a sum to six decimals so that comparisons do not depend on floating-point summation order."""
    return F.round(amount, 6)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def drop_rate(input_count: Column | str, output_count: Column | str) -> Column:
    """Return the fraction of rows dropped by a step, or null if it had no input rows."""
    return 1 - F.try_divide(output_count, input_count)


def floor_to(value: Column, step: int) -> Column:
    """Round an integer down to the nearest multiple of ``step``."""
    return value - F.pmod(value, F.lit(step))
