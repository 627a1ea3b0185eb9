"""Scalar rounding, division and comparison helpers that handle null, NaN and overflow."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, isnan, signum, try_divide, when


def to_int(value: Column, sql_type: str = "int") -> Column:
    """Round `value` half away from zero to an integer type; null on overflow."""
    # The cast truncates towards zero. Spark's `round` would convert every row to a decimal.
    return (value + signum(value) * 0.5).try_cast(sql_type)


def to_cents(amount: Column) -> Column:
    """Convert a monetary amount to whole cents; null if it does not fit in a bigint."""
    return to_int(amount * 100, "bigint")


def round_two_decimals(value: Column) -> Column:
    """Round `value` half away from zero to two decimal places using floating-point arithmetic."""
    return coalesce(to_cents(value) / 100, value)


def ratio_or_zero(numerator: Column, denominator: Column, scale: int = 1) -> Column:
    """Return `numerator / denominator * scale`, rounded to two decimal places.

    The result is null if the numerator is null, and otherwise 0 if the denominator is zero or null.
    """
    # Keep the null handling outside the rounding. Otherwise Spark would duplicate it for each use
    # of the value, and the clean layer's generated code would exceed the JVM's compilation limit.
    quotient = round_two_decimals(try_divide(numerator, denominator) * scale)
    return coalesce(quotient, when(numerator.isNotNull(), 0.0))


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark sorts NaN above every number."""
    return when(~isnan(value), value)
