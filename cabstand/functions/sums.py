"""Exact, order-independent sums of decimal amounts.

Summing doubles gives results that vary with partitioning, and summing Spark decimals costs an
allocation per row. An exact sum is instead a struct of three primitive totals:

- `hundredths`: the values in whole hundredths, summed as integers;
- `remainder`: the residual. It is 0 for amounts with two decimal places, and otherwise holds
  smaller fractions, very large values, infinities and NaN;
- `count`: the number of non-null values.

Exact sums can be stored and merged as partial aggregates, which avoids averaging rounded means.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, rint, struct, try_divide, when

EXACT_SUM_TYPE = "struct<hundredths:bigint,remainder:double,count:bigint>"

# Larger values go to the remainder so that a single outlier cannot overflow the integer total.
_MAX_AMOUNT = 1e9


def exact_sum(value: Column) -> Column:
    """Aggregate `value` into an exact sum, skipping nulls."""
    hundredths = when(F.abs(value) >= _MAX_AMOUNT, 0.0).otherwise(rint(value * 100))
    return struct(
        F.sum(hundredths.cast("bigint")).alias("hundredths"),
        F.sum(value - hundredths / 100).alias("remainder"),
        count(value).alias("count"),
    )


def merge_sums(partial_sum: Column) -> Column:
    """Merge partial exact sums into one."""
    fields = ("hundredths", "remainder", "count")
    return struct(*(F.sum(partial_sum[field]).alias(field) for field in fields))


def exact_sum_to_double(sum_struct: Column) -> Column:
    """Convert an exact sum to the nearest double; null if no values were summed."""
    return sum_struct["hundredths"] / 100 + sum_struct["remainder"]


def exact_sum_to_mean(sum_struct: Column) -> Column:
    """Compute the mean from an exact sum as the nearest double; null if no values were summed."""
    return try_divide(
        sum_struct["hundredths"] + sum_struct["remainder"] * 100,
        sum_struct["count"] * 100,
    )


def decimal_sum(value: Column) -> Column:
    """Aggregate `value` like `sum`, without accumulating floating-point error."""
    return exact_sum_to_double(exact_sum(value))


def decimal_mean(value: Column) -> Column:
    """Aggregate `value` like `avg`, without accumulating floating-point error."""
    return exact_sum_to_mean(exact_sum(value))


def rounded_quotient(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """Divide integers or decimals, rounding half away from zero; null on division by zero."""
    return F.round(
        try_divide(numerator.cast("decimal(27,7)"), denominator), places
    ).cast("double")


def rounded_total(sum_struct: Column) -> Column:
    """Round an exact sum half away from zero to two decimal places."""
    return coalesce(
        rounded_quotient(_to_hundredths(sum_struct), lit(100)),
        exact_sum_to_double(sum_struct),
    )


def rounded_mean(sum_struct: Column, places: int = 2) -> Column:
    """Compute the mean from an exact sum, rounded half away from zero."""
    rounded = rounded_quotient(
        _to_hundredths(sum_struct), sum_struct["count"] * 100, places
    )
    return coalesce(rounded, exact_sum_to_mean(sum_struct))


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide one exact sum by another, rounding half away from zero; null on division by zero."""
    rounded = rounded_quotient(_to_hundredths(numerator), _to_hundredths(denominator))
    return coalesce(
        rounded,
        try_divide(exact_sum_to_double(numerator), exact_sum_to_double(denominator)),
    )


def _to_hundredths(sum_struct: Column) -> Column:
    """Return the total in hundredths as a decimal; null if it overflows or is not finite."""
    return sum_struct["hundredths"] + (sum_struct["remainder"] * 100).try_cast(
        "decimal(25,7)"
    )
