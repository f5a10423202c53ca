"""Strict number parsing, safe division and aggregates that handle empty groups."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A-?\d+\z"
DECIMAL_PATTERN = r"\A-?\d+(?:\.\d+)?\z"


def plain_decimal(text: Column, as_type: str = "double") -> Column:
    """Parse digits with an optional minus sign and decimal point as a number; null if invalid.

    A plain cast is too lenient: it accepts ``3d``, ``1e5`` and ``NaN`` as numbers.
    """
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(as_type))


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null, since Spark sorts NaN above every number."""
    return F.when(~F.isnan(number), number)


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``100 * numerator / denominator``, or null if the denominator is zero or null."""
    return F.try_divide(numerator * 100.0, denominator)


def exact_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two counts as decimals so that ``bround`` detects ties exactly."""
    quotient = F.try_divide(
        numerator.cast("decimal(19,0)"), denominator.cast("decimal(19,0)")
    )
    return quotient.cast("decimal(34,19)")


def rounded_percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two counts as a percentage, rounded half-even to two decimals."""
    return F.bround(exact_ratio(numerator * 100, denominator), 2)


def array_sum(counts: Column) -> Column:
    """Sum the non-null counts in an array."""
    return F.aggregate(F.array_compact(counts), F.lit(0).cast("bigint"), F.try_add)


def total(value: Column | str) -> Column:
    """Aggregate: sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def percent_true(flag: Column) -> Column:
    """Aggregate: return the percentage of non-null flags that are true; null if there are none."""
    return percent(F.count_if(flag), F.count(flag))


def pearson(x: Column, y: Column) -> Column:
    """Aggregate: return the correlation of two non-null columns; null if either is constant.

    Spark's built-in ``corr`` raises a divide-by-zero error on a constant column in ANSI mode.
    """
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(F.abs(correlation) > 1, F.signum(correlation)).otherwise(correlation)
