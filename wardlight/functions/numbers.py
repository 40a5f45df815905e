"""Numeric expressions for missing values, indicators and exactly rounded ratios."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    nanvl,
    nullifzero,
    shiftright,
    when,
)

# Holds products of two row counts, which overflow 64 bits when two tables are skewed on the same patient.
DECIMAL_COUNT_TYPE = "decimal(28,0)"


def nan_to_null(column: Column | str) -> Column:
    """Replace NaN with null in a floating-point column, since Spark sorts NaN above every number."""
    return nanvl(column, lit(None).cast("double"))


def to_indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))


def rounded_ratio(
    numerator: Column, denominator: Column, digits: int, per: int = 1
) -> Column:
    """Return `per * numerator / denominator` for two counts, rounded half up; null if `denominator` is 0.

    Uses integer division because floating-point error can put a tie just below the rounding boundary.
    """
    scale = 10**digits
    doubled_numerator = numerator.cast(DECIMAL_COUNT_TYPE) * (2 * per * scale)
    doubled_quotient = call_function("div", doubled_numerator, nullifzero(denominator))
    return shiftright(doubled_quotient + 1, 1) / scale


def rounded_percent(numerator: Column, denominator: Column, digits: int) -> Column:
    """Return `numerator` as a percentage of `denominator`, rounded half up; null if `denominator` is 0."""
    return rounded_ratio(numerator, denominator, digits, per=100)


def clip(column: Column, lower: float, upper: float) -> Column:
    """Clip values to the inclusive bounds, preserving nulls."""
    return when(column < lower, lower).when(column > upper, upper).otherwise(column)
