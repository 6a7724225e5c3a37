"""Helpers for safe arithmetic and exact decimal math."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    when,
)

RATE_TYPE = "decimal(6,4)"
MONEY_TYPE = "decimal(15,2)"


def coalesce_zero(column: Column | str) -> Column:
    """Replace null with 0 in an integer or floating-point column."""
    return coalesce(column, lit(0))


def coalesce_decimal_zero(column: Column | str) -> Column:
    """Replace null with 0 in a decimal column, preserving its precision (an integer literal would widen it)."""
    return coalesce(column, expr("0BD"))


def decimal_lit(value: float) -> Column:
    """Create an exact decimal literal, for sums and comparisons that cannot tolerate floating-point error."""
    return expr(f"{value}BD")


def sum_as_decimal(column_name: str) -> Column:
    """Sum a ``bigint`` column as a decimal to avoid ``bigint`` overflow."""
    return F.sum(col(column_name).cast("decimal(19,0)"))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient if the denominator is positive, otherwise 0."""
    return when(denominator > 0, numerator / denominator).otherwise(0)


def integer_divide(numerator: Column, denominator: Column) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return call_function("div", numerator, denominator)


def clamp(score: Column) -> Column:
    """Clamp the score to the range [0, 1]."""
    return greatest(least(score, decimal_lit(1)), decimal_lit(0))


def round_half_up(score: Column, data_type: str) -> Column:
    """Round a floating-point score to a decimal type, so that 0.21085 rounds up even if computed as 0.2108499..."""
    return score.cast("decimal(38,13)").try_cast(data_type)
