"""Ratios of counts and amounts."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, try_divide


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """Return ``numerator / denominator`` as an unrounded double, or null if ``denominator`` is 0 or null."""
    return try_divide(_as_double(numerator), _as_double(denominator))


def ratio_to_one_decimal(numerator: str, denominator: str) -> Column:
    """Divide two count columns to one decimal place. Integer arithmetic makes half-up rounding exact."""
    return expr(f"((20 * {numerator} + {denominator}) DIV (2 * {denominator})) / 10D")


def _as_double(value: str | Column) -> Column:
    return (col(value) if isinstance(value, str) else value).cast("double")
