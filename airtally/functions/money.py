"""Fee parsing and aggregation. Amounts are always decimals, so totals don't depend on summation order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

FEE_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"

# Spark's cast also accepts non-ASCII digits and control characters, so validate the string first.
_MANTISSA = "^ *[+-]?(?:[0-9]++(?:[.][0-9]*+)?|[.][0-9]++)"
_PLAIN_NUMBER = _MANTISSA + r" *\z"
_SCIENTIFIC_NUMBER = _MANTISSA + r"[eE][+-]?[0-9]++ *\z"


def parse_fee(col_name: str) -> Column:
    """Parse a string column as a fee, rounding half away from zero to whole cents. Null if invalid.

    Near-zero values such as 1e-999999999 skip the decimal cast, which would expand the exponent.
    """
    return expr(
        f"""CASE WHEN {col_name} RLIKE r'{_PLAIN_NUMBER}' THEN try_cast({col_name} AS {FEE_TYPE})
                 WHEN NOT {col_name} RLIKE r'{_SCIENTIFIC_NUMBER}' THEN NULL
                 WHEN abs(try_cast({col_name} AS double)) < 0.001 THEN cast(0 AS {FEE_TYPE})
                 ELSE try_cast({col_name} AS {FEE_TYPE}) END"""
    )


def as_total(amount: Column) -> Column:
    """Cast an amount to ``TOTAL_TYPE``, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)


def total(amount: str | Column) -> Column:
    """Sum the amounts in a group, returning 0 if there are none."""
    return as_total(F.sum(amount))
