"""Gaps-and-islands grouping of consecutive hours or days."""

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql.functions import col, row_number


def consecutive_run_id(keys: Sequence[str], sequence_col: str) -> Column:
    """Return an ID for each run of consecutive integers in ``sequence_col`` within a key."""
    return col(sequence_col) - row_number().over(
        Window.partitionBy(*keys).orderBy(sequence_col)
    )
