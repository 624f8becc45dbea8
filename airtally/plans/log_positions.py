"""Queries on log offsets and consumer group progress."""

from pyspark.sql import DataFrame, SparkSession

from airtally.operators import offsets
from airtally.sources.tables import Tables


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each consumer group's lag at every offset commit."""
    tables = Tables(spark, folder)
    return offsets.consumer_lag(tables.offset_commits(), tables.log_index())


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find offset gaps in the stored log, which give an upper bound on the messages missing from reports."""
    return offsets.offset_gaps(Tables(spark, folder).log_index())


def saved_offset_export(spark: SparkSession, folder: str) -> DataFrame:
    """Return each consumer group's latest committed offsets in the key-value store's format."""
    return offsets.positions_as_hashes(
        offsets.latest_commits(Tables(spark, folder).offset_commits())
    )
