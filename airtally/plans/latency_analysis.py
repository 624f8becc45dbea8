"""Queries that analyse top-up processing latency."""

from pyspark.sql import DataFrame, SparkSession

from airtally.operators import clipping, latency, sketches
from airtally.operators.messages import NOTIFICATION
from airtally.sources.tables import Tables


def latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact median and tail latency per province and day."""
    return latency.latency_percentiles(
        Tables(spark, folder).archive_facts(NOTIFICATION)
    )


def approx_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate median and tail latency over the full history, per province and network-wide."""
    return sketches.latency_quantiles(Tables(spark, folder).all_facts(NOTIFICATION))


def slowest_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five slowest completed top-ups per province and day, with their log positions for tracing."""
    return latency.slowest_orders(Tables(spark, folder).log_facts(NOTIFICATION))


def peak_orders_in_flight(spark: SparkSession, folder: str) -> DataFrame:
    """Compute peak concurrent top-ups per province and hour, for capacity planning."""
    return latency.peak_orders_in_flight(
        Tables(spark, folder).archive_facts(NOTIFICATION)
    )


def latency_clipped_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each province's baseline latency excluding outliers, for setting latency thresholds."""
    return clipping.latency_clipped_baseline(
        Tables(spark, folder).archive_facts(NOTIFICATION)
    )
