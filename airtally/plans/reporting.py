"""The monitor's reports, run as batch queries over a stored log."""

from pyspark.sql import DataFrame, SparkSession

from airtally.operators import reports
from airtally.operators.counters import compute_counters
from airtally.operators.messages import NOTIFICATION, REQUEST
from airtally.sources.tables import Tables


def daily_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate network-wide orders, successes, amount and total processing time per day."""
    return reports.daily_overview(Tables(spark, folder).log_facts(NOTIFICATION))


def minute_of_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders and successes per day and minute of the hour, matching the grain of the minute counters."""
    return reports.minute_of_hour_profile(Tables(spark, folder).log_facts(NOTIFICATION))


def minute_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return a per-minute time series of network-wide order and success counts."""
    return reports.minute_trend(Tables(spark, folder).log_facts(NOTIFICATION))


def hourly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and amount of completed top-ups per hour."""
    return reports.hourly_volume(Tables(spark, folder).log_facts(NOTIFICATION))


def province_hourly_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Count failed top-ups per province name and hour."""
    tables = Tables(spark, folder)
    return reports.province_hourly_failures(
        tables.log_facts(NOTIFICATION), tables.provinces()
    )


def province_success(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order count, success count and success rate per province."""
    tables = Tables(spark, folder)
    return reports.province_success(tables.log_facts(NOTIFICATION), tables.provinces())


def top_provinces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten provinces by order count, with their success rates."""
    tables = Tables(spark, folder)
    return reports.top_provinces(tables.log_facts(NOTIFICATION), tables.provinces())


def province_request_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Return the failed request count and failure rate per province."""
    tables = Tables(spark, folder)
    return reports.province_request_failures(
        tables.log_facts(REQUEST), tables.provinces()
    )


def province_minute_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and amount of successful requests per province and minute."""
    tables = Tables(spark, folder)
    return reports.province_minute_volume(tables.log_facts(REQUEST), tables.provinces())


def province_hourly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and amount of successful requests per province and hour."""
    tables = Tables(spark, folder)
    return reports.province_hourly_volume(tables.log_facts(REQUEST), tables.provinces())


def counter_export(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the dashboard counters across the archive and log, for seeding an empty key-value store."""
    return compute_counters(Tables(spark, folder).all_facts(NOTIFICATION))
