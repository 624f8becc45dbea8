"""Queries that analyse and forecast top-up volume by province and time."""

from pyspark.sql import DataFrame, SparkSession

from airtally.models import load_shapes, volume_forecast
from airtally.operators import volume
from airtally.operators.messages import NOTIFICATION, REQUEST
from airtally.periods import DayRange
from airtally.sources.tables import Tables

TRAINING_DAYS = DayRange("20240221", "20240319")
FORECAST_DAYS = DayRange("20240320", "20240326")


def volume_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up network and province totals overall, by day and by hour, for the dashboard drill-down."""
    tables = Tables(spark, folder)
    return volume.volume_rollup(tables.log_facts(NOTIFICATION), tables.provinces())


def province_daily_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Compute volume, completion, latency and revenue share metrics per province and day."""
    tables = Tables(spark, folder)
    return volume.province_daily_scorecard(tables.log_facts(), tables.provinces())


def fee_denomination_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each province's distribution of top-up denominations, with their success rates."""
    tables = Tables(spark, folder)
    return volume.fee_denomination_mix(
        tables.archive_facts(NOTIFICATION), tables.provinces()
    )


def intraday_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-minute volume for each day, with a trailing 15-minute window and running totals since midnight."""
    return volume.intraday_running_totals(Tables(spark, folder).log_facts(NOTIFICATION))


def week_over_week_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each province's daily top-ups with the same day of the previous week, across the archive and log."""
    return volume.week_over_week_volume(Tables(spark, folder).all_facts(NOTIFICATION))


def daily_rank_movement(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily top ten provinces, each with its previous-day rank and streak length."""
    tables = Tables(spark, folder)
    return volume.daily_rank_movement(
        tables.archive_facts(NOTIFICATION), tables.provinces()
    )


def hourly_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly volume per province, flagging anomalies against the baseline for that hour of day."""
    return volume.hourly_volume_anomalies(Tables(spark, folder).archive_facts(REQUEST))


def forecast_hourly_volume(
    spark: SparkSession,
    folder: str,
    learn: DayRange = TRAINING_DAYS,
    forecast: DayRange = FORECAST_DAYS,
) -> DataFrame:
    """Forecast successful requests per province and hour, for one week by default, alongside the actual counts."""
    tables = Tables(spark, folder)
    return volume_forecast.forecast_hourly_volume(
        tables.archive_facts(REQUEST), tables.provinces(), learn, forecast
    )


def cluster_daily_load_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster province-days into three groups by hourly load profile, for planning maintenance windows."""
    return load_shapes.cluster_daily_load_shapes(
        Tables(spark, folder).archive_facts(REQUEST)
    )
