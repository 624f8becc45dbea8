"""Queries that run each streaming job over the full stored log, starting from empty outputs."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from airtally.operators.messages import POSITION_KEYS
from airtally.operators.offsets import saved_positions, start_positions
from airtally.sources.tables import Tables
from airtally.streaming.alerts import FailureRateAlerts
from airtally.streaming.bursts import FailureBursts
from airtally.streaming.consumer import Consumer, CounterConsumer, OverviewConsumer
from airtally.streaming.monitor import Monitor
from airtally.streaming.outcomes import RequestOutcomes
from airtally.streaming.rankings import MOST_FAILURES, MOST_ORDERS, LiveRanking, Ranking
from airtally.streaming.report_feed import FailureFeed, RequestVolumeFeed
from airtally.streaming.running_totals import (
    ClosedMinuteTrend,
    DeduplicatedTotals,
    RunningCounters,
)
from airtally.workspace import new_folder_path

TRIGGER_INTERVAL = timedelta(seconds=3)
FIRST_START_TIME = datetime(2024, 3, 29, tzinfo=UTC)


def monitor_all_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full monitor and return a summary of its counters and report tables per report and day."""
    tables = Tables(spark, folder)
    monitor = Monitor(spark, new_folder_path(spark, "monitor"), tables.provinces())
    return monitor.catch_up(tables.log_stream()).summary()


def monitor_resume_from_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Resume from the monitor's committed offsets and add the new records to the counters from earlier runs."""
    tables = Tables(spark, folder)
    consumer = CounterConsumer(spark, new_folder_path(spark, "resumed-monitor"))
    consumer.counters.seed(tables.counter_hashes())
    consumer.begin_at(
        start_positions(
            tables.log_index(),
            saved_positions(tables.offset_commits(), consumer.group_id),
        )
    )
    return consumer.catch_up(tables.log_stream()).counters.read()


def monitor_first_start(
    spark: SparkSession,
    folder: str,
    start: str = "latest",
    at: datetime = FIRST_START_TIME,
) -> DataFrame:
    """Return daily totals for a new consumer group that starts, by default, from the latest offsets as of ``at``."""
    tables = Tables(spark, folder)
    consumer = OverviewConsumer(spark, new_folder_path(spark, "new-monitor"))
    consumer.begin_at(start_positions(tables.log_index(), start=start, at=at))
    return consumer.catch_up(tables.log_stream()).overview.read()


def consumption_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Consume the log and return the stream's progress per partition."""
    consumer = Consumer(spark, new_folder_path(spark, "progress"))
    return consumer.catch_up(Tables(spark, folder).log_stream()).progress.read()


def running_counters_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the dashboard's daily and per-minute counters from the stream."""
    job = RunningCounters(spark, new_folder_path(spark, "counters"))
    return job.catch_up(Tables(spark, folder).log_stream()).counters.read()


def failure_report_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Append each micro-batch's failed top-up counts, then sum them per province and hour."""
    tables = Tables(spark, folder)
    feed = FailureFeed(spark, new_folder_path(spark, "failures"), tables.provinces())
    return feed.catch_up(tables.log_stream()).summed(
        "province_hourly_failures", "day", "province", "hour"
    )


def request_volume_reports_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate successful requests and amounts per province name at minute and hour grain from one stream."""
    tables = Tables(spark, folder)
    feed = RequestVolumeFeed(
        spark, new_folder_path(spark, "request-volume"), tables.provinces()
    )
    feed.catch_up(tables.log_stream())
    by_minute, by_hour = (
        feed.summed(table_name, "province", "bucket").select(
            lit(grain).alias("grain"), "*"
        )
        for grain, table_name in (
            ("minute", "province_minute_volume"),
            ("hour", "province_hourly_volume"),
        )
    )
    return by_minute.unionByName(by_hour)


def top_provinces_per_trigger(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten provinces by order count for each three-second trigger interval."""
    return _run_live_ranking(spark, folder, MOST_ORDERS, TRIGGER_INTERVAL).drop(
        "trigger_hour"
    )


def failing_provinces_per_trigger(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three provinces by failed request count for each three-second trigger interval."""
    return _run_live_ranking(spark, folder, MOST_FAILURES, TRIGGER_INTERVAL).drop(
        "trigger_hour", "order_count", "fail_rate"
    )


def daily_leaderboard_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return each day's top ten provinces, ranked by running order count."""
    return _run_live_ranking(spark, folder, MOST_ORDERS).drop("success_rate_1dp")


def deduplicated_totals_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Compute running daily totals per province from deduplicated notifications."""
    job = DeduplicatedTotals(spark, new_folder_path(spark, "deduplicated"))
    return job.catch_up(Tables(spark, folder).log_stream()).totals.read()


def closed_minute_trend_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a per-minute trend with ten minutes of allowed lateness, counting later notifications separately."""
    job = ClosedMinuteTrend(spark, new_folder_path(spark, "closed-trend"))
    return job.catch_up(Tables(spark, folder).log_stream()).trend.read()


def failure_rate_alerts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return the one-hour windows in which a province's failure rate breaches the alert threshold."""
    tables = Tables(spark, folder)
    job = FailureRateAlerts(spark, new_folder_path(spark, "alerts"), tables.provinces())
    return job.catch_up(tables.log_stream()).alerts.read()


def failure_bursts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Detect bursts of closely spaced failures, which indicate orders stuck in a retry loop."""
    job = FailureBursts(spark, new_folder_path(spark, "bursts"))
    return (
        job.catch_up(Tables(spark, folder).log_stream()).bursts.read().drop("last_day")
    )


def request_outcomes_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return each accepted request's outcome, marked overdue after 30 minutes without a notification."""
    job = RequestOutcomes(spark, new_folder_path(spark, "outcomes"))
    outcomes = job.catch_up(Tables(spark, folder).log_stream()).outcomes.read()
    return outcomes.select(
        *POSITION_KEYS, "order_id", "request_id", "outcome", "notified_at"
    )


def _run_live_ranking(
    spark: SparkSession, folder: str, kind: Ranking, trigger: timedelta | None = None
) -> DataFrame:
    tables = Tables(spark, folder)
    job = LiveRanking(
        spark, new_folder_path(spark, "ranking"), tables.provinces(), kind, trigger
    )
    return job.catch_up(tables.log_stream()).ranking.read()
