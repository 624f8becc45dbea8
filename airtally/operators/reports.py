"""Monitoring reports shared by batch and streaming jobs.

Each report takes one service's facts or their ``minute_totals``. Amounts and latencies cover
successes only, but groups with no successes still produce a row.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, substring_index

from airtally.functions.rates import ratio, ratio_to_one_decimal
from airtally.operators.messages import NOTIFICATION, REQUEST
from airtally.operators.provinces import with_province
from airtally.operators.totals import top_n_provinces, totals

TOP_PROVINCES_LIMIT = 10
TOP_FAILING_PROVINCES_LIMIT = 3


def daily_overview(notifications: DataFrame) -> DataFrame:
    """Aggregate order count, success count, amount and total latency per request day."""
    return totals(notifications, "day").select(
        "day", "order_count", "success_count", "amount", "latency_ms"
    )


def minute_of_hour_profile(notifications: DataFrame) -> DataFrame:
    """Count orders and successes per day and minute of the hour; 10:05 and 11:05 share a row."""
    return totals(notifications, "day", "minute").select(
        "day", "minute", "order_count", "success_count"
    )


def minute_trend(notifications: DataFrame) -> DataFrame:
    """Count orders and successes per day, hour and minute."""
    keys = ("day", "hour", "minute")
    return totals(notifications, *keys).select(*keys, "order_count", "success_count")


def hourly_volume(notifications: DataFrame) -> DataFrame:
    """Aggregate the count and amount of completed top-ups per hour."""
    return totals(notifications, "day", "hour").select(
        "day", "hour", "success_count", "amount"
    )


def province_hourly_failures(
    notifications: DataFrame, provinces: DataFrame
) -> DataFrame:
    """Count failed top-ups per province name and hour. Codes sharing a name are merged, as are all unknown codes."""
    totals_by_code = with_province(
        totals(notifications, "day", "province_code", "hour"), provinces
    )
    return totals(totals_by_code, "day", "province", "hour").select(
        "day", "province", "hour", "fail_count"
    )


def province_success(
    notifications: DataFrame, provinces: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Compute order count, success count and success rate, grouped by province code and any ``per`` columns."""
    return with_province(
        totals(notifications, *per, "province_code"), provinces
    ).select(
        *per,
        "province_code",
        "province",
        "order_count",
        "success_count",
        ratio("success_count", "order_count").alias("success_rate"),
        ratio_to_one_decimal("success_count", "order_count").alias("success_rate_1dp"),
    )


def top_provinces(
    notifications: DataFrame,
    provinces: DataFrame,
    per: Sequence[str] = (),
    places: int = TOP_PROVINCES_LIMIT,
) -> DataFrame:
    """Return the top rows of ``province_success``, ranked by order count."""
    return top_n_provinces(
        province_success(notifications, provinces, per), "order_count", places, per
    )


def province_request_failures(
    requests: DataFrame, provinces: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Compute request count, failure count and failure rate, grouped by province code and any ``per`` columns."""
    return with_province(totals(requests, *per, "province_code"), provinces).select(
        *per,
        "province_code",
        "province",
        "order_count",
        "fail_count",
        ratio("fail_count", "order_count").alias("fail_rate"),
    )


def top_failing_provinces(
    requests: DataFrame,
    provinces: DataFrame,
    per: Sequence[str] = (),
    places: int = TOP_FAILING_PROVINCES_LIMIT,
) -> DataFrame:
    """Return the top rows of ``province_request_failures``, ranked by failure count."""
    return top_n_provinces(
        province_request_failures(requests, provinces, per), "fail_count", places, per
    )


def province_minute_volume(requests: DataFrame, provinces: DataFrame) -> DataFrame:
    """Aggregate successful request count and amount per province code and minute ``bucket`` (yyyyMMdd-HH-mm)."""
    return _province_volume(requests, provinces, ("day", "hour", "minute"))


def province_hourly_volume(requests: DataFrame, provinces: DataFrame) -> DataFrame:
    """Aggregate successful request count and amount per province code and hourly ``bucket`` (yyyyMMdd-HH)."""
    return _province_volume(requests, provinces, ("day", "hour"))


def _province_volume(
    requests: DataFrame, provinces: DataFrame, bucket_cols: Sequence[str]
) -> DataFrame:
    return with_province(
        totals(requests, "province_code", *bucket_cols), provinces
    ).select(
        "province_code",
        "province",
        concat_ws("-", *bucket_cols).alias("bucket"),
        "success_count",
        "amount",
    )


def with_day(report: DataFrame) -> DataFrame:
    """Add a ``day`` column derived from ``bucket`` unless the report already has one."""
    return (
        report
        if "day" in report.columns
        else report.withColumn("day", substring_index("bucket", "-", 1))
    )


def table_reports(
    df: DataFrame, provinces: DataFrame, rank_per: Sequence[str] = ()
) -> dict[str, Callable[[], DataFrame]]:
    """Return builders for the six report tables, keyed by table name, from facts or totals of both services.

    Each builder is a callable, so a job can both plan and execute the reports concurrently.
    """
    notifications = df.filter(col("service_name") == NOTIFICATION)
    requests = df.filter(col("service_name") == REQUEST)
    return {
        "province_hourly_failures": partial(
            province_hourly_failures, notifications, provinces
        ),
        "top_provinces": partial(top_provinces, notifications, provinces, rank_per),
        "hourly_volume": partial(hourly_volume, notifications),
        "top_failing_provinces": partial(
            top_failing_provinces, requests, provinces, rank_per
        ),
        "province_minute_volume": partial(province_minute_volume, requests, provinces),
        "province_hourly_volume": partial(province_hourly_volume, requests, provinces),
    }
