"""Forecast each province's successful requests per hour.

A forecast is the province's mean daily volume, times the hour's share of it, times a weekday factor.
Daily patterns differ between provinces, so hourly shares are estimated per province and shrunk
towards the network's when there is little history. Weekly seasonality is estimated network-wide.
Medians and outlier capping keep a one-off promotion or retry storm from being forecast to recur.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    get,
    least,
    lit,
    nth_value,
    sqrt,
)

from airtally.functions.times import format_epoch_day, epoch_day, pad_two_digits
from airtally.periods import DayRange
from airtally.workspace import materialize

# Prior weight, in requests, of the network's hourly shares when estimating a province's.
NETWORK_WEIGHT = 50
# Prior weight, in requests per day, that shrinks the weekday factors towards 1.
FLAT_WEEK_WEIGHT = 20


def forecast_hourly_volume(
    requests: DataFrame,
    provinces: DataFrame,
    training_period: DayRange,
    forecast_period: DayRange,
) -> DataFrame:
    """Return one row per listed province code, day in ``forecast_period`` and hour.

    The ``forecast_count`` uses only data from ``training_period``.
    """
    training_days = training_period.numbers()
    forecast_days = forecast_period.numbers()
    counts = materialize(
        requests.filter(
            col("is_success")
            & (
                training_period.holds("request_id")
                | forecast_period.holds("request_id")
            )
        )
        .groupBy("province_code", "day", col("hour").cast("int").alias("hour_no"))
        .agg(count("*").alias("requests"))
        .join(provinces, "province_code", "left_semi")
        .withColumn("day_no", epoch_day("day")),
        "hourly-counts",
    )
    history = _cap_outliers(
        counts.filter(training_period.holds("day")), len(training_days)
    )
    network_shares, weekday_factors = _estimate_network_seasonality(
        history, training_days
    )

    province_counts = history.groupBy("province_code", "hour_no").agg(
        F.sum("requests").alias("in_hour")
    )
    province_total = F.sum("in_hour").over(Window.partitionBy("province_code"))
    share = (col("in_hour") + NETWORK_WEIGHT * get(lit(network_shares), "hour_no")) / (
        province_total + NETWORK_WEIGHT
    )
    hourly_baseline = (
        provinces.select("province_code", expr("explode(sequence(0, 23)) AS hour_no"))
        .join(province_counts, ["province_code", "hour_no"], "left")
        .fillna({"in_hour": 0})
        .withColumn("usual", province_total / len(training_days) * share)
    )
    return (
        hourly_baseline.withColumn("day_no", explode(lit(list(forecast_days))))
        .join(counts, ["province_code", "day_no", "hour_no"], "left")
        .select(
            "province_code",
            format_epoch_day(col("day_no")).alias("day"),
            pad_two_digits(col("hour_no")).alias("hour"),
            coalesce("requests", lit(0)).alias("actual_count"),
            (col("usual") * get(lit(weekday_factors), expr("pmod(day_no, 7)"))).alias(
                "forecast_count"
            ),
        )
    )


def _cap_outliers(counts: DataFrame, num_days: int) -> DataFrame:
    """Cap the top 10% of days, per province code and hour, at the next highest count plus a Poisson noise margin."""
    ordered_window = Window.partitionBy("province_code", "hour_no").orderBy(
        desc("requests")
    )
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    p90 = coalesce(
        nth_value("requests", num_days // 10 + 1).over(unbounded_window), lit(0)
    )
    return counts.withColumn("requests", least("requests", p90 + 2 * sqrt(p90 + 1)))


def _estimate_network_seasonality(
    history: DataFrame, days: range
) -> tuple[list[float], list[float]]:
    """Return the network's hourly shares and its weekday factors, the latter indexed by day number modulo 7.

    Collects up to 24 rows per day to the driver.
    """
    volume = np.zeros((len(days), 24))
    for day_no, hour_no, requests in (
        history.groupBy("day_no", "hour_no").sum("requests").collect()
    ):
        volume[day_no - days.start, hour_no] = requests
    shares = (volume.sum(axis=0) + 1) / (volume.sum() + 24)
    daily_totals = volume.sum(axis=1)
    weekdays = np.array(days) % 7
    weekday_medians = np.array(
        [
            (
                np.median(daily_totals[weekdays == day])
                if day in weekdays
                else daily_totals.mean()
            )
            for day in range(7)
        ]
    )
    return (
        shares.tolist(),
        (
            (weekday_medians + FLAT_WEEK_WEIGHT)
            / (daily_totals.mean() + FLAT_WEEK_WEIGHT)
        ).tolist(),
    )
