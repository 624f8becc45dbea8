"""Top-up failure analysis: causes, incidents, alerts, drift detection and inactivity gaps."""

from collections.abc import Iterator
from datetime import timedelta
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, floor, row_number, when

from airtally.functions.money import total
from airtally.functions.rates import ratio
from airtally.functions.times import (
    HOUR,
    MINUTE,
    epoch_minute,
    time_bucket_start,
    to_whole_seconds,
)
from airtally.operators.provinces import with_province
from airtally.operators.runs import consecutive_run_id
from airtally.operators.skew import find_sequence_gaps
from airtally.operators.totals import totals

MIN_FAILURES = 3
MIN_FAILURE_RATE = 0.4


def exceeds_failure_thresholds(
    min_failures: int = MIN_FAILURES, min_rate: float = MIN_FAILURE_RATE
) -> Column:
    """Check that ``fail_count`` and its share of ``message_count`` both meet their thresholds, using exact arithmetic."""
    fail_count = col("fail_count")
    return (fail_count >= min_failures) & (
        fail_count >= col("message_count") * Decimal(str(min_rate))
    )


def failure_code_breakdown(facts: DataFrame, provinces: DataFrame) -> DataFrame:
    """Count failures per service, province name and result code, with their rank and cumulative share."""
    failures_by_code = (
        facts.where("NOT is_success")
        .groupBy(
            "service_name", "province_code", col("bussiness_rst").alias("result_code")
        )
        .agg(count("*").alias("failures"), F.sum("fee").alias("fees"))
    )
    breakdown = (
        with_province(failures_by_code, provinces)
        .groupBy("service_name", "province", "result_code")
        .agg(
            F.sum("failures").alias("fail_count"), total("fees").alias("failed_amount")
        )
    )
    group_window = Window.partitionBy("service_name", "province")
    rank_window = group_window.orderBy(desc("fail_count"), "result_code")
    fail_sum = F.sum("fail_count")
    return breakdown.withColumns(
        {
            "rank": row_number().over(rank_window),
            "cumulative_share": ratio(
                fail_sum.over(rank_window), fail_sum.over(group_window)
            ),
        }
    )


def failure_incidents(
    facts: DataFrame,
    min_failures: int = MIN_FAILURES,
    min_rate: float = MIN_FAILURE_RATE,
) -> DataFrame:
    """Find runs of consecutive hours meeting the failure thresholds per province code, with the total failed amount."""
    is_failure = ~col("is_success")
    hourly_totals = facts.groupBy(
        "province_code", floor(epoch_minute("request_id") / 60).alias("hour_no")
    ).agg(
        count("*").alias("message_count"),
        count_if(is_failure).alias("fail_count"),
        F.sum(when(is_failure, col("fee"))).alias("failed_amount"),
    )
    return (
        hourly_totals.where(exceeds_failure_thresholds(min_failures, min_rate))
        .withColumn("run", consecutive_run_id(["province_code"], "hour_no"))
        .groupBy("province_code", "run")
        .agg(
            time_bucket_start(F.min("hour_no"), HOUR).alias("start_time"),
            time_bucket_start(F.max("hour_no") + 1, HOUR).alias("end_time"),
            F.sum("message_count").alias("message_count"),
            F.sum("fail_count").alias("fail_count"),
            total("failed_amount").alias("failed_amount"),
        )
        .drop("run")
    )


def sliding_failure_rates(
    facts: DataFrame, duration: timedelta, slide: timedelta
) -> DataFrame:
    """Compute message count, failure count and failure rate per province code and sliding window of request time."""
    window = F.window(
        "event_time",
        f"{to_whole_seconds(duration)} seconds",
        f"{to_whole_seconds(slide)} seconds",
    )
    counts = facts.groupBy(window, "province_code").agg(
        count("*").alias("message_count"),
        count_if(~col("is_success")).alias("fail_count"),
    )
    return counts.select(
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
        "province_code",
        "message_count",
        "fail_count",
        ratio("fail_count", "message_count").alias("fail_rate"),
    )


def failure_drift_alarms(
    requests: DataFrame, failure_weight: int = 5, alarm_level: int = 10
) -> DataFrame:
    """Compute a cumulative sum (CUSUM) chart of failed requests per province code and hour.

    The score increases by ``failure_weight`` per failure, decreases by 1 per request, is floored at 0
    and resets after an alarm. The resets make it sequential, so tasks scan each province code's
    hourly totals in order, holding one batch in memory at a time.
    """

    def compute_cusum(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current_code, score = None, 0
        for batch in batches:
            scores = []
            for code, delta in zip(
                batch.province_code,
                failure_weight * batch.fail_count - batch.request_count,
            ):
                base_score = (
                    score if code == current_code and score < alarm_level else 0
                )
                current_code = code
                score = max(base_score + delta, 0)
                scores.append(score)
            yield batch.assign(score=scores)

    keys = ("province_code", "day", "hour")
    hourly_totals = totals(requests, *keys).select(
        *keys, col("order_count").alias("request_count"), "fail_count"
    )
    return (
        hourly_totals.repartition("province_code")
        .sortWithinPartitions(*keys)
        .mapInPandas(
            compute_cusum, f"{hourly_totals.schema.toNullable().toDDL()}, score bigint"
        )
        .withColumn("is_alarm", col("score") >= alarm_level)
    )


def province_silences(
    requests: DataFrame, provinces: DataFrame, min_minutes: int = 60
) -> DataFrame:
    """Find gaps of at least ``min_minutes`` with no requests for each province in ``provinces``."""
    active_minutes = requests.select(
        "province_code", epoch_minute("request_id").alias("minute_no")
    ).distinct()
    minute_before = col("minute_no_before")
    minute_after = col("minute_no_after")
    return (
        find_sequence_gaps(
            active_minutes, ["province_code"], "minute_no", block_size=1440
        )
        .join(provinces, "province_code")
        .select(
            "province_code",
            "province",
            time_bucket_start(minute_before + 1, MINUTE).alias("silence_start"),
            time_bucket_start(minute_after, MINUTE).alias("silence_end"),
            (minute_after - minute_before - 1).alias("silent_minutes"),
        )
        .where(col("silent_minutes") >= min_minutes)
    )
