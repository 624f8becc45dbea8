"""Latency metrics: percentiles, slowest orders and peak concurrency."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    pmod,
    struct,
    timestamp_millis,
    unix_millis,
    when,
)

from airtally.functions.times import HOUR, time_bucket_index, pad_two_digits, utc_day
from airtally.operators.messages import POSITION_KEYS
from airtally.operators.skew import top_n_per_key


def latency_histogram(notifications: DataFrame, *keys: str) -> DataFrame:
    """Count successful ``orders`` per key and ``latency_ms``."""
    return (
        notifications.filter("is_success")
        .groupBy(*keys, "latency_ms")
        .agg(count("*").alias("orders"))
    )


def latency_percentiles(
    notifications: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute exact nearest-rank percentiles, min and max of successful latencies per day and province code.

    To avoid sorting an entire group, latencies are bucketed into blocks by the integer part of
    their square root, which keeps blocks both few and narrow. Cumulative block counts identify the
    block containing each target rank, and only those blocks are searched.
    """
    histogram = latency_histogram(notifications, "day", "province_code").selectExpr(
        "struct(day, province_code) AS series",
        "bigint(sign(latency_ms) * sqrt(abs(latency_ms))) AS block",
        "latency_ms",
        "orders",
    )
    ranks = {
        "min_ms": "1",
        **{
            f"p{percentile}_ms": f"({percentile} * success_count + 99) DIV 100"
            for percentile in percentiles
        },
        "max_ms": "success_count",
    }
    target_blocks = (
        histogram.groupBy("series", "block")
        .agg(F.sum("orders").alias("in_block"))
        .selectExpr(
            "struct(series, block) AS wanted",
            "in_block",
            "sum(in_block) OVER (PARTITION BY series ORDER BY block) - in_block AS before_block",
            "sum(in_block) OVER (PARTITION BY series) AS success_count",
        )
        .filter(
            " OR ".join(
                f"{rank} - before_block BETWEEN 1 AND in_block"
                for rank in ranks.values()
            )
        )
    )
    candidates = histogram.join(
        target_blocks, struct("series", "block") == col("wanted")
    ).withColumn(
        "reached",
        expr(
            "before_block + sum(orders) OVER (PARTITION BY wanted ORDER BY latency_ms)"
        ),
    )
    return candidates.groupBy(
        "series.day", "series.province_code", "success_count"
    ).agg(
        *(
            expr(f"min(if(reached >= {rank}, latency_ms, NULL))").alias(name)
            for name, rank in ranks.items()
        )
    )


def slowest_orders(notifications: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` slowest completed top-ups per day and province code, with their log positions."""
    keys = ("day", "province_code")
    detail_columns = (*POSITION_KEYS, "order_id", "request_id", "latency_ms")
    completed = notifications.filter("is_success").select(*keys, *detail_columns)
    return top_n_per_key(
        completed, keys, [desc("latency_ms"), *POSITION_KEYS], top_n
    ).select(*keys, "rank", *detail_columns)


def peak_orders_in_flight(notifications: DataFrame) -> DataFrame:
    """Compute peak concurrent top-ups per province code and hour, measured whenever a top-up starts.

    Starts count as +1 and completions as -1. The running sum is computed within each hour, over at most
    one row per millisecond. Orders still in flight from earlier hours add to the peak but don't change its time.
    """
    deltas = (
        notifications.selectExpr(
            "province_code",
            """inline(if(elapsed_ms > 0, array(
                named_struct('moment', event_time, 'step', 1),
                named_struct('moment', timestamp_millis(unix_millis(event_time) + elapsed_ms), 'step', -1)), NULL))""",
        )
        .groupBy("province_code", "moment")
        .agg(F.sum("step").alias("step"), count_if(col("step") > 0).alias("starts"))
        .withColumn("hour_no", time_bucket_index("moment", HOUR))
    )
    hour_window = Window.partitionBy("province_code", "hour_no").orderBy("moment")
    peak_sort_key = struct("level", (-unix_millis("moment")).alias("negated_time"))
    hourly_peaks = (
        deltas.withColumn(
            "level",
            F.sum("step").over(hour_window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy("province_code", "hour_no")
        .agg(
            F.sum("step").alias("left_open"),
            F.sum("starts").alias("started_count"),
            F.max(when(col("starts") > 0, peak_sort_key)).alias("peak"),
        )
    )
    carryover = F.sum("left_open").over(
        Window.partitionBy("province_code").orderBy("hour_no")
    ) - col("left_open")
    peak_time = timestamp_millis(-col("peak.negated_time"))
    return hourly_peaks.select(
        "province_code",
        utc_day(peak_time).alias("day"),
        pad_two_digits(pmod("hour_no", lit(24))).alias("hour"),
        "started_count",
        (carryover + col("peak.level")).alias("peak_in_flight"),
        peak_time.alias("peak_time"),
    ).filter("started_count > 0")
