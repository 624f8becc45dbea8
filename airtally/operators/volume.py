"""Volume and revenue metrics for dashboards: rollups, running totals, period comparisons and anomalies.

Each operator aggregates the facts first, so subsequent window functions process one row per
province and day or hour, regardless of traffic.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    first,
    isnotnull,
    lead,
    lit,
    row_number,
    sequence,
    size,
    when,
)

from airtally.functions.money import as_total, total
from airtally.functions.rates import ratio
from airtally.functions.times import epoch_day, pad_two_digits
from airtally.operators.provinces import with_province
from airtally.operators.reports import TOP_PROVINCES_LIMIT
from airtally.operators.runs import consecutive_run_id
from airtally.operators.totals import measure_sums, rank_provinces, totals
from airtally.workspace import materialize

HOURS = [f"{hour:02}" for hour in range(24)]
ROLLUP_LEVELS = {
    "all": [],
    "day": ["day"],
    "hour": ["day", "hour"],
    "province": ["province"],
    "province_day": ["province", "day"],
    "province_hour": ["province", "day", "hour"],
}


def volume_rollup(notifications: DataFrame, provinces: DataFrame) -> DataFrame:
    """Roll up totals for the network and each province name: overall, by day and by hour."""
    dimensions = ("province", "day", "hour")
    hourly_totals = with_province(
        totals(notifications, "province_code", "day", "hour"), provinces
    )
    rolled_up = hourly_totals.groupingSets(
        list(ROLLUP_LEVELS.values()), *dimensions
    ).agg(*measure_sums(hourly_totals))
    grouping_set = array_compact(
        array(*(when(isnotnull(name), name) for name in dimensions))
    )
    level = coalesce(
        *(
            when(grouping_set == lit(keys), level)
            for level, keys in ROLLUP_LEVELS.items()
        )
    )
    return rolled_up.select(
        level.alias("level"),
        *dimensions,
        "order_count",
        "success_count",
        "amount",
        "latency_ms",
    )


def fee_denomination_mix(notifications: DataFrame, provinces: DataFrame) -> DataFrame:
    """Aggregate orders, successes and amount per province name and fee, with each fee's share of province orders."""
    totals_by_code = with_province(
        totals(notifications, "province_code", "fee"), provinces
    )
    order_share = ratio(
        "order_count", F.sum("order_count").over(Window.partitionBy("province"))
    )
    return totals(totals_by_code, "province", "fee").select(
        "province",
        "fee",
        "order_count",
        "success_count",
        "amount",
        order_share.alias("order_share"),
    )


def province_daily_scorecard(facts: DataFrame, provinces: DataFrame) -> DataFrame:
    """Compute request and notification volume, completion rate, latency and amount share per day and province code."""
    daily_totals = facts.groupBy("day", "province_code").agg(
        expr("count_if(NOT is_notification) AS request_count"),
        expr("count_if(NOT is_notification AND NOT is_success) AS refused_count"),
        expr("count_if(is_notification) AS notification_count"),
        expr("count_if(is_notification AND is_success) AS success_count"),
        total(expr("if(is_notification, amount, NULL)")).alias("amount"),
        expr(
            "avg(if(is_notification AND is_success, latency_ms, NULL)) AS mean_latency_ms"
        ),
    )
    return with_province(daily_totals, provinces).select(
        "day",
        "province_code",
        "province",
        "request_count",
        "refused_count",
        "notification_count",
        "success_count",
        "amount",
        ratio("success_count", "request_count").alias("completion_rate"),
        "mean_latency_ms",
        ratio("amount", F.sum("amount").over(Window.partitionBy("day"))).alias(
            "amount_share"
        ),
    )


def intraday_running_totals(
    notifications: DataFrame, trailing_minutes: int = 15
) -> DataFrame:
    """Compute order counts, trailing counts and running totals for all 1440 minutes of each day with traffic."""
    totals_by_minute = totals(
        notifications, "day", expr("int(hour) * 60 + int(minute) AS busy_minute")
    )
    # Fill gaps: each active minute generates the empty minutes after it; the day's first also fills from midnight.
    gap_window = Window.partitionBy("day").orderBy("busy_minute")
    start_minute = when(row_number().over(gap_window) == 1, 0).otherwise(
        col("busy_minute")
    )
    end_minute = lead("busy_minute", default=1440).over(gap_window) - 1
    measures = ("order_count", "success_count", "amount")
    gap_filled = (
        totals_by_minute.withColumn("covered", sequence(start_minute, end_minute))
        .withColumn("minute_no", explode("covered"))
        .selectExpr(
            "day",
            "minute_no",
            *(f"if(minute_no = busy_minute, {name}, 0) AS {name}" for name in measures),
        )
    )
    day_window = Window.partitionBy("day").orderBy("minute_no")
    return gap_filled.select(
        "day",
        pad_two_digits(expr("minute_no DIV 60")).alias("hour"),
        pad_two_digits(expr("minute_no % 60")).alias("minute"),
        "order_count",
        F.sum("order_count")
        .over(day_window.rowsBetween(1 - trailing_minutes, 0))
        .alias("trailing_order_count"),
        F.sum("order_count").over(day_window).alias("running_order_count"),
        F.sum("success_count").over(day_window).alias("running_success_count"),
        as_total(F.sum("amount").over(day_window)).alias("running_amount"),
    )


def week_over_week_volume(notifications: DataFrame) -> DataFrame:
    """Compare each province code's daily success count and amount with those exactly seven days earlier."""
    prior_week_window = (
        Window.partitionBy("province_code")
        .orderBy(epoch_day("day"))
        .rangeBetween(-7, -7)
    )
    comparison = totals(notifications, "day", "province_code").select(
        "day",
        "province_code",
        "success_count",
        "amount",
        first("success_count").over(prior_week_window).alias("prior_success_count"),
        first("amount").over(prior_week_window).alias("prior_amount"),
    )
    return comparison.withColumn("amount_ratio", ratio("amount", "prior_amount"))


def daily_rank_movement(
    notifications: DataFrame, provinces: DataFrame, n: int = TOP_PROVINCES_LIMIT
) -> DataFrame:
    """Return each day's top ``n`` province codes with their prior-day rank and consecutive days in the top ``n``."""
    ranked = rank_provinces(
        totals(notifications, "day", "province_code"), "order_count", ["day"]
    )
    prior_day_window = (
        Window.partitionBy("province_code").orderBy("day_no").rangeBetween(-1, -1)
    )
    top_rows = (
        ranked.withColumn("day_no", epoch_day("day"))
        .withColumn("previous_rank", first("rank").over(prior_day_window))
        .filter(col("rank") <= n)
        .withColumn("run", consecutive_run_id(["province_code"], "day_no"))
        .withColumn(
            "streak_days",
            row_number().over(
                Window.partitionBy("province_code", "run").orderBy("day_no")
            ),
        )
    )
    return with_province(top_rows, provinces).select(
        "day",
        "province_code",
        "province",
        "order_count",
        "rank",
        "previous_rank",
        "streak_days",
    )


def hourly_volume_anomalies(requests: DataFrame, mad_threshold: float = 5) -> DataFrame:
    """Compare each hour's successful request count with the median for that hour over the previous seven days.

    An hour is anomalous if it deviates by more than ``mad_threshold`` median absolute deviations.
    Empty hours are zero-filled so that outages are detected, but days with no traffic from any
    province are treated as missing data and are never used in a baseline.
    """
    keys = ("province_code", "day", "hour")
    hourly_counts = materialize(
        totals(requests, *keys).select(*keys, "success_count"), "hourly-counts"
    )
    zero_counts = (
        hourly_counts.select("province_code")
        .distinct()
        .withColumn("day", explode(_collect_consecutive_days(hourly_counts, 8)))
        .select(
            "province_code",
            "day",
            explode(lit(HOURS)).alias("hour"),
            lit(0).alias("success_count"),
        )
    )
    gap_filled = (
        hourly_counts.unionByName(zero_counts)
        .groupBy(*keys)
        .agg(F.sum("success_count").alias("success_count"))
    )
    lookback_window = (
        Window.partitionBy("province_code", "hour")
        .orderBy(epoch_day("day"))
        .rangeBetween(-7, -1)
    )
    counts_with_baseline = (
        gap_filled.withColumn(
            "history", collect_list("success_count").over(lookback_window)
        )
        .filter("size(history) = 7")
        .withColumn("baseline", expr("sort_array(history)[3]"))
        .withColumn(
            "spread", expr("sort_array(transform(history, n -> abs(n - baseline)))[3]")
        )
    )
    is_anomaly = (
        expr("abs(success_count - baseline)")
        > expr("greatest(spread, 1)") * mad_threshold
    )
    return counts_with_baseline.select(
        *keys, "success_count", "baseline", "spread", is_anomaly.alias("is_anomaly")
    )


def _collect_consecutive_days(df: DataFrame, min_days: int) -> Column:
    """Return an array of days in runs of at least ``min_days`` consecutive days, excluding clock-error outliers."""
    day_number = epoch_day("day")
    day_windows = (
        df.select("day")
        .distinct()
        .withColumn("last", explode(sequence(day_number, day_number + min_days - 1)))
    )
    complete_windows = (
        day_windows.groupBy("last")
        .agg(collect_list("day").alias("days"))
        .filter(size("days") == min_days)
    )
    return (
        complete_windows.select(explode("days").alias("day"))
        .agg(collect_set("day"))
        .scalar()
    )
