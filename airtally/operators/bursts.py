"""Detect bursts: sequences of closely spaced failures for the same order.

Spark's session windows would shuffle all of an order's failures into one task, and can't count
distinct attempts without collecting them. Instead, failures are bucketed into time slots the size of the
maximum gap. Failures in a slot always share a session, so only one row per slot needs to be sorted.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    when,
)

from airtally.functions.times import shift_timestamp, time_bucket_index
from airtally.operators.orders import ATTEMPT_KEYS, filter_has_order_id
from airtally.operators.skew import lookup_join

MAX_GAP = timedelta(minutes=10)
MIN_BURST_FAILURES = 3

_BURST_COLUMNS = ("order_id", "first_time", "last_time", "fail_count")


def bucket_failures(facts: DataFrame, max_gap: timedelta = MAX_GAP) -> DataFrame:
    """Return the failure count and earliest and latest arrival times per attempt and time slot."""
    failures = filter_has_order_id(facts).filter("NOT is_success")
    return failures.groupBy(
        *ATTEMPT_KEYS, time_bucket_index("append_time", max_gap).alias("slot")
    ).agg(
        F.min("append_time").alias("earliest"),
        F.max("append_time").alias("latest"),
        count("*").alias("failures"),
    )


def detect_failure_bursts(
    slots: DataFrame,
    max_gap: timedelta = MAX_GAP,
    min_failures: int = MIN_BURST_FAILURES,
) -> DataFrame:
    """Find bursts of at least ``min_failures`` in ``bucket_failures`` output, which may span several batches."""
    burst_slots = _assign_bursts(slots, max_gap, min_failures)
    return burst_slots.groupBy(*_BURST_COLUMNS).agg(
        count_distinct("request_id").alias("attempt_count")
    )


def extend_bursts(
    slots: DataFrame,
    existing_bursts: DataFrame,
    history: DataFrame,
    max_gap: timedelta,
    min_failures: int,
) -> DataFrame:
    """Incremental ``detect_failure_bursts``, assuming no slot makes any of ``existing_bursts`` start earlier.

    Each existing burst is represented by a single row, regardless of its length. ``history`` only needs
    the earlier slots of the attempts in ``slots``, and is used to avoid counting an attempt twice.
    """
    bursts_as_slots = existing_bursts.selectExpr(
        "order_id",
        "first_time AS earliest",
        "last_time AS latest",
        "fail_count AS failures",
        "attempt_count",
    ).withColumn("slot", time_bucket_index("earliest", max_gap))
    already_counted = lookup_join(history, existing_bursts, ["order_id"]).filter(
        "earliest BETWEEN first_time AND last_time"
    )
    return (
        _assign_bursts(
            slots.unionByName(bursts_as_slots, allowMissingColumns=True),
            max_gap,
            min_failures,
        )
        .select(*_BURST_COLUMNS, "request_id", "attempt_count")
        .distinct()
        .join(already_counted, [*ATTEMPT_KEYS, "first_time"], "left_anti")
        .groupBy(*_BURST_COLUMNS)
        .agg(
            expr("count(request_id) + coalesce(sum(attempt_count), 0) AS attempt_count")
        )
    )


def flag_earlier_starts(
    bursts: DataFrame, slots: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Add ``has_new_front``, which is true if a failure in ``slots`` moves the burst's start earlier."""
    slot_bounds = slots.groupBy("order_id", "slot").agg(
        F.min("earliest").alias("earliest"), F.max("latest").alias("latest")
    )
    first_slot = time_bucket_index("first_time", max_gap)
    candidate_slots = bursts.withColumn(
        "slot", explode(array(first_slot - 1, first_slot))
    )
    extends_start = (col("earliest") < col("first_time")) & (
        shift_timestamp("latest", max_gap) >= col("first_time")
    )
    joined = candidate_slots.join(slot_bounds, ["order_id", "slot"], "left")
    return joined.groupBy(*bursts.columns).agg(
        (count_if(extends_start) > 0).alias("has_new_front")
    )


def _assign_bursts(
    slots: DataFrame, max_gap: timedelta, min_failures: int
) -> DataFrame:
    """Return the slots that belong to a burst, with that burst's time range and failure count."""
    order_window = Window.partitionBy("order_id").orderBy("slot")
    previous_latest = F.max("latest").over(
        order_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = col("earliest") <= shift_timestamp(previous_latest, max_gap)
    burst_window = Window.partitionBy("order_id", "first_time")
    burst_by_slot = (
        slots.groupBy("order_id", "slot")
        .agg(
            F.min("earliest").alias("earliest"),
            F.max("latest").alias("latest"),
            F.sum("failures").alias("failures"),
        )
        .withColumn("opening", when(is_within_gap, None).otherwise(col("earliest")))
        .withColumn("first_time", F.max("opening").over(order_window))
        .select(
            "order_id",
            "slot",
            "first_time",
            F.max("latest").over(burst_window).alias("last_time"),
            F.sum("failures").over(burst_window).alias("fail_count"),
        )
        .filter(col("fail_count") >= min_failures)
    )
    return lookup_join(slots, burst_by_slot, ["order_id", "slot"])
