"""Dashboard counters: daily and per-minute totals in a key-value layout."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    inline,
    isnull,
    lit,
    struct,
    substring_index,
    when,
)

from airtally.functions.money import TOTAL_TYPE, total
from airtally.operators.totals import measure_sums

COUNTER_KEY = ("hash_key", "hash_field")

# The layout that dashboards read: key prefixes and field-to-measure mappings.
# Keys are suffixed with the day, and minute hash fields with "-<minute>".
DAILY_PREFIX = "A-"
DAILY_FIELDS = {
    "total": "order_count",
    "success": "success_count",
    "money": "amount",
    "time": "latency_ms",
}
MINUTE_PREFIX = "B-"
MINUTE_FIELDS = {"total": "order_count", "success": "success_count"}


def compute_counters(notifications: DataFrame) -> DataFrame:
    """Return the ``counter_value`` for each ``hash_key`` and ``hash_field``, including zeros.

    Both hashes come from a single aggregation, so this also runs on a stream in update mode.
    """
    sums = notifications.groupingSets(
        [["day"], ["day", "minute"]], "day", "minute"
    ).agg(*measure_sums(notifications))
    return sums.select(inline(_entries()))


@cache
def _entries() -> Column:
    daily_entries = _build_hash_entries(DAILY_PREFIX, DAILY_FIELDS)
    minute_entries = _build_hash_entries(MINUTE_PREFIX, MINUTE_FIELDS)
    return when(isnull("minute"), daily_entries).otherwise(minute_entries)


def _build_hash_entries(prefix: str, fields: dict[str, str]) -> Column:
    entries = [
        struct(
            concat(lit(prefix), "day").alias("hash_key"),
            concat_ws("-", lit(field), "minute").alias("hash_field"),
            col(measure).cast(TOTAL_TYPE).alias("counter_value"),
        )
        for field, measure in fields.items()
    ]
    return array(*entries)


def counter_day() -> Column:
    """Extract the day from a counter's ``hash_key``."""
    return substring_index("hash_key", "-", -1)


def extract_daily_overview(counters: DataFrame) -> DataFrame:
    """Build the daily overview from the daily hashes."""
    return _extract_measures(counters, DAILY_PREFIX, DAILY_FIELDS)


def extract_minute_profile(counters: DataFrame) -> DataFrame:
    """Build the minute-of-hour profile from the minute hashes."""
    minute = substring_index("hash_field", "-", -1).alias("minute")
    return _extract_measures(counters, MINUTE_PREFIX, MINUTE_FIELDS, minute)


def _extract_measures(
    counters: DataFrame, prefix: str, fields: dict[str, str], *group_keys: Column
) -> DataFrame:
    field_name = substring_index("hash_field", "-", 1)
    measures = [
        total(when(field_name == field, col("counter_value")))
        .cast(TOTAL_TYPE if measure == "amount" else "bigint")
        .alias(measure)
        for field, measure in fields.items()
    ]
    hashes = counters.filter(col("hash_key").startswith(prefix))
    return hashes.groupBy(counter_day().alias("day"), *group_keys).agg(*measures)


def diff_counters(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Return each counter's old and new value when recomputed hashes fully replace stored ones with the same key."""
    old_counters = stored.select(
        *COUNTER_KEY, col("counter_value").cast(TOTAL_TYPE).alias("old_value")
    )
    new_counters = recomputed.select(
        *COUNTER_KEY, col("counter_value").alias("recomputed")
    )
    joined = old_counters.join(new_counters, list(COUNTER_KEY), "full")
    return joined.selectExpr(
        *COUNTER_KEY,
        "old_value",
        "if(count(recomputed) OVER (PARTITION BY hash_key) > 0, recomputed, old_value) AS new_value",
    ).withColumn(
        "merge_action",
        when(isnull("old_value"), "inserted")
        .when(isnull("new_value"), "deleted")
        .when(col("old_value") != col("new_value"), "updated")
        .otherwise("kept"),
    )
