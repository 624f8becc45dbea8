"""Data quality metrics for rejected, unmatched, late and duplicate records."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    get,
    least,
    lit,
    struct,
    unix_seconds,
    when,
    xxhash64,
)

from airtally.functions.money import total
from airtally.functions.rates import ratio
from airtally.functions.times import epoch_minute, utc_day
from airtally.operators.messages import (
    IGNORED,
    MESSAGE_FIELDS,
    POSITION_KEYS,
    VALID,
    is_rejected,
)
from airtally.operators.skew import top_n_per_key
from airtally.workspace import materialize

# Exclusive upper bounds. A message is assigned the first matching band, or LAST_LATENESS_BAND if none matches.
LATENESS_LIMITS = {
    "early": timedelta(0),
    "under_1m": timedelta(minutes=1),
    "under_2m": timedelta(minutes=2),
    "under_10m": timedelta(minutes=10),
    "under_1h": timedelta(hours=1),
    "under_1d": timedelta(days=1),
}
LAST_LATENESS_BAND = "later"


def service_routing_counts(classified: DataFrame) -> DataFrame:
    """Count valid, ignored and rejected records per arrival day and service name."""
    keys = ("arrival_day", "service_name")
    status_counts = (
        classified.withColumn("arrival_day", utc_day("append_time"))
        .groupBy(*keys, "fate")
        .count()
    )
    status_conditions = {
        "valid": col("fate") == VALID,
        "ignored": col("fate") == IGNORED,
        "rejected": is_rejected(),
    }
    return status_counts.groupBy(*keys).agg(
        F.sum("count").alias("record_count"),
        *(
            F.sum(when(condition, col("count")).otherwise(0)).alias(f"{status}_count")
            for status, condition in status_conditions.items()
        ),
    )


def unknown_province_codes(facts: DataFrame, provinces: DataFrame) -> DataFrame:
    """Return null or unmatched province codes with their traffic and first and last seen times."""
    traffic = facts.groupBy("province_code").agg(
        count_if(~col("is_notification")).alias("request_count"),
        count_if("is_notification").alias("notification_count"),
        total(when(col("is_notification"), col("amount"))).alias("amount"),
        F.min("append_time").alias("first_seen"),
        F.max("append_time").alias("last_seen"),
    )
    return traffic.join(provinces, "province_code", "left_anti")


def arrival_lateness(facts: DataFrame) -> DataFrame:
    """Return a histogram of arrival lateness per service, measured from the start of the request minute."""
    seconds_late = unix_seconds("append_time") - epoch_minute("request_id") * 60
    band_index_sql = " + ".join(
        f"int(seconds_late >= {limit.total_seconds()}D)"
        for limit in LATENESS_LIMITS.values()
    )
    band_counts = (
        facts.withColumn("seconds_late", seconds_late)
        .groupBy("service_name", expr(band_index_sql).alias("band_no"))
        .agg(count("*").alias("message_count"))
    )
    service_window = Window.partitionBy("service_name")
    message_sum = F.sum("message_count")
    return band_counts.select(
        "service_name",
        get(lit([*LATENESS_LIMITS, LAST_LATENESS_BAND]), "band_no").alias("band"),
        "message_count",
        ratio(
            message_sum.over(service_window.orderBy("band_no")),
            message_sum.over(service_window),
        ).alias("cumulative_share"),
    )


def duplicate_overcount(notifications: DataFrame) -> DataFrame:
    """Compare reported daily totals with deduplicated totals."""
    distinct_messages = notifications.groupBy(*MESSAGE_FIELDS, "day", "amount").agg(
        count("*").alias("copies")
    )
    return distinct_messages.groupBy("day").agg(
        F.sum("copies").alias("reported_count"),
        total(col("amount") * col("copies")).alias("reported_amount"),
        count("*").alias("distinct_count"),
        total("amount").alias("distinct_amount"),
        count_distinct("order_id").alias("distinct_orders"),
        F.max("copies").alias("most_copies"),
    )


def audit_sample(
    notifications: DataFrame, sample_size: int = 10, seed: int = 0
) -> DataFrame:
    """Return a weighted stratified sample of up to ``sample_size`` records per day, province code and outcome.

    Records are ranked by a hash of their log position and the seed, so the sample is independent
    of input order and partitioning. The few required columns are materialized once, and neither
    counting nor sampling has to shuffle the full dataset.
    """
    stratum_keys = ("day", "province_code", "is_success")
    records = materialize(
        notifications.select(*POSITION_KEYS, *stratum_keys, "order_id", "fee"),
        "audit-records",
    )
    sampled = top_n_per_key(
        records,
        stratum_keys,
        [xxhash64(lit(seed), *POSITION_KEYS), *POSITION_KEYS],
        sample_size,
    )
    stratum_counts = records.groupBy(struct(*stratum_keys).alias("stratum")).agg(
        count("*").alias("stratum_count")
    )
    return sampled.join(stratum_counts, struct(*stratum_keys) == col("stratum")).select(
        *records.columns,
        "stratum_count",
        ratio("stratum_count", least("stratum_count", lit(sample_size))).alias(
            "weight"
        ),
    )
