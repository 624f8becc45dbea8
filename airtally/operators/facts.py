"""Facts: valid messages with typed timestamps and measures. The grain is one row per message, not per order."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, substring, timestamp_millis, when

from airtally.functions.money import parse_fee
from airtally.functions.times import epoch_millis, epoch_minute
from airtally.operators.messages import (
    NOTIFICATION,
    SUCCESS_CODE,
    VALID,
    classify,
    decode,
    payload_may_be_failure,
    payload_may_contain,
)

REQUEST_FACT_FIELDS = (
    "day",
    "hour",
    "minute",
    "event_time",
    "province_code",
    "order_id",
    "is_success",
    "amount",
)
NOTIFICATION_FACT_FIELDS = (*REQUEST_FACT_FIELDS, "latency_ms")


def parse_facts(records: DataFrame, service: str | None = None) -> DataFrame:
    """Parse facts from the ``payload`` of raw batch or streaming records, optionally for a single service."""
    candidates = records.filter(payload_may_contain(service)) if service else records
    return extract_facts(classify(decode(candidates)), service)


def parse_failure_facts(records: DataFrame) -> DataFrame:
    """Parse facts for failed messages only, prefiltering to avoid parsing most payloads."""
    return parse_facts(records.filter(payload_may_be_failure())).filter(
        "NOT is_success"
    )


def extract_facts(classified: DataFrame, service: str | None = None) -> DataFrame:
    """Extract facts from classified messages, optionally for a single service."""
    messages = (
        classified.filter(col("service_name") == service) if service else classified
    )
    return with_fact_columns(messages.filter(col("fate") == VALID))


def with_fact_columns(messages: DataFrame) -> DataFrame:
    """Add the typed fact columns, which are only meaningful for valid messages.

    Time buckets are always derived from the request time. ``fee`` and ``elapsed_ms`` are set regardless
    of outcome, while ``amount`` and ``latency_ms`` are 0 on failure so they can be summed directly.
    Spark prunes any columns that a report doesn't use.
    """
    return messages.withColumns(_fact_columns())


@cache
def _fact_columns() -> dict[str, Column]:
    is_notification = col("service_name") == NOTIFICATION
    is_success = col("bussiness_rst") == SUCCESS_CODE
    fee = parse_fee("chargefee")
    request_millis = epoch_millis("request_id")
    elapsed_ms = epoch_millis("receive_notify_time") - request_millis
    event_millis = when(is_notification, request_millis).otherwise(
        epoch_minute("request_id") * 60_000
    )
    return {
        "is_notification": is_notification,
        "is_success": is_success,
        "day": substring("request_id", 1, 8),
        "hour": substring("request_id", 9, 2),
        "minute": substring("request_id", 11, 2),
        "event_time": timestamp_millis(event_millis),
        "fee": fee,
        "amount": when(is_success, fee).otherwise(0),
        "elapsed_ms": when(is_notification, elapsed_ms),
        "latency_ms": when(is_notification & is_success, elapsed_ms).otherwise(0),
    }
