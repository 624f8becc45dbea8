"""Decode JSON payloads into message fields and classify each message as valid, ignored or rejected."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, from_json, isnull, lit, when

from airtally.functions.money import parse_fee
from airtally.functions.times import starts_with_instant, starts_with_minute

# Wire format: service names, the success result code, and the column name for each JSON key.
REQUEST = "sendRechargeReq"
NOTIFICATION = "reChargeNotifyReq"
SUCCESS_CODE = "0000"
COLUMN_BY_KEY = {
    "serviceName": "service_name",
    "bussinessRst": "bussiness_rst",
    "chargefee": "chargefee",
    "provinceCode": "province_code",
    "orderId": "order_id",
    "requestId": "request_id",
    "receiveNotifyTime": "receive_notify_time",
}
MESSAGE_FIELDS = tuple(COLUMN_BY_KEY.values())

# Columns that identify a log partition and a record within it.
PARTITION_KEYS = ("topic", "partition_id")
POSITION_KEYS = (*PARTITION_KEYS, "record_offset")

# The two non-rejected statuses. Any other ``fate`` value is a rejection reason.
VALID = "valid"
IGNORED = "ignored"

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_CORRUPT_RECORD_COLUMN = "unread_text"
_PAYLOAD_SCHEMA = ", ".join(
    f"{key} string" for key in (*COLUMN_BY_KEY, _CORRUPT_RECORD_COLUMN)
)


def decode(records: DataFrame) -> DataFrame:
    """Parse ``payload``, adding ``is_readable`` and the seven message fields (null unless it is a JSON object)."""
    parsed = from_json(
        "payload",
        _PAYLOAD_SCHEMA,
        STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN},
    )
    # Predicate pushdown through a projection duplicates the from_json call in the filter.
    # A generator blocks that pushdown, so exploding a one-element array ensures one parse per payload.
    messages = records.withColumn("message", explode(array(parsed)))
    return messages.selectExpr(
        "* EXCEPT (message)",
        f"message IS NOT NULL AND message.{_CORRUPT_RECORD_COLUMN} IS NULL AS is_readable",
        *(
            f"if(message.{_CORRUPT_RECORD_COLUMN} IS NULL, message.{key}, NULL) AS {name}"
            for key, name in COLUMN_BY_KEY.items()
        ),
    )


def payload_may_contain(substring: str) -> Column:
    """Return a cheap ``payload`` prefilter matching every message with the alphanumeric ``substring`` in a field.

    JSON can only encode alphanumerics literally or as Unicode escapes. Parsing is the main cost of every
    report, and prefiltering on a service name skips it for the half of the log from other services.
    """
    return col("payload").contains(substring) | _has_unicode_escapes()


def payload_may_be_failure() -> Column:
    """Return a cheap prefilter matching every failure: the result key is not directly followed by the success code."""
    return (
        col("payload").rlike(f'bussinessRst(?!":"{SUCCESS_CODE}")')
        | _has_unicode_escapes()
    )


def _has_unicode_escapes() -> Column:
    return col("payload").contains("\\u")


def classify(messages: DataFrame) -> DataFrame:
    """Add the validation status column ``fate``: valid, ignored, or the first applicable rejection reason.

    Accepts decoded records, or archive rows, which have the seven fields but no ``is_readable``.
    """
    is_readable = col("is_readable") if "is_readable" in messages.columns else lit(True)
    return messages.withColumn(
        "fate", when(is_readable, _classification_column()).otherwise("bad_json")
    )


@cache
def _classification_column() -> Column:
    """Build the status expression. Cached because each subexpression is a JVM call and streams need it every trigger."""
    service = col("service_name")
    is_notification = service == NOTIFICATION
    has_request_time = when(
        is_notification, starts_with_instant("request_id")
    ).otherwise(starts_with_minute("request_id"))
    return (
        when(service.isNull(), "missing_service")
        .when(~service.isin(REQUEST, NOTIFICATION), IGNORED)
        .when(isnull("bussiness_rst"), "missing_result")
        .when(parse_fee("chargefee").isNull(), "bad_fee")
        .when(~has_request_time, "bad_request_time")
        .when(
            is_notification & ~starts_with_instant("receive_notify_time"),
            "bad_notify_time",
        )
        .otherwise(VALID)
    )


def is_rejected() -> Column:
    """Check whether a classified message was rejected."""
    return ~col("fate").isin(VALID, IGNORED)


def rejects(classified: DataFrame) -> DataFrame:
    """Return the rejected messages with their rejection ``reason``."""
    return classified.filter(is_rejected()).withColumnRenamed("fate", "reason")
