"""Queries that parse raw records into facts and report on input data quality."""

from pyspark.sql import DataFrame, SparkSession

from airtally.operators import payload_profile, quality
from airtally.operators.facts import NOTIFICATION_FACT_FIELDS, REQUEST_FACT_FIELDS
from airtally.operators.messages import (
    MESSAGE_FIELDS,
    NOTIFICATION,
    POSITION_KEYS,
    REQUEST,
    classify,
    decode,
)
from airtally.sources.tables import Tables
from airtally.sources.text_files import read_province_file


def decode_log(spark: SparkSession, folder: str) -> DataFrame:
    """Decode each log record into the seven message fields and flag malformed payloads."""
    return decode(Tables(spark, folder).log()).select(
        *POSITION_KEYS, "append_time", "is_readable", *MESSAGE_FIELDS
    )


def notification_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each valid notification with its time buckets, success flag, amount and latency."""
    return (
        Tables(spark, folder)
        .log_facts(NOTIFICATION)
        .select(*POSITION_KEYS, *NOTIFICATION_FACT_FIELDS)
    )


def request_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each valid request with its time buckets, success flag and amount."""
    return (
        Tables(spark, folder)
        .log_facts(REQUEST)
        .select(*POSITION_KEYS, *REQUEST_FACT_FIELDS)
    )


def province_dimension(
    spark: SparkSession, folder: str, text_file: str | None = None
) -> DataFrame:
    """Load the province dimension, one name per code, from a UTF-8 ``text_file`` if given, else the input tables."""
    return (
        read_province_file(spark, text_file)
        if text_file
        else Tables(spark, folder).provinces()
    )


def service_routing_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count used, ignored and rejected records per service and day."""
    return quality.service_routing_counts(classify(decode(Tables(spark, folder).log())))


def unknown_province_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Find codes missing from the province dimension, with the traffic that is reported as unknown."""
    tables = Tables(spark, folder)
    return quality.unknown_province_codes(tables.log_facts(), tables.provinces())


def payload_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the JSON keys and value types that each service sends, to detect schema drift."""
    return payload_profile.payload_key_profile(Tables(spark, folder).log())


def arrival_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Measure message arrival delay, to help choose the allowed lateness for report buckets."""
    return quality.arrival_lateness(Tables(spark, folder).archive_facts())


def duplicate_overcount(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much duplicate notifications inflate the daily order count and amount."""
    return quality.duplicate_overcount(
        Tables(spark, folder).archive_facts(NOTIFICATION)
    )


def audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Take a deterministic sample of ten notifications per day, province and outcome for manual review."""
    return quality.audit_sample(Tables(spark, folder).log_facts(NOTIFICATION))
