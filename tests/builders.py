"""Builders for small test inputs. All messages here and in the tests are synthetic."""

import json
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airtally.operators.facts import extract_facts
from airtally.operators.messages import COLUMN_BY_KEY, NOTIFICATION, REQUEST, classify
from airtally.sources.stored_log import LOG_SCHEMA
from airtally.sources.tables import ARCHIVE_SCHEMA

START = datetime(2024, 1, 1, 10, tzinfo=UTC)


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(**offset)


def format_timestamp(timestamp: datetime) -> str:
    """Format a timestamp as yyyyMMddHHmmssSSS."""
    return (
        f"{timestamp.year:04}{timestamp:%m%d%H%M%S}{timestamp.microsecond // 1000:03}"
    )


def request(sent: datetime = START, ok: bool = True, **fields) -> dict:
    """Build a valid request keyed by column name; ``fields`` override the defaults."""
    return {
        "service_name": REQUEST,
        "bussiness_rst": "0000" if ok else "9999",
        "chargefee": "10",
        "province_code": "100",
        "order_id": "o1",
        "request_id": format_timestamp(sent),
        "receive_notify_time": None,
        "append_time": sent,
    } | fields


def notification(
    sent: datetime = START, ok: bool = True, latency: int = 1000, **fields
) -> dict:
    """Build a valid notification keyed by column name; ``fields`` override the defaults."""
    completed_at = format_timestamp(sent + timedelta(milliseconds=latency))
    return (
        request(sent, ok, service_name=NOTIFICATION, receive_notify_time=completed_at)
        | fields
    )


def payload(message: dict) -> str:
    """Serialize a message to its JSON wire format, omitting null fields."""
    fields = {
        key: message[name]
        for key, name in COLUMN_BY_KEY.items()
        if message.get(name) is not None
    }
    return json.dumps(fields, separators=(",", ":"))


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows via Arrow, so that actions don't need a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def archive(spark: SparkSession, messages: Iterable[dict]) -> DataFrame:
    """Create a DataFrame of messages with the archive schema."""
    columns = [*COLUMN_BY_KEY.values(), "append_time"]
    return table(
        spark,
        ARCHIVE_SCHEMA,
        ([message[column] for column in columns] for message in messages),
    )


def facts(spark: SparkSession, messages: Iterable[dict]) -> DataFrame:
    """Classify the messages and extract their fact rows."""
    return extract_facts(classify(archive(spark, messages)))


def log(
    spark: SparkSession, messages: Iterable[dict | str | None], first_offset: int = 0
) -> DataFrame:
    """Create log records from messages or raw payloads, with consecutive offsets in one topic partition."""
    rows = [
        (
            ("top-up", 0, offset, message["append_time"], None, payload(message))
            if isinstance(message, dict)
            else ("top-up", 0, offset, START, None, message)
        )
        for offset, message in enumerate(messages, first_offset)
    ]
    return table(spark, LOG_SCHEMA, rows)
