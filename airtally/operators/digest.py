"""Parse a batch of records once and aggregate it into a digest with everything the monitor needs.

Validation selects a few narrow columns per record and retains the payload only for rejected records.
The digest aggregates the validated records per province and minute, and per partition. It includes the
rejected records, so the input need not be cached or reread. Only rejected payloads are shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, lit, struct, when

from airtally.operators.facts import with_fact_columns
from airtally.operators.messages import (
    PARTITION_KEYS,
    POSITION_KEYS,
    VALID,
    classify,
    decode,
    is_rejected,
    payload_may_contain,
)
from airtally.operators.offsets import consumed_ranges, offset_range_aggregates
from airtally.operators.totals import MINUTE_KEYS, measure_sums


def validate_records(records: DataFrame, service: str | None = None) -> DataFrame:
    """Return each record's position, plus grouping key (``cell``) and measures if valid, or payload and reason if ``rejected``.

    When ``service`` is given, the result still covers all offsets but marks no records as rejected.
    """
    if service:
        records = records.withColumn(
            "payload", when(payload_may_contain(service), col("payload"))
        )
    is_valid = col("fate") == VALID
    rejection_details = struct("payload", col("fate").alias("reason"))
    return with_fact_columns(classify(decode(records))).select(
        *POSITION_KEYS,
        when(is_valid, struct(*MINUTE_KEYS)).alias("cell"),
        "is_success",
        "amount",
        "latency_ms",
        when(lit(False) if service else is_rejected(), rejection_details).alias(
            "rejected"
        ),
    )


def get_rejected_records(validated: DataFrame) -> DataFrame:
    """Return the position, payload and ``reason`` of each rejected record."""
    return validated.filter(isnotnull("rejected")).select(*POSITION_KEYS, "rejected.*")


def build_digest(validated: DataFrame) -> DataFrame:
    """Aggregate validated records into one table of totals, offset ranges and rejects that replaces the input."""
    # Grouping rejects by position avoids skew when the same bad payload arrives many times.
    with_reject_key = validated.withColumn(
        "reject", when(isnotnull("rejected"), struct(*POSITION_KEYS, "rejected"))
    )
    grouped = with_reject_key.groupingSets(
        [["cell", "reject"], list(PARTITION_KEYS)], "cell", "reject", *PARTITION_KEYS
    )
    return grouped.agg(*measure_sums(validated), *offset_range_aggregates(validated))


def get_digest_rejects(digest: DataFrame) -> DataFrame:
    """Return the ``get_rejected_records`` output for a digest's source records, preserving duplicates."""
    exploded = digest.filter(isnotnull("reject")).withColumn(
        "copy", expr("explode(sequence(1, record_count))")
    )
    return get_rejected_records(exploded.select("reject.*"))


def drop_digest_rejects(digest: DataFrame) -> DataFrame:
    """Keep only totals and offset ranges, which scale with minutes, provinces and partitions, not record volume."""
    return digest.drop("reject").filter(isnotnull("cell") | isnotnull("topic"))


def get_digest_totals(digest: DataFrame, service: str | None = None) -> DataFrame:
    """Return the totals of a digest's valid messages, which reports accept in place of facts."""
    totals = digest.filter(isnotnull("cell")).select(
        "cell.*", "order_count", "success_count", "amount", "latency_ms"
    )
    return totals.filter(col("service_name") == service) if service else totals


def get_digest_offset_ranges(digest: DataFrame) -> DataFrame:
    """Return the ``consumed_ranges`` of all of a digest's source records."""
    return consumed_ranges(digest.filter(isnotnull("topic")))
