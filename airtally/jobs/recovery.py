"""Recover quarantined messages by backfilling the fee when the other messages of the same top-up agree on it."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airtally.operators.digest import get_rejected_records, validate_records
from airtally.operators.facts import extract_facts
from airtally.operators.messages import POSITION_KEYS, classify, decode
from airtally.operators.orders import ATTEMPT_KEYS, filter_has_order_id
from airtally.operators.skew import size_aware_join
from airtally.operators.totals import totals
from airtally.sinks.batch_table import BatchTable
from airtally.sinks.keyed_table import KeyedTable
from airtally.sinks.schemas import POSITION_COLUMNS, QUARANTINE_SCHEMA
from airtally.workspace import Store, intermediate_tables, run_concurrently

_KEY = ("day", "service_name")
_TOTALS_SCHEMA = (
    "day string, service_name string, message_count bigint, amount decimal(28,2), "
    "released_count bigint, released_amount decimal(28,2)"
)
_RELEASED_SCHEMA = (
    f"{POSITION_COLUMNS}, payload string, fee decimal(18,2), day string, service_name string, "
    "is_success boolean, amount decimal(18,2)"
)


class QuarantineRecovery:
    """Manages a log's ``quarantine``, its daily ``totals`` per service, and the records ``released`` into the totals.

    Each release is persisted first and then applied under the same batch ID, so the next run completes
    an interrupted one without double counting.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self.spark = spark
        self.quarantine = KeyedTable(
            spark, f"{base_path}/quarantine", QUARANTINE_SCHEMA, POSITION_KEYS
        )
        self.totals = KeyedTable(spark, f"{base_path}/totals", _TOTALS_SCHEMA, _KEY)
        self.released = BatchTable(spark, f"{base_path}/released", _RELEASED_SCHEMA)

    def start_from(self, records: DataFrame) -> None:
        """Seed the quarantine and totals tables in one pass over a log. Existing tables are left unchanged."""
        if not (self.quarantine.is_new() or self.totals.is_new()):
            return
        with intermediate_tables(self.spark, "recovery") as store:
            validated = store(validate_records(records), "screened")
            valid_totals = totals(
                validated.filter("cell IS NOT NULL"), "cell.day", "cell.service_name"
            ).selectExpr(
                *_KEY,
                "order_count AS message_count",
                "amount",
                "0 AS released_count",
                "0 AS released_amount",
            )
            tasks = [
                partial(self.quarantine.seed, get_rejected_records(validated)),
                partial(self.totals.seed, valid_totals),
            ]
            run_concurrently(self.spark, tasks)

    def release(self, related_messages: DataFrame) -> None:
        """Backfill missing fees and release the records that become valid.

        A fee is backfilled only if the record's attempt has exactly one distinct fee in ``related_messages``.
        """
        batch_id = self.released.next_batch_id()
        self._carry_out(batch_id - 1)
        with intermediate_tables(self.spark, "recovery") as store:
            self.released.write(
                _repair_missing_fees(self.quarantine.read(), related_messages, store),
                batch_id,
            )
        self._carry_out(batch_id)

    def _carry_out(self, batch_id: int) -> None:
        if not (segments := self.released.segments_of(batch_id)):
            return
        released = self.released.read_segments(segments)
        deltas = totals(released, *_KEY).withColumnRenamed(
            "order_count", "message_count"
        )
        self.totals.add(
            deltas.selectExpr(
                "*", "message_count AS released_count", "amount AS released_amount"
            ),
            batch_id,
        )
        tombstones = released.selectExpr(
            *POSITION_KEYS, "NULL AS payload", "NULL AS reason", "true AS is_deleted"
        )
        self.quarantine.upsert(tombstones, batch_id)


def _repair_missing_fees(
    quarantine: DataFrame, related_messages: DataFrame, store: Store
) -> DataFrame:
    missing_fee = store(
        filter_has_order_id(decode(quarantine.filter("reason = 'bad_fee'"))), "feeless"
    )
    attempts = store(missing_fee.select(*ATTEMPT_KEYS).distinct(), "attempts")
    by_attempt = size_aware_join(
        related_messages.select(*ATTEMPT_KEYS, "fee"), attempts, ATTEMPT_KEYS, "semi"
    ).groupBy(*ATTEMPT_KEYS)
    fees = by_attempt.agg(
        F.min("fee").alias("least"), F.max("fee").alias("greatest")
    ).filter("least = greatest")
    fees = store(
        fees.select(*ATTEMPT_KEYS, col("least").cast("string").alias("chargefee")),
        "fees",
    )
    return extract_facts(
        classify(size_aware_join(missing_fee.drop("chargefee"), fees, ATTEMPT_KEYS))
    )
