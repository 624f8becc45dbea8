"""Streaming detection of orders with bursts of repeated failures."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    isnull,
    struct,
    substring,
    when,
)

from airtally.functions.times import shift_timestamp, utc_day
from airtally.operators.bursts import (
    MAX_GAP,
    MIN_BURST_FAILURES,
    extend_bursts,
    bucket_failures,
    flag_earlier_starts,
)
from airtally.operators.facts import parse_failure_facts
from airtally.operators.orders import ATTEMPT_KEYS
from airtally.operators.skew import lookup_join
from airtally.periods import TimeSpans, collect_distinct_days, time_spans
from airtally.sinks.layout import union_by_name
from airtally.streaming.job import StreamJob
from airtally.workspace import cached

# Bursts are partitioned by their last day. The few that exceed this duration go to a dedicated
# partition, so a late failure can be matched to its burst without scanning all later days.
LONG_BURST_THRESHOLD = timedelta(hours=6)
_LONG_BURST_PARTITION = "long"

_OCCURRENCE_SCHEMA = "order_id string, request_id string, earliest timestamp"
_SLOT_SCHEMA = f"{_OCCURRENCE_SCHEMA}, latest timestamp, slot bigint, failures bigint"
_BURST_SCHEMA = (
    "order_id string, first_time timestamp, last_time timestamp, fail_count bigint, attempt_count bigint, "
    "last_day string"
)


class FailureBursts(StreamJob):
    """Maintains the ``bursts`` table, including open bursts, regardless of failure arrival order.

    Each batch updates only the orders it contains, and only around the times of its failures. Bursts
    are extended incrementally, so their length is unbounded. A burst is recomputed only when a new
    failure falls just before its start, since it may then merge with another burst.
    """

    default_interval = "1 minute"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_gap: timedelta = MAX_GAP,
        min_failures: int = MIN_BURST_FAILURES,
    ):
        super().__init__(spark, folder)
        self.bursts = self.keyed_table(
            "bursts", _BURST_SCHEMA, ("order_id", "last_time", "last_day"), "last_day"
        )
        self._slots = self.batch_table("failure_slots", _SLOT_SCHEMA, "arrival_day")
        # The same failures partitioned by request day, so an attempt can be looked up without its failure time.
        self._sightings = self.batch_table("failed_attempts", _OCCURRENCE_SCHEMA, "day")
        self._max_gap = max_gap
        self._min_failures = min_failures

    def prepare(self, records: DataFrame) -> DataFrame:
        return parse_failure_facts(records).select(
            *ATTEMPT_KEYS, "append_time", "is_success"
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(bucket_failures(batch, self._max_gap)) as new_slots:
            if not (batch_spans := time_spans(new_slots, "earliest", "latest")):
                return
            self._slots.write(
                new_slots.withColumn("arrival_day", utc_day("earliest")),
                batch_id,
                batch_spans.days,
            )
            self._sightings.write(
                new_slots.withColumn("day", _request_day()),
                batch_id,
                collect_distinct_days(new_slots, _request_day()),
            )
            # A failure sequence still too short to be stored as a burst cannot extend beyond this margin.
            self._reconsider(
                new_slots,
                batch_spans.widened(self._max_gap * max(self._min_failures - 1, 1)),
                batch_id,
            )

    def _reconsider(
        self, new_slots: DataFrame, search_spans: TimeSpans, batch_id: int
    ) -> None:
        end_time_spans = search_spans.widened(timedelta(0), LONG_BURST_THRESHOLD)
        partitions = end_time_spans.days | {_LONG_BURST_PARTITION}
        is_long = (col("last_day") == _LONG_BURST_PARTITION) & (
            col("last_time") >= search_spans.spans[0].first
        )
        stored_bursts = self.bursts.read(partitions, before=batch_id).filter(
            end_time_spans.holds("last_time") | is_long
        )
        candidate_bursts = stored_bursts.join(
            new_slots.select("order_id").distinct(), "order_id", "left_semi"
        )
        with cached(
            flag_earlier_starts(candidate_bursts, new_slots, self._max_gap)
        ) as affected_bursts:
            extendable_bursts = affected_bursts.filter("NOT has_new_front")
            with (
                cached(
                    new_slots.union(
                        self._to_recount(
                            new_slots, affected_bursts, search_spans, batch_id
                        )
                    )
                ) as slots,
                cached(self._history_of(slots, batch_id)) as history,
            ):
                bursts = _with_partition_column(
                    extend_bursts(
                        slots,
                        extendable_bursts,
                        history,
                        self._max_gap,
                        self._min_failures,
                    )
                )
                # A key-only row is a tombstone for a burst that has been extended or merged.
                changes = union_by_name(
                    [bursts, affected_bursts.select(*self.bursts.key)]
                )
                self.bursts.upsert(
                    changes.withColumn("is_deleted", isnull("fail_count")),
                    batch_id,
                    partitions,
                )

    def _to_recount(
        self,
        new_slots: DataFrame,
        affected_bursts: DataFrame,
        search_spans: TimeSpans,
        batch_id: int,
    ) -> DataFrame:
        """Return the stored slots of bursts that now start earlier, plus slots in ``search_spans`` outside any burst."""
        spans = search_spans | time_spans(
            affected_bursts.filter("has_new_front"), "first_time", "last_time"
        )
        stored_slots = self._slots.read(spans.days, before=batch_id).filter(
            spans.holds("earliest")
        )
        burst_bounds = struct("first_time", "last_time", "has_new_front")
        bursts = affected_bursts.groupBy("order_id").agg(
            collect_list(burst_bounds).alias("bursts")
        )
        orders = (
            new_slots.select("order_id").distinct().join(bursts, "order_id", "left")
        )
        enclosing_burst = expr(
            "get(filter(bursts, burst -> earliest BETWEEN burst.first_time AND burst.last_time), 0)"
        )
        needs_recount = coalesce(
            enclosing_burst["has_new_front"], search_spans.holds("earliest")
        )
        return (
            lookup_join(stored_slots, orders, ["order_id"])
            .filter(needs_recount)
            .select(*new_slots.columns)
        )

    def _history_of(self, slots: DataFrame, batch_id: int) -> DataFrame:
        failed_attempts = self._sightings.read(
            collect_distinct_days(slots, _request_day()), before=batch_id
        )
        return failed_attempts.join(slots, list(ATTEMPT_KEYS), "left_semi")


def _with_partition_column(bursts: DataFrame) -> DataFrame:
    is_long = col("last_time") > shift_timestamp("first_time", LONG_BURST_THRESHOLD)
    return bursts.withColumn(
        "last_day", when(is_long, _LONG_BURST_PARTITION).otherwise(utc_day("last_time"))
    )


def _request_day() -> Column:
    return substring("request_id", 1, 8)
