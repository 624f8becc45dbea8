"""Running totals of notifications, accumulated across micro-batches."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from airtally.functions.times import (
    MINUTE,
    shift_timestamp,
    time_bucket_index,
    time_bucket_start,
    utc_hour,
)
from airtally.operators.counters import COUNTER_KEY, compute_counters
from airtally.operators.facts import (
    NOTIFICATION_FACT_FIELDS,
    parse_facts,
    with_fact_columns,
)
from airtally.operators.messages import MESSAGE_FIELDS, NOTIFICATION, POSITION_KEYS
from airtally.operators.totals import totals
from airtally.periods import collect_distinct_days, time_spans
from airtally.sinks.hash_stores import HashStore
from airtally.sinks.schemas import (
    COUNTER_SCHEMA,
    MEASURE_COLUMNS,
    NOTIFICATION_FACT_COLUMNS,
    POSITION_COLUMNS,
)
from airtally.streaming.job import STATE_PARTITION_SETTINGS, StreamJob
from airtally.workspace import cached


class RunningCounters(StreamJob):
    """Aggregates the dashboard's ``counters`` in Spark's state store (61 keys per day) and upserts the changes."""

    output_mode = "update"
    stream_defaults = StreamJob.stream_defaults | STATE_PARTITION_SETTINGS

    def __init__(
        self, spark: SparkSession, folder: str, key_value_store: HashStore | None = None
    ):
        super().__init__(spark, folder)
        self.counters = self.keyed_table("counters", COUNTER_SCHEMA, COUNTER_KEY)
        self._key_value_store = key_value_store

    def prepare(self, records: DataFrame) -> DataFrame:
        return compute_counters(parse_facts(records, NOTIFICATION))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.counters.upsert(self.adopt(batch).hint("rebalance"), batch_id)
        if self._key_value_store:
            self._key_value_store.publish(self.counters.changed_by(batch_id))


class DeduplicatedTotals(StreamJob):
    """Maintains ``totals`` of deduplicated notifications per day and province code.

    Duplicates can arrive arbitrarily far apart but share the same request time. Seen messages are therefore
    stored in a table partitioned by request hour, and each batch reads only the time ranges it covers. The
    stream itself is stateless.
    """

    default_interval = "1 minute"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"day string, province_code string, {MEASURE_COLUMNS}"
        self.totals = self.keyed_table(
            "totals", schema, ("day", "province_code"), "day"
        )
        message_schema = ", ".join(f"{name} string" for name in MESSAGE_FIELDS)
        self._seen = self.batch_table(
            "seen", f"{message_schema}, event_time timestamp", "request_hour"
        )

    def prepare(self, records: DataFrame) -> DataFrame:
        return parse_facts(records, NOTIFICATION).select(*MESSAGE_FIELDS, "event_time")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch.distinct()) as messages:
            batch_spans = time_spans(messages, "event_time")
            seen = self._seen.read(batch_spans.hours, before=batch_id).filter(
                batch_spans.holds("event_time")
            )
            new_messages = messages.subtract(seen.select(*messages.columns)).withColumn(
                "request_hour", utc_hour("event_time")
            )
            self._seen.write(
                new_messages.hint("rebalance", "request_hour"),
                batch_id,
                batch_spans.hours,
            )
        new_facts = with_fact_columns(
            self._seen.read_segments(
                self._seen.segments_of(batch_id, batch_spans.hours)
            )
        )
        self.totals.add(totals(new_facts, *self.totals.key), batch_id, batch_spans.days)


class ClosedMinuteTrend(StreamJob):
    """Maintains a per-minute ``trend`` whose windows close a ``grace`` period after they end.

    Late notifications are written to the ``late`` table and counted separately. Lateness is based on each
    record's own arrival time. With a watermark, one producer's clock skew could close windows for all producers.
    """

    def __init__(
        self, spark: SparkSession, folder: str, grace: timedelta = timedelta(minutes=10)
    ):
        super().__init__(spark, folder)
        schema = "day string, hour string, minute string, order_count bigint, success_count bigint, late_count bigint"
        self.trend = self.keyed_table("trend", schema, ("day", "hour", "minute"), "day")
        self.late = self.packed_table(
            "late",
            f"{POSITION_COLUMNS}, append_time timestamp, {NOTIFICATION_FACT_COLUMNS}",
        )
        self._grace = grace

    def prepare(self, records: DataFrame) -> DataFrame:
        minute_end = time_bucket_start(
            time_bucket_index("event_time", MINUTE) + 1, MINUTE
        )
        is_late = col("append_time") >= shift_timestamp(minute_end, self._grace)
        facts = parse_facts(records, NOTIFICATION)
        return facts.select(
            *POSITION_KEYS,
            "append_time",
            *NOTIFICATION_FACT_FIELDS,
            is_late.alias("is_late"),
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            counts = batch.groupBy(*self.trend.key).agg(
                expr("count_if(NOT is_late) AS order_count"),
                expr("count_if(NOT is_late AND is_success) AS success_count"),
                expr("count_if(is_late) AS late_count"),
            )
            self.trend.add(counts, batch_id, collect_distinct_days(batch))
            self.late.write(batch.filter("is_late").hint("rebalance"), batch_id)
