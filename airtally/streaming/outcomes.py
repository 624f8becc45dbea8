"""Track each accepted request until its notification arrives or it times out."""

from contextlib import nullcontext
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, struct, when

from airtally.functions.times import utc_day
from airtally.operators.matching import MATCH_TIMEOUT, with_matching_notification
from airtally.operators.messages import (
    NOTIFICATION,
    POSITION_KEYS,
    SUCCESS_CODE,
    VALID,
    classify,
    decode,
)
from airtally.operators.orders import ATTEMPT_KEYS
from airtally.periods import TimeSpan, TimeSpans, time_spans
from airtally.sinks.layout import empty_dataframe, union_by_name
from airtally.sinks.schemas import POSITION_COLUMNS
from airtally.streaming.job import StreamJob
from airtally.workspace import cached

_ATTEMPT_COLUMNS = (
    "order_id string, request_id string, append_time timestamp, arrival_day string"
)
_OUTCOME_SCHEMA = (
    f"{POSITION_COLUMNS}, {_ATTEMPT_COLUMNS}, outcome string, notified_at timestamp"
)
_NOTIFICATION_SCHEMA = f"{_ATTEMPT_COLUMNS}, is_success boolean"
_REQUEST_FIELDS = (*POSITION_KEYS, *ATTEMPT_KEYS, "append_time")


class RequestOutcomes(StreamJob):
    """Maintains ``outcomes``: one row per accepted request, marked completed, failed, waiting or overdue.

    A stream-stream join would need a watermark, which drops late records, and would match every
    duplicate of a request to every duplicate of its notification. Instead, notifications are stored in a
    table, and each batch reads only the time ranges around its own records, plus requests that are timing out.
    """

    default_interval = "5 minutes"

    def __init__(
        self, spark: SparkSession, folder: str, timeout: timedelta = MATCH_TIMEOUT
    ):
        super().__init__(spark, folder)
        # Including the timestamp in the key allows predicate pushdown on it, so one compaction a day is enough.
        key = (*POSITION_KEYS, "append_time")
        self.outcomes = self.keyed_table(
            "outcomes", _OUTCOME_SCHEMA, key, "arrival_day", fold_every=24 * 12
        )
        self._notifications = self.batch_table(
            "notifications", _NOTIFICATION_SCHEMA, "arrival_day"
        )
        self._clock = self.keyed_table(
            "clock", "name string, latest timestamp", ["name"]
        )
        self._patience = timeout

    def prepare(self, records: DataFrame) -> DataFrame:
        """Classify records without dropping any, since even malformed ones advance the log time."""
        is_valid = (col("fate") == VALID) & isnotnull("order_id")
        return classify(decode(records)).select(
            *_REQUEST_FIELDS,
            when(is_valid, col("service_name") == NOTIFICATION).alias(
                "is_notification"
            ),
            (col("bussiness_rst") == SUCCESS_CODE).alias("is_success"),
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            if not (batch_spans := time_spans(batch, "append_time")):
                return
            previous_spans = time_spans(self._clock.read(before=batch_id), "latest")
            log_time = (previous_spans | batch_spans).spans[-1].last
            new_notifications = batch.filter("is_notification")
            self._notifications.write(
                _with_partition_column(new_notifications), batch_id, batch_spans.days
            )

            # Only requests within one timeout of the previous log time can still be waiting.
            waiting_spans = TimeSpans(
                TimeSpan(s.last - self._patience, s.last)
                for s in previous_spans.spans
                if s.last < log_time
            )
            affected_spans = batch_spans.widened(self._patience) | waiting_spans
            new_requests = batch.filter("NOT is_notification AND is_success").select(
                *_REQUEST_FIELDS
            )
            stored_requests = self._still_open(
                affected_spans, batch_spans.spans[0].first, batch_id
            )
            # Matching scans the requests three times, so cache any stored ones to read and merge them only once.
            # Bind them to the stream's session, whose settings allow small cached partitions to be coalesced.
            open_requests = empty_dataframe(
                batch.sparkSession, stored_requests.schema
            ).union(stored_requests)
            with cached(open_requests) if previous_spans else nullcontext():
                requests = union_by_name([new_requests, open_requests])
                outcomes = self._decide(
                    requests, new_notifications, affected_spans, log_time, batch_id
                )
                changes = outcomes.filter("NOT stored <=> struct(outcome, notified_at)")
                self.outcomes.upsert(
                    _with_partition_column(changes), batch_id, affected_spans.days
                )
        self._clock.upsert(
            self.spark.sql(
                "SELECT 'log' AS name, :clock AS latest", {"clock": log_time}
            ),
            batch_id,
        )

    def _still_open(
        self, spans: TimeSpans, first_arrival: datetime, batch_id: int
    ) -> DataFrame:
        """Return stored requests that may time out, or whose current match a new notification may precede."""
        stored_outcomes = self.outcomes.read(spans.days, before=batch_id).filter(
            spans.holds("append_time")
        )
        open_requests = stored_outcomes.filter(
            isnull("notified_at") | (col("notified_at") >= first_arrival)
        )
        return open_requests.select(
            *_REQUEST_FIELDS, struct("outcome", "notified_at").alias("stored")
        )

    def _decide(
        self,
        requests: DataFrame,
        new_notifications: DataFrame,
        spans: TimeSpans,
        log_time: datetime,
        batch_id: int,
    ) -> DataFrame:
        """Compute each request's outcome from ``new_notifications`` and the notifications stored by earlier batches."""
        search_spans = spans.widened(self._patience)
        stored_notifications = self._notifications.read(
            search_spans.days, before=batch_id
        )
        notifications = union_by_name([new_notifications, stored_notifications]).filter(
            search_spans.holds("append_time")
        )
        outcome = (
            when(col("is_completed"), "completed")
            .when(~col("is_completed"), "failed")
            .when(col("append_time") < log_time - self._patience, "overdue")
            .otherwise("waiting")
        )
        return with_matching_notification(
            requests, notifications, self._patience
        ).withColumn("outcome", outcome)


def _with_partition_column(df: DataFrame) -> DataFrame:
    return df.withColumn("arrival_day", utc_day("append_time"))
