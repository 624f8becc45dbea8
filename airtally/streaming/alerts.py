"""Raise alerts from the stream when a province's failure rate is too high."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from airtally.operators.facts import parse_facts
from airtally.operators.failures import (
    MIN_FAILURE_RATE,
    MIN_FAILURES,
    exceeds_failure_thresholds,
    sliding_failure_rates,
)
from airtally.operators.provinces import with_province
from airtally.streaming.job import STATE_PARTITION_SETTINGS, StreamJob

_ALERT_SCHEMA = (
    "window_start timestamp, window_end timestamp, province_code string, province string, "
    "message_count bigint, fail_count bigint, fail_rate double"
)


class FailureRateAlerts(StreamJob):
    """Maintains the ``alerts`` table of sliding windows in which a province exceeds the failure thresholds.

    Counts are kept in Spark's state store, keyed by province code and window. An alert is deleted if
    later messages bring its window below the threshold.
    """

    output_mode = "update"
    stream_defaults = StreamJob.stream_defaults | STATE_PARTITION_SETTINGS

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        provinces: DataFrame,
        window_duration: timedelta = timedelta(minutes=60),
        slide_duration: timedelta = timedelta(minutes=15),
        min_failures: int = MIN_FAILURES,
        min_rate: float = MIN_FAILURE_RATE,
    ):
        super().__init__(spark, output_dir, provinces)
        self.alerts = self.keyed_table(
            "alerts", _ALERT_SCHEMA, ("window_start", "province_code")
        )
        self._length = window_duration
        self._step = slide_duration
        self._is_failing = exceeds_failure_thresholds(min_failures, min_rate)

    def prepare(self, records_df: DataFrame) -> DataFrame:
        return sliding_failure_rates(parse_facts(records_df), self._length, self._step)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        windows_df = with_province(
            self.adopt(batch_df).hint("rebalance"), self.provinces
        )
        self.alerts.upsert(
            windows_df.withColumn("is_deleted", ~self._is_failing), batch_id
        )
