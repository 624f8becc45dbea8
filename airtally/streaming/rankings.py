"""Live province rankings per period, independent of micro-batch boundaries."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from airtally.functions.times import time_bucket_index, time_bucket_start, utc_hour
from airtally.operators import reports
from airtally.operators.facts import parse_facts
from airtally.operators.messages import NOTIFICATION, REQUEST
from airtally.operators.totals import totals
from airtally.periods import collect_distinct_days, time_spans
from airtally.sinks.schemas import REPORT_SCHEMAS
from airtally.streaming.job import StreamJob
from airtally.workspace import cached, run_concurrently


@dataclass(frozen=True)
class Ranking:
    """A ranking definition: the service whose messages are counted, the report function and its schema."""

    service: str
    report: Callable[..., DataFrame]
    schema: str


MOST_ORDERS = Ranking(
    NOTIFICATION, reports.top_provinces, REPORT_SCHEMAS["top_provinces"]
)
MOST_FAILURES = Ranking(
    REQUEST, reports.top_failing_provinces, REPORT_SCHEMAS["top_failing_provinces"]
)


class LiveRanking(StreamJob):
    """Maintains the ``ranking`` table per request ``day``, or per arrival-time window of length ``trigger`` if given.

    Ranks are not additive, so ``counts`` are also stored for all province codes. Each batch increments the
    counts of the affected periods and overwrites their rankings. Windows are keyed by
    ``trigger_start`` and, because there are many of them, partitioned by ``trigger_hour``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        provinces: DataFrame,
        kind: Ranking,
        trigger: timedelta | None = None,
    ):
        super().__init__(spark, folder, provinces)
        self._kind = kind
        self._trigger = trigger
        self._period = ["trigger_hour", "trigger_start"] if trigger else ["day"]
        period_schema = (
            "trigger_hour string, trigger_start timestamp" if trigger else "day string"
        )
        counts_schema = f"{period_schema}, province_code string, order_count bigint, success_count bigint"
        self.counts = self.keyed_table(
            "counts", counts_schema, self._period, self._period[0]
        )
        self.ranking = self.keyed_table(
            "ranking", f"{period_schema}, {kind.schema}", self._period, self._period[0]
        )

    def prepare(self, records: DataFrame) -> DataFrame:
        facts = parse_facts(records, self._kind.service)
        if self._trigger:
            window_start = time_bucket_start(
                time_bucket_index("append_time", self._trigger), self._trigger
            )
            facts = facts.withColumns(
                {"trigger_start": window_start, "trigger_hour": utc_hour(window_start)}
            )
        return facts.select(*self._period, "province_code", "is_success")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(
            totals(batch, *self._period, "province_code").drop("fail_count")
        ) as batch_counts:
            partitions, stored_counts = self._stored_counts(batch_counts, batch_id)
            combined = batch_counts.unionByName(
                stored_counts.join(batch_counts, self._period, "left_semi")
            ).repartition(self._period[0])
            counts = totals(combined, *self._period, "province_code")
            updates = {
                self.counts: counts,
                self.ranking: self._kind.report(counts, self.provinces, self._period),
            }
            run_concurrently(
                self.spark,
                [
                    partial(table.upsert, df, batch_id, partitions)
                    for table, df in updates.items()
                ],
            )

    def _stored_counts(
        self, batch_counts: DataFrame, batch_id: int
    ) -> tuple[set[str], DataFrame]:
        """Return the batch's day or hour partitions and the stored counts it can affect."""
        if not self._trigger:
            days = collect_distinct_days(batch_counts)
            return days, self.counts.read(days, before=batch_id)
        batch_spans = time_spans(batch_counts, "trigger_start")
        return batch_spans.hours, self.counts.read(
            batch_spans.hours, before=batch_id
        ).filter(batch_spans.holds("trigger_start"))
