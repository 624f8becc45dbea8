"""Standalone streaming jobs for individual reports, for when the full monitor isn't needed."""

from abc import abstractmethod
from collections.abc import Sequence
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.money import total
from airtally.operators import reports
from airtally.operators.facts import parse_facts
from airtally.operators.messages import NOTIFICATION, REQUEST
from airtally.operators.totals import MINUTE_KEYS, minute_totals
from airtally.sinks.schemas import REPORT_SCHEMAS
from airtally.streaming.job import StreamJob
from airtally.workspace import cached, run_concurrently

_SUM_FUNCTIONS = {"success_count": F.sum, "fail_count": F.sum, "amount": total}


class ReportFeed(StreamJob):
    """Writes per-batch report rows for one ``service`` to append-only ``tables``."""

    service: ClassVar[str]
    table_names: ClassVar[Sequence[str]]

    def __init__(
        self, spark: SparkSession, folder: str, provinces: DataFrame | None = None
    ):
        super().__init__(spark, folder, provinces)
        self.tables = {
            name: self.packed_table(name, REPORT_SCHEMAS[name])
            for name in self.table_names
        }

    @abstractmethod
    def reports_on(self, facts: DataFrame) -> list[DataFrame]:
        """Return one report DataFrame per table, in ``table_names`` order."""

    def prepare(self, records: DataFrame) -> DataFrame:
        return parse_facts(records, self.service).select(
            *MINUTE_KEYS, "is_success", "amount"
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        outputs = zip(self.tables.values(), self.reports_on(batch), strict=True)
        run_concurrently(
            self.spark, [partial(table.write, df, batch_id) for table, df in outputs]
        )

    def summed(self, table_name: str, *keys: str) -> DataFrame:
        """Read a table and sum its measures by ``keys``, since the same key can appear in every batch."""
        df = self.tables[table_name].read()
        return df.groupBy(*keys).agg(
            *(
                sum_fn(name).alias(name)
                for name, sum_fn in _SUM_FUNCTIONS.items()
                if name in df.columns
            )
        )


class FailureFeed(ReportFeed):
    """Failed top-ups per province and hour."""

    service = NOTIFICATION
    table_names = ("province_hourly_failures",)

    def reports_on(self, facts: DataFrame) -> list[DataFrame]:
        return [reports.province_hourly_failures(facts, self.provinces)]


class HourlyVolumeFeed(ReportFeed):
    """Count and amount of completed top-ups per hour. Does not require the province lookup table."""

    service = NOTIFICATION
    table_names = ("hourly_volume",)

    def reports_on(self, facts: DataFrame) -> list[DataFrame]:
        return [reports.hourly_volume(facts)]


class RequestVolumeFeed(ReportFeed):
    """Count and amount of successful requests per province, by minute and by hour."""

    service = REQUEST
    table_names = ("province_minute_volume", "province_hourly_volume")

    def reports_on(self, facts: DataFrame) -> list[DataFrame]:
        return [
            reports.province_minute_volume(facts, self.provinces),
            reports.province_hourly_volume(facts, self.provinces),
        ]

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(minute_totals(batch)) as totals:
            # Populate the cache before the two writes start, so the batch is parsed only once.
            totals.count()
            super().write_batch(totals, batch_id)
