"""The full monitoring job: one stream writes the counters, six report tables, quarantine table and offsets."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_distinct, lit

from airtally.files import transient_folder
from airtally.functions.money import TOTAL_TYPE
from airtally.operators.counters import extract_daily_overview, extract_minute_profile
from airtally.operators.digest import (
    build_digest,
    get_digest_rejects,
    get_digest_totals,
    drop_digest_rejects,
)
from airtally.operators.reports import table_reports, with_day
from airtally.sinks.dashboards import (
    DASHBOARD_COLUMNS,
    DASHBOARD_TABLES,
    DashboardTable,
)
from airtally.sinks.hash_stores import HashStore
from airtally.sinks.jdbc import Database
from airtally.sinks.layout import union_by_name
from airtally.sinks.schemas import QUARANTINE_SCHEMA, REPORT_SCHEMAS
from airtally.streaming.consumer import DEFAULT_GROUP, CounterConsumer, DigestedBatch
from airtally.workspace import materialize, run_concurrently

# Used by the summary: each report's message count column and its grouping keys within a day.
_SUMMARY_SPECS = {
    "daily_overview": ("order_count", ["day"]),
    "minute_of_hour_profile": ("order_count", ["minute"]),
    "province_hourly_failures": ("fail_count", ["province", "hour"]),
    "hourly_volume": ("success_count", ["hour"]),
    "province_minute_volume": ("success_count", ["province_code", "bucket"]),
    "province_hourly_volume": ("success_count", ["province_code", "bucket"]),
}


class Monitor(CounterConsumer):
    """Parses and aggregates each batch once, then writes all reports concurrently.

    Each batch appends its own rows to ``reports``, and the two rankings are computed per batch. Reports
    are Parquet tables in ``folder`` unless a ``database`` is given. With ``dashboard_layout``, they use
    the table and column names of the existing dashboards.
    """

    service = None

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        provinces: DataFrame,
        group_id: str = DEFAULT_GROUP,
        database: Database | None = None,
        key_value_store: HashStore | None = None,
        dashboard_layout: bool = False,
    ):
        super().__init__(spark, folder, provinces, group_id, key_value_store)
        if database:
            name_overrides = (
                {"table_names": DASHBOARD_TABLES, "column_names": DASHBOARD_COLUMNS}
                if dashboard_layout
                else {}
            )
            open_table = partial(
                replace(database, **name_overrides).table, spark, self.job_id()
            )
        else:
            open_table = (
                partial(DashboardTable, self.packed_table)
                if dashboard_layout
                else self.packed_table
            )
        self.reports = {
            name: open_table(name, schema) for name, schema in REPORT_SCHEMAS.items()
        }
        self.quarantine = self.packed_table("quarantine", QUARANTINE_SCHEMA)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        # An entire batch may be rejected. If cached, those payloads would be scanned uncompressed by every report.
        # Staged in Parquet, they are read only by the quarantine write, one file split per task.
        with transient_folder(self.spark, self.folder, "_staging") as staging_folder:
            digest = materialize(build_digest(batch), "digest", staging_folder)
            # Rebalance because totals compress so well that a full file split is too large for one cached partition.
            self.write_digest(
                drop_digest_rejects(digest).hint("rebalance"),
                batch_id,
                get_digest_rejects(digest),
            )

    def write_tables(self, batch: DigestedBatch) -> None:
        report_builders = table_reports(get_digest_totals(batch.digest), self.provinces)

        def write_quarantine() -> None:
            self.quarantine.write(batch.rejects, batch.id)

        def write_report(name: str) -> None:
            self.reports[name].write(report_builders[name](), batch.id)

        update_counters = partial(super().write_tables, batch)
        run_concurrently(
            self.spark,
            [
                update_counters,
                write_quarantine,
                *(partial(write_report, name) for name in report_builders),
            ],
        )

    def summary(self) -> DataFrame:
        """Return the group count, message count and total amount per report and request day."""
        counters = self.counters.read()
        stored_reports = {
            "daily_overview": extract_daily_overview(counters),
            "minute_of_hour_profile": extract_minute_profile(counters),
        }
        stored_reports |= {
            name: with_day(table.read())
            for name, table in self.reports.items()
            if name in _SUMMARY_SPECS
        }
        report_rows = union_by_name(
            stored_reports[name].withColumns(
                {"report": lit(name), "counted": col(measure), "group": array(*keys)}
            )
            for name, (measure, keys) in _SUMMARY_SPECS.items()
        )
        return report_rows.groupBy("report", "day").agg(
            count_distinct("group").alias("group_count"),
            F.sum("counted").alias("message_count"),
            F.sum("amount").cast(TOTAL_TYPE).alias("amount"),
        )
