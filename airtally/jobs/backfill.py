"""Batch backfill of reports for whole days. A rerun overwrites only the day partitions it covers."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, spark_partition_id, struct, when

from airtally.functions.money import total
from airtally.functions.times import utc_day
from airtally.operators.counters import (
    counter_day,
    compute_counters,
    extract_daily_overview,
)
from airtally.operators.digest import get_digest_totals
from airtally.operators.facts import parse_facts, with_fact_columns
from airtally.operators.messages import (
    MESSAGE_FIELDS,
    NOTIFICATION,
    REQUEST,
    VALID,
    classify,
    is_rejected,
    payload_may_contain,
)
from airtally.operators.reports import (
    table_reports,
    top_failing_provinces,
    top_provinces,
    with_day,
)
from airtally.operators.totals import MINUTE_KEYS, totals
from airtally.periods import ALL_DAYS, DayRange
from airtally.sinks.daily_table import DailyTable, SnapshotTable
from airtally.sinks.layout import union_by_name
from airtally.sinks.schemas import COUNTER_SCHEMA, REPORT_SCHEMAS
from airtally.sources.tables import ARCHIVE_SCHEMA
from airtally.workspace import materialize, run_concurrently

_PROVINCE_ORDERS_SCHEMA = (
    "day string, province_code string, order_count bigint, success_count bigint"
)


def store_top_failing_provinces(
    path: str, records: DataFrame, provinces: DataFrame, day: str | None = None
) -> DataFrame:
    """Write the top three provinces by failed requests for one or every request day. Returns the full table."""
    table = DailyTable(
        records.sparkSession,
        path,
        f"day string, {REPORT_SCHEMAS['top_failing_provinces']}",
    )
    requests = parse_facts(
        records.filter(payload_may_contain(day)) if day else records, REQUEST
    )
    filtered_requests = requests.filter(DayRange(day, day).holds("request_id"))
    table.replace_days(
        top_failing_provinces(filtered_requests, provinces, per=["day"]),
        {day} if day else set(),
    )
    return table.read()


class Backfill:
    """Rebuilds the counters and the six report tables from the archive.

    The ``reports`` and counters are partitioned by day. ``top_provinces`` covers all stored days, so every
    run recomputes the ranking from the daily order counts per province.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.counters = DailyTable(spark, f"{folder}/counters", COUNTER_SCHEMA)
        daily_schemas = dict(REPORT_SCHEMAS)
        self.top_provinces = SnapshotTable(
            spark, f"{folder}/top_provinces", daily_schemas.pop("top_provinces")
        )
        self.reports = {
            name: DailyTable(spark, f"{folder}/{name}", schema)
            for name, schema in daily_schemas.items()
        }
        self._province_orders = DailyTable(
            spark, f"{folder}/province_orders", _PROVINCE_ORDERS_SCHEMA
        )
        self.quarantine = DailyTable(
            spark,
            f"{folder}/quarantine",
            f"{ARCHIVE_SCHEMA}, reason string",
            "arrival_day",
        )

    def run(
        self, archive: DataFrame, provinces: DataFrame, days: DayRange = ALL_DAYS
    ) -> None:
        """Rebuild the request days in the range. Days without valid messages end up empty.

        Rejected rows may have no request day, so they are filtered and partitioned by arrival day.
        """
        digest = materialize(_summarize_archive(archive, days), "archive-digest")
        rebuild = partial(
            self._rebuild_reports, get_digest_totals(digest), provinces, days
        )
        run_concurrently(self.spark, [rebuild, partial(self._set_aside, digest, days)])

    def summary(self) -> DataFrame:
        """Return one row per stored day with metrics from each table, for reconciliation."""
        reports = self.reports
        hourly_requests = reports["province_hourly_volume"].read()
        metric_dfs = [
            extract_daily_overview(self.counters.read()),
            reports["province_hourly_failures"]
            .read()
            .selectExpr("day", "fail_count", "1 AS failure_rows"),
            reports["province_minute_volume"]
            .read()
            .selectExpr("day", "1 AS minute_rows"),
            reports["top_failing_provinces"]
            .read()
            .filter("rank = 1")
            .selectExpr("day", "province AS worst_province"),
            hourly_requests.selectExpr(
                "day",
                "success_count AS request_success_count",
                "amount AS request_amount",
                "1 AS hour_rows",
            ),
        ]

        def sum_columns(*names: str) -> list[Column]:
            return [expr(f"coalesce(sum({name}), 0) AS {name}") for name in names]

        metrics = union_by_name(metric_dfs)
        return metrics.groupBy("day").agg(
            *sum_columns("order_count", "fail_count"),
            total("amount").alias("amount"),
            *sum_columns("latency_ms", "failure_rows", "request_success_count"),
            total("request_amount").alias("request_amount"),
            *sum_columns("minute_rows", "hour_rows"),
            F.max("worst_province").alias("worst_province"),
        )

    def _rebuild_reports(
        self, minute_totals: DataFrame, provinces: DataFrame, days: DayRange
    ) -> None:
        notifications = minute_totals.filter(col("service_name") == NOTIFICATION)
        report_builders = table_reports(minute_totals, provinces, rank_per=["day"])
        outputs = {
            table: with_day(report_builders[name]())
            for name, table in self.reports.items()
        }
        outputs[self.counters] = compute_counters(notifications).withColumn(
            "day", counter_day()
        )
        outputs[self._province_orders] = totals(notifications, "day", "province_code")
        run_concurrently(
            self.spark,
            [partial(table.replace_days, df, days) for table, df in outputs.items()],
        )
        self.top_provinces.replace(
            top_provinces(self._province_orders.read(), provinces)
        )

    def _set_aside(self, digest: DataFrame, days: DayRange) -> None:
        exploded_df = digest.filter(isnotnull("rejected")).withColumn(
            "copy", expr("explode(sequence(1, order_count))")
        )
        rejected_df = exploded_df.select("rejected.*").withColumn(
            "arrival_day", utc_day("append_time")
        )
        self.quarantine.replace_days(rejected_df, days)


def _summarize_archive(archive: DataFrame, days: DayRange) -> DataFrame:
    """Compute the totals per minute ``cell`` and the count of each ``rejected`` row in one validation pass."""
    requested_in_range = days.holds("request_id")
    arrived_in_range = days.holds_instant("append_time")
    # Salt with the partition ID to avoid skew: a heavily duplicated rejected row stays distributed as in the archive.
    metadata_cols = col("fate").alias("reason"), spark_partition_id().alias("task")
    classified_df = with_fact_columns(
        classify(archive.filter(requested_in_range | arrived_in_range))
    ).withColumns(
        {
            "cell": when(
                requested_in_range & (col("fate") == VALID), struct(*MINUTE_KEYS)
            ),
            "rejected": when(
                arrived_in_range & is_rejected(),
                struct(*MESSAGE_FIELDS, "append_time", *metadata_cols),
            ),
        }
    )
    return totals(classified_df, "cell", "rejected")
