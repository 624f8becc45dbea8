"""Batch maintenance jobs that rebuild, merge and repair stored tables. Each writes to ``output`` if provided."""

from pyspark.sql import DataFrame, SparkSession

from airtally.jobs.backfill import Backfill, store_top_failing_provinces
from airtally.jobs.corrections import CounterRepair, DailyTotals
from airtally.jobs.intake import ValidatedLog, archive_log
from airtally.jobs.minute_report import MinuteReport, write_compacted_report
from airtally.jobs.order_status import OrderStatusTable
from airtally.jobs.recovery import QuarantineRecovery
from airtally.operators.messages import NOTIFICATION, REQUEST
from airtally.periods import DayRange
from airtally.sources.tables import Tables
from airtally.workspace import new_folder_path


def daily_top_failing_provinces(
    spark: SparkSession, folder: str, output: str | None = None, day: str | None = None
) -> DataFrame:
    """Write and return the daily top three provinces by failed request count, for one day or all days."""
    tables = Tables(spark, folder)
    path = output or new_folder_path(spark, "top-failing")
    return store_top_failing_provinces(path, tables.log(), tables.provinces(), day)


def backfill_reports_from_archive(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    first_day: str | None = None,
    last_day: str | None = None,
) -> DataFrame:
    """Backfill all reports from the archive, optionally for a date range, and return a daily summary."""
    tables = Tables(spark, folder)
    backfill = Backfill(spark, output or new_folder_path(spark, "backfill"))
    backfill.run(tables.archive(), tables.provinces(), DayRange(first_day, last_day))
    return backfill.summary()


def quarantine_bad_messages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Split the log into valid and quarantined records, and return the latter with their rejection reasons."""
    validated_log = ValidatedLog(spark, output or new_folder_path(spark, "validated"))
    validated_log.load(Tables(spark, folder).log())
    return validated_log.tables["quarantine"].read().drop("arrival_day", "batch_id")


def reprocess_quarantine(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Recover quarantined records using fees from other messages, and return the updated daily totals per service."""
    tables = Tables(spark, folder)
    recovery = QuarantineRecovery(spark, output or new_folder_path(spark, "recovery"))
    recovery.start_from(tables.log())
    recovery.release(tables.all_facts())
    return recovery.totals.read()


def archive_log_messages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Archive the log and return daily counts of rows stored, added and dropped as duplicates."""
    tables = Tables(spark, folder)
    return archive_log(
        output or new_folder_path(spark, "archive"), tables.archive(), tables.log()
    )


def compact_minute_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compact the append-only minute report to one row per province and minute."""
    return write_compacted_report(
        Tables(spark, folder).minute_report_rows(),
        output or new_folder_path(spark, "compacted"),
    )


def merge_minute_report(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    increment: str = "topup_log",
) -> DataFrame:
    """Merge the log's requests into the stored minute report as the named increment, and return the report."""
    tables = Tables(spark, folder)
    report = MinuteReport(spark, output or new_folder_path(spark, "minute-report"))
    report.start_from(tables.minute_report_rows())
    report.merge(increment, tables.log_facts(REQUEST), tables.provinces())
    return report.read()


def repair_counters_from_archive(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Recompute archived days to correct for replays and outages, and return each counter's old and new values."""
    tables = Tables(spark, folder)
    job = CounterRepair(spark, output or new_folder_path(spark, "counter-repair"))
    job.store.seed(tables.counter_hashes())
    return job.repair(tables.archive_facts(NOTIFICATION))


def order_status_upsert(
    spark: SparkSession, folder: str, output: str | None = None, fold: bool = False
) -> DataFrame:
    """Seed the order status table from the archive, upsert from the log, and return each order's current state."""
    tables = Tables(spark, folder)
    status_table = OrderStatusTable(
        spark, output or new_folder_path(spark, "order-status")
    )
    status_table.start_from(tables.archive_facts())
    status_table.upsert(tables.log_facts())
    if fold:
        status_table.fold()
    return status_table.read()


def late_data_restatement(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Restate daily totals for notifications that arrived after midnight, and return the corrections."""
    daily_totals = DailyTotals(spark, output or new_folder_path(spark, "daily-figures"))
    daily_totals.restate(Tables(spark, folder).log_facts(NOTIFICATION))
    return daily_totals.corrections.read()
