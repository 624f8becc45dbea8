"""Monitor deployment scenarios: handing over to a new consumer and feeding existing dashboards."""

import re
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from airtally.operators.counters import COUNTER_KEY, MINUTE_PREFIX
from airtally.operators.offsets import get_partition_end_offsets, filter_before_offsets
from airtally.sinks.hash_stores import ParquetHashStore
from airtally.sinks.layout import union_by_name
from airtally.sources.stored_log import UNLIMITED_FILES
from airtally.sources.tables import Tables
from airtally.streaming.consumer import CounterConsumer
from airtally.streaming.monitor import Monitor
from airtally.workspace import materialize, new_folder_path

FIRST_START_TIME = datetime(2024, 3, 29, 2, 0, tzinfo=UTC)
HANDOVER_TIME = datetime(2024, 3, 29, 2, 5, tzinfo=UTC)


def monitor_takeover(
    spark: SparkSession,
    folder: str,
    start: datetime = FIRST_START_TIME,
    handover: datetime = HANDOVER_TIME,
) -> DataFrame:
    """Return the stored offsets and daily counters at handover and after a second monitor has caught up.

    The first monitor consumes the records appended between ``start`` and ``handover``. The second
    resumes using only the stored offsets and counters, and consumes the remaining records.
    """
    tables = Tables(spark, folder)
    output = new_folder_path(spark, "takeover")
    store = ParquetHashStore(spark, f"{output}/store")
    first_consumer = CounterConsumer(spark, f"{output}/first", key_value_store=store)
    first_consumer.begin_at(get_partition_end_offsets(tables.log_index(), start))
    handover_offsets = materialize(
        get_partition_end_offsets(tables.log_index(), handover), "handover", output
    )
    first_consumer.catch_up(
        filter_before_offsets(tables.log_stream(), handover_offsets)
    )
    handover_df = store.table.read().withColumnRenamed(
        "counter_value", "handover_value"
    )

    CounterConsumer(
        spark, f"{output}/second", key_value_store=store
    ).take_over().catch_up(tables.log_stream())
    final_df = store.table.read().filter(~col("hash_key").startswith(MINUTE_PREFIX))
    joined_df = final_df.join(handover_df, list(COUNTER_KEY), "left")
    return joined_df.selectExpr(
        *COUNTER_KEY, "handover_value", "counter_value AS final_value"
    )


def monitor_dashboard_tables(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_batch: int = UNLIMITED_FILES,
) -> DataFrame:
    """Run the monitor and return all rows appended to the six dashboard tables, with snake_case column names."""
    tables = Tables(spark, folder)
    monitor = Monitor(
        spark,
        output or new_folder_path(spark, "dashboards"),
        tables.provinces(),
        dashboard_layout=True,
    )
    monitor.catch_up(tables.log_stream(files_per_batch))
    reports_df = union_by_name(
        table.stored.read().withColumn("table_name", lit(table.name))
        for table in monitor.reports.values()
    )
    columns = "table_name date hour province total failCount failNum successRate rank count money".split()
    return reports_df.select(
        [col(name).alias(re.sub("([A-Z])", r"_\1", name).lower()) for name in columns]
    )
