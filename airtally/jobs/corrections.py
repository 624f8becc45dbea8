"""Jobs that correct published metrics and record the changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from airtally.functions.money import total
from airtally.functions.times import DAY, epoch_day, time_bucket_index
from airtally.operators.counters import COUNTER_KEY, diff_counters, compute_counters
from airtally.sinks.batch_table import BatchTable
from airtally.sinks.keyed_table import KeyedTable
from airtally.sinks.layout import union_by_name
from airtally.sinks.schemas import COUNTER_SCHEMA
from airtally.workspace import materialize

_CHANGES_SCHEMA = "hash_key string, hash_field string, old_value decimal(28,2), new_value decimal(28,2), merge_action string"
_DAILY_TOTALS_SCHEMA = (
    "day string, province_code string, order_count bigint, amount decimal(28,2)"
)
_CORRECTIONS_SCHEMA = (
    "day string, province_code string, closed_order_count bigint, closed_amount decimal(28,2), "
    "final_order_count bigint, final_amount decimal(28,2), last_arrival timestamp"
)


class CounterRepair:
    """Repairs a seeded counter ``store``, which can then be used to seed a new monitor."""

    def __init__(self, spark: SparkSession, folder: str):
        self.store = KeyedTable(
            spark, f"{folder}/counters", COUNTER_SCHEMA, COUNTER_KEY
        )
        self.changes = BatchTable(spark, f"{folder}/repairs", _CHANGES_SCHEMA)

    def repair(self, notifications: DataFrame) -> DataFrame:
        """Recompute the counter hashes for the days in ``notifications``. Returns every counter's old and new value."""
        # A no-op or interrupted repair leaves a change log batch without a matching store batch.
        batch_id = max(self.store.next_batch_id(), self.changes.next_batch_id())
        self.changes.write(
            diff_counters(self.store.read(), compute_counters(notifications)), batch_id
        )
        changes = self.changes.read_segments(self.changes.segments_of(batch_id)).drop(
            "batch_id"
        )
        updates = changes.filter("merge_action <> 'kept'").selectExpr(
            *COUNTER_KEY,
            "new_value AS counter_value",
            "new_value IS NULL AS is_deleted",
        )
        self.store.upsert(updates, batch_id)
        return changes


class DailyTotals:
    """Order count and amount per day and province code, ``published`` at midnight UTC and restated for late data."""

    _KEY = ("day", "province_code")

    def __init__(self, spark: SparkSession, folder: str):
        self.published = KeyedTable(
            spark, f"{folder}/published", _DAILY_TOTALS_SCHEMA, self._KEY
        )
        self.corrections = KeyedTable(
            spark, f"{folder}/corrections", _CORRECTIONS_SCHEMA, self._KEY
        )

    def restate(self, notifications: DataFrame) -> None:
        """Publish the totals as of each day's close, then restate those affected by late notifications.

        ``notifications`` must be complete for the days it covers. A rerun syncs those days' totals and
        corrections with the input, without first reverting a published total to its closing value.
        """
        daily_totals = materialize(
            _aggregate_closed_and_final_totals(notifications), "daily-figures"
        )
        closed_totals, final_totals = (
            daily_totals.selectExpr(
                *self._KEY,
                f"{prefix}_order_count AS order_count",
                f"{prefix}_amount AS amount",
            )
            for prefix in ("closed", "final")
        )
        batch_id = self.published.next_batch_id()
        unpublished_df = self.published.with_stored(closed_totals, batch_id).filter(
            "stored IS NULL AND order_count > 0"
        )
        self.published.upsert(unpublished_df, batch_id)
        _sync_days(self.published, final_totals, daily_totals)
        _sync_days(
            self.corrections,
            daily_totals.filter("final_order_count > closed_order_count"),
            daily_totals,
        )


def _sync_days(table: KeyedTable, source_df: DataFrame, days_df: DataFrame) -> None:
    """Sync the table with ``source_df`` for the days in ``days_df``, writing only inserts, updates and deletes."""
    batch_id = table.next_batch_id()
    key = struct(*table.key).alias("key")
    changed_df = table.with_stored(source_df, batch_id).filter(
        ~col("stored").eqNullSafe(struct(*source_df.columns))
    )
    existing_df = table.read().join(days_df, "day", "left_semi").select("*", key)
    deleted_df = existing_df.join(source_df.select(key), "key", "left_anti").withColumn(
        "is_deleted", lit(True)
    )
    table.upsert(
        union_by_name([changed_df.withColumn("is_deleted", lit(False)), deleted_df]),
        batch_id,
    )


def _aggregate_closed_and_final_totals(notifications: DataFrame) -> DataFrame:
    is_on_time = time_bucket_index("append_time", DAY) <= epoch_day("day")
    return notifications.groupBy("day", "province_code").agg(
        count_if(is_on_time).alias("closed_order_count"),
        total(when(is_on_time, col("amount"))).alias("closed_amount"),
        count("*").alias("final_order_count"),
        total("amount").alias("final_amount"),
        F.max("append_time").alias("last_arrival"),
    )
