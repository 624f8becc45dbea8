"""Ingestion jobs for raw messages: log validation, archiving and recovery from text files."""

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, isnotnull, lit, when

from airtally.functions.money import total
from airtally.functions.times import utc_day
from airtally.operators.facts import with_fact_columns
from airtally.operators.messages import (
    IGNORED,
    MESSAGE_FIELDS,
    POSITION_KEYS,
    VALID,
    classify,
    decode,
    is_rejected,
)
from airtally.operators.skew import approx_hot_keys
from airtally.periods import time_spans
from airtally.sinks.daily_table import DailyTable
from airtally.sinks.layout import union_by_name
from airtally.sinks.routed_tables import ROUTE_COLUMN, RoutedTables
from airtally.sinks.schemas import (
    NOTIFICATION_FACT_COLUMNS,
    POSITION_COLUMNS,
    QUARANTINE_SCHEMA,
    REQUEST_FACT_COLUMNS,
)
from airtally.sources.tables import ARCHIVE_SCHEMA


class ValidatedLog:
    """Routes log records to the ``valid_messages`` and ``quarantine`` tables. Other services are filtered out."""

    def __init__(self, spark: SparkSession, folder: str):
        schemas = {
            "valid_messages": f"{POSITION_COLUMNS}, {ARCHIVE_SCHEMA}",
            "quarantine": QUARANTINE_SCHEMA,
        }
        self.tables = RoutedTables(spark, folder, schemas, "arrival_day")

    def load(self, records: DataFrame) -> None:
        """Append the records whose log position is not already in either table."""
        routed_df = (
            classify(decode(_with_arrival_day(records)))
            .filter(col("fate") != IGNORED)
            .withColumn(
                ROUTE_COLUMN,
                when(col("fate") == VALID, "valid_messages").otherwise("quarantine"),
            )
            .withColumnRenamed("fate", "reason")
        )
        self.tables.append(
            self.tables.missing(
                routed_df, POSITION_KEYS, set(_get_arrival_spans_by_day(records))
            )
        )


class MessageArchive:
    """Maintains the deduplicated long-term ``archive`` table and an ``unreadable`` table for malformed records."""

    def __init__(self, spark: SparkSession, folder: str):
        schemas = {
            "archive": ARCHIVE_SCHEMA,
            "unreadable": f"{POSITION_COLUMNS}, append_time timestamp, payload string",
        }
        self.tables = RoutedTables(spark, folder, schemas, "arrival_day")

    def load_rows(self, parsed_df: DataFrame) -> None:
        """Append parsed rows that are not already archived."""
        self._add(parsed_df.withColumn(ROUTE_COLUMN, lit("archive")), parsed_df)

    def load_log(self, records: DataFrame) -> None:
        """Append log messages that are not already archived, without validating or filtering by service."""
        # Only unreadable records keep their log position, so duplicates of a readable record are identical rows.
        routed_df = decode(records).selectExpr(
            *MESSAGE_FIELDS,
            "append_time",
            *(
                f"if(is_readable, NULL, {name}) AS {name}"
                for name in (*POSITION_KEYS, "payload")
            ),
            f"if(is_readable, 'archive', 'unreadable') AS {ROUTE_COLUMN}",
        )
        self._add(routed_df, records)

    def _add(self, routed_df: DataFrame, source_df: DataFrame) -> None:
        """Deduplicate and append new rows. Row counts come from ``source_df`` to avoid parsing payloads."""
        append_micros = "unix_micros(append_time)"
        spans_by_day = _get_arrival_spans_by_day(
            source_df,
            count("*").alias("size"),
            approx_hot_keys(append_micros).alias("crowded"),
        )
        rows_per_day = {
            day: sum(hour.size for hour in hours) for day, hours in spans_by_day.items()
        }

        # Duplicates shuffle to one task. They share a timestamp, so deduplicate hot timestamps first to limit skew.
        if hot_keys := [
            value
            for hours in spans_by_day.values()
            for hour in hours
            for value in hour.crowded
        ]:
            is_hot_key = isnotnull("append_time") & expr(append_micros).isin(hot_keys)
            routed_df = routed_df.filter(~is_hot_key).union(
                routed_df.filter(is_hot_key).distinct()
            )
        self.tables.append(
            self.tables.distinct_missing(
                _with_arrival_day(routed_df), rows_per_day, ["append_time"]
            )
        )


def archive_log(folder: str, historical_df: DataFrame, records: DataFrame) -> DataFrame:
    """Load ``historical_df`` and then the log into the archive in ``folder``.

    Returns, per arrival day, the counts of stored rows, rows added from the log and duplicates dropped
    by this run. The counts are derived from differences in table row counts, so no payloads are parsed.
    """
    archive = MessageArchive(records.sparkSession, folder)
    archive_table = archive.tables["archive"]
    unreadable_table = archive.tables["unreadable"]
    input_df = _with_arrival_day(
        historical_df.select("append_time").union(records.select("append_time"))
    )

    # A table's files are listed when it is opened, so each read is a point-in-time snapshot.
    snapshots = {
        "offered": input_df,
        "kept_at_start": archive_table.read(),
        "aside_at_start": unreadable_table.read(),
    }
    archive.load_rows(historical_df)
    snapshots["kept_before_log"] = archive_table.read()
    archive.load_log(records)
    snapshots |= {"kept": archive_table.read(), "aside": unreadable_table.read()}

    tagged_df = union_by_name(
        df.select("arrival_day", lit(name).alias("part"))
        for name, df in snapshots.items()
    )
    row_counts = tagged_df.groupBy("arrival_day").agg(
        *(count_if(col("part") == name).alias(name) for name in snapshots)
    )
    return row_counts.filter("kept > 0").selectExpr(
        "arrival_day",
        "kept AS row_count",
        "kept - kept_before_log AS added_count",
        "offered - (kept - kept_at_start) - (aside - aside_at_start) AS dropped_count",
    )


class FileReplay:
    """Rebuilds the facts from plain-text log files. Every line is routed to exactly one of the four tables."""

    def __init__(self, spark: SparkSession, folder: str):
        schemas = {
            "request_facts": REQUEST_FACT_COLUMNS,
            "notification_facts": NOTIFICATION_FACT_COLUMNS,
            "ignored": "service_name string",
            "quarantine": "file_name string, payload string, reason string",
        }
        self._routed = RoutedTables(spark, folder, schemas, "arrival_day")
        self.tables = {
            name: DailyTable(spark, self._routed[name].path, schema, "arrival_day")
            for name, schema in schemas.items()
        }

    def load(self, lines: DataFrame) -> None:
        """Overwrite the arrival-day partitions covered by ``lines``, the output of ``read_log_files``."""
        route = (
            when(is_rejected(), "quarantine")
            .when(col("fate") == IGNORED, "ignored")
            .when(col("is_notification"), "notification_facts")
            .otherwise("request_facts")
        )
        messages = with_fact_columns(classify(decode(lines)))
        run_id = self._routed.append(
            messages.withColumn(ROUTE_COLUMN, route).withColumnRenamed("fate", "reason")
        )
        written_days = {
            segment.part
            for table in self.tables.values()
            for segment in table.runs.segments_of(run_id)
        }
        for table in self.tables.values():
            table.clear_days(written_days, run_id)

    def summary(self) -> DataFrame:
        """Return line counts by destination table and the amount of completed top-ups for each arrival day."""
        count_col_to_table = {
            "request_count": "request_facts",
            "notification_count": "notification_facts",
            "ignored_count": "ignored",
            "rejected_count": "quarantine",
        }
        return (
            union_by_name(
                table.read().withColumn(ROUTE_COLUMN, lit(name))
                for name, table in self.tables.items()
            )
            .groupBy("arrival_day")
            .agg(
                count("*").alias("line_count"),
                *(
                    count_if(col(ROUTE_COLUMN) == table).alias(name)
                    for name, table in count_col_to_table.items()
                ),
                total(
                    when(col(ROUTE_COLUMN) == "notification_facts", col("amount"))
                ).alias("amount"),
            )
        )


def _with_arrival_day(df: DataFrame) -> DataFrame:
    return df.withColumn("arrival_day", utc_day("append_time"))


def _get_arrival_spans_by_day(
    df: DataFrame, *hourly_aggs: Column
) -> dict[str, list[Row]]:
    return time_spans(df, "append_time", measures=hourly_aggs).by_day
