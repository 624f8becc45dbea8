"""Log offset tracking: consumer positions, consumer lag and offset gaps."""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    isnotnull,
    lit,
    regexp_replace,
    struct,
    substring_index,
    when,
)

from airtally.functions.times import HOUR, time_bucket_index
from airtally.operators.messages import PARTITION_KEYS
from airtally.operators.skew import find_sequence_gaps

OFFSETS_PER_BLOCK = 1 << 16


def offset_range_aggregates(df: DataFrame) -> list[Column]:
    """Return aggregates for the first offset, next offset and record count, over records or existing ranges."""
    if "record_count" in df.columns:
        first_offset = F.min("first_offset")
        next_offset = F.max("next_offset")
        record_count = F.sum("record_count")
    else:
        first_offset = F.min("record_offset")
        next_offset = F.max("record_offset") + 1
        record_count = count("*")
    return [
        first_offset.alias("first_offset"),
        next_offset.alias("next_offset"),
        record_count.alias("record_count"),
    ]


def consumed_ranges(df: DataFrame) -> DataFrame:
    """Compute ``offset_range_aggregates`` for each partition."""
    return df.groupBy(*PARTITION_KEYS).agg(*offset_range_aggregates(df))


def latest_commits(commits: DataFrame) -> DataFrame:
    """Return the last committed ``next_offset`` per consumer group and partition, even if it was rewound."""
    latest = F.max(struct("saved_at", "next_offset"))
    return commits.groupBy("group_id", *PARTITION_KEYS).agg(
        latest["next_offset"].alias("next_offset")
    )


def saved_positions(commits: DataFrame, group_id: str) -> DataFrame:
    """Return the ``latest_commits`` for one consumer group."""
    return latest_commits(commits.filter(col("group_id") == group_id)).drop("group_id")


def start_positions(
    log: DataFrame,
    committed: DataFrame | None = None,
    start: str = "latest",
    at: datetime | None = None,
) -> DataFrame:
    """Return a consumer group's starting ``next_offset`` per partition. Omitted partitions are read in full.

    A ``committed`` position always takes precedence. Otherwise, "latest" starts at the end of the log,
    either now or just before the timestamp ``at``, and "earliest" starts at the beginning.
    """
    if start not in ("latest", "earliest"):
        raise ValueError(f"start must be 'latest' or 'earliest', not {start!r}.")
    skipped = log.filter(lit(start == "latest"))
    if at:
        skipped = skipped.filter(_appended_before(at))
    end_offsets = consumed_ranges(skipped).select(*PARTITION_KEYS, "next_offset")
    return (
        end_offsets if committed is None else coalesce_positions(end_offsets, committed)
    )


def coalesce_positions(defaults: DataFrame, preferred: DataFrame) -> DataFrame:
    """Return the ``preferred`` positions, falling back to ``defaults`` for missing partitions."""
    joined = preferred.join(
        defaults.withColumnRenamed("next_offset", "default_offset"),
        list(PARTITION_KEYS),
        "full",
    )
    return joined.select(
        *PARTITION_KEYS, coalesce("next_offset", "default_offset").alias("next_offset")
    )


def get_max_positions(*position_dfs: DataFrame) -> DataFrame:
    """Return the maximum ``next_offset`` per partition across all inputs."""
    all_positions = reduce(
        DataFrame.union,
        (df.select(*PARTITION_KEYS, "next_offset") for df in position_dfs),
    )
    return all_positions.groupBy(*PARTITION_KEYS).agg(
        F.max("next_offset").alias("next_offset")
    )


def get_partition_end_offsets(log: DataFrame, at: datetime) -> DataFrame:
    """Return each partition's end offset just before ``at`` as ``next_offset``, or its first offset if still empty."""
    end_offset = F.max(when(_appended_before(at), col("record_offset") + 1))
    return log.groupBy(*PARTITION_KEYS).agg(
        coalesce(end_offset, F.min("record_offset")).alias("next_offset")
    )


def filter_before_offsets(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Filter batch or streaming records to those before their partition's ``next_offset``."""
    return (
        records.join(positions, list(PARTITION_KEYS))
        .filter("record_offset < next_offset")
        .select(*records.columns)
    )


def _appended_before(at: datetime) -> Column:
    if not at.tzinfo:
        raise ValueError("The starting instant needs a time zone.")
    return col("append_time") < at


def positions_as_hashes(positions: DataFrame) -> DataFrame:
    """Convert positions to the key-value layout: one hash per ``group_id``, with fields ``<topic>-<partition>``."""
    return positions.select(
        col("group_id").alias("hash_key"),
        concat_ws("-", *PARTITION_KEYS).alias("hash_field"),
        col("next_offset").alias("counter_value"),
    )


def positions_in_hashes(hashes: DataFrame, group_id: str) -> DataFrame:
    """Parse a consumer group's positions from the key-value layout. Topic names may contain hyphens."""
    return hashes.filter(col("hash_key") == group_id).select(
        regexp_replace("hash_field", r"-[0-9]+\z", "").alias("topic"),
        substring_index("hash_field", "-", -1).cast("bigint").alias("partition_id"),
        col("counter_value").cast("bigint").alias("next_offset"),
    )


def consumer_lag(commits: DataFrame, log: DataFrame) -> DataFrame:
    """Compute the partition end offset and consumer lag at the time of each distinct commit.

    The end offset is a running maximum over time. It is computed within each hour, over one row per
    timestamp, and then across hours, so that a hot partition is never sorted in a single task.
    """
    append_events = log.selectExpr(
        *PARTITION_KEYS, "append_time AS moment", "record_offset + 1 AS end_offset"
    )
    commit_events = commits.selectExpr(
        "group_id", *PARTITION_KEYS, "next_offset", "saved_at AS moment"
    )
    events = append_events.unionByName(
        commit_events, allowMissingColumns=True
    ).withColumn("hour_no", time_bucket_index("moment", HOUR))
    hour_keys = (*PARTITION_KEYS, "hour_no")
    max_end_offset = F.max("end_offset")

    prior_hours_window = (
        Window.partitionBy(*PARTITION_KEYS)
        .orderBy("hour_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_end_offsets = (
        events.groupBy(*hour_keys)
        .agg(max_end_offset.alias("end_offset"))
        .select(
            *hour_keys, max_end_offset.over(prior_hours_window).alias("end_before_hour")
        )
    )
    # Log records have a null group_id, so they sort before commits with the same timestamp.
    running_window = (
        Window.partitionBy(*hour_keys)
        .orderBy("moment", "group_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    in_hour_end_offsets = (
        events.groupBy(*hour_keys, "moment", "group_id", "next_offset")
        .agg(max_end_offset.alias("end_offset"))
        .withColumn("end_in_hour", max_end_offset.over(running_window))
        .filter(isnotnull("group_id"))
    )
    end_offset = greatest("end_before_hour", "end_in_hour")
    return in_hour_end_offsets.join(prior_end_offsets, list(hour_keys)).select(
        "group_id",
        *PARTITION_KEYS,
        "next_offset",
        col("moment").alias("saved_at"),
        end_offset.alias("end_offset"),
        greatest(end_offset - col("next_offset"), lit(0)).alias("offset_lag"),
    )


def offset_gaps(log: DataFrame, block_size: int = OFFSETS_PER_BLOCK) -> DataFrame:
    """Find ranges of missing offsets between stored records, with the append times before and after each gap."""
    return find_sequence_gaps(
        log, PARTITION_KEYS, "record_offset", block_size, carry=["append_time"]
    ).selectExpr(
        *PARTITION_KEYS,
        "record_offset_before + 1 AS first_missing",
        "record_offset_after - 1 AS last_missing",
        "record_offset_after - record_offset_before - 1 AS missing_count",
        "append_time_before AS time_before",
        "append_time_after AS time_after",
    )
