"""Skew-tolerant operators that preserve parallelism when a hot key holds a large share of the rows."""

from collections.abc import Mapping, Sequence
from itertools import accumulate
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    floor,
    lag,
    lit,
    max_by,
    min_by,
    octet_length,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    try_element_at,
    xxhash64,
)

# Number of hash buckets used to detect hot keys without shuffling the keys themselves.
KEY_BUCKETS = 4096
# Hot buckets are split into salt buckets targeting this share of all rows, or MIN_PIECE_ROWS if that is larger.
SALT_BUCKET_SHARE = 1 / 1024
MIN_PIECE_ROWS = 20_000
# Use more partitions than spark.sql.shuffle.partitions if each would otherwise exceed this row count.
MAX_TASK_ROWS = 1_000_000
_TRACKED_VALUES = 32
# Broadcast threshold for lookup tables, in uncompressed bytes.
BROADCAST_LIMIT_SETTING = "spark.airtally.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 << 20
_ROW_OVERHEAD_BYTES = 32


def lookup_join(
    rows: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` with unique keys (inner, left, semi or anti), salting hot keys.

    Adaptive query execution detects skew by compressed size, so it misses heavily duplicated rows.
    This counts rows in a separate pass instead, so ``rows`` should be cheap to read twice.
    """
    bucket = pmod(xxhash64(*join_keys), lit(KEY_BUCKETS))
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    rows_per_salt = max(sum(bucket_sizes.values()) * SALT_BUCKET_SHARE, MIN_PIECE_ROWS)
    salt_counts = {
        bucket_id: ceil(size / rows_per_salt)
        for bucket_id, size in bucket_sizes.items()
        if size > rows_per_salt
    }
    if not salt_counts:
        return rows.join(lookup, list(join_keys), how)

    map_entries = ", ".join(
        f"{bucket_id}L, {count}L" for bucket_id, count in salt_counts.items()
    )
    num_salts = coalesce(try_element_at(expr(f"map({map_entries})"), bucket), lit(1))
    # The partition ID spreads exact duplicates and, unlike a random salt, is stable across task retries.
    salted_rows = rows.withColumn(
        "salt", pmod(xxhash64(spark_partition_id(), *rows.columns), num_salts)
    )
    replicated_lookup = lookup.withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_rows.join(replicated_lookup, [*join_keys, "salt"], how).drop("salt")


def size_aware_join(
    rows: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast-join a materialized lookup if it is small enough; otherwise fall back to ``lookup_join``.

    The lookup is measured in a separate pass because compressed file size does not bound its uncompressed size.
    """
    broadcast_threshold = int(
        rows.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_BYTES)
        )
    )
    lookup_bytes = (
        lookup.agg(
            F.sum(octet_length(to_json(struct("*"))) + _ROW_OVERHEAD_BYTES)
        ).first()[0]
        or 0
    )
    return (
        rows.join(broadcast(lookup), list(join_keys), how)
        if lookup_bytes <= broadcast_threshold
        else lookup_join(rows, lookup, join_keys, how)
    )


def deal_in_order(
    rows: DataFrame, key: str, key_counts: Mapping[str, int], colocate_by: Sequence[str]
) -> DataFrame:
    """Range-partition rows by ``key`` into balanced partitions and add the partition ID as ``task``.

    Small keys share a partition. A large key spans several, but its rows with equal ``colocate_by``
    values stay co-located. Supplying row counts in ``key_counts`` avoids the sampling pass in which
    ``repartitionByRange`` would recompute the input. The counts are broadcast, so the key must have
    low cardinality, such as a day. Keys missing from ``key_counts`` are spread over all partitions.
    """
    spark = rows.sparkSession
    total_rows = max(sum(key_counts.values()), 1)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(
        min(shuffle_partitions, ceil(total_rows / MIN_PIECE_ROWS)),
        ceil(total_rows / MAX_TASK_ROWS),
    )

    sorted_keys = sorted(key_counts)
    counts = [key_counts[value] for value in sorted_keys]
    range_table = pa.table(
        {
            key: sorted_keys,
            "key_rows": counts,
            "key_start": [0, *accumulate(counts)][:-1],
        }
    )
    key_ranges = spark.createDataFrame(
        range_table, f"{key} string, key_rows bigint, key_start bigint"
    )
    rows_with_ranges = rows.join(broadcast(key_ranges), key, "left").fillna(
        {"key_rows": total_rows, "key_start": 0}
    )
    row_offset = col("key_start") + pmod(xxhash64(*colocate_by), col("key_rows"))
    partition_id = floor(row_offset * num_partitions / total_rows).cast("int")
    return rows_with_ranges.select(
        *rows.columns, partition_id.alias("task")
    ).repartitionById(num_partitions, "task")


def approx_hot_keys(expression: str) -> Column:
    """Return a fixed-memory aggregate that lists values with more than about ``MIN_PIECE_ROWS`` rows.

    Intended for execution planning; it may miss a value that accounts for less than an eighth of the group.
    """
    top_k = expr(f"approx_top_k({expression}, {_TRACKED_VALUES}, {_TRACKED_VALUES})")
    return F.filter(top_k, lambda entry: entry["count"] > MIN_PIECE_ROWS)["item"]


def find_sequence_gaps(
    rows: DataFrame,
    keys: Sequence[str],
    sequence_col: str,
    block_size: int,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Find adjacent rows within each key whose integer ``sequence_col`` values differ by more than 1.

    Returns the keys plus ``<column>_before`` and ``<column>_after`` for ``sequence_col`` and each ``carry``
    column. Sequence values must be unique within a key. Rows are sorted in blocks of ``block_size``
    sequence values, and only the block boundaries are shuffled to a single task per key.
    """
    columns = [sequence_col, *carry]
    blocks = rows.select(
        *keys, *columns, expr(f"{sequence_col} DIV {block_size}").alias("block")
    )

    block_window = Window.partitionBy(*keys, "block").orderBy(sequence_col)
    within_block_pairs = blocks.select(
        *keys,
        *(lag(name).over(block_window).alias(f"{name}_before") for name in columns),
        *(col(name).alias(f"{name}_after") for name in columns),
    )

    block_bounds = blocks.groupBy(*keys, "block").agg(
        *(min_by(name, sequence_col).alias(f"{name}_first") for name in columns),
        *(max_by(name, sequence_col).alias(f"{name}_last") for name in columns),
    )
    key_window = Window.partitionBy(*keys).orderBy("block")
    cross_block_pairs = block_bounds.select(
        *keys,
        *(
            lag(f"{name}_last").over(key_window).alias(f"{name}_before")
            for name in columns
        ),
        *(col(f"{name}_first").alias(f"{name}_after") for name in columns),
    )
    return within_block_pairs.unionByName(cross_block_pairs).filter(
        f"{sequence_col}_after > {sequence_col}_before + 1"
    )


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str | Column], places: int
) -> DataFrame:
    """Return the first ``places`` rows per key in the given order, with their ``rank``.

    Spark optimizes this pattern with a window group limit, so each task shuffles only its local top rows per key.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", rank).filter(col("rank") <= places)
