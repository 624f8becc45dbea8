"""Bounded-size sketches that approximate metrics whose exact computation would shuffle every message."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from airtally.functions.times import format_epoch_day, epoch_day
from airtally.operators.orders import filter_has_order_id
from airtally.workspace import materialize

# 2^14 registers: at most about 8 kB per sketch and a standard error of 0.8%.
DISTINCT_PRECISION_BITS = 14
# KLL sketch size parameter, giving a rank error of about 0.15%.
QUANTILE_SKETCH_SIZE = 2000
# Per-partition sketches are merged in this many groups first, so no single task has to merge them all.
MERGE_GROUPS = 64


def daily_order_summaries(facts: DataFrame) -> DataFrame:
    """Count messages with an order ID and build a HyperLogLog sketch of the IDs, per day and province code."""
    # Hash the IDs first: the sketch would skip the empty string, which is a valid order ID.
    order_sketch = hll_sketch_agg(xxhash64("order_id"), DISTINCT_PRECISION_BITS).alias(
        "orders"
    )
    return (
        filter_has_order_id(facts)
        .groupBy("day", "province_code")
        .agg(count("*").alias("message_count"), order_sketch)
    )


def distinct_orders(summaries: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct order counts from ``daily_order_summaries``."""
    is_current_day = col("age") == 0
    return (
        summaries.withColumn("age", explode(lit(list(range(7)))))
        .groupBy((epoch_day("day") + col("age")).alias("day_no"), "province_code")
        .agg(
            F.max(when(is_current_day, col("message_count"))).alias("message_count"),
            F.max(when(is_current_day, hll_sketch_estimate("orders"))).alias(
                "day_orders"
            ),
            hll_sketch_estimate(hll_union_agg("orders")).alias("week_orders"),
        )
        .where(isnotnull("message_count"))
        .select(
            format_epoch_day(col("day_no")).alias("day"),
            "province_code",
            "message_count",
            "day_orders",
            "week_orders",
        )
    )


def latency_quantiles(
    notifications: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate latency quantiles of successes, per province code and overall, using mergeable KLL sketches."""
    sketch = kll_sketch_agg_bigint("latency_ms", QUANTILE_SKETCH_SIZE)
    merge_aggs = (
        F.sum("success_count").alias("success_count"),
        kll_merge_agg_bigint("sketch").alias("sketch"),
    )
    sketches = (
        notifications.where("is_success")
        .withColumn("merge_group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("province_code", "merge_group")
        .agg(count("*").alias("success_count"), sketch.alias("sketch"))
        .rollup("province_code")
        .agg(*merge_aggs, grouping("province_code").alias("is_network"))
    )
    return sketches.select(
        expr("if(is_network = 1, 'all', 'province') AS level"),
        "province_code",
        "success_count",
        *(
            kll_sketch_get_quantile_bigint("sketch", lit(p / 100)).alias(f"p{p}_ms")
            for p in percentiles
        ),
    )


def frequent_orders(facts: DataFrame, share: float = 0.002) -> DataFrame:
    """Find heavy hitters: every order ID in at least ``share`` of messages, and none below 90% of that threshold.

    Each partition builds a Misra-Gries summary, and the summaries are summed. Counts are never
    overestimated, and are underestimated by at most ``share / 10`` times the number of messages.
    """
    epsilon = share / 10
    max_counters = math.ceil(1 / epsilon)

    # Count with Arrow because pandas treats strings as ending at the first NUL character.
    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        order_ids = pa.array([], pa.string())
        counts = np.empty(0, np.int64)
        row_count = 0
        for batch in batches:
            row_count += len(batch)
            encoded = pa.concat_arrays(
                [order_ids, batch["order_id"].cast(pa.string())]
            ).dictionary_encode()
            batch_counts = np.bincount(
                encoded.indices[len(order_ids) :], minlength=len(encoded.dictionary)
            )
            order_ids = encoded.dictionary
            counts = batch_counts + np.pad(counts, (0, len(batch_counts) - len(counts)))
            if len(counts) > max_counters:
                counts -= np.partition(counts, -max_counters - 1)[-max_counters - 1]
                order_ids = order_ids.filter(counts > 0)
                counts = counts[counts > 0]
        order_ids = pa.concat_arrays([order_ids, pa.nulls(1, pa.string())])
        yield pa.record_batch(
            {"order_id": order_ids, "messages": np.append(counts, row_count)}
        )

    summaries = (
        filter_has_order_id(facts)
        .select("order_id")
        .mapInArrow(summarize_partition, "order_id string, messages bigint")
    )
    # The sentinel row with a null order ID holds the total message count.
    merged_counts = summaries.groupBy("order_id").agg(
        F.sum("messages").alias("estimated_count")
    )
    estimates = materialize(merged_counts, "order-counts")
    total_messages = (
        estimates.where(isnull("order_id")).select("estimated_count").scalar()
    )
    return filter_has_order_id(estimates).where(
        col("estimated_count") >= total_messages * (share - epsilon)
    )
