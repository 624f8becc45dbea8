"""Additive measures used by all reports, and province rankings based on them."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    posexplode,
    row_number,
    sort_array,
    struct,
)

from airtally.functions.money import total

MINUTE_KEYS = ("service_name", "province_code", "day", "hour", "minute")


def measure_sums(df: DataFrame) -> tuple[Column, ...]:
    """Return aggregate expressions that sum the measures of either facts or pre-aggregated totals."""
    columns = df.columns
    return _build_sum_aggregates(
        "order_count" in columns, "amount" in columns, "latency_ms" in columns
    )


@cache
def _build_sum_aggregates(
    of_totals: bool, has_amount: bool, has_latency: bool
) -> tuple[Column, ...]:
    if of_totals:
        order_count = F.sum("order_count")
        success_count = F.sum("success_count")
    else:
        order_count = count("*")
        success_count = count_if("is_success")
    aggregates = [
        order_count.alias("order_count"),
        success_count.alias("success_count"),
        (order_count - success_count).alias("fail_count"),
    ]
    if has_amount:
        aggregates.append(total("amount").alias("amount"))
    if has_latency:
        aggregates.append(F.sum("latency_ms").alias("latency_ms"))
    return tuple(aggregates)


def totals(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Aggregate order, success and failure counts, amount and latency per key, from facts or finer-grained totals."""
    return df.groupBy(*keys).agg(*measure_sums(df))


def minute_totals(facts: DataFrame) -> DataFrame:
    """Pre-aggregate facts to minute grain, the finest that any report needs.

    The row count scales with the minutes and provinces covered, not with traffic. A job with several
    reports computes these totals in one pass and passes them to each report instead of the facts.
    """
    return totals(facts, *MINUTE_KEYS)


def rank_provinces(
    df: DataFrame, measure: str, partition_cols: Sequence[str]
) -> DataFrame:
    """Add ``rank`` within each group by descending measure, breaking ties by ascending province code (nulls first)."""
    rank_window = Window.partitionBy(*partition_cols).orderBy(
        desc(measure), "province_code"
    )
    return df.withColumn("rank", row_number().over(rank_window))


def top_n_provinces(
    df: DataFrame, measure: str, n: int, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` rows per group in ``rank_provinces`` order. Each task shuffles only its local top rows."""
    if partition_cols:
        return rank_provinces(df, measure, partition_cols).filter(col("rank") <= n)
    sortable_row = struct(
        (-col(measure)).alias("negated"), "province_code", struct("*").alias("row")
    )
    top_rows = (
        df.orderBy(desc(measure), "province_code")
        .limit(n)
        .agg(collect_list(sortable_row).alias("all"))
    )
    return top_rows.select(posexplode(sort_array("all"))).selectExpr(
        "col.row.*", "pos + 1 AS rank"
    )
