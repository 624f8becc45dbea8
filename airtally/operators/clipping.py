"""Compute each province's baseline latency by sigma clipping until no outliers remain.

Clipping takes dozens of iterations, too many to scan the data for each. The retained values always form
one interval, so the iterations run on a histogram instead: a bounded number of narrow bins per province,
each with its exact count, sum and sum of squares. The result is exact as long as every clipping bound
falls between bins. Bins that straddle a bound are split and the histogram is rebuilt.
"""

from bisect import bisect_left, bisect_right
from fractions import Fraction
from itertools import accumulate
from math import isqrt, sqrt

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, greatest, lit

from airtally.operators.latency import latency_histogram
from airtally.workspace import materialize

# Initial bins group latencies that share this many leading bits; each split adds this many more.
PRECISION_BITS = 12
# A split slightly shifts later clipping bounds, so also split this many bins on each side.
_NEIGHBOURS = 2

_OUTCOME_SCHEMA = (
    "province_code string, success_count bigint, kept_count bigint, mean_ms double, stddev_ms double, "
    "min_ms bigint, max_ms bigint, cells_to_split array<bigint>"
)


def latency_clipped_baseline(
    notifications: DataFrame,
    num_stddevs: float = 3,
    precision_bits: int = PRECISION_BITS,
) -> DataFrame:
    """Summarise successful latencies per province code after iterative clipping at ``num_stddevs`` from the mean."""
    if num_stddevs < 1:
        raise ValueError("Clipping at less than one deviation can drop every latency.")

    def clip_province(bins: pd.DataFrame) -> pd.DataFrame:
        return _sigma_clip(bins, Fraction(str(num_stddevs)))

    histogram = latency_histogram(notifications, "province_code")
    bit_length = expr("length(bin(if(latency_ms < 0, ~latency_ms, latency_ms)))")
    latencies = histogram.withColumn(
        "loose_bits", greatest(bit_length - precision_bits, lit(0))
    )
    bin_start = expr("shiftleft(shiftright(latency_ms, loose_bits), loose_bits)")
    refined_shift = expr(
        f"if(split IS NULL, loose_bits, greatest(loose_bits - {precision_bits}, 0))"
    )
    while True:
        latencies = materialize(latencies.withColumn("start", bin_start), "latencies")
        clipped = (
            _build_histogram(latencies)
            .groupBy("province_code")
            .applyInPandas(clip_province, _OUTCOME_SCHEMA)
        )
        baseline = materialize(clipped, "clipped")
        bins_to_split = baseline.select(
            col("province_code").alias("code"), explode("cells_to_split").alias("split")
        )
        if bins_to_split.isEmpty():
            return baseline.drop("cells_to_split")
        joined = latencies.join(
            bins_to_split, expr("province_code <=> code AND start = split"), "left"
        )
        latencies = joined.select(*histogram.columns, refined_shift.alias("loose_bits"))


def _build_histogram(latencies: DataFrame) -> DataFrame:
    """Aggregate latencies per bin. Sums are relative to the bin start to avoid decimal overflow when squaring."""
    bin_offset = expr("cast(latency_ms - start AS decimal(18,0))")
    return latencies.groupBy("province_code", "start").agg(
        F.sum("orders").alias("orders"),
        F.sum(bin_offset * col("orders")).alias("linear"),
        F.sum(bin_offset * bin_offset * col("orders")).alias("square"),
        F.min("latency_ms").alias("least"),
        F.max("latency_ms").alias("greatest"),
    )


def _sigma_clip(bins: pd.DataFrame, num_stddevs: Fraction) -> pd.DataFrame:
    """Sigma-clip one province's bins, using integer arithmetic so latencies exactly on a bound are retained."""
    bins = bins.sort_values("start")
    bin_starts = bins.start.tolist()
    bin_mins = bins.least.tolist()
    bin_maxes = bins.greatest.tolist()
    shifted_moments = zip(
        bin_starts, bins.orders.tolist(), map(int, bins.linear), map(int, bins.square)
    )
    moments = [
        (n, start * n + sum_x, start * start * n + 2 * start * sum_x + sum_sq)
        for start, n, sum_x, sum_sq in shifted_moments
    ]
    prefix_sums = [list(accumulate(column, initial=0)) for column in zip(*moments)]

    start_idx, end_idx, bins_to_split = 0, len(bin_starts), set()
    while True:
        n, sum_x, sum_sq = (sums[end_idx] - sums[start_idx] for sums in prefix_sums)
        scaled_variance = n * sum_sq - sum_x * sum_x
        scaled_margin = isqrt(int(num_stddevs * num_stddevs * scaled_variance))
        lower = -((scaled_margin - sum_x) // n)
        upper = (sum_x + scaled_margin) // n
        inlier_range = bisect_left(bin_maxes, lower, start_idx, end_idx), bisect_right(
            bin_mins, upper, start_idx, end_idx
        )
        for edge_idx in (inlier_range[0], inlier_range[1] - 1):
            if bin_mins[edge_idx] < lower or bin_maxes[edge_idx] > upper:
                bins_to_split.update(
                    bin_starts[
                        max(edge_idx - _NEIGHBOURS, 0) : edge_idx + _NEIGHBOURS + 1
                    ]
                )
        if inlier_range == (start_idx, end_idx):
            break
        start_idx, end_idx = inlier_range
    stats = (
        prefix_sums[0][-1],
        n,
        sum_x / n,
        sqrt(scaled_variance) / n,
        bin_mins[start_idx],
        bin_maxes[end_idx - 1],
    )
    return pd.DataFrame([(bins.province_code.iloc[0], *stats, sorted(bins_to_split))])
