"""Find spikes in failures and rank the combinations of attributes that explain each.

A spike is a run of hours in which the network, or one province, has far more failures than usual
for that time of day. A candidate explanation fixes a subset of province, service, result code and
fee. Its score is the log likelihood ratio of "just these failures rose" against "nothing changed",
the expectation-based Poisson scan statistic (Neill et al., KDD 2005). It rewards both explaining
much of the spike's excess failures (``coverage``) and being far above the baseline (``lift``).
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    explode,
    expr,
    floor,
    isnotnull,
    isnull,
    lit,
    when,
    xxhash64,
)

from airtally.functions.times import HOUR, epoch_minute, time_bucket_start
from airtally.operators.provinces import with_province
from airtally.operators.runs import consecutive_run_id
from airtally.operators.skew import top_n_per_key
from airtally.workspace import materialize

ATTRIBUTES = ("province", "service_name", "result_code", "fee")
# No province name contains a space, so this scope can't collide with one.
NETWORK_SCOPE = "all provinces"
# Prior weight, in messages, of a broader failure rate when estimating a narrower one.
PRIOR_MESSAGES = 50
# Complexity penalty: each additional attribute must raise the score by this much to improve the ranking.
GAIN_PER_ATTRIBUTE = 1


def explain_failure_spikes(
    facts: DataFrame,
    provinces: DataFrame,
    min_z_score: float = 5,
    min_lift: float = 2,
    top_n: int = 5,
) -> DataFrame:
    """Return the ``top_n`` explanations of each spike. Attributes that an explanation does not constrain are null.

    A spike needs at least one hour that is ``min_z_score`` standard deviations above the expected failures.
    It spans the consecutive hours that reach half that z-score and ``min_lift`` times the expected failures.
    """
    message_counts = materialize(
        _aggregate_message_counts(facts, provinces), "failure-cells"
    )
    scoped = message_counts.withColumn(
        "scope", explode(array("province", lit(NETWORK_SCOPE)))
    )
    spike_hours = materialize(
        _detect_spike_hours(scoped, min_z_score, min_lift), "spike-hours"
    )
    failures = scoped.filter(isnotnull("result_code")).join(
        spike_hours, ["scope", "hour_no"], "left"
    )
    candidates = _find_candidate_causes(failures)

    spike_keys = ("scope", "start_time")
    rank_order = [
        (col("score") - GAIN_PER_ATTRIBUTE * col("attribute_count")).desc(),
        *ATTRIBUTES,
    ]
    # Deduplicate candidates that select exactly the same failures, keeping the highest ranked.
    deduplicated = top_n_per_key(candidates, [*spike_keys, "selection"], rank_order, 1)
    return top_n_per_key(deduplicated, spike_keys, rank_order, top_n).select(
        *spike_keys,
        "end_time",
        "spike_fail_count",
        "spike_expected_count",
        "rank",
        *ATTRIBUTES,
        "fail_count",
        "expected_count",
        "coverage",
        "lift",
        "score",
    )


def _aggregate_message_counts(facts: DataFrame, provinces: DataFrame) -> DataFrame:
    """Count messages per hour and province. Only failures are further grouped by the remaining attributes."""
    failed = ~col("is_success")
    counts_by_code = facts.groupBy(
        floor(epoch_minute("request_id") / 60).alias("hour_no"),
        "province_code",
        when(failed, col("service_name")).alias("service_name"),
        when(failed, col("bussiness_rst")).alias("result_code"),
        when(failed, col("fee")).alias("fee"),
    ).count()
    return (
        with_province(counts_by_code, provinces)
        .groupBy("hour_no", *ATTRIBUTES)
        .agg(F.sum("count").alias("messages"))
    )


def _detect_spike_hours(
    scoped: DataFrame, min_z_score: float, min_lift: float
) -> DataFrame:
    hourly_counts = scoped.groupBy("scope", "hour_no").agg(
        F.sum("messages").alias("messages"),
        expr("sum(if(result_code IS NULL, 0, messages)) AS failures"),
    )
    network_rate = (
        hourly_counts.filter(col("scope") == NETWORK_SCOPE)
        .agg(expr("sum(failures) / sum(messages)"))
        .scalar()
    )
    anomalous_hours = (
        hourly_counts.withColumn("rate", network_rate)
        .withColumn("rate", _leave_one_out_failure_rate(Window.partitionBy("scope")))
        .withColumn(
            "rate",
            _leave_one_out_failure_rate(
                Window.partitionBy("scope", expr("pmod(hour_no, 24)"))
            ),
        )
        .withColumn("expected", expr("messages * rate"))
        .withColumn("surplus", expr("failures - expected"))
        .withColumn("z_score", expr("surplus / sqrt(expected + 1)"))
        .filter(
            (col("z_score") >= min_z_score / 2)
            & (col("failures") >= min_lift * col("expected"))
        )
    )
    # One incident shows up at both levels. Attribute it to the network unless one province has most of the excess.
    hour_window = Window.partitionBy("hour_no")
    is_network = col("scope") == NETWORK_SCOPE
    network_surplus = F.max(when(is_network, col("surplus")).otherwise(0)).over(
        hour_window
    )
    province_surplus = F.max(when(~is_network, col("surplus")).otherwise(0)).over(
        hour_window
    )
    spike_window = Window.partitionBy("scope", "run")
    return (
        anomalous_hours.withColumn(
            "is_widespread", network_surplus > 2 * province_surplus
        )
        .filter(col("is_widespread") == is_network)
        .withColumn("run", consecutive_run_id(["scope"], "hour_no"))
        .withColumn("peak", F.max("z_score").over(spike_window))
        .filter(col("peak") >= min_z_score)
        .select(
            "scope",
            "hour_no",
            time_bucket_start(F.min("hour_no").over(spike_window), HOUR).alias(
                "start_time"
            ),
            time_bucket_start(F.max("hour_no").over(spike_window) + 1, HOUR).alias(
                "end_time"
            ),
            F.sum("failures").over(spike_window).alias("spike_fail_count"),
            F.sum("expected").over(spike_window).alias("spike_expected_count"),
        )
    )


def _leave_one_out_failure_rate(window: WindowSpec) -> Column:
    """Return the failure rate of the window's other hours, shrunk towards the broader ``rate`` when traffic is low."""
    failures, messages = (
        F.sum(name).over(window) - col(name) for name in ("failures", "messages")
    )
    return (failures + PRIOR_MESSAGES * col("rate")) / (messages + PRIOR_MESSAGES)


def _find_candidate_causes(failures: DataFrame) -> DataFrame:
    """Score attribute combinations with excess failures in a spike. A scope's non-spike hours give the baseline mix."""
    is_baseline = isnull("start_time")
    baseline_totals = (
        failures.filter(is_baseline)
        .groupBy("scope")
        .agg(F.sum("messages").alias("calm_total"))
    )
    baseline_count = F.max(when(is_baseline, col("fail_count"))).over(
        Window.partitionBy("scope", *ATTRIBUTES)
    )
    attribute_count_sql = " + ".join(f"int({name} IS NOT NULL)" for name in ATTRIBUTES)
    return (
        _count_failures_by_combination(failures)
        .withColumns(
            {"calm_count": baseline_count, "attribute_count": expr(attribute_count_sql)}
        )
        .join(baseline_totals, "scope", "left")
        .fillna(0, ["calm_count", "calm_total"])
        .withColumn(
            "expected_count",
            expr("spike_expected_count * (calm_count + 0.5) / (calm_total + 1)"),
        )
        .withColumn("surplus", expr("fail_count - expected_count"))
        .filter("surplus > 0")
        .withColumn(
            "coverage",
            expr("least(surplus / (spike_fail_count - spike_expected_count), 1)"),
        )
        .withColumn("lift", expr("fail_count / expected_count"))
        .withColumn("score", expr("fail_count * ln(lift) - surplus"))
    )


def _count_failures_by_combination(failures: DataFrame) -> DataFrame:
    """Count failures per spike or baseline period and attribute combination.

    ``selection`` is a fingerprint of the failures that the combination matches.
    """
    period_cols = [
        "scope",
        "start_time",
        "end_time",
        "spike_fail_count",
        "spike_expected_count",
    ]
    sizes = range(1, len(ATTRIBUTES) + 1)
    grouping_sets = [
        [*period_cols, *subset]
        for size in sizes
        for subset in combinations(ATTRIBUTES, size)
    ]
    return (
        failures.groupBy(*period_cols, *ATTRIBUTES)
        .agg(F.sum("messages").alias("failures"))
        .withColumn("fingerprint", xxhash64(*ATTRIBUTES))
        .groupingSets(grouping_sets, *period_cols, *ATTRIBUTES)
        .agg(
            F.sum("failures").alias("fail_count"),
            bit_xor("fingerprint").alias("selection"),
        )
        .filter((col("scope") == NETWORK_SCOPE) | isnotnull("province"))
    )
