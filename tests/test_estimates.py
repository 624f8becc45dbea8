"""Check sketch estimates and the stratified audit sample against exact counts."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from airtally.operators.messages import NOTIFICATION, POSITION_KEYS
from airtally.operators.quality import audit_sample
from airtally.operators.sketches import (
    daily_order_summaries,
    distinct_orders,
    frequent_orders,
    latency_quantiles,
)
from airtally.periods import day_number
from airtally.plans import ingest, latency_analysis, order_analysis
from tests.builders import table
from tests.compare import assert_rows, collect_rows


@pytest.fixture(params=["sample", "rough"])
def tables(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(estimates_df, notifications_df):
    groups = defaultdict(list)
    for latency, code in collect_rows(
        notifications_df.filter("is_success"), "latency_ms", "province_code"
    ):
        groups["province", code].append(latency)
        groups["all", None].append(latency)
    rows = collect_rows(estimates_df)
    assert Counter(row[:3] for row in rows) == Counter(
        (*group, len(values)) for group, values in groups.items()
    )
    for level, code, n, *quantiles in rows:
        values = groups[level, code]
        assert values[0] <= quantiles[0] <= quantiles[1] <= quantiles[2] <= values[-1]
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert bisect_left(values, estimate) <= (q + 0.005) * n
            assert bisect_right(values, estimate) >= (q - 0.005) * n


def assert_frequent(estimates_df, order_ids, min_support):
    counts = Counter(order_ids)
    n = len(order_ids)
    estimates = dict(collect_rows(estimates_df))
    assert (
        estimates
        and {order for order, count in counts.items() if count >= min_support * n}
        <= estimates.keys()
    )
    for order, estimate in estimates.items():
        assert (
            counts[order] >= 0.9 * min_support * n
            and 0 <= counts[order] - estimate <= min_support / 10 * n
        )


def test_approx_distinct_orders_within_error_bounds(spark, tables):
    orders = defaultdict(list)
    facts_df = tables.archive_facts().filter("order_id IS NOT NULL")
    for day, code, order in collect_rows(facts_df, "day", "province_code", "order_id"):
        orders[day_number(day), code].append(order)
    rows = collect_rows(order_analysis.approx_distinct_orders(spark, tables.folder))
    assert len(rows) == len(orders)
    for day, code, message_count, *estimates in rows:
        assert message_count == len(orders[day_number(day), code])
        for window_days, estimate in zip((1, 7), estimates):
            exact = len(
                {
                    order
                    for lag in range(window_days)
                    for order in orders.get((day_number(day) - lag, code), [])
                }
            )
            assert abs(estimate - exact) <= max(0.03 * exact, 1)


def test_order_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    messages_df = spark.range(400_000).selectExpr(
        "string(20240101 + id DIV 200000) AS day",
        "'100' AS province_code",
        "string(id % 300000) AS order_id",
    )
    summaries_df = daily_order_summaries(messages_df)
    assert (
        max(len(sketch) for (sketch,) in collect_rows(summaries_df, "orders")) < 20_000
    )
    assert collect_rows(distinct_orders(summaries_df))[1][2:] == pytest.approx(
        (200_000, 200_000, 300_000), rel=0.03
    )


def test_approx_latency_quantiles_within_error_bounds(spark, tables):
    assert_quantiles(
        latency_analysis.approx_latency_quantiles(spark, tables.folder),
        tables.all_facts(NOTIFICATION),
    )


def test_quantile_sketches_stay_accurate_after_merging(spark):
    notifications_df = spark.range(0, 200_000, numPartitions=70).selectExpr(
        "true AS is_success",
        "if(id % 3 = 0, NULL, '100') AS province_code",
        "id * id - 1000000 AS latency_ms",
    )
    assert_quantiles(latency_quantiles(notifications_df), notifications_df)
    assert_rows(latency_quantiles(notifications_df.filter("latency_ms IS NULL")), [])


def test_approx_frequent_orders_within_error_bounds(spark, tables):
    order_ids = [
        order
        for (order,) in collect_rows(tables.log_facts(), "order_id")
        if order is not None
    ]
    assert_frequent(
        order_analysis.approx_frequent_orders(spark, tables.folder), order_ids, 0.002
    )


def test_finds_frequent_orders_with_low_per_batch_counts(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    order_ids = (
        [""] * 100
        + ["just below"] * 89
        + ["hot"] * 1600
        + [f"o{n // 3}" for n in range(3211)]
    )
    random.Random(3).shuffle(order_ids)
    assert_frequent(
        frequent_orders(table(spark, "order_id string", zip(order_ids)), share=0.02),
        order_ids,
        0.02,
    )


def test_audit_sample_selects_up_to_ten_source_records_per_stratum(spark, tables):
    sample_df = ingest.audit_sample(spark, tables.folder)
    records = set(collect_rows(tables.log_facts(NOTIFICATION), *sample_df.columns[:8]))
    sizes = Counter(record[3:6] for record in records)
    rows = collect_rows(sample_df)
    assert Counter(row[3:6] for row in rows) == {
        stratum: min(size, 10) for stratum, size in sizes.items()
    }
    assert len({row[:8] for row in rows} & records) == len(rows)
    assert all(
        row[8:] == (sizes[row[3:6]], sizes[row[3:6]] / min(sizes[row[3:6]], 10))
        for row in rows
    )


def test_audit_sample_is_uniform_and_deterministic_per_seed(spark):
    notifications_df = spark.range(20_000).selectExpr(
        *(
            "'t' AS topic",
            "0L AS partition_id",
            "id AS record_offset",
            "string(id DIV 50) AS day",
        ),
        *(
            "'100' AS province_code",
            "true AS is_success",
            "'o' AS order_id",
            "1 AS fee",
        ),
    )
    sampled_rows = collect_rows(audit_sample(notifications_df), *POSITION_KEYS)
    assert sampled_rows == collect_rows(
        audit_sample(notifications_df.repartition(5)), *POSITION_KEYS
    )
    assert sampled_rows != collect_rows(
        audit_sample(notifications_df, seed=1), *POSITION_KEYS
    )
    # Each of the 50 positions within a stratum has an expected count of 80, with a standard deviation of 8.
    position_counts = Counter(offset % 50 for *_, offset in sampled_rows)
    assert all(48 <= position_counts[position] <= 112 for position in range(50))


def test_order_ids_differing_only_after_nul_byte_are_not_merged(spark):
    assert frequent_orders(
        table(spark, "order_id string", [(f"a\0{n}",) for n in range(4000)])
    ).isEmpty()
