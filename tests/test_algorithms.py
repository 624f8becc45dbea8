"""Check operators against brute force, using settings that force multiple blocks, chunks or passes."""

import random
from collections import defaultdict
from datetime import timedelta
from fractions import Fraction
from math import ceil, sqrt

import pytest

from airtally.operators.bursts import detect_failure_bursts, bucket_failures
from airtally.operators.clipping import latency_clipped_baseline
from airtally.operators.components import connected_components
from airtally.operators.failures import failure_drift_alarms
from airtally.operators.latency import latency_percentiles, peak_orders_in_flight
from airtally.operators.matching import with_matching_notification
from airtally.operators.skew import find_sequence_gaps
from tests.builders import at, facts, notification, request, table
from tests.compare import assert_rows, collect_rows

ARROW_BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.fixture
def chance():
    return random.Random(11)


@pytest.fixture
def latencies(chance):
    return {
        "tail": [int(chance.lognormvariate(8, 1.5)) for _ in range(1500)]
        + [-(10**11), 7 * 10**13],
        "signed": [int(chance.gauss(0, 1) ** 3 * 900) for _ in range(700)],
        "at the limit": [100] * 9 + [101],
        "beyond it": [100] * 10 + [101],
        None: [5],
    }


def make_latency_facts(spark, latencies):
    return facts(
        spark,
        [
            notification(latency=ms, province_code=code)
            for code in latencies
            for ms in latencies[code]
        ],
    )


@pytest.mark.parametrize("block_size", [1, 7, 10_000])
def test_sequence_gaps_match_brute_force(spark, chance, block_size):
    positions = {
        key: sorted(chance.sample(range(-60, 60), size))
        for key, size in (("a", 90), ("b", 6), (None, 1))
    }
    df = table(
        spark,
        "key string, n bigint, twice bigint",
        [(key, n, 2 * n) for key in positions for n in positions[key]],
    )
    expected = [
        (key, a, 2 * a, b, 2 * b)
        for key, ns in positions.items()
        for a, b in zip(ns, ns[1:])
        if b > a + 1
    ]
    assert_rows(
        find_sequence_gaps(df, ["key"], "n", block_size, carry=["twice"]), expected
    )


def test_latency_percentiles_match_brute_force(spark, latencies):
    def compute_percentiles(ms):
        return [
            sorted(ms)[ceil(Fraction(percent * len(ms), 100)) - 1]
            for percent in (1, 90, 99)
        ]

    expected = [
        ("20240101", code, len(ms), min(ms), *compute_percentiles(ms), max(ms))
        for code, ms in latencies.items()
    ]
    assert_rows(
        latency_percentiles(make_latency_facts(spark, latencies), (1, 90, 99)), expected
    )


@pytest.mark.parametrize(("deviations", "precision_bits"), [(3, 12), (3, 3), (2.5, 6)])
def test_sigma_clipping_is_exact_regardless_of_initial_precision(
    spark, latencies, deviations, precision_bits
):
    def sigma_clip(values):
        mean = Fraction(sum(values), len(values))
        variance = sum((ms - mean) ** 2 for ms in values) / len(values)
        inliers = [
            ms
            for ms in values
            if (ms - mean) ** 2 <= Fraction(deviations) ** 2 * variance
        ]
        return (
            sigma_clip(inliers)
            if inliers != values
            else (len(values), float(mean), sqrt(variance), min(values), max(values))
        )

    baseline_df = latency_clipped_baseline(
        make_latency_facts(spark, latencies), deviations, precision_bits
    )
    assert_rows(
        baseline_df,
        [(code, len(ms), *sigma_clip(ms)) for code, ms in latencies.items()],
    )


def test_connected_components_handles_long_chains_and_stars_in_small_batches(
    spark, chance, settings
):
    settings({ARROW_BATCH_SIZE_SETTING: "40"})
    chain, star, ring = (
        [f"{prefix}{n:04}" for n in range(size)]
        for prefix, size in (("c", 800), ("s", 300), ("r", 50))
    )
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[-1]) for leaf in star),
        *zip(ring, ring[1:] + ring[:1]),
        ("", "é"),
        ("x", "x"),
    ]
    chance.shuffle(edges)
    components = defaultdict(list)
    components_df = connected_components(
        table(spark, "a string, b string", edges), edges_per_task=40
    )
    for node, component in collect_rows(components_df, "node", "component"):
        components[component].append(node)
    assert sorted(components.values()) == [["", "é"], chain, ring, star]


@pytest.mark.parametrize("edges_per_task", [10, 100])
def test_connected_components_columns_are_independent_of_pass_count(
    spark, settings, edges_per_task
):
    settings({ARROW_BATCH_SIZE_SETTING: "10"})
    chain_df = spark.range(30).selectExpr("id", "id + 1")
    assert connected_components(chain_df, edges_per_task).columns == [
        "node",
        "component",
    ]


def test_drift_scores_accumulate_per_province_across_arrow_batches(
    spark, chance, settings
):
    settings({ARROW_BATCH_SIZE_SETTING: "3"})
    messages, expected = [], []
    for code in (None, "", "100"):
        previous_score = 0
        for hour in sorted(chance.sample(range(60), 25)):
            failures, successes, sent_at = (
                chance.randrange(3),
                chance.randrange(1, 4),
                at(hours=hour),
            )
            messages += [
                request(sent_at, n < successes, province_code=code)
                for n in range(failures + successes)
            ]
            score = max(0, previous_score + 4 * failures - failures - successes)
            expected.append(
                (
                    code,
                    f"{sent_at:%Y%m%d}",
                    f"{sent_at:%H}",
                    failures + successes,
                    failures,
                    score,
                    score >= 7,
                )
            )
            previous_score = 0 if score >= 7 else score
    assert_rows(
        failure_drift_alarms(facts(spark, messages), failure_weight=4, alarm_level=7),
        expected,
    )


def test_peak_orders_in_flight_matches_brute_force(spark, chance):
    intervals = [
        (chance.randrange(0, 300, 10), chance.choice([-10, 0, 10, 20, 200, 10**6]))
        for _ in range(150)
    ]
    messages = [
        notification(at(minutes=start), latency=duration * 60_000)
        for start, duration in intervals
    ]
    expected = []
    for hour in range(5):
        starts = sorted(
            start
            for start, duration in intervals
            if duration > 0 and start // 60 == hour
        )
        concurrency = [
            sum(start <= minute < start + duration for start, duration in intervals)
            for minute in starts
        ]
        peak_time = at(minutes=starts[concurrency.index(max(concurrency))])
        expected.append(
            (
                "100",
                "20240101",
                str(10 + hour),
                len(starts),
                max(concurrency),
                peak_time,
            )
        )
    assert_rows(peak_orders_in_flight(facts(spark, messages)), expected)


def test_requests_match_earliest_notification_within_tolerance(spark, chance):
    def generate_events(count):
        timestamps = (
            at(minutes=chance.randrange(200), microseconds=chance.choice([0, 0, 1]))
            for _ in range(count)
        )
        return [
            (chance.choice("aaaabbc"), timestamp, chance.random() < 0.5)
            for timestamp in timestamps
        ]

    requests = [*generate_events(300), ("alone", at(), True)]
    notifications = generate_events(50)
    tolerance = timedelta(minutes=4)
    expected = []
    for order, time, _ in requests:
        match = min(
            (
                (t, not ok)
                for o, t, ok in notifications
                if o == order and abs(t - time) <= tolerance
            ),
            default=None,
        )
        expected.append((order, time, match and match[0], match and not match[1]))
    requests_df, notifications_df = (
        facts(
            spark,
            [
                build_message(ok=ok, order_id=order, append_time=time)
                for order, time, ok in rows
            ],
        )
        for build_message, rows in ((request, requests), (notification, notifications))
    )
    matched_df = with_matching_notification(
        requests_df.select("order_id", "request_id", "append_time"),
        notifications_df,
        tolerance,
    )
    assert_rows(matched_df.drop("request_id"), expected)


def test_failure_bursts_match_brute_force(spark, chance):
    failures = sorted((chance.randrange(900), chance.randrange(5)) for _ in range(250))
    sessions = [[failures[0]]]
    for failure in failures[1:]:
        if failure[0] - sessions[-1][-1][0] > 7:
            sessions.append([])
        sessions[-1].append(failure)
    expected = [
        (
            "o1",
            at(minutes=session[0][0]),
            at(minutes=session[-1][0]),
            len(session),
            len({attempt for _, attempt in session}),
        )
        for session in sessions
        if len(session) >= 4
    ]
    messages = [
        request(at(seconds=attempt), ok=False, append_time=at(minutes=minute))
        for minute, attempt in failures
    ]
    gap = timedelta(minutes=7)
    assert_rows(
        detect_failure_bursts(
            bucket_failures(facts(spark, messages), gap), gap, min_failures=4
        ),
        expected,
    )
