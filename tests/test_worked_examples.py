"""Test query edge cases on small synthetic inputs against hand-calculated results."""

from datetime import timedelta
from decimal import Decimal

import pytest

from airtally.cli import QUERIES
from airtally.operators.messages import NOTIFICATION, REQUEST
from airtally.sources.stored_log import read_log_stream
from airtally.sources.tables import (
    COMMITS_SCHEMA,
    COUNTER_HASHES_SCHEMA,
    PROVINCE_LINES_SCHEMA,
    Tables,
)
from tests.builders import (
    archive,
    at,
    format_timestamp,
    log,
    notification,
    request,
    table,
)
from tests.compare import assert_rows

ONE = "20240101"
TWO = "20240102"
EIGHT = "20240108"
UNKNOWN = "未知省份"
PROVINCE_LINES = ["100 North", "101 North", "200 South", "300"]


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a function that runs a query on the given rows, one log file and micro-batch per list in ``batches``."""

    def run_query(name, *batches, archived=(), commits=(), counters=()):
        tables = {
            "topup_archive": archive(spark, archived),
            "province_lines": table(
                spark, PROVINCE_LINES_SCHEMA, enumerate(PROVINCE_LINES)
            ),
        }
        if commits:
            tables["offset_commits"] = table(spark, COMMITS_SCHEMA, commits)
            tables["counter_hashes"] = table(spark, COUNTER_HASHES_SCHEMA, counters)
        for table_name, df in tables.items():
            df.coalesce(1).write.parquet(f"{tmp_path}/{table_name}.parquet")
        for batch_id, messages in enumerate(batches):
            records = log(spark, messages, first_offset=10 * batch_id)
            records.coalesce(1).write.parquet(f"{tmp_path}/topup_log.parquet", "append")
        return QUERIES[name](spark, str(tmp_path))

    monkeypatch.setattr(
        Tables,
        "log_stream",
        lambda _: read_log_stream(spark, f"{tmp_path}/topup_log.parquet", 1),
    )
    return run_query


def test_volume_rollup_merges_unknown_codes_at_every_level(run):
    messages = [
        notification(province_code=None),
        notification(at(hours=1), ok=False, province_code="9"),
        request(),
    ]
    totals = (2, 1, 10, 1000)
    first_hour = (1, 1, 10, 1000)
    second_hour = (1, 0, 0, 0)
    expected = [
        ("all", None, None, None, *totals),
        ("day", None, ONE, None, *totals),
        ("hour", None, ONE, "10", *first_hour),
        ("hour", None, ONE, "11", *second_hour),
        ("province", UNKNOWN, None, None, *totals),
        ("province_day", UNKNOWN, ONE, None, *totals),
        ("province_hour", UNKNOWN, ONE, "10", *first_hour),
        ("province_hour", UNKNOWN, ONE, "11", *second_hour),
    ]
    assert_rows(run("volume_rollup", messages), expected)


def test_fee_denomination_mix_groups_by_parsed_fee_and_province_name(run):
    messages = [
        notification(chargefee="50"),
        notification(chargefee="5e1", province_code="101"),
    ]
    messages += [
        notification(ok=False, chargefee="49.995"),
        notification(chargefee="-1"),
    ]
    expected = [("North", 50, 3, 2, 100, 0.75), ("North", -1, 1, 1, -1, 0.25)]
    assert_rows(run("fee_denomination_mix", archived=messages), expected)


def test_province_daily_scorecard_returns_null_ratio_for_zero_denominator(run):
    messages = [
        request(ok=False),
        notification(latency=-500),
        notification(chargefee="20"),
    ]
    messages += [notification(province_code=None), request(at(days=1))]
    expected = [
        (ONE, "100", "North", 1, 1, 2, 2, 30, 2.0, 250.0, 0.75),
        (ONE, None, UNKNOWN, 0, 0, 1, 1, 10, None, 1000.0, 0.25),
        (TWO, "100", "North", 1, 0, 0, 0, 0, 0.0, None, None),
    ]
    assert_rows(run("province_daily_scorecard", messages), expected)


def test_intraday_running_totals_use_fifteen_minute_rolling_window_per_day(run):
    messages = [
        notification(),
        notification(at(hours=13, minutes=59), ok=False),
        notification(at(days=1)),
    ]
    result = run("intraday_running_totals", messages)
    assert result.count() == 2 * 1440
    expected = [
        (ONE, "09", "59", 0, 0, 0, 0, 0),
        (ONE, "10", "00", 1, 1, 1, 1, 10),
        (ONE, "10", "14", 0, 1, 1, 1, 10),
        (ONE, "10", "15", 0, 0, 1, 1, 10),
        (ONE, "23", "59", 1, 1, 2, 1, 10),
        (TWO, "00", "00", 0, 0, 0, 0, 0),
    ]
    assert set(expected) <= set(map(tuple, result.collect()))


def test_week_over_week_volume_uses_null_safe_join_across_log_and_archive(run):
    previous_week = [
        notification(province_code=None),
        notification(ok=False),
        notification(at(days=1), province_code="200"),
    ]
    current_week = [
        notification(at(days=7), province_code=code, chargefee="25")
        for code in (None, "100", "200")
    ]
    expected = [
        (ONE, None, 1, 10, None, None, None),
        (ONE, "100", 0, 0, None, None, None),
        (TWO, "200", 1, 10, None, None, None),
        (EIGHT, None, 1, 25, 1, 10, 2.5),
        (EIGHT, "100", 1, 25, 0, 0, None),
        (EIGHT, "200", 1, 25, None, None, None),
    ]
    assert_rows(
        run("week_over_week_volume", current_week, archived=previous_week), expected
    )


def test_daily_rank_movement_keeps_previous_rank_outside_top_ten_and_resets_streak_after_gap(
    run,
):
    messages = [notification(province_code=f"0{n}") for n in range(10)]
    messages += [notification(at(days=day)) for day in (0, 1, 2, 4)]
    expected = [(ONE, f"0{n}", UNKNOWN, 1, n + 1, None, 1) for n in range(10)]
    expected += [
        (TWO, "100", "North", 1, 1, 11, 1),
        ("20240103", "100", "North", 1, 1, 1, 2),
    ]
    expected += [("20240105", "100", "North", 1, 1, None, 1)]
    assert_rows(run("daily_rank_movement", archived=messages), expected)


def test_hourly_volume_anomalies_flag_counts_beyond_five_deviations(run):
    counts = {
        "100": [1, 2, 3, 4, 5, 6, 7, 14],
        "101": [1, 2, 3, 4, 5, 6, 7, 15],
        None: [6] * 7 + [0],
    }
    messages = [
        request(at(days=d), province_code=c)
        for c in counts
        for d, n in enumerate(counts[c])
        for _ in range(n)
    ]
    expected = [
        ("100", EIGHT, "10", 14, 4, 2, False),
        ("101", EIGHT, "10", 15, 4, 2, True),
    ]
    expected += [(None, EIGHT, "10", 0, 6, 0, True)]
    expected += [
        (code, EIGHT, f"{hour:02}", 0, 0, 0, False)
        for code in counts
        for hour in range(24)
        if hour != 10
    ]
    assert_rows(run("hourly_volume_anomalies", archived=messages), expected)


def test_hourly_volume_anomalies_skip_days_after_gaps_and_outlier_dates(run):
    messages = [request(at(days=day)) for day in (-900, *range(8), *range(9, 16), 900)]
    expected = [
        ("100", EIGHT, f"{hour:02}", int(hour == 10), int(hour == 10), 0, False)
        for hour in range(24)
    ]
    assert_rows(run("hourly_volume_anomalies", archived=messages), expected)


def test_failure_code_breakdown_preserves_raw_codes(run):
    messages = [
        request(bussiness_rst=code) for code in ("9", "9", "0000 ", "", "0000")
    ] + [notification(ok=False)]
    expected = [
        (REQUEST, "North", "9", 2, 20, 1, 0.5),
        (REQUEST, "North", "", 1, 10, 2, 0.75),
        (REQUEST, "North", "0000 ", 1, 10, 3, 1.0),
        (NOTIFICATION, "North", "9999", 1, 10, 1, 1.0),
    ]
    assert_rows(run("failure_code_breakdown", messages), expected)


def test_failure_incidents_start_at_forty_percent_failure_rate_and_span_midnight(run):
    failures_and_successes = {
        13: (4, 6),
        14: (3, 0),
        15: (4, 7),
        16: (3, 0),
        18: (3, 1),
        19: (2, 0),
    }
    messages = [
        request(at(hours=hour), ok)
        for hour, (failures, successes) in failures_and_successes.items()
        for ok in [False] * failures + [True] * successes
    ]
    expected = [(13, 15, 13, 7, 70), (16, 17, 3, 3, 30), (18, 19, 4, 3, 30)]
    expected = [
        ("100", at(hours=start), at(hours=end), *measures)
        for start, end, *measures in expected
    ]
    assert_rows(run("failure_incidents", archived=messages), expected)


def test_province_inactivity_gaps_require_sixty_inactive_minutes(run):
    messages = [
        request(at(minutes=m), ok=False, province_code=c)
        for m in (0, 60, 121)
        for c in ("100", "300", None)
    ]
    result = run(
        "province_silences", archived=[*messages, notification(at(minutes=90))]
    )
    assert_rows(result, [("100", "North", at(minutes=61), at(minutes=121), 60)])


def test_order_reconciliation_assigns_all_seven_statuses(run):
    cases = {
        "no_request": ([], [notification()], (0, 1, None, 10)),
        "refused": ([request(ok=False)], [notification(ok=False)], (1, 1, None, None)),
        "paid_though_refused": (
            [request(ok=False)],
            [notification()],
            (1, 1, None, 10),
        ),
        "no_notification": ([request(), request()], [], (2, 0, 10, None)),
        "failed": ([request()], [notification(ok=False)], (1, 1, 10, None)),
        "fee_mismatch": (
            [request()],
            [notification(), notification(chargefee="11")],
            (1, 2, 10, 11),
        ),
        "completed": (
            [request()],
            [notification(ok=False, chargefee="99"), notification()],
            (1, 2, 10, 10),
        ),
    }
    requests, notifications = (
        [m | {"order_id": name} for name, case in cases.items() for m in case[i]]
        for i in (0, 1)
    )
    result = run(
        "order_reconciliation",
        [*notifications, notification(order_id=None)],
        archived=requests,
    )
    assert_rows(
        result,
        [
            (status, format_timestamp(at()), *measures, status)
            for status, (_, _, measures) in cases.items()
        ],
    )


def test_double_charged_orders_count_distinct_attempts(run):
    first_attempts = [
        notification(),
        notification(chargefee="12"),
        *[notification(order_id="o2")] * 2,
    ]
    retries = [
        notification(at(hours=1), chargefee="30"),
        notification(at(hours=1), ok=False, order_id="o2"),
    ]
    expected = [
        ("o1", 2, format_timestamp(at()), format_timestamp(at(hours=1)), 42, 30)
    ]
    assert_rows(
        run("double_charged_orders", retries, archived=first_attempts), expected
    )


def test_retry_recovery_attributes_orders_to_first_attempt_day(run):
    messages = [notification(), notification(), notification(at(days=1))]
    messages += [
        notification(ok=False, order_id="retried"),
        notification(at(days=1), order_id="retried"),
    ]
    messages += [request(order_id="lost"), notification(order_id=None)]
    assert_rows(run("retry_recovery", archived=messages), [(ONE, 3, 5, 1, 1, 1)])


def test_consumer_lag_is_computed_as_of_commit_time(run):
    lag_by_commit = {
        ("a", "top-up", 0, 0, at(microseconds=-1)): (None, 0),
        ("a", "top-up", 0, 0, at()): (2, 2),
        ("A", "top-up", 0, 3, at(hours=1)): (11, 8),
        ("a", "top-up", 0, 50, at(hours=5)): (11, 0),
        ("a", "top-up", 1, 5, at(hours=5)): (None, 0),
    }
    batches = [request(at(hours=3)), request()], [request(at(hours=1))]
    result = run("consumer_lag", *batches, commits=[*lag_by_commit, *lag_by_commit])
    assert_rows(result, [(*commit, *lag) for commit, lag in lag_by_commit.items()])


def test_arrival_lateness_assigns_boundary_values_to_next_bucket(run):
    delay_minutes = {
        "early": -1e-7,
        "under_1m": 0,
        "under_2m": 1,
        "under_10m": 2,
        "under_1h": 10,
        "under_1d": 60,
    }
    delay_minutes["later"] = 24 * 60
    messages = [
        notification(at(seconds=30), append_time=at(minutes=delay))
        for delay in delay_minutes.values()
    ]
    expected = [
        (NOTIFICATION, bucket, 1, index / 7)
        for index, bucket in enumerate(delay_minutes, 1)
    ]
    result = run(
        "arrival_lateness",
        archived=[*messages, request(append_time=at(minutes=1, microseconds=-1))],
    )
    assert_rows(result, [*expected, (REQUEST, "under_1m", 1, 1.0)])


def test_duplicate_overcount_compares_fields_as_strings(run):
    messages = [
        notification(order_id=None, append_time=at(days=day)) for day in range(3)
    ]
    messages += [
        notification(),
        notification(chargefee="10.00"),
        notification(ok=False, order_id="o2"),
    ]
    assert_rows(
        run("duplicate_overcount", archived=messages), [(ONE, 6, 50, 4, 30, 2, 3)]
    )


def test_unknown_province_codes_are_compared_exactly(run):
    messages = [
        request(province_code=code) for code in ("100", " 100", "", "300", None)
    ]
    messages += [
        notification(at(hours=1), ok, province_code=None) for ok in (True, False)
    ]
    expected = [(code, 1, 0, 0, at(), at()) for code in (" 100", "", "300")]
    assert_rows(
        run("unknown_province_codes", messages),
        [*expected, (None, 1, 2, 10, at(), at(hours=1))],
    )


def test_service_routing_counts_account_for_every_record(run):
    messages = [
        request(),
        request(chargefee="x"),
        request(service_name=REQUEST.upper()),
        "{cut",
        "{}",
        None,
    ]
    messages += [request(service_name="", append_time=at(hours=14))]
    expected = [
        (ONE, REQUEST, 2, 1, 0, 1),
        (ONE, REQUEST.upper(), 1, 0, 1, 0),
        (ONE, None, 3, 0, 0, 3),
    ]
    assert_rows(
        run("service_routing_counts", messages), [*expected, (TWO, "", 1, 0, 1, 0)]
    )


def test_top_provinces_per_trigger_merges_interval_split_across_batches(run):
    interval_end = at(seconds=3) - timedelta(microseconds=1)
    first_batch = [notification(), notification(), notification(province_code="200")]
    second_batch = [
        notification(ok=False, province_code="200", append_time=interval_end)
    ] * 3 + [notification(at(seconds=3))]
    expected = [
        (at(), "200", "South", 4, 1, 0.25, 0.3, 1),
        (at(), "100", "North", 2, 2, 1.0, 1.0, 2),
        (at(seconds=3), "100", "North", 1, 1, 1.0, 1.0, 1),
    ]
    assert_rows(run("top_provinces_per_trigger", first_batch, second_batch), expected)


def test_failing_provinces_per_trigger_fills_remaining_ranks_by_code(run):
    first_batch = [request(province_code=code) for code in ("101", "100", None)]
    second_batch = [
        request(at(days=-9), ok=False, province_code="200", append_time=at(seconds=2))
    ]
    expected = [
        (at(), "200", "South", 1, 1),
        (at(), None, UNKNOWN, 0, 2),
        (at(), "100", "North", 0, 3),
    ]
    assert_rows(
        run("failing_provinces_per_trigger", first_batch, second_batch), expected
    )


def test_monitor_resume_from_offsets_uses_latest_commit_even_after_rewind(run):
    commits = [
        ("monitor", "top-up", 0, 2, at()),
        ("monitor", "top-up", 0, 1, at(hours=1)),
    ]
    commits += [("Monitor", "top-up", 0, 0, at(hours=2))]
    counters = [(f"A-{ONE}", "total", 40), ("A-20200101", "money", 7)]
    messages = [notification(), notification(chargefee="0.25"), notification(ok=False)]
    daily = {"total": 42, "success": 1, "money": Decimal("0.25"), "time": 1000}
    expected = [(f"A-{ONE}", *entry) for entry in daily.items()]
    expected += [
        (f"B-{ONE}", "total-00", 2),
        (f"B-{ONE}", "success-00", 1),
        ("A-20200101", "money", 7),
    ]
    assert_rows(
        run(
            "monitor_resume_from_offsets", messages, commits=commits, counters=counters
        ),
        expected,
    )
