"""Test reports against hand-calculated results for a small log."""

from decimal import Decimal as D

import pytest

from airtally.operators import reports
from airtally.operators.counters import (
    compute_counters,
    extract_daily_overview,
    extract_minute_profile,
)
from airtally.operators.facts import parse_facts
from airtally.operators.messages import MESSAGE_FIELDS, NOTIFICATION, REQUEST
from airtally.operators.totals import minute_totals
from tests.builders import START, log, notification
from tests.compare import assert_rows, collect_rows

# Synthetic data: a late duplicate, two unknown codes, an order spanning midnight, negative latency and tied provinces.
MESSAGES = [
    (
        NOTIFICATION,
        "0000",
        "10.60",
        "100",
        "o1",
        "20240101100500000",
        "20240101100501500",
    ),
    (NOTIFICATION, "9999", "20", "100", "o2", "20240101100530000", "20240101100532000"),
    (
        NOTIFICATION,
        "0000",
        "30",
        "200",
        "o3",
        "20240101110500000000042",
        "20240101110500250",
    ),
    (NOTIFICATION, "9999", "40", "998", "o4", "20240101110600000", "20240101110601000"),
    (NOTIFICATION, "0001", "50", "999", "o5", "20240101110610000", "20240101110611000"),
    (
        NOTIFICATION,
        "0000",
        "10.60",
        "100",
        "o1",
        "20240101100500000",
        "20240101100501500",
    ),
    (NOTIFICATION, "0000", "5", "200", "o6", "20240101235959900", "20240102000000150"),
    (NOTIFICATION, "0000", "7", "100", "o7", "20240102000100500", "20240102000100400"),
    (REQUEST, "0000", "10.60", "100", "o1", "20240101100500000"),
    (REQUEST, "9999", "20", "200", "o8", "20240101100510000"),
    (REQUEST, "9999", "20", "200", "o9", "20240101100610000"),
    (REQUEST, "0000", "30", "200", "o3", "20240101110500000000042"),
    (REQUEST, "9999", "15", "210", "o10", "20240101100700000"),
    (REQUEST, "9999", "15", "220", "o11", "20240101100700000"),
    (REQUEST, "9999", "15", "100", "o12", "20240101100520000"),
    (REQUEST, "0000", "7", "100", "o7", "20240102000100500"),
    ("otherService",),
]
ONE, TWO = "20240101", "20240102"


@pytest.fixture(scope="module")
def records(spark):
    return log(
        spark,
        [dict(zip(MESSAGE_FIELDS, message), append_time=START) for message in MESSAGES],
    )


@pytest.fixture(scope="module")
def notifications(records):
    return parse_facts(records, NOTIFICATION)


@pytest.fixture(scope="module")
def requests(records):
    return parse_facts(records, REQUEST)


def test_daily_overview(notifications):
    assert_rows(
        reports.daily_overview(notifications),
        [(ONE, 7, 4, D("56.20"), 3500), (TWO, 1, 1, 7, -100)],
    )


def test_minute_profile_aggregates_across_hours_and_trend_groups_by_hour(notifications):
    profile = [
        (ONE, "05", 4, 3),
        (ONE, "06", 2, 0),
        (ONE, "59", 1, 1),
        (TWO, "01", 1, 1),
    ]
    assert_rows(reports.minute_of_hour_profile(notifications), profile)
    trend = [
        (ONE, "10", "05", 3, 2),
        (ONE, "11", "05", 1, 1),
        (ONE, "11", "06", 2, 0),
        (ONE, "23", "59", 1, 1),
    ]
    assert_rows(reports.minute_trend(notifications), [*trend, (TWO, "00", "01", 1, 1)])


def test_hourly_volume(notifications):
    expected = [
        (ONE, "10", 2, D("21.20")),
        (ONE, "11", 1, 30),
        (ONE, "23", 1, 5),
        (TWO, "00", 1, 7),
    ]
    assert_rows(reports.hourly_volume(notifications), expected)


def test_hourly_failures_merge_unknown_codes_and_keep_zero_counts(
    notifications, provinces
):
    expected = [
        (ONE, "北京", "10", 1),
        (ONE, "广东", "11", 0),
        (ONE, "未知省份", "11", 2),
        (ONE, "广东", "23", 0),
    ]
    assert_rows(
        reports.province_hourly_failures(notifications, provinces),
        [*expected, (TWO, "北京", "00", 0)],
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_top_provinces_ranks_globally_and_keeps_unknown_codes_separate(
    notifications, provinces, partitions
):
    expected = [
        ("100", "北京", 4, 3, 0.75, 0.8, 1),
        ("200", "广东", 2, 2, 1, 1, 2),
        ("998", "未知省份", 1, 0, 0, 0, 3),
        ("999", "未知省份", 1, 0, 0, 0, 4),
    ]
    assert_rows(
        reports.top_provinces(notifications.repartition(partitions), provinces),
        expected,
    )
    assert_rows(
        reports.top_provinces(
            notifications.repartition(partitions), provinces, places=3
        ),
        expected[:3],
    )


def test_top_provinces_breaks_ties_with_null_code_first(spark, provinces):
    tied_facts = parse_facts(
        log(spark, [notification(province_code=code) for code in ("100", "", None)])
    )
    assert collect_rows(
        reports.top_provinces(tied_facts, provinces, places=2), "rank", "province_code"
    ) == [(1, None), (2, "")]


def test_request_failures(requests, provinces):
    expected = [
        ("100", "北京", 3, 1, 1 / 3),
        ("200", "广东", 3, 2, 2 / 3),
        ("210", "上海", 1, 1, 1),
        ("220", "天津", 1, 1, 1),
    ]
    assert_rows(reports.province_request_failures(requests, provinces), expected)


def test_top_failing_provinces_breaks_ties_by_lowest_code(requests, provinces):
    expected = [
        (ONE, "200", "广东", 3, 2, 2 / 3, 1),
        (ONE, "100", "北京", 2, 1, 1 / 2, 2),
        (ONE, "210", "上海", 1, 1, 1, 3),
        (TWO, "100", "北京", 1, 0, 0, 1),
    ]
    assert_rows(
        reports.top_failing_provinces(requests, provinces, per=["day"]), expected
    )


def test_request_volumes_keep_groups_without_success(requests, provinces):
    expected_by_minute = [
        ("100", "北京", "20240101-10-05", 1, D("10.60")),
        ("100", "北京", "20240102-00-01", 1, 7),
        ("200", "广东", "20240101-10-05", 0, 0),
        ("200", "广东", "20240101-10-06", 0, 0),
        ("200", "广东", "20240101-11-05", 1, 30),
        ("210", "上海", "20240101-10-07", 0, 0),
        ("220", "天津", "20240101-10-07", 0, 0),
    ]
    assert_rows(reports.province_minute_volume(requests, provinces), expected_by_minute)
    expected_by_hour = {
        (code, name, bucket[:-3], *measures)
        for code, name, bucket, *measures in expected_by_minute
    }
    assert_rows(reports.province_hourly_volume(requests, provinces), expected_by_hour)


def test_counters_match_daily_overview_and_minute_profile(notifications):
    counters = compute_counters(notifications)
    daily = [("money", D("56.20")), ("success", 4), ("time", 3500), ("total", 7)]
    by_minute = [
        ("success-05", 3),
        ("success-06", 0),
        ("success-59", 1),
        ("total-05", 4),
        ("total-06", 2),
        ("total-59", 1),
    ]
    expected = [("A-20240101", *entry) for entry in daily] + [
        ("B-20240101", *entry) for entry in by_minute
    ]
    assert collect_rows(counters.filter(f"hash_key LIKE '%{ONE}'")) == expected
    assert_rows(extract_daily_overview(counters), reports.daily_overview(notifications))
    assert_rows(
        extract_minute_profile(counters), reports.minute_of_hour_profile(notifications)
    )


def test_reports_from_minute_totals_match_reports_from_facts(records, provinces):
    facts = parse_facts(records)
    from_totals = reports.table_reports(minute_totals(facts), provinces)
    for name, from_facts in reports.table_reports(facts, provinces).items():
        assert_rows(from_totals[name](), from_facts())
