"""Test column expressions against Python's datetime and decimal arithmetic."""

from datetime import UTC, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import lit, when

from airtally.functions.money import parse_fee
from airtally.functions.rates import ratio, ratio_to_one_decimal
from airtally.functions.times import (
    epoch_millis,
    shift_timestamp,
    starts_with_instant,
    starts_with_minute,
    utc_day,
    to_whole_seconds,
)
from airtally.periods import DayRange, TimeSpan, TimeSpans, time_spans
from tests.builders import at, table
from tests.compare import assert_rows

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

VALID_FEES = {
    "10": "10.00",
    " +10.6 ": "10.60",
    "1.005": "1.01",
    "-1.005": "-1.01",
    "1.00499999999999999999999999999999999999999999": "1.00",
    ".5": "0.50",
    "5.": "5.00",
    "007": "7.00",
    "5e1": "50.00",
    "5E-3": "0.01",
    "0e99": "0.00",
    "1e-999999999": "0.00",
    "9999999999999999.994": "9999999999999999.99",
}
# Synthetic invalid inputs.
INVALID_FEES = [
    *(
        None,
        "",
        " ",
        ".",
        "-",
        "e5",
        "1e",
        "abc",
        "NaN",
        "Infinity",
        "1,000",
        "1 0",
        "10d",
        "0x10",
        "--1",
    ),
    *(
        "１０",
        "١٠",
        "10\n",
        "\t10",
        "9999999999999999.995",
        "1e16",
        "1e999999999",
        "1e99999999999999",
    ),
]


def python_millis(text):
    try:
        instant = datetime(
            int(text[:4]), *(int(text[n : n + 2]) for n in range(4, 14, 2)), tzinfo=UTC
        )
    except ValueError:
        return None
    return (instant - EPOCH) // timedelta(milliseconds=1) + int(text[14:17])


def test_timestamp_parsing_follows_gregorian_calendar(spark):
    dates = [f"{year:04}0229" for year in range(10_000)]
    dates += [
        f"{year:04}{month:02}{day:02}"
        for year in (0, 1, 1582, 2023, 9999)
        for month in range(14)
        for day in range(33)
    ]
    times = [
        f"{hour:02}{minute:02}{second:02}007"
        for hour in range(31)
        for minute in (0, 59, 60)
        for second in (0, 59, 60)
    ]
    texts = [date + "235959999" for date in dates] + [
        "20240310" + time for time in times
    ]
    parsed_df = table(spark, "t string", zip(texts)).select(
        "t", when(starts_with_instant("t"), epoch_millis("t"))
    )
    assert_rows(parsed_df, [(text, python_millis(text)) for text in texts])


def test_timestamp_parsing_uses_only_leading_ascii_digits(spark):
    cases = [
        (None, False, False),
        ("", False, False),
        ("20240101100", False, False),
        ("202401011005", True, False),
        ("202401011005xx", True, False),
        ("20240101100560000", True, False),
        ("2024010110050000", True, False),
        ("20240101100500000-serial", True, True),
        (" 20240101100500000", False, False),
        ("x\n20240101100500000", False, False),
        ("２0240101100500000", False, False),
    ]
    df = table(spark, "t string", [case[:1] for case in cases])
    assert_rows(
        df.select("t", starts_with_minute("t"), starts_with_instant("t")), cases
    )
    assert len(df.select(epoch_millis("t")).collect()) == len(cases)


def test_utc_day_and_shift_timestamp_ignore_session_time_zone(spark):
    before_dst = datetime(2024, 3, 9, 23, 59, 59, 999_999, tzinfo=UTC)
    before_epoch = EPOCH - timedelta(microseconds=1)
    df = table(spark, "t timestamp", [[before_dst], [before_epoch]])
    day = timedelta(days=1)
    expected = [("20240309", before_dst + day), ("19691231", before_epoch + day)]
    assert_rows(df.select(utc_day("t"), shift_timestamp("t", day)), expected)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_fee(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    parsed_df = table(spark, "fee string", zip([*VALID_FEES, *INVALID_FEES])).select(
        "fee", parse_fee("fee")
    )
    assert_rows(
        parsed_df,
        [(text, Decimal(fee)) for text, fee in VALID_FEES.items()]
        + [(text, None) for text in INVALID_FEES],
    )


def test_ratios_round_half_up(spark):
    pairs = [
        (numerator, denominator)
        for denominator in range(1, 61)
        for numerator in range(denominator + 1)
    ]
    rates_df = table(spark, "part bigint, whole bigint", pairs).select(
        "*", ratio_to_one_decimal("part", "whole")
    )
    assert_rows(
        rates_df,
        [
            (n, d, float((Decimal(n) / d).quantize(Decimal("0.1"), ROUND_HALF_UP)))
            for n, d in pairs
        ],
    )
    assert_rows(spark.range(1).select(ratio(lit(1), "id")), [(None,)])


def test_day_range_includes_entire_first_and_last_days(spark):
    days = DayRange("20240101", "20240109")
    rows = [
        ("20231231235959", at(hours=-10, microseconds=-1), False),
        ("20240101", at(hours=-10), True),
        ("20240109235959未", at(days=8, hours=14, microseconds=-1), True),
        ("20240110", at(days=8, hours=14), False),
    ]
    df = table(spark, "text string, t timestamp, inside boolean", rows)
    assert_rows(
        df.select("text", days.holds("text"), days.holds_instant("t")),
        [(r[0], r[2], r[2]) for r in rows],
    )
    assert [text[:8] in days for text, _, _ in rows] == [False, True, True, False]
    assert time_spans(df.filter("inside"), "t").days == {days.first, days.last}
    assert not time_spans(df.limit(0), "t")


def test_time_spans_merge_overlaps_and_exclude_gaps(spark):
    timestamps = [at(), at(minutes=90), at(days=9)]
    spans = TimeSpans(TimeSpan(timestamp, timestamp) for timestamp in timestamps)
    assert spans.hours == {"2024010110", "2024010111", "2024011010"}
    widened = spans.widened(timedelta(hours=11))
    assert len(widened.spans) == 2 and widened.days == {
        "20231231",
        "20240101",
        "20240109",
        "20240110",
    }
    df = table(
        spark, "t timestamp", zip([*timestamps, at(microseconds=1), at(days=4), None])
    )
    assert_rows(df.filter(spans.holds("t")), zip(timestamps))


@pytest.mark.parametrize(
    "ends", [("2024-01-01", None), (None, "20240230"), ("20240102", "20240101")]
)
def test_day_range_rejects_invalid_bounds(ends):
    with pytest.raises(ValueError):
        DayRange(*ends)


@pytest.mark.parametrize("width", [timedelta(0), timedelta(seconds=1.5)])
def test_to_whole_seconds_rejects_zero_and_fractional_durations(width):
    with pytest.raises(ValueError, match="whole number"):
        to_whole_seconds(width)
