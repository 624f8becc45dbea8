"""Time filters that limit what a job reads: yyyyMMdd date ranges and timestamp intervals."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, unix_micros

from airtally.functions.times import DAY, HOUR, time_bucket_index

_MICROSECOND = timedelta(microseconds=1)
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def parse_day(day: str) -> date:
    """Parse a yyyyMMdd string into a date."""
    if len(day) != 8 or not day.isdigit():
        raise ValueError(f"Expected a day as yyyyMMdd, got {day!r}.")
    return date.fromisoformat(day)


def day_number(day: str) -> int:
    """Convert a yyyyMMdd string to days since the Unix epoch."""
    return (parse_day(day) - _EPOCH.date()).days


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from ``first`` to ``last``. Omitting either leaves that side unbounded."""

    first: str | None = None
    last: str | None = None

    def __post_init__(self) -> None:
        bounds = [parse_day(day) for day in (self.first, self.last) if day is not None]
        if bounds != sorted(bounds):
            raise ValueError(
                f"The range from {self.first} to {self.last} runs backwards."
            )

    def __contains__(self, day: str) -> bool:
        return (self.first or day) <= day <= (self.last or day)

    def numbers(self) -> range:
        """Return the range as days since the Unix epoch."""
        if not (self.first and self.last):
            raise ValueError("The range needs both a first and a last day.")
        return range(day_number(self.first), day_number(self.last) + 1)

    def holds(self, column: str) -> Column:
        """Build a pushdown predicate that checks whether a string column's yyyyMMdd prefix is in the range."""
        value = col(column)
        lower_bound_filter = value >= self.first if self.first else lit(True)
        upper_bound_filter = (
            value < f"{int(self.last) + 1:08}" if self.last else lit(True)
        )
        return lower_bound_filter & upper_bound_filter

    def holds_instant(self, column: str) -> Column:
        """Build a predicate that checks whether a timestamp column's UTC date is in the range."""
        timestamp = col(column)
        lower_bound_filter = (
            timestamp >= _EPOCH + timedelta(day_number(self.first))
            if self.first
            else lit(True)
        )
        upper_bound_filter = (
            timestamp < _EPOCH + timedelta(day_number(self.last) + 1)
            if self.last
            else lit(True)
        )
        return lower_bound_filter & upper_bound_filter


ALL_DAYS = DayRange()


class TimeSpan(NamedTuple):
    """An inclusive UTC interval from ``first`` to ``last``."""

    first: datetime
    last: datetime


class TimeSpans:
    """A union of closed intervals, such as those covering a batch. Reads can skip the gaps between them."""

    def __init__(self, spans: Iterable[TimeSpan]):
        self.spans: list[TimeSpan] = []
        for span in sorted(spans):
            if self.spans and span.first <= self.spans[-1].last:
                self.spans[-1] = TimeSpan(
                    self.spans[-1].first, max(self.spans[-1].last, span.last)
                )
            else:
                self.spans.append(span)

    def __bool__(self) -> bool:
        return bool(self.spans)

    def __or__(self, other: "TimeSpans") -> "TimeSpans":
        return TimeSpans(self.spans + other.spans)

    @property
    def days(self) -> set[str]:
        """The days that overlap the spans, as yyyyMMdd."""
        return {label[:8] for label in self._hour_labels(DAY)}

    @property
    def hours(self) -> set[str]:
        """The hours that overlap the spans, as yyyyMMddHH."""
        return self._hour_labels(HOUR)

    def widened(self, before: timedelta, after: timedelta | None = None) -> "TimeSpans":
        """Return the spans padded at both ends. ``after`` defaults to ``before``."""
        after = before if after is None else after
        return TimeSpans(
            TimeSpan(span.first - before, span.last + after) for span in self.spans
        )

    def holds(self, column: str) -> Column:
        """Build a pushdown predicate that checks whether a timestamp column is within any span."""
        bounds = (
            [f"timestamp_micros({(bound - _EPOCH) // _MICROSECOND})" for bound in span]
            for span in self.spans
        )
        predicates = [
            f"{column} >= {start} AND {column} <= {end}" for start, end in bounds
        ] or ["false"]
        while len(predicates) > 1:
            predicates = [
                f"({' OR '.join(predicates[i : i + 2])})"
                for i in range(0, len(predicates), 2)
            ]
        return expr(predicates[0])

    def _hour_labels(self, step: timedelta) -> set[str]:
        bucket_ranges = (
            range((span.first - _EPOCH) // step, (span.last - _EPOCH) // step + 1)
            for span in self.spans
        )
        bucket_starts = (
            _EPOCH + index * step
            for bucket_range in bucket_ranges
            for index in bucket_range
        )
        return {f"{start.year:04}{start:%m%d%H}" for start in bucket_starts}


class MeasuredSpans(TimeSpans):
    """Hourly time spans with the aggregates computed over each hour's rows."""

    def __init__(self, hourly_measures: Mapping[TimeSpan, Row]):
        super().__init__(hourly_measures)
        self._hourly = hourly_measures

    @property
    def by_day(self) -> dict[str, list[Row]]:
        """The hourly aggregates, grouped by day."""
        measures_by_day: dict[str, list[Row]] = {day: [] for day in self.days}
        for (start, _), measures in self._hourly.items():
            measures_by_day[f"{start.year:04}{start:%m%d}"].append(measures)
        return measures_by_day


def time_spans(
    df: DataFrame,
    start_col: str,
    end_col: str | None = None,
    measures: Sequence[Column] = (),
) -> MeasuredSpans:
    """Compute spans covering ``start_col``, or each row's interval up to ``end_col``; at most one per clock hour.

    The ``measures`` aggregates are computed for each hour in the same pass.
    """
    grouped_by_hour = df.filter(isnotnull(start_col)).groupBy(
        time_bucket_index(start_col, HOUR)
    )
    bounds = unix_micros(F.min(start_col)).alias("low"), unix_micros(
        F.max(end_col or start_col)
    ).alias("high")
    hourly_measures = {
        TimeSpan(_EPOCH + row.low * _MICROSECOND, _EPOCH + row.high * _MICROSECOND): row
        for row in grouped_by_hour.agg(*bounds, *measures).collect()
    }
    return MeasuredSpans(hourly_measures)


def collect_distinct_days(df: DataFrame, day: str | Column = "day") -> set[str]:
    """Collect the distinct values of a day column to the driver."""
    return {value for (value,) in df.select(day).distinct().collect()}
