"""Time range helpers for limiting reads and writes to the affected dates and hours.

These functions collect at most one row per calendar date to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, time, timedelta
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotide.functions.clock import start_of_hour, wall_clock

# A half-open interval: [start, end).
TimeRange = tuple[datetime, datetime]

# Maximum number of dates processed per write. This bounds the shuffle size, the amount of staged data,
# the number of files each task opens, and the work lost if a job is interrupted.
DATES_PER_WRITE = 14


def filter_time_range(
    df: DataFrame, column: str, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Filter to rows where `start <= column < end`. None leaves that side unbounded."""
    if start is not None:
        df = df.filter(F.col(column) >= wall_clock(start))
    if end is not None:
        df = df.filter(F.col(column) < wall_clock(end))
    return df


def collect_dates(df: DataFrame, column: str) -> set[date]:
    """Collect the distinct calendar dates in the timestamp `column`."""
    return {day for (day,) in df.select(F.to_date(column)).distinct().collect()}


def get_hour_ranges_by_date(df: DataFrame, column: str) -> dict[date, TimeRange]:
    """Map each date in `column` to the hour-aligned range covering its earliest and latest timestamps."""
    daily_bounds = (
        df.groupBy(F.to_date(column)).agg(F.min(column), F.max(column)).collect()
    )
    return {
        day: (start_of_hour(min_ts), start_of_hour(max_ts) + timedelta(hours=1))
        for day, min_ts, max_ts in daily_bounds
    }


def group_dates_into_ranges(dates: Iterable[date]) -> list[TimeRange]:
    """Group `dates` into sorted, day-aligned ranges, each covering at most `DATES_PER_WRITE` of the given dates."""
    day_starts = sorted(datetime.combine(day, time.min) for day in dates)
    return [
        (batch[0], batch[-1] + timedelta(days=1))
        for batch in batched(day_starts, DATES_PER_WRITE)
    ]


def get_ranges_between(
    dates: Iterable[date], start: datetime | None, end: datetime | None
) -> list[TimeRange]:
    """Return ranges from `group_dates_into_ranges`, clipped to `[start, end)`. None leaves that side unbounded."""
    start, end = start or datetime.min, end or datetime.max
    time_ranges = group_dates_into_ranges(
        day
        for day in dates
        if start.date() <= day and datetime.combine(day, time.min) < end
    )
    return [
        (max(range_start, start), min(range_end, end))
        for range_start, range_end in time_ranges
    ]


def get_covering_ranges(df: DataFrame, column: str) -> list[TimeRange]:
    """Return hour-aligned ranges that cover the timestamps in `column`, skipping dates with no rows.

    A late-arriving row therefore triggers a scan of only its own date, not of every date since.
    """
    time_ranges: list[TimeRange] = []
    for day, (start, end) in sorted(get_hour_ranges_by_date(df, column).items()):
        if time_ranges and _can_extend_range(time_ranges[-1], day):
            start, _ = time_ranges.pop()
        time_ranges.append((start, end))
    return time_ranges


def _can_extend_range(time_range: TimeRange, day: date) -> bool:
    start, end = time_range
    return (day - (end - timedelta.resolution).date()).days == 1 and (
        day - start.date()
    ).days < DATES_PER_WRITE
