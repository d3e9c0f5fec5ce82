"""Jobs that update stored availability rows with late-arriving weather and place data.

No rows are inserted or deleted. Narrow scans find the affected dates, and then the affected files. Only those
files are rewritten, and each job returns the affected dates. `since` limits the scan to that date and later.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, time
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotide.functions.clock import wall_clock
from velotide.operators.crowds import is_small
from velotide.plans import refresh
from velotide.plans.zips import find_skewed_zips
from velotide.schemas import AVAILABILITY, STATION_LOCATIONS, WEATHER
from velotide.session import checkpoint, scratch_scope
from velotide.sources.spans import (
    collect_dates,
    group_dates_into_ranges,
    filter_time_range,
)
from velotide.sources.warehouse import Table, Warehouse

OpenSpan = tuple[datetime | None, datetime | None]

# Corrects the availability rows in the given time range; see `plans.refresh`.
Correction = Callable[[DataFrame, OpenSpan], DataFrame]


def refresh_weather(
    warehouse: Warehouse,
    as_of: datetime,
    match: str = refresh.CALENDAR_HOUR,
    since: datetime | None = None,
) -> set[date]:
    """Replace the forecasts of past intervals with observations or newer forecasts.

    The weather rows that cause an update are identified first. If that set is small, it is broadcast to avoid
    shuffling availability rows; otherwise, the rows with a stale forecast are shuffled once.
    """
    table = warehouse.table(AVAILABILITY)
    scan_range = _span_from_date(since)
    skewed_zips = find_skewed_zips(warehouse.read(STATION_LOCATIONS))

    def read_weather(time_range: OpenSpan) -> DataFrame:
        return (
            warehouse.read(WEATHER, *time_range)
            if match == refresh.CALENDAR_HOUR
            else warehouse.read(WEATHER)
        )

    def correct_rows(
        changed_hours: DataFrame, df: DataFrame, time_range: OpenSpan
    ) -> DataFrame:
        weather = read_weather(time_range)
        hours_in_range = filter_time_range(changed_hours, "day", *time_range)
        if is_small(hours_in_range):
            weather = F.broadcast(
                weather.join(
                    F.broadcast(hours_in_range), list(WEATHER.key), "left_semi"
                )
            )
        return refresh.refresh_forecasts(df, weather, as_of, match, skewed_zips)

    with scratch_scope(warehouse.spark):
        changed_hours = checkpoint(
            refresh.refreshed_hours(
                table.between(*scan_range), read_weather(scan_range), as_of, match
            )
        )
        dates = collect_dates(changed_hours, "day")
        apply_correction(
            table,
            dates,
            restrict_correction(
                refresh.is_stale_forecast(as_of), partial(correct_rows, changed_hours)
            ),
            as_of,
        )
    return dates


def fill_missing_weather(
    warehouse: Warehouse, as_of: datetime, since: datetime | None = None
) -> set[date]:
    """Backfill weather for rows built before it was available; `refresh_weather` skips these rows."""
    skewed_zips = find_skewed_zips(warehouse.read(STATION_LOCATIONS))

    def correct_rows(df: DataFrame, time_range: OpenSpan) -> DataFrame:
        return refresh.fill_weather(
            df, warehouse.read(WEATHER, *time_range), skewed_zips
        )

    return _run_correction(
        warehouse,
        restrict_correction(refresh.lacks_weather(), correct_rows),
        as_of,
        since,
    )


def fill_missing_places(
    warehouse: Warehouse, as_of: datetime, since: datetime | None = None
) -> set[date]:
    """Backfill place and weather for rows built before their station was geocoded."""
    skewed_zips = find_skewed_zips(warehouse.read(STATION_LOCATIONS))

    def correct_rows(df: DataFrame, time_range: OpenSpan) -> DataFrame:
        return refresh.fill_places(
            df,
            warehouse.read(WEATHER, *time_range),
            warehouse.read(STATION_LOCATIONS),
            skewed_zips,
        )

    return _run_correction(
        warehouse,
        restrict_correction(refresh.lacks_place(), correct_rows),
        as_of,
        since,
    )


def restrict_correction(predicate: Column, correction: Correction) -> Correction:
    """Wrap `correction` so that rows not matching `predicate` bypass its joins. It must only change matching rows."""

    def correct_matching_rows(df: DataFrame, time_range: OpenSpan) -> DataFrame:
        unchanged = df.filter(~predicate.eqNullSafe(True)).withColumn(
            "corrected", F.lit(False)
        )
        return (
            correction(df.filter(predicate), time_range)
            .select(unchanged.columns)
            .unionByName(unchanged)
        )

    return correct_matching_rows


def apply_correction(
    table: Table, dates: set[date], correction: Correction, as_of: datetime
) -> None:
    """Apply `correction` to the availability rows for `dates`, setting `updated_at` to `as_of` on changed rows."""
    updated_at = F.when(F.col("corrected"), wall_clock(as_of)).otherwise(
        F.col("updated_at")
    )

    def update_rows(time_range: OpenSpan, df: DataFrame) -> DataFrame:
        return correction(df, time_range).withColumn("updated_at", updated_at)

    for start, end in group_dates_into_ranges(dates):
        dates_in_range = {day for day in dates if start.date() <= day < end.date()}
        table.revise(dates_in_range, partial(update_rows, (start, end)), "corrected")


def _span_from_date(since: datetime | None) -> OpenSpan:
    return None if since is None else datetime.combine(since, time.min), None


def _run_correction(
    warehouse: Warehouse,
    correction: Correction,
    as_of: datetime,
    since: datetime | None,
) -> set[date]:
    table = warehouse.table(AVAILABILITY)
    scan_range = _span_from_date(since)
    dates = collect_dates(
        correction(table.between(*scan_range), scan_range).filter("corrected"),
        "time_interval",
    )
    apply_correction(table, dates, correction, as_of)
    return dates
