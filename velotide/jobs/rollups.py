"""Jobs that aggregate stored readings into the availability table."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotide.functions.clock import INTERVAL_MINUTES, minutes, start_of_hour
from velotide.jobs.quarantine import REJECTED_AVAILABILITY
from velotide.operators.crowds import is_small
from velotide.operators.merge import (
    IS_NEW,
    build_change_rows,
    upsert_changes,
    with_stored,
)
from velotide.plans.availability import (
    latest_group_per_interval,
    enrich_intervals,
    filter_hour_slice,
    hour_slice,
    hourly_context,
    rollup_intervals,
)
from velotide.plans.retention import merge_finalized_intervals
from velotide.plans.zips import find_skewed_zips
from velotide.schemas import AVAILABILITY, DOCKS, STATION_LOCATIONS, STATIONS, WEATHER
from velotide.session import checkpoint
from velotide.sources.spans import TimeRange, get_ranges_between
from velotide.sources.warehouse import Warehouse

_MISSING_NAME_FILTER = "station_name IS NULL"


def build_availability(
    warehouse: Warehouse,
    as_of: datetime,
    hours_back: int = 1,
    include_start: bool = False,
) -> None:
    """Run the hourly rollup. `hours_back` is 0 for the current hour and 1 for the last complete hour.

    A reading taken exactly on the hour is included only with `include_start`.
    """
    hour_range = hour_slice(as_of, hours_back)
    readings = filter_hour_slice(
        warehouse.read(DOCKS, *hour_range), as_of, hours_back, include_start
    )
    upsert_intervals(rollup_intervals(readings), warehouse, as_of, hour_range)


def backfill_availability(
    warehouse: Warehouse,
    as_of: datetime,
    start: datetime | None = None,
    end: datetime | None = None,
) -> None:
    """Roll up all readings with `start <= created_at < end` in one run, including late-arriving data.

    The bounds must align to 15-minute boundaries, or an interval would be rebuilt from partial data. For dates past
    retention, late readings are merged into the stored rows instead of replacing them; see `build_complete_intervals`.
    """
    for bound in filter(None, (start, end)):
        if bound.minute % INTERVAL_MINUTES or bound.second or bound.microsecond:
            raise ValueError(
                f"{bound} is not the start of a {INTERVAL_MINUTES}-minute interval"
            )
    if start and end and start >= end:
        raise ValueError(f"start {start} must be before end {end}")
    for span in get_ranges_between(warehouse.dates(DOCKS), start, end):
        upsert_intervals(
            rollup_intervals(warehouse.read(DOCKS, *span)), warehouse, as_of, span
        )


def catch_up_availability(
    warehouse: Warehouse, as_of: datetime, since: datetime | None = None
) -> DataFrame:
    """For completed hours, build the intervals that are missing or were written before the interval ended.

    Returns the written rows with an `action` of 'insert' or 'replace'. All are timestamped with `as_of`, even if
    unchanged, so later runs don't reprocess them. `since` skips hours before the one it falls in.
    """
    table = warehouse.table(AVAILABILITY)
    written_rows = table.read([]).withColumn(IS_NEW, F.lit(True))
    for span in get_ranges_between(
        warehouse.dates(DOCKS), since and start_of_hour(since), start_of_hour(as_of)
    ):
        written_rows = written_rows.unionByName(
            _compute_catch_up_changes(warehouse, as_of, span)
        )
    return written_rows.withColumn(
        "action", F.expr(f"IF({IS_NEW}, 'insert', 'replace')")
    ).drop(IS_NEW)


def read_hourly_context(
    rows: DataFrame, warehouse: Warehouse, span: TimeRange
) -> DataFrame:
    """Build the `hourly_context` for `rows` from the current tables. The rows must fall within `span`."""
    start, end = span
    stations = warehouse.read(STATIONS)
    locations = warehouse.read(STATION_LOCATIONS)
    weather = warehouse.read(WEATHER, start_of_hour(start), end)
    # Broadcast explicitly: Spark estimates size from the underlying files, not the few hours selected from them.
    if is_small(weather):
        return hourly_context(rows, stations, locations, F.broadcast(weather))
    return hourly_context(
        rows, stations, locations, weather, find_skewed_zips(locations)
    )


def build_complete_intervals(
    status_groups: DataFrame, warehouse: Warehouse, span: TimeRange
) -> DataFrame:
    """Build intervals from `status_groups`, accounting for readings deleted by retention.

    The groups must fall within `span`. If it has no expired dates, as in the hourly job, no extra data is read.
    """
    start, end = span
    if expired_dates := {
        day
        for day in warehouse.expired_dates(DOCKS)
        if start.date() <= day <= end.date()
    }:
        status_groups = merge_finalized_intervals(
            status_groups,
            warehouse.table(AVAILABILITY).between(start, end, expired_dates),
        )
    return latest_group_per_interval(status_groups)


def build_enriched_intervals(
    status_groups: DataFrame, warehouse: Warehouse, span: TimeRange
) -> DataFrame:
    """Enrich the output of `build_complete_intervals` with the currently stored station, location and weather data."""
    return enrich_intervals(
        build_complete_intervals(status_groups, warehouse, span),
        read_hourly_context(status_groups, warehouse, span),
    )


def upsert_intervals(
    status_groups: DataFrame, warehouse: Warehouse, as_of: datetime, span: TimeRange
) -> None:
    """Upsert the intervals built from `status_groups`, which must fall within `span`."""
    upsert_availability(
        build_enriched_intervals(status_groups, warehouse, span), warehouse, as_of, span
    )


def upsert_availability(
    rows: DataFrame, warehouse: Warehouse, as_of: datetime, span: TimeRange
) -> None:
    """Upsert availability rows, which must fall within `span`. Existing rows keep their original `station_name`.

    Rows without a station name are routed to quarantine in the same pass.
    """
    table = warehouse.table(AVAILABILITY)
    changes = upsert_changes(
        table.between(*span), rows, AVAILABILITY, as_of, withhold=_MISSING_NAME_FILTER
    )
    table.put(
        changes,
        rebalance=False,
        divert=partial(_quarantine_unnamed_rows, warehouse, span),
    )


def _compute_catch_up_changes(
    warehouse: Warehouse, as_of: datetime, span: TimeRange
) -> DataFrame:
    table = warehouse.table(AVAILABILITY)
    status_groups = rollup_intervals(warehouse.read(DOCKS, *span))
    rows = enrich_intervals(
        latest_group_per_interval(status_groups),
        read_hourly_context(status_groups, warehouse, span),
    )
    joined = with_stored(rows, table.between(*span), AVAILABILITY.key)
    written_early = F.col("stored.updated_at") < F.col("time_interval") + minutes(
        INTERVAL_MINUTES
    )
    pending = joined.filter(
        F.isnull("stored") | written_early | F.expr(_MISSING_NAME_FILTER)
    )
    changes = checkpoint(
        build_change_rows(
            pending, AVAILABILITY, F.lit(True), as_of, withhold=_MISSING_NAME_FILTER
        )
    )
    table.put(
        changes,
        rebalance=False,
        divert=partial(_quarantine_unnamed_rows, warehouse, span),
    )
    return changes.filter(F.isnotnull(IS_NEW))


def _quarantine_unnamed_rows(
    warehouse: Warehouse, span: TimeRange, nameless: DataFrame
) -> None:
    table = warehouse.table(REJECTED_AVAILABILITY)
    rows = nameless.selectExpr(
        *AVAILABILITY.key,
        "'nameless_station' AS reason",
        "'station_name' AS field",
        "to_json(struct(station_status, available_bikes, available_docks)) AS content",
    )
    table.put(upsert_changes(table.between(*span), rows, REJECTED_AVAILABILITY))
