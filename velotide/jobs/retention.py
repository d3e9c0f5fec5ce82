"""Retention: delete expired readings and archived polls once their data is present downstream.

Polls are deleted first, because their readings are needed to verify that they were loaded. Then, in two-week batches,
intervals missing from `availability` are rolled up from the old readings, and only readings covered by the stored rows
are deleted. Each step works from the current table state, so rerunning an interrupted job gives the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotide.functions.clock import start_of_hour, wall_clock
from velotide.jobs.rollups import read_hourly_context, build_complete_intervals
from velotide.operators.merge import IS_NEW, build_change_rows, with_stored
from velotide.plans import retention
from velotide.plans.availability import (
    latest_group_per_interval,
    enrich_intervals,
    rollup_intervals,
)
from velotide.plans.retention import EXPIRED
from velotide.schemas import AVAILABILITY, DOCKS, STATIONS_RAW, TableSpec
from velotide.session import checkpoint, scratch_scope
from velotide.sources.spans import TimeRange, get_ranges_between
from velotide.sources.warehouse import Warehouse

_TABLES = (STATIONS_RAW, DOCKS, AVAILABILITY)

# A transform that adds the `expired` flag column to a table's rows.
ExpiryMarker = Callable[[DataFrame], DataFrame]


def expire_old_readings(
    warehouse: Warehouse,
    as_of: datetime,
    reading_days: int = 3,
    poll_hours: int = 2,
    report_only: bool = False,
    since: datetime | None = None,
    count_late: bool = False,
) -> DataFrame:
    """Roll up and then delete old readings and archived polls, retaining any that are still missing downstream.

    Polls are retained for `poll_hours`. Readings are retained for the date of `as_of` and the preceding `reading_days`,
    and at least as long as the polls from the same hour. An old reading is held back while its station is unknown or
    unnamed and no finalized availability row covers it. An old poll is held back while any of its valid entries has no
    reading; `repair-docks` backfills those.

    A finalized row is assumed to include all of its readings. With `count_late`, it is first reconciled against them
    so that late-arriving readings aren't lost. This can change only the row's status and counts.

    Returns row counts per table and date: before, added, removed, held and after. `report_only` is a dry run that
    reports the same counts without modifying any table. `since` skips partitions before its date. Files with no
    expired rows are left untouched.
    """
    if min(reading_days, poll_hours) < 0:
        raise ValueError("reading_days and poll_hours must be at least 0")
    start = since and datetime.combine(since, time.min)
    poll_cutoff = as_of - timedelta(hours=poll_hours)
    reading_cutoff = datetime.combine(as_of, time.min) - timedelta(days=reading_days)
    cutoffs = {
        STATIONS_RAW: poll_cutoff,
        DOCKS: min(reading_cutoff, start_of_hour(poll_cutoff)),
    }

    def read_tables() -> dict[TableSpec, DataFrame]:
        return {spec: warehouse.read(spec, start) for spec in _TABLES}

    counts_before = checkpoint(
        retention.count_rows_by_partition(read_tables(), cutoffs)
    )
    if report_only:
        retained = _preview_expiry(warehouse, as_of, start, cutoffs)
    else:
        _expire_rows(warehouse, as_of, start, cutoffs, count_late)
        retained = read_tables()
    return retention.compare_partition_counts(
        counts_before, checkpoint(retention.count_rows_by_partition(retained, cutoffs))
    )


def _expire_rows(
    warehouse: Warehouse,
    as_of: datetime,
    start: datetime | None,
    cutoffs: Mapping[TableSpec, datetime],
    count_late: bool,
) -> None:
    archive, docks, availability = map(warehouse.table, _TABLES)
    for span in get_ranges_between(archive.dates(), start, cutoffs[STATIONS_RAW]):
        with scratch_scope(warehouse.spark):
            archive.expire(span, _build_poll_marker(warehouse, span), EXPIRED)
    for span in get_ranges_between(docks.dates(), start, cutoffs[DOCKS]):
        if count_late:
            availability.put(
                _recount_intervals(warehouse, as_of, span), rebalance=False
            )
        with scratch_scope(warehouse.spark):
            missing_intervals = _find_missing_intervals(warehouse, span)
            availability.put(
                _roll_up_missing_intervals(missing_intervals, warehouse, as_of, span),
                rebalance=False,
            )
            docks.expire(
                span,
                _build_reading_marker(
                    missing_intervals, availability.between(*span), span
                ),
                EXPIRED,
            )


def _preview_expiry(
    warehouse: Warehouse,
    as_of: datetime,
    start: datetime | None,
    cutoffs: Mapping[TableSpec, datetime],
) -> dict[TableSpec, DataFrame]:
    """Return the rows that each table would contain after `_expire_rows`."""
    retained = {
        spec: warehouse.read(spec, max(cutoff, start or cutoff))
        for spec, cutoff in cutoffs.items()
    }
    retained[AVAILABILITY] = warehouse.read(AVAILABILITY, start)

    def add_rows(spec: TableSpec, rows: DataFrame) -> None:
        retained[spec] = retained[spec].unionByName(rows.select(*spec.columns))

    for span in get_ranges_between(
        warehouse.dates(STATIONS_RAW), start, cutoffs[STATIONS_RAW]
    ):
        add_rows(
            STATIONS_RAW,
            _build_poll_marker(warehouse, span)(
                warehouse.read(STATIONS_RAW, *span)
            ).filter(~F.col(EXPIRED)),
        )
    for span in get_ranges_between(warehouse.dates(DOCKS), start, cutoffs[DOCKS]):
        missing_intervals = _find_missing_intervals(warehouse, span)
        changes = checkpoint(
            _roll_up_missing_intervals(missing_intervals, warehouse, as_of, span)
        )
        add_rows(AVAILABILITY, changes.filter(IS_NEW))
        add_rows(
            DOCKS,
            _build_reading_marker(missing_intervals, changes, span)(
                warehouse.read(DOCKS, *span)
            ).filter(~F.col(EXPIRED)),
        )
    return retained


def _build_poll_marker(warehouse: Warehouse, span: TimeRange) -> ExpiryMarker:
    unloaded_polls = retention.find_unloaded_polls(
        warehouse.read(STATIONS_RAW, *span), warehouse.read(DOCKS, *span)
    )
    return partial(
        retention.mark_polls, held=checkpoint(unloaded_polls), cutoff=span[1]
    )


def _find_missing_intervals(warehouse: Warehouse, span: TimeRange) -> DataFrame:
    intervals = latest_group_per_interval(
        rollup_intervals(warehouse.read(DOCKS, *span))
    )
    return checkpoint(
        retention.uncovered(intervals, warehouse.read(AVAILABILITY, *span))
    )


def _recount_intervals(
    warehouse: Warehouse, as_of: datetime, span: TimeRange
) -> DataFrame:
    intervals = build_complete_intervals(
        rollup_intervals(warehouse.read(DOCKS, *span)), warehouse, span
    )
    rows = retention.restate_finalized(warehouse.read(AVAILABILITY, *span), intervals)
    return rows.withColumns({"updated_at": wall_clock(as_of), IS_NEW: F.lit(False)})


def _roll_up_missing_intervals(
    missing_intervals: DataFrame, warehouse: Warehouse, as_of: datetime, span: TimeRange
) -> DataFrame:
    """Build availability rows for the `missing_intervals` of named stations, timestamped `as_of` even if unchanged."""
    rows = enrich_intervals(
        missing_intervals, read_hourly_context(missing_intervals, warehouse, span)
    ).filter("station_name IS NOT NULL")
    joined = with_stored(rows, warehouse.read(AVAILABILITY, *span), AVAILABILITY.key)
    return build_change_rows(joined, AVAILABILITY, F.lit(True), as_of)


def _build_reading_marker(
    missing_intervals: DataFrame, availability_rows: DataFrame, span: TimeRange
) -> ExpiryMarker:
    return partial(
        retention.mark_readings,
        held=checkpoint(retention.uncovered(missing_intervals, availability_rows)),
        cutoff=span[1],
    )
