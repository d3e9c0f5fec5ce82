"""Restate existing station locations and their availability history from newer geocode results.

Locations are updated first, so later rollups don't write more rows with the old place. History is then updated in
two-week batches, and only after that is a geocode result marked as applied. Every run retries unapplied results, and
each write covers only rows that still differ, so the job is safe to rerun after a failure between any two writes.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotide.functions.clock import wall_clock
from velotide.jobs.loads import PARSED_GEOCODES, ingest_geocode_responses
from velotide.operators.merge import IS_NEW
from velotide.plans.locations import PLACE_COLUMNS
from velotide.plans.restatement import (
    PLACE_COLUMN_MAPPING,
    misplaced_rows,
    apply_newer_places,
    restate_weather,
)
from velotide.schemas import AVAILABILITY, STATION_LOCATIONS, WEATHER, TableSpec
from velotide.session import checkpoint, scratch_scope
from velotide.sources.landing import Landing
from velotide.sources.spans import TimeRange, collect_dates, group_dates_into_ranges
from velotide.sources.warehouse import Warehouse

APPLIED_GEOCODES = TableSpec(
    "applied_answers",
    {"station_id": "bigint", "response_id": "bigint", "applied_at": "timestamp_ntz"},
    key=("station_id", "response_id"),
)

RESTATED_ROWS = TableSpec(
    "restated_rows",
    {
        **{name: AVAILABILITY.columns[name] for name in AVAILABILITY.key},
        "response_id": "bigint",
        **{f"old_{name}": "string" for name in PLACE_COLUMN_MAPPING},
        "restated_at": "timestamp_ntz",
    },
    key=(*AVAILABILITY.key, "response_id"),
    dated_by=AVAILABILITY.dated_by,
)


def restate_places(
    landing: Landing, warehouse: Warehouse, as_of: datetime
) -> set[date]:
    """Update each located station's location and history from its latest geocode result, if that result is newer.

    The station's first location row is overwritten, preserving its ID and `created_at`. Availability rows with a
    different place are updated, including their weather if the postal code changes; `restated_rows` logs the previous
    values. No rows are inserted or deleted. Returns the changed dates. History isn't read if there are no new results.
    """
    ingest_geocode_responses(landing, warehouse, as_of)
    locations = warehouse.table(STATION_LOCATIONS)
    applied_geocodes = warehouse.table(APPLIED_GEOCODES)
    changed_dates: set[date] = set()
    with scratch_scope(warehouse.spark):
        places = apply_newer_places(warehouse.read(PARSED_GEOCODES), locations.read())
        places = checkpoint(applied_geocodes.unseen(places, APPLIED_GEOCODES.key))
        if places.isEmpty():
            return changed_dates
        location_updates = places.filter("moved").selectExpr(
            "id", *PLACE_COLUMNS, f"false AS {IS_NEW}"
        )
        locations.put(
            locations.read().drop(*PLACE_COLUMNS).join(location_updates, "id")
        )
        for span in group_dates_into_ranges(warehouse.dates(AVAILABILITY)):
            changed_dates |= _restate_history(warehouse, places, as_of, span)
        applied_geocodes.append(places.withColumn("applied_at", wall_clock(as_of)))
    return changed_dates


def _restate_history(
    warehouse: Warehouse, places: DataFrame, as_of: datetime, span: TimeRange
) -> set[date]:
    table = warehouse.table(AVAILABILITY)
    now = wall_clock(as_of)
    with scratch_scope(warehouse.spark):
        stale_rows = checkpoint(misplaced_rows(table.between(*span), places))
        if dates := collect_dates(stale_rows, AVAILABILITY.dated_by):
            # Write the audit log first: once the table is updated, a rerun no longer finds these rows.
            warehouse.table(RESTATED_ROWS).append_new(
                stale_rows.withColumn("restated_at", now)
            )
            weather = warehouse.read(WEATHER, *span).join(
                places.select("zip").distinct(), "zip", "left_semi"
            )
            rows = restate_weather(stale_rows, weather)
            table.put(
                rows.withColumns({"updated_at": now, IS_NEW: F.lit(False)}),
                rebalance=False,
            )
    return dates
