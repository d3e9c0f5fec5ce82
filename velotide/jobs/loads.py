"""Incremental loads from the landing zone into warehouse tables. Each load reads only new files; see `intake`."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotide.functions.clock import is_valid_epoch, local_now, wall_clock
from velotide.jobs.intake import FILE_LEDGERS, MetricsCallback, load_new_files
from velotide.jobs.quarantine import quarantine_rejects
from velotide.operators.conform import filter_accepted
from velotide.operators.crowds import is_small
from velotide.operators.ordering import assign_ids
from velotide.plans import locations, snapshots, weather
from velotide.plans.payloads import require_date
from velotide.schemas import (
    DOCKS,
    FORECASTS,
    GEOCODES,
    LANDED_FILE_TYPE,
    SNAPSHOTS,
    STATION_LOCATIONS,
    STATIONS,
    STATIONS_RAW,
    WEATHER,
    TableSpec,
)
from velotide.session import checkpoint, run_concurrently, scratch_scope
from velotide.sources.landing import Landing
from velotide.sources.warehouse import Warehouse

# Staging table for the place parsed from each readable geocode response. Rows that fail validation have a `reason`.
# Results are kept here so they can be applied once their station is loaded.
PARSED_GEOCODES = TableSpec(
    "geocode_answers",
    {
        **dict.fromkeys(
            ["response_id", "station_id", "fetched_at", "deliveries"], "bigint"
        ),
        **dict.fromkeys(
            [*locations.PLACE_COLUMNS, "reason", "field", "content"], "string"
        ),
        "created_at": "timestamp_ntz",
        "file": LANDED_FILE_TYPE,
    },
    key=("response_id",),
)


def _skip_metrics(_checked: DataFrame) -> None:
    """No-op metrics callback for streaming jobs, which track processed files in their checkpoint."""


def load_landed_files(
    landing: Landing, warehouse: Warehouse, as_of: datetime, keep_newer: bool = False
) -> None:
    """Load new files from all three feeds. Polls load first so new stations can be located in the same run."""
    ingest_snapshots(landing, warehouse, as_of, keep_newer)
    run_concurrently(
        warehouse.spark,
        lambda: resolve_locations(landing, warehouse, as_of),
        lambda: ingest_weather(landing, warehouse, as_of, keep_newer),
    )


def landed_files(warehouse: Warehouse) -> DataFrame:
    """Return the file ledger: each processed `file` with its `source`, load time and load metrics.

    Of a file's `deliveries`, `repeats` counts duplicates and `unreadable` counts non-duplicates that were quarantined.
    `accepted` counts the valid entries or hours in the remaining payloads or, for geocodes, the responses used for a
    station location so far. `waited` counts those responses used in a later run than the one that loaded the file.
    """
    ledgers = (
        warehouse.read(spec).selectExpr(f"'{feed.source}' AS source", "*")
        for feed, spec in FILE_LEDGERS.items()
    )
    located = warehouse.read_dates(STATION_LOCATIONS, lineage=True).select(
        "response_id", "located_at"
    )
    applied_counts = (
        warehouse.read(PARSED_GEOCODES)
        .join(located, "response_id")
        .groupBy("file", "located_at")
        .count()
    )
    geocode_metrics = (
        applied_counts.join(warehouse.read(FILE_LEDGERS[GEOCODES]), "file")
        .groupBy("file")
        .agg(
            F.expr("sum(count) AS used"),
            F.expr("sum(IF(located_at > loaded_at, count, 0)) AS waited"),
        )
    )
    return (
        reduce(DataFrame.unionByName, ledgers)
        .join(geocode_metrics, "file", "left")
        .selectExpr(
            "* EXCEPT (valid, used, waited)",
            f"IF(source = '{GEOCODES.source}', coalesce(used, 0), valid) AS accepted",
            "coalesce(waited, 0) AS waited",
        )
    )


def ingest_snapshots(
    landing: Landing, warehouse: Warehouse, as_of: datetime, keep_newer: bool = False
) -> None:
    """Load new polls: archive each poll, upsert its stations and append one reading per valid entry.

    Each station is overwritten by its latest entry in this run, even if that entry is older than the stored row.
    With `keep_newer`, a newer row from an earlier run is preserved.
    """

    def process_batch(polls: DataFrame, record_metrics: MetricsCallback) -> None:
        write_polls(polls, warehouse, as_of, keep_newer, record_metrics)

    load_new_files(landing, warehouse, SNAPSHOTS, as_of, process_batch)


def write_polls(
    polls: DataFrame,
    warehouse: Warehouse,
    as_of: datetime,
    keep_newer: bool = False,
    record_metrics: MetricsCallback = _skip_metrics,
) -> DataFrame:
    """Write `polls` to the archive, docks, stations and quarantine tables concurrently; return the valid entries."""

    def write_entries() -> DataFrame:
        validated = checkpoint(snapshots.storable_entries(polls))
        entries = filter_accepted(validated)
        run_concurrently(
            warehouse.spark,
            lambda: append_docks(entries, warehouse),
            lambda: upsert_stations(entries, warehouse, as_of, keep_newer),
            lambda: quarantine_rejects(validated, SNAPSHOTS, warehouse),
            lambda: record_metrics(validated),
        )
        return entries

    entries, _ = run_concurrently(
        warehouse.spark, write_entries, lambda: archive_snapshots(polls, warehouse)
    )
    return entries


def archive_snapshots(polls: DataFrame, warehouse: Warehouse) -> None:
    """Append unarchived polls with valid JSON and a valid timestamp to `stations_raw`, assigning IDs in fetch order.

    Deduplication and ID assignment use only the key columns. Payloads are shuffled once and never sorted for a join.
    """
    archive = warehouse.table(STATIONS_RAW)
    with scratch_scope(warehouse.spark):
        compacted = checkpoint(
            snapshots.project_archive(polls.filter(is_valid_epoch("fetched_at")))
        )
        rows = compacted.filter("data IS NOT NULL")
        key_columns = list(snapshots.POLL_ORDER)
        new_keys = checkpoint(
            archive.unseen(rows.drop("data"), ["poll_id"]).select(*key_columns)
        )
        ids = assign_ids(new_keys, archive.highest_id(), key_columns).distinct()
        if is_small(new_keys):
            archive.append(rows.join(F.broadcast(ids), key_columns))
        else:
            archive.append(
                rows.join(ids.hint("shuffle_hash"), key_columns), rebalance=False
            )


def upsert_stations(
    entries: DataFrame, warehouse: Warehouse, as_of: datetime, keep_newer: bool = False
) -> None:
    """Upsert each station from its latest valid entry. Stations no longer in the feed are retained."""
    warehouse.table(STATIONS).upsert(
        snapshots.project_stations(entries), as_of, keep_newer
    )


def append_docks(entries: DataFrame, warehouse: Warehouse) -> None:
    """Append one reading per valid entry, even if its values are unchanged. Entries already stored are skipped."""
    docks = warehouse.table(DOCKS)
    readings = docks.unseen(snapshots.project_docks(entries), ["poll_id", "pos"])
    docks.append(assign_ids(readings, docks.highest_id(), snapshots.POLL_ORDER, "pos"))


def repair_docks(
    warehouse: Warehouse, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Backfill readings that exist in archived polls but are missing from `docks`, and return them.

    They are stored with their poll ID, so rerunning the load that missed them won't create duplicates.
    """
    docks = warehouse.table(DOCKS)
    archive = warehouse.table(STATIONS_RAW).between(start, end)
    missing_readings = checkpoint(
        snapshots.find_missing_readings(archive, docks.read_around(archive))
    )
    docks.append(
        assign_ids(missing_readings, docks.highest_id(), ["archive_id"], "pos")
    )
    return missing_readings.drop(*DOCKS.lineage)


def resolve_locations(
    landing: Landing, warehouse: Warehouse, as_of: datetime | None = None
) -> None:
    """Set the location of each unlocated station from its earliest readable geocode response.

    Existing locations are never updated, even if they have no place. A station without a usable response stays
    pending. A result for an unknown station is applied once that station is loaded, even if the source file is gone.
    """
    as_of = as_of or local_now(warehouse.zone)
    ingest_geocode_responses(landing, warehouse, as_of)
    table = warehouse.table(STATION_LOCATIONS)
    with scratch_scope(warehouse.spark):
        geocodes = locations.earliest_geocode_results(
            warehouse.read(PARSED_GEOCODES), warehouse.read(STATIONS), table.read()
        )
        geocodes = checkpoint(geocodes.withColumn("located_at", wall_clock(as_of)))
        run_concurrently(
            warehouse.spark,
            lambda: table.append(
                assign_ids(
                    filter_accepted(geocodes), table.highest_id(), ["station_id"]
                )
            ),
            lambda: quarantine_rejects(geocodes, GEOCODES, warehouse),
        )


def ingest_geocode_responses(
    landing: Landing, warehouse: Warehouse, as_of: datetime
) -> None:
    """Parse each new geocode response once, writing it to `geocode_answers` or, if unreadable, to quarantine."""

    def process_batch(responses: DataFrame, record_metrics: MetricsCallback) -> None:
        places = checkpoint(locations.parse_response_places(responses))
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.table(PARSED_GEOCODES).append_new(
                places.filter("readable")
            ),
            lambda: quarantine_rejects(
                places.filter("NOT readable"), GEOCODES, warehouse
            ),
            lambda: record_metrics(places),
        )

    load_new_files(landing, warehouse, GEOCODES, as_of, process_batch)


def ingest_weather(
    landing: Landing, warehouse: Warehouse, as_of: datetime, keep_newer: bool = False
) -> None:
    """Load new weather responses, labelling each hourly record as observed or predicted.

    Records are upserted by postal code and time. With `keep_newer`, only a later fetch overwrites a stored row.
    """

    def process_batch(responses: DataFrame, record_metrics: MetricsCallback) -> None:
        upsert_weather(responses, warehouse, as_of, keep_newer, record_metrics)

    load_new_files(landing, warehouse, FORECASTS, as_of, process_batch)


def upsert_weather(
    responses: DataFrame,
    warehouse: Warehouse,
    as_of: datetime,
    keep_newer: bool = False,
    record_metrics: MetricsCallback = _skip_metrics,
) -> None:
    """Upsert the hourly records in `responses` that pass validation and have a valid date; quarantine the rest."""
    with scratch_scope(warehouse.spark):
        validated = checkpoint(
            require_date(weather.explode_weather_hours(responses), "epoch", "time")
        )
        latest = weather.latest_weather(filter_accepted(validated), warehouse.zone)
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.table(WEATHER).upsert(latest, as_of, keep_newer),
            lambda: quarantine_rejects(validated, FORECASTS, warehouse),
            lambda: record_metrics(validated),
        )
