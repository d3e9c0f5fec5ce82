"""Queries that dry-run the load, request and import jobs against an export."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from velotide.jobs import cycle, imports, loads, quarantine, requests
from velotide.plans.snapshots import valid_entries
from velotide.queries.defaults import (
    ALL_LOADED_AT,
    EXPORTED_AT,
    EXPORTED_AT_EPOCH,
    POLLS_LOADED_AT,
)
from velotide.queries.inputs import read_payloads, trial
from velotide.schemas import (
    AVAILABILITY,
    DOCKS,
    FEEDS,
    FORECASTS,
    GEOCODES,
    SNAPSHOTS,
    STATION_LOCATIONS,
    STATIONS,
    STATIONS_RAW,
    STORED_TABLES,
    WEATHER,
)


def ingest_snapshots(
    spark: SparkSession, folder: str, as_of: datetime = POLLS_LOADED_AT
) -> DataFrame:
    """Ingest landed polls into the archive, stations and docks tables and return the appended readings."""
    with trial(spark, folder, STATIONS_RAW, STATIONS, DOCKS) as (export, warehouse):
        loads.ingest_snapshots(export.land(SNAPSHOTS), warehouse, as_of)
    return (
        warehouse.table(DOCKS)
        .read()
        .filter("poll_id IS NOT NULL")
        .select(*DOCKS.columns)
    )


def upsert_stations(
    spark: SparkSession, folder: str, as_of: datetime = POLLS_LOADED_AT
) -> DataFrame:
    """Upsert stations from landed polls and return the full stations table."""
    with trial(spark, folder, STATIONS) as (_, warehouse):
        loads.upsert_stations(
            valid_entries(read_payloads(spark, folder, SNAPSHOTS)), warehouse, as_of
        )
    return warehouse.read(STATIONS)


def archive_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Archive landed polls as compact JSON and return the appended rows."""
    with trial(spark, folder, STATIONS_RAW) as (_, warehouse):
        loads.archive_snapshots(read_payloads(spark, folder, SNAPSHOTS), warehouse)
    appended_df = warehouse.table(STATIONS_RAW).read().filter("poll_id IS NOT NULL")
    return appended_df.select("id", "poll_id", "data", "created_at")


def repair_docks_from_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Recover readings lost by interrupted loads and return them with their source archive ID."""
    with trial(spark, folder, STATIONS_RAW, DOCKS) as (_, warehouse):
        return loads.repair_docks(warehouse)


def resolve_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve missing station locations from landed geocode responses and return the appended rows."""
    with trial(spark, folder, STATIONS, STATION_LOCATIONS) as (export, warehouse):
        previous_max_id = warehouse.table(STATION_LOCATIONS).highest_id()
        loads.resolve_locations(export.land(GEOCODES), warehouse)
    return warehouse.read(STATION_LOCATIONS).filter(f"id > {previous_max_id}")


def ingest_weather(
    spark: SparkSession, folder: str, as_of: datetime = ALL_LOADED_AT
) -> DataFrame:
    """Ingest landed weather responses and return the full weather table."""
    with trial(spark, folder, WEATHER) as (export, warehouse):
        loads.ingest_weather(export.land(FORECASTS), warehouse, as_of)
    return warehouse.read(WEATHER)


def run_update_cycle(
    spark: SparkSession, folder: str, as_of: datetime = ALL_LOADED_AT
) -> DataFrame:
    """Run all loads, the rollup and the weather refresh, and return each table's row count before and after."""
    with trial(spark, folder, *STORED_TABLES) as (export, warehouse):
        return cycle.run_update_cycle(export.land(*FEEDS), warehouse, as_of)


def cold_start_availability(
    spark: SparkSession, folder: str, as_of: datetime = ALL_LOADED_AT
) -> DataFrame:
    """Bootstrap all six tables from landed payloads alone and return the main availability columns."""
    with trial(spark, folder) as (export, warehouse):
        cycle.run_jobs(export.land(*FEEDS), warehouse, as_of)
    return warehouse.read(AVAILABILITY).select(
        *AVAILABILITY.key,
        *("station_name", "station_status", "available_bikes", "available_docks"),
        *("zip", "borough", "hood", "temperature", "weather_status"),
    )


def geocode_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the coordinates that still need a reverse-geocode lookup."""
    with trial(spark, folder, STATIONS, STATION_LOCATIONS) as (_, warehouse):
        return requests.request_geocodes(warehouse)


def forecast_requests(
    spark: SparkSession,
    folder: str,
    instant: int = EXPORTED_AT_EPOCH,
    days_ago: Sequence[int] = (0, 1, 2),
) -> DataFrame:
    """Write and return one weather request (coordinates and time) per ZIP code and day."""
    with trial(spark, folder, STATIONS, STATION_LOCATIONS) as (_, warehouse):
        return requests.request_forecasts(warehouse, instant, days_ago)


def missing_weather_requests(
    spark: SparkSession, folder: str, as_of: datetime = EXPORTED_AT
) -> DataFrame:
    """Write and return the ZIP codes and days whose weather is missing or still a forecast."""
    with trial(spark, folder, AVAILABILITY, WEATHER) as (_, warehouse):
        return requests.request_missing_weather(warehouse, as_of)


def quarantine_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine malformed payloads from all three feeds and return them with their rejection reasons."""
    with trial(spark, folder) as (export, warehouse):
        quarantine.quarantine_payloads(export, warehouse)
    return quarantine.read_quarantined_payloads(warehouse)


def validate_station_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Validate landed station entries and return the rejected rows."""
    with trial(spark, folder) as (export, warehouse):
        rejected_df = quarantine.validate_station_entries(export, warehouse)
    return rejected_df.select("poll_id", "pos", "station_id", "reason", "field")


def validate_weather_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Validate landed hourly weather records and return the rejected rows."""
    with trial(spark, folder) as (export, warehouse):
        rejected_df = quarantine.validate_weather_hours(export, warehouse)
    return rejected_df.select("response_id", "pos", "zip", "epoch", "reason")


def migrate_stored_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the six exported tables into a warehouse and return the copied row counts per table and date."""
    with trial(spark, folder) as (export, warehouse):
        return imports.migrate_stored_tables(export, warehouse)
