"""Queries that run a streaming job to completion on a replayed export and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velotide.plans.availability import READING_ORDER
from velotide.queries.inputs import trial
from velotide.schemas import (
    AVAILABILITY,
    DOCKS,
    FORECASTS,
    SNAPSHOTS,
    STATION_LOCATIONS,
    STATIONS,
    WEATHER,
    WEATHER_COLUMN_MAPPING,
)
from velotide.streaming import availability, loads, monitors


def stream_docks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the readings appended from the poll stream, each with its poll ID and array position."""
    with trial(spark, folder) as (export, warehouse):
        loads.stream_docks(export.replay(SNAPSHOTS), warehouse).awaitTermination()
    return (
        warehouse.table(DOCKS).read().select(*DOCKS.lineage, *DOCKS.columns).drop("id")
    )


def stream_upsert_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stations after upserting the poll stream, each with its source entry's fetch time."""
    with trial(spark, folder, STATIONS) as (export, warehouse):
        loads.stream_upsert_stations(
            export.replay(SNAPSHOTS), warehouse
        ).awaitTermination()
    return (
        warehouse.table(STATIONS)
        .read()
        .selectExpr(*STATIONS.data_columns, "fetched_at AS last_fetched_at")
    )


def stream_upsert_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert streamed weather responses into an empty table and return the hourly rows with fetch times."""
    with trial(spark, folder) as (export, warehouse):
        loads.stream_upsert_weather(
            export.replay(FORECASTS), warehouse
        ).awaitTermination()
    return warehouse.table(WEATHER).read().select(*WEATHER.data_columns, "fetched_at")


def stream_new_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the geocode requests emitted when stations without a location first appear in the poll stream."""
    with trial(spark, folder, STATION_LOCATIONS) as (export, warehouse):
        loads.stream_new_stations(
            export.replay(SNAPSHOTS), warehouse
        ).awaitTermination()
    return warehouse.read(loads.NEW_STATION_REQUESTS)


def stream_refresh_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Return the availability rows whose forecast was replaced by an observation from the weather stream."""
    with trial(spark, folder, AVAILABILITY) as (export, warehouse):
        loads.stream_refresh_weather(
            export.replay(FORECASTS), warehouse
        ).awaitTermination()
    return warehouse.read(loads.WEATHER_CORRECTIONS)


def stream_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Return availability built from readings in arrival order, including late-arriving readings."""
    with trial(spark, folder, STATIONS, STATION_LOCATIONS, WEATHER) as (
        export,
        warehouse,
    ):
        availability.stream_availability(
            export.replay_readings("id"), warehouse
        ).awaitTermination()
    return warehouse.read(AVAILABILITY).select(*AVAILABILITY.data_columns)


def stream_feed_to_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Return availability built directly from the poll stream, without station name and coordinates."""
    with trial(spark, folder, STATION_LOCATIONS, WEATHER) as (export, warehouse):
        availability.stream_feed_to_availability(
            export.replay(SNAPSHOTS), warehouse
        ).awaitTermination()
    return warehouse.read(AVAILABILITY).select(
        *AVAILABILITY.key,
        "station_status",
        "available_bikes",
        "available_docks",
        "zip",
        "borough",
        "hood",
        *WEATHER_COLUMN_MAPPING,
    )


def stream_enrich_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return streamed readings for known stations, enriched with station, location and weather data."""
    with trial(spark, folder, STATIONS, STATION_LOCATIONS, WEATHER) as (
        export,
        warehouse,
    ):
        availability.stream_enrich_readings(
            export.replay_readings("id"), warehouse
        ).awaitTermination()
    return warehouse.read(availability.ENRICHED_READINGS)


def stream_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return min bikes and max docks per station and status for 15-minute windows closed by the watermark."""
    with trial(spark, folder) as (export, warehouse):
        monitors.stream_rollup(
            export.replay_readings(*READING_ORDER), warehouse
        ).awaitTermination()
    return monitors.read_committed_rows(warehouse, monitors.CLOSED_INTERVALS)


def stream_silent_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the session windows that closed because a station stopped reporting."""
    with trial(spark, folder) as (export, warehouse):
        monitors.stream_silent_stations(
            export.replay_readings(*READING_ORDER), warehouse
        ).awaitTermination()
    return monitors.read_committed_rows(warehouse, monitors.SILENT_STATIONS)


def stream_shortage_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the alerts for in-service stations that had no bikes for 30 minutes."""
    with trial(spark, folder) as (export, warehouse):
        monitors.stream_shortage_alerts(
            export.replay_readings(*READING_ORDER), warehouse
        ).awaitTermination()
    return warehouse.read(monitors.SHORTAGE_ALERTS)


def stream_zip_shortage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of readings with no bikes per ZIP code over one-hour sliding windows."""
    with trial(spark, folder, STATION_LOCATIONS) as (export, warehouse):
        monitors.stream_zip_shortage(
            export.replay_readings(*READING_ORDER), warehouse
        ).awaitTermination()
    return warehouse.read(monitors.ZIP_SHORTAGE)
