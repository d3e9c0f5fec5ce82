"""Queries that dry-run the availability build and correction jobs against an export."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotide.functions.clock import local_now, wall_clock
from velotide.jobs import corrections, restatement, retention, rollups
from velotide.plans.availability import hour_slice
from velotide.plans.refresh import DAY_OF_MONTH, refresh_forecasts
from velotide.plans.zips import find_skewed_zips
from velotide.queries.defaults import (
    ALL_LOADED_AT,
    EXPIRED_AT,
    EXPORTED_AT,
    REFRESHED_AT,
)
from velotide.queries.inputs import trial
from velotide.schemas import (
    AVAILABILITY,
    DOCKS,
    GEOCODES,
    STATION_LOCATIONS,
    STATIONS,
    STATIONS_RAW,
    WEATHER,
    WEATHER_COLUMN_MAPPING,
)
from velotide.sources.warehouse import Warehouse

_ROLLUP_TABLES = (DOCKS, STATIONS, STATION_LOCATIONS, WEATHER, AVAILABILITY)


def build_availability(
    spark: SparkSession, folder: str, as_of: datetime = EXPORTED_AT, hours_back: int = 1
) -> DataFrame:
    """Run the hourly rollup and return that hour's availability rows."""
    with trial(spark, folder, *_ROLLUP_TABLES) as (_, warehouse):
        rollups.build_availability(warehouse, as_of, hours_back)
    return warehouse.read(AVAILABILITY, *hour_slice(as_of, hours_back))


def backfill_availability(
    spark: SparkSession, folder: str, as_of: datetime = EXPORTED_AT
) -> DataFrame:
    """Roll up all readings and return the full availability table."""
    with trial(spark, folder, *_ROLLUP_TABLES) as (_, warehouse):
        rollups.backfill_availability(warehouse, as_of)
    return warehouse.read(AVAILABILITY)


def catch_up_availability(
    spark: SparkSession, folder: str, as_of: datetime = EXPORTED_AT
) -> DataFrame:
    """Build closed intervals that are missing or were written before they closed, and return their main columns."""
    with trial(spark, folder, *_ROLLUP_TABLES) as (_, warehouse):
        return rollups.catch_up_availability(warehouse, as_of).select(
            *AVAILABILITY.key,
            "action",
            "station_status",
            "available_bikes",
            "available_docks",
            "zip",
            "temperature",
            "weather_status",
        )


def refresh_weather(
    spark: SparkSession, folder: str, as_of: datetime = REFRESHED_AT
) -> DataFrame:
    """Replace stale forecasts with newer weather for the same hour and return the full availability table."""
    with trial(spark, folder, AVAILABILITY, WEATHER) as (_, warehouse):
        corrections.refresh_weather(warehouse, as_of)
    return warehouse.read(AVAILABILITY)


def refresh_weather_day_of_month(
    spark: SparkSession, folder: str, as_of: datetime = REFRESHED_AT
) -> DataFrame:
    """Refresh weather using the legacy day-of-month and hour join; return updated rows, flagging cross-month matches."""
    with trial(spark, folder, AVAILABILITY, WEATHER) as (export, warehouse):
        corrections.refresh_weather(warehouse, as_of, DAY_OF_MONTH)
    # The table doesn't store the source weather timestamp, so recompute it from the job's plan.
    exported_df = export.read(AVAILABILITY)
    refreshed_df = refresh_forecasts(
        exported_df,
        export.read(WEATHER),
        as_of,
        DAY_OF_MONTH,
        find_skewed_zips(exported_df),
    )
    weather_times_df = refreshed_df.filter("corrected").selectExpr(
        *AVAILABILITY.key, "weather.timestamp AS weather_timestamp"
    )
    updated_df = warehouse.read(AVAILABILITY).filter(
        F.col("updated_at") == wall_clock(as_of)
    )
    return updated_df.join(
        weather_times_df.hint("merge"), list(AVAILABILITY.key)
    ).selectExpr(
        *AVAILABILITY.key,
        *WEATHER_COLUMN_MAPPING,
        "weather_timestamp",
        "to_date(weather_timestamp) <> to_date(time_interval) AS other_month",
    )


def fill_missing_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill missing weather and return the updated rows."""
    with trial(spark, folder, AVAILABILITY, WEATHER) as (_, warehouse):
        updated_df = _run_and_read_changes(corrections.fill_missing_weather, warehouse)
        return updated_df.select(*AVAILABILITY.key, "zip", *WEATHER_COLUMN_MAPPING)


def fill_missing_places(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill location and weather for rows built before their station was geocoded, and return those rows."""
    with trial(spark, folder, AVAILABILITY, STATION_LOCATIONS, WEATHER) as (
        _,
        warehouse,
    ):
        updated_df = _run_and_read_changes(corrections.fill_missing_places, warehouse)
        return updated_df.select(
            *AVAILABILITY.key, "zip", "borough", "hood", *WEATHER_COLUMN_MAPPING
        )


def restate_places(
    spark: SparkSession, folder: str, as_of: datetime = ALL_LOADED_AT
) -> DataFrame:
    """Apply newer geocode results to geocoded stations and return the restated rows with their previous ZIP code."""
    with trial(spark, folder, AVAILABILITY, STATION_LOCATIONS, WEATHER) as (
        export,
        warehouse,
    ):
        restatement.restate_places(export.land(GEOCODES), warehouse, as_of)
    log_df = warehouse.read(restatement.RESTATED_ROWS)
    restated_df = warehouse.read(AVAILABILITY).join(
        log_df.hint("merge"), list(AVAILABILITY.key)
    )
    return restated_df.select(
        *AVAILABILITY.key,
        "response_id",
        "old_zip",
        "zip",
        "borough",
        "hood",
        *WEATHER_COLUMN_MAPPING,
    )


def expire_old_readings(
    spark: SparkSession,
    folder: str,
    as_of: datetime = EXPIRED_AT,
    reading_days: int = 3,
    poll_hours: int = 2,
) -> DataFrame:
    """Roll up expired readings, delete them and expired archived polls, and return row counts per table and date."""
    with trial(spark, folder, STATIONS_RAW, *_ROLLUP_TABLES) as (_, warehouse):
        return retention.expire_old_readings(warehouse, as_of, reading_days, poll_hours)


def _run_and_read_changes(
    job: Callable[[Warehouse, datetime], object], warehouse: Warehouse
) -> DataFrame:
    """Run a correction job and return the rows it changed.

    The job runs as of the current time, so no exported row has the same `updated_at`.
    """
    now = local_now(warehouse.zone)
    job(warehouse, now)
    return warehouse.read(AVAILABILITY).filter(F.col("updated_at") == wall_clock(now))
