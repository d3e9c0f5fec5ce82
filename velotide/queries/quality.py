"""Run the data-quality reports against an export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velotide.plans.locations import flatten_components
from velotide.queries.inputs import read_payloads, table, tables
from velotide.reports import quality
from velotide.schemas import (
    AVAILABILITY,
    DOCKS,
    GEOCODES,
    SNAPSHOTS,
    STATION_LOCATIONS,
    STATIONS,
    WEATHER,
)


def rollup_reading_accounting(spark: SparkSession, folder: str) -> DataFrame:
    """Count the readings used and dropped by the hourly rollup, per date and reason."""
    return quality.rollup_reading_accounting(*tables(spark, folder, DOCKS, STATIONS))


def feed_health(spark: SparkSession, folder: str) -> DataFrame:
    """Count landed, duplicate, unparseable and out-of-order polls per hour."""
    return quality.feed_health(read_payloads(spark, folder, SNAPSHOTS))


def feed_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fields and JSON types observed in the station feed."""
    return quality.feed_schema_drift(read_payloads(spark, folder, SNAPSHOTS))


def flatten_address_components(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the landed geocode responses to one row per address component, with its array index."""
    return flatten_components(read_payloads(spark, folder, GEOCODES))


def station_location_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each station's postal code is missing, conflicting or inconsistent with the feed."""
    return quality.station_location_audit(
        *tables(spark, folder, STATIONS, STATION_LOCATIONS)
    )


def zip_weather_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the station count and weather data coverage for each postal code in use."""
    return quality.zip_weather_coverage(
        *tables(spark, folder, STATION_LOCATIONS, WEATHER)
    )


def availability_drift_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stations and dates whose availability rows differ from the current lookup tables."""
    return quality.availability_drift_audit(
        *tables(spark, folder, AVAILABILITY, STATIONS, STATION_LOCATIONS, WEATHER)
    )


def late_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Report the count and delay of late-arriving readings per hour."""
    return quality.late_readings(table(spark, folder, DOCKS))


def reading_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report polling coverage per station and date."""
    return quality.reading_coverage(*tables(spark, folder, STATIONS, DOCKS))


def stale_contact_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count readings taken more than an hour after the station's last contact, per station and date."""
    return quality.stale_contact_report(table(spark, folder, DOCKS))


def heavy_reporting_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Return stations that account for at least 5% of a date's readings."""
    return quality.heavy_reporting_stations(table(spark, folder, DOCKS))
