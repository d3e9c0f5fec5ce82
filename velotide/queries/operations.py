"""Run the station, bike usage and supply reports against an export."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from velotide.jobs import products
from velotide.queries.defaults import EXPORTED_AT
from velotide.queries.inputs import read_payloads, table, tables, trial
from velotide.reports import stations, supply, usage
from velotide.schemas import AVAILABILITY, DOCKS, SNAPSHOTS, STATION_LOCATIONS, STATIONS


def current_station_board(
    spark: SparkSession, folder: str, as_of: datetime = EXPORTED_AT
) -> DataFrame:
    """Return each station's location, latest reading and reading age."""
    return stations.current_station_board(
        *tables(spark, folder, STATIONS, DOCKS, STATION_LOCATIONS), as_of
    )


def station_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return each station's version history, built from the landed polls."""
    with trial(spark, folder) as (_, warehouse):
        return products.write_station_history(
            read_payloads(spark, folder, SNAPSHOTS), warehouse
        )


def feed_membership_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return stations added to, removed from or absent from the feed."""
    return stations.feed_membership_changes(
        read_payloads(spark, folder, SNAPSHOTS), table(spark, folder, STATIONS)
    )


def compact_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the compacted reading log, with one row per run of unchanged readings."""
    with trial(spark, folder, DOCKS) as (_, warehouse):
        return products.write_compact_readings(warehouse)


def service_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each period in which a station was out of service."""
    return stations.service_outages(table(spark, folder, DOCKS))


def unusable_docks(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of broken or blocked docks per station and date."""
    return stations.unusable_docks(*tables(spark, folder, DOCKS, STATIONS))


def station_hourly_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Count bikes taken and returned per station and hour."""
    return usage.station_hourly_flows(table(spark, folder, DOCKS))


def rebalancing_events(spark: SparkSession, folder: str) -> DataFrame:
    """Detect large changes in a station's bike count that suggest rebalancing by truck."""
    return usage.rebalancing_events(*tables(spark, folder, DOCKS, STATION_LOCATIONS))


def approx_bike_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate p10, p50 and p90 bike counts per postal code and hour of day."""
    return usage.bike_quantiles(*tables(spark, folder, DOCKS, STATION_LOCATIONS))


def approx_empty_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Write hourly sketches and return approximate counts of reporting and empty stations per hour and day."""
    with trial(spark, folder, DOCKS) as (_, warehouse):
        return products.write_station_sketches(warehouse)


def shortage_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return the contiguous periods in which an in-service station was empty or full."""
    return supply.shortage_spells(table(spark, folder, AVAILABILITY))


def station_daily_service(spark: SparkSession, folder: str) -> DataFrame:
    """Count in-service, empty and full intervals per station and date."""
    return supply.station_daily_service(table(spark, folder, AVAILABILITY))


def hood_hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each neighbourhood's average supply by hour and day type."""
    return supply.hood_hourly_profile(table(spark, folder, AVAILABILITY))


def place_supply_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum bikes and free docks per interval at neighbourhood, borough and network level."""
    return supply.place_supply_totals(table(spark, folder, AVAILABILITY))


def emptiest_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five stations per borough that are most often empty during rush hours."""
    return supply.emptiest_stations(table(spark, folder, AVAILABILITY))


def availability_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Return intervals in which a station's bike count is an outlier relative to its baseline."""
    return supply.availability_anomalies(table(spark, folder, AVAILABILITY))


def fill_short_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return forward-filled rows for gaps of up to two hours in each station's time series."""
    return supply.fill_short_gaps(table(spark, folder, AVAILABILITY))
