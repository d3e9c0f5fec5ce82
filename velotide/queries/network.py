"""Queries that run the station network reports against an export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velotide.queries.inputs import table, tables
from velotide.reports import network, rebalancing
from velotide.schemas import AVAILABILITY, DOCKS, STATION_LOCATIONS, STATIONS, WEATHER


def nearest_bike_when_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Find the nearest station with an available bike for each interval in which a station was empty."""
    return network.nearest_bike_when_empty(table(spark, folder, AVAILABILITY))


def neighbour_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate bike counts between stations within walking distance and count the intervals when both were empty."""
    return network.neighbour_correlation(*tables(spark, folder, STATIONS, AVAILABILITY))


def walkable_station_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group stations into connected components, linking those within walking distance of each other."""
    return network.walkable_station_groups(table(spark, folder, STATIONS))


def impute_missing_zips(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing station ZIP codes from neighbouring stations."""
    return network.spread_zips_to_unlocated(
        *tables(spark, folder, STATIONS, STATION_LOCATIONS)
    )


def plan_rebalancing(spark: SparkSession, folder: str) -> DataFrame:
    """Plan bike transfers from stations with a surplus to those with a deficit, shortest trips first."""
    return rebalancing.rebalancing_plan(*tables(spark, folder, DOCKS, STATIONS))


def borrow_nearby_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Impute weather from the nearest ZIP code for availability hours missing from the weather table."""
    return network.borrow_nearby_weather(
        *tables(spark, folder, AVAILABILITY, STATIONS, STATION_LOCATIONS, WEATHER)
    )
