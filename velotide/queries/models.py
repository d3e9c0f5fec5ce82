"""Queries that fit the models on an export."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from velotide.jobs import products
from velotide.models import demand, outlook, weather
from velotide.queries.defaults import HELD_OUT_FROM
from velotide.queries.inputs import read_payloads, table, tables, trial
from velotide.schemas import (
    AVAILABILITY,
    DOCKS,
    FORECASTS,
    STATION_LOCATIONS,
    STATIONS,
    WEATHER,
)


def station_state_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station's probability of being empty or full in two hours, by initial state."""
    return outlook.station_state_outlook(table(spark, folder, AVAILABILITY))


def forecast_bikes(
    spark: SparkSession, folder: str, cutoff: datetime = HELD_OUT_FROM
) -> DataFrame:
    """Return one-hour-ahead bike count forecasts and actual counts for the holdout intervals."""
    with trial(spark, folder, AVAILABILITY) as (_, warehouse):
        return products.train_bike_forecast(warehouse, cutoff)


def predict_empty_station(
    spark: SparkSession, folder: str, cutoff: datetime = HELD_OUT_FROM
) -> DataFrame:
    """Return the probability of a station being empty in one hour, and the outcome, for the holdout intervals."""
    with trial(spark, folder, AVAILABILITY) as (_, warehouse):
        return products.train_empty_forecast(warehouse, cutoff)


def cluster_station_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster stations by weekday availability profile and return each station's type."""
    with trial(spark, folder, AVAILABILITY) as (_, warehouse):
        return products.write_station_types(warehouse)


def fit_weather_turnover_model(spark: SparkSession, folder: str) -> DataFrame:
    """Model daytime bike turnover per borough as a function of temperature, rain and wind."""
    return weather.weather_turnover_model(table(spark, folder, AVAILABILITY))


def correct_forecast_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Return temperature forecasts for hours not yet observed, bias-corrected by lead time."""
    return weather.correct_forecast_temperature(read_payloads(spark, folder, FORECASTS))


def estimate_unmet_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the rides lost while a station was empty or full, per station and date."""
    return demand.estimate_unmet_demand(
        *tables(spark, folder, DOCKS, STATIONS, STATION_LOCATIONS, WEATHER)
    )


def recommend_station_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the docks and bikes each station needs to meet demand, along with its current dock count."""
    return demand.station_size_advice(
        *tables(spark, folder, DOCKS, STATIONS, STATION_LOCATIONS, WEATHER)
    )
