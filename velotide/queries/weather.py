"""Queries that run the weather reports on an export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velotide.queries.inputs import read_payloads, table, tables
from velotide.reports import weather
from velotide.schemas import AVAILABILITY, DOCKS, FORECASTS, STATION_LOCATIONS, WEATHER


def daily_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate weather by ZIP code and date."""
    return weather.daily_weather(table(spark, folder, WEATHER))


def interpolate_weather_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return interpolated values for short gaps in the hourly weather data."""
    return weather.interpolate_weather_gaps(table(spark, folder, WEATHER))


def availability_by_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate bike availability by borough, temperature band and wet or dry weather."""
    return weather.availability_by_weather(table(spark, folder, AVAILABILITY))


def rain_effect_on_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Compare bike turnover in wet and dry hours for each ZIP code."""
    return weather.rain_effect_on_turnover(
        *tables(spark, folder, DOCKS, STATION_LOCATIONS, WEATHER)
    )


def forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute forecast error against later observations, by ZIP code and lead time."""
    return weather.forecast_accuracy(read_payloads(spark, folder, FORECASTS))
