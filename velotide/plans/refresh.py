"""Correct availability rows with late-arriving weather or location data.

Each correction returns all input rows, with `corrected` set to true on those it updated. `crowded` lists the
skewed postal codes, which have too many rows for one task; see `plans.zips`.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotide.functions.clock import date_parts, hour_floor, wall_clock
from velotide.functions.status import PREDICTED
from velotide.plans.availability import aliased_weather_columns
from velotide.plans.locations import station_places
from velotide.plans.zips import join_by_zip
from velotide.schemas import WEATHER_COLUMN_MAPPING

CALENDAR_HOUR = "calendar_hour"
DAY_OF_MONTH = "day_of_month"
MATCHES = (CALENDAR_HOUR, DAY_OF_MONTH)

_PLACE = ("zip", "borough", "hood")


def is_stale_forecast(as_of: datetime) -> Column:
    """Check whether a row still holds a forecast although its interval began before `as_of`."""
    return (F.col("weather_status") == PREDICTED) & (
        F.col("time_interval") < wall_clock(as_of)
    )


def lacks_weather() -> Column:
    """Check whether a row has no weather data."""
    return F.isnull("weather_status")


def lacks_place() -> Column:
    """Check whether all of a row's place columns are null."""
    return F.coalesce(*_PLACE).isNull()


def weather_changed(weather: Column) -> Column:
    """Check whether the `weather` struct differs from the row in status or temperature. Nulls don't count as changes."""
    return (weather["weather_status"] != F.col("weather_status")) | (
        weather["temperature"] != F.col("temperature")
    )


def join_weather_refresh(
    availability: DataFrame,
    weather: DataFrame,
    match: str = CALENDAR_HOUR,
    extra: Sequence[str] = (),
    crowded: Collection[str] = (),
) -> DataFrame:
    """Add a `weather` struct with the matching row's `timestamp`, eight weather columns and `extra` columns, or null.

    'calendar_hour' matches the row's own hour. 'day_of_month' is the legacy rule, which ignores month and
    year: among all weather rows for that day and hour, it selects the latest that differs from the row.
    """
    if match not in MATCHES:
        raise ValueError(f"match must be one of {MATCHES}, got {match!r}")
    weather_struct = F.struct("timestamp", *aliased_weather_columns(), *extra)
    if match == CALENDAR_HOUR:
        hourly = weather.select(
            "zip",
            F.col("timestamp").alias("hour_start"),
            weather_struct.alias("weather"),
        )
        keyed = availability.withColumn("hour_start", hour_floor("time_interval"))
        return join_by_zip(keyed, hourly, "hour_start", crowded).drop("hour_start")

    # Collect one element per stored month into an array to avoid join fan-out.
    monthly_weather = F.sort_array(F.collect_list(weather_struct), asc=False).alias(
        "months"
    )
    weather_by_slot = weather.groupBy(
        "zip", _hour_of_month("timestamp").alias("slot")
    ).agg(monthly_weather)
    keyed = availability.withColumn("slot", _hour_of_month("time_interval"))
    return (
        join_by_zip(
            keyed, weather_by_slot, "slot", crowded, day=lambda slot: F.floor(slot / 24)
        )
        .withColumn("weather", F.get(F.filter("months", weather_changed), 0))
        .drop("slot", "months")
    )


def _hour_of_month(time: str) -> Column:
    parts = date_parts(time)
    return parts["day"] * 24 + parts["hour"]


def update_from_weather(joined: DataFrame, needs_update: Column) -> DataFrame:
    """Flag `needs_update` rows as `corrected` and, where `weather` is present, copy its eight columns, including nulls."""
    updates = {
        name: F.expr(f"IF(corrected AND weather IS NOT NULL, weather.{name}, {name})")
        for name in WEATHER_COLUMN_MAPPING
    }
    return joined.withColumn("corrected", needs_update).withColumns(updates)


def refresh_forecasts(
    availability: DataFrame,
    weather: DataFrame,
    as_of: datetime,
    match: str = CALENDAR_HOUR,
    crowded: Collection[str] = (),
) -> DataFrame:
    """Replace stale forecasts on past rows with an observation or a newer forecast."""
    joined = join_weather_refresh(availability, weather, match, crowded=crowded)
    return update_from_weather(
        joined, is_stale_forecast(as_of) & weather_changed(F.col("weather"))
    )


def refreshed_hours(
    availability: DataFrame,
    weather: DataFrame,
    as_of: datetime,
    match: str = CALENDAR_HOUR,
) -> DataFrame:
    """Return the `zip` and `timestamp` of each weather row that `refresh_forecasts` uses, with the `day` it corrects.

    Rows with the same postal code, hour and forecast get the same update, so they are deduplicated before any shuffle.
    """
    stale = availability.filter(is_stale_forecast(as_of)).withColumn(
        "time_interval", hour_floor("time_interval")
    )
    grouped = stale.groupBy("zip", "time_interval", "weather_status", "temperature")
    joined = join_weather_refresh(
        grouped.agg(F.min("station_id").alias("station_id")), weather, match
    )
    day = F.to_date("time_interval").cast("timestamp_ntz").alias("day")
    return (
        joined.filter(weather_changed(F.col("weather")))
        .select("zip", "weather.timestamp", day)
        .distinct()
    )


def fill_weather(
    availability: DataFrame, weather: DataFrame, crowded: Collection[str] = ()
) -> DataFrame:
    """Backfill missing weather on rows whose hour now has weather data."""
    joined = join_weather_refresh(availability, weather, crowded=crowded)
    return update_from_weather(joined, lacks_weather() & F.isnotnull("weather"))


def fill_places(
    availability: DataFrame,
    weather: DataFrame,
    locations: DataFrame,
    crowded: Collection[str] = (),
) -> DataFrame:
    """Backfill the place and its weather on rows with no place, if their station now has one."""
    places = (
        station_places(locations)
        .filter(~lacks_place())
        .select("station_id", F.struct(*_PLACE).alias("place"))
    )
    backfilled = (
        availability.join(places, "station_id", "left")
        .withColumn("placed", lacks_place() & F.isnotnull("place"))
        .withColumns(
            {name: F.expr(f"IF(placed, place.{name}, {name})") for name in _PLACE}
        )
    )
    return update_from_weather(
        join_weather_refresh(backfilled, weather, crowded=crowded), F.col("placed")
    )
