"""Build availability from dock readings: minimum bikes and maximum free docks per station and 15-minute interval.

Readings are aggregated before any join, so partial aggregation reduces a high-volume station to a few rows
per interval in each task before the first shuffle. The lookup tables grow with the network, so these steps
never force a broadcast; a lookup is broadcast only after it is found to be small.

Intervals are then repartitioned once, by station and day. Station, location and weather attributes are combined per
station and hour and joined on that partitioning, so the wide, enriched rows are never shuffled.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotide.functions.clock import (
    hour_floor,
    minutes,
    start_of_hour,
    time_bucket,
    wall_clock,
)
from velotide.operators.days import join_by_day
from velotide.operators.merge import latest_per_key
from velotide.plans.locations import station_places
from velotide.plans.zips import find_skewed_zips, join_by_zip
from velotide.schemas import AVAILABILITY, WEATHER_COLUMN_MAPPING

READING_ORDER = ("created_at", "id")
GROUP_KEY = (*AVAILABILITY.key, "station_status")


def hour_slice(as_of: datetime, hours_back: int) -> tuple[datetime, datetime]:
    """Return the start and end of a clock hour: the current hour for 0, the last full hour for 1, and so on."""
    if type(hours_back) is not int or hours_back < 0:
        raise ValueError(
            f"hours_back must be a whole number of at least 0, got {hours_back!r}"
        )
    start = start_of_hour(as_of) - timedelta(hours=hours_back)
    return start, start + timedelta(hours=1)


def filter_hour_slice(
    readings: DataFrame, as_of: datetime, hours_back: int, include_start: bool = False
) -> DataFrame:
    """Filter readings to `hour_slice`. The end is exclusive, as is the start unless `include_start` is set."""
    start, end = map(wall_clock, hour_slice(as_of, hours_back))
    created_at = F.col("created_at")
    return readings.filter(
        (created_at >= start if include_start else created_at > start)
        & (created_at < end)
    )


def filter_keyed(readings: DataFrame) -> DataFrame:
    """Drop readings with a null `station_id`."""
    return readings.filter("station_id IS NOT NULL")


def availability_aggregates() -> list[Column]:
    """Return aggregates for minimum bikes and maximum free docks, computed independently and ignoring nulls."""
    return [
        F.min("available_bikes").alias("available_bikes"),
        F.max("available_docks").alias("available_docks"),
    ]


def rollup_intervals(
    readings: DataFrame, order: Sequence[str] = READING_ORDER
) -> DataFrame:
    """Aggregate by station, 15-minute interval and status; `latest` holds the last reading's `order` columns."""
    columns = {"time_interval": time_bucket("created_at"), "latest": F.struct(*order)}
    return _aggregate_status_groups(
        filter_keyed(readings).withColumns(columns), *GROUP_KEY
    )


def combine_groups(groups: DataFrame) -> DataFrame:
    """Merge status groups that were built from different readings. Duplicate groups don't affect the result."""
    return _aggregate_status_groups(
        _repartition_by_station_day(groups),
        *GROUP_KEY,
        F.to_date("time_interval").alias("day"),
    ).drop("day")


def _aggregate_status_groups(df: DataFrame, *key: Column | str) -> DataFrame:
    return df.groupBy(*key).agg(
        *availability_aggregates(), F.max("latest").alias("latest")
    )


def _repartition_by_station_day(groups: DataFrame) -> DataFrame:
    """Repartition by station and day. Each key has few groups, so all downstream steps can reuse this shuffle."""
    return groups.repartition("station_id", F.to_date("time_interval"))


def latest_group_per_interval(groups: DataFrame) -> DataFrame:
    """Keep one status group per station and interval: the one containing the latest reading."""
    # An interval has few groups, so an additional sort before the shuffle would save nothing.
    key = "station_id", F.to_date("time_interval"), "time_interval"
    return latest_per_key(_repartition_by_station_day(groups), key, ["latest"])


def project_station_attributes(stations: DataFrame) -> DataFrame:
    """Select each station's current name and coordinates, aliased to the availability column names."""
    return stations.selectExpr(
        "id AS station_id", "name AS station_name", "latitude", "longitude"
    )


def join_stations(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Add the station's current name and coordinates. Rows for unknown stations are dropped."""
    return df.join(project_station_attributes(stations), "station_id")


def join_locations(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Add the station's `zip`, `borough` and `hood`, or nulls if it has no location."""
    return df.join(station_places(locations), "station_id", "left")


def aliased_weather_columns() -> list[Column]:
    """Return the weather columns aliased to the availability column names."""
    return [
        F.expr(f"{source} AS {target}")
        for target, source in WEATHER_COLUMN_MAPPING.items()
    ]


def hourly_weather(weather: DataFrame) -> DataFrame:
    """Select the eight weather columns, keyed by `zip` and `hour_start`."""
    return weather.select(
        "zip", F.col("timestamp").alias("hour_start"), *aliased_weather_columns()
    )


def join_weather_hour(
    intervals: DataFrame, weather: DataFrame, skewed_zips: Collection[str] = ()
) -> DataFrame:
    """Left join weather on each interval's `zip` and hour. A missing hour yields nulls, with no fallback."""
    keyed = intervals.withColumn("hour_start", hour_floor("time_interval"))
    return join_by_zip(keyed, hourly_weather(weather), "hour_start", skewed_zips).drop(
        "hour_start"
    )


def hourly_context(
    df: DataFrame,
    stations: DataFrame,
    locations: DataFrame,
    weather: DataFrame,
    skewed_zips: Collection[str] = (),
) -> DataFrame:
    """Build hourly station, location and weather attributes for the known stations in `df`.

    Covers every hour from a station's first row of the day to its last. `df` must have `station_id` and `time_interval`;
    in the result, `time_interval` is the start of the hour. See `join_by_zip` for how `skewed_zips` are handled.
    """
    station_days = df.groupBy(
        "station_id", F.to_date("time_interval").alias("day")
    ).agg(
        F.sequence(
            F.hour(F.min("time_interval")), F.hour(F.max("time_interval"))
        ).alias("hours")
    )
    station_hours = join_locations(
        join_stations(station_days, stations), locations
    ).withColumn("hour", F.explode("hours"))
    hour_start = F.col("day").cast("timestamp_ntz") + F.col("hour") * minutes(60)
    return join_weather_hour(
        station_hours.withColumn("time_interval", hour_start).drop(
            "day", "hours", "hour"
        ),
        weather,
        skewed_zips,
    )


def enrich_intervals(intervals: DataFrame, context: DataFrame) -> DataFrame:
    """Join each interval to its `hourly_context` by station and hour. Intervals for unknown stations are dropped."""
    # Hint a sort-merge join: Spark estimates the context's size from its daily rows, before the hours are exploded.
    return join_by_day(
        intervals, context.hint("merge"), AVAILABILITY.key, lasting=minutes(60)
    )


def project_availability(
    readings: DataFrame, stations: DataFrame, locations: DataFrame, weather: DataFrame
) -> DataFrame:
    """Build availability rows from `readings` for stations with a non-null name, without audit columns."""
    groups = rollup_intervals(readings)
    enriched = enrich_intervals(
        latest_group_per_interval(groups),
        hourly_context(
            groups, stations, locations, weather, find_skewed_zips(locations)
        ),
    )
    return enriched.filter("station_name IS NOT NULL").select(
        *AVAILABILITY.data_columns
    )
