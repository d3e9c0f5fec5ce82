"""Build request tables for the fetchers, which call the geocoder and the weather service outside Spark."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotide.functions.clock import epoch_days_ago, hour_floor
from velotide.functions.geo import has_coordinates, request_key
from velotide.functions.status import OBSERVED
from velotide.plans.locations import anti_join_located


def geocode_requests(stations: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the `latlng` to geocode for each station with no location; it is null if a coordinate is missing."""
    pending = anti_join_located(stations, locations)
    return pending.select(
        "station_id", request_key("latitude", "longitude").alias("latlng")
    )


def required_weather_hours(locations: DataFrame, stations: DataFrame) -> DataFrame:
    """For each postal code, return the id and coordinates of the lowest-id station that has both coordinates."""
    coordinates = stations.filter(has_coordinates()).selectExpr(
        "id AS station_id", "latitude", "longitude"
    )
    candidates = locations.filter("zip IS NOT NULL").join(coordinates, "station_id")
    sample_station = F.min(F.struct("station_id", "latitude", "longitude"))
    return (
        candidates.groupBy("zip")
        .agg(sample_station.alias("sample"))
        .select("zip", "sample.*")
    )


def forecast_requests(
    locations: DataFrame, stations: DataFrame, as_of_epoch: int, days_ago: Iterable[int]
) -> DataFrame:
    """Build one weather request (coordinates and epoch second) per postal code and day offset before `as_of_epoch`."""
    day_offsets = list(days_ago)
    if not day_offsets or any(
        type(offset) is not int or offset < 0 for offset in day_offsets
    ):
        raise ValueError(
            f"days_ago must be one or more whole numbers of at least 0, got {day_offsets}"
        )
    return (
        required_weather_hours(locations, stations)
        .select(
            "zip",
            F.explode(F.lit(sorted(set(day_offsets)))).alias("days_ago"),
            "station_id",
            "latitude",
            "longitude",
        )
        .withColumn("epoch", epoch_days_ago(F.lit(as_of_epoch), "days_ago"))
        .withColumn("request_key", request_key("latitude", "longitude", F.col("epoch")))
    )


def needed_hours(availability: DataFrame) -> DataFrame:
    """Return the distinct (`zip`, `timestamp`) pairs for which availability needs weather."""
    with_zip = availability.filter("zip IS NOT NULL")
    return with_zip.select(
        "zip", hour_floor("time_interval").alias("timestamp")
    ).distinct()


def missing_weather_requests(
    availability: DataFrame, weather: DataFrame, today: date
) -> DataFrame:
    """Return the postal codes and dates where availability needs weather hours that are missing or not yet observed."""
    return (
        needed_hours(availability)
        .join(weather, ["zip", "timestamp"], "left")
        .withColumn("dt", F.to_date("timestamp"))
        .groupBy("zip", "dt", F.expr(f"datediff(DATE '{today}', dt) AS days_ago"))
        .agg(
            F.count("*").alias("needed_hours"),
            F.count_if(F.isnull("status")).alias("missing_hours"),
            F.count_if(F.col("status") != OBSERVED).alias("unobserved_hours"),
        )
        .filter("missing_hours + unobserved_hours > 0")
    )
