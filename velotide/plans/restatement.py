"""Restate locations and availability when a newer geocode result arrives for an already geocoded station."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotide.functions.clock import hour_floor
from velotide.operators.lookups import lookup_join
from velotide.operators.merge import first_per_key, latest_per_key
from velotide.plans.availability import hourly_weather
from velotide.plans.locations import PLACE_COLUMNS
from velotide.schemas import WEATHER_COLUMN_MAPPING

# Maps each place column in availability to its source column in locations.
PLACE_COLUMN_MAPPING = {"zip": "zip", "borough": "borough", "hood": "hood_1"}


def apply_newer_places(geocode_results: DataFrame, locations: DataFrame) -> DataFrame:
    """For stations with newer geocode results, return the first location row updated with the latest result's place.

    A result qualifies if it passed validation, has a postal code, and was fetched after that row was created. The row
    keeps its `id` and `created_at`; `response_id` identifies the result and `moved` flags whether the place changed.
    """
    first_locations = first_per_key(locations, ["station_id"], ["id"])
    stored = first_locations.select(
        "station_id", F.struct("id", "created_at", *PLACE_COLUMNS).alias("stored")
    )
    valid_results = geocode_results.filter("reason IS NULL AND zip IS NOT NULL")
    newer_results = lookup_join(valid_results, stored, ["station_id"]).filter(
        "created_at > stored.created_at"
    )
    place_changed = " OR ".join(
        f"{name} IS DISTINCT FROM stored.{name}" for name in PLACE_COLUMNS
    )
    return latest_per_key(
        newer_results, ["station_id"], ["fetched_at", "response_id"]
    ).selectExpr(
        "stored.id",
        "station_id",
        *PLACE_COLUMNS,
        "stored.created_at",
        "response_id",
        f"{place_changed} AS moved",
    )


def misplaced_rows(availability: DataFrame, places: DataFrame) -> DataFrame:
    """Return rows whose place differs from `places`, with the new place, its `response_id`, and prior values as `old_*`."""
    place = F.struct(
        *(
            F.col(source).alias(target)
            for target, source in PLACE_COLUMN_MAPPING.items()
        )
    ).alias("place")
    joined = lookup_join(
        availability, places.select("station_id", "response_id", place), ["station_id"]
    )
    changed = joined.filter(
        " OR ".join(
            f"{name} IS DISTINCT FROM place.{name}" for name in PLACE_COLUMN_MAPPING
        )
    )
    old_columns = {f"old_{name}": F.col(name) for name in PLACE_COLUMN_MAPPING}
    return changed.withColumns(
        old_columns | {name: F.col(f"place.{name}") for name in PLACE_COLUMN_MAPPING}
    ).drop("place")


def restate_weather(restated: DataFrame, weather: DataFrame) -> DataFrame:
    """Rejoin weather for rows whose postal code changed, with nulls if there is no match. Other rows are unchanged."""
    is_same_zip = F.col("zip").eqNullSafe(F.col("old_zip"))
    with_new_zip = (
        restated.filter(~is_same_zip)
        .drop(*WEATHER_COLUMN_MAPPING)
        .withColumn("hour_start", hour_floor("time_interval"))
    )
    with_new_weather = lookup_join(
        with_new_zip, hourly_weather(weather), ["zip", "hour_start"], "left"
    ).drop("hour_start")
    return restated.filter(is_same_zip).unionByName(with_new_weather)
