"""Spatial reports on stations and their neighbours. Distances are great-circle metres, rounded.

Joins on availability use a sort-merge hint: a narrow projection of that table compresses
so well that Spark would otherwise try to broadcast it.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotide.functions.clock import SECONDS_PER_DAY, INTERVAL_MINUTES, minutes
from velotide.functions.geo import has_position
from velotide.functions.moments import all_non_constant
from velotide.functions.sphere import grid_cell, to_cartesian
from velotide.functions.status import has_valid_bike_count, is_in_service
from velotide.operators.components import connected_components
from velotide.operators.lookups import lookup_join
from velotide.operators.proximity import (
    MAX_CELL_TARGETS,
    find_skewed_cells,
    nearest_unbounded,
    nearest_within,
    pairs_within,
    filter_near_targets,
)
from velotide.plans.availability import join_locations, aliased_weather_columns
from velotide.plans.requests import needed_hours, required_weather_hours
from velotide.schemas import AVAILABILITY, WEATHER, WEATHER_COLUMN_MAPPING
from velotide.session import checkpoint

SHORT_WALK_M = 400
LONG_WALK_M = 1_000
MAX_WEATHER_DISTANCE_M = 10_000

_SLOTS_PER_DAY = SECONDS_PER_DAY // (60 * INTERVAL_MINUTES)


def select_positioned_stations(stations: DataFrame, *columns: str) -> DataFrame:
    """Select `station_id`, `point` and any extra `columns` for stations with known coordinates."""
    return stations.filter(has_position()).selectExpr(
        "id AS station_id", f"{to_cartesian()} AS point", *columns
    )


def to_join_targets(stations: DataFrame, *expressions: str) -> DataFrame:
    """Alias `station_id` and `point` for use as the target side of a spatial join."""
    return stations.selectExpr(
        "station_id AS target_id", "point AS target_point", *expressions
    )


def nearest_bike_when_empty(
    availability: DataFrame, radius_m: int = LONG_WALK_M
) -> DataFrame:
    """Find the nearest station with a bike, if any, for each interval in which an in-service station was empty.

    This distinguishes empty stations with an alternative within `radius_m` from gaps in service coverage.
    Coordinates come from the availability rows, so a relocated station uses its position at the time.
    """
    in_service = availability.filter(is_in_service() & has_position()).selectExpr(
        "*", f"{to_cartesian()} AS point"
    )
    empty = in_service.filter("available_bikes = 0").select(*AVAILABILITY.key, "point")
    with_bikes = to_join_targets(
        in_service.filter("available_bikes > 0"), "time_interval", "available_bikes"
    )
    return nearest_within(
        empty, with_bikes.hint("merge"), radius_m, on=["time_interval"]
    ).selectExpr(
        *AVAILABILITY.key,
        "target_id AS nearest_station_id",
        "distance_m",
        "available_bikes AS nearest_bikes",
    )


def neighbour_correlation(
    stations: DataFrame,
    availability: DataFrame,
    radius_m: int = SHORT_WALK_M,
    min_intervals: int = 24,
    max_cell_stations: int = MAX_CELL_TARGETS,
) -> DataFrame:
    """For each station pair within `radius_m`, compute bike count correlation and how often both were empty.

    Positively correlated neighbours are poor substitutes for each other. Only intervals in which both were
    in service are included, and the correlation is null if either count is constant.

    The join uses daily arrays of counts, which are exploded into intervals only in the task that aggregates them.
    """
    points = select_positioned_stations(stations)
    daily_counts = _collect_daily_bike_counts(availability).join(points, "station_id")
    skewed_cells = find_skewed_cells(
        to_join_targets(points), radius_m, [], max_cell_stations
    )
    return (
        pairs_within(
            daily_counts,
            to_join_targets(daily_counts, "day", "bikes AS others").hint("merge"),
            radius_m,
            ["day"],
            crowded=skewed_cells,
        )
        .filter("station_id < target_id")
        .selectExpr(
            "station_id",
            "target_id",
            "distance_m",
            "inline(arrays_zip(bikes, others)) AS (a, b)",
        )
        .filter("a IS NOT NULL AND b IS NOT NULL")
        .groupBy(
            F.col("station_id").alias("station_a"),
            F.col("target_id").alias("station_b"),
            "distance_m",
        )
        .agg(
            F.expr("count(*) AS intervals"),
            F.expr("count_if(a = 0 AND b = 0) AS both_empty"),
            F.expr(
                f"IF({all_non_constant('a', 'b')}, covar_pop(a, b) / sqrt(var_pop(a) * var_pop(b)), NULL) AS correlation"
            ),
        )
        .filter(F.col("intervals") >= min_intervals)
    )


def _collect_daily_bike_counts(availability: DataFrame) -> DataFrame:
    """Build a `bikes` array per station and `day`, with one count per interval (null if missing or invalid)."""
    slot = F.expr(
        f"int((60 * hour(time_interval) + minute(time_interval)) DIV {INTERVAL_MINUTES})"
    )
    dense_counts_sql = f"transform(sequence(0, {_SLOTS_PER_DAY - 1}), n -> get(counts, int(array_position(slots, n)) - 1))"
    return (
        availability.filter(has_valid_bike_count())
        .groupBy(
            "station_id",
            (F.col("time_interval") - slot * minutes(INTERVAL_MINUTES)).alias("day"),
        )
        .agg(
            F.collect_list(F.struct(slot.alias("slot"), "available_bikes")).alias(
                "seen"
            )
        )
        .selectExpr(
            "station_id",
            "day",
            "inline(array(struct(seen.slot, seen.available_bikes))) AS (slots, counts)",
        )
        .selectExpr("station_id", "day", f"{dense_counts_sql} AS bikes")
    )


def walkable_station_groups(
    stations: DataFrame, radius_m: int = SHORT_WALK_M
) -> DataFrame:
    """Group stations into connected components, with an edge between any two within `radius_m`.

    `group_id` is the lowest station ID. Small groups leave riders who find no bike or dock without alternatives.
    """
    # All stations in a cubic grid cell with diagonal `radius_m` are connected, so use cells as vertices.
    # One edge per station and neighbouring cell is enough.
    cell_id = F.expr(f"string(array({grid_cell('point', radius_m / math.sqrt(3))}))")
    points = select_positioned_stations(stations, "total_docks").withColumn(
        "vertex", cell_id
    )
    distinct_points = points.selectExpr("point", "vertex AS a").distinct()
    edges = nearest_within(
        distinct_points, to_join_targets(points, "vertex AS b"), radius_m, per=["b"]
    )
    members = points.join(
        connected_components(edges.select("a", "b")), "vertex", "left"
    ).selectExpr(
        "station_id", "total_docks", "coalesce(component, vertex) AS component"
    )
    groups = members.groupBy("component").agg(
        F.min("station_id").alias("group_id"),
        F.count("*").alias("group_stations"),
        F.sum(F.zeroifnull("total_docks")).alias("group_docks"),
    )
    return lookup_join(members, groups, ["component"]).drop("component", "total_docks")


def spread_zips_to_unlocated(
    stations: DataFrame, locations: DataFrame, radius_m: int = SHORT_WALK_M
) -> DataFrame:
    """Return the stations without a ZIP code, imputing it from the nearest neighbour that has one.

    ZIP codes propagate breadth-first, up to `radius_m` per hop, counted by `round_number`. Only the current
    frontier acts as donors: any earlier donor in range would already have propagated its code. Each
    iteration searches only around those donors and checkpoints only the newly imputed stations.
    """
    join_keys = ["station_id", "point"]
    points = checkpoint(
        join_locations(select_positioned_stations(stations), locations)
        .select(*join_keys, "zip")
        .distinct()
    )
    missing_zip = points.filter("zip IS NULL").drop("zip")
    donors = points.filter("zip IS NOT NULL")
    frontiers = []
    for round_number in count(1):
        targets = to_join_targets(donors, "zip")
        candidates = filter_near_targets(missing_zip, targets, radius_m)
        # Distance is symmetric, so a donor's already imputed neighbours are in its own frontier or the previous one.
        for frontier in frontiers[-2:]:
            candidates = candidates.join(frontier, join_keys, "left_anti")
        matches = nearest_within(
            candidates.withColumn("home", F.col("point")), targets, radius_m
        )
        donors = checkpoint(
            matches.filter("zip IS NOT NULL").withColumnRenamed("home", "point")
        )
        frontiers.append(donors.withColumn("round_number", F.lit(round_number)))
        if donors.isEmpty():
            result = missing_zip.join(
                reduce(DataFrame.unionByName, frontiers), join_keys, "left"
            )
            return result.selectExpr(
                "station_id",
                "zip",
                "target_id AS donor_id",
                "distance_m",
                "round_number",
            )


def borrow_nearby_weather(
    availability: DataFrame,
    stations: DataFrame,
    locations: DataFrame,
    weather: DataFrame,
    radius_m: int = MAX_WEATHER_DISTANCE_M,
) -> DataFrame:
    """Impute the missing weather hours required by availability from the nearest ZIP code with data.

    Each ZIP code is located at its lowest-ID station with coordinates. The search expands from `radius_m` as needed,
    so a row is unmatched (null) only if its ZIP code has no coordinates or no located one has weather for that hour.
    """
    zip_points = required_weather_hours(locations, stations.filter(has_position()))
    zip_points = zip_points.selectExpr(
        "zip", "station_id", f"{to_cartesian()} AS point"
    )
    missing_hours = needed_hours(availability).join(
        weather, list(WEATHER.key), "left_anti"
    )
    candidates = weather.join(zip_points, "zip").select(
        "station_id", "point", *WEATHER.key, *aliased_weather_columns()
    )
    return nearest_unbounded(
        missing_hours.join(zip_points.drop("station_id"), "zip", "left"),
        to_join_targets(
            candidates, "timestamp", "zip AS source_zip", *WEATHER_COLUMN_MAPPING
        ),
        radius_m,
        on=["timestamp"],
    ).select(*WEATHER.key, "source_zip", "distance_m", *WEATHER_COLUMN_MAPPING)
