"""Reports on bike usage, inferred from dock readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotide.functions.clock import hour_floor
from velotide.functions.status import has_valid_bike_count, is_in_service
from velotide.operators.lookups import lookup_join
from velotide.operators.sequences import with_previous
from velotide.plans.availability import join_locations
from velotide.plans.locations import station_places

# Over a longer gap, the delta between two readings is not a reliable measure of activity.
MAX_STEP_MINUTES = 20
# A delta of at least this many bikes between two readings suggests a rebalancing truck rather than riders.
MIN_TRUCK_BIKES = 8

QUANTILE_PERCENTS = (10, 50, 90)
# A theta sketch keeps the 2^14 lowest hashes: exact up to that many stations, with about 0.8% error beyond.
_SKETCH_BITS = 14


def compute_bike_deltas(
    docks: DataFrame, within_minutes: int | None = MAX_STEP_MINUTES
) -> DataFrame:
    """Compute the `change` in bike count between each station's consecutive valid readings; see `with_previous`."""
    reading_pairs = with_previous(
        docks.filter(has_valid_bike_count()), ["available_bikes"], within_minutes
    )
    return reading_pairs.withColumn(
        "change", F.expr("available_bikes - previous.available_bikes")
    )


def station_hourly_flows(docks: DataFrame) -> DataFrame:
    """Sum bikes taken and returned per station and hour. A pickup and a return between two readings cancel out."""
    return (
        compute_bike_deltas(docks)
        .groupBy("station_id", "hour_start")
        .agg(
            F.count("*").alias("steps"),
            F.expr("sum(greatest(-change, 0)) AS bikes_taken"),
            F.expr("sum(greatest(change, 0)) AS bikes_returned"),
            F.sum("change").alias("net_change"),
        )
    )


def rebalancing_events(
    docks: DataFrame, locations: DataFrame, min_bikes: int = MIN_TRUCK_BIKES
) -> DataFrame:
    """Detect sudden changes in a station's bike count and label each as a truck 'delivery' or 'collection'.

    These events show where the operator has to intervene, and which movements to exclude from ride counts.
    """
    large_deltas = compute_bike_deltas(docks).filter(F.abs("change") >= min_bikes)
    boroughs = station_places(locations).select("station_id", "borough")
    return lookup_join(large_deltas, boroughs, ["station_id"], "left").selectExpr(
        "id AS reading_id",
        "station_id",
        "created_at AS seen_at",
        "IF(change > 0, 'delivery', 'collection') AS kind",
        "previous.available_bikes AS bikes_before",
        "available_bikes AS bikes_after",
        "borough",
    )


def bike_quantiles(docks: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute bike count percentiles per postal code and hour of day.

    Bike counts have low cardinality, so a histogram is as compact as a sketch and gives exact results.
    """
    valid_readings = docks.filter(has_valid_bike_count()).withColumn(
        "hour_of_day", F.hour("created_at")
    )
    station_histogram = valid_readings.groupBy(
        "station_id", "hour_of_day", "available_bikes"
    ).count()
    group_keys = ["zip", "hour_of_day"]
    cumulative_window = Window.partitionBy(group_keys).orderBy("available_bikes")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        join_locations(station_histogram, locations)
        .groupBy(*group_keys, "available_bikes")
        .agg(F.sum("count").alias("count"))
        .withColumns(
            {
                "up_to": F.sum("count").over(cumulative_window),
                "readings": F.sum("count").over(total_window),
            }
        )
        .groupBy(*group_keys, "readings")
        .agg(
            *(
                F.expr(
                    f"min(IF(100 * up_to >= {p} * readings, available_bikes, NULL)) AS p{p}"
                )
                for p in QUANTILE_PERCENTS
            )
        )
    )


def build_hourly_station_sketches(docks: DataFrame) -> DataFrame:
    """Build hourly reading counts and theta sketches of reporting stations and empty stations.

    Distinct counts are not additive, but sketches are mergeable, so longer periods can be counted without
    rescanning the readings.
    """
    return (
        docks.groupBy(hour_floor("created_at").alias("hour_start"), "station_id")
        .agg(
            F.count("*").alias("readings"),
            F.bool_or(is_in_service() & (F.col("available_bikes") == 0)).alias(
                "ran_empty"
            ),
        )
        .groupBy("hour_start")
        .agg(
            F.sum("readings").alias("readings"),
            F.theta_sketch_agg("station_id", _SKETCH_BITS).alias("reporting"),
            F.theta_sketch_agg(
                F.expr("IF(ran_empty, station_id, NULL)"), _SKETCH_BITS
            ).alias("empty"),
        )
    )


def count_sketched_stations(sketches: DataFrame) -> DataFrame:
    """Estimate distinct reporting and empty stations per 'hour' and per 'day', using only the hourly sketches."""
    periods_expr = "stack(2, 'hour', hour_start, 'day', CAST(to_date(hour_start) AS timestamp_ntz)) AS (grain, period_start)"
    return (
        sketches.selectExpr("*", periods_expr)
        .groupBy("grain", "period_start")
        .agg(
            F.sum("readings").alias("readings"),
            F.theta_sketch_estimate(F.theta_union_agg("reporting", _SKETCH_BITS)).alias(
                "reporting_stations"
            ),
            F.theta_sketch_estimate(F.theta_union_agg("empty", _SKETCH_BITS)).alias(
                "empty_stations"
            ),
        )
    )
