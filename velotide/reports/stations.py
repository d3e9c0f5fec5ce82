"""Reports on the current state and change history of each station."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotide.functions.clock import (
    SECONDS_PER_HOUR,
    from_wall_seconds,
    seconds_between,
    wall_clock,
    wall_seconds,
)
from velotide.functions.status import has_valid_counts, is_in_service
from velotide.operators.merge import latest_per_key
from velotide.operators.sequences import collapse_runs
from velotide.plans.availability import READING_ORDER, join_locations
from velotide.plans.snapshots import valid_entries
from velotide.session import checkpoint

_TRACKED_COLUMNS = ("name", "latitude", "longitude", "total_docks", "status")


def get_latest_readings(docks: DataFrame) -> DataFrame:
    """Return the latest reading for each station."""
    return latest_per_key(docks, ["station_id"], READING_ORDER)


def current_station_board(
    stations: DataFrame, docks: DataFrame, locations: DataFrame, as_of: datetime
) -> DataFrame:
    """Return every station with its location, its latest reading at or before `as_of`, and that reading's age."""
    as_of_ts = wall_clock(as_of)
    latest_readings = get_latest_readings(
        docks.filter(F.col("created_at") <= as_of_ts)
    ).select(
        "station_id",
        F.col("created_at").alias("read_at"),
        "station_status",
        "available_bikes",
        "available_docks",
        seconds_between("created_at", as_of_ts).alias("age_seconds"),
    )
    located_stations = join_locations(
        stations.selectExpr("id AS station_id", "name AS station_name"), locations
    )
    return located_stations.drop("borough").join(latest_readings, "station_id", "left")


def build_station_history(polls: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of station name, position, capacity and status, with validity in epoch seconds.

    The stations table is overwritten in place, so history can only be derived from the polls. Reverting to
    earlier values creates a new version; absence from a poll does not close the current one.
    """
    entries = latest_per_key(
        valid_entries(polls), ["station_id", "fetched_at"], ["poll_id", "pos"]
    )
    # Order by epoch time, not local time. With at most one row per station per second, no time slice is skewed.
    timeline = entries.withColumns(
        {"created_at": from_wall_seconds("fetched_at"), "id": F.col("fetched_at")}
    )
    return collapse_runs(timeline, _TRACKED_COLUMNS, max_rows=None).select(
        "station_id",
        F.row_number()
        .over(Window.partitionBy("station_id").orderBy("first_id"))
        .alias("version"),
        *_TRACKED_COLUMNS,
        F.col("first_id").alias("valid_from"),
        wall_seconds("next_seen").alias("valid_to"),
    )


def feed_membership_changes(
    polls: DataFrame,
    stations: DataFrame,
    gone_after_seconds: int = 2 * SECONDS_PER_HOUR,
) -> DataFrame:
    """Find stations that are only in the polls ('added'), only in the table ('absent'), or no longer listed ('left').

    Stations are never deleted, so the table alone does not show removals. A station has left if it was
    last listed more than `gone_after_seconds` before the latest poll that lists any station.
    """
    poll_stats = (
        valid_entries(polls)
        .select("poll_id", "fetched_at", "station_id")
        .distinct()
        .groupBy("station_id")
        .agg(
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            F.count("*").alias("polls"),
        )
        .transform(checkpoint)
    )
    change_type = (
        F.when(F.isnull("stored"), "added")
        .when(F.isnull("polls"), "absent")
        .when(
            F.col("last_seen")
            < poll_stats.agg(F.max("last_seen")).scalar() - gone_after_seconds,
            "left",
        )
    )
    return (
        poll_stats.join(
            stations.selectExpr("id AS station_id", "true AS stored"),
            "station_id",
            "full",
        )
        .select(
            "station_id",
            change_type.alias("change"),
            "first_seen",
            "last_seen",
            F.zeroifnull("polls").alias("polls"),
        )
        .filter("change IS NOT NULL")
    )


def service_outages(docks: DataFrame) -> DataFrame:
    """Return one row per continuous station outage, with a null `ended_at` if it is ongoing.

    Any status other than 'In Service' counts as down. Null statuses and reporting gaps neither start nor
    end an outage.
    """
    readings = docks.filter("station_status IS NOT NULL").withColumn(
        "down", ~is_in_service()
    )
    return (
        collapse_runs(readings, ["down"], carry=["station_status"])
        .filter("down")
        .select(
            "first_id",
            "station_id",
            F.col("station_status").alias("first_status"),
            F.col("first_seen").alias("started_at"),
            F.col("next_seen").alias("ended_at"),
            seconds_between("first_seen", "next_seen").alias("down_seconds"),
            "readings",
        )
    )


def compact_readings(docks: DataFrame) -> DataFrame:
    """Run-length encode each station's readings into one row per run of unchanged counts and status.

    Most polls repeat the previous one, so this preserves every change in far fewer rows. A reporting gap
    does not end a run, and `readings` sums to the input row count.
    """
    value_columns = ["available_bikes", "available_docks", "station_status"]
    return collapse_runs(docks, value_columns).select(
        "first_id", "station_id", *value_columns, "first_seen", "last_seen", "readings"
    )


def unusable_docks(docks: DataFrame, stations: DataFrame) -> DataFrame:
    """Aggregate unusable docks (stated capacity minus available bikes and free docks) per station and date.

    These docks are probably broken or blocked. A high `over_capacity` count means the stated capacity is
    stale.
    """
    usable_histogram = (
        docks.filter(has_valid_counts())
        .groupBy(
            "station_id",
            F.to_date("created_at").alias("dt"),
            F.expr("bigint(available_bikes) + available_docks AS usable"),
        )
        .count()
    )
    unusable = F.expr("greatest(total_docks - usable, 0)")
    return (
        usable_histogram.join(
            stations.filter("total_docks > 0").selectExpr(
                "id AS station_id", "total_docks"
            ),
            "station_id",
        )
        .groupBy("station_id", "dt")
        .agg(
            F.sum("count").alias("readings"),
            (F.sum(unusable * F.col("count")) / F.sum("count")).alias("mean_unusable"),
            F.max(unusable).cast("int").alias("max_unusable"),
            F.expr("sum(IF(usable > total_docks, count, 0)) AS over_capacity"),
        )
    )
