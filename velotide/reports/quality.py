"""Data quality reports on the completeness, timeliness and consistency of the feed and stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velotide.functions.clock import (
    SECONDS_PER_HOUR,
    INTERVAL_MINUTES,
    MICROS_PER_SECOND,
    from_wall_micros,
    hour_floor,
    parse_contact_time,
    seconds_between,
    time_bucket,
    wall_micros,
)
from velotide.functions.documents import json_type
from velotide.functions.status import OBSERVED
from velotide.operators.ordering import running_max
from velotide.plans.availability import GROUP_KEY, READING_ORDER
from velotide.plans.locations import count_locations, distinct_zips, station_places
from velotide.plans.payloads import decode_payloads
from velotide.plans.refresh import join_weather_refresh
from velotide.plans.snapshots import ENTRY_FIELDS
from velotide.plans.zips import find_skewed_zips
from velotide.schemas import (
    AVAILABILITY,
    SNAPSHOTS,
    WEATHER_COLUMN_MAPPING,
    MAX_ZIP_LENGTH,
)
from velotide.session import checkpoint


def rollup_reading_accounting(docks: DataFrame, stations: DataFrame) -> DataFrame:
    """Count the readings that the hourly rollup uses or drops, by date and reason.

    Each reading has exactly one outcome, so the counts sum to the readings log and reconcile it with
    availability. 'other_status' marks a reading whose status differs from its interval's final status.
    """
    latest_first = Window.partitionBy(*AVAILABILITY.key).orderBy(F.desc("latest"))
    outcome = (
        F.when(F.col("on_the_hour"), "on_the_hour")
        .when(F.isnull("named"), "unknown_station")
        .when(~F.col("named"), "nameless_station")
        .when(F.expr("station_status IS DISTINCT FROM closing_status"), "other_status")
        .otherwise("used")
    )
    return (
        docks.withColumn("time_interval", time_bucket("created_at"))
        .groupBy(
            *GROUP_KEY,
            F.expr(
                "created_at = time_interval AND minute(created_at) = 0 AS on_the_hour"
            ),
        )
        .agg(
            F.count("*").alias("readings"),
            F.max(F.struct(*READING_ORDER)).alias("latest"),
        )
        .withColumn("closing_status", F.first("station_status").over(latest_first))
        .join(
            stations.selectExpr("id AS station_id", "name IS NOT NULL AS named"),
            "station_id",
            "left",
        )
        .groupBy(F.to_date("time_interval").alias("dt"), outcome.alias("fate"))
        .agg(
            F.sum("readings").alias("readings"),
            F.count_distinct("station_id").alias("stations"),
        )
    )


def feed_health(polls: DataFrame) -> DataFrame:
    """Count total, duplicate, unreadable and out-of-order polls per local fetch hour.

    A drop in polls or a rise in anomalies indicates a problem with the fetcher or the feed rather than a station.
    """
    decoded = decode_payloads(polls, SNAPSHOTS)
    entry_counts = checkpoint(
        decoded.selectExpr(
            "* EXCEPT (body, fault, items)", "array_size(items) AS entries"
        )
    )
    return (
        running_max(entry_counts, "poll_id", "fetched_at", "newest")
        .groupBy(hour_floor("created_at").alias("hour_start"))
        .agg(
            F.expr("count(*) AS polls"),
            F.expr("sum(deliveries - 1) AS repeated_deliveries"),
            F.expr("count_if(entries IS NULL) AS unreadable"),
            F.expr("coalesce(sum(entries), 0) AS entries"),
            F.expr("count_if(fetched_at < newest) AS landed_late"),
            F.expr("max(newest - fetched_at) AS max_late_seconds"),
        )
    )


def feed_schema_drift(polls: DataFrame) -> DataFrame:
    """List each field and JSON type observed in station entries, with its first and last fetch times.

    Loads convert mistyped fields to null and ignore new ones, so only this report reveals schema drift.
    Invalid entries are included; nested fields are not listed.
    """
    return (
        decode_payloads(polls, SNAPSHOTS, "map<string, variant>")
        .select("poll_id", "fetched_at", F.explode("items").alias("entry"))
        .select("poll_id", "fetched_at", F.explode("entry").alias("field", "value"))
        .groupBy(
            "poll_id",
            "fetched_at",
            "field",
            F.expr(json_type("value")).alias("json_type"),
        )
        .count()
        .groupBy("field", "json_type")
        .agg(
            F.sum("count").alias("entries"),
            F.count("*").alias("polls"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
        .withColumn(
            "is_known",
            F.col("field").isin([field for field, _ in ENTRY_FIELDS.values()]),
        )
    )


def station_location_audit(stations: DataFrame, locations: DataFrame) -> DataFrame:
    """Count each station's location rows and check that they have a single ZIP code matching the feed's.

    The ZIP code is the weather join key and is never looked up again, so 'pending', 'conflict' and
    'no_zip' flag stations whose weather is missing or may be wrong.
    """
    return count_locations(stations, locations).selectExpr(
        "station_id",
        "location_rows",
        "distinct_zips",
        "zip",
        """CASE WHEN location_rows = 0 THEN 'pending' WHEN distinct_zips > 1 THEN 'conflict'
                WHEN zip IS NULL THEN 'no_zip' ELSE 'located' END AS state""",
        f"left(nullif(trim(postal_code), ''), {MAX_ZIP_LENGTH}) = zip AS feed_agrees",
    )


def zip_weather_coverage(locations: DataFrame, weather: DataFrame) -> DataFrame:
    """Count stations and weather hours for each ZIP code in use, including null.

    This shows which ZIP codes have gaps in fetched weather and how many stations are affected.
    """
    is_observed = F.col("status") == OBSERVED
    coverage = weather.groupBy("zip").agg(
        F.count("*").alias("weather_hours"),
        F.count_if(is_observed).alias("observed_hours"),
        F.max(F.when(is_observed, F.col("timestamp"))).alias("last_observed"),
    )
    return (
        distinct_zips(locations)
        .join(coverage, "zip", "left")
        .fillna(0, ["weather_hours", "observed_hours"])
    )


def availability_drift_audit(
    availability: DataFrame,
    stations: DataFrame,
    locations: DataFrame,
    weather: DataFrame,
) -> DataFrame:
    """Return the stations and dates whose rows differ from the current station, location or weather data.

    These values are denormalized into availability when a row is built. The counts show how many rows a
    backfill or refresh would change. A missing lookup row is treated as all nulls.
    """

    def count_mismatches(struct_name: str, *columns: str) -> Column:
        return F.expr(
            f"count_if({' OR '.join(f'{column} IS DISTINCT FROM {struct_name}.{column}' for column in columns)})"
        )

    stations = stations.selectExpr(
        "id AS station_id",
        "struct(name AS station_name, latitude, longitude) AS station",
    )
    location_lookup = station_places(locations).selectExpr(
        "station_id", "struct(zip, borough, hood) AS place"
    )
    return (
        join_weather_refresh(availability, weather, crowded=find_skewed_zips(locations))
        .join(stations, "station_id", "left")
        .join(location_lookup, "station_id", "left")
        .groupBy("station_id", F.to_date("time_interval").alias("dt"))
        .agg(
            F.count("*").alias("intervals"),
            count_mismatches("station", "station_name").alias("name_differs"),
            count_mismatches("station", "latitude", "longitude").alias(
                "position_differs"
            ),
            count_mismatches("place", "zip", "borough", "hood").alias("place_differs"),
            count_mismatches("weather", *WEATHER_COLUMN_MAPPING).alias(
                "weather_differs"
            ),
        )
        .filter("name_differs + position_differs + place_differs + weather_differs > 0")
    )


def late_readings(docks: DataFrame) -> DataFrame:
    """Report reading lateness per hour, relative to the maximum event time seen on arrival.

    Readings arrive in ID order. Use the result to choose a watermark delay and the hours to reprocess.
    The repeated hour at the end of daylight saving time appears as lateness.
    """
    arrivals = running_max(
        docks.select("id", wall_micros("created_at").alias("taken")),
        "id",
        "taken",
        "newest",
    )
    lateness = F.expr(f"(newest - taken) DIV {MICROS_PER_SECOND}")
    return (
        arrivals.groupBy(
            F.expr(
                f"taken - pmod(taken, {SECONDS_PER_HOUR * MICROS_PER_SECOND}) AS hour_start"
            )
        )
        .agg(
            F.count("*").alias("readings"),
            F.count_if(lateness > 15 * 60).alias("over_15_minutes"),
            F.count_if(lateness > 2 * SECONDS_PER_HOUR).alias("over_2_hours"),
            F.max(lateness).alias("max_late_seconds"),
        )
        .withColumn("hour_start", from_wall_micros("hour_start"))
    )


def reading_coverage(stations: DataFrame, docks: DataFrame) -> DataFrame:
    """Report readings, duplicates, covered intervals and the longest gap for every station and date in the log.

    A station's days without readings are included, to distinguish missing data from inactivity in comparisons.
    """
    # Grouping by timestamp limits each window partition to one row per second, regardless of input volume.
    timestamp_counts = (
        docks.groupBy("station_id", "created_at")
        .count()
        .withColumn("dt", F.to_date("created_at"))
    )
    prev_timestamp = F.lag("created_at").over(
        Window.partitionBy("station_id", "dt").orderBy("created_at")
    )
    daily_coverage = (
        timestamp_counts.withColumn("earlier", prev_timestamp)
        .withColumn("time_interval", time_bucket("created_at", INTERVAL_MINUTES))
        .groupBy("station_id", "dt")
        .agg(
            F.sum("count").alias("readings"),
            (F.sum("count") - F.count("*")).alias("repeated_readings"),
            F.expr(
                "count_if(earlier IS NULL OR earlier < time_interval) AS covered_intervals"
            ),
            F.max(seconds_between("earlier", "created_at")).alias(
                "longest_gap_seconds"
            ),
        )
    )
    calendar = (
        docks.select(F.to_date("created_at").alias("dt"))
        .distinct()
        .agg(F.collect_list("dt"))
        .scalar()
    )
    return (
        stations.select(F.col("id").alias("station_id"), calendar.alias("calendar"))
        .select("station_id", F.explode("calendar").alias("dt"))
        .join(daily_coverage, ["station_id", "dt"], "left")
        .fillna(0, ["readings", "repeated_readings", "covered_intervals"])
    )


def stale_contact_report(
    docks: DataFrame, stale_after_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Count readings taken more than `stale_after_seconds` after the last contact, per station and date.

    The feed repeats a disconnected station's last counts, so stale readings appear fresh.
    Contact times that match neither supported format are counted as `unparsed`.
    """
    lag = seconds_between(parse_contact_time("last_communication_time"), "created_at")
    return (
        docks.select(
            "station_id", F.to_date("created_at").alias("dt"), lag.alias("lag")
        )
        .groupBy("station_id", "dt")
        .agg(
            F.count("*").alias("readings"),
            F.count_if(F.isnull("lag")).alias("unparsed"),
            F.count_if(F.col("lag") > stale_after_seconds).alias("stale"),
            F.max("lag").alias("max_lag_seconds"),
        )
    )


def heavy_reporting_stations(docks: DataFrame, percent: int = 5) -> DataFrame:
    """Return the stations that account for at least `percent` percent of a date's readings.

    Partial aggregation runs before the shuffle, so exact counts cost no more than an approximate sketch.
    """
    counts = docks.groupBy(F.to_date("created_at").alias("dt"), "station_id").agg(
        F.count("*").alias("estimated_readings")
    )
    totals = counts.groupBy("dt").agg(F.sum("estimated_readings").alias("day_readings"))
    # The totals have one row per date, so they are small enough to broadcast.
    return counts.join(F.broadcast(totals), "dt").filter(
        f"100 * estimated_readings >= {percent:d} * day_readings"
    )
