"""Reports on weather, forecast accuracy, and the effect of weather on bike supply and usage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotide.functions.clock import SECONDS_PER_HOUR, seconds_between
from velotide.functions.status import OBSERVED, has_valid_bike_count
from velotide.operators.gaps import generate_missing_steps
from velotide.operators.merge import latest_per_key
from velotide.plans.availability import join_locations
from velotide.plans.weather import valid_hours
from velotide.plans.zips import find_skewed_zips, join_by_zip
from velotide.reports.supply import build_supply_aggregates
from velotide.reports.usage import compute_bike_deltas
from velotide.session import checkpoint

INTERPOLATED_MEASURES = ("temperature", "humidity", "wind_speed", "precip_intensity")
HOUR_KEY = ["zip", "epoch"]
FETCH_ORDER = ["fetched_at", "response_id"]


def daily_weather(weather: DataFrame) -> DataFrame:
    """Aggregate the available hourly weather per postal code and date.

    Intended for joining to daily station metrics. `main_summary` is the most frequent summary, with ties
    resolved to the first in code point order.
    """
    return weather.groupBy("zip", F.to_date("timestamp").alias("dt")).agg(
        F.count("*").alias("hours"),
        F.count_if(F.col("status") == OBSERVED).alias("observed_hours"),
        F.expr("count_if(precip_intensity > 0) AS wet_hours"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.expr("double(sum(temperature)) / count(*) AS mean_temperature"),
        F.sum("precip_intensity").alias("precip_total"),
        F.max("wind_gust").alias("max_gust"),
        F.mode("summary", deterministic=True).alias("main_summary"),
    )


def interpolate_weather_gaps(weather: DataFrame, max_gap_hours: int = 4) -> DataFrame:
    """Return linearly interpolated rows for short gaps in each postal code's hourly weather.

    The rollup does not fall back to another hour when one is missing, so these hours would otherwise have
    no weather.
    """
    gap_rows = generate_missing_steps(
        weather,
        "zip",
        "timestamp",
        [*INTERPOLATED_MEASURES, "status"],
        60,
        60 * max_gap_hours,
    )
    weight = seconds_between("before.timestamp", "timestamp") / seconds_between(
        "before.timestamp", "after.timestamp"
    )
    return gap_rows.withColumn("share", weight).selectExpr(
        "zip",
        "timestamp",
        *(
            f"before.{name} + share * (after.{name} - before.{name}) AS {name}"
            for name in INTERPOLATED_MEASURES
        ),
        f"before.status = '{OBSERVED}' AND after.status = '{OBSERVED}' AS both_observed",
    )


def availability_by_weather(availability: DataFrame) -> DataFrame:
    """Aggregate bike supply by borough, ten-degree temperature band and `is_wet`, for observed weather only."""
    return (
        availability.filter(
            (F.col("weather_status") == OBSERVED) & has_valid_bike_count()
        )
        .filter("temperature IS NOT NULL AND precip_intensity IS NOT NULL")
        .groupBy(
            "borough",
            F.expr("int(floor(double(temperature) / 10) * 10) AS temperature_band"),
            F.expr("precip_intensity > 0 AS is_wet"),
        )
        .agg(*build_supply_aggregates())
    )


def rain_effect_on_turnover(
    docks: DataFrame, locations: DataFrame, weather: DataFrame
) -> DataFrame:
    """Compare bike turnover in wet and dry hours per postal code, controlling for station and hour of day.

    A cell is a (station, hour of day) pair with both wet and dry observations. Averaging over cells keeps
    rainy nights and busy stations from biasing the comparison.
    """
    deltas = compute_bike_deltas(docks, within_minutes=None)
    hourly_turnover = deltas.groupBy("station_id", "hour_start").agg(
        F.expr("sum(abs(change)) AS turnover")
    )
    observations = weather.filter(F.col("status") == OBSERVED)
    rain_flags = observations.selectExpr(
        "zip", "timestamp AS hour_start", "precip_intensity > 0 AS is_wet"
    )
    return (
        join_by_zip(
            join_locations(hourly_turnover, locations),
            rain_flags,
            "hour_start",
            find_skewed_zips(locations),
            "inner",
        )
        .groupBy("zip", "station_id", F.hour("hour_start"))
        .agg(
            F.expr("avg(IF(is_wet, turnover, NULL)) AS wet"),
            F.expr("avg(IF(is_wet, NULL, turnover)) AS dry"),
        )
        .filter("wet IS NOT NULL AND dry IS NOT NULL")
        .groupBy("zip")
        .agg(
            F.count("*").alias("cells"),
            F.avg("wet").alias("wet_turnover"),
            F.avg("dry").alias("dry_turnover"),
        )
        .withColumn("wet_to_dry", F.try_divide("wet_turnover", "dry_turnover"))
    )


def parse_reported_hours(responses: DataFrame) -> DataFrame:
    """Return one row per response and epoch, flagged with `is_observation`. Checkpointed to avoid reparsing."""
    reported_hours = latest_per_key(
        valid_hours(responses), ["response_id", "epoch"], ["pos"]
    ).selectExpr(
        *HOUR_KEY,
        *FETCH_ORDER,
        "temperature",
        "precip_intensity > 0 AS is_wet",
        f"(double(epoch) - fetched_at) / {SECONDS_PER_HOUR} AS lead_hours",
        f"epoch < fetched_at - {SECONDS_PER_HOUR} AS is_observation",
    )
    return checkpoint(reported_hours)


def compute_forecast_errors(reported_hours: DataFrame) -> DataFrame:
    """Compare each forecast from `parse_reported_hours` with the latest observation for its postal code and epoch."""
    observations = latest_per_key(
        reported_hours.filter("is_observation"), HOUR_KEY, FETCH_ORDER
    )
    return (
        reported_hours.filter("NOT is_observation")
        .join(
            observations.selectExpr(
                *HOUR_KEY, "temperature AS observed", "is_wet AS was_wet"
            ),
            HOUR_KEY,
        )
        .selectExpr(
            "zip",
            "lead_hours",
            "double(temperature - observed) AS error",
            "is_wet <> was_wet AS rain_missed",
        )
    )


def forecast_accuracy(responses: DataFrame) -> DataFrame:
    """Aggregate temperature errors and incorrect rain forecasts per postal code and six-hour lead time bucket.

    This indicates how reliable availability rows are while still 'predicted'. It reads the raw responses
    because the weather table keeps only the latest record for each hour.
    """
    return (
        compute_forecast_errors(parse_reported_hours(responses))
        .groupBy(
            "zip", F.expr("int(greatest(floor(lead_hours / 6) * 6, 0)) AS lead_hours")
        )
        .agg(
            F.expr("count(*) AS pairs"),
            F.expr("avg(error) AS bias"),
            F.expr("avg(abs(error)) AS mae"),
            F.expr("sqrt(avg(error * error)) AS rmse"),
            F.expr("count_if(rain_missed) AS rain_misses"),
        )
    )
