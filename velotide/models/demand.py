"""Estimation of unmet demand at empty or full stations.

Demand is censored: pickups are observed only while a station has bikes, and returns only while it has
free docks. Rates are fitted on that open time and extrapolated to the blocked time. The estimate is biased
low, because a pickup and a return between two readings cancel out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotide.functions.clock import SECONDS_PER_HOUR, is_weekend, seconds_between
from velotide.functions.status import has_valid_counts
from velotide.operators.proximity import nearest_within
from velotide.operators.sequences import with_previous
from velotide.plans.availability import join_locations
from velotide.plans.zips import find_skewed_zips, join_by_zip
from velotide.reports.network import (
    SHORT_WALK_M,
    to_join_targets,
    select_positioned_stations,
)
from velotide.reports.usage import MAX_STEP_MINUTES, MIN_TRUCK_BIKES
from velotide.session import checkpoint

COLD_FAHRENHEIT = 45

# Pseudo-count, in rides, that shrinks each rate factor toward 1 when data is sparse.
_PRIOR_RIDES = 5


def station_exposure(docks: DataFrame) -> DataFrame:
    """Compute `rides`, `open_hours` and `blocked_hours` per station, hour and `side` ('pickup' or 'return').

    The interval between two readings counts as fully blocked if both show a shortage, and half blocked if one does.
    Rebalancing truck visits are excluded.
    """
    intervals_df = (
        with_previous(
            docks.filter(has_valid_counts()),
            ["available_bikes", "available_docks"],
            MAX_STEP_MINUTES,
        )
        .withColumn("change", F.expr("available_bikes - previous.available_bikes"))
        .filter(F.abs("change") < MIN_TRUCK_BIKES)
        .withColumn("seconds", seconds_between("previous.created_at", "created_at"))
    )
    hourly_df = intervals_df.groupBy("station_id", "hour_start").agg(
        F.expr("sum(seconds) AS seconds"),
        F.expr("sum(greatest(-change, 0)) AS pickups"),
        F.expr("sum(greatest(change, 0)) AS returns"),
        F.expr(
            "sum(seconds * (int(available_bikes = 0) + int(previous.available_bikes = 0))) / 2 AS empty"
        ),
        F.expr(
            "sum(seconds * (int(available_docks = 0) + int(previous.available_docks = 0))) / 2 AS full"
        ),
    )
    unpivot_expr = "stack(2, 'pickup', pickups, empty, 'return', returns, full) AS (side, rides, blocked)"
    return hourly_df.selectExpr("*", unpivot_expr).selectExpr(
        "station_id",
        "hour_start",
        "side",
        "rides",
        f"(seconds - blocked) / {SECONDS_PER_HOUR} AS open_hours",
        f"blocked / {SECONDS_PER_HOUR} AS blocked_hours",
    )


def fit_rates(
    exposure: DataFrame, locations: DataFrame, weather: DataFrame
) -> DataFrame:
    """Add `rate`, the expected number of rides per open hour.

    The model is multiplicative, with each factor fitted to the residual of the previous ones. The station
    factor is fitted first: busy stations run empty at peak times, and the quiet ones that stay open would
    otherwise bias peak demand downward. It is followed by network-wide time-of-day and weather factors, a
    second station factor, and a per-station time-of-day factor.
    """
    weather_flags_df = weather.selectExpr(
        "zip",
        "timestamp AS hour_start",
        "precip_intensity > 0 AS wet",
        f"temperature < {COLD_FAHRENHEIT} AS cold",
    )
    rates_df = (
        join_by_zip(
            join_locations(exposure, locations),
            weather_flags_df,
            "hour_start",
            find_skewed_zips(locations),
        )
        .fillna(False, ["wet", "cold"])
        .select(*exposure.columns, "wet", "cold")
        .withColumns(
            {
                "weekend": is_weekend("hour_start"),
                "hour": F.hour("hour_start"),
                "rate": F.lit(1.0),
            }
        )
    )
    rates_df = checkpoint(_fit_per_station(rates_df))
    rates_df = _fit_across_network(
        _fit_across_network(rates_df, "weekend", "hour"), "wet", "cold"
    )
    return _fit_per_station(_fit_per_station(rates_df), "weekend", "hour").select(
        *exposure.columns, "rate"
    )


def _rate_factor_sql(over_clause: str = "") -> str:
    return f"(sum(rides) {over_clause} + {_PRIOR_RIDES}) / (sum(rate * open_hours) {over_clause} + {_PRIOR_RIDES})"


def _fit_per_station(df: DataFrame, *group_cols: str) -> DataFrame:
    """Fit and apply a per-station rate factor. A window is safe because a station has one row per side and hour."""
    over_clause = (
        f"OVER (PARTITION BY {', '.join(('station_id', 'side', *group_cols))})"
    )
    return df.withColumn("rate", F.expr(f"rate * {_rate_factor_sql(over_clause)}"))


def _fit_across_network(df: DataFrame, *group_cols: str) -> DataFrame:
    """Fit and apply a network-wide rate factor.

    The groups are too large for a window, so aggregate them and broadcast the result (at most 2 x 2 x 24 rows).
    """
    factors_df = df.groupBy("side", *group_cols).agg(
        F.expr(f"{_rate_factor_sql()} AS factor")
    )
    return (
        df.join(F.broadcast(factors_df), ["side", *group_cols])
        .withColumn("rate", F.expr("rate * factor"))
        .drop("factor")
    )


def estimate_unmet_demand(
    docks: DataFrame,
    stations: DataFrame,
    locations: DataFrame,
    weather: DataFrame,
    walk_m: int = SHORT_WALK_M,
) -> DataFrame:
    """Estimate unmet pickups and returns per station and date, split into diverted and lost rides.

    A rider who can't be served may walk to the nearest station that had no shortage in that hour.
    The fraction who do decreases linearly with distance, reaching zero at `walk_m`.
    """
    join_keys = ["station_id", "hour_start", "side"]
    rates_df = checkpoint(fit_rates(station_exposure(docks), locations, weather))
    located_df = rates_df.join(select_positioned_stations(stations), "station_id")
    alternatives_df = nearest_within(
        located_df.filter("blocked_hours > 0").select(*join_keys, "point"),
        to_join_targets(
            located_df.filter("blocked_hours = 0 AND open_hours > 0"),
            "hour_start",
            "side",
        ),
        walk_m,
        on=["hour_start", "side"],
    )
    return (
        rates_df.join(alternatives_df, join_keys, "left")
        .selectExpr(
            "*",
            "rate * blocked_hours AS unmet",
            f"coalesce(1 - distance_m / {walk_m}, 0) AS walk_on",
            "side = 'pickup' AS pickup",
        )
        .groupBy("station_id", F.to_date("hour_start").alias("dt"))
        .agg(
            F.expr("sum(IF(pickup, rides, 0)) AS pickups"),
            F.expr("sum(IF(pickup, 0, rides)) AS returns"),
            F.expr("sum(IF(pickup, blocked_hours, 0)) AS hours_empty"),
            F.expr("sum(IF(pickup, 0, blocked_hours)) AS hours_full"),
            F.expr("sum(IF(pickup, unmet, 0)) AS unmet_pickups"),
            F.expr("sum(IF(pickup, 0, unmet)) AS unmet_returns"),
            F.expr("sum(unmet * walk_on) AS diverted_rides"),
            F.expr("sum(unmet * (1 - walk_on)) AS lost_rides"),
        )
    )


def station_size_advice(
    docks: DataFrame, stations: DataFrame, locations: DataFrame, weather: DataFrame
) -> DataFrame:
    """Estimate the docks and midnight bike inventory each station needs to meet all demand without rebalancing.

    The daily running sum of expected returns minus expected pickups gives the unconstrained inventory change.
    A station needs enough bikes for the largest decrease on any day, and enough free docks for the largest increase.
    """
    requirements_df = (
        daily_swings(docks, locations, weather)
        .groupBy("station_id")
        .agg(
            F.expr("count(*) AS days"),
            F.expr("int(ceil(max(fall))) AS bikes_needed"),
            F.expr("int(ceil(max(fall)) + ceil(max(rise))) AS docks_needed"),
        )
    )
    capacity_df = requirements_df.join(
        stations.selectExpr("id AS station_id", "total_docks"), "station_id"
    )
    return capacity_df.withColumn("spare_docks", F.expr("total_docks - docks_needed"))


def daily_swings(
    docks: DataFrame, locations: DataFrame, weather: DataFrame
) -> DataFrame:
    """Compute the largest `rise` and `fall` of unconstrained inventory relative to midnight, per station and date."""
    net_flow_expr = (
        "sum(IF(side = 'pickup', -rate, rate) * (open_hours + blocked_hours)) AS net"
    )
    return (
        fit_rates(station_exposure(docks), locations, weather)
        .groupBy("station_id", F.to_date("hour_start").alias("dt"), "hour_start")
        .agg(F.expr(net_flow_expr))
        .selectExpr(
            "*",
            "sum(net) OVER (PARTITION BY station_id, dt ORDER BY hour_start) AS stock",
        )
        .groupBy("station_id", "dt")
        .agg(
            F.expr("greatest(max(stock), 0) AS rise"),
            F.expr("greatest(-min(stock), 0) AS fall"),
        )
    )
