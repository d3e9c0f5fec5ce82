"""Least-squares weather models, solved from aggregates so that no group is collected into a single task."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotide.functions.clock import INTERVAL_MINUTES, minutes
from velotide.functions.moments import all_non_constant
from velotide.functions.status import OBSERVED, has_valid_bike_count
from velotide.operators.merge import latest_per_key
from velotide.reports.weather import (
    FETCH_ORDER,
    HOUR_KEY,
    compute_forecast_errors,
    parse_reported_hours,
)

DAYTIME_HOURS = (7, 18)

# The predictors are treated as collinear if the determinant of their correlation matrix is at or below this.
_COLLINEARITY_TOLERANCE = 1e-10


def weather_turnover_model(availability: DataFrame, min_cases: int = 100) -> DataFrame:
    """Fit a per-borough linear regression of daytime bike movement per interval on temperature, rain and wind.

    The coefficients are null if there is no unique solution, for example if it never rained.
    """
    # t, r and w are temperature, rain and wind; y is the movement. Two-letter columns are covariances.
    observations = _daytime_movements(availability).toDF("borough", *"trwy")
    moments = observations.groupBy("borough").agg(
        F.count("*").alias("cases"),
        F.expr(all_non_constant(*"trw")).alias("varied"),
        *(F.expr(f"avg({a}) AS {a}") for a in "trwy"),
        *(
            F.expr(f"covar_pop({a}, {b}) AS {a}{b}")
            for a, b in combinations_with_replacement("trwy", 2)
        ),
    )

    # Solve the centred normal equations with Cramer's rule.
    matrix = [("tt", "tr", "tw"), ("tr", "rr", "rw"), ("tw", "rw", "ww")]
    rhs = ("ty", "ry", "wy")
    determinant = _determinant(matrix)
    divisor = f"IF(varied AND {determinant} > {_COLLINEARITY_TOLERANCE} * tt * rr * ww, {determinant}, NULL)"
    slopes = (
        f"{_determinant([*matrix[:i], rhs, *matrix[i + 1 :]])} / {divisor} AS {name}"
        for i, name in enumerate(("per_degree", "if_wet", "per_mph"))
    )
    mse = "yy - per_degree * ty - if_wet * ry - per_mph * wy"
    return (
        moments.filter(F.col("cases") >= min_cases)
        .selectExpr("*", *slopes)
        .selectExpr(
            "borough",
            "cases",
            "y - per_degree * t - if_wet * r - per_mph * w AS intercept",
            "per_degree",
            "if_wet",
            "per_mph",
            f"sqrt(IF({mse} < 0, 0, {mse})) AS rmse",
        )
    )


def _daytime_movements(availability: DataFrame) -> DataFrame:
    """Return borough, temperature, rain, wind and bike movement per daytime interval, dropping rows with nulls."""
    window = Window.partitionBy("station_id").orderBy("time_interval")
    is_consecutive = F.lag("time_interval").over(window) + minutes(
        INTERVAL_MINUTES
    ) == F.col("time_interval")
    movement = F.when(
        is_consecutive,
        F.abs(F.col("available_bikes") - F.lag("available_bikes").over(window)),
    )
    first_hour, last_hour = DAYTIME_HOURS
    return (
        availability.filter(
            F.hour("time_interval").between(first_hour - 1, last_hour)
            & has_valid_bike_count()
        )
        .withColumn("movement", movement)
        .filter(
            (F.hour("time_interval") >= first_hour)
            & (F.col("weather_status") == OBSERVED)
        )
        .selectExpr(
            "borough",
            "double(temperature)",
            "double(precip_intensity > 0)",
            "double(wind_speed)",
            "movement",
        )
        .dropna()
    )


def _determinant(matrix: list[tuple[str, str, str]]) -> str:
    (a, b, c), (d, e, f), (g, h, i) = matrix
    return f"({a} * ({e} * {i} - {f} * {h}) - {b} * ({d} * {i} - {f} * {g}) + {c} * ({d} * {h} - {e} * {g}))"


def correct_forecast_temperature(responses: DataFrame) -> DataFrame:
    """Return the latest forecast for each unobserved hour, corrected for the expected error at its lead time."""
    hours = parse_reported_hours(responses)
    fit_exprs = (
        all_non_constant("lead_hours"),
        "regr_slope(error, lead_hours)",
        "regr_intercept(error, lead_hours)",
    )
    has_fit, slope, intercept = (
        compute_forecast_errors(hours).selectExpr(*fit_exprs).first()
    )
    expected_error = intercept + slope * F.col("lead_hours") if has_fit else F.lit(0.0)
    return (
        latest_per_key(hours, HOUR_KEY, ["is_observation", *FETCH_ORDER])
        .filter("NOT is_observation")
        .selectExpr(*HOUR_KEY, "temperature AS forecast_temperature", "lead_hours")
        .withColumn(
            "corrected_temperature", F.col("forecast_temperature") - expected_error
        )
    )
