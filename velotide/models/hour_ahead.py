"""Hour-ahead forecasts of a station's bike count and its probability of being empty.

A case is a valid availability row whose station also has one exactly an hour earlier, the baseline.
A model has two parts: a table of historical statistics per slot (station, day type and hour), which grows
with the network and is joined in, and a small linear model that combines those statistics with the baseline,
the recent trend and the weather.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velotide.files import FileSystem
from velotide.functions.clock import (
    SECONDS_PER_HOUR,
    is_weekend,
    wall_clock,
    wall_seconds,
)
from velotide.functions.status import has_valid_bike_count
from velotide.operators.crowds import repartition_by_row_count
from velotide.session import checkpoint, run_concurrently, scratch_scope

_SLOT = ["station_id", "weekend", "hour"]

# SQL expressions summed over the cases in each slot.
_SLOT_STATS = {
    "cases": "1",
    "change": "actual_bikes - baseline_bikes",
    "bikes": "actual_bikes",
    "empty": "int(actual_bikes = 0)",
}

# Smoothing pseudo-count: a slot with this many cases gets half weight.
_SLOT_STATS_PRIOR = 4

# The last digits of a fitted weight depend on task completion order. Rounding makes reruns reproducible.
_DECIMALS = 6


def hour_ahead_cases(availability: DataFrame) -> DataFrame:
    """Build all cases, each with its outcome `actual_bikes` and the lagged values known an hour earlier."""
    station_window = Window.partitionBy("station_id").orderBy("second")

    def lag_by_seconds(col_name: str, seconds: int) -> Column:
        return F.first(col_name).over(station_window.rangeBetween(-seconds, -seconds))

    return (
        repartition_by_row_count(
            availability.filter(has_valid_bike_count()), "station_id"
        )
        .withColumn("second", wall_seconds("time_interval"))
        .select(
            "station_id",
            "time_interval",
            is_weekend("time_interval").alias("weekend"),
            F.hour("time_interval").alias("hour"),
            F.expr("coalesce(precip_intensity > 0, false) AS wet"),
            F.col("available_bikes").alias("actual_bikes"),
            lag_by_seconds("available_bikes", SECONDS_PER_HOUR).alias("baseline_bikes"),
            lag_by_seconds("available_docks", SECONDS_PER_HOUR).alias("baseline_docks"),
            lag_by_seconds("available_bikes", SECONDS_PER_HOUR * 3 // 2).alias(
                "older_bikes"
            ),
        )
        .filter("baseline_bikes IS NOT NULL")
    )


def _aggregate_slot_stats(cases: DataFrame) -> DataFrame:
    return cases.groupBy(_SLOT).agg(
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in _SLOT_STATS.items())
    )


def _with_leave_one_day_out_stats(cases: DataFrame) -> DataFrame:
    """Add slot statistics to each training case, excluding its own day to prevent target leakage."""
    slot_cols = ", ".join(_SLOT)
    repartitioned_df = repartition_by_row_count(cases, "station_id")
    return repartitioned_df.withColumn("day", F.to_date("time_interval")).selectExpr(
        "*",
        *(
            f"sum({expr}) OVER (PARTITION BY {slot_cols}) - sum({expr}) OVER (PARTITION BY {slot_cols}, day) AS {name}"
            for name, expr in _SLOT_STATS.items()
        ),
    )


def _with_features(cases: DataFrame, features: tuple[str, ...]) -> DataFrame:
    """Add the `features` array. Slots with no cases and missing inputs contribute nothing."""
    smoothed_count = f"(cases + {_SLOT_STATS_PRIOR})"
    derived_df = cases.selectExpr(
        "*",
        f"change / {smoothed_count} AS usual_change",
        f"(bikes - cases * baseline_bikes) / {smoothed_count} AS pull",
        f"empty / {smoothed_count} AS usual_empty",
        "coalesce(baseline_bikes - older_bikes, 0) AS trend",
        "IF(baseline_docks >= 0, baseline_docks, NULL) AS room",
    )
    return derived_df.selectExpr(
        "*", f"CAST(array({', '.join(features)}) AS array<double>) AS features"
    )


@dataclass(frozen=True)
class Target:
    """A forecast target. All strings are SQL expressions over the columns of a case.

    Attributes:
        outcome: the quantity to forecast.
        no_change: the persistence forecast, which assumes the station's state is unchanged.
        label: the linear model's training label.
        features: the linear model's input features.
        forecast: the final prediction, given the model's linear predictor as `score`.
    """

    outcome: str
    no_change: str
    label: str
    features: tuple[str, ...]
    forecast: str
    estimator: Callable[[], Estimator]
    model_class: type[LinearRegressionModel | LogisticRegressionModel]


BIKES = Target(
    outcome="actual_bikes",
    no_change="baseline_bikes",
    label="actual_bikes - baseline_bikes",
    features=(
        "usual_change",
        "greatest(least(usual_change, room), -baseline_bikes)",
        "IF(wet, usual_change, 0)",
        "pull",
        "trend",
        "greatest(least(trend, room), -baseline_bikes)",
        "coalesce(bigint(room) - baseline_bikes, 0)",
    ),
    forecast="greatest(baseline_bikes + score, 0)",
    estimator=partial(LinearRegression, regParam=1e-4, solver="normal"),
    model_class=LinearRegressionModel,
)

EMPTY = Target(
    outcome="int(actual_bikes = 0)",
    no_change="int(baseline_bikes = 0)",
    label="int(actual_bikes = 0)",
    features=(
        "int(baseline_bikes = 0)",
        "log1p(baseline_bikes)",
        "log1p(greatest(baseline_bikes + usual_change, 0))",
        "log1p(greatest(baseline_bikes + pull, 0))",
        "log1p(greatest(bigint(baseline_bikes) + trend, 0))",
        "asinh(usual_change)",
        "usual_empty",
        "int(wet)",
    ),
    forecast="1 / (1 + exp(-score))",
    estimator=partial(LogisticRegression, regParam=1e-4, maxIter=30),
    model_class=LogisticRegressionModel,
)


def train(cases: DataFrame, target: Target, model_dir: str) -> None:
    """Fit a model for `target` on `cases` and save it to the new directory `model_dir`."""
    spark = cases.sparkSession
    features_df = _with_features(_with_leave_one_day_out_stats(cases), target.features)
    with scratch_scope(spark):
        train_df, _ = run_concurrently(
            spark,
            lambda: checkpoint(
                features_df.selectExpr("features", f"double({target.label}) AS label")
            ),
            lambda: _aggregate_slot_stats(cases).write.parquet(f"{model_dir}/habits"),
        )
        if not train_df.isEmpty():
            model = target.estimator().fit(
                train_df.withColumn("features", array_to_vector("features"))
            )
            model.save(f"{model_dir}/weights")


def score(
    spark: SparkSession, model_dir: str, target: Target, cases: DataFrame
) -> DataFrame:
    """Add `forecast` using the model saved in `model_dir`. A model trained on no cases predicts no change."""
    if not FileSystem(spark, model_dir).exists(f"{model_dir}/weights"):
        return cases.selectExpr("*", f"double({target.no_change}) AS forecast")
    model = target.model_class.load(f"{model_dir}/weights")
    intercept, *weights = (
        round(float(weight), _DECIMALS)
        for weight in (model.intercept, *model.coefficients)
    )
    dot_product_expr = " + ".join(
        f"{weight}D * features[{index}]" for index, weight in enumerate(weights)
    )
    enriched_df = cases.join(
        spark.read.parquet(f"{model_dir}/habits"), _SLOT, "left"
    ).fillna(0, list(_SLOT_STATS))
    scored_df = _with_features(enriched_df, target.features).withColumn(
        "score", F.expr(dot_product_expr) + intercept
    )
    return scored_df.selectExpr(*cases.columns, f"{target.forecast} AS forecast")


def backtest(
    availability: DataFrame, target: Target, cutoff: datetime, model_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Train on the cases before `cutoff`, save the model to `model_dir`, and score the rest with the saved model.

    Returns the scored cases, and one row with the mean squared errors of the model and of two baselines:
    predicting no change, and always predicting the mean outcome of the training cases.
    """
    cases = checkpoint(hour_ahead_cases(availability))
    is_train = F.col("time_interval") < wall_clock(cutoff)
    train(cases.filter(is_train), target, model_dir)
    scored_df = score(cases.sparkSession, model_dir, target, cases.filter(~is_train))

    train_mean = cases.filter(is_train).selectExpr(f"avg({target.outcome})").scalar()
    predictions = {
        "model": "forecast",
        "no_change": target.no_change,
        "average": "average",
    }
    mse_exprs = (
        f"avg(pow({prediction} - {target.outcome}, 2)) AS {name}_mse"
        for name, prediction in predictions.items()
    )
    return scored_df, scored_df.withColumn("average", train_mean).selectExpr(
        "count(*) AS cases", *mse_exprs
    )
