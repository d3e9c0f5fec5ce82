"""Jobs that write derived tables and models to the warehouse. Each run overwrites the data it covers."""

from __future__ import annotations

import uuid
from datetime import datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotide.models import hour_ahead, profiles
from velotide.reports import stations, usage
from velotide.schemas import AVAILABILITY, DOCKS, TableSpec
from velotide.sources.warehouse import Warehouse


def write_station_history(polls: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write `station_history` from landed polls, and return it."""
    return warehouse.publish("station_history", stations.build_station_history(polls))


def write_compact_readings(warehouse: Warehouse) -> DataFrame:
    """Write `compact_readings`, partitioned by the date of `first_seen`, and return it."""
    return warehouse.publish(
        "compact_readings",
        stations.compact_readings(warehouse.read(DOCKS)),
        dated_by="first_seen",
    )


def write_station_sketches(
    warehouse: Warehouse, since: datetime | None = None
) -> DataFrame:
    """Write `hourly_station_sketches`, and return the hourly and daily station counts derived from them.

    With `since`, only partitions from that date onward are rebuilt. Sketches are retained after their readings expire.
    """
    start = None if since is None else datetime.combine(since, time.min)
    sketches = usage.build_hourly_station_sketches(warehouse.read(DOCKS, start))
    table = warehouse.table(
        TableSpec(
            "hourly_station_sketches", dict(sketches.dtypes), dated_by="hour_start"
        )
    )
    table.replace_dates(sketches)
    return usage.count_sketched_stations(table.read())


def write_station_types(warehouse: Warehouse) -> DataFrame:
    """Write each cluster's size and mean profile to `station_types`, and return each station's cluster assignment."""
    assignments, cluster_profiles = profiles.cluster_station_profiles(
        warehouse.read(AVAILABILITY)
    )
    warehouse.publish("station_types", cluster_profiles)
    return assignments


def train_bike_forecast(warehouse: Warehouse, cutoff: datetime) -> DataFrame:
    """Train an hour-ahead bike count model on rows before `cutoff`, and return predictions for the holdout set."""
    predictions = _train_model(warehouse, "bike_forecast", hour_ahead.BIKES, cutoff)
    return predictions.selectExpr(
        *AVAILABILITY.key,
        "actual_bikes",
        "baseline_bikes",
        "forecast AS predicted_bikes",
    )


def train_empty_forecast(warehouse: Warehouse, cutoff: datetime) -> DataFrame:
    """Train an hour-ahead empty-station model on rows before `cutoff`, and return probabilities for the holdout set."""
    predictions = _train_model(warehouse, "empty_forecast", hour_ahead.EMPTY, cutoff)
    return predictions.selectExpr(
        *AVAILABILITY.key, "actual_bikes = 0 AS is_empty", "forecast AS p_empty"
    )


def _train_model(
    warehouse: Warehouse, name: str, target: hour_ahead.Target, cutoff: datetime
) -> DataFrame:
    """Train and save a new model on each run, recording its path and holdout error in `<name>_errors`."""
    model_path = f"{warehouse.root}/models/{name}/{uuid.uuid4().hex}"
    predictions, errors = hour_ahead.backtest(
        warehouse.read(AVAILABILITY), target, cutoff, model_path
    )
    warehouse.publish(f"{name}_errors", errors.withColumn("model", F.lit(model_path)))
    return predictions
