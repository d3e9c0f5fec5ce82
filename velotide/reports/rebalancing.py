"""Rebalancing plan for moving bikes from surplus stations to deficit stations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotide.functions.status import has_valid_counts
from velotide.operators.lookups import lookup_join
from velotide.operators.proximity import (
    MAX_CELL_TARGETS,
    find_skewed_cells,
    pairs_within,
    with_spatial_clusters,
)
from velotide.operators.transfers import greedy_transfers, fifo_transfers
from velotide.reports.network import (
    LONG_WALK_M,
    to_join_targets,
    select_positioned_stations,
)
from velotide.reports.stations import get_latest_readings
from velotide.session import checkpoint

_INNER_RADII_M = (0, 4, 16, 64, 256)

# When two points each have at least this many stations, use FIFO matching instead of enumerating every route.
_MIN_STATIONS_TO_QUEUE = 8


def rebalancing_plan(
    docks: DataFrame,
    stations: DataFrame,
    radius_m: int = LONG_WALK_M,
    max_cell_stations: int = MAX_CELL_TARGETS,
) -> DataFrame:
    """Plan bike moves that bring nearby stations towards half full, shortest distance first.

    In dense areas, enumerating all routes at once would approach a cross join. The same plan is then built in
    stages of increasing radius, each matching only the remaining balances. A stage also ends at each distance
    between two dense points (positions shared by many stations), whose stations are matched FIFO in id order.
    Disconnected spatial clusters each process their next such distance in the same pass.
    """
    excess_expr = (
        "available_bikes - (bigint(available_bikes) + available_docks) DIV 2 AS excess"
    )
    current_excess = (
        get_latest_readings(docks)
        .filter(has_valid_counts())
        .selectExpr("station_id", excess_expr)
    )
    balances = checkpoint(
        current_excess.join(select_positioned_stations(stations), "station_id")
    )
    moves: list[DataFrame] = []

    def apply_stage(stage_moves: DataFrame) -> None:
        nonlocal balances
        moves.append(stage_moves)
        balances = checkpoint(_apply_moves(balances, stage_moves))

    radii = [radius_m]
    points = balances.selectExpr("point AS target_point").distinct()
    if find_skewed_cells(points, radius_m, [], max_cell_stations) is not None:
        radii = [
            *(
                inner_radius_m
                for inner_radius_m in _INNER_RADII_M
                if inner_radius_m < radius_m
            ),
            radius_m,
        ]
    if has_dense_pairs := not _find_point_routes(
        balances, radius_m, _MIN_STATIONS_TO_QUEUE
    ).isEmpty():
        balances = checkpoint(
            with_spatial_clusters(balances, radius_m).withColumn("queued_m", F.lit(-1))
        )
    for stage_radius_m in radii:
        while has_dense_pairs:
            next_distances = _find_next_queue_distance(balances, stage_radius_m)
            if (max_stop_m := next_distances.agg(F.max("stop_m")).first()[0]) is None:
                break
            balances = lookup_join(
                balances.drop("stop_m"), next_distances, ["town"], "left"
            )
            balances = balances.withColumn("queued_m", F.coalesce("stop_m", "queued_m"))
            if max_stop_m:
                apply_stage(
                    _plan_moves_within_radius(
                        max_stop_m - 1,
                        balances.filter("stop_m > 0"),
                        "distance_m < stop_m",
                    )
                )
            apply_stage(
                _plan_queued_moves(max_stop_m, balances.filter("stop_m IS NOT NULL"))
            )
        if stage_radius_m < radius_m:
            apply_stage(_plan_moves_within_radius(stage_radius_m, balances))
    return reduce(
        DataFrame.unionByName, [*moves, _plan_moves_within_radius(radius_m, balances)]
    ).selectExpr(
        "source AS from_station_id",
        "sink AS to_station_id",
        "int(amount) AS bikes",
        "cost AS distance_m",
    )


def _plan_moves_within_radius(
    radius_m: int, balances: DataFrame, route_filter: str = "true"
) -> DataFrame:
    deficits = to_join_targets(balances.filter("excess < 0"), "-excess AS demand")
    skewed_cells = find_skewed_cells(deficits, radius_m, [], MAX_CELL_TARGETS)
    routes = pairs_within(
        balances.filter("excess > 0"), deficits, radius_m, crowded=skewed_cells
    ).filter(route_filter)
    columns = (
        "station_id AS source",
        "target_id AS sink",
        "distance_m AS cost",
        "excess AS supply",
        "demand",
    )
    return greedy_transfers(routes.selectExpr(*columns))


def _find_point_routes(
    balances: DataFrame, radius_m: int, min_stations: int = 1, *cluster_columns: str
) -> DataFrame:
    """Pair each surplus `point` with each deficit `target_point` in range, where both have at least `min_stations`."""
    points = balances.groupBy(
        "point", F.signum("excess").alias("side"), *cluster_columns
    ).count()
    points = points.filter(F.col("count") >= min_stations)
    deficit_points = points.filter("side < 0").selectExpr("point AS target_point")
    return pairs_within(
        points.filter("side > 0").select("point", *cluster_columns),
        deficit_points,
        radius_m,
    )


def _find_next_queue_distance(balances: DataFrame, radius_m: int) -> DataFrame:
    """Return `stop_m` per cluster (`town`): the shortest unprocessed distance between two dense points, if any."""
    routes = _find_point_routes(
        balances, radius_m, _MIN_STATIONS_TO_QUEUE, "town", "queued_m"
    ).filter("distance_m > queued_m")
    return checkpoint(routes.groupBy("town").agg(F.min("distance_m").alias("stop_m")))


def _plan_queued_moves(max_stop_m: int, balances: DataFrame) -> DataFrame:
    """Plan FIFO moves at distance `stop_m`, assuming all shorter routes are exhausted.

    A queue is a group of points, usually two, in which every surplus point reaches every deficit point and no
    route leaves the group. All its routes have equal cost, so the lowest ids on each side are matched first.
    """
    routes = (
        _find_point_routes(balances, max_stop_m, 1, "stop_m")
        .filter("distance_m <= stop_m")
        .selectExpr("*", "min(point) OVER (PARTITION BY target_point) AS queue")
        .selectExpr(
            "*",
            "min(queue) OVER (PARTITION BY point) = max(queue) OVER (PARTITION BY point) AS exclusive",
        )
    )
    routes = checkpoint(routes)
    complete_expr = "every(exclusive) AND count(*) = count(DISTINCT point) * count(DISTINCT target_point) AS complete"
    queues = routes.groupBy("queue").agg(F.expr(complete_expr)).filter("complete")
    queue_points = routes.join(queues, "queue").selectExpr(
        "queue", "stack(2, point, 1D, target_point, -1D) AS (point, side)"
    )
    queued_stations = balances.withColumn("side", F.signum("excess")).join(
        queue_points.distinct(), ["point", "side"]
    )
    moves = fifo_transfers(
        checkpoint(queued_stations.withColumnRenamed("station_id", "id")), "queue"
    )
    return checkpoint(
        moves.join(
            balances.selectExpr("station_id AS source", "stop_m AS cost"), "source"
        )
    )


def _apply_moves(balances: DataFrame, moves: DataFrame) -> DataFrame:
    deltas = moves.selectExpr(
        "stack(2, source, -amount, sink, amount) AS (station_id, gain)"
    )
    net_deltas = deltas.groupBy("station_id").agg(F.sum("gain").alias("gain"))
    updated = balances.join(net_deltas, "station_id", "left").withColumn(
        "excess", F.expr("excess + coalesce(gain, 0)")
    )
    return updated.filter("excess <> 0").drop("gain")
