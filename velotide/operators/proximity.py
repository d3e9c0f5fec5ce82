"""Spatial joins implemented as equi-joins on grid cells.

Query rows have a `point` column and targets a `target_point` column, both built by `sphere.to_cartesian`.
Distances are rounded great-circle metres, and radii are inclusive.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velotide.functions.sphere import (
    AXES,
    MAX_DISTANCE_M,
    distance_m,
    grid_cell,
    squared_chord,
)
from velotide.operators.components import connected_components
from velotide.operators.crowds import broadcast_if_small, find_skewed_groups
from velotide.operators.lookups import lookup_join
from velotide.session import checkpoint, replace_checkpoint

MAX_CELL_TARGETS = 500

# Each iteration of the search in a skewed cell divides the cell edge length by this factor.
_REFINEMENT_FACTOR = 4
# Each iteration of an unbounded search multiplies the radius by this factor.
_RADIUS_GROWTH_FACTOR = 8
# Number of salt buckets for the targets of a skewed cell when returning all pairs.
_BLOCKS = 32

_DISTANCE = distance_m("point", "target_point")


def _cell_edge_length(radius_m: int) -> float:
    """Return the edge length at which two cells per axis cover every distance that rounds to `radius_m` or less."""
    return 2 * (radius_m + 0.5)


def _cell_id(cell_size: float, point_col: str = "target_point") -> Column:
    return F.expr(f"xxhash64({grid_cell(point_col, cell_size)})")


def _neighbour_cells(cell_size: float) -> Column:
    """Explode into the IDs of the eight cells that share the grid corner nearest to `point`."""
    cell_coords = (
        ", ".join(
            f"floor(point.{axis} / {cell_size}D - 0.5D) + {offset}"
            for axis, offset in zip(AXES, offsets)
        )
        for offsets in product((0, 1), repeat=3)
    )
    return F.expr(
        f"explode(array({', '.join(f'xxhash64({coords})' for coords in cell_coords)}))"
    )


def pairs_within(
    queries: DataFrame,
    targets: DataFrame,
    radius_m: int,
    on: Sequence[str] = (),
    how: str = "inner",
    crowded: DataFrame | None = None,
) -> DataFrame:
    """Join each query row to every target within `radius_m` that matches the `on` columns, adding `distance_m`.

    With `how='left'`, a query row also gets a row of nulls for each cell with no match.
    Targets in the `crowded` cells, as returned by `find_skewed_cells`, are salted to spread them across tasks.
    """
    cell_size = _cell_edge_length(radius_m)
    queries, targets = queries.withColumn(
        "cell", _neighbour_cells(cell_size)
    ), targets.withColumn("cell", _cell_id(cell_size))
    if crowded is not None:
        salt_counts = crowded.withColumn("blocks", F.lit(_BLOCKS))
        queries, targets = (
            side.join(salt_counts, crowded.columns, "left")
            for side in (queries, targets)
        )
        queries = queries.selectExpr(
            "* EXCEPT (blocks)",
            "explode(sequence(0, coalesce(blocks, 1) - 1)) AS block",
        )
        targets = targets.selectExpr(
            "* EXCEPT (blocks)", "pmod(hash(target_id), coalesce(blocks, 1)) AS block"
        )
        on = [*on, "block"]
    aliases = {name: f"target_{name}" for name in (*on, "cell")}
    conditions = [
        *(f"{query_col} = {target_col}" for query_col, target_col in aliases.items()),
        f"{squared_chord('point', 'target_point')} <= {(cell_size / 2) ** 2}D",
        f"{_DISTANCE} <= {radius_m}",
    ]
    return (
        queries.join(
            targets.withColumnsRenamed(aliases), F.expr(" AND ".join(conditions)), how
        )
        .withColumn(
            "distance_m", F.expr(f"IF(target_point IS NULL, NULL, {_DISTANCE})")
        )
        .drop("cell", "block", *aliases.values())
    )


def filter_near_targets(
    queries: DataFrame, targets: DataFrame, radius_m: int
) -> DataFrame:
    """Prefilter `queries` to the cells around the stored `targets`.

    Keeps every row with a target within `radius_m`, plus some false positives. The cells are counted and,
    if there are few enough, broadcast to avoid shuffling `queries`.
    """
    cell_size = _cell_edge_length(radius_m)
    cells = (
        targets.selectExpr("target_point AS point")
        .select(_neighbour_cells(cell_size).alias("cell"))
        .distinct()
    )
    indexed = queries.withColumn("cell", _cell_id(cell_size, "point"))
    return indexed.join(broadcast_if_small(cells), "cell", "left_semi").drop("cell")


def with_spatial_clusters(points: DataFrame, radius_m: int) -> DataFrame:
    """Add a cluster ID, `town`, to the stored `points`, such that any two within `radius_m` share a cluster.

    Clusters are connected components of adjacent occupied cells, which avoids comparing points pairwise.
    """
    cell_size = _cell_edge_length(radius_m)
    indexed = points.withColumn("vertex", _cell_id(cell_size, "point"))
    cells = indexed.select("vertex").distinct()
    adjacency = indexed.select(
        F.col("vertex").alias("a"), _neighbour_cells(cell_size).alias("b")
    ).distinct()
    components = connected_components(adjacency.join(cells.toDF("b"), "b", "left_semi"))
    clusters = cells.join(components, "vertex", "left").selectExpr(
        "vertex", "coalesce(component, vertex) AS town"
    )
    return lookup_join(indexed, clusters, ["vertex"]).drop("vertex")


def find_skewed_cells(
    targets: DataFrame, radius_m: int, on: Sequence[str], max_targets: int
) -> DataFrame | None:
    """Return the (`on`, `cell`) keys that exceed roughly `max_targets` targets, or None if none do."""
    return find_skewed_groups(
        targets.withColumn("cell", _cell_id(_cell_edge_length(radius_m))),
        [*on, "cell"],
        max_targets,
    )


def nearest_within(
    queries: DataFrame,
    targets: DataFrame,
    radius_m: int,
    on: Sequence[str] = (),
    per: Sequence[str] = (),
    max_targets: int = MAX_CELL_TARGETS,
) -> DataFrame:
    """Join each distinct query row to its nearest target within `radius_m`, breaking ties by lowest `target_id`.

    Targets must match the `on` columns. With `per`, a query gets the nearest target for each value of
    those target columns; otherwise, an unmatched query gets nulls. Both point columns are dropped:
    rows that differ only in `point` are treated as one query with multiple locations.

    Sparse cells are searched directly. Skewed cells are searched from coarse to fine, so the result
    is exact and the cost stays near linear even if most targets share one location.
    """
    query_cols = [name for name in queries.columns if name != "point"]
    target_cols = [
        name
        for name in targets.columns
        if name not in (*on, *per, "target_id", "target_point")
    ]
    how = "inner" if per else "left"

    skewed_cells = find_skewed_cells(targets, radius_m, on, max_targets)
    if skewed_cells is None:
        candidates = pairs_within(queries, targets, radius_m, on, how)
    else:
        indexed = targets.withColumn("cell", _cell_id(_cell_edge_length(radius_m)))
        sparse = indexed.join(skewed_cells, [*on, "cell"], "left_anti").drop("cell")
        dense = checkpoint(
            indexed.join(skewed_cells, [*on, "cell"], "left_semi").drop("cell")
        )
        candidates = pairs_within(queries, sparse, radius_m, on, how)
        candidates = candidates.unionByName(
            _refine_nearest_candidates(queries, dense, radius_m, on, per)
        )

    match_expr = f"IF(distance_m IS NULL, NULL, struct({', '.join(['distance_m', 'target_id', *target_cols])}))"
    return (
        candidates.groupBy(*query_cols, *per)
        .agg(F.expr(f"min({match_expr}) AS best"))
        .select(*query_cols, *per, "best.*")
    )


def nearest_unbounded(
    queries: DataFrame, targets: DataFrame, radius_m: int, on: Sequence[str]
) -> DataFrame:
    """Find the nearest target like `nearest_within`, but with no distance limit.

    The search starts at `radius_m` and expands only for unmatched query rows that have a non-null point
    and at least one target matching the `on` columns.
    """
    target_keys = targets.select(*on).distinct().withColumn("offered", F.lit(True))
    pending = queries.join(target_keys, list(on), "left").withColumn(
        "home", F.col("point")
    )
    needs_retry = F.expr(
        "target_id IS NULL AND home IS NOT NULL AND offered IS NOT NULL"
    )
    results = []
    while True:
        matches = checkpoint(nearest_within(pending, targets, radius_m, on))
        pending = (
            matches.filter(needs_retry)
            .withColumn("point", F.col("home"))
            .select(pending.columns)
        )
        if radius_m >= MAX_DISTANCE_M or pending.isEmpty():
            return reduce(DataFrame.unionByName, [*results, matches]).drop(
                "offered", "home"
            )
        results.append(matches.filter(~needs_retry))
        radius_m *= _RADIUS_GROWTH_FACTOR


def _refine_nearest_candidates(
    queries: DataFrame,
    targets: DataFrame,
    radius_m: int,
    on: Sequence[str],
    per: Sequence[str],
) -> DataFrame:
    """Return a few candidates per query, including the nearest, by branch and bound over progressively finer cells.

    A cell is represented by its lowest-ID target and the bounding box of its targets. It is pruned
    for a query once no point in that box could beat the best representative found so far.
    """
    target = F.struct(
        "target_id",
        *(name for name in targets.columns if name not in (*on, *per, "target_id")),
    )
    bbox = [
        F.expr(f"{agg}(target_point.{axis}) AS {agg}_{axis}")
        for axis in AXES
        for agg in ("min", "max")
    ]
    clamped = ", ".join(
        f"least(greatest(point.{axis}, min_{axis}), max_{axis}) AS {axis}"
        for axis in AXES
    )
    best = F.min(F.array("distance_m", "target.target_id")).over(
        Window.partitionBy(*queries.columns, *per)
    )

    cell_size = _cell_edge_length(radius_m)
    state = frontier = queries.withColumn("parent", _neighbour_cells(cell_size))
    join_key = [*on, "parent"]
    while True:
        cell_cols = _cell_id(cell_size).alias("parent"), _cell_id(
            cell_size / _REFINEMENT_FACTOR
        ).alias("cell")
        cells = targets.groupBy(*on, *per, *cell_cols).agg(
            F.min(target).alias("target"), *bbox
        )
        candidates = (
            frontier.join(cells, join_key)
            .withColumn("nearest_in_box", F.expr(f"struct({clamped})"))
            .withColumn("bound", F.expr(distance_m("point", "nearest_in_box")))
            .withColumn(
                "distance_m", F.expr(distance_m("point", "target.target_point"))
            )
            .filter(F.col("bound") <= radius_m)
            .withColumn("best", best)
            .filter(F.array("bound", "target.target_id") <= F.col("best"))
            .select(*queries.columns, *per, "cell", "target", "distance_m", "bound")
        )
        state = replace_checkpoint(state, candidates)
        if state.filter("bound < distance_m").isEmpty():
            return state.select(*queries.columns, *per, "target.*", "distance_m")
        frontier = state.select(*queries.columns, *per, F.col("cell").alias("parent"))
        cell_size = cell_size / _REFINEMENT_FACTOR
        join_key = [*on, *per, "parent"]
