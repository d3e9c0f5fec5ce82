"""Parallel allocation of supply to demand, with the same results as sequential processing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotide.operators.ordering import running_total
from velotide.session import checkpoint

_STEPS_PER_CHECKPOINT = 3
_UNITS_PER_BUCKET = 16


def fifo_transfers(balances: DataFrame, group_col: str) -> DataFrame:
    """Allocate from sources (positive `excess`) to sinks (negative `excess`) in `id` order within each group.

    Cumulative sums turn each side's amounts into consecutive intervals, and a transfer's amount is the overlap
    of a source and a sink interval. This avoids a cross join, and no task processes a whole group. The result
    has `source`, `sink` and `amount`.
    """
    amounts = balances.filter("excess <> 0").selectExpr(
        group_col, "id", "excess > 0 AS gives", "abs(excess) AS size"
    )
    cumulative = running_total(amounts, [group_col, "gives", "id"], "size", "end")
    offsets = cumulative.groupBy(group_col, "gives").agg(
        F.expr("min(end - size) AS origin")
    )
    intervals = (
        cumulative.join(offsets, [group_col, "gives"])
        .selectExpr(
            group_col,
            "gives",
            "struct(id, end - origin - size AS start, end - origin AS end) AS own",
        )
        .selectExpr(
            "*",
            f"explode(sequence(own.start DIV {_UNITS_PER_BUCKET}, own.end DIV {_UNITS_PER_BUCKET})) AS bucket",
        )
    )
    sources = intervals.filter("gives").selectExpr(group_col, "bucket", "own AS a")
    sinks = intervals.filter("NOT gives").selectExpr(group_col, "bucket", "own AS b")
    return (
        sources.join(sinks, [group_col, "bucket"])
        .filter(f"greatest(a.start, b.start) DIV {_UNITS_PER_BUCKET} = bucket")
        .selectExpr(
            "a.id AS source",
            "b.id AS sink",
            "least(a.end, b.end) - greatest(a.start, b.start) AS amount",
        )
        .filter("amount > 0")
    )


def greedy_transfers(routes: DataFrame) -> DataFrame:
    """Allocate as much as the remaining supply and demand allow to each route, ordered by `cost`, `source`, `sink`.

    `routes` has those three columns, the source's `supply` and the sink's `demand`. The result has
    `source`, `sink`, `cost` and `amount` for routes with a non-zero allocation. It matches the sequential
    greedy algorithm, but each iteration allocates, in parallel, every route whose amount is already determined.
    """
    pending_routes = routes.withColumn("amount", F.lit(None).cast("bigint"))
    allocations = []
    while True:
        for _ in range(_STEPS_PER_CHECKPOINT):
            pending_routes = _allocate_guaranteed_routes(pending_routes)
        state = checkpoint(pending_routes)
        allocations.append(
            state.filter("amount IS NOT NULL").select(
                "source", "sink", "cost", "amount"
            )
        )
        pending_routes = state.filter("amount IS NULL")
        if pending_routes.isEmpty():
            return reduce(DataFrame.unionByName, allocations)


def _allocate_guaranteed_routes(routes: DataFrame) -> DataFrame:
    """Allocate the routes that get their full amount even if every cheaper route sharing a source or sink does too."""
    cumulative_frame = "ORDER BY cost, source, sink ROWS UNBOUNDED PRECEDING"
    return (
        routes.selectExpr("*", "IF(amount IS NULL, least(supply, demand), 0) AS load")
        .selectExpr(
            "*", f"sum(load) OVER (PARTITION BY source {cumulative_frame}) AS sent"
        )
        .selectExpr(
            "*", f"sum(load) OVER (PARTITION BY sink {cumulative_frame}) AS received"
        )
        .selectExpr("*", "IF(sent <= supply AND received <= demand, load, 0) AS moved")
        .withColumn("demand", F.expr("demand - sum(moved) OVER (PARTITION BY sink)"))
        .withColumn("supply", F.expr("supply - sum(moved) OVER (PARTITION BY source)"))
        .selectExpr(
            "source",
            "sink",
            "cost",
            "supply",
            "demand",
            "coalesce(amount, nullif(moved, 0)) AS amount",
        )
        .filter("amount IS NOT NULL OR (supply > 0 AND demand > 0)")
    )
