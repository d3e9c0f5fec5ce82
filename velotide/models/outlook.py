"""A Markov chain per station over the states empty, full, low and normal."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotide.functions.clock import INTERVAL_MINUTES, minutes
from velotide.functions.status import has_valid_counts

STATES = ("empty", "full", "low", "normal")
LOW_BIKES = 3

_TRANSITIONS = tuple(product(STATES, repeat=2))


def station_state_outlook(availability: DataFrame, doublings: int = 3) -> DataFrame:
    """Compute the probabilities of being empty and full after 2^`doublings` intervals, per station and start state.

    Each station's transition matrix is stored as 16 columns of one row and squared repeatedly.
    """
    passthrough_cols = ["station_id", *(f"from_{src}" for src in STATES)]
    # Treat a state with no observed outgoing transitions as absorbing.
    probability_exprs = [
        f"IF(from_{src} > 0, {src}_{dst} / from_{src}, {int(src == dst)}) AS {src}_{dst}"
        for src, dst in _TRANSITIONS
    ]
    squared_exprs = [
        " + ".join(f"{src}_{via} * {via}_{dst}" for via in STATES) + f" AS {src}_{dst}"
        for src, dst in _TRANSITIONS
    ]

    matrix_df = _transition_counts(availability).selectExpr(
        *passthrough_cols, *probability_exprs
    )
    for _ in range(doublings):
        matrix_df = matrix_df.selectExpr(*passthrough_cols, *squared_exprs)
    stack_args = ", ".join(
        f"'{src}', from_{src}, {src}_empty, {src}_full" for src in STATES
    )
    unpivot_expr = f"stack({len(STATES)}, {stack_args}) AS (start_state, transitions, p_empty, p_full)"
    return matrix_df.selectExpr("station_id", unpivot_expr).filter("transitions > 0")


def _transition_counts(availability: DataFrame) -> DataFrame:
    """Count each station's one-interval transitions by source state (`from_<src>`) and state pair (`<src>_<dst>`)."""
    state_expr = f"""CASE WHEN available_bikes = 0 THEN 'empty' WHEN available_docks = 0 THEN 'full'
                     WHEN available_bikes <= {LOW_BIKES} THEN 'low' ELSE 'normal' END AS state"""
    station_window = Window.partitionBy("station_id").orderBy("time_interval")
    return (
        availability.filter(has_valid_counts())
        .selectExpr("station_id", "time_interval", state_expr)
        .withColumn("next_state", F.lead("state").over(station_window))
        .withColumn("next_time", F.lead("time_interval").over(station_window))
        .filter(
            F.col("next_time") == F.col("time_interval") + minutes(INTERVAL_MINUTES)
        )
        .groupBy("station_id", "state", "next_state")
        .count()
        .groupBy("station_id")
        .agg(
            *(
                F.expr(f"sum(IF(state = '{src}', count, 0)) AS from_{src}")
                for src in STATES
            ),
            *(
                F.expr(
                    f"sum(IF(state = '{src}' AND next_state = '{dst}', count, 0)) AS {src}_{dst}"
                )
                for src, dst in _TRANSITIONS
            ),
        )
    )
