"""Reports on bike and free dock supply by location and time, built from the availability table.

That table has one row per station per 15 minutes, about 35,000 a year, so `station_id` cannot be a hot key
and is safe to partition windows by. Location keys can be skewed, so they are only used after or for aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velotide.functions.clock import INTERVAL_MINUTES, is_weekend, minutes
from velotide.functions.status import (
    has_valid_bike_count,
    has_valid_counts,
    is_in_service,
)
from velotide.operators.gaps import generate_missing_steps

RUSH_HOURS = (7, 8, 9, 16, 17, 18)


def build_supply_aggregates() -> list[Column]:
    """Build the aggregate expressions that summarise bike supply for a group of availability rows."""
    return [
        F.count("*").alias("intervals"),
        F.count_distinct("station_id").alias("stations"),
        F.avg("available_bikes").alias("mean_bikes"),
        F.expr("count_if(available_bikes = 0) / count(*) AS empty_share"),
    ]


def shortage_spells(availability: DataFrame) -> DataFrame:
    """Return each run of consecutive intervals in which an in-service station was 'empty' or 'full'.

    Shortage duration matters more to riders than frequency. A missing interval ends a run, but runs can
    span midnight.
    """
    step = minutes(INTERVAL_MINUTES)
    kind_expr = "explode(array(IF(available_bikes = 0, 'empty', NULL), IF(available_docks = 0, 'full', NULL))) AS kind"
    window = Window.partitionBy("station_id", "kind").orderBy("time_interval")
    # Gaps and islands: time and row number advance together within a run, so their difference identifies it.
    run_key = F.col("time_interval") - step * F.row_number().over(window)
    return (
        availability.filter(
            is_in_service() & F.expr("available_bikes = 0 OR available_docks = 0")
        )
        .selectExpr("station_id", "time_interval", kind_expr)
        .filter("kind IS NOT NULL")
        .withColumn("chain", run_key)
        .groupBy("station_id", "kind", "chain")
        .agg(
            F.min("time_interval").alias("spell_start"),
            (F.max("time_interval") + step).alias("spell_end"),
            F.count("*").alias("intervals"),
        )
        .drop("chain")
    )


def station_daily_service(availability: DataFrame) -> DataFrame:
    """Count measured, empty and full intervals per station and date, with a rolling seven-day empty share.

    An interval is measured if the station was in service with both counts known. Shares use measured
    intervals as the denominator, so outages are not counted as shortages.
    """
    window_7d = (
        Window.partitionBy("station_id")
        .orderBy(F.unix_date("dt"))
        .rangeBetween(-6, Window.currentRow)
    )
    return (
        availability.withColumn("is_measured", has_valid_counts())
        .groupBy("station_id", F.to_date("time_interval").alias("dt"))
        .agg(
            F.expr("count(*) AS intervals"),
            F.expr("count_if(is_measured) AS measured"),
            F.expr("count_if(is_measured AND available_bikes = 0) AS empty_intervals"),
            F.expr("count_if(is_measured AND available_docks = 0) AS full_intervals"),
            F.expr("avg(IF(is_measured, available_bikes, NULL)) AS mean_bikes"),
        )
        .withColumn(
            "empty_share_7d",
            F.try_divide(
                F.sum("empty_intervals").over(window_7d),
                F.sum("measured").over(window_7d),
            ),
        )
    )


def hood_hourly_profile(availability: DataFrame) -> DataFrame:
    """Aggregate bike supply by neighbourhood, day type (weekday or weekend) and hour of day."""
    day_type = F.when(is_weekend("time_interval"), "weekend").otherwise("weekday")
    return (
        availability.filter(has_valid_bike_count())
        .groupBy(
            "borough",
            "hood",
            day_type.alias("day_type"),
            F.hour("time_interval").alias("hour_of_day"),
        )
        .agg(*build_supply_aggregates())
    )


def place_supply_totals(availability: DataFrame) -> DataFrame:
    """Roll up bikes and free docks per interval at each `level`: 'hood', 'borough' and 'network'.

    Stations without a location form their own group, so every level sums to the same totals.
    """
    group_keys = ["time_interval", "borough", "hood"]
    metrics = ["stations", "bikes", "free_docks", "empty_stations"]
    # Pre-aggregate by neighbourhood, because grouping sets duplicate each input row once per level.
    hood_totals = (
        availability.filter(has_valid_counts())
        .groupBy(group_keys)
        .agg(
            F.count("*"),
            F.sum("available_bikes"),
            F.sum("available_docks"),
            F.expr("count_if(available_bikes = 0)"),
        )
        .toDF(*group_keys, *metrics)
    )
    level = F.expr(
        "CASE grouping_id() WHEN 0 THEN 'hood' WHEN 1 THEN 'borough' ELSE 'network' END AS level"
    )
    return (
        hood_totals.groupingSets(
            [group_keys, group_keys[:2], group_keys[:1]], *group_keys
        )
        .agg(level, *(F.sum(name).alias(name) for name in metrics))
        .select("time_interval", "level", "borough", "hood", *metrics)
    )


def emptiest_stations(
    availability: DataFrame, top: int = 5, min_intervals: int = 20
) -> DataFrame:
    """Return the `top` stations per borough, ranked by the share of weekday rush-hour intervals with no bikes.

    These are where more bikes would help commuters most. Stations with fewer than `min_intervals` intervals
    are excluded, and ties are broken by lowest id.
    """
    is_rush_hour = ~is_weekend("time_interval") & F.hour("time_interval").isin(
        *RUSH_HOURS
    )
    rank_window = Window.partitionBy("borough").orderBy(
        F.desc("empty_share"), "station_id"
    )
    return (
        availability.filter(
            F.isnotnull("borough") & is_rush_hour & has_valid_bike_count()
        )
        .groupBy("borough", "station_id", "station_name")
        .agg(
            F.expr("count(*) AS seen"),
            F.expr("count_if(available_bikes = 0) AS empty"),
            F.expr("max(time_interval) AS last"),
        )
        .groupBy("borough", "station_id")
        .agg(
            F.max_by("station_name", "last").alias("station_name"),
            F.sum("seen").alias("intervals"),
            F.sum("empty").alias("empty_intervals"),
        )
        .filter((F.col("intervals") >= min_intervals) & (F.col("empty_intervals") > 0))
        .withColumn("empty_share", F.expr("empty_intervals / intervals"))
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= top)
        .select(
            "borough",
            "rank",
            "station_id",
            "station_name",
            "intervals",
            "empty_intervals",
            "empty_share",
        )
    )


def availability_anomalies(
    availability: DataFrame,
    min_rows: int = 8,
    min_bikes: float = 5.0,
    spreads: float = 4.0,
) -> DataFrame:
    """Find intervals whose bike count is an outlier for the station, hour of day and day type.

    An outlier differs from the median by more than both `min_bikes` and `spreads` median absolute deviations.
    """
    baseline_window = Window.partitionBy("station_id", "hour_of_day", "weekend")
    deviation = F.expr("abs(available_bikes - usual_bikes)")
    return (
        availability.filter(has_valid_bike_count())
        .withColumns(
            {
                "hour_of_day": F.hour("time_interval"),
                "weekend": is_weekend("time_interval"),
            }
        )
        .withColumns(
            {
                "rows": F.count("*").over(baseline_window),
                "usual_bikes": F.median("available_bikes").over(baseline_window),
            }
        )
        .filter(F.col("rows") >= min_rows)
        .withColumn("spread", F.median(deviation).over(baseline_window))
        .filter((deviation > min_bikes) & (deviation > spreads * F.col("spread")))
        .select(
            "station_id", "time_interval", "available_bikes", "usual_bikes", "spread"
        )
    )


def fill_short_gaps(availability: DataFrame, max_gap_minutes: int = 120) -> DataFrame:
    """Forward-fill short gaps in each station's time series, returning only the generated rows.

    Charts and models that need a regular series can union them with availability. Longer gaps are left
    entirely unfilled, as nothing is known about them.
    """
    value_columns = ["station_status", "available_bikes", "available_docks"]
    gap_rows = generate_missing_steps(
        availability,
        "station_id",
        "time_interval",
        value_columns,
        INTERVAL_MINUTES,
        max_gap_minutes,
    )
    return gap_rows.selectExpr(
        "station_id",
        "time_interval",
        "before.time_interval AS source_interval",
        *(f"before.{name}" for name in value_columns),
    )
