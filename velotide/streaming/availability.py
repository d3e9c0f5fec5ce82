"""Streams that maintain the availability table and enrich readings.

A reading updates its interval no matter how late it arrives. To avoid unbounded streaming state,
each micro-batch appends its partial aggregates by status to a date-partitioned table, and reads back
only the aggregates for the intervals it affects.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from velotide.functions.clock import local_now, minutes
from velotide.jobs.loads import write_polls
from velotide.jobs.rollups import (
    build_enriched_intervals,
    upsert_intervals,
    read_hourly_context,
    upsert_availability,
)
from velotide.operators.days import join_by_day
from velotide.operators.lookups import lookup_join
from velotide.plans.availability import GROUP_KEY, combine_groups, rollup_intervals
from velotide.plans.snapshots import ENTRY_ORDER
from velotide.schemas import (
    AVAILABILITY,
    DOCKS,
    SNAPSHOTS,
    STATION_LOCATIONS,
    STATIONS,
    WEATHER,
    WEATHER_COLUMN_MAPPING,
    TableSpec,
    to_ddl,
)
from velotide.session import checkpoint
from velotide.sources.landing import Landing
from velotide.sources.spans import TimeRange, get_covering_ranges, filter_time_range
from velotide.sources.warehouse import Warehouse
from velotide.streaming.runner import for_each_batch, for_each_landing_batch

_READING_COLUMNS = (
    "id",
    "station_id",
    "created_at",
    "station_status",
    "available_bikes",
    "available_docks",
)
_CONTEXT_COLUMNS = (
    "station_name",
    "latitude",
    "longitude",
    "zip",
    "borough",
    "hood",
    *WEATHER_COLUMN_MAPPING,
)

ENRICHED_READINGS = TableSpec(
    "enriched_readings",
    {
        **{name: DOCKS.columns[name] for name in _READING_COLUMNS},
        **{name: AVAILABILITY.columns[name] for name in _CONTEXT_COLUMNS},
    },
    key=("id",),
    dated_by="created_at",
)


def _build_groups_spec(name: str, /, **latest: str) -> TableSpec:
    columns = {
        column: AVAILABILITY.columns[column]
        for column in (*GROUP_KEY, "available_bikes", "available_docks")
    }
    return TableSpec(
        name,
        columns | {"latest": f"struct<{to_ddl(latest)}>"},
        dated_by="time_interval",
    )


READING_GROUPS = _build_groups_spec(
    "reading_groups", created_at="timestamp_ntz", id="bigint"
)
ENTRY_GROUPS = _build_groups_spec(
    "entry_groups", created_at="timestamp_ntz", **STATIONS.lineage, name="string"
)


def stream_availability(
    readings: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Keep `availability` up to date from a stream of readings, including intervals that are still open."""

    def process_batch(batch_df: DataFrame) -> None:
        for time_range, groups_df in _merge_with_previous_batches(
            rollup_intervals(batch_df), warehouse, READING_GROUPS
        ):
            upsert_intervals(
                combine_groups(groups_df),
                warehouse,
                local_now(warehouse.zone),
                time_range,
            )

    return for_each_batch(readings, process_batch, warehouse, "availability", every)


def stream_feed_to_availability(
    landing: Landing, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Load and roll up landed polls in one stream. Each interval uses its latest non-null station name."""

    def process_batch(polls_df: DataFrame) -> None:
        now = local_now(warehouse.zone)
        entries_df = write_polls(checkpoint(polls_df), warehouse, now, keep_newer=True)
        named_df = entries_df.filter("name IS NOT NULL").withColumnRenamed(
            "status", "station_status"
        )
        new_groups_df = rollup_intervals(
            named_df, order=("created_at", *ENTRY_ORDER, "name")
        )
        for time_range, groups_df in _merge_with_previous_batches(
            new_groups_df, warehouse, ENTRY_GROUPS
        ):
            intervals_df = build_enriched_intervals(
                combine_groups(groups_df), warehouse, time_range
            )
            upsert_availability(
                intervals_df.withColumn("station_name", F.col("latest.name")),
                warehouse,
                now,
                time_range,
            )

    return for_each_landing_batch(
        landing, SNAPSHOTS, process_batch, warehouse, "feed_to_availability", every
    )


def stream_enrich_readings(
    readings: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append readings of known stations to `enriched_readings`, using lookup data as of each micro-batch."""

    def process_batch(batch_df: DataFrame) -> None:
        table = warehouse.table(ENRICHED_READINGS)
        # Ids increase in arrival order, so Parquet min/max statistics skip almost all data from earlier batches.
        in_id_range = F.col("id").between(
            *batch_df.agg(F.min("id"), F.max("id")).first()
        )
        for time_range in get_covering_ranges(batch_df, "created_at"):
            df = filter_time_range(
                batch_df.select(*_READING_COLUMNS), "created_at", *time_range
            )
            context_df = read_hourly_context(
                df.withColumnRenamed("created_at", "time_interval"),
                warehouse,
                time_range,
            )
            existing_df = table.between(*time_range).filter(in_id_range)
            if not existing_df.isEmpty():
                df = df.join(existing_df, "id", "left_anti")
            table.append(_join_hourly_context(df, context_df), rebalance=False)

    return for_each_batch(
        readings, process_batch, warehouse, "enriched_readings", every
    )


def _join_hourly_context(readings: DataFrame, context_df: DataFrame) -> DataFrame:
    """Join the hourly context. Readings are shuffled at most once, by station and day, before the join widens them."""
    reading_time = F.col("created_at")
    hour_start = F.col("time_interval")
    hourly_df = context_df.withColumns(
        {"day": F.to_date(hour_start), "hour_end": hour_start + minutes(60)}
    )
    joined_df = lookup_join(
        readings.withColumn("day", F.to_date(reading_time)),
        hourly_df,
        ["station_id", "day"],
    )
    return joined_df.filter(
        (hour_start <= reading_time) & (reading_time < F.col("hour_end"))
    )


def _merge_with_previous_batches(
    groups_df: DataFrame, warehouse: Warehouse, state_spec: TableSpec
) -> Iterator[tuple[TimeRange, DataFrame]]:
    """Per time range, append new groups to the state table and yield them with prior groups for the same intervals."""
    state_table = warehouse.table(state_spec)
    groups_df = checkpoint(groups_df)
    for time_range in get_covering_ranges(groups_df, "time_interval"):
        new_df = filter_time_range(groups_df, "time_interval", *time_range)
        previous_df = join_by_day(
            state_table.between(*time_range),
            new_df.hint("merge"),
            AVAILABILITY.key,
            "left_semi",
        )
        state_table.append(new_df, rebalance=False)
        yield time_range, new_df.unionByName(previous_df)
