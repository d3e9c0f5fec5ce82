"""Stateful streaming monitors for time-ordered station readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from velotide.functions.clock import (
    INTERVAL_MINUTES,
    from_event_time,
    hour_floor,
    minutes,
    to_event_time,
)
from velotide.functions.status import is_in_service
from velotide.operators.crowds import MAX_GROUP_ROWS
from velotide.operators.lookups import lookup_join
from velotide.operators.merge import latest_per_key
from velotide.operators.sequences import partition_readings
from velotide.plans.availability import availability_aggregates
from velotide.plans.locations import station_places
from velotide.schemas import STATION_LOCATIONS, TableSpec, to_ddl
from velotide.session import checkpoint, setting
from velotide.sources.warehouse import Warehouse
from velotide.streaming.runner import for_each_batch, start

# Allowed lateness. Must exceed one hour because local time moves back an hour when daylight saving time ends.
WATERMARK_DELAY = "2 hours"
SESSION_GAP_MINUTES = 30
SHORTAGE_MINUTES = 30

CLOSED_INTERVALS = TableSpec(
    "closed_intervals",
    {
        "station_id": "bigint",
        "time_interval": "timestamp_ntz",
        "station_status": "string",
        "available_bikes": "int",
        "available_docks": "int",
        "readings": "bigint",
        "last_read_at": "timestamp_ntz",
    },
    dated_by="time_interval",
)

SILENT_STATIONS = TableSpec(
    "silent_stations",
    {
        "station_id": "bigint",
        "session_start": "timestamp_ntz",
        "last_seen": "timestamp_ntz",
        "readings": "bigint",
    },
    dated_by="last_seen",
)

ZIP_SHORTAGE = TableSpec(
    "zip_shortage",
    {
        "zip": "string",
        "window_start": "timestamp_ntz",
        "readings": "bigint",
        "empty_readings": "bigint",
        "empty_share": "double",
    },
    key=("zip", "window_start"),
    dated_by="window_start",
)

SHORTAGE_ALERTS = TableSpec(
    "shortage_alerts",
    {
        "reading_id": "bigint",
        "station_id": "bigint",
        "empty_since": "timestamp_ntz",
        "alerted_at": "timestamp_ntz",
    },
    key=("reading_id",),
    dated_by="alerted_at",
)

# Per-station state for `stream_shortage_alerts`: the last processed reading and the start of any ongoing shortage.
SHORTAGE_PROGRESS = TableSpec(
    "shortage_progress",
    {
        "station_id": "bigint",
        "created_at": "timestamp_ntz",
        "last_id": "bigint",
        "empty_since": "timestamp_ntz",
    },
    key=("station_id",),
)


def stream_rollup(
    readings: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append finalized 15-minute availability aggregates per station and status to `closed_intervals`."""
    interval_window = F.window("event_time", f"{INTERVAL_MINUTES} minutes")
    rollup_df = (
        _with_watermark(readings)
        .groupBy("station_id", interval_window, "station_status")
        .agg(
            *availability_aggregates(),
            F.count("*").alias("readings"),
            F.max("created_at").alias("last_read_at"),
        )
        .withColumn("time_interval", from_event_time("window.start"))
    )
    return _start_file_sink(rollup_df, CLOSED_INTERVALS, warehouse, every)


def stream_silent_stations(
    readings: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append each reporting session followed by over 30 minutes of inactivity to `silent_stations`.

    The watermark closes sessions, so a station is reported even if it never sends another reading.
    """
    sessions_df = (
        _with_watermark(readings)
        .groupBy(
            "station_id",
            F.session_window("event_time", f"{SESSION_GAP_MINUTES} minutes"),
        )
        .agg(
            F.min("created_at").alias("session_start"),
            F.max("created_at").alias("last_seen"),
            F.count("*").alias("readings"),
        )
    )
    # Merging sessions before the shuffle limits skew by reducing a high-volume station to a few rows per task.
    with setting(
        readings.sparkSession,
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition",
        "true",
    ):
        return _start_file_sink(sessions_df, SILENT_STATIONS, warehouse, every)


def stream_zip_shortage(
    readings: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert each postal code's share of empty readings into `zip_shortage` (1-hour window, 15-minute slide).

    Stations are mapped to postal codes using the locations stored when the stream starts.
    """
    zips_df = (
        station_places(warehouse.read(STATION_LOCATIONS))
        .filter("zip IS NOT NULL")
        .select("station_id", "zip")
    )
    valid_df = _with_watermark(
        readings.filter(is_in_service() & F.isnotnull("available_bikes"))
    )
    windowed_df = (
        lookup_join(valid_df, zips_df, ["station_id"])
        .groupBy("zip", F.window("event_time", "1 hour", f"{INTERVAL_MINUTES} minutes"))
        .agg(
            F.count("*").alias("readings"),
            F.count_if(F.col("available_bikes") == 0).alias("empty_readings"),
        )
        .withColumns(
            {
                "window_start": from_event_time("window.start"),
                "empty_share": F.expr("empty_readings / readings"),
            }
        )
        .drop("window")
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        warehouse.table(ZIP_SHORTAGE).upsert(checkpoint(batch_df))

    return for_each_batch(
        windowed_df, upsert_batch, warehouse, ZIP_SHORTAGE.name, every, mode="update"
    )


def stream_shortage_alerts(
    readings: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append one alert to `shortage_alerts` as soon as an in-service station has had no bikes for 30 minutes.

    Readings older than the station's last processed reading are ignored, which also makes replays idempotent.
    """

    def process_batch(batch_df: DataFrame) -> None:
        state_table = warehouse.table(SHORTAGE_PROGRESS)
        updates_df = checkpoint(track_shortages(batch_df, state_table.read()))
        warehouse.table(SHORTAGE_ALERTS).append_new(
            updates_df.filter("alert IS NOT NULL").select("station_id", "alert.*")
        )
        state_table.upsert(
            latest_per_key(updates_df, ["station_id"], ["created_at", "last_id"])
        )

    return for_each_batch(
        readings, process_batch, warehouse, SHORTAGE_ALERTS.name, every
    )


def track_shortages(
    readings: DataFrame, state_df: DataFrame, max_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Apply `readings` to the state in `state_df`; return rows with an `alert` and each station's latest row.

    Readings are aggregated by station and timestamp, then split into partitions of at most one hour and roughly
    `max_rows` rows. Partitions are processed in parallel and only their last rows are combined per station, so
    neither a large backlog nor a high-volume station ends up in a single task.
    """
    prior_state_df = state_df.withColumns(
        {"stays_empty": F.lit(False), "known": F.lit(True)}
    )
    events_df = (
        _aggregate_by_timestamp(readings)
        .unionByName(prior_state_df, allowMissingColumns=True)
        .withColumnRenamed("last_id", "id")
    )
    partitioned_df, partition_cols = partition_readings(checkpoint(events_df), max_rows)
    propagated_df = checkpoint(
        _propagate_empty_since(
            partitioned_df.withColumn("part", F.struct(*partition_cols)), "part"
        ).filter("starts_empty OR is_last")
    )

    # Summarize each partition as one row so the same logic can propagate state across partitions.
    summaries_df = propagated_df.filter("is_last").withColumn(
        "stays_empty", F.expr("leads AND stays_empty")
    )
    carryover_df = _propagate_empty_since(summaries_df, "station_id").selectExpr(
        "part", "before AS handed_on", "is_last AS is_last_part"
    )

    def resolve_shortage_start(
        local_start_col: str, carryover_condition: str
    ) -> Column:
        return F.expr(
            f"coalesce(IF({carryover_condition}, handed_on.empty_since, NULL), {local_start_col})"
        )

    shortage_start = resolve_shortage_start("before.empty_since", "leads")
    alert_due_at = shortage_start + minutes(SHORTAGE_MINUTES)
    crosses_threshold = (
        F.coalesce("before.created_at", "handed_on.created_at") < alert_due_at
    ) & (alert_due_at <= F.col("created_at"))
    alert = F.struct(
        F.expr("first_id AS reading_id"),
        shortage_start.alias("empty_since"),
        F.expr("created_at AS alerted_at"),
    )
    output_cols = {
        "last_id": F.col("id"),
        "empty_since": resolve_shortage_start("empty_since", "leads AND stays_empty"),
        "alert": F.when(F.col("starts_empty") & crosses_threshold, alert),
    }
    result_df = propagated_df.join(carryover_df, "part").withColumns(output_cols)
    return result_df.filter("alert IS NOT NULL OR is_last AND is_last_part").select(
        *SHORTAGE_PROGRESS.columns, "alert"
    )


def read_committed_rows(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    """Read the committed output of `stream_rollup` or `stream_silent_stations`, ignoring files from failed batches."""
    return (
        warehouse.spark.read.schema(to_ddl(spec.columns))
        .parquet(f"{warehouse.root}/{spec.name}")
        .select(*spec.columns)
    )


def _filter_relevant_readings(readings: DataFrame) -> DataFrame:
    """Return readings that have a bike count and can affect shortage tracking, with an `is_empty` flag.

    An hour with no empty readings ends any shortage at that station, so only its latest timestamp is kept.
    """
    is_empty = (is_in_service() & (F.col("available_bikes") == 0)).alias("is_empty")
    valid_df = readings.filter("available_bikes IS NOT NULL").select(
        "station_id", "created_at", "id", is_empty
    )
    with_hour_df = valid_df.withColumn("hour_start", hour_floor("created_at"))
    key_cols = ["station_id", "hour_start"]
    hourly_df = with_hour_df.groupBy(key_cols).agg(
        F.max("is_empty").alias("ran_empty"), F.max("created_at").alias("last_at")
    )
    non_empty_hours_df = hourly_df.filter("NOT ran_empty").drop("ran_empty")
    return lookup_join(with_hour_df, non_empty_hours_df, key_cols, "left").filter(
        "last_at IS NULL OR created_at = last_at"
    )


def _aggregate_by_timestamp(readings: DataFrame) -> DataFrame:
    """Compute `starts_empty`, `stays_empty` and `empty_since` (null unless it ends empty) per station and timestamp."""
    non_empty_id = F.when(~F.col("is_empty"), F.col("id"))
    return (
        _filter_relevant_readings(readings)
        .groupBy("station_id", "created_at")
        .agg(
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            F.min(non_empty_id).alias("first_stocked_id"),
            F.max(non_empty_id).alias("last_stocked_id"),
        )
        .selectExpr(
            "station_id",
            "created_at",
            "first_id",
            "last_id",
            "first_stocked_id IS DISTINCT FROM first_id AS starts_empty",
            "first_stocked_id IS NULL AS stays_empty",
            "IF(last_stocked_id IS DISTINCT FROM last_id, created_at, NULL) AS empty_since",
            "false AS known",
        )
    )


def _propagate_empty_since(events_df: DataFrame, partition_col: str) -> DataFrame:
    """Forward-fill `empty_since` from the start of each shortage, partitioned by `partition_col`.

    Rows before a saved state row (`known`) are dropped, and rows after it are also marked `known`. Adds `before`
    (the previous row), `is_last` and `leads` (true if all preceding rows in the partition stayed empty).
    """
    ordered_window = Window.partitionBy(partition_col).orderBy(
        "created_at", "id", "known"
    )
    preceding_window, running_window, full_window = (
        ordered_window.rowsBetween(Window.unboundedPreceding, end)
        for end in (-1, 0, Window.unboundedFollowing)
    )
    continues_shortage = (
        F.col("stays_empty") & F.lag("empty_since").over(ordered_window).isNotNull()
    )
    shortage_start = F.last(
        F.when(~continues_shortage, F.col("empty_since")), ignorenulls=True
    ).over(running_window)
    window_cols = {
        "before": F.lag(F.struct("created_at", "empty_since")).over(ordered_window),
        "is_last": F.lead("known").over(ordered_window).isNull(),
        "leads": F.coalesce(F.min("stays_empty").over(preceding_window), F.lit(True)),
        "known": F.max("known").over(running_window),
    }
    return (
        events_df.withColumn(
            "superseded",
            F.max("known").over(full_window) & ~F.max("known").over(running_window),
        )
        .filter("NOT superseded")
        .withColumn("empty_since", F.when(F.isnotnull("empty_since"), shortage_start))
        .withColumns(window_cols)
    )


def _with_watermark(readings: DataFrame) -> DataFrame:
    return readings.withColumn("event_time", to_event_time("created_at")).withWatermark(
        "event_time", WATERMARK_DELAY
    )


def _start_file_sink(
    df: DataFrame, spec: TableSpec, warehouse: Warehouse, every: str | None
) -> StreamingQuery:
    """Append date-partitioned Parquet using Spark's file sink, whose commit log provides exactly-once semantics."""
    output_df = df.select(*spec.columns, F.to_date(spec.dated_by).alias("dt"))
    writer = (
        output_df.writeStream.format("parquet")
        .partitionBy("dt")
        .option("path", f"{warehouse.root}/{spec.name}")
    )
    return start(writer, warehouse, spec.name, every)
