"""Streams that ingest payloads from the landing zone.

Duplicate or late payloads can arrive at any time, so no watermark could bound the deduplication
state. These streams are stateless and rely on stored rows recording their source payload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from velotide.functions.clock import is_valid_epoch, local_now
from velotide.functions.geo import has_coordinates, request_key
from velotide.functions.status import OBSERVED, PREDICTED
from velotide.jobs import loads
from velotide.jobs.corrections import apply_correction, restrict_correction
from velotide.jobs.quarantine import quarantine_rejects
from velotide.operators.conform import filter_accepted
from velotide.operators.merge import first_per_key
from velotide.plans.locations import anti_join_located
from velotide.plans.refresh import join_weather_refresh, update_from_weather
from velotide.plans.snapshots import STATION_FIELDS, storable_entries, valid_entries
from velotide.plans.weather import label_hours, valid_hours
from velotide.plans.zips import find_skewed_zips
from velotide.schemas import (
    AVAILABILITY,
    FORECASTS,
    SNAPSHOTS,
    STATION_LOCATIONS,
    WEATHER,
    WEATHER_COLUMN_MAPPING,
    TableSpec,
)
from velotide.session import checkpoint, run_concurrently
from velotide.sources.landing import Landing
from velotide.sources.spans import collect_dates
from velotide.sources.warehouse import Warehouse
from velotide.streaming.runner import for_each_landing_batch

NEW_STATION_REQUESTS = TableSpec(
    "new_station_requests",
    {
        "station_id": "bigint",
        "poll_id": "bigint",
        "fetched_at": "bigint",
        "latlng": "string",
    },
    key=("station_id",),
)

WEATHER_CORRECTIONS = TableSpec(
    "weather_corrections",
    {
        "station_id": "bigint",
        "time_interval": "timestamp_ntz",
        "response_id": "bigint",
        **{name: AVAILABILITY.columns[name] for name in WEATHER_COLUMN_MAPPING},
    },
    key=AVAILABILITY.key,
    dated_by="time_interval",
)


def stream_docks(
    landing: Landing, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append the readings of each landed poll to `docks`, exactly once."""

    def process_batch(polls_df: DataFrame) -> None:
        validated_df = checkpoint(
            storable_entries(polls_df).drop(*STATION_FIELDS.keys() - {"status"})
        )
        run_concurrently(
            warehouse.spark,
            lambda: loads.append_docks(filter_accepted(validated_df), warehouse),
            lambda: quarantine_rejects(validated_df, SNAPSHOTS, warehouse),
        )

    return for_each_landing_batch(
        landing, SNAPSHOTS, process_batch, warehouse, "docks", every
    )


def stream_upsert_stations(
    landing: Landing, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert landed polls into `stations`. A late-arriving poll doesn't overwrite newer values."""

    def process_batch(polls_df: DataFrame) -> None:
        loads.upsert_stations(
            filter_accepted(storable_entries(polls_df)),
            warehouse,
            local_now(warehouse.zone),
            keep_newer=True,
        )

    return for_each_landing_batch(
        landing, SNAPSHOTS, process_batch, warehouse, "stations", every
    )


def stream_upsert_weather(
    landing: Landing, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert landed responses into `weather`. A late-arriving forecast doesn't overwrite newer values."""

    def process_batch(responses_df: DataFrame) -> None:
        loads.upsert_weather(
            responses_df, warehouse, local_now(warehouse.zone), keep_newer=True
        )

    return for_each_landing_batch(
        landing, FORECASTS, process_batch, warehouse, "weather", every
    )


def stream_new_stations(
    landing: Landing, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append one geocode request to `new_station_requests` when a station with no location first has coordinates."""

    def process_batch(polls_df: DataFrame) -> None:
        first_seen_df = first_per_key(
            valid_entries(polls_df).filter(has_coordinates()),
            ["station_id"],
            ["poll_id", "pos"],
        )
        pending_df = anti_join_located(first_seen_df, warehouse.read(STATION_LOCATIONS))
        requests_df = pending_df.withColumn(
            "latlng", request_key("latitude", "longitude")
        )
        warehouse.table(NEW_STATION_REQUESTS).append_new(requests_df)

    return for_each_landing_batch(
        landing, SNAPSHOTS, process_batch, warehouse, "new_stations", every
    )


def stream_refresh_weather(
    landing: Landing, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Replace each forecast in `availability` with the first observation received for its hour.

    `weather_corrections` logs the corrected rows with the response that corrected them.
    """

    def process_batch(responses_df: DataFrame) -> None:
        table = warehouse.table(AVAILABILITY)
        hourly_df = label_hours(
            valid_hours(responses_df).filter(is_valid_epoch("epoch")), warehouse.zone
        )
        observations_df = hourly_df.filter(F.col("status") == OBSERVED)
        first_observations_df = first_per_key(
            observations_df, WEATHER.key, ["response_id", F.desc("pos")]
        )
        observed_df = checkpoint(first_observations_df)
        skewed_zips = find_skewed_zips(warehouse.read(STATION_LOCATIONS))
        is_forecast = F.col("weather_status") == PREDICTED

        def apply_observations(df: DataFrame) -> DataFrame:
            joined_df = join_weather_refresh(
                df, observed_df, extra=["response_id"], crowded=skewed_zips
            )
            return update_from_weather(joined_df, is_forecast & F.isnotnull("weather"))

        changes_df = apply_observations(
            table.read(collect_dates(observed_df, "timestamp"))
        ).filter("corrected")
        audit_df = checkpoint(
            changes_df.select(
                *AVAILABILITY.key, "weather.response_id", *WEATHER_COLUMN_MAPPING
            )
        )
        # Write the audit log first: once the table is updated, a replayed batch no longer finds these rows.
        warehouse.table(WEATHER_CORRECTIONS).append_new(audit_df)
        correction = restrict_correction(
            is_forecast, lambda df, _time_range: apply_observations(df)
        )
        apply_correction(
            table,
            collect_dates(audit_df, "time_interval"),
            correction,
            local_now(warehouse.zone),
        )

    return for_each_landing_batch(
        landing, FORECASTS, process_batch, warehouse, "refresh_weather", every
    )
