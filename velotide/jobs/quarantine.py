"""Quarantine rejected records with their rejection reason, so that the rest of a load can proceed."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotide.functions.clock import epoch_to_partition_time
from velotide.operators.conform import filter_accepted, filter_rejected
from velotide.plans.payloads import distinct_payloads, unreadable_payloads
from velotide.plans.snapshots import explode_stations
from velotide.plans.weather import explode_weather_hours, label_hours
from velotide.schemas import (
    AVAILABILITY,
    FEEDS,
    FORECASTS,
    GEOCODES,
    SNAPSHOTS,
    Feed,
    TableSpec,
)
from velotide.session import checkpoint, run_concurrently, scratch_scope
from velotide.sources.export import Export
from velotide.sources.landing import Landing
from velotide.sources.warehouse import Warehouse

_REJECTION_COLUMNS = {"reason": "string", "field": "string", "content": "string"}


def _quarantine_spec(feed: Feed, **entity_columns: str) -> TableSpec:
    """Build the spec for a feed's quarantine table.

    A rejected payload has a null `pos` and its body in `content`. A rejected array element has its own JSON there.
    """
    columns = {
        feed.payload_id: "bigint",
        "pos": "int",
        **entity_columns,
        **_REJECTION_COLUMNS,
        "deliveries": "bigint",
        "fetched_at": "bigint",
        "created_at": "timestamp_ntz",
    }
    return TableSpec(f"quarantine/source={feed.source}", columns, dated_by="created_at")


QUARANTINE_TABLES = {
    SNAPSHOTS: _quarantine_spec(SNAPSHOTS, station_id="bigint"),
    GEOCODES: _quarantine_spec(GEOCODES, station_id="bigint"),
    FORECASTS: _quarantine_spec(FORECASTS, zip="string", epoch="bigint"),
}

REJECTED_AVAILABILITY = TableSpec(
    "quarantine/source=availability",
    {"station_id": "bigint", "time_interval": "timestamp_ntz", **_REJECTION_COLUMNS},
    key=AVAILABILITY.key,
    dated_by="time_interval",
)


def quarantine_rejects(validated: DataFrame, feed: Feed, warehouse: Warehouse) -> None:
    """Append the rejected rows of `validated` to the feed's quarantine table, skipping payloads already there."""
    spec = QUARANTINE_TABLES[feed]
    missing_columns = {
        name: F.lit(None) for name in spec.columns.keys() - set(validated.columns)
    }
    rejects = filter_rejected(validated).withColumns(
        missing_columns
        | {"created_at": epoch_to_partition_time("fetched_at", warehouse.zone)}
    )
    warehouse.table(spec).append_new(rejects, on=[feed.payload_id])


def quarantine_payloads(landing: Landing | Export, warehouse: Warehouse) -> None:
    """Quarantine the unreadable payloads of all three feeds, without loading the readable ones."""

    def quarantine_feed(feed: Feed) -> None:
        payloads = distinct_payloads(landing.read(feed), feed, warehouse.zone)
        quarantine_rejects(unreadable_payloads(payloads, feed), feed, warehouse)

    run_concurrently(
        warehouse.spark, *(partial(quarantine_feed, feed) for feed in FEEDS)
    )


def read_quarantined_payloads(warehouse: Warehouse) -> DataFrame:
    """Return the payload-level quarantine records of all feeds, excluding payload bodies."""
    rejects_by_feed = (
        warehouse.read(spec)
        .filter("field = 'body'")
        .selectExpr(
            f"'{feed.source}' AS source",
            f"{feed.payload_id} AS payload_id",
            "fetched_at",
            "reason",
            "deliveries",
        )
        for feed, spec in QUARANTINE_TABLES.items()
    )
    return reduce(DataFrame.unionByName, rejects_by_feed)


def validate_station_entries(
    landing: Landing | Export, warehouse: Warehouse
) -> DataFrame:
    """Split landed entries into `accepted_entries` and `rejected_entries` without loading them; return the rejects."""
    polls = distinct_payloads(landing.read(SNAPSHOTS), SNAPSHOTS, warehouse.zone)
    with scratch_scope(warehouse.spark):
        entries = checkpoint(explode_stations(polls))
        return _publish_valid_and_rejected(
            warehouse, "entries", filter_accepted(entries), filter_rejected(entries)
        )


def validate_weather_hours(
    landing: Landing | Export, warehouse: Warehouse
) -> DataFrame:
    """Split landed weather into `accepted_hours` and `rejected_hours` without loading it; return the rejects."""
    responses = distinct_payloads(landing.read(FORECASTS), FORECASTS, warehouse.zone)
    with scratch_scope(warehouse.spark):
        hours = checkpoint(explode_weather_hours(responses))
        return _publish_valid_and_rejected(
            warehouse,
            "hours",
            label_hours(filter_accepted(hours), warehouse.zone),
            filter_rejected(hours),
        )


def _publish_valid_and_rejected(
    warehouse: Warehouse,
    table_suffix: str,
    valid_rows: DataFrame,
    rejected_rows: DataFrame,
) -> DataFrame:
    _, published_rejects = run_concurrently(
        warehouse.spark,
        lambda: warehouse.publish(f"accepted_{table_suffix}", valid_rows),
        lambda: warehouse.publish(
            f"rejected_{table_suffix}", rejected_rows.filter("pos IS NOT NULL")
        ),
    )
    return published_rejects
