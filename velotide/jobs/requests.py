"""Jobs that write request tables for the fetchers. Each run overwrites its table and returns the new contents."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from velotide.plans import requests
from velotide.schemas import AVAILABILITY, STATION_LOCATIONS, STATIONS, WEATHER
from velotide.session import run_concurrently
from velotide.sources.warehouse import Warehouse


def request_geocodes(warehouse: Warehouse) -> DataFrame:
    """List the unlocated stations in `geocode_requests`, and those lacking a coordinate in `unlocatable_stations`."""
    pending = requests.geocode_requests(
        warehouse.read(STATIONS), warehouse.read(STATION_LOCATIONS)
    )
    unlocatable = pending.filter("latlng IS NULL").selectExpr(
        "station_id", "'missing_coordinate' AS reason"
    )
    published_requests, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.publish(
            "geocode_requests", pending.filter("latlng IS NOT NULL")
        ),
        lambda: warehouse.publish("unlocatable_stations", unlocatable),
    )
    return published_requests


def request_forecasts(
    warehouse: Warehouse, instant: int, days_ago: Sequence[int] = (0,)
) -> DataFrame:
    """Write the locations and times to fetch to `forecast_requests`, `days_ago` before `instant` (epoch seconds)."""
    rows = requests.forecast_requests(
        warehouse.read(STATION_LOCATIONS), warehouse.read(STATIONS), instant, days_ago
    )
    return warehouse.publish("forecast_requests", rows)


def request_missing_weather(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Write the postal codes and dates whose weather should be refetched to `missing_weather_requests`."""
    rows = requests.missing_weather_requests(
        warehouse.read(AVAILABILITY), warehouse.read(WEATHER), as_of.date()
    )
    return warehouse.publish("missing_weather_requests", rows)
