"""Transform station feed polls into archive rows, stations and dock readings."""

from __future__ import annotations

from pyspark.sql import DataFrame

from velotide.functions.documents import minify_json
from velotide.operators.conform import Check, filter_accepted, length_check
from velotide.operators.merge import latest_per_key
from velotide.plans.payloads import (
    check_items,
    decode_payloads,
    element_type,
    explode_items,
    require_date,
    cast_items,
)
from velotide.schemas import DOCKS, SNAPSHOTS, STATIONS
from velotide.session import allow_duplicate_json_keys

# Maps each station column to its source field in the feed.
STATION_FIELDS = {
    "name": "stationName",
    "latitude": "latitude",
    "longitude": "longitude",
    "total_docks": "totalDocks",
    "status": "statusValue",
    "status_key": "statusKey",
    "st_address_1": "stAddress1",
    "st_address_2": "stAddress2",
    "city": "city",
    "postal_code": "postalCode",
    "location": "location",
    "altitude": "altitude",
    "is_test_station": "testStation",
    "land_mark": "landMark",
}

# Maps each measurement column of a reading to its source field in the feed.
READING_FIELDS = {
    "available_bikes": "availableBikes",
    "available_docks": "availableDocks",
    "last_communication_time": "lastCommunicationTime",
}

# Maps each entry column to its source field and data type.
ENTRY_FIELDS = {
    "station_id": ("id", "bigint"),
    **{name: (field, STATIONS.columns[name]) for name, field in STATION_FIELDS.items()},
    **{name: (field, DOCKS.columns[name]) for name, field in READING_FIELDS.items()},
}

ENTRY_CHECKS = (
    Check("no_id", "id", "station_id IS NULL"),
    Check("negative_id", "id", "station_id < 0"),
    *(
        length_check(name, field)
        for name, (field, data_type) in ENTRY_FIELDS.items()
        if data_type == "string"
    ),
)

POLL_ORDER = ("fetched_at", "poll_id")
ENTRY_ORDER = (*POLL_ORDER, "pos")


def explode_stations(polls: DataFrame) -> DataFrame:
    """Return one typed row per poll entry, plus one per unreadable poll. Rejected rows have a `reason`."""
    items = explode_items(
        decode_payloads(polls, SNAPSHOTS, element_type(ENTRY_FIELDS.values()))
    )
    return check_items(cast_items(items, ENTRY_FIELDS), ENTRY_CHECKS)


def storable_entries(polls: DataFrame) -> DataFrame:
    """Apply `explode_stations`, also rejecting entries whose fetch time is outside the valid date range."""
    return require_date(explode_stations(polls), "fetched_at", "fetched_at")


def valid_entries(polls: DataFrame) -> DataFrame:
    """Return the entries that pass validation for the target tables."""
    return filter_accepted(explode_stations(polls))


def project_stations(entries: DataFrame) -> DataFrame:
    """Return each station's attributes from its latest entry. Test stations are flagged, not dropped."""
    stations = entries.selectExpr("station_id AS id", *STATION_FIELDS, *ENTRY_ORDER)
    return latest_per_key(stations, ["id"], ENTRY_ORDER)


def project_docks(entries: DataFrame) -> DataFrame:
    """Return one reading per entry, timestamped with its poll time."""
    return entries.selectExpr(
        *ENTRY_ORDER,
        "station_id",
        *READING_FIELDS,
        "status AS station_status",
        "created_at",
    )


def project_archive(polls: DataFrame) -> DataFrame:
    """Return each poll with its body as minified JSON in `data`, which is null if the body isn't valid JSON."""
    allow_duplicate_json_keys(polls.sparkSession)
    return polls.selectExpr(*POLL_ORDER, f"{minify_json('body')} AS data", "created_at")


def find_missing_readings(archive: DataFrame, docks: DataFrame) -> DataFrame:
    """Return readings from archived polls that are missing from `docks`, deduplicated by station and time."""
    polls = archive.selectExpr(
        "id AS archive_id", "poll_id", "data AS body", "created_at"
    )
    readings = valid_entries(polls).selectExpr(
        "station_id",
        *READING_FIELDS,
        "status AS station_status",
        "created_at",
        "archive_id",
        *DOCKS.lineage,
    )
    key = ["station_id", "created_at"]
    latest_readings = latest_per_key(readings, key, ["archive_id", "pos"])
    return latest_readings.join(docks.select(key).distinct(), key, "left_anti").select(
        readings.columns
    )
