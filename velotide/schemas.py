"""Schemas, keys and partitioning of the warehouse tables.

Every TIMESTAMP_NTZ is local wall-clock time. `fetched_at` is in epoch seconds.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

# Maximum text and postal code lengths in a stored table, in Unicode code points.
MAX_TEXT_LENGTH = 255
MAX_ZIP_LENGTH = 5

LATITUDE_TYPE = "decimal(10,8)"
LONGITUDE_TYPE = "decimal(11,8)"
MEASURE_TYPE = "decimal(5,2)"

# Identifies a landed file. Size and modification time (in milliseconds) distinguish redeliveries to the same path.
LANDED_FILE_TYPE = "struct<path:string,bytes:bigint,modified:bigint>"

AUDIT_COLUMNS = {"created_at": "timestamp_ntz", "updated_at": "timestamp_ntz"}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True, eq=False)
class TableSpec:
    """Specification of a warehouse table.

    Attributes:
        name: the table's directory in the warehouse.
        columns: column names and Spark types, in order.
        key: the primary key columns.
        dated_by: the timestamp column whose date determines a row's partition; None if unpartitioned.
        required: non-nullable columns, in addition to the key.
        write_once: columns that an upsert sets on insert and never overwrites.
        lineage: extra columns that identify a row's source payload, in the sort order used to determine
            which payload is newer. They are null in rows imported from elsewhere.
        numbered: whether `id` is an auto-incrementing sequence that continues across loads.
        watched: whether streams read the table's appended files, which must then be retained after a merge.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    dated_by: str | None = None
    required: tuple[str, ...] = ()
    write_once: tuple[str, ...] = ()
    lineage: Mapping[str, str] = field(default_factory=dict)
    numbered: bool = False
    watched: bool = False

    @property
    def stored_columns(self) -> dict[str, str]:
        """All columns written to storage: the declared columns followed by the lineage columns."""
        return {**self.columns, **self.lineage}

    @property
    def audited(self) -> bool:
        """Whether upserts maintain `created_at` and `updated_at`."""
        return "updated_at" in self.columns

    @property
    def data_columns(self) -> list[str]:
        """The declared columns, excluding audit columns maintained by upserts."""
        return [
            name
            for name in self.columns
            if not (self.audited and name in AUDIT_COLUMNS)
        ]


STATIONS_RAW = TableSpec(
    "stations_raw",
    {"id": "bigint", "data": "string", "created_at": "timestamp_ntz"},
    key=("id",),
    dated_by="created_at",
    required=("data", "created_at"),
    lineage={"poll_id": "bigint"},
    numbered=True,
)

STATIONS = TableSpec(
    "stations",
    {
        "id": "bigint",
        "name": "string",
        "latitude": LATITUDE_TYPE,
        "longitude": LONGITUDE_TYPE,
        "status_key": "int",
        "postal_code": "string",
        "st_address_1": "string",
        "st_address_2": "string",
        "total_docks": "int",
        "status": "string",
        "altitude": "string",
        "location": "string",
        "land_mark": "string",
        "city": "string",
        "is_test_station": "boolean",
        **AUDIT_COLUMNS,
    },
    key=("id",),
    required=tuple(AUDIT_COLUMNS),
    lineage={"fetched_at": "bigint", "poll_id": "bigint", "pos": "int"},
)

DOCKS = TableSpec(
    "docks",
    {
        "id": "bigint",
        "station_id": "bigint",
        "available_bikes": "int",
        "available_docks": "int",
        "last_communication_time": "string",
        "station_status": "string",
        "created_at": "timestamp_ntz",
    },
    key=("id",),
    dated_by="created_at",
    required=("station_id", "created_at"),
    lineage={"poll_id": "bigint", "pos": "int"},
    numbered=True,
    watched=True,
)

STATION_LOCATIONS = TableSpec(
    "station_locations",
    {
        "id": "bigint",
        "station_id": "bigint",
        "zip": "string",
        "hood_1": "string",
        "hood_2": "string",
        "borough": "string",
        "created_at": "timestamp_ntz",
    },
    key=("id",),
    required=("station_id", "created_at"),
    lineage={"located_at": "timestamp_ntz", "response_id": "bigint"},
    numbered=True,
)

WEATHER_MEASURES = (
    "precip_intensity",
    "temperature",
    "apparent_temperature",
    "dew_point",
    "humidity",
    "wind_speed",
    "wind_gust",
    "cloud_cover",
    "uv_index",
    "visibility",
    "ozone",
)

WEATHER = TableSpec(
    "weather",
    {
        "zip": "string",
        "timestamp": "timestamp_ntz",
        "summary": "string",
        "icon": "string",
        **dict.fromkeys(WEATHER_MEASURES, MEASURE_TYPE),
        "status": "string",
        **AUDIT_COLUMNS,
    },
    key=("zip", "timestamp"),
    dated_by="timestamp",
    required=(*WEATHER_MEASURES, "status", *AUDIT_COLUMNS),
    lineage={"fetched_at": "bigint", "response_id": "bigint", "pos": "int"},
)

# Maps each weather column in the availability table to its source column in the weather table.
WEATHER_COLUMN_MAPPING = {
    "weather_summary": "summary",
    "precip_intensity": "precip_intensity",
    "temperature": "temperature",
    "humidity": "humidity",
    "wind_speed": "wind_speed",
    "wind_gust": "wind_gust",
    "cloud_cover": "cloud_cover",
    "weather_status": "status",
}

AVAILABILITY = TableSpec(
    "availability",
    {
        "station_id": "bigint",
        "time_interval": "timestamp_ntz",
        "station_name": "string",
        "station_status": "string",
        "latitude": LATITUDE_TYPE,
        "longitude": LONGITUDE_TYPE,
        "zip": "string",
        "borough": "string",
        "hood": "string",
        "available_bikes": "int",
        "available_docks": "int",
        **{
            target: WEATHER.columns[source]
            for target, source in WEATHER_COLUMN_MAPPING.items()
        },
        **AUDIT_COLUMNS,
    },
    key=("station_id", "time_interval"),
    dated_by="time_interval",
    required=("station_name", *AUDIT_COLUMNS),
    write_once=("station_name",),
)

STORED_TABLES = (
    STATIONS_RAW,
    STATIONS,
    DOCKS,
    STATION_LOCATIONS,
    WEATHER,
    AVAILABILITY,
)


@dataclass(frozen=True, eq=False)
class Feed:
    """Specification of a source feed in the landing area.

    Attributes:
        name: the feed's directory in the landing area.
        source: the source label on the feed's quarantined records.
        payload_id: the envelope column that identifies a payload. Payloads with the same id are duplicates.
        envelope: the schema of one line in a landed file. `body` holds the fetched document as text.
        list_path: the path to the array of records in a parseable body.
    """

    name: str
    source: str
    payload_id: str
    envelope: Mapping[str, str]
    list_path: str


SNAPSHOTS = Feed(
    "station_snapshots",
    "snapshot",
    "poll_id",
    {"poll_id": "bigint", "fetched_at": "bigint", "body": "string"},
    "stationBeanList",
)

GEOCODES = Feed(
    "geocode_responses",
    "geocode",
    "response_id",
    {
        "response_id": "bigint",
        "station_id": "bigint",
        "fetched_at": "bigint",
        "body": "string",
    },
    "results",
)

FORECASTS = Feed(
    "weather_responses",
    "weather",
    "response_id",
    {
        "response_id": "bigint",
        "zip": "string",
        "fetched_at": "bigint",
        "body": "string",
    },
    "hourly.data",
)

FEEDS = (SNAPSHOTS, GEOCODES, FORECASTS)
