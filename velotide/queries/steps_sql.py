"""DuckDB SQL for the individual job steps."""

from velotide.queries.availability_sql import (
    BACKFILLED_AVAILABILITY,
    IS_WEATHER_CHANGED,
    IS_STALE,
    LAST_FULL_HOUR,
    OVERWRITTEN_COLUMNS,
    SAME_HOUR,
)
from velotide.queries.inputs_sql import (
    GEOCODE_RESULTS_CTES,
    COMPONENTS_CTE,
    ENTRIES_CTES,
    WEATHER_HOURS_CTES,
    MEASURES,
    LOCATION_LOOKUP_CTE,
    WEATHER_LOOKUP_CTE,
    STATION_ATTRIBUTES,
    WEATHER_COLUMNS,
    format_columns,
    is_readable_sql,
    local_time_sql,
    quarter_hour_sql,
)
from velotide.queries.loads_sql import (
    APPENDED_LOCATIONS,
    APPENDED_READINGS,
    LATEST_ENTRIES_CTE,
    MERGED_STATIONS,
    MERGED_WEATHER,
)
from velotide.queries.quality_sql import CONTACTS_CTE


def _array_lengths_sql(source: str, path: str, alias: str) -> str:
    length = f"CASE WHEN {is_readable_sql(path)} THEN json_array_length(body, '$.{path}')::INTEGER END"
    return f"SELECT * EXCLUDE (body), {length} AS {alias} FROM {source}"


POLL_DELIVERIES = _array_lengths_sql("station_snapshots", "stationBeanList", "entries")
GEOCODE_DELIVERIES = _array_lengths_sql("geocode_responses", "results", "results")
WEATHER_DELIVERIES = _array_lengths_sql("weather_responses", "hourly.data", "hours")

ROLLUP_INPUT = "SELECT * EXCLUDE (last_communication_time) FROM docks"

POLL_ERRORS = """
SELECT DISTINCT poll_id,
    CASE WHEN coalesce(body, '') = '' THEN 'no_body' WHEN NOT json_valid(body) THEN 'not_json' END AS fault
FROM station_snapshots
"""


def _validation_sql(table_name: str, text_columns: str, zip_column: str = "''") -> str:
    too_long = f"{format_columns('length(#) > 255', text_columns, ' OR ')} OR length({zip_column}) > 5"
    return f"SELECT '{table_name}' AS table_name, IF({too_long}, 'text_too_long', NULL) AS reason FROM {table_name}"


_STATION_TEXT_COLUMNS = "name, postal_code, st_address_1, st_address_2, status, altitude, location, land_mark, city"

IMPORT_VALIDATION_COUNTS = f"""
SELECT *, count(*) AS row_count FROM (
    {_validation_sql("stations_raw", "''")}
    UNION ALL {_validation_sql("stations", _STATION_TEXT_COLUMNS)}
    UNION ALL {_validation_sql("docks", "last_communication_time, station_status")}
    UNION ALL {_validation_sql("station_locations", "hood_1, hood_2, borough", "zip")}
    UNION ALL {_validation_sql("weather", "summary, icon, status", "zip")}
    UNION ALL
    {_validation_sql("availability", "station_name, station_status, borough, hood, weather_summary, weather_status", "zip")}
) GROUP BY ALL
"""

ALL_ENTRIES = f"""
WITH {ENTRIES_CTES}
SELECT poll_id, fetched_at, pos, station_id, name, coalesce(station_id >= 0 AND long_field IS NULL, false) AS is_valid
FROM all_entries
"""

LISTED_STATIONS = f"""
WITH {ENTRIES_CTES}, {LATEST_ENTRIES_CTE}
SELECT station_id AS id, {STATION_ATTRIBUTES}, fetched_at, poll_id, pos FROM last_entries
"""

READINGS_WITHOUT_IDS = f"""
WITH {ENTRIES_CTES}
SELECT fetched_at, poll_id, pos, station_id, available_bikes, available_docks, last_communication_time,
    station_status, {local_time_sql("fetched_at")} AS created_at
FROM entries
"""

MAX_ARCHIVE_ID = "SELECT coalesce(max(id), 0) AS id FROM stations_raw"

POLL_SEQUENCE_IDS = """
SELECT DISTINCT fetched_at, poll_id, dense_rank() OVER (ORDER BY fetched_at, poll_id) AS id FROM station_snapshots
"""

READINGS_AFTER_APPEND = f"SELECT * FROM docks UNION ALL ({APPENDED_READINGS})"

STATION_AUDIT_TIMESTAMPS = f"""
SELECT id, created_at, updated_at, id NOT IN (SELECT id FROM stations) AS is_new
FROM ({MERGED_STATIONS}) SEMI JOIN ({LISTED_STATIONS}) USING (id)
"""

COMPONENT_SEQUENCE = f"""
WITH {COMPONENTS_CTE}
SELECT response_id, station_id,
    (row_number() OVER (PARTITION BY response_id ORDER BY result_pos, component_pos) - 1)::INTEGER AS pos,
    short_name, long_name
FROM components
"""

_TAGS = "postal_code, neighborhood, sublocality, administrative_area_level_2, administrative_area_level_1"

TAGS_FOUND = f"""
WITH {GEOCODE_RESULTS_CTES}
SELECT response_id, {format_columns("count(*) FILTER (list_contains(tags, '#')) > 0 AS #", _TAGS)}
FROM answers LEFT JOIN components USING (response_id) GROUP BY response_id
"""

FIRST_COMPONENT_NAMES = f"""
WITH {GEOCODE_RESULTS_CTES},
firsts (response_id, {_TAGS}) AS (
    SELECT response_id, zips[1], hoods[1], boroughs[1], counties[1], states[1] FROM answers
)
SELECT * FROM firsts
"""

SECOND_NEIGHBOURHOODS = (
    f"WITH {GEOCODE_RESULTS_CTES} SELECT response_id, hood_2 FROM answers"
)

HOODS_AND_BOROUGHS = (
    f"WITH {GEOCODE_RESULTS_CTES} SELECT response_id, hood_1, borough FROM answers"
)

UNLOCATED_STATIONS = """
SELECT id AS station_id, name, latitude, longitude FROM stations
WHERE id NOT IN (SELECT station_id FROM station_locations)
"""

LOCATION_COUNTS = """
SELECT s.id AS station_id, (SELECT count(*) FROM station_locations l WHERE l.station_id = s.id) AS location_rows
FROM stations s
"""

LOCATIONS_WITHOUT_ZIP = "SELECT * FROM station_locations WHERE zip IS NULL"

POSITION_KEYS = "SELECT id, latitude || ',' || longitude AS latlng FROM stations"

LOCATIONS_AFTER_APPEND = (
    f"SELECT * FROM station_locations UNION ALL ({APPENDED_LOCATIONS})"
)

ZIPS_IN_USE = "SELECT zip, count(DISTINCT station_id) AS stations FROM station_locations GROUP BY zip"

MIN_STATION_ID_BY_ZIP = "SELECT zip, min(station_id) AS sample_station_id FROM station_locations GROUP BY zip"

DAY_BEFORE_FETCH = "SELECT DISTINCT response_id, fetched_at, fetched_at - 86400 AS epoch FROM weather_responses"

VALID_HOURS = f"WITH {WEATHER_HOURS_CTES} SELECT response_id, zip, fetched_at, pos, epoch, summary, icon, {MEASURES} FROM hours"

LOCAL_HOURS = (
    f"WITH {WEATHER_HOURS_CTES} SELECT response_id, pos, epoch, timestamp FROM hours"
)

WEATHER_HOUR_STATUSES = (
    f"WITH {WEATHER_HOURS_CTES} SELECT response_id, pos, status FROM hours"
)

FORMATTED_CONTACT_TIMES = f"WITH {CONTACTS_CTE} SELECT id, strftime(contact, '%Y-%m-%d %H:%M:%S') AS last_contact FROM contacts"

WEATHER_UPSERTS = f"""
SELECT m.*, w.zip IS NULL AS is_new
FROM ({MERGED_WEATHER}) m
SEMI JOIN (WITH {WEATHER_HOURS_CTES} SELECT zip, timestamp FROM hours) USING (zip, timestamp)
LEFT JOIN weather w USING (zip, timestamp)
"""

READINGS_WITH_STATION_ID = "SELECT * FROM docks WHERE station_id IS NOT NULL"

LAST_HOUR_READINGS = f"SELECT * FROM docks WHERE {LAST_FULL_HOUR}"

READING_INTERVALS = (
    f"SELECT id, {quarter_hour_sql('created_at')} AS time_interval FROM docks"
)

READING_HOURS = "SELECT id, date_trunc('hour', created_at) AS hour_start FROM docks"

READING_HOUR_ENDS = (
    "SELECT id, date_trunc('hour', created_at) + INTERVAL 1 HOUR AS hour_end FROM docks"
)

LATEST_READINGS = """
SELECT * FROM docks QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY created_at DESC, id DESC) = 1
"""

STATUS_GROUPS = f"""
SELECT station_id, {quarter_hour_sql("created_at")} AS time_interval, station_status, min(available_bikes) AS available_bikes,
    max(available_docks) AS available_docks, last(id ORDER BY created_at, id) AS last_id
FROM docks GROUP BY 1, 2, 3
"""

GROUPS_WITH_STATION = f"""
SELECT g.*, name AS station_name, latitude, longitude FROM ({STATUS_GROUPS}) g JOIN stations ON id = station_id
"""

GROUPS_WITH_LOCATION = f"WITH {LOCATION_LOOKUP_CTE} SELECT * FROM ({STATUS_GROUPS}) LEFT JOIN places USING (station_id)"

GROUPS_WITH_WEATHER = f"""
WITH {WEATHER_LOOKUP_CTE}
SELECT station_id, time_interval, station_status, a.zip, {WEATHER_COLUMNS}
FROM ({GROUPS_WITH_LOCATION}) a LEFT JOIN sky w ON w.zip = a.zip AND {SAME_HOUR}
"""

_AVAILABILITY_COLUMNS = f"station_id, time_interval, station_name, {OVERWRITTEN_COLUMNS}, created_at, updated_at"

AVAILABILITY_UPSERTS = f"""
SELECT m.*, a.station_id IS NULL AS is_new
FROM (({BACKFILLED_AVAILABILITY}) EXCEPT SELECT {_AVAILABILITY_COLUMNS} FROM availability) m
LEFT JOIN availability a USING (station_id, time_interval)
"""

WEATHER_DATE_PARTS = """
SELECT zip, timestamp, timestamp::DATE AS date, day(timestamp)::INTEGER AS day, hour(timestamp)::INTEGER AS hour
FROM weather
"""

STALE_FORECASTS = f"SELECT {_AVAILABILITY_COLUMNS} FROM availability a WHERE {IS_STALE}"

CANDIDATE_WEATHER = f"""
WITH {WEATHER_LOOKUP_CTE}
SELECT station_id, time_interval, a.temperature, a.weather_status,
    w.temperature AS new_temperature, w.weather_status AS new_status
FROM availability a LEFT JOIN sky w ON w.zip = a.zip AND {SAME_HOUR}
"""

CHANGED_WEATHER = f"{CANDIDATE_WEATHER} WHERE {IS_WEATHER_CHANGED}"

PENDING_REFRESHES = f"""
WITH {WEATHER_LOOKUP_CTE}
SELECT station_id, time_interval, {format_columns("w.#", WEATHER_COLUMNS)}
FROM availability a JOIN sky w ON w.zip = a.zip AND {SAME_HOUR}
WHERE {IS_STALE} AND {IS_WEATHER_CHANGED}
"""
