"""DuckDB SQL for the expected output of each streaming job after it processes the full export."""

from velotide.queries.availability_sql import build_availability_cte
from velotide.queries.inputs_sql import (
    COPIED_MEASURES,
    ENTRIES_CTES,
    WEATHER_HOURS_CTES,
    IN_SERVICE,
    MEASURES,
    LOCATION_LOOKUP_CTE,
    WEATHER_LOOKUP_CTE,
    STATION_ATTRIBUTES,
    WEATHER_COLUMNS,
    format_columns,
    build_intervals_ctes,
    local_time_sql,
    quarter_hour_sql,
)
from velotide.queries.loads_sql import LATEST_ENTRIES_CTE, LATEST_WEATHER_HOURS_CTE

_WATERMARK = "(SELECT max(created_at) - INTERVAL 2 HOURS FROM docks)"

POLLED_READINGS = f"""
WITH {ENTRIES_CTES}
SELECT poll_id, pos, station_id, available_bikes, available_docks, last_communication_time, station_status,
    {local_time_sql("fetched_at")} AS created_at
FROM entries
"""

CURRENT_STATIONS = f"""
WITH {ENTRIES_CTES}, {LATEST_ENTRIES_CTE}
SELECT station_id AS id, {STATION_ATTRIBUTES}, fetched_at AS last_fetched_at FROM last_entries
UNION ALL
SELECT id, {STATION_ATTRIBUTES}, NULL FROM stations WHERE id NOT IN (SELECT station_id FROM entries)
"""

CURRENT_WEATHER = f"""
WITH {WEATHER_HOURS_CTES}, {LATEST_WEATHER_HOURS_CTE}
SELECT zip, timestamp, summary, icon, {MEASURES}, status, fetched_at FROM last_hours
"""

NEW_STATION_REQUESTS = f"""
WITH {ENTRIES_CTES}
SELECT station_id, poll_id, fetched_at, latitude || ',' || longitude AS latlng
FROM entries ANTI JOIN station_locations USING (station_id)
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY poll_id, pos) = 1
"""

WEATHER_CORRECTIONS = f"""
WITH {WEATHER_HOURS_CTES}
SELECT station_id, time_interval, response_id, summary AS weather_summary, {format_columns("h.#", COPIED_MEASURES)},
    status AS weather_status
FROM availability a JOIN hours h ON h.zip = a.zip AND h.timestamp = date_trunc('hour', time_interval)
WHERE a.weather_status = 'predicted' AND h.status = 'observed'
QUALIFY row_number() OVER (PARTITION BY station_id, time_interval ORDER BY response_id, pos DESC) = 1
"""

AVAILABILITY_FROM_READINGS = (
    f"WITH {build_availability_cte('docks')} SELECT * FROM built"
)

AVAILABILITY_FROM_POLLS = f"""
WITH {ENTRIES_CTES}, {LOCATION_LOOKUP_CTE}, {WEATHER_LOOKUP_CTE},
readings AS (SELECT *, {local_time_sql("fetched_at")} AS created_at FROM entries WHERE name IS NOT NULL),
{build_intervals_ctes("readings", "created_at DESC, fetched_at DESC, poll_id DESC, pos DESC")}
SELECT station_id, time_interval, station_status, available_bikes, available_docks, zip, borough, hood,
    {WEATHER_COLUMNS}
FROM intervals LEFT JOIN places USING (station_id) LEFT JOIN sky USING (zip, hour_start)
"""

ENRICHED_READINGS = f"""
WITH {LOCATION_LOOKUP_CTE}, {WEATHER_LOOKUP_CTE}
SELECT id, station_id, created_at, station_status, available_bikes, available_docks, station_name, latitude, longitude,
    zip, borough, hood, {WEATHER_COLUMNS}
FROM (SELECT *, date_trunc('hour', created_at) AS hour_start FROM docks)
JOIN (SELECT id AS station_id, name AS station_name, latitude, longitude FROM stations) USING (station_id)
LEFT JOIN places USING (station_id)
LEFT JOIN sky USING (zip, hour_start)
"""

CLOSED_INTERVALS = f"""
SELECT station_id, {quarter_hour_sql("created_at")} AS time_interval, station_status, min(available_bikes) AS available_bikes,
    max(available_docks) AS available_docks, count(*) AS readings, max(created_at) AS last_read_at
FROM docks
WHERE {quarter_hour_sql("created_at")} + INTERVAL 15 MINUTES <= {_WATERMARK}
GROUP BY ALL
"""

CLOSED_SESSIONS = f"""
WITH paused AS (
    SELECT *,
        created_at > lag(created_at) OVER (PARTITION BY station_id ORDER BY created_at, id) + INTERVAL 30 MINUTES
            AS resumes
    FROM docks
),
numbered AS (
    SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY station_id ORDER BY created_at, id) AS stretch FROM paused
)
SELECT station_id, min(created_at) AS session_start, max(created_at) AS last_seen, count(*) AS readings
FROM numbered GROUP BY station_id, stretch
HAVING last_seen + INTERVAL 30 MINUTES <= {_WATERMARK}
"""

SHORTAGE_ALERTS = f"""
WITH counted AS (
    SELECT *, available_bikes = 0 AND {IN_SERVICE} AS is_empty FROM docks WHERE available_bikes IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (NOT is_empty) OVER (PARTITION BY station_id ORDER BY created_at, id) AS run FROM counted
),
runs AS (SELECT *, min(created_at) OVER (PARTITION BY station_id, run) AS empty_since FROM numbered WHERE is_empty)
SELECT id AS reading_id, station_id, empty_since, created_at AS alerted_at
FROM runs WHERE created_at >= empty_since + INTERVAL 30 MINUTES
QUALIFY row_number() OVER (PARTITION BY station_id, run ORDER BY created_at, id) = 1
"""

ZIP_SHORTAGE = f"""
WITH {LOCATION_LOOKUP_CTE}
SELECT zip, {quarter_hour_sql("created_at")} - to_minutes(back) AS window_start, count(*) AS readings,
    count(*) FILTER (available_bikes = 0) AS empty_readings, empty_readings / readings AS empty_share
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM docks) JOIN places USING (station_id)
WHERE {IN_SERVICE} AND available_bikes IS NOT NULL AND zip IS NOT NULL
GROUP BY 1, 2
"""
