"""DuckDB SQL equivalents of the load, request and import queries."""

from velotide.queries.inputs_sql import (
    GEOCODE_RESULTS_CTES,
    ENTRIES_CTES,
    WEATHER_HOURS_CTES,
    MEASURES,
    STATION_ATTRIBUTES,
    format_columns,
    build_entries_ctes,
    build_intervals_ctes,
    is_readable_sql,
    local_time_sql,
    quarter_hour_sql,
)

LATEST_ENTRIES_CTE = """
    last_entries AS (
        SELECT * FROM entries
        QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY fetched_at DESC, poll_id DESC, pos DESC) = 1
    )"""

LATEST_WEATHER_HOURS_CTE = """
    last_hours AS (
        SELECT * FROM hours
        QUALIFY row_number() OVER (PARTITION BY zip, timestamp ORDER BY fetched_at DESC, response_id DESC, pos DESC) = 1
    )"""

APPENDED_READINGS = f"""
WITH {ENTRIES_CTES}
SELECT (SELECT coalesce(max(id), 0) FROM docks) + row_number() OVER (ORDER BY fetched_at, poll_id, pos) AS id,
    station_id, available_bikes, available_docks, last_communication_time, station_status,
    {local_time_sql("fetched_at")} AS created_at
FROM entries
"""

MERGED_STATIONS = f"""
WITH {ENTRIES_CTES}, {LATEST_ENTRIES_CTE}
SELECT n.station_id AS id, {format_columns("n.#", STATION_ATTRIBUTES)},
    coalesce(s.created_at, TIMESTAMP '2024-11-05 12:00:00') AS created_at,
    IF(s.id IS NULL OR {format_columns("n.# IS DISTINCT FROM s.#", STATION_ATTRIBUTES, " OR ")},
        TIMESTAMP '2024-11-05 12:00:00', s.updated_at) AS updated_at
FROM last_entries n LEFT JOIN stations s ON s.id = n.station_id
UNION ALL BY NAME
SELECT * FROM stations WHERE id NOT IN (SELECT station_id FROM entries)
"""

APPENDED_LOCATIONS = f"""
WITH {GEOCODE_RESULTS_CTES}
SELECT (SELECT coalesce(max(id), 0) FROM station_locations) + row_number() OVER (ORDER BY station_id) AS id,
    station_id, zip, hood_1, hood_2, borough, {local_time_sql("fetched_at")} AS created_at
FROM first_answers
WHERE fits AND station_id IN (SELECT id FROM stations) AND station_id NOT IN (SELECT station_id FROM station_locations)
"""

_WEATHER_VALUES = f"summary, icon, {MEASURES}, status"

MERGED_WEATHER = f"""
WITH {WEATHER_HOURS_CTES}, {LATEST_WEATHER_HOURS_CTE}
SELECT zip, timestamp, {format_columns("n.#", _WEATHER_VALUES)},
    coalesce(w.created_at, TIMESTAMP '2024-11-08 12:00:00') AS created_at,
    IF({format_columns("n.# IS DISTINCT FROM w.#", _WEATHER_VALUES, " OR ")}, TIMESTAMP '2024-11-08 12:00:00', w.updated_at)
        AS updated_at
FROM last_hours n LEFT JOIN weather w USING (zip, timestamp)
UNION ALL BY NAME
SELECT * FROM weather ANTI JOIN hours USING (zip, timestamp)
"""

RECOVERED_READINGS = f"""
WITH {build_entries_ctes("(SELECT id AS archive_id, data AS body, created_at FROM stations_raw)")}
SELECT station_id, available_bikes, available_docks, last_communication_time, station_status, created_at, archive_id
FROM entries ANTI JOIN docks USING (station_id, created_at)
QUALIFY row_number() OVER (PARTITION BY station_id, created_at ORDER BY archive_id DESC, pos DESC) = 1
"""

TABLE_GROWTH = f"""
WITH {ENTRIES_CTES}, {LATEST_ENTRIES_CTE}, {GEOCODE_RESULTS_CTES}, {WEATHER_HOURS_CTES},
names AS (
    SELECT station_id, name FROM last_entries
    UNION ALL SELECT id, name FROM stations WHERE id NOT IN (SELECT station_id FROM entries)
),
readings AS (SELECT station_id, created_at FROM docks UNION ALL SELECT station_id, {local_time_sql("fetched_at")} FROM entries),
growth (table_name, rows_before, gained) AS (
    SELECT 'stations_raw', (SELECT count(*) FROM stations_raw), count(DISTINCT poll_id) FROM station_snapshots
    WHERE json_valid(body)
    UNION ALL
    SELECT 'docks', (SELECT count(*) FROM docks), count(*) FROM entries
    UNION ALL
    SELECT 'stations', (SELECT count(*) FROM stations), count(*) FROM names
    WHERE station_id NOT IN (SELECT id FROM stations)
    UNION ALL
    SELECT 'station_locations', (SELECT count(*) FROM station_locations), count(*)
    FROM first_answers SEMI JOIN names USING (station_id) ANTI JOIN station_locations USING (station_id) WHERE fits
    UNION ALL
    SELECT 'weather', (SELECT count(*) FROM weather), count(*)
    FROM (SELECT zip, timestamp FROM hours EXCEPT SELECT zip, timestamp FROM weather)
    UNION ALL
    SELECT 'availability', (SELECT count(*) FROM availability), count(*)
    FROM (
        SELECT station_id, {quarter_hour_sql("created_at")} FROM readings JOIN names USING (station_id) WHERE name IS NOT NULL
        EXCEPT SELECT station_id, time_interval FROM availability
    )
)
SELECT table_name, rows_before, rows_before + gained AS rows_after FROM growth
"""

AVAILABILITY_FROM_PAYLOADS = f"""
WITH {ENTRIES_CTES}, {LATEST_ENTRIES_CTE}, {GEOCODE_RESULTS_CTES}, {WEATHER_HOURS_CTES}, {LATEST_WEATHER_HOURS_CTE},
readings AS (SELECT *, {local_time_sql("fetched_at")} AS created_at FROM entries),
{build_intervals_ctes("readings", "created_at DESC, fetched_at DESC, poll_id DESC, pos DESC")}
SELECT i.station_id, i.time_interval, s.name AS station_name, i.station_status, i.available_bikes, i.available_docks,
    p.zip, p.borough, p.hood_1 AS hood, w.temperature, w.status AS weather_status
FROM intervals i
JOIN last_entries s ON s.station_id = i.station_id AND s.name IS NOT NULL
LEFT JOIN first_answers p ON p.station_id = i.station_id AND p.fits
LEFT JOIN last_hours w ON w.zip = p.zip AND w.timestamp = i.hour_start
"""

GEOCODE_REQUESTS = """
SELECT id AS station_id, latitude || ',' || longitude AS latlng FROM stations
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND id NOT IN (SELECT station_id FROM station_locations)
"""

SAMPLE_STATIONS = """
SELECT zip, station_id, latitude, longitude FROM station_locations l JOIN stations s ON s.id = l.station_id
WHERE zip IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY zip ORDER BY station_id) = 1
"""

FORECAST_REQUESTS = f"""
SELECT zip, days_ago, station_id, latitude, longitude, 1730762400::BIGINT - 86400 * days_ago AS epoch,
    latitude || ',' || longitude || ',' || epoch AS request_key
FROM (SELECT *, unnest([0, 1, 2]) AS days_ago FROM ({SAMPLE_STATIONS}))
"""

MISSING_WEATHER_REQUESTS = """
SELECT zip, timestamp::DATE AS dt, (DATE '2024-11-04' - timestamp::DATE)::INTEGER AS days_ago, count(*) AS needed_hours,
    count(*) FILTER (status IS NULL) AS missing_hours, count(*) FILTER (status <> 'observed') AS unobserved_hours
FROM (SELECT DISTINCT zip, date_trunc('hour', time_interval) AS timestamp FROM availability WHERE zip IS NOT NULL)
LEFT JOIN weather USING (zip, timestamp)
GROUP BY ALL
HAVING missing_hours + unobserved_hours > 0
"""

UNREADABLE_PAYLOADS = f"""
WITH unreadable (source, payload_id, fetched_at, body) AS (
    SELECT 'snapshot', poll_id, fetched_at, body FROM station_snapshots WHERE NOT {is_readable_sql("stationBeanList")}
    UNION ALL
    SELECT 'geocode', response_id, fetched_at, body FROM geocode_responses WHERE NOT {is_readable_sql("results")}
    UNION ALL
    SELECT 'weather', response_id, fetched_at, body FROM weather_responses WHERE NOT {is_readable_sql("hourly.data")}
)
SELECT source, payload_id, fetched_at,
    CASE WHEN coalesce(body, '') = '' THEN 'no_body' WHEN NOT json_valid(body) THEN 'not_json' ELSE 'no_list' END
        AS reason,
    count(*) AS deliveries
FROM unreadable GROUP BY ALL
"""

REJECTED_ENTRIES = f"""
WITH {ENTRIES_CTES}
SELECT poll_id, pos, station_id,
    CASE WHEN station_id IS NULL THEN 'no_id' WHEN station_id < 0 THEN 'negative_id' ELSE 'text_too_long' END AS reason,
    IF(station_id >= 0, long_field, 'id') AS field
FROM all_entries ANTI JOIN entries USING (poll_id, pos)
"""

REJECTED_HOURS = f"WITH {WEATHER_HOURS_CTES} SELECT response_id, pos, zip, epoch, reason FROM all_hours WHERE reason IS NOT NULL"

MANIFEST = """
WITH times (table_name, time) AS (
    SELECT 'stations_raw', created_at FROM stations_raw
    UNION ALL SELECT 'stations', created_at FROM stations
    UNION ALL SELECT 'docks', created_at FROM docks
    UNION ALL SELECT 'station_locations', created_at FROM station_locations
    UNION ALL SELECT 'weather', timestamp FROM weather
    UNION ALL SELECT 'availability', time_interval FROM availability
)
SELECT table_name, time::DATE AS dt, count(*) AS row_count, min(time) AS first_time, max(time) AS last_time
FROM times GROUP BY ALL
"""
