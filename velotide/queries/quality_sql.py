"""The data-quality reports in DuckDB SQL."""

from velotide.queries.inputs_sql import (
    COMPONENTS_CTE,
    LOCATION_LOOKUP_CTE,
    WEATHER_LOOKUP_CTE,
    WEATHER_COLUMNS,
    format_columns,
    explode_array_sql,
    is_readable_sql,
    local_time_sql,
    quarter_hour_sql,
)

READING_OUTCOMES = f"""
SELECT d.created_at::DATE AS dt,
    CASE WHEN d.created_at = date_trunc('hour', d.created_at) THEN 'on_the_hour'
         WHEN s.id IS NULL THEN 'unknown_station'
         WHEN s.name IS NULL THEN 'nameless_station'
         WHEN station_status IS DISTINCT FROM closing THEN 'other_status'
         ELSE 'used' END AS fate,
    count(*) AS readings, count(DISTINCT station_id) AS stations
FROM (
    SELECT *, first_value(station_status) OVER (
        PARTITION BY station_id, {quarter_hour_sql("created_at")} ORDER BY created_at DESC, id DESC) AS closing
    FROM docks
) d LEFT JOIN stations s ON s.id = d.station_id
GROUP BY ALL
"""

FEED_HEALTH = f"""
WITH polls AS (
    SELECT fetched_at, count(*) - 1 AS repeats, max(fetched_at) OVER (ORDER BY poll_id) - fetched_at AS late,
        CASE WHEN {is_readable_sql("stationBeanList")} THEN json_array_length(body, '$.stationBeanList') END AS listed
    FROM station_snapshots GROUP BY poll_id, fetched_at, body
)
SELECT date_trunc('hour', {local_time_sql("fetched_at")}) AS hour_start, count(*) AS polls,
    sum(repeats)::BIGINT AS repeated_deliveries, count(*) - count(listed) AS unreadable,
    coalesce(sum(listed), 0)::BIGINT AS entries, count(*) FILTER (late > 0) AS landed_late,
    max(late) AS max_late_seconds
FROM polls GROUP BY 1
"""

FEED_FIELDS = f"""
SELECT field,
    CASE json_type(e, '$."' || field || '"') WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL'
        THEN 'null'
        WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type,
    count(*) AS entries, count(DISTINCT poll_id) AS polls,
    min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
    field IN ('id', 'stationName', 'latitude', 'longitude', 'statusKey', 'postalCode', 'stAddress1', 'stAddress2',
        'totalDocks', 'statusValue', 'altitude', 'location', 'landMark', 'city', 'testStation', 'availableBikes',
        'availableDocks', 'lastCommunicationTime') AS is_known
FROM (SELECT *, unnest(json_keys(e)) AS field FROM {explode_array_sql("station_snapshots", "stationBeanList")})
GROUP BY ALL
"""

ADDRESS_COMPONENTS = f"""
WITH {COMPONENTS_CTE}
SELECT response_id, result_pos, component_pos, station_id, short_name, long_name,
    coalesce(array_to_string(tags, ','), '') AS types,
    list_has_any(tags, ['postal_code', 'neighborhood', 'sublocality', 'administrative_area_level_2',
        'administrative_area_level_1']) AS is_place
FROM components
"""

LOCATION_AUDIT = f"""
WITH {LOCATION_LOOKUP_CTE}
SELECT s.id AS station_id, count(l.id) AS location_rows, count(DISTINCT l.zip) AS distinct_zips, p.zip,
    CASE WHEN location_rows = 0 THEN 'pending' WHEN distinct_zips > 1 THEN 'conflict'
         WHEN p.zip IS NULL THEN 'no_zip' ELSE 'located' END AS state,
    left(nullif(trim(s.postal_code, ' '), ''), 5) = p.zip AS feed_agrees
FROM stations s LEFT JOIN station_locations l ON l.station_id = s.id LEFT JOIN places p ON p.station_id = s.id
GROUP BY s.id, s.postal_code, p.zip
"""

ZIP_COVERAGE = """
SELECT zip, stations, sample_station_id, count(timestamp) AS weather_hours,
    count(*) FILTER (status = 'observed') AS observed_hours,
        max(timestamp) FILTER (status = 'observed') AS last_observed
FROM (
    SELECT zip, count(DISTINCT station_id) AS stations, min(station_id) AS sample_station_id
    FROM station_locations GROUP BY zip
)
LEFT JOIN weather USING (zip)
GROUP BY ALL
"""

AVAILABILITY_DRIFT = f"""
WITH {LOCATION_LOOKUP_CTE}, {WEATHER_LOOKUP_CTE}
SELECT a.station_id, time_interval::DATE AS dt, count(*) AS intervals,
    count(*) FILTER (a.station_name IS DISTINCT FROM s.name) AS name_differs,
    count(*) FILTER ({format_columns("a.# IS DISTINCT FROM s.#", "latitude, longitude", " OR ")}) AS position_differs,
    count(*) FILTER ({format_columns("a.# IS DISTINCT FROM p.#", "zip, borough, hood", " OR ")}) AS place_differs,
    count(*) FILTER ({format_columns("a.# IS DISTINCT FROM w.#", WEATHER_COLUMNS, " OR ")}) AS weather_differs
FROM availability a
LEFT JOIN stations s ON s.id = a.station_id
LEFT JOIN places p ON p.station_id = a.station_id
LEFT JOIN sky w ON w.zip = a.zip AND w.hour_start = date_trunc('hour', time_interval)
GROUP BY ALL
HAVING name_differs + position_differs + place_differs + weather_differs > 0
"""

LATENESS = """
SELECT date_trunc('hour', created_at) AS hour_start, count(*) AS readings,
    count(*) FILTER (late > 900) AS over_15_minutes,
    count(*) FILTER (late > 7200) AS over_2_hours, max(late) AS max_late_seconds
FROM (SELECT created_at, date_sub('second', created_at, max(created_at) OVER (ORDER BY id)) AS late FROM docks)
GROUP BY ALL
"""

READING_COVERAGE = f"""
WITH gaps AS (
    SELECT station_id, created_at, created_at::DATE AS dt,
        lag(created_at) OVER (PARTITION BY station_id, created_at::DATE ORDER BY created_at) AS earlier
    FROM docks
)
SELECT station_id, dt, count(created_at) AS readings, readings - count(DISTINCT created_at) AS repeated_readings,
    count(DISTINCT {quarter_hour_sql("created_at")}) AS covered_intervals,
    max(date_sub('second', earlier, created_at)) FILTER (earlier < created_at) AS longest_gap_seconds
FROM (SELECT id AS station_id, unnest((SELECT list(DISTINCT dt) FROM gaps)) AS dt FROM stations)
LEFT JOIN gaps USING (station_id, dt)
GROUP BY station_id, dt
"""

CONTACTS_CTE = """
    contacts AS (
        SELECT *, IF(
            last_communication_time IN (strftime(loose, '%Y-%m-%d %I:%M:%S %p'), strftime(loose, '%Y-%m-%dT%H:%M:%S')),
            loose, NULL) AS contact
        FROM (
            SELECT *, try_strptime(last_communication_time, ['%Y-%m-%d %I:%M:%S %p', '%Y-%m-%dT%H:%M:%S']) AS loose
            FROM docks
        )
    )"""

STALE_CONTACTS = f"""
WITH {CONTACTS_CTE},
lags AS (SELECT *, date_sub('second', contact, created_at) AS seconds FROM contacts)
SELECT station_id, created_at::DATE AS dt, count(*) AS readings, count(*) - count(seconds) AS unparsed,
    count(*) FILTER (seconds > 3600) AS stale, max(seconds) AS max_lag_seconds
FROM lags GROUP BY ALL
"""

HEAVY_HITTER_STATIONS = """
SELECT dt, station_id, count(*) AS estimated_readings, (sum(count(*)) OVER (PARTITION BY dt))::BIGINT AS day_readings
FROM (SELECT created_at::DATE AS dt, station_id FROM docks) GROUP BY dt, station_id
QUALIFY 20 * estimated_readings >= day_readings
"""
