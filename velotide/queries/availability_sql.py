"""DuckDB SQL equivalents of the availability build and correction queries."""

from velotide.queries.inputs_sql import (
    GEOCODE_RESULTS_CTES,
    LOCATION_LOOKUP_CTE,
    WEATHER_LOOKUP_CTE,
    WEATHER_COLUMNS,
    format_columns,
    build_entries_ctes,
    build_intervals_ctes,
    local_time_sql,
    quarter_hour_sql,
)

OVERWRITTEN_COLUMNS = f"""station_status, latitude, longitude, zip, borough, hood, available_bikes, available_docks,
    {WEATHER_COLUMNS}"""

LAST_FULL_HOUR = "created_at > TIMESTAMP '2024-11-04 17:00:00' AND created_at < TIMESTAMP '2024-11-04 18:00:00'"
IS_STALE = "a.weather_status = 'predicted' AND a.time_interval < TIMESTAMP '2024-11-04 18:00:00'"
IS_WEATHER_CHANGED = (
    "(w.weather_status <> a.weather_status OR w.temperature <> a.temperature)"
)
SAME_HOUR = "w.hour_start = date_trunc('hour', a.time_interval)"


def build_availability_cte(readings: str) -> str:
    """Return CTEs ending in `built`, which aggregates `readings` into availability rows without audit columns."""
    return f"""{LOCATION_LOOKUP_CTE}, {WEATHER_LOOKUP_CTE}, {build_intervals_ctes(readings)},
    built AS (
        SELECT station_id, time_interval, station_name, {OVERWRITTEN_COLUMNS}
        FROM intervals
        JOIN (SELECT id AS station_id, name AS station_name, latitude, longitude FROM stations) USING (station_id)
        LEFT JOIN places USING (station_id)
        LEFT JOIN sky USING (zip, hour_start)
        WHERE station_name IS NOT NULL
    )"""


def _build_upsert_sql(readings: str) -> str:
    return f"""
    WITH {build_availability_cte(readings)}
    SELECT station_id, time_interval, coalesce(a.station_name, n.station_name) AS station_name,
        {format_columns("n.#", OVERWRITTEN_COLUMNS)},
        coalesce(a.created_at, TIMESTAMP '2024-11-04 18:20:00') AS created_at,
        IF(a.created_at IS NULL OR {format_columns("n.# IS DISTINCT FROM a.#", OVERWRITTEN_COLUMNS, " OR ")},
            TIMESTAMP '2024-11-04 18:20:00', a.updated_at) AS updated_at
    FROM built n LEFT JOIN availability a USING (station_id, time_interval)
    UNION ALL BY NAME
    SELECT * FROM availability ANTI JOIN built USING (station_id, time_interval)
    """


LAST_HOUR_AVAILABILITY = f"""
SELECT * FROM ({_build_upsert_sql(f"(SELECT * FROM docks WHERE {LAST_FULL_HOUR})")})
WHERE date_trunc('hour', time_interval) = TIMESTAMP '2024-11-04 17:00:00'
"""

BACKFILLED_AVAILABILITY = _build_upsert_sql("docks")

PENDING_INTERVALS = f"""
WITH {build_availability_cte("(SELECT * FROM docks WHERE created_at < TIMESTAMP '2024-11-04 18:00:00')")}
SELECT station_id, time_interval, IF(a.updated_at IS NULL, 'insert', 'replace') AS action,
    n.station_status, n.available_bikes, n.available_docks, n.zip, n.temperature, n.weather_status
FROM built n LEFT JOIN availability a USING (station_id, time_interval)
WHERE a.updated_at IS NULL OR a.updated_at < time_interval + INTERVAL 15 MINUTES
"""

REFRESHED_AVAILABILITY = f"""
WITH {WEATHER_LOOKUP_CTE}
SELECT station_id, time_interval, station_name, station_status, latitude, longitude, a.zip, borough, hood,
    available_bikes, available_docks, {format_columns("IF(w.zip IS NULL, a.#, w.#) AS #", WEATHER_COLUMNS)},
    created_at, IF(w.zip IS NULL, updated_at, TIMESTAMP '2024-11-04 18:00:00') AS updated_at
FROM availability a LEFT JOIN sky w ON w.zip = a.zip AND {SAME_HOUR} AND {IS_STALE} AND {IS_WEATHER_CHANGED}
"""

DAY_OF_MONTH_REFRESHES = f"""
WITH {WEATHER_LOOKUP_CTE}
SELECT station_id, time_interval, {format_columns("w.#", WEATHER_COLUMNS)}, w.hour_start AS weather_timestamp,
    w.hour_start::DATE <> time_interval::DATE AS other_month
FROM availability a
JOIN sky w ON w.zip = a.zip AND day(w.hour_start) = day(time_interval) AND hour(w.hour_start) = hour(time_interval)
WHERE {IS_STALE} AND {IS_WEATHER_CHANGED}
QUALIFY row_number() OVER (PARTITION BY station_id, time_interval ORDER BY w.hour_start DESC) = 1
"""

BACKFILLED_WEATHER = f"""
WITH {WEATHER_LOOKUP_CTE}
SELECT station_id, time_interval, a.zip, {format_columns("w.#", WEATHER_COLUMNS)}
FROM availability a JOIN sky w ON w.zip = a.zip AND {SAME_HOUR}
WHERE a.weather_status IS NULL
"""

BACKFILLED_LOCATIONS = f"""
WITH {LOCATION_LOOKUP_CTE}, {WEATHER_LOOKUP_CTE}
SELECT station_id, time_interval, p.zip, p.borough, p.hood, {format_columns("IF(w.zip IS NULL, a.#, w.#) AS #", WEATHER_COLUMNS)}
FROM availability a JOIN places p USING (station_id) LEFT JOIN sky w ON w.zip = p.zip AND {SAME_HOUR}
WHERE coalesce(a.zip, a.borough, a.hood) IS NULL AND coalesce(p.zip, p.borough, p.hood) IS NOT NULL
"""

RESTATED_LOCATIONS = f"""
WITH {GEOCODE_RESULTS_CTES}, {WEATHER_LOOKUP_CTE},
located AS (SELECT station_id, arg_min(created_at, id) AS since FROM station_locations GROUP BY ALL),
newer AS (
    SELECT * FROM answers JOIN located USING (station_id)
    WHERE fits AND zip IS NOT NULL AND {local_time_sql("fetched_at")} > since
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT station_id, time_interval, response_id, a.zip AS old_zip, p.zip, p.borough, p.hood_1 AS hood,
    {format_columns("IF(a.zip = p.zip, a.#, w.#) AS #", WEATHER_COLUMNS)}
FROM availability a JOIN newer p USING (station_id) LEFT JOIN sky w ON w.zip = p.zip AND {SAME_HOUR}
WHERE a.zip IS DISTINCT FROM p.zip OR a.borough IS DISTINCT FROM p.borough OR a.hood IS DISTINCT FROM p.hood_1
"""

RETENTION_COUNTS = f"""
WITH {build_entries_ctes("(SELECT id AS archive_id, data AS body, created_at FROM stations_raw)")},
readings AS (
    SELECT d.*, d.created_at < TIMESTAMP '2024-11-01' AS old, s.name IS NOT NULL AS named,
        a.updated_at IS NULL AS missing, coalesce(a.updated_at >= time_interval + INTERVAL 15 MINUTES, false) AS covered
    FROM (SELECT station_id, created_at, {quarter_hour_sql("created_at")} AS time_interval FROM docks) d
    LEFT JOIN availability a USING (station_id, time_interval)
    LEFT JOIN stations s ON s.id = d.station_id
),
fates (table_name, time, fate) AS (
    SELECT 'docks', created_at, CASE WHEN NOT old THEN 'kept' WHEN covered OR named THEN 'removed' ELSE 'held' END
    FROM readings
    UNION ALL
    SELECT 'stations_raw', created_at,
        CASE WHEN created_at >= TIMESTAMP '2024-11-04 17:00:00' THEN 'kept'
            WHEN id IN (SELECT archive_id FROM entries ANTI JOIN docks USING (station_id, created_at)) THEN 'held'
            ELSE 'removed' END
    FROM stations_raw
    UNION ALL
    SELECT 'availability', time_interval, 'kept' FROM availability
    UNION ALL
    SELECT 'availability', time_interval, 'added' FROM readings WHERE old AND named AND missing
    GROUP BY station_id, time_interval
)
SELECT table_name, time::DATE AS dt, count(*) FILTER (fate <> 'added') AS rows_before,
    {format_columns("count(*) FILTER (fate = '#') AS rows_#", "added, removed, held")},
    count(*) FILTER (fate <> 'removed') AS rows_after
FROM fates GROUP BY ALL
"""
