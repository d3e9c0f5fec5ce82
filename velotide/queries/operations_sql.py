"""The station, bike usage and supply reports in DuckDB SQL."""

from velotide.queries.inputs_sql import (
    ENTRIES_CTES,
    HAS_BIKE_COUNT,
    HAS_BOTH_COUNTS,
    IN_SERVICE,
    LOCATION_LOOKUP_CTE,
)

SUPPLY_MEASURES = """count(*) AS intervals, count(DISTINCT station_id) AS stations, avg(available_bikes) AS mean_bikes,
    avg((available_bikes = 0)::INTEGER) AS empty_share"""

_STATION_WINDOW = "(PARTITION BY station_id ORDER BY created_at, id)"

STATION_BOARD = f"""
WITH {LOCATION_LOOKUP_CTE},
latest AS (
    SELECT * FROM docks WHERE created_at <= TIMESTAMP '2024-11-04 18:20:00'
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY created_at DESC, id DESC) = 1
)
SELECT station_id, station_name, zip, hood, created_at AS read_at, station_status, available_bikes, available_docks,
    date_sub('second', created_at, TIMESTAMP '2024-11-04 18:20:00') AS age_seconds
FROM (SELECT id AS station_id, name AS station_name FROM stations)
LEFT JOIN places USING (station_id) LEFT JOIN latest USING (station_id)
"""

STATION_VERSIONS = f"""
WITH {ENTRIES_CTES},
sightings AS (
    SELECT *, to_json(struct_pack(name, latitude, longitude, total_docks, status))::VARCHAR AS state FROM entries
    QUALIFY row_number() OVER (PARTITION BY station_id, fetched_at ORDER BY poll_id DESC, pos DESC) = 1
),
changes AS (
    SELECT * FROM sightings QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY station_id ORDER BY fetched_at)
)
SELECT station_id, (row_number() OVER w)::INTEGER AS version, name, latitude, longitude, total_docks, status,
    fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY station_id ORDER BY fetched_at)
"""

MEMBERSHIP_CHANGES = f"""
WITH {ENTRIES_CTES},
listed AS (
    SELECT station_id, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, count(DISTINCT poll_id) AS polls
    FROM entries GROUP BY ALL
)
SELECT coalesce(station_id, id) AS station_id,
    CASE WHEN id IS NULL THEN 'added' WHEN first_seen IS NULL THEN 'absent'
         WHEN (SELECT max(fetched_at) FROM entries) - last_seen > 7200 THEN 'left' END AS change,
    first_seen, last_seen, coalesce(polls, 0) AS polls
FROM listed FULL JOIN stations ON id = station_id
WHERE change IS NOT NULL
"""

COMPACTED_READINGS = f"""
WITH states AS (
    SELECT *, to_json(struct_pack(available_bikes, available_docks, station_status))::VARCHAR AS state FROM docks
),
marked AS (SELECT *, state IS DISTINCT FROM lag(state) OVER {_STATION_WINDOW} AS opens FROM states),
numbered AS (SELECT *, count(*) FILTER (opens) OVER {_STATION_WINDOW} AS stretch FROM marked)
SELECT min(id) FILTER (opens) AS first_id, station_id, available_bikes, available_docks, station_status,
    min(created_at) AS first_seen, max(created_at) AS last_seen, count(*) AS readings
FROM numbered GROUP BY station_id, stretch, available_bikes, available_docks, station_status
"""

OUTAGES = f"""
WITH numbered AS (
    SELECT *, {IN_SERVICE} AS up, count(*) FILTER ({IN_SERVICE}) OVER {_STATION_WINDOW} AS ups FROM docks
    WHERE station_status IS NOT NULL
),
outages AS (
    SELECT station_id, ups, first(id ORDER BY created_at, id) AS first_id,
        first(station_status ORDER BY created_at, id) AS first_status, min(created_at) AS started_at,
            count(*) AS readings
    FROM numbered WHERE NOT up GROUP BY ALL
)
SELECT first_id, o.station_id, first_status, started_at, n.created_at AS ended_at,
    date_sub('second', started_at, n.created_at) AS down_seconds, readings
FROM outages o LEFT JOIN numbered n ON n.station_id = o.station_id AND n.ups = o.ups + 1 AND n.up
"""

UNUSABLE_DOCKS = f"""
SELECT station_id, dt, count(*) AS readings, avg(greatest(shortfall, 0)) AS mean_unusable,
    max(greatest(shortfall, 0)) AS max_unusable, count(*) FILTER (shortfall < 0) AS over_capacity
FROM (
    SELECT station_id, d.created_at::DATE AS dt, total_docks - available_bikes - available_docks AS shortfall
    FROM docks d JOIN stations s ON s.id = d.station_id WHERE {HAS_BOTH_COUNTS} AND total_docks > 0
)
GROUP BY ALL
"""

_BIKE_DELTAS_CTE = f"""
    steps AS (
        SELECT *, available_bikes - lag(available_bikes) OVER {_STATION_WINDOW} AS change FROM docks WHERE {HAS_BIKE_COUNT}
        QUALIFY created_at <= lag(created_at) OVER {_STATION_WINDOW} + INTERVAL 20 MINUTES
    )"""

HOURLY_FLOWS = f"""
WITH {_BIKE_DELTAS_CTE}
SELECT station_id, date_trunc('hour', created_at) AS hour_start, count(*) AS steps,
    sum(greatest(-change, 0))::BIGINT AS bikes_taken, sum(greatest(change, 0))::BIGINT AS bikes_returned,
    bikes_returned - bikes_taken AS net_change
FROM steps GROUP BY 1, 2
"""

TRUCK_VISITS = f"""
WITH {_BIKE_DELTAS_CTE}, {LOCATION_LOOKUP_CTE}
SELECT id AS reading_id, station_id, created_at AS seen_at, IF(change > 0, 'delivery', 'collection') AS kind,
    available_bikes - change AS bikes_before, available_bikes AS bikes_after, borough
FROM steps LEFT JOIN places USING (station_id) WHERE abs(change) >= 8
"""

BIKE_QUANTILES = f"""
WITH {LOCATION_LOOKUP_CTE}
SELECT zip, hour_of_day, readings, bikes[(readings + 9) // 10] AS p10, bikes[(readings + 1) // 2] AS p50,
    bikes[(9 * readings + 9) // 10] AS p90
FROM (
    SELECT zip, hour(created_at)::INTEGER AS hour_of_day, count(*) AS readings,
        list_sort(list(available_bikes)) AS bikes
    FROM docks LEFT JOIN places USING (station_id) WHERE {HAS_BIKE_COUNT} GROUP BY ALL
)
"""

# The exact counts that `approx_empty_stations` estimates.
EXACT_STATION_COUNTS = f"""
SELECT grain, date_trunc(grain, created_at)::TIMESTAMP AS period_start, count(*) AS readings,
    count(DISTINCT station_id) AS reporting_stations,
    count(DISTINCT station_id) FILTER ({IN_SERVICE} AND available_bikes = 0) AS empty_stations
FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM docks) GROUP BY ALL
"""

SHORTAGE_PERIODS = f"""
WITH short AS (
    SELECT station_id, time_interval, 'empty' AS kind FROM availability WHERE {IN_SERVICE} AND available_bikes = 0
    UNION ALL
    SELECT station_id, time_interval, 'full' FROM availability WHERE {IN_SERVICE} AND available_docks = 0
),
marked AS (
    SELECT *,
        time_interval <> lag(time_interval)
            OVER (PARTITION BY station_id, kind ORDER BY time_interval) + INTERVAL 15 MINUTES AS opens
    FROM short
)
SELECT station_id, kind, min(time_interval) AS spell_start, max(time_interval) + INTERVAL 15 MINUTES AS spell_end,
    count(*) AS intervals
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY station_id, kind ORDER BY time_interval) AS spell FROM marked
)
GROUP BY station_id, kind, spell
"""

DAILY_SERVICE = f"""
SELECT *, sum(empty_intervals) OVER w / nullif(sum(measured) OVER w, 0) AS empty_share_7d
FROM (
    SELECT station_id, time_interval::DATE AS dt, count(*) AS intervals,
        count(*) FILTER ({HAS_BOTH_COUNTS}) AS measured,
        count(*) FILTER ({HAS_BOTH_COUNTS} AND available_bikes = 0) AS empty_intervals,
        count(*) FILTER ({HAS_BOTH_COUNTS} AND available_docks = 0) AS full_intervals,
        avg(available_bikes) FILTER ({HAS_BOTH_COUNTS}) AS mean_bikes
    FROM availability GROUP BY ALL
)
WINDOW w AS (PARTITION BY station_id ORDER BY dt RANGE INTERVAL 6 DAYS PRECEDING)
"""

HOOD_PROFILES = f"""
SELECT borough, hood, IF(isodow(time_interval) > 5, 'weekend', 'weekday') AS day_type,
    hour(time_interval)::INTEGER AS hour_of_day, {SUPPLY_MEASURES}
FROM availability WHERE {HAS_BIKE_COUNT} GROUP BY ALL
"""

LOCATION_TOTALS = f"""
SELECT time_interval, level, IF(level = 'network', NULL, borough) AS borough, IF(level = 'hood', hood, NULL) AS hood,
    count(*) AS stations, sum(available_bikes)::BIGINT AS bikes, sum(available_docks)::BIGINT AS free_docks,
    count(*) FILTER (available_bikes = 0) AS empty_stations
FROM (SELECT *, unnest(['hood', 'borough', 'network']) AS level FROM availability WHERE {HAS_BOTH_COUNTS})
GROUP BY 1, 2, 3, 4
"""

EMPTIEST_STATIONS = f"""
SELECT borough, (row_number() OVER (PARTITION BY borough ORDER BY empty_share DESC, station_id))::INTEGER AS rank,
    station_id, station_name, intervals, empty_intervals, empty_share
FROM (
    SELECT borough, station_id, arg_max(station_name, time_interval) AS station_name, count(*) AS intervals,
        count(*) FILTER (available_bikes = 0) AS empty_intervals, empty_intervals / intervals AS empty_share
    FROM availability
    WHERE {HAS_BIKE_COUNT} AND borough IS NOT NULL AND isodow(time_interval) <= 5
        AND hour(time_interval) IN (7, 8, 9, 16, 17, 18)
    GROUP BY borough, station_id
)
WHERE intervals >= 20 AND empty_intervals > 0
QUALIFY rank <= 5
"""

_BASELINE_WINDOW = (
    "(PARTITION BY station_id, hour(time_interval), isodow(time_interval) > 5)"
)

ANOMALIES = f"""
SELECT station_id, time_interval, available_bikes, usual_bikes,
    median(abs(available_bikes - usual_bikes)) OVER {_BASELINE_WINDOW} AS spread
FROM (
    SELECT *, median(available_bikes::DOUBLE) OVER {_BASELINE_WINDOW} AS usual_bikes FROM availability WHERE {HAS_BIKE_COUNT}
    QUALIFY count(*) OVER {_BASELINE_WINDOW} >= 8
)
QUALIFY abs(available_bikes - usual_bikes) > greatest(5, 4 * spread)
"""

GAP_FILL_INTERVALS = """
SELECT station_id, unnest(range(source_interval + INTERVAL 15 MINUTES, gap_end, INTERVAL 15 MINUTES)) AS time_interval,
    source_interval, station_status, available_bikes, available_docks
FROM (
    SELECT station_id, time_interval AS source_interval, station_status, available_bikes, available_docks,
        lead(time_interval) OVER (PARTITION BY station_id ORDER BY time_interval) AS gap_end
    FROM availability
)
WHERE gap_end <= source_interval + INTERVAL 120 MINUTES
"""
