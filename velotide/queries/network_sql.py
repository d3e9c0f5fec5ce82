"""DuckDB SQL equivalents of the station network reports, using brute-force search within a latitude band."""

from velotide.queries.inputs_sql import (
    HAS_BIKE_COUNT,
    HAS_POSITION,
    IN_SERVICE,
    WEATHER_LOOKUP_CTE,
    WEATHER_COLUMNS,
    distance,
)

# 0.01 degrees of latitude is over 1,100 m, so the band covers the largest search radius (1,000 m).
_WITHIN_LATITUDE_BAND = "b.latitude BETWEEN a.latitude - 0.01 AND a.latitude + 0.01"

_LINKS_CTES = f"""
    sited AS (SELECT * FROM stations WHERE {HAS_POSITION}),
    links AS (
        SELECT a.id AS station_a, b.id AS station_b, {distance("a", "b")} AS distance_m
        FROM sited a JOIN sited b ON {_WITHIN_LATITUDE_BAND} WHERE distance_m <= 400
    )"""

NEAREST_BIKES = f"""
WITH working AS (
    SELECT station_id, time_interval, available_bikes, latitude, longitude, latitude || ',' || longitude AS site
    FROM availability WHERE {IN_SERVICE} AND {HAS_POSITION}
),
sites AS (SELECT DISTINCT site, latitude, longitude FROM working),
walks AS MATERIALIZED (
    SELECT a.site AS origin, b.site AS destination, {distance("a", "b")} AS distance_m
    FROM sites a JOIN sites b ON {_WITHIN_LATITUDE_BAND} WHERE distance_m <= 1000
),
shortages AS (SELECT * FROM working WHERE available_bikes = 0),
options AS MATERIALIZED (
    SELECT station_id, time_interval, destination, distance_m FROM shortages JOIN walks ON origin = site
),
nearest AS (
    SELECT o.station_id, o.time_interval, t.station_id AS nearest_station_id, distance_m,
        t.available_bikes AS nearest_bikes
    FROM options o JOIN working t ON t.site = destination AND t.time_interval = o.time_interval
        AND t.available_bikes > 0
    QUALIFY row_number() OVER (PARTITION BY o.station_id, o.time_interval ORDER BY distance_m, t.station_id) = 1
)
SELECT station_id, time_interval, nearest_station_id, distance_m, nearest_bikes
FROM shortages LEFT JOIN nearest USING (station_id, time_interval)
"""

NEIGHBOUR_CORRELATION = f"""
WITH {_LINKS_CTES},
series AS (SELECT station_id, time_interval, available_bikes AS bikes FROM availability WHERE {HAS_BIKE_COUNT}),
firsts AS MATERIALIZED (SELECT * FROM links JOIN series ON station_id = station_a WHERE station_a < station_b)
SELECT station_a, station_b, distance_m, count(*) AS intervals,
    count(*) FILTER (a.bikes = 0 AND b.bikes = 0) AS both_empty,
    IF(count(DISTINCT a.bikes) > 1 AND count(DISTINCT b.bikes) > 1, corr(a.bikes, b.bikes), NULL) AS correlation
FROM firsts a JOIN series b ON b.station_id = station_b AND b.time_interval = a.time_interval
GROUP BY ALL HAVING intervals >= 24
"""

WALKABLE_GROUPS = f"""
WITH RECURSIVE {_LINKS_CTES},
reach (station_id, reached) AS (
    SELECT id, id FROM sited
    UNION
    SELECT station_id, station_b FROM reach JOIN links ON station_a = reached
)
SELECT station_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_stations,
    (sum(coalesce(total_docks, 0)) OVER (PARTITION BY group_id))::BIGINT AS group_docks
FROM (SELECT station_id, min(reached) AS group_id FROM reach GROUP BY ALL) JOIN sited ON id = station_id
"""

IMPUTED_WEATHER = f"""
WITH {WEATHER_LOOKUP_CTE},
codes AS (
    SELECT zip, station_id, latitude, longitude FROM station_locations JOIN stations ON stations.id = station_id
    WHERE zip IS NOT NULL AND {HAS_POSITION}
    QUALIFY row_number() OVER (PARTITION BY zip ORDER BY station_id) = 1
),
missing AS (
    SELECT zip, date_trunc('hour', time_interval) AS timestamp FROM availability WHERE zip IS NOT NULL
    EXCEPT SELECT zip, timestamp FROM weather
),
offers AS (
    SELECT a.zip, hour_start AS timestamp, b.zip AS source_zip, {distance("a", "b")} AS distance_m, {WEATHER_COLUMNS}
    FROM missing JOIN codes a ON a.zip = missing.zip
    JOIN sky ON hour_start = missing.timestamp JOIN codes b ON b.zip = sky.zip
    QUALIFY row_number() OVER (PARTITION BY a.zip, hour_start ORDER BY distance_m, b.station_id, b.zip) = 1
)
SELECT * FROM missing LEFT JOIN offers USING (zip, timestamp)
"""
