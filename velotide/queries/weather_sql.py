"""DuckDB SQL for the weather reports."""

from velotide.queries.inputs_sql import (
    HAS_BIKE_COUNT,
    WEATHER_HOURS_CTES,
    LOCATION_LOOKUP_CTE,
    WEATHER_LOOKUP_CTE,
    format_columns,
)
from velotide.queries.operations_sql import SUPPLY_MEASURES

DAILY_WEATHER = """
SELECT zip, timestamp::DATE AS dt, count(*) AS hours, count(*) FILTER (status = 'observed') AS observed_hours,
    count(*) FILTER (precip_intensity > 0) AS wet_hours, min(temperature) AS min_temperature,
    max(temperature) AS max_temperature, avg(temperature::DOUBLE) AS mean_temperature,
    sum(precip_intensity)::DECIMAL(15,2) AS precip_total, max(wind_gust) AS max_gust,
    first(summary ORDER BY times DESC, summary) FILTER (summary IS NOT NULL) AS main_summary
FROM (SELECT *, count(*) OVER (PARTITION BY zip, timestamp::DATE, summary) AS times FROM weather)
GROUP BY ALL
"""

INTERPOLATED_HOURS = f"""
WITH gaps AS (SELECT *, lead(timestamp) OVER (PARTITION BY zip ORDER BY timestamp) AS gap_end FROM weather),
missing AS (
    SELECT *, unnest(range(timestamp + INTERVAL 1 HOUR, gap_end, INTERVAL 1 HOUR)) AS moment
    FROM gaps WHERE gap_end <= timestamp + INTERVAL 4 HOURS
),
weighted AS (
    SELECT *, date_sub('second', timestamp, moment) / date_sub('second', timestamp, gap_end) AS weight FROM missing
)
SELECT a.zip, moment AS timestamp,
    {format_columns("(1 - weight) * a.# + weight * b.# AS #", "temperature, humidity, wind_speed, precip_intensity")},
    a.status = 'observed' AND b.status = 'observed' AS both_observed
FROM weighted a JOIN weather b ON b.zip = a.zip AND b.timestamp = a.gap_end
"""

SUPPLY_BY_WEATHER = f"""
SELECT borough, (floor(temperature / 10) * 10)::INTEGER AS temperature_band, precip_intensity > 0 AS is_wet,
    {SUPPLY_MEASURES}
FROM availability
WHERE {HAS_BIKE_COUNT} AND weather_status = 'observed' AND temperature IS NOT NULL AND precip_intensity IS NOT NULL
GROUP BY ALL
"""

RAIN_EFFECT = f"""
WITH {LOCATION_LOOKUP_CTE}, {WEATHER_LOOKUP_CTE},
changes AS (
    SELECT station_id, date_trunc('hour', created_at) AS hour_start,
        available_bikes - lag(available_bikes) OVER (PARTITION BY station_id, hour_start ORDER BY created_at, id)
            AS change
    FROM docks WHERE {HAS_BIKE_COUNT}
),
hours AS (SELECT station_id, hour_start, sum(abs(change)) AS turnover FROM changes GROUP BY ALL HAVING count(*) >= 2),
cells AS (
    SELECT zip, station_id, hour(hour_start), avg(turnover) FILTER (precip_intensity > 0) AS wet,
        avg(turnover) FILTER (precip_intensity <= 0) AS dry
    FROM hours JOIN places USING (station_id) JOIN sky USING (zip, hour_start)
    WHERE weather_status = 'observed' GROUP BY ALL
)
SELECT zip, count(*) AS cells, avg(wet) AS wet_turnover, avg(dry) AS dry_turnover,
    wet_turnover / nullif(dry_turnover, 0) AS wet_to_dry
FROM cells WHERE wet IS NOT NULL AND dry IS NOT NULL GROUP BY zip
"""

FORECAST_PAIRS_CTES = f"""{WEATHER_HOURS_CTES},
    reported AS (
        SELECT *, epoch < fetched_at - 3600 AS is_observation, (epoch - fetched_at) / 3600 AS ahead FROM hours
        QUALIFY row_number() OVER (PARTITION BY response_id, epoch ORDER BY pos DESC) = 1
    ),
    observations AS (
        SELECT * FROM reported WHERE is_observation
        QUALIFY row_number() OVER (PARTITION BY zip, epoch ORDER BY fetched_at DESC, response_id DESC) = 1
    ),
    pairs AS (
        SELECT zip, f.ahead, (f.temperature - o.temperature)::DOUBLE AS miss,
            (f.precip_intensity > 0) <> (o.precip_intensity > 0) AS rain_missed
        FROM reported f JOIN observations o USING (zip, epoch) WHERE NOT f.is_observation
    )"""

FORECAST_ACCURACY = f"""
WITH {FORECAST_PAIRS_CTES}
SELECT zip, greatest(floor(ahead / 6) * 6, 0)::INTEGER AS lead_hours, count(*) AS pairs, avg(miss) AS bias,
    avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse, count(*) FILTER (rain_missed) AS rain_misses
FROM pairs GROUP BY ALL
"""
