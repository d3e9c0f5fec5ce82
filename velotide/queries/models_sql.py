"""DuckDB SQL equivalents of the models that have an exact solution."""

from velotide.queries.inputs_sql import HAS_BOTH_COUNTS
from velotide.queries.weather_sql import FORECAST_PAIRS_CTES

STATE_FORECAST = f"""
WITH RECURSIVE states AS (
    SELECT station_id, time_interval,
        CASE WHEN available_bikes = 0 THEN 'empty' WHEN available_docks = 0 THEN 'full'
             WHEN available_bikes <= 3 THEN 'low' ELSE 'normal' END AS state
    FROM availability WHERE {HAS_BOTH_COUNTS}
),
moves AS (
    SELECT a.station_id, a.state, b.state AS next_state, count(*) AS times,
        sum(count(*)) OVER (PARTITION BY a.station_id, a.state) AS leaving
    FROM states a JOIN states b ON b.station_id = a.station_id
        AND b.time_interval = a.time_interval + INTERVAL 15 MINUTES
    GROUP BY 1, 2, 3
),
walk (station_id, start_state, transitions, step, state, chance) AS (
    SELECT DISTINCT station_id, state, leaving::BIGINT, 0, state, 1::DOUBLE FROM moves
    UNION ALL
    SELECT station_id, start_state, transitions, step + 1, coalesce(next_state, state),
        sum(chance * coalesce(times / leaving, 1))
    FROM walk LEFT JOIN moves USING (station_id, state) WHERE step < 8 GROUP BY 1, 2, 3, 4, 5
)
SELECT station_id, start_state, transitions, sum(IF(state = 'empty', chance, 0)) AS p_empty,
    sum(IF(state = 'full', chance, 0)) AS p_full
FROM walk WHERE step = 8 GROUP BY ALL
"""

CORRECTED_FORECASTS = f"""
WITH {FORECAST_PAIRS_CTES},
fit AS (
    SELECT regr_slope(miss, ahead) AS slope, regr_intercept(miss, ahead) AS base FROM pairs
    HAVING count(DISTINCT ahead) > 1
)
SELECT zip, epoch, temperature AS forecast_temperature, ahead AS lead_hours,
    temperature - coalesce((SELECT base FROM fit) + (SELECT slope FROM fit) * ahead, 0) AS corrected_temperature
FROM reported ANTI JOIN observations USING (zip, epoch)
QUALIFY row_number() OVER (PARTITION BY zip, epoch ORDER BY fetched_at DESC, response_id DESC) = 1
"""
