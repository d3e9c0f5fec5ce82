"""Shared DuckDB SQL fragments for payload parsing, lookups and predicates.

Constants ending in `_CTE` or `_CTES` are common table expressions for use in a WITH clause.
"""

IN_SERVICE = "coalesce(lower(trim(station_status, ' ')) = 'in service', false)"
HAS_BIKE_COUNT = f"{IN_SERVICE} AND available_bikes >= 0"
HAS_BOTH_COUNTS = f"{HAS_BIKE_COUNT} AND available_docks >= 0"
HAS_POSITION = "latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)"

STATION_ATTRIBUTES = """name, latitude, longitude, status_key, postal_code, st_address_1, st_address_2, total_docks,
    status, altitude, location, land_mark, city, is_test_station"""
MEASURES = """precip_intensity, temperature, apparent_temperature, dew_point, humidity, wind_speed, wind_gust,
    cloud_cover, uv_index, visibility, ozone"""
COPIED_MEASURES = (
    "precip_intensity, temperature, humidity, wind_speed, wind_gust, cloud_cover"
)
WEATHER_COLUMNS = f"weather_summary, {COPIED_MEASURES}, weather_status"


def format_columns(template: str, columns: str, separator: str = ", ") -> str:
    """Substitute each comma-separated column name for `#` in `template` and join the results with `separator`."""
    return separator.join(
        template.replace("#", name.strip()) for name in columns.split(",")
    )


def local_time_sql(epoch: str) -> str:
    return f"timezone('America/New_York', to_timestamp({epoch}))"


def quarter_hour_sql(timestamp: str) -> str:
    return f"time_bucket(INTERVAL 15 MINUTES, {timestamp})"


def distance(left: str, right: str) -> str:
    """Return SQL for the haversine distance between the rows aliased `left` and `right`, rounded to metres."""
    return f"""round(2 * 6371000 * asin(least(1, sqrt(
        pow(sin(radians(({left}.latitude - {right}.latitude)::DOUBLE) / 2), 2)
        + cos(radians({left}.latitude::DOUBLE)) * cos(radians({right}.latitude::DOUBLE))
        * pow(sin(radians(({left}.longitude - {right}.longitude)::DOUBLE) / 2), 2)))))::INTEGER"""


def is_readable_sql(path: str) -> str:
    return f"coalesce(CASE WHEN json_valid(body) THEN json_type(body, '$.{path}') = 'ARRAY' END, false)"


def explode_array_sql(source: str, path: str) -> str:
    """Return a subquery exploding the array at `path` in each distinct parseable payload into `e` and index `pos`."""
    return f"""(
        SELECT * EXCLUDE (items), unnest(items) AS e, (generate_subscripts(items, 1) - 1)::INTEGER AS pos
        FROM (
            SELECT * EXCLUDE (body), CASE WHEN {is_readable_sql(path)} THEN json_extract(body, '$.{path}[*]') END AS items
            FROM (SELECT DISTINCT * FROM {source})
        )
    )"""


def json_number_sql(field: str, sql_type: str) -> str:
    """Return SQL that casts a numeric field of JSON element `e` to `sql_type`, giving NULL for invalid values."""
    integer_check = (
        f" AND (e ->> '{field}') NOT SIMILAR TO '.*[.].*[1-9].*'"
        if sql_type in ("BIGINT", "INTEGER")
        else ""
    )
    is_number = f"json_type(e, '{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_number}{integer_check} THEN try_cast(e ->> '{field}' AS {sql_type}) END"


def build_entries_ctes(source: str) -> str:
    """Return the `all_entries` (parsed station entries, including invalid ones) and `entries` (valid only) CTEs."""
    text_fields = """stationName, statusValue, stAddress1, stAddress2, city, postalCode, location, altitude, landMark,
        lastCommunicationTime"""
    return f"""
    all_entries AS (
        SELECT * EXCLUDE (e),
            {json_number_sql("id", "BIGINT")} AS station_id,
            e ->> 'stationName' AS name,
            {json_number_sql("latitude", "DECIMAL(10,8)")} AS latitude,
            {json_number_sql("longitude", "DECIMAL(11,8)")} AS longitude,
            {json_number_sql("statusKey", "INTEGER")} AS status_key,
            e ->> 'postalCode' AS postal_code,
            e ->> 'stAddress1' AS st_address_1,
            e ->> 'stAddress2' AS st_address_2,
            {json_number_sql("totalDocks", "INTEGER")} AS total_docks,
            e ->> 'statusValue' AS status,
            e ->> 'altitude' AS altitude,
            e ->> 'location' AS location,
            e ->> 'landMark' AS land_mark,
            e ->> 'city' AS city,
            CASE WHEN json_type(e, 'testStation') = 'BOOLEAN' THEN (e ->> 'testStation') = 'true' END
                AS is_test_station,
            {json_number_sql("availableBikes", "INTEGER")} AS available_bikes,
            {json_number_sql("availableDocks", "INTEGER")} AS available_docks,
            e ->> 'lastCommunicationTime' AS last_communication_time,
            e ->> 'statusValue' AS station_status,
            CASE {format_columns("WHEN length(e ->> '#') > 255 THEN '#'", text_fields, " ")} END AS long_field
        FROM {explode_array_sql(source, "stationBeanList")}
    ),
    entries AS (SELECT * FROM all_entries WHERE station_id >= 0 AND long_field IS NULL)"""


ENTRIES_CTES = build_entries_ctes("station_snapshots")

_MEASURE_FIELDS = """precipIntensity, temperature, apparentTemperature, dewPoint, humidity, windSpeed, windGust,
    cloudCover, uvIndex, visibility, ozone"""

WEATHER_HOURS_CTES = f"""
    typed_hours (response_id, zip, fetched_at, pos, epoch, summary, icon, incomplete, {MEASURES}) AS (
        SELECT response_id, zip, fetched_at, pos, {json_number_sql("time", "BIGINT")}, e ->> 'summary', e ->> 'icon',
            {format_columns(json_number_sql("#", "DOUBLE") + " IS NULL", _MEASURE_FIELDS, " OR ")},
            {format_columns(json_number_sql("#", "DECIMAL(5,2)"), _MEASURE_FIELDS)}
        FROM {explode_array_sql("weather_responses", "hourly.data")}
    ),
    all_hours AS (
        SELECT *,
            CASE WHEN zip IS NULL OR zip = '' OR length(zip) > 5 THEN 'bad_zip'
                 WHEN epoch IS NULL THEN 'no_time'
                 WHEN incomplete THEN 'missing_measure'
                 WHEN {format_columns("# IS NULL", MEASURES, " OR ")} THEN 'out_of_range'
                 WHEN length(summary) > 255 OR length(icon) > 255 THEN 'text_too_long' END AS reason
        FROM typed_hours
    ),
    hours AS (
        SELECT *, {local_time_sql("epoch")} AS timestamp,
            IF({local_time_sql("epoch")} < {local_time_sql("fetched_at - 3600")}, 'observed', 'predicted') AS status
        FROM all_hours WHERE reason IS NULL
    )"""

COMPONENTS_CTE = f"""
    components AS (
        SELECT response_id, station_id, pos AS result_pos, component_pos, c ->> 'short_name' AS short_name,
            c ->> 'long_name' AS long_name, coalesce(json_extract_string(c, '$.types[*]'), []) AS tags
        FROM (
            SELECT *, unnest(parts) AS c, (generate_subscripts(parts, 1) - 1)::INTEGER AS component_pos
            FROM (
                SELECT *, json_extract(e, '$.address_components[*]') AS parts
                FROM {explode_array_sql("geocode_responses", "results")}
            )
        )
        WHERE json_type(c) = 'OBJECT'
    )"""


def _component_names_sql(column: str, component_type: str) -> str:
    predicate = f"list_contains(tags, '{component_type}') AND {column} NOT IN ('', '0')"
    return f"list({column} ORDER BY result_pos, component_pos) FILTER ({predicate})"


GEOCODE_RESULTS_CTES = f"""{COMPONENTS_CTE},
    tagged AS (
        SELECT response_id,
            {_component_names_sql("short_name", "postal_code")} AS zips,
            {_component_names_sql("short_name", "neighborhood")} AS hoods,
            {_component_names_sql("short_name", "sublocality")} AS boroughs,
            {_component_names_sql("short_name", "administrative_area_level_2")} AS counties,
            {_component_names_sql("long_name", "administrative_area_level_1")} AS states
        FROM components GROUP BY ALL
    ),
    answers AS (
        SELECT *, zips[1] AS zip, coalesce(hoods[1], counties[1]) AS hood_1,
            list_filter(hoods, lambda h: h <> hoods[1])[1] AS hood_2, coalesce(boroughs[1], states[1]) AS borough,
            coalesce(length(zip), 0) <= 5 AND greatest(length(hood_1), length(hood_2), length(borough), 0) <= 255
                AS fits
        FROM (SELECT DISTINCT response_id, station_id, fetched_at FROM geocode_responses WHERE {is_readable_sql("results")})
        LEFT JOIN tagged USING (response_id)
    ),
    first_answers AS (
        SELECT * FROM answers QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY fetched_at, response_id) = 1
    )"""

LOCATION_LOOKUP_CTE = """
    places AS (
        SELECT station_id, zip, borough, hood_1 AS hood FROM station_locations
        QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY id) = 1
    )"""

WEATHER_LOOKUP_CTE = f"""
    sky AS (
        SELECT zip, timestamp AS hour_start, summary AS weather_summary, {COPIED_MEASURES}, status AS weather_status
        FROM weather
    )"""


def build_intervals_ctes(
    readings: str, order_by: str = "created_at DESC, id DESC"
) -> str:
    """Return the `intervals` CTE: minimum bikes and maximum docks per station and 15-minute interval.

    Only readings with the interval's latest status are aggregated. `order_by` must sort the latest reading first.
    """
    return f"""
    intervals AS (
        SELECT station_id, time_interval, date_trunc('hour', time_interval) AS hour_start, station_status,
            min(available_bikes) AS available_bikes, max(available_docks) AS available_docks
        FROM (
            SELECT *,
                first_value(station_status) OVER (PARTITION BY station_id, time_interval ORDER BY {order_by})
                    AS closing
            FROM (SELECT *, {quarter_hour_sql("created_at")} AS time_interval FROM {readings})
        )
        WHERE station_status IS NOT DISTINCT FROM closing
        GROUP BY ALL
    )"""
