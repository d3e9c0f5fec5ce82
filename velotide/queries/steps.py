"""Run individual job steps in isolation to inspect intermediate results.

Each query applies one library function to full tables. Only the two append steps write data.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotide.functions import clock, documents, geo, places, status
from velotide.jobs import loads
from velotide.operators import conform as checks
from velotide.operators import lookups, merge, ordering
from velotide.plans import (
    availability,
    locations,
    refresh,
    requests,
    snapshots,
    weather,
    zips,
)
from velotide.plans.payloads import decode_payloads
from velotide.queries.defaults import (
    ALL_LOADED_AT,
    EXPORTED_AT,
    POLLS_LOADED_AT,
    REFRESHED_AT,
)
from velotide.queries.inputs import (
    read_payloads,
    read_tables_for_sort,
    table,
    tables,
    trial,
)
from velotide.reports.stations import get_latest_readings
from velotide.schemas import (
    AVAILABILITY,
    DOCKS,
    FORECASTS,
    GEOCODES,
    SNAPSHOTS,
    STATION_LOCATIONS,
    STATIONS,
    STATIONS_RAW,
    STORED_TABLES,
    WEATHER,
    WEATHER_COLUMN_MAPPING,
    Feed,
    TableSpec,
)
from velotide.session import allow_duplicate_json_keys
from velotide.sources.export import Export
from velotide.sources.spans import collect_dates

# Reading and decoding


def _count_payload_items(
    spark: SparkSession, folder: str, feed: Feed, count_column: str
) -> DataFrame:
    decoded_df = decode_payloads(Export(spark, folder).land(feed).read(feed), feed)
    return decoded_df.selectExpr(
        "* EXCEPT (body, fault, items)", f"array_size(items) AS {count_column}"
    )


def read_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Return each delivery in the landed poll files with its entry count (null if unparseable)."""
    return _count_payload_items(spark, folder, SNAPSHOTS, "entries")


def read_geocodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each delivery in the landed geocode files with its result count (null if unparseable)."""
    return _count_payload_items(spark, folder, GEOCODES, "results")


def read_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each delivery in the landed weather files with its hour count (null if unparseable)."""
    return _count_payload_items(spark, folder, FORECASTS, "hours")


def scan_table(spark: SparkSession, folder: str) -> DataFrame:
    """Scan the reading log, pruning columns that the rollup doesn't need."""
    return table(spark, folder, DOCKS).drop("last_communication_time")


def decode_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Return each poll's JSON parse error, or null if its body is valid JSON."""
    allow_duplicate_json_keys(spark)
    return read_payloads(spark, folder, SNAPSHOTS).selectExpr(
        "poll_id", f"{documents.parse_json_payload('body')}.fault AS fault"
    )


def encode_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Return each poll's body as the minified JSON stored in the archive, or null if it isn't valid JSON."""
    return snapshots.project_archive(read_payloads(spark, folder, SNAPSHOTS)).select(
        "poll_id", "data"
    )


def conform(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows an import would accept (null reason) or reject, per stored table and reason."""
    validation_dfs = (
        checks.conform(table(spark, folder, spec), spec).selectExpr(
            f"'{spec.name}' AS table_name", "reason"
        )
        for spec in STORED_TABLES
    )
    return (
        reduce(DataFrame.unionByName, validation_dfs)
        .groupBy("table_name", "reason")
        .agg(F.expr("count(*) AS row_count"))
    )


# Loading polls


def explode_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Explode parseable polls to one row per entry, with its array index and a validity flag."""
    entries_df = snapshots.explode_stations(
        read_payloads(spark, folder, SNAPSHOTS)
    ).filter("pos IS NOT NULL")
    return entries_df.selectExpr(
        "poll_id",
        "fetched_at",
        "pos",
        "station_id",
        "name",
        "reason IS NULL AS is_valid",
    )


def project_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station's attributes from its latest feed entry."""
    stations_df = snapshots.project_stations(
        snapshots.valid_entries(read_payloads(spark, folder, SNAPSHOTS))
    )
    return stations_df.select(*STATIONS.data_columns, *STATIONS.lineage)


def project_docks(spark: SparkSession, folder: str) -> DataFrame:
    """Return one reading per valid entry, before ids are assigned."""
    return snapshots.project_docks(
        snapshots.valid_entries(read_payloads(spark, folder, SNAPSHOTS))
    )


def max_snapshot_id(spark: SparkSession, folder: str) -> DataFrame:
    """Return the highest archive id, which the next load continues from."""
    return table(spark, folder, STATIONS_RAW).selectExpr("coalesce(max(id), 0) AS id")


def assign_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Assign sequential ids to polls in fetch order, starting at 1."""
    polls_df = table(spark, folder, SNAPSHOTS).select(*snapshots.POLL_ORDER).distinct()
    return ordering.assign_ids(polls_df, 0, snapshots.POLL_ORDER)


def append_docks(spark: SparkSession, folder: str) -> DataFrame:
    """Append only the landed readings and return the full reading log."""
    with trial(spark, folder, DOCKS) as (_, warehouse):
        loads.append_docks(
            snapshots.valid_entries(read_payloads(spark, folder, SNAPSHOTS)), warehouse
        )
    return warehouse.read(DOCKS)


def stamp_audit(
    spark: SparkSession, folder: str, as_of: datetime = POLLS_LOADED_AT
) -> DataFrame:
    """Return the audit timestamps each station in the feed would have after a load, flagging inserts."""
    changes_df = merge.upsert_changes(
        _read_draft_table(spark, folder, STATIONS),
        project_stations(spark, folder),
        STATIONS,
        as_of,
    )
    return changes_df.select("id", "created_at", "updated_at", merge.IS_NEW)


def _read_draft_table(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    return Export(spark, folder).draft(spec).table(spec).read()


# Resolving station locations


def _read_valid_components(spark: SparkSession, folder: str) -> DataFrame:
    return locations.parse_response_components(
        read_payloads(spark, folder, GEOCODES)
    ).filter("fault IS NULL")


def flatten_components(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each response's address components in the order used to resolve its location."""
    components_df = _read_valid_components(spark, folder).selectExpr(
        "*", "posexplode(array_compact(components)) AS (pos, component)"
    )
    return components_df.select(
        "response_id",
        "station_id",
        "pos",
        "component.short_name",
        "component.long_name",
    )


def has_type(spark: SparkSession, folder: str) -> DataFrame:
    """Flag which of the five place tags appear in each parseable response's components."""
    has_tag_exprs = (
        f"exists(components, c -> {places.has_type('c.types', tag)}) AS {tag}"
        for tag in places.PLACE_TAGS
    )
    return _read_valid_components(spark, folder).selectExpr(
        "response_id", *has_tag_exprs
    )


def first_component_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first usable component name for each of the five place tags, per parseable response."""
    name_exprs = (
        f"{places.first_component_by_type('components', tag)} AS {tag}"
        for tag in places.PLACE_TAGS
    )
    return _read_valid_components(spark, folder).selectExpr("response_id", *name_exprs)


def second_neighborhood(spark: SparkSession, folder: str) -> DataFrame:
    """Return each parseable response's second neighbourhood, if present."""
    return _read_valid_components(spark, folder).selectExpr(
        "response_id", f"{places.second_neighborhood('components')} AS hood_2"
    )


def place_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Return each parseable response's neighbourhood and borough, falling back to county and state."""
    places_df = locations.parse_response_places(
        read_payloads(spark, folder, GEOCODES)
    ).filter("readable")
    return places_df.select("response_id", "hood_1", "borough")


def anti_join_located(spark: SparkSession, folder: str) -> DataFrame:
    """Return stations that have no location row."""
    unmatched_df = locations.anti_join_located(
        *tables(spark, folder, STATIONS, STATION_LOCATIONS)
    )
    return unmatched_df.select("station_id", "name", "latitude", "longitude")


def count_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Count location rows per station, including stations with none."""
    counts_df = locations.count_locations(
        *tables(spark, folder, STATIONS, STATION_LOCATIONS)
    )
    return counts_df.select("station_id", "location_rows")


def filter_by_key(
    spark: SparkSession, folder: str, zip_code: str | None = None
) -> DataFrame:
    """Filter location rows by postal code. The default, None, matches rows with a null postal code."""
    return lookups.filter_by_key(
        table(spark, folder, STATION_LOCATIONS), "zip", zip_code
    )


def request_key(spark: SparkSession, folder: str) -> DataFrame:
    """Format each station's coordinates as the request key that a fetcher sends."""
    return table(spark, folder, STATIONS).select(
        "id", geo.request_key("latitude", "longitude").alias("latlng")
    )


def append_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Append locations for stations that have none and return the full location table."""
    with trial(spark, folder, STATIONS, STATION_LOCATIONS) as (export, warehouse):
        loads.resolve_locations(export.land(GEOCODES), warehouse)
    return warehouse.read(STATION_LOCATIONS)


# Loading weather


def distinct_zips(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct postal codes, including null, with their station counts."""
    return locations.distinct_zips(table(spark, folder, STATION_LOCATIONS)).select(
        "zip", "stations"
    )


def sample_station_per_zip(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lowest station id per postal code, whether or not that station has coordinates."""
    return locations.distinct_zips(table(spark, folder, STATION_LOCATIONS)).select(
        "zip", "sample_station_id"
    )


def join_sample_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the station and coordinates used to fetch each postal code's weather."""
    return requests.required_weather_hours(
        *tables(spark, folder, STATION_LOCATIONS, STATIONS)
    )


def epoch_days_ago(spark: SparkSession, folder: str, days: int = 1) -> DataFrame:
    """Return the epoch time `days` days before each weather response was fetched."""
    earlier_epoch = clock.epoch_days_ago("fetched_at", F.lit(days))
    return read_payloads(spark, folder, FORECASTS).select(
        "response_id", "fetched_at", earlier_epoch.alias("epoch")
    )


def explode_weather_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Explode parseable weather responses to one row per valid hour, with rounded measures."""
    hours_df = weather.valid_hours(read_payloads(spark, folder, FORECASTS))
    return hours_df.select(
        "response_id", "zip", "fetched_at", "pos", *weather.HOUR_FIELDS
    )


def epoch_to_local(spark: SparkSession, folder: str) -> DataFrame:
    """Return the epoch time and local timestamp of each valid weather hour."""
    local_time = clock.epoch_to_local("epoch").alias("timestamp")
    return explode_weather_hours(spark, folder).select(
        "response_id", "pos", "epoch", local_time
    )


def weather_status(spark: SparkSession, folder: str) -> DataFrame:
    """Label each valid weather hour as observed or predicted as of its fetch time."""
    label = status.weather_status(
        clock.epoch_to_local("epoch"), F.col("fetched_at")
    ).alias("status")
    return explode_weather_hours(spark, folder).select("response_id", "pos", label)


def format_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Return each reading's last contact time in a standard format, or null if it can't be parsed."""
    contact_time = clock.format_timestamp(
        clock.parse_contact_time("last_communication_time")
    )
    return table(spark, folder, DOCKS).select("id", contact_time.alias("last_contact"))


def upsert_weather(
    spark: SparkSession, folder: str, as_of: datetime = ALL_LOADED_AT
) -> DataFrame:
    """Return the weather rows that a load would upsert, flagging inserts."""
    incoming_df = weather.latest_weather(
        weather.valid_hours(read_payloads(spark, folder, FORECASTS))
    )
    return merge.upsert_changes(
        _read_draft_table(spark, folder, WEATHER), incoming_df, WEATHER, as_of
    ).drop(*WEATHER.lineage)


# Rolling up availability


def filter_keyed(spark: SparkSession, folder: str) -> DataFrame:
    """Return readings with a non-null station id."""
    return availability.filter_keyed(table(spark, folder, DOCKS))


def filter_hour_slice(
    spark: SparkSession, folder: str, as_of: datetime = EXPORTED_AT, hours_back: int = 1
) -> DataFrame:
    """Return the readings processed by a single hourly run."""
    return availability.filter_hour_slice(
        table(spark, folder, DOCKS), as_of, hours_back
    )


def time_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each reading to its 15-minute interval."""
    return table(spark, folder, DOCKS).select(
        "id", clock.time_bucket("created_at").alias("time_interval")
    )


def hour_floor(spark: SparkSession, folder: str) -> DataFrame:
    """Truncate each reading's timestamp to the hour used in the weather join."""
    return table(spark, folder, DOCKS).select(
        "id", clock.hour_floor("created_at").alias("hour_start")
    )


def subtract_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the end of each reading's hour, when it becomes eligible for the hourly job."""
    return hour_floor(spark, folder).select(
        "id", clock.subtract_hours("hour_start", -1).alias("hour_end")
    )


def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest reading for each station."""
    return get_latest_readings(table(spark, folder, DOCKS))


def rollup_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Return min/max aggregates per station, 15-minute interval and status, before one status is selected."""
    rollup_df = availability.rollup_intervals(
        *read_tables_for_sort(spark, folder, DOCKS)
    )
    return rollup_df.selectExpr("* EXCEPT (latest)", "latest.id AS last_id")


def join_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Join station names and coordinates to the per-status aggregates, dropping unknown stations."""
    return availability.join_stations(
        rollup_intervals(spark, folder), table(spark, folder, STATIONS)
    )


def join_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Left-join the per-status aggregates to station locations."""
    return availability.join_locations(
        rollup_intervals(spark, folder), table(spark, folder, STATION_LOCATIONS)
    )


def _find_skewed_zips(spark: SparkSession, folder: str) -> list[str]:
    return zips.find_skewed_zips(table(spark, folder, STATION_LOCATIONS))


def join_weather_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Left-join the per-status aggregates to weather on postal code and hour."""
    rollup_df = join_locations(spark, folder)
    weather_df = table(spark, folder, WEATHER)
    joined_df = availability.join_weather_hour(
        rollup_df, weather_df, _find_skewed_zips(spark, folder)
    )
    return joined_df.select(*availability.GROUP_KEY, "zip", *WEATHER_COLUMN_MAPPING)


def project_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Build availability rows from all readings, before they are merged into the stored table."""
    return availability.project_availability(
        *read_tables_for_sort(
            spark, folder, DOCKS, STATIONS, STATION_LOCATIONS, WEATHER
        )
    )


def upsert_availability(
    spark: SparkSession, folder: str, as_of: datetime = EXPORTED_AT
) -> DataFrame:
    """Return the availability rows that a backfill would upsert, flagging inserts."""
    # Stored rows on dates without readings can't match an incoming row, so avoid shuffling and sorting them.
    dates = collect_dates(table(spark, folder, DOCKS), "created_at") - {None}
    (availability_df,) = read_tables_for_sort(spark, folder, AVAILABILITY)
    existing_df = availability_df.filter(F.to_date("time_interval").isin(sorted(dates)))
    return merge.upsert_changes(
        existing_df,
        project_availability(existing_df.sparkSession, folder),
        AVAILABILITY,
        as_of,
    )


# Refreshing forecasts


def date_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date, day of month and hour used as join keys for each weather row."""
    date_parts_df = table(spark, folder, WEATHER).withColumn(
        "parts", clock.date_parts("timestamp")
    )
    return date_parts_df.select(*WEATHER.key, "parts.*")


def filter_stale_forecasts(
    spark: SparkSession, folder: str, as_of: datetime = REFRESHED_AT
) -> DataFrame:
    """Return past availability rows that still contain forecast weather."""
    return table(spark, folder, AVAILABILITY).filter(refresh.is_stale_forecast(as_of))


def _join_weather_refresh(spark: SparkSession, folder: str) -> DataFrame:
    input_dfs = tables(spark, folder, AVAILABILITY, WEATHER)
    return refresh.join_weather_refresh(
        *input_dfs, crowded=_find_skewed_zips(spark, folder)
    )


def _select_weather_comparison(joined_df: DataFrame) -> DataFrame:
    new_weather_exprs = (
        "weather.temperature AS new_temperature",
        "weather.weather_status AS new_status",
    )
    return joined_df.selectExpr(
        *AVAILABILITY.key, "temperature", "weather_status", *new_weather_exprs
    )


def join_weather_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return each availability row's temperature and status alongside the weather table's current values."""
    return _select_weather_comparison(_join_weather_refresh(spark, folder))


def filter_weather_changed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows of `join_weather_refresh` whose temperature or status has changed."""
    joined_df = _join_weather_refresh(spark, folder)
    return _select_weather_comparison(
        joined_df.filter(refresh.weather_changed(F.col("weather")))
    )


def update_from_weather(
    spark: SparkSession, folder: str, as_of: datetime = REFRESHED_AT
) -> DataFrame:
    """Return the rows that a refresh would update, with their new weather values."""
    input_dfs = tables(spark, folder, AVAILABILITY, WEATHER)
    refreshed_df = refresh.refresh_forecasts(
        *input_dfs, as_of, crowded=_find_skewed_zips(spark, folder)
    )
    return refreshed_df.filter("corrected").select(
        *AVAILABILITY.key, *WEATHER_COLUMN_MAPPING
    )
