"""Compare each query with an independent SQL implementation, on sample data and on edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests import odd_export
from tests.support import assert_same_table, run_sql
from velotide.queries import (
    availability,
    availability_sql,
    loads,
    loads_sql,
    models,
    models_sql,
    network,
    network_sql,
    operations,
    operations_sql,
    quality,
    quality_sql,
    steps,
    steps_sql,
    streams,
    streams_sql,
    weather,
    weather_sql,
)

SQL_DEFINITIONS = {
    loads.ingest_snapshots: loads_sql.APPENDED_READINGS,
    loads.upsert_stations: loads_sql.MERGED_STATIONS,
    loads.repair_docks_from_archive: loads_sql.RECOVERED_READINGS,
    loads.resolve_locations: loads_sql.APPENDED_LOCATIONS,
    loads.ingest_weather: loads_sql.MERGED_WEATHER,
    loads.run_update_cycle: loads_sql.TABLE_GROWTH,
    loads.cold_start_availability: loads_sql.AVAILABILITY_FROM_PAYLOADS,
    loads.geocode_requests: loads_sql.GEOCODE_REQUESTS,
    loads.forecast_requests: loads_sql.FORECAST_REQUESTS,
    loads.missing_weather_requests: loads_sql.MISSING_WEATHER_REQUESTS,
    loads.quarantine_payloads: loads_sql.UNREADABLE_PAYLOADS,
    loads.validate_station_entries: loads_sql.REJECTED_ENTRIES,
    loads.validate_weather_hours: loads_sql.REJECTED_HOURS,
    loads.migrate_stored_tables: loads_sql.MANIFEST,
    availability.build_availability: availability_sql.LAST_HOUR_AVAILABILITY,
    availability.backfill_availability: availability_sql.BACKFILLED_AVAILABILITY,
    availability.catch_up_availability: availability_sql.PENDING_INTERVALS,
    availability.refresh_weather: availability_sql.REFRESHED_AVAILABILITY,
    availability.refresh_weather_day_of_month: availability_sql.DAY_OF_MONTH_REFRESHES,
    availability.fill_missing_weather: availability_sql.BACKFILLED_WEATHER,
    availability.fill_missing_places: availability_sql.BACKFILLED_LOCATIONS,
    availability.restate_places: availability_sql.RESTATED_LOCATIONS,
    availability.expire_old_readings: availability_sql.RETENTION_COUNTS,
    streams.stream_docks: streams_sql.POLLED_READINGS,
    streams.stream_upsert_stations: streams_sql.CURRENT_STATIONS,
    streams.stream_upsert_weather: streams_sql.CURRENT_WEATHER,
    streams.stream_new_stations: streams_sql.NEW_STATION_REQUESTS,
    streams.stream_refresh_weather: streams_sql.WEATHER_CORRECTIONS,
    streams.stream_availability: streams_sql.AVAILABILITY_FROM_READINGS,
    streams.stream_feed_to_availability: streams_sql.AVAILABILITY_FROM_POLLS,
    streams.stream_enrich_readings: streams_sql.ENRICHED_READINGS,
    streams.stream_rollup: streams_sql.CLOSED_INTERVALS,
    streams.stream_silent_stations: streams_sql.CLOSED_SESSIONS,
    streams.stream_shortage_alerts: streams_sql.SHORTAGE_ALERTS,
    streams.stream_zip_shortage: streams_sql.ZIP_SHORTAGE,
    quality.rollup_reading_accounting: quality_sql.READING_OUTCOMES,
    quality.feed_health: quality_sql.FEED_HEALTH,
    quality.feed_schema_drift: quality_sql.FEED_FIELDS,
    quality.flatten_address_components: quality_sql.ADDRESS_COMPONENTS,
    quality.station_location_audit: quality_sql.LOCATION_AUDIT,
    quality.zip_weather_coverage: quality_sql.ZIP_COVERAGE,
    quality.availability_drift_audit: quality_sql.AVAILABILITY_DRIFT,
    quality.late_readings: quality_sql.LATENESS,
    quality.reading_coverage: quality_sql.READING_COVERAGE,
    quality.stale_contact_report: quality_sql.STALE_CONTACTS,
    quality.heavy_reporting_stations: quality_sql.HEAVY_HITTER_STATIONS,
    operations.current_station_board: operations_sql.STATION_BOARD,
    operations.station_history: operations_sql.STATION_VERSIONS,
    operations.feed_membership_changes: operations_sql.MEMBERSHIP_CHANGES,
    operations.compact_readings: operations_sql.COMPACTED_READINGS,
    operations.service_outages: operations_sql.OUTAGES,
    operations.unusable_docks: operations_sql.UNUSABLE_DOCKS,
    operations.station_hourly_flows: operations_sql.HOURLY_FLOWS,
    operations.rebalancing_events: operations_sql.TRUCK_VISITS,
    operations.approx_bike_quantiles: operations_sql.BIKE_QUANTILES,
    operations.shortage_spells: operations_sql.SHORTAGE_PERIODS,
    operations.station_daily_service: operations_sql.DAILY_SERVICE,
    operations.hood_hourly_profile: operations_sql.HOOD_PROFILES,
    operations.place_supply_totals: operations_sql.LOCATION_TOTALS,
    operations.emptiest_stations: operations_sql.EMPTIEST_STATIONS,
    operations.availability_anomalies: operations_sql.ANOMALIES,
    operations.fill_short_gaps: operations_sql.GAP_FILL_INTERVALS,
    weather.daily_weather: weather_sql.DAILY_WEATHER,
    weather.interpolate_weather_gaps: weather_sql.INTERPOLATED_HOURS,
    weather.availability_by_weather: weather_sql.SUPPLY_BY_WEATHER,
    weather.rain_effect_on_turnover: weather_sql.RAIN_EFFECT,
    weather.forecast_accuracy: weather_sql.FORECAST_ACCURACY,
    network.nearest_bike_when_empty: network_sql.NEAREST_BIKES,
    network.neighbour_correlation: network_sql.NEIGHBOUR_CORRELATION,
    network.walkable_station_groups: network_sql.WALKABLE_GROUPS,
    network.borrow_nearby_weather: network_sql.IMPUTED_WEATHER,
    models.station_state_outlook: models_sql.STATE_FORECAST,
    models.correct_forecast_temperature: models_sql.CORRECTED_FORECASTS,
    steps.read_snapshots: steps_sql.POLL_DELIVERIES,
    steps.read_geocodes: steps_sql.GEOCODE_DELIVERIES,
    steps.read_forecasts: steps_sql.WEATHER_DELIVERIES,
    steps.scan_table: steps_sql.ROLLUP_INPUT,
    steps.decode_payload: steps_sql.POLL_ERRORS,
    steps.conform: steps_sql.IMPORT_VALIDATION_COUNTS,
    steps.explode_stations: steps_sql.ALL_ENTRIES,
    steps.project_stations: steps_sql.LISTED_STATIONS,
    steps.project_docks: steps_sql.READINGS_WITHOUT_IDS,
    steps.max_snapshot_id: steps_sql.MAX_ARCHIVE_ID,
    steps.assign_ids: steps_sql.POLL_SEQUENCE_IDS,
    steps.append_docks: steps_sql.READINGS_AFTER_APPEND,
    steps.stamp_audit: steps_sql.STATION_AUDIT_TIMESTAMPS,
    steps.flatten_components: steps_sql.COMPONENT_SEQUENCE,
    steps.has_type: steps_sql.TAGS_FOUND,
    steps.first_component_by_type: steps_sql.FIRST_COMPONENT_NAMES,
    steps.second_neighborhood: steps_sql.SECOND_NEIGHBOURHOODS,
    steps.place_fallback: steps_sql.HOODS_AND_BOROUGHS,
    steps.anti_join_located: steps_sql.UNLOCATED_STATIONS,
    steps.count_locations: steps_sql.LOCATION_COUNTS,
    steps.filter_by_key: steps_sql.LOCATIONS_WITHOUT_ZIP,
    steps.request_key: steps_sql.POSITION_KEYS,
    steps.append_locations: steps_sql.LOCATIONS_AFTER_APPEND,
    steps.distinct_zips: steps_sql.ZIPS_IN_USE,
    steps.sample_station_per_zip: steps_sql.MIN_STATION_ID_BY_ZIP,
    steps.join_sample_coordinates: loads_sql.SAMPLE_STATIONS,
    steps.epoch_days_ago: steps_sql.DAY_BEFORE_FETCH,
    steps.explode_weather_hours: steps_sql.VALID_HOURS,
    steps.epoch_to_local: steps_sql.LOCAL_HOURS,
    steps.weather_status: steps_sql.WEATHER_HOUR_STATUSES,
    steps.format_timestamp: steps_sql.FORMATTED_CONTACT_TIMES,
    steps.upsert_weather: steps_sql.WEATHER_UPSERTS,
    steps.filter_keyed: steps_sql.READINGS_WITH_STATION_ID,
    steps.filter_hour_slice: steps_sql.LAST_HOUR_READINGS,
    steps.time_bucket: steps_sql.READING_INTERVALS,
    steps.hour_floor: steps_sql.READING_HOURS,
    steps.subtract_hours: steps_sql.READING_HOUR_ENDS,
    steps.latest_per_key: steps_sql.LATEST_READINGS,
    steps.rollup_intervals: steps_sql.STATUS_GROUPS,
    steps.join_stations: steps_sql.GROUPS_WITH_STATION,
    steps.join_locations: steps_sql.GROUPS_WITH_LOCATION,
    steps.join_weather_hour: steps_sql.GROUPS_WITH_WEATHER,
    steps.project_availability: streams_sql.AVAILABILITY_FROM_READINGS,
    steps.upsert_availability: steps_sql.AVAILABILITY_UPSERTS,
    steps.date_parts: steps_sql.WEATHER_DATE_PARTS,
    steps.filter_stale_forecasts: steps_sql.STALE_FORECASTS,
    steps.join_weather_refresh: steps_sql.CANDIDATE_WEATHER,
    steps.filter_weather_changed: steps_sql.CHANGED_WEATHER,
    steps.update_from_weather: steps_sql.PENDING_REFRESHES,
}


@pytest.fixture(scope="module")
def exports(data_dir, tmp_path_factory):
    return {
        "sample": str(data_dir / "sf0.001"),
        "odd": odd_export.build_export(tmp_path_factory.mktemp("odd")),
    }


@pytest.fixture(scope="module")
def results(spark, exports, request):
    """Yield a future per selected test case. Planning time dominates small queries, so several run concurrently."""

    def run_query(query, export):
        return query(spark, exports[export]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["query"], case["export"]): pool.submit(run_query, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("export", ["sample", "odd"])
@pytest.mark.parametrize("query", SQL_DEFINITIONS)
def test_query_matches_reference_sql(results, exports, query, export):
    expected = run_sql(exports[export], SQL_DEFINITIONS[query])
    assert (
        expected.num_rows or export == "sample"
    ), "the awkward rows should exercise every query"
    assert_same_table(results[query, export].result(), expected)
