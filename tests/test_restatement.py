import pytest

from tests.support import (
    DEFAULT_CREATED_AT,
    SimulatedCrash,
    time_at,
    make_address_component,
    to_epoch_seconds,
    make_geocode_response,
    make_interval,
    make_location,
    list_parquet_files,
    collect_sorted,
    station,
    append_rows,
    make_weather_row,
)
from velotide.jobs import loads, restatement
from velotide.jobs.restatement import APPLIED_GEOCODES, RESTATED_ROWS, restate_places
from velotide.schemas import (
    AVAILABILITY,
    GEOCODES,
    STATION_LOCATIONS,
    STATIONS,
    WEATHER,
)
from velotide.sources.warehouse import Table

NOW = time_at("12:00", days=5)


def make_place_response(response_id, station_id, fetched_at, zip_code, hood="Alder"):
    components = [
        make_address_component(zip_code, "postal_code"),
        make_address_component(hood, "neighborhood"),
    ]
    return make_geocode_response(
        response_id, station_id, components, fetched_at=to_epoch_seconds(fetched_at)
    )


@pytest.fixture
def located(landing, warehouse):
    """Seed four stations: 1 changes ZIP code, 2 changes neighbourhood, 3 has no eligible geocode, 4 has no location."""
    old_values = {
        "zip": "10001",
        "hood": "Alder",
        "temperature": 50,
        "weather_status": "predicted",
    }
    append_rows(warehouse, STATIONS, [station(4)])
    locations = [
        make_location(location_id, station_id, "10001", hood_1="Alder")
        for location_id, station_id in enumerate([1, 2, 3, 1], 1)
    ]
    append_rows(warehouse, STATION_LOCATIONS, locations)
    append_rows(
        warehouse,
        WEATHER,
        [
            make_weather_row(zip_code, time_at("10:00"), temperature=70)
            for zip_code in ("10001", "07302")
        ],
    )
    rows = [
        make_interval(station_id, time_at("10:45"), **old_values)
        for station_id in (1, 2, 3, 4)
    ] + [make_interval(3, time_at("10:00", 1), **old_values)]
    rows += [
        make_interval(1, time_at("11:00"), borough="North", **old_values),
        make_interval(1, time_at("11:15"), **old_values | {"zip": "07302"}),
    ]
    append_rows(warehouse, AVAILABILITY, rows)
    landing.drop(
        GEOCODES,
        make_place_response(1, 1, time_at("08:00"), "99999"),
        *[make_place_response(2, 1, time_at("08:00"), "07302")] * 2,
        make_place_response(3, 1, time_at("09:00"), "07302-1234"),
        make_place_response(4, 1, time_at("09:00"), None),
        make_place_response(5, 2, time_at("08:00"), "10001", hood="alder"),
        make_place_response(6, 3, DEFAULT_CREATED_AT, "07302"),
        make_place_response(7, 4, time_at("08:00"), "07302"),
    )


def assert_restated(warehouse):
    assert collect_sorted(
        warehouse.read(STATION_LOCATIONS), "id", "zip", "hood_1", "created_at"
    ) == [
        (1, "07302", "Alder", DEFAULT_CREATED_AT),
        (2, "10001", "alder", DEFAULT_CREATED_AT),
        (3, "10001", "Alder", DEFAULT_CREATED_AT),
        (4, "10001", "Alder", DEFAULT_CREATED_AT),
    ]
    columns = (
        *AVAILABILITY.key,
        "zip",
        "borough",
        "hood",
        "temperature",
        "weather_status",
        "updated_at",
    )
    assert collect_sorted(warehouse.read(AVAILABILITY), *columns) == [
        (1, time_at("10:45"), "07302", None, "Alder", 70, "observed", NOW),
        (1, time_at("11:00"), "07302", None, "Alder", None, None, NOW),
        (
            1,
            time_at("11:15"),
            "07302",
            None,
            "Alder",
            50,
            "predicted",
            DEFAULT_CREATED_AT,
        ),
        (2, time_at("10:45"), "10001", None, "alder", 50, "predicted", NOW),
        (
            3,
            time_at("10:45"),
            "10001",
            None,
            "Alder",
            50,
            "predicted",
            DEFAULT_CREATED_AT,
        ),
        (
            3,
            time_at("10:00", 1),
            "10001",
            None,
            "Alder",
            50,
            "predicted",
            DEFAULT_CREATED_AT,
        ),
        (
            4,
            time_at("10:45"),
            "10001",
            None,
            "Alder",
            50,
            "predicted",
            DEFAULT_CREATED_AT,
        ),
    ]
    assert collect_sorted(
        warehouse.read(RESTATED_ROWS), "response_id", "old_zip", "old_borough"
    ) == [(2, "10001", None), (2, "10001", "North"), (5, "10001", None)]


def test_newer_geocodes_restate_locations_and_history_idempotently(
    located, landing, warehouse, monkeypatch
):
    availability_path = warehouse.table(AVAILABILITY).path
    files_before = list_parquet_files(availability_path)
    assert restate_places(landing, warehouse, NOW) == {time_at("10:00").date()}
    assert_restated(warehouse)
    assert {
        path.parent.name
        for path in files_before & list_parquet_files(availability_path)
    } == {"dt=2019-05-08"}

    files_after = list_parquet_files(warehouse.root)
    monkeypatch.delattr(restatement, "misplaced_rows")
    assert restate_places(landing, warehouse, time_at("13:00", days=5)) == set()
    assert list_parquet_files(warehouse.root) == files_after

    loads.resolve_locations(landing, warehouse)
    assert collect_sorted(
        warehouse.read(STATION_LOCATIONS).filter("id > 4"), "id", "station_id", "zip"
    ) == [(5, 4, "07302")]


def test_restatement_recovers_from_crash_before_each_commit(
    located, landing, warehouse, monkeypatch
):
    original_commit = Table._commit
    crash_points = [STATION_LOCATIONS, RESTATED_ROWS, AVAILABILITY, APPLIED_GEOCODES]

    def commit_or_crash(table, stage):
        if crash_points and table.spec is crash_points[0]:
            raise SimulatedCrash(crash_points.pop(0).name)
        original_commit(table, stage)

    monkeypatch.setattr(Table, "_commit", commit_or_crash)
    while crash_points:
        with pytest.raises(SimulatedCrash):
            restate_places(landing, warehouse, NOW)
    restate_places(landing, warehouse, NOW)
    assert_restated(warehouse)


def test_newer_geocode_can_revert_restated_location(located, landing, warehouse):
    restate_places(landing, warehouse, NOW)
    landing.drop(
        GEOCODES,
        make_place_response(8, 1, time_at("07:00"), "88888"),
        make_place_response(9, 1, time_at("08:30"), "10001"),
    )
    restate_places(landing, warehouse, NOW)
    assert collect_sorted(
        warehouse.read(AVAILABILITY).filter("station_id = 1"), "zip", "temperature"
    ) == [("10001", None), ("10001", None), ("10001", 70)]
