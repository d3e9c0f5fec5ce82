"""Tests for the availability rollup and correction jobs."""

from datetime import timedelta
from decimal import Decimal

import pytest

from tests.support import (
    DEFAULT_CREATED_AT,
    time_at,
    create_df,
    make_interval,
    make_location,
    list_parquet_files,
    make_reading,
    collect_sorted,
    station,
    append_rows,
    make_weather_row,
)
from velotide.jobs import corrections, rollups
from velotide.jobs.quarantine import REJECTED_AVAILABILITY
from velotide.schemas import AVAILABILITY, DOCKS, STATION_LOCATIONS, STATIONS, WEATHER
from velotide.sources.spans import DATES_PER_WRITE
from velotide.sources.warehouse import Table

NOW, LATER = time_at("11:30"), time_at("11:45")


@pytest.fixture
def morning(warehouse):
    append_rows(
        warehouse, STATIONS, [station(1), station(2), station(5), station(6, name=None)]
    )
    append_rows(
        warehouse,
        STATION_LOCATIONS,
        [
            make_location(1, 1, "10001"),
            make_location(2, 1, "10002"),
            make_location(3, 2, "10002"),
        ],
    )
    append_rows(
        warehouse,
        WEATHER,
        [
            make_weather_row("10001", time_at("10:00"), temperature=60),
            make_weather_row("10002", time_at("09:00")),
        ],
    )
    readings = [
        make_reading(1, 1, time_at("10:00:00"), 2, 28),
        make_reading(2, 1, time_at("10:05:00"), 7, 20),
        make_reading(3, 1, time_at("10:14:59"), 9, 21),
        make_reading(4, 1, time_at("10:15:00"), 4, 26),
        make_reading(5, 1, time_at("10:20:00"), 6, 24, "Not In Service"),
        make_reading(6, 2, time_at("10:31:00"), None, 10),
        make_reading(7, 5, time_at("10:46:00"), 3, 12),
        make_reading(8, 99, time_at("10:50:00"), 1, 1),
        make_reading(9, 1, time_at("11:00:00"), 8, 22),
        make_reading(10, 6, time_at("10:50:00")),
    ]
    append_rows(warehouse, DOCKS, readings)


def read_availability_summary(warehouse):
    columns = (
        *AVAILABILITY.key,
        "station_status",
        "available_bikes",
        "available_docks",
        "zip",
        "temperature",
    )
    return collect_sorted(warehouse.read(AVAILABILITY), *columns)


@pytest.mark.parametrize(
    ("include_start", "first_counts"), [(False, (7, 21)), (True, (2, 28))]
)
def test_hourly_rollup_aggregates_readings(
    morning, warehouse, include_start, first_counts
):
    rollups.build_availability(warehouse, NOW, 1, include_start)
    assert read_availability_summary(warehouse) == [
        (1, time_at("10:00"), "In Service", *first_counts, "10001", 60),
        (1, time_at("10:15"), "Not In Service", 6, 24, "10001", 60),
        (2, time_at("10:30"), "In Service", None, 10, "10002", None),
        (5, time_at("10:45"), "In Service", 3, 12, None, None),
    ]
    assert collect_sorted(
        warehouse.read(REJECTED_AVAILABILITY), "station_id", "reason"
    ) == [(6, "nameless_station")]


ROLLUP_JOBS = [
    rollups.build_availability,
    rollups.backfill_availability,
    rollups.catch_up_availability,
]


@pytest.mark.parametrize("job", ROLLUP_JOBS[:2])
def test_scans_readings_once_for_table_and_quarantine_writes(
    morning, warehouse, monkeypatch, capsys, job
):
    original_write = Table._write

    def explain_and_write(table, df, *args):
        df.explain()
        original_write(table, df, *args)

    monkeypatch.setattr(Table, "_write", explain_and_write)
    job(warehouse, NOW)
    scans = [
        line for line in capsys.readouterr().out.splitlines() if "FileScan" in line
    ]
    assert (
        sum("available_bikes" in scan and "time_interval" not in scan for scan in scans)
        == 1
    )
    assert collect_sorted(warehouse.read(REJECTED_AVAILABILITY), "station_id") == [(6,)]


@pytest.mark.parametrize("job", ROLLUP_JOBS)
def test_quarantines_station_with_null_name_and_preserves_existing_rows(
    spark, warehouse, job
):
    append_rows(warehouse, STATIONS, [station(1)])
    append_rows(
        warehouse,
        DOCKS,
        [
            make_reading(1, 1, time_at("10:05"), 7, 20),
            make_reading(2, 1, time_at("10:20"), 5, 22),
        ],
    )
    job(warehouse, NOW)
    rows_before = collect_sorted(warehouse.read(AVAILABILITY))

    warehouse.table(STATIONS).replace(
        create_df(spark, STATIONS, [station(1, name=None)])
    )
    warehouse.table(DOCKS).append(
        create_df(spark, DOCKS, [make_reading(3, 1, time_at("10:25"), 1, 26)])
    )
    written_df = job(warehouse, LATER)
    assert written_df is None or written_df.isEmpty()
    assert collect_sorted(warehouse.read(AVAILABILITY)) == rows_before
    assert collect_sorted(
        warehouse.read(REJECTED_AVAILABILITY), "time_interval", "content"
    ) == [
        (
            time_at("10:00"),
            '{"station_status":"In Service","available_bikes":7,"available_docks":20}',
        ),
        (
            time_at("10:15"),
            '{"station_status":"In Service","available_bikes":1,"available_docks":26}',
        ),
    ]


def test_rerun_is_noop_and_moved_station_keeps_original_name(spark, morning, warehouse):
    rollups.build_availability(warehouse, NOW)
    files_before = list_parquet_files(warehouse.root)
    rollups.build_availability(warehouse, LATER)
    assert list_parquet_files(warehouse.root) == files_before

    warehouse.table(STATIONS).replace(
        create_df(
            spark, STATIONS, [station(2, name="Renamed", latitude=41), station(5)]
        )
    )
    rollups.build_availability(warehouse, LATER)
    availability_df = warehouse.read(AVAILABILITY).filter("station_id > 1")
    assert collect_sorted(
        availability_df, "station_name", "latitude", "created_at", "updated_at"
    ) == [
        ("Station 2", 41, NOW, LATER),
        ("Station 5", Decimal("40.7"), NOW, NOW),
    ]


@pytest.mark.parametrize("hours_back", [-1, 1.5, "1", True])
def test_hours_back_is_validated(warehouse, hours_back):
    with pytest.raises(ValueError, match="hours_back"):
        rollups.build_availability(warehouse, NOW, hours_back)


def test_hourly_runs_match_backfill(morning, warehouse):
    for hours_back in (1, 0):
        rollups.build_availability(warehouse, NOW, hours_back, include_start=True)
    files_before = list_parquet_files(warehouse.root)
    rollups.backfill_availability(warehouse, LATER)
    assert list_parquet_files(warehouse.root) == files_before
    assert len(read_availability_summary(warehouse)) == 5


def test_backfill_range_includes_start_and_excludes_end(morning, warehouse):
    rollups.backfill_availability(warehouse, NOW, time_at("10:15"), time_at("11:00"))
    assert [(row[1], row[-1]) for row in read_availability_summary(warehouse)] == [
        (time_at("10:15"), 60),
        (time_at("10:30"), None),
        (time_at("10:45"), None),
    ]
    with pytest.raises(ValueError, match="15-minute"):
        rollups.backfill_availability(warehouse, NOW, time_at("10:10"))


def test_multi_batch_backfill_covers_every_date(warehouse):
    times = [time_at("23:45", day) for day in range(DATES_PER_WRITE + 2)]
    append_rows(warehouse, STATIONS, [station(1)])
    append_rows(
        warehouse,
        DOCKS,
        [
            make_reading(id, 1, time + timedelta(minutes=14))
            for id, time in enumerate(times)
        ],
    )
    rollups.backfill_availability(warehouse, NOW)
    assert [row[1] for row in read_availability_summary(warehouse)] == times


def test_catch_up_upserts_missing_and_incomplete_intervals(morning, warehouse):
    incomplete_row = make_interval(
        1, time_at("10:00"), station_name="First name", updated_at=time_at("10:14:59")
    )
    append_rows(
        warehouse,
        AVAILABILITY,
        [
            incomplete_row,
            make_interval(1, time_at("10:15"), updated_at=time_at("10:30")),
        ],
    )
    upserted_df = rollups.catch_up_availability(warehouse, NOW)
    assert rollups.catch_up_availability(warehouse, LATER).isEmpty()
    assert collect_sorted(upserted_df, "station_id", "action") == [
        (1, "replace"),
        (2, "insert"),
        (5, "insert"),
    ]
    availability_df = warehouse.read(AVAILABILITY).filter("station_id = 1")
    assert collect_sorted(
        availability_df, "station_name", "available_bikes", "created_at", "updated_at"
    ) == [
        ("First name", 2, DEFAULT_CREATED_AT, NOW),
        ("Station 1", 5, DEFAULT_CREATED_AT, time_at("10:30")),
    ]


@pytest.fixture
def forecasts(warehouse):
    """Seed each station n with an availability row (postal code 'n', 60 degrees) and its case's weather row."""
    past = time_at("10:15")
    cases = {
        1: (past, "predicted", {"status": "observed"}),
        2: (past, "predicted", {"status": "predicted", "temperature": 61}),
        3: (past, "predicted", {"status": "predicted", "humidity": 1}),
        4: (past, "observed", {"temperature": 61}),
        5: (NOW, "predicted", {}),
        6: (past, None, {}),
        7: (past, "predicted", {"timestamp": time_at("10:00", days=-30)}),
        8: (time_at("10:15", days=-1), "observed", {}),
    }
    availability_rows, weather_rows = [], []
    for id, (time, status, overrides) in cases.items():
        availability_rows.append(
            make_interval(id, time, zip=str(id), temperature=60, weather_status=status)
        )
        weather_rows.append(
            make_weather_row(str(id), time.replace(minute=0), temperature=60)
            | overrides
        )
    append_rows(warehouse, AVAILABILITY, availability_rows)
    append_rows(warehouse, WEATHER, weather_rows)


def get_corrected_ids(warehouse):
    rows = collect_sorted(warehouse.read(AVAILABILITY), "station_id", "updated_at")
    assert len(rows) == 8
    return [id for id, updated_at in rows if updated_at == NOW]


@pytest.mark.parametrize(
    ("match", "expected"), [("calendar_hour", [1, 2]), ("day_of_month", [1, 2, 7])]
)
def test_refresh_updates_only_stale_forecasts_and_their_partitions(
    forecasts, warehouse, match, expected
):
    files_before = list_parquet_files(warehouse.root)
    assert corrections.refresh_weather(warehouse, NOW, match) == {NOW.date()}
    assert get_corrected_ids(warehouse) == expected
    assert {
        str(path.parent) for path in files_before - list_parquet_files(warehouse.root)
    } == {"availability/dt=2019-05-07"}
    assert corrections.refresh_weather(warehouse, NOW, match) == set()


def test_fill_missing_weather_is_idempotent(forecasts, warehouse):
    assert (
        corrections.fill_missing_weather(warehouse, NOW, since=time_at("00:00", days=1))
        == set()
    )
    corrections.fill_missing_weather(warehouse, NOW)
    assert corrections.fill_missing_weather(warehouse, LATER) == set()
    assert get_corrected_ids(warehouse) == [6]


def test_fill_missing_places_preserves_existing_weather_when_unmatched(warehouse):
    time = time_at("10:00")
    append_rows(
        warehouse,
        AVAILABILITY,
        [
            make_interval(id, time, temperature=5, hood="" if id == 3 else None)
            for id in (1, 2, 3)
        ],
    )
    append_rows(
        warehouse,
        STATION_LOCATIONS,
        [make_location(id, id, str(id)) for id in (1, 2, 3)],
    )
    append_rows(warehouse, WEATHER, [make_weather_row("1", time, temperature=60)])
    corrections.fill_missing_places(warehouse, NOW)
    assert corrections.fill_missing_places(warehouse, LATER) == set()
    assert collect_sorted(
        warehouse.read(AVAILABILITY), "station_id", "zip", "temperature"
    ) == [(1, "1", 60), (2, "2", 5), (3, None, 5)]
