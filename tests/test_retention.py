from pathlib import Path

import pytest

from tests.support import (
    DEFAULT_CREATED_AT,
    time_at,
    entry,
    make_interval,
    list_parquet_files,
    make_poll,
    make_reading,
    collect_sorted,
    station,
    crash_at_each_rename,
    append_rows,
)
from velotide.jobs.loads import repair_docks
from velotide.jobs.retention import expire_old_readings
from velotide.jobs.rollups import backfill_availability, build_availability
from velotide.jobs.upkeep import merge_small_files
from velotide.schemas import AVAILABILITY, DOCKS, STATIONS, STATIONS_RAW

NOW = time_at("12:00", days=5)


def make_archived_poll(poll_id, created_at, *station_ids):
    return {
        "id": poll_id,
        "created_at": created_at,
        "data": make_poll(0, created_at, *map(entry, station_ids))["body"],
    }


@pytest.fixture
def aged(warehouse):
    """Seed rows around the retention cutoffs (readings: day 2, polls: 10:00 on day 5). Station 2 has no name; 3 is unknown."""
    append_rows(warehouse, STATIONS, [station(1), station(2, name=None)])
    append_rows(
        warehouse,
        DOCKS,
        [
            make_reading(1, 1, time_at("10:00"), bikes=3),
            make_reading(2, 1, time_at("10:14:59"), bikes=1),
            make_reading(3, 1, time_at("10:00", 1), bikes=2),
            make_reading(4, 1, time_at("10:15", 1)),
            make_reading(5, 2, time_at("10:00", 1)),
            make_reading(6, 2, time_at("10:15", 1)),
            make_reading(7, 3, time_at("23:59:59", 1)),
            make_reading(8, 1, time_at("00:00", 2)),
            make_reading(9, 1, time_at("09:00", 5)),
        ],
    )
    append_rows(
        warehouse,
        AVAILABILITY,
        [
            make_interval(
                1, time_at("10:00", 1), bikes=9, updated_at=time_at("10:15", 1)
            ),
            make_interval(
                1,
                time_at("10:15", 1),
                latitude=40.7,
                longitude=-74.0,
                updated_at=time_at("10:29:59", 1),
            ),
            make_interval(2, time_at("10:00", 1), updated_at=time_at("11:00", 1)),
        ],
    )
    append_rows(
        warehouse,
        STATIONS_RAW,
        [
            make_archived_poll(1, time_at("10:00"), 1, -1),
            make_archived_poll(2, time_at("08:00", 5)) | {"data": "null"},
            make_archived_poll(3, time_at("09:00", 5), 1, 2),
            make_archived_poll(4, time_at("09:00", 5), 2),
            make_archived_poll(5, time_at("10:00", 5), 1),
        ],
    )


def summarise_report(report_df):
    return [
        (table_name, (dt - time_at("00:00").date()).days, *counts)
        for table_name, dt, *counts in collect_sorted(report_df)
    ]


def assert_expired(warehouse):
    assert collect_sorted(warehouse.read(DOCKS), "id") == [(6,), (7,), (8,), (9,)]
    assert collect_sorted(warehouse.read(STATIONS_RAW), "id") == [(3,), (4,), (5,)]
    assert collect_sorted(
        warehouse.read(AVAILABILITY),
        *AVAILABILITY.key,
        "available_bikes",
        "created_at",
        "updated_at"
    ) == [
        (1, time_at("10:00"), 1, NOW, NOW),
        (1, time_at("10:00", 1), 9, DEFAULT_CREATED_AT, time_at("10:15", 1)),
        (1, time_at("10:15", 1), 5, DEFAULT_CREATED_AT, NOW),
        (2, time_at("10:00", 1), 5, DEFAULT_CREATED_AT, time_at("11:00", 1)),
    ]
    assert time_at("00:00").date() not in warehouse.dates(DOCKS) | warehouse.dates(
        STATIONS_RAW
    )


def test_dry_run_matches_actual_run_and_rerun_is_idempotent(aged, warehouse):
    expected = [
        ("availability", 0, 0, 1, 0, 0, 1),
        ("availability", 1, 3, 0, 0, 0, 3),
        ("docks", 0, 2, 0, 2, 0, 0),
        ("docks", 1, 5, 0, 3, 2, 2),
        ("docks", 2, 1, 0, 0, 0, 1),
        ("docks", 5, 1, 0, 0, 0, 1),
        ("stations_raw", 0, 1, 0, 1, 0, 0),
        ("stations_raw", 5, 4, 0, 1, 2, 3),
    ]
    files_before = list_parquet_files(warehouse.root)
    assert (
        summarise_report(expire_old_readings(warehouse, NOW, report_only=True))
        == expected
    )
    assert list_parquet_files(warehouse.root) == files_before

    assert summarise_report(expire_old_readings(warehouse, NOW)) == expected
    assert_expired(warehouse)
    files_after = list_parquet_files(warehouse.root)
    assert {str(path.parent) for path in files_before & files_after} == {
        "docks/dt=2019-05-09",
        "docks/dt=2019-05-12",
        "stations",
    }
    assert warehouse.table(DOCKS).highest_id() == 9

    assert (
        expire_old_readings(warehouse, NOW)
        .filter("rows_before <> rows_after")
        .isEmpty()
    )
    assert list_parquet_files(warehouse.root) == files_after


def test_crash_at_any_point_never_loses_readings_before_rollup(aged, warehouse):
    for _ in crash_at_each_rename(lambda: expire_old_readings(warehouse, NOW)):
        assert time_at("00:00").date() in warehouse.dates(DOCKS) | warehouse.dates(
            AVAILABILITY
        )
    assert_expired(warehouse)


def test_retained_rows_expire_after_station_is_added_and_readings_are_repaired(
    aged, warehouse
):
    append_rows(warehouse, STATIONS, [station(3)])
    repair_docks(warehouse)
    report_df = expire_old_readings(warehouse, NOW, since=time_at("18:00", 1))
    assert min(day for _, day, *_ in summarise_report(report_df)) == 1
    assert collect_sorted(warehouse.read(DOCKS), "id") == [
        (1,),
        (2,),
        (6,),
        (8,),
        (9,),
        (10,),
        (11,),
    ]
    assert collect_sorted(warehouse.read(STATIONS_RAW), "id") == [(1,), (5,)]


def test_expired_readings_are_purged_from_superseded_files(warehouse):
    append_rows(warehouse, STATIONS, [station(1)])
    for reading_id in (1, 2):
        append_rows(warehouse, DOCKS, [make_reading(reading_id, 1, time_at("10:00"))])
    merge_small_files(warehouse, NOW)
    assert len(list_parquet_files(Path(warehouse.root, "_superseded"))) == 2
    expire_old_readings(warehouse, NOW)
    assert {
        path.parts[0]
        for path in list_parquet_files(warehouse.root)
        if "docks" in path.parts
    } == {"_expired"}


def read_availability_counts(warehouse):
    columns = "time_interval", "station_status", "available_bikes", "available_docks"
    return collect_sorted(warehouse.read(AVAILABILITY), *columns)


@pytest.mark.parametrize(
    "rebuild",
    [
        lambda warehouse: backfill_availability(warehouse, NOW),
        lambda warehouse: build_availability(warehouse, NOW, hours_back=5 * 24 + 2),
        lambda warehouse: expire_old_readings(warehouse, NOW, count_late=True),
    ],
    ids=["backfill", "hourly job", "retention"],
)
def test_late_reading_after_expiry_merges_into_interval_without_overwriting(
    warehouse, rebuild
):
    append_rows(warehouse, STATIONS, [station(1)])
    on_time_readings = [
        make_reading(1, 1, time_at("10:01"), bikes=1, docks=7),
        make_reading(2, 1, time_at("10:20"), bikes=2, docks=6),
        make_reading(3, 1, time_at("10:31"), bikes=None, docks=4, status=None),
    ]
    late_readings = [
        make_reading(4, 1, time_at("10:05"), bikes=9, docks=8),
        make_reading(5, 1, time_at("10:16"), bikes=0, docks=9, status="Not In Service"),
        make_reading(6, 1, time_at("10:35"), bikes=3, docks=None, status=None),
        make_reading(7, 1, time_at("10:46"), bikes=0),
        make_reading(8, 1, time_at("10:47"), bikes=4, status="Planned"),
    ]
    append_rows(warehouse, DOCKS, on_time_readings)
    expire_old_readings(warehouse, NOW)
    append_rows(warehouse, DOCKS, late_readings)
    rebuild(warehouse)
    assert read_availability_counts(warehouse) == [
        (time_at("10:00"), "In Service", 1, 8),
        (time_at("10:15"), "In Service", 2, 6),
        (time_at("10:30"), None, 3, 4),
        (time_at("10:45"), "Planned", 4, 5),
    ]
    files_before = list_parquet_files(warehouse.root)
    rebuild(warehouse)
    assert list_parquet_files(warehouse.root) == files_before


def test_backfill_still_rebuilds_incomplete_intervals_and_unexpired_partitions(
    warehouse,
):
    append_rows(warehouse, STATIONS, [station(1)])
    append_rows(
        warehouse,
        DOCKS,
        [
            make_reading(1, 1, time_at("10:00")),
            make_reading(2, 2, time_at("11:00")),
            make_reading(3, 1, time_at("10:00", 2)),
        ],
    )
    incorrect_values = {"bikes": 0, "docks": 9, "station_status": "Planned"}
    incomplete_row = make_interval(2, time_at("11:00"), **incorrect_values)
    recent_row = make_interval(
        1, time_at("10:00", 2), updated_at=NOW, **incorrect_values
    )
    append_rows(warehouse, AVAILABILITY, [incomplete_row, recent_row])
    expire_old_readings(warehouse, NOW)
    append_rows(warehouse, STATIONS, [station(2)])
    backfill_availability(warehouse, NOW)
    assert read_availability_counts(warehouse) == [
        (time, "In Service", 5, 5)
        for time in (time_at("10:00"), time_at("11:00"), time_at("10:00", 2))
    ]


def test_count_late_merges_late_readings_into_finalised_intervals_before_expiry(
    aged, warehouse
):
    append_rows(warehouse, DOCKS, [make_reading(10, 2, time_at("10:05", 1), bikes=0)])
    expire_old_readings(warehouse, NOW, count_late=True)
    assert collect_sorted(warehouse.read(DOCKS), "id") == [(6,), (7,), (8,), (9,)]
    availability_df = warehouse.read(
        AVAILABILITY, time_at("10:00", 1), time_at("10:15", 1)
    )
    assert collect_sorted(
        availability_df,
        "station_name",
        "available_bikes",
        "latitude",
        "created_at",
        "updated_at",
    ) == [
        ("Station 1", 2, None, DEFAULT_CREATED_AT, NOW),
        ("Station 2", 0, None, DEFAULT_CREATED_AT, NOW),
    ]


def test_readings_are_retained_with_source_poll_so_it_can_expire_later(warehouse):
    append_rows(warehouse, STATIONS, [station(1)])
    append_rows(
        warehouse,
        DOCKS,
        [make_reading(1, 1, time_at("22:00")), make_reading(2, 1, time_at("23:10"))],
    )
    append_rows(warehouse, STATIONS_RAW, [make_archived_poll(1, time_at("23:10"), 1)])
    expire_old_readings(warehouse, time_at("01:05", 1), reading_days=0)
    assert collect_sorted(warehouse.read(DOCKS), "id") == [(2,)]
    expire_old_readings(warehouse, time_at("02:00", 1), reading_days=0)
    assert warehouse.read(STATIONS_RAW).isEmpty() and warehouse.read(DOCKS).isEmpty()


def test_empty_warehouse_expires_nothing_and_negative_retention_is_rejected(warehouse):
    assert expire_old_readings(warehouse, NOW).isEmpty()
    with pytest.raises(ValueError, match="at least 0"):
        expire_old_readings(warehouse, NOW, reading_days=-1)
