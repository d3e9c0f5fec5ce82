"""Tests for the landed file ledger and pending geocode responses. Malformed payloads are synthetic."""

import os
from pathlib import Path

import pytest

from tests.support import (
    SimulatedCrash,
    time_at,
    make_address_component,
    entry,
    to_epoch_seconds,
    forecast,
    make_geocode_response,
    hour,
    list_parquet_files,
    make_poll,
    collect_sorted,
)
from velotide.jobs import loads
from velotide.jobs.intake import FILE_LEDGERS, LOADED_PAYLOADS
from velotide.jobs.quarantine import QUARANTINE_TABLES
from velotide.schemas import (
    DOCKS,
    FORECASTS,
    GEOCODES,
    SNAPSHOTS,
    STATION_LOCATIONS,
    STATIONS,
    WEATHER,
)
from velotide.sources.warehouse import Table

FIRST = time_at("12:00")
SECOND = time_at("13:00")
THIRD = time_at("14:00", days=1)


def read_ledger(warehouse):
    columns = (
        "loaded_at",
        "source",
        "deliveries",
        "repeats",
        "unreadable",
        "accepted",
        "waited",
    )
    return collect_sorted(loads.landed_files(warehouse), *columns)


def corrupt_landed_files(landing):
    """Corrupt every landed file, preserving its size and mtime. A load that read one would quarantine it."""
    for path in Path(landing.root).rglob("*.json"):
        original_stat = path.stat()
        path.write_text("x" * original_stat.st_size)
        os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def test_load_reads_only_new_files_and_handles_duplicate_and_late_payloads(
    landing, warehouse
):
    early_poll = make_poll(
        1, time_at("10:00"), entry(1, stationName="Early"), entry(-1)
    )
    early_forecast = forecast(
        1,
        "10001",
        to_epoch_seconds(time_at("08:00")),
        hour(to_epoch_seconds(time_at("10:00"))),
    )
    landing.drop(
        SNAPSHOTS,
        early_poll,
        make_poll(2, time_at("10:05"), entry(1), entry(2)),
        make_poll(3, time_at("10:10")) | {"body": ""},
    )
    landing.drop(
        FORECASTS,
        early_forecast,
        forecast(
            2,
            "10001",
            to_epoch_seconds(FIRST),
            hour(to_epoch_seconds(time_at("10:00"))),
            hour(None),
        ),
    )
    loads.load_landed_files(landing, warehouse, FIRST)

    corrupt_landed_files(landing)
    late_poll = make_poll(4, time_at("09:00", days=-30), entry(3))
    landing.drop(SNAPSHOTS, early_poll, late_poll, late_poll)
    landing.drop(FORECASTS, early_forecast)
    loads.load_landed_files(landing, warehouse, SECOND)

    corrupt_landed_files(landing)
    files_before = list_parquet_files(warehouse.root)
    loads.load_landed_files(landing, warehouse, THIRD)
    assert list_parquet_files(warehouse.root) == files_before
    assert read_ledger(warehouse) == [
        (FIRST, "snapshot", 3, 0, 1, 3, 0),
        (FIRST, "weather", 2, 0, 0, 2, 0),
        (SECOND, "snapshot", 3, 2, 0, 1, 0),
        (SECOND, "weather", 1, 1, 0, 0, 0),
    ]
    assert collect_sorted(warehouse.table(DOCKS).read(), "id", "poll_id") == [
        (1, 1),
        (2, 2),
        (3, 2),
        (4, 4),
    ]
    assert collect_sorted(warehouse.read(STATIONS), "name") == [
        ("Station 1",),
        ("Station 2",),
        ("Station 3",),
    ]
    assert collect_sorted(warehouse.read(WEATHER), "status") == [("observed",)]
    assert collect_sorted(warehouse.read(QUARANTINE_TABLES[SNAPSHOTS]), "poll_id") == [
        (1,),
        (3,),
    ]


def test_pending_geocode_response_loads_after_source_file_is_removed(
    landing, warehouse, tmp_path
):
    def make_response(response_id, station_id, zip, fetched_at):
        return make_geocode_response(
            response_id,
            station_id,
            [make_address_component(zip, "postal_code")],
            fetched_at=fetched_at,
        )

    landing.drop(SNAPSHOTS, make_poll(1, time_at("10:00"), entry(1)))
    landing.drop(
        GEOCODES,
        make_response(1, 1, "10001", 50),
        make_response(2, 2, "10002", 50),
        make_response(3, 3, "99999", 50),
    )
    loads.load_landed_files(landing, warehouse, FIRST)

    Path(landing.folder(GEOCODES)).rename(tmp_path / "archive")
    landing.drop(SNAPSHOTS, make_poll(2, time_at("10:05"), entry(2), entry(3)))
    landing.drop(
        GEOCODES, make_response(4, 2, "99999", 60), make_response(5, 3, "10003", 40)
    )
    loads.load_landed_files(landing, warehouse, SECOND)
    assert collect_sorted(warehouse.read(STATION_LOCATIONS), "id", "zip") == [
        (1, "10001"),
        (2, "10002"),
        (3, "10003"),
    ]
    assert [row for row in read_ledger(warehouse) if row[1] == "geocode"] == [
        (FIRST, "geocode", 3, 0, 0, 2, 1),
        (SECOND, "geocode", 2, 0, 0, 1, 0),
    ]


@pytest.mark.parametrize(
    "unwritten",
    [LOADED_PAYLOADS, FILE_LEDGERS],
    ids=["before the ids", "before the ledger"],
)
def test_rerun_is_idempotent_after_crash_before_metadata_commit(
    landing, warehouse, monkeypatch, unwritten
):
    original_commit = Table._commit

    def commit_or_crash(table, stage):
        if table.spec in unwritten.values():
            raise SimulatedCrash
        original_commit(table, stage)

    duplicated_poll = make_poll(1, time_at("10:00"), entry(1), entry(2), None)
    landing.drop(SNAPSHOTS, duplicated_poll, duplicated_poll)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Table, "_commit", commit_or_crash)
        loads.ingest_snapshots(landing, warehouse, FIRST)
    loads.ingest_snapshots(landing, warehouse, SECOND)
    assert read_ledger(warehouse) == [(SECOND, "snapshot", 2, 1, 0, 2, 0)]
    assert [
        warehouse.read(spec).count()
        for spec in (DOCKS, QUARANTINE_TABLES[SNAPSHOTS], LOADED_PAYLOADS[SNAPSHOTS])
    ] == [2, 1, 1]


def test_backlog_loads_oldest_first_and_resumes_from_failed_batch(
    landing, warehouse, monkeypatch
):
    original_commit = Table._commit
    original_read_files = landing.read_files
    batches_read = []

    def commit_or_crash(table, stage):
        if table.spec is FILE_LEDGERS[SNAPSHOTS] and not table.is_empty():
            raise SimulatedCrash
        original_commit(table, stage)

    def read_files_spy(feed, paths):
        batches_read.append([Path(path).stem for path in paths])
        return original_read_files(feed, paths)

    polls = [
        make_poll(n, time_at(f"10:0{n}"), entry(1, stationName=f"Name {n}"))
        for n in range(4)
    ]
    for age, payload in enumerate([polls[2], polls[0], polls[3], polls[1], polls[0]]):
        landing.drop(SNAPSHOTS, payload)
        os.utime(
            Path(landing.folder(SNAPSHOTS), f"{age}.json"),
            (0, to_epoch_seconds(FIRST) - age),
        )
    landing.files_per_batch, landing.read_files = 2, read_files_spy
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Table, "_commit", commit_or_crash)
        loads.ingest_snapshots(landing, warehouse, FIRST, keep_newer=True)
    loads.ingest_snapshots(landing, warehouse, SECOND, keep_newer=True)

    assert batches_read == [["4", "3"], ["2", "1"], ["2", "1"], ["0"]]
    new_stats = ("snapshot", 1, 0, 0, 1, 0)
    duplicate_stats = ("snapshot", 1, 1, 0, 0, 0)
    assert read_ledger(warehouse) == [(FIRST, *new_stats)] * 2 + [
        (SECOND, *new_stats)
    ] * 2 + [(SECOND, *duplicate_stats)]
    assert collect_sorted(warehouse.table(DOCKS).read(), "id", "poll_id") == [
        (1, 0),
        (2, 1),
        (3, 3),
        (4, 2),
    ]
    assert collect_sorted(warehouse.read(STATIONS), "name") == [("Name 3",)]


def test_handles_special_filenames_and_blank_or_in_progress_files(landing, warehouse):
    landing.drop(
        FORECASTS,
        forecast(1, "10001", to_epoch_seconds(FIRST), hour(to_epoch_seconds(FIRST))),
    )
    folder = Path(landing.folder(FORECASTS))
    (folder / "day=1").mkdir()
    (folder / "0.json").rename(folder / "day=1" / "a [1] {b,c} 100%20 * é.json")
    (folder / "blank.json").write_text("\n")
    (folder / "_unfinished.json").write_text("{")
    for as_of in (FIRST, SECOND):
        loads.ingest_weather(landing, warehouse, as_of)
    assert read_ledger(warehouse) == [
        (FIRST, "weather", 0, 0, 0, 0, 0),
        (FIRST, "weather", 1, 0, 0, 1, 0),
    ]
