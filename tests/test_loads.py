"""Tests for the load jobs and the update cycle. Malformed payloads are synthetic."""

import json
from decimal import Decimal

import pytest

from tests.support import (
    DEFAULT_CREATED_AT,
    time_at,
    make_address_component,
    entry,
    to_epoch_seconds,
    forecast,
    make_geocode_response,
    hour,
    make_location,
    list_parquet_files,
    make_poll,
    make_reading,
    collect_sorted,
    run_sql,
    station,
    append_rows,
    make_weather_row,
    write_export,
)
from velotide import Landing, Warehouse
from velotide.jobs import cycle, loads, requests
from velotide.jobs.quarantine import QUARANTINE_TABLES
from velotide.queries import loads as load_queries
from velotide.queries import models, quality, steps
from velotide.schemas import (
    DOCKS,
    FORECASTS,
    GEOCODES,
    SNAPSHOTS,
    STATION_LOCATIONS,
    STATIONS,
    STATIONS_RAW,
    WEATHER,
)

NOW, LATER = time_at("12:00"), time_at("13:00")


def fail(*_):
    raise RuntimeError("stopped")


@pytest.fixture
def polls(landing, warehouse):
    append_rows(warehouse, DOCKS, [make_reading(40, 1, time_at("09:00"))])
    append_rows(
        warehouse,
        STATIONS,
        [
            station(id, status="In Service", city="Old" if id == 2 else None)
            for id in (1, 2, 9)
        ],
    )
    newer_poll = make_poll(
        5,
        time_at("10:05"),
        entry(2),
        entry(-1),
        entry(3, stationName="First"),
        entry(3, stationName="Last"),
    )
    landing.drop(
        SNAPSHOTS,
        newer_poll,
        make_poll(7, time_at("10:00"), entry(1), entry(2, stationName="Older")),
        newer_poll,
    )
    landing.drop(
        SNAPSHOTS,
        {**make_poll(8, time_at("10:10")), "body": "<html>"},
        {**make_poll(9, time_at("10:15")), "body": " null"},
    )


def assert_polls_loaded(warehouse):
    assert collect_sorted(warehouse.read(DOCKS), "id", "station_id") == [
        (40, 1),
        (41, 1),
        (42, 2),
        (43, 2),
        (44, 3),
        (45, 3),
    ]
    assert collect_sorted(warehouse.table(STATIONS_RAW).read(), "id", "poll_id") == [
        (1, 7),
        (2, 5),
        (3, 9),
    ]
    assert collect_sorted(
        warehouse.read(STATIONS), "id", "name", "city", "created_at", "updated_at"
    ) == [
        (1, "Station 1", None, DEFAULT_CREATED_AT, DEFAULT_CREATED_AT),
        (2, "Station 2", None, DEFAULT_CREATED_AT, NOW),
        (3, "Last", None, NOW, NOW),
        (9, "Station 9", None, DEFAULT_CREATED_AT, DEFAULT_CREATED_AT),
    ]
    quarantined_df = warehouse.read(QUARANTINE_TABLES[SNAPSHOTS])
    assert collect_sorted(quarantined_df, "poll_id", "pos", "reason") == [
        (5, 1, "negative_id"),
        (8, None, "not_json"),
        (9, None, "no_list"),
    ]
    assert quarantined_df.filter("poll_id = 8").first().content == "<html>"


def test_polls_load_three_tables_and_duplicate_only_updates_ledger(
    spark, polls, landing, warehouse, tmp_path
):
    loads.ingest_snapshots(landing, warehouse, NOW)
    assert_polls_loaded(warehouse)

    files_before = list_parquet_files(warehouse.root)
    replay_landing = Landing(spark, tmp_path / "again")
    replay_landing.deliver(SNAPSHOTS, landing.read(SNAPSHOTS).filter("poll_id = 7"))
    loads.ingest_snapshots(replay_landing, warehouse, LATER)
    assert [
        path.parts[0] for path in list_parquet_files(warehouse.root) ^ files_before
    ] == ["landed_files"]
    assert collect_sorted(
        loads.landed_files(warehouse), "loaded_at", "repeats", "accepted"
    )[-1] == (LATER, 1, 0)


@pytest.mark.parametrize("step", ["append_docks", "upsert_stations"])
def test_rerun_completes_failed_poll_load(polls, landing, warehouse, monkeypatch, step):
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(loads, step, fail)
        loads.ingest_snapshots(landing, warehouse, NOW)
    loads.ingest_snapshots(landing, warehouse, NOW)
    assert_polls_loaded(warehouse)


def test_quarantines_corrupt_records_and_uses_warehouse_timezone(
    spark, landing, tmp_path
):
    warehouse = Warehouse(spark, tmp_path / "paris", zone="Europe/Paris")
    landing.drop(
        SNAPSHOTS,
        '{"poll_id": 1, "fetch',
        make_poll(2, time_at("10:00"), entry(1)),
        '{"body": "{}"}',
    )
    loads.ingest_snapshots(landing, warehouse, NOW)
    assert collect_sorted(warehouse.read(DOCKS), "id", "created_at") == [
        (1, time_at("16:00"))
    ]
    assert collect_sorted(warehouse.read(QUARANTINE_TABLES[SNAPSHOTS]), "content") == [
        ('damaged line: {"body":"{}"}',),
        ('damaged line: {"poll_id": 1, "fetch',),
    ]


def test_missing_landing_directory_raises(landing, warehouse):
    with pytest.raises(FileNotFoundError):
        loads.ingest_snapshots(landing, warehouse, NOW)


def test_archive_preserves_json_value_of_each_poll(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    source_polls = run_sql(
        folder,
        "SELECT DISTINCT * FROM station_snapshots WHERE json_valid(body) ORDER BY fetched_at, poll_id",
    )
    max_id = run_sql(folder, "SELECT max(id) FROM stations_raw")[0][0].as_py()
    archived_rows = collect_sorted(
        load_queries.archive_snapshots(spark, folder), "id", "poll_id", "data"
    )
    assert [(id, poll_id, json.loads(data)) for id, poll_id, data in archived_rows] == [
        (id, row["poll_id"], json.loads(row["body"]))
        for id, row in enumerate(source_polls.to_pylist(), max_id + 1)
    ]
    assert not any("\n" in data or '": ' in data for *_, data in archived_rows)
    assert collect_sorted(steps.encode_payload(spark, folder).dropna()) == sorted(
        row[1:] for row in archived_rows
    )


def test_repair_appends_only_missing_readings(warehouse):
    body = make_poll(
        0, NOW, entry(1), entry(2, availableBikes=1), entry(2, availableBikes=2)
    )["body"]
    append_rows(warehouse, STATIONS_RAW, [{"id": 1, "data": body, "created_at": NOW}])
    append_rows(warehouse, DOCKS, [make_reading(7, 1, NOW, bikes=None)])
    assert collect_sorted(
        loads.repair_docks(warehouse), "station_id", "archive_id"
    ) == [(2, 1)]
    assert loads.repair_docks(warehouse).isEmpty()
    assert collect_sorted(
        warehouse.read(DOCKS), "id", "station_id", "available_bikes"
    ) == [(7, 1, None), (8, 2, 2)]


def test_rerun_after_repair_adds_no_duplicates(landing, warehouse, monkeypatch):
    landing.drop(SNAPSHOTS, make_poll(1, NOW, entry(1), entry(2)))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(loads, "append_docks", fail)
        loads.ingest_snapshots(landing, warehouse, NOW)
    assert loads.repair_docks(warehouse).count() == 2
    loads.ingest_snapshots(landing, warehouse, NOW)
    assert collect_sorted(warehouse.read(DOCKS), "id", "station_id") == [(1, 1), (2, 2)]


def test_rerun_after_repair_keeps_both_entries_for_duplicate_station(
    landing, warehouse, monkeypatch
):
    landing.drop(
        SNAPSHOTS,
        make_poll(
            1, NOW, entry(1, availableBikes=0), entry(2), entry(1, availableBikes=7)
        ),
    )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(loads, "append_docks", fail)
        loads.ingest_snapshots(landing, warehouse, NOW)
    loads.repair_docks(warehouse)
    loads.ingest_snapshots(landing, warehouse, NOW)
    assert collect_sorted(warehouse.read(DOCKS), "station_id", "available_bikes") == [
        (1, 0),
        (1, 7),
        (2, 5),
    ]


def test_out_of_range_epoch_passes_validation_and_is_quarantined_on_write(
    spark, landing, warehouse, tmp_path
):
    epochs = [-(2**63), to_epoch_seconds(LATER), 1_000 * to_epoch_seconds(NOW)]
    response = forecast(1, "10001", to_epoch_seconds(NOW), *map(hour, epochs))
    folder = write_export(tmp_path, {FORECASTS: [response]})
    assert load_queries.validate_weather_hours(spark, folder).isEmpty()
    assert collect_sorted(steps.explode_weather_hours(spark, folder), "epoch") == [
        (epoch,) for epoch in epochs
    ]
    assert collect_sorted(
        models.correct_forecast_temperature(spark, folder), "epoch"
    ) == [(epoch,) for epoch in epochs[1:]]

    landing.drop(FORECASTS, response)
    loads.ingest_weather(landing, warehouse, NOW)
    assert collect_sorted(warehouse.read(WEATHER), "timestamp") == [(LATER,)]
    assert collect_sorted(
        warehouse.read(QUARANTINE_TABLES[FORECASTS]), "pos", "reason"
    ) == [(0, "no_date"), (2, "no_date")]


def test_payload_with_out_of_range_fetched_at_keeps_id_and_content(landing, warehouse):
    epoch_millis = 1_000 * to_epoch_seconds(NOW)
    landing.drop(
        FORECASTS, forecast(1, "10001", epoch_millis, hour(to_epoch_seconds(NOW)))
    )
    landing.drop(
        SNAPSHOTS,
        make_poll(1, NOW, entry(1)),
        make_poll(2, NOW, entry(2)) | {"fetched_at": epoch_millis},
    )
    loads.ingest_weather(landing, warehouse, NOW)
    for _ in range(2):
        loads.ingest_snapshots(landing, warehouse, NOW)
    assert collect_sorted(warehouse.read(WEATHER), "timestamp") == [(NOW,)]
    assert collect_sorted(warehouse.read(DOCKS), "station_id") == [(1,)]
    assert collect_sorted(
        warehouse.read(QUARANTINE_TABLES[SNAPSHOTS]), "poll_id", "station_id", "reason"
    ) == [(2, 2, "no_date")]


def test_queries_parse_duplicate_json_keys_consistently_in_new_session(spark, tmp_path):
    body = '{"stationBeanList": [{"id": 1, "id": 2, "availableBikes": 1e1}]}'
    folder = write_export(tmp_path, {SNAPSHOTS: [make_poll(1, NOW) | {"body": body}]})
    for query, column, expected in [
        (steps.decode_payload, "fault", None),
        (steps.encode_payload, "data", body.replace(" ", "")),
        (steps.project_docks, "available_bikes", 10),
        (quality.feed_health, "unreadable", 0),
        (load_queries.upsert_stations, "id", 2),
    ]:
        assert collect_sorted(query(spark.newSession(), folder), column) == [
            (expected,)
        ]


def test_selects_address_components_in_document_order(landing, warehouse):
    hood_type = "neighborhood"
    zip_type = "postal_code"
    borough_type = "sublocality"
    append_rows(warehouse, STATIONS, [station(id) for id in range(1, 8)])
    append_rows(warehouse, STATION_LOCATIONS, [make_location(10, 6, None)])
    landing.drop(
        GEOCODES,
        make_geocode_response(
            1,
            1,
            [
                make_address_component("Alder", hood_type),
                make_address_component("North", borough_type),
                make_address_component("10001", zip_type),
            ],
            None,
            [
                make_address_component(name, hood_type)
                for name in ("Alder", "Birch", "Cedar")
            ]
            + [make_address_component("10002", zip_type)],
        ),
        make_geocode_response(
            2,
            2,
            [
                make_address_component("River County", "administrative_area_level_2"),
                make_address_component("07302", zip_type),
            ],
            [
                make_address_component(
                    "NJ", "administrative_area_level_1", long_name="New Jersey"
                )
            ],
        ),
        make_geocode_response(3, 3),
        make_geocode_response(
            4,
            4,
            [
                make_address_component(name, hood_type)
                for name in ("", "0", "Dune", "dune")
            ],
            [make_address_component("South", "sublocality_level_1")],
        ),
        make_geocode_response(5, 5, [make_address_component("10001-1234", zip_type)]),
        make_geocode_response(6, 6, [make_address_component("10006", zip_type)]),
        make_geocode_response(7, 1, [make_address_component("99999", zip_type)]),
        {**make_geocode_response(8, 2, fetched_at=1), "body": ""},
    )
    for _ in range(2):
        loads.resolve_locations(landing, warehouse)
    assert collect_sorted(warehouse.read(STATION_LOCATIONS).drop("created_at")) == [
        (10, 6, None, None, None, None),
        (11, 1, "10001", "Alder", "Birch", "North"),
        (12, 2, "07302", "River County", None, "New Jersey"),
        (13, 3, None, None, None, None),
        (14, 4, None, "Dune", "dune", None),
    ]
    assert collect_sorted(
        warehouse.read(QUARANTINE_TABLES[GEOCODES]), "response_id", "reason"
    ) == [(5, "text_too_long"), (8, "no_body")]
    assert collect_sorted(requests.request_geocodes(warehouse), "station_id") == [
        (5,),
        (7,),
    ]


def test_weather_is_labelled_rounded_and_upserted(landing, warehouse):
    shared_fields = {"summary": "Clear", "icon": "sun"}
    append_rows(
        warehouse,
        WEATHER,
        [
            make_weather_row("07302", time_at(time_str), **shared_fields)
            for time_str in ("09:00", "10:00")
        ],
    )
    hours = [
        hour(to_epoch_seconds(time_at("09:00")), precipIntensity=0.0049),
        hour(to_epoch_seconds(time_at("10:00"))),
    ]
    hours += [
        hour(to_epoch_seconds(time_at("11:00")), summary="It's wet", temperature=1.005),
        hour(to_epoch_seconds(NOW), ozone=None),
    ]
    landing.drop(
        FORECASTS, forecast(1, "07302", to_epoch_seconds(time_at("11:00")), *hours)
    )
    for as_of in (NOW, LATER):
        loads.ingest_weather(landing, warehouse, as_of)
    assert collect_sorted(
        warehouse.read(WEATHER),
        "timestamp",
        "status",
        "summary",
        "temperature",
        "updated_at",
    ) == [
        (time_at("09:00"), "observed", "Clear", 0, DEFAULT_CREATED_AT),
        (time_at("10:00"), "predicted", "Clear", 0, NOW),
        (time_at("11:00"), "predicted", "It's wet", Decimal("1.01"), NOW),
    ]
    assert collect_sorted(
        warehouse.read(QUARANTINE_TABLES[FORECASTS]), "pos", "reason", "field"
    ) == [(3, "missing_measure", "ozone")]


def test_quarantines_stations_with_missing_coordinates(spark, warehouse):
    append_rows(warehouse, STATIONS, [station(1), station(2, latitude=None)])
    assert collect_sorted(requests.request_geocodes(warehouse)) == [
        (1, "40.70000000,-74.00000000")
    ]
    assert collect_sorted(
        spark.read.parquet(f"{warehouse.root}/unlocatable_stations")
    ) == [(2, "missing_coordinate")]


@pytest.mark.parametrize("days_ago", [[], [-1], [1.5], ["1"]])
def test_days_ago_is_validated(warehouse, days_ago):
    with pytest.raises(ValueError, match="days_ago"):
        requests.request_forecasts(warehouse, 0, days_ago)


def test_update_cycle_skips_completed_jobs_on_resume_and_is_idempotent(
    landing, warehouse, monkeypatch
):
    landing.drop(SNAPSHOTS, make_poll(1, time_at("10:00"), entry(1), entry(2)))
    landing.drop(
        GEOCODES,
        make_geocode_response(1, 1, [make_address_component("07302", "postal_code")]),
    )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(loads, "resolve_locations", fail)
        cycle.run_jobs(landing, warehouse, NOW, run_id="noon")
    with monkeypatch.context() as patch:
        patch.setattr(loads, "ingest_snapshots", fail)
        row_counts_df = cycle.run_update_cycle(landing, warehouse, NOW, run_id="noon")
    assert collect_sorted(row_counts_df) == [
        ("availability", 0, 2),
        ("docks", 2, 2),
        ("station_locations", 0, 1),
        ("stations", 2, 2),
        ("stations_raw", 1, 1),
        ("weather", 0, 0),
    ]
    assert (
        cycle.run_update_cycle(landing, warehouse, LATER)
        .filter("rows_after <> rows_before")
        .isEmpty()
    )
