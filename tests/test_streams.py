"""Streaming tests covering restarts, batch replay, and late or duplicate input."""

import random
from datetime import timedelta
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    DEFAULT_CREATED_AT,
    time_at,
    entry,
    to_epoch_seconds,
    forecast,
    create_df,
    hour,
    make_interval,
    make_location,
    make_poll,
    make_reading,
    collect_sorted,
    station,
    append_rows,
)
from velotide import Export
from velotide.files import FileSystem
from velotide.jobs.quarantine import QUARANTINE_TABLES
from velotide.jobs.upkeep import merge_small_files
from velotide.schemas import (
    AVAILABILITY,
    DOCKS,
    FORECASTS,
    SNAPSHOTS,
    STATION_LOCATIONS,
    STATIONS,
    STATIONS_RAW,
    WEATHER,
)
from velotide.sources.readings import read_readings_stream
from velotide.streaming import availability, loads, monitors
from velotide.streaming.runner import for_each_batch


def remove_last_commit(warehouse):
    """Simulate a crash between writing and committing the last batch, so it is replayed on restart."""
    (commits_dir,) = Path(warehouse.root, "_checkpoints").glob("*/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture
def land(landing, warehouse):
    """Return a function that writes payloads to the landing zone and runs a stream over all available input."""

    def run(start_stream, feed, *payloads):
        if payloads:
            landing.drop(feed, *payloads)
        start_stream(landing, warehouse).awaitTermination()

    return run


@pytest.fixture
def send(spark, warehouse, tmp_path):
    """Return a function that appends readings to the source directory and runs a stream over all available input."""
    source_dir = str(tmp_path / "readings")

    def run(start_stream, *readings):
        if readings:
            create_df(spark, DOCKS, readings).write.mode("append").parquet(source_dir)
        query = start_stream(read_readings_stream(spark, source_dir), warehouse)
        query.awaitTermination()
        return query

    return run


def test_replay_delivers_all_readings_in_ordered_batches(spark, data_dir, warehouse):
    export = Export(spark, data_dir / "sf0.001")
    batches = []

    def record_batch(batch_df):
        batches.append(
            batch_df.selectExpr(
                "min(created_at) AS first", "max(created_at) AS last", "count(*) AS n"
            ).first()
        )

    for_each_batch(
        export.replay_readings("created_at", batches=4),
        record_batch,
        warehouse,
        "replay",
        None,
    ).awaitTermination()
    assert len(batches) == 4
    assert all(earlier.last < later.first for earlier, later in pairwise(batches))
    assert sum(batch.n for batch in batches) == export.read(DOCKS).count()


def test_running_stream_ingests_new_files(landing, warehouse):
    query = loads.stream_upsert_stations(landing, warehouse, every="100 milliseconds")
    try:
        landing.deliver(
            SNAPSHOTS,
            create_df(
                landing.spark, SNAPSHOTS, [make_poll(1, time_at("10:00"), entry(1))]
            ),
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted(warehouse.read(STATIONS), "id") == [(1,)]


def test_readings_are_appended_exactly_once(land, warehouse):
    first_poll = make_poll(1, time_at("10:00"), entry(1), None, entry(2))
    land(loads.stream_docks, SNAPSHOTS, first_poll)
    remove_last_commit(warehouse)
    land(
        loads.stream_docks,
        SNAPSHOTS,
        first_poll,
        make_poll(2, time_at("10:00", days=-30), entry(1)),
    )
    assert collect_sorted(warehouse.table(DOCKS).read(), "id", "poll_id", "pos") == [
        (1, 1, 0),
        (2, 1, 2),
        (3, 2, 0),
    ]
    assert collect_sorted(
        warehouse.read(QUARANTINE_TABLES[SNAPSHOTS]), "pos", "reason"
    ) == [(1, "no_id")]


def test_late_poll_does_not_overwrite_newer_unchanged_poll(land, warehouse):
    for poll_id, time_str, name in [
        (1, "10:00", "Usual"),
        (2, "10:20", "Usual"),
        (3, "10:10", "Passing"),
    ]:
        land(
            loads.stream_upsert_stations,
            SNAPSHOTS,
            make_poll(poll_id, time_at(time_str), entry(1, stationName=name)),
        )
    assert collect_sorted(warehouse.table(STATIONS).read(), "name", "poll_id") == [
        ("Usual", 2)
    ]


def test_stale_forecast_does_not_overwrite_observation(land, warehouse):
    epoch_seconds = to_epoch_seconds(time_at("10:00"))
    land(
        loads.stream_upsert_weather,
        FORECASTS,
        forecast(
            1, "07302", epoch_seconds + 7_200, hour(epoch_seconds, temperature=60)
        ),
    )
    land(
        loads.stream_upsert_weather,
        FORECASTS,
        forecast(
            2,
            "07302",
            epoch_seconds - 7_200,
            hour(epoch_seconds),
            hour(epoch_seconds + 3_600),
        ),
    )
    assert collect_sorted(warehouse.read(WEATHER), "timestamp", "status") == [
        (time_at("10:00"), "observed"),
        (time_at("11:00"), "predicted"),
    ]


def test_new_station_is_requested_once(land, warehouse):
    append_rows(warehouse, STATION_LOCATIONS, [make_location(1, 1, None)])
    land(
        loads.stream_new_stations,
        SNAPSHOTS,
        make_poll(1, time_at("10:00"), entry(1), entry(2), entry(3, latitude=None)),
    )
    land(
        loads.stream_new_stations,
        SNAPSHOTS,
        make_poll(2, time_at("10:05"), entry(2, latitude=41), entry(3)),
    )
    assert collect_sorted(
        warehouse.read(loads.NEW_STATION_REQUESTS), "station_id", "poll_id"
    ) == [(2, 1), (3, 2)]


def test_first_observation_permanently_replaces_forecast(land, warehouse):
    append_rows(
        warehouse,
        AVAILABILITY,
        [
            make_interval(1, time_at(time_str), zip="07302", weather_status="predicted")
            for time_str in ("10:45", "11:00")
        ],
    )
    epoch_seconds = to_epoch_seconds(time_at("10:00"))
    land(
        loads.stream_refresh_weather,
        FORECASTS,
        forecast(
            1,
            "07302",
            epoch_seconds + 7_200,
            hour(epoch_seconds, temperature=60),
            hour(epoch_seconds + 3_600),
        ),
    )
    remove_last_commit(warehouse)
    land(
        loads.stream_refresh_weather,
        FORECASTS,
        forecast(
            2, "07302", epoch_seconds + 9_000, hour(epoch_seconds, temperature=70)
        ),
    )
    assert collect_sorted(
        warehouse.read(AVAILABILITY), "weather_status", "temperature"
    ) == [("observed", 60), ("predicted", None)]
    assert collect_sorted(
        warehouse.read(loads.WEATHER_CORRECTIONS), "time_interval", "response_id"
    ) == [(time_at("10:45"), 1)]


def test_very_late_reading_restores_superseded_status_group(spark, send, warehouse):
    append_rows(warehouse, STATIONS, [station(1)])
    stream = availability.stream_availability
    send(
        stream,
        make_reading(1, 1, time_at("10:01"), 2),
        make_reading(2, 1, time_at("10:02"), 9, status=None),
        make_reading(3, 1, time_at("10:00", days=9)),
    )
    warehouse.table(STATIONS).replace(
        create_df(spark, STATIONS, [station(1, name="Renamed")])
    )
    remove_last_commit(warehouse)
    send(stream, make_reading(4, 1, time_at("10:03"), 7))
    stored_df = warehouse.read(AVAILABILITY)
    assert collect_sorted(
        stored_df, "time_interval", "station_name", "station_status", "available_bikes"
    ) == [
        (time_at("10:00"), "Station 1", "In Service", 2),
        (time_at("10:00", days=9), "Station 1", "In Service", 5),
    ]


def test_feed_stream_recovers_from_failure_between_writes(land, warehouse, monkeypatch):
    stream = availability.stream_feed_to_availability
    first_poll = make_poll(
        1, time_at("10:05"), entry(1, availableBikes=3), entry(2, stationName=None)
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(availability, "upsert_availability", lambda *_: 1 / 0)
        land(stream, SNAPSHOTS, first_poll)
    land(
        stream,
        SNAPSHOTS,
        first_poll,
        make_poll(2, time_at("10:01"), entry(1, availableDocks=8)),
    )
    assert collect_sorted(
        warehouse.read(AVAILABILITY),
        "station_name",
        "available_bikes",
        "available_docks",
    ) == [("Station 1", 3, 8)]
    assert [
        warehouse.read(spec).count() for spec in (STATIONS_RAW, STATIONS, DOCKS)
    ] == [2, 2, 3]


def test_each_batch_is_enriched_once_with_lookups_as_of_processing_time(
    send, warehouse
):
    append_rows(warehouse, STATIONS, [station(1)])
    send(
        availability.stream_enrich_readings,
        make_reading(1, 1, time_at("10:00")),
        make_reading(2, 99, time_at("10:00")),
    )
    append_rows(warehouse, STATION_LOCATIONS, [make_location(1, 1, "07302")])
    remove_last_commit(warehouse)
    send(availability.stream_enrich_readings, make_reading(3, 1, time_at("09:00")))
    assert collect_sorted(
        warehouse.read(availability.ENRICHED_READINGS), "id", "zip"
    ) == [(1, None), (3, "07302")]


def test_rollup_accepts_late_readings_until_watermark_then_evicts_state(
    send, warehouse
):
    def read_closed_intervals():
        return collect_sorted(
            monitors.read_committed_rows(warehouse, monitors.CLOSED_INTERVALS),
            "time_interval",
            "available_bikes",
            "readings",
        )

    send(
        monitors.stream_rollup,
        make_reading(1, 1, time_at("10:00")),
        make_reading(2, 1, time_at("12:14:59")),
    )
    assert read_closed_intervals() == []
    query = send(
        monitors.stream_rollup,
        make_reading(3, 1, time_at("10:14:59"), 1),
        make_reading(4, 1, time_at("12:15")),
    )
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2
    remove_last_commit(warehouse)
    send(monitors.stream_rollup)
    assert read_closed_intervals() == [(time_at("10:00"), 1, 2)]


def test_silent_station_is_reported_without_sending_another_reading(send, warehouse):
    send(
        monitors.stream_silent_stations,
        make_reading(1, 1, time_at("10:00")),
        make_reading(2, 1, time_at("11:00")),
        make_reading(3, 2, time_at("11:00:01")),
    )
    send(
        monitors.stream_silent_stations,
        make_reading(4, 1, time_at("10:30")),
        make_reading(5, 3, time_at("13:30")),
    )
    assert collect_sorted(
        monitors.read_committed_rows(warehouse, monitors.SILENT_STATIONS)
    ) == [(1, time_at("10:00"), time_at("11:00"), 3)]


def test_shortage_is_tracked_across_restarts_and_alerts_once(send, warehouse):
    stream = monitors.stream_shortage_alerts
    send(
        stream,
        make_reading(1, 1, time_at("10:00"), 0),
        make_reading(2, 1, time_at("10:20"), None),
        make_reading(3, 2, time_at("10:00"), 0),
    )
    send(
        stream,
        make_reading(4, 1, time_at("10:30"), 0),
        make_reading(5, 2, time_at("10:30"), 1),
        make_reading(6, 2, time_at("10:30"), 0),
    )
    remove_last_commit(warehouse)
    send(
        stream,
        make_reading(7, 1, time_at("10:30"), 0),
        make_reading(8, 1, time_at("11:30"), 0),
        make_reading(9, 2, time_at("11:30"), 0),
    )
    assert collect_sorted(warehouse.read(monitors.SHORTAGE_ALERTS)) == [
        (4, 1, time_at("10:00"), time_at("10:30")),
        (9, 2, time_at("10:30"), time_at("11:30")),
    ]


def reference_shortages(readings, progress):
    """Compute the expected alerts and final per-station state in one sequential pass over the sorted readings."""
    state = {
        row["station_id"]: (row["created_at"], row["last_id"], row["empty_since"])
        for row in progress
    }
    alerts = []
    for row in sorted(readings, key=lambda row: (row["created_at"], row["id"])):
        last_seen_at, last_id, empty_since = state.get(
            row["station_id"], (DEFAULT_CREATED_AT, 0, None)
        )
        if row["available_bikes"] is None or (row["created_at"], row["id"]) <= (
            last_seen_at,
            last_id,
        ):
            continue
        is_empty = row["available_bikes"] == 0 and row["station_status"] == "In Service"
        empty_since = (empty_since or row["created_at"]) if is_empty else None
        if (
            empty_since
            and last_seen_at < empty_since + timedelta(minutes=30) <= row["created_at"]
        ):
            alerts.append(
                (row["id"], row["station_id"], empty_since, row["created_at"])
            )
        state[row["station_id"]] = row["created_at"], row["id"], empty_since
    return sorted(alerts), sorted(
        (station_id, *station_state) for station_id, station_state in state.items()
    )


@pytest.mark.parametrize(
    "max_rows", [1_000_000, 3], ids=["whole hours", "hours cut into blocks"]
)
def test_partitioned_shortage_tracking_matches_sequential_reference(
    spark, uncoalesced, max_rows
):
    rng, readings, progress = random.Random(0), [], []
    for station_id in range(40):
        timestamp = time_at("08:00")
        bike_counts = [0] * rng.choice([3, 12, 200]) + [1, None]
        for _ in range(60):
            timestamp += timedelta(
                minutes=rng.choice(
                    [0, 0, 0.001, 1, 5, 10, 30] + [150] * (station_id % 2)
                )
            )
            status = rng.choice(["In Service"] * 60 + ["Closed", None])
            readings.append(
                make_reading(
                    len(readings) + 1,
                    station_id,
                    timestamp,
                    rng.choice(bike_counts),
                    status=status,
                )
            )
        if station_id % 4:
            last_seen_at = time_at("07:50:30") + timedelta(
                minutes=rng.choice([0, 0, 65, 200, 10_000])
            )
            empty_since = rng.choice(
                [
                    None,
                    *(
                        last_seen_at - timedelta(minutes=minutes_ago)
                        for minutes_ago in (0, 15, 30)
                    ),
                ]
            )
            progress.append(
                {
                    "station_id": station_id,
                    "created_at": last_seen_at,
                    "last_id": 0,
                    "empty_since": empty_since,
                }
            )
    results = monitors.track_shortages(
        create_df(spark, DOCKS, readings),
        create_df(spark, monitors.SHORTAGE_PROGRESS, progress),
        max_rows,
    ).collect()
    alerts = [
        (row.alert.reading_id, row.station_id, *row.alert[1:])
        for row in results
        if row.alert
    ]
    final_state = {
        row.station_id: row[:4]
        for row in sorted(results, key=lambda row: row.created_at)
    }
    assert len(alerts) > 50
    assert (sorted(alerts), sorted(final_state.values())) == reference_shortages(
        readings, progress
    )


def test_sliding_windows_update_without_double_counting(send, warehouse):
    append_rows(warehouse, STATION_LOCATIONS, [make_location(1, 1, "07302")])
    send(monitors.stream_zip_shortage, make_reading(1, 1, time_at("10:00"), 0))
    remove_last_commit(warehouse)
    send(monitors.stream_zip_shortage, make_reading(2, 1, time_at("10:45"), 4))
    windows = collect_sorted(
        warehouse.read(monitors.ZIP_SHORTAGE), "window_start", "readings", "empty_share"
    )
    assert [row[1:] for row in windows] == [(1, 1.0)] * 3 + [(2, 0.5)] + [(1, 0.0)] * 3
    assert windows[0][0] == time_at("09:15")


def test_replay_raises_if_file_system_cannot_preserve_order(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(FileSystem, "modified", lambda *_: 0)
    with pytest.raises(OSError, match="can't replay in order"):
        Export(spark, data_dir / "sf0.001").replay_readings("created_at")


@pytest.mark.parametrize(
    "stream, spec",
    [
        (monitors.stream_rollup, monitors.CLOSED_INTERVALS),
        (monitors.stream_silent_stations, monitors.SILENT_STATIONS),
        (monitors.stream_zip_shortage, monitors.ZIP_SHORTAGE),
    ],
)
def test_restarted_monitor_does_not_double_count_after_compaction(
    spark, warehouse, stream, spec
):
    def append_and_resume(*readings):
        append_rows(warehouse, DOCKS, readings)
        stream(
            read_readings_stream(spark, warehouse.table(DOCKS).path), warehouse
        ).awaitTermination()

    append_rows(warehouse, STATION_LOCATIONS, [make_location(1, 1, "10001")])
    append_and_resume(make_reading(1, 1, time_at("23:59")))
    append_rows(warehouse, DOCKS, [make_reading(2, 1, time_at("22:30"))])
    assert collect_sorted(
        merge_small_files(warehouse, time_at("06:00", days=1)),
        "files_before",
        "files_after",
    ) == [(2, 1)]
    append_and_resume(make_reading(3, 1, time_at("03:00", days=1)))
    append_and_resume(make_reading(4, 1, time_at("09:00", days=1)))
    result_df = (
        warehouse.read(spec)
        if spec.key
        else monitors.read_committed_rows(warehouse, spec)
    )
    assert collect_sorted(result_df, "readings") == [(1,)] * (16 if spec.key else 3)
