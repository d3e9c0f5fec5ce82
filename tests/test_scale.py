"""Tests that shuffle, file and task sizes stay bounded as the network grows. All data is synthetic."""

import random
import re
from datetime import timedelta
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    TEST_DAY,
    time_at,
    create_df,
    make_interval,
    make_location,
    make_poll,
    make_reading,
    collect_sorted,
    station,
    append_rows,
    make_weather_row,
    write_export,
)
from tests.test_streams import reference_shortages
from velotide import Export
from velotide.jobs import corrections, rollups
from velotide.models import hour_ahead
from velotide.operators import crowds, merge
from velotide.plans import availability, refresh, retention, zips
from velotide.schemas import (
    AVAILABILITY,
    DOCKS,
    SNAPSHOTS,
    STATION_LOCATIONS,
    STATIONS,
    WEATHER,
)
from velotide.session import setting
from velotide.sources.readings import read_readings_stream
from velotide.sources.warehouse import Table
from velotide.streaming import monitors
from velotide.streaming.availability import ENRICHED_READINGS, stream_enrich_readings
from velotide.streaming.runner import for_each_batch


def find_exchange_nodes(plans):
    return [
        node for node in plans.split("\n\n") if re.match(r"\s*\(\d+\) Exchange", node)
    ]


def is_wide(exchange):
    return "station_name#" in exchange and "available_bikes#" in exchange


@pytest.fixture
def shuffles(spark, warehouse, monkeypatch, capsys):
    """Seed the warehouse, disable auto-broadcast, and yield a function listing the shuffles of subsequent writes."""
    append_rows(warehouse, STATIONS, [station(1)])
    append_rows(warehouse, STATION_LOCATIONS, [make_location(1, 1, "07302")])
    append_rows(
        warehouse,
        WEATHER,
        [
            make_weather_row("07302", time_at(f"{hour}:00"), temperature=hour)
            for hour in (10, 11)
        ],
    )
    append_rows(
        warehouse,
        DOCKS,
        [
            make_reading(id, 1, time_at(time_str))
            for id, time_str in enumerate(["10:59", "11:00", "13:20"])
        ],
    )
    append_rows(warehouse, AVAILABILITY, [make_interval(2, time_at("10:00"))])
    original_write = Table._write
    original_checkpoint = rollups.checkpoint

    def explain_and_write(table, df, *args):
        df.explain("formatted")
        original_write(table, df, *args)

    monkeypatch.setattr(Table, "_write", explain_and_write)
    monkeypatch.setattr(
        rollups,
        "checkpoint",
        lambda df: df.explain("formatted") or original_checkpoint(df),
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield lambda: find_exchange_nodes(capsys.readouterr().out)


@pytest.mark.parametrize(
    "job", [rollups.catch_up_availability, rollups.backfill_availability]
)
def test_intervals_are_not_shuffled_after_station_join(warehouse, shuffles, job):
    job(warehouse, time_at("15:00"))
    exchanges = shuffles()
    assert exchanges and not any(map(is_wide, exchanges))
    actual = collect_sorted(
        warehouse.read(AVAILABILITY).filter("station_id = 1"),
        "time_interval",
        "temperature",
    )
    assert actual == [
        (time_at("10:45"), 10),
        (time_at("11:00"), 11),
        (time_at("13:15"), None),
    ]


def test_export_lands_one_compressed_file_per_core(spark, tmp_path):
    export = Export(
        spark,
        write_export(
            tmp_path, {SNAPSHOTS: [make_poll(id, time_at("10:00")) for id in range(30)]}
        ),
    )
    landing = export.land(SNAPSHOTS)
    landed_files = list(Path(urlparse(landing.root).path).rglob("*.json.gz"))
    assert len(landed_files) == spark.sparkContext.defaultParallelism
    assert collect_sorted(landing.read(SNAPSHOTS)) == collect_sorted(
        export.read(SNAPSHOTS)
    )


def test_large_file_uses_zstd_and_multiple_row_groups(spark, warehouse):
    texts_df = spark.range(400_000, numPartitions=1).selectExpr(
        "sha2(string(id), 256) AS text"
    )
    (path,) = warehouse.publish("texts", texts_df).inputFiles()
    metadata = pq.read_metadata(urlparse(path).path)
    assert metadata.num_row_groups > 1
    assert metadata.row_group(0).column(0).compression == "ZSTD"


@pytest.mark.parametrize(
    "step",
    [
        retention.uncovered,
        lambda intervals_df, stored_df: retention.restate_finalized(
            stored_df, intervals_df
        ),
    ],
)
def test_retention_join_reuses_rollup_partitioning(warehouse, shuffles, step):
    intervals_df = availability.latest_group_per_interval(
        availability.rollup_intervals(warehouse.read(DOCKS))
    )
    step(intervals_df, warehouse.read(AVAILABILITY)).explain("formatted")
    assert sorted("as date)" in exchange for exchange in shuffles()) == [
        False,
        True,
        True,
    ]


def make_quarter_hour_intervals(station_ids, count=96):
    return [
        make_interval(id, TEST_DAY + timedelta(minutes=15 * n), n, zip=f"{id:05d}")
        for id in station_ids
        for n in range(count)
    ]


def test_with_stored_colocates_station_days_and_matches_plain_join(spark, uncoalesced):
    join_keys = list(AVAILABILITY.key)
    edge_cases = [
        make_interval(1, TEST_DAY),
        make_interval(None, TEST_DAY),
        make_interval(9, None),
    ]
    incoming_df = create_df(
        spark, AVAILABILITY, make_quarter_hour_intervals([1, 2]) + edge_cases
    )
    stored_df = create_df(
        spark, AVAILABILITY, make_quarter_hour_intervals([1, 3])[::2] + edge_cases
    ).select(*join_keys, "available_bikes")
    joined_df = merge.with_stored(incoming_df, stored_df, join_keys)
    expected_df = incoming_df.join(
        stored_df.select(*join_keys, F.struct("available_bikes").alias("stored")),
        join_keys,
        "left",
    )
    assert collect_sorted(joined_df) == collect_sorted(expected_df)
    assert (
        len(set(collect_sorted(joined_df, "station_id", F.spark_partition_id()))) == 4
    )


def test_restricted_correction_passes_through_ineligible_rows(spark):
    statuses = ["predicted", "observed", None]
    df = create_df(
        spark,
        AVAILABILITY,
        [
            make_interval(id, TEST_DAY, weather_status=status)
            for id, status in enumerate(statuses)
        ],
    )
    apply_correction = corrections.restrict_correction(
        F.col("weather_status") == "predicted",
        lambda eligible_df, _span: eligible_df.withColumn("corrected", F.lit(True)),
    )
    assert collect_sorted(
        apply_correction(df, (None, None)), "station_id", "corrected"
    ) == [(0, True), (1, False), (2, False)]


def test_replay_preserves_boundaries_of_multi_file_batches(
    spark, tmp_path, warehouse, monkeypatch
):
    monkeypatch.setattr("velotide.sources.export.REPLAY_FILE_ROWS", 2)
    times = ["12:00"] * 2 + ["11:00"] * 8 + ["10:00"] * 6
    readings = [
        make_reading(id, 1, time_at(time_str)) for id, time_str in enumerate(times)
    ]
    stream = Export(spark, write_export(tmp_path, {DOCKS: readings})).replay_readings(
        "created_at", "id", batches=3
    )
    batches = []

    def record_batch(batch_df):
        batches.append([id for (id,) in collect_sorted(batch_df, "id")])

    for_each_batch(stream, record_batch, warehouse, "replay", None).awaitTermination()
    assert batches == [list(range(10, 16)), list(range(2, 10)), [0, 1]]


def test_join_by_zip_colocates_rows_by_zip_and_day(spark, uncoalesced):
    df = create_df(spark, AVAILABILITY, make_quarter_hour_intervals(range(5))[::4])
    lookup_df = df.filter("available_bikes % 8 = 0").selectExpr(
        "zip", "time_interval", "available_bikes AS warmth"
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        joined_df = zips.join_by_zip(df, lookup_df, "time_interval")
        assert collect_sorted(joined_df) == collect_sorted(
            df.join(lookup_df, ["zip", "time_interval"], "left")
        )
        assert len(set(collect_sorted(joined_df, "zip", F.spark_partition_id()))) == 5


def test_readings_are_not_shuffled_after_station_join(
    spark, warehouse, shuffles, monkeypatch
):
    monkeypatch.setattr(
        "velotide.operators.lookups.lookup_join.__defaults__",
        ("inner", 0, crowds.MAX_GROUP_ROWS),
    )
    stream_enrich_readings(
        read_readings_stream(spark, warehouse.table(DOCKS).path), warehouse
    ).awaitTermination()
    exchanges = shuffles()
    assert exchanges and not any(map(is_wide, exchanges))
    assert collect_sorted(warehouse.read(ENRICHED_READINGS), "id", "temperature") == [
        (0, 10),
        (1, 11),
        (2, None),
    ]


def test_scan_partition_count_scales_with_input_size(spark, tmp_path):
    def count_partitions(megabytes):
        path = tmp_path / f"{megabytes}.txt"
        with path.open("wb") as file:
            file.truncate(megabytes * 2**20)
        return spark.read.text(str(path)).rdd.getNumPartitions()

    assert count_partitions(192) == 6 * count_partitions(32)


@pytest.fixture
def joined_stations(warehouse, monkeypatch):
    """Seed four stations (predicted, observed, no weather, no location) and record the IDs sent to the weather join."""
    rows = [
        make_interval(1, TEST_DAY, zip="07302", weather_status="predicted"),
        make_interval(2, TEST_DAY, zip="07302", weather_status="observed"),
        make_interval(3, TEST_DAY, zip="07302"),
        make_interval(4, TEST_DAY),
    ]
    append_rows(warehouse, AVAILABILITY, rows)
    append_rows(
        warehouse, WEATHER, [make_weather_row("07302", TEST_DAY, temperature=7)]
    )
    append_rows(warehouse, STATION_LOCATIONS, [make_location(4, 4, "07302")])
    original_join = refresh.join_weather_refresh
    joined_ids = set()

    def join_spy(df, *args, **kwargs):
        joined_ids.update(id for (id,) in collect_sorted(df, "station_id"))
        return original_join(df, *args, **kwargs)

    monkeypatch.setattr(refresh, "join_weather_refresh", join_spy)
    return joined_ids


def read_temperatures(warehouse):
    return [
        value
        for _, value in collect_sorted(
            warehouse.read(AVAILABILITY), "station_id", "temperature"
        )
    ]


def test_refresh_by_day_of_month_joins_only_predicted_rows(warehouse, joined_stations):
    corrections.refresh_weather(warehouse, time_at("12:00"), refresh.DAY_OF_MONTH)
    assert (joined_stations, read_temperatures(warehouse)) == (
        {1},
        [7, None, None, None],
    )


def test_date_partitioned_write_does_not_sort(spark, warehouse):
    append_rows(
        warehouse,
        DOCKS,
        [make_reading(day, 1, time_at("10:00", day)) for day in range(2)],
    )
    spark.read.parquet(warehouse.table(DOCKS).path).createOrReplaceTempView("dated")
    (plan,) = spark.sql("EXPLAIN INSERT INTO dated SELECT * FROM dated").first()
    spark.catalog.dropTempView("dated")
    assert "WriteFiles" in plan and "Sort " not in plan


def test_refresh_joins_only_past_predicted_rows(warehouse, joined_stations):
    append_rows(
        warehouse,
        AVAILABILITY,
        [make_interval(5, time_at("13:00"), zip="07302", weather_status="predicted")],
    )
    corrections.refresh_weather(warehouse, time_at("12:00"))
    assert (joined_stations, read_temperatures(warehouse)) == (
        {1},
        [7, None, None, None, None],
    )


def test_fill_missing_places_joins_only_rows_without_location(
    warehouse, joined_stations
):
    corrections.fill_missing_places(warehouse, time_at("12:00"))
    assert (joined_stations, read_temperatures(warehouse)) == (
        {4},
        [None, None, None, 7],
    )


def test_fill_missing_weather_joins_only_rows_without_weather(
    warehouse, joined_stations
):
    corrections.fill_missing_weather(warehouse, time_at("12:00"))
    assert (joined_stations, read_temperatures(warehouse)) == (
        {3, 4},
        [None, None, 7, None],
    )


def test_training_partition_count_scales_with_case_count(spark, monkeypatch):
    monkeypatch.setattr(crowds, "TASK_ROWS", 92)
    cases_df = hour_ahead.hour_ahead_cases(
        create_df(spark, AVAILABILITY, make_quarter_hour_intervals(range(20)))
    )
    assert (
        hour_ahead._with_leave_one_day_out_stats(cases_df).rdd.getNumPartitions() == 20
    )


def test_hour_without_shortage_collapses_to_last_timestamp(spark):
    readings = [
        make_reading(id, 1, TEST_DAY + timedelta(minutes=id)) for id in range(60)
    ]
    assert collect_sorted(
        monitors._aggregate_by_timestamp(create_df(spark, DOCKS, readings)), "last_id"
    ) == [(59,)]


def test_shortages_between_stocked_hours_match_sequential_reference(spark):
    rng, readings = random.Random(0), []
    for station_id in range(20):
        timestamp, bikes = TEST_DAY, 1
        for _ in range(80):
            timestamp += timedelta(minutes=rng.choice([0, 5, 20, 40]))
            bikes = 1 - bikes if rng.random() < 0.2 else bikes
            readings.append(
                make_reading(len(readings) + 1, station_id, timestamp, bikes)
            )
    initial_state = {
        "created_at": time_at("02:31"),
        "last_id": 0,
        "empty_since": time_at("02:20"),
    }
    progress = [{"station_id": id, **initial_state} for id in range(10)]
    progress_df = create_df(spark, monitors.SHORTAGE_PROGRESS, progress)
    results = monitors.track_shortages(
        create_df(spark, DOCKS, readings), progress_df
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
    assert (sorted(alerts), sorted(final_state.values())) == reference_shortages(
        readings, progress
    )


def test_hour_ahead_cases_partition_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(crowds, "TASK_ROWS", 96)
    cases_df = hour_ahead.hour_ahead_cases(
        create_df(spark, AVAILABILITY, make_quarter_hour_intervals(range(20)))
    )
    assert cases_df.rdd.getNumPartitions() == 20
    assert collect_sorted(
        cases_df, F.col("actual_bikes") - F.col("baseline_bikes")
    ) == [(4,)] * (20 * 92)
