"""Tests that rollup task counts scale with network size and longer history adds no input rows. All data is synthetic."""

from datetime import timedelta

import pytest

from tests.support import (
    TEST_DAY,
    time_at,
    make_interval,
    make_reading,
    collect_sorted,
    station,
    write_export,
)
from velotide.operators import crowds, merge
from velotide.queries import steps
from velotide.queries.inputs import read_tables_for_sort, table
from velotide.schemas import AVAILABILITY, DOCKS, STATIONS
from velotide.session import setting


@pytest.fixture
def folder(tmp_path):
    readings = [
        make_reading(id, 1, TEST_DAY + timedelta(minutes=15 * id)) for id in range(20)
    ]
    unchanged_row = make_interval(1, time_at("00:00"), latitude=40.7, longitude=-74.0)
    history = [
        make_interval(1, time_at("00:00", -1)),
        unchanged_row,
        make_interval(1, time_at("00:15"), bikes=9),
    ]
    return write_export(
        tmp_path, {DOCKS: readings, STATIONS: [station(1)], AVAILABILITY: history}
    )


@pytest.mark.parametrize(
    "step",
    [steps.rollup_intervals, steps.project_availability, steps.upsert_availability],
)
def test_rollup_partition_count_scales_without_changing_results(
    spark, folder, monkeypatch, uncoalesced, step
):
    expected = collect_sorted(step(spark, folder))
    monkeypatch.setattr(crowds, "TASK_ROWS", 2)
    result_df = step(spark, folder)
    assert result_df.rdd.getNumPartitions() == 10
    assert collect_sorted(result_df) == expected


def test_read_tables_for_sort_inherits_caller_config_without_modifying_it(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(crowds, "TASK_ROWS", 2)
    with setting(spark, "spark.sql.files.openCostInBytes", "1"), setting(
        spark, "spark.sql.session.timeZone", "CET"
    ):
        original_conf = spark.conf.getAll
        (readings_df,) = read_tables_for_sort(spark, folder, DOCKS)
        assert (
            table(spark, folder, DOCKS).rdd.getNumPartitions()
            < 10
            <= readings_df.rdd.getNumPartitions()
        )
        assert readings_df.sparkSession.conf.get("spark.sql.session.timeZone") == "CET"
        assert spark.conf.getAll == original_conf


def test_upsert_prunes_stored_dates_without_readings(spark, folder, monkeypatch):
    original_with_stored = merge.with_stored
    joined_intervals = []

    def with_stored_spy(incoming_df, stored_df, key):
        joined_intervals.extend(collect_sorted(stored_df, "time_interval"))
        return original_with_stored(incoming_df, stored_df, key)

    monkeypatch.setattr(merge, "with_stored", with_stored_spy)
    upserted_rows = collect_sorted(
        steps.upsert_availability(spark, folder), "time_interval", "is_new"
    )
    assert joined_intervals == [(time_at("00:00"),), (time_at("00:15"),)]
    assert upserted_rows == [
        (TEST_DAY + timedelta(minutes=15 * n), n > 1) for n in range(1, 20)
    ]
