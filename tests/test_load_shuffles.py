"""Tests for shuffles in the load jobs. All payloads and rows are synthetic."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import (
    time_at,
    entry,
    create_df,
    make_poll,
    collect_sorted,
    make_weather_row,
)
from velotide.jobs import loads
from velotide.operators import crowds, merge
from velotide.plans.payloads import distinct_payloads
from velotide.schemas import SNAPSHOTS, STATIONS_RAW, WEATHER
from velotide.session import setting
from velotide.sources.warehouse import Table


@pytest.mark.parametrize("broadcast_rows", [0, crowds.MAX_BROADCAST_ROWS])
def test_archive_snapshots_shuffles_poll_body_once(
    spark, warehouse, monkeypatch, capsys, broadcast_rows
):
    def archive_polls(*polls):
        loads.archive_snapshots(
            distinct_payloads(create_df(spark, SNAPSHOTS, polls), SNAPSHOTS), warehouse
        )

    def write_spy(table, df, folder, by, rebalance):
        (df.hint("rebalance") if rebalance else df).explain("formatted")
        plan_nodes.extend(
            re.findall(
                r"\(\d+\) (\w*Exchange|Sort)\nInput.*\bdata#", capsys.readouterr().out
            )
        )
        original_write(table, df, folder, by, rebalance)

    original_write, plan_nodes = Table._write, []
    first_poll = make_poll(5, time_at("10:00"), entry(50))
    archive_polls(first_poll)
    monkeypatch.setattr(Table, "_write", write_spy)
    monkeypatch.setattr(crowds, "MAX_BROADCAST_ROWS", broadcast_rows)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        truncated_poll = make_poll(8, time_at("10:01")) | {"body": "{"}
        archive_polls(
            make_poll(6, time_at("10:10"), entry(60)),
            first_poll,
            truncated_poll,
            make_poll(7, time_at("10:05"), entry(70)),
        )
    assert plan_nodes == ["Exchange"]
    first_station_id = F.get_json_object("data", "$.stationBeanList[0].id")
    assert collect_sorted(warehouse.read(STATIONS_RAW), "id", first_station_id) == [
        (1, "50"),
        (2, "70"),
        (3, "60"),
    ]


def test_with_stored_partitions_by_zip_and_day_and_matches_left_join(
    spark, uncoalesced
):
    hourly_rows = [
        make_weather_row(zip, time_at(f"{hour:02d}:00"), ozone=hour)
        for zip in ("07302", "10001")
        for hour in range(24)
    ]
    edge_cases = [
        make_weather_row("07302", time_at("00:00")),
        make_weather_row("07302", time_at("00:07")),
        make_weather_row(None, time_at("00:00")),
    ]
    join_keys = list(WEATHER.key)
    incoming_df = create_df(spark, WEATHER, hourly_rows + edge_cases)
    stored_df = create_df(spark, WEATHER, hourly_rows[::2] + edge_cases)
    actual_df = merge.with_stored(
        incoming_df, stored_df.select(*join_keys, "ozone"), join_keys
    )
    expected_df = incoming_df.join(
        stored_df.select(*join_keys, F.struct("ozone").alias("stored")),
        join_keys,
        "left",
    )
    assert collect_sorted(actual_df) == collect_sorted(expected_df)
    assert len(set(collect_sorted(actual_df, "zip", F.spark_partition_id()))) == 3
