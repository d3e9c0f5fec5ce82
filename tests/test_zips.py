"""Tests for skewed weather joins, where a third of the stations share one ZIP code and a third have none."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import (
    time_at,
    create_df,
    make_location,
    make_reading,
    collect_sorted,
    station,
    append_rows,
    make_weather_row,
)
from velotide.jobs.corrections import refresh_weather
from velotide.jobs.rollups import build_availability
from velotide.operators import crowds
from velotide.plans import zips
from velotide.plans.refresh import MATCHES
from velotide.schemas import AVAILABILITY, DOCKS, STATION_LOCATIONS, STATIONS, WEATHER
from velotide.session import setting

ZIP_BY_STATION = {id: ("07302", None, f"1{id:04d}")[id % 3] for id in range(1500)}
LOCATIONS = [make_location(id, id, zip) for id, zip in ZIP_BY_STATION.items()]
# Half of the single-station ZIP codes have no weather data.
TEMPERATURES = {"07302": 900} | {
    zip: id // 6 for id, zip in ZIP_BY_STATION.items() if id % 6 == 2
}


@pytest.fixture(autouse=True)
def large_network(spark, monkeypatch, uncoalesced):
    monkeypatch.setattr(zips, "MAX_ZIP_STATIONS", 100)
    monkeypatch.setattr(crowds, "MAX_BROADCAST_ROWS", 100)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


def make_weather_rows(status="observed", warmer=0):
    return [
        make_weather_row(zip, time_at("10:00"), status, temperature=value + warmer)
        for zip, value in TEMPERATURES.items()
    ]


def test_find_skewed_zips_counts_distinct_stations(spark):
    duplicate_locations = [
        make_location(2000 + n, 2, ZIP_BY_STATION[2]) for n in range(200)
    ]
    assert zips.find_skewed_zips(
        create_df(spark, STATION_LOCATIONS, LOCATIONS + duplicate_locations)
    ) == ["07302"]
    assert zips.find_skewed_zips(create_df(spark, STATION_LOCATIONS, [])) == []


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_splits_skewed_zips_and_matches_plain_join(spark, how):
    locations_df = create_df(
        spark,
        STATION_LOCATIONS,
        [row | {"created_at": time_at("10:00")} for row in LOCATIONS],
    )
    lookup_df = create_df(spark, WEATHER, make_weather_rows()).selectExpr(
        "zip", "timestamp AS created_at", "temperature"
    )
    joined_df = zips.join_by_zip(locations_df, lookup_df, "created_at", ["07302"], how)
    assert collect_sorted(joined_df) == collect_sorted(
        locations_df.join(lookup_df, ["zip", "created_at"], how)
    )
    assert (
        max(Counter(collect_sorted(joined_df, "zip", F.spark_partition_id())).values())
        < 500 / 3
    )


def test_small_lookup_is_broadcast_without_salting(spark, capsys):
    locations_df = create_df(spark, STATION_LOCATIONS, LOCATIONS)
    lookup_df = create_df(spark, WEATHER, make_weather_rows()[:5])
    zips.join_by_zip(locations_df, lookup_df, "created_at", ["07302"]).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "Generate" not in plan


@pytest.mark.parametrize("match", MATCHES)
def test_hourly_job_and_refresh_join_correct_weather_without_duplicates(
    spark, warehouse, match
):
    def get_expected_rows(offset):
        return [
            (id, TEMPERATURES[zip] + offset if zip in TEMPERATURES else None)
            for id, zip in ZIP_BY_STATION.items()
        ]

    append_rows(warehouse, STATIONS, map(station, ZIP_BY_STATION))
    append_rows(warehouse, STATION_LOCATIONS, LOCATIONS)
    append_rows(
        warehouse,
        DOCKS,
        [make_reading(id, id, time_at("10:05")) for id in ZIP_BY_STATION],
    )
    append_rows(warehouse, WEATHER, make_weather_rows("predicted"))
    build_availability(warehouse, time_at("11:00"))
    assert collect_sorted(
        warehouse.read(AVAILABILITY), "station_id", "temperature"
    ) == get_expected_rows(0)

    warehouse.table(WEATHER).replace(
        create_df(spark, WEATHER, make_weather_rows(warmer=1))
    )
    refresh_weather(warehouse, time_at("12:00"), match)
    assert collect_sorted(
        warehouse.read(AVAILABILITY), "station_id", "temperature"
    ) == get_expected_rows(1)
