"""Tests for the shuffle behaviour of the weather refresh. All data is synthetic."""

import pytest

from tests.support import (
    time_at,
    create_df,
    make_interval,
    collect_sorted,
    append_rows,
    make_weather_row,
)
from tests.test_scale import find_exchange_nodes, is_wide
from velotide.jobs import corrections
from velotide.operators import crowds
from velotide.plans import refresh
from velotide.schemas import AVAILABILITY, WEATHER
from velotide.session import setting
from velotide.sources.warehouse import Table

FORECAST_INTERVALS = [
    make_interval(
        station_id,
        time_at(time_str),
        zip=zip_code,
        weather_status="predicted",
        temperature=temperature,
    )
    for station_id, (time_str, zip_code, temperature) in enumerate(
        [
            ("10:00", "07302", 7),
            ("10:15", "07302", 6),
            ("10:30", "07302", None),
            ("10:45", None, 6),
            ("11:00", "07302", 7),
            ("12:15", "07302", 6),
        ]
    )
]
WEATHER_ROWS = [
    make_weather_row("07302", time_at(f"{hour}:00"), "predicted", temperature=7)
    for hour in (10, 11, 12, 13)
]


@pytest.mark.parametrize("match", refresh.MATCHES)
def test_selects_only_weather_hours_that_change_past_intervals(spark, match):
    availability_df = create_df(spark, AVAILABILITY, FORECAST_INTERVALS)
    weather_df = create_df(spark, WEATHER, WEATHER_ROWS)
    hours_df = refresh.refreshed_hours(
        availability_df, weather_df, time_at("12:10"), match
    )
    assert collect_sorted(hours_df) == [("07302", time_at("10:00"), time_at("00:00"))]


@pytest.mark.parametrize("match", refresh.MATCHES)
@pytest.mark.parametrize(("broadcast_rows", "wide_shuffles"), [(1, 0), (0, 1)])
def test_shuffles_availability_only_when_changed_weather_exceeds_broadcast_limit(
    spark, warehouse, monkeypatch, capsys, match, broadcast_rows, wide_shuffles
):
    append_rows(warehouse, AVAILABILITY, FORECAST_INTERVALS)
    append_rows(warehouse, WEATHER, WEATHER_ROWS)
    original_write = Table._write

    def explain_and_write(table, df, *args, **kwargs):
        df.explain("formatted")
        original_write(table, df, *args, **kwargs)

    monkeypatch.setattr(Table, "_write", explain_and_write)
    monkeypatch.setattr(crowds, "MAX_BROADCAST_ROWS", broadcast_rows)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert corrections.refresh_weather(warehouse, time_at("12:10"), match) == {
            time_at("00:00").date()
        }
    assert (
        sum(map(is_wide, find_exchange_nodes(capsys.readouterr().out))) == wide_shuffles
    )
    assert collect_sorted(
        warehouse.read(AVAILABILITY), "station_id", "temperature"
    ) == list(enumerate([7, 7, None, 6, 7, 6]))
