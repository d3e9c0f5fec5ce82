"""Edge-case tests for the reports. Their general results are compared with reference SQL elsewhere."""

from datetime import timedelta

import pytest

from tests.support import (
    TEST_DAY,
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
    make_weather_row,
)
from velotide.models.outlook import station_state_outlook
from velotide.plans.availability import filter_keyed, rollup_intervals
from velotide.plans.payloads import distinct_payloads
from velotide.reports import quality, stations, supply, usage, weather
from velotide.schemas import (
    AVAILABILITY,
    DOCKS,
    FORECASTS,
    SNAPSHOTS,
    STATION_LOCATIONS,
    STATIONS,
    WEATHER,
)


def create_readings_df(spark, *readings):
    """Create a DataFrame of station 1 readings from (time of day, *values) sequences, given in arrival order."""
    return create_df(
        spark,
        DOCKS,
        [
            make_reading(i, 1, time_at(time_str), *values)
            for i, (time_str, *values) in enumerate(readings)
        ],
    )


def test_lateness_truncates_time_difference_to_whole_seconds(spark):
    docks_df = create_readings_df(spark, ["10:15:01.1"], ["10:00:00.9"], ["09:59:59"])
    assert collect_sorted(quality.late_readings(docks_df)) == [
        (time_at("09:00"), 1, 1, 0, 902),
        (time_at("10:00"), 2, 0, 0, 900),
    ]


def test_coverage_reports_zeros_for_station_without_readings(spark):
    docks_df = create_readings_df(spark, ["10:00"], ["10:00"], ["10:14"], ["11:00"])
    result_df = quality.reading_coverage(
        create_df(spark, STATIONS, [station(1), station(2)]), docks_df
    )
    assert collect_sorted(result_df.drop("dt")) == [
        (1, 4, 1, 2, 46 * 60),
        (2, 0, 0, 0, None),
    ]


def test_flow_deltas_span_hour_boundaries_and_invalid_readings_but_not_long_gaps(spark):
    docks_df = create_readings_df(
        spark, ["09:40", 9], ["09:50", -1], ["10:00", 6], ["10:00", 7], ["10:20:01", 0]
    )
    assert collect_sorted(usage.station_hourly_flows(docks_df)) == [
        (1, time_at("10:00"), 2, 3, 1, -2)
    ]


def test_outage_spans_out_of_service_statuses_and_can_be_open_ended(spark):
    statuses = {
        "08:00": "Planned",
        "09:00": None,
        "10:00": "Not In Service",
        "11:00": " in service",
        "12:00": "",
    }
    result_df = stations.service_outages(
        create_readings_df(
            spark, *([time_str, 0, 0, status] for time_str, status in statuses.items())
        )
    )
    assert collect_sorted(
        result_df, "first_id", "first_status", "down_seconds", "readings"
    ) == [
        (0, "Planned", 3 * 3_600, 2),
        (4, "", None, 1),
    ]


def test_shortage_period_spans_midnight_but_not_missing_interval(spark):
    times = time_at("23:45"), time_at("00:00", days=1), time_at("00:30", days=1)
    result_df = supply.shortage_spells(
        create_df(
            spark, AVAILABILITY, [make_interval(1, time, bikes=0) for time in times]
        )
    )
    assert collect_sorted(result_df, "spell_start", "intervals") == [
        (times[0], 2),
        (times[2], 1),
    ]


def test_gaps_are_forward_filled_completely_or_skipped(spark):
    rows = [
        make_interval(1, time_at(time_str), bikes)
        for bikes, time_str in enumerate(["08:00", "10:00", "12:15"])
    ]
    result_df = supply.fill_short_gaps(create_df(spark, AVAILABILITY, rows))
    expected = [
        (time_at("08:00") + timedelta(minutes=15 * step), 0) for step in range(1, 8)
    ]
    assert collect_sorted(result_df, "time_interval", "available_bikes") == expected


def test_rolling_window_covers_seven_calendar_days(spark):
    rows = [
        make_interval(1, TEST_DAY, bikes=0),
        make_interval(1, time_at("10:00", days=6)),
        make_interval(1, time_at("10:00", days=7)),
    ]
    actual = collect_sorted(
        supply.station_daily_service(create_df(spark, AVAILABILITY, rows)),
        "dt",
        "empty_share_7d",
    )
    assert [share for _, share in actual] == [1.0, 0.5, 0.0]


def test_main_summary_ignores_nulls_and_breaks_ties_by_code_point(spark):
    summaries = [None, None, None, "cloudy", "Rain", "cloudy", "Rain"]
    rows = [
        make_weather_row("07302", TEST_DAY + timedelta(hours=i), summary=summary)
        for i, summary in enumerate(summaries)
    ]
    assert (
        weather.daily_weather(create_df(spark, WEATHER, rows)).first().main_summary
        == "Rain"
    )


def create_polls_df(spark, *polls):
    return distinct_payloads(create_df(spark, SNAPSHOTS, polls), SNAPSHOTS)


def test_rollup_excludes_readings_with_null_station_id(spark):
    docks_df = create_df(
        spark, DOCKS, [make_reading(1, None, TEST_DAY), make_reading(2, 0, TEST_DAY)]
    )
    assert collect_sorted(filter_keyed(docks_df), "id") == [(2,)]
    assert collect_sorted(rollup_intervals(docks_df), "station_id") == [(0,)]


def test_reading_accounting_assigns_first_matching_outcome(spark):
    rows = [
        (9, "10:00", None),
        (9, "10:15", None),
        (2, "10:01", "Planned"),
        (2, "10:02", None),
    ]
    rows += [
        (1, "10:15", None),
        (1, "10:20", "in service"),
        (1, "10:29", "In Service"),
        (1, "10:29", None),
    ]
    docks_df = create_df(
        spark,
        DOCKS,
        [
            make_reading(i, station_id, time_at(time_str), status=status)
            for i, (station_id, time_str, status) in enumerate(rows)
        ],
    )
    result_df = quality.rollup_reading_accounting(
        docks_df, create_df(spark, STATIONS, [station(1), station(2, name=None)])
    )
    assert collect_sorted(result_df.drop("dt")) == [
        ("nameless_station", 2, 1),
        ("on_the_hour", 1, 1),
        ("other_status", 2, 1),
        ("unknown_station", 1, 1),
        ("used", 2, 1),
    ]


def test_drift_audit_uses_first_location_and_treats_missing_lookup_as_nulls(spark):
    current_location = {"latitude": 40.7, "longitude": -74.0, "zip": "10001"}
    rows = [
        make_interval(1, time_at("10:00"), **current_location),
        make_interval(
            1,
            time_at("10:15"),
            **current_location,
            station_name="station 1",
            hood="Alder",
        ),
        make_interval(1, time_at("11:00"), **current_location),
        make_interval(1, time_at("10:00", days=1), **current_location),
        make_interval(2, time_at("10:00"), latitude=1),
    ]
    result_df = quality.availability_drift_audit(
        create_df(spark, AVAILABILITY, rows),
        create_df(spark, STATIONS, [station(1)]),
        create_df(
            spark,
            STATION_LOCATIONS,
            [make_location(2, 1, "10002"), make_location(1, 1, "10001")],
        ),
        create_df(spark, WEATHER, [make_weather_row("10001", time_at("11:00"))]),
    )
    assert collect_sorted(result_df) == [
        (1, TEST_DAY.date(), 3, 1, 0, 1, 1),
        (2, TEST_DAY.date(), 1, 1, 1, 0, 0),
    ]


def test_station_version_spans_feed_absence_and_closes_on_case_change(spark):
    names = [
        ("13:00", "A"),
        ("09:00", "A"),
        ("10:00", "lost tie"),
        ("10:00", "A"),
        ("12:00", "a"),
    ]
    polls = [
        make_poll(poll_id, time_at(time_str), entry(1, stationName=name))
        for poll_id, (time_str, name) in enumerate(names)
    ]
    result_df = stations.build_station_history(
        create_polls_df(spark, *polls, polls[1], make_poll(9, time_at("09:30")))
    )
    epoch_9am, epoch_noon, epoch_1pm = (
        to_epoch_seconds(time_at(time_str)) for time_str in ("09:00", "12:00", "13:00")
    )
    assert collect_sorted(result_df, "version", "name", "valid_from", "valid_to") == [
        (1, "A", epoch_9am, epoch_noon),
        (2, "a", epoch_noon, epoch_1pm),
        (3, "A", epoch_1pm, None),
    ]


def test_station_is_marked_left_only_when_absent_over_two_hours(spark):
    early_poll = make_poll(1, time_at("09:59:59"), entry(1), entry(1), entry(5))
    polls_df = create_polls_df(
        spark,
        early_poll,
        early_poll,
        make_poll(2, time_at("10:00"), entry(2)),
        make_poll(3, time_at("12:00"), entry(3), entry(-4)),
    )
    result_df = stations.feed_membership_changes(
        polls_df, create_df(spark, STATIONS, map(station, (1, 2, 3, 4)))
    )
    fetched_at = early_poll["fetched_at"]
    assert collect_sorted(result_df) == [
        (1, "left", fetched_at, fetched_at, 1),
        (4, "absent", None, None, 0),
        (5, "added", fetched_at, fetched_at, 1),
    ]


def test_schema_drift_counts_explicit_nulls_but_not_nested_fields(spark):
    first_poll = make_poll(
        1, time_at("10:00"), {"id": 1}, {"id": 2.5, "ID": {"inner": 1}}, None, 7
    )
    result_df = quality.feed_schema_drift(
        create_polls_df(
            spark,
            first_poll,
            first_poll,
            make_poll(2, time_at("11:00"), {"id": 3}, {"id": None}),
        )
    )
    epoch_10am = to_epoch_seconds(time_at("10:00"))
    epoch_11am = to_epoch_seconds(time_at("11:00"))
    assert collect_sorted(result_df) == [
        ("ID", "object", 1, 1, epoch_10am, epoch_10am, False),
        ("id", "null", 1, 1, epoch_11am, epoch_11am, True),
        ("id", "number", 3, 2, epoch_10am, epoch_11am, True),
    ]


def test_feed_health_counts_duplicate_failed_and_out_of_order_polls(spark):
    first_poll = make_poll(1, time_at("10:00"), entry(1), None)
    failed_poll = make_poll(3, time_at("11:00")) | {"body": "<html>"}
    result_df = quality.feed_health(
        create_polls_df(
            spark,
            first_poll,
            first_poll,
            make_poll(2, time_at("11:00")),
            failed_poll,
            make_poll(4, time_at("10:59:59")),
        )
    )
    assert collect_sorted(result_df) == [
        (time_at("10:00"), 2, 1, 0, 2, 1, 1),
        (time_at("11:00"), 2, 0, 1, 0, 0, 0),
    ]


def test_emptiest_stations_requires_twenty_rush_hour_intervals_and_breaks_ties_by_lowest_id(
    spark,
):
    rush_times = [
        time_at(f"{hour_of_day:02d}:{minute:02d}")
        for hour_of_day in (7, 8, 9, 16, 18)
        for minute in (0, 15, 30, 45)
    ]
    empty_counts = {1: 5, 2: 10, 3: 5, 4: 0, 5: 20, 6: 20}
    rows = [
        make_interval(
            station_id,
            time,
            int(i >= empty_count),
            borough=None if station_id == 6 else "North",
            station_name=str(i),
        )
        for station_id, empty_count in empty_counts.items()
        for i, time in enumerate(rush_times[station_id == 5 :])
    ]
    rows += [
        make_interval(5, time, 0, borough="North")
        for time in (time_at("06:45"), time_at("10:00"), time_at("08:00", days=4))
    ]
    assert collect_sorted(
        supply.emptiest_stations(create_df(spark, AVAILABILITY, rows))
    ) == [
        ("North", 1, 2, "19", 20, 10, 0.5),
        ("North", 2, 1, "19", 20, 5, 0.25),
        ("North", 3, 3, "19", 20, 5, 0.25),
    ]


def test_anomaly_must_exceed_both_thresholds_with_at_least_eight_samples(spark):
    bikes_by_station = {
        1: [10, 10, 10, 10, 10, 10, 15, 16],
        2: [0, 8, 8, 9, 12, 12, 13, 20],
        3: [1, 1, 1, 1, 1, 1, 30, -1],
    }
    times = [
        time_at(f"10:{minute:02d}", day) for day in (0, 1) for minute in (0, 15, 30, 45)
    ]
    rows = [
        make_interval(station_id, time, bikes)
        for station_id, counts in bikes_by_station.items()
        for time, bikes in zip(times, counts)
    ]
    result_df = supply.availability_anomalies(
        create_df(
            spark, AVAILABILITY, [*rows, make_interval(1, time_at("10:00", days=4), 40)]
        )
    )
    assert collect_sorted(result_df) == [
        (1, times[7], 16, 10.0, 0.0),
        (2, times[0], 0, 10.5, 2.5),
    ]


def test_rain_effect_compares_only_within_station_and_hour_of_day(spark):
    hourly_data = {
        (0, 10): (0.01, [5, 4, 5]),
        (1, 10): (0, [0, 6]),
        (2, 10): (0, [9, -1, 7]),
        (0, 11): (1, [0, 9]),
    }
    hourly_data |= {(3, 10): (1, [3]), (4, 10): (1, [0, 20])}
    rows = [
        (time_at(f"{hour_of_day}:0{minute}", day), bikes)
        for (day, hour_of_day), (_, counts) in hourly_data.items()
        for minute, bikes in enumerate(counts)
    ]
    weather_rows = [
        make_weather_row(
            "10001",
            time_at(f"{hour_of_day}:00", day),
            "predicted" if day == 4 else "observed",
            precip_intensity=precip,
        )
        for (day, hour_of_day), (precip, _) in hourly_data.items()
    ]
    result_df = weather.rain_effect_on_turnover(
        create_df(
            spark,
            DOCKS,
            [make_reading(reading_id, 1, *row) for reading_id, row in enumerate(rows)],
        ),
        create_df(spark, STATION_LOCATIONS, [make_location(1, 1, "10001")]),
        create_df(spark, WEATHER, weather_rows),
    )
    assert collect_sorted(result_df) == [("10001", 1, 2.0, 4.0, 0.5)]


def test_forecast_accuracy_uses_latest_observation_and_six_hour_lead_time_buckets(
    spark,
):
    epoch_noon = to_epoch_seconds(time_at("12:00"))
    weather_by_offset = {
        -21_600: (55, 0.004),
        -21_599: (53, 0.005),
        3_600: (46, 0),
        3_601: (99, 1),
        7_200: (50, 0),
    }
    responses = [
        forecast(
            response_id,
            "10001",
            epoch_noon + fetch_offset,
            hour(epoch_noon, temperature=0),
            hour(epoch_noon, temperature=temperature, precipIntensity=precip),
        )
        for response_id, (fetch_offset, (temperature, precip)) in enumerate(
            weather_by_offset.items()
        )
    ]
    result_df = weather.forecast_accuracy(
        distinct_payloads(create_df(spark, FORECASTS, responses * 2), FORECASTS)
    )
    assert collect_sorted(result_df) == [
        ("10001", 0, 2, -0.5, 3.5, pytest.approx(12.5**0.5), 1),
        ("10001", 6, 1, 5, 5, 5, 0),
    ]


def test_outlook_applies_eight_transitions_and_treats_states_without_transitions_as_absorbing(
    spark,
):
    counts_by_time = {
        "08:00": (4, 5),
        "08:15": (4, 5),
        "08:30": (0, 0),
        "09:00": (3, 5),
        "09:15": (3, 0),
    }
    result_df = station_state_outlook(
        create_df(
            spark,
            AVAILABILITY,
            [
                make_interval(1, time_at(time_str), *counts)
                for time_str, counts in counts_by_time.items()
            ],
        )
    )
    assert collect_sorted(result_df) == [
        (1, "low", 1, 0, 1),
        (1, "normal", 2, 1 - 0.5**8, 0),
    ]


def test_grouping_level_distinguishes_null_location_from_subtotal(spark):
    rows = [
        make_interval(1, TEST_DAY, 0, 3, borough="North", hood="Alder"),
        make_interval(2, TEST_DAY, 2, 1, borough="North"),
    ]
    rows += [
        make_interval(3, TEST_DAY, 4, 0),
        make_interval(4, TEST_DAY, 9, None),
        make_interval(5, TEST_DAY, station_status="Planned"),
    ]
    assert collect_sorted(
        supply.place_supply_totals(create_df(spark, AVAILABILITY, rows)).drop(
            "time_interval"
        )
    ) == [
        ("borough", None, None, 1, 4, 0, 0),
        ("borough", "North", None, 2, 2, 4, 1),
        ("hood", None, None, 1, 4, 0, 0),
        ("hood", "North", None, 1, 2, 1, 0),
        ("hood", "North", "Alder", 1, 0, 3, 1),
        ("network", None, None, 3, 6, 4, 1),
    ]


def test_weather_is_interpolated_across_four_hours_but_not_five(spark):
    known_hours = [
        ("08:00", "observed", 40),
        ("12:00", "predicted", 41),
        ("17:00", "observed", 0),
        ("19:00", "observed", 3),
    ]
    rows = [
        make_weather_row("10001", time_at(time_str), status, temperature=temperature)
        for time_str, status, temperature in known_hours
    ]
    result_df = weather.interpolate_weather_gaps(
        create_df(spark, WEATHER, [*rows, make_weather_row("10002", time_at("21:00"))])
    )
    assert collect_sorted(result_df, "timestamp", "temperature", "both_observed") == [
        (time_at("09:00"), 40.25, False),
        (time_at("10:00"), 40.5, False),
        (time_at("11:00"), 40.75, False),
        (time_at("18:00"), 1.5, True),
    ]
