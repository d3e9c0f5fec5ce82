"""Models and estimates against held-out data, known truths and direct computation."""

import random
from datetime import timedelta
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    TEST_DAY,
    METRES_PER_DEGREE,
    time_at,
    to_epoch_seconds,
    forecast,
    create_df,
    hour,
    make_interval,
    make_location,
    make_reading,
    collect_sorted,
    run_sql,
    station,
    append_rows,
    make_weather_row,
)
from velotide import Export
from velotide.functions.clock import wall_clock
from velotide.jobs import products
from velotide.models import demand, hour_ahead, profiles, weather
from velotide.plans.payloads import distinct_payloads
from velotide.queries import models as queries
from velotide.queries import operations, operations_sql
from velotide.queries.defaults import HELD_OUT_FROM
from velotide.queries.inputs_sql import HAS_BIKE_COUNT, HAS_BOTH_COUNTS
from velotide.reports import usage
from velotide.schemas import (
    AVAILABILITY,
    DOCKS,
    FORECASTS,
    STATION_LOCATIONS,
    STATIONS,
    WEATHER,
)


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


def get_lagged_pairs(folder, minutes):
    """Each usable availability row beside the bikes of its station's usable row `minutes` earlier."""
    return run_sql(
        folder,
        f"""WITH usable AS (SELECT * FROM availability WHERE {HAS_BIKE_COUNT})
        SELECT b.*, a.available_bikes AS earlier_bikes FROM usable a
        JOIN usable b ON b.station_id = a.station_id AND b.time_interval = a.time_interval + INTERVAL {minutes} MINUTES
        ORDER BY b.station_id, b.time_interval""",
    ).to_pandas()


def test_the_bike_forecast_beats_no_change_on_held_out_days(spark, folder):
    warehouse = Export(spark, folder).draft(AVAILABILITY)
    found = (
        products.train_bike_forecast(warehouse, HELD_OUT_FROM)
        .orderBy(*AVAILABILITY.key)
        .toArrow()
        .to_pandas()
    )
    cases = get_lagged_pairs(folder, 60).query("time_interval >= @HELD_OUT_FROM")
    assert (
        found.iloc[:, :4].values.tolist()
        == cases[
            [*AVAILABILITY.key, "available_bikes", "earlier_bikes"]
        ].values.tolist()
    )
    assert (found.predicted_bikes >= 0).all()

    model, baseline = (
        ((found[name] - found.actual_bikes) ** 2).mean()
        for name in ("predicted_bikes", "baseline_bikes")
    )
    assert model**0.5 < 0.85 * baseline**0.5
    report = spark.read.parquet(f"{warehouse.root}/bike_forecast_errors").first()
    assert (report.model_mse, report.no_change_mse) == pytest.approx((model, baseline))


def test_the_chance_of_no_bikes_beats_the_usual_share_and_repeats(spark, folder):
    first, second = (
        collect_sorted(queries.predict_empty_station(spark, folder)) for _ in range(2)
    )
    assert first == second
    cases = get_lagged_pairs(folder, 60).query("time_interval >= @HELD_OUT_FROM")
    assert [row[:3] for row in first] == list(
        zip(cases.station_id, cases.time_interval, cases.available_bikes == 0)
    )
    is_empty, chance = np.array([row[2:] for row in first], dtype=float).T
    usual = (
        get_lagged_pairs(folder, 60)
        .query("time_interval < @HELD_OUT_FROM")
        .available_bikes
        == 0
    ).mean()
    assert ((0 <= chance) & (chance <= 1)).all()
    assert np.mean((chance - is_empty) ** 2) < 0.5 * np.mean((usual - is_empty) ** 2)


@pytest.mark.parametrize(
    "target", [hour_ahead.BIKES, hour_ahead.EMPTY], ids=["bikes", "empty"]
)
def test_a_forecast_uses_no_count_newer_than_an_hour(spark, data_dir, tmp_path, target):
    rows = Export(spark, data_dir / "sf0.001").read(AVAILABILITY)
    moment = HELD_OUT_FROM + timedelta(hours=9)
    too_new = F.col("time_interval") > wall_clock(moment - timedelta(hours=1))
    counts = {name: F.col(name) for name in ("available_bikes", "available_docks")}
    altered = rows.withColumns(
        {
            name: F.when(too_new & (n >= 0), 2 * n + 1).otherwise(n)
            for name, n in counts.items()
        }
    )
    forecasts = []
    for name, table in {"true": rows, "altered": altered}.items():
        scored, _ = hour_ahead.backtest(
            table, target, HELD_OUT_FROM, str(tmp_path / name)
        )
        forecasts.append(
            collect_sorted(
                scored.where(F.col("time_interval") <= wall_clock(moment)),
                *AVAILABILITY.key,
                "forecast",
            )
        )
    assert forecasts[0] and forecasts[0] == forecasts[1]


@pytest.mark.parametrize("history", [0, 12])
def test_an_unseen_station_gets_a_forecast_even_from_a_flat_or_missing_history(
    warehouse, history
):
    past = [
        make_interval(1, TEST_DAY + timedelta(minutes=15 * step))
        for step in range(history)
    ]
    append_rows(
        warehouse,
        AVAILABILITY,
        [
            *past,
            *(
                make_interval(2, time_at(clock, days=1), 3, None)
                for clock in ("09:00", "10:00")
            ),
        ],
    )
    cutoff = time_at("00:00", days=1)
    assert collect_sorted(
        products.train_bike_forecast(warehouse, cutoff), "station_id", "predicted_bikes"
    ) == [(2, 3.0)]
    assert collect_sorted(
        products.train_empty_forecast(warehouse, cutoff), "station_id", "p_empty"
    ) == [(2, 0.0)]


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_station_types_are_tight_and_repeat(spark, data_dir, size):
    folder = data_dir / size
    found, again = (
        collect_sorted(queries.cluster_station_profiles(spark, folder))
        for _ in range(2)
    )
    assert [row[2] for row in found] == [row[2] for row in again]
    hourly = run_sql(
        folder,
        f"""SELECT station_id, list(fill ORDER BY hour) AS fills FROM (
            SELECT station_id, hour(time_interval) AS hour,
                avg(available_bikes / (available_bikes + available_docks)) AS fill
            FROM availability
            WHERE {HAS_BOTH_COUNTS} AND available_bikes + available_docks > 0 AND isodow(time_interval) <= 5
            GROUP BY ALL
        ) GROUP BY ALL HAVING count(*) = 24 ORDER BY station_id""",
    ).to_pydict()
    ids, mean_fill, cluster, distance = map(np.array, zip(*found))
    fills = np.array(hourly["fills"])
    shapes = fills - fills.mean(axis=1, keepdims=True)
    to_means = np.array(
        [
            np.linalg.norm(shapes - shapes[cluster == k].mean(axis=0), axis=1)
            for k in range(4)
        ]
    ).T

    assert ids.tolist() == hourly["station_id"]
    assert mean_fill == pytest.approx(fills.mean(axis=1))
    assert distance == pytest.approx(to_means[range(len(ids)), cluster])
    assert (to_means.argmin(axis=1) == cluster).mean() >= 0.98
    assert (distance**2).sum() <= 0.5 * ((shapes - shapes.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize("peaks", [[], [3, 3], [3] * 30 + [8, 12, 20]])
def test_each_of_a_few_profiles_gets_its_own_cluster(spark, peaks):
    rows = [
        make_interval(id, TEST_DAY + timedelta(hours=h), int(h == peak))
        for id, peak in enumerate(peaks)
        for h in range(24)
    ]
    members, means = profiles.cluster_station_profiles(
        create_df(spark, AVAILABILITY, [*rows, make_interval(99, TEST_DAY)])
    )
    assert collect_sorted(means, "stations") == sorted(
        (len(list(same)),) for _, same in groupby(peaks)
    )
    assert [row.distance for row in members.collect()] == pytest.approx(
        [0] * len(peaks)
    )


def test_the_turnover_model_is_ordinary_least_squares(spark, folder):
    rows = get_lagged_pairs(folder, 15).dropna(
        subset=["borough", "temperature", "precip_intensity", "wind_speed"]
    )
    rows = rows[
        (rows.weather_status == "observed") & rows.time_interval.dt.hour.between(7, 18)
    ]
    expected = []
    for borough, cases in rows.groupby("borough"):
        inputs = np.column_stack(
            [
                np.ones(len(cases)),
                cases.temperature,
                cases.precip_intensity > 0,
                cases.wind_speed,
            ]
        )
        movement = (cases.available_bikes - cases.earlier_bikes).abs()
        weights, squares, _, _ = np.linalg.lstsq(inputs.astype(float), movement)
        if len(cases) >= 100:
            expected.append(
                pytest.approx(
                    (borough, len(cases), *weights, (squares[0] / len(cases)) ** 0.5)
                )
            )
    assert collect_sorted(queries.fit_weather_turnover_model(spark, folder)) == expected


def test_the_turnover_model_has_no_coefficients_where_they_are_not_unique(
    spark, uncoalesced
):
    chance = random.Random(8)
    skies = {
        "always dry": lambda t: (t, 0, chance.randrange(20)),
        **{
            f"steady wind {n}": lambda t, n=n: (t, chance.randrange(2), 1.1 * n + 0.07)
            for n in range(10)
        },
        "varied": lambda t: (t, chance.randrange(2), chance.randrange(20)),
        "wind follows warmth": lambda t: (t, chance.randrange(2), 0.3 * t + 1.1),
    }
    rows = [
        make_interval(
            id,
            time_at("07:00") + timedelta(minutes=15 * step),
            chance.randrange(9),
            borough=name,
        )
        | dict(
            zip(
                ("temperature", "precip_intensity", "wind_speed"),
                sky(chance.randrange(400, 700) / 10),
            )
        )
        | {"weather_status": "observed"}
        for id, (name, sky) in enumerate([*skies.items()] * 4)
        for step in range(48 - id % 5)
    ]
    fits = collect_sorted(
        weather.weather_turnover_model(create_df(spark, AVAILABILITY, rows))
    )
    assert [(row[0], row.count(None)) for row in fits] == [
        (name, 0 if name == "varied" else 5) for name in skies
    ]


def test_forecasts_that_all_had_one_lead_teach_no_correction(spark, uncoalesced):
    times = [to_epoch_seconds(TEST_DAY) + 3_600 * step for step in range(60)]
    predicted = [
        forecast(time, "07302", time - 4_001, hour(time, temperature=50 + time % 7))
        for time in times
    ]
    observed = [
        forecast(-time, "07302", time + 7_200, hour(time, temperature=40))
        for time in times[:-1]
    ]
    responses = distinct_payloads(
        create_df(spark, FORECASTS, predicted + observed), FORECASTS
    )
    (row,) = weather.correct_forecast_temperature(responses).collect()
    assert row.corrected_temperature == row.forecast_temperature


@pytest.mark.parametrize("size", ["sf0.001", "sf0.1"])
def test_sketched_station_counts_are_close(spark, data_dir, size):
    folder = data_dir / size
    exact = sorted(
        tuple(row.values())
        for row in run_sql(folder, operations_sql.EXACT_STATION_COUNTS).to_pylist()
    )
    found = collect_sorted(operations.approx_empty_stations(spark, folder))
    assert [row[:3] for row in found] == [row[:3] for row in exact]
    assert [row[3:] for row in found] == [
        pytest.approx(row[3:], rel=0.03) for row in exact
    ]


def test_stored_sketches_outlive_their_readings(spark, warehouse):
    append_rows(
        warehouse,
        DOCKS,
        [make_reading(1, 1, time_at("09:00"), 0), make_reading(2, 1, time_at("10:00"))],
    )
    products.write_station_sketches(warehouse)
    warehouse.table(DOCKS).replace(
        create_df(spark, DOCKS, [make_reading(3, 2, time_at("09:00", days=1))])
    )
    counts = products.write_station_sketches(
        warehouse, since=time_at("12:00", days=1)
    ).where("grain = 'day'")
    assert collect_sorted(counts.drop("grain")) == [
        (TEST_DAY, 2, 1, 1),
        (time_at("00:00", days=1), 1, 1, 0),
    ]


def test_sketches_of_many_stations_ignore_repeats_and_partitioning(spark):
    docks = spark.range(150_000).selectExpr(
        "id DIV 2 AS station_id",
        "make_timestamp_ntz(2019, 5, 7, int(id % 3), 0, 0) AS created_at",
        "'In Service' AS station_status",
        "int(id % 4) AS available_bikes",
    )
    once, repeated = (
        collect_sorted(
            usage.count_sketched_stations(
                usage.build_hourly_station_sketches(rows)
            ).drop("readings")
        )
        for rows in (docks, docks.union(docks).repartition(5))
    )
    assert once == repeated
    assert once[0][2:] == pytest.approx((75_000, 37_500), rel=0.03)


@pytest.fixture
def draining(spark):
    """Stations 1 and 3 lose a bike every ten minutes, are empty from 10:00 to 14:00, and so turn away 24 riders a day.

    Station 2, a hundred metres from station 1, always has bikes.
    """
    times = [
        (step, time_at("06:00", day) + timedelta(minutes=10 * step))
        for day in range(3)
        for step in range(49)
    ]
    rows = [
        (id, time, 9 if id == 2 else max(24 - step, 0))
        for id in (1, 2, 3)
        for step, time in times
    ]
    latitudes = {1: 40.7, 2: 40.7 + 100 / METRES_PER_DEGREE, 3: None}
    return (
        create_df(spark, DOCKS, [make_reading(n, *row) for n, row in enumerate(rows)]),
        create_df(
            spark,
            STATIONS,
            [
                station(id, latitude=latitude, total_docks=30)
                for id, latitude in latitudes.items()
            ],
        ),
        create_df(spark, STATION_LOCATIONS, []),
        create_df(spark, WEATHER, []),
    )


def test_a_station_that_drains_needs_room_for_its_whole_demand(draining):
    advice = {
        row.station_id: row for row in demand.station_size_advice(*draining).collect()
    }
    assert (
        advice[1].bikes_needed == advice[1].docks_needed == pytest.approx(48, rel=0.2)
    )
    assert advice[1].spare_docks < 0
    assert advice[2].docks_needed <= 1


def assert_stock_fits(docks, stations, locations, weather):
    advice = demand.station_size_advice(docks, stations, locations, weather)
    days = (
        demand.daily_swings(docks, locations, weather)
        .join(advice, "station_id")
        .collect()
    )
    assert days and all(
        day.fall <= day.bikes_needed <= day.docks_needed - day.rise for day in days
    )
    return days


def test_a_station_that_drains_one_day_and_fills_another_needs_room_for_both(spark):
    changes = {0: -1, 4: 1}
    times = [
        (day, step, time_at("06:00", day) + timedelta(minutes=10 * step))
        for day in changes
        for step in range(25)
    ]
    rows = [
        make_reading(n, 1, time, 30 + changes[day] * step)
        for n, (day, step, time) in enumerate(times)
    ]
    tables = {DOCKS: rows, STATIONS: [station(1)], STATION_LOCATIONS: [], WEATHER: []}
    days = assert_stock_fits(
        *(create_df(spark, spec, rows) for spec, rows in tables.items())
    )
    assert days[0].docks_needed > 1.5 * max(day.rise + day.fall for day in days) > 10


def test_every_sample_station_can_hold_its_stock_on_every_day(spark, folder):
    assert_stock_fits(
        *map(Export(spark, folder).read, (DOCKS, STATIONS, STATION_LOCATIONS, WEATHER))
    )


def test_a_full_station_turns_away_fewer_returns_in_the_rain(spark):
    """From 06:00 a station gains 2 bikes every ten minutes, or 1 on wet days, until it is full at 10:00."""
    gains = {day: 1 + day % 2 for day in (0, 1, 2, 3)}
    times = [
        (day, step, time_at("06:00", day) + timedelta(minutes=10 * step))
        for day in gains
        for step in range(49)
    ]
    rows = [
        (id, time, gains[day] * max(24 - step, 0))
        for id in range(4)
        for day, step, time in times
    ]
    hours = [
        (day, time_at(f"{hour:02d}:00", day)) for day in gains for hour in range(24)
    ]
    found = demand.estimate_unmet_demand(
        create_df(
            spark,
            DOCKS,
            [
                make_reading(n, id, time, 60 - free, free)
                for n, (id, time, free) in enumerate(rows)
            ],
        ),
        create_df(spark, STATIONS, map(station, range(4))),
        create_df(
            spark,
            STATION_LOCATIONS,
            [make_location(id, id, "10001") for id in range(4)],
        ),
        create_df(
            spark,
            WEATHER,
            [
                make_weather_row("10001", time, precip_intensity=2 - gains[day])
                for day, time in hours
            ],
        ),
    )
    wet, dry, *_ = found.where("station_id = 0").orderBy("dt").collect()
    assert (wet.returns, dry.returns, wet.hours_full) == (
        24,
        48,
        pytest.approx(4 + 5 / 60),
    )
    assert (wet.unmet_returns, dry.unmet_returns) == pytest.approx((24, 48), rel=0.25)
    assert (dry.unmet_pickups, dry.lost_rides) == (0, pytest.approx(dry.unmet_returns))


def test_unmet_demand_recovers_a_known_rate_and_credits_a_neighbour(draining):
    found = demand.estimate_unmet_demand(*draining)
    days = {
        row.station_id: row
        for row in found.where(F.col("dt") == TEST_DAY.date()).collect()
    }
    assert (days[1].pickups, days[1].hours_empty) == (24, pytest.approx(4 + 5 / 60))
    assert days[1].unmet_pickups == pytest.approx(24, rel=0.25)
    assert days[1].lost_rides == pytest.approx(0.25 * days[1].unmet_pickups)
    assert days[3].lost_rides == pytest.approx(days[3].unmet_pickups)
    assert days[2].lost_rides == 0


def test_ride_rates_predict_hours_that_they_were_not_fitted_on(spark, folder):
    export = Export(spark, folder)
    exposure = demand.station_exposure(export.read(DOCKS))
    hidden = exposure.selectExpr(
        "*",
        "rides AS true_rides",
        "open_hours AS hours",
        "day(hour_start) = 31 AS held_out",
    )
    hidden = hidden.withColumns(
        {name: F.expr(f"IF(held_out, 0, {name})") for name in ("rides", "open_hours")}
    )
    rows = (
        demand.fit_rates(hidden, export.read(STATION_LOCATIONS), export.read(WEATHER))
        .toArrow()
        .to_pandas()
    )
    flat_rate = rows.rides.sum() / rows.open_hours.sum()
    test = rows[rows.held_out]
    model, flat = (
        ((rate * test.hours - test.true_rides) ** 2).mean()
        for rate in (test.rate, flat_rate)
    )
    assert model < 0.6 * flat
