"""Test the iterative station network reports against pure Python reference implementations."""

import random
from datetime import timedelta
from itertools import combinations, count

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    TEST_DAY,
    METRES_PER_DEGREE,
    time_at,
    create_df,
    make_interval,
    make_location,
    haversine_metres,
    make_reading,
    collect_sorted,
    run_sql,
    station,
    make_weather_row,
)
from velotide.operators import proximity, transfers
from velotide.queries import network as queries
from velotide.reports import network, rebalancing
from velotide.schemas import AVAILABILITY, DOCKS, STATION_LOCATIONS, STATIONS, WEATHER
from velotide.session import checkpoint


def make_station_north(id, distance_m):
    return station(id, latitude=round(40.7 + distance_m / METRES_PER_DEGREE, 8))


def get_positioned_stations(stations):
    return {
        s["id"]: s
        for s in stations
        if None not in (coords := (s["latitude"], s["longitude"])) and coords != (0, 0)
    }


def reference_zip_propagation(stations, locations):
    stations = get_positioned_stations(stations)
    first_zips = {
        row["station_id"]: row["zip"]
        for row in sorted(locations, key=lambda row: -row["id"])
    }
    known_zips = {
        id: first_zips[id] for id in stations if first_zips.get(id) is not None
    }
    result = {
        id: (id, None, None, None, None) for id in stations if id not in known_zips
    }
    for iteration in count(1):
        nearest_donors = {
            id: min(
                (haversine_metres(stations[id], stations[donor]), donor)
                for donor in known_zips
            )
            for id in stations.keys() - known_zips.keys()
        }
        imputed = {
            id: (id, known_zips[donor], donor, distance, iteration)
            for id, (distance, donor) in nearest_donors.items()
            if distance <= 400
        }
        if not imputed:
            return sorted(result.values())
        result |= imputed
        known_zips |= {id: row[1] for id, row in imputed.items()}


def reference_rebalance(readings, stations):
    stations = get_positioned_stations(stations)
    latest = {
        row["station_id"]: row
        for row in sorted(readings, key=lambda row: (row["created_at"], row["id"]))
    }
    excess = {}
    for id, row in latest.items():
        counts = row["available_bikes"], row["available_docks"]
        in_service = (row["station_status"] or "").strip(" ").lower() == "in service"
        if id in stations and in_service and None not in counts and min(counts) >= 0:
            excess[id] = counts[0] - sum(counts) // 2
    routes = [
        (haversine_metres(stations[a], stations[b]), a, b)
        for a in excess
        for b in excess
        if excess[a] > 0 > excess[b]
    ]
    moves = []
    for distance, a, b in sorted(routes):
        if distance <= 1_000 and (bikes := min(excess[a], -excess[b])):
            excess[a] -= bikes
            excess[b] += bikes
            moves.append((a, b, bikes, distance))
    return sorted(moves)


def sample(data_dir, *table_names):
    return [
        run_sql(data_dir / "sf0.01", f"SELECT * FROM {name}").to_pylist()
        for name in table_names
    ]


def test_zip_imputation_matches_reference_on_sample_data(spark, data_dir):
    result_df = queries.impute_missing_zips(spark, data_dir / "sf0.01")
    assert collect_sorted(result_df) == reference_zip_propagation(
        *sample(data_dir, "stations", "station_locations")
    )


def test_zip_imputation_is_transitive_and_breaks_ties_by_lowest_id(spark):
    stations = [
        make_station_north(id, distance)
        for id, distance in enumerate([1_600, 0, 400, 400, 800, 1_200, 2_001])
    ]
    stations += [station(7, latitude=0, longitude=0), station(8, longitude=None)]
    locations = [
        make_location(1, 0, "10001"),
        make_location(2, 1, ""),
        make_location(3, 2, None),
        make_location(4, 2, "10002"),
    ]
    result_df = network.spread_zips_to_unlocated(
        create_df(spark, STATIONS, stations),
        create_df(spark, STATION_LOCATIONS, locations),
    )
    assert collect_sorted(result_df) == [
        (2, "", 1, 400, 1),
        (3, "", 1, 400, 1),
        (4, "", 2, 400, 2),
        (5, "10001", 0, 400, 1),
        (6, None, None, None, None),
    ]


def test_rebalancing_matches_reference_on_sample_data(spark, data_dir):
    result_df = queries.plan_rebalancing(spark, data_dir / "sf0.01")
    assert collect_sorted(result_df) == reference_rebalance(
        *sample(data_dir, "docks", "stations")
    )


@pytest.mark.parametrize("max_cell_stations", [500, 10])
def test_rebalancing_matches_reference_for_colocated_stations(spark, max_cell_stations):
    rng = random.Random(6)
    distances = (
        [0] * 14 + [300] * 4 + [300.2] * 3 + [rng.randrange(2_500) for _ in range(20)]
    )
    stations = [
        make_station_north(id, distance)
        for id, distance in enumerate(rng.sample(distances, len(distances)))
    ]
    readings = [
        make_reading(id, id // 2, TEST_DAY, rng.randrange(-1, 30), rng.randrange(30))
        for id in range(2 * len(stations))
    ]
    result_df = rebalancing.rebalancing_plan(
        create_df(spark, DOCKS, readings),
        create_df(spark, STATIONS, stations),
        1_000,
        max_cell_stations,
    )
    assert collect_sorted(result_df) == reference_rebalance(readings, stations)


@pytest.fixture
def plan_and_passes(spark, monkeypatch):
    """Return a function that plans rebalancing for stations with the given excess bike counts.

    The function returns the moves, the number of passes over queues and route lists, and the input readings.
    """
    passes = []

    def counting_checkpoint(df):
        passes.append("amount" in df.columns)
        return checkpoint(df)

    for module in (transfers, rebalancing):
        monkeypatch.setattr(module, "checkpoint", counting_checkpoint)

    def run_rebalancing(stations, excess):
        readings = [
            make_reading(id, id, TEST_DAY, 10 + bikes, 10 - bikes)
            for id, bikes in enumerate(excess)
        ]
        result_df = rebalancing.rebalancing_plan(
            create_df(spark, DOCKS, readings), create_df(spark, STATIONS, stations)
        )
        return collect_sorted(result_df), sum(passes), readings

    return run_rebalancing


def test_colocated_stations_are_rebalanced_in_two_passes(plan_and_passes):
    moves, passes, _ = plan_and_passes(
        [make_station_north(id, 0) for id in range(240)], [4, -4] * 120
    )
    assert (moves, passes) == ([(id, id + 1, 4, 0) for id in range(0, 240, 2)], 2)


def test_surplus_and_deficit_clusters_are_rebalanced_without_cross_join(
    plan_and_passes,
):
    moves, passes, _ = plan_and_passes(
        [make_station_north(id, 300 * (id % 2)) for id in range(4_000)], [3, -3] * 2_000
    )
    assert (moves, passes) == ([(id, id + 1, 3, 300) for id in range(0, 4_000, 2)], 3)


def test_independent_towns_with_distinct_distances_need_no_extra_passes(
    plan_and_passes,
):
    rng, positions, excess = random.Random(9), [], []
    for town in range(50):
        gap = 100 + 13 * town
        layout = [(0, 1)] * 9 + [(gap, -1)] * 9 + [(-40, -1), (-gap - 50, -1)]
        positions += [20_000 * town + offset for offset, _ in layout]
        excess += [
            sign * (rng.randint(3, 9) if offset >= 0 else 1) for offset, sign in layout
        ]
    stations = [
        make_station_north(id, position) for id, position in enumerate(positions)
    ]
    moves, passes, readings = plan_and_passes(stations, excess)
    assert (moves, passes) == (reference_rebalance(readings, stations), 3)


@pytest.mark.parametrize(
    "spots", [{0: 1, 300: -1, -300: -1}, {0: 1, 300: -1, 600: 1, 900: -1}]
)
def test_rebalancing_matches_reference_for_equidistant_clusters(plan_and_passes, spots):
    rng = random.Random(7)
    positions = [*rng.choices(list(spots), k=14 * len(spots)), 120, 450]
    stations = [
        make_station_north(id, position) for id, position in enumerate(positions)
    ]
    moves, _, readings = plan_and_passes(
        stations,
        [spots.get(position, -1) * rng.randint(1, 9) for position in positions],
    )
    assert moves == reference_rebalance(readings, stations)


def test_weather_imputation_has_no_distance_limit_and_breaks_ties_by_lowest_station_id(
    spark,
):
    stations = [
        station(1, latitude=0, longitude=0),
        make_station_north(2, 0),
        make_station_north(3, -900),
        make_station_north(4, 900),
        make_station_north(5, 500_000),
    ]
    locations = [
        make_location(id, id, zip)
        for id, zip in enumerate(["home", "home", "south", "north", "far"], 1)
    ]
    weather = [
        make_weather_row(zip, time_at("08:00")) for zip in ("south", "north", "far")
    ]
    weather += [
        make_weather_row("far", time_at("09:00")),
        make_weather_row("home", time_at("10:00")),
    ]
    intervals = [
        make_interval(2, time_at(f"{hour:02d}:15"), zip="home") for hour in range(8, 12)
    ]
    intervals.append(make_interval(9, time_at("08:00"), zip="lost"))
    tables = zip(
        (AVAILABILITY, STATIONS, STATION_LOCATIONS, WEATHER),
        (intervals, stations, locations, weather),
    )
    result_df = network.borrow_nearby_weather(
        *(create_df(spark, spec, rows) for spec, rows in tables)
    )
    assert collect_sorted(
        result_df, "zip", "timestamp", "source_zip", "distance_m"
    ) == [
        ("home", time_at("08:00"), "south", 900),
        ("home", time_at("09:00"), "far", 500_000),
        ("home", time_at("11:00"), None, None),
        ("lost", time_at("08:00"), None, None),
    ]


def test_neighbour_correlation_in_skewed_cell_does_not_shuffle_paired_intervals(
    spark, capsys
):
    rng = random.Random(8)
    series = [
        {step: rng.randrange(4) for step in range(80, 130) if rng.random() < 0.9}
        for _ in range(8)
    ]
    rows = [
        make_interval(id, TEST_DAY + timedelta(minutes=15 * n), counts[n])
        for id, counts in enumerate(series)
        for n in counts
    ]
    stations_df = create_df(
        spark, STATIONS, [make_station_north(id, 0) for id in range(8)]
    )
    result_df = network.neighbour_correlation(
        stations_df, create_df(spark, AVAILABILITY, rows), max_cell_stations=2
    )
    expected = []
    for a, b in combinations(range(8), 2):
        count_pairs = [
            (series[a][n], series[b][n]) for n in series[a].keys() & series[b].keys()
        ]
        expected.append(
            (
                a,
                b,
                0,
                len(count_pairs),
                count_pairs.count((0, 0)),
                pytest.approx(np.corrcoef(*zip(*count_pairs))[0, 1]),
            )
        )
    result_df.explain()
    plan = capsys.readouterr().out
    assert (
        "Exchange" not in plan[plan.index("partial_count") : plan.index("arrays_zip")]
    )
    assert collect_sorted(result_df) == expected


def test_skewed_cell_pairs_are_distributed_across_partitions(spark, uncoalesced):
    points_df = network.select_positioned_stations(
        create_df(spark, STATIONS, [make_station_north(id, 0) for id in range(200)])
    )
    targets_df = network.to_join_targets(points_df).hint("merge")
    pairs_df = proximity.pairs_within(
        points_df,
        targets_df,
        400,
        crowded=proximity.find_skewed_cells(targets_df, 400, [], 50),
    )
    partition_sizes = [
        size for _, size in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 200**2
        and max(partition_sizes) < sum(partition_sizes) / 2
    )


def test_dense_station_cluster_is_grouped_without_cross_join(spark):
    dense_cluster = [make_station_north(id, id % 1_000 / 100) for id in range(30_000)]
    stations_df = create_df(
        spark,
        STATIONS,
        [
            *dense_cluster,
            make_station_north(30_000, 410),
            make_station_north(30_001, 811),
        ],
    )
    groups_df = (
        network.walkable_station_groups(stations_df)
        .select("group_id", "group_stations")
        .distinct()
    )
    assert collect_sorted(groups_df) == [(0, 30_001), (30_001, 1)]


def test_correlation_is_null_for_constant_bike_count(spark, uncoalesced):
    # Averaging a constant over several tasks can leave a variance of 1e-30 instead of 0.
    stations = [make_station_north(id, 10 * id) for id in range(30)]
    rows = [
        make_interval(id, TEST_DAY + timedelta(minutes=15 * step), id or step % 7)
        for id in range(30)
        for step in range(397)
    ]
    result_df = network.neighbour_correlation(
        create_df(spark, STATIONS, stations), create_df(spark, AVAILABILITY, rows)
    )
    assert collect_sorted(result_df.groupBy("intervals", "correlation").count()) == [
        (397, None, 30 * 29 // 2)
    ]
