"""Test generic operators against pure Python references, with thresholds low enough to trigger hot key handling."""

import random
from datetime import timedelta
from itertools import accumulate, groupby, pairwise

import pytest
from pyspark.sql import functions as F

from tests.support import (
    TEST_DAY,
    METRES_PER_DEGREE,
    create_df,
    haversine_metres,
    make_reading,
    collect_sorted,
    station,
)
from velotide.operators.components import connected_components
from velotide.operators.conform import conform
from velotide.operators.crowds import MAX_GROUP_ROWS
from velotide.operators.lookups import lookup_join
from velotide.operators.ordering import (
    assign_ids,
    assign_blocks_by_key,
    assign_blocks_by_order,
    running_max,
)
from velotide.operators.proximity import nearest_within
from velotide.operators.sequences import collapse_runs, with_previous
from velotide.operators.transfers import greedy_transfers, fifo_transfers
from velotide.reports.network import to_join_targets, select_positioned_stations
from velotide.schemas import DOCKS, STATION_LOCATIONS, STATIONS

pytestmark = pytest.mark.usefixtures("uncoalesced")


def create_numeric_df(spark, column_names, rows):
    columns = dict.fromkeys(column_names.split(), "bigint")
    return create_df(spark, columns, [dict(zip(columns, row)) for row in rows])


@pytest.fixture(scope="module")
def readings():
    """Generate readings with time gaps for three stations; a third of the rows share one station and timestamp."""
    rng = random.Random(1)
    ids = iter(rng.sample(range(10**6), 900))
    times = [TEST_DAY + timedelta(minutes=rng.randrange(2_000)) for _ in range(600)]
    rows = [
        make_reading(next(ids), rng.randrange(3), time, rng.choice([0] * 6 + [1, None]))
        for time in times
    ]
    rows += [
        make_reading(
            id, 0, TEST_DAY + timedelta(minutes=59), rng.choice([0] * 60 + [1])
        )
        for id in ids
    ]
    return sorted(
        rows, key=lambda row: (row["station_id"], row["created_at"], row["id"])
    )


def test_blocks_are_balanced_when_first_sort_column_is_constant(spark):
    blocks_df = assign_blocks_by_order(
        create_numeric_df(spark, "a b", [(1, b) for b in range(800)]), ["a", "b"]
    )
    assert max(count for _, count in blocks_df.groupBy("block").count().collect()) < 200


def test_blocks_are_balanced_and_ordered_for_skewed_key_distribution(spark):
    keys = [-(2**63), *range(700), *(2**40 * n**3 for n in range(1, 99)), 2**63 - 1]
    blocks = [
        block
        for _, block in collect_sorted(
            assign_blocks_by_key(create_numeric_df(spark, "id", zip(keys)), "id")
        )
    ]
    assert blocks == sorted(blocks)
    assert max(map(blocks.count, set(blocks))) < 130
    assert running_max(
        create_numeric_df(spark, "id value", []), "id", "value", "peak"
    ).isEmpty()


def test_running_max_carries_across_blocks(spark):
    values = [random.Random(n).randrange(-500, 0) + n for n in range(300)]
    result_df = running_max(
        create_numeric_df(spark, "id value", enumerate(values)), "id", "value", "peak"
    )
    assert collect_sorted(result_df, "id", "peak") == list(
        enumerate(accumulate(values, max))
    )


def test_assigns_consecutive_ids_in_batch_and_position_order(spark):
    rows = [
        (time, poll, pos)
        for time in (5, 7)
        for poll in range(20)
        for pos in range(0, poll % 5 * 2, 2)
    ]
    unordered_df = create_numeric_df(
        spark, "time poll pos", random.Random(2).sample(rows, len(rows))
    )
    result_df = assign_ids(unordered_df, 2**40, ["time", "poll"], "pos")
    assert collect_sorted(result_df, "id", "time", "poll", "pos") == [
        (2**40 + n, *row) for n, row in enumerate(rows, 1)
    ]


@pytest.mark.parametrize("max_rows", [MAX_GROUP_ROWS, 8])
@pytest.mark.parametrize("within", [20, None])
def test_with_previous(spark, readings, within, max_rows):
    def is_within_window(a, b):
        return (
            a.replace(minute=0) == b.replace(minute=0)
            if within is None
            else b - a <= timedelta(minutes=within)
        )

    expected = [
        (b["id"], a["id"], a["available_bikes"])
        for a, b in pairwise(readings)
        if a["station_id"] == b["station_id"]
        and is_within_window(a["created_at"], b["created_at"])
    ]
    result_df = with_previous(
        create_df(spark, DOCKS, readings), ["available_bikes"], within, max_rows
    )
    assert collect_sorted(
        result_df, "id", "previous.id", "previous.available_bikes"
    ) == sorted(expected)


@pytest.mark.parametrize("max_rows", [MAX_GROUP_ROWS, 8])
def test_collapse_runs(spark, readings, max_rows):
    runs = [
        list(run)
        for _, run in groupby(
            readings, lambda row: (row["station_id"], row["available_bikes"])
        )
    ]
    end_times = [
        b[0]["created_at"] if a[0]["station_id"] == b[0]["station_id"] else None
        for a, b in pairwise(runs)
    ]
    expected = [
        (run[0]["id"], run[0]["created_at"], run[-1]["created_at"], len(run), end_time)
        for run, end_time in zip(runs, [*end_times, None])
    ]
    result_df = collapse_runs(
        create_df(spark, DOCKS, readings), ["available_bikes"], max_rows=max_rows
    )
    assert collect_sorted(
        result_df, "first_id", "first_seen", "last_seen", "readings", "next_seen"
    ) == sorted(expected)


@pytest.mark.parametrize("max_targets", [10_000, 20])
def test_nearest_within_handles_dense_cluster(spark, max_targets):
    rng = random.Random(3)

    def generate_coords(count, spread_m):
        degrees = spread_m / METRES_PER_DEGREE
        return [
            tuple(
                round(centre + rng.uniform(-degrees, degrees), 8)
                for centre in (40.7, -74)
            )
            for _ in range(count)
        ]

    coords = (
        generate_coords(100, 0) + generate_coords(200, 3) + generate_coords(150, 4_000)
    )
    stations = [
        station(id, latitude=lat, longitude=lon)
        for id, (lat, lon) in enumerate(rng.sample(coords, len(coords)))
    ]
    sources, targets = stations[::2], stations[1::2]
    nearest = [
        (s["id"], *min((haversine_metres(s, t), t["id"]) for t in targets))
        for s in sources
    ]

    result_df = nearest_within(
        select_positioned_stations(create_df(spark, STATIONS, sources)),
        to_join_targets(
            select_positioned_stations(create_df(spark, STATIONS, targets))
        ),
        700,
        max_targets=max_targets,
    )
    assert collect_sorted(result_df, "station_id", "distance_m", "target_id") == [
        row if row[1] <= 700 else (row[0], None, None) for row in nearest
    ]


def test_connected_components_of_long_chain_star_and_pair(spark):
    edges = [
        *pairwise(range(300)),
        *((1_000, leaf) for leaf in range(1_001, 1_200)),
        (5_000, 5_001),
        (9_000, 9_000),
    ]
    actual = collect_sorted(
        connected_components(create_numeric_df(spark, "a b", edges)),
        "component",
        "vertex",
    )
    components = [
        [vertex for _, vertex in group]
        for _, group in groupby(actual, lambda row: row[0])
    ]
    assert components == [list(range(300)), list(range(1_000, 1_200)), [5_000, 5_001]]


def reference_sequential_moves(routes, stock):
    moves = []
    for _, source, sink in sorted(routes):
        if amount := min(stock[source], stock[sink]):
            stock[source] -= amount
            stock[sink] -= amount
            moves.append((source, sink, amount))
    return sorted(moves)


def test_greedy_transfers(spark):
    rng = random.Random(4)
    stock = {id: rng.randint(1, 12) for id in range(40)}
    routes = [
        (rng.randrange(9), a, b)
        for a in range(20)
        for b in range(20, 40)
        if rng.random() < 0.3
    ]
    routes_df = create_numeric_df(
        spark,
        "cost source sink supply demand",
        [(cost, a, b, stock[a], stock[b]) for cost, a, b in routes],
    )
    assert collect_sorted(
        greedy_transfers(routes_df), "source", "sink", "amount"
    ) == reference_sequential_moves(routes, stock)


def test_fifo_transfers(spark):
    rng = random.Random(5)
    excess = {id: rng.randint(-40, 40) for id in range(150)}
    routes = [
        (0, a, b)
        for a in excess
        for b in excess
        if a % 3 == b % 3 and excess[a] > 0 > excess[b]
    ]
    result_df = fifo_transfers(
        create_numeric_df(
            spark, "spot id excess", [(id % 3, id, n) for id, n in excess.items()]
        ),
        "spot",
    )
    assert collect_sorted(result_df) == reference_sequential_moves(
        routes, {id: abs(n) for id, n in excess.items()}
    )


@pytest.mark.parametrize("max_broadcast_rows", [2, 1])
@pytest.mark.parametrize(("hot_key", "hot_value"), [("0", 7), ("NULL", None)])
def test_lookup_join_distributes_hot_key_across_partitions(
    spark, max_broadcast_rows, hot_key, hot_value
):
    skewed_df = spark.range(900).selectExpr(
        "id", f"IF(id < 898, {hot_key}, id - 897) AS key"
    )
    lookup_df = create_numeric_df(spark, "key value", [(0, 7), (1, 8)])
    joined_df = lookup_join(
        skewed_df, lookup_df, ["key"], "left", max_broadcast_rows, max_key_rows=100
    )
    assert collect_sorted(joined_df, "id", "value") == [
        *((id, hot_value) for id in range(898)),
        (898, 8),
        (899, None),
    ]
    assert (
        max(
            count
            for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        <= 300
    )


def test_streaming_lookup_join_above_broadcast_threshold(spark, tmp_path):
    spark.range(50).selectExpr("id", "id % 3 AS key").write.parquet(
        str(tmp_path / "rows")
    )
    stream_df = spark.readStream.schema("id bigint, key bigint").parquet(
        str(tmp_path / "rows")
    )
    joined_df = lookup_join(
        stream_df,
        create_numeric_df(spark, "key value", [(0, 7), (1, 8)]),
        ["key"],
        max_broadcast_rows=1,
    )
    writer = joined_df.writeStream.option(
        "checkpointLocation", str(tmp_path / "progress")
    ).trigger(availableNow=True)
    writer.start(str(tmp_path / "joined")).awaitTermination()
    actual = collect_sorted(spark.read.parquet(str(tmp_path / "joined")), "id", "value")
    assert actual == [(id, 7 + id % 3) for id in range(50) if id % 3 < 2]


def test_conform_reports_first_validation_error_and_preserves_raw_row(spark):
    columns = dict.fromkeys(["id", "station_id", "zip"], "string")
    rows = [
        ("1", "7", "07302"),
        ("2", None, "1234567"),
        ("3", "seven", None),
        ("4", "7", "123456"),
    ]
    validated_df = conform(
        create_df(spark, columns, [dict(zip(columns, row)) for row in rows]),
        STATION_LOCATIONS,
    )
    assert collect_sorted(validated_df, "id", "reason", "field") == [
        (1, None, None),
        (2, "missing_value", "station_id"),
        (3, "bad_value", "station_id"),
        (4, "text_too_long", "zip"),
    ]
    assert "seven" in validated_df.filter("id = 3").first().content
