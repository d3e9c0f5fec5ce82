"""Test physical plan properties that affect performance at scale."""

import re

import pytest

from tests.support import collect_sorted
from velotide import Export
from velotide.plans.payloads import distinct_payloads, deduplicate_new_deliveries
from velotide.queries import network, operations, quality, steps, weather
from velotide.schemas import SNAPSHOTS
from velotide.session import checkpoint, setting


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    """Return a function that captures a query's physical plan with automatic broadcast joins disabled."""

    def explain(query):
        with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"), setting(
            spark, "spark.sql.debug.maxToStringFields", "500"
        ):
            query(spark, data_dir / "sf0.001").explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        steps.upsert_availability,
        steps.upsert_weather,
        steps.update_from_weather,
        steps.assign_ids,
        quality.late_readings,
        quality.reading_coverage,
        quality.availability_drift_audit,
        operations.service_outages,
        operations.unusable_docks,
        operations.station_hourly_flows,
        weather.rain_effect_on_turnover,
        network.nearest_bike_when_empty,
        network.neighbour_correlation,
    ],
)
def test_plan_has_no_python_udf_cartesian_product_or_forced_broadcast(plan_of, query):
    assert not re.search("Python|Pandas|CartesianProduct|Broadcast", plan_of(query))


def test_rebalancing_events_broadcasts_only_size_checked_lookup(plan_of):
    plan = plan_of(operations.rebalancing_events)
    assert plan.count("BroadcastExchange") == 1
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoop", plan)


def test_readings_are_partially_aggregated_before_first_shuffle(plan_of):
    operators = plan_of(steps.project_availability).splitlines()
    scan_index = next(
        n
        for n, line in enumerate(operators)
        if "FileScan" in line and "available_bikes" in line
    )
    first_exchange_or_aggregate = next(
        line
        for line in reversed(operators[:scan_index])
        if re.search("Exchange|Aggregate", line)
    )
    assert "partial_min(available_bikes" in first_exchange_or_aggregate
    assert "last_communication_time" not in operators[scan_index]


def test_latest_per_key_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search("WindowGroupLimit.*Partial", plan_of(steps.latest_per_key))


def test_hourly_flows_shuffle_once_by_station_and_hour(plan_of):
    (exchange,) = re.findall("Exchange .*", plan_of(operations.station_hourly_flows))
    assert re.search(r"station_id#\w+, hour_start#", exchange)


def test_late_readings_scans_docks_directly_and_shuffles_readings_once(plan_of):
    plan = plan_of(quality.late_readings)
    assert re.findall("Exchange|partial_count|Window ", plan)[-3:] == [
        "partial_count",
        "Window ",
        "Exchange",
    ]
    assert plan.count("Exchange") == 2
    assert "docks" in plan and "checkpoint" not in plan


@pytest.mark.parametrize(
    "query", [steps.project_docks, steps.upsert_weather, steps.place_fallback]
)
def test_json_body_is_parsed_once(plan_of, query):
    assert plan_of(query).count("parseJson") == 1


def test_payload_deduplication_does_not_sort_or_shuffle_body_column(
    spark, data_dir, capsys
):
    deliveries_df = Export(spark, data_dir / "sf0.01").read(SNAPSHOTS)
    single_file_df = deliveries_df.selectExpr(
        "*", "struct('a' AS path, 0 AS modified) AS file"
    )
    landed_df = single_file_df.selectExpr("*", "monotonically_increasing_id() AS row")
    payloads_df = deduplicate_new_deliveries(
        checkpoint(landed_df), deliveries_df.limit(0), SNAPSHOTS
    ).drop("file")
    payloads_df.explain("formatted")
    nodes = capsys.readouterr().out.split("\n\n")
    shuffle_and_sort_nodes = [
        node for node in nodes if re.match(r"\s*\(\d+\) \w*(Exchange|Sort)", node)
    ]
    assert shuffle_and_sort_nodes and not any(
        "body" in node for node in shuffle_and_sort_nodes
    )
    assert collect_sorted(payloads_df) == collect_sorted(
        distinct_payloads(deliveries_df, SNAPSHOTS)
    )
