"""Command-line interface: `python -m velotide COMMAND --tables FOLDER [options]`.

Each command maps to a library function. Its arguments are resolved by parameter name: tables from the
warehouse, payloads from the landing area, and the rest from options of the same name.
"""

from __future__ import annotations

import argparse
import inspect
import json
import time
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from velotide.functions.clock import LOCAL_ZONE, local_now
from velotide.jobs import (
    corrections,
    cycle,
    imports,
    loads,
    products,
    publishing,
    quarantine,
    requests,
    restatement,
    retention,
    rollups,
    upkeep,
)
from velotide.models import demand, outlook
from velotide.models import weather as weather_models
from velotide.plans.payloads import distinct_payloads
from velotide.plans.refresh import MATCHES
from velotide.reports import (
    network,
    quality,
    rebalancing,
    stations,
    storage,
    supply,
    usage,
    weather,
)
from velotide.schemas import (
    AVAILABILITY,
    DOCKS,
    FORECASTS,
    SNAPSHOTS,
    STATION_LOCATIONS,
    STATIONS,
    WEATHER,
)
from velotide.session import build_session, scratch_scope
from velotide.sources.database import Database
from velotide.sources.export import Export
from velotide.sources.landing import Landing
from velotide.sources.readings import read_readings_stream
from velotide.sources.warehouse import Warehouse
from velotide.streaming import availability as availability_streams
from velotide.streaming import loads as load_streams
from velotide.streaming import monitors

JOBS = (
    cycle.run_update_cycle,
    loads.load_landed_files,
    loads.ingest_snapshots,
    loads.resolve_locations,
    loads.ingest_weather,
    loads.repair_docks,
    rollups.build_availability,
    rollups.backfill_availability,
    rollups.catch_up_availability,
    corrections.refresh_weather,
    corrections.fill_missing_weather,
    corrections.fill_missing_places,
    restatement.restate_places,
    requests.request_geocodes,
    requests.request_forecasts,
    requests.request_missing_weather,
    quarantine.quarantine_payloads,
    quarantine.validate_station_entries,
    quarantine.validate_weather_hours,
    imports.migrate_stored_tables,
    imports.import_from_database,
    upkeep.merge_small_files,
    retention.expire_old_readings,
    publishing.publish_availability,
    products.write_station_history,
    products.write_compact_readings,
    products.write_station_sketches,
    products.write_station_types,
    products.train_bike_forecast,
    products.train_empty_forecast,
)

STREAMS = (
    load_streams.stream_docks,
    load_streams.stream_upsert_stations,
    load_streams.stream_upsert_weather,
    load_streams.stream_new_stations,
    load_streams.stream_refresh_weather,
    availability_streams.stream_availability,
    availability_streams.stream_feed_to_availability,
    availability_streams.stream_enrich_readings,
    monitors.stream_rollup,
    monitors.stream_silent_stations,
    monitors.stream_shortage_alerts,
    monitors.stream_zip_shortage,
)

# Each report overwrites the warehouse table `reports/<name>`.
REPORTS = (
    loads.landed_files,
    storage.reclaimable_space,
    quality.rollup_reading_accounting,
    quality.feed_health,
    quality.feed_schema_drift,
    quality.station_location_audit,
    quality.zip_weather_coverage,
    quality.availability_drift_audit,
    quality.late_readings,
    quality.reading_coverage,
    quality.stale_contact_report,
    quality.heavy_reporting_stations,
    stations.current_station_board,
    stations.feed_membership_changes,
    stations.service_outages,
    stations.unusable_docks,
    usage.station_hourly_flows,
    usage.rebalancing_events,
    usage.bike_quantiles,
    supply.shortage_spells,
    supply.station_daily_service,
    supply.hood_hourly_profile,
    supply.place_supply_totals,
    supply.emptiest_stations,
    supply.availability_anomalies,
    supply.fill_short_gaps,
    weather.daily_weather,
    weather.interpolate_weather_gaps,
    weather.availability_by_weather,
    weather.rain_effect_on_turnover,
    weather.forecast_accuracy,
    network.nearest_bike_when_empty,
    network.neighbour_correlation,
    network.walkable_station_groups,
    network.spread_zips_to_unlocated,
    network.borrow_nearby_weather,
    rebalancing.rebalancing_plan,
    outlook.station_state_outlook,
    weather_models.weather_turnover_model,
    weather_models.correct_forecast_temperature,
    demand.estimate_unmet_demand,
    demand.station_size_advice,
)

# Jobs that ingest newly landed files.
_LOAD_JOBS = (
    loads.load_landed_files,
    loads.ingest_snapshots,
    loads.resolve_locations,
    loads.ingest_weather,
    restatement.restate_places,
    cycle.run_update_cycle,
)

_TABLES = {
    "docks": DOCKS,
    "stations": STATIONS,
    "locations": STATION_LOCATIONS,
    "weather": WEATHER,
    "availability": AVAILABILITY,
}
_PAYLOADS = {"polls": SNAPSHOTS, "responses": FORECASTS}
_SOURCES = {
    "warehouse",
    "landing",
    "export",
    "database",
    "readings",
    *_TABLES,
    *_PAYLOADS,
}

_TIME_OPTION = {"type": datetime.fromisoformat, "metavar": "LOCAL_TIME"}

# Explicit argparse settings for options that can't be inferred from the type of their default.
_OPTIONS = {
    "as_of": {**_TIME_OPTION, "help": "the time of the run; by default, now"},
    "start": _TIME_OPTION,
    "end": _TIME_OPTION,
    "since": _TIME_OPTION,
    "cutoff": {**_TIME_OPTION, "required": True},
    "instant": {"type": int, "help": "an epoch second; by default, now"},
    "days_ago": {"type": int, "nargs": "+"},
    "include_start": {"action": "store_true"},
    "keep_newer": {"action": "store_true"},
    "report_only": {"action": "store_true"},
    "count_late": {"action": "store_true"},
    "bookkeeping": {"action": "store_true"},
    "verify": {"action": "store_true"},
    "destination": {"required": True, "metavar": "FOLDER"},
    "match": {"choices": MATCHES},
    "only": {"choices": cycle.CYCLE_JOBS},
    "run_id": {},
    "every": {
        "help": "keep running with this trigger, such as '1 minute'; by default, stop when caught up"
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job, stream and report."""
    parser = argparse.ArgumentParser(
        "velotide", description="Bike-share availability, places and weather on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for function in (*JOBS, *STREAMS, *REPORTS):
        doc = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            function.__name__.replace("_", "-"),
            help=doc.splitlines()[0],
            description=doc,
        )
        subparser.set_defaults(
            function=function, start=None, end=None, files_per_batch=None
        )
        _add_options(subparser, function)
    return parser


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    parameters = inspect.signature(function).parameters
    parser.add_argument(
        "--tables", required=True, metavar="FOLDER", help="the warehouse"
    )
    parser.add_argument(
        "--zone", default=LOCAL_ZONE, help="the zone whose wall clock the tables keep"
    )
    if parameters.keys() & {"landing", *_PAYLOADS}:
        parser.add_argument(
            "--landing", required=True, metavar="FOLDER", help="the landing area"
        )
    if "export" in parameters:
        parser.add_argument(
            "--export",
            required=True,
            metavar="FOLDER",
            help="one <table>.parquet per table",
        )
    if "database" in parameters:
        parser.add_argument("--database", required=True, metavar="JDBC_URL")
        parser.add_argument(
            "--properties",
            type=Path,
            metavar="FILE",
            help="a JSON object of connection properties",
        )
    if "readings" in parameters:
        parser.add_argument(
            "--readings", metavar="FOLDER", help="by default, the warehouse's docks"
        )
    if any(spec.dated_by for name, spec in _TABLES.items() if name in parameters):
        parser.add_argument(
            "--start", **_TIME_OPTION, help="read no rows before this time"
        )
        parser.add_argument(
            "--end", **_TIME_OPTION, help="read no rows from this time on"
        )
    if function in (*STREAMS, *_LOAD_JOBS):
        parser.add_argument(
            "--files-per-batch", type=int, help="by default, all new files at once"
        )
    for name, parameter in parameters.items():
        if name not in _SOURCES:
            default = (
                None if parameter.default is parameter.empty else parameter.default
            )
            settings = _OPTIONS.get(
                name, {"type": type(default), "help": f"by default, {default}"}
            )
            parser.add_argument(
                f"--{name.replace('_', '-')}", default=default, **settings
            )


def _resolve_argument(
    name: str, options: argparse.Namespace, warehouse: Warehouse
) -> object:
    spark = warehouse.spark
    if name in _TABLES:
        return warehouse.read(_TABLES[name], options.start, options.end)
    if name in _PAYLOADS:
        return distinct_payloads(
            Landing(spark, options.landing).read(_PAYLOADS[name]),
            _PAYLOADS[name],
            warehouse.zone,
        )
    match name:
        case "warehouse":
            return warehouse
        case "landing":
            return Landing(spark, options.landing, options.files_per_batch)
        case "export":
            return Export(spark, options.export)
        case "database":
            return Database(
                spark,
                options.database,
                options.properties and json.loads(options.properties.read_text()),
            )
        case "readings":
            return read_readings_stream(
                spark,
                options.readings or f"{warehouse.root}/{DOCKS.name}",
                options.files_per_batch,
            )
        case "as_of" if options.as_of is None:
            return local_now(warehouse.zone)
        case "instant" if options.instant is None:
            return int(time.time())
    return getattr(options, name)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the selected command to completion."""
    options = build_parser().parse_args(argv)
    function = options.function
    warehouse = Warehouse(
        spark or build_session(f"velotide {function.__name__}"),
        options.tables,
        options.zone,
    )
    with scratch_scope(warehouse.spark):
        result = function(
            *(
                _resolve_argument(name, options, warehouse)
                for name in inspect.signature(function).parameters
            )
        )
        if isinstance(result, StreamingQuery):
            result.awaitTermination()
        elif function in REPORTS:
            warehouse.publish(f"reports/{function.__name__}", result).show()
        elif isinstance(result, DataFrame):
            result.show()
