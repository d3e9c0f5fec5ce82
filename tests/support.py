"""Test data builders and assertion helpers. All station, location and weather data is synthetic."""

import json
import math
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path
from zoneinfo import ZoneInfo

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from velotide import Landing
from velotide.files import FileSystem
from velotide.plans.weather import MEASURE_FIELDS
from velotide.schemas import FEEDS, STORED_TABLES, WEATHER_MEASURES, Feed, to_ddl

TEST_DAY = datetime(2019, 5, 7)
DEFAULT_CREATED_AT = datetime(2019, 1, 1)
METRES_PER_DEGREE = 6_371_000 * math.pi / 180

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(5,2)": pa.decimal128(5, 2),
    "decimal(10,8)": pa.decimal128(10, 8),
    "decimal(11,8)": pa.decimal128(11, 8),
}


def time_at(time_str, days=0):
    """Return the datetime for a time such as '10:15' on TEST_DAY, offset by `days`."""
    return datetime.fromisoformat(f"{TEST_DAY.date()} {time_str}") + timedelta(
        days=days
    )


def to_epoch_seconds(local_time):
    return int(local_time.replace(tzinfo=ZoneInfo("America/New_York")).timestamp())


def _get_column_types(source):
    if isinstance(source, dict):
        return source
    return source.envelope if isinstance(source, Feed) else source.columns


def _to_arrow_table(source, rows):
    def coerce_value(value, dtype):
        return (
            Decimal(f"{value:.{dtype.scale}f}")
            if value is not None and pa.types.is_decimal(dtype)
            else value
        )

    rows = list(rows)
    dtypes = {
        name: _ARROW_TYPES[dtype] for name, dtype in _get_column_types(source).items()
    }
    return pa.table(
        {
            name: pa.array([coerce_value(row.get(name), dtype) for row in rows], dtype)
            for name, dtype in dtypes.items()
        }
    )


def create_df(spark, source, rows):
    """Create a DataFrame from dicts, using the schema of a table, a feed or a name-to-type mapping."""
    return spark.createDataFrame(
        _to_arrow_table(source, rows), to_ddl(_get_column_types(source))
    )


def append_rows(warehouse, spec, rows):
    warehouse.table(spec).append(create_df(warehouse.spark, spec, rows))


def write_export(folder, rows_by_source):
    for source in (*STORED_TABLES, *FEEDS):
        pq.write_table(
            _to_arrow_table(source, rows_by_source.get(source, [])),
            Path(folder) / f"{source.name}.parquet",
        )
    return str(folder)


def station(id, **values):
    defaults = {"name": f"Station {id}", "latitude": 40.7, "longitude": -74.0}
    return {
        "id": id,
        "created_at": DEFAULT_CREATED_AT,
        "updated_at": DEFAULT_CREATED_AT,
        **defaults,
        **values,
    }


def make_reading(id, station_id, created_at, bikes=5, docks=5, status="In Service"):
    counts = {"available_bikes": bikes, "available_docks": docks}
    return {
        "id": id,
        "station_id": station_id,
        "created_at": created_at,
        "station_status": status,
        **counts,
    }


def make_location(id, station_id, zip, **values):
    return {
        "id": id,
        "station_id": station_id,
        "zip": zip,
        "created_at": DEFAULT_CREATED_AT,
        **values,
    }


def make_weather_row(zip, timestamp, status="observed", **values):
    defaults = {
        **dict.fromkeys(WEATHER_MEASURES, 0),
        "created_at": DEFAULT_CREATED_AT,
        "updated_at": DEFAULT_CREATED_AT,
    }
    return {"zip": zip, "timestamp": timestamp, "status": status, **defaults, **values}


def make_interval(station_id, time_interval, bikes=5, docks=5, **values):
    return {
        "station_id": station_id,
        "time_interval": time_interval,
        "station_name": f"Station {station_id}",
        "station_status": "In Service",
        "available_bikes": bikes,
        "available_docks": docks,
        "created_at": DEFAULT_CREATED_AT,
        "updated_at": DEFAULT_CREATED_AT,
        **values,
    }


def entry(id, **fields):
    defaults = {
        "stationName": f"Station {id}",
        "latitude": 40.7,
        "longitude": -74.0,
        "statusValue": "In Service",
    }
    return {"id": id, "availableBikes": 5, "availableDocks": 5, **defaults, **fields}


def make_poll(poll_id, local_time, *entries):
    return {
        "poll_id": poll_id,
        "fetched_at": to_epoch_seconds(local_time),
        "body": json.dumps({"stationBeanList": entries}),
    }


def hour(time, **fields):
    return {
        "time": time,
        "summary": "Clear",
        "icon": "sun",
        **dict.fromkeys(MEASURE_FIELDS.values(), 0),
        **fields,
    }


def forecast(response_id, zip, fetched_at, *hours):
    body = json.dumps({"hourly": {"data": hours}})
    return {
        "response_id": response_id,
        "zip": zip,
        "fetched_at": fetched_at,
        "body": body,
    }


def make_address_component(name, *types, long_name=None):
    return {"short_name": name, "long_name": long_name or name, "types": types}


def make_geocode_response(response_id, station_id, *results, fetched_at=1_557_241_200):
    body = json.dumps(
        {"results": [result and {"address_components": result} for result in results]}
    )
    return {
        "response_id": response_id,
        "station_id": station_id,
        "fetched_at": fetched_at,
        "body": body,
    }


class LandingFixture(Landing):
    """A landing area that tests can write input files to."""

    def drop(self, feed, *payloads):
        """Write the payloads to a new JSON Lines file. String payloads are written verbatim."""
        folder = Path(self.folder(feed))
        folder.mkdir(parents=True, exist_ok=True)
        lines = (
            payload if isinstance(payload, str) else json.dumps(payload)
            for payload in payloads
        )
        (folder / f"{len(list(folder.iterdir()))}.json").write_text("\n".join(lines))


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


def crash_at_each_rename(job, resumes=True):
    """Rerun `job` until it completes, crashing one file rename later each time, and yield after each crash.

    Set `resumes` if the job preserves renames from earlier attempts; otherwise it is assumed to restart from scratch.
    """
    original_move = FileSystem.move

    def move_or_crash(*args):
        if next(allowed_renames, None) is None:
            raise SimulatedCrash
        original_move(*args)

    for attempt in count():
        allowed_renames = iter(range(min(attempt, 1) if resumes else attempt))
        try:
            with pytest.MonkeyPatch.context() as patch:
                patch.setattr(FileSystem, "move", move_or_crash)
                job()
        except SimulatedCrash:
            yield
        else:
            assert attempt > 1, "the job should have had something to do"
            return


def collect_sorted(df, *columns):
    """Collect the rows as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def list_parquet_files(folder):
    return {path.relative_to(folder) for path in Path(folder).rglob("*.parquet")}


def haversine_metres(a, b):
    """Return the haversine distance between the coordinates of two rows, rounded to the nearest metre."""
    lat_a = math.radians(a["latitude"])
    lat_b = math.radians(b["latitude"])
    sin_half_dlon = math.sin(
        math.radians(float(a["longitude"]) - float(b["longitude"])) / 2
    )
    half_chord = math.sqrt(
        math.sin((lat_a - lat_b) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * sin_half_dlon**2
    )
    return math.floor(2 * 6_371_000 * math.asin(min(1, half_chord)) + 0.5)


def run_sql(folder, sql):
    """Run DuckDB SQL over the export in `folder` and return an Arrow table."""
    with duckdb.connect() as conn:
        for source in (*STORED_TABLES, *FEEDS):
            conn.read_parquet(f"{folder}/{source.name}.parquet").create_view(
                source.name
            )
        return conn.sql(sql).to_arrow_table()


def assert_same_table(actual, expected):
    """Assert that two Arrow tables are equal, ignoring row order and comparing floats with a tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    float_columns = {
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    }
    sort_keys = [
        (name, "ascending") for name in actual.column_names if name not in float_columns
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        assert actual[name].type == expected[name].type, name
        if not actual[name].equals(expected[name]):
            expected_values = expected[name].to_pylist()
            if name in float_columns:
                expected_values = pytest.approx(expected_values, rel=1e-9, abs=1e-9)
            assert actual[name].to_pylist() == expected_values, name
