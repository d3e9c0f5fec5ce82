"""Update cycle orchestration: run all loads, the rollup and the weather refresh in dependency order."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame

from velotide.functions.clock import start_of_hour
from velotide.jobs import corrections, loads, rollups
from velotide.operators.lookups import filter_by_key
from velotide.schemas import STORED_TABLES, TableSpec
from velotide.sources.landing import Landing
from velotide.sources.warehouse import Warehouse

CYCLE_JOBS = ("snapshots", "locations", "weather", "availability", "refresh")

FINISHED_JOBS = TableSpec(
    "finished_jobs", {"run_id": "string", "job": "string"}, key=("run_id", "job")
)


def run_update_cycle(
    landing: Landing,
    warehouse: Warehouse,
    as_of: datetime,
    only: str | None = None,
    since: datetime | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run the cycle, or just the job named by `only`, and return each table's `rows_before` and `rows_after`.

    Missing tables start empty, so this also bootstraps a new warehouse. `since` limits the rollup and
    the refresh to later intervals. An interrupted cycle is safe to rerun; with the same `run_id`, it
    also skips the jobs that already completed.
    """
    counts_before = dict(count_table_rows(warehouse).collect())
    run_jobs(landing, warehouse, as_of, only, since, run_id)
    map_entries = ", ".join(
        f"'{name}', {row_count}L" for name, row_count in counts_before.items()
    )
    return count_table_rows(warehouse).selectExpr(
        "table_name",
        f"map({map_entries})[table_name] AS rows_before",
        "size AS rows_after",
    )


def run_jobs(
    landing: Landing,
    warehouse: Warehouse,
    as_of: datetime,
    only: str | None = None,
    since: datetime | None = None,
    run_id: str | None = None,
) -> None:
    """Run the jobs of `run_update_cycle` without collecting row counts."""
    if only is not None and only not in CYCLE_JOBS:
        raise ValueError(f"only must be one of {CYCLE_JOBS}, got {only!r}")
    jobs = {
        "snapshots": lambda: loads.ingest_snapshots(landing, warehouse, as_of),
        "locations": lambda: loads.resolve_locations(landing, warehouse, as_of),
        "weather": lambda: loads.ingest_weather(landing, warehouse, as_of),
        "availability": lambda: rollups.backfill_availability(
            warehouse, as_of, since and start_of_hour(since)
        ),
        "refresh": lambda: corrections.refresh_weather(warehouse, as_of, since=since),
    }
    job_log = warehouse.table(FINISHED_JOBS)
    finished_jobs = set()
    if run_id is not None:
        finished_jobs = {
            row.job for row in filter_by_key(job_log.read(), "run_id", run_id).collect()
        }
    for name in CYCLE_JOBS:
        if only in (None, name) and name not in finished_jobs:
            jobs[name]()
            if run_id is not None:
                job_log.append(
                    warehouse.spark.sql(
                        "SELECT ? AS run_id, ? AS job", args=[run_id, name]
                    )
                )


def count_table_rows(warehouse: Warehouse) -> DataFrame:
    """Return the `table_name` and row count (`size`) of each of the six stored tables."""

    def count_rows(spec: TableSpec) -> DataFrame:
        return warehouse.read(spec).selectExpr(
            f"'{spec.name}' AS table_name", "count(*) AS size"
        )

    return reduce(DataFrame.unionByName, map(count_rows, STORED_TABLES))
