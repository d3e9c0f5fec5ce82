"""Incremental ingestion from the landing area: each file is read once, and each payload is loaded once.

Two tables per feed track ingestion state. `landed_files` is the ledger, with one row of metrics per file. A run
lists the landing area, anti-joins it with the ledger, and reads only the new files. `loaded` stores each payload ID
for deduplication, since a duplicate may arrive in any later file.

A run writes the data, then the IDs, then the ledger. A payload counts as loaded only once its file is in the ledger,
so a run interrupted at any point can be retried, and detects the same duplicates as the first attempt.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotide.functions.clock import epoch_to_partition_time, wall_clock
from velotide.plans.payloads import deduplicate_new_deliveries
from velotide.schemas import FEEDS, LANDED_FILE_TYPE, Feed, TableSpec
from velotide.session import checkpoint, run_concurrently, scratch_scope
from velotide.sources.landing import Landing
from velotide.sources.warehouse import Warehouse

# Receives the validation results of all payload elements, each with its payload's `file`, to compute ledger metrics.
MetricsCallback = Callable[[DataFrame], None]

# Writes the given payloads to their target tables.
LoadFunction = Callable[[DataFrame, MetricsCallback], object]

_COUNT_COLUMNS = ["deliveries", "repeats", "unreadable", "valid"]

# Sort key that orders files by arrival.
_ARRIVAL = ("file.modified", "file.path")
_ARRIVAL_TYPE = "struct<modified: bigint, path: string>"

FILE_LEDGERS = {
    feed: TableSpec(
        f"landed_files/source={feed.source}",
        {
            "file": LANDED_FILE_TYPE,
            "loaded_at": "timestamp_ntz",
            **dict.fromkeys(
                ["first_fetched_at", "last_fetched_at", *_COUNT_COLUMNS], "bigint"
            ),
        },
        key=("file",),
        dated_by="loaded_at",
    )
    for feed in FEEDS
}

LOADED_PAYLOADS = {
    feed: TableSpec(
        f"loaded/source={feed.source}",
        {
            feed.payload_id: "bigint",
            "created_at": "timestamp_ntz",
            "file": LANDED_FILE_TYPE,
        },
        key=(feed.payload_id,),
        dated_by="created_at",
    )
    for feed in FEEDS
}


def load_new_files(
    landing: Landing,
    warehouse: Warehouse,
    feed: Feed,
    as_of: datetime,
    load_fn: LoadFunction,
) -> None:
    """Pass the payloads in new files to `load_fn`, skipping any already loaded, then record the payloads and files.

    `load_fn` must write idempotently and call its metrics callback exactly once. If there are no new files, nothing
    is opened or written. The new file paths are collected to the driver, as with any Spark file reader.

    If `landing.files_per_batch` is set, a backlog is processed in batches of that size, oldest first. Each batch is
    loaded and committed independently, which bounds the scratch space and the work lost to an interruption.
    """
    with scratch_scope(warehouse.spark):
        new_files = checkpoint(
            landing.files(feed).join(
                warehouse.table(FILE_LEDGERS[feed]).read(), "file", "left_anti"
            )
        )
        file_keys = sorted(new_files.select(*_ARRIVAL).collect())
        for batch in batched(file_keys, landing.files_per_batch or len(file_keys) or 1):
            first_key, last_key = (
                F.struct(*map(F.lit, key)).cast(_ARRIVAL_TYPE)
                for key in (batch[0], batch[-1])
            )
            deliveries = landing.read_files(feed, [key.path for key in batch])
            with scratch_scope(warehouse.spark):
                batch_files = new_files.filter(
                    F.struct(*_ARRIVAL).between(first_key, last_key)
                )
                _load_batch(batch_files, deliveries, warehouse, feed, as_of, load_fn)


def _load_batch(
    files: DataFrame,
    deliveries: DataFrame,
    warehouse: Warehouse,
    feed: Feed,
    as_of: datetime,
    load_fn: LoadFunction,
) -> None:
    ledger = warehouse.table(FILE_LEDGERS[feed])
    id_table = warehouse.table(LOADED_PAYLOADS[feed])
    partition_cols = {
        "created_at": epoch_to_partition_time("fetched_at", warehouse.zone)
    }
    deliveries = checkpoint(
        deliveries.withColumn("row", F.monotonically_increasing_id())
    )
    loaded_ids = id_table.read_around(deliveries.withColumns(partition_cols)).join(
        files, "file", "left_anti"
    )
    payloads = deduplicate_new_deliveries(deliveries, loaded_ids, feed, warehouse.zone)
    pending_commits = {}

    def stage_ids() -> None:
        pending_commits[id_table] = id_table.prepare_append(
            id_table.unseen(payloads.withColumns(partition_cols), [feed.payload_id])
        )

    def stage_ledger(validation_results: DataFrame) -> None:
        entries = _build_ledger_entries(files, deliveries, payloads, validation_results)
        pending_commits[ledger] = ledger.prepare_append(
            entries.withColumn("loaded_at", wall_clock(as_of)), rebalance=False
        )

    run_concurrently(
        warehouse.spark, lambda: load_fn(payloads, stage_ledger), stage_ids
    )
    for table in (id_table, ledger):
        pending_commits[table]()


def _build_ledger_entries(
    files: DataFrame,
    deliveries: DataFrame,
    payloads: DataFrame,
    validation_results: DataFrame,
) -> DataFrame:
    """Aggregate metrics per file, including files with no payloads. An element missing only a date counts as valid."""
    metrics = files
    for increments in (
        deliveries.selectExpr("file", "fetched_at", "1 AS deliveries", "1 AS repeats"),
        payloads.selectExpr("file", "-1 AS repeats"),
        validation_results.selectExpr(
            "file",
            "int(field = 'body') AS unreadable",
            "int(reason IS NULL OR reason = 'no_date') AS valid",
        ),
    ):
        metrics = metrics.unionByName(increments, allowMissingColumns=True)
    return metrics.groupBy("file").agg(
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in _COUNT_COLUMNS),
    )
