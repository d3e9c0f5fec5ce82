"""Helpers for starting streaming queries with a checkpoint location and trigger."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from velotide.files import FileSystem
from velotide.plans.payloads import distinct_payloads
from velotide.schemas import Feed
from velotide.session import scratch_scope
from velotide.sources.landing import Landing
from velotide.sources.warehouse import Warehouse


def start(
    writer: DataStreamWriter,
    warehouse: Warehouse,
    stream_name: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start `writer` using the warehouse's checkpoint location for `stream_name`."""
    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": trigger_interval}
    )
    return (
        writer.option("checkpointLocation", warehouse.checkpoint_folder(stream_name))
        .trigger(**trigger)
        .start()
    )


def get_file_source_logs(warehouse: Warehouse) -> dict[str, tuple[str, int]]:
    """Return each stream's file source log directory and last committed log offset (-1 if none)."""
    fs = FileSystem(warehouse.spark, warehouse.root)
    logs = {}
    for stream_name in fs.names(warehouse.checkpoint_folder("")):
        checkpoint_dir, committed_offset = warehouse.checkpoint_folder(stream_name), -1
        if committed_batch_ids := [
            int(filename) for filename in fs.names(f"{checkpoint_dir}/commits")
        ]:
            _version, _metadata, offset_json, *_ = fs.read_text(
                f"{checkpoint_dir}/offsets/{max(committed_batch_ids)}"
            ).splitlines()
            committed_offset = (
                json.loads(offset_json)["logOffset"]
                if "logOffset" in offset_json
                else committed_offset
            )
        logs[stream_name] = f"{checkpoint_dir}/sources/0", committed_offset
    return logs


def get_uncommitted_batch_files(warehouse: Warehouse) -> set[str]:
    """Return the names of files in uncommitted batches. Streams will read these files from their original paths."""
    fs = FileSystem(warehouse.spark, warehouse.root)
    uncommitted_files = set()
    for log_dir, committed_offset in get_file_source_logs(warehouse).values():
        for log_file in fs.names(log_dir):
            if int(log_file.removesuffix(".compact")) > committed_offset:
                _version, *lines = fs.read_text(f"{log_dir}/{log_file}").splitlines()
                entries = (
                    entry
                    for entry in map(json.loads, lines)
                    if entry.get("batchId", -1) > committed_offset
                )
                uncommitted_files |= {
                    entry["path"].rpartition("/")[2] for entry in entries
                }
    return uncommitted_files


def for_each_batch(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame], None],
    warehouse: Warehouse,
    stream_name: str,
    trigger_interval: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Pass each micro-batch to `batch_handler`, which must be idempotent: uncommitted batches replay on restart."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            batch_handler(batch_df)

    return start(
        stream_df.writeStream.outputMode(mode).foreachBatch(process_batch),
        warehouse,
        stream_name,
        trigger_interval,
    )


def for_each_landing_batch(
    landing: Landing,
    feed: Feed,
    batch_handler: Callable[[DataFrame], None],
    warehouse: Warehouse,
    stream_name: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Pass the deduplicated payloads from each batch of landing files to `batch_handler`; see `for_each_batch`."""

    def process_batch(batch_df: DataFrame) -> None:
        batch_handler(distinct_payloads(batch_df, feed, warehouse.zone))

    return for_each_batch(
        landing.watch(feed), process_batch, warehouse, stream_name, trigger_interval
    )
