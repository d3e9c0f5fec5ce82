"""Report on the storage used by superseded and expired files, and which of them are safe to delete."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotide.files import FileSystem, escape_glob_path
from velotide.schemas import DOCKS
from velotide.sources.warehouse import Warehouse
from velotide.streaming.runner import get_file_source_logs

_DATE_PARTITION_PATTERN = r".*/(_(?:superseded|expired)/.+?/dt=[^/]+)/"
# Matches the superseded files that a stream over the docks table would still read.
_STREAMED_FILE_PATTERN = (
    rf"/_superseded/{DOCKS.name}/dt=[^/]+/(?:part-|[^/]*-added-)[^/]*$"
)


def reclaimable_space(warehouse: Warehouse) -> DataFrame:
    """Return `files`, `bytes` and `safe_to_clear` for each superseded or expired date partition (`folder`) of a table.

    A folder is unsafe to clear while a stream has yet to process one of its files; `awaited_by` lists those streams.
    A stream that has never received a reading is not detected, and will miss the readings in any cleared folders.
    No data files are opened or deleted.
    """
    spark = warehouse.spark
    file_name = F.substring_index("path", "/", -1).alias("name")
    folders = [escape_glob_path(folder) for folder in warehouse.aside_folders()]
    listing = spark.read.load(folders, "binaryFile", recursiveFileLookup=True)
    archived = listing.select(
        F.regexp_extract("path", _DATE_PARTITION_PATTERN, 1).alias("folder"),
        file_name,
        "path",
        "length",
    )

    records = archived.selectExpr("folder", "length", "string(NULL) AS stream")
    for stream, (log_path, last_committed_batch) in get_file_source_logs(
        warehouse
    ).items():
        paths = (
            [escape_glob_path(log_path)]
            if FileSystem(spark, log_path).exists(log_path)
            else []
        )
        log_entries = spark.read.json(paths, "path string, batchId long")
        docks_entries = log_entries.filter(F.col("path").contains(f"/{DOCKS.name}/dt="))
        if not docks_entries.isEmpty():
            processed = docks_entries.filter(
                F.col("batchId") <= last_committed_batch
            ).select(file_name)
            pending = archived.filter(F.col("path").rlike(_STREAMED_FILE_PATTERN)).join(
                processed, "name", "left_anti"
            )
            records = records.unionByName(
                pending.select("folder", F.lit(stream).alias("stream")),
                allowMissingColumns=True,
            )
    return records.groupBy("folder").agg(
        F.count("length").alias("files"),
        F.sum("length").alias("bytes"),
        (F.count("stream") == 0).alias("safe_to_clear"),
        F.sort_array(F.collect_set("stream")).alias("awaited_by"),
    )
