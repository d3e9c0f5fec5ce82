"""Streaming source for dock readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velotide.schemas import DOCKS, to_ddl
from velotide.sources.warehouse import Table


def read_readings_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream readings from the Parquet files found recursively under `folder`.

    For a warehouse's `docks` table, each reading is emitted once, from the file that added it, despite later merges.
    """
    reader = spark.readStream.schema(to_ddl(DOCKS.columns)).option(
        "recursiveFileLookup", "true"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    root, _, name = str(folder).rstrip("/").rpartition("/")
    if name == DOCKS.name and (table := Table(spark, root or ".", DOCKS)).is_managed():
        return table.watch_additions(reader)
    return reader.parquet(str(folder))
