"""Access to exports: read-only directories with one `<name>.parquet` per stored table and per feed.

Reports read an export directly. Batch and streaming jobs can also run against it, using a draft warehouse
and a landing area in the shared directory. The export itself is never modified.
"""

from __future__ import annotations

import math
import time
import uuid
from collections.abc import Callable, Collection, Sequence
from datetime import date, datetime, timedelta
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velotide.files import FileSystem
from velotide.schemas import DOCKS, Feed, TableSpec, to_ddl
from velotide.session import PARQUET_WRITE_OPTIONS, run_concurrently, new_scratch_path
from velotide.sources.landing import Landing
from velotide.sources.readings import read_readings_stream
from velotide.sources.spans import TimeRange, collect_dates, filter_time_range
from velotide.sources.warehouse import Table, Warehouse

REPLAY_BATCHES = 2
REPLAY_FILE_ROWS = 200_000


class Export:
    """A read-only Parquet export stored in `folder`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._copies: list[str] = []

    def path(self, source: TableSpec | Feed) -> str:
        return f"{self.folder}/{source.name}.parquet"

    def read(self, source: TableSpec | Feed) -> DataFrame:
        """Read a table or feed using its declared schema."""
        columns = source.envelope if isinstance(source, Feed) else source.columns
        return self.spark.read.schema(to_ddl(columns)).parquet(self.path(source))

    def draft(self, *seed_tables: TableSpec) -> Warehouse:
        """Create a draft warehouse seeded with the given exported tables. All other tables start empty."""
        return _DraftWarehouse(self, seed_tables)

    def land(self, *feeds: Feed) -> Landing:
        """Create a landing area containing the unmodified exported payloads of `feeds`."""
        landing = Landing(self.spark, self._new_copy("landing"))

        def write_feed(feed: Feed) -> None:
            # Gzip files aren't splittable, so write enough of them to keep all cores busy.
            rows_per_file = math.ceil(
                self.read(feed).count() / self.spark.sparkContext.defaultParallelism
            )
            landing.deliver(
                feed,
                self.read(feed),
                compression="gzip",
                maxRecordsPerFile=rows_per_file,
            )

        run_concurrently(self.spark, *(partial(write_feed, feed) for feed in feeds))
        return landing

    def replay(self, feed: Feed, batches: int = REPLAY_BATCHES) -> Landing:
        """Create a landing area that replays `feed` in arrival order over `batches` micro-batches."""
        landing = Landing(self.spark, self._new_copy("landing"))
        num_partitions = batches * self.spark.sparkContext.defaultParallelism
        feed_dir = landing.folder(feed)
        landing.deliver(
            feed,
            self.read(feed).repartitionByRange(num_partitions, feed.payload_id),
            compression="gzip",
        )
        file_names = FileSystem(self.spark, feed_dir).names(feed_dir)
        self._date_in_order(feed_dir, file_names)
        landing.files_per_batch = max(1, math.ceil(len(file_names) / batches))
        return landing

    def replay_readings(
        self, *order_by: str, batches: int = REPLAY_BATCHES
    ) -> DataFrame:
        """Replay all readings as a stream of `batches` micro-batches, sequenced by `order_by`.

        Batch boundaries are quantiles of the first column. Rows within a batch are unordered, which avoids a shuffle.
        """
        folder = self._new_copy("readings")
        readings_df = self.read(DOCKS)
        writer = readings_df.withColumn(
            "batch", _range_bucket_id(readings_df, order_by[0], batches)
        ).write.partitionBy("batch")
        writer.options(
            **PARQUET_WRITE_OPTIONS, maxRecordsPerFile=REPLAY_FILE_ROWS
        ).parquet(folder)

        fs = FileSystem(self.spark, folder)
        partitions = [
            f"batch={batch}"
            for batch in range(batches)
            if fs.exists(f"{folder}/batch={batch}")
        ]
        file_counts = {
            partition: len(fs.names(f"{folder}/{partition}"))
            for partition in partitions
        }
        # The stream reads a fixed number of files per trigger, so pad smaller batches with empty files.
        files_per_batch = max(file_counts.values(), default=1)
        for partition, file_count in file_counts.items():
            for i in range(file_count, files_per_batch):
                fs.write_text(f"{folder}/{partition}/empty-{i}.parquet")
        self._date_in_order(
            folder,
            [
                f"{partition}/{name}"
                for partition in partitions
                for name in fs.names(f"{folder}/{partition}")
            ],
        )
        return read_readings_stream(self.spark, folder, files_per_batch)

    def discard_copies(self) -> None:
        """Delete the scratch directories this instance created for landing areas and replays."""
        while self._copies:
            scratch_dir = self._copies.pop()
            FileSystem(self.spark, scratch_dir).discard(scratch_dir)

    def _new_copy(self, prefix: str) -> str:
        self._copies.append(new_scratch_path(self.spark, prefix))
        return self._copies[-1]

    def _date_in_order(self, folder: str, file_names: Sequence[str]) -> None:
        """Set strictly increasing modification times on `file_names` in `folder`."""
        fs = FileSystem(self.spark, folder)
        # File streams read the oldest files first, so the file system must support setting modification times.
        base_mtime = int(time.time()) - len(file_names)
        for offset, name in enumerate(file_names):
            fs.set_modified(f"{folder}/{name}", 1000 * (base_mtime + offset))
        if any(
            fs.modified(f"{folder}/{a}") >= fs.modified(f"{folder}/{b}")
            for a, b in pairwise(file_names)
        ):
            raise OSError(
                f"can't replay in order: the file system of {folder} doesn't keep the times set on files"
            )


def _range_bucket_id(df: DataFrame, column: str, num_buckets: int) -> Column:
    """Return each row's zero-based index among `num_buckets` approximate quantile buckets of `column`. Nulls get 0."""
    quantiles = F.percentile_approx(
        column, [(i + 1) / num_buckets for i in range(num_buckets)]
    )
    upper_bounds = df.agg(quantiles.cast("array<string>")).first()[0] or []
    bound_checks = (
        F.col(column) > F.lit(bound).cast(df.schema[column].dataType)
        for bound in upper_bounds[:-1]
    )
    return sum(
        (F.when(exceeds_bound, 1).otherwise(0) for exceeds_bound in bound_checks),
        F.lit(0),
    )


class _DraftWarehouse(Warehouse):
    def __init__(self, export: Export, specs: Collection[TableSpec]):
        super().__init__(export.spark, new_scratch_path(export.spark, "warehouse"))
        self._drafts = {
            spec: _DraftTable(self.spark, self.root, spec, export.read(spec))
            for spec in specs
        }

    def _table(self, spec: TableSpec) -> Table:
        return self._drafts.get(spec) or super()._table(spec)


class _DraftTable(Table):
    """A copy-on-write overlay on an exported table. A date partition is copied only when one of its rows changes."""

    def __init__(
        self, spark: SparkSession, root: str, spec: TableSpec, exported_df: DataFrame
    ):
        super().__init__(spark, root, spec)
        self._exported = self._with_stored_columns(exported_df)
        self._highest_exported: int | None = None

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        exported_df = (
            self._exported
            if dates is None
            else self._exported.filter(self._falls_on(dates))
        )
        return exported_df.unionByName(super().read(dates))

    def between(
        self,
        start: datetime | None,
        end: datetime | None,
        dates: Collection[date] | None = None,
    ) -> DataFrame:
        return filter_time_range(self.read(dates), self.spec.dated_by, start, end)

    def dates(self) -> set[date]:
        return collect_dates(self._exported, self.spec.dated_by) | super().dates()

    def versions(self) -> dict[date, str]:
        # Exports aren't partitioned by date, so there is no way to verify that a date is unchanged.
        return {day: uuid.uuid4().hex for day in self.dates()}

    def expire(
        self,
        time_range: TimeRange,
        transform: Callable[[DataFrame], DataFrame],
        expired: str,
    ) -> None:
        super().expire(time_range, transform, expired)
        first_date = time_range[0].date()
        last_date = (time_range[1] - timedelta.resolution).date()
        self._exported = self._exported.filter(
            ~F.to_date(self.spec.dated_by).between(first_date, last_date)
        )

    def is_empty(self) -> bool:
        return False

    def highest_id(self) -> int:
        if self._highest_exported is None:
            self._highest_exported = self._exported.agg(F.max("id")).first()[0] or 0
        return super().highest_id() or self._highest_exported

    def _supersede(
        self,
        stage: str,
        dates: Collection[date | None],
        select_rows: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        superseded_df = super()._supersede(stage, dates, select_rows)
        if self.spec.dated_by is None:
            return superseded_df
        exported_df = self._exported.filter(self._falls_on(dates))
        # If the export has few files, a single task may read all rows for these dates.
        if len(exported_df.inputFiles()) < self.spark.sparkContext.defaultParallelism:
            partition_columns = (
                F.to_date(name) if name == self.spec.dated_by else name
                for name in self.spec.key
            )
            exported_df = exported_df.repartition(*partition_columns)
        return superseded_df.unionByName(exported_df)

    def _publish_files(
        self, superseded_files: list[str], updated_partitions: dict[date | None, str]
    ) -> None:
        super()._publish_files(superseded_files, updated_partitions)
        self._exported = self._exported.filter(~self._falls_on(updated_partitions))

    def _publish_whole(self, folder: str) -> None:
        super()._publish_whole(folder)
        self._exported, self._highest_exported = self._exported.limit(0), 0

    def _publish_dates(self, updated_partitions: dict[date | None, str]) -> None:
        super()._publish_dates(updated_partitions)
        self._exported = self._exported.filter(~self._falls_on(updated_partitions))

    def _falls_on(self, dates: Collection[date | None]) -> Column:
        return (
            F.lit(True)
            if self.spec.dated_by is None
            else F.to_date(self.spec.dated_by).isin(list(dates))
        )
