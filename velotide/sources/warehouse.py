"""Date-partitioned Parquet tables with crash-safe writes.

    <root>/<table>/dt=2024-11-04/part-*.parquet     data files, readable by any Parquet tool
    <root>/_state/<table>/                          staged writes, the max id and the dates past retention
    <root>/_superseded/<table>/dt=2024-11-04/       files from earlier runs that newer files have replaced
    <root>/_expired/<table>/dt=2024-11-04/          files from earlier runs with rows removed by retention

Spark's own commit is not atomic: a failure can leave a partial append or lose an overwritten partition.
Each write is therefore fully staged, marked ready, and only then published. If publishing is interrupted,
the next writer completes it from the staged data, and until then `read` includes that data.
A table supports one writer at a time, and readers are not isolated from a write that is being published.

Updates to a partitioned table rewrite only the affected files, and publishing them only renames files.
A run deletes the superseded files that it wrote itself. Files from earlier runs are archived, never deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from datetime import date, datetime, timedelta
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from velotide.files import FileSystem, escape_glob_path
from velotide.functions.clock import LOCAL_ZONE
from velotide.operators.days import join_on_key
from velotide.operators.merge import IS_NEW, upsert_changes
from velotide.schemas import STORED_TABLES, TableSpec, to_ddl
from velotide.session import PARQUET_WRITE_OPTIONS, run_concurrently
from velotide.sources.spans import TimeRange, get_hour_ranges_by_date, filter_time_range

# A staged write has up to three directories: inserted rows, rewritten rows, or a full table replacement.
_ADDED = f"{IS_NEW}=true"
_REVISED = f"{IS_NEW}=false"
_WHOLE = "whole"
# Spark's default partition for rows with a null `is_new`. It is never published.
_NULL_IS_NEW_PARTITION = f"{IS_NEW}=__HIVE_DEFAULT_PARTITION__"
# Marker files of a staged write: staging complete; overwrite complete; recovered by a later run.
_READY = "_ready"
_OVERWRITTEN = "_overwritten"
_RECOVERED = "_recovered"

# If a staged write has this manifest, its rewritten rows replace the listed files instead of whole partitions.
_SUPERSEDED_DIR = "_superseded"
# If it also has this marker, the listed files contain rows being permanently removed from the table.
_EXPIRED_DIR = "_expired"

# Filename prefix for the files that this process adds to an existing partition.
_THIS_RUN = uuid.uuid4().hex[:12]

# Placeholder partition key for unpartitioned tables.
UNDATED = None

# Spark doesn't push TIMESTAMP_NTZ filters down to Parquet, so partitioned tables also store an integer epoch hour.
_HOUR_COLUMN = "hour_number"


def _parse_partition_date(name: str) -> date:
    return date.fromisoformat(name.partition("/")[0].removeprefix("dt="))


def _to_epoch_hour(timestamp: datetime) -> int:
    return (timestamp - datetime(1970, 1, 1)) // timedelta(hours=1)


class Table:
    """A Parquet table in the warehouse. Use `Warehouse.table` to open one."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.path = f"{root}/{spec.name}"
        self._state = f"{root}/_state/{spec.name}"
        self._root = root
        self._files = FileSystem(spark, root)

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the table. If `dates` is given, files in other partitions are neither read nor listed."""
        return self._scan(
            self._paths(lambda day: dates is None or day is UNDATED or day in dates)
        )

    def between(
        self,
        start: datetime | None,
        end: datetime | None,
        dates: Collection[date] | None = None,
    ) -> DataFrame:
        """Read rows with `start <= time < end`, limited to `dates` if given. A bound of None is open-ended.

        Other partitions are pruned without being listed, and row groups outside the hour range are skipped.
        """
        lower = start or datetime.min
        upper = (end or datetime.max) - timedelta.resolution
        paths = self._paths(
            lambda day: lower.date() <= day <= upper.date()
            and (dates is None or day in dates)
        )
        df = self._scan(paths, {_HOUR_COLUMN: "int"}).filter(
            f"{_HOUR_COLUMN} BETWEEN {_to_epoch_hour(lower)} AND {_to_epoch_hour(upper)}"
        )
        return filter_time_range(df.drop(_HOUR_COLUMN), self.spec.dated_by, start, end)

    def dates(self) -> set[date]:
        """Return the partition dates that contain rows."""
        return set(self._folders())

    def expired_dates(self) -> set[date]:
        """Return the partition dates processed by `expire`, which may therefore be incomplete."""
        return set(self._date_folders(f"{self._state}/expired"))

    def versions(self) -> dict[date, str]:
        """Return a fingerprint per partition that changes whenever its files change. Opens no data files."""

        def fingerprint_partition(day: date, paths: list[str]) -> str:
            file_names = sorted(
                name for path in paths for name in self._files.names(path)
            )
            return sha256(" ".join([str(day), *file_names]).encode()).hexdigest()[:32]

        return {
            day: fingerprint_partition(day, paths)
            for day, paths in self._folders().items()
        }

    def files(self, dates: Iterable[date]) -> list[str]:
        """List the data files for `dates`, as paths relative to the table directory."""
        return [
            f"dt={day}/{name}"
            for day in dates
            for name in self._files.names(self._home(day))
        ]

    def read_files(self, file_names: Iterable[str]) -> DataFrame:
        """Read one or more paths returned by `files`, adding each row's source `_file` and `_row` index."""
        return self._scan_with_places([f"{self.path}/{name}" for name in file_names])

    def watch_additions(self, reader: DataStreamReader) -> DataFrame:
        """Use `reader` to stream files of inserted rows, ignoring files produced by rewrites.

        Files are tracked by name only and superseded files are scanned too, so a merge never makes a stream reprocess
        or miss a file. Stores that rename by copying reset the modification time, so tracked names never age out.
        """
        options = {
            "fileNameOnly": "true",
            "pathGlobFilter": "{part-*,*-added-*}",
            "maxFileAge": "36500d",
        }
        name = self.spec.name
        return reader.options(**options).parquet(
            f"{escape_glob_path(self._root)}/{{{name},{_SUPERSEDED_DIR}/{name}}}"
        )

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read existing rows on the dates present in `df`, from its earliest hour to its latest."""
        if self.spec.dated_by is None or self.is_empty():
            return self.read()
        ranges = get_hour_ranges_by_date(df, self.spec.dated_by)
        return (
            self.between(ranges[min(ranges)][0], ranges[max(ranges)][1], ranges)
            if ranges
            else self.read([])
        )

    def unseen(self, df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Return rows of `df` whose join key `on` isn't stored yet. Rows sharing a key must share a timestamp."""
        return df.join(
            self.read_around(df).select(*on).distinct(), list(on), "left_anti"
        )

    def is_empty(self) -> bool:
        """Return whether the table has no data."""
        return not self._folders()

    def highest_id(self) -> int:
        """Return the max id of a numbered table, or 0. Each write records it as metadata, so no scan is needed."""
        return int(self.read_note("highest_id", "0"))

    def read_note(self, name: str, default: str = "") -> str:
        """Return the table metadata entry `name`, or `default` if it doesn't exist."""
        metadata_path = f"{self._state}/{name}"
        return (
            self._files.read_text(metadata_path)
            if self._files.exists(metadata_path)
            else default
        )

    def write_note(self, name: str, text: str) -> None:
        """Write the table metadata entry `name`. Not atomic: a crash can leave it partially written."""
        self._files.write_text(f"{self._state}/{name}", text)

    def is_managed(self) -> bool:
        """Return whether a warehouse has ever written to this directory."""
        return self._files.exists(self._state)

    def append(self, df: DataFrame, rebalance: bool = True) -> None:
        """Append `df` atomically.

        Rebalancing produces evenly sized files in each partition at the cost of a shuffle. Disable it for
        large writes to a few partitions when the tasks are already balanced.
        """
        self.prepare_append(df, rebalance)()

    def prepare_append(
        self, df: DataFrame, rebalance: bool = True
    ) -> Callable[[], None]:
        """Stage `df` without exposing it to readers, and return a callback that commits the append."""
        staging_dir = self._new_stage()
        self._write(
            df.selectExpr("*", f"true AS {IS_NEW}"), staging_dir, [IS_NEW], rebalance
        )
        return partial(self._commit, staging_dir)

    def append_new(self, df: DataFrame, on: Sequence[str] | None = None) -> None:
        """Append rows whose `on` values aren't stored yet. `on` defaults to the table key."""
        self.append(self.unseen(df, on or self.spec.key))

    def upsert(
        self,
        source_df: DataFrame,
        as_of: datetime | None = None,
        keep_newer: bool = False,
    ) -> None:
        """Upsert `source_df`, which must have one row per key; see `upsert_changes`."""
        self.put(
            upsert_changes(
                self.read_around(source_df), source_df, self.spec, as_of, keep_newer
            )
        )

    def put(
        self,
        changes_df: DataFrame,
        rebalance: bool = True,
        divert: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Apply a change set of complete rows, where `is_new` distinguishes inserts from updates.

        In a partitioned table, only files containing an updated row are rewritten. Their unchanged rows are written
        to separate files, so repeated updates to one row don't keep rewriting the others.

        Rows with a null `is_new` aren't stored. Any such rows are passed to `divert` before publishing,
        so the caller doesn't have to recompute `changes_df`.
        """
        staging_dir = self._new_stage()
        self._write(changes_df, staging_dir, [IS_NEW], rebalance)
        tasks = [partial(self._stage_neighbours, staging_dir, rebalance)]
        if diverted_dirs := self._date_folders(
            f"{staging_dir}/{_NULL_IS_NEW_PARTITION}"
        ):
            if divert is None:
                raise ValueError(
                    f"some changes to {self.spec.name} have a null {IS_NEW} and nowhere to go"
                )
            tasks.append(partial(divert, self._scan(diverted_dirs.values())))
        run_concurrently(self.spark, *tasks)
        self._commit(staging_dir)

    def revise(
        self,
        dates: Collection[date],
        transform: Callable[[DataFrame], DataFrame],
        changed_col: str,
    ) -> None:
        """Apply the row-wise `transform` to the files for `dates` in which it sets `changed_col` on any row."""
        staging_dir = self._new_stage()
        existing_df = self._supersede(
            staging_dir, dates, lambda df: transform(df).filter(changed_col)
        )
        self._write(
            transform(existing_df), f"{staging_dir}/{_REVISED}", [], rebalance=False
        )
        self._commit(staging_dir)

    def expire(
        self,
        time_range: TimeRange,
        transform: Callable[[DataFrame], DataFrame],
        expired_col: str,
    ) -> None:
        """Delete rows that the row-wise `transform` flags in `expired_col` from partitions overlapping `time_range`.

        Only files containing such a row are rewritten. They are archived along with their partition's superseded files.
        """
        start, end = time_range
        dates = [
            day
            for day in self.dates()
            if start.date() <= day <= (end - timedelta.resolution).date()
        ]
        staging_dir = self._new_stage()
        existing_df = self._supersede(
            staging_dir, dates, lambda df: transform(df).filter(expired_col)
        )
        self._write(
            transform(existing_df).filter(~F.col(expired_col)),
            f"{staging_dir}/{_REVISED}",
            [],
            rebalance=True,
        )
        self._files.write_text(f"{staging_dir}/{_EXPIRED_DIR}")
        for day in set(dates) - self.expired_dates():
            self.write_note(f"expired/dt={day}", "")
        self._commit(staging_dir)

    def swap_files(
        self,
        file_names: Sequence[str],
        df: DataFrame,
        validate: Callable[[DataFrame], None],
    ) -> None:
        """Replace `file_names`, as returned by `files`, with `df`, writing one sorted file per task and date.

        `validate` is called on the staged rows before the commit. If it raises, the table is left unchanged.
        """
        staging_dir = self._new_stage()
        try:
            self._write(
                df, f"{staging_dir}/{_REVISED}", [], rebalance=False, in_order=True
            )
            validate(
                self._scan(self._date_folders(f"{staging_dir}/{_REVISED}").values())
            )
        except Exception:
            self._files.discard(staging_dir)
            raise
        self._files.write_text(
            f"{staging_dir}/{_SUPERSEDED_DIR}", "\n".join(file_names)
        )
        self._commit(staging_dir)

    def replace_dates(self, df: DataFrame) -> None:
        """Overwrite only the date partitions present in `df`."""
        staging_dir = self._new_stage()
        self._write(df, f"{staging_dir}/{_REVISED}", [], rebalance=False)
        self._commit(staging_dir)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        staging_dir = self._new_stage()
        self._write(
            df, f"{staging_dir}/{_WHOLE}", [], rebalance=self.spec.dated_by is not None
        )
        self._commit(staging_dir)

    def open_for_writing(self) -> None:
        """Recover writes interrupted after staging. Raise if the directory holds data the warehouse doesn't manage."""
        if self._files.names(self.path) and not self.is_managed():
            raise ValueError(f"{self.path} exists but is not a table of this warehouse")
        for staging_dir in self._unfinished():
            self._publish(staging_dir)
            self._files.write_text(f"{staging_dir}/{_RECOVERED}")

    def _stage_neighbours(self, staging_dir: str, rebalance: bool) -> None:
        """Stage the unchanged rows of the files superseded by the updates in `staging_dir`."""
        if revised_dirs := self._date_folders(f"{staging_dir}/{_REVISED}"):
            key = list(self.spec.key)
            updates_df = self._scan(revised_dirs.values(), {_HOUR_COLUMN: "int"})

            def filter_matched(df: DataFrame) -> DataFrame:
                hour_bounds = updates_df.agg(
                    F.min(_HOUR_COLUMN), F.max(_HOUR_COLUMN)
                ).first()
                return join_on_key(
                    df.filter(F.col(_HOUR_COLUMN).between(*hour_bounds)),
                    updates_df,
                    key,
                    "left_semi",
                )

            existing_df = self._supersede(staging_dir, revised_dirs, filter_matched)
            self._write(
                join_on_key(existing_df, updates_df, key, "left_anti"),
                f"{staging_dir}/{_REVISED}",
                [],
                rebalance,
            )

    def _supersede(
        self,
        staging_dir: str,
        dates: Collection[date | None],
        row_filter: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Mark the files for `dates` with a row matching `row_filter` as superseded, and return all their rows."""
        if self.spec.dated_by is None:
            return self.read()
        file_names = []
        if paths := self._paths(lambda day: day in dates):
            file_names = [
                name
                for (name,) in row_filter(self._scan_with_places(paths))
                .select("_file")
                .distinct()
                .collect()
            ]
        self._files.write_text(
            f"{staging_dir}/{_SUPERSEDED_DIR}", "\n".join(file_names)
        )
        return self._scan(f"{self.path}/{name}" for name in file_names)

    def _superseded(self, staging_dir: str) -> list[str]:
        return self._files.read_text(f"{staging_dir}/{_SUPERSEDED_DIR}").splitlines()

    def _with_stored_columns(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        missing_cols = set(self.spec.lineage) - set(df.columns)
        cast_exprs = (
            f"CAST({'NULL' if name in missing_cols else f'`{name}`'} AS {dtype}) AS `{name}`"
            for name, dtype in self.spec.stored_columns.items()
        )
        return df.selectExpr(*cast_exprs, *extra_cols)

    def _paths(self, partition_filter: Callable[[date | None], bool]) -> list[str]:
        return [
            path
            for day, paths in self._folders().items()
            if partition_filter(day)
            for path in paths
        ]

    def _scan(
        self, input_paths: Iterable[str], extra_cols: dict[str, str] | None = None
    ) -> DataFrame:
        columns = self.spec.stored_columns | (extra_cols or {})
        if paths := list(input_paths):
            return self.spark.read.schema(to_ddl(columns)).parquet(*paths)
        null_exprs = (
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items()
        )
        return self.spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")

    def _scan_with_places(self, paths: list[str]) -> DataFrame:
        metadata_cols = {
            "_file": F.substring_index("_metadata.file_path", "/", -2),
            "_row": F.col("_metadata.row_index"),
        }
        return self._scan(paths, {_HOUR_COLUMN: "int"}).withColumns(metadata_cols)

    def _date_folders(self, base_dir: str) -> dict[date | None, str]:
        names = self._files.names(base_dir)
        if self.spec.dated_by is None:
            return {UNDATED: base_dir} if names else {}
        return {_parse_partition_date(name): f"{base_dir}/{name}" for name in names}

    def _unfinished(self) -> list[str]:
        staging_dirs = (
            f"{self._state}/staged/{name}"
            for name in self._files.names(f"{self._state}/staged")
        )
        return [
            path
            for path in staging_dirs
            if self._marked(path, _READY) and not self._marked(path, _RECOVERED)
        ]

    def _marked(self, staging_dir: str, marker: str) -> bool:
        return self._files.exists(f"{staging_dir}/{marker}")

    def _folders(self) -> dict[date | None, list[str]]:
        """Map each partition date to its data paths, treating ready but unpublished writes as applied."""
        paths_by_date = {
            day: [path] for day, path in self._date_folders(self.path).items()
        }
        for staging_dir in self._unfinished():
            pending_dirs = [self._date_folders(f"{staging_dir}/{_ADDED}")]
            if self._marked(staging_dir, _SUPERSEDED_DIR):
                pending_dirs.append(self._date_folders(f"{staging_dir}/{_REVISED}"))
                superseded = set(self._superseded(staging_dir))
                for day in set(map(_parse_partition_date, superseded)):
                    paths_by_date[day] = [
                        f"{self.path}/{name}"
                        for name in self.files([day])
                        if name not in superseded
                    ]
            elif not self._marked(staging_dir, _OVERWRITTEN):
                if self._files.exists(f"{staging_dir}/{_WHOLE}"):
                    paths_by_date = {}
                for subdir in (_WHOLE, _REVISED):
                    paths_by_date |= {
                        day: [path]
                        for day, path in self._date_folders(
                            f"{staging_dir}/{subdir}"
                        ).items()
                    }
            for day, path in (
                item for dirs_by_date in pending_dirs for item in dirs_by_date.items()
            ):
                paths_by_date.setdefault(day, []).append(path)
        return {day: paths for day, paths in paths_by_date.items() if paths}

    def _new_stage(self) -> str:
        return f"{self._state}/staged/{uuid.uuid4().hex}"

    def _write(
        self,
        df: DataFrame,
        path: str,
        partition_cols: list[str],
        rebalance: bool,
        in_order: bool = False,
    ) -> None:
        df, date_cols = self._dated(self._with_stored_columns(df, *partition_cols))
        if rebalance:
            df = df.hint("rebalance", *date_cols)
        if in_order:
            df = df.sortWithinPartitions(
                *partition_cols, *date_cols, _HOUR_COLUMN, *self.spec.key
            )
        df.write.mode("append").options(**PARQUET_WRITE_OPTIONS).partitionBy(
            partition_cols + date_cols
        ).parquet(path)

    def _dated(self, df: DataFrame) -> tuple[DataFrame, list[str]]:
        if self.spec.dated_by is None:
            return df, []
        time_col = f"`{self.spec.dated_by}`"
        epoch_hour_expr = (
            f"24 * unix_date(to_date({time_col})) + hour({time_col}) AS {_HOUR_COLUMN}"
        )
        return df.selectExpr("*", epoch_hour_expr, f"to_date({time_col}) AS dt"), ["dt"]

    def _commit(self, staging_dir: str) -> None:
        if self.spec.numbered:
            self._files.write_text(
                f"{staging_dir}/highest_id", str(self._highest_id_after(staging_dir))
            )
        self._files.write_text(f"{staging_dir}/{_READY}")
        self._publish(staging_dir)
        # Delete the marker first so a partially deleted staging directory is never treated as complete.
        self._files.discard(f"{staging_dir}/{_READY}")
        self._files.discard(staging_dir)

    def _highest_id_after(self, staging_dir: str) -> int:
        is_full_overwrite = self._files.exists(f"{staging_dir}/{_WHOLE}")
        staged_df = self._scan(
            self._date_folders(
                f"{staging_dir}/{_WHOLE if is_full_overwrite else _ADDED}"
            ).values()
        )
        max_staged_id = staged_df.agg(F.max("id")).first()[0]
        if max_staged_id is None:
            return 0 if is_full_overwrite else self.highest_id()
        return (
            max_staged_id
            if is_full_overwrite or self.is_empty()
            else max(max_staged_id, self.highest_id())
        )

    def _publish(self, staging_dir: str) -> None:
        """Publish a staged write to the table. Every step is idempotent."""
        if self._marked(staging_dir, _SUPERSEDED_DIR):
            self._retire(
                self._superseded(staging_dir), self._marked(staging_dir, _EXPIRED_DIR)
            )
            self._publish_files(
                self._superseded(staging_dir),
                self._date_folders(f"{staging_dir}/{_REVISED}"),
            )
        elif not self._marked(staging_dir, _OVERWRITTEN):
            if self._files.exists(f"{staging_dir}/{_WHOLE}"):
                self._publish_whole(f"{staging_dir}/{_WHOLE}")
            if revised_dirs := self._date_folders(f"{staging_dir}/{_REVISED}"):
                self._publish_dates(revised_dirs)
            self._files.write_text(f"{staging_dir}/{_OVERWRITTEN}")
        for day, source_dir in self._date_folders(f"{staging_dir}/{_ADDED}").items():
            self._move_in(source_dir, self._home(day), "added")
        if self.spec.numbered:
            self.write_note(
                "highest_id", self._files.read_text(f"{staging_dir}/highest_id")
            )

    def _publish_whole(self, source_dir: str) -> None:
        if self._files.exists(self.path):
            self._overwrite(self._date_folders(source_dir).values(), "static")
        else:
            self._files.move(source_dir, self.path)

    def _publish_dates(self, revised_dirs: dict[date | None, str]) -> None:
        existing_dates = [
            day for day in revised_dirs if self._files.exists(self._home(day))
        ]
        if existing_dates:
            self._overwrite((revised_dirs[day] for day in existing_dates), "dynamic")
        for day in revised_dirs.keys() - set(existing_dates):
            self._files.move(revised_dirs[day], self._home(day))

    def _retire(self, file_names: list[str], is_expired: bool) -> None:
        """Remove files from the table. Delete this run's files unless a stream may need them; archive the rest."""
        for name in file_names:
            needed_by_stream = (
                self.spec.watched and not is_expired and "-added-" in name
            )
            if f"/{_THIS_RUN}-" in name and not needed_by_stream:
                self._files.discard(f"{self.path}/{name}")
            elif self._files.exists(f"{self.path}/{name}"):
                self._files.move(
                    f"{self.path}/{name}",
                    self._aside(_EXPIRED_DIR if is_expired else _SUPERSEDED_DIR, name),
                )
        for day in set(map(_parse_partition_date, file_names)) if is_expired else ():
            self._expire_folder(self._aside(_SUPERSEDED_DIR, f"dt={day}"), day)

    def _publish_files(
        self, superseded: list[str], revised_dirs: dict[date | None, str]
    ) -> None:
        for day, source_dir in revised_dirs.items():
            self._move_in(source_dir, self._home(day), "revised")
        for day in set(map(_parse_partition_date, superseded)) - revised_dirs.keys():
            if not self.files([day]):
                self._expire_folder(self._home(day), day)

    def _expire_folder(self, source_dir: str, day: date) -> None:
        if self._files.exists(source_dir):
            self._files.move(
                source_dir, self._aside(_EXPIRED_DIR, f"dt={day}/{uuid.uuid4().hex}")
            )

    def _aside(self, archive_dir: str, name: str) -> str:
        return f"{self._root}/{archive_dir}/{self.spec.name}/{name}"

    def _home(self, day: date | None) -> str:
        return self.path if day is UNDATED else f"{self.path}/dt={day}"

    def _move_in(self, source_dir: str, target_dir: str, change_type: str) -> None:
        if not self._files.exists(target_dir):
            self._files.move(source_dir, target_dir)
            return
        # A task uses the same file name for its inserts and its updates, so add a prefix to avoid collisions.
        for name in self._files.names(source_dir):
            self._files.move(
                f"{source_dir}/{name}", f"{target_dir}/{_THIS_RUN}-{change_type}-{name}"
            )

    def _overwrite(self, source_dirs: Iterable[str], mode: str) -> None:
        df, date_cols = self._dated(self._scan(source_dirs))
        df.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy(
            date_cols
        ).parquet(self.path)


class Warehouse:
    """A directory of tables whose timestamps are in the local time of `zone`."""

    def __init__(self, spark: SparkSession, root: str, zone: str = LOCAL_ZONE):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.zone = zone

    def read(
        self,
        spec: TableSpec,
        start: datetime | None = None,
        end: datetime | None = None,
    ) -> DataFrame:
        """Read a table's declared columns, filtered to `start <= time < end` if it is partitioned. Never writes."""
        table = self._table(spec)
        df = (
            table.between(start, end)
            if spec.dated_by and (start or end)
            else table.read()
        )
        return df.drop(*spec.lineage)

    def read_dates(
        self,
        spec: TableSpec,
        dates: Collection[date] | None = None,
        lineage: bool = False,
    ) -> DataFrame:
        """Read the partitions for `dates` (all by default), including lineage columns if `lineage` is set."""
        df = self._table(spec).read(dates)
        return df if lineage else df.drop(*spec.lineage)

    def versions(self, spec: TableSpec) -> dict[date, str]:
        """Return a fingerprint per partition of a table that changes whenever its files change."""
        return self._table(spec).versions()

    def dates(self, spec: TableSpec) -> set[date]:
        """Return the partition dates for which a table has rows."""
        return self._table(spec).dates()

    def expired_dates(self, spec: TableSpec) -> set[date]:
        """Return the partition dates of a table from which retention may have removed rows."""
        return self._table(spec).expired_dates()

    def table(self, spec: TableSpec) -> Table:
        """Open a table for writing. A job that reads and writes the same table should open it before reading."""
        table = self._table(spec)
        table.open_for_writing()
        return table

    def publish(
        self, name: str, df: DataFrame, dated_by: str | None = None
    ) -> DataFrame:
        """Overwrite the derived table `name` with `df` and return its new contents."""
        table = self.table(TableSpec(name, dict(df.dtypes), dated_by=dated_by))
        table.replace(df)
        return table.read()

    def create_views(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> None:
        """Register the six tables' current data as temp views, filtering partitioned tables to `[start, end)`."""
        for spec in STORED_TABLES:
            self.read(spec, start, end).createOrReplaceTempView(spec.name)

    def aside_folders(self) -> list[str]:
        """List the per-table archive directories for superseded and expired files."""
        archive_dirs = (
            f"{self.root}/{subdir}" for subdir in (_SUPERSEDED_DIR, _EXPIRED_DIR)
        )
        return [
            f"{path}/{name}"
            for path in archive_dirs
            for name in FileSystem(self.spark, path).names(path)
        ]

    def checkpoint_folder(self, stream_name: str) -> str:
        """Return the checkpoint location for the offsets and state of `stream_name`."""
        return f"{self.root}/_checkpoints/{stream_name}"

    def _table(self, spec: TableSpec) -> Table:
        return Table(self.spark, self.root, spec)
