"""Small-file compaction: speed up reads by rewriting completed date partitions as a few evenly sized files.

Rows are numbered across a partition's files, earliest file first, and split into contiguous ranges of equal size, one
per output file. This takes one shuffle that doesn't depend on any key, so a high-volume station can't cause skew.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from datetime import date, datetime
from functools import partial
from itertools import accumulate, batched, chain
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotide.jobs.intake import FILE_LEDGERS, LOADED_PAYLOADS
from velotide.jobs.quarantine import QUARANTINE_TABLES
from velotide.operators.digests import digests_by_date
from velotide.operators.lookups import lookup_join
from velotide.schemas import STORED_TABLES, TableSpec
from velotide.session import run_concurrently, scratch_scope, create_literal_df
from velotide.sources.spans import DATES_PER_WRITE
from velotide.sources.warehouse import Table, Warehouse
from velotide.streaming.availability import ENTRY_GROUPS, READING_GROUPS
from velotide.streaming.runner import get_uncommitted_batch_files

PARTITIONED_TABLES = tuple(spec for spec in STORED_TABLES if spec.dated_by)
METADATA_TABLES = (
    *FILE_LEDGERS.values(),
    *LOADED_PAYLOADS.values(),
    *QUARANTINE_TABLES.values(),
    READING_GROUPS,
    ENTRY_GROUPS,
)

# Maximum ratio of largest to smallest file, by row count, for a partition to be considered balanced.
MAX_FILE_SKEW = 1.25

_LAYOUTS = "layouts"
_REPORT_COLUMNS = {
    "table_name": "string",
    "dt": "date",
    "finished": "boolean",
    **dict.fromkeys(
        ["row_count", "files_before", "files_after", "fewest_rows", "most_rows"],
        "bigint",
    ),
}


class PartitionLayout(NamedTuple):
    """A date partition's row count, file count, and minimum and maximum rows per file."""

    rows: int
    files: int
    fewest: int
    most: int

    def files_needed(self, target_rows: int) -> int:
        """Return the number of files needed at `target_rows` per file, capped at the current file count."""
        return min(-(-self.rows // target_rows), self.files)

    def is_tidy(self, target_rows: int) -> bool:
        """Return whether there are no excess files and their sizes are within `MAX_FILE_SKEW` or one row apart."""
        is_balanced = self.most <= max(MAX_FILE_SKEW * self.fewest, self.fewest + 1)
        return is_balanced and self.files == self.files_needed(target_rows)


def merge_small_files(
    warehouse: Warehouse,
    as_of: datetime,
    target_rows: int = 5_000_000,
    bookkeeping: bool = False,
) -> DataFrame:
    """Compact partitions before the date of `as_of` into the fewest evenly sized files, at `target_rows` per file.

    The data is unchanged: new files replace the old ones only after being read back and verified to contain the same
    rows. Compacted partitions are skipped, and aren't read at all if their files are unchanged since the last run.
    With `bookkeeping`, the ledger, quarantine and streaming state tables are compacted too. Returns, per table and
    date, the row count, the file counts before and after, and the minimum and maximum rows per file.

    Compaction never causes a stream to miss or duplicate readings, however long the stream is stopped. A partition
    with files in an uncommitted micro-batch is deferred to the next run.
    """
    if target_rows < 1:
        raise ValueError(f"target_rows must be at least 1, got {target_rows}")
    in_use = get_uncommitted_batch_files(warehouse)
    specs = PARTITIONED_TABLES + (METADATA_TABLES if bookkeeping else ())
    tasks = (
        partial(_compact_table, warehouse, spec, as_of.date(), target_rows, in_use)
        for spec in specs
    )
    return create_literal_df(
        warehouse.spark,
        chain.from_iterable(run_concurrently(warehouse.spark, *tasks)),
        _REPORT_COLUMNS,
    )


def _compact_table(
    warehouse: Warehouse,
    spec: TableSpec,
    today: date,
    target_rows: int,
    in_use: set[str],
) -> list[tuple]:
    table = warehouse.table(spec)
    old_layouts = _get_partition_layouts(table)
    candidate_dates = [
        day
        for day, layout in sorted(old_layouts.items())
        if day < today and not layout.is_tidy(target_rows)
    ]
    eligible_dates = [
        day
        for day in candidate_dates
        if in_use.isdisjoint(path.rpartition("/")[2] for path in table.files([day]))
    ]
    for days in batched(eligible_dates, DATES_PER_WRITE):
        with scratch_scope(warehouse.spark):
            _rewrite_partitions(
                table, {day: old_layouts[day].files_needed(target_rows) for day in days}
            )
    return [
        (
            spec.name,
            day,
            day < today,
            layout.rows,
            old_layouts[day].files,
            layout.files,
            layout.fewest,
            layout.most,
        )
        for day, layout in sorted(_get_partition_layouts(table).items())
    ]


def _get_partition_layouts(table: Table) -> dict[date, PartitionLayout]:
    """Return each partition's layout. Layouts are cached by partition version, so only changed partitions are read."""
    versions = table.versions()
    try:
        layout_cache = json.loads(table.read_note(_LAYOUTS))
    except json.JSONDecodeError:
        layout_cache = {}
    if changed_dates := [
        day for day, version in versions.items() if version not in layout_cache
    ]:
        row_counts = _count_rows_per_file(
            table.read_files(table.files(changed_dates)), table.spec
        )
        partition_stats = (
            row_counts.groupBy("dt")
            .agg(F.sum("size"), F.count("*"), F.min("size"), F.max("size"))
            .collect()
        )
        layout_cache |= {versions[day]: layout for day, *layout in partition_stats}
        table.write_note(
            _LAYOUTS,
            json.dumps(
                {version: layout_cache.get(version) for version in versions.values()}
            ),
        )
    return {
        day: PartitionLayout(*layout_cache[version])
        for day, version in versions.items()
        if layout_cache.get(version)
    }


def _count_rows_per_file(rows: DataFrame, spec: TableSpec) -> DataFrame:
    row_counts = rows.groupBy("_file").agg(
        F.count("*").alias("size"), F.min(spec.dated_by).alias("earliest")
    )
    return row_counts.withColumn("dt", F.to_date("earliest"))


def _rewrite_partitions(table: Table, target_file_counts: Mapping[date, int]) -> None:
    """Rewrite each given date partition into its target number of files, whose sizes differ by at most one row."""
    spec = table.spec
    source_files = table.files(target_file_counts)
    rows = table.read_files(source_files)
    partition_offsets = accumulate(target_file_counts.values(), initial=0)
    partition_ranges = create_literal_df(
        table.spark,
        zip(target_file_counts, target_file_counts.values(), partition_offsets),
        {"dt": "date", "n": "int", "at": "int"},
    )
    date_window = Window.partitionBy("dt")
    cumulative_window = date_window.orderBy("earliest", "_file")
    offset_struct = F.struct(
        "n",
        "at",
        (F.sum("size").over(cumulative_window) - F.col("size")).alias("before"),
        F.sum("size").over(date_window).alias("total"),
    )
    file_offsets = (
        _count_rows_per_file(rows, spec)
        .join(F.broadcast(partition_ranges), "dt")
        .select("_file", offset_struct.alias("_place"))
    )
    partition_id = F.expr(
        "int(_place.at + (_place.before + _row) * _place.n DIV _place.total)"
    )
    repartitioned = lookup_join(rows, file_offsets, ["_file"]).repartitionById(
        sum(target_file_counts.values()), partition_id
    )

    def verify_digests(staged: DataFrame) -> None:
        source_and_staged = rows.select(staged.columns), staged
        old_digests, new_digests = run_concurrently(
            table.spark,
            *(partial(digests_by_date, df, spec.dated_by) for df in source_and_staged),
        )
        if mismatched_dates := sorted(
            str(day)
            for day in old_digests | new_digests
            if old_digests.get(day) != new_digests.get(day)
        ):
            raise RuntimeError(
                f"merging would change {spec.name} on {', '.join(mismatched_dates)}; its files were kept"
            )

    table.swap_files(source_files, repartitioned, verify_digests)
