"""Last-write-wins deduplication, join-based upserts and audit timestamps."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velotide.functions.clock import wall_clock
from velotide.operators.days import join_on_key
from velotide.schemas import TableSpec

IS_NEW = "is_new"


def first_per_key(
    rows: DataFrame, key: Sequence[Column | str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by `key`, keeping the first row when sorted by `order`.

    Spark keeps one row per key and task before the shuffle, so hot keys do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return rows.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def latest_per_key(
    rows: DataFrame, key: Sequence[Column | str], order: Iterable[str]
) -> DataFrame:
    """Deduplicate by `key`, keeping the last row when sorted by `order` (last write wins)."""
    return first_per_key(rows, key, [F.desc(name) for name in order])


def with_stored(
    incoming: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Left join `incoming` to `stored` on `key`, adding the matching row, if any, as a `stored` struct.

    Keys are unique, so a sort-merge join can't be skewed. The merge hint is used because the stored side
    may be a fact table that looks small enough to broadcast on disk but is too large in memory.
    """
    value_columns_sql = ", ".join(
        f"`{name}`" for name in stored.columns if name not in key
    )
    return join_on_key(
        incoming,
        stored.selectExpr(*key, f"struct({value_columns_sql}) AS stored").hint("merge"),
        key,
        "left",
    )


def stamp_audit(joined_df: DataFrame, is_changed: Column, as_of: datetime) -> DataFrame:
    """Set `created_at` on new rows only, and `updated_at` on new and changed rows only."""
    now = wall_clock(as_of)
    updated_at = F.when(F.isnull("stored") | is_changed, now).otherwise(
        F.col("stored.updated_at")
    )
    return joined_df.withColumns(
        {"created_at": F.coalesce("stored.created_at", now), "updated_at": updated_at}
    )


def build_change_rows(
    joined_df: DataFrame,
    spec: TableSpec,
    is_changed: Column,
    as_of: datetime | None,
    withhold: str = "false",
) -> DataFrame:
    """Convert `with_stored` output to the schema of `spec`, plus an `is_new` flag (null where `withhold` is true)."""
    if spec.audited:
        joined_df = stamp_audit(joined_df, is_changed, as_of)
    write_once_columns = {
        name: F.expr(f"IF(stored IS NULL, `{name}`, stored.`{name}`)")
        for name in spec.write_once
    }
    is_new = F.expr(f"IF({withhold}, NULL, stored IS NULL)")
    return joined_df.withColumns({**write_once_columns, IS_NEW: is_new}).select(
        *spec.stored_columns, IS_NEW
    )


def upsert_changes(
    stored: DataFrame,
    incoming: DataFrame,
    spec: TableSpec,
    as_of: datetime | None = None,
    keep_newer: bool = False,
    withhold: str = "false",
) -> DataFrame:
    """Return the inserts and updates needed to upsert `incoming`, which must have one row per key.

    An incoming row overwrites every value, nulls included, except the table's write-once columns.
    Unchanged rows are omitted, so a repeated load is a no-op. With `keep_newer`, a stored row that
    came from a newer payload is preserved. Rows matching the `withhold` predicate are neither
    inserted nor updated, and are returned with a null `is_new`.
    """
    joined_df = with_stored(incoming, stored, spec.key)
    is_changed = _differs_from_stored(
        name for name in spec.data_columns if name not in (*spec.key, *spec.write_once)
    )
    needs_update = is_changed | _differs_from_stored(spec.lineage)
    if keep_newer:
        stored_version = F.struct(*(f"stored.{name}" for name in spec.lineage))
        needs_update = F.struct(*spec.lineage) > stored_version
    return build_change_rows(
        joined_df.filter(F.isnull("stored") | needs_update | F.expr(withhold)),
        spec,
        is_changed,
        as_of,
        withhold,
    )


def _differs_from_stored(names: Iterable[str]) -> Column:
    return F.expr(
        " OR ".join(f"`{name}` IS DISTINCT FROM stored.`{name}`" for name in names)
        or "false"
    )
