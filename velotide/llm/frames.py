"""DataFrame helpers shared by the corpus operators. None of them runs Python on the executors."""

from __future__ import annotations

import json
import string
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velotide.operators.crowds import MAX_BROADCAST_ROWS
from velotide.session import checkpoint


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it doesn't collide with any column of `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if `body` uses it inside an array function."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z in `text`, leaving all other characters unchanged."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def expand_struct(rows: DataFrame, struct_column: Column) -> DataFrame:
    """Add the fields of `struct_column` as top-level columns, replacing any with the same names.

    The struct passes through a generator (`explode`), so that downstream filters reuse it instead of recomputing it.
    """
    temp_name = unique_column_name(rows, "record")
    rows = rows.withColumn(temp_name, F.explode(F.array(struct_column)))
    return rows.withColumns(
        {
            field: F.col(temp_name)[field]
            for field in rows.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def stash_columns(rows: DataFrame, **inputs: Column | str) -> DataFrame:
    """Rename all columns to `_0`, `_1`, ... so operators don't overwrite them, and add `inputs` under their keywords."""
    return rows.select("*", *inputs.values()).toDF(
        *(f"_{i}" for i in range(len(rows.columns))), *inputs
    )


def restore_columns(
    rows: DataFrame, original: DataFrame, **overrides: str
) -> DataFrame:
    """Restore the columns of `original` stashed in `rows`. `overrides` maps a column to the one that replaces it."""
    return rows.select(
        *(
            F.col(overrides.get(name, f"_{i}")).alias(name)
            for i, name in enumerate(original.columns)
        )
    )


def numbered(rows: DataFrame, name: str = "row") -> DataFrame:
    """Add a unique row id and checkpoint the result, so the ids are stable across retries."""
    return checkpoint(rows.withColumn(name, F.monotonically_increasing_id()))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join `rows`, which may be heavily skewed on `key`, to a `lookup` with one row per key.

    A hash of `salt_by` distributes each key's rows across the shuffle partitions. Lookup rows are replicated only for
    the salts that occur with their key, so rare keys add no cost. `rows` is read twice and should be materialised.
    """
    salted = rows.withColumn(
        "_salt",
        F.pmod(F.hash(salt_by), F.lit(get_shuffle_partitions(rows.sparkSession))),
    )
    salted_lookup = salted.select(*key, "_salt").distinct().join(lookup, list(key))
    return salted.join(salted_lookup, [*key, "_salt"], how).drop("_salt")


def broadcast_if_small(rows: DataFrame, array_column: str) -> DataFrame:
    """Hint a broadcast join if the total size of `array_column` is small, else sort-merge. Materialise `rows` first."""
    total_elements = rows.agg(F.sum(F.array_size(array_column))).first()[0] or 0
    return rows.hint("broadcast" if total_elements <= MAX_BROADCAST_ROWS else "merge")


def bounded_sample(rows: DataFrame, size: int) -> DataFrame:
    """Return the `size` distinct rows with the lowest hashes, in hash order, regardless of partitioning.

    Rows are pre-filtered by a hash threshold derived from the row count, so only about twice `size` rows are sorted.
    """
    rows, row_hash = rows.distinct(), F.xxhash64(*rows.columns)
    fraction = 2 * (size + 64) / max(rows.count(), 1)
    return (
        rows.filter(row_hash / 2.0**64 + 0.5 <= fraction).orderBy(row_hash).limit(size)
    )


def create_literal_table(
    spark: SparkSession, records: Iterable[dict], columns: str
) -> DataFrame:
    """Create a small table of `records` with DDL schema `columns`, checkpointed to keep the literal out of later plans."""
    parsed = F.from_json(F.lit(json.dumps(list(records))), f"array<struct<{columns}>>")
    return checkpoint(spark.range(1, numPartitions=1).select(F.inline(parsed)))
