"""Key filters and skew-aware lookup joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotide.operators.crowds import (
    MAX_BROADCAST_ROWS,
    MAX_GROUP_ROWS,
    find_skewed_groups,
)
from velotide.session import checkpoint

SALTS = 64


def filter_by_key(rows: DataFrame, key: str, value: object) -> DataFrame:
    """Return the rows whose `key` equals `value`. The comparison is null-safe, so None matches null keys."""
    return rows.filter(F.col(key).eqNullSafe(value))


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    max_key_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Inner- or left-join `rows`, which may be a stream, to a snapshot of `lookup`.

    Use this for skewed data that can't be pre-aggregated. The lookup is counted, and broadcast if it is
    small. Otherwise hot keys are salted: their lookup rows are replicated once per salt, and each input
    row's salt is a hash of its values, so retries are deterministic. Skew can't be measured in advance
    for a stream, so every key is treated as hot.
    """
    key = list(key)
    lookup = checkpoint(lookup)
    if lookup.count() <= max_broadcast_rows:
        return rows.join(F.broadcast(lookup), key, how)

    if rows.isStreaming:
        rows, lookup = (side.withColumn("_hot", F.lit(True)) for side in (rows, lookup))
    elif (hot_keys := find_skewed_groups(rows, key, max_key_rows)) is not None:
        rows, lookup = (_flag_hot_keys(side, hot_keys) for side in (rows, lookup))
    else:
        return rows.join(lookup.hint("merge"), key, how)
    salted = rows.selectExpr(
        "* EXCEPT (_hot)", f"IF(_hot, pmod(xxhash64(*), {SALTS}), 0) AS _salt"
    )
    replicated = lookup.selectExpr(
        "* EXCEPT (_hot)", f"explode(sequence(0L, IF(_hot, {SALTS - 1}, 0))) AS _salt"
    )
    return salted.join(replicated.hint("merge"), [*key, "_salt"], how).drop("_salt")


def _flag_hot_keys(rows: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Add a `_hot` flag. Keys are compared as structs so that null keys, which can also be hot, match."""
    key = f"struct({', '.join(hot_keys.columns)})"
    flagged = rows.join(
        hot_keys.selectExpr(f"{key} AS _key", "true AS _hot"),
        F.expr(f"{key} = _key"),
        "left",
    )
    return flagged.drop("_key")
