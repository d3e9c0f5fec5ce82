"""Time series joins that keep rows with the same key and day in the same partition.

These rows share most of their values, so they compress much better, both in the shuffle and in the output files,
when co-located than when hash-partitioned by exact timestamp.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotide.schemas import AVAILABILITY, WEATHER


def join_by_day(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    to_day: Callable[[Column], Column] = F.to_date,
    lasting: Column | None = None,
) -> DataFrame:
    """Join on `key`, whose last column is a timestamp, partitioning by its day instead of its exact value.

    Supports inner joins and all left join types. With `lasting`, a row of `right` matches for that duration from
    its timestamp, within the same day. Each row is compared with every row of the same key and day, so timestamps
    in `right` should be at regular intervals, such as hours or quarter hours.
    """
    aliases = {name: f"_other_{name}" for name in key}
    *key_pairs, (time, start) = ((F.col(name), F.col(aliases[name])) for name in key)
    right = right.withColumnsRenamed(aliases)
    within_end = time <= start
    if lasting is not None:
        right = right.withColumn("_other_end", start + lasting)
        within_end = time < F.col("_other_end")
    on = [
        *(lhs == rhs for lhs, rhs in key_pairs),
        to_day(time) == to_day(start),
        time >= start,
        within_end,
    ]
    joined = left.join(right, on, how).drop("_other_end")
    return joined.select(
        *key,
        *(name for name in joined.columns if name not in (*key, *aliases.values())),
    )


def join_on_key(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on a table's `key` (inner or any left join), using `join_by_day` for the availability and weather keys."""
    if tuple(key) in (AVAILABILITY.key, WEATHER.key):
        return join_by_day(left, right, key, how)
    return left.join(right, list(key), how)
