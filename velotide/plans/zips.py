"""Skew-aware joins on postal code and time, for when many stations share one postal code or have none.

Without salting, those stations' rows for an hour would go to one task, and the hourly job processes only one hour.
Skewed keys are detected from the location table, so the input rows don't need to be profiled or computed twice.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotide.operators.crowds import is_small
from velotide.operators.days import join_by_day
from velotide.operators.lookups import SALTS
from velotide.plans.locations import distinct_zips

MAX_ZIP_STATIONS = 10_000


def find_skewed_zips(station_zips: DataFrame) -> list[str]:
    """Return postal codes with over `MAX_ZIP_STATIONS` stations in `station_zips` (`station_id`, `zip`), largest first.

    At most `SALTS` are returned. Any other code's share of the network is already below what salting can guarantee.
    """
    skewed_zips = distinct_zips(station_zips.filter("zip IS NOT NULL")).filter(
        F.col("stations") > MAX_ZIP_STATIONS
    )
    return [
        row.zip
        for row in skewed_zips.orderBy(F.desc("stations"), "zip").limit(SALTS).collect()
    ]


def join_by_zip(
    rows: DataFrame,
    lookup: DataFrame,
    time: str,
    crowded: Collection[str] = (),
    how: str = "left",
    day: Callable[[Column], Column] = F.to_date,
) -> DataFrame:
    """Left or inner join `rows`, which must have a `station_id`, to `lookup` on `zip` and `time`.

    Rows with a skewed (`crowded`) or null postal code are salted by station, and the matching lookup rows are
    replicated per salt. Salting is unnecessary if the lookup can be broadcast. The result is the same either way.
    All hours for a postal code and `day` stay co-partitioned; see `join_by_day`.
    """
    join_keys = ["zip", time]
    if crowded:
        if is_small(lookup):
            return rows.join(F.broadcast(lookup), join_keys, how)
        # Hint a sort-merge join: Spark's size estimate for the lookup doesn't include the replicated rows.
        lookup = lookup.hint("merge")
    num_salts = F.when(
        F.isnull("zip") | F.col("zip").isin(list(crowded)), SALTS
    ).otherwise(1)
    salted_rows = rows.withColumn("_salt", F.pmod(F.hash("station_id"), num_salts))
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return join_by_day(
        salted_rows, replicated_lookup, ["zip", "_salt", time], how, day
    ).drop("_salt")
