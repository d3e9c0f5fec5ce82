"""Station status predicates for readings and availability rows, and weather status classification."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from velotide.functions.clock import SECONDS_PER_HOUR, LOCAL_ZONE, epoch_to_local

OBSERVED = "observed"
PREDICTED = "predicted"


def is_in_service() -> Column:
    """Check whether `station_status` is 'In Service', ignoring case and surrounding spaces. Never null."""
    # Fast path: nearly every row short-circuits on the exact match.
    return F.expr(
        "station_status <=> 'In Service' OR lower(trim(station_status)) <=> 'in service'"
    )


def has_valid_bike_count() -> Column:
    """Check whether the station is in service with a non-negative bike count."""
    return is_in_service() & F.expr("available_bikes >= 0")


def has_valid_counts() -> Column:
    """Check whether the station is in service with non-negative counts of available bikes and docks."""
    return has_valid_bike_count() & F.expr("available_docks >= 0")


def weather_status(hour: Column, fetched_at: Column, zone: str = LOCAL_ZONE) -> Column:
    """Return 'observed' if the local `hour` started more than an hour before `fetched_at`, otherwise 'predicted'."""
    return F.when(
        hour < epoch_to_local(fetched_at - SECONDS_PER_HOUR, zone), OBSERVED
    ).otherwise(PREDICTED)
