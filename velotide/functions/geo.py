"""Expressions for validating station coordinates and formatting them as fetcher request keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_coordinates() -> Column:
    """Check whether both `latitude` and `longitude` are non-null."""
    return F.expr("latitude IS NOT NULL AND longitude IS NOT NULL")


def has_position() -> Column:
    """Check whether the coordinates are non-null and not (0, 0), the feeds' placeholder for an unknown position."""
    return has_coordinates() & F.expr("latitude <> 0 OR longitude <> 0")


def request_key(
    latitude: Column | str, longitude: Column | str, epoch: Column | None = None
) -> Column:
    """Format `latitude,longitude[,epoch]` with eight decimals and no exponent. Return null if a coordinate is null."""
    key = F.concat(
        F.format_number(latitude, 8), F.lit(","), F.format_number(longitude, 8)
    )
    if epoch is not None:
        key = F.concat(key, F.lit(","), epoch.cast("string"))
    return key
