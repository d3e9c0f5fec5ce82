"""SQL expressions for distances on a spherical Earth.

A point is a struct of Cartesian x, y and z coordinates, in metres from the Earth's centre. A grid over
these axes has no discontinuity at the poles or the antimeridian.
"""

from __future__ import annotations

import math

EARTH_RADIUS_M = 6_371_000
MAX_DISTANCE_M = math.ceil(math.pi * EARTH_RADIUS_M)
AXES = ("x", "y", "z")


def to_cartesian(latitude: str = "latitude", longitude: str = "longitude") -> str:
    """Convert latitude and longitude in degrees to a Cartesian point."""
    xy_radius = f"{EARTH_RADIUS_M} * cos(radians({latitude}))"
    return f"""struct(
        {xy_radius} * cos(radians({longitude})) AS x,
        {xy_radius} * sin(radians({longitude})) AS y,
        {EARTH_RADIUS_M} * sin(radians({latitude})) AS z
    )"""


def squared_chord(a: str, b: str) -> str:
    """Return the squared Euclidean distance between two points, which is cheap and sorts like `distance_m`."""
    return " + ".join(
        f"({a}.{axis} - {b}.{axis}) * ({a}.{axis} - {b}.{axis})" for axis in AXES
    )


def distance_m(a: str, b: str) -> str:
    """Return the great-circle distance between two points, rounded to the nearest metre."""
    diameter = 2 * EARTH_RADIUS_M
    return f"int(floor({diameter} * asin(least(sqrt({squared_chord(a, b)}) / {diameter}, 1)) + 0.5D))"


def grid_cell(point: str, cell_size_m: float) -> str:
    """Return the comma-separated x, y and z indices of the grid cell that contains `point`."""
    return ", ".join(f"floor({point}.{axis} / {cell_size_m}D)" for axis in AXES)
