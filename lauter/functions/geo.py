"""Coordinates, distances and grids on a spherical Earth.

A position is a struct of Cartesian x, y and z in metres from the Earth's centre. Cubic grids over
these positions have no discontinuity at the antimeridian and don't narrow at the poles.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from lauter.functions.names import column

EARTH_RADIUS_M = 6_371_000
AXES = ("x", "y", "z")


def has_valid_coordinates(
    latitude: str = "latitude", longitude: str = "longitude"
) -> Column:
    """Check that both coordinates are non-null, in range and not the placeholder (0, 0)."""
    lat, lon = F.col(latitude), F.col(longitude)
    in_range = lat.between(-90, 90) & lon.between(-180, 180)
    return F.coalesce(in_range & ((lat != 0) | (lon != 0)), F.lit(False))


def to_cartesian(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """Convert latitude and longitude to a Cartesian position."""
    lat = F.radians(latitude)
    lon = F.radians(longitude)
    return F.struct(
        (EARTH_RADIUS_M * F.cos(lat) * F.cos(lon)).alias("x"),
        (EARTH_RADIUS_M * F.cos(lat) * F.sin(lon)).alias("y"),
        (EARTH_RADIUS_M * F.sin(lat)).alias("z"),
    )


def chord_length_m(distance: float) -> float:
    """Convert a great-circle `distance` in metres to the straight-line chord length."""
    return 2 * EARTH_RADIUS_M * math.sin(distance / (2 * EARTH_RADIUS_M))


def _arc_length_m(offsets: list[Column]) -> Column:
    chord = F.sqrt(sum(F.pow(offset, 2) for offset in offsets))
    angle = 2 * F.asin(F.least(chord / (2 * EARTH_RADIUS_M), F.lit(1.0)))
    return F.floor(EARTH_RADIUS_M * angle + 0.5)


def distance_m(a: Column | str, b: Column | str) -> Column:
    """Return the great-circle distance between two non-null positions, to the nearest metre."""
    return _arc_length_m([column(a)[axis] - column(b)[axis] for axis in AXES])


def bounding_box(position: str) -> Column:
    """Aggregate positions into an axis-aligned bounding box with corners `low` and `high`."""
    corners = [
        F.struct(*[agg_func(F.col(position)[axis]).alias(axis) for axis in AXES]).alias(
            name
        )
        for name, agg_func in (("low", F.min), ("high", F.max))
    ]
    return F.struct(*corners)


def point_box(position: str) -> Column:
    """Return the bounding box of a single position."""
    return F.struct(F.col(position).alias("low"), F.col(position).alias("high"))


def min_box_distance_m(a: Column, b: Column) -> Column:
    """Return a lower bound on `distance_m` between positions in two bounding boxes."""
    gaps = [
        F.greatest(
            a["low"][axis] - b["high"][axis],
            b["low"][axis] - a["high"][axis],
            F.lit(0.0),
        )
        for axis in AXES
    ]
    return _arc_length_m(gaps)


def grid_cube_index(position: Column | str, cube_size: Column | float) -> Column:
    """Return the indices of the grid cube that contains a position."""
    return F.struct(
        *[F.floor(column(position)[axis] / cube_size).alias(axis) for axis in AXES]
    )


def quadtree_cell(depth: int) -> Column:
    """Return the id of the quadtree cell at `depth` that contains `latitude` and `longitude`.

    In base 4, a cell id is a leading 1 followed by one digit per level: 0 south-west, 1 south-east,
    2 north-west, 3 north-east. Boundary points are assigned east or north. `depth` is 1 to 30.
    """

    def spread_bits(index: Column) -> Column:
        return F.conv(F.bin(index), 4, 10).cast("bigint")

    lon_bits = spread_bits(_coordinate_bin(F.col("longitude"), 360, depth))
    lat_bits = spread_bits(_coordinate_bin(F.col("latitude"), 180, depth))
    return F.when(has_valid_coordinates(), 4**depth + lon_bits + 2 * lat_bits)


def _coordinate_bin(degrees: Column, span: int, depth: int) -> Column:
    """Return the index of a coordinate's bin among 2**depth equal-width bins.

    Multiples of the width are exact as doubles, so the comparison corrects any rounding error
    from the division.
    """
    width = span / 2**depth
    estimate = F.floor(degrees / width)
    index = estimate - (estimate * width > degrees).cast("int") + 2 ** (depth - 1)
    return F.least(index, F.lit(2**depth - 1))


def ancestor_cell(cell: Column | str, levels_up: Column | int) -> Column:
    """Return the `quadtree_cell` that is `levels_up` levels above `cell`."""
    return F.call_function("shiftright", column(cell), F.lit(2) * levels_up)
