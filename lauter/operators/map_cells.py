"""Spatial partitioning: grid cubes for proximity search and balanced quadtree cells for storage."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauter.functions.geo import (
    AXES,
    ancestor_cell,
    has_valid_coordinates,
    quadtree_cell,
)

MAX_SHARE = Fraction(2, 100)
MAX_DEPTH = 16
ROOT_CELL = "q"
NO_CELL = "none"


def with_overlapping_cubes(
    df: DataFrame, box: Column, radius: Column | float, cube_size: Column | float
) -> DataFrame:
    """Explode each row into one row per `cube` that overlaps its `box` expanded by `radius`.

    If the expanded box fits within `cube_size`, it overlaps at most eight cubes.
    """
    exploded_df = df
    for axis in AXES:
        lower = (box["low"][axis] - radius) / cube_size
        upper = (box["high"][axis] + radius) / cube_size
        exploded_df = exploded_df.withColumn(
            axis, F.explode(F.sequence(F.floor(lower), F.floor(upper)))
        )
    return exploded_df.select(*df.columns, F.struct(*AXES).alias("cube"))


def with_balanced_cell(
    df: DataFrame, max_share: Fraction = MAX_SHARE, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Add `cell`: "q" followed by one quadrant digit per split, or "none" without valid coordinates.

    A cell is split recursively, down to `max_depth`, while it holds more than `max_share` of the
    rows with valid coordinates.
    """
    ancestor_split_flags = [
        ancestor_cell("_leaf", max_depth - level).isin(cells).cast("int")
        for level, cells in _find_cells_to_split(df, max_share, max_depth).items()
    ]
    depth = sum(ancestor_split_flags, F.lit(0))
    quadkey = F.substr(
        F.conv(ancestor_cell("_leaf", max_depth - depth), 10, 4), F.lit(2)
    )
    cell = F.coalesce(F.concat(F.lit(ROOT_CELL), quadkey), F.lit(NO_CELL))
    return (
        df.withColumn("_leaf", quadtree_cell(max_depth))
        .withColumn("cell", cell)
        .drop("_leaf")
    )


def _find_cells_to_split(
    df: DataFrame, max_share: Fraction, max_depth: int
) -> dict[int, list[int]]:
    """Return the cells to split at each level, counting all levels in a single pass.

    Fewer than 1 / `max_share` cells per level can exceed that share, which bounds the result size.
    """
    ancestors = F.array(
        *[ancestor_cell("leaf", max_depth - level) for level in range(max_depth)]
    )
    largest_cells = (
        df.filter(has_valid_coordinates())
        .groupBy(quadtree_cell(max_depth).alias("leaf"))
        .count()
        .select(F.posexplode(ancestors).alias("level", "cell"), "count")
        .groupBy("level", "cell")
        .agg(F.sum("count").alias("n_rows"))
        .orderBy(F.desc("n_rows"))
        .take(max_depth * math.ceil(1 / max_share))
    )
    splits_by_level: dict[int, list[int]] = {}
    for level, cell, n_rows in largest_cells:
        if n_rows > max_share * largest_cells[0].n_rows:
            splits_by_level.setdefault(level, []).append(cell)
    return splits_by_level
