"""Exact nearest-neighbour search that scales linearly, regardless of how the points cluster.

1. Each point takes an initial candidate from its neighbours along a space-filling curve.
2. The distance to that candidate bounds the search radius. Each point searches the finest grid
   whose cubes cover that radius, so dense areas use small cubes and sparse areas use large ones.
3. A hot cube with many query points, e.g. when thousands of listings share a location, is split
   rather than compared pairwise. Each query prunes the subcubes that cannot improve its candidate.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lauter.functions import geo
from lauter.operators.map_cells import with_overlapping_cubes
from lauter.operators.skew import skew_join
from lauter.sources.scratch import keeping_only_its_result, materialize

GRID_RATIO = 4
MAX_SEEKERS_PER_CUBE = 256
# After this many splits, a cube's points are indistinguishable at double precision.
MAX_SPLITS = 24


@keeping_only_its_result
def nearest_neighbours(points: DataFrame, within_m: int) -> DataFrame:
    """Return the nearest neighbour of each `id` with valid coordinates.

    Distances are compared in whole metres, with ties broken by the lowest id.
    `nearest_id` and `distance_m` are null if no other point lies within `within_m`.
    """
    points = materialize(_with_first_candidate(points, within_m), "points")
    n_grids = math.ceil(math.log(2 * (within_m + 2), GRID_RATIO))
    cube_sizes = [float(GRID_RATIO**level) for level in range(1, n_grids + 1)]
    radius = F.col("best.distance_m") + 1
    sized_df = points.withColumn(
        "side", F.coalesce(*[F.when(2 * radius <= s, s) for s in cube_sizes])
    )
    queries_df = with_overlapping_cubes(
        sized_df, geo.point_box("at"), radius, F.col("side")
    ).select("id", "at", "best", F.xxhash64("side", "cube").alias("cube"))
    index_df = points.select(
        F.col("id").alias("other"),
        F.col("at").alias("other_at"),
        F.explode(F.lit(cube_sizes)).alias("side"),
    ).withColumn(
        "cube", F.xxhash64("side", geo.grid_cube_index("other_at", F.col("side")))
    )

    candidate_dfs = [points.select("id", "best")]
    for _ in range(MAX_SPLITS):
        hot_counts_df = (
            queries_df.groupBy("cube")
            .count()
            .filter(F.col("count") > MAX_SEEKERS_PER_CUBE)
        )
        hot_cubes_df = materialize(hot_counts_df.select("cube"), "crowded-cubes")
        if hot_cubes_df.isEmpty():
            break
        candidate_dfs.append(
            _find_closer_candidates(
                skew_join(queries_df, hot_cubes_df, ["cube"], "id", "left_anti"),
                index_df,
            )
        )
        index_df = _split_cubes(
            skew_join(index_df, hot_cubes_df, ["cube"], "other", "left_semi")
        )
        probes_df = _search_subcubes(queries_df, index_df)
        candidate_dfs.append(probes_df.select("id", "best"))
        queries_df = probes_df.filter("can_improve").drop("can_improve")
    candidate_dfs.append(_find_closer_candidates(queries_df, index_df))

    best_df = (
        reduce(DataFrame.unionByName, candidate_dfs)
        .groupBy("id")
        .agg(F.min("best").alias("best"))
    )
    best_in_range = F.when(F.col("best.distance_m") <= within_m, F.col("best"))
    return best_df.select(
        "id",
        *[best_in_range[name].alias(name) for name in ("nearest_id", "distance_m")]
    )


def _candidate_struct(distance: Column, neighbour_id: Column) -> Column:
    """Build a candidate struct that sorts by distance, then id, so the minimum is the best match."""
    return F.struct(
        distance.cast("bigint").alias("distance_m"), neighbour_id.alias("nearest_id")
    )


def _with_first_candidate(points: DataFrame, within_m: int) -> DataFrame:
    curve_window = Window.partitionBy("stretch").orderBy("curve", "id")
    point = F.struct("id", "at")
    neighbours_df = (
        points.filter(geo.has_valid_coordinates())
        .select(
            "id", geo.to_cartesian().alias("at"), geo.quadtree_cell(30).alias("curve")
        )
        .repartitionByRange("curve", "id")
        .withColumn("stretch", F.spark_partition_id())
        .withColumn("before", F.lag(point).over(curve_window))
        .withColumn("after", F.lead(point).over(curve_window))
    )
    candidates = [
        F.when(
            neighbour.isNotNull(),
            _candidate_struct(geo.distance_m("at", neighbour["at"]), neighbour["id"]),
        )
        for neighbour in (F.col("before"), F.col("after"))
    ]
    sentinel = _candidate_struct(F.lit(within_m + 1), F.lit(""))
    return neighbours_df.select(
        "id", "at", F.least(*candidates, sentinel).alias("best")
    )


def _find_closer_candidates(queries_df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Return the other points in each query's cube that are at least as close as its candidate.

    Assumes few queries per cube.
    """
    return (
        skew_join(index_df, queries_df, ["cube"], "other")
        .withColumn("distance", geo.distance_m("at", "other_at"))
        .filter(
            (F.col("distance") <= F.col("best.distance_m"))
            & (F.col("other") != F.col("id"))
        )
        .select(
            "id", _candidate_struct(F.col("distance"), F.col("other")).alias("best")
        )
    )


def _split_cubes(index_df: DataFrame) -> DataFrame:
    refined_df = index_df.withColumns(
        {"parent": F.col("cube"), "side": F.col("side") / GRID_RATIO}
    )
    subcube_key = F.xxhash64("parent", geo.grid_cube_index("other_at", F.col("side")))
    return materialize(refined_df.withColumn("cube", subcube_key), "cube-members")


def _search_subcubes(queries_df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Evaluate each subcube's lowest id as a candidate, and flag subcubes that may hold a better one."""
    subcubes_df = index_df.groupBy("parent", "cube").agg(
        geo.bounding_box("other_at").alias("box"),
        F.min(F.struct("other", "other_at")).alias("least"),
    )
    min_id_point = F.col("least")
    candidate = _candidate_struct(
        geo.distance_m("at", min_id_point["other_at"]), min_id_point["other"]
    )
    best = F.least("best", F.when(min_id_point["other"] != F.col("id"), candidate))
    probes_df = (
        skew_join(
            queries_df.withColumnRenamed("cube", "parent"),
            subcubes_df,
            ["parent"],
            "id",
        )
        .withColumn(
            "at_best",
            _candidate_struct(
                geo.min_box_distance_m(geo.point_box("at"), F.col("box")),
                min_id_point["other"],
            ),
        )
        .filter(F.col("at_best") < F.col("best"))
        .withColumn("best", F.min(best).over(Window.partitionBy("id")))
        .select(
            "id",
            "at",
            "best",
            "cube",
            (F.col("at_best") < F.col("best")).alias("can_improve"),
        )
    )
    return materialize(probes_df, "cube-visits")
