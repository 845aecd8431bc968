"""Exact density clustering (DBSCAN) on the sphere, without enumerating neighbours in dense regions.

Points are assigned to cubic grid cells small enough that all points in a cell are neighbours, as in
Gan and Tao, "DBSCAN Revisited" (2015). Every point in a dense cell is therefore a core point, only
points in sparse cells need a neighbour count, and clusters are the connected components of a graph
of cells rather than points.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauter.functions import geo
from lauter.operators.components import connected_components
from lauter.operators.map_cells import with_overlapping_cubes
from lauter.operators.skew import skew_join
from lauter.sources.scratch import keeping_only_its_result, materialize

# Two cells are compared point by point only if one of them has at most this many points.
FEW_POINTS = 32
EDGE_COLUMNS = ["left_id", "right_id"]


@keeping_only_its_result
def density_clusters(
    points: DataFrame, radius_m: int, min_neighbours: int
) -> DataFrame:
    """Assign a `role` and a `cluster_id` to each `id` with valid coordinates.

    A point is "core" if at least `min_neighbours` others are within `radius_m`, "border" if it is
    not core but has a core neighbour, and "alone" (noise) otherwise. `cluster_id` is the smallest
    core id in the cluster. A border point takes the smallest `cluster_id` of its core neighbours.
    """
    valid_points = points.filter(geo.has_valid_coordinates()).select(
        "id", geo.to_cartesian().alias("at")
    )
    points = materialize(
        valid_points.withColumn(
            "cell", geo.grid_cube_index("at", _cell_side(radius_m))
        ),
        "points",
    )
    non_cores = materialize(
        _find_non_core_points(points, radius_m, min_neighbours), "fringe"
    )
    cores = materialize(points.join(non_cores, "id", "left_anti"), "cores")
    cells = materialize(_summarize_cells(cores), "core-cells")

    roots = connected_components(_find_cell_edges(cores, cells, radius_m)).toDF(
        "id", "root"
    )
    cluster_id = F.coalesce("root", "id").alias("cluster_id")
    labels = cells.join(roots, "id", "left").select("cell", cluster_id)
    cores = skew_join(cores, labels, ["cell"], "id")
    borders = (
        _find_neighbours(non_cores.filter("has_neighbours"), cores, cells, radius_m)
        .groupBy(F.col("seeker.id").alias("id"))
        .agg(F.min("cluster_id").alias("cluster_id"))
    )
    role = F.when(F.col("cluster_id").isNull(), "alone").otherwise("border")
    return cores.select("id", F.lit("core").alias("role"), "cluster_id").union(
        non_cores.join(borders, "id", "left").select("id", role, "cluster_id")
    )


def _cell_side(radius_m: int) -> float:
    return geo.chord_length_m(radius_m) / math.sqrt(3)


def _summarize_cells(points: DataFrame, *extra_keys: str) -> DataFrame:
    """Return each cell's point count `n`, bounding `box`, and smallest `id` with its position."""
    representative = F.min(F.struct("id", "at"))
    return points.groupBy(*extra_keys, "cell").agg(
        F.count("*").alias("n"),
        geo.bounding_box("at").alias("box"),
        representative["id"].alias("id"),
        representative["at"].alias("at"),
    )


def _join_candidate_cells(
    queries: DataFrame, box: Column, cells: DataFrame, radius_m: int
) -> DataFrame:
    """Join each query row, whose `box` lies in one cell, to the cells that may contain a neighbour.

    The join key is a cube at most 7 cells wide, which bounds the rows per key on both sides.
    """
    search_radius = radius_m + 1 + _cell_side(radius_m)
    cube_side = 2 * search_radius + _cell_side(radius_m) + 1
    return (
        with_overlapping_cubes(queries, box, search_radius, cube_side)
        .join(
            cells.withColumn("cube", geo.grid_cube_index(F.col("box.low"), cube_side)),
            "cube",
        )
        .filter(geo.min_box_distance_m(box, F.col("box")) <= radius_m)
        .drop("cube")
    )


def _find_neighbours(
    query_points: DataFrame, points: DataFrame, cells: DataFrame, radius_m: int
) -> DataFrame:
    """Find the neighbours of each query point (`seeker`), which must come from a sparse cell."""
    query_points = query_points.select(F.struct("id", "at").alias("seeker"))
    probes = _join_candidate_cells(
        query_points, geo.point_box("seeker.at"), cells, radius_m
    )
    probes = materialize(probes.select("seeker", "cell"), "probes")
    candidates = skew_join(points, probes, ["cell"], "id")
    return candidates.filter(geo.distance_m(F.col("seeker.at"), "at") <= radius_m)


def _find_non_core_points(
    points: DataFrame, radius_m: int, min_neighbours: int
) -> DataFrame:
    """Return the non-core points. Neighbour counts include the point itself."""
    cells = _summarize_cells(points)
    sparse_cells = cells.filter(F.col("n") <= min_neighbours).select("cell")
    query_points = skew_join(points, sparse_cells, ["cell"], "id", "left_semi")
    neighbour_counts = (
        _find_neighbours(query_points, points, cells, radius_m)
        .groupBy("seeker")
        .count()
    )
    return neighbour_counts.filter(F.col("count") <= min_neighbours).select(
        "seeker.*", (F.col("count") > 1).alias("has_neighbours")
    )


def _find_cell_edges(cores: DataFrame, cells: DataFrame, radius_m: int) -> DataFrame:
    """Find cell pairs with neighbouring core points, identifying each cell by its smallest id.

    Most pairs are resolved by their bounding boxes or one representative point per cell. If that is
    inconclusive and both cells are large, they are subdivided at half the side length and the check
    is repeated on the subcells within the radius.
    """
    summary = F.struct("cell", "n", "box", "id", "at")
    pairs = (
        _join_candidate_cells(
            cells.select(summary.alias("a")), F.col("a.box"), cells, radius_m
        )
        .filter(F.col("a.id") < F.col("id"))
        .select("a.id", "id", "a", summary)
        .toDF(*EDGE_COLUMNS, "a", "b")
    )
    cell_side, edge_dfs = _cell_side(radius_m), []
    while True:
        pairs = materialize(pairs, "cell-pairs")
        confirmed = pairs.filter(
            geo.distance_m(F.col("a.at"), F.col("b.at")) <= radius_m
        ).select(EDGE_COLUMNS)
        edge_dfs.append(confirmed)
        unresolved = materialize(
            pairs.join(confirmed, EDGE_COLUMNS, "left_anti"), "cell-pairs"
        )
        has_small_cell = F.least("a.n", "b.n") <= FEW_POINTS
        if not unresolved.filter(has_small_cell).isEmpty():
            edge_dfs.append(
                _find_cell_edges_by_points(
                    unresolved.filter(has_small_cell), cores, radius_m
                )
            )
        large_pairs = (
            unresolved.filter(~has_small_cell)
            .select(*EDGE_COLUMNS, "a.cell", "b.cell")
            .toDF(*EDGE_COLUMNS, "in_a", "in_b")
        )
        if large_pairs.isEmpty():
            return reduce(DataFrame.union, edge_dfs).distinct()

        cell_side /= 2
        cells_to_split = large_pairs.select(
            F.explode(F.array("in_a", "in_b")).alias("cell")
        ).distinct()
        subdivided = skew_join(
            cores, cells_to_split, ["cell"], "id", "left_semi"
        ).withColumns(
            {"parent": F.col("cell"), "cell": geo.grid_cube_index("at", cell_side)}
        )
        cores = materialize(subdivided, "cores")
        subcells = _summarize_cells(cores, "parent").select("parent", summary)
        pairs = (
            large_pairs.join(subcells.toDF("in_a", "a"), "in_a")
            .join(subcells.toDF("in_b", "b"), "in_b")
            .filter(geo.min_box_distance_m(F.col("a.box"), F.col("b.box")) <= radius_m)
            .select(*EDGE_COLUMNS, "a", "b")
        )


def _find_cell_edges_by_points(
    pairs: DataFrame, cores: DataFrame, radius_m: int
) -> DataFrame:
    """Find edges by joining the points of each pair's smaller cell to those of its larger cell."""
    sized_cells = [F.struct(f"{side}.n", f"{side}.cell") for side in "ab"]
    ordered_pairs = pairs.select(
        *EDGE_COLUMNS,
        F.least(*sized_cells)["cell"].alias("cell"),
        F.greatest(*sized_cells)["cell"].alias("larger"),
    )
    probes = skew_join(cores, ordered_pairs, ["cell"], "id").select(
        *EDGE_COLUMNS, F.col("at").alias("probe"), F.col("larger").alias("cell")
    )
    candidates = skew_join(cores, materialize(probes, "probes"), ["cell"], "id")
    return candidates.filter(geo.distance_m("probe", "at") <= radius_m).select(
        EDGE_COLUMNS
    )
