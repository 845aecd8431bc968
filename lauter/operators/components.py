"""Connected components of a graph.

The algorithm alternates two steps. Each task merges the edges in its partition into stars, then a
shuffle links every node's larger neighbours to its smallest one: the large-star step of Kiveris et
al., "Connected Components in MapReduce and Beyond" (2014). Neither step adds edges, paths shrink by
a factor on every iteration, and no task has to hold a whole component.
"""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lauter.operators.skew import skew_join
from lauter.sources.scratch import materialize, scratch_tables

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_TASK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with `root`, the smallest node in its connected component.

    `edges` must have two non-null columns of the same type. Roots and isolated nodes are omitted.
    """
    with scratch_tables(edges.sparkSession) as materializer:
        edges = materializer(edges.toDF("node", "root"), "edges")
        partition_keys = ["node", "root"]
        while (n_partitions := math.ceil(edges.count() / EDGES_PER_TASK)) > 1:
            partitioned = edges.repartition(n_partitions, *partition_keys)
            stars = materializer(
                partitioned.mapInArrow(_merge_into_stars, edges.schema), "stars"
            )
            if _stars_are_disjoint(stars):
                return materialize(stars, "components")
            edges = materializer(_large_star(stars), "edges")
            # Each node now has at most one edge to a smaller node per task, so no key is skewed.
            partition_keys = ["node"]
        stars = edges.coalesce(1).mapInArrow(_merge_into_stars, edges.schema)
        return materialize(stars, "components")


def _merge_into_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one from each node to its local component's minimum."""
    batches = list(batches)
    if not batches:
        return
    endpoints = pa.Table.from_batches(batches).columns
    nodes = pc.unique(
        pa.chunked_array(endpoints[0].chunks + endpoints[1].chunks)
    ).sort()
    left, right = (pc.index_in(endpoint, nodes).to_numpy() for endpoint in endpoints)
    root = np.arange(len(nodes))
    while not np.array_equal(root[left], root[right]):
        lower, higher = np.sort([root[left], root[right]], axis=0)
        np.minimum.at(root, higher, lower)
        while not np.array_equal(root, root[root]):
            root = root[root]
    non_roots = np.flatnonzero(root != np.arange(len(nodes)))
    yield pa.record_batch(
        [nodes.take(non_roots), nodes.take(root[non_roots])], ["node", "root"]
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.select("node", "root")
        .union(edges.select("root", "node"))
        .toDF("node", "other")
    )


def _stars_are_disjoint(stars: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    degrees = (
        _symmetrize_edges(stars)
        .groupBy("node")
        .agg(
            F.count("*").alias("degree"),
            F.bool_or(F.col("other") < F.col("node")).alias("is_leaf"),
        )
    )
    return degrees.filter(F.col("is_leaf") & (F.col("degree") > 1)).isEmpty()


def _large_star(stars: DataFrame) -> DataFrame:
    min_roots = stars.groupBy("node").agg(F.min("root")).toDF("root", "lower")
    joined = skew_join(stars, min_roots, ["root"], "node", "left")
    return joined.select("node", F.coalesce("lower", "root").alias("root")).distinct()
