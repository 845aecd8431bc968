"""Predict a listing's country from its coordinates alone.

The model stores the most common country in each quadtree cell at every level. Predictions use the
smallest enclosing cell that contains at least one training example.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lauter.functions.geo import ancestor_cell, quadtree_cell
from lauter.operators.skew import skew_join

# Leaf cells are about 10 km wide.
DEPTH = 12


def _explode_cells(points: DataFrame, keep_col: str) -> DataFrame:
    cells = F.array(
        *[ancestor_cell("leaf", levels_up) for levels_up in range(DEPTH + 1)]
    )
    return points.withColumn("leaf", quadtree_cell(DEPTH)).select(
        keep_col, F.explode(cells).alias("cell")
    )


def train(points: DataFrame) -> DataFrame:
    """Train on rows with coordinates and a non-null `known_country`."""
    counts = (
        _explode_cells(points, "known_country").groupBy("cell", "known_country").count()
    )
    top_country = F.max(F.struct("count", "known_country"))["known_country"]
    return counts.groupBy("cell").agg(top_country.alias("country"))


def predict(points: DataFrame, model: DataFrame) -> DataFrame:
    """Add `predicted_country` to rows with coordinates and a unique `id`."""
    # A cell's id is greater than its ancestors' ids, so `max_by` picks the smallest matching cell.
    predictions = (
        skew_join(_explode_cells(points, "id"), model, ["cell"], "id")
        .groupBy("id")
        .agg(F.max_by("country", "cell").alias("predicted_country"))
    )
    return points.join(predictions, "id", "left")
