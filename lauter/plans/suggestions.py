"""Jobs that predict missing values. Each trains a model on the oldest data and scores the rest.

The first run saves its model to the lake's `models` layer. Later runs reuse it for scoring unless
`retrain` is set.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lauter.functions.geo import has_valid_coordinates
from lauter.functions.text import folded
from lauter.lake import Lake
from lauter.models import brewery_type, country, same_business
from lauter.operators.cleaning import with_known_country
from lauter.operators.latest import LISTING_ORDER, latest_rows, filter_non_null_ids
from lauter.sources.scratch import materialize


def suggest_types(lake: Lake, listings: DataFrame, retrain: bool = False) -> DataFrame:
    """Train on the names in the earliest extract and predict a brewery type for every other id."""
    breweries = _get_current_breweries(listings, "name", "brewery_type")
    labeled_df = breweries.withColumn("known_type", folded("brewery_type"))
    train_df, predict_df = _split_train_predict(labeled_df, "known_type")
    model = _load_or_train_model(
        lake, "brewery_type", lambda: brewery_type.train(train_df), retrain
    )
    predictions = brewery_type.predict(predict_df, model)
    return predictions.select("id", "known_type", "predicted_type", "confidence")


def suggest_countries(
    lake: Lake, listings: DataFrame, aliases: DataFrame, retrain: bool = False
) -> DataFrame:
    """Train on the coordinates in the earliest extract and predict a country for every other id."""
    points = _get_current_breweries(
        listings, "country", "latitude", "longitude"
    ).filter(has_valid_coordinates())
    train_df, predict_df = _split_train_predict(
        with_known_country(points, aliases), "known_country"
    )
    model = _load_or_train_model(
        lake, "country", lambda: country.train(train_df), retrain
    )
    return country.predict(predict_df, model).select(
        "id", "known_country", "predicted_country"
    )


def score_pairs(
    lake: Lake,
    reviews: DataFrame,
    listings: DataFrame,
    train_cutoff: date,
    retrain: bool = False,
) -> DataFrame:
    """Train on labeled pairs queued before `train_cutoff`, then score later and unlabeled pairs."""
    pairs = reviews.withColumn("is_old", F.col("queued_at").cast("date") < train_cutoff)
    train_df, predict_df = _split_train_predict(
        same_business.with_comparison_features(pairs, listings), "is_same"
    )
    model = _load_or_train_model(
        lake, "same_business", lambda: same_business.train(train_df), retrain
    )
    return same_business.score(predict_df, model).select(
        "review_id", "is_same", "score"
    )


def _get_current_breweries(listings: DataFrame, *columns: str) -> DataFrame:
    """Return the latest listing per id, with `is_old` marking ids in the earliest extract."""
    first_seen = F.min("extracted_at").alias("first_seen")
    current = latest_rows(
        filter_non_null_ids(listings), ["id"], LISTING_ORDER, columns, first_seen
    )
    return current.withColumn(
        "is_old", F.col("first_seen") == listings.agg(first_seen).scalar()
    )


def _split_train_predict(df: DataFrame, label_col: str) -> tuple[DataFrame, DataFrame]:
    """Split into training rows (`is_old` with a non-null label) and the remaining rows to score."""
    df = materialize(df, "examples")
    is_train = F.col("is_old") & F.col(label_col).isNotNull()
    return df.filter(is_train), df.filter(~is_train)


def _load_or_train_model(
    lake: Lake, name: str, train_fn: Callable[[], DataFrame], retrain: bool
) -> DataFrame:
    table = lake.table("models", name)
    if retrain or table.is_empty():
        table.write(train_fn(), "overwrite")
    return table.latest()
