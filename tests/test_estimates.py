"""Test sketch error bounds and model accuracy on held-out data."""

from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lauter.models import brewery_type, country
from lauter.plans.sketches import distinct_ids_between, store_sketches
from lauter.plans.suggestions import suggest_types
from lauter.queries import audits, predictions, reports
from tests import awkward_tables, brute_force
from tests.support import MON, TUE, WED, create_df, listing, rows, values


@pytest.fixture(scope="module")
def large_dir(sample_dir):
    return str(Path(sample_dir).with_name("sf0.1"))


def test_approx_distinct_ids_are_within_tolerance(spark, data_dir):
    ids_by_group = defaultdict(list)
    for row in brute_force.read(data_dir, "listings"):
        ids_by_group[row["extracted_at"], row["country"] or None].append(row["id"])
    estimates = rows(reports.approx_distinct_ids(spark, data_dir))
    assert Counter(row[:2] for row in estimates) == Counter(ids_by_group.keys())
    for day, country_name, count_id, daily_estimate, cumulative_estimate in estimates:
        ids = [key for key in ids_by_group[day, country_name] if key is not None]
        cumulative_ids = {
            key
            for (d, c), keys in ids_by_group.items()
            if c == country_name and d <= day
            for key in keys
        }
        assert count_id == len(ids)
        assert daily_estimate == pytest.approx(len(set(ids)), rel=0.02)
        assert cumulative_estimate == pytest.approx(
            len(cumulative_ids - {None}), rel=0.02
        )


def test_stored_sketches_are_compact_and_support_date_range_queries(spark, lake):
    day_offset = (F.col("id") / 100_000).cast("int")
    listings = spark.range(300_000).select(
        F.date_add(F.lit(MON), day_offset).alias("extracted_at"),
        F.lit("X").alias("country"),
        (F.col("id") - day_offset * 50_000).cast("string").alias("id"),
    )
    store_sketches(lake, listings)
    sketches = store_sketches(
        lake, listings.filter(F.col("extracted_at") == TUE)
    ).latest()
    assert [len(sketch) < 17_000 for sketch in values(sketches, "sketch")] == [True] * 3
    estimates = rows(distinct_ids_between(sketches, TUE, WED))
    assert estimates == [("X", pytest.approx(150_000, rel=0.03))]


def test_latency_percentiles_are_within_rank_error_bound(spark, data_dir):
    latencies = defaultdict(dict)
    for row in brute_force.read(data_dir, "page_responses"):
        if not row["from_cache"] and row["elapsed_ms"] is not None:
            latencies[row["requested_at"].date()][row["response_id"]] = row[
                "elapsed_ms"
            ]
    estimates = rows(audits.approx_fetch_latency(spark, data_dir))
    assert [row[:2] for row in estimates] == sorted(
        (day, len(ms)) for day, ms in latencies.items()
    )
    for day, n, *percentiles in estimates:
        for quantile, estimate in zip((0.5, 0.95, 0.99), percentiles):
            assert estimate in latencies[day].values()
            assert (
                sum(ms <= estimate for ms in latencies[day].values())
                >= (quantile - 0.005) * n
            )
            assert (
                sum(ms < estimate for ms in latencies[day].values())
                <= (quantile + 0.005) * n
            )


def accuracy(pairs):
    is_correct = [label == predicted for label, predicted in pairs if label is not None]
    assert len(is_correct) >= 100
    return sum(is_correct) / len(is_correct)


@pytest.mark.parametrize("data_dir", ["sample_dir", "large_dir"], indirect=True)
class TestHeldOutAccuracy:
    def test_type_model_beats_majority_class_baseline(self, spark, data_dir):
        result = predictions.predict_brewery_type(spark, data_dir)
        pairs = rows(result, "known_type", "predicted_type")
        assert accuracy(pairs) >= accuracy((label, "micro") for label, _ in pairs) + 0.2

    def test_country_model_meets_accuracy_threshold(self, spark, data_dir):
        result = predictions.infer_missing_country(spark, data_dir)
        assert accuracy(rows(result, "known_country", "predicted_country")) >= 0.85

    def test_duplicate_model_meets_auc_threshold(self, spark, data_dir):
        scored = rows(
            predictions.score_duplicate_pairs(spark, data_dir), "is_same", "score"
        )
        positives, negatives = (
            [s for label, s in scored if label is v] for v in (True, False)
        )
        u_statistic = sum((a > b) + (a == b) / 2 for a in positives for b in negatives)
        assert u_statistic / (len(positives) * len(negatives)) >= 0.85
        assert all(0 <= score <= 1 for _, score in scored)


@pytest.mark.parametrize(
    "query",
    [
        predictions.predict_brewery_type,
        predictions.infer_missing_country,
        predictions.score_duplicate_pairs,
    ],
)
def test_models_accept_empty_tables(spark, empty_dir, query):
    assert rows(query(spark, empty_dir)) == []


def test_scores_are_independent_of_pair_order_and_held_out_labels(
    spark, awkward_dir, tmp_path
):
    tables = awkward_tables.build_tables()
    tables["duplicate_reviews"] = [
        (review_id, right, left, queued_at, label if queued_at.day == 1 else not label)
        for review_id, left, right, queued_at, label in tables["duplicate_reviews"]
    ]
    baseline, perturbed = (
        rows(predictions.score_duplicate_pairs(spark, input_dir), "review_id", "score")
        for input_dir in (awkward_dir, awkward_tables.write(tmp_path, tables))
    )
    assert baseline and baseline == perturbed


def test_predicts_type_for_every_id_outside_training_set(
    spark, awkward_dir, as_if_large
):
    listings = brute_force.read(awkward_dir, "listings")
    initial_ids = {
        row["id"] for row in listings if row["extracted_at"] == awkward_tables.DAYS[0]
    }
    current = brute_force.get_latest_listings(listings)
    types = {
        row["id"]: brute_force.normalize_text(row["brewery_type"]) for row in current
    }
    train_labels = {
        key: label for key, label in types.items() if label and key in initial_ids
    }
    result = rows(predictions.predict_brewery_type(spark, awkward_dir))
    assert [row[0] for row in result] == sorted(types.keys() - train_labels.keys())
    assert all(
        predicted in train_labels.values() and 0 < confidence <= 1
        for _, _, predicted, confidence in result
    )


def test_stored_model_scores_new_rows(spark, lake):
    train_rows = [("Red Tap House", "taproom")] * 2 + [("Red Brewing", "micro")] * 3
    table = lake.table("models", "brewery_type")
    table.write(
        brewery_type.train(
            create_df(spark, train_rows, "name string, known_type string")
        )
    )
    new_df = create_df(
        spark, [("a", "BLUE TAP HOUSE"), ("b", None)], "id string, name string"
    )
    predicted = rows(
        brewery_type.predict(new_df, table.latest()), "id", "predicted_type"
    )
    assert predicted == [("a", "taproom"), ("b", "micro")]


def test_stored_model_is_reused_unless_retrain_is_set(spark, lake):
    def predict_types(known_type, retrain=False):
        records = [
            listing(1, id="old", brewery_type=known_type),
            listing(2, TUE, id="new"),
        ]
        suggestions_df = suggest_types(
            lake, create_df(spark, records, "listings"), retrain
        )
        return values(suggestions_df, "predicted_type")

    assert predict_types("micro") == predict_types("nano") == ["micro"]
    assert predict_types("nano", retrain=True) == ["nano"]


def test_empty_training_set_yields_null_predictions(spark):
    schema = "id string, name string, latitude double, longitude double"
    unlabeled_df = create_df(spark, [("a", "Ale", 1.0, 1.0)], schema)
    empty_df = create_df(
        spark, [], f"{schema}, known_type string, known_country string"
    )
    types = brewery_type.predict(unlabeled_df, brewery_type.train(empty_df))
    assert rows(types, "predicted_type", "confidence") == [(None, None)]
    assert values(
        country.predict(unlabeled_df, country.train(empty_df)), "predicted_country"
    ) == [None]
