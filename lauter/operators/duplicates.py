"""Entity resolution for breweries listed under multiple ids, which inflate the gold counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lauter.functions.text import extract_digits, folded, is_blank
from lauter.operators.components import connected_components
from lauter.operators.counts import GOLD_KEYS
from lauter.operators.fuzzy import find_fuzzy_pairs
from lauter.operators.latest import LISTING_ORDER, current_listings
from lauter.operators.skew import skew_join
from lauter.sources.scratch import materialize

MAX_NAME_EDITS = 2
MIN_PHONE_DIGITS = 7
# A phone number or address shared by more ids than this is a placeholder, such as 0000000000.
MAX_IDS_PER_KEY = 20


def find_similar_names(
    listings: DataFrame, max_edits: int = MAX_NAME_EDITS
) -> DataFrame:
    """Find id pairs in the same city whose current names are within edit distance `max_edits`."""
    fields = ["name", "city", "country"]
    normalized = current_listings(listings, *fields).withColumns(
        {f: folded(f) for f in fields}
    )
    candidates = normalized.dropna().select(
        "id", F.struct("country", "city").alias("block"), F.col("name").alias("text")
    )
    return find_fuzzy_pairs(candidates, max_edits)


def cluster_businesses(
    listings: DataFrame, max_ids_per_key: int = MAX_IDS_PER_KEY
) -> DataFrame:
    """Cluster ids that are transitively linked by shared phone numbers or addresses."""
    phone = extract_digits("phone")
    address = F.array(*map(folded, ["country", "city", "street"]))
    match_keys = F.array(
        F.when(F.length(phone) >= MIN_PHONE_DIGITS, F.array(phone)),
        F.when(F.forall(address, lambda part: part.isNotNull()), address),
    )
    current = current_listings(listings, "phone", "country", "city", "street")
    breweries = materialize(
        current.select("id", F.array_compact(match_keys).alias("keys")), "link-keys"
    )

    # Link each id to the smallest id with the same match key, connecting them with one edge per id.
    id_keys = breweries.select("id", F.explode("keys").alias("key"))
    hubs = (
        id_keys.groupBy("key")
        .agg(F.min("id").alias("hub"), F.count("*").alias("n_ids"))
        .filter(F.col("n_ids").between(2, max_ids_per_key))
    )
    edges = skew_join(id_keys, hubs, ["key"], "id").filter(F.col("id") != F.col("hub"))
    members = connected_components(edges.select("id", "hub")).toDF("id", "cluster_id")

    sizes = members.groupBy("cluster_id").agg((F.count("*") + 1).alias("cluster_size"))
    clustered = skew_join(members, sizes, ["cluster_id"], "id").unionByName(
        sizes.withColumn("id", F.col("cluster_id"))
    )
    return breweries.join(clustered, "id", "left").select(
        "id",
        F.coalesce("cluster_id", "id").alias("cluster_id"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )


def merge_cluster_records(listings: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Merge each cluster into one record, taking each string field's latest non-blank value."""
    current = current_listings(listings, *LISTING_ORDER, *fields)
    recency = F.struct(*LISTING_ORDER)
    latest_values = [
        F.max_by(name, F.when(~is_blank(name), recency)).alias(name) for name in fields
    ]
    return (
        cluster_businesses(listings)
        .join(current, "id")
        .groupBy(F.col("cluster_id").alias("business_id"))
        .agg(F.count("*").alias("n_ids"), *latest_values)
    )


def business_counts(listings: DataFrame) -> DataFrame:
    """Count deduplicated businesses and their listed ids by type and country."""
    return (
        merge_cluster_records(listings, GOLD_KEYS)
        .groupBy(*GOLD_KEYS)
        .agg(F.count("*").alias("n_businesses"), F.sum("n_ids").alias("n_ids"))
    )
