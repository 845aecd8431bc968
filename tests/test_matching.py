"""Test name, contact and geospatial matching against brute-force reference implementations."""

import math
import random
from collections import Counter, defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lauter.operators import components, density, fuzzy, nearest
from lauter.operators.duplicates import cluster_businesses
from lauter.queries import matching
from tests import brute_force
from tests.support import create_df, listing, rows

POINTS_SCHEMA = "id string, latitude double, longitude double"
TEXTS_SCHEMA = "id string, block int, text string"
DEGREES_PER_METRE = 1 / 111_195


def read_current_breweries(data_dir):
    return brute_force.get_latest_listings(brute_force.read(data_dir, "listings"))


def test_nearest_listing(spark, data_dir):
    expected = brute_force.nearest(read_current_breweries(data_dir), 25_000)
    assert rows(matching.nearest_listing(spark, data_dir)) == expected


def test_brewing_districts(spark, data_dir):
    expected = brute_force.find_districts(read_current_breweries(data_dir), 500, 3)
    assert rows(matching.brewing_districts(spark, data_dir)) == expected


def test_possible_duplicates(spark, data_dir):
    normalized = [
        (
            row["id"],
            *[
                brute_force.normalize_text(row[name])
                for name in ("country", "city", "name")
            ],
        )
        for row in read_current_breweries(data_dir)
    ]
    texts = [
        (key, block, name) for key, *block, name in normalized if all(block) and name
    ]
    assert rows(
        matching.possible_duplicates(spark, data_dir)
    ) == brute_force.find_similar_pairs(texts, 2)


def test_duplicate_clusters(spark, data_dir):
    expected = brute_force.find_clusters(read_current_breweries(data_dir))
    assert rows(matching.duplicate_clusters(spark, data_dir)) == expected


def test_merged_businesses_and_business_counts(spark, data_dir):
    expected = brute_force.merge_duplicates(
        read_current_breweries(data_dir), matching.MERGED_FIELDS
    )
    assert rows(matching.merged_businesses(spark, data_dir)) == expected
    cluster_sizes = defaultdict(list)
    for _, n_ids, *group in brute_force.merge_duplicates(
        read_current_breweries(data_dir), ["brewery_type", "country"]
    ):
        cluster_sizes[*group].append(n_ids)
    counts = Counter(rows(matching.business_counts(spark, data_dir)))
    assert counts == Counter(
        (*group, len(n), sum(n)) for group, n in cluster_sizes.items()
    )


def test_balanced_location_partitions(spark, data_dir):
    expected = brute_force.count_map_cells(brute_force.read(data_dir, "listings"))
    assert rows(matching.balanced_location_partitions(spark, data_dir)) == expected


def generate_coordinates(rng, n, latitude, longitude, spread_m):
    def jitter():
        return rng.uniform(-spread_m, spread_m) * DEGREES_PER_METRE

    return [
        (min(latitude + jitter(), 90.0), (longitude + jitter() + 180) % 360 - 180)
        for _ in range(n)
    ]


def with_ids(rng, coordinates):
    point_ids = rng.sample(range(100_000), len(coordinates))
    return [
        {"id": f"p{point_id}", "latitude": latitude, "longitude": longitude}
        for point_id, (latitude, longitude) in zip(point_ids, coordinates)
    ]


def generate_skewed_points():
    """Generate clusters from co-located to region-wide, including at the antimeridian and pole."""
    rng = random.Random(1)
    clusters = [
        (150, 10, 10, 0),
        (150, 10, 10, 1.5),
        (60, 10, 10, 1_500),
        (250, -40, 180, 1_200),
        (40, 90, 0, 900),
        (60, 50, 20, 150_000),
    ]
    return with_ids(
        rng,
        [
            point
            for cluster in clusters
            for point in generate_coordinates(rng, *cluster)
        ],
    )


def test_nearest_neighbours_on_skewed_points(spark, monkeypatch):
    monkeypatch.setattr(nearest, "MAX_SEEKERS_PER_CUBE", 4)
    points = generate_skewed_points()
    actual = nearest.nearest_neighbours(create_df(spark, points, POINTS_SCHEMA), 25_000)
    assert rows(actual) == brute_force.nearest(points, 25_000)


def test_search_radius_is_inclusive_after_rounding_to_metres(spark, as_if_large):
    positions = [(0.0, 1.0), (25_000.4, 1.0), (0.0, 9.0), (25_000.6, 9.0)]
    points = with_ids(
        random.Random(1), [(math.degrees(m / 6_371_000), lon) for m, lon in positions]
    )
    actual = nearest.nearest_neighbours(create_df(spark, points, POINTS_SCHEMA), 25_000)
    assert rows(actual, "distance_m") == [(None,), (None,), (25_000,), (25_000,)]


@pytest.mark.parametrize(("radius_m", "min_neighbours"), [(500, 3), (150, 5)])
def test_density_clusters_on_skewed_points(
    spark, monkeypatch, radius_m, min_neighbours
):
    monkeypatch.setattr(density, "FEW_POINTS", 2)
    points = generate_skewed_points()
    actual = density.density_clusters(
        create_df(spark, points, POINTS_SCHEMA), radius_m, min_neighbours
    )
    assert rows(actual) == brute_force.find_districts(points, radius_m, min_neighbours)


def test_single_pair_within_radius_connects_dense_cells(spark, as_if_large):
    rng = random.Random(2)
    coordinates = [
        point
        for north_m in (0, 560, 1_120)
        for point in generate_coordinates(rng, 150, north_m * DEGREES_PER_METRE, 1, 25)
    ]
    bridge = [(north_m * DEGREES_PER_METRE, 1.0) for north_m in (30, 530)]
    points = with_ids(rng, coordinates + bridge)
    actual = rows(
        density.density_clusters(create_df(spark, points, POINTS_SCHEMA), 500, 3)
    )
    assert actual == brute_force.find_districts(points, 500, 3)
    assert len({cluster for _, _, cluster in actual}) == 2


@pytest.mark.parametrize("max_edits", [1, 2])
def test_fuzzy_pairs_when_oversized_buckets_are_split(spark, monkeypatch, max_edits):
    monkeypatch.setattr(fuzzy, "MAX_COMPARISONS_PER_BUCKET", 40)
    monkeypatch.setattr(fuzzy, "IDS_PER_TILE", 3)
    rng = random.Random(3)
    stems = ["".join(rng.choices("ab🍺é", k=rng.randint(0, 7))) for _ in range(300)]
    texts = [
        (f"t{n}", n % 7 // 6, stem + rng.choice(["", " brewing"]))
        for n, stem in enumerate(stems)
    ]
    actual = fuzzy.find_fuzzy_pairs(create_df(spark, texts, TEXTS_SCHEMA), max_edits)
    assert rows(actual) == brute_force.find_similar_pairs(texts, max_edits)


def test_fuzzy_pairs_does_not_truncate_long_strings(spark, as_if_large):
    prefix = "ale " * 5_000
    texts = [
        ("a", 0, prefix + "one"),
        ("b", 0, prefix + "two"),
        ("c", 0, "x" + prefix + "on"),
    ]
    assert rows(fuzzy.find_fuzzy_pairs(create_df(spark, texts, TEXTS_SCHEMA), 2)) == [
        ("a", "c", 2)
    ]


def assert_components(spark, edges):
    roots = brute_force.connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = components.connected_components(create_df(spark, edges, "a long, b long"))
    assert rows(actual) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_connected_components_of_chain_and_star_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "EDGES_PER_TASK", 150)
    chain = random.Random(4).sample(range(600), 600)
    star_edges = [(9_999, leaf) for leaf in range(1_000, 1_300)]
    assert_components(
        spark, [*zip(chain, chain[1:]), *star_edges, (5_000, 5_000), *star_edges[:5]]
    )


@settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(st.integers(0, 30), st.integers(0, 30)), min_size=12, max_size=30
    )
)
def test_connected_components_of_random_graphs(spark, monkeypatch, edges):
    monkeypatch.setattr(components, "EDGES_PER_TASK", 6)
    assert_components(spark, edges)


def test_match_key_shared_by_more_than_twenty_ids_is_ignored(spark):
    phones = ["1111111"] * 20 + ["0000000"] * 21
    listings = [listing(n, id=f"{n:02}", phone=phone) for n, phone in enumerate(phones)]
    cluster_sizes = rows(
        cluster_businesses(create_df(spark, listings, "listings")), "cluster_size"
    )
    assert cluster_sizes == [(1,)] * 21 + [(20,)] * 20
