"""Brute-force reference implementations of the matching operators, using all-pairs comparison."""

import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq


def read(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def get_latest_listings(listings):
    sorted_listings = sorted(
        listings, key=lambda row: (row["extracted_at"], row["record_no"])
    )
    latest_by_id = {row["id"]: row for row in sorted_listings if row["id"] is not None}
    return [latest_by_id[key] for key in sorted(latest_by_id)]


def normalize_text(text):
    return (text or "").strip(" ").lower()


def is_located(row):
    latitude = row["latitude"]
    longitude = row["longitude"]
    if latitude is None or longitude is None or latitude == longitude == 0:
        return False
    return abs(latitude) <= 90 and abs(longitude) <= 180


def pairwise_distances(points):
    """Return the sorted ids of valid points and their haversine distance matrix in whole metres."""
    points = sorted(filter(is_located, points), key=lambda row: row["id"])
    lat, lon = (
        np.radians([row[name] for row in points]) for name in ("latitude", "longitude")
    )
    lon_term = (
        np.cos(lat)[:, None] * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2
    )
    haversine = np.sin((lat[:, None] - lat) / 2) ** 2 + lon_term
    distance_matrix = np.floor(
        2 * 6_371_000 * np.arcsin(np.sqrt(haversine.clip(0, 1))) + 0.5
    )
    np.fill_diagonal(distance_matrix, np.inf)
    return [row["id"] for row in points], distance_matrix


def nearest(points, max_distance_m):
    ids, distance_matrix = pairwise_distances(points)
    return [
        (
            (key, ids[distances.argmin()], int(distances.min()))
            if distances.min() <= max_distance_m
            else (key, None, None)
        )
        for key, distances in zip(ids, distance_matrix)
    ]


def connected_components(nodes, edges):
    neighbours = defaultdict(list)
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    root_by_node = {}
    for start in sorted(nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in root_by_node:
                root_by_node[node] = start
                stack += neighbours[node]
    return root_by_node


def find_districts(points, radius_m, min_neighbours):
    ids, distance_matrix = pairwise_distances(points)
    is_neighbour = distance_matrix <= radius_m
    is_core = is_neighbour.sum(axis=1) >= min_neighbours
    root_by_core = connected_components(
        np.flatnonzero(is_core), np.argwhere(is_neighbour & is_core & is_core[:, None])
    )
    result = []
    for i, key in enumerate(ids):
        cores = [i] if is_core[i] else np.flatnonzero(is_neighbour[i] & is_core)
        role = "core" if is_core[i] else "border" if len(cores) else "alone"
        result.append(
            (key, role, min((ids[root_by_core[core]] for core in cores), default=None))
        )
    return result


def edit_distance(a, b, max_distance):
    """Return the edit distance if it is at most `max_distance`, otherwise a value above that."""
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    if not a or not b or max_distance == 0:
        return len(a) + len(b)
    return 1 + min(
        edit_distance(x, y, max_distance - 1)
        for x, y in ((a[1:], b), (a, b[1:]), (a[1:], b[1:]))
    )


def find_similar_pairs(records, max_distance):
    """Return pairs of (id, block, text) records in the same block within `max_distance` edits."""
    return [
        (left[0], right[0], distance)
        for left, right in combinations(sorted(records), 2)
        if left[1] == right[1]
        and (distance := edit_distance(left[2], right[2], max_distance)) <= max_distance
    ]


def find_clusters(breweries):
    ids_by_match_key = defaultdict(list)
    for row in breweries:
        if len(phone := re.sub("[^0-9]", "", row["phone"] or "")) >= 7:
            ids_by_match_key[phone].append(row["id"])
        if all(
            address := tuple(
                normalize_text(row[field]) for field in ("country", "city", "street")
            )
        ):
            ids_by_match_key[address].append(row["id"])
    edges = [
        pair
        for ids in ids_by_match_key.values()
        if len(ids) <= 20
        for pair in combinations(ids, 2)
    ]
    cluster_by_id = connected_components([row["id"] for row in breweries], edges)
    cluster_sizes = Counter(cluster_by_id.values())
    return sorted(
        (key, root, cluster_sizes[root]) for key, root in cluster_by_id.items()
    )


def merge_duplicates(breweries, fields):
    cluster_by_id = {key: root for key, root, _ in find_clusters(breweries)}
    rows_by_cluster = defaultdict(list)
    for row in sorted(
        breweries, key=lambda r: (r["extracted_at"], r["record_no"]), reverse=True
    ):
        rows_by_cluster[cluster_by_id[row["id"]]].append(row)
    return sorted(
        (
            root,
            len(rows),
            *[next((r[f] for r in rows if normalize_text(r[f])), None) for f in fields],
        )
        for root, rows in rows_by_cluster.items()
    )


def count_map_cells(listings):
    points = [
        (row["longitude"], row["latitude"]) for row in listings if is_located(row)
    ]

    def subdivide(cell_id, cell_points, x, y, half_height):
        if len(cell_points) * 50 <= len(points) or len(cell_id) > 16:
            yield cell_id, len(cell_points)
            return
        for quadrant, (east, north) in enumerate([(0, 0), (1, 0), (0, 1), (1, 1)]):
            quadrant_points = [
                p for p in cell_points if (p[0] >= x, p[1] >= y) == (east, north)
            ]
            centre = x + (2 * east - 1) * half_height, y + (north - 0.5) * half_height
            yield from subdivide(
                f"{cell_id}{quadrant}", quadrant_points, *centre, half_height / 2
            )

    cell_counts = [
        *subdivide("q", points, 0, 0, 90),
        ("none", len(listings) - len(points)),
    ]
    return sorted(cell for cell in cell_counts if cell[1])
