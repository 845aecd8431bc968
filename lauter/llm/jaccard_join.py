"""Link and cluster near-duplicate documents by the Jaccard similarity of their word shingles.

1. Each text is hashed to its MinHash forest paths, and identical shingle sets become one entry.
2. Entries that share no subtree with another need no comparison. The rest are partitioned into
   blocks of bounded size, keyed by their largest (primary) subtree.
3. Two blocks that share a subtree form a tile, which receives only their entries in shared
   subtrees. Each pair belongs to exactly one tile, and a large near-duplicate cluster spans many.
4. Each task searches the forest within its tile and verifies the candidates on their shingles. It
   emits link counts and a spanning forest, never the pairs.
5. The connected components of those spanning forests are the duplicate classes.

When only the classes are needed, the blocks of large subtrees are first compared along a tree.
Entries connected in that pass are never compared again, so a large cluster takes linear time.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lauter.frames import repartition_for_parallelism, union_all
from lauter.llm.arrays import to_binary_array, to_list_array, split_batches, split_words
from lauter.llm.corpus import document_key, nest_row, join_by_document, unnest_row
from lauter.llm.minhash_forest import DEPTH, LABEL_BITS, MinHashForest
from lauter.llm.shingles import ShingleSets, build_shingle_sets
from lauter.operators.components import connected_components
from lauter.operators.skew import skew_join
from lauter.sources.scratch import Materializer, materialize, scratch_tables

SHINGLES_PER_BLOCK = 1 << 18
ENTRIES_PER_BLOCK = 512
SHINGLE_BATCH_SIZE = 4_096
# Up to this many blocks, an all-pairs comparison costs no more than comparing them along a tree.
LARGE_SUBTREE_BLOCKS = 4
# `crowd` value for entries in no large cluster (known to be connected and bigger than one block).
NO_CLUSTER = -1


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.9999,
    n_trees: int = 32,
) -> DataFrame:
    """Cluster near duplicates, returning `doc_id`, `class_id` and `n_links` for each row.

    Two rows are linked if their shingle sets have a Jaccard similarity of at least `threshold`.
    Shingles are runs of `shingle_words` lowercased words, split on whitespace; a shorter text is a
    single shingle. A pair exactly at the threshold is found with probability `recall`, and more
    similar pairs with higher probability; there are no false positives. `n_links` counts a row's
    matches, including exact duplicates. `class_id` is the minimum id in its connected component.

    Null or blank texts have no links, and long texts are not truncated. Repeated rows count as
    duplicates of each other. `class_id` is null only if every id in the class is null. Other
    columns are ignored, and empty input gives empty output.
    """
    forest = MinHashForest(threshold, recall, n_trees)
    classified = _assign_classes(docs, forest, shingle_words, all_links=True)
    return classified.select("document.doc_id", "class_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.9999,
    n_trees: int = 32,
) -> DataFrame:
    """Keep the row with the minimum id in each `jaccard_join` class, preserving all columns.

    Here null ids sort first. Rows with the same id and text, including blank ones, are deduplicated
    to one arbitrary row.
    """
    forest = MinHashForest(threshold, recall, n_trees)
    classified = _assign_classes(docs, forest, shingle_words, all_links=False)
    doc_counts = classified.groupBy("document", "is_first").count()
    duplicates = materialize(
        doc_counts.filter("NOT is_first OR count > 1"), "duplicates"
    )
    rows = nest_row(docs, document=document_key())
    deduplicated = join_by_document(rows, duplicates, "left_anti")
    repeated_keys = duplicates.filter("is_first")
    if not repeated_keys.isEmpty():
        repeated_rows = join_by_document(rows, repeated_keys, "left_semi")
        deduplicated = deduplicated.union(repeated_rows.dropDuplicates(["document"]))
    return unnest_row(deduplicated)


def _assign_classes(
    docs: DataFrame, forest: MinHashForest, width: int, all_links: bool
) -> DataFrame:
    """Return each row's `document`, `class_id`, `n_links`, and whether it `is_first` in its class.

    Without `all_links` the classes are the same, but `n_links` only indicates whether links exist.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").select(
        document_key().alias("document"), "text"
    )
    with scratch_tables(docs.sparkSession) as store:
        signatures = repartition_for_parallelism(texts).mapInArrow(
            partial(_sign, forest, width),
            "document struct<doc_id: long, text_hash: long>, fingerprint binary, size long, "
            "paths array<long>",
        )
        signatures = store(signatures, "signatures")
        non_blank = signatures.filter("size > 0")
        blank = signatures.filter("size = 0")
        entries = non_blank.groupBy("fingerprint", "size", "paths").agg(
            F.min("document").alias("document"),
            F.min("document.doc_id").alias("least_id"),
            F.count("*").alias("n_copies"),
        )
        entries = store(
            entries.withColumn("entry", F.monotonically_increasing_id()), "entries"
        )

        def verify(tile: pa.Table) -> pa.Table:
            return _verify_tile(tile, forest, width)

        def find_links(visits: DataFrame) -> DataFrame:
            tiles = _tiles(texts, entries, visits, store).groupBy("tile")
            return store(
                tiles.applyInArrow(verify, "entry long, n_links long, root long"),
                "links",
            )

        assignments, links = _assign_primary_subtrees(entries, forest, store), []
        oversized = assignments.filter(
            F.col("home.weight") > LARGE_SUBTREE_BLOCKS * SHINGLES_PER_BLOCK
        )
        if not all_links and not oversized.isEmpty():
            links.append(
                find_links(_get_adjacent_blocks(_assign_blocks(oversized, store)))
            )
            assignments = _assign_large_clusters(assignments, links[0], store)
        links.append(
            find_links(_get_candidate_blocks(_assign_blocks(assignments, store), store))
        )
        duplicates = _summarize_duplicates(entries, union_all(links), store)
        rows = skew_join(
            non_blank, duplicates, ["fingerprint"], "document", "left"
        ).unionByName(blank, allowMissingColumns=True)
        classified = rows.select(
            "document",
            F.coalesce("class_id", "document.doc_id").alias("class_id"),
            F.zeroifnull("n_links").alias("n_links"),
            (F.coalesce("first", "document") == F.col("document")).alias("is_first"),
        )
        return materialize(classified, "classes")


def _sign(
    forest: MinHashForest, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        sets = build_shingle_sets(split_words(batch["text"]), width)
        yield pa.record_batch(
            {
                "document": batch["document"],
                "fingerprint": to_binary_array(
                    sets.fingerprints(), 2 * np.arange(len(batch) + 1)
                ),
                "size": sets.sizes,
                "paths": to_list_array(forest.paths(sets)),
            }
        )


def _assign_primary_subtrees(
    entries: DataFrame, forest: MinHashForest, store: Materializer
) -> DataFrame:
    """Return each `entry` that shares `subtrees`, with the largest as `home`, and its `weight`."""
    prefix = F.shiftrightunsigned("path", LABEL_BITS * (DEPTH - forest.shortest_prefix))
    size = F.greatest("size", F.lit(SHINGLES_PER_BLOCK // ENTRIES_PER_BLOCK)).alias(
        "size"
    )
    leaves = entries.select(
        "entry", size, F.posexplode("paths").alias("tree", "path")
    ).select("entry", "size", F.xxhash64("tree", prefix).alias("subtree"))
    subtrees = leaves.groupBy("subtree").agg(
        F.count("*").alias("n"), F.sum("size").alias("weight")
    )
    shared_subtrees = store(subtrees.filter("n > 1").drop("n"), "subtrees")

    assignments = (
        skew_join(leaves, shared_subtrees, ["subtree"], "entry")
        .groupBy("entry")
        .agg(
            F.max("size").alias("weight"),
            F.max(F.struct("weight", "subtree")).alias("home"),
            F.collect_list("subtree").alias("subtrees"),
        )
    )
    return store(
        assignments.withColumn("crowd", F.lit(NO_CLUSTER).cast("long")), "homes"
    )


def _assign_blocks(entries: DataFrame, store: Materializer) -> DataFrame:
    """Hash-partition each (`home`, `crowd`) group to bound its size, adding `part` and `block`."""
    n_parts = F.ceil(F.sum("weight") / SHINGLES_PER_BLOCK).alias("n_parts")
    part_counts = store(
        entries.groupBy("home", "crowd").agg(n_parts).filter("n_parts > 1"), "parts"
    )
    joined = skew_join(entries, part_counts, ["home", "crowd"], "entry", "left").fillna(
        {"n_parts": 1}
    )
    salted = joined.withColumn("part", F.pmod(F.xxhash64("entry"), "n_parts"))
    return store(
        salted.withColumn("block", F.xxhash64("home", "crowd", "part")), "blocks"
    )


def _get_candidate_blocks(entry_blocks: DataFrame, store: Materializer) -> DataFrame:
    """Return each `entry`, its `block`, and the `blocks` in its subtrees outside its cluster."""
    leaves = entry_blocks.select(
        "entry", "block", "crowd", F.explode("subtrees").alias("subtree")
    )
    subtrees = leaves.groupBy("subtree").agg(
        F.collect_set(F.struct("block", "crowd")).alias("all")
    )
    cluster = F.col("crowd")
    eligible = F.filter(
        "all", lambda other: (cluster == NO_CLUSTER) | (other.crowd != cluster)
    )
    candidates = subtrees.withColumn(
        "crowd", F.explode(F.array_distinct("all.crowd"))
    ).select("subtree", "crowd", eligible["block"].alias("blocks"))
    candidates = store(candidates.filter(F.size("blocks") > 0), "strangers")
    joined = skew_join(leaves, candidates, ["subtree", "crowd"], "entry")
    blocks = F.array_distinct(F.flatten(F.collect_list("blocks")))
    return joined.groupBy("entry", "block").agg(blocks.alias("blocks"))


def _get_adjacent_blocks(entry_blocks: DataFrame) -> DataFrame:
    """Like `_get_candidate_blocks`, but pair each block only with its parent and children.

    The partitions of a primary subtree form a binary tree. Its root is attached to the root of the
    largest primary subtree that has an entry in the same subtree.
    """
    leaves = entry_blocks.select("home", F.explode("subtrees").alias("subtree"))
    largest = leaves.groupBy("subtree").agg(F.max("home").alias("largest"))
    blocks = entry_blocks.select(
        "home", "home.subtree", "crowd", "part", "block"
    ).distinct()
    roots = blocks.filter("part = 0").join(largest, "subtree")
    edges = roots.select(
        "block", F.xxhash64("largest", "crowd", "part").alias("other")
    ).union(
        blocks.filter("part > 0").select(
            "block", F.expr("xxhash64(home, crowd, (part - 1) div 2)")
        )
    )
    symmetric_edges = edges.union(edges.select("other", "block"))
    adjacency = symmetric_edges.groupBy("block").agg(
        F.collect_set("other").alias("blocks")
    )
    return entry_blocks.select("entry", "block").join(adjacency, "block")


def _assign_large_clusters(
    entries: DataFrame, links: DataFrame, store: Materializer
) -> DataFrame:
    """Set `crowd` to the component root for entries in components larger than one block."""
    components = store(_add_component_roots(entries, links), "connected")
    sizes = components.groupBy("root").agg(F.sum("weight").alias("total"))
    large_clusters = store(sizes.filter(F.col("total") > SHINGLES_PER_BLOCK), "crowds")
    joined = skew_join(components, large_clusters, ["root"], "entry", "left")
    return joined.withColumn("crowd", F.nvl2("total", "root", "crowd")).drop(
        "root", "total"
    )


def _add_component_roots(entries: DataFrame, links: DataFrame) -> DataFrame:
    """Add `root`, the minimum `entry` in each entry's connected component."""
    edges = links.filter(F.col("entry") != F.col("root")).select("entry", "root")
    roots = connected_components(edges).toDF("entry", "root")
    return entries.join(roots, "entry", "left").withColumn(
        "root", F.coalesce("root", "entry")
    )


def _tiles(
    texts: DataFrame, entries: DataFrame, visits: DataFrame, store: Materializer
) -> DataFrame:
    """Replicate each candidate entry and its text to every `tile` (block pair) that needs it."""
    candidates = entries.select("entry", "document", "paths", "n_copies").join(
        visits, "entry"
    )
    with_text = join_by_document(
        texts, store(candidates, "visitors"), "inner"
    ).dropDuplicates(["entry"])
    tiles = F.transform("blocks", lambda other: F.sort_array(F.array("block", other)))
    return with_text.select(
        F.explode(tiles).alias("tile"), "block", "entry", "n_copies", "paths", "text"
    )


def _verify_tile(tile: pa.Table, forest: MinHashForest, width: int) -> pa.Table:
    """Verify candidate pairs, returning each linked entry's link count and tile-local `root`."""
    blocks = tile["block"].to_numpy()
    entries = tile["entry"].to_numpy()
    left_block, right_block = tile["tile"][0].as_py()
    sides = entries if left_block == right_block else blocks
    paths = tile["paths"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    candidates = forest.candidates(paths, eligible=sides[:, None] != sides)

    sets = build_shingle_sets(split_words(tile["text"].combine_chunks()), width)
    overlap = _count_shared_shingles(sets)
    similarity = overlap / (sets.sizes[:, None] + sets.sizes - overlap)
    is_link = candidates & (similarity >= forest.threshold)
    n_links = is_link @ tile["n_copies"].to_numpy()
    links = pa.table(
        {
            "entry": entries,
            "n_links": n_links,
            "root": entries[_find_component_roots(is_link)],
        }
    )
    return links.filter(n_links > 0)


def _count_shared_shingles(sets: ShingleSets) -> np.ndarray:
    """Count the shingles shared by each pair of different sets, using incidence matrix products."""
    n_sets = len(sets.sizes)
    order = np.argsort(sets.hashes)
    hashes = sets.hashes[order]
    set_ids = np.repeat(np.arange(n_sets), sets.sizes)[order]
    is_duplicate = np.concatenate([[False], hashes[1:] == hashes[:-1], [False]])
    is_shared = is_duplicate[:-1] | is_duplicate[1:]
    columns = np.cumsum(~is_duplicate[:-1][is_shared]) - 1
    set_ids = set_ids[is_shared]

    overlap = np.zeros((n_sets, n_sets))
    n_columns = columns.max(initial=-1) + 1
    for offset in range(0, n_columns, SHINGLE_BATCH_SIZE):
        start, end = np.searchsorted(columns, [offset, offset + SHINGLE_BATCH_SIZE])
        incidence = np.zeros(
            (n_sets, min(SHINGLE_BATCH_SIZE, n_columns - offset)), np.float32
        )
        incidence[set_ids[start:end], columns[start:end] - offset] = 1
        overlap += incidence @ incidence.T
    return overlap


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the minimum index in each row's component, given a symmetric adjacency matrix."""
    roots = np.arange(len(adjacency))
    while True:
        min_roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        if np.array_equal(min_roots, roots):
            return roots
        roots = min_roots[min_roots]


def _summarize_duplicates(
    entries: DataFrame, links: DataFrame, store: Materializer
) -> DataFrame:
    """Return the class and link count of each `fingerprint` that has exact or near duplicates."""
    degrees = links.groupBy("entry").agg(F.sum("n_links").alias("n_links"))
    linked = (
        entries.join(degrees, "entry", "left")
        .withColumn("n_links", F.zeroifnull("n_links") + F.col("n_copies") - 1)
        .filter("n_links > 0")
        .select("entry", "fingerprint", "document", "least_id", "n_links")
    )
    members = store(_add_component_roots(linked, links).drop("entry"), "members")
    classes = members.groupBy("root").agg(
        F.min("least_id").alias("class_id"), F.min("document").alias("first")
    )
    labelled = skew_join(members, store(classes, "firsts"), ["root"], "fingerprint")
    return store(
        labelled.select("fingerprint", "class_id", "n_links", "first"), "grouped"
    )
