"""Extract article text from web pages using a graphical model over each page's DOM tree.

Classifying a block depends on both its own features and its context in the tree: a long paragraph
in the comments is boilerplate, while a standalone link in the article is content. Belief
propagation over the tree combines these signals into a content probability for each node.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lauter.frames import repartition_for_parallelism
from lauter.llm.arrays import split_batches
from lauter.llm.corpus import bounded_sample
from lauter.llm.page_features import (
    CONTENT,
    LABEL_ATTRIBUTE,
    PRIOR_EDGES,
    PRIOR_WEIGHTS,
    node_features,
    node_labels,
    strip_semantic_markup,
)
from lauter.llm.page_tree import parse_page
from lauter.llm.tree_model import TreeModel, stack_trees

PRIOR_MODEL = TreeModel(np.array(list(PRIOR_WEIGHTS.values())), np.array(PRIOR_EDGES))
LABEL_HINT_PATTERN = f"(?i)<article|<main|role=.?(article|main)|{LABEL_ATTRIBUTE}"


def fit_extractor(
    pages_df: DataFrame, max_pages: int = 500, max_nodes: int = 2_000
) -> TreeModel:
    """Train on up to `max_pages` labeled pages from `html`, each with at most `max_nodes` nodes.

    See `page_features.node_labels` for how labels are derived. Each page is augmented with a copy
    stripped of semantic markup, so the model generalizes to pages without it. Returns the untrained
    `PRIOR_MODEL` if there are no labeled pages.
    """
    labeled_df = pages_df.select("html").filter(F.col("html").rlike(LABEL_HINT_PATTERN))
    examples_df = bounded_sample(labeled_df, max_pages, F.col("html")).mapInArrow(
        partial(_build_training_examples, max_nodes),
        "parents array<long>, states array<long>, features binary",
    )
    examples = examples_df.toArrow().sort_by("features").to_pydict()
    if not examples["parents"]:
        return PRIOR_MODEL
    features = np.frombuffer(b"".join(examples["features"]), bool).reshape(
        -1, len(PRIOR_WEIGHTS)
    )
    trees = stack_trees(examples["parents"], features)
    return PRIOR_MODEL.trained(trees, np.concatenate(examples["states"]))


def extract_articles(
    pages_df: DataFrame, model: TreeModel, threshold: float = 0.5
) -> DataFrame:
    """Extract the article from each page, returning `page_id`, `url`, `text` and `confidence`.

    `text` concatenates the nodes whose content probability is at least `threshold`, in document
    order, with character references decoded and single spaces between words and blocks.
    `confidence` is the expected fraction of the page's text that is classified correctly.

    Null or empty pages produce empty text. Pages are parsed in full regardless of length, depth or
    malformed HTML. Each input row produces one output row, including duplicates and rows with a
    null id or URL. Other columns are ignored, and empty input produces an empty result.
    """
    repartitioned_df = repartition_for_parallelism(
        pages_df.select(F.col("page_id").cast("long"), "url", "html")
    )
    return repartitioned_df.mapInArrow(
        partial(_extract, model, threshold),
        "page_id long, url string, text string, confidence double",
    )


def _build_training_examples(
    max_nodes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for html in batch["html"]:
            nodes = parse_page(html.as_py()).nodes
            if len(nodes) <= max_nodes and (labels := node_labels(nodes)):
                variants = [nodes, strip_semantic_markup(nodes)]
                features = [
                    np.array(node_features(variant), bool).tobytes()
                    for variant in variants
                ]
                parents = [node.parent for node in nodes]
                yield pa.record_batch(
                    {
                        "parents": [parents] * 2,
                        "states": [labels] * 2,
                        "features": features,
                    }
                )


def _extract(
    model: TreeModel, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "html"):
        pages = [parse_page(html or "") for html in batch["html"].to_pylist()]
        features = np.array(
            [row for page in pages for row in node_features(page.nodes)], bool
        )
        trees = stack_trees(
            [[node.parent for node in page.nodes] for page in pages], features
        )
        content_probs = model.marginals(trees)[0][:, CONTENT]
        is_content = content_probs >= threshold
        page_masks = np.split(is_content, trees.offsets[1:-1])

        char_counts = np.array(
            [node.own_chars for page in pages for node in page.nodes]
        )
        expected_errors = np.add.reduceat(
            char_counts * np.abs(is_content - content_probs), trees.offsets[:-1]
        )
        yield pa.record_batch(
            {
                "page_id": batch["page_id"],
                "url": batch["url"],
                "text": [
                    page.text_of(mask.tolist()) for page, mask in zip(pages, page_masks)
                ],
                "confidence": 1
                - expected_errors
                / np.maximum(np.add.reduceat(char_counts, trees.offsets[:-1]), 1),
            }
        )
