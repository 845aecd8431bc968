"""LSH forest over MinHash signatures (Bawa et al., "LSH Forest", 2005).

Each tree assigns a text a path of eight one-byte labels, packed into a single integer. A tree is
represented as a sorted array of these integers, so every subtree is a contiguous range. Texts whose
paths share a longer prefix are more likely to be similar.
"""

from dataclasses import dataclass

import numpy as np

from lauter.llm.shingles import ShingleSets

DEPTH = 8
LABEL_BITS = 8


@dataclass(frozen=True)
class MinHashForest:
    """LSH forest that finds a pair with similarity `threshold` with probability >= `recall`."""

    threshold: float
    recall: float
    n_trees: int

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must lie in (0, 1], and recall in (0, 1)")
        if self.recall_at(1) < self.recall:
            raise ValueError(
                f"{self.n_trees} trees are too few for this threshold and recall"
            )

    def recall_at(self, depth: int) -> float:
        """Return the probability that a pair at the threshold collides at `depth` in any tree."""
        return 1 - (1 - self.threshold**depth) ** self.n_trees

    @property
    def shortest_prefix(self) -> int:
        """Minimum prefix length searched. Subtrees at this depth can be searched independently."""
        return max(
            depth
            for depth in range(1, DEPTH + 1)
            if self.recall_at(depth) >= self.recall
        )

    def paths(self, sets: ShingleSets) -> np.ndarray:
        """Return the packed path of each shingle set in each tree."""
        labels = sets.min_hashes(self.n_trees * DEPTH).astype(np.uint8, order="C")
        return labels.view("<i8")

    def candidates(self, paths: np.ndarray, eligible: np.ndarray) -> np.ndarray:
        """Select the candidate pairs to verify from `eligible`, a square mask over `paths`.

        The search starts at the longest prefix shared by any pair and shortens it synchronously
        across all trees. It stops when the target recall is met or all eligible pairs are selected.
        """
        order = np.argsort(paths.T, axis=1)
        trees = np.take_along_axis(paths.T, order, axis=1).astype(np.uint64)
        shifts = np.arange(DEPTH, dtype=np.uint64) * np.uint64(LABEL_BITS)
        prefix_lengths = (
            (trees[:, 1:] ^ trees[:, :-1])[:, :, None] >> shifts == 0
        ).sum(axis=2)
        candidate_mask = np.zeros_like(eligible)
        node_ids = np.zeros(order.shape, np.int32)
        for depth in range(prefix_lengths.max(initial=self.shortest_prefix), 0, -1):
            np.put_along_axis(
                node_ids,
                order[:, 1:],
                np.cumsum(prefix_lengths < depth, axis=1),
                axis=1,
            )
            candidate_mask = eligible & (
                node_ids[:, :, None] == node_ids[:, None, :]
            ).any(axis=0)
            if self.recall_at(depth) >= self.recall or np.array_equal(
                candidate_mask, eligible
            ):
                break
        return candidate_mask
