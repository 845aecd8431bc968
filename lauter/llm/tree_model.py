"""A tree-structured conditional random field with exact marginals via the sum-product algorithm.

Each node has a state. Node potentials depend on node features, and edge potentials depend on the
parent and child states. Trees are processed in batches, one depth level at a time.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from lauter.llm.arrays import sizes_to_offsets

TRAINING_STEPS = 80
LEARNING_RATE = 0.3
# L2 penalty on deviation from the initial weights, relative to the mean loss per tree.
REGULARIZATION_STRENGTH = 0.05


class Trees(NamedTuple):
    """A batch of trees stored as flat node arrays. `levels` groups non-root nodes by depth."""

    features: np.ndarray
    parents: np.ndarray
    levels: list[np.ndarray]
    offsets: np.ndarray


def stack_trees(parents: Sequence[Sequence[int]], features: np.ndarray) -> Trees:
    """Stack trees into a batch. In each, node 0 is the root and parents must precede children."""
    depths = []
    for tree in parents:
        root_index = len(depths)
        depths.append(0)
        for parent in tree[1:]:
            depths.append(depths[root_index + parent] + 1)
    sizes = np.array(list(map(len, parents)))
    offsets = sizes_to_offsets(sizes)
    levels = np.split(
        np.argsort(depths, kind="stable"), sizes_to_offsets(np.bincount(depths))[1:-1]
    )
    global_parents = np.concatenate(parents) + np.repeat(offsets[:-1], sizes)
    return Trees(features.astype(float), global_parents, levels[1:], offsets)


class TreeModel(NamedTuple):
    """Log-potentials for each (feature, state) pair and each (parent state, child state) pair."""

    weights: np.ndarray
    edges: np.ndarray

    def marginals(self, trees: Trees) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's state probabilities and the expected state pair counts over edges."""
        beliefs = trees.features @ self.weights
        potentials = np.exp(self.edges)
        upward_messages = np.ones_like(beliefs)
        for nodes in reversed(trees.levels):
            upward_messages[nodes] = _softmax(beliefs[nodes]) @ potentials.T
            np.add.at(beliefs, trees.parents[nodes], np.log(upward_messages[nodes]))

        probs = _softmax(beliefs)
        expected_pairs = np.zeros_like(potentials)
        for nodes in trees.levels:
            downward_messages = probs[trees.parents[nodes]] / upward_messages[nodes]
            expected_pairs += downward_messages.T @ probs[nodes] * potentials
            probs[nodes] *= downward_messages @ potentials
        return probs, expected_pairs

    def trained(self, trees: Trees, states: np.ndarray) -> "TreeModel":
        """Return a new model fitted to `states` with AdaGrad, regularized towards this model."""
        observed = np.eye(len(self.edges))[states]
        children = np.delete(np.arange(len(states)), trees.offsets[:-1])
        observed_pairs = observed[trees.parents[children]].T @ observed[children]
        initial_params = np.vstack(self)
        n_trees = len(trees.offsets) - 1
        model = self
        params = initial_params
        squared_gradient_sum = 1e-4
        for _ in range(TRAINING_STEPS):
            probs, expected_pairs = model.marginals(trees)
            gradient = np.vstack(
                [trees.features.T @ (observed - probs), observed_pairs - expected_pairs]
            )
            gradient = gradient / n_trees - REGULARIZATION_STRENGTH * (
                params - initial_params
            )
            squared_gradient_sum = squared_gradient_sum + gradient**2
            params = params + LEARNING_RATE * gradient / np.sqrt(squared_gradient_sum)
            model = TreeModel(*np.split(params, [len(self.weights)]))
        return model


def _softmax(logits: np.ndarray) -> np.ndarray:
    scaled = np.exp(logits - logits.max(axis=1, keepdims=True))
    return scaled / scaled.sum(axis=1, keepdims=True)
