"""A conditional random field on trees, with exact inference by sum-product message passing.

Every node has a state. Its potential is a table indexed by parent state and node state, computed as
the exponential of the sum of its feature tables. Computation is vectorised over all nodes at the
same depth, across all trees.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

# The parent state assumed for root nodes.
ROOT_STATE = 0


class Trees:
    """Forest structure: each node's parent index (-1 for a root) and the nodes grouped by depth."""

    def __init__(self, parents: np.ndarray, depths: np.ndarray):
        self.parents = parents
        by_depth = np.split(
            np.argsort(depths, kind="stable"), np.bincount(depths).cumsum()[:-1]
        )
        self.roots, *self.levels = by_depth

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Return the sum of ``values`` over each node and all its descendants."""
        sums = values.astype(float)
        for nodes in reversed(self.levels):
            np.add.at(sums, self.parents[nodes], sums[nodes])
        return sums

    def edge_marginals(self, scores: np.ndarray) -> np.ndarray:
        """Compute ``P(parent state, node state)`` for every node from the log potentials."""
        messages = np.zeros(scores.shape[:2])
        marginals = np.empty(scores.shape)
        # Upward pass: each node sends its parent its subtree's log partition per parent state.
        for nodes in [*reversed(self.levels), self.roots]:
            joint = scores[nodes] + messages[nodes, None, :]
            max_score = joint.max(axis=2, keepdims=True)
            joint = np.exp(joint - max_score)
            normalizer = joint.sum(axis=2, keepdims=True)
            marginals[nodes] = joint / normalizer
            if nodes is not self.roots:
                np.add.at(
                    messages,
                    self.parents[nodes],
                    (max_score + np.log(normalizer))[:, :, 0],
                )
        # Downward pass: multiply the conditionals by the parent's marginal to get the joint.
        marginals[self.roots] *= (np.arange(scores.shape[1]) == ROOT_STATE)[:, None]
        for nodes in self.levels:
            marginals[nodes] *= marginals[self.parents[nodes]].sum(axis=1)[:, :, None]
        return marginals


@dataclass(frozen=True)
class TreeModel:
    """A tree CRF with log potentials stored as ``tables[feature, parent state, node state]``."""

    tables: np.ndarray

    def marginals(self, trees: Trees, features: np.ndarray) -> np.ndarray:
        """Return each node's state probabilities. ``features`` has one row of indices per node."""
        return trees.edge_marginals(self._scores(features)).sum(axis=1)

    def _scores(self, features: np.ndarray) -> np.ndarray:
        return sum(self.tables[column] for column in features.T)

    @classmethod
    def fit(
        cls,
        trees: Trees,
        features: np.ndarray,
        states: np.ndarray,
        shape: tuple[int, int],
        steps: int = 80,
        l2_penalty: float = 0.1,
    ) -> Self:
        """Maximise the L2-penalised likelihood of the nodes' states with Adam.

        ``shape`` is ``(n_features, n_states)``. In addition to its pairwise table, each feature has
        a unary weight per node state, which lets the model generalise across parent states.
        """
        n_features, n_states = shape
        unique_rows, inverse = np.unique(features, axis=0, return_inverse=True)
        design_matrix = np.zeros((len(unique_rows), n_features))
        np.put_along_axis(design_matrix, unique_rows, 1, axis=1)
        observed = np.zeros((len(states), n_states, n_states))
        parent_states = np.where(trees.parents < 0, ROOT_STATE, states[trees.parents])
        observed[np.arange(len(states)), parent_states, states] = 1

        weights, momentum, variance = np.zeros((3, n_features, n_states + 1, n_states))
        for step in range(1, steps + 1):
            model = cls(weights[:, 1:] + weights[:, :1])
            residuals = (
                trees.edge_marginals(model._scores(unique_rows)[inverse]) - observed
            )
            by_row = [
                np.bincount(inverse, cell)
                for cell in residuals.reshape(len(states), -1).T
            ]
            by_feature = (by_row @ design_matrix).T.reshape(model.tables.shape)
            gradient = np.hstack([by_feature.sum(axis=1, keepdims=True), by_feature])
            gradient += l2_penalty * weights
            momentum += 0.2 * (gradient - momentum)
            variance += 0.1 * (gradient**2 - variance)
            weights -= (
                0.3 * (1 - step / (steps + 1)) * momentum / (np.sqrt(variance) + 1e-3)
            )
        return cls(weights[:, 1:] + weights[:, :1])
