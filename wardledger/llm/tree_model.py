"""A tree-structured conditional random field (CRF) with binary node states.

Each node has a potential for each of the four (parent state, node state) pairs. Log-potentials are
linear in the node's features, and a root's parent is treated as being in state 0. Sum-product
belief propagation computes exact marginals in an upward and a downward pass, vectorized by depth.
"""

from collections.abc import Sequence

import numpy as np

from wardledger.llm.learning import Adam, sigmoid


class Trees:
    """A batch of trees with globally indexed nodes. Each root has parent index -1."""

    def __init__(self, parent_lists: Sequence[Sequence[int]]) -> None:
        parents, depths = [], []
        for tree in parent_lists:
            offset = len(parents)
            for parent in tree:
                parents.append(offset + parent if parent >= 0 else -1)
                depths.append(depths[offset + parent] + 1 if parent >= 0 else 0)
        self.parents = np.array(parents, np.int64)
        order = np.argsort(depths, kind="stable")
        self._levels = np.split(order, np.cumsum(np.bincount(depths))[:-1])

    def marginals(self, log_potentials: np.ndarray) -> np.ndarray:
        """Compute pairwise marginal probabilities, indexed `[node, parent state, node state]`."""
        # Upward pass: sum the child messages for each state. Roots send theirs to the last row.
        messages = np.zeros((len(self.parents) + 1, 2))
        for level in reversed(self._levels):
            joint = log_potentials[level] + messages[level, None, :]
            np.add.at(
                messages,
                self.parents[level],
                np.logaddexp(joint[..., 0], joint[..., 1]),
            )
        joint = log_potentials + messages[:-1, None, :]
        p_cond = sigmoid(joint[..., 1] - joint[..., 0])

        # Downward pass: the parent's belief summarizes the evidence from the rest of the tree.
        belief = np.zeros(len(self.parents) + 1)
        for level in self._levels:
            p_parent = belief[self.parents[level]]
            belief[level] = (1 - p_parent) * p_cond[level, 0] + p_parent * p_cond[
                level, 1
            ]
        p_parent = np.stack([1 - belief[self.parents], belief[self.parents]], axis=1)
        return np.stack([p_parent * (1 - p_cond), p_parent * p_cond], axis=2)

    def beliefs(self, features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the marginal probability of state 1 for each node."""
        return self.marginals((features @ weights).reshape(-1, 2, 2))[:, :, 1].sum(
            axis=1
        )


def fit_weights(
    trees: Trees,
    features: np.ndarray,
    labels: np.ndarray,
    steps: int = 150,
    decay: float = 0.1,
) -> np.ndarray:
    """Fit four weights per feature by maximizing the L2-regularized log-likelihood of `labels`."""
    observed = np.eye(4)[2 * np.append(labels, 0)[trees.parents] + labels]
    weights = np.zeros((features.shape[1], 4), features.dtype)
    optimizer = Adam([weights], rate=0.3, steps=steps)
    for _ in range(steps):
        expected = trees.marginals((features @ weights).reshape(-1, 2, 2)).reshape(
            -1, 4
        )
        errors = (expected - observed).astype(features.dtype)
        optimizer.step([features.T @ errors + decay * weights])
    return weights
