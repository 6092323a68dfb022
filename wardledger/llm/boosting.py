"""Array-backed gradient-boosted trees for binary classification with monotonic constraints."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from wardledger.llm.learning import sigmoid

_MAX_BINS = 128
_REGULARIZATION = 1.0
_MIN_SPLIT_GAIN = 0.5


@dataclass(frozen=True)
class Forest:
    """A tree ensemble stored as flat node arrays. A leaf is its own left and right child."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    prior: float

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return each row's probability of label 1, traversing all trees at once level by level."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = np.where(
                values <= self.threshold[nodes], self.left[nodes], self.right[nodes]
            )
        return sigmoid(self.prior + self.value[nodes].sum(axis=1))


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    directions: Sequence[int],
    num_trees: int = 80,
    max_depth: int = 4,
    learning_rate: float = 0.15,
    seed: int = 0,
) -> Forest:
    """Fit boosted trees using Newton steps on the logistic loss.

    Each tree uses a random half of the features, so predictions draw on all features instead of
    relying on the one that happens to separate the training sample best.

    `directions` gives each feature's monotonic constraint: 1 for non-decreasing probability, -1 for
    non-increasing, and 0 for unconstrained. With no training rows, every probability is 0.5.
    """
    grower = _TreeGrower(features, np.asarray(directions), learning_rate)
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    margins = np.full(len(labels), prior)
    rng, roots = np.random.default_rng(seed), []
    for _ in range(num_trees):
        grower.unseen = rng.permutation(len(directions))[: len(directions) // 2]
        probs = sigmoid(margins)
        roots.append(
            grower.grow(probs - labels, probs * (1 - probs), margins, max_depth)
        )
    return Forest(
        *map(np.array, zip(*grower.nodes, strict=True)),
        np.array(roots),
        max_depth,
        prior
    )


class _TreeGrower:
    """Grows trees on binned features and stores each node as a tuple in `Forest` field order."""

    def __init__(
        self, features: np.ndarray, directions: np.ndarray, learning_rate: float
    ) -> None:
        self.thresholds = [_candidate_thresholds(column) for column in features.T]
        self.bins = np.stack(list(map(np.searchsorted, self.thresholds, features.T)))
        self.directions = directions
        self.learning_rate = learning_rate
        self.unseen = np.zeros(0, int)
        self.nodes: list[tuple] = []

    def grow(
        self,
        gradients: np.ndarray,
        hessians: np.ndarray,
        margins: np.ndarray,
        max_depth: int,
    ) -> int:
        """Grow a tree, add its predictions to `margins` in place, and return its root index."""

        def build_node(
            rows: np.ndarray, remaining_depth: int, low: float, high: float
        ) -> int:
            index = len(self.nodes)
            leaf_value, _ = _optimize_leaf_value(
                gradients[rows].sum(), hessians[rows].sum(), low, high
            )
            self.nodes.append((0, 0.0, index, index, self.learning_rate * leaf_value))
            split = remaining_depth and self._best_split(
                rows, gradients[rows], hessians[rows], low, high
            )
            if not split:
                margins[rows] += self.learning_rate * leaf_value
                return index
            feature, split_bin, midpoint = split
            # Bound the leaf values on both sides of a constrained split to preserve monotonicity.
            bounds = {
                0: [(low, high), (low, high)],
                1: [(low, midpoint), (midpoint, high)],
                -1: [(midpoint, high), (low, midpoint)],
            }[self.directions[feature]]
            left_mask = self.bins[feature, rows] <= split_bin
            left = build_node(rows[left_mask], remaining_depth - 1, *bounds[0])
            right = build_node(rows[~left_mask], remaining_depth - 1, *bounds[1])
            self.nodes[index] = (
                feature,
                self.thresholds[feature][split_bin],
                left,
                right,
                0.0,
            )
            return index

        return build_node(np.arange(len(margins)), max_depth, -np.inf, np.inf)

    def _best_split(
        self,
        rows: np.ndarray,
        gradients: np.ndarray,
        hessians: np.ndarray,
        low: float,
        high: float,
    ) -> tuple[int, int, float] | None:
        """Return the best valid split as (feature, bin, midpoint of the child values), or None."""
        binned = self.bins[:, rows]
        left_grad, left_hess = (
            np.cumsum(
                [np.bincount(bins, weights, _MAX_BINS) for bins in binned], axis=1
            )
            for weights in (gradients, hessians)
        )
        total_grad = left_grad[:, -1:]
        total_hess = left_hess[:, -1:]
        left, left_gain = _optimize_leaf_value(left_grad, left_hess, low, high)
        right, right_gain = _optimize_leaf_value(
            total_grad - left_grad, total_hess - left_hess, low, high
        )
        gains = (
            left_gain
            + right_gain
            - _optimize_leaf_value(total_grad, total_hess, low, high)[1]
        )
        gains[self.directions[:, None] * (right - left) < 0] = gains[self.unseen] = 0
        feature = int(gains.max(axis=1).argmax())
        # Thresholds with no rows between them tie; the middle one gives the widest margin.
        ties = np.flatnonzero(gains[feature] == gains[feature].max())
        split_bin = int(ties[len(ties) // 2])
        if gains[feature, split_bin] < _MIN_SPLIT_GAIN:
            return None
        return (
            feature,
            split_bin,
            (left[feature, split_bin] + right[feature, split_bin]) / 2,
        )


def _optimize_leaf_value(
    gradient: np.ndarray, hessian: np.ndarray, low: float, high: float
) -> tuple:
    """Return the optimal leaf value between `low` and `high`, and the resulting loss reduction."""
    regularized_hessian = hessian + _REGULARIZATION
    leaf_value = np.clip(-gradient / regularized_hessian, low, high)
    return leaf_value, -leaf_value * (gradient + 0.5 * regularized_hessian * leaf_value)


def _candidate_thresholds(values: np.ndarray) -> np.ndarray:
    """Return split thresholds between distinct values, at quantiles and in the widest gaps."""
    distinct = np.unique(values).astype(np.float64)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < _MAX_BINS:
        return midpoints
    quantile_indices = np.linspace(0, len(midpoints) - 1, _MAX_BINS // 2).astype(int)
    widest_gap_indices = np.argsort(np.diff(distinct), kind="stable")[
        1 - _MAX_BINS // 2 :
    ]
    return midpoints[np.union1d(quantile_indices, widest_gap_indices)]
