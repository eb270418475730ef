"""Gradient-boosted trees for binary classification with monotonic constraints, stored as flat node arrays."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from loadloom.llm.examples import sigmoid


@dataclass(frozen=True)
class Forest:
    """A tree ensemble whose nodes are stored in parallel arrays.

    A row goes from a node to ``child`` if its ``feature`` is at most ``threshold``, else to ``child + 1``. A leaf is
    its own child and has an infinite threshold, so all rows traverse all trees in ``depth`` vectorised steps.
    """

    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    base_logit: float

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of a ``rows x features`` matrix."""
        nodes = np.broadcast_to(self.roots, (len(features), len(self.roots)))
        for _ in range(self.depth):
            nodes = self.child[nodes] + (
                np.take_along_axis(features, self.feature[nodes], 1)
                > self.threshold[nodes]
            )
        return sigmoid(self.base_logit + self.value[nodes].sum(axis=1))


class _Node(NamedTuple):
    feature: int
    threshold: float
    child: int
    value: float


class _PendingNode(NamedTuple):
    """A node awaiting expansion: its row indices, depth and value bounds from its ancestors' monotonic constraints."""

    rows: np.ndarray
    depth: int
    low: float
    high: float


@dataclass(frozen=True)
class GradientBoostingTrainer:
    """Histogram-based Newton boosting with logistic loss (Chen and Guestrin, 2016)."""

    trees: int = 40
    depth: int = 4
    learning_rate: float = 0.3
    l2: float = 1.0
    min_leaf_rows: int = 3
    min_gain: float = 1e-3
    bins: int = 128

    def fit(
        self, features: np.ndarray, labels: np.ndarray, constraints: Sequence[int]
    ) -> Forest:
        """Fit a forest with per-feature monotonic ``constraints``: 1 non-decreasing, -1 non-increasing, 0 none.

        With no training rows, it predicts 0.5. Ties between splits go to the first feature, then the lowest threshold.
        """
        bin_edges = [self._cuts(column) for column in features.T]
        binned = np.array(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges, features.T, strict=True)
            ]
        )
        base_logit = float(
            np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        )
        logits = np.full(len(labels), base_logit)
        nodes = []
        roots = []
        for _ in range(self.trees):
            roots.append(len(nodes))
            probabilities = sigmoid(logits)
            grad_stats = np.stack(
                (
                    probabilities - labels,
                    probabilities * (1 - probabilities),
                    np.ones(len(labels)),
                )
            )
            logits += self._grow(
                nodes, binned, bin_edges, grad_stats, np.asarray(constraints)
            )
        return Forest(
            *map(np.array, zip(*nodes, strict=True)),
            np.array(roots),
            self.depth,
            base_logit
        )

    def _cuts(self, column: np.ndarray) -> np.ndarray:
        """Return fewer than ``bins`` bin edges, midway between values: half at quantiles, half in the widest gaps."""
        values = np.unique(column)
        if len(values) < 2:
            return np.empty(0)
        quantile_indices = np.linspace(0, len(values) - 2, self.bins // 2).astype(int)
        gap_indices = np.argsort(-np.diff(values), kind="stable")[: self.bins // 2 - 1]
        lower_indices = np.union1d(quantile_indices, gap_indices)
        return (values[lower_indices] + values[lower_indices + 1]) / 2

    def _grow(
        self,
        nodes: list[_Node],
        binned: np.ndarray,
        bin_edges: list[np.ndarray],
        grad_stats: np.ndarray,
        constraints: np.ndarray,
    ) -> np.ndarray:
        """Append one tree to ``nodes`` in breadth-first order and return each row's leaf value."""
        root = len(nodes)
        values = np.zeros(binned.shape[1])
        queue = [_PendingNode(np.arange(len(values)), 0, -np.inf, np.inf)]
        for node in queue:
            node_stats = grad_stats[:, node.rows]
            split = (
                self._best_split(binned[:, node.rows], node_stats, node, constraints)
                if node.depth < self.depth
                else None
            )
            if split is None:
                values[node.rows] = value = (
                    self.learning_rate * self._leaf(node_stats.sum(axis=1), node)[0]
                )
                nodes.append(_Node(0, np.inf, len(nodes), value))
                continue
            feature, split_bin, midpoint = split
            nodes.append(
                _Node(feature, bin_edges[feature][split_bin], root + len(queue), 0.0)
            )
            lower = (node.low, midpoint)
            upper = (midpoint, node.high)
            bounds = (node.low, node.high)
            left, right = {1: (lower, upper), -1: (upper, lower), 0: (bounds, bounds)}[
                constraints[feature]
            ]
            left_mask = binned[feature, node.rows] <= split_bin
            queue += [
                _PendingNode(node.rows[left_mask], node.depth + 1, *left),
                _PendingNode(node.rows[~left_mask], node.depth + 1, *right),
            ]
        return values

    def _best_split(
        self,
        binned: np.ndarray,
        grad_stats: np.ndarray,
        node: _PendingNode,
        constraints: np.ndarray,
    ) -> tuple[int, int, float] | None:
        """Return ``(feature, last left bin, midpoint of child values)``, or None if no gain exceeds ``min_gain``."""
        histograms = np.array(
            [
                [np.bincount(bins, weights, self.bins) for bins in binned]
                for weights in grad_stats
            ]
        )
        left = histograms.cumsum(axis=2)
        right = left[:, :, -1:] - left
        (left_value, left_loss), (right_value, right_loss) = self._leaf(
            left, node
        ), self._leaf(right, node)
        gain = self._leaf(grad_stats.sum(axis=1), node)[1] - left_loss - right_loss
        has_min_rows = np.minimum(left[2], right[2]) >= self.min_leaf_rows
        gain[
            ~has_min_rows | (constraints[:, None] * (right_value - left_value) < 0)
        ] = -np.inf
        best = np.unravel_index(gain.argmax(), gain.shape)
        return (
            (*best, (left_value[best] + right_value[best]) / 2)
            if gain[best] > self.min_gain
            else None
        )

    def _leaf(
        self, sums: np.ndarray, node: _PendingNode
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal bounded leaf value and its second-order loss, given gradient and Hessian sums."""
        gradient, hessian = sums[0], sums[1] + self.l2
        value = np.clip(-gradient / hessian, node.low, node.high)
        return value, gradient * value + hessian * value**2 / 2
