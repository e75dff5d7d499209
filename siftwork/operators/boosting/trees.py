"""Histogram-based split finding and level-wise growth of regularised trees.

A tree is a `NODE_DTYPE` array sorted by node ID: the root is 1, and node k has children 2k and 2k + 1. A node's `sums`
are its row count, gradient sum and Hessian sum, the last known as cover.
"""

import heapq
import math
from dataclasses import dataclass

import numpy as np

from siftwork.operators.boosting.bins import Bins

NODE_DTYPE = np.dtype(
    [
        ("node", np.int64),
        ("sums", float, 3),
        ("feature", np.int32),
        ("threshold", float),
        ("missing_left", bool),
        ("gain", float),
        ("leaf_value", float),
    ]
)
SPLIT_FIELDS = ("feature", "threshold", "missing_left", "gain")
SPLIT_CANDIDATE_DTYPE = np.dtype(
    [*((name, NODE_DTYPE[name]) for name in SPLIT_FIELDS), ("left", float, 3)]
)
ROWS, GRADIENT, COVER = range(3)
LEAF = -1
MAX_DEPTH = 62
MAX_UNSEEN_RATE, MAX_SHARED_RATE = 0.6, 0.05


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for gradient-boosted trees.

    A leaf's value is `-rate * gradient / (cover + penalty)`, where `penalty` is the L2 term and the gradient is first
    soft-thresholded by the L1 term `lasso`. A split must gain more than `min_gain` and leave at least `min_leaf_rows`
    and `min_cover` in both children. If `max_leaves` is set, splits are kept in best-first order.

    Each pass over the data adds one level to every growing tree. With `overlap`, rounds are pipelined: a round starts
    before the previous one ends, so it costs about one pass instead of `depth`. Its upper splits then use stale
    gradients that omit the latest rounds, whose learning rates sum to at most `MAX_UNSEEN_RATE`, but its leaf values
    account for all of them. Rounds finish together, on the same gradients, only if their learning rates sum to at
    most `MAX_SHARED_RATE`.
    """

    depth: int
    rate: float
    rounds: int
    row_share: float = 1.0
    feature_share: float = 1.0
    min_leaf_rows: int = 20
    min_cover: float = 1e-3
    min_gain: float = 0.0
    penalty: float = 1.0
    lasso: float = 0.0
    max_leaves: int | None = None
    overlap: bool = True
    seed: int = 7

    def __post_init__(self):
        if not (
            1 <= self.depth <= MAX_DEPTH
            and self.rate > 0
            and self.min_leaf_rows >= 1
            and self.min_cover > 0
        ):
            raise ValueError(
                f"depth must be from 1 to {MAX_DEPTH}, and rate, min_leaf_rows and min_cover positive"
            )

    def first_pass(self, round_index: int) -> int:
        """Return the index of the pass that starts a round. Both are zero-based, and a round spans `depth` passes."""
        if not self.overlap:
            return round_index * self.depth
        stride = min(self.depth, math.ceil(self.depth * self.rate / MAX_UNSEEN_RATE))
        return round_index // max(1, int(MAX_SHARED_RATE / self.rate)) * stride

    def shrunk(self, gradient: np.ndarray) -> np.ndarray:
        return (
            gradient - np.clip(gradient, -self.lasso, self.lasso)
            if self.lasso
            else gradient
        )

    def worth(self, sums: np.ndarray) -> np.ndarray:
        """Return twice the loss reduction at the optimal leaf value, or -inf where the leaf constraints are not met."""
        is_valid = (sums[ROWS] >= self.min_leaf_rows) & (sums[COVER] >= self.min_cover)
        scores = np.full(is_valid.shape, -np.inf)
        return np.divide(
            self.shrunk(sums[GRADIENT]) ** 2,
            sums[COVER] + self.penalty,
            out=scores,
            where=is_valid,
        )


def _make_leaves(node_ids: np.ndarray, sums: np.ndarray) -> np.ndarray:
    nodes = np.zeros(len(node_ids), NODE_DTYPE)
    nodes["node"], nodes["sums"], nodes["feature"] = node_ids, sums.T, LEAF
    return nodes


def _cumulative_left_sums(
    bins: Bins, histograms: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Return, per node and cell, the sums below the cell's edge: first excluding missing values, then including them."""
    is_feature_start = np.isnan(bins.edge)
    feature_starts = np.flatnonzero(is_feature_start)
    histograms[:, :, bins.edge == 0] = 0
    histograms[:, :, bins.edge == 0] = totals - np.add.reduceat(
        histograms, feature_starts, axis=2
    )
    increments = np.concatenate([np.zeros_like(totals), histograms[:, :, :-1]], axis=2)
    increments[:, :, feature_starts[1:]] -= totals
    prefix_sums = increments.cumsum(axis=2)
    return np.concatenate(
        [
            prefix_sums
            - histograms[:, :, feature_starts[is_feature_start.cumsum() - 1]],
            prefix_sums,
        ],
        axis=2,
    )


def find_best_splits(
    settings: Boosting, bins: Bins, node_sums: np.ndarray, histograms: np.ndarray
) -> np.ndarray:
    """Return the best split for each node as a `SPLIT_CANDIDATE_DTYPE` array.

    Each feature's zero cell is derived by subtracting its other cells from `node_sums`.
    """
    score_fn = settings.worth
    edges = bins.edge
    totals = node_sums[:, :, None]
    left_sums = _cumulative_left_sums(bins, histograms, totals)
    scores = np.where(
        np.tile(np.isfinite(edges), 2),
        score_fn(left_sums) + score_fn(totals - left_sums),
        -np.inf,
    )
    best_idx = scores.argmax(axis=1)
    node_idx = np.arange(len(scores))
    gain = scores[node_idx, best_idx] - np.maximum(score_fn(node_sums), 0)
    cell = best_idx % len(edges)
    left = left_sums[:, node_idx, best_idx]
    right = node_sums - left_sums[:, node_idx, best_idx]
    # If the node saw no missing values in training, send them to the child with the larger cover.
    none_missing = (
        left_sums[ROWS, node_idx, cell] == left_sums[ROWS, node_idx, cell + len(edges)]
    )
    missing_left = np.where(
        none_missing, left[COVER] >= right[COVER], best_idx >= len(edges)
    )

    candidates = np.zeros(len(best_idx), SPLIT_CANDIDATE_DTYPE)
    for name, values in zip(
        SPLIT_CANDIDATE_DTYPE.names,
        (bins.feature[cell], edges[cell], missing_left, gain, left.T),
    ):
        candidates[name] = values
    return candidates


class GrowingTree:
    """A tree under construction. `usable` masks the cells it may split on, and `open` indexes its splittable nodes."""

    def __init__(self, settings: Boosting, usable: np.ndarray):
        self.settings, self.usable = settings, usable
        self.nodes = _make_leaves(np.ones(1), np.zeros((3, 1)))
        self.open = np.flatnonzero([usable.any()])
        self._level, self._children = 0, []

    def weigh_leaves(self, node_sums: np.ndarray) -> None:
        """Update the leaves' sums from `node_sums`, which has an entry for every node."""
        is_leaf = self.nodes["feature"] == LEAF
        self.nodes["sums"][is_leaf] = node_sums.T[is_leaf]

    def split(self, node_indices: np.ndarray, candidates: np.ndarray) -> None:
        """Apply the candidates from `find_best_splits` whose gain exceeds `min_gain`."""
        is_accepted = candidates["gain"] > self.settings.min_gain
        for name in SPLIT_FIELDS:
            self.nodes[name][node_indices[is_accepted]] = candidates[name][is_accepted]
        parents = self.nodes[node_indices[is_accepted]]
        left_sums = candidates["left"][is_accepted]
        for side, sums in enumerate((left_sums, parents["sums"] - left_sums)):
            self._children.append(_make_leaves(2 * parents["node"] + side, sums.T))

    def _keep_best_splits(self) -> None:
        """Prune the tree to `max_leaves` by selecting splits best-first, starting from the root."""
        splits = self.nodes[self.nodes["feature"] != LEAF]
        gains = dict(zip(splits["node"].tolist(), splits["gain"].tolist()))
        heap, selected_ids = [(-gains[1], 1)], []
        while len(selected_ids) < self.settings.max_leaves - 1:
            selected_ids.append(heapq.heappop(heap)[1])
            for child in gains.keys() & {
                2 * selected_ids[-1],
                2 * selected_ids[-1] + 1,
            }:
                heapq.heappush(heap, (-gains[child], child))
        self.nodes = self.nodes[np.isin(self.nodes["node"] // 2, [0, *selected_ids])]
        self.nodes["feature"][~np.isin(self.nodes["node"], selected_ids)] = LEAF

    def descend(self) -> None:
        """Advance to the next level. Call this after every open node has been evaluated for a split."""
        settings, self._level = self.settings, self._level + 1
        nodes, self._children = (
            np.concatenate([self.nodes, *self._children], dtype=NODE_DTYPE),
            [],
        )
        self.nodes = nodes[np.argsort(nodes["node"])]
        if settings.max_leaves and len(self.nodes) >= 2 * settings.max_leaves:
            self._keep_best_splits()
        row_counts, _, cover = self.nodes["sums"].T
        is_frontier = (self.nodes["node"] >> self._level == 1) & (
            self._level < settings.depth
        )
        self.open = np.flatnonzero(
            is_frontier
            & (row_counts >= 2 * settings.min_leaf_rows)
            & (cover >= 2 * settings.min_cover)
        )

    def tree(self) -> np.ndarray:
        settings, (_, gradient, cover) = self.settings, self.nodes["sums"].T
        step = -settings.rate * settings.shrunk(gradient)
        np.divide(
            step,
            cover + settings.penalty,
            out=self.nodes["leaf_value"],
            where=cover + settings.penalty > 0,
        )
        return self.nodes
