"""Columnar storage for binned rows, so that a tree reads only the features it splits on."""

from bisect import bisect_left
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np

from siftwork.functions.matrices import get_parent_indices
from siftwork.operators.boosting.bins import Bins
from siftwork.operators.boosting.trees import LEAF

MIN_DENSE_SHARE = 0.4
MIN_ROWS_PER_GROUP = 2
MAX_EXPANDED_CODES = 1 << 24


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


@dataclass(frozen=True, eq=False)
class Columns:
    """`count` rows stored as bin codes. A code is an offset from the feature's `first` bin, so 0 means missing.

    Features present in many rows are stored in `dense`, with one code per row. The rest use compressed sparse column
    (CSC) format: `row` and `cell` (bin index) entries sorted by feature, with offsets in `starts`. Rows without an
    entry take the feature's `zero` code.

    If rows have a `group`, the features flagged by `is_shared` are stored in `shared` instead, with one row per group.
    """

    count: int
    first: np.ndarray
    zero: np.ndarray
    starts: np.ndarray
    row: np.ndarray
    cell: np.ndarray
    dense: dict[int, np.ndarray] = field(default_factory=dict)
    group: np.ndarray | None = None
    is_shared: np.ndarray | None = None
    shared: "Columns | None" = None
    _expanded: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    @classmethod
    def of(cls, bin_ids: np.ndarray, row_sizes: np.ndarray, bins: Bins) -> "Columns":
        """Build from row-major `bin_ids`, with `row_sizes` entries per row. Entries for zero values may be omitted."""
        first = bins.starts[:-1]
        feature = _downcast(bins.feature)[bin_ids]
        zero = _downcast(np.arange(len(bins.edge)) - first[bins.feature])[
            bins.edge == 0
        ]
        order = np.argsort(feature, kind="stable")
        counts = np.bincount(feature, minlength=len(first))
        row = np.repeat(_downcast(np.arange(len(row_sizes))), row_sizes)[order]
        cell = _downcast(bin_ids)[order]
        sparse = cls(
            len(row_sizes), first, zero, np.append(0, counts.cumsum()), row, cell
        )

        is_sparse = counts < MIN_DENSE_SHARE * len(row_sizes)
        dense = {
            feature: sparse._expand(feature)
            for feature in np.flatnonzero(~is_sparse).tolist()
        }
        sparse_mask = np.repeat(is_sparse, counts)
        starts = np.append(0, (counts * is_sparse).cumsum())
        return replace(
            sparse,
            starts=starts,
            row=row[sparse_mask],
            cell=cell[sparse_mask],
            dense=dense,
        )

    @classmethod
    def from_plain(cls, fields: dict) -> "Columns":
        return cls(**fields | {"shared": fields["shared"] and cls(**fields["shared"])})

    def plain(self) -> dict:
        """Convert to dictionaries of arrays for serialization, so executors do not need to import this class."""
        return vars(self) | {"shared": self.shared and vars(self.shared)}

    def grouped(self, keys: np.ndarray) -> "Columns":
        """Store features that are constant within every run of equal `keys` once per run, unless runs are too short."""
        is_run_start = np.append(True, keys[1:] != keys[:-1])
        if MIN_ROWS_PER_GROUP * is_run_start.sum() > self.count:
            return self
        group = _downcast(is_run_start.cumsum() - 1)
        is_shared = self._constant_in_runs(is_run_start)
        shared_mask = np.repeat(is_shared, np.diff(self.starts))
        deduplicated = self._entries(
            np.flatnonzero(shared_mask & is_run_start[self.row])
        )
        group_dense = {
            feature: codes[is_run_start]
            for feature, codes in self.dense.items()
            if is_shared[feature]
        }
        row_dense = {
            feature: codes
            for feature, codes in self.dense.items()
            if not is_shared[feature]
        }
        shared = replace(
            deduplicated,
            count=int(is_run_start.sum()),
            row=group[deduplicated.row],
            dense=group_dense,
        )
        unshared = self._entries(np.flatnonzero(~shared_mask))
        return replace(
            unshared, dense=row_dense, group=group, is_shared=is_shared, shared=shared
        )

    def _constant_in_runs(self, is_run_start: np.ndarray) -> np.ndarray:
        """Return a mask of the features that are constant within every run of rows delimited by `is_run_start`."""
        row = self.row.astype(np.intp)
        is_constant = np.ones(len(self.first), bool)
        equals_prev = np.zeros(len(row) + 1, bool)
        equals_prev[1:-1] = (np.diff(row) == 1) & (self.cell[1:] == self.cell[:-1])
        is_consistent = (is_run_start[row] | equals_prev[:-1]) & (
            np.append(is_run_start, True)[row + 1] | equals_prev[1:]
        )
        is_constant[get_parent_indices(np.diff(self.starts))[~is_consistent]] = False
        for feature, codes in self.dense.items():
            is_constant[feature] = (is_run_start[1:] | (codes[1:] == codes[:-1])).all()
        return is_constant

    def where(self, kept: np.ndarray) -> "Columns":
        """Filter rows by the boolean mask `kept`."""
        rows = np.flatnonzero(kept)
        new_index = np.empty(self.count, self.row.dtype)
        new_index[rows] = np.arange(len(rows))
        filtered = self._entries(np.flatnonzero(kept.take(self.row)))
        dense = {feature: codes.take(rows) for feature, codes in self.dense.items()}
        group = self.shared and self.group.take(rows)
        return replace(
            filtered,
            count=len(rows),
            row=new_index.take(filtered.row),
            dense=dense,
            group=group,
        )

    def _entries(self, kept: np.ndarray) -> "Columns":
        starts = np.searchsorted(kept, self.starts)
        return replace(
            self,
            starts=starts,
            row=self.row.take(kept),
            cell=self.cell.take(kept),
            _expanded={},
        )

    def _expand(self, feature: int) -> np.ndarray:
        if self.shared and self.is_shared[feature]:
            return self.shared.ranks(feature, 0).take(self.group)
        codes = np.full(self.count, self.zero[feature])
        entries = slice(self.starts[feature], self.starts[feature + 1])
        codes[self.row[entries]] = self.cell[entries] - self.first[feature]
        return codes

    def ranks(self, feature: int, missing_last: int) -> np.ndarray:
        """Return each row's bin code. With `missing_last`, subtract 1 so missing values wrap around to the maximum."""
        ranks = self._expanded.get((feature, missing_last))
        if ranks is None:
            if len(self._expanded) * self.count > MAX_EXPANDED_CODES:
                self._expanded.clear()
            if missing_last:
                ranks = self.ranks(feature, 0) - 1
            else:
                ranks = (
                    self.dense[feature]
                    if feature in self.dense
                    else self._expand(feature)
                )
            self._expanded[feature, missing_last] = ranks
        return ranks


class Route(NamedTuple):
    """A tree compiled for columnar evaluation: its `splits`, and its left-to-right `leaves` (indices) and `values`.

    Splits are in post-order. Each holds its feature, whether missing values go right, the lowest rank that goes right,
    and the leaf counts of its left and right subtrees.
    """

    splits: np.ndarray
    leaves: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, tree: np.ndarray, bins: Bins) -> "Route":
        index_by_node = {
            node: index for index, node in enumerate(tree["node"].tolist())
        }
        conditions = tree[["feature", "threshold", "missing_left"]].tolist()
        starts = bins.starts
        splits = []
        leaves = []

        def visit(node: int) -> int:
            feature, threshold, missing_left = conditions[index_by_node[node]]
            if feature == LEAF:
                leaves.append(index_by_node[node])
                return 1
            leaf_counts = (visit(2 * node), visit(2 * node + 1))
            missing_last = not missing_left
            code = (
                bisect_left(
                    bins.edge, threshold, starts[feature] + 1, starts[feature + 1]
                )
                - starts[feature]
            )
            splits.append((feature, missing_last, code - missing_last, *leaf_counts))
            return sum(leaf_counts)

        visit(1)
        return cls(
            _downcast(np.array(splits, int)),
            _downcast(np.array(leaves)),
            tree["leaf_value"][leaves],
        )

    def paths(self) -> dict[int, frozenset]:
        """Map each leaf to the split decisions on its path. Equal decision sets select the same rows in any tree."""
        stack = []
        for *condition, n_left, n_right in self.splits.tolist():
            right, left = (
                stack.pop() if size > 1 else [frozenset()] for size in (n_right, n_left)
            )
            stack.append(
                [
                    path | {(*condition, side)}
                    for side, paths in enumerate((left, right))
                    for path in paths
                ]
            )
        return dict(zip(self.leaves.tolist(), stack.pop() if stack else [frozenset()]))

    def follow(self, columns: Columns) -> np.ndarray:
        """Return each row's index into `leaves`. Vectorized byte comparisons are much faster than per-row traversal."""
        stack = []
        for feature, missing_last, rank, n_left, n_right in self.splits.tolist():
            leaf = (columns.ranks(feature, missing_last) >= rank).view(np.uint8)
            if n_left + n_right > 2:
                right_offset = np.min_scalar_type(n_left + n_right).type(n_left)
                leaf = leaf * (
                    stack.pop() + right_offset if n_right > 1 else right_offset
                )
            stack.append(
                np.maximum(leaf, stack.pop(), out=leaf) if n_left > 1 else leaf
            )
        return stack.pop() if stack else np.zeros(columns.count, np.uint8)

    def outputs(self, columns: Columns) -> np.ndarray:
        return self.values.take(self.follow(columns))
