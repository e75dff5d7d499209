"""Executor-side logic for one pass: update row margins and aggregate gradients by tree node and histogram cell."""

import pickle
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from siftwork.functions.matrices import get_element_positions
from siftwork.operators.boosting.bins import Bins, SparseRows
from siftwork.operators.boosting.columns import Columns, Route
from siftwork.operators.boosting.losses import Loss, Squared
from siftwork.operators.boosting.trees import (
    SPLIT_CANDIDATE_DTYPE,
    Boosting,
    find_best_splits,
)

CELL_DTYPE = np.dtype("<u4")
BLOCK_ROWS, BLOCK_BYTES = 40_000, 16 << 20
MAX_GATHER_FRACTION = 0.7
MIN_POOLED_ROUNDS, MIN_POOLED_ROW_SHARE = 8, 0.75


def pack_cells(rows: SparseRows, bins: Bins) -> pa.Array:
    """Encode each row's cell indices as one binary value, omitting the cells that represent zero."""
    cells = bins.cells_of(rows)
    is_nonzero = bins.edge[cells] != 0
    offsets = CELL_DTYPE.itemsize * np.searchsorted(
        rows.row[is_nonzero], np.arange(rows.count + 1)
    ).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(cells[is_nonzero].astype(CELL_DTYPE)),
    ]
    return pa.Array.from_buffers(pa.binary(), rows.count, buffers)


def on_grid(values: np.ndarray | float, step: float) -> np.ndarray:
    """Quantize to multiples of `step`, a power of two, so sums are exact and independent of summation order."""
    return np.rint(values / step) * step


class Block(NamedTuple):
    """A batch of rows serialized as one binary value, so that passes do not have to rebuild its layout."""

    columns: Columns
    draws: np.ndarray
    labels: np.ndarray
    folds: np.ndarray


def pack_blocks(
    batches: Iterable[pa.RecordBatch], bins: Bins
) -> Iterator[pa.RecordBatch]:
    """Combine rows encoded by `pack_cells` into blocks, flushing at `BLOCK_ROWS` or `BLOCK_BYTES`.

    If the input is sorted by a `group` column, features that are constant within every group are stored once per group.
    """

    def serialize_block(block_batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(block_batches)
        cells = np.frombuffer(b"".join(table["cells"].to_numpy()), CELL_DTYPE)
        columns = Columns.of(
            cells,
            pc.binary_length(table["cells"]).to_numpy() // CELL_DTYPE.itemsize,
            bins,
        )
        if "group" in table.column_names:
            columns = columns.grouped(table["group"].to_numpy())
        block = columns.plain(), *(
            table[name].to_numpy() for name in ("draw", "label", "fold")
        )
        return pa.record_batch(
            {"block": [pickle.dumps(block, pickle.HIGHEST_PROTOCOL)]}
        )

    buffered = []
    for batch in filter(len, batches):
        buffered.append(batch)
        if (
            sum(map(len, buffered)) >= BLOCK_ROWS
            or sum(part.nbytes for part in buffered) >= BLOCK_BYTES
        ):
            yield serialize_block(buffered)
            buffered = []
    if buffered:
        yield serialize_block(buffered)


def blocks(batch: pa.RecordBatch) -> Iterator[tuple[Block, np.ndarray]]:
    """Deserialize each block and its (output, row) margins. A single margin column is broadcast to all rows."""
    for serialized in zip(batch["block"], batch["margins"]):
        (columns, *row_metadata), margins = (
            pickle.loads(value.as_buffer()) for value in serialized
        )
        block = Block(Columns.from_plain(columns), *row_metadata)
        yield block, np.broadcast_to(
            margins, (len(margins), block.columns.count)
        ).astype(float, order="C")


class HistogramRequest(NamedTuple):
    """A request for one tree's leaf sums and the best splits of its `nodes` among the `usable` cells.

    A row is sampled if its hash times the odd `multiplier`, modulo 2**64, is at most `limit`.
    """

    settings: Boosting
    output: int
    route: Route
    nodes: np.ndarray
    usable: np.ndarray
    multiplier: int
    limit: int

    def samples(self, block: Block) -> np.ndarray:
        return block.draws.view(np.uint64) * np.uint64(self.multiplier) <= self.limit

    def settle(
        self, bins: Bins, node_sums: np.ndarray, histograms: np.ndarray
    ) -> list[np.ndarray]:
        """Reduce the merged aggregates to node sums and best splits, which are far smaller than the histograms."""
        if not len(self.nodes):
            return [node_sums, np.zeros(0, SPLIT_CANDIDATE_DTYPE)]
        usable_bins = Bins(bins.feature[self.usable], bins.edge[self.usable])
        return [
            node_sums,
            find_best_splits(
                self.settings, usable_bins, node_sums[:, self.nodes], histograms
            ),
        ]


class _Sums:
    """Row count, gradient sum and cover (Hessian sum) per group.

    The gradient and Hessian are packed into one complex number, which halves the work. With `unit_cover`, every
    row's Hessian is 1, so the cover doubles as the row count.
    """

    def __init__(self, size: int, unit_cover: bool):
        self.derivatives = np.zeros(size, complex)
        self._unit_cover = unit_cover
        self.rows = self.derivatives.imag if unit_cover else np.zeros(size, np.int64)

    def add(
        self,
        group_ids: np.ndarray,
        derivatives: np.ndarray,
        first: int = 0,
        rows: np.ndarray | int = 1,
    ) -> None:
        np.add.at(self.derivatives[first:], group_ids, derivatives)
        if not self._unit_cover:
            np.add.at(self.rows[first:], group_ids, rows)

    def stacked(self) -> np.ndarray:
        return np.stack([self.rows, self.derivatives.real, self.derivatives.imag])


class HistogramAccumulator:
    """Accumulates the leaf sums and histograms for one request across a task's blocks."""

    def __init__(self, request: HistogramRequest, bins: Bins, loss: Loss):
        self.probe = request
        self._width = int(request.usable.sum())
        feature_starts = bins.starts[:-1]
        self._place_of = request.usable.cumsum() - 1
        self._drawn, self._first = (
            request.usable[feature_starts],
            self._place_of[feature_starts],
        )
        # Leaf indices start at 1; 0 is for excluded rows. Those and the rows of unrequested nodes map to slot 0.
        self._size = 2 * len(request.route.leaves) - 1
        slots = np.zeros(self._size, np.intp)
        slots[request.nodes] = 1 + np.arange(len(request.nodes))
        self._slots = np.append(0, slots[request.route.leaves])
        self._offsets = self._slots * self._width
        self._zeros = partial(_Sums, unit_cover=isinstance(loss, Squared))
        self._by_leaf, self._by_cell = self._zeros(len(self._slots)), self._zeros(
            (len(request.nodes) + 1) * self._width
        )

    def add(
        self, columns: Columns, row_mask: np.ndarray, derivatives: np.ndarray
    ) -> None:
        request = self.probe
        leaf_ids = (
            (request.route.follow(columns) + 1) * row_mask.view(np.uint8)
        ).astype(np.intp)
        self._by_leaf.add(leaf_ids, derivatives)
        if len(request.nodes):
            offsets = self._offsets.take(leaf_ids)
            self._add_sparse(columns, offsets, derivatives)
            self._add_dense(columns, offsets, derivatives)
            if columns.shared:
                self._add_shared(columns, self._slots.take(leaf_ids), derivatives)

    def _add_sparse(
        self, columns: Columns, offsets: np.ndarray, derivatives: np.ndarray
    ) -> None:
        is_sampled = np.repeat(self._drawn, np.diff(columns.starts))
        row_ids = columns.row[is_sampled].astype(np.intp)
        self._by_cell.add(
            offsets.take(row_ids) + self._place_of.take(columns.cell[is_sampled]),
            derivatives.take(row_ids),
        )

    def _add_dense(
        self, columns: Columns, offsets: np.ndarray, derivatives: np.ndarray
    ) -> None:
        # When few rows map to slot 0, accumulating and discarding them is cheaper than filtering them out.
        selected = (
            np.flatnonzero(offsets)
            if np.count_nonzero(offsets) < MAX_GATHER_FRACTION * len(offsets)
            else slice(None)
        )
        offsets = offsets[selected]
        derivatives = derivatives[selected]
        group_ids = np.empty_like(offsets)
        for feature, codes in columns.dense.items():
            if self._drawn[feature]:
                self._by_cell.add(
                    np.add(offsets, codes[selected], out=group_ids),
                    derivatives,
                    self._first[feature],
                )

    def _add_shared(
        self, columns: Columns, slots: np.ndarray, derivatives: np.ndarray
    ) -> None:
        """Pre-aggregate rows by (group, node) pair, then add each pair to the shared features' histograms once."""
        shared = columns.shared
        n_slots = len(self.probe.nodes) + 1
        keys = columns.group.astype(np.intp) * n_slots + slots
        is_used = np.zeros(shared.count * n_slots, bool)
        is_used[keys] = True
        used_keys = np.flatnonzero(is_used)
        key_to_pair = np.empty(len(is_used), np.intp)
        key_to_pair[used_keys] = np.arange(len(used_keys))
        pair_sums = self._zeros(len(used_keys))
        group_ids = used_keys // n_slots
        offsets = used_keys % n_slots * self._width
        pair_sums.add(key_to_pair.take(keys), derivatives)
        for feature, codes in shared.dense.items():
            if self._drawn[feature]:
                self._by_cell.add(
                    offsets + codes.take(group_ids),
                    pair_sums.derivatives,
                    self._first[feature],
                    pair_sums.rows,
                )

        is_sampled = np.repeat(self._drawn, np.diff(shared.starts))
        pair_counts = np.bincount(group_ids, minlength=shared.count)
        repeats, starts = (
            values.take(shared.row[is_sampled])
            for values in (pair_counts, pair_counts.cumsum() - pair_counts)
        )
        pair_ids = np.repeat(starts, repeats) + get_element_positions(repeats)
        cells = offsets.take(pair_ids) + np.repeat(
            self._place_of.take(shared.cell[is_sampled]), repeats
        )
        self._by_cell.add(
            cells,
            pair_sums.derivatives.take(pair_ids),
            rows=pair_sums.rows.take(pair_ids),
        )

    def sums(self) -> list[np.ndarray]:
        """Return row count, gradient and cover per node (zero for non-leaves) and per requested node and usable cell."""
        node_sums = np.zeros((3, self._size))
        node_sums[:, self.probe.route.leaves] = self._by_leaf.stacked()[:, 1:]
        return [
            node_sums,
            self._by_cell.stacked().reshape(3, len(self.probe.nodes) + 1, self._width)[
                :, 1:
            ],
        ]


class HistogramAggregator:
    """Aggregates each of a model's histogram requests independently, over the rows that the request samples."""

    def __init__(self, probes: Sequence[HistogramRequest], bins: Bins, loss: Loss):
        self._own = [HistogramAccumulator(request, bins, loss) for request in probes]

    def add(
        self, block: Block, train_mask: np.ndarray, derivatives: np.ndarray
    ) -> None:
        for acc in self._own:
            row_mask = (
                train_mask & acc.probe.samples(block)
                if acc.probe.limit < 2**64 - 1
                else train_mask
            )
            acc.add(block.columns, row_mask, derivatives[acc.probe.output])

    def sums(self) -> Iterator[list[np.ndarray]]:
        return map(HistogramAccumulator.sums, self._own)


class SharedHistogramAggregator:
    """A `HistogramAggregator` equivalent for many trees that sample most rows and therefore tend to share nodes.

    Each distinct node is aggregated once over all training rows, and each request subtracts its few out-of-bag rows.
    The sums are exact, so the subtraction is too.
    """

    def __init__(self, probes: Sequence[HistogramRequest], bins: Bins, loss: Loss):
        self._left_out, self._whole, required_cells, seen_keys = [], [], {}, set()
        for request in probes:
            keys = {
                leaf: (request.output, path)
                for leaf, path in request.route.paths().items()
            }
            required_cells |= {
                keys[node]: request.usable | required_cells.get(keys[node], False)
                for node in request.nodes
            }
            self._left_out.append((HistogramAccumulator(request, bins, loss), keys))
        for request, (_, keys) in zip(probes, self._left_out):
            nodes = np.array(
                [node for node in request.nodes if keys[node] in required_cells],
                np.intp,
            )
            if len(nodes) or not seen_keys.issuperset(keys.values()):
                usable = np.any(
                    [
                        request.usable,
                        *(required_cells.pop(keys[node]) for node in nodes),
                    ],
                    axis=0,
                )
                self._whole.append(
                    (
                        HistogramAccumulator(
                            request._replace(nodes=nodes, usable=usable), bins, loss
                        ),
                        keys,
                    )
                )
                seen_keys.update(keys.values())

    def add(
        self, block: Block, train_mask: np.ndarray, derivatives: np.ndarray
    ) -> None:
        for acc, _ in self._whole:
            acc.add(block.columns, train_mask, derivatives[acc.probe.output])
        for acc, _ in self._left_out:
            oob_mask = train_mask & ~acc.probe.samples(block)
            oob_derivatives = derivatives[acc.probe.output].compress(oob_mask)
            acc.add(
                block.columns.where(oob_mask),
                np.ones(len(oob_derivatives), bool),
                oob_derivatives,
            )

    def sums(self) -> Iterator[list[np.ndarray]]:
        leaf_totals, full_histograms = {}, {}
        for acc, keys in self._whole:
            request, (node_sums, histograms) = acc.probe, acc.sums()
            leaf_totals |= {key: node_sums[:, leaf] for leaf, key in keys.items()}
            full_histograms |= {
                keys[node]: (request.usable, histograms[:, slot])
                for slot, node in enumerate(request.nodes)
            }
        for acc, keys in self._left_out:
            request, (node_sums, histograms) = acc.probe, acc.sums()
            for leaf, key in keys.items():
                node_sums[:, leaf] = leaf_totals[key] - node_sums[:, leaf]
            for slot, node in enumerate(request.nodes):
                cell_mask, full_histogram = full_histograms[keys[node]]
                histograms[:, slot] = (
                    full_histogram[:, request.usable[cell_mask]] - histograms[:, slot]
                )
            yield [node_sums, histograms]


class PassRequest(NamedTuple):
    """The work that one model needs from a pass over the data.

    `pending` holds the trees not yet applied to the stored margins. Losses are computed once `measure_from` of the
    pending rounds have been applied, and after each later round. `steps` are the quantization steps for gradients,
    covers and losses.
    """

    loss: Loss
    margins: slice
    held_out: int | None
    pending: list[Route]
    measure_from: int
    steps: tuple[float, float, float]
    probes: list[HistogramRequest]

    def _is_held_out(self, block: Block) -> np.ndarray:
        return (
            np.zeros(len(block.folds), bool)
            if self.held_out is None
            else block.folds == self.held_out
        )

    def catch_up(self, block: Block, all_margins: np.ndarray) -> np.ndarray:
        """Apply pending rounds to the margins in place, and return the train and held-out loss sums per round."""
        margins = all_margins[self.margins]
        n_outputs = self.loss.outputs
        losses = []
        for n_applied in range(len(self.pending) // n_outputs + 1):
            if n_applied:
                for margin, route in zip(
                    margins,
                    self.pending[(n_applied - 1) * n_outputs : n_applied * n_outputs],
                ):
                    margin += route.outputs(block.columns)
            if n_applied >= self.measure_from:
                row_losses = on_grid(
                    self.loss.values(margins, block.labels), self.steps[2]
                )
                losses.append(np.bincount(self._is_held_out(block), row_losses, 2))
        return np.array(losses).reshape(-1, 2)

    def tallies(self, bins: Bins) -> HistogramAggregator | SharedHistogramAggregator:
        settings = self.probes and self.probes[0].settings
        can_pool = settings and settings.first_pass(MIN_POOLED_ROUNDS - 1) == 0
        aggregator_cls = (
            SharedHistogramAggregator
            if can_pool and settings.row_share >= MIN_POOLED_ROW_SHARE
            else HistogramAggregator
        )
        return aggregator_cls(self.probes, bins, self.loss)

    def tally(
        self,
        block: Block,
        all_margins: np.ndarray,
        aggregator: HistogramAggregator | SharedHistogramAggregator,
    ) -> None:
        margins = all_margins[self.margins]
        train_mask = ~self._is_held_out(block)
        derivatives = np.empty(margins.shape, complex)
        derivatives.real, derivatives.imag = map(
            on_grid, self.loss.derivatives(margins, block.labels), self.steps
        )
        aggregator.add(block, train_mask, derivatives)


def answers(
    batches: Iterable[pa.RecordBatch], bins: Bins, surveys: Sequence[PassRequest]
) -> list[list[np.ndarray]]:
    """Aggregate all blocks and return, for each pass request, its losses followed by each histogram request's sums.

    Returns an empty list if there are no blocks.
    """
    aggregators = [pass_request.tallies(bins) for pass_request in surveys]
    losses = {}
    for batch in batches:
        for block, margins in blocks(batch):
            for index, pass_request in enumerate(surveys):
                losses[index] = losses.get(index, 0) + pass_request.catch_up(
                    block, margins
                )
                pass_request.tally(block, margins, aggregators[index])
    return [
        sums
        for index, loss_sums in losses.items()
        for sums in ([loss_sums], *aggregators[index].sums())
    ]
