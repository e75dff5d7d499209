"""Distributed minimisation of a smooth loss: executors aggregate the gradient and the driver takes L-BFGS steps.

Follows Nocedal and Wright, "Numerical Optimization", 2006, algorithms 3.5, 3.6 and 7.5.
"""

import math
import pickle
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from siftwork.functions.columns import named
from siftwork.functions.matrices import flatten_to_numpy, lengths
from siftwork.operators.boosting.bins import SparseRows, unpack_vector
from siftwork.operators.boosting.training import BLOCK_SETTINGS
from siftwork.operators.sums import Arrays, sum_and_finalize
from siftwork.session import clone_session
from siftwork.sources.workspace import Scratch

BLOCK_ROWS = 2_048
REMEMBERED_STEPS = 10
TRIES_PER_STEP = 20
SETTLED_STEPS = 20
MIN_DECREASE, MAX_SLOPE = 1e-4, 0.9

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


class Block(NamedTuple):
    """A block of sparse training rows.

    `sizes` is the number of entries in each row, `feature` and `value` hold each entry's index and value, and `labels`
    has shape (n_labels, n_rows).
    """

    sizes: np.ndarray
    feature: np.ndarray
    value: np.ndarray
    labels: np.ndarray

    @classmethod
    def of(cls, block: "Block") -> "Block":
        return block


def _pack_blocks(
    batches: Iterable[pa.RecordBatch], block_cls: type
) -> Iterator[pa.RecordBatch]:
    def serialize_block(rows: pa.Table) -> pa.RecordBatch:
        indices, values, *labels = (column.combine_chunks() for column in rows.columns)
        feature_indices = SparseRows.of(indices, values).feature.astype(np.int32)
        block = Block(
            lengths(values),
            feature_indices,
            flatten_to_numpy(values),
            np.array([label.to_numpy() for label in labels]),
        )
        return pa.record_batch(
            {
                "block": [
                    pickle.dumps(tuple(block_cls.of(block)), pickle.HIGHEST_PROTOCOL)
                ]
            }
        )

    pending_batches = []
    for batch in batches:
        rows = pa.Table.from_batches([*pending_batches, batch])
        full_blocks_end = len(rows) - len(rows) % BLOCK_ROWS
        yield from (
            serialize_block(rows.slice(offset, BLOCK_ROWS))
            for offset in range(0, full_blocks_end, BLOCK_ROWS)
        )
        pending_batches = list(filter(len, rows.slice(full_blocks_end).to_batches()))
    if pending_batches:
        yield serialize_block(pa.Table.from_batches(pending_batches))


class CachedTrainingBlocks(Scratch):
    """Context manager that caches the `features` and `labels` of `rows` on the executors for repeated passes.

    Each block is stored as the named tuple of arrays returned by `block_cls.of`, so it is only converted once.
    """

    def __init__(
        self, rows: DataFrame, label_cols: Sequence[str], block_cls: type = Block
    ):
        super().__init__(clone_session(rows.sparkSession, BLOCK_SETTINGS))
        unpacked_df = rows.select(
            *unpack_vector(), *[named(label).cast("double") for label in label_cols]
        )
        renamed_df = unpacked_df.toDF(*map(str, range(len(unpacked_df.columns))))
        blocks_df = self.save(
            renamed_df.mapInArrow(
                lambda batches: _pack_blocks(batches, block_cls), "block binary"
            )
        )
        self._tasks, self._blocks, self._layout = (
            len(blocks_df.inputFiles()),
            self.cache(blocks_df),
            block_cls,
        )

    def summed(
        self,
        block_fn: Callable[[tuple], np.ndarray],
        finalize_fn: Callable[[np.ndarray], Arrays],
    ) -> Arrays:
        """Sum `block_fn` over all blocks and apply `finalize_fn`. Only the final result is collected to the driver."""
        block_cls = self._layout

        def sum_partition(batches: Iterable[pa.RecordBatch]) -> list[Arrays]:
            blocks = (
                block_cls(*pickle.loads(pickled.as_buffer()))
                for batch in batches
                for pickled in batch["block"]
            )
            total = sum(map(block_fn, blocks))
            return [[total]] if np.ndim(total) else []

        return sum_and_finalize(
            self._blocks,
            self._tasks,
            sum_partition,
            [[0]],
            lambda _, totals: finalize_fn(*totals),
        )[0]


class _LineSearchPoint(NamedTuple):
    step: float
    loss: float
    slope: float
    weights: np.ndarray
    gradient: np.ndarray


def _interpolate_cubic_step(*endpoints: _LineSearchPoint) -> float:
    """Return the step that minimises the cubic interpolant of two points, clipped to the middle 80% of the interval."""
    left, right = sorted(endpoints, key=lambda point: point.step)
    width = right.step - left.step
    d1 = left.slope + right.slope - 3 * (right.loss - left.loss) / width
    d2 = math.sqrt(max(d1**2 - left.slope * right.slope, 0))
    fraction = (right.slope + d2 - d1) / (right.slope - left.slope + 2 * d2)
    return right.step - width * np.clip(np.nan_to_num(fraction, nan=0.5), 0.1, 0.9)


def _line_search(
    objective: Objective, start: _LineSearchPoint, direction: np.ndarray, step: float
) -> _LineSearchPoint | None:
    """Return a point that satisfies the strong Wolfe conditions, or None if the search fails."""
    low, high = start, None
    for _ in range(TRIES_PER_STEP):
        weights = start.weights + step * direction
        loss, gradient = objective(weights)
        point = _LineSearchPoint(step, loss, gradient @ direction, weights, gradient)
        if not (
            loss <= start.loss + MIN_DECREASE * step * start.slope and loss < low.loss
        ):
            high = point
        elif abs(point.slope) <= -MAX_SLOPE * start.slope:
            return point
        else:
            overshot = point.slope * (high.step - low.step if high else 1) >= 0
            low, high = point, low if overshot else high
        step = _interpolate_cubic_step(low, high) if high else 1.5 * step
    return None


def _lbfgs_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    direction, alphas = -gradient, []
    for weight_delta, grad_delta in reversed(history):
        alphas.append(weight_delta @ direction / (weight_delta @ grad_delta))
        direction -= alphas[-1] * grad_delta
    if history:
        weight_delta, grad_delta = history[-1]
        direction *= weight_delta @ grad_delta / (grad_delta @ grad_delta)
    for weight_delta, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (weight_delta @ grad_delta)
        ) * weight_delta
    return direction


def descend(
    objective: Objective, weights: np.ndarray, tolerance: float
) -> Iterator[np.ndarray]:
    """Run L-BFGS and yield the weights after each step.

    Converges when the gradient norm or the loss reduction over recent steps is at most `tolerance` times the loss.
    """
    (loss, gradient), history = objective(weights), deque(maxlen=REMEMBERED_STEPS)
    recent_losses = deque([math.inf], maxlen=SETTLED_STEPS)
    while (
        min(grad_norm := np.linalg.norm(gradient), recent_losses[0] - loss)
        > tolerance * loss
    ):
        direction = _lbfgs_direction(gradient, history)
        start = _LineSearchPoint(0.0, loss, gradient @ direction, weights, gradient)
        if next_point := _line_search(
            objective,
            start,
            direction,
            1 / grad_norm if len(recent_losses) == 1 else 1.0,
        ):
            history.append(
                (next_point.weights - weights, next_point.gradient - gradient)
            )
            loss = next_point.loss
            weights = next_point.weights
            gradient = next_point.gradient
            recent_losses.append(loss)
            yield weights
        elif history:
            history.clear()
        else:
            return
