"""Resumable training of Spark ML's multilayer perceptron, using NumPy matrix multiplication on the executors."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import cache, partial
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import StandardScaler
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame

from siftwork.functions.matrices import get_parent_indices
from siftwork.functions.vectors import with_dense_vector
from siftwork.operators.boosting import Softmax
from siftwork.operators.descent import Block, CachedTrainingBlocks, descend
from siftwork.operators.models import OUTPUT_COLUMNS, SEED
from siftwork.sizing import create_small_df

STACK_ROWS = 128
# Rows processed at a time by the layers after the first, so that their activations stay in the CPU cache.
SLICE_ROWS = 512
MIN_DENSE_SHARE = 0.1

PaddedSparseMatrix = list[tuple[np.ndarray, np.ndarray, np.ndarray]]


def _split_weights_by_layer(
    weights: np.ndarray, layers: Sequence[int]
) -> list[np.ndarray]:
    """Return one matrix view of `weights` per layer, with a row for each input and a final row of biases."""
    end_offsets = np.cumsum(
        [(num_inputs + 1) * num_outputs for num_inputs, num_outputs in pairwise(layers)]
    )
    return [
        layer_weights.reshape(-1, num_outputs)
        for layer_weights, num_outputs in zip(
            np.split(weights, end_offsets[:-1]), layers[1:]
        )
    ]


def _pad_sparse_matrix(
    row_indices: np.ndarray, col_indices: np.ndarray, values: np.ndarray
) -> PaddedSparseMatrix:
    """Group the rows of a COO sparse matrix by entry count, zero-padding each row's entries to a power of two."""
    order, (unique_rows, counts) = np.argsort(row_indices, kind="stable"), np.unique(
        row_indices, return_counts=True
    )
    offsets = counts.cumsum() - counts
    padded_widths = 2 ** np.ceil(np.log2(counts)).astype(int)
    groups = []
    for width in np.unique(padded_widths):
        in_group = padded_widths == width
        is_valid = np.arange(width) < counts[in_group, None]
        entry_indices = order[offsets[in_group, None] + np.arange(width) * is_valid]
        groups.append(
            (
                unique_rows[in_group],
                col_indices[entry_indices].astype(np.int32),
                values[entry_indices] * is_valid,
            )
        )
    return groups


def _add_sparse_product(
    sparse: PaddedSparseMatrix, dense: np.ndarray, out: np.ndarray
) -> None:
    for row_indices, col_indices, values in sparse:
        out[row_indices] += (values[:, None] @ dense.take(col_indices, axis=0))[:, 0]


class _Inputs(NamedTuple):
    """A block's inputs: `common` features as a `dense` matrix, the rest stored sparsely `by_row` and `by_feature`."""

    common: np.ndarray
    dense: np.ndarray
    by_row: PaddedSparseMatrix
    by_feature: PaddedSparseMatrix
    labels: np.ndarray

    @classmethod
    def of(cls, block: Block) -> "_Inputs":
        row_indices = get_parent_indices(block.sizes)
        is_common = np.bincount(block.feature) >= MIN_DENSE_SHARE * len(block.sizes)
        dense = np.zeros((len(block.sizes), is_common.sum()))
        dense_mask = is_common[block.feature]
        dense[
            row_indices[dense_mask], (is_common.cumsum() - 1)[block.feature[dense_mask]]
        ] = block.value[dense_mask]
        row_indices = row_indices[~dense_mask]
        feature_indices = block.feature[~dense_mask]
        values = block.value[~dense_mask]
        sparse_matrices = _pad_sparse_matrix(
            row_indices, feature_indices, values
        ), _pad_sparse_matrix(feature_indices, row_indices, values)
        return cls(np.flatnonzero(is_common), dense, *sparse_matrices, block.labels[0])


def _sigmoid_inplace(margins: np.ndarray) -> np.ndarray:
    """Apply the sigmoid function to `margins` in place."""
    with np.errstate(over="ignore"):
        np.exp(np.negative(margins, out=margins), out=margins)
    return np.reciprocal(np.add(margins, 1, out=margins), out=margins)


def _backpropagate(
    margins: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    weights: list[np.ndarray],
    gradients: list[np.ndarray],
) -> tuple[float, np.ndarray]:
    """Accumulate `gradients` for the layers after the first, weighting each row's log loss by `sample_weights`.

    Takes the first layer's `margins` (pre-activations) and overwrites them. Returns the loss and its gradient with
    respect to those margins.
    """
    activations = []
    for layer in weights:
        activations.append(_sigmoid_inplace(margins))
        margins = activations[-1] @ layer[:-1]
        margins += layer[-1]
    loss_fn = Softmax(margins.shape[1])
    margins = margins.T.copy()
    deltas = (loss_fn.derivatives(margins, labels)[0] * sample_weights).T
    for layer, gradient, activation in zip(
        weights[::-1], gradients[::-1], activations[::-1]
    ):
        gradient[:-1] += activation.T @ deltas
        gradient[-1] += deltas.sum(axis=0)
        deltas = deltas @ layer[:-1].T
        deltas *= activation
        deltas *= np.subtract(1, activation, out=activation)
    return loss_fn.values(margins, labels) @ sample_weights, deltas


def _block_loss_and_gradient(
    inputs: _Inputs,
    weights: np.ndarray,
    layers: Sequence[int],
    mean: np.ndarray,
    scale: np.ndarray,
) -> np.ndarray:
    """Return the number of batches in the block, their total loss and its gradient.

    Batches hold up to `STACK_ROWS` rows and are weighted equally, as in Spark ML.

    The z-scores of sparse features are never materialized, since they would be dense. Their scale is folded into the
    first layer's weights and their mean into its biases, so the cost of a row depends only on its stored values.
    """
    sums = np.zeros(2 + len(weights))
    batch_ids = np.arange(len(inputs.labels)) // STACK_ROWS
    (first_layer, *later_layers), (first_grad, *later_grads) = _split_weights_by_layer(
        weights, layers
    ), _split_weights_by_layer(sums[2:], layers)
    scaled_weights = first_layer[:-1] * scale[:, None]
    centered_inputs = inputs.dense - mean[inputs.common]
    sparse_mean = mean.copy()
    sparse_mean[inputs.common] = 0
    margins = centered_inputs @ scaled_weights[inputs.common]
    margins += first_layer[-1] - sparse_mean @ scaled_weights
    _add_sparse_product(inputs.by_row, scaled_weights, margins)

    sums[0], sample_weights, deltas = (
        batch_ids[-1] + 1,
        1 / np.bincount(batch_ids)[batch_ids],
        np.empty_like(margins),
    )
    for start in range(0, len(batch_ids), SLICE_ROWS):
        row_slice = slice(start, start + SLICE_ROWS)
        loss, deltas[row_slice] = _backpropagate(
            margins[row_slice],
            inputs.labels[row_slice],
            sample_weights[row_slice],
            later_layers,
            later_grads,
        )
        sums[1] += loss

    first_grad[-1] = deltas.sum(axis=0)
    first_grad[:-1] = np.outer(-sparse_mean, first_grad[-1])
    first_grad[inputs.common] = centered_inputs.T @ deltas
    _add_sparse_product(inputs.by_feature, deltas, first_grad)
    first_grad[:-1] *= scale[:, None]
    return sums


class _TrainingRun:
    """A resumable optimization run on a fixed dataset that stores the weights after every iteration."""

    def __init__(
        self, rows: DataFrame, layers: list[int], cached_blocks: CachedTrainingBlocks
    ):
        self._scaler = StandardScaler(
            withMean=True, inputCol="features", outputCol="_scaled"
        ).fit(rows)
        mean = self._scaler.mean.toArray()
        std = self._scaler.std.toArray()
        scale = np.divide(1, std, out=np.zeros_like(std), where=std > 0)

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            block_objective = partial(
                _block_loss_and_gradient,
                weights=weights,
                layers=layers,
                mean=mean,
                scale=scale,
            )
            [loss_and_gradient] = cached_blocks.summed(
                block_objective, lambda sums: [sums[1:] / sums[0]]
            )
            return loss_and_gradient[0], loss_and_gradient[1:]

        # With maxIter=0, Spark ML's estimator only initializes random weights, or wraps the given weights in a model.
        dummy_df = create_small_df(
            rows.sparkSession,
            [([0.0] * layers[0], 0.0)],
            "_scaled array<double>, label double",
        )
        self._blank = with_dense_vector(dummy_df, "_scaled", layers[0])
        self._network = MultilayerPerceptronClassifier(
            featuresCol="_scaled", layers=layers, maxIter=0, seed=SEED, **OUTPUT_COLUMNS
        )
        self._weights = [self._network.fit(self._blank).weights.toArray()]
        self._steps = descend(objective, self._weights[0], self._network.getTol())

    def model(self, iterations: int) -> PipelineModel:
        self._weights += islice(
            self._steps, max(iterations + 1 - len(self._weights), 0)
        )
        param_map = {
            self._network.initialWeights: DenseVector(
                self._weights[: iterations + 1][-1]
            )
        }
        return PipelineModel([self._scaler, self._network.fit(self._blank, param_map)])


class _MLPEstimator(Estimator):
    def __init__(
        self, get_training_run: Callable[[DataFrame], _TrainingRun], iterations: int
    ):
        super().__init__()
        self._run_on = get_training_run
        self._iterations = iterations

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        return self._run_on(dataset).model(self._iterations)


@contextmanager
def dense_network(layers: Sequence[int]) -> Iterator[Callable[[int], Estimator]]:
    """Yield a factory that takes an iteration count and returns an MLP estimator, for use within the `with` block.

    Features are standardized. `layers` lists the layer sizes, from the input width to the number of classes. Fits on
    the same DataFrame share one training run, so a longer fit resumes from where the shorter ones stopped.
    """
    with ExitStack() as stack:

        @cache
        def get_training_run(rows: DataFrame) -> _TrainingRun:
            return _TrainingRun(
                rows,
                list(layers),
                stack.enter_context(CachedTrainingBlocks(rows, ["label"], _Inputs)),
            )

        yield partial(_MLPEstimator, get_training_run)
