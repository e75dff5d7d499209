"""Multilabel classification with one independent logistic model per label, on high-dimensional sparse features."""

from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwork.functions.matrices import get_parent_indices
from siftwork.operators.boosting import Logistic
from siftwork.operators.boosting.bins import SparseRows, unpack_vector
from siftwork.operators.descent import Block, CachedTrainingBlocks, descend
from siftwork.operators.models import Examples, Scorer, make_logistic_regression
from siftwork.session import map_concurrently
from siftwork.sizing import WORD_BYTES

# Limit on the total size of the gradients that one Spark ML fit sends to the driver across all iterations.
MAX_GRADIENT_BYTES = 32 << 20


@dataclass(frozen=True, eq=False)
class LogisticModel:
    """A fitted logistic model."""

    weights: np.ndarray
    intercept: float

    def margins(
        self, count: int, row: np.ndarray, feature: np.ndarray, value: np.ndarray
    ) -> np.ndarray:
        return (
            self.intercept
            + np.bincount(row, value * self.weights[feature], count)[None]
        )

    def score(self, rows: DataFrame, into: str = "probability") -> DataFrame:
        @F.arrow_udf("double")
        def predict_probability(indices: pa.Array, values: pa.Array) -> pa.Array:
            return pa.array(
                Logistic().predictions(self.margins(*SparseRows.of(indices, values)))[0]
            )

        return rows.withColumn(into, predict_probability(*unpack_vector()))


def _moments(block: Block, width: int) -> np.ndarray:
    return np.array(
        [np.bincount(block.feature, block.value**power, width) for power in (1, 2)],
        float,
    )


def _block_loss_and_gradient(
    block: Block, model: LogisticModel, label: int
) -> np.ndarray:
    """Return the block's total log loss, followed by its gradient with respect to the intercept and each weight."""
    row_indices = get_parent_indices(block.sizes)
    labels = block.labels[label]
    loss_fn = Logistic()
    margins = model.margins(len(labels), row_indices, block.feature, block.value)
    residuals = loss_fn.predictions(margins)[0] - labels
    sums = np.zeros(2 + len(model.weights))
    sums[:2] = loss_fn.values(margins, labels).sum(), residuals.sum()
    np.add.at(sums[2:], block.feature, block.value * residuals[row_indices])
    return sums


def _fit_preconditioned(
    cached_blocks: CachedTrainingBlocks,
    label: int,
    examples: Examples,
    moments: np.ndarray,
    penalty: float,
    max_iterations: int,
    tol: float,
) -> LogisticModel:
    """Fit a logistic model with centered features and diagonal preconditioning.

    Optimization starts from the base rate, and each weight is scaled by the curvature of the loss at that point.
    """
    (mean, mean_square), count, curvature = (
        moments,
        examples.count,
        examples.mean_label * (1 - examples.mean_label),
    )
    scale = (
        np.append(curvature, curvature * np.maximum(mean_square - mean**2, 0) + penalty)
        ** -0.5
    )

    def build_model(params: np.ndarray) -> LogisticModel:
        intercept_offset = params[0] * scale[0]
        weights = params[1:] * scale[1:]
        return LogisticModel(
            weights,
            Logistic().start(examples.mean_label) + intercept_offset - weights @ mean,
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = build_model(params)
        # float32 halves the size of the gradient, and its rounding error is still far below the tolerance.
        (loss, intercept_grad), weight_grad = cached_blocks.summed(
            partial(_block_loss_and_gradient, model=model, label=label),
            lambda sums: [sums[:2] / count, (sums[2:] / count).astype(np.float32)],
        )
        gradient = np.append(
            intercept_grad,
            weight_grad - intercept_grad * mean + penalty * model.weights,
        )
        return loss + penalty / 2 * (model.weights @ model.weights), gradient * scale

    initial_params = np.zeros(len(scale))
    return build_model(
        deque(
            chain(
                [initial_params],
                islice(descend(objective, initial_params, tol), max_iterations),
            ),
            maxlen=1,
        ).pop()
    )


def fit_logistic_per_label(
    examples: Examples, label_cols: Sequence[str], penalty: float, iterations: int
) -> list[Scorer]:
    """Fit one logistic model per column in `label_cols`, with a positive L2 `penalty` on the unstandardized weights.

    Every iteration sends one value per feature to the driver. Spark ML scales weights by each feature's standard
    deviation, so it needs more iterations as rare features get rarer. High-dimensional models are preconditioned by
    curvature instead, and reach the same minimum in a number of iterations that does not grow with the row count.
    """
    spark = examples.rows.sparkSession
    estimator = make_logistic_regression(penalty, iterations, standardize=False)
    if (
        WORD_BYTES * examples.width * iterations <= MAX_GRADIENT_BYTES
        or not examples.count
    ):
        return map_concurrently(
            spark,
            lambda label: examples.relabelled(F.col(label)).fit(estimator),
            label_cols,
        )

    with CachedTrainingBlocks(examples.rows, label_cols) as cached_blocks:
        moments = (
            cached_blocks.summed(
                partial(_moments, width=examples.width), lambda sums: [sums]
            )[0]
            / examples.count
        )

        def fit_label(label: int) -> Scorer:
            label_examples = examples.relabelled(F.col(label_cols[label]))
            if not label_examples.varied:
                return label_examples.fit(estimator)
            return _fit_preconditioned(
                cached_blocks,
                label,
                label_examples,
                moments,
                penalty,
                iterations,
                estimator.getTol(),
            )

        return map_concurrently(spark, fit_label, range(len(label_cols)))
