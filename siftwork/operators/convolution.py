"""A convolutional text classifier trained jointly with its word embeddings (based on Kim, 2014).

All parameters are rows of one partitioned table: embeddings are keyed by token id, and the network weights, split into
rows of the same length, by negative ids. In each step, every block of a mini-batch computes its gradients, Spark sums
them by id, and a join applies the Adam update. Neither the vocabulary nor the corpus is ever collected on one node.
"""

import math
from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwork.functions.columns import named
from siftwork.functions.lists import argmax, summed, zero_array
from siftwork.functions.matrices import (
    matrix_to_list_array,
    list_array_to_matrix,
    get_parent_indices,
    get_element_positions,
)
from siftwork.operators.blocks import TextBlocks, iter_text_slices
from siftwork.operators.metrics import PROBABILITY_FLOOR
from siftwork.operators.models import SEED
from siftwork.sizing import create_small_df
from siftwork.sources.workspace import Scratch, checkpoint

VALID, OTHER = -1, -2
MOMENTUM = 0.6
SQUARE_MOMENTUM = 0.99
ADAM_FLOOR = 1e-8
# Floating-point error in a matrix product depends on row position. Round logits so identical texts get the same scores.
LOGIT_DECIMALS = 8


class TextCNN(NamedTuple):
    """Network architecture: `filters` convolutions over `width` embeddings of dimension `size`, global max and mean
    pooling, a dense layer of `units` units, and a softmax over `classes` classes. Both hidden layers use ReLU.
    """

    size: int
    classes: int
    filters: int = 40
    width: int = 7
    units: int = 40

    def _shapes(self) -> list[tuple[int, ...]]:
        weight_shapes = (
            (self.width * self.size, self.filters),
            (2 * self.filters, self.units),
            (self.units, self.classes),
        )
        return [
            shape
            for weight_shape in weight_shapes
            for shape in (weight_shape, weight_shape[1:])
        ]

    @property
    def n_rows(self) -> int:
        return math.ceil(sum(map(math.prod, self._shapes())) / self.size)

    def layers(self, params: np.ndarray) -> list[np.ndarray]:
        """Return each layer's weight matrix and bias as views of the first `n_rows` rows of `params`."""
        chunks = np.split(
            params.reshape(-1),
            np.cumsum([math.prod(shape) for shape in self._shapes()]),
        )
        return [chunk.reshape(shape) for chunk, shape in zip(chunks, self._shapes())]

    def initial_rows(self) -> np.ndarray:
        """Initialise hidden weights randomly and the output layer to zero, so all classes start equally likely."""
        params = np.zeros((self.n_rows, self.size))
        rng = np.random.default_rng(SEED)
        for weights in self.layers(params)[0:4:2]:
            weights[:] = rng.normal(0, len(weights) ** -0.5, weights.shape)
        return params


class ForwardPass:
    """Network activations for texts of the given `lengths`, where `words` holds row indices into `params`."""

    def __init__(
        self,
        network: TextCNN,
        params: np.ndarray,
        lengths: np.ndarray,
        words: np.ndarray,
    ):
        self.network = network
        self.table = params
        self.words = words
        (
            conv_weights,
            conv_bias,
            dense_weights,
            dense_bias,
            output_weights,
            output_bias,
        ) = network.layers(params)
        # One window is centred on each word; an empty text gets one all-zero window. Zero padding separates the texts.
        self.spans = np.maximum(lengths, 1)
        padding = network.width - 1
        self.text, self.starts = (
            get_parent_indices(self.spans),
            self.spans.cumsum() - self.spans,
        )
        self.word_places = (
            (self.starts + padding * np.arange(len(lengths)))[
                get_parent_indices(lengths)
            ]
            + get_element_positions(lengths)
            + padding // 2
        )
        self.window_places = (np.arange(len(self.text)) + padding * self.text)[
            :, None
        ] + np.arange(network.width)
        self.line = np.zeros((len(self.text) + padding * len(lengths), network.size))
        self.line[self.word_places] = params[words]
        self.windows = self.line[self.window_places].reshape(len(self.text), -1)
        self.found = np.maximum(self.windows @ conv_weights + conv_bias, 0)
        self.peaks = np.maximum.reduceat(self.found, self.starts)
        self.pooled = np.hstack(
            [self.peaks, np.add.reduceat(self.found, self.starts) / self.spans[:, None]]
        )
        self.hidden = np.maximum(self.pooled @ dense_weights + dense_bias, 0)
        self.logits = self.hidden @ output_weights + output_bias

    def probabilities(self) -> np.ndarray:
        exp_logits = np.exp(
            np.round(
                self.logits - self.logits.max(axis=1, keepdims=True), LOGIT_DECIMALS
            )
        )
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def add_gradients(self, labels: np.ndarray, gradients: np.ndarray) -> None:
        """Backpropagate the summed log loss and accumulate into `gradients`, which has the parameter table's shape."""
        conv_weights, _, dense_weights, _, output_weights, _ = self.network.layers(
            self.table
        )
        grad_logits = self.probabilities() - np.eye(self.network.classes)[labels]
        grad_hidden = grad_logits @ output_weights.T * (self.hidden > 0)
        grad_max, grad_mean = np.hsplit(grad_hidden @ dense_weights.T, 2)
        is_max = self.found == self.peaks[self.text]
        grad_max = grad_max / np.add.reduceat(is_max, self.starts, dtype=float)
        grad_conv = (
            is_max * grad_max[self.text] + (grad_mean / self.spans[:, None])[self.text]
        ) * (self.found > 0)

        layer_grads = self.network.layers(gradients)
        inputs_and_grads = (
            (self.windows, grad_conv),
            (self.pooled, grad_hidden),
            (self.hidden, grad_logits),
        )
        for grad_weights, grad_bias, (inputs, grad_outputs) in zip(
            layer_grads[0::2], layer_grads[1::2], inputs_and_grads
        ):
            grad_weights += inputs.T @ grad_outputs
            grad_bias += grad_outputs.sum(axis=0)
        grad_embeddings = np.zeros_like(self.line)
        for positions, grad_slice in zip(
            self.window_places.T,
            np.hsplit(grad_conv @ conv_weights.T, self.network.width),
        ):
            grad_embeddings[positions] += grad_slice
        np.add.at(gradients, self.words, grad_embeddings[self.word_places])


def _compute_gradients(texts: pa.Table, served: pa.Table, network: TextCNN) -> pa.Table:
    served = served.sort_by("id")
    labels = texts["label"].to_numpy()
    params = list_array_to_matrix(served["vector"], network.size)
    gradients = np.zeros((len(served), network.size))
    for row_slice, lengths, words in iter_text_slices(texts, served):
        ForwardPass(network, params, lengths, words).add_gradients(
            labels[row_slice], gradients
        )
    return pa.table({"id": served["id"], "gradient": matrix_to_list_array(gradients)})


def _predict_block(
    texts: pa.Table, served: pa.Table, network: TextCNN, kept: list[str]
) -> pa.Table:
    served = served.sort_by("id")
    params = list_array_to_matrix(served["vector"], network.size)
    probs = []
    reversed_probs = []
    for _, lengths, words in iter_text_slices(texts, served):
        probs.append(ForwardPass(network, params, lengths, words).probabilities())
        reversed_probs.append(
            ForwardPass(network, params, lengths[::-1], words[::-1]).probabilities()[
                ::-1
            ]
        )
    result = texts.select(kept).append_column(
        "probabilities", matrix_to_list_array(np.vstack(probs))
    )
    return result.append_column(
        "reversed_probabilities", matrix_to_list_array(np.vstack(reversed_probs))
    )


def _apply_adam_step(
    params_df: DataFrame,
    gradients_df: DataFrame,
    embedding_dim: int,
    rate: float,
    step: int,
) -> DataFrame:
    """Apply a sparse Adam update. Parameter rows with no gradient in this mini-batch are left unchanged."""
    rate *= math.sqrt(1 - SQUARE_MOMENTUM**step) / (1 - MOMENTUM**step)

    def update_if_has_gradient(name: str, other: Column | str, update_fn) -> Column:
        return F.when(F.col("gradient").isNull(), F.col(name)).otherwise(
            F.zip_with(name, other, update_fn)
        )

    moments = {
        "mean": update_if_has_gradient(
            "mean", "gradient", lambda m, g: MOMENTUM * m + (1 - MOMENTUM) * g
        ),
        "square": update_if_has_gradient(
            "square",
            "gradient",
            lambda v, g: SQUARE_MOMENTUM * v + (1 - SQUARE_MOMENTUM) * g * g,
        ),
    }
    direction = F.zip_with("mean", "square", lambda m, v: m / (F.sqrt(v) + ADAM_FLOOR))
    gradient_sums_df = gradients_df.groupBy("id").agg(
        summed("gradient", embedding_dim).alias("gradient")
    )
    updated_df = params_df.join(
        gradient_sums_df.hint("merge"), "id", "left"
    ).withColumns(moments)
    return updated_df.withColumn(
        "vector", update_if_has_gradient("vector", direction, lambda x, d: x - rate * d)
    ).drop("gradient")


class TrainingResult(NamedTuple):
    """Trained `parameters` as (`id`, `vector`) rows, `scores` for all texts, and `validation` metrics per epoch."""

    parameters: DataFrame
    scores: DataFrame
    validation: DataFrame


def train_text_cnn(
    texts: DataFrame,
    key: Sequence[str],
    embeddings_df: DataFrame,
    network: TextCNN,
    passes: int = 5,
    batches: int = 4,
    rate: float = 0.015,
) -> TrainingResult:
    """Train on the texts whose `subset` is 'train' to predict `label` from all their `token_ids`, then score every text.

    `embeddings_df` holds the initial `vector` for every `token_id`. Each of the `passes` epochs takes one step for each
    of `batches` random mini-batches, and the learning `rate` decays linearly over the second half of training. Scores
    are per-class `probabilities`, plus `reversed_probabilities` for the reversed text to measure sensitivity to word
    order. The 'valid' subset is evaluated after each epoch for reporting only and does not affect training.
    """
    spark = texts.sparkSession
    passthrough_cols = [*key, "subset", "label"]
    subset = F.col("subset")
    batch_id = F.pmod(F.xxhash64(F.lit(SEED), *map(named, key)), F.lit(batches))
    part_id = (
        F.when(subset == "train", batch_id)
        .when(subset == "valid", VALID)
        .otherwise(OTHER)
    )
    weights_df = create_small_df(
        spark,
        enumerate(network.initial_rows(), -network.n_rows),
        "id int, vector array<double>",
    )
    initial_params_df = weights_df.union(embeddings_df.select("token_id", "vector"))
    schema = f"{texts.select(passthrough_cols).schema.toDDL()}, probabilities array<double>, reversed_probabilities array<double>"
    gradient_fn = partial(_compute_gradients, network=network)
    predict_fn = partial(_predict_block, network=network, kept=passthrough_cols)
    loss = -F.log(
        F.greatest(F.col("probabilities")[F.col("label")], F.lit(PROBABILITY_FLOOR))
    )
    metrics = (
        F.count("*"),
        F.avg(loss),
        F.avg((argmax("probabilities") == F.col("label")).cast("int")),
    )

    with Scratch(spark) as scratch:
        batched_df = texts.select(
            *passthrough_cols, F.col("token_ids").alias("ids"), part_id.alias("part")
        )
        blocks = TextBlocks(
            batched_df, key, F.sequence(F.lit(-network.n_rows), F.lit(-1)), scratch
        )
        state_df, history = (
            scratch.save(
                initial_params_df.withColumns(
                    dict.fromkeys(("mean", "square"), zero_array(network.size))
                )
            ),
            [],
        )
        for step in range(1, passes * batches + 1):
            gradients_df = blocks.map(
                state_df, gradient_fn, "id int, gradient array<double>", step % batches
            )
            decayed_rate = rate * min(1.0, 2 - 2 * (step - 1) / (passes * batches))
            state_df = scratch.replace(
                state_df,
                _apply_adam_step(
                    state_df, gradients_df, network.size, decayed_rate, step
                ),
            )
            if step % batches == 0:
                history.append(
                    (
                        step // batches,
                        *blocks.map(state_df, predict_fn, schema, VALID)
                        .agg(*metrics)
                        .first(),
                    )
                )
        scores_df = reduce(
            DataFrame.union,
            [
                blocks.map(state_df, predict_fn, schema, part)
                for part in range(OTHER, batches)
            ],
        )
        validation_df = create_small_df(
            spark, history, "pass int, n bigint, log_loss double, accuracy double"
        )
        return TrainingResult(
            checkpoint(state_df.select("id", "vector")),
            checkpoint(scores_df),
            validation_df,
        )
