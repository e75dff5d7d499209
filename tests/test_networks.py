"""Tests comparing dense network training with Spark ML's multilayer perceptron."""

import threading
import tracemalloc
from itertools import pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.sql import functions as F

from siftwork.operators import networks
from siftwork.operators.descent import Block, CachedTrainingBlocks
from siftwork.operators.models import (
    SEED,
    fit_with_early_stopping,
    get_training_examples,
    with_features,
)
from siftwork.operators.networks import dense_network
from siftwork.sources.workspace import checkpoint

LAYER_SIZES = [5, 6, 8, 3]


def test_resumed_fit_matches_spark_ml_weights_without_repeating_passes(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    values = rng.normal(size=(4_500, 5)) * (
        rng.random((4_500, 5)) < [1, 0.5, 0.2, 0.1, 0]
    )
    labels = np.digitize(
        values.sum(axis=1) + rng.normal(size=len(values)), [-1, 1]
    ).astype(float)
    columns = {f"x{i}": column for i, column in enumerate(values.T)}
    df = spark.createDataFrame(pa.table({"label": labels, **columns})).repartition(2)
    train_df = checkpoint(with_features(df, list(columns)))
    weights_per_pass = []
    original_summed = CachedTrainingBlocks.summed

    def summed_spy(blocks, term, finish):
        weights_per_pass.append(term.keywords["weights"].tobytes())
        return original_summed(blocks, term, finish)

    monkeypatch.setattr(CachedTrainingBlocks, "summed", summed_spy)
    with dense_network(LAYER_SIZES) as make_network:
        short_fit, long_fit, short_refit = (
            make_network(max_iter).fit(train_df).stages for max_iter in (3, 8, 3)
        )
    assert (
        len(set(weights_per_pass)) == len(weights_per_pass) > 8
        and short_fit[1].weights == short_refit[1].weights
    )

    baseline = MultilayerPerceptronClassifier(
        featuresCol="_scaled", layers=LAYER_SIZES, maxIter=8, seed=SEED
    )
    assert long_fit[1].weights.toArray() == pytest.approx(
        baseline.fit(long_fit[0].transform(train_df)).weights.toArray(), abs=1e-8
    )


def build_block_args(values, layers):
    """Build the `_block_loss_and_gradient` arguments for a feature matrix, with random labels and weights."""
    rng, (row_idx, feature_idx) = np.random.default_rng(1), np.nonzero(values)
    labels = rng.integers(layers[-1], size=(1, len(values))).astype(float)
    block = Block(
        np.bincount(row_idx, minlength=len(values)),
        feature_idx,
        values[row_idx, feature_idx],
        labels,
    )
    weights = rng.normal(
        0,
        0.1,
        sum((n_inputs + 1) * n_outputs for n_inputs, n_outputs in pairwise(layers)),
    )
    return (
        networks._Inputs.of(block),
        weights,
        layers,
        values.mean(axis=0),
        1 / (0.1 + values.std(axis=0)),
    )


@pytest.mark.parametrize("layers", [[40, 3], [40, 6, 8, 3]])
@pytest.mark.parametrize(
    "filled",
    [0, 0.03, np.geomspace(0.001, 1, 40), 1],
    ids=["empty", "rare", "mixed", "full"],
)
def test_block_loss_and_gradient_match_standardized_dense_reference(layers, filled):
    rng = np.random.default_rng(0)
    values = rng.normal(2, 1, (700, 40)) * (rng.random((700, 40)) < filled)
    inputs, weights, _, mean, scale = block_args = build_block_args(values, layers)

    def compute_loss(weights):
        activations = (values - mean) * scale
        for layer in networks._split_weights_by_layer(weights, layers):
            logits = activations @ layer[:-1] + layer[-1]
            activations = 1 / (1 + np.exp(-logits))
        row_losses = (
            np.log(np.exp(logits).sum(axis=1))
            - logits[np.arange(700), inputs.labels.astype(int)]
        )
        return sum(batch.mean() for batch in np.split(row_losses, range(128, 700, 128)))

    sums = networks._block_loss_and_gradient(*block_args)
    step = rng.normal(0, 1e-6, len(weights))
    assert sums[:2] == pytest.approx([6, compute_loss(weights)], rel=1e-12)
    assert sums[2:] @ step == pytest.approx(
        (compute_loss(weights + step) - compute_loss(weights - step)) / 2, rel=1e-6
    )


def test_gradient_pass_does_not_densify_sparse_features():
    values = (np.random.default_rng(0).random((128, 20_000)) < 0.001).astype(float)
    block_args = build_block_args(values, [20_000, 4, 3])
    tracemalloc.start()
    networks._block_loss_and_gradient(*block_args)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < values.nbytes / 4


def test_resumable_final_model_trains_concurrently_while_trials_improve(spark):
    df = spark.range(200).select(
        "id", (F.col("id") % 2).alias("y"), F.lit("train").alias("subset")
    )
    examples = get_training_examples(with_features(df, ["id"]), "y", ["id"])
    fit_calls = []
    barrier = threading.Barrier(2)

    def make_estimator(max_iter):
        def fit(train_df):
            fit_calls.append((max_iter, train_df is examples.rows))
            if max_iter <= 40 and len(fit_calls) <= 6:
                barrier.wait(timeout=60)
            return SimpleNamespace(transform=lambda _: max_iter, length=max_iter)

        return SimpleNamespace(fit=fit)

    errors = {10: 0.5, 20: 0.3, 40: 0.4, 80: 0.4}
    assert (
        fit_with_early_stopping(
            examples, make_estimator, 320, errors.get, resumable=True
        ).model.length
        == 20
    )
    assert [max_iter for max_iter, is_final in fit_calls if is_final] == [
        10,
        20,
        40,
        20,
    ]
    assert [max_iter for max_iter, is_final in fit_calls if not is_final] == [
        10,
        20,
        40,
        80,
    ]
