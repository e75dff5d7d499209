"""Tests for early stopping, grid search and regularised forests."""

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from siftwork.operators.forests import RegularisedForest
from siftwork.operators.models import (
    Examples,
    fit_with_early_stopping,
    squared_error,
    get_training_examples,
    with_features,
)
from siftwork.operators.tuning import make_evaluator, grid_search, mean_error


@pytest.fixture(scope="module")
def line(spark):
    """Return 2,000 training rows that follow y = 3x + 50."""
    df = spark.range(2_000).selectExpr(
        "id", "id % 20 AS x", "3 * (id % 20) + 50 AS y", "id % 3 AS fold"
    )
    return with_features(df.withColumn("subset", F.lit("train")), ["x"])


@pytest.mark.parametrize(
    ("errors", "lengths", "best"),
    [
        ([8, 9, 8], [10, 20, 40], 10),
        ([8, 9, 7.99, 9], [10, 20, 40, 70], 40),
        ([8, 4, 2, 1], [10, 20, 40, 70], 70),
    ],
)
def test_early_stopping_doubles_iterations_with_patience_two_then_refits_on_all_rows(
    line, errors, lengths, best
):
    requested_iterations = []
    remaining_errors = iter(errors)

    def make_estimator(max_iter):
        requested_iterations.append(max_iter)
        return LinearRegression(maxIter=max_iter)

    predictor = fit_with_early_stopping(
        get_training_examples(line, "y", ["id"]),
        make_estimator,
        70,
        lambda _: next(remaining_errors),
    )
    assert (
        requested_iterations == [*lengths, best]
        and predictor.model.summary.numInstances == 2_000
    )


def test_grid_search_tunes_arbitrary_estimator(line):
    grid = {
        "regParam": (5.0, 0.0),
        "fitIntercept": (False, True),
        "predictionCol": ["_prediction"],
    }
    trials = grid_search(
        Examples.of(line, "y", ["fold"]),
        3,
        grid,
        make_evaluator(LinearRegression, squared_error),
    )
    best_params, fold_errors = min(trials, key=lambda trial: mean_error(trial[1]))
    assert len(trials) == 4 and (
        best_params["regParam"],
        best_params["fitIntercept"],
    ) == (0.0, True)
    assert fold_errors == pytest.approx([0, 0, 0], abs=1e-9)


def test_forest_jointly_regularises_leaf_values_within_max_leaves(line):
    # Every tree is the same stump with half the rows in each leaf, so t trees predict t / (t + 2 * l2) of a leaf's deviation from the mean.
    binary_df = with_features(
        line.withColumn("half", F.col("x") % 2).drop("features"), ["half"]
    )
    forest = RegularisedForest(
        Examples.of(binary_df, 10 * F.col("half")), max_leaves=9, min_leaf_rows=5
    )
    predicted = forest.predict(
        binary_df.where("id = 1"), [(2, 0.5), (9, 0.5), (9, 2.0)], "predictions"
    ).first()
    assert predicted.predictions == pytest.approx(
        5 + 5 * np.array([1 / 2, 4 / 5, 4 / 8])
    )
