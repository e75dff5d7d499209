"""Model ensembling by blending, stacking and voting. Unless stated otherwise, inputs have one row per key and model."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwork.functions.columns import named
from siftwork.operators.metrics import regression_errors
from siftwork.operators.statistics import RANK_TOLERANCE, moments
from siftwork.sizing import create_small_df

BLEND_MODEL_NAME = "blend"


def blend_predictions(
    predictions_df: DataFrame, key: Sequence[str], prediction_col: str
) -> DataFrame:
    """Average the predictions for each key. Rows are matched by key, never by position."""
    return predictions_df.groupBy(*key).agg(
        F.avg(named(prediction_col)).alias(prediction_col)
    )


def compare_with_blend(
    predictions_df: DataFrame,
    key: Sequence[str],
    actual_col: str,
    prediction_col: str,
    models: Sequence[str],
) -> DataFrame:
    """Compute the squared error of each `model` and of their blend. A model with no predictions has `n` = 0."""
    blended_df = blend_predictions(
        predictions_df, [*key, actual_col], prediction_col
    ).withColumn("model", F.lit(BLEND_MODEL_NAME))
    combined_df = blended_df.unionByName(predictions_df.select(blended_df.columns))
    models_df = create_small_df(
        predictions_df.sparkSession,
        [[name] for name in (*models, BLEND_MODEL_NAME)],
        "model string",
    )
    return models_df.join(
        regression_errors(combined_df, actual_col, prediction_col, by=["model"]),
        "model",
        "left",
    ).fillna(0, "n")


def stacked(
    out_of_fold_df: DataFrame, model_cols: Sequence[str], actual_col: str
) -> Column:
    """Fit a least-squares regression with an intercept on `model_cols` and return its prediction expression."""
    stats = moments(out_of_fold_df, [*model_cols, actual_col])
    weights = (
        np.linalg.pinv(stats.covariance[:-1, :-1], RANK_TOLERANCE, hermitian=True)
        @ stats.covariance[:-1, -1]
    )
    intercept = float(stats.mean[-1] - weights @ stats.mean[:-1])
    return sum(
        (
            weight * named(column)
            for weight, column in zip(weights.tolist(), model_cols)
        ),
        F.lit(intercept),
    )


def majority_vote(
    votes_df: DataFrame, key: Sequence[str], label: str = "label"
) -> DataFrame:
    """Return the vote count and most frequent label for each key. Labels can be of any type; ties go to the lowest.

    The `votes` output column maps each label the key received to its count. Null labels are ignored.
    """
    counts_df = (
        votes_df.dropna(subset=label)
        .groupBy(*key, label)
        .agg(F.count("*").cast("int").alias("_n"))
    )
    return counts_df.groupBy(*key).agg(
        F.sum("_n").cast("int").alias("n_votes"),
        F.map_from_entries(F.collect_list(F.struct(label, "_n"))).alias("votes"),
        F.min(F.struct(-F.col("_n"), label))[label].alias(label),
    )
