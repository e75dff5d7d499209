"""Tests comparing high-dimensional logistic regression models with Spark ML."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from siftwork.operators import multilabel
from siftwork.operators.descent import CachedTrainingBlocks
from siftwork.operators.models import (
    Examples,
    make_logistic_regression,
    with_hashed_terms,
    with_scores,
)
from tests.support import to_pandas_df


def test_wide_models_match_spark_ml_with_less_gradient_transfer(spark, monkeypatch):
    rng = np.random.default_rng(0)
    documents = [rng.zipf(1.3, size) for size in rng.integers(0, 20, 3_000)]
    labels = [
        int(np.isin(tokens, [5, 8, 13]).sum() + rng.normal() > 1.5)
        for tokens in documents
    ]
    df = spark.createDataFrame(
        pa.table({"words": documents, "marked": labels})
    ).withColumn("never", F.lit(0))
    examples = Examples.of(
        with_hashed_terms(df, F.col("words")), "marked", keep=["marked", "never"]
    )
    collected_arrays = []
    original_summed = CachedTrainingBlocks.summed

    def summed_spy(*args):
        collected_arrays.extend(arrays := original_summed(*args))
        return arrays

    monkeypatch.setattr(CachedTrainingBlocks, "summed", summed_spy)
    monkeypatch.setattr(multilabel, "MAX_GRADIENT_BYTES", 0)
    wide, constant = multilabel.fit_logistic_per_label(
        examples, ["marked", "never"], 0.003, 100
    )
    baseline, exact = (
        examples.fit(
            make_logistic_regression(0.003, 500, standardize=False).setTol(tol)
        )
        for tol in (1e-4, 1e-7)
    )

    scorers = {"wide": wide, "constant": constant, "exact": exact}
    scores = to_pandas_df(with_scores(examples.rows, scorers).select(*scorers))
    assert (
        scores.wide.to_numpy() == pytest.approx(scores.exact.to_numpy(), abs=2e-4)
        and not scores.constant.any()
    )
    assert (
        0
        < sum(array.nbytes for array in collected_arrays)
        < 8 * examples.width * baseline.model.summary.totalIterations / 3
    )
