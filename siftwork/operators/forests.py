"""Regularised forests: additive regression trees whose leaf values are fitted jointly with a ridge penalty.

Spark trains the trees in parallel, and one more pass computes the Gram matrix of leaf co-occurrence counts. Leaf values
for any leaf budget and penalty can then be solved from that matrix, whose size the budget bounds (Ren et al., 2015).
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwork.operators.embeddings import gram_matrix
from siftwork.operators.models import SEED, Examples

MAX_DEPTH = 6
ROW_SHARE, FEATURE_SHARE = 0.8, 0.5
TREE_COUNT_HEADROOM = 1.2


def _fit_forest(
    examples: Examples, max_leaves: int, min_leaf_rows: int
) -> tuple[RandomForestRegressionModel, np.ndarray]:
    """Fit enough trees to reach `max_leaves`, if the data can be split. Return the model and cumulative leaf counts."""
    leaves_per_tree = 2**MAX_DEPTH / 2
    while True:
        model = RandomForestRegressor(
            numTrees=math.ceil(TREE_COUNT_HEADROOM * max_leaves / leaves_per_tree),
            maxDepth=MAX_DEPTH,
            minInstancesPerNode=min_leaf_rows,
            bootstrap=False,
            subsamplingRate=ROW_SHARE,
            featureSubsetStrategy=str(FEATURE_SHARE),
            predictionCol="",
            leafCol="_leaves",
            seed=SEED,
        ).fit(examples.rows)
        cumulative_leaves = np.cumsum(
            [0, *((tree.numNodes + 1) // 2 for tree in model.trees)]
        )
        leaves_per_tree = cumulative_leaves[-1] / model.getNumTrees
        if cumulative_leaves[-1] >= max_leaves or leaves_per_tree < 2:
            return model, cumulative_leaves[cumulative_leaves <= max_leaves]


class RegularisedForest:
    """A forest with at most `max_leaves` leaves in total and at least `min_leaf_rows` examples per leaf."""

    def __init__(self, examples: Examples, max_leaves: int, min_leaf_rows: int):
        self._count = examples.count
        self._mean = examples.mean_label or 0.0
        self._model = None
        if examples.varied and examples.width and examples.count >= 2 * min_leaf_rows:
            self._model, self._totals = _fit_forest(examples, max_leaves, min_leaf_rows)
            n_leaves = int(self._totals[-1])
            ones = F.array_repeat(F.lit(1.0), len(self._totals) - 1)
            matrix_df = self._with_leaves(examples.rows).select(
                F.array_append("_leaves", n_leaves).alias("indices"),
                F.array_append(ones, F.col("label") - self._mean).alias("values"),
            )
            self._sums = gram_matrix(matrix_df, n_leaves + 1)

    def _with_leaves(self, df: DataFrame) -> DataFrame:
        """Add each row's leaf index for every tree, offset so that indices are unique across the forest."""
        tree_offsets = F.lit(self._totals[:-1].tolist()).cast("array<int>")
        local_indices = F.slice(
            vector_to_array("_leaves").cast("array<int>"), 1, len(self._totals) - 1
        )
        return self._model.transform(df).withColumn(
            "_leaves", F.zip_with(tree_offsets, local_indices, lambda a, b: a + b)
        )

    def leaf_values(self, max_leaves: int, l2: float) -> np.ndarray:
        """Solve for leaf values minimising MSE plus `l2` times their squared norm, over the first trees within budget."""
        n_active = self._totals[self._totals <= max_leaves][-1]
        values = np.zeros(self._totals[-1])
        regularised_gram = self._sums[:n_active, :n_active] + l2 * self._count * np.eye(
            n_active
        )
        values[:n_active] = np.linalg.solve(regularised_gram, self._sums[:n_active, -1])
        return values

    def predict(
        self, df: DataFrame, settings: Sequence[tuple[int, float]], output_col: str
    ) -> DataFrame:
        """Add an array column with one prediction per (`max_leaves`, `l2`) pair in `settings`."""
        if self._model is None:
            return df.withColumn(
                output_col, F.array_repeat(F.lit(self._mean), len(settings))
            )
        values = np.column_stack([self.leaf_values(*setting) for setting in settings])
        mean = self._mean

        @F.arrow_udf("array<double>")
        def sum_leaf_values(leaves: pa.Array) -> pa.Array:
            indices_by_tree = leaves.flatten().to_numpy().reshape(len(leaves), -1).T
            predictions = sum(
                (values[indices] for indices in indices_by_tree),
                np.full((len(leaves), values.shape[1]), mean),
            )
            return pa.array(list(predictions), pa.list_(pa.float64()))

        return (
            self._with_leaves(df)
            .withColumn(output_col, sum_leaf_values("_leaves"))
            .drop("_leaves")
        )


def forest_errors(
    train: Examples, held_out: Examples, settings: list[dict]
) -> list[float | None]:
    """Return the held-out MSE of each setting. Settings must share `min_leaf_rows`; `max_leaves` and `l2` may vary."""
    forest = RegularisedForest(
        train, max(s["max_leaves"] for s in settings), settings[0]["min_leaf_rows"]
    )
    scored_df = forest.predict(
        held_out.rows, [(s["max_leaves"], s["l2"]) for s in settings], "predictions"
    )
    mse_exprs = [
        F.avg((F.col("predictions")[index] - F.col("label")) ** 2)
        for index in range(len(settings))
    ]
    return list(scored_df.agg(*mse_exprs).first())
