"""Scoring, inspection and persistence of fitted gradient-boosted models."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwork.functions.matrices import (
    matrix_to_list_array,
    lengths,
    get_parent_indices,
)
from siftwork.operators.boosting.bins import Bins, SparseRows, unpack_vector
from siftwork.operators.boosting.columns import Columns, Route
from siftwork.operators.boosting.losses import LOSSES, Loss, Softmax
from siftwork.operators.boosting.trees import LEAF, NODE_DTYPE, SPLIT_FIELDS
from siftwork.sizing import create_small_df

SUM_FIELDS = ("n", "gradient", "cover")
MAX_VALUES_PER_SCORING_BATCH = 1 << 20
HEADER_SCHEMA = "loss string, outputs int, base double, width int, train_losses array<double>, held_out_losses array<double>"


@dataclass(frozen=True, eq=False)
class Ensemble:
    """Boosted `trees` over `width` features, one per round and output, whose leaf values add to the `base` margin.

    Mean training and held-out losses are recorded per round, starting at round 0, and are None if there were no rows.
    """

    loss: Loss
    base: float
    width: int
    trees: tuple[np.ndarray, ...] = ()
    train_losses: tuple[float | None, ...] = ()
    held_out_losses: tuple[float | None, ...] = ()

    @property
    def rounds(self) -> int:
        return len(self.trees) // self.loss.outputs

    @property
    def best_round(self) -> int:
        """The earliest round with the lowest held-out loss, or the last round if no rows were held out."""
        losses = self.held_out_losses
        return self.rounds if None in losses else losses.index(min(losses))

    def first(self, n_rounds: int) -> "Ensemble":
        """Return the model truncated to its first `n_rounds` boosting rounds."""
        loss_curves = {
            name: getattr(self, name)[: n_rounds + 1]
            for name in ("train_losses", "held_out_losses")
        }
        return replace(
            self, trees=self.trees[: n_rounds * self.loss.outputs], **loss_curves
        )

    def score(self, df: DataFrame, output_col: str = "probability") -> DataFrame:
        """Add a prediction column: a regression value, the probability of class 1, or an array of class probabilities."""
        return df.withColumn(output_col, predicted_by([self], F.lit(0)))

    def _nodes(self) -> np.ndarray:
        return np.concatenate([np.zeros(0, NODE_DTYPE), *self.trees], dtype=NODE_DTYPE)

    def routes(self) -> tuple[Bins, list[Route]]:
        """Return bins built from the trees' split thresholds, and each tree compiled to a `Route` over those bins."""
        nodes = self._nodes()
        split_points = np.unique(
            nodes[["feature", "threshold"]][
                (nodes["feature"] != LEAF) & (nodes["threshold"] != 0)
            ]
        )
        bins = Bins.cut_at(
            self.width, split_points["feature"], split_points["threshold"]
        )
        return bins, [Route.of(tree, bins) for tree in self.trees]

    def per_feature(self, metric: str | None = None) -> list:
        """Return feature importances: each feature's split count, or its total gain if `metric` is 'gain'."""
        nodes = self._nodes()
        splits = nodes[nodes["feature"] != LEAF]
        return np.bincount(
            splits["feature"], metric and splits[metric], self.width
        ).tolist()

    def node_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per `tree` and `node`, with nulls in the columns that do not apply.

        At node k, `feature` values below `threshold` go to node 2k and the rest to 2k + 1. Missing values go to 2k if
        `missing_left` is set. The sums come from the training pass that finalized the node.
        """
        nodes = self._nodes()
        is_leaf = nodes["feature"] == LEAF
        tree_sizes = np.array([*map(len, self.trees)], int)
        columns = {
            "tree": get_parent_indices(tree_sizes).astype(np.int32),
            "node": nodes["node"].copy(),
            **dict(zip(SUM_FIELDS, nodes["sums"].T.copy())),
            **{
                name: pa.array(nodes[name].copy(), mask=is_leaf)
                for name in SPLIT_FIELDS
            },
            "leaf_value": pa.array(nodes["leaf_value"].copy(), mask=~is_leaf),
        }
        return spark.createDataFrame(pa.table(columns)).withColumn(
            "n", F.col("n").cast("bigint")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the `nodes` and `header` Parquet tables to a new directory at `path`."""
        loss_curves = self.train_losses, self.held_out_losses
        header = (
            type(self.loss).__name__,
            self.loss.outputs,
            self.base,
            self.width,
            *loss_curves,
        )
        self.node_table(spark).coalesce(1).write.parquet(f"{path}/nodes")
        create_small_df(spark, [header], HEADER_SCHEMA).write.parquet(f"{path}/header")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Ensemble":
        loss_name, n_outputs, base, width, *loss_curves = (
            spark.read.schema(HEADER_SCHEMA).parquet(f"{path}/header").first()
        )
        table = (
            spark.read.parquet(f"{path}/nodes")
            .fillna(LEAF, "feature")
            .fillna(0)
            .fillna(False)
            .toArrow()
        )
        table = table.sort_by([("tree", "ascending"), ("node", "ascending")])
        nodes = np.zeros(len(table), NODE_DTYPE)
        nodes["sums"] = np.column_stack([table[name].to_numpy() for name in SUM_FIELDS])
        for name in ("node", *SPLIT_FIELDS, "leaf_value"):
            nodes[name] = table[name].to_numpy()
        trees = np.split(nodes, np.flatnonzero(nodes["node"] == 1))[1:]
        return cls(
            LOSSES[loss_name](n_outputs),
            base,
            width,
            tuple(trees),
            *map(tuple, loss_curves),
        )


def predicted_by(models: Sequence[Ensemble], model_index: Column) -> Column:
    """Predict from each row's `features` with the model at `model_index`. All models must use the same loss."""
    loss = models[0].loss
    compiled_models = [(model.base, *model.routes()) for model in models]
    is_multiclass = isinstance(loss, Softmax)

    @F.arrow_udf("array<double>" if is_multiclass else "double")
    def predict(model_ids: pa.Array, indices: pa.Array, values: pa.Array) -> pa.Array:
        margins = np.full((loss.outputs, len(model_ids)), np.nan)
        for model_id, (base, bins, routes) in enumerate(compiled_models):
            model_rows = np.flatnonzero(
                model_ids.to_numpy(zero_copy_only=False) == model_id
            )
            batch_ids = (
                lengths(values)[model_rows].cumsum() // MAX_VALUES_PER_SCORING_BATCH
            )
            for batch_rows in filter(
                len, np.split(model_rows, 1 + np.flatnonzero(np.diff(batch_ids)))
            ):
                bin_ids = bins.cells_of(
                    SparseRows.of(indices.take(batch_rows), values.take(batch_rows))
                )
                columns = Columns.of(bin_ids, lengths(values)[batch_rows], bins)
                batch_margins = np.full((loss.outputs, len(batch_rows)), base)
                for tree_idx, route in enumerate(routes):
                    batch_margins[tree_idx % loss.outputs] += route.outputs(columns)
                margins[:, batch_rows] = batch_margins
        predictions = loss.predictions(margins)
        return (
            matrix_to_list_array(predictions.T)
            if is_multiclass
            else pa.array(predictions[0])
        )

    return predict(model_index, *unpack_vector())
