"""Supervised learning with Spark ML: feature assembly, fitting, scoring and saving.

Estimators read the `features` and `label` columns. Their internal output columns are dropped from results.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Protocol

import numpy as np
from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwork.functions.columns import ColumnOrName, named, with_columns_evaluated_once
from siftwork.functions.numbers import finite
from siftwork.functions.vectors import (
    with_dense_vector,
    multi_hot_vector,
    get_vector_size,
    with_vector,
)
from siftwork.operators.metrics import regression_errors
from siftwork.operators.splits import bernoulli_holdout
from siftwork.session import run_concurrently
from siftwork.sizing import compute_num_tasks
from siftwork.sources.workspace import checkpoint

# Lower than any real value, so that a tree can split missing values into their own branch.
MISSING_SENTINEL = -1e30
MIN_TASK_CELLS = 250_000
MAX_TASK_CELLS = 16_000_000
TERM_BUCKETS = 1 << 18
EARLY_STOPPING_FRACTION = 0.15
INITIAL_ITERATIONS = 10
EARLY_STOPPING_PATIENCE = 2
SEED = 7
OUTPUT_COLUMNS = {
    "predictionCol": "_prediction",
    "probabilityCol": "_probabilities",
    "rawPredictionCol": "_margins",
}

log = logging.getLogger(__name__)


def with_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assemble the `features` vector from the numeric columns in order, followed by the vector columns.

    Missing and non-finite numeric values become `MISSING_SENTINEL`. The result is sparse when that is more compact,
    as it is for one-hot encodings and term weights.
    """
    vector_cols = [
        name for name in columns if isinstance(df.schema[name].dataType, VectorUDT)
    ]
    scalar_cols = [name for name in columns if name not in vector_cols]
    scalar_array = F.array(*map(named, scalar_cols)).cast("array<double>")
    imputed_df = df.withColumn(
        "_scalars",
        F.transform(
            scalar_array,
            lambda value: F.coalesce(finite(value), F.lit(MISSING_SENTINEL)),
        ),
    )
    assembler = VectorAssembler(
        inputCols=["_scalars", *vector_cols], outputCol="features"
    )
    assembled_df = assembler.transform(
        with_dense_vector(imputed_df, "_scalars", len(scalar_cols))
    ).drop("_scalars")
    return with_vector(
        assembled_df,
        "features",
        F.col("features"),
        get_vector_size(assembled_df, "features"),
    )


def with_hashed_terms(
    df: DataFrame, terms: Column, num_buckets: int = TERM_BUCKETS
) -> DataFrame:
    """Add a sparse multi-hot `features` vector of the terms, using feature hashing to avoid collecting a vocabulary.

    Unused buckets are dropped. This does not affect the model, and means a large `num_buckets` adds no overhead.
    """
    bucket_ids = F.sort_array(
        F.array_distinct(
            F.transform(
                terms, lambda term: F.pmod(F.xxhash64(term), F.lit(num_buckets))
            )
        )
    )
    used_buckets = np.sort(
        df.select(F.explode(bucket_ids)).distinct().toArrow()[0].to_numpy()
    )
    size = max(len(used_buckets), 1)
    return with_vector(
        with_columns_evaluated_once(df, features=bucket_ids),
        "features",
        multi_hot_vector("features", used_buckets, size),
        size,
    )


def make_logistic_regression(
    penalty: float = 0.001, max_iterations: int = 100, standardize: bool = True
) -> LogisticRegression:
    """Create an L2-regularized logistic regression that stops on convergence; multinomial beyond two classes.

    Disable `standardize` for binary term features, or the rarest terms would be regularized least.
    """
    return LogisticRegression(
        regParam=penalty,
        maxIter=max_iterations,
        standardization=standardize,
        tol=1e-4,
        **OUTPUT_COLUMNS,
    )


def make_random_forest(
    num_trees: int = 100, max_depth: int = 5
) -> RandomForestClassifier:
    """Create a random forest classifier that considers sqrt(number of features) features at each split."""
    return RandomForestClassifier(
        numTrees=num_trees,
        maxDepth=max_depth,
        featureSubsetStrategy="sqrt",
        seed=SEED,
        **OUTPUT_COLUMNS,
    )


class Scorer(Protocol):
    """A fitted model that adds a prediction column to a DataFrame with a `features` column."""

    def score(self, rows: DataFrame, into: str) -> DataFrame: ...


@dataclass(frozen=True)
class Predictor:
    """A fitted model, or a constant fallback when the training data is empty or degenerate."""

    model: Transformer

    @classmethod
    def constant(cls, value: float) -> "Predictor":
        return cls(
            SQLTransformer(
                statement=f"SELECT *, {float(value)!r}D AS _prediction FROM __THIS__"
            )
        )

    @classmethod
    def load(cls, path: str) -> "Predictor":
        return cls(PipelineModel.load(path).stages[0])

    @property
    def is_constant(self) -> bool:
        return isinstance(self.model, SQLTransformer)

    @property
    def importances(self) -> list[float]:
        """A forest's impurity-based feature importances; empty for a constant predictor."""
        return (
            [] if self.is_constant else self.model.featureImportances.toArray().tolist()
        )

    def save(self, path: str) -> None:
        PipelineModel([self.model]).save(path)

    def score(self, rows: DataFrame, into: str = "probability") -> DataFrame:
        """Add the probability of class 1, or a regressor's prediction. Also supports streaming DataFrames."""
        scored_df = self.model.transform(rows)
        is_classifier = "_probabilities" in scored_df.columns
        prediction = (
            vector_to_array("_probabilities")[1]
            if is_classifier
            else F.col("_prediction")
        )
        return scored_df.withColumn(into, prediction).drop(
            *set(scored_df.columns) - set(rows.columns)
        )


@dataclass(frozen=True)
class Examples:
    """Training data, checkpointed once because iterative algorithms read it many times."""

    rows: DataFrame
    count: int
    mean_label: float | None
    varied: bool | None

    @classmethod
    def of(
        cls, df: DataFrame, label: ColumnOrName, keep: Sequence[str] = ()
    ) -> "Examples":
        """Checkpoint `features`, the label and the `keep` columns, and coalesce partitions to suit the data size."""
        checkpointed_df = checkpoint(
            df.select("features", named(label).cast("double").alias("label"), *keep)
        )
        examples = cls._measured(checkpointed_df)
        num_tasks = compute_num_tasks(
            df.sparkSession,
            examples.count * examples.width,
            MIN_TASK_CELLS,
            MAX_TASK_CELLS,
        )
        return replace(examples, rows=checkpointed_df.coalesce(num_tasks))

    @classmethod
    def _measured(cls, df: DataFrame) -> "Examples":
        return cls(
            df,
            *df.agg(
                F.count("*"), F.avg("label"), F.min("label") < F.max("label")
            ).collect()[0],
        )

    @property
    def width(self) -> int:
        return get_vector_size(self.rows, "features")

    def where(self, condition: Column) -> "Examples":
        return self._measured(self.rows.where(condition))

    def relabelled(self, label: Column) -> "Examples":
        return self._measured(self.rows.withColumn("label", label.cast("double")))

    def fit(self, estimator: Estimator, default: float = 0.5) -> Predictor:
        """Fit `estimator` on these examples.

        Falls back to predicting the mean label if the label is constant or there are no features, and to `default`
        if there are no rows.
        """
        if self.varied and self.width:
            return Predictor(estimator.fit(self.rows))
        return Predictor.constant(self.mean_label if self.count else default)


def fit_on_train(
    df: DataFrame, label: ColumnOrName, estimator: Estimator, default: float = 0.5
) -> Predictor:
    """Fit `estimator` on the 'train' subset only."""
    return Examples.of(df.where(F.col("subset") == "train"), label).fit(
        estimator, default
    )


def is_early_stopping_holdout(key: Sequence[str]) -> Column:
    """Flag a random sample of keys as the validation set for early stopping."""
    return bernoulli_holdout(key, EARLY_STOPPING_FRACTION) == "valid"


def get_training_examples(
    df: DataFrame, label: ColumnOrName, key: Sequence[str]
) -> Examples:
    """Return the 'train' subset, with a `watched` column that flags the early stopping holdout."""
    train_df = df.where(F.col("subset") == "train")
    return Examples.of(
        train_df.withColumn("watched", is_early_stopping_holdout(key)),
        label,
        ["watched"],
    )


def squared_error(scored: DataFrame) -> float | None:
    """Return the mean squared error of a regressor's predictions, or None if there are no rows."""
    return regression_errors(scored, "label", "_prediction").first().mse


def classification_error(scored: DataFrame) -> float:
    """Return the fraction of misclassified rows."""
    return scored.agg(
        F.avg((F.col("_prediction") != F.col("label")).cast("int"))
    ).first()[0]


def fit_with_early_stopping(
    examples: Examples,
    make_estimator: Callable[[int], Estimator],
    max_iterations: int,
    error_fn: Callable[[DataFrame], float],
    default: float = 0.5,
    resumable: bool = False,
) -> Predictor:
    """Fit `make_estimator(iterations)` on all examples, choosing `iterations` up to `max_iterations` by early stopping.

    Trial models are validated on the holdout (`watched`) rows and trained on the rest. The iteration count doubles
    until two consecutive doublings fail to lower the validation error, so one bad trial does not stop the search.

    If fits on the same rows are `resumable`, the final model trains concurrently with the trials as long as they
    improve. Each of the two runs then uses the cores that the other leaves idle between passes.
    """
    iterations, validation_errors, is_improving = (
        min(INITIAL_ITERATIONS, max_iterations),
        {},
        True,
    )
    train = examples.where(~F.col("watched"))
    validation = examples.where(F.col("watched"))
    if iterations == max_iterations or not (
        examples.width and train.varied and validation.count
    ):
        return examples.fit(make_estimator(iterations), default)

    def run_trial() -> float:
        return error_fn(
            train.fit(make_estimator(iterations)).model.transform(validation.rows)
        )

    while True:
        concurrent_fits = (
            [partial(examples.fit, make_estimator(iterations))]
            if resumable and is_improving
            else []
        )
        validation_errors[iterations] = run_concurrently(
            examples.rows.sparkSession, run_trial, *concurrent_fits
        )[0]
        log.info(
            "error %.5g after training for %d steps",
            validation_errors[iterations],
            iterations,
        )
        best_iterations = min(validation_errors, key=validation_errors.get)
        if (
            iterations == max_iterations
            or sum(n > best_iterations for n in validation_errors)
            == EARLY_STOPPING_PATIENCE
        ):
            return examples.fit(make_estimator(best_iterations), default)
        iterations, is_improving = (
            min(2 * iterations, max_iterations),
            best_iterations == iterations,
        )


def with_scores(df: DataFrame, predictors: Mapping[str, Scorer]) -> DataFrame:
    """Add one score column per named model, in a single pass over the data."""
    for name, predictor in predictors.items():
        df = predictor.score(df, name)
    return df


def with_class_probabilities(
    examples: Examples,
    df: DataFrame,
    num_classes: int,
    fit_fn: Callable[[Examples], Predictor],
    output_col: str,
) -> DataFrame:
    """Fit a multiclass model on labels 0 to `num_classes - 1` and add its class probabilities to `df` as an array."""
    if not examples.varied:
        class_priors = [
            float(n == examples.mean_label) if examples.count else 1 / num_classes
            for n in range(num_classes)
        ]
        return df.withColumn(output_col, F.lit(class_priors).cast("array<double>"))
    train_df = examples.rows.withMetadata(
        "label", {"ml_attr": {"type": "nominal", "num_vals": num_classes}}
    )
    scored_df = fit_fn(replace(examples, rows=train_df)).model.transform(df)
    return scored_df.select(
        *map(named, df.columns), vector_to_array("_probabilities").alias(output_col)
    )
