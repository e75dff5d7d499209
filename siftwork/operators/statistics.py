"""Correlation, collinearity and feature selection based on moments computed in a single pass."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations, combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siftwork.functions.numbers import finite
from siftwork.operators.profiling import add_missing_column_rows
from siftwork.operators.reshaping import unpivot_numeric
from siftwork.sizing import create_small_df

RANK_TOLERANCE = 1e-12
COEFFICIENT_TIE_TOLERANCE = 1e-9
CANCELLATION_THRESHOLD = 1e-4
PAIR_MOMENTS = ("n", "mean_x", "mean_y", "variance_x", "variance_y", "covariance")


def _masked_moments(values: np.ndarray) -> np.ndarray:
    """Return count, mean, variance and covariance matrices over pairwise-complete rows.

    Entry (i, j) covers the rows where columns i and j are both present; its mean and variance are those of column i.
    """
    medians = np.ma.median(np.ma.masked_invalid(values), axis=0).filled(0.0)
    present = (~np.isnan(values)).astype(float)
    shifted = np.nan_to_num(values - medians)
    n = present.T @ present
    mean, mean_square, mean_product = np.array(
        [shifted.T @ present, shifted.T**2 @ present, shifted.T @ shifted]
    ) / n.clip(1)
    mean, variance, covariance = (
        mean + medians[:, None],
        mean_square - mean**2,
        mean_product - mean * mean.T,
    )
    # Pairs whose values lie far from the column median suffer catastrophic cancellation; recompute them individually.
    for i, j in np.argwhere(variance < CANCELLATION_THRESHOLD * mean_square):
        pair_values = values[:, [i, j]][present[:, i] * present[:, j] > 0]
        mean[i, j] = pair_values[0, 0] + np.mean(pair_values[:, 0] - pair_values[0, 0])
        (variance[i, j], covariance[i, j]), (covariance[j, i], _) = np.cov(
            (pair_values - pair_values[0]).T, bias=True
        )
    return np.array([n, mean, variance, covariance])


def _merge_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    n, delta = left[0] + right[0], right[1] - left[1]
    weight = right[0] / n.clip(1)
    variance, covariance = (
        (1 - weight) * left[2:]
        + weight * right[2:]
        + weight * (1 - weight) * delta * [delta, delta.T]
    )
    return np.array(
        [
            n,
            np.where(weight == 1, right[1], left[1] + weight * delta),
            variance,
            covariance,
        ]
    )


def _compute_pair_moments(
    df: DataFrame,
    columns: Sequence[str],
    pairs: Sequence[tuple[int, int]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the `PAIR_MOMENTS` of each column pair, indexed by `pair`, over pairwise-complete rows.

    Each task computes all pairs with matrix products and emits one row per group and pair, so input rows are
    never duplicated.
    """
    x, y = np.array(pairs).T

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        group_keys, group_moments = {}, {}
        for batch in batches:
            values = (
                batch["_values"]
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(len(batch), len(columns))
            )
            groups = batch["_group"].dictionary_encode()
            for group_idx, group in enumerate(groups.dictionary.to_pylist()):
                row_indices = np.flatnonzero(groups.indices.to_numpy() == group_idx)
                partial = _masked_moments(values[row_indices])
                group_moments[group] = (
                    _merge_moments(group_moments[group], partial)
                    if group in group_moments
                    else partial
                )
                group_keys[group] = {
                    name: pa.repeat(batch[name][row_indices[0]], len(x)) for name in by
                }
        for group, (n, mean, variance, covariance) in group_moments.items():
            pair_stats = (
                n[x, y],
                mean[x, y],
                mean[y, x],
                variance[x, y],
                variance[y, x],
                covariance[x, y],
            )
            yield pa.record_batch(
                {
                    **group_keys[group],
                    "pair": np.arange(len(x)),
                    **dict(zip(PAIR_MOMENTS, pair_stats)),
                }
            )

    def weighted_mean(value: Column) -> Column:
        return F.sum(F.col("n") * value) / F.sum("n")

    def combine_covariance(partial_col: str, a: str, b: str) -> Column:
        delta_a = F.col(f"gap_{a}")
        delta_b = F.col(f"gap_{b}")
        return weighted_mean(F.col(partial_col) + delta_a * delta_b) - weighted_mean(
            delta_a
        ) * weighted_mean(delta_b)

    group = F.to_json(F.struct(F.lit(0), *by)).alias("_group")
    moments_schema = StructType.fromDDL(
        "pair long, " + ", ".join(f"{name} double" for name in PAIR_MOMENTS)
    )
    packed_df = df.select(*by, group, F.array(*map(finite, columns)).alias("_values"))
    partials_df = packed_df.mapInArrow(
        aggregate_partition, StructType([*df.select(*by).schema, *moments_schema])
    )
    pair_window = Window.partitionBy(*by, "pair")
    deltas = {
        f"gap_{side}": F.col(f"mean_{side}")
        - F.max_by(f"mean_{side}", "n").over(pair_window)
        for side in "xy"
    }
    return (
        partials_df.where(F.col("n") > 0)
        .withColumns(deltas)
        .groupBy(*by, "pair")
        .agg(
            F.sum("n").cast("long").alias("n"),
            weighted_mean(F.col("mean_x")).alias("mean_x"),
            *[
                combine_covariance(f"variance_{side}", side, side).alias(
                    f"variance_{side}"
                )
                for side in "xy"
            ],
            combine_covariance("covariance", "x", "y").alias("covariance"),
        )
    )


def correlations(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    threshold: float = 0.9,
) -> DataFrame:
    """Compute the Pearson correlation of every column pair within each group, using pairwise-complete rows.

    `rejects_b` flags the second column of a pair as redundant if the correlation exceeds `threshold`.
    """
    pairs = list(combinations(range(len(columns)), 2))
    pairs_df = create_small_df(
        df.sparkSession,
        [(pair_idx, columns[a], columns[b]) for pair_idx, (a, b) in enumerate(pairs)],
        "pair int, column_a string, column_b string",
    )
    scale = F.sqrt("variance_x") * F.sqrt("variance_y")
    correlation = F.when(
        scale > 0,
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("covariance") / scale)),
    )
    return pairs_df.join(
        _compute_pair_moments(df, columns, pairs, by), "pair", "left"
    ).select(
        *by,
        "column_a",
        "column_b",
        F.coalesce("n", F.lit(0)).alias("n"),
        correlation.alias("correlation"),
        F.coalesce(correlation > threshold, F.lit(False)).alias("rejects_b"),
    )


def find_redundant_columns(
    df: DataFrame, columns: Sequence[str], threshold: float = 0.9
) -> set[str]:
    """Return the columns whose correlation with any earlier column exceeds `threshold`."""
    redundant_df = (
        correlations(df, columns, threshold=threshold)
        .where("rejects_b")
        .select("column_b")
    )
    return {row.column_b for row in redundant_df.collect()}


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics for least squares: row count, means and population covariance matrix."""

    n: int
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def empty(cls, width: int) -> "Moments":
        return cls(0, np.zeros(width), np.zeros((width, width)))

    def __add__(self, other: "Moments") -> "Moments":
        n = self.n + other.n
        weight = other.n / max(n, 1)
        delta = other.mean - self.mean
        within_cov = (1 - weight) * self.covariance + weight * other.covariance
        return Moments(
            n,
            self.mean + weight * delta,
            within_cov + weight * (1 - weight) * np.outer(delta, delta),
        )


def moments_by_fold(
    df: DataFrame, columns: Sequence[str], fold: Column, num_folds: int
) -> list[Moments]:
    """Compute moments for each fold from 0 to `num_folds - 1`, skipping rows with a missing value in `columns`."""
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    complete_df = df.select(
        fold.alias("_fold"), *[finite(column).alias(column) for column in columns]
    ).dropna()
    fold_sizes = [0] * num_folds
    fold_moments = [Moments.empty(len(columns)) for _ in range(num_folds)]
    for row in _compute_pair_moments(
        complete_df, columns, pairs, by=["_fold"]
    ).collect():
        (a, b), stats = pairs[row.pair], fold_moments[row["_fold"]]
        fold_sizes[row["_fold"]], stats.mean[a] = row.n, row.mean_x
        stats.covariance[a, b] = stats.covariance[b, a] = row.covariance
    return [
        Moments(size, stats.mean, stats.covariance)
        for size, stats in zip(fold_sizes, fold_moments)
    ]


def moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of `columns`, skipping rows with a missing value in any of them."""
    return moments_by_fold(df, columns, F.lit(0), 1)[0]


def variance_inflation_factors(
    df: DataFrame, columns: Sequence[str], intercept: bool = False
) -> DataFrame:
    """Compute each column's variance inflation factor (VIF). All are null if the columns are linearly dependent."""
    stats = moments(df, columns)
    gram_matrix = (
        stats.covariance
        if intercept
        else stats.covariance + np.outer(stats.mean, stats.mean)
    )
    norms = np.sqrt(np.diag(gram_matrix))
    vifs = [None] * len(columns)
    if norms.all():
        normalized_gram = gram_matrix / np.outer(norms, norms)
        if np.linalg.eigvalsh(normalized_gram)[0] > RANK_TOLERANCE:
            vifs = np.maximum(np.diag(np.linalg.inv(normalized_gram)), 1.0).tolist()
    result = [(column, stats.n, vif) for column, vif in zip(columns, vifs)]
    return create_small_df(
        df.sparkSession, result, "column_name string, n bigint, vif double"
    )


def _elimination_path(stats: Moments) -> Iterator[tuple[list[int], np.ndarray]]:
    """Yield the remaining feature indices and their regression coefficients at each elimination step.

    The last column is the target. Each step drops the feature with the smallest absolute standardized coefficient.
    """
    remaining = list(range(len(stats.mean) - 1))
    stddevs = np.sqrt(np.diag(stats.covariance))
    stddevs[stddevs == 0] = 1.0
    while remaining:
        scale = stddevs[remaining]
        corr_matrix = stats.covariance[np.ix_(remaining, remaining)] / np.outer(
            scale, scale
        )
        weights = np.linalg.pinv(corr_matrix, RANK_TOLERANCE, hermitian=True) @ (
            stats.covariance[remaining, -1] / scale
        )
        yield list(remaining), weights / scale
        importances = np.abs(weights)
        del remaining[
            np.flatnonzero(
                importances <= importances.min() + COEFFICIENT_TIE_TOLERANCE
            )[-1]
        ]


def eliminate_features(
    df: DataFrame, features: Sequence[str], target: str, num_to_select: int
) -> DataFrame:
    """Run recursive feature elimination for a linear model. `ranking` is 1 for the `num_to_select` selected features,
    2 for the last feature eliminated, and so on. Every refit reuses the same moments, so the data is scanned once.
    """
    steps = [
        remaining
        for remaining, _ in _elimination_path(moments(df, [*features, target]))
    ]
    ranking = [
        (
            feature,
            1
            + sum(
                index not in remaining
                for remaining in steps
                if len(remaining) >= num_to_select
            ),
        )
        for index, feature in enumerate(features)
    ]
    return create_small_df(df.sparkSession, ranking, "feature string, ranking int")


def cross_validate_elimination(
    df: DataFrame, features: Sequence[str], target: str, fold: Column, num_folds: int
) -> DataFrame:
    """Return the cross-validated MSE and selected features of recursive feature elimination at each subset size.

    `is_best` flags the smallest subset with the lowest error. The data is scanned once.
    """
    fold_moments = moments_by_fold(df, [*features, target], fold, num_folds)
    empty_moments = Moments.empty(len(features) + 1)
    total_moments = sum(fold_moments, empty_moments)
    squared_errors = dict.fromkeys(range(1, len(features) + 1), 0.0)
    for held_out in fold_moments:
        train = sum(
            (stats for stats in fold_moments if stats is not held_out), empty_moments
        )
        for remaining, coefficients in _elimination_path(train):
            indices = [*remaining, -1]
            residual_weights = np.append(-coefficients, 1.0)
            bias = residual_weights @ (held_out.mean - train.mean)[indices]
            variance = (
                residual_weights
                @ held_out.covariance[np.ix_(indices, indices)]
                @ residual_weights
            )
            squared_errors[len(remaining)] += held_out.n * float(
                max(variance, 0.0) + bias**2
            )
    best_size = min(squared_errors, key=squared_errors.get)
    result = [
        (
            len(remaining),
            [features[index] for index in remaining],
            (
                squared_errors[len(remaining)] / total_moments.n
                if total_moments.n
                else None
            ),
            len(remaining) == best_size,
        )
        for remaining, _ in _elimination_path(total_moments)
    ]
    schema = "n_features int, features array<string>, mse double, is_best boolean"
    return create_small_df(df.sparkSession, result, schema)


def _call_commons_math(name: str, *args: Column) -> Column:
    """Call a static method of the Apache Commons Math library bundled with Spark."""
    class_name, method = f"org.apache.commons.math3.special.{name}".rsplit(".", 1)
    return F.reflect(
        F.lit(class_name), F.lit(method), *[arg.cast("double") for arg in args]
    ).cast("double")


def _with_f_test(stats_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute an F-test from the `explained` and `residual` sums of squares of a model with `terms` parameters."""
    model_dof = F.col("terms") - 1
    residual_dof = F.col("n") - F.col("terms")
    is_defined = (model_dof > 0) & (residual_dof > 0) & (F.col("residual") > 0)
    residual_ratio = F.col("residual") / (F.col("residual") + F.col("explained"))
    return add_missing_column_rows(stats_df, features).select(
        F.col("column_name").alias("feature"),
        F.coalesce("n", F.lit(0)).alias("n"),
        F.when(
            is_defined,
            (F.col("explained") / model_dof) / (F.col("residual") / residual_dof),
        ).alias("f_score"),
        F.when(
            is_defined,
            _call_commons_math(
                "Beta.regularizedBeta", residual_ratio, residual_dof / 2, model_dof / 2
            ),
        ).alias("p_value"),
    )


def anova_f_scores(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Compute the one-way ANOVA F-statistic and p-value of each feature across the classes of `label`."""
    long_df = unpivot_numeric(df, features, keep=[label]).dropna()
    class_stats = long_df.groupBy("column_name", label).agg(
        F.count("*").alias("size"),
        F.avg("value").alias("mean"),
        F.var_pop("value").alias("variance"),
    )
    size = F.col("size")
    feature_window = Window.partitionBy("column_name")
    deviation = F.col("mean") - F.sum(size * F.col("mean")).over(
        feature_window
    ) / F.sum(size).over(feature_window)
    stats_df = (
        class_stats.withColumn("gap", deviation)
        .groupBy("column_name")
        .agg(
            F.sum(size).alias("n"),
            F.count("*").alias("terms"),
            F.sum(size * F.col("gap") ** 2).alias("explained"),
            F.sum(size * F.col("variance")).alias("residual"),
        )
    )
    return _with_f_test(stats_df, features)


def regression_f_scores(
    df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Compute the F-statistic and p-value of a univariate linear regression of `target` on each feature."""
    long_df = unpivot_numeric(
        df.withColumn(target, finite(target)), features, keep=[target]
    ).dropna()
    explained_ss = F.try_divide(
        F.regr_sxy(target, "value") ** 2, F.regr_sxx(target, "value")
    )
    stats_df = long_df.groupBy("column_name").agg(
        F.count("*").alias("n"),
        F.lit(2).alias("terms"),
        explained_ss.alias("explained"),
        (F.regr_syy(target, "value") - explained_ss).alias("residual"),
    )
    return _with_f_test(stats_df, features)


def chi_squared_scores(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Run a chi-squared test of each count-like feature's per-class totals against the class proportions.

    The score is null if the feature has a negative value, sums to 0, or appears in only one class.
    """
    long_df = unpivot_numeric(df, features, keep=[label]).dropna()
    class_stats = long_df.groupBy("column_name", label).agg(
        F.count("*").alias("size"),
        F.sum("value").alias("observed"),
        F.min("value").alias("least"),
    )
    feature_window = Window.partitionBy("column_name")
    expected = (
        F.sum("observed").over(feature_window)
        * F.col("size")
        / F.sum("size").over(feature_window)
    )
    stats_df = (
        class_stats.withColumn(
            "term", F.try_divide((F.col("observed") - expected) ** 2, expected)
        )
        .groupBy("column_name")
        .agg(
            F.sum("size").alias("n"),
            (F.count("*") - 1).alias("freedom"),
            F.when((F.min("least") >= 0) & (F.count("*") > 1), F.sum("term")).alias(
                "chi_squared"
            ),
        )
    )
    score = F.col("chi_squared")
    p_value = _call_commons_math(
        "Gamma.regularizedGammaQ", F.col("freedom") / 2, score / 2
    )
    return add_missing_column_rows(stats_df, features).select(
        F.col("column_name").alias("feature"),
        F.coalesce("n", F.lit(0)).alias("n"),
        score,
        F.when(score.isNotNull(), p_value).alias("p_value"),
    )


def select_k_best(scores_df: DataFrame, score_col: str, k: int) -> DataFrame:
    """Rank features (one per row) by descending score in `place`, and flag the top `k` as `selected`."""
    sorted_rows = scores_df.orderBy(F.desc_nulls_last(score_col), "feature").collect()
    ranked_rows = [
        (*row, rank, rank <= k and row[score_col] is not None)
        for rank, row in enumerate(sorted_rows, 1)
    ]
    schema = ", ".join(f"{name} {dtype}" for name, dtype in scores_df.dtypes)
    return create_small_df(
        scores_df.sparkSession, ranked_rows, f"{schema}, place int, selected boolean"
    )
