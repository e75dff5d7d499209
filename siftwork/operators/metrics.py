"""Exact evaluation metrics for scored DataFrames. Rows are pre-aggregated by score or class before any shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siftwork.functions.columns import ColumnOrName, named
from siftwork.functions.numbers import finite, ratio_or_zero
from siftwork.operators.ordering import with_running_totals

PROBABILITY_FLOOR = 1e-15


def roc_curve(
    scored_df: DataFrame, label: str, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return one ROC point per distinct score (`threshold`), using rows with label 0 or 1 and a finite score.

    `tp` and `fp` count the rows at or above the threshold; `positive` and `negative` count those exactly at it.
    """
    actual = named(label)
    counts_df = (
        scored_df.where(actual.isin(0, 1) & finite(score_col).isNotNull())
        .groupBy(*by, finite(score_col).alias("threshold"))
        .agg(
            F.count_if(actual == 1).alias("positive"),
            F.count_if(actual == 0).alias("negative"),
        )
    )
    curve_df = with_running_totals(
        counts_df, [F.desc("threshold")], ["positive", "negative"], by
    )
    return curve_df.withColumnsRenamed(
        {"positive_so_far": "tp", "negative_so_far": "fp"}
    ).withColumns(
        {
            "tpr": F.try_divide("tp", "positive_total"),
            "fpr": F.try_divide("fp", "negative_total"),
        }
    )


def summarize_roc(curve_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute AUC, Gini and the `cutoff` closest to the equal error rate. Ties go to the higher cutoff.

    If a class is absent, every metric except the two class counts is null.
    """
    positives = F.col("positive_total")
    negatives = F.col("negative_total")
    tp, fp = (F.col(name).cast("decimal(18, 0)") for name in ("tp", "fp"))
    # |tpr - (1 - fpr)| times both class sizes, in integer arithmetic so that rounding cannot break a tie.
    error_rate_gap = F.abs(tp * negatives - (negatives - fp) * positives)
    point = F.when(
        (positives > 0) & (negatives > 0),
        F.struct((-error_rate_gap).alias("fit"), "threshold", "tpr", "fpr"),
    )
    balanced_point = F.max(point)
    concordant_pairs = F.sum(F.col("negative") * (F.col("tp") - F.col("positive") / 2))
    auc = F.try_divide(
        concordant_pairs, F.sum("positive").cast("double") * F.sum("negative")
    )
    return curve_df.groupBy(*by).agg(
        F.coalesce(F.sum("positive"), F.lit(0)).alias("n_positive"),
        F.coalesce(F.sum("negative"), F.lit(0)).alias("n_negative"),
        auc.alias("auc"),
        (2 * auc - 1).alias("gini"),
        balanced_point["threshold"].alias("cutoff"),
        balanced_point["tpr"].alias("tpr"),
        balanced_point["fpr"].alias("fpr"),
    )


def auc_report(
    scored_df: DataFrame,
    label: str,
    score_col: str = "probability",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute and summarize the ROC curve of a scored DataFrame."""
    return summarize_roc(roc_curve(scored_df, label, score_col, by), by)


def find_balanced_cutoff(curve_df: DataFrame, default: float = 0.5) -> float:
    """Return the cutoff closest to the equal error rate, or `default` if either class is absent."""
    cutoff = summarize_roc(curve_df).collect()[0].cutoff
    return default if cutoff is None else cutoff


def find_best_f1_cutoff(curve_df: DataFrame) -> float | None:
    """Return the threshold that maximizes F1 for the positive class, or None for an empty curve."""
    f1 = ratio_or_zero(
        2 * F.col("tp"), F.col("tp") + F.col("fp") + F.col("positive_total")
    )
    return curve_df.agg(F.max(F.struct(f1, "threshold"))["threshold"]).collect()[0][0]


def confusion_matrix(
    scored_df: DataFrame, label: str, prediction_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count rows (`n`) by group, `actual` class and `predicted` class."""
    class_cols = (
        named(label).alias("actual"),
        named(prediction_col).alias("predicted"),
    )
    return scored_df.groupBy(*by, *class_cols).agg(F.count("*").alias("n"))


def classification_report(
    scored_df: DataFrame,
    label: str,
    prediction_col: str,
    by: Sequence[str] = (),
    classes: Sequence = (0, 1),
) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 per group and class, plus accuracy and weighted F1."""
    is_actual = F.col("actual") == F.col("label")
    is_predicted = F.col("predicted") == F.col("label")
    conditions = {
        "tp": is_actual & is_predicted,
        "fp": ~is_actual & is_predicted,
        "fn": is_actual & ~is_predicted,
        "tn": ~is_actual & ~is_predicted,
    }
    counts_df = (
        confusion_matrix(scored_df, label, prediction_col, by)
        .withColumn("label", F.explode(F.lit(list(classes))))
        .groupBy(*by, "label")
        .agg(
            *[
                F.sum(F.when(condition, F.col("n")).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            ]
        )
    )
    tp, fp, fn, tn = map(F.col, conditions)
    support = tp + fn
    total = tp + fp + fn + tn
    group_window = Window.partitionBy(*by)
    f1 = ratio_or_zero(2 * tp, 2 * tp + fp + fn)
    return counts_df.withColumns(
        {
            "support": support,
            "precision": ratio_or_zero(tp, tp + fp),
            "recall": ratio_or_zero(tp, support),
            "f1": f1,
            "accuracy": ratio_or_zero(F.sum(tp).over(group_window), total),
            "weighted_f1": ratio_or_zero(F.sum(support * f1).over(group_window), total),
        }
    )


def regression_errors(
    scored_df: DataFrame, actual_col: str, prediction_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `n`, `mse` and `rmse` over the rows where both values are non-null."""
    squared_error = (named(prediction_col) - named(actual_col)) ** 2
    mse = F.avg(squared_error)
    return scored_df.groupBy(*by).agg(
        F.count(squared_error).alias("n"), mse.alias("mse"), F.sqrt(mse).alias("rmse")
    )


def log_loss(
    scored_df: DataFrame, true_class_probability: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the row count `n` and the mean log loss, clipping probabilities away from 0 and 1."""
    lower_bound = F.lit(PROBABILITY_FLOOR)
    upper_bound = F.lit(1 - PROBABILITY_FLOOR)
    loss = -F.log(
        F.least(F.greatest(named(true_class_probability), lower_bound), upper_bound)
    )
    return scored_df.groupBy(*by).agg(
        F.count("*").alias("n"), F.avg(loss).alias("log_loss")
    )


def log_loss_by_class(
    scored_df: DataFrame, true_class_probability: ColumnOrName, label: str
) -> DataFrame:
    """Compute the log loss per class, with `overall_log_loss` added to every row."""
    per_class_df = log_loss(scored_df, true_class_probability, [label])
    overall_loss = per_class_df.agg(
        F.sum(F.col("n") * F.col("log_loss")) / F.sum("n")
    ).scalar()
    return per_class_df.withColumn("overall_log_loss", overall_loss)
