"""Negative tweet detection: a lexicon baseline, a gradient-boosted classifier and hyperparameter tuning."""

from statistics import fmean

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwork.functions.numbers import to_indicator
from siftwork.functions.vectors import with_dense_vector
from siftwork.operators.boosting import (
    BinnedRows,
    Boosting,
    Ensemble,
    Fit,
    Logistic,
    boost_on_train,
    predicted_by,
)
from siftwork.operators.lexicon import (
    SentimentScorer,
    get_pos_tag_columns,
    with_tag_counts,
)
from siftwork.operators.metrics import (
    auc_report,
    find_balanced_cutoff,
    classification_report,
    roc_curve,
    summarize_roc,
)
from siftwork.operators.models import with_features
from siftwork.operators.splits import folds, with_subsets
from siftwork.operators.tuning import (
    ParamRange,
    adaptive_search,
    fit_boosting_by_fold,
    fold_accuracies,
)
from siftwork.plans.texts.features import (
    COMMON_FEATURES,
    read_texts,
    with_common_features,
)
from siftwork.sizing import create_small_df
from siftwork.sources.tables import read_table
from siftwork.sources.workspace import Workspace, checkpoint

LABEL = "sentiment_label"
SCORE_DECIMALS = 9
TUNING_FOLDS = 5
MIN_TRIALS, MAX_TRIALS = 6, 100
TRIALS_SCHEMA = """trial int, learning_rate double, max_depth int, min_leaf_rows int, rounds int,
    mean_accuracy double, best_so_far double, is_best boolean"""


def _is_labelled() -> Column:
    return F.col(LABEL).isin(0, 1).eqNullSafe(True)


def _load_tweet_features(
    spark: SparkSession, data_dir: str, workspace: Workspace
) -> DataFrame:
    lexicon = read_table(spark, data_dir, "lexicon")
    scorer = SentimentScorer(lexicon)
    tags = get_pos_tag_columns(lexicon)
    tweets = scorer.apply(
        read_texts(spark, data_dir, "tweet").select("text_id", "body", LABEL), "body"
    )
    tagged = checkpoint(
        with_dense_vector(
            with_tag_counts(tweets, "body", lexicon, list(tags)),
            "tag_counts",
            len(tags),
        )
    )
    features_df = workspace.save("features", with_common_features(tagged, lexicon))
    return with_features(
        features_df, ["sentiment", "subjectivity", "tag_counts", *COMMON_FEATURES]
    )


def tweet_polarity_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate lexicon polarity as a classifier of negative tweets: exact AUC, Gini and the balanced cutoff."""
    labelled = read_texts(spark, data_dir, "tweet").where(_is_labelled())
    scored = SentimentScorer(read_table(spark, data_dir, "lexicon")).apply(
        labelled, "body"
    )
    negativity = F.round(-F.col("sentiment"), SCORE_DECIMALS).alias("negativity")
    return auc_report(checkpoint(scored.select(LABEL, negativity)), LABEL, "negativity")


def tweet_sentiment_prediction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, rounds: int = 600
) -> DataFrame:
    """Classify tweets as negative or not from vector, TF-IDF, style and lexicon features.

    Uses the cutoff that balances the false positive and false negative rates on the validation set.
    Writes `features`, `validation`, `class_scores`, `misclassified` and `submission`.
    """
    workspace = Workspace(spark, out_dir)
    tweets = with_subsets(
        _load_tweet_features(spark, data_dir, workspace), ["text_id"], _is_labelled()
    )
    boosting = Boosting(depth=5, rate=0.05, rounds=rounds, feature_share=0.5)
    model = boost_on_train(tweets, ["text_id"], LABEL, Logistic(), boosting)
    scored = checkpoint(
        model.score(tweets).select("text_id", "body", LABEL, "subset", "probability")
    )

    is_validation = F.col("subset") == "valid"
    curve = checkpoint(roc_curve(scored.where(is_validation), LABEL, "probability"))
    cutoff = find_balanced_cutoff(curve)
    predictions = scored.withColumns(
        {
            "cutoff": F.lit(cutoff),
            "predicted": to_indicator(F.col("probability") >= cutoff),
        }
    )
    workspace.export_all(
        validation=summarize_roc(curve),
        class_scores=classification_report(
            predictions.where(is_validation), LABEL, "predicted", by=["subset"]
        ),
        misclassified=predictions.where(
            _is_labelled() & (F.col("predicted") != F.col(LABEL))
        ).drop("cutoff"),
        submission=predictions.where(~_is_labelled()).select(
            "text_id", F.col("predicted").alias("label")
        ),
    )
    return predictions.drop("body", LABEL)


def _create_trials_df(
    spark: SparkSession, trials: list[tuple[dict, float]]
) -> DataFrame:
    scores = [score for _, score in trials]
    best_trial_number = 1 + scores.index(max(scores))
    rows = [
        (
            trial_number,
            *params.values(),
            score,
            max(scores[:trial_number]),
            trial_number == best_trial_number,
        )
        for trial_number, (params, score) in enumerate(trials, start=1)
    ]
    return create_small_df(spark, rows, TRIALS_SCHEMA)


def tweet_adaptive_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trials: int = 8,
    max_depth: int = 5,
    max_rounds: int = 100,
    max_leaf_rows: int = 50,
) -> DataFrame:
    """Tune the boosted tweet classifier with an adaptive hyperparameter search guided by earlier trials.

    Depth, rounds and minimum rows per leaf range from 1 to the given limits. Trials run in batches of four with
    five-fold cross-validation, and all models in a batch are trained in the same passes over the data.
    Writes `trials` after every trial, and the best model's predictions for the test tweets as `submission`.
    """
    if not MIN_TRIALS <= trials <= MAX_TRIALS:
        raise ValueError(
            f"the number of trials must be from {MIN_TRIALS} to {MAX_TRIALS}"
        )
    workspace = Workspace(spark, out_dir)
    tweets = _load_tweet_features(spark, data_dir, workspace)
    labelled = tweets.where(_is_labelled())
    labelled = labelled.withColumns(
        {"fold": folds(labelled, ["text_id"], TUNING_FOLDS), "label": F.col(LABEL)}
    )
    limits = {"depth": max_depth, "min_leaf_rows": max_leaf_rows, "rounds": max_rounds}
    search_space = {
        "rate": ParamRange(0.01, 1.0),
        **{name: ParamRange(1, limit) for name, limit in limits.items()},
    }
    completed_trials = []

    def compute_mean_accuracy(fold_models: list[Ensemble]) -> float:
        predictions = labelled.withColumn(
            "predicted", to_indicator(predicted_by(fold_models, F.col("fold")) > 0.5)
        )
        return fmean(fold_accuracies(predictions).values() or [0.0])

    with BinnedRows(
        labelled, ["text_id"], LABEL, Logistic(), F.col("fold")
    ) as binned_rows:

        def evaluate_batch(param_batch: list[dict]) -> list[float]:
            configs = [Boosting(**params) for params in param_batch]
            return list(
                map(
                    compute_mean_accuracy,
                    fit_boosting_by_fold(binned_rows, configs, range(TUNING_FOLDS)),
                )
            )

        for trial in adaptive_search(search_space, evaluate_batch, trials):
            completed_trials.append(trial)
            workspace.export(
                "trials", _create_trials_df(spark, completed_trials).coalesce(1)
            )
        best_params, _ = max(completed_trials, key=lambda trial: trial[1])
        [model] = binned_rows.fit([Fit(Boosting(**best_params))])

    scored = model.score(tweets.where(~_is_labelled()))
    workspace.export(
        "submission",
        scored.select(
            "text_id", to_indicator(F.col("probability") > 0.5).alias("label")
        ),
    )
    return _create_trials_df(spark, completed_trials)
