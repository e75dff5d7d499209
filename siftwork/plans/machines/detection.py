"""Models that predict from telemetry whether malware will be detected on a machine."""

from functools import partial
from statistics import fmean

from pyspark.ml import PipelineModel
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwork.functions.numbers import to_indicator
from siftwork.functions.vectors import with_dense_vector
from siftwork.operators.boosting import Boosting, Logistic, boost_on_train
from siftwork.operators.encoding import LevelOneHotEncoder, Scaler
from siftwork.operators.ensembles import majority_vote
from siftwork.operators.inspection import feature_importances
from siftwork.operators.metrics import (
    auc_report,
    classification_report,
    confusion_matrix,
)
from siftwork.operators.models import (
    Examples,
    Predictor,
    fit_on_train,
    make_random_forest,
    make_logistic_regression,
    with_features,
    with_scores,
)
from siftwork.operators.profiling import find_non_constant_columns
from siftwork.operators.splits import with_stratified_folds, with_subsets
from siftwork.operators.statistics import find_redundant_columns
from siftwork.operators.tuning import cross_val_predict, fold_accuracies
from siftwork.plans.machines.features import (
    CATEGORICAL_COLUMNS,
    NUM_FOLDS,
    KEPT_LEVELS,
    KEY,
    LABEL,
    VALID_SHARE,
    is_labelled,
    selected_numeric_features,
    numeric_features,
    read_machines,
    with_collapsed_levels,
)
from siftwork.session import run_concurrently
from siftwork.sizing import create_small_df, repartition_for_parallelism
from siftwork.sources.delimited import Paths, read_csv
from siftwork.sources.workspace import Workspace, checkpoint

LEVEL_BUCKETS = 1 << 18


def malware_detection_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rounds: int = 100,
    depth: int = 12,
) -> DataFrame:
    """Train and compare logistic regression, random forest and gradient boosting models, then score every machine.

    Writes `confusion`, `class_scores` and `auc` per model and subset, the forest's `importances`, the
    boosted `model`, and its `submission`.
    """
    workspace = Workspace(spark, out_dir)
    machines = read_machines(spark, data_dir)
    collapsed = with_collapsed_levels(machines)
    encoder = LevelOneHotEncoder(collapsed, CATEGORICAL_COLUMNS)
    split_df = with_subsets(
        repartition_for_parallelism(collapsed),
        [KEY],
        is_labelled(),
        VALID_SHARE,
        by=LABEL,
    )
    is_train = F.col("subset") == "train"
    is_test = F.col("subset") == "test"
    scaler = Scaler.fit(split_df.where(is_train), selected_numeric_features(machines))
    scaled = split_df.withColumn(
        "numbers", F.concat(scaler.scaled(), scaler.missing_flags())
    )
    vectorised = with_dense_vector(
        encoder.with_vector(scaled), "numbers", 2 * len(scaler.moments)
    )
    features_df = checkpoint(
        with_features(vectorised, ["levels", "numbers"]).select(
            KEY, LABEL, "subset", "features"
        )
    )
    one_hot_names = [row.name for row in encoder.names().collect()] or ["no_levels"]
    feature_names = [
        *one_hot_names,
        *scaler.moments,
        *(f"{column}_is_missing" for column in scaler.moments),
    ]

    params = Boosting(
        depth=depth, rate=0.03, rounds=rounds, min_leaf_rows=50, max_leaves=31
    )
    train = Examples.of(features_df.where(is_train), LABEL)
    trainers = {
        "logistic": lambda: train.fit(make_logistic_regression()),
        "forest": lambda: train.fit(make_random_forest()),
        "boosted": lambda: boost_on_train(
            features_df, [KEY], LABEL, Logistic(), params
        ),
    }
    predictors = dict(zip(trainers, run_concurrently(spark, *trainers.values())))
    workspace.write("model", partial(predictors["boosted"].save, spark))

    scored = (
        checkpoint(with_scores(features_df, predictors).drop("features"))
        .unpivot([KEY, LABEL, "subset"], list(predictors), "model", "probability")
        .withColumn("predicted", to_indicator(F.col("probability") > 0.5))
    )
    eval_df = scored.where(~is_test)
    group_columns = ["model", "subset"]
    workspace.export_all(
        confusion=confusion_matrix(eval_df, LABEL, "predicted", group_columns),
        class_scores=classification_report(eval_df, LABEL, "predicted", group_columns),
        auc=auc_report(eval_df, LABEL, "probability", group_columns),
        importances=feature_importances(
            spark, predictors["forest"].importances, feature_names
        ),
        submission=scored.where(is_test & (F.col("model") == "boosted")).select(
            KEY, "probability"
        ),
    )
    return scored.select(KEY, "model", "subset", "probability", "predicted")


def pruned_model_importance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, rounds: int = 300
) -> DataFrame:
    """Drop redundant numeric columns, fit boosted trees and rank the features by split count.

    Writes `model`, `importances`, `validation` and `submission`.
    """
    workspace = Workspace(spark, out_dir)
    machines = read_machines(spark, data_dir)
    candidates = numeric_features(machines)
    labelled = machines.where(is_labelled())
    redundant_columns = find_redundant_columns(
        repartition_for_parallelism(labelled), candidates
    )
    feature_columns = [
        column
        for column in find_non_constant_columns(labelled, candidates)
        if column not in redundant_columns
    ]
    features_df = with_features(
        repartition_for_parallelism(with_subsets(machines, [KEY], is_labelled())),
        feature_columns,
    )
    params = Boosting(depth=6, rate=0.08, rounds=rounds, min_leaf_rows=50)
    model = boost_on_train(features_df, [KEY], LABEL, Logistic(), params)
    workspace.write("model", partial(model.save, spark))

    split_counts = dict.fromkeys(candidates, 0) | dict(
        zip(feature_columns, model.per_feature())
    )
    total_splits = max(sum(split_counts.values()), 1)
    importances = create_small_df(
        spark,
        [
            (name, name in redundant_columns, n, n / total_splits)
            for name, n in sorted(split_counts.items(), key=lambda item: -item[1])
        ],
        "feature string, rejected boolean, n_splits bigint, importance double",
    )
    scored = model.score(features_df).withColumn(
        "predicted", to_indicator(F.col("probability") > 0.5)
    )
    workspace.export_all(
        importances=importances.coalesce(1),
        validation=auc_report(scored.where(F.col("subset") == "valid"), LABEL),
        submission=scored.where(F.col("subset") == "test").select(KEY, "predicted"),
    )
    return importances


def machine_cross_validation(
    spark: SparkSession, data_dir: str, trees: int = 40
) -> DataFrame:
    """Estimate a random forest's accuracy by stratified three-fold cross-validation."""
    labelled = read_machines(spark, data_dir).where(is_labelled())
    screen_indicators = {
        f"screen_{level}": to_indicator(F.col("smart_screen") == level)
        for level in KEPT_LEVELS["smart_screen"]
    }
    features_df = with_features(
        repartition_for_parallelism(labelled).withColumns(screen_indicators),
        [*numeric_features(labelled), *screen_indicators],
    )
    with_folds = with_stratified_folds(features_df, [KEY], NUM_FOLDS, by=LABEL)
    examples = Examples.of(with_folds, LABEL, keep=[KEY, LABEL, "fold"])
    predictions = checkpoint(
        cross_val_predict(examples, NUM_FOLDS, lambda: make_random_forest(trees))
    )

    accuracies = fold_accuracies(predictions)
    accuracy_by_fold = F.lit([accuracies.get(fold, 0.0) for fold in range(NUM_FOLDS)])
    return predictions.select(
        KEY,
        LABEL,
        "fold",
        "predicted",
        accuracy_by_fold[F.col("fold")].alias("fold_accuracy"),
        F.lit(fmean(accuracies.values() or [0.0])).alias("mean_accuracy"),
    )


def fit_portable_detector(
    machines: DataFrame, num_buckets: int = LEVEL_BUCKETS
) -> Predictor:
    """Fit a logistic regression on the 'train' subset, bundled with its preprocessing so it can score raw rows.

    Numeric columns get a signed log transform and a missing-value indicator. Features are hashed into
    `num_buckets` buckets, so unseen category levels need no special handling.
    """
    numeric_names = selected_numeric_features(machines)
    select_exprs = []
    for column in numeric_names:
        is_finite = f"abs(double({column})) < double('inf')"
        select_exprs.append(
            f"IF({is_finite}, sign({column}) * log1p(abs(double({column}))), 0) AS _log_{column}"
        )
        select_exprs.append(f"IF({is_finite}, 0, 1) AS _missing_{column}")
    input_columns = [
        *CATEGORICAL_COLUMNS,
        *(
            f"_{prefix}_{column}"
            for column in numeric_names
            for prefix in ("log", "missing")
        ),
    ]
    preprocessor = PipelineModel(
        [
            SQLTransformer(
                statement=f"SELECT *, {', '.join(select_exprs)} FROM __THIS__"
            ),
            FeatureHasher(
                inputCols=input_columns, outputCol="features", numFeatures=num_buckets
            ),
        ]
    )
    predictor = fit_on_train(
        preprocessor.transform(repartition_for_parallelism(machines)),
        LABEL,
        make_logistic_regression(penalty=0.01),
    )
    return Predictor(PipelineModel([*preprocessor.stages, predictor.model]))


def train_detection_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save the `model` used to score incoming machines, and return its probabilities for the existing ones."""
    machines = with_subsets(
        read_machines(spark, data_dir), [KEY], is_labelled(), VALID_SHARE
    )
    predictor = fit_portable_detector(machines)
    Workspace(spark, out_dir).write("model", predictor.save)
    return predictor.score(repartition_for_parallelism(machines)).select(
        KEY, "subset", "probability"
    )


def vote_on_detections(
    spark: SparkSession, prediction_paths: Paths, out_dir: str | None = None
) -> DataFrame:
    """Combine per-model prediction CSV files (machine ID and 0/1 label) by majority vote; writes `submission`."""
    vote_results = checkpoint(
        majority_vote(
            read_csv(spark, prediction_paths, f"{KEY} string, label int"), [KEY]
        )
    )
    Workspace(spark, out_dir).export("submission", vote_results.select(KEY, "label"))
    return vote_results.select(
        KEY, "n_votes", F.coalesce(F.col("votes")[1], F.lit(0)).alias("n_ones"), "label"
    )
