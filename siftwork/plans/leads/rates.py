"""Interest rate regression for loan leads: feature selection, tuning, model inspection, blending and stacking."""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwork.functions.numbers import finite, to_indicator
from siftwork.operators.boosting import (
    BinnedRows,
    Boosting,
    Ensemble,
    Fit,
    Patience,
    Squared,
    boost_on_train,
    predicted_by,
)
from siftwork.operators.encoding import LevelOneHotEncoder
from siftwork.operators.ensembles import blend_predictions, compare_with_blend, stacked
from siftwork.operators.forests import RegularisedForest, forest_errors
from siftwork.operators.inspection import partial_dependence
from siftwork.operators.metrics import regression_errors
from siftwork.operators.models import Examples, with_features, with_scores
from siftwork.operators.profiling import find_non_constant_columns
from siftwork.operators.splits import folds, with_subsets
from siftwork.operators.statistics import (
    cross_validate_elimination,
    eliminate_features,
    regression_f_scores,
    select_k_best,
)
from siftwork.operators.tuning import fit_boosting_by_fold, grid_search, mean_error
from siftwork.plans.leads.features import read_leads
from siftwork.sizing import create_small_df, repartition_for_parallelism
from siftwork.sources.delimited import read_csv
from siftwork.sources.workspace import Workspace, checkpoint

RATE_COLUMN = "interest_rate"
NUMERIC_COLUMNS = (
    "monthly_income",
    "existing_emi",
    "loan_amount",
    "loan_period",
    "var1",
)
CATEGORICAL_COLUMNS = ("city_category", "employer_category1")
NUM_FOLDS = 3
GRID_RATES = (0.01, 0.1, 1.0)
GRID_ROUNDS = (20, 40)
FOREST_GRID = {
    "max_leaves": (1_000, *range(1_200, 2_001, 100)),
    "l2": (0.1, 0.2, 0.3),
    "min_leaf_rows": (5, 10),
}

# Omit one reference level per categorical column to avoid collinearity with the linear model's intercept.
LINEAR_ONE_HOT_LEVELS = (
    ("city_category", "B"),
    ("city_category", "C"),
    ("employer_category1", "B"),
    ("employer_category1", "C"),
    ("gender", "Male"),
    ("contacted", "Y"),
)


def _read_cleaned_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_leads(spark, data_dir).withColumn(RATE_COLUMN, finite(RATE_COLUMN))


def _with_one_hot(
    leads: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS
) -> tuple[DataFrame, list[str]]:
    return LevelOneHotEncoder(leads, columns).with_vector(
        repartition_for_parallelism(leads)
    ), [*NUMERIC_COLUMNS, "levels"]


def _assign_folds(leads: DataFrame, features_df: DataFrame) -> Examples:
    """Return the rows of `features_df` with a non-null rate as examples, each assigned to a cross-validation fold."""
    fold = folds(leads.dropna(subset=RATE_COLUMN), ["lead_id"], NUM_FOLDS)
    return Examples.of(
        features_df.dropna(subset=RATE_COLUMN).withColumn("fold", fold),
        RATE_COLUMN,
        keep=["fold"],
    )


def _prepare_linear_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    indicators = {
        f"{column}_{level}": to_indicator(F.col(column) == level)
        for column, level in LINEAR_ONE_HOT_LEVELS
    }
    return _read_cleaned_leads(spark, data_dir).withColumns(indicators), [
        *NUMERIC_COLUMNS,
        "employer_category2",
        *indicators,
    ]


def rate_k_best_features(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Rank features by univariate F-score against the interest rate and select the top `k`."""
    return select_k_best(
        regression_f_scores(*_prepare_linear_inputs(spark, data_dir), RATE_COLUMN),
        "f_score",
        k,
    )


def rate_feature_elimination(
    spark: SparkSession, data_dir: str, num_features: int = 5
) -> DataFrame:
    """Run recursive feature elimination on a linear model of the interest rate until `num_features` remain."""
    return eliminate_features(
        *_prepare_linear_inputs(spark, data_dir), RATE_COLUMN, num_features
    )


def rate_feature_count_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use cross-validation to choose how many features recursive feature elimination should keep."""
    leads, feature_columns = _prepare_linear_inputs(spark, data_dir)
    fold = folds(
        leads.dropna(subset=[RATE_COLUMN, *feature_columns]), ["lead_id"], NUM_FOLDS
    )
    return cross_validate_elimination(
        leads, feature_columns, RATE_COLUMN, fold, NUM_FOLDS
    )


def _split_leads_with_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every lead with its `subset` and a `features` vector that excludes constant columns."""
    leads = _read_cleaned_leads(spark, data_dir)
    hashed = leads.withColumns({name: F.xxhash64(name) for name in CATEGORICAL_COLUMNS})
    non_constant_columns = find_non_constant_columns(
        hashed, [*NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS]
    )
    encoded, candidates = _with_one_hot(
        leads, [name for name in CATEGORICAL_COLUMNS if name in non_constant_columns]
    )
    feature_columns = [
        name
        for name in candidates
        if name in non_constant_columns or name not in NUMERIC_COLUMNS
    ]
    features_df = checkpoint(
        with_features(encoded, feature_columns).select(
            "lead_id", RATE_COLUMN, "features"
        )
    )
    return with_subsets(features_df, ["lead_id"], F.col(RATE_COLUMN).isNotNull())


def _make_regressors(rounds: int) -> dict[str, Boosting]:
    return {
        "rate_a": Boosting(depth=4, rate=0.15, rounds=rounds),
        "rate_b": Boosting(
            depth=6, rate=0.09, rounds=rounds, row_share=0.8, max_leaves=25
        ),
        "rate_c": Boosting(
            depth=2, rate=0.3, rounds=rounds, feature_share=0.7, penalty=10.0
        ),
    }


def blended_rate_regression(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, rounds: int = 1_000
) -> DataFrame:
    """Fit three boosted interest rate regressors with different hyperparameters and average their predictions.

    Writes each model's test predictions, their average per lead as `submission`, and `validation`.
    """
    leads = _split_leads_with_features(spark, data_dir)
    configs = _make_regressors(rounds)
    labelled = leads.where(F.col("subset") != "test")
    is_valid = F.col("subset") == "valid"
    with BinnedRows(
        labelled, ["lead_id"], RATE_COLUMN, Squared(), fold=is_valid, unseen=1
    ) as binned:
        models = binned.fit(
            [
                Fit(config, held_out=1, patience=Patience.for_rate(config.rate))
                for config in configs.values()
            ]
        )
    predictors = {
        name: model.first(model.best_round) for name, model in zip(configs, models)
    }
    scored = checkpoint(
        with_scores(leads, predictors).select(
            "lead_id", "subset", RATE_COLUMN, *configs
        )
    )

    workspace = Workspace(spark, out_dir)
    test = scored.where(F.col("subset") == "test")
    prediction_paths = workspace.export_all(
        **{
            name: test.select("lead_id", F.col(name).alias(RATE_COLUMN))
            for name in configs
        }
    )
    test_predictions = read_csv(
        spark, prediction_paths, f"lead_id string, {RATE_COLUMN} double"
    )
    valid_predictions = scored.where(F.col("subset") == "valid").unpivot(
        ["lead_id", RATE_COLUMN], list(configs), "model", "predicted"
    )
    workspace.export_all(
        submission=blend_predictions(test_predictions, ["lead_id"], RATE_COLUMN),
        validation=compare_with_blend(
            valid_predictions, ["lead_id"], RATE_COLUMN, "predicted", list(configs)
        ),
    )
    return scored.drop(RATE_COLUMN).withColumn(
        "blended", sum(map(F.col, configs)) / len(configs)
    )


def stacked_rate_regression(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, rounds: int = 50
) -> DataFrame:
    """Stack three boosted interest rate regressors, with weights learned from out-of-fold predictions.

    Training leads are scored by models fitted on the other two folds, and all other leads by models fitted on the
    full training set. All twelve models are trained in the same passes over the data. Predictions are null if there
    are fewer training leads than folds.
    Writes `validation` and `submission`.
    """
    leads = _split_leads_with_features(spark, data_dir)
    configs = _make_regressors(rounds)
    is_train = F.col("subset") == "train"
    leads = leads.withColumn(
        "fold", F.when(is_train, folds(leads.where(is_train), ["lead_id"], NUM_FOLDS))
    )
    with BinnedRows(
        leads.where(is_train), ["lead_id"], RATE_COLUMN, Squared(), F.col("fold")
    ) as binned:
        has_enough_rows = F.lit(binned.moments_without(None)[0] >= NUM_FOLDS)
        models = fit_boosting_by_fold(
            binned, list(configs.values()), [*range(NUM_FOLDS), None]
        )
    model_index = F.coalesce("fold", F.lit(NUM_FOLDS))
    predictions = {
        name: F.when(has_enough_rows, predicted_by(fold_models, model_index))
        for name, fold_models in zip(configs, models)
    }
    scored = checkpoint(leads.withColumns(predictions).drop("features"))
    scored = scored.withColumn(
        "stacked", stacked(scored.where(is_train), list(configs), RATE_COLUMN)
    )

    valid_predictions = scored.where(F.col("subset") == "valid").unpivot(
        RATE_COLUMN, [*configs, "stacked"], "model", "predicted"
    )
    Workspace(spark, out_dir).export_all(
        validation=regression_errors(
            valid_predictions, RATE_COLUMN, "predicted", by=["model"]
        ),
        submission=scored.where(F.col("subset") == "test").select(
            "lead_id", F.col("stacked").alias(RATE_COLUMN)
        ),
    )
    return scored.drop(RATE_COLUMN)


def _held_out_rmse(model: Ensemble) -> float | None:
    return model.held_out_losses[-1] and math.sqrt(model.held_out_losses[-1])


def rate_grid_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, depth: int = 3
) -> DataFrame:
    """Tune a boosted regressor's learning rate and number of rounds by cross-validation; saves the refitted `model`.

    A model with fewer rounds is a prefix of one with more, so each learning rate is trained only once per fold.
    """
    leads = _read_cleaned_leads(spark, data_dir).dropna(subset=RATE_COLUMN)
    fold = folds(leads, ["lead_id"], NUM_FOLDS)
    configs = [Boosting(depth, rate, max(GRID_ROUNDS)) for rate in GRID_RATES]
    with BinnedRows(
        with_features(*_with_one_hot(leads)), ["lead_id"], RATE_COLUMN, Squared(), fold
    ) as binned:
        models = dict(
            zip(GRID_RATES, fit_boosting_by_fold(binned, configs, range(NUM_FOLDS)))
        )
        cv_errors = {
            (rate, rounds): [
                _held_out_rmse(model.first(rounds)) for model in fold_models
            ]
            for rounds in GRID_ROUNDS
            for rate, fold_models in models.items()
        }
        best_params = min(
            cv_errors, key=lambda params: mean_error(cv_errors[params]) or 0.0
        )
        [best_model] = binned.fit([Fit(Boosting(depth, *best_params))])
    Workspace(spark, out_dir).write("model", partial(best_model.save, spark))
    return create_small_df(
        spark,
        [
            (*params, fold_errors, mean_error(fold_errors), params == best_params)
            for params, fold_errors in cv_errors.items()
        ],
        "learning_rate double, rounds int, fold_rmse array<double>, mean_rmse double, is_best boolean",
    )


def rate_forest_tuning(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tune a regularised forest's maximum leaf count, L2 penalty and minimum leaf size by cross-validated grid search.

    Writes the best hyperparameters and their RMSE as `best`, refits on all leads with a known rate, and writes
    predictions for the remaining leads as `submission`.
    """
    leads = _read_cleaned_leads(spark, data_dir)
    features_df = with_features(*_with_one_hot(leads))
    examples = _assign_folds(leads, features_df)
    trials = grid_search(
        examples, NUM_FOLDS, FOREST_GRID, forest_errors, shared=["max_leaves", "l2"]
    )
    best_params, _ = min(trials, key=lambda trial: mean_error(trial[1]) or 0.0)
    cv_results = create_small_df(
        spark,
        [
            (
                *params.values(),
                fold_errors,
                mean_error(fold_errors),
                params == best_params,
            )
            for params, fold_errors in trials
        ],
        "max_leaves int, l2 double, min_leaf_rows int, fold_mse array<double>, mean_mse double, is_best boolean",
    )
    forest = RegularisedForest(
        examples, best_params["max_leaves"], best_params["min_leaf_rows"]
    )
    predictions = forest.predict(
        features_df.where(F.col(RATE_COLUMN).isNull()),
        [(best_params["max_leaves"], best_params["l2"])],
        "predictions",
    )
    Workspace(spark, out_dir).export_all(
        best=cv_results.where("is_best")
        .select(*FOREST_GRID, F.sqrt("mean_mse").alias("rmse"))
        .coalesce(1),
        submission=predictions.select(
            "lead_id", F.col("predictions")[0].alias(RATE_COLUMN)
        ),
    )
    return cv_results


def rate_partial_dependence(
    spark: SparkSession, data_dir: str, rounds: int = 1_000
) -> DataFrame:
    """Compute the partial dependence of the predicted interest rate on income, loan period and grade (`var1`)."""
    leads, feature_columns = _with_one_hot(
        _read_cleaned_leads(spark, data_dir).dropna(subset=RATE_COLUMN)
    )
    train = with_features(leads, feature_columns).withColumn("subset", F.lit("train"))
    model = boost_on_train(
        train,
        ["lead_id"],
        RATE_COLUMN,
        Squared(),
        Boosting(depth=4, rate=0.15, rounds=rounds),
    )
    return partial_dependence(
        model, leads, feature_columns, swept=["monthly_income", "loan_period", "var1"]
    )
