"""Loan approval classifiers that differ in feature encoding and in how they use the predicted probability."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwork.functions.numbers import to_indicator
from siftwork.operators.boosting import (
    BinnedRows,
    Boosting,
    Fit,
    Logistic,
    boost_on_train,
)
from siftwork.operators.encoding import LevelOneHotEncoder, OrdinalEncoder
from siftwork.operators.metrics import (
    auc_report,
    find_balanced_cutoff,
    roc_curve,
    summarize_roc,
)
from siftwork.operators.models import with_features
from siftwork.operators.profiling import profile_columns
from siftwork.operators.reshaping import numeric_columns
from siftwork.operators.splits import with_subsets
from siftwork.operators.statistics import correlations
from siftwork.plans.leads.features import (
    AMOUNT_COLUMNS,
    is_labelled,
    lead_features,
    read_leads,
)
from siftwork.sizing import repartition_for_parallelism
from siftwork.sources.workspace import Workspace, checkpoint

# Response curve parameters: each curve's maximum, and the effort or incentive at which it reaches 63% of that maximum.
MAX_GAIN_PERCENT, EFFORT_SCALE = 20, 5
MAX_EFFORT, INCENTIVE_SCALE = 10, 400_000

RISK_NUMERIC_COLUMNS = (
    "monthly_income",
    "existing_emi",
    "loan_amount",
    "interest_rate",
    "var1",
)


def _score_leads(
    leads: DataFrame,
    feature_columns: Sequence[str],
    params: Boosting,
    keep: Sequence[str] = (),
    stop_early: bool = True,
) -> DataFrame:
    """Split the leads, fit an approval model on the training set, and score every lead with a `probability`."""
    examples = checkpoint(
        with_features(leads, feature_columns).select(
            "lead_id", "approved", *keep, "features"
        )
    )
    split_df = with_subsets(examples, ["lead_id"], is_labelled())
    model = boost_on_train(
        split_df, ["lead_id"], "approved", Logistic(), params, stop_early
    )
    return checkpoint(model.score(split_df).drop("features"))


def _filter_subset(scored: DataFrame, subset: str) -> DataFrame:
    return scored.where(F.col("subset") == subset)


def _save_results(
    workspace: Workspace,
    scored: DataFrame,
    submission_columns: Sequence[str],
    **reports: DataFrame,
) -> DataFrame:
    workspace.export_all(
        validation=auc_report(_filter_subset(scored, "valid"), "approved"),
        submission=_filter_subset(scored, "test").select(
            "lead_id", *submission_columns
        ),
        **reports,
    )
    return scored.drop("approved")


def loan_approval_prediction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, rounds: int = 1_820
) -> DataFrame:
    """Predict loan approval end to end, from raw leads to a submission file.

    Early stopping is disabled because the learning rate is too low to overfit within these rounds.
    Writes `profile` and `correlated_columns` for both datasets, `features`, `validation` and `submission`.
    """
    workspace = Workspace(spark, out_dir)
    leads = read_leads(spark, data_dir)
    features_df, feature_columns = lead_features(leads, workspace)
    params = Boosting(
        depth=3, rate=0.001, rounds=rounds, row_share=0.9, feature_share=0.7
    )
    scored = _score_leads(features_df, feature_columns, params, stop_early=False)

    datasets = leads.withColumn(
        "dataset", F.when(is_labelled(), "train").otherwise("test")
    )
    correlations_df = correlations(
        datasets, numeric_columns(leads, exclude=["approved"]), by=["dataset"]
    )
    return _save_results(
        workspace,
        scored.withColumn("predicted", to_indicator(F.col("probability") > 0.5)),
        ["predicted"],
        profile=profile_columns(datasets, exclude=["lead_id"], by=["dataset"]),
        correlated_columns=correlations_df.where("rejects_b"),
    )


def optimal_effort(probability: Column) -> Column:
    """Return the optimal agent effort for a success probability, or null if the probability is at most 1/21."""
    surplus = (MAX_GAIN_PERCENT + 1) * probability - 1
    return F.when(
        surplus > 0, EFFORT_SCALE * F.log(MAX_GAIN_PERCENT * probability / surplus)
    )


def required_incentive(effort: Column) -> Column:
    """Return the incentive required for the given effort, or null if the effort is null or equals `MAX_EFFORT`."""
    return INCENTIVE_SCALE * F.log(
        F.abs(F.try_divide(F.lit(MAX_EFFORT), MAX_EFFORT - effort))
    )


def lead_incentive_prediction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, rounds: int = 200
) -> DataFrame:
    """Predict each lead's success probability and derive the agent's effort and incentive from it.

    Writes `validation` and `submission`.
    """
    leads = read_leads(spark, data_dir)
    encoder = LevelOneHotEncoder(
        leads, ["source_category", "city_category", "primary_bank_type"]
    )
    params = Boosting(depth=6, rate=0.087, rounds=rounds, min_leaf_rows=100)
    scored = (
        _score_leads(
            encoder.with_vector(repartition_for_parallelism(leads)),
            [*AMOUNT_COLUMNS, "var1", "levels"],
            params,
        )
        .withColumn("effort", optimal_effort(F.col("probability")))
        .withColumn("incentive", required_incentive(F.col("effort")))
    )
    return _save_results(
        Workspace(spark, out_dir), scored, ["probability", "incentive"]
    )


def binary_coded_risk_prediction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, rounds: int = 35
) -> DataFrame:
    """Predict approval, the minority class, from numeric and binary-encoded categorical features.

    Binary encoding keeps the number of columns low. Writes `validation` and `submission`.
    """
    leads = read_leads(spark, data_dir)
    categorical_columns = [
        "gender",
        "city_category",
        "employer_category1",
        "primary_bank_code",
        "lead_source",
    ]
    encoded, bit_columns = OrdinalEncoder(
        leads.where(is_labelled()), categorical_columns
    ).apply_binary(repartition_for_parallelism(leads))
    params = Boosting(depth=6, rate=0.087, rounds=rounds, min_leaf_rows=100)
    with_bits = encoded.withColumn("bits", F.array(*bit_columns))
    scored = _score_leads(
        with_bits, [*bit_columns, *RISK_NUMERIC_COLUMNS], params, keep=["bits"]
    )
    return _save_results(Workspace(spark, out_dir), scored, ["probability"])


def lead_boosted_tree_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, rounds: int = 35
) -> DataFrame:
    """Fit regularised gradient-boosted trees on all labelled leads and export them as a node table for review.

    Trees are built sequentially and margins start at 0, so every node statistic can be recomputed from the leads and
    the preceding trees: the row count `n`, `gradient` (sum of p - approved), `cover` (sum of p(1 - p)), and the split
    `gain` or `leaf_value`. Node k routes values below `threshold` to node 2k, other values to 2k + 1, and missing
    values to 2k if `missing_left`. Writes the CSV `nodes`, and the test set probabilities as `submission`.
    """
    leads = with_features(
        repartition_for_parallelism(read_leads(spark, data_dir)), RISK_NUMERIC_COLUMNS
    )
    tree_constraints = {
        "min_leaf_rows": 1,
        "min_cover": 1.0,
        "min_gain": 0.008,
        "max_leaves": 25,
    }
    params = Boosting(
        depth=6, rate=0.087, rounds=rounds, overlap=False, **tree_constraints
    )
    has_label = is_labelled().eqNullSafe(True)
    loss = Logistic(from_base_rate=False)
    with BinnedRows(
        leads.where(has_label), ["lead_id"], "approved", loss, bins=256
    ) as binned:
        [model] = binned.fit([Fit(params)])

    display_columns = {
        "node": F.col("node").cast("int"),
        "feature": F.get(F.lit(list(RISK_NUMERIC_COLUMNS)), "feature"),
    }
    nodes = model.node_table(spark).withColumns(display_columns)
    submission = model.score(leads.where(~has_label)).select("lead_id", "probability")
    Workspace(spark, out_dir).export_all(nodes=nodes.coalesce(1), submission=submission)
    return nodes


def balanced_cutoff_prediction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rounds: int = 260,
    depth: int = 10,
) -> DataFrame:
    """Classify leads at the cutoff that balances the false positive and false negative rates on the validation set.

    Writes `roc_curve`, `validation` and `submission`.
    """
    leads = read_leads(spark, data_dir)
    categorical_columns = ["employer_category1", "primary_bank_type", "source_category"]
    ordinal_columns = [f"{column}_code" for column in categorical_columns]
    custom_encodings = {
        "city_number": F.regexp_extract("city_code", r"\ACT([0-9]+)\z", 1).try_cast(
            "int"
        ),
        "gender_code": F.when(F.col("gender") == "Male", 1).when(
            F.col("gender") == "Female", 2
        ),
    }
    encoded = (
        OrdinalEncoder(leads, categorical_columns)
        .apply(repartition_for_parallelism(leads), ordinal_columns)
        .withColumns(custom_encodings)
    )
    feature_columns = [
        *custom_encodings,
        *numeric_columns(leads, exclude=["approved"]),
        *ordinal_columns,
    ]
    params = Boosting(depth=depth, rate=0.09, rounds=rounds, min_leaf_rows=100)
    scored = _score_leads(encoded, feature_columns, params, keep=list(custom_encodings))

    curve = checkpoint(
        roc_curve(_filter_subset(scored, "valid"), "approved", "probability")
    )
    cutoff = find_balanced_cutoff(curve)
    predictions = scored.withColumns(
        {
            "cutoff": F.lit(cutoff),
            "predicted": to_indicator(F.col("probability") > cutoff),
        }
    )
    Workspace(spark, out_dir).export_all(
        roc_curve=curve.select("threshold", "fpr", "tpr"),
        validation=summarize_roc(curve),
        submission=_filter_subset(predictions, "test").select("lead_id", "predicted"),
    )
    return predictions.drop("approved")
