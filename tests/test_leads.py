import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from siftwork.operators.splits import folds
from siftwork.plans import leads
from siftwork.plans.leads.approval import optimal_effort, required_incentive
from siftwork.plans.leads.features import AMOUNT_COLUMNS
from siftwork.plans.leads.rates import LINEAR_ONE_HOT_LEVELS, NUMERIC_COLUMNS
from siftwork.sizing import create_small_df
from siftwork.sources.workspace import Workspace
from tests.support import (
    assert_rows,
    auc,
    read_latest_export,
    to_pandas_df,
    read_pandas_df,
    read_rows,
    collect_tuples,
    write_tables,
)

MODEL_JOBS = (
    leads.loan_approval_prediction,
    leads.lead_incentive_prediction,
    leads.binary_coded_risk_prediction,
    leads.balanced_cutoff_prediction,
    leads.blended_rate_regression,
)


def build_linear_inputs(data_dir):
    leads_df = read_pandas_df(data_dir, "loan_leads").dropna(
        subset=["interest_rate", "employer_category2", *NUMERIC_COLUMNS]
    )
    one_hot = {
        f"{column}_{level}": (leads_df[column] == level).astype(float)
        for column, level in LINEAR_ONE_HOT_LEVELS
    }
    return leads_df, leads_df[[*NUMERIC_COLUMNS, "employer_category2"]].assign(
        **one_hot
    )


def reference_elimination_order(features, target):
    """Yield all feature names in recursive feature elimination order, least important first."""
    standardized = (features - features.mean()) / features.std(ddof=0).replace(0, 1)
    while len(standardized.columns):
        importances = np.abs(np.linalg.lstsq(standardized, target - target.mean())[0])
        least_important = standardized.columns[
            np.flatnonzero(importances <= importances.min() + 1e-9)[-1]
        ]
        yield least_important
        standardized = standardized.drop(columns=least_important)


def test_feature_table_encodes_train_and_test_together(spark, tmp_path):
    columns = list(
        read_pandas_df(write_tables(tmp_path, loan_leads=[]), "loan_leads").columns
    )
    train = {
        "lead_id": "a",
        "gender": "Male",
        "dob": "19/01/18",
        "city_code": "CT2",
        "approved": 1,
    }
    amounts = {
        "monthly_income": 100.0,
        "existing_emi": 5.0,
        "loan_amount": 50.0,
        "emi": 10.0,
    }
    test = {
        "lead_id": "b",
        "gender": "male",
        "dob": "31/02/17",
        "city_code": "CT10",
        "monthly_income": 0.0,
    }
    pd.DataFrame([train | amounts], columns=columns).to_csv(
        tmp_path / "train.csv", index=False
    )
    pd.DataFrame([test], columns=columns[:-1]).to_csv(
        tmp_path / "test.csv", index=False
    )

    result = leads.build_lead_features(
        spark, str(tmp_path / "train.csv"), str(tmp_path / "test.csv"), tmp_path / "out"
    )
    assert_rows(
        result,
        [
            ("a", 1, None, 1, None, 5.0, 0.5, 85.0, 1, 0, ["gender_Male"]),
            ("b", 0, None, None, None, None, None, None, 0, 1, ["gender_male"]),
        ],
    )
    features_df = Workspace(spark, tmp_path / "out").load("features")
    assert_rows(
        features_df.select("gender_Male", "gender_male__2", "approved"),
        [(1, 0, 1), (0, 1, None)],
    )


def test_variance_inflation_matches_least_squares(spark, data_dir):
    amounts_df = read_pandas_df(data_dir, "loan_leads")[list(AMOUNT_COLUMNS)].dropna()
    expected = []
    for column in AMOUNT_COLUMNS:
        rss = np.linalg.lstsq(amounts_df.drop(columns=column), amounts_df[column])[1][0]
        expected.append(
            (column, len(amounts_df), (amounts_df[column] ** 2).sum() / rss)
        )
    assert_rows(leads.lead_variance_inflation(spark, data_dir), expected)


def test_variance_inflation_is_null_for_collinear_columns(spark, data_dir, tmp_path):
    rows = [
        {**row, "emi": row["loan_amount"] and row["loan_amount"] / 7}
        for row in read_rows(data_dir, "loan_leads")
    ]
    assert (
        to_pandas_df(
            leads.lead_variance_inflation(
                spark, write_tables(tmp_path, loan_leads=rows)
            )
        )
        .vif.isna()
        .all()
    )


@pytest.mark.parametrize("size", [25, 2000])
def test_feature_elimination_matches_refitting(spark, data_dir, tmp_path, size):
    input_dir = write_tables(
        tmp_path, loan_leads=read_rows(data_dir, "loan_leads")[:size]
    )
    leads_df, features = build_linear_inputs(input_dir)
    order = list(reference_elimination_order(features, leads_df.interest_rate))
    expected = [
        (feature, max(8 - position, 1)) for position, feature in enumerate(order)
    ]
    assert_rows(leads.rate_feature_elimination(spark, input_dir), expected)


def test_feature_count_search_matches_refitting_on_each_fold(spark, data_dir):
    leads_df, features = build_linear_inputs(data_dir)
    keys_df = create_small_df(spark, zip(leads_df.lead_id), "lead_id string")
    fold_ids = leads_df.lead_id.map(
        dict(collect_tuples(keys_df.withColumn("fold", folds(keys_df, ["lead_id"], 3))))
    )
    target, mse = leads_df.interest_rate, np.zeros(13)
    for held_out in (fold_ids == fold for fold in range(3)):
        order = list(
            reference_elimination_order(features[~held_out], target[~held_out])
        )
        for size in range(1, 13):
            design = features[order[-size:]].assign(intercept=1.0)
            coefficients = np.linalg.lstsq(design[~held_out], target[~held_out])[0]
            mse[size] += (
                (design[held_out] @ coefficients - target[held_out]) ** 2
            ).sum() / len(leads_df)
    result = leads.rate_feature_count_search(spark, data_dir).drop("features")
    assert_rows(
        result,
        [(size, mse[size], size == 1 + mse[1:].argmin()) for size in range(1, 13)],
    )


def test_regression_f_score_matches_correlation_formula(spark, data_dir):
    leads_df = read_pandas_df(data_dir, "loan_leads")
    result = to_pandas_df(leads.rate_k_best_features(spark, data_dir)).set_index(
        "feature"
    )
    for column in NUMERIC_COLUMNS:
        r = leads_df[column].corr(leads_df.interest_rate)
        n = len(leads_df.dropna(subset=[column, "interest_rate"]))
        assert result.f_score[column] == pytest.approx(r**2 / (1 - r**2) * (n - 2))
    assert set(result[result.selected].index) == set(result.f_score.nlargest(5).index)


def test_joint_density_is_a_mean_of_product_kernels(spark, small_dir):
    columns = ["loan_amount", "interest_rate"]
    leads_df = read_pandas_df(small_dir, "loan_leads").dropna(subset=columns)
    result = to_pandas_df(leads.lead_joint_density(spark, small_dir, points=5))
    has_variance = (leads_df.groupby("source_category")[columns].nunique() > 1).all(
        axis=1
    )
    assert len(result) == 25 * has_variance.sum()
    for point in result.itertuples():
        values = leads_df.loc[
            leads_df.source_category == point.source_category, columns
        ]
        bandwidths = values.std() * len(values) ** (-1 / 6)
        squared_distances = (
            (values - [point.loan_amount_at, point.interest_rate_at]) / bandwidths
        ) ** 2
        expected = np.exp(-squared_distances.sum(axis=1) / 2).mean() / (
            2 * math.pi * bandwidths.prod()
        )
        assert point.density == pytest.approx(expected, rel=1e-9, abs=0)


def test_holdout_splits_are_exact_unbiased_and_deterministic(spark, data_dir, tmp_path):
    result = leads.lead_holdout_splits(spark, data_dir)
    leads_df = (
        to_pandas_df(result)
        .merge(read_pandas_df(data_dir, "loan_leads"))
        .sort_values("lead_id")
    )
    assert leads_df.approved.isin([0, 1]).all()
    assert (leads_df.exact_subset == "train").sum() == len(leads_df) * 4 // 5
    groups = [
        group
        for column in ("approved", "source_category")
        for _, group in leads_df.groupby(column)
    ]
    for group in [leads_df, leads_df[: len(leads_df) // 2], *groups]:
        for split in (group.exact_subset, group.chance_subset):
            assert (
                abs((split == "train").sum() - 0.8 * len(group))
                <= 2.5 * len(group) ** 0.5 + 1
            )
    reordered_dir = write_tables(
        tmp_path, loan_leads=reversed(read_rows(data_dir, "loan_leads"))
    )
    assert_rows(leads.lead_holdout_splits(spark, reordered_dir), collect_tuples(result))


def validate_predictions(job, trained, data_dir, min_auc):
    leads_df = read_pandas_df(data_dir, "loan_leads")
    predictions, out_dir = trained(job)
    result = predictions.merge(leads_df, on="lead_id")
    is_labelled = result.approved.isin([0, 1])
    validation = result[result.subset == "valid"]
    assert len(result) == len(leads_df)
    assert result.probability.between(0, 1).all()
    assert ((result.subset == "test") == ~is_labelled).all()
    assert (result.subset == "train").sum() == is_labelled.sum() * 4 // 5
    assert read_latest_export(out_dir, "validation").auc[0] == pytest.approx(
        auc(validation.approved, validation.probability)
    )
    assert auc(validation.approved, validation.probability) >= min_auc
    assert set(read_latest_export(out_dir, "submission").lead_id) == set(
        result.lead_id[~is_labelled]
    )
    return result


def test_approval_prediction(trained, large_dir):
    result = validate_predictions(
        leads.loan_approval_prediction, trained, large_dir, 0.62
    )
    _, out_dir = trained(leads.loan_approval_prediction)
    assert (result.predicted == (result.probability > 0.5)).all()
    assert result.probability.mean() == pytest.approx(result.approved.mean(), rel=0.15)
    assert set(read_latest_export(out_dir, "profile").dataset) == {"train", "test"}
    assert (read_latest_export(out_dir, "correlated_columns").correlation > 0.9).all()


def test_incentive_prediction(trained, large_dir):
    result = validate_predictions(
        leads.lead_incentive_prediction, trained, large_dir, 0.65
    )
    assert result.probability.mean() == pytest.approx(result.approved.mean(), rel=0.15)
    assert (result.effort.isna() == (result.probability <= 1 / 21)).all()


def test_validation_labels_do_not_leak_into_predictions(spark, data_dir, tmp_path):
    before = leads.lead_incentive_prediction(spark, data_dir, rounds=20).toArrow()
    validation_ids = {
        row["lead_id"] for row in before.to_pylist() if row["subset"] == "valid"
    }
    rows = read_rows(data_dir, "loan_leads")
    flipped = [
        (
            {**row, "approved": 1 - row["approved"]}
            if row["lead_id"] in validation_ids
            else row
        )
        for row in rows
    ]
    after = leads.lead_incentive_prediction(
        spark, write_tables(tmp_path, loan_leads=flipped), rounds=20
    )
    assert_rows(after, collect_tuples(before))


def test_effort_and_incentive(spark):
    probabilities_df = create_small_df(
        spark, [[1.0], [0.5], [0.04]], "p double"
    ).withColumn("effort", optimal_effort(F.col("p")))
    effort = 5 * math.log(10 / 9.5)
    expected = [
        (1.0, 0.0, 0.0),
        (0.5, effort, 400_000 * math.log(10 / (10 - effort))),
        (0.04, None, None),
    ]
    assert_rows(
        probabilities_df.withColumn("incentive", required_incentive(F.col("effort"))),
        expected,
    )


def test_binary_coded_prediction(trained, large_dir):
    result = validate_predictions(
        leads.binary_coded_risk_prediction, trained, large_dir, 0.65
    )
    expected_bits = pd.Series("", result.index)
    for column in (
        "gender",
        "city_category",
        "employer_category1",
        "primary_bank_code",
        "lead_source",
    ):
        levels = sorted(result[column][result.subset != "test"].dropna().unique())
        codes = [
            levels.index(value) + 1 if value in levels else 0
            for value in result[column]
        ]
        expected_bits += [
            format(code, f"0{len(levels).bit_length()}b") for code in codes
        ]
    assert ["".join(map(str, bits)) for bits in result.bits] == expected_bits.tolist()


def test_balanced_cutoff_prediction(trained, large_dir):
    result = validate_predictions(
        leads.balanced_cutoff_prediction, trained, large_dir, 0.55
    )
    validation = result[result.subset == "valid"]
    positive, negative = (
        validation.probability[validation.approved == label].to_numpy()
        for label in (1, 0)
    )
    cutoff = min(
        validation.probability.unique(),
        key=lambda t: (abs((positive >= t).mean() - (negative < t).mean()), -t),
    )
    assert set(result.cutoff) == {cutoff}
    assert (result.predicted == (result.probability > cutoff)).all()
    assert result.gender_code.equals(result.gender.map({"Male": 1, "Female": 2}))
    assert result.city_number.equals(
        result.city_code.str.removeprefix("CT").astype(float)
    )


def test_blend_outperforms_mean_baseline(trained, large_dir):
    predictions, out_dir = trained(leads.blended_rate_regression)
    result = predictions.merge(read_pandas_df(large_dir, "loan_leads"))
    base_predictions = result[["rate_a", "rate_b", "rate_c"]]
    validation = result[result.subset == "valid"]
    assert np.allclose(result.blended, base_predictions.mean(axis=1))
    assert len(base_predictions.T.drop_duplicates()) == 3
    assert (
        (validation.blended - validation.interest_rate) ** 2
    ).mean() ** 0.5 < 0.6 * validation.interest_rate.std()
    submitted = (
        read_latest_export(out_dir, "submission").set_index("lead_id").interest_rate
    )
    assert submitted.to_dict() == pytest.approx(
        result[result.subset == "test"].set_index("lead_id").blended.to_dict()
    )


def test_grid_search_selects_lowest_rmse(spark, data_dir, tmp_path):
    result = to_pandas_df(leads.rate_grid_search(spark, data_dir, tmp_path, depth=2))
    assert len(result) == 6
    assert np.allclose(result.mean_rmse, np.stack(result.fold_rmse).mean(axis=1))
    assert result.mean_rmse[result.is_best].tolist() == [result.mean_rmse.min()]
    assert (
        result.mean_rmse.min()
        < 0.6 * read_pandas_df(data_dir, "loan_leads").interest_rate.std()
    )
    assert Workspace(spark, tmp_path).latest("model")


def test_forest_tuning_searches_full_grid_and_predicts_unlabelled_rows(
    spark, data_dir, tmp_path
):
    result = to_pandas_df(leads.rate_forest_tuning(spark, data_dir, tmp_path))
    leads_df = read_pandas_df(data_dir, "loan_leads")
    param_names = ["max_leaves", "l2", "min_leaf_rows"]
    assert len(result.drop_duplicates(param_names)) == len(result) == 60
    assert np.allclose(result.mean_mse, np.stack(result.fold_mse).mean(axis=1))
    assert result.index[result.is_best].tolist() == [
        result.sort_values(["mean_mse", *param_names]).index[0]
    ]
    assert result.mean_mse.min() < 0.36 * leads_df.interest_rate.var()
    for varied_param in param_names:
        assert (
            result.groupby([name for name in param_names if name != varied_param])
            .mean_mse.nunique()
            .max()
            > 1
        )
    assert read_latest_export(tmp_path, "best").rmse.tolist() == pytest.approx(
        [result.mean_mse.min() ** 0.5]
    )
    assert set(read_latest_export(tmp_path, "submission").dropna().lead_id) == set(
        leads_df.lead_id[leads_df.interest_rate.isna()]
    )


def test_partial_dependence_decreases_with_grade(spark, data_dir):
    labelled_df = read_pandas_df(data_dir, "loan_leads").dropna(subset="interest_rate")
    result = to_pandas_df(leads.rate_partial_dependence(spark, data_dir)).sort_values(
        "point"
    )
    assert len(result) == 30
    assert set(result.n) == {len(labelled_df)}
    for feature, curve in result.groupby("feature"):
        assert np.allclose(
            curve.grid_value,
            np.linspace(*labelled_df[feature].quantile([0.05, 0.95]), 10),
        )
    predictions_by_grade = result.mean_prediction[result.feature == "var1"].tolist()
    assert predictions_by_grade[-1] < predictions_by_grade[0]
