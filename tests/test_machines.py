import math
from itertools import combinations

import numpy as np
import pytest

from siftwork.plans import machines
from siftwork.plans.machines.features import KEY, LABEL, validate_feature_schema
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
    machines.malware_detection_models,
    machines.pruned_model_importance,
    machines.machine_cross_validation,
)


def select_numeric_features(pdf):
    return pdf.select_dtypes("number").drop(columns=LABEL)


def f_survival_function(f_score, dof):
    """Return the upper-tail probability of F(1, dof) by integrating the Student's t density."""
    t = np.linspace(0, f_score**0.5, 200_001)
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(
        dof * math.pi
    )
    return 1 - 2 * np.trapezoid(scale * (1 + t**2 / dof) ** (-(dof + 1) / 2), t)


def test_correlations_use_pairwise_complete_rows(spark, data_dir):
    numeric_pdf = read_pandas_df(data_dir, "machines").select_dtypes("number")
    expected = []
    for a, b in combinations(numeric_pdf.columns, 2):
        complete_rows = numeric_pdf[[a, b]].dropna()
        r = (
            complete_rows[a].corr(complete_rows[b])
            if (complete_rows.nunique() > 1).all()
            else None
        )
        expected.append((a, b, len(complete_rows), r, bool(r and r > 0.9)))
    assert_rows(machines.machine_correlations(spark, data_dir), expected)


def test_scaling_is_fitted_on_training_rows(spark, data_dir):
    pdf = read_pandas_df(data_dir, "machines")
    features = select_numeric_features(pdf)
    train = select_numeric_features(pdf[pdf[LABEL].notna()])
    scaled = ((features - train.mean()) / train.std(ddof=0).replace(0, 1)).fillna(0)
    expected = zip(
        pdf[KEY],
        scaled.to_numpy().tolist(),
        features.isna().astype(int).to_numpy().tolist(),
    )
    assert_rows(machines.machine_scaled_features(spark, data_dir), expected)


def test_selects_k_best_features_by_anova(spark, data_dir):
    labeled_pdf = read_pandas_df(data_dir, "machines").query(f"{LABEL} in (0, 1)")
    result = to_pandas_df(
        machines.machine_k_best_features(spark, data_dir)
    ).sort_values("place")
    for row in result.itertuples():
        values = labeled_pdf[row.feature].dropna()
        ss_within = (
            (values - values.groupby(labeled_pdf[LABEL]).transform("mean")) ** 2
        ).sum()
        assert row.n == len(values)
        assert math.isnan(row.f_score) == (ss_within == 0)
        if ss_within:
            f_score = (
                (((values - values.mean()) ** 2).sum() - ss_within)
                / ss_within
                * (row.n - 2)
            )
            assert (row.f_score, row.p_value) == pytest.approx(
                (f_score, f_survival_function(f_score, row.n - 2)), abs=1e-7
            )
    assert result.place.tolist() == list(range(1, 19))
    assert result.selected.tolist() == [True] * 5 + [False] * 13
    assert result.f_score.fillna(-1).is_monotonic_decreasing


def test_selects_k_best_features_by_chi_squared(spark, data_dir):
    labeled_pdf = read_pandas_df(data_dir, "machines").query(f"{LABEL} in (0, 1)")
    result = to_pandas_df(
        machines.machine_chi_squared_features(spark, data_dir)
    ).set_index("feature")
    assert math.isnan(result.chi_squared["is_beta"])
    assert result.selected.sum() == 5
    for feature in ("is_gamer", "av_products_installed", "core_count"):
        class_stats = labeled_pdf.groupby(LABEL)[feature].agg(["sum", "count"])
        expected = class_stats["count"] * labeled_pdf[feature].mean()
        score = ((class_stats["sum"] - expected) ** 2 / expected).sum()
        assert result.chi_squared[feature] == pytest.approx(score)
        assert result.p_value[feature] == pytest.approx(math.erfc(math.sqrt(score / 2)))


def test_pruned_table_excludes_rejected_columns(spark, data_dir, tmp_path):
    profile = to_pandas_df(machines.machine_column_profile(spark, data_dir, tmp_path))
    expected_columns = {KEY, LABEL, *profile.column_name[profile.verdict == "keep"]}
    assert set(Workspace(spark, tmp_path).load("pruned").columns) == expected_columns


def test_train_and_test_tables_share_feature_schema(spark, data_dir, tmp_path):
    n_flags = machines.machine_feature_table(spark, data_dir, tmp_path).first().n_flags
    train_df, test_df = (
        Workspace(spark, tmp_path).load(name) for name in ("train", "test")
    )
    assert train_df.columns == [*test_df.columns, LABEL]
    assert len(test_df.columns) == 1 + 12 + n_flags
    assert train_df.count() + test_df.count() == len(read_rows(data_dir, "machines"))
    with pytest.raises(ValueError):
        validate_feature_schema(train_df, test_df.drop("ram_mb"))


def test_folds_and_holdout_are_stratified(spark, data_dir, tmp_path):
    result = machines.machine_stratified_folds(spark, data_dir)
    result_pdf = to_pandas_df(result)
    for _, class_rows in result_pdf.groupby(LABEL):
        fold_sizes = np.bincount(class_rows.fold, minlength=3)
        assert (class_rows.subset == "valid").sum() == (
            33 * len(class_rows) + 50
        ) // 100
        assert np.ptp(fold_sizes) <= 1
    assert len(result_pdf.groupby(["subset", "fold"])) == 6
    reordered_dir = write_tables(
        tmp_path, machines=reversed(read_rows(data_dir, "machines"))
    )
    assert_rows(
        machines.machine_stratified_folds(spark, reordered_dir), collect_tuples(result)
    )


def test_all_detection_models_meet_auc_threshold(trained, large_dir):
    predictions, out_dir = trained(machines.malware_detection_models)
    pdf = read_pandas_df(large_dir, "machines")
    result = predictions.merge(pdf[[KEY, LABEL]])
    assert len(result) == 3 * len(pdf)
    assert (result.groupby(KEY).subset.nunique() == 1).all()
    reported_auc = read_latest_export(out_dir, "auc").set_index(["model", "subset"]).auc
    for model, validation_pdf in result[result.subset == "valid"].groupby("model"):
        assert reported_auc[model, "valid"] == pytest.approx(
            auc(validation_pdf[LABEL], validation_pdf.probability)
        )
        assert reported_auc[model, "valid"] >= 0.62
        assert (
            (
                validation_pdf[LABEL].value_counts() - 0.33 * pdf[LABEL].value_counts()
            ).abs()
            <= 1
        ).all()
    assert len(read_latest_export(out_dir, "class_scores")) == 12
    assert read_latest_export(out_dir, "importances").importance.sum() == pytest.approx(
        1
    )
    assert len(read_latest_export(out_dir, "submission")) == pdf[LABEL].isna().sum()


def test_split_counts_exclude_correlated_features(trained, large_dir):
    importances, out_dir = trained(machines.pruned_model_importance)
    result = importances.set_index("feature")
    corr = select_numeric_features(
        read_pandas_df(large_dir, "machines").dropna(subset=LABEL)
    ).corr()
    assert set(result.index[result.rejected]) == set(
        corr.columns[(np.triu(corr.fillna(0), 1) > 0.9).any(axis=0)]
    )
    assert result.n_splits[result.rejected].sum() == result.n_splits["is_beta"] == 0
    assert result.n_splits[["av_products_installed", "ram_mb"]].min() > 0
    assert result.importance.sum() == pytest.approx(1)
    assert read_latest_export(out_dir, "importances").importance.is_monotonic_decreasing


def test_cross_validation_reports_per_fold_accuracy(trained):
    result, _ = trained(machines.machine_cross_validation)
    accuracy = (result.predicted == result[LABEL]).groupby(result.fold).mean()
    assert np.allclose(result.fold_accuracy, accuracy[result.fold])
    assert np.allclose(result.mean_accuracy, accuracy.mean())
    assert accuracy.mean() >= 0.59
