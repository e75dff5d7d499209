"""Test boosted trees against a reference implementation, and the jobs that publish, resume and stack models."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from siftwork.operators import sums
from siftwork.operators.boosting import (
    BinnedRows,
    Boosting,
    Ensemble,
    Fit,
    Logistic,
    Softmax,
    Squared,
    boost_on_train,
    training,
)
from siftwork.operators.models import with_features
from siftwork.plans import leads, texts
from siftwork.plans.leads.approval import RISK_NUMERIC_COLUMNS
from tests.support import (
    auc,
    read_latest_export,
    to_pandas_df,
    read_pandas_df,
    read_rows,
    write_tables,
)

RNG = np.random.default_rng(0)
VALUES = RNG.integers(-3, 5, (600, 6)) * (
    RNG.random((600, 6)) < [1, 1, 0.5, 0.3, 0.1, 0.1]
).astype(float)
VALUES[RNG.random(VALUES.shape) < [0.2, 0.1, 0, 0, 0, 0]] = np.nan
TARGET = np.where(np.isnan(VALUES), [4, -3, 0, 0, 0, 0], VALUES) @ [
    1,
    -1,
    1,
    0,
    0,
    0,
] + RNG.normal(size=600)
CASES = {
    "squared": (Squared(), TARGET),
    "logistic": (Logistic(), TARGET > 1),
    "softmax": (Softmax(3), np.digitize(TARGET, [0, 3])),
}


def create_training_df(spark, labels, num_partitions=3):
    columns = {f"x{i}": column for i, column in enumerate(VALUES.T)}
    table = pa.table(
        {"id": np.arange(len(labels)), "y": labels.astype(float), **columns}
    )
    return with_features(
        spark.createDataFrame(table).repartition(num_partitions), list(columns)
    )


def reference_tree(gradient, hessian, params):
    """Grow a tree leaf-wise, trying every threshold and missing-value direction; return per-row margin updates."""

    def soft_threshold_gradient(mask):
        return np.sign(gradient[mask].sum()) * max(
            abs(gradient[mask].sum()) - params.lasso, 0
        )

    def score_leaf(mask):
        is_valid = (
            mask.sum() >= params.min_leaf_rows
            and hessian[mask].sum() >= params.min_cover
        )
        return (
            soft_threshold_gradient(mask) ** 2 / (hessian[mask].sum() + params.penalty)
            if is_valid
            else -np.inf
        )

    left_masks = [
        (x < threshold) | (np.isnan(x) & missing_left)
        for x in VALUES.T
        for threshold in np.unique(x)
        for missing_left in (False, True)
    ]
    leaves = {1: np.ones(len(VALUES), bool)}
    while len(leaves) < params.max_leaves:
        splittable = [(n, mask) for n, mask in leaves.items() if n < 2**params.depth]
        splits = [
            (n, mask & left_mask, mask & ~left_mask)
            for n, mask in splittable
            for left_mask in left_masks
        ]
        gains = [
            score_leaf(left) + score_leaf(right) - score_leaf(leaves[n])
            for n, left, right in splits
        ]
        if max(gains, default=0) <= params.min_gain:
            break
        node, *children = splits[np.argmax(gains)]
        del leaves[node]
        leaves |= dict(enumerate(children, 2 * node))
    steps = [
        soft_threshold_gradient(mask) / (hessian[mask].sum() + params.penalty) * mask
        for mask in leaves.values()
    ]
    return -params.rate * sum(steps)


@pytest.mark.parametrize("case", CASES)
def test_trees_match_exhaustive_search(spark, case):
    (loss, labels), regularization = CASES[case], {
        "min_cover": 4,
        "min_gain": 0.5,
        "penalty": 2,
        "lasso": 0.3,
        "max_leaves": 6,
    }
    train_df = create_training_df(spark, labels)
    params = Boosting(3, 0.5, 2, min_leaf_rows=25, overlap=False, **regularization)
    with BinnedRows(train_df, ["id"], "y", loss) as binned:
        [model] = binned.fit([Fit(params)])
    margins = np.full((loss.outputs, len(labels)), loss.start(labels.mean()))
    for _ in range(params.rounds):
        margins = margins + [
            reference_tree(*grad_hess, params)
            for grad_hess in zip(*loss.derivatives(margins, labels))
        ]
    predicted = (
        to_pandas_df(model.score(train_df, "predicted").select("id", "predicted"))
        .sort_values("id")
        .predicted
    )
    assert np.vstack(predicted) == pytest.approx(loss.predictions(margins).T, abs=1e-6)
    assert model.train_losses[-1] == pytest.approx(loss.values(margins, labels).mean())


@pytest.mark.parametrize("case", CASES)
def test_loss_derivatives_match_finite_differences(case):
    loss, labels = CASES[case]
    margins = np.random.default_rng(1).normal(size=(loss.outputs, len(labels)))
    step = 1e-4 * np.eye(loss.outputs, 1)
    loss_minus, loss_center, loss_plus = (
        loss.values(margins + n * step, labels) / (2 if case == "squared" else 1)
        for n in (-1, 0, 1)
    )
    gradient, hessian = loss.derivatives(margins, labels)
    assert gradient[0] == pytest.approx((loss_plus - loss_minus) / 2e-4, abs=1e-6)
    assert hessian[0] == pytest.approx(
        (loss_plus - 2 * loss_center + loss_minus) / 1e-8, abs=1e-4
    )


def test_model_is_invariant_to_partitioning_histogram_batching_and_resume(
    spark, tmp_path, monkeypatch
):
    loss, labels = CASES["softmax"]
    fits = [
        Fit(Boosting(3, rate, 6, row_share=0.8, feature_share=0.7), held_out=1)
        for rate in (0.2, 0.02)
    ]
    with BinnedRows(
        create_training_df(spark, labels, 1), ["id"], "y", loss, F.col("id") % 4
    ) as binned:
        baseline_models = binned.fit(fits)

    for name, value in {
        "MAX_TASK_VALUES": 800,
        "MAX_HISTOGRAM_CELLS": 1_500,
        "PASSES_PER_STORE": 4,
    }.items():
        monkeypatch.setattr(training, name, value)
    monkeypatch.setattr(sums, "FAN_IN", 2)
    baseline_models[0].first(3).save(spark, f"{tmp_path}/model")
    checkpoints = Ensemble.load(spark, f"{tmp_path}/model"), baseline_models[1].first(3)
    with BinnedRows(
        create_training_df(spark, labels, 5), ["id"], "y", loss, F.col("id") % 4
    ) as binned:
        resumed_models = binned.fit(
            [replace(fit, resume=model) for fit, model in zip(fits, checkpoints)]
        )
    for baseline, resumed in zip(baseline_models, resumed_models):
        assert baseline.rounds == 6 and baseline.held_out_losses[
            -1
        ] < baseline.held_out_losses[0] == pytest.approx(np.log(3))
        assert (baseline.train_losses, baseline.held_out_losses) == (
            resumed.train_losses,
            resumed.held_out_losses,
        )


def test_boosting_stops_early_only_on_noise_and_fits_all_rows(spark):
    def fit_model(labels, rounds):
        train_df = create_training_df(spark, labels).withColumn(
            "subset", F.lit("train")
        )
        return boost_on_train(
            train_df, ["id"], "y", Squared(), Boosting(depth=1, rate=0.1, rounds=rounds)
        )

    signal_model = fit_model(TARGET, 40)
    noise_model = fit_model(np.random.default_rng(1).normal(size=600), 5_000)
    assert signal_model.rounds == 40 and noise_model.rounds <= 20
    assert set(to_pandas_df(signal_model.node_table(spark)).query("node == 1").n) == {
        600
    }


def test_tree_table_matches_statistics_recomputed_from_leads(
    spark, large_dir, tmp_path
):
    nodes_pdf = to_pandas_df(
        leads.lead_boosted_tree_table(spark, large_dir, tmp_path)
    ).sort_values(["tree", "node"])
    leads_pdf = read_pandas_df(large_dir, "loan_leads")
    is_labeled = leads_pdf.approved.isin([0, 1]).to_numpy()
    margin = np.zeros(len(leads_pdf))
    for _, tree in nodes_pdf.groupby("tree"):
        p = 1 / (1 + np.exp(-margin))
        node_masks = {1: np.ones(len(leads_pdf), bool)}
        row_stats = np.where(
            is_labeled, [np.ones(len(p)), p - leads_pdf.approved, p * (1 - p)], 0
        )

        def score_leaf(mask, row_stats=row_stats):
            _, gradient, hessian = row_stats @ mask
            return gradient**2 / (hessian + 1) if hessian >= 1 else -np.inf

        assert tree.leaf_value.count() <= 25 and tree.node.max() < 2**7
        for node in tree.itertuples():
            mask = node_masks[node.node]
            assert [node.n, node.gradient, node.cover] == pytest.approx(
                row_stats @ mask, abs=1e-6
            )
            if node.feature not in RISK_NUMERIC_COLUMNS:
                assert node.leaf_value == pytest.approx(
                    -0.087 * node.gradient / (node.cover + 1)
                )
                margin += mask * node.leaf_value
                continue
            x = leads_pdf[node.feature].to_numpy()
            left, alt_left = (
                (x < node.threshold) | (np.isnan(x) & (side == node.missing_left))
                for side in (True, False)
            )
            gain, alt_gain = (
                score_leaf(mask & split) + score_leaf(mask & ~split) - score_leaf(mask)
                for split in (left, alt_left)
            )
            assert (
                0.008 < node.gain == pytest.approx(gain, abs=1e-5)
                and gain >= alt_gain - 1e-6
            )
            node_masks |= {2 * node.node: mask & left, 2 * node.node + 1: mask & ~left}
    assert (
        nodes_pdf.tree.nunique() == 35
        and auc(leads_pdf.approved[is_labeled], margin[is_labeled]) >= 0.72
    )
    expected = dict(
        zip(leads_pdf.lead_id[~is_labeled], 1 / (1 + np.exp(-margin[~is_labeled])))
    )
    assert read_latest_export(tmp_path, "submission").set_index(
        "lead_id"
    ).probability.to_dict() == pytest.approx(expected)


def test_stacking_is_least_squares_fit_of_out_of_fold_predictions(
    spark, data_dir, tmp_path
):
    prediction_cols = ["rate_a", "rate_b", "rate_c"]
    leads_pdf = read_pandas_df(data_dir, "loan_leads")
    result = to_pandas_df(
        leads.stacked_rate_regression(spark, data_dir, tmp_path, rounds=8)
    ).merge(leads_pdf)
    train_pdf, valid_pdf = (
        result[result.subset == name] for name in ("train", "valid")
    )
    weights = np.linalg.lstsq(
        train_pdf[prediction_cols].assign(one=1), train_pdf.interest_rate
    )[0]
    assert len(result) == len(leads_pdf) and np.allclose(
        result.stacked, result[prediction_cols].assign(one=1) @ weights
    )
    assert (
        result.fold.count() == len(train_pdf)
        and np.ptp(train_pdf.fold.value_counts()) <= 1
    )
    rmse = ((valid_pdf.stacked - valid_pdf.interest_rate) ** 2).mean() ** 0.5
    assert read_latest_export(tmp_path, "validation").set_index("model").rmse[
        "stacked"
    ] == pytest.approx(rmse)
    assert rmse < 0.6 * valid_pdf.interest_rate.std()

    fold_pdf = train_pdf[train_pdf.fold == 0].set_index("lead_id")[prediction_cols]
    rows = read_rows(data_dir, "loan_leads")
    modified_rows = [
        lead | {"interest_rate": 99.0} if lead["lead_id"] in fold_pdf.index else lead
        for lead in rows
    ]
    rerun_df = leads.stacked_rate_regression(
        spark, write_tables(tmp_path / "changed", loan_leads=modified_rows), rounds=8
    )
    assert (
        to_pandas_df(rerun_df)
        .set_index("lead_id")
        .loc[fold_pdf.index, prediction_cols]
        .equals(fold_pdf)
    )
