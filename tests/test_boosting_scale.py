"""Scalability tests for boosting many rounds on large tables: storage layout and data collected to the driver."""

import pickle

import numpy as np
import pyarrow as pa
import pytest

from siftwork.operators.boosting import (
    BinnedRows,
    Boosting,
    Ensemble,
    Fit,
    Logistic,
    Softmax,
    Squared,
    histograms,
    training,
)
from siftwork.operators.boosting.bins import Bins, SparseRows
from siftwork.operators.boosting.columns import Columns, Route
from siftwork.operators.boosting.trees import LEAF, NODE_DTYPE
from siftwork.operators.models import with_features
from tests.support import to_pandas_df, settings

RNG = np.random.default_rng(0)
VALUES = RNG.integers(-150, 150, (3_000, 6)) * (
    RNG.random((3_000, 6)) < [1, 1, 0.6, 0.3, 0.1, 0]
).astype(float)
VALUES[RNG.random(VALUES.shape) < [0.2, 0, 0.1, 0.05, 0, 0]] = np.nan
TARGET = np.nan_to_num(VALUES, nan=80) @ [1, -1, 1, 1, 1, 0] + RNG.normal(
    0, 50, len(VALUES)
)


def create_training_df(spark, labels):
    columns = {f"x{i}": column for i, column in enumerate(VALUES.T)}
    table = pa.table(
        {"id": np.arange(len(labels)), "y": labels.astype(float), **columns}
    )
    return with_features(spark.createDataFrame(table), list(columns))


def bin_features(bin_width):
    """Return equal-width bins, the histogram cell index of each value, and the binned values in columnar form."""
    edges, (num_rows, num_features) = [
        np.nan,
        -np.inf,
        *range(-150, 150, bin_width),
    ], VALUES.shape
    bins = Bins(
        np.repeat(np.arange(num_features), len(edges)), np.tile(edges, num_features)
    )
    cells = bins.cells_of(
        SparseRows(num_rows, *np.indices(VALUES.shape).reshape(2, -1), VALUES.ravel())
    )
    cells = cells.reshape(VALUES.shape)
    is_nonzero = bins.edge[cells] != 0
    return bins, cells, Columns.of(cells[is_nonzero], is_nonzero.sum(axis=1), bins)


def build_random_tree(depth, bin_width, seed=0):
    """Return a random, possibly unbalanced tree and the index of each row's leaf in its node array."""
    rng = np.random.default_rng(seed)
    nodes = []
    node_ids = [1]
    row_nodes = np.ones(len(VALUES), int)
    for node in node_ids:
        is_split = node < 2 ** depth and (node < 4 or rng.random() < 0.9)
        feature = rng.integers(6)
        threshold = rng.choice(range(-150, 150, bin_width))
        missing_left = rng.random() < 0.5
        nodes.append(
            (
                node,
                (0, 0, 0),
                feature if is_split else LEAF,
                threshold,
                missing_left,
                0,
                rng.normal(),
            )
        )
        if is_split:
            x = VALUES[row_nodes == node, feature]
            row_nodes[row_nodes == node] = 2 * node + np.where(
                np.isnan(x), not missing_left, x >= threshold
            )
            node_ids += [2 * node, 2 * node + 1]
    return np.array(nodes, NODE_DTYPE), np.searchsorted(node_ids, row_nodes)


@pytest.mark.parametrize(
    ("depth", "step"), [(0, 10), (1, 10), (6, 10), (6, 1), (11, 10)]
)
def test_binned_routing_matches_raw_value_traversal(depth, step):
    (bins, _, columns), (tree, expected_leaves) = bin_features(step), build_random_tree(
        depth, step
    )
    route = Route.of(tree, bins)
    assert route.leaves[route.follow(columns)].tolist() == expected_leaves.tolist()


def test_block_size_is_bounded_and_does_not_affect_model(spark, monkeypatch):
    def train():
        with BinnedRows(
            create_training_df(spark, TARGET > 0), ["id"], "y", Logistic()
        ) as table:
            block_sizes = [
                pickle.loads(row.block)[0]["count"] for row in table._rows.collect()
            ]
            return (
                block_sizes,
                table.fit([Fit(Boosting(3, 0.2, 3, row_share=0.8))])[0].train_losses,
            )

    block_sizes, losses = train()
    monkeypatch.setattr(histograms, "BLOCK_ROWS", 800)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        assert block_sizes == [3_000] and train() == ([800, 800, 800, 600], losses)


@pytest.fixture
def collected(spark, monkeypatch):
    """Record the size in bytes of every Arrow table collected to the driver."""
    sizes, df_class = [], type(spark.range(0))

    def to_arrow(df, original_to_arrow=df_class.toArrow):
        result = original_to_arrow(df)
        sizes.append(result.nbytes)
        return result

    monkeypatch.setattr(df_class, "toArrow", to_arrow)
    return sizes


TRAINING_CASES = {
    "joint classes": (
        Softmax(3),
        np.digitize(TARGET, [-50, 50]),
        [Fit(Boosting(3, 0.04, 2))],
    ),
    "settings by fold": (
        Logistic(),
        TARGET > 0,
        [Fit(Boosting(d, 0.1, 1), fold) for d in (1, 3) for fold in (0, 1)],
    ),
    "drawn features": (
        Logistic(),
        TARGET > 0,
        [Fit(Boosting(3, 0.05, 2, feature_share=0.5))],
    ),
    "large amounts": (Squared(), np.rint(TARGET) * 1e6, [Fit(Boosting(3, 0.05, 2))]),
    "deep trees": (
        Logistic(),
        TARGET > 0,
        [Fit(Boosting(10, 0.09, 1, min_leaf_rows=50))],
    ),
}


@pytest.mark.parametrize("case", TRAINING_CASES)
def test_more_tasks_do_not_increase_collected_bytes_or_change_trees(
    spark, monkeypatch, collected, case
):
    def train(loss, labels, fits):
        df = create_training_df(spark, labels)
        with BinnedRows(df, ["id"], "y", loss, df.id % 2) as table:
            collected.clear()
            return [
                tree.tobytes() for model in table.fit(fits) for tree in model.trees
            ], sum(collected)

    single_task_trees, single_task_bytes = train(*TRAINING_CASES[case])
    monkeypatch.setattr(training, "MAX_TASK_VALUES", 3_000)
    multi_task_trees, multi_task_bytes = train(*TRAINING_CASES[case])
    assert (
        multi_task_trees == single_task_trees
        and 0 < multi_task_bytes < 1.1 * single_task_bytes
    )


def test_scoring_binned_by_split_thresholds_matches_raw_value_traversal(spark):
    trees, leaf_indices = zip(
        *(
            build_random_tree(depth, 10, seed)
            for seed, depth in enumerate([0, 3, 6, 10])
        )
    )
    model = Ensemble(Squared(), 0.5, VALUES.shape[1], trees)
    scored = to_pandas_df(
        model.score(create_training_df(spark, TARGET), "predicted").select(
            "id", "predicted"
        )
    ).sort_values("id")
    assert (
        scored.predicted.tolist()
        == sum(
            (tree["leaf_value"][idx] for tree, idx in zip(trees, leaf_indices)), 0.5
        ).tolist()
    )
    assert len(model.first(1).routes()[0].edge) == 3 * VALUES.shape[1]


@pytest.mark.parametrize(
    ("loss", "labels", "boosting"),
    [
        pytest.param(
            Softmax(30),
            np.abs(TARGET).astype(int) % 30,
            Boosting(1, 0.04, 8),
            id="many classes",
        ),
        pytest.param(
            Logistic(),
            TARGET > 0,
            Boosting(1, 0.001, 400, row_share=0.9),
            id="tiny rate",
        ),
    ],
)
def test_margins_are_materialized_earlier_when_a_pass_adds_many_trees(
    spark, monkeypatch, loss, labels, boosting
):
    pending_counts, sweep = [], BinnedRows._sweep
    monkeypatch.setattr(
        BinnedRows,
        "_sweep",
        lambda *args: pending_counts.append(len(args[-1][0].pending)) or sweep(*args),
    )
    with BinnedRows(create_training_df(spark, labels), ["id"], "y", loss) as table:
        [model] = table.fit([Fit(boosting)])
        assert model.rounds == boosting.rounds and max(pending_counts) < 0.7 * len(
            model.trees
        )
        monkeypatch.setattr(training, "REPLAYS_PER_STORE", 10**9)
        assert model.train_losses == table.fit([Fit(boosting)])[0].train_losses


@pytest.mark.parametrize("changed_row", [0, 5, 9, 2_999])
def test_feature_is_shared_only_if_constant_within_every_group(changed_row):
    (bins, cells, _), keys = bin_features(10), np.arange(len(VALUES)) // 10
    for feature in range(VALUES.shape[1]):
        joined = cells[keys]
        joined[changed_row, feature] = bins.starts[feature] + 1
        is_nonzero = bins.edge[joined] != 0
        columns = Columns.of(joined[is_nonzero], is_nonzero.sum(axis=1), bins).grouped(
            keys
        )
        assert np.flatnonzero(~columns.is_shared).tolist() == [feature]
        assert (
            np.column_stack([columns.ranks(i, 0) for i in range(6)]) + columns.first
            == joined
        ).all()


def test_joined_features_are_deduplicated_by_key_without_changing_trees(
    spark, monkeypatch
):
    # The join key is skewed: one key has half of the rows. Only the second and fifth features vary within a key.
    ids = np.arange(len(VALUES))
    keys = ids % 2 * (ids % 199)
    values = np.where([False, True, False, False, True, False], VALUES, VALUES[keys])
    columns = {f"x{i}": column for i, column in enumerate(values.T)}
    table = pa.table(
        {"id": ids, "key": keys, "y": TARGET + TARGET[keys] > 0, **columns}
    )
    df = with_features(spark.createDataFrame(table), list(columns))
    monkeypatch.setattr(training, "MAX_TASK_VALUES", 3_000)

    def train(**options):
        with BinnedRows(df, ["id"], "y", Logistic(), df.id % 3, **options) as table:
            [model] = table.fit(
                [Fit(Boosting(4, 0.1, 2, row_share=0.8, feature_share=0.8), held_out=1)]
            )
            blocks = [pickle.loads(row.block)[0] for row in table._rows.collect()]
            return [tree.tobytes() for tree in model.trees], blocks

    (expected_trees, _), (actual_trees, blocks) = train(), train(joined_on=["key"])
    assert (
        actual_trees == expected_trees
        and max(block["count"] for block in blocks) < len(ids) / 2
    )
    assert sum(block["shared"]["count"] for block in blocks) < 199 + len(blocks)
    assert all(
        block["is_shared"][[0, 2, 3]].all() and list(block["dense"]) == [1]
        for block in blocks
    )


def compute_task_sums(loss, labels, boosting, depths):
    """Compute one task's histogram sums for a tree of each depth, sampling rows and features per tree."""
    (bins, _, columns), rng, requests = bin_features(10), np.random.default_rng(1), []
    for i, depth in enumerate(depths):
        route = Route.of(build_random_tree(depth, 10, 2)[0], bins)
        cell_mask = (rng.permutation(6) < 4)[bins.feature]
        sampling = int(rng.integers(2**63)) | 1, int(boosting.row_share * 2**64) - 1
        nodes = route.leaves[int(i % 5 == 0) :]
        requests.append(
            histograms.HistogramRequest(
                boosting, i % loss.outputs, route, nodes, cell_mask, *sampling
            )
        )
    block = (
        columns.plain(),
        rng.integers(2**63, size=len(labels)),
        labels,
        np.arange(len(labels)) % 7,
    )
    batch = pa.record_batch(
        {
            "block": [pickle.dumps(block)],
            "margins": [pickle.dumps(np.zeros((loss.outputs, 1)))],
        }
    )
    pass_request = histograms.PassRequest(
        loss, slice(None), 1, [], 0, (2.0**-20,) * 3, requests
    )
    return [
        array.tolist()
        for sums in histograms.answers([batch], bins, [pass_request])
        for array in sums
    ]


@pytest.mark.parametrize("row_share", [0.9, 1.0])
@pytest.mark.parametrize("loss", [Logistic(), Softmax(2)])
def test_batched_trees_aggregate_shared_nodes_once(monkeypatch, loss, row_share):
    row_counts = []
    add = histograms.HistogramAccumulator.add
    monkeypatch.setattr(
        histograms.HistogramAccumulator,
        "add",
        lambda *args: row_counts.append(len(args[-1])) or add(*args),
    )
    batched_sums = compute_task_sums(
        loss, TARGET > 0, Boosting(3, 0.001, 50, row_share), [0, 1, 2] * 30
    )
    assert sum(row_counts) < 0.25 * 90 * len(VALUES)
    assert batched_sums == compute_task_sums(
        loss, TARGET > 0, Boosting(3, 0.1, 50, row_share), [0, 1, 2] * 30
    )


def test_regression_trees_reuse_cover_as_row_count(monkeypatch):
    instances = []
    sums_class = histograms._Sums
    task_args = (Squared(), TARGET, Boosting(6, 0.09, 1, row_share=0.8), [0, 0, 2, 5])
    monkeypatch.setattr(
        histograms,
        "_Sums",
        lambda size, **kwargs: instances.append(sums_class(size, **kwargs))
        or instances[-1],
    )
    unit_cover_sums = compute_task_sums(*task_args)
    assert instances and all(
        np.shares_memory(sums.rows, sums.derivatives) for sums in instances
    )
    monkeypatch.setattr(
        histograms, "_Sums", lambda size, **_: sums_class(size, unit_cover=False)
    )
    assert unit_cover_sums == compute_task_sums(*task_args)
