import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from siftwork.operators import splits
from siftwork.operators.encoding import LevelOneHotEncoder, with_encoded_fields
from siftwork.operators.ensembles import compare_with_blend, majority_vote
from siftwork.operators.joins import (
    TILE_COLUMNS,
    join_lookup,
    join_lookups,
    pair_with_earlier_records,
    tile_join_inputs,
)
from siftwork.operators.metrics import (
    auc_report,
    classification_report,
    log_loss_by_class,
)
from siftwork.operators.ordering import (
    exact_quantiles,
    quantile_cutoffs,
    with_row_number,
    with_running_totals,
    top_k,
)
from siftwork.operators.pooling import VectorTable
from siftwork.operators.profiling import estimate_quartiles, count_values
from siftwork.operators.statistics import correlations
from siftwork.operators.tuning import ParamRange, adaptive_search
from siftwork.sizing import BROADCAST_LIMIT_KEY, collect_bounded, create_small_df
from tests import plain
from tests.support import (
    TABLE_SIZE_CONFS,
    assert_rows,
    to_pandas_df,
    collect_tuples,
    settings,
)


@pytest.fixture
def skewed(spark):
    """Return 600 rows with a hot key covering a third of them, some null keys and duplicate values."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 10 = 1 THEN NULL ELSE id % 50 END AS key"
    )
    return spark.range(600, numPartitions=5).selectExpr(
        "id", key_expr, "double(id * 7 % 31) AS value"
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_lookup_matches_native_join(spark, skewed, any_size, how):
    left_df = skewed.select("key", "value")
    hot_key_rows = (
        [(0, "copy")] * 70 + [(2, str(i)) for i in range(45)] + [(99, "unmatched")] * 30
    )
    right_df = create_small_df(
        spark, [*hot_key_rows, (4, "one"), (None, "null")], "key bigint, name string"
    ).coalesce(1)
    assert_rows(
        join_lookup(left_df, right_df, ["key"], how),
        collect_tuples(left_df.join(right_df, "key", how)),
    )


def test_chained_large_joins_scan_input_once_for_keys_and_once_for_rows(
    spark, skewed, capsys
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    join_keys = {"a": "id", "b": "key", "c": "key"}
    lookups = [
        (spark.range(50).selectExpr(f"id AS {key}", f"-id AS {name}"), [key])
        for name, key in join_keys.items()
    ]
    with settings(spark, TABLE_SIZE_CONFS["large tables"]):
        joined_df = join_lookups(skewed.mapInArrow(count_rows, skewed.schema), lookups)
        assert len(joined_df.collect()) == 600 and rows_read.value == 2 * 600
        joined_df.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert len(re.findall(r"SortMergeJoin\S* \[key#\w+, _left_stripe", final_plan)) == 2


def test_large_top_k_ranks_by_range_partition(spark, capsys):
    top_df = top_k(
        spark.range(9_000).withColumn("side", F.col("id") % 2),
        ["side"],
        [F.desc("id")],
        2_000,
    )
    assert_rows(top_df, [(i, i % 2, (9_001 - i) // 2) for i in range(5_000, 9_000)])
    top_df.explain()
    assert "row_number" not in capsys.readouterr().out


def test_hot_key_tile_size_is_bounded(skewed):
    for tiled_df in tile_join_inputs(skewed, skewed, ["key"], tile_rows=25):
        assert (
            tiled_df.groupBy("key", *TILE_COLUMNS)
            .count()
            .agg(F.max("count"))
            .first()[0]
            <= 50
        )


def test_pair_with_earlier_records_emits_each_pair_once(skewed, any_size):
    records = collect_tuples(skewed)
    keyed_rows = [record for record in records if record[1] is not None]
    expected = [
        (a, b)
        for a, key_a, value_a in keyed_rows
        for b, key_b, value_b in keyed_rows
        if key_a == key_b and value_b < value_a
    ]
    assert_rows(
        pair_with_earlier_records(skewed, ["key"], "value").select("id", "other_id"),
        expected,
    )


@pytest.mark.parametrize("by", [[], ["key"]])
def test_row_numbers_and_running_totals_match_window_functions(skewed, any_size, by):
    order = [F.desc("value"), "id"]
    window = Window.partitionBy(*by)
    assert_rows(
        with_row_number(skewed, order, by),
        collect_tuples(
            skewed.withColumn("n", F.row_number().over(window.orderBy(*order)))
        ),
    )
    expected_df = skewed.select(
        "*",
        F.sum("id").over(window.orderBy(*order)).alias("a"),
        F.sum("id").over(window).alias("b"),
    )
    assert_rows(
        with_running_totals(skewed, order, ["id"], by), collect_tuples(expected_df)
    )


def test_exact_quantiles_match_numpy(skewed, any_size):
    groups = to_pandas_df(skewed.dropna()).groupby("key").value
    expected = [
        (key, *np.quantile(values, [0, 0.3, 1]).tolist()) for key, values in groups
    ]
    counts_df = count_values(skewed.dropna(), ["key"])
    assert_rows(
        exact_quantiles(counts_df, ["key"], {"least": 0.0, "low": 0.3, "most": 1.0}),
        expected,
    )


def test_cutoff_keeps_only_values_strictly_above_quantile(spark):
    groups = {
        "spread": [1, 2, 10],
        "single": [5],
        "tied": [5, 5],
        "at the cut": list(range(101)),
    }
    df = create_small_df(
        spark,
        [(name, v) for name, values in groups.items() for v in values],
        "name string, v int",
    )
    filtered_df = (
        df.join(quantile_cutoffs(df, "v", ["name"], 0.99), "name")
        .where("v >= cutoff")
        .select("name", "v")
    )
    assert_rows(filtered_df, [("spread", 10), ("at the cut", 100)])


@pytest.mark.parametrize("probability", [0.0, 0.5, 0.75, 1.0])
def test_quantile_cutoffs_handle_skewed_groups_with_ties(skewed, probability):
    rows = collect_tuples(skewed.select("key", "value"))
    groups = {
        key: np.array([value for row_key, value in rows if row_key == key])
        for key in dict(rows)
    }
    expected = [
        (
            key,
            len(values),
            min(
                values[values > np.quantile(values, probability)].tolist(), default=None
            ),
        )
        for key, values in groups.items()
    ]
    assert_rows(quantile_cutoffs(skewed, "value", ["key"], probability), expected)


@pytest.mark.parametrize("size", [0, 1, 7, 5000])
def test_splits_have_exact_sizes_after_many_passes(spark, monkeypatch, size):
    monkeypatch.setattr(splits, "BITS_PER_PASS", 3)
    df = spark.range(size)
    assignments = collect_tuples(
        df.select(
            splits.exact_holdout(df, ["id"]).alias("a"),
            splits.folds(df, ["id"], 4).alias("b"),
        )
    )
    assert sum(subset == "train" for subset, _ in assignments) == size * 4 // 5
    fold_sizes = Counter(fold for _, fold in assignments)
    assert {fold_sizes[fold] for fold in range(4)} <= {size // 4, -(-size // 4)}


def test_stratified_splits_are_exact_for_many_large_classes(spark):
    df = spark.range(600_000).withColumn("label", F.nullif(F.col("id") % 300, F.lit(0)))
    split_df = splits.with_stratified_folds(
        splits.with_subsets(df, ["id"], F.lit(True), by="label"), ["id"], 3, "label"
    )
    sizes_df = split_df.groupBy("label").agg(
        F.count_if(F.col("subset") == "valid"), F.count_if(F.col("fold") == 2)
    )
    assert Counter(row[1:] for row in collect_tuples(sizes_df)) == {(400, 666): 300}


def test_one_hot_encodes_high_cardinality_columns_into_one_sparse_vector(spark):
    df = spark.range(30_000).selectExpr(
        "id", "lpad(id, 5, '0') AS many", "nullif(id % 3, 2) AS few"
    )
    encoded = (
        LevelOneHotEncoder(df, ["many", "few"])
        .with_vector(df.where("id IN (4, 29999)"))
        .collect()
    )
    assert [(row.levels.size, list(row.levels.indices)) for row in encoded] == [
        (30_002, [1, 6]),
        (30_002, [30_001]),
    ]


def test_fields_use_their_configured_encoding(spark):
    field_rows = [
        (1, "c", "y"),
        (2, "c", "x"),
        (1, "f", "a"),
        (2, "f", "b"),
        (1, "n", "2.5"),
        (2, "n", "?"),
        (1, "t", "9"),
    ]
    routes_df = create_small_df(
        spark,
        zip("cfnt", ("codes", "flags", "number", "target")),
        "column_name string, route string",
    )
    fields_df = create_small_df(
        spark, field_rows, "id long, column_name string, value string"
    )
    encoded = sorted(
        with_encoded_fields(
            spark.range(1, 4), "id", fields_df, routes_df, "vector"
        ).collect()
    )
    assert [list(row.vector.toArray()) for row in encoded] == [
        [2, 1, 0, 2.5],
        [1, 0, 1, 0],
        [0, 0, 0, 0],
    ]


def test_correlations_merge_across_batches_and_tasks(spark):
    columns = {
        "far": "1e9 + sin(id)",
        "gappy": "IF(id % 3 = 0 OR id < 90, NULL, sin(id) + cos(3 * id))",
        "drifting": "id + sin(id)",
        "flat_with_gappy": "IF(id % 3 = 0 OR id < 90, 7.3D * id, 0.1D)",
    }
    df = spark.range(900, numPartitions=3).selectExpr(
        *[f"{sql} AS {name}" for name, sql in columns.items()]
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "70"}):
        actual = {
            (row.column_a, row.column_b): row.correlation
            for row in correlations(df, list(columns)).collect()
        }
    assert actual.pop(("gappy", "flat_with_gappy")) is None
    assert actual == pytest.approx(
        {pair: to_pandas_df(df).corr().loc[pair] for pair in actual}, abs=1e-6
    )


@pytest.mark.parametrize("limit", [0, 200, 10_000])
def test_pooling_is_independent_of_broadcast_limit(spark, limit):
    rng = random.Random(2)
    vectors = {
        letter: np.array([position, 1.0])
        for position, letter in enumerate("abcdefghij")
    }
    texts = [
        rng.choices("a" * 40 + "b" * 12 + "cdefghijxxx", k=length)
        for length in range(20)
    ]
    df = create_small_df(
        spark,
        [(text, [0.5] * len(text)) for text in texts],
        "words array<string>, w array<double>",
    )
    with settings(spark, {BROADCAST_LIMIT_KEY: str(limit)}):
        vector_table = VectorTable(
            create_small_df(
                spark, vectors.items(), "word string, vector array<double>"
            ),
            2,
        )
        pooled_df = vector_table.pool(df, "words", "pooled", weights="w").select(
            "words", "pooled.*"
        )
    totals = [
        sum((vectors.get(word, 0) for word in text), np.zeros(2)) for text in texts
    ]
    assert_rows(
        pooled_df,
        [
            (text, total[1], total.tolist(), (total / 2).tolist())
            for text, total in zip(texts, totals)
        ],
    )


def test_quartile_estimates_are_within_rank_tolerance(spark):
    df = spark.range(100_000, numPartitions=7).selectExpr("id", "double(NULL) AS empty")
    estimates = {
        name: stats
        for name, *stats in collect_tuples(estimate_quartiles(df, ["id", "empty"]))
    }
    assert estimates["id"] == pytest.approx([100_000, 25_000, 50_000, 75_000], abs=200)
    assert estimates["empty"] == [0, None, None, None]


def test_auc_and_balanced_cutoff(spark):
    scored_df = create_small_df(
        spark, zip([0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8]), "label int, probability double"
    )
    assert_rows(auc_report(scored_df, "label"), [(2, 2, 0.75, 0.5, 0.4, 0.5, 0.5)])
    assert_rows(
        auc_report(scored_df.where("label = 1"), "label"),
        [(2, 0, None, None, None, None, None)],
    )


def test_classification_report_returns_zero_for_zero_denominators(spark):
    scored_df = create_small_df(
        spark,
        [(None, 0, 0), (None, 0, 0), (None, 1, 0)],
        "part string, actual int, guess int",
    )
    assert_rows(
        classification_report(scored_df, "actual", "guess", by=["part"]),
        [
            (None, 0, 2, 1, 0, 0, 2, 2 / 3, 1, 0.8, 2 / 3, 1.6 / 3),
            (None, 1, 0, 0, 1, 2, 1, 0, 0, 0, 2 / 3, 1.6 / 3),
        ],
    )


def test_log_loss_is_clipped(spark):
    scored_df = create_small_df(
        spark, [("a", 0.5), ("a", 0.5), ("b", 0.0)], "label string, p double"
    )
    overall_loss = (2 * np.log(2) + np.log(1e15)) / 3
    expected = [("a", 2, np.log(2), overall_loss), ("b", 1, np.log(1e15), overall_loss)]
    assert_rows(log_loss_by_class(scored_df, "p", "label"), expected)


def test_blend_averages_available_predictions_per_key(spark):
    rows = [(1, 10.0, "a", 8.0), (1, 10.0, "b", 12.0), (2, 5.0, "a", 7.0)]
    predictions_df = create_small_df(
        spark, rows, "id int, actual double, model string, guess double"
    )
    assert_rows(
        compare_with_blend(predictions_df, ["id"], "actual", "guess", ["a", "b", "c"]),
        [
            ("a", 2, 4.0, 2.0),
            ("b", 1, 4.0, 2.0),
            ("c", 0, None, None),
            ("blend", 2, 2.0, 2**0.5),
        ],
    )


@pytest.mark.parametrize(
    ("low", "middle", "high", "dtype"), [(0, 1, 10, "int"), ("Z", "a", "b", "string")]
)
def test_majority_vote_breaks_ties_by_lowest_label_across_label_types(
    spark, low, middle, high, dtype
):
    votes = [
        (1, middle),
        (1, low),
        (2, middle),
        (2, None),
        (3, None),
        (4, high),
        (4, low),
        (4, high),
    ]
    result = majority_vote(
        create_small_df(spark, votes, f"id int, label {dtype}"), ["id"]
    )
    expected = [
        (1, 2, {low: 1, middle: 1}, low),
        (2, 1, {middle: 1}, middle),
        (4, 3, {low: 1, high: 2}, high),
    ]
    assert sorted(result.collect()) == expected


def test_adaptive_search_favors_high_scoring_regions():
    space = {"rate": ParamRange(0.01, 1.0), "depth": ParamRange(1, 9)}
    high_rate_trials = [
        trial
        for trial, _ in adaptive_search(
            space, lambda batch: [trial["rate"] for trial in batch], 30
        )
    ]
    low_rate_trials = [
        trial
        for trial, _ in adaptive_search(
            space, lambda batch: [-trial["rate"] for trial in batch], 30
        )
    ]
    assert len({tuple(trial.values()) for trial in high_rate_trials}) == 30
    assert np.median([t["rate"] for t in high_rate_trials]) > 0.3
    assert np.median([t["rate"] for t in low_rate_trials]) < 0.05


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="more than 3 rows"):
        collect_bounded(spark.range(4), 3, "rows")
