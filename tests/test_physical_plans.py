"""Regression tests for the physical plan properties that job scalability depends on."""

import re

import pytest

from siftwork.cli import discover_jobs
from tests.support import settings


def get_physical_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize(
    ("name", "key_shuffles", "python_steps"),
    [
        ("visit_category_crosses", 0, 0),
        ("visitor_log_revenue", 1, 0),
        ("search_product_retrieval", 1, 0),
        ("title_similarity_scores", 2, 1),
        ("lead_holdout_splits", 0, 0),
        ("machine_stratified_folds", 0, 0),
        ("text_term_counts", 1, 0),
        ("text_token_sequences", 1, 0),
        ("text_word_list_counts", 0, 1),
    ],
)
def test_shuffle_and_python_udf_counts(
    spark, large_dir, capsys, name, key_shuffles, python_steps
):
    plan = get_physical_plan(discover_jobs()[name](spark, large_dir), capsys)
    assert plan.count("Exchange hashpartitioning") == key_shuffles
    assert plan.count("ArrowEvalPython") == python_steps
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython|SinglePartition", plan
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, large_dir, capsys):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(
            discover_jobs()["text_token_sequences"](spark, large_dir), capsys
        )
    assert "EqualTo(corpus,talk)" in plan
    assert "ReadSchema: struct<text_id:bigint,corpus:string,body:string>" in plan
