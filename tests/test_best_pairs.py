import random
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from siftwork.functions.similarity import TextPairScorer
from siftwork.operators.best_pairs import (
    find_top_pair_candidates,
    score_with_pruning,
    likely_floors,
)
from siftwork.operators.joins import pair_with_earlier_records
from siftwork.plans.citations import similarity
from siftwork.sources.tables import read_table
from tests import plain
from tests.support import assert_rows, settings, write_tables
from tests.test_citations import reference_recommendations


@pytest.mark.parametrize("seed", range(5))
def test_pruning_preserves_top_k_pairs(seed):
    rng = random.Random(seed)

    def generate_column():
        return [
            "".join(rng.choices("aab c🙂", k=rng.choice([0, 1, 2, 9, 30])))
            for _ in range(400)
        ]

    column_pairs = [(generate_column(), generate_column()) for _ in range(1 + seed % 3)]
    groups = np.array(rng.choices(range(12), range(1, 13), k=400))
    base_scores = np.arange(400) % 2 * 10
    top_k = 1 + groups % 4
    expected = base_scores + np.sum(
        [[*map(plain.ratio, *pair)] for pair in column_pairs], axis=0
    )
    scorers = [TextPairScorer(*map(pa.array, pair)) for pair in column_pairs]
    scores, fully_scored = score_with_pruning(scorers, groups, top_k, base_scores)

    assert (
        (scores[fully_scored] == expected[fully_scored]).all()
        and (scores <= expected).all()
        and fully_scored.mean() < 0.75
    )
    for row in range(400):
        assert (
            fully_scored[row]
            or (expected[groups == groups[row]] > expected[row]).sum() >= top_k[row]
        )


@pytest.fixture(scope="module")
def large_set(tmp_path_factory):
    """Write synthetic papers skewed to one set, with tied dates and scores; return the path and brute-force results."""
    rng = random.Random(0)

    def generate_text():
        return "".join(rng.choices("abcdef ", k=rng.randint(3, 9)))

    days = enumerate(date(2020, 1, 1) + timedelta(n // 2) for n in range(260))
    papers = [
        dict(
            pmid=n,
            paper_set=int(n < 8),
            pub_date=day,
            abstract=generate_text(),
            author_str=generate_text(),
        )
        for n, day in days
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("large_set"), papers=[*papers, dict(pmid=-1)]
    )
    return data_dir, list(reference_recommendations(data_dir))


@pytest.mark.parametrize("raised_by", [0, 15, 1_000])
def test_score_thresholds_preserve_recommendations_even_if_overestimated(
    spark, large_set, monkeypatch, raised_by
):
    (data_dir, expected), estimates = large_set, []

    def inflate_thresholds(*args):
        estimates.append(likely_floors(*args))
        return estimates[0].withColumn("floor", F.col("floor") + raised_by)

    monkeypatch.setattr(similarity, "likely_floors", inflate_thresholds)
    assert_rows(
        similarity.find_similar_earlier_papers(
            read_table(spark, data_dir, "papers"), 0.99, 2
        ),
        expected,
    )
    assert len(estimates) == 1


def test_score_thresholds_prune_pairs_when_batch_is_smaller_than_top_k(
    spark, large_set
):
    papers_df = read_table(spark, large_set[0], "papers")
    column_pairs = similarity.COMPARED_COLUMN_PAIRS
    pairs_df = pair_with_earlier_records(
        papers_df, ["paper_set"], "pub_date", F.col("pmid") >= 250
    )
    thresholds_df = likely_floors(
        pairs_df.where("other_pmid % 2 = 0"), "pmid", column_pairs, 0.01
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        candidates_df = find_top_pair_candidates(
            pairs_df.join(thresholds_df, "pmid"),
            "pmid",
            "other_pmid",
            column_pairs,
            F.lit(4),
            floor=F.col("floor"),
        )
        counts = dict(candidates_df.groupBy("pmid").count().collect())
    assert sorted(counts) == list(range(250, 260)) and all(
        4 <= count <= 30 for count in counts.values()
    )
