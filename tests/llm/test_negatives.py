import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from siftwork.llm import jobs
from siftwork.llm.negatives import mine_hard_negatives
from siftwork.llm.shared_lists import SCORE_LIMIT, Points, find_top_k_in_bands
from siftwork.llm.vectors import quantize_embeddings
from tests.llm.support import create_embeddings_df, whole_numbers
from tests.support import assert_rows, read_rows


def reference_triplets(rows, anchor_stride):
    """Yield the expected triplets by scoring each anchor against every other row."""
    rows = [row for row in whole_numbers(rows, 256) if None not in row]
    for anchor_id, anchor_vector, anchor_label in (
        row for row in rows if row[0] % anchor_stride == 0
    ):
        candidates = [
            (sum(x * y for x, y in zip(anchor_vector, vector)), id_, label)
            for id_, vector, label in rows
            if id_ != anchor_id
        ]
        candidates.sort(key=lambda candidate: (-candidate[0], candidate[1]))
        for pos_score, pos_id, _ in [
            candidate for candidate in candidates if candidate[2] == anchor_label
        ][:5]:
            negatives = [
                (neg_score, id_)
                for neg_score, id_, label in candidates
                if label != anchor_label
                and 50 * pos_score <= 100 * neg_score <= 95 * pos_score
            ]
            yield from (
                (anchor_id, pos_id, rank, id_, pos_score, neg_score)
                for rank, (neg_score, id_) in enumerate(negatives[:3], 1)
            )


def test_job_matches_brute_force_reference(spark, corpus_dir):
    rows = [tuple(row.values()) for row in read_rows(corpus_dir, "embeddings")]
    assert_rows(jobs.hard_negatives(spark, corpus_dir), reference_triplets(rows, 50))


def test_handles_ties_duplicates_and_edge_cases_across_tiles(spark):
    rng = np.random.default_rng(0)
    rows = [
        (i, (rng.integers(-2, 3, 4) / 64).tolist(), int(rng.integers(3)))
        for i in range(150)
    ]
    rows += [(200 + i, [0.03125, 0.015625, 0, 0], i % 2) for i in range(80)]
    rows += [
        (300, None, 1),
        (302, [math.nan, 1], 1),
        (304, [None, 1], 1),
        (306, [-math.inf], 1),
        (308, [1, 1], None),
    ]
    rows += [
        (310, [], 1),
        (312, [0, 0, 0, 0], 0),
        (314, [0.5], 2),
        (316, [0.5] * 6, 7),
        (None, [1], 1),
    ]
    rows += [
        (318, [1, 0], 8),
        (320, [-1, 0], 8),
        (-2, [0.25, 0.25], 1),
        rows[4],
        rows[5],
    ]
    vectors = quantize_embeddings(create_embeddings_df(spark, rows), 256, "label")
    assert_rows(
        mine_hard_negatives(vectors, F.col("vec_id") % 2 == 0, tile_rows=70),
        reference_triplets(rows, 2),
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0], 1), (2, [1.0], 2)], [(0, [1.0], 1), (2, [1.0], 2)]]
)
def test_returns_no_triplets_without_rows_anchors_or_positives(spark, rows):
    assert jobs.training_triplets(create_embeddings_df(spark, rows)).count() == 0


def find_top_three(vectors, n_anchors, clusters):
    points = Points(np.arange(len(vectors)), np.zeros(len(vectors), int), vectors)
    full_range_bands = np.tile([-SCORE_LIMIT, SCORE_LIMIT], (n_anchors, 1, 1))
    result = find_top_k_in_bands(
        points.take(np.arange(n_anchors)), clusters, full_range_bands, points, True, 3
    )
    scores = vectors[:n_anchors] @ vectors.T
    np.fill_diagonal(scores, -SCORE_LIMIT)
    anchor_order = np.argsort(result.anchor, kind="stable")
    assert (
        result.candidate[anchor_order].tolist()
        == np.argsort(-scores, kind="stable")[:, :3].ravel().tolist()
    )
    assert result.score.tolist() == scores[result.anchor, result.candidate].tolist()
    return result


def test_top_k_search_terminates_early_and_stays_exact_on_clustered_vectors():
    rng = np.random.default_rng(1)
    clusters = rng.integers(30, size=6_000)
    vectors = (
        rng.normal(0, 100, (30, 16))[clusters] + rng.normal(0, 8, (6_000, 16))
    ).astype(np.int64)
    assert find_top_three(vectors, 300, clusters[:300]).scored < 0.15 * 300 * 6_000


def test_scores_are_exact_beyond_float64_precision_and_raise_on_int64_overflow():
    vectors = (1 << 29) + np.random.default_rng(2).integers(4, size=(200, 4))
    find_top_three(vectors, 20, np.arange(20) % 2)
    with pytest.raises(OverflowError):
        find_top_three(4 * vectors, 20, np.zeros(20))
