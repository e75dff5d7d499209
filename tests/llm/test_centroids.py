import logging
import math
from hashlib import sha256

import numpy as np
import pytest

from siftwork.llm import jobs
from siftwork.llm.centroids import Grid, cluster_vectors
from siftwork.llm.vectors import quantize_embeddings
from tests.llm.support import create_embeddings_df, whole_numbers
from tests.support import assert_rows, read_rows


def digest(text):
    return sha256(text.encode()).hexdigest()


def reference_clusters(rows, dimensions):
    """Compute the expected clusters with brute-force Lloyd's algorithm."""
    rows = [row for row in whole_numbers(rows, 1_024) if len(row[1]) == dimensions]
    rows.sort(key=lambda row: (row[0] is None, digest(f"3:{row[0]}"), row[1]))
    vectors = np.array([vector for _, vector, _ in rows])
    centroids = vectors[:8].copy()
    for iteration in range(11):
        distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        nearest, distances = distances.argmin(axis=1), distances.min(axis=1)
        for cluster in set(nearest) if iteration < 10 else ():
            centroids[cluster] = (
                vectors[nearest == cluster].sum(axis=0) // (nearest == cluster).sum()
            )
    return [
        (
            row[0],
            n,
            distance,
            distances[nearest == n].sum(),
            distances.sum(),
            digest(",".join(map(str, centroids[n]))),
        )
        for row, n, distance in zip(rows, nearest, distances)
    ]


def run_clustering(spark, data_dir, rows, dimensions):
    create_embeddings_df(spark, rows).write.parquet(f"{data_dir}/embeddings.parquet")
    return jobs.centroid_clusters(spark, str(data_dir), dimensions=dimensions)


def test_job_matches_reference_kmeans(spark, corpus_dir):
    rows = [tuple(row.values()) for row in read_rows(corpus_dir, "embeddings")]
    assert_rows(jobs.centroid_clusters(spark, corpus_dir), reference_clusters(rows, 64))


@pytest.mark.parametrize("n_rows", [2, 200])
def test_handles_ties_duplicates_empty_clusters_and_invalid_rows(
    spark, tmp_path, n_rows
):
    rng = np.random.default_rng(0)
    rows = [
        (n, (rng.integers(-3, 3, 3) / 1_024).tolist() if n % 2 else [0.0, 0, 0], None)
        for n in range(n_rows)
    ]
    rows += [
        (-1, None, 1),
        (-2, [math.nan, 0, 0], 1),
        (-3, [None, 0, 0], 1),
        (-4, [math.inf, 0, 0], 1),
        (-5, [], 1),
    ]
    rows += [(-6, [1, 2], 1), (None, [-0.5, 0, 0], 1), rows[1]]
    assert_rows(run_clustering(spark, tmp_path, rows, 3), reference_clusters(rows, 3))


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert run_clustering(spark, tmp_path, [], 3).count() == 0


@pytest.mark.parametrize("bits", [1, 3, 8])
def test_candidates_always_include_nearest_centroid(bits):
    rng = np.random.default_rng(bits)
    vectors = rng.integers(-500, 500, (2_000, 5))
    centroids = rng.integers(-500, 500, (20, 5))
    grid = Grid.fit(vectors, bits)
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    candidate_mask = grid.contenders(grid.cells(grid.approximate(vectors)), centroids)
    assert candidate_mask[distances == distances.min(axis=1, keepdims=True)].all()


@pytest.mark.parametrize("bits", [1, 4, 8])
def test_values_fall_within_cell_bounds_when_fitted_on_small_sample(bits):
    vectors = np.random.default_rng(bits).standard_cauchy((3_000, 4)).astype(
        np.int64
    ) * [0, 1, 7, 1_000]
    grid = Grid.fit(
        np.vstack([vectors.min(axis=0), vectors.max(axis=0), vectors[:40]]), bits
    )
    cells = grid.cells(grid.approximate(vectors)).astype(int)
    dimension = np.arange(4)
    assert (grid.edges[dimension, cells] <= vectors).all() and (
        vectors < grid.edges[dimension, cells + 1]
    ).all()


def test_most_vectors_have_single_candidate_despite_extreme_outliers():
    rng = np.random.default_rng(2)
    centroids = rng.integers(-500, 500, (8, 16))
    vectors = centroids[np.arange(4_000) % 8] + rng.integers(-100, 100, (4_000, 16))
    vectors[:2] = [[10**7], [-(10**7)]]
    grid = Grid.fit(vectors, 6)
    assert (
        grid.contenders(grid.cells(grid.approximate(vectors)), centroids).sum(axis=1)
        == 1
    ).mean() > 0.8


def test_result_is_independent_of_grid_sample_size(spark):
    rows = [
        (n, vector.tolist(), 0)
        for n, vector in enumerate(np.random.default_rng(3).standard_cauchy((300, 4)))
    ]
    vectors_df = quantize_embeddings(create_embeddings_df(spark, rows), 1_024)
    init_centroids = 1_024 * np.eye(4, dtype=np.int64)
    unsampled_df, sampled_df = (
        cluster_vectors(vectors_df, init_centroids, 3, max_fit_rows=limit).members
        for limit in (0, 300)
    )
    assert_rows(unsampled_df, sampled_df.collect())


def test_well_separated_vectors_are_fetched_only_once(spark, caplog):
    rng = np.random.default_rng(1)
    centres = rng.normal(0, 1, (4, 8))
    rows = [
        (n, (centres[n % 4] + rng.normal(0, 0.05, 8)).tolist(), 0) for n in range(400)
    ]
    init_centroids = np.array(
        [vector for _, vector, _ in whole_numbers(rows[:4], 1_024)]
    )
    with caplog.at_level(logging.INFO, "siftwork.llm.centroids"):
        members_df = cluster_vectors(
            quantize_embeddings(create_embeddings_df(spark, rows), 1_024),
            init_centroids,
            bits=4,
        ).members
    assert [record.args[0] for record in caplog.records] == [400, 0]
    assert members_df.where("cluster != vec_id % 4").isEmpty()


def test_values_too_large_for_exact_arithmetic_raise_overflow_error(spark):
    with pytest.raises(OverflowError):
        cluster_vectors(
            quantize_embeddings(
                create_embeddings_df(spark, [(1, [1e30], 0), (2, [-1.0], 0)]), 1
            ),
            np.array([[0]]),
        )
