"""Test per-task memory usage during topic model training."""

import tracemalloc

import numpy as np
import pyarrow as pa

from siftwork.functions.matrices import matrix_to_list_array, list_array_to_matrix
from siftwork.operators.topics import TOTALS_KEY, _compute_expected_counts


def test_block_peak_memory_stays_near_size_of_probability_and_count_matrices():
    words = [f"w{i}" for i in range(100_000)]
    n_topics = 50
    matrix = np.random.default_rng(0).random((len(words), n_topics))
    counts = pa.table(
        {
            "id": [*words, TOTALS_KEY],
            "vector": matrix_to_list_array(np.vstack([matrix, matrix.sum(axis=0)])),
        }
    )
    texts = pa.table({"ids": [words[offset::5_000] for offset in range(200)]})

    tracemalloc.start()
    try:
        new_counts = _compute_expected_counts(
            texts, pa.Table.from_batches(counts.to_batches(10_000)), n_topics
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2.5 * matrix.nbytes
    is_used = np.arange(len(words)) % 5_000 < 200
    assert np.allclose(
        list_array_to_matrix(new_counts["vector"], n_topics).sum(axis=1),
        [*is_used, is_used.sum()],
    )
