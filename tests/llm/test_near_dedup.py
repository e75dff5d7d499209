import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from siftwork.llm import jobs
from siftwork.llm.arrays import mix64
from siftwork.llm.bagminhash import compute_signatures
from siftwork.llm.components import connected_components
from siftwork.llm.near_dedup import near_duplicates
from siftwork.sizing import create_small_df
from siftwork.sources.workspace import Scratch
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
    split_words,
)
from tests.support import assert_rows


def find_connected_components(n_nodes, edges):
    components = [{node} for node in range(n_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for node in components[dst]:
                components[node] = components[src]
    return components


def reference_near_dedup(rows):
    bags, inverted_index = [], defaultdict(list)
    for row_index, (_, text) in enumerate(rows):
        words = split_words((text or "").lower())
        bags.append(
            Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
        )
        for shingle in bags[-1]:
            inverted_index[shingle].append(row_index)
    pairs = {
        pair
        for postings in set(map(tuple, inverted_index.values()))
        for pair in combinations(postings, 2)
    }
    edges = [
        (a, b)
        for a, b in pairs
        if 5 * (bags[a] & bags[b]).total() >= 4 * (bags[a] | bags[b]).total()
    ]
    for (doc_id, _), members in zip(rows, find_connected_components(len(rows), edges)):
        class_id = min(
            (rows[member][0] for member in members if rows[member][0] is not None),
            default=None,
        )
        yield doc_id, class_id, len(members), doc_id == class_id


def apply_random_edits(text, seed, n_edits):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def test_job_matches_all_pairs_reference(spark, corpus, corpus_dir):
    assert_rows(jobs.near_dedup(spark, corpus_dir), reference_near_dedup(corpus))


def test_handles_transitive_matches_large_clusters_multisets_and_edge_cases(
    spark, any_size
):
    chain_words = generate_text("drift", 400).split()
    passage = generate_text("passage", 60)
    boundary_words = generate_text("edge", 105).split()
    texts = [" ".join(chain_words[9 * step : 9 * step + 100]) for step in range(30)]
    texts += [
        apply_random_edits(generate_text("no original", 110), seed, 1 + seed % 4)
        for seed in range(220)
    ]
    texts += [f"{passage} {generate_text(seed, 3 + seed % 25)}" for seed in range(150)]
    texts += [
        " ".join(boundary_words[:84]),
        " ".join(boundary_words[:104]),
        " ".join(boundary_words[22:105]),
        "ONE",
    ]
    texts += ["a b c d e " * 10, "a b c d e " * 11, "a b c d e " * 20]
    random.Random(0).shuffle(texts)
    rows = [*enumerate(texts), *EDGE_CASE_DOCUMENTS]
    assert_rows(
        near_duplicates(create_documents_df(spark, rows)).drop("text_hash"),
        reference_near_dedup(rows),
    )


@pytest.mark.parametrize(
    "first, second",
    [
        ([1] * 9, [1] * 6 + [0] * 3),
        ([3], [7]),
        ([1, 5, 40, 1_000], [2, 0, 900, 700]),
        ([6, 5], [5, 6]),
    ],
)
def test_signatures_estimate_weighted_jaccard_without_bias(first, second):
    n_trials = 200
    n_hashes = 128
    weights = np.array([first, second])
    bag_ids = np.repeat(np.arange(2 * n_trials), len(first))
    elements = mix64(
        (1 + bag_ids // 2 * len(first) + np.arange(len(bag_ids)) % len(first)).astype(
            np.uint64
        )
    )
    counts = np.tile(weights.ravel(), n_trials)
    signatures = compute_signatures(
        bag_ids[counts > 0],
        elements[counts > 0],
        counts[counts > 0],
        2 * n_trials,
        n_hashes,
    )
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    similarity = weights.min(0).sum() / weights.max(0).sum()
    variance = similarity * (1 - similarity) / n_hashes
    assert abs(estimates.mean() - similarity) < 4 * (variance / n_trials) ** 0.5
    assert 0.6 < estimates.var() / variance < 1.4


def test_connected_components_of_path_and_star_with_multiple_contractions(spark):
    edges = (
        [(node, node + 1) for node in range(60)]
        + [(100, leaf) for leaf in range(101, 300)]
        + [(70, 71)] * 2
    )
    with Scratch(spark) as scratch:
        labels = connected_components(
            create_small_df(spark, edges, "node long, other long"), scratch, 20
        ).collect()
    components = defaultdict(list)
    for node, component in sorted(labels):
        components[component].append(node)
    assert sorted(components.values()) == [
        list(range(61)),
        [70, 71],
        list(range(100, 300)),
    ]
    assert all(component in members for component, members in components.items())
