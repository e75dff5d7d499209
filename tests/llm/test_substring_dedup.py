import hashlib
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from siftwork.llm import jobs
from siftwork.llm.arrays import mix64
from siftwork.llm.recompression import select_window_anchors
from siftwork.llm.substring_dedup import remove_repeats
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
    split_words,
)
from tests.support import assert_rows


def reference_substring_dedup(rows, window):
    tokenized = [split_words(text) for _, text in rows]
    doc_ngrams = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in tokenized
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    for (doc_id, _), words, ngrams in zip(rows, tokenized, doc_ngrams):
        removed = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        spans = [
            list(span)
            for is_removed, span in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        kept_text = " ".join(word for i, word in enumerate(words) if i not in removed)
        yield doc_id, len(words), len(removed), kept_text, [
            span[0] for span in spans
        ], [span[-1] + 1 for span in spans]


def assert_matches_reference(spark, rows, window):
    result = remove_repeats(create_documents_df(spark, rows), window)
    columns = (
        "doc_id",
        "n_words",
        "n_removed",
        "kept_text",
        "removed.first",
        "removed.end",
    )
    assert_rows(result.select(*columns), reference_substring_dedup(rows, window))


def test_job_matches_brute_force_reference(spark, corpus, corpus_dir):
    expected = [
        (*row[:3], hashlib.sha256(row[3].encode()).hexdigest())
        for row in reference_substring_dedup(corpus, 35)
    ]
    assert_rows(jobs.substring_dedup(spark, corpus_dir), expected)


def test_handles_window_boundary_lengths_periodic_text_and_edge_cases(spark, any_size):
    rows = [
        (10 * n + k, f"{generate_text(-n - 1_000, 9 * k)} {generate_text(n, n)} end{k}")
        for n in (34, 35, 36)
        for k in (0, 1)
    ]
    rows += [
        (1, "a " * 35),
        (2, "b " * 36),
        (3, "c d e " * 30),
        (4, f"{generate_text(4, 40)} between {generate_text(4, 40)}"),
    ]
    rows += [
        (5, generate_text(5, 20)),
        (6, generate_text(6, 20)),
        (7, f"{generate_text(5, 20)} {generate_text(6, 20)}"),
        (8, generate_text(7, 40).upper()),
    ]
    rows += [
        (
            1_000 + k,
            f"{generate_text(100 + k, k % 50)} {generate_text(7, 40)} {generate_text(900 + k, k % 7)}",
        )
        for k in range(300)
    ]
    assert_matches_reference(spark, rows + EDGE_CASE_DOCUMENTS, 35)


@pytest.mark.parametrize("window, vocabulary", [(1, 20_000), (9, 3), (16, 2)])
def test_removes_random_repeats_with_limited_vocabulary(spark, window, vocabulary):
    assert_matches_reference(
        spark, [(k, generate_text(k, 2 * k, vocabulary)) for k in range(120)], window
    )


def test_empty_input(spark):
    assert remove_repeats(create_documents_df(spark, [])).count() == 0


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(1, 3), max_size=50), min_size=3, max_size=3).filter(
        lambda parts: parts[1]
    )
)
def test_window_anchor_is_independent_of_surrounding_context(parts):
    prefix, window, suffix = parts

    def get_anchor(words, start):
        symbols, anchors = select_window_anchors(
            mix64(np.array(words, np.uint64)), len(window)
        )
        return (
            symbols.names[anchors[start]],
            symbols.low[anchors[start]] - start,
            symbols.high[anchors[start]] - start,
        )

    assert get_anchor(prefix + window + suffix, len(prefix)) == get_anchor(window, 0)


def test_anchors_are_sparse():
    _, anchors = select_window_anchors(mix64(np.arange(1, 50_000, dtype=np.uint64)), 35)
    assert len(np.unique(anchors)) < len(anchors) / 8
