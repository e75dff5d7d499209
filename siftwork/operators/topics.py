"""Latent Dirichlet allocation (LDA) for any vocabulary size, by batch variational Bayes (Blei, Ng and Jordan, 2003).

The expected word-topic counts are a partitioned table that each pass joins to the documents and re-aggregates.
Nothing that scales with the vocabulary is collected or broadcast.
"""

import logging
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwork.functions.columns import named
from siftwork.functions.lists import argmax, summed
from siftwork.functions.matrices import (
    matrix_to_list_array,
    list_array_to_matrix,
    get_parent_indices,
)
from siftwork.operators.blocks import TextBlocks, iter_text_slices
from siftwork.sources.workspace import Scratch, checkpoint

# Sentinel id of the row that holds each topic's total word count.
TOTALS_KEY = ""
COUNTS_SCHEMA = "id string, vector array<double>, log_chance double"
INFERENCE_STEPS = 20
COUNTS_CHUNK_SIZE = 2_000
MIN_GAIN_PER_PASS = 1e-3

log = logging.getLogger(__name__)


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Approximate exp(digamma(x)) via the recurrence to x + 3, where a short series is accurate to five digits."""
    shifted = x + 2.5
    return (shifted + 1 / (24 * shifted) - 37 / (5760 * shifted**3)) * np.exp(
        -1 / x - 1 / (x + 1) - 1 / (x + 2)
    )


def _word_probabilities(counts: pa.Table, topics: int) -> np.ndarray:
    """Return each word's probability per topic. Runs in chunks because the series makes several temporary copies."""
    normalizer = _exp_digamma(
        counts["vector"][pc.index(counts["id"], TOTALS_KEY).as_py()].values.to_numpy()
    )
    probs = np.empty((len(counts), topics))
    for start in range(0, len(counts), COUNTS_CHUNK_SIZE):
        chunk = slice(start, start + COUNTS_CHUNK_SIZE)
        probs[chunk] = (
            _exp_digamma(
                list_array_to_matrix(counts["vector"][chunk], topics) + 1 / topics
            )
            / normalizer
        )
    return probs


def _infer(
    texts: pa.Table, counts: pa.Table, topics: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Run the E-step on slices of documents.

    Yields the documents' topic proportions and, for each distinct word of each document, its row index in `counts`,
    its expected topic counts and its log likelihood.
    """
    prior = 1 / topics
    probs = _word_probabilities(counts, topics)
    for _, sizes, words in iter_text_slices(texts, counts):
        doc_word_keys, term_freqs = np.unique(
            get_parent_indices(sizes) * len(counts) + words, return_counts=True
        )
        doc_idx, word_idx = np.divmod(doc_word_keys, len(counts))
        starts = np.searchsorted(doc_idx, np.arange(len(sizes)))
        word_probs = probs[word_idx]
        gamma = np.ones((len(sizes), 1))
        for _ in range(INFERENCE_STEPS):
            expected = _exp_digamma(gamma)[doc_idx] * word_probs
            expected *= (term_freqs / expected.sum(axis=1))[:, None]
            gamma = prior + np.add.reduceat(expected, starts)
        doc_topics = gamma / gamma.sum(axis=1, keepdims=True)
        yield doc_topics, word_idx, expected, term_freqs * np.log(
            (doc_topics[doc_idx] * word_probs).sum(axis=1)
        )


def _compute_expected_counts(
    texts: pa.Table, counts: pa.Table, topics: int
) -> pa.Table:
    totals = np.zeros((len(counts), topics))
    log_likelihood = np.zeros(len(counts))
    for _, word_idx, expected, log_probs in _infer(texts, counts, topics):
        np.add.at(totals, word_idx, expected)
        np.add.at(log_likelihood, word_idx, log_probs)
    totals[pc.index(counts["id"], TOTALS_KEY).as_py()] = totals.sum(axis=0)
    return pa.table(
        {
            "id": counts["id"],
            "vector": matrix_to_list_array(totals),
            "log_chance": log_likelihood,
        }
    )


def _infer_topic_weights(
    texts: pa.Table, counts: pa.Table, topics: int, key: list[str]
) -> pa.Table:
    doc_topics = np.vstack(
        [doc_topics for doc_topics, *_ in _infer(texts, counts, topics)]
    )
    return texts.select(key).append_column("weights", matrix_to_list_array(doc_topics))


def _fit_topic_counts(
    blocks: TextBlocks, topics: int, passes: int, scratch: Scratch
) -> DataFrame:
    is_total = F.col("id") == TOTALS_KEY
    n_words = blocks.ids().count() - 1
    random_init = F.transform(
        F.sequence(F.lit(1), F.lit(topics)),
        lambda topic: 1 + F.xxhash64("id", topic) / 2.0**65,
    )
    counts = blocks.ids().withColumn(
        "vector",
        F.when(is_total, F.lit([float(n_words)] * topics)).otherwise(random_init),
    )
    counts = scratch.save(counts)
    prev_log_likelihood = -np.inf
    # Per-word priors are added at the point of use, so the totals row must include their sum.
    with_priors = F.when(
        is_total, F.transform("vector", lambda n: n + n_words / topics)
    ).otherwise(F.col("vector"))
    agg_exprs = summed("vector", topics).alias("vector"), F.sum("log_chance").alias(
        "log_chance"
    )
    for pass_idx in range(passes if n_words > 0 else 0):
        updates = blocks.map(
            counts, partial(_compute_expected_counts, topics=topics), COUNTS_SCHEMA
        )
        counts = scratch.replace(
            counts,
            updates.groupBy("id").agg(*agg_exprs).withColumn("vector", with_priors),
        )
        log_likelihood = counts.agg(F.sum("log_chance")).first()[0]
        log.info("log likelihood %.6g in pass %d", log_likelihood, pass_idx + 1)
        if log_likelihood < prev_log_likelihood * (1 - MIN_GAIN_PER_PASS):
            break
        prev_log_likelihood = log_likelihood
    return counts


def with_topics(
    df: DataFrame, key: Sequence[str], words: Column, topics: int, passes: int
) -> DataFrame:
    """Add each document's topic proportions (`weights`) and most probable `topic` (the first on ties).

    `key` must be unique. Training stops after `passes`, or once a pass improves the log likelihood by less than 0.1%.
    Words are not hashed into shared buckets. An empty document gets uniform weights.
    """
    key = list(key)
    ids = F.array_remove(F.array_compact(words), TOTALS_KEY).alias("ids")
    texts = df.select(*map(named, key), ids, F.lit(0).alias("part")).where(
        F.size("ids") > 0
    )
    with Scratch(df.sparkSession) as scratch:
        blocks = TextBlocks(texts, key, F.lit([TOTALS_KEY]), scratch)
        schema = (
            f"{texts.select(*map(named, key)).schema.toDDL()}, weights array<double>"
        )
        counts = _fit_topic_counts(blocks, topics, passes, scratch)
        doc_topics = checkpoint(
            blocks.map(
                counts, partial(_infer_topic_weights, topics=topics, key=key), schema
            )
        )
    weights = F.coalesce("weights", F.array_repeat(F.lit(1 / topics), topics))
    return (
        df.join(doc_topics, key, "left")
        .withColumn("weights", weights)
        .withColumn("topic", argmax("weights"))
    )
