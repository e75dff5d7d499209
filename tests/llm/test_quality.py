import zlib
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from siftwork.llm import jobs
from siftwork.llm.factorisation import FactorisationMachine, SparseRows
from siftwork.llm.quality import BYTE_CLASSES, N_STATISTICS, QualityModel
from siftwork.llm.words import TokenizedTexts
from siftwork.sizing import create_small_df
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
    split_words,
)
from tests.support import assert_rows, to_pandas_df, collect_tuples


def labels(spark, rows):
    return create_small_df(spark, rows, "doc_id long, label int")


@pytest.fixture(scope="module")
def scores(spark, corpus_dir):
    return jobs.quality_scores(spark, corpus_dir).toArrow()


def test_held_out_recall_meets_thresholds(scores, corpus, corpus_dir):
    scored = scores.to_pandas()
    assert len(scored) == len(corpus) and scored.predicted.eq(scored.score >= 0.5).all()
    assert scored.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in scored.doc_id
    ]
    held_out = scored[scored.held_out].merge(
        pd.read_parquet(f"{corpus_dir}/labels.parquet")
    )
    recall = held_out.predicted.eq(held_out.quality).groupby(held_out.quality).mean()
    assert recall[1] >= 0.98 and recall[0] >= 0.9


def test_scores_are_independent_of_held_out_labels_source_and_language(
    spark, scores, corpus_dir, tmp_path
):
    labels_pdf = pd.read_parquet(f"{corpus_dir}/labels.parquet")
    labels_pdf.loc[
        [zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in labels_pdf.doc_id], "quality"
    ] ^= 1
    labels_pdf.to_parquet(tmp_path / "labels.parquet")
    docs = pd.read_parquet(f"{corpus_dir}/documents.parquet").assign(
        lang="xx", source="elsewhere"
    )
    docs[::-1].to_parquet(tmp_path / "documents.parquet")
    assert_rows(jobs.quality_scores(spark, str(tmp_path)), collect_tuples(scores))


def test_sum_of_squares_identity_matches_explicit_pairwise_interactions():
    rng = np.random.default_rng(1)
    weights = rng.normal(0, 0.3, (9, 5))
    values = rng.normal(size=6)
    features = np.array([0, 2, 3, 7, 8, 4])
    pairs = combinations(zip(weights[features[:5], 1:], values), 2)
    logit = (
        0.2
        + weights[features[:5], 0] @ values[:5]
        + sum(u @ v * x * y for (u, x), (v, y) in pairs)
    )
    expected = 1 / (1 + np.exp([-logit, -0.2 - weights[4, 0] * values[5]]))
    rows = SparseRows(np.array([0, 5, 6]), features, values)
    assert FactorisationMachine(0.2, weights).probabilities(rows) == pytest.approx(
        expected
    )


def reference_score(model, text, metadata_bucket, n_buckets):
    """Score one text by extracting its features and summing the linear terms and all pairwise interactions."""
    text_bytes = (text or "").encode()
    words = split_words((text or "").lower())
    word_lengths = [len(word.encode()) for word in words]
    bigrams = list(pairwise(words))
    n = max(len(words), 1)
    counts = Counter(
        int(TokenizedTexts(pa.array([word])).hashes()[0]) % n_buckets for word in words
    )
    ratios = [
        sum(byte in byte_class for byte in text_bytes) / max(len(text_bytes), 1)
        for byte_class in BYTE_CLASSES
    ] + [
        sum(length <= 3 for length in word_lengths) / n,
        (len(words) - len(counts)) / n,
        sum(count * (count - 1) for count in counts.values()) / n**2,
        (len(bigrams) - len(set(bigrams))) / n,
        sum(first == second for first, second in bigrams) / n,
    ]
    statistics = np.array(
        [*np.sqrt(ratios), np.log1p(len(words)), np.log1p(sum(word_lengths) / n)]
    )
    entries = [*enumerate(np.clip((statistics - model.centre) / model.scale, -4, 4))]
    entries += [
        (N_STATISTICS + bucket, (count / n) ** 0.5) for bucket, count in counts.items()
    ]
    entries.append((N_STATISTICS + metadata_bucket, 1))
    terms = [
        model.machine.weights[feature].astype(float) * value
        for feature, value in entries
    ]
    logit = (
        model.machine.bias
        + sum(term[0] for term in terms)
        + sum(a[1:] @ b[1:] for a, b in combinations(terms, 2))
    )
    return 1 / (1 + np.exp(-logit))


def test_scores_match_reference_implementation(spark, corpus):
    rows = [
        *corpus[:60],
        *EDGE_CASE_DOCUMENTS[:5],
        (-10, "BUY buy now $$ buy now\n42!"),
    ]
    n_buckets = 128
    docs = create_documents_df(spark, rows).withColumn(
        "source", (F.col("doc_id") % 3).cast("string")
    )
    model = QualityModel.fit(
        docs,
        labels(spark, [(doc_id, doc_id % 2) for doc_id, _ in rows]),
        ["source"],
        n_buckets,
    )
    bucket_by_id = dict(
        docs.select(
            "doc_id", F.pmod(F.xxhash64(F.lit("source"), "source"), F.lit(n_buckets))
        ).collect()
    )
    expected = {
        doc_id: reference_score(model, text, bucket_by_id[doc_id], n_buckets)
        for doc_id, text in rows
    }
    assert dict(model.score(docs).select("doc_id", "score").collect()) == pytest.approx(
        expected, abs=1e-5
    )


def test_model_learns_word_metadata_interaction_and_round_trips_through_save_and_load(
    spark, tmp_path
):
    rows = [
        (i, f"{('left', 'rite')[i % 2]} {generate_text(i, 2, 9)}") for i in range(600)
    ]
    docs = create_documents_df(spark, rows).withColumn(
        "source", F.col("doc_id") % 4 < 2
    )
    true_labels = {i: int(i % 4 in (0, 3)) for i in range(600)}
    model = QualityModel.fit(
        docs,
        labels(spark, list(true_labels.items())[:400]),
        ["source"],
        buckets=1 << 12,
    )
    scored = model.score(docs.where("doc_id >= 400"))
    assert (
        np.mean(
            [(row.score >= 0.5) == true_labels[row.doc_id] for row in scored.collect()]
        )
        > 0.95
    )
    model.save(spark, f"{tmp_path}/model")
    assert_rows(
        QualityModel.load(spark, f"{tmp_path}/model").score(
            docs.where("doc_id >= 400")
        ),
        collect_tuples(scored),
    )


def test_training_uses_every_row_equally_often(monkeypatch):
    rows = SparseRows(np.arange(40_001), np.arange(40_000) % 2, np.ones(40_000))
    batches = []
    original_take = SparseRows.take
    monkeypatch.setattr(
        SparseRows,
        "take",
        lambda self, indices: batches.append(indices) or original_take(self, indices),
    )
    FactorisationMachine.fit(rows, rows.features, 2)
    assert len(set(np.bincount(np.concatenate(batches), minlength=40_000))) == 1


def test_handles_edge_case_rows_and_labels_with_small_training_sample(spark):
    docs = create_documents_df(spark, EDGE_CASE_DOCUMENTS)
    label_rows = [
        (-1, 0),
        (-2, 0),
        (-4, None),
        (-6, 1),
        (-8, 1),
        (-8, 1),
        (-9, 7),
        (None, 1),
    ]
    model = QualityModel.fit(
        docs,
        labels(spark, label_rows),
        ["lang"],
        max_train_rows=3,
        max_train_entries=1_000,
    )
    scored = to_pandas_df(model.score(docs))
    assert len(scored) == len(EDGE_CASE_DOCUMENTS) and scored.score.between(0, 1).all()
    assert (
        scored.groupby("text_hash").score.nunique().max() == 1
        and model.score(create_documents_df(spark, [])).count() == 0
    )


def test_accepts_all_documents_when_fit_without_labels(spark):
    docs = create_documents_df(spark, EDGE_CASE_DOCUMENTS)
    assert_rows(
        QualityModel.fit(create_documents_df(spark, []), labels(spark, [])).accepted(
            docs
        ),
        collect_tuples(docs),
    )
