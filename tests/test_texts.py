from collections import Counter

import numpy as np
import pytest
from siftwork.plans import texts
from siftwork.plans.texts.toxicity import TOXICITY_LABELS
from tests import plain
from tests.support import (
    assert_rows,
    auc,
    read_latest_export,
    to_pandas_df,
    read_pandas_df,
    read_rows,
)


def read_corpus(input_dir, name):
    return (
        read_pandas_df(input_dir, "labelled_texts")
        .query(f"corpus == '{name}'")
        .set_index("text_id")
    )


def reference_pooled_vectors(input_dir):
    vectors = plain.parse_lexicon_vectors(read_rows(input_dir, "lexicon"))
    for text in read_rows(input_dir, "labelled_texts"):
        known_vectors = [
            vectors[word] for word in plain.words(text["body"]) if word in vectors
        ]
        total = sum(known_vectors, np.zeros(40))
        mean = total / (len(known_vectors) or 1)
        normalized = total / (np.linalg.norm(total) or 1)
        yield text["text_id"], len(known_vectors), mean.tolist(), normalized.tolist()


def test_pooled_vectors_ignore_unknown_words(spark, data_dir, tmp_path, any_size):
    lines = "\n".join(
        f"{entry['word']} {entry['vector_text'] or ''}"
        for entry in read_rows(data_dir, "lexicon")
    )
    (tmp_path / "vectors.txt").write_text(lines, encoding="utf-8")
    assert_rows(
        texts.pool_text_vectors(spark, data_dir, str(tmp_path / "vectors.txt")),
        reference_pooled_vectors(data_dir),
    )


def test_every_word_has_a_unit_vector(spark, small_dir):
    counts = Counter(
        word
        for text in read_rows(small_dir, "labelled_texts")
        for word in plain.words(text["body"])
    )
    result = to_pandas_df(texts.text_word_vectors(spark, small_dir))
    assert sorted(zip(result.word, result.n)) == sorted(counts.items())
    assert np.stack(result.vector).shape[1] == 40
    assert np.allclose(np.linalg.norm(np.stack(result.vector), axis=1), 1)


def test_300_dimensional_word_vectors_have_full_rank(spark, small_dir):
    vectors = np.stack(
        to_pandas_df(texts.text_word_vectors(spark, small_dir, size=300)).vector
    )
    assert np.linalg.matrix_rank(vectors) == 300


@pytest.fixture
def fully_trained(spark, large_dir, tmp_path):
    """Like `trained`, but run the job with its default settings."""
    return lambda job: (to_pandas_df(job(spark, large_dir, tmp_path)), tmp_path)


def evaluate_author_predictions(job, run_job, input_dir):
    """Check the job's outputs and return the validation set's per-author probabilities, true authors and log loss."""
    passages, (result, out_dir) = read_corpus(input_dir, "passage"), run_job(job)
    probs = result.pivot(
        index=["subset", "text_id"], columns="author", values="probability"
    )
    assert probs.shape == (len(passages), 3)
    assert np.allclose(probs.sum(axis=1), 1)
    assert (probs >= 0).all(axis=None)
    assert read_latest_export(out_dir, "submission").shape == (
        passages.author.isna().sum(),
        4,
    )
    valid_probs = probs.loc["valid"]
    true_authors = passages.author[valid_probs.index]
    loss = -np.mean(
        [
            np.log(max(valid_probs.at[text_id, author], 1e-15))
            for text_id, author in true_authors.items()
        ]
    )
    assert read_latest_export(out_dir, "validation").log_loss.iloc[-1] == pytest.approx(
        loss
    )
    return valid_probs, true_authors, loss


def test_toxicity_from_quoted_multiline_csv(spark, large_dir, tmp_path):
    corpus = read_corpus(large_dir, "talk")
    train = (
        corpus.dropna(subset=list(TOXICITY_LABELS))
        .astype(dict.fromkeys(TOXICITY_LABELS, int))
        .assign(threat=0)
    )
    train[["body", *TOXICITY_LABELS]].to_csv(tmp_path / "train.csv")
    corpus.drop(train.index)[["body"]].to_csv(tmp_path / "test.csv")
    df = texts.predict_toxicity(
        spark, str(tmp_path / "train.csv"), str(tmp_path / "test.csv"), tmp_path / "out"
    )
    result = to_pandas_df(df).set_index("text_id")
    valid = result[result.subset == "valid"]
    assert sorted(result.index) == sorted(corpus.index)
    assert len(valid) == -(-len(train) // 10)
    assert set(result.threat) == {0.0}
    auc_scores = [
        auc(train[label][valid.index], valid[label])
        for label in TOXICITY_LABELS
        if label != "threat"
    ]
    assert np.mean(auc_scores) >= 0.8
    assert len(read_latest_export(tmp_path / "out", "validation")) == 6
