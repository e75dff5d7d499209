"""Tests for models with per-word parameters: topic models, the text CNN, subword vectors and POS tagging."""

import math
import random
from collections import Counter
from functools import partial
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from siftwork.functions.lists import summed
from siftwork.operators import blocks, convolution
from siftwork.operators.convolution import TextCNN, ForwardPass, train_text_cnn
from siftwork.operators.tagging import tag_parts_of_speech
from siftwork.operators.topics import with_topics
from siftwork.plans import texts
from siftwork.sizing import create_small_df
from siftwork.sources.workspace import Scratch, Workspace
from tests import plain
from tests.support import (
    assert_rows,
    to_pandas_df,
    read_pandas_df,
    read_rows,
    write_tables,
)

VECTORS_SCHEMA = "token_id int, vector array<double>"


def test_recovers_synthetic_topics_regardless_of_block_count(spark, monkeypatch):
    rng = random.Random(0)
    rows = [
        (n, [f"{'abc'[n % 3]}{rng.randrange(15)}" for _ in range(30)] + ["the"])
        for n in range(90)
    ]
    df = create_small_df(
        spark, [*rows, (90, []), (91, None)], "id int, words array<string>"
    )

    def compute_topic_weights():
        return np.stack(
            to_pandas_df(with_topics(df, ["id"], F.col("words"), 6, passes=4))
            .sort_values("id")
            .weights
        )

    baseline = compute_topic_weights()
    monkeypatch.setattr(blocks, "MAX_BLOCK_WORDS", 1_000)
    assert compute_topic_weights() == pytest.approx(baseline) and baseline[
        90:
    ] == pytest.approx(1 / 6)
    topic_label_pairs = {
        (topic, n % 3) for n, topic in enumerate(baseline[:90].argmax(axis=1))
    }
    assert len(topic_label_pairs) == len(dict(topic_label_pairs))


def test_summed_gradients_match_finite_differences_without_broadcast(
    spark, monkeypatch, capsys
):
    network = TextCNN(size=2, classes=3, filters=3, width=3, units=4)
    sequences = [[1, 2, 3, 1], [], [4], [2] * 6, [3, 1]]
    weights = np.random.default_rng(0).normal(size=(network.n_rows + 5, 2))
    labels = np.array([0, 1, 2, 1, 0])
    lengths = np.array([*map(len, sequences)])
    token_indices = network.n_rows + np.array(sum(sequences, []))

    def loss(parameters):
        logits = ForwardPass(network, parameters, lengths, token_indices).logits
        return (np.log(np.exp(logits).sum(axis=1)) - logits[range(5), labels]).sum()

    steps = 1e-6 * np.eye(weights.size).reshape(-1, *weights.shape)
    numeric_grads = np.reshape(
        [(loss(weights + step) - loss(weights - step)) / 2e-6 for step in steps],
        weights.shape,
    )

    monkeypatch.setattr(blocks, "MAX_BLOCK_WORDS", 6)
    df = create_small_df(
        spark,
        zip(range(5), sequences, labels, [0] * 5),
        "n int, ids array<int>, label int, part int",
    )
    vectors_df = create_small_df(
        spark, enumerate(weights, -network.n_rows), "id int, vector array<double>"
    )
    with Scratch(spark) as scratch:
        text_blocks = blocks.TextBlocks(
            df, ["n"], F.lit(list(range(-network.n_rows, 1))), scratch
        )
        block_grads_df = text_blocks.map(
            vectors_df,
            partial(convolution._compute_gradients, network=network),
            "id int, gradient array<double>",
        )
        grads_df = block_grads_df.groupBy("id").agg(summed("gradient", 2))
        assert np.array(
            [grad for _, grad in sorted(grads_df.collect())]
        ) == pytest.approx(numeric_grads, abs=1e-5)
        grads_df.explain()
    assert (
        "Broadcast" not in capsys.readouterr().out
        and np.abs(numeric_grads[-4:]).min() > 0
    )


def test_cnn_learns_word_order_not_captured_by_bigrams(spark):
    def build_sequence(index):
        first, second = (2, 3) if index % 2 else (3, 2)
        return (
            [1] * (1 + index // 2 % 7) + [first, 1, 1, second] + [1] * (1 + index // 14)
        )

    assert Counter(pairwise(build_sequence(20))) == Counter(
        pairwise(build_sequence(21))
    )
    rows = [
        (n, "valid" if n % 5 == 0 else "train", n % 2, build_sequence(n))
        for n in range(140)
    ]
    df = create_small_df(
        spark, rows, "n int, subset string, label int, token_ids array<int>"
    )
    vectors_df = create_small_df(spark, enumerate(np.eye(4)), VECTORS_SCHEMA)
    result = train_text_cnn(
        df, ["n"], vectors_df, TextCNN(4, 2), passes=3, batches=4, rate=0.05
    )
    scores = to_pandas_df(result.scores)
    assert to_pandas_df(result.validation).accuracy.iloc[-1] == 1
    assert (
        np.stack(scores.reversed_probabilities).argmax(axis=1) != scores.label
    ).all()


def test_saved_subword_vectors_embed_oov_words_near_their_stems(
    spark, large_dir, tmp_path
):
    result = to_pandas_df(
        texts.text_subword_vectors(spark, large_dir, tmp_path)
    ).set_index("word")
    counts = Counter(
        word
        for text in read_rows(large_dir, "labelled_texts")
        for word in plain.words(text["body"])
    )
    assert result.n[result.n > 0].to_dict() == counts and (result.n == 0).any()

    def normalize(vectors):
        return np.stack(vectors) / np.linalg.norm(
            np.stack(vectors), axis=1, keepdims=True
        ).clip(1e-12)

    frequent = result[result.n >= 100].join(
        read_pandas_df(large_dir, "lexicon").set_index("word"), how="inner"
    )
    polarity = np.array(
        [
            ("positive" in lists) - ("negative" in lists)
            for lists in map(list, frequent.word_lists)
        ]
    )
    cosines = normalize(frequent.vector) @ normalize(frequent.vector).T
    agreement = np.triu(np.outer(polarity, polarity), 1)
    assert cosines[agreement == 1].mean() > cosines[agreement == -1].mean()

    stems = sorted(word for word, n in counts.items() if n >= 5 and len(word) >= 6)[
        ::10
    ]
    oov_words = [stem + ("s", "qz", "ing")[i % 3] for i, stem in enumerate(stems)]
    input_dir = write_tables(
        tmp_path / "new",
        labelled_texts=[],
        forum_comments=[{"body": " ".join([*oov_words, "𐐨𐐩𐐪"])}],
    )
    oov_vectors = (
        to_pandas_df(texts.text_subword_vectors(spark, input_dir, tmp_path))
        .set_index("word")
        .vector
    )
    stem_similarity = (
        normalize(oov_vectors[oov_words]) * normalize(result.vector[stems])
    ).sum(axis=1)
    assert (
        np.mean(
            stem_similarity
            > np.quantile(
                normalize(oov_vectors[oov_words])
                @ normalize(result.vector[result.n > 0]).T,
                0.9,
                axis=1,
            )
        )
        >= 0.9
    )
    ngram_vectors = (
        to_pandas_df(Workspace(spark, tmp_path).load("piece_vectors"))
        .set_index("piece")
        .vector
    )
    padded_word = f"<{oov_words[0]}>"
    ngrams = [
        padded_word[start : start + size]
        for size in range(3, 7)
        for start in range(len(padded_word) - size + 1)
    ]
    assert oov_vectors[oov_words[0]] == pytest.approx(
        np.mean(
            [ngram_vectors[ngram] for ngram in ngrams if ngram in ngram_vectors], axis=0
        )
    )
    assert not oov_vectors["𐐨𐐩𐐪"].any()


def test_pos_tag_scores_match_brute_force_optimum(spark, small_dir, tmp_path, any_size):
    lexicon = (
        read_pandas_df(small_dir, "lexicon")
        .set_index("word")
        .pos_tag.dropna()
        .to_dict()
    )
    words_by_text = {
        text["text_id"]: plain.words(text["body"])
        for text in read_rows(small_dir, "labelled_texts")
    }
    tag_counts = Counter(lexicon.values())
    suffix_counts = Counter((word[-2:], tag) for word, tag in lexicon.items())
    transitions = Counter(
        pair
        for words in words_by_text.values()
        for pair in pairwise(map(lexicon.get, words))
    )
    n_suffixes = len({word[-2:] for word in lexicon})
    transition_totals = {
        a: sum(transitions[a, b] + 1 for b in tag_counts) for a in tag_counts
    }

    def score(words, tags):
        emission_probs = [
            (1 + suffix_counts[w[-2:], t]) / (n_suffixes + tag_counts[t])
            for w, t in zip(words, tags)
            if w not in lexicon
        ]
        return sum(
            map(
                math.log,
                emission_probs
                + [
                    (1 + transitions[a, b]) / transition_totals[a]
                    for a, b in pairwise(tags)
                ],
            )
        )

    result = texts.text_context_tags(spark, small_dir, tmp_path).collect()
    n_brute_forced = 0
    for text_id, n_unknown, tags, log_score in result:
        words = words_by_text[text_id]
        assert n_unknown == sum(
            word not in lexicon for word in words
        ) and log_score == pytest.approx(score(words, tags))
        assert tags == [
            lexicon.get(word, tag) for word, tag in zip(words, tags, strict=True)
        ]
        if 0 < n_unknown <= 3:
            n_brute_forced += 1
            candidates = product(
                *[[lexicon[word]] if word in lexicon else tag_counts for word in words]
            )
            assert log_score == pytest.approx(
                max(score(words, candidate) for candidate in candidates)
            )
    assert len(result) == len(words_by_text) and n_brute_forced >= 10
    expected_counts = [
        (row.text_id, *map(row.tags.count, sorted(tag_counts))) for row in result
    ]
    assert_rows(Workspace(spark, tmp_path).load("tag_counts"), expected_counts)


def test_tags_long_oov_sequence_from_context_only(spark):
    lexicon_df = create_small_df(
        spark,
        [("the", "DET"), ("cat", "NOUN"), ("sees", "VERB")],
        "word string, pos_tag string",
    )
    df = create_small_df(
        spark,
        enumerate(["the cat sees " * 20, "the" + " xx" * 3_002]),
        "id int, body string",
    )
    assert (
        tag_parts_of_speech(df, "id", "body", lexicon_df).where("id = 1").first().tags
        == ["DET", "NOUN", "VERB"] * 1_001
    )
