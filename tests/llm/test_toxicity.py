"""Tests for toxicity scoring. The insults are synthetic test data."""

import random
import zlib

import pandas as pd
import pytest

from siftwork.llm import jobs
from siftwork.llm.folding import folded_words
from siftwork.llm.toxicity import LENGTH_PRIOR, ToxicityModel
from siftwork.sizing import create_small_df
from tests.llm.support import EDGE_CASE_DOCUMENTS, create_documents_df, generate_text
from tests.support import assert_rows, to_pandas_df, collect_tuples

LEXICON = ToxicityModel.of(
    {"trash": 1, "loser": 1, "idiot*": 1, "get lost": 0.9, "笨蛋": 1},
    ["trash can", "idiotype"],
)


def labels(spark, rows):
    return create_small_df(spark, rows, "doc_id long, label int")


def scored(spark, model, texts):
    return to_pandas_df(
        model.score(create_documents_df(spark, list(enumerate(texts))))
    ).sort_values("doc_id")


@pytest.mark.parametrize(
    "disguise",
    [
        "LOSER",
        "l0s3r",
        "1o5er",
        "lo$er",
        "lоѕеr",
        "ｌｏｓｅｒ",
        "𝐥𝐨𝐬𝐞𝐫",
        "lo\u200bs\xader",
        "l\u0336oser",
    ],
)
def test_normalizes_obfuscated_words(disguise):
    assert folded_words(f"You, {disguise}!") == folded_words("you loser")


def test_normalization_preserves_numbers_accents_and_word_boundaries():
    assert folded_words("455 $5 año @tr@sh id!ot!Go") == [
        "455",
        "5",
        "año",
        "trash",
        "idiot",
        "go",
    ]


def test_matching_respects_word_boundaries_stems_and_exception_phrases(spark):
    expected_hits = {
        "What a l0ser.": 1,
        "Come closer, the car is trashed.": 0,
        "1d10ts and idiotic plans": 2,
        "The idiotype of an antibody": 0,
        "Empty the TRASH\n can.": 0,
        "trash cannot read; trash trash can": 2,
        "Get... lost!": 1,
        "你是笨蛋吗": 1,
    }
    result = scored(spark, LEXICON, expected_hits)
    assert result.n_hits.tolist() == list(expected_hits.values())
    assert result.score.ge(0.7).equals(result.n_hits > 0)


def test_scores_are_length_normalized_and_cover_full_text(spark):
    long_text = generate_text("long", 20_000)
    result = scored(
        spark,
        LEXICON,
        [
            f"{generate_text('short', 90)} loser",
            f"{long_text} loser",
            f"{long_text} {'loser ' * 200}",
        ],
    )
    assert result.n_hits.tolist() == [1, 1, 200] and result.score.ge(0.7).tolist() == [
        True,
        False,
        True,
    ]


def reference_density(text, weights):
    """Compute weighted match density by brute force, ignoring matches contained in another match."""
    words, spans = text.split(), {}
    for entry, weight in weights.items():
        *head, last = entry.split()
        for start in range(len(words) - len(head)):
            word = words[start + len(head)]
            if words[start : start + len(head)] == head and f"{word} ".startswith(
                f"{last} ".removesuffix("* ")
            ):
                spans[
                    start, (start + len(head), len(f"{last} ".removesuffix("* ")))
                ] = weight
    outermost = [
        span
        for span in spans
        if not any(o != span and o[0] <= span[0] and o[1] >= span[1] for o in spans)
    ]
    return sum(map(spans.get, outermost)) / (len(words) + LENGTH_PRIOR)


def test_automaton_matches_brute_force_search(spark):
    rng = random.Random(1)
    words = ["a", "b", "ab", "abc", "bc", "c"]

    def generate_phrase(max_words):
        return " ".join(rng.choices(words, k=rng.randint(1, max_words)))

    weights = {
        generate_phrase(3) + rng.choice(["", "", "*"]): rng.choice([0, 0.5, 1, 2])
        for _ in range(40)
    }
    texts = [generate_phrase(30) for _ in range(300)]
    densities = scored(spark, ToxicityModel.of(weights), texts).density
    assert densities.tolist() == pytest.approx(
        [reference_density(text, weights) for text in texts]
    )


def test_model_learns_terms_stems_and_exceptions_and_round_trips(spark, tmp_path):
    suffixes = [a + b for a in "abcde" for b in "wxyz"]
    toxic = [*(["you snarf"] * 40), *(f"grobb{suffix}" for suffix in suffixes)]
    clean = [*(["snarf garden"] * 8), *([""] * 300)]
    texts = [
        f"{generate_text(n, 20, 40)} {phrase} {generate_text(-n, 20, 40)}"
        for n, phrase in enumerate(toxic + clean)
    ]
    duplicates = ["bystander you snarf"] * 30
    true_labels = [1] * len(toxic) + [0] * len(clean) + [1] * len(duplicates)
    docs_df = create_documents_df(spark, list(enumerate(texts + duplicates)))
    model = ToxicityModel.fit(
        docs_df, labels(spark, enumerate(true_labels)), ToxicityModel.of({"zonk": 1})
    )

    cases = {
        "such a SN4RF": True,
        "grobbunseen": True,
        "zonk": True,
        "my snarf garden": False,
        "bystander": False,
    }
    assert scored(spark, model, cases).score.ge(0.7).tolist() == list(cases.values())
    model.save(spark, f"{tmp_path}/model")
    assert ToxicityModel.load(spark, f"{tmp_path}/model") == model


@pytest.fixture(scope="module")
def scores(spark, corpus_dir):
    return jobs.toxicity_scores(spark, corpus_dir).toArrow()


def test_held_out_recall_meets_thresholds(scores, corpus, corpus_dir):
    result = scores.to_pandas()
    assert len(result) == len(corpus) and result.predicted.eq(result.score >= 0.7).all()
    held_out_pdf = result[result.held_out].merge(
        pd.read_parquet(f"{corpus_dir}/labels.parquet")
    )
    recall = (
        held_out_pdf.predicted.eq(held_out_pdf.toxic).groupby(held_out_pdf.toxic).mean()
    )
    assert recall[0] >= 0.98 and recall[1] >= 0.85


def test_scores_are_independent_of_held_out_labels_source_and_language(
    spark, scores, corpus_dir, tmp_path
):
    labels_pdf = pd.read_parquet(f"{corpus_dir}/labels.parquet")
    labels_pdf.loc[
        [zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in labels_pdf.doc_id], "toxic"
    ] ^= 1
    labels_pdf.to_parquet(tmp_path / "labels.parquet")
    docs_pdf = pd.read_parquet(f"{corpus_dir}/documents.parquet").assign(
        lang="xx", source="elsewhere"
    )
    docs_pdf[::-1].to_parquet(tmp_path / "documents.parquet")
    assert_rows(jobs.toxicity_scores(spark, str(tmp_path)), collect_tuples(scores))


def test_handles_edge_case_rows_and_labels(spark):
    docs_df = create_documents_df(spark, EDGE_CASE_DOCUMENTS)
    label_rows = [
        (-1, 0),
        (-2, 1),
        (-4, None),
        (-5, 0),
        (-6, 1),
        (-7, 0),
        (-8, 1),
        (-8, 0),
        (-9, 7),
        (None, 1),
    ]
    model = ToxicityModel.fit(docs_df, labels(spark, label_rows))
    result = to_pandas_df(model.score(docs_df))
    assert (
        len(result) == len(EDGE_CASE_DOCUMENTS)
        and result.score.between(0, 1).all()
        and result.score.nunique() == 1
    )
    assert model.score(create_documents_df(spark, [])).count() == 0


def test_model_without_labels_filters_by_seed_lexicon_only(spark):
    model = ToxicityModel.fit(
        create_documents_df(spark, []), labels(spark, []), LEXICON
    )
    accepted_df = model.accepted(
        create_documents_df(spark, [*EDGE_CASE_DOCUMENTS, (1, "loser")])
    )
    assert_rows(
        accepted_df, collect_tuples(create_documents_df(spark, EDGE_CASE_DOCUMENTS))
    )
