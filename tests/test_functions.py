from difflib import SequenceMatcher

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from siftwork.functions.columns import make_unique_column_names
from siftwork.functions.similarity import fuzzy_scores
from siftwork.functions.stemming import porter_stem
from siftwork.functions.subsequence import MIN_VECTORIZED_PAIRS, LcsAligner
from siftwork.sizing import create_small_df
from tests import plain
from tests.support import assert_rows

TEXT_STRATEGY = st.text("ab \N{GRINNING FACE}", min_size=1, max_size=150)

# Examples from Porter's paper, with the expected stems after all five steps of the algorithm.
STEMMING_CASES = """caresses caress, ponies poni, ties ti, cats cat, feed feed, agreed agre, plastered plaster, bled bled,
    motoring motor, sing sing, conflated conflat, troubled troubl, sized size, hopping hop, tanned tan,
    falling fall, hissing hiss, fizzed fizz, failing fail, filing file, happy happi, sky sky, relational relat,
    conditional condit, rational ration, valenci valenc, digitizer digit, conformabli conform, radicalli radic,
    differentli differ, vileli vile, analogousli analog, vietnamization vietnam, predication predic,
    operator oper, feudalism feudal, decisiveness decis, hopefulness hope, callousness callous, formaliti formal,
    sensitiviti sensit, sensibiliti sensibl, triplicate triplic, formative form, electrical electr, goodness good,
    revival reviv, allowance allow, airliner airlin, defensible defens, replacement replac, adoption adopt,
    communism commun, effective effect, probate probat, rate rate, cease ceas, controll control, roll roll,
    generalizations gener, oscillators oscil"""


@pytest.mark.parametrize(
    ("word", "stem"), [pair.split() for pair in STEMMING_CASES.split(",")]
)
def test_porter_stems(word, stem):
    assert porter_stem(word) == stem


@pytest.mark.parametrize(
    "word", ["is", "cats2", "caf\N{LATIN SMALL LETTER E WITH ACUTE}s", "run_ing"]
)
def test_short_non_ascii_and_non_alphabetic_words_are_not_stemmed(word):
    assert porter_stem(word) == word


@pytest.mark.parametrize("copies", [1, MIN_VECTORIZED_PAIRS])
@settings(deadline=None, database=None, max_examples=40)
@given(
    texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=4),
    length=st.integers(60, 68) | st.integers(124, 130),
)
def test_scalar_and_vectorized_alignment_across_limb_boundaries(copies, texts, length):
    texts = [*texts, (texts[0] * length)[:length], (texts[-1] * 140)[-140:]]
    left_idx, right_idx = np.tile(
        np.indices((len(texts), len(texts))).reshape(2, -1), copies
    )
    aligner = LcsAligner(texts)
    methods = (aligner.whole, aligner.best_window, aligner.anchored_window)
    results = zip(
        left_idx, right_idx, *(align(left_idx, right_idx) for align in methods)
    )
    for a, b, full_lcs, best_lcs, anchored_lcs in set(results):
        short, long = sorted((texts[a], texts[b]), key=len)
        windows = [
            long[start : start + len(short)]
            for start in range(len(long) - len(short) + 1)
        ]
        assert full_lcs == plain.lcs_lengths(short, [long])[0]
        assert best_lcs == max(plain.lcs_lengths(short, windows))
        assert (
            SequenceMatcher(None, short, long, autojunk=False).find_longest_match().size
            <= anchored_lcs
            <= best_lcs
        )


def test_fuzzy_scores_on_edge_cases(spark):
    texts = [
        None,
        "",
        "a",
        "a a",
        "a b",
        "b a",
        "a b c",
        "c d",
        "tide",
        "diet",
        "\N{GRINNING FACE} a",
    ]
    pairs = [(a, b) for a in texts for b in texts]
    scorers = (plain.ratio, plain.partial_ratio, plain.sort_ratio, plain.set_ratio)
    scored_df = create_small_df(spark, pairs, "a string, b string").withColumns(
        fuzzy_scores("a", "b")
    )
    assert_rows(
        scored_df,
        [(a, b, *[scorer(a or "", b or "") for scorer in scorers]) for a, b in pairs],
    )


def test_column_names_are_made_unique_case_insensitively():
    assert make_unique_column_names(["a", "A", "a__2", "id"], taken=["ID"]) == [
        "a",
        "A__2",
        "a__2__2",
        "id__2",
    ]


def reference_lcs_length(left, right):
    """Compute the longest common subsequence length with standard row-by-row dynamic programming."""
    row = np.zeros(len(right) + 1, int)
    right_chars = np.array(list(right))
    for char in left:
        row[1:] = np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (right_chars == char))
        )
    return row[-1]


def test_long_texts_use_wavefront_alignment(monkeypatch):
    rng = np.random.default_rng(1)
    alphabet = list("aaabc \N{GRINNING FACE}")
    texts = [
        "".join(rng.choice(alphabet, size))
        for size in (755, 756, 757, 819, 900, 1_260, 1_261, 2_000)
    ]
    texts += ["a" * 1_500, "z" * 800, "z" + "a" * 1_000 + "z", texts[0][::-1]]
    left_idx, right_idx = np.nonzero(~np.eye(len(texts), dtype=bool))
    aligner = LcsAligner(texts)
    expected_anchored = [
        aligner.anchored_window(left_idx[[i]], right_idx[[i]])[0]
        for i in range(len(left_idx))
    ]
    monkeypatch.delattr(LcsAligner, "_step_alone")
    assert list(aligner.whole(left_idx, right_idx)) == [
        reference_lcs_length(texts[a], texts[b]) for a, b in zip(left_idx, right_idx)
    ]
    assert list(aligner.anchored_window(left_idx, right_idx)) == expected_anchored
