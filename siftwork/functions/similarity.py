"""Fuzzy string similarity scores from 0 to 100. Every score is 0 if either text is null or empty."""

from itertools import filterfalse

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from siftwork.functions.columns import ColumnOrName
from siftwork.functions.matrices import get_parent_indices
from siftwork.functions.strings import or_empty
from siftwork.functions.subsequence import LcsAligner

FUZZY_SCORE_NAMES = ("plain", "partial", "sort", "set")
NUM_CHARACTER_CLASSES = 128


def _deduplicate_pairs(
    left: pa.Array, right: pa.Array
) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Return a batch's distinct texts, the two text indices of each distinct pair, and each row's pair index."""
    encoded = pa.concat_arrays([left, right]).dictionary_encode()
    first, second = np.split(encoded.indices.to_numpy().astype(np.int64), 2)
    pair_keys, row_to_pair = np.unique(
        first * len(encoded.dictionary) + second, return_inverse=True
    )
    return (
        encoded.dictionary.to_pylist(),
        *np.divmod(pair_keys, len(encoded.dictionary)),
        row_to_pair,
    )


def _ratio_from_lcs(lcs_lengths: np.ndarray, total_lengths: np.ndarray) -> np.ndarray:
    return np.rint(200 * lcs_lengths / np.maximum(total_lengths, 1)).astype(np.int32)


def _compute_lcs_ratios(
    aligner: LcsAligner, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    return _ratio_from_lcs(
        aligner.whole(first, second), aligner.lengths[first] + aligner.lengths[second]
    )


def _compute_token_set_ratios(
    texts: list[str], first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Compute the token set ratio of each pair.

    All three compared strings start with the shared tokens, so only the two set differences need to be aligned.
    """
    token_sets = [dict.fromkeys(sorted(text.split())) for text in texts]
    directed_pairs = zip(
        np.concatenate([first, second]), np.concatenate([second, first])
    )
    diff_aligner = LcsAligner(
        [
            " ".join(filterfalse(token_sets[b].__contains__, token_sets[a]))
            for a, b in directed_pairs
        ]
    )
    diff_len_a, diff_len_b = np.split(diff_aligner.lengths, 2)
    prefix_len = (
        np.array([len(" ".join(tokens)) for tokens in token_sets])[first] - diff_len_a
    )
    shared_len = np.where(diff_len_a > 0, np.maximum(prefix_len - 1, 0), prefix_len)
    shared_len_with_sep = shared_len + (shared_len > 0)
    min_diff_len = np.minimum(diff_len_a, diff_len_b)
    shared_ratio = _ratio_from_lcs(
        shared_len,
        shared_len
        + np.where(min_diff_len > 0, shared_len_with_sep + min_diff_len, shared_len),
    )
    lcs_lengths = shared_len_with_sep + diff_aligner.whole(
        *np.split(np.arange(len(diff_aligner.texts)), 2)
    )
    return np.maximum(
        shared_ratio,
        _ratio_from_lcs(lcs_lengths, 2 * shared_len_with_sep + diff_len_a + diff_len_b),
    )


class TextPairScorer:
    """Computes the `lcs_ratio` score for selected rows of a batch of text pairs."""

    def __init__(self, left: pa.Array, right: pa.Array):
        texts, self._first, self._second, self._pair_of_row = _deduplicate_pairs(
            left, right
        )
        self._aligner = LcsAligner(texts)

    def cost(self) -> int:
        return self._aligner.lengths[self._first] @ self._aligner.lengths[self._second]

    def upper_bounds(self) -> np.ndarray:
        """Return an upper bound on each row's score, based on character counts.

        A common subsequence cannot contain a character more often than either text does.
        """
        lengths = self._aligner.lengths
        num_classes = min(self._aligner.alphabet_size, NUM_CHARACTER_CLASSES) or 1
        flat_indices = (
            get_parent_indices(lengths) * num_classes
            + self._aligner.symbols % num_classes
        )
        counts = np.bincount(
            flat_indices, minlength=len(lengths) * num_classes
        ).reshape(-1, num_classes)
        max_lcs_lengths = np.minimum(counts[self._first], counts[self._second]).sum(
            axis=1
        )
        return _ratio_from_lcs(
            max_lcs_lengths, lengths[self._first] + lengths[self._second]
        )[self._pair_of_row]

    def scores(self, row_indices: np.ndarray) -> np.ndarray:
        pairs, row_to_pair = np.unique(
            self._pair_of_row[row_indices], return_inverse=True
        )
        return _compute_lcs_ratios(
            self._aligner, self._first[pairs], self._second[pairs]
        )[row_to_pair]


def lcs_ratio(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Return 200 * longest common subsequence length / combined length, in code points, rounded half to even."""

    @F.arrow_udf("int")
    def score_pairs(left: pa.Array, right: pa.Array) -> pa.Array:
        texts, a, b, row_to_pair = _deduplicate_pairs(left, right)
        return pa.array(_compute_lcs_ratios(LcsAligner(texts), a, b)[row_to_pair])

    return score_pairs(or_empty(first), or_empty(second))


def fuzzy_scores(
    first: ColumnOrName, second: ColumnOrName, exhaustive: bool = True
) -> dict[str, Column]:
    """Compute four similarity scores for two texts whose tokens are separated by single spaces.

    plain    the LCS ratio, as in `lcs_ratio`
    partial  the best ratio between the shorter text and any equal-length window of the longer text
    sort     the ratio after sorting each text's tokens
    set      the best ratio among the sorted shared tokens, alone or followed by either text's remaining tokens

    Finding the best window takes cubic time. For long texts, `exhaustive=False` scores only the window
    aligned on the longest common substring, which gives a lower bound in quadratic time.
    """

    @F.arrow_udf(", ".join(f"`{name}` int" for name in FUZZY_SCORE_NAMES))
    def score_pairs(left: pa.Array, right: pa.Array) -> pa.Array:
        texts, a, b, row_to_pair = _deduplicate_pairs(left, right)
        aligner = LcsAligner(texts)
        sorted_aligner = LcsAligner([" ".join(sorted(text.split())) for text in texts])
        window_lcs = (
            aligner.best_window(a, b) if exhaustive else aligner.anchored_window(a, b)
        )
        partial_ratios = _ratio_from_lcs(
            window_lcs, 2 * np.minimum(aligner.lengths[a], aligner.lengths[b])
        )
        scores = [
            _compute_lcs_ratios(aligner, a, b),
            partial_ratios,
            _compute_lcs_ratios(sorted_aligner, a, b),
            _compute_token_set_ratios(texts, a, b),
        ]
        return pa.StructArray.from_arrays(scores, FUZZY_SCORE_NAMES).take(row_to_pair)

    score_struct = score_pairs(or_empty(first), or_empty(second))
    return {name: score_struct[name] for name in FUZZY_SCORE_NAMES}
