"""Porter stemmer, based on M. F. Porter, "An algorithm for suffix stripping", Program 14(3), 1980."""

import re
from collections.abc import Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from siftwork.functions.columns import ColumnOrName, named

STEMMABLE_PATTERN = re.compile("[a-z]{3,}")

# Suffix-to-replacement mappings for steps 1a, 2, 3 and 4 of the paper.
PLURAL_SUFFIXES = {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}
DOUBLE_SUFFIXES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}
DERIVATIONAL_SUFFIXES = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
RESIDUAL_SUFFIXES = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split(),
    "",
)


def _consonant_vowel_pattern(word: str) -> str:
    """Map each consonant to `c` and each vowel to `v`. The letter y counts as a vowel after a consonant."""
    pattern = ""
    for letter in word:
        pattern += (
            "v"
            if letter in "aeiou" or (letter == "y" and pattern.endswith("c"))
            else "c"
        )
    return pattern


def _porter_measure(stem: str) -> int:
    return _consonant_vowel_pattern(stem).count("vc")


def _is_one_short_syllable(stem: str) -> bool:
    return (
        _porter_measure(stem) == 1
        and _consonant_vowel_pattern(stem).endswith("cvc")
        and stem[-1] not in "wxy"
    )


def _replace_longest_suffix(
    word: str, replacements: Mapping[str, str], min_measure: int
) -> str:
    suffix = max(filter(word.endswith, replacements), key=len, default="")
    stem = word.removesuffix(suffix)
    if (
        not suffix
        or _porter_measure(stem) < min_measure
        or (suffix == "ion" and stem[-1] not in "st")
    ):
        return word
    return stem + replacements[suffix]


def _strip_participle_suffix(word: str) -> str:
    if word.endswith("eed"):
        return word[:-1] if _porter_measure(word[:-3]) > 0 else word
    stem = re.sub("(ed|ing)$", "", word)
    if stem == word or "v" not in _consonant_vowel_pattern(stem):
        return word
    if (
        stem[-2:] == stem[-1] * 2
        and _consonant_vowel_pattern(stem).endswith("c")
        and stem[-1] not in "lsz"
    ):
        return stem[:-1]
    return (
        stem + "e"
        if stem.endswith(("at", "bl", "iz")) or _is_one_short_syllable(stem)
        else stem
    )


def porter_stem(word: str) -> str:
    """Stem a word of three or more lowercase ASCII letters. Any other word is returned unchanged."""
    if not STEMMABLE_PATTERN.fullmatch(word):
        return word
    word = _strip_participle_suffix(_replace_longest_suffix(word, PLURAL_SUFFIXES, 0))
    if word.endswith("y") and "v" in _consonant_vowel_pattern(word[:-1]):
        word = word[:-1] + "i"
    for replacements, min_measure in (
        (DOUBLE_SUFFIXES, 1),
        (DERIVATIONAL_SUFFIXES, 1),
        (RESIDUAL_SUFFIXES, 2),
    ):
        word = _replace_longest_suffix(word, replacements, min_measure)
    if (
        word.endswith("e")
        and _porter_measure(word[:-1]) > 0
        and not _is_one_short_syllable(word[:-1])
    ):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and _porter_measure(word) > 1 else word


def stemmed_text(word_array: ColumnOrName) -> Column:
    """Stem a non-null array of words and join the stems with spaces. Each distinct word is stemmed once per batch."""

    @F.arrow_udf("string")
    def join_stems(word_lists: pa.Array) -> pa.Array:
        encoded = word_lists.flatten().dictionary_encode()
        stems = pa.array(
            map(porter_stem, encoded.dictionary.to_pylist()), pa.string()
        ).take(encoded.indices)
        offsets = pc.subtract(word_lists.offsets, word_lists.offsets[0])
        return pc.binary_join(pa.ListArray.from_arrays(offsets, stems), " ")

    return join_stems(named(word_array))
