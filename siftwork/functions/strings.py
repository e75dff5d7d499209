"""Tokenising, normalising and classifying text with native expressions."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from siftwork.functions.columns import ColumnOrName, named

WORD_CHARACTERS = r"\p{L}\p{N}_"

# The ideographic space is the last white space character in Unicode.
WHITESPACE_CHARACTERS = "".join(
    filter(str.isspace, map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1)))
)


def or_empty(column: ColumnOrName) -> Column:
    return F.coalesce(named(column), F.lit(""))


def strip(column: ColumnOrName) -> Column:
    """Remove white space of any kind from both ends."""
    return F.btrim(named(column), F.lit(WHITESPACE_CHARACTERS))


def matches(column: ColumnOrName, pattern: str) -> Column:
    """All non-overlapping matches of a pattern; none for a null text."""
    return F.regexp_extract_all(or_empty(column), F.lit(pattern), 0)


def words(column: ColumnOrName, keep_case: bool = False, min_length: int = 1) -> Column:
    """The maximal runs of Unicode letters, digits and `_`, lower-cased unless `keep_case`."""
    text = named(column) if keep_case else F.lower(named(column))
    return matches(text, f"[{WORD_CHARACTERS}]{{{min_length},}}")


def tokens(column: ColumnOrName) -> Column:
    """The pieces between runs of white space."""
    return matches(column, r"(?U)\S+")


def normalize_text(column: ColumnOrName) -> Column:
    """The lower-cased words of a text, joined by single spaces."""
    return F.array_join(words(column), " ")


def remove_punctuation(column: ColumnOrName) -> Column:
    """The lower-cased text with nothing but letters, digits and white space left."""
    return F.regexp_replace(F.lower(named(column)), r"(?U)[^\p{L}\p{N}\s]+", "")


def concat_fields(columns: Sequence[ColumnOrName], sep: str = " ") -> Column:
    """Concatenate fields; an empty or null field keeps its separator."""
    return F.concat_ws(sep, *map(or_empty, columns))


def cross_features(first: ColumnOrName, second: ColumnOrName) -> Column:
    """The crossed category `<first>_<second>`; null if either is."""
    return F.concat(named(first), F.lit("_"), named(second))


def contains_any(column: ColumnOrName, keywords: Sequence[str]) -> Column:
    """Whether any keyword occurs anywhere in the text, inside words too."""
    return named(column).rlike("|".join(map(re.escape, keywords)))


@dataclass(frozen=True)
class KeywordRule:
    """Texts that contain a keyword, or equal one if `exact`, get `label`; without a label they stay."""

    keywords: Sequence[str]
    label: str | None = None
    exact: bool = False


def label_by_first_match(
    column: ColumnOrName, rules: Sequence[KeywordRule], default: str | None = None
) -> Column:
    """The label of the first rule that hits the lower-cased text, else `default`."""
    text = F.lower(named(column))
    outcomes = [
        F.when(
            (
                text.isin(*rule.keywords)
                if rule.exact
                else contains_any(text, rule.keywords)
            ),
            text if rule.label is None else rule.label,
        )
        for rule in rules
    ]
    return F.coalesce(*outcomes, F.lit(default).cast("string"))


def count_distinct_punctuation(column: ColumnOrName) -> Column:
    """How many of the 32 ASCII punctuation marks occur in the text."""
    return F.size(F.array_distinct(matches(column, r"\p{Punct}")))


def count_sentences(column: ColumnOrName) -> Column:
    """Pieces that hold a word, after cutting at each `.`, `!` or `?` followed by ASCII white space."""
    pieces = F.split(or_empty(column), r"[.!?]\s")
    return F.size(F.filter(pieces, lambda piece: piece.rlike(f"[{WORD_CHARACTERS}]")))
