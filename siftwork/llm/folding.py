"""Text normalization that maps common obfuscations of a word, such as homoglyphs and leetspeak, to one spelling."""

import re
import unicodedata

from siftwork.llm.words import UNSPACED_SCRIPTS

# Lowercase Cyrillic, Greek and Latin homoglyphs of Latin letters. `l` maps to `i` because `1` can stand for either.
HOMOGLYPHS = {
    "a": "аαɑ",
    "b": "вβ",
    "c": "с",
    "d": "ԁ",
    "e": "еε",
    "g": "ɡ",
    "h": "нһ",
    "i": "іӏιıl",
    "j": "ј",
    "k": "кκ",
    "m": "м",
    "n": "η",
    "o": "оο",
    "p": "рρ",
    "q": "ԛ",
    "s": "ѕ",
    "t": "тτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝ",
    "x": "хχ",
    "y": "уγ",
}
# Digits and symbols used in place of letters.
LEETSPEAK_SUBSTITUTIONS = str.maketrans(
    {
        "0": "o",
        "1": "i",
        "3": "e",
        "4": "a",
        "5": "s",
        "7": "t",
        "8": "b",
        "9": "g",
        "@": "a",
        "$": "s",
        "!": "i",
    }
)
HOMOGLYPH_TO_LATIN = {
    homoglyph: letter
    for letter, homoglyphs in HOMOGLYPHS.items()
    for homoglyph in homoglyphs
}
DIGITS = re.compile("[0-9]+")
SIGNS = re.compile(r"\$+|[@!]")
UNSPACED_SCRIPT_PATTERN = re.compile(f"[{UNSPACED_SCRIPTS}]")
COMBINING_DIACRITICS = range(0x0300, 0x0370)


class _CharacterFoldCache(dict):
    """Lazily populated translation table from code point to folded form."""

    def __missing__(self, code_point: int) -> str:
        character = chr(code_point)
        category = unicodedata.category(character)
        if category == "Cf" or code_point in COMBINING_DIACRITICS:
            folded = ""
        elif category[0] not in "LMN":
            folded = " "
        else:
            folded = (
                f" {character} "
                if UNSPACED_SCRIPT_PATTERN.match(character)
                else HOMOGLYPH_TO_LATIN.get(character, character)
            )
        return self.setdefault(code_point, folded)


_FOLD_CACHE = _CharacterFoldCache()


def _get_adjacent_chars(found: re.Match) -> tuple[str, str]:
    start, end = found.span()
    return found.string[max(start - 1, 0) : start], found.string[end : end + 1]


def _decode_leet_symbols(found: re.Match) -> str:
    before, after = _get_adjacent_chars(found)
    in_word = (
        before.isalpha() or after.isalpha()
        if "$" in found[0]
        else before.isalnum() and after.islower()
    )
    return found[0].translate(LEETSPEAK_SUBSTITUTIONS) if in_word else found[0]


def _decode_leet_digits(found: re.Match) -> str:
    return (
        found[0].translate(LEETSPEAK_SUBSTITUTIONS)
        if any(map(str.isalpha, _get_adjacent_chars(found)))
        else found[0]
    )


def folded_words(text: str) -> list[str]:
    """Tokenize `text` into case-folded words, mapping homoglyphs and in-word leetspeak to Latin letters.

    Styled and full-width letters are normalized with NFKC. Invisible characters and uncomposed diacritics are
    removed; composed accents are preserved because they distinguish words. Standalone numbers are not decoded.
    In scripts written without spaces, each character is a separate token.
    """
    normalized = SIGNS.sub(
        _decode_leet_symbols, unicodedata.normalize("NFKC", text)
    ).casefold()
    return DIGITS.sub(_decode_leet_digits, normalized.translate(_FOLD_CACHE)).split()
