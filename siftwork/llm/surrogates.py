"""Column expressions that generate keyed surrogates, preserving an entity's kind, script, gender and format."""

import hashlib
import hmac
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from siftwork.functions.columns import evaluate_once
from siftwork.llm.entities import (
    GROUPED_NUMBER_KINDS,
    API_KEY_PREFIX_PATTERN,
    NAME_PARTICLES,
    START,
    STREET_TYPES_AFTER_NAME,
    STREET_TYPES_AFTER_NUMBER,
    STREET_TYPES_BEFORE_NAME,
    STREET_SUFFIXES,
    NameLists,
    strip_separators,
)

# Each character is replaced from the pool of the first class it matches. Vowels map to vowels to keep words pronounceable.
CHARACTER_POOLS = {
    "[0-9]": "0123456789",
    "[aeiouà-åè-ïò-öù-ü]": "aeiou",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрст",
    "[αάεέηήιίοόυύωώ]": "αεηιο",
    r"\p{IsGreek}": "βγδζκλμνπρτφχ",
    r"\p{IsHan}": "王李张刘陈杨黄赵吴周明华伟芳",
    r"\p{IsHiragana}": "あかさたなはまやらわ",
    r"\p{IsKatakana}": "アカサタナハマヤラワ",
    r"\p{IsHangul}": "김이박최정민서준지현",
    r"\p{IsArabic}": "ابتجحدرسعفكلمن",
    r"\p{IsHebrew}": "אבגדהוזחטילמנ",
    r"\p{L}": "bcdfghklmnprstvw",
}
HEX_CHARACTER_POOLS = {"[0-9]": "0123456789", "[a-f]": "abcdef"}
# Family name suffixes that indicate gender.
GENDERED_SUFFIX_PATTERN = (
    "(?<=..)(?:[оеё]ва?|ина?|ский|ская|[oe]va?|ová|ski|ska|ος|ου|ης|ας|η)$"
)
STREET_WORDS_PATTERN = "|".join(
    [
        *STREET_TYPES_AFTER_NAME,
        *STREET_TYPES_AFTER_NUMBER,
        *STREET_TYPES_BEFORE_NAME,
        *NAME_PARTICLES,
    ]
).lower()
HMAC_BLOCK_BYTES = 64
HMAC_INNER = 0x36
HMAC_OUTER = 0x5C
SAME_WIDTH_ATTEMPTS, SAME_LENGTH_ATTEMPTS = 4, 8
STANDARD_CARD_DIGITS = 16


def hmac_sha256(key: str, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA256 of `message`."""
    key_bytes = key.encode()
    shortened_key = (
        hashlib.sha256(key_bytes).digest()
        if len(key_bytes) > HMAC_BLOCK_BYTES
        else key_bytes
    )
    padded_key = shortened_key.ljust(HMAC_BLOCK_BYTES, b"\0")
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in padded_key))
        for pad in (HMAC_INNER, HMAC_OUTER)
    )
    return F.sha2(
        F.concat(
            outer_key, F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
        ),
        256,
    )


def permute_given_name(
    name: Column, key: str, name_lists: Iterable[Sequence[str]]
) -> Column:
    """Map a name to the next one in a keyed ordering of its list. The mapping is one-to-one and no name maps to itself."""
    mapping = {}
    for names in name_lists:
        ordered_names = sorted(
            {given_name.lower() for given_name in names} - set(mapping),
            key=lambda given_name: _rank(key, given_name),
        )
        if len(ordered_names) < 2:
            raise ValueError("each list needs at least two given names of its own")
        mapping.update(zip(ordered_names, ordered_names[1:] + ordered_names[:1]))
    originals, surrogates = (
        F.lit(list(names)).cast("array<string>")
        for names in (mapping, mapping.values())
    )
    return F.try_element_at(F.map_from_arrays(originals, surrogates), name)


def _rank(key: str, name: str) -> bytes:
    return hmac.digest(key.encode(), name.encode(), "sha256")


def _split_characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def _seeded_randint(upper_bound: Column, seed: Column, index: Column) -> Column:
    return F.pmod(F.xxhash64(seed, index), upper_bound).cast("int")


def _scramble(
    text: Column, seed: Column, pools: dict[str, str] = CHARACTER_POOLS
) -> Column:
    def replace_character(character: Column, index: Column) -> Column:
        pool = F.coalesce(
            *[
                F.when(character.rlike(pattern), pool)
                for pattern, pool in pools.items()
            ],
            character,
        )
        return evaluate_once(
            pool,
            lambda pool: F.substring(
                pool, 1 + _seeded_randint(F.length(pool), seed, index), 1
            ),
        )

    return F.array_join(F.transform(_split_characters(text), replace_character), "")


def _luhn_sum(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    return F.aggregate(
        F.transform(_split_characters(F.reverse(digits)), weight_digit),
        F.lit(0),
        lambda acc, x: acc + x,
    )


def is_non_card_number(digits: Column) -> Column:
    """Check whether a card-like number is probably a barcode or serial number: unusually short and failing the Luhn check.

    Longer numbers are always replaced, since they may be a mistyped card, an account or a labelled secret.
    """
    return (F.length(digits) < STANDARD_CARD_DIGITS) & (_luhn_sum(digits) % 10 != 0)


def _generate_card_number(number: Column, seed: Column) -> Column:
    """Generate a card number with the same first digit (the network) and Luhn remainder, so a valid number stays valid."""
    body = F.concat(
        number.substr(1, 1),
        _scramble(F.substring(number, 2, F.length(number) - 2), seed),
    )
    return F.concat(
        body,
        F.pmod(
            _luhn_sum(number) - _luhn_sum(F.concat(body, F.lit("0"))), F.lit(10)
        ).cast("string"),
    )


def _generate_iban(number: Column, seed: Column) -> Column:
    """Generate an IBAN with the same country code and valid check digits."""

    def update_mod97(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    country = number.substr(1, 2)
    account = _scramble(F.substr(number, F.lit(5)), seed)
    remainder = F.aggregate(
        _split_characters(F.concat(account, country, F.lit("00"))),
        F.lit(0),
        update_mod97,
    )
    return F.concat(country, F.lpad((98 - remainder).cast("string"), 2, "0"), account)


def _generate_ipv4(address: Column, seed: Column, preserve_widths: bool) -> Column:
    def replace_octet(octet: Column, index: Column) -> Column:
        low, high = (
            F.lit(bounds)[F.length(octet) - 1]
            for bounds in ([0, 10, 100], [10, 100, 256])
        )
        new_octet = (
            low + _seeded_randint(high - low, seed, index)
            if preserve_widths
            else _seeded_randint(F.lit(256), seed, index)
        )
        return new_octet.cast("string")

    return F.array_join(F.transform(F.split(address, r"\."), replace_octet), ".")


def _generate_domain(name: Column, seed: Column) -> Column:
    """Scramble a domain name, preserving its top-level domain."""
    return F.concat(
        _scramble(F.regexp_extract(name, r"^.*\.", 0), seed),
        F.substring_index(name, ".", -1),
    )


def _generate_compound_name(
    name: Column, gender: Column, seed: Column, given_names: NameLists, num_parts: int
) -> Column:
    """Concatenate given names from the list with the same script and gender, or return null if no list matches."""
    pools = [
        F.when(
            (gender == list_gender) & name.rlike(rf"^\p{{Is{script}}}"),
            F.lit([given_name.lower() for given_name in names]),
        )
        for (script, list_gender), names in given_names.items()
    ]
    pool = F.coalesce(*pools, F.lit(None).cast("array<string>"))
    return evaluate_once(
        pool,
        lambda names: F.concat(
            *[
                names[_seeded_randint(F.size(names), seed, F.lit(i))]
                for i in range(num_parts)
            ]
        ),
    )


def _generate_secret(secret: Column, seed: Column) -> Column:
    prefix = F.regexp_extract(secret, f"^(?i:{API_KEY_PREFIX_PATTERN})", 0)
    body = F.substr(secret, F.length(prefix) + 1)
    scrambled = F.when(
        body.rlike("^[0-9a-f]+$"), _scramble(body, seed, HEX_CHARACTER_POOLS)
    ).otherwise(_scramble(body, seed))
    return F.concat(prefix, scrambled)


def _generate_family_name(name: Column, seed: Column) -> Column:
    stem = F.regexp_replace(name, GENDERED_SUFFIX_PATTERN, "")
    return F.concat(
        _scramble(stem, seed), F.regexp_extract(name, GENDERED_SUFFIX_PATTERN, 0)
    )


def _generate_street_address(address: Column, seed: Column) -> Column:
    """Scramble an address, preserving the street type and name particles. House numbers never start with zero."""
    preserved_pattern = (
        rf"(?:{START}(?:{STREET_WORDS_PATTERN})|{'|'.join(STREET_SUFFIXES)})(?!\p{{L}})"
    )
    scrambled_segments = F.transform(
        F.split(address, preserved_pattern),
        lambda segment, index: _scramble(segment, F.concat(seed, index.cast("string"))),
    )
    parts = F.zip_with(
        scrambled_segments,
        F.regexp_extract_all(address, F.lit(preserved_pattern), 0),
        lambda scrambled, preserved: F.concat_ws("", scrambled, preserved),
    )
    return F.regexp_replace(F.array_join(parts, ""), f"{START}0", "1")


def generate_surrogate(
    kind: Column, value: Column, key: str, given_names: NameLists, attempt: int
) -> Column:
    """Generate the `attempt`-th candidate surrogate for any entity other than a listed given name.

    A format can run out of unused values, so later attempts relax it: first IPv4 octets may change width,
    then each attempt adds a character. Every entity therefore gets an unused value eventually.
    """
    extra_length = max(0, attempt + 1 - SAME_LENGTH_ATTEMPTS)
    zeros = F.lit("0" * extra_length)
    padded_number = F.concat(value, zeros)
    padded_word = F.concat(F.repeat(value.substr(1, 1), extra_length), value)

    def generate_for_kind(seed: Column) -> Column:
        compound_name = _generate_compound_name(
            value, F.substring_index(kind, "_", 1), seed, given_names, 2 + extra_length
        )
        return (
            F.when(kind == "mailbox", _scramble(padded_word, seed))
            .when(kind == "domain", _generate_domain(padded_word, seed))
            .when(
                kind.isin("female_name", "male_name"),
                F.coalesce(compound_name, _scramble(padded_word, seed)),
            )
            .when(kind == "family_name", _generate_family_name(padded_word, seed))
            .when(
                kind == "ipv4",
                F.concat(
                    _generate_ipv4(value, seed, attempt < SAME_WIDTH_ATTEMPTS),
                    _scramble(zeros, seed),
                ),
            )
            .when(
                kind.isin("ipv6", "mac"),
                _scramble(padded_number, seed, HEX_CHARACTER_POOLS),
            )
            .when(kind == "card", _generate_card_number(padded_number, seed))
            .when(kind == "iban", _generate_iban(padded_number, seed))
            .when(kind == "secret", _generate_secret(padded_number, seed))
            .when(kind == "street", _generate_street_address(padded_number, seed))
            .otherwise(_scramble(padded_number, seed))
        )

    return evaluate_once(
        hmac_sha256(key, F.concat_ws(" ", F.lit(str(attempt)), kind, value)),
        generate_for_kind,
    )


def apply_mention_format(
    mention: Column, kind: Column, value: Column, surrogate: Column
) -> Column:
    """Format the surrogate to match the case, grouping and country code of this mention of `value`."""
    compact_mention = strip_separators(mention)
    replacement_characters = _split_characters(
        F.concat(
            F.left(compact_mention, F.length(compact_mention) - F.length(value)),
            F.upper(surrogate),
        )
    )
    grouped = F.zip_with(
        F.split(mention, "[0-9A-Za-z]"),
        replacement_characters,
        lambda separator, character: F.concat_ws("", separator, character),
    )

    def match_case(character: Column, index: Column) -> Column:
        is_upper = F.substring(mention, index + 1, 1).rlike(r"\p{Lu}") | ~mention.rlike(
            r"\p{Ll}"
        )
        return F.when(is_upper, F.upper(character)).otherwise(character)

    cased = F.transform(_split_characters(surrogate), match_case)
    return F.array_join(
        F.when(kind.isin(*GROUPED_NUMBER_KINDS), grouped).otherwise(cased), ""
    )
