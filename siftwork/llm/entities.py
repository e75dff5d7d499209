"""Finding personal data in text, as column expressions."""

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

NameLists = Mapping[tuple[str, str], Sequence[str]]

# Given names by Unicode script and gender. A name's surrogate is drawn from the same list.
GIVEN_NAMES = {
    ("latin", "female"): (
        "alice",
        "anna",
        "barbara",
        "camille",
        "carmen",
        "charlotte",
        "claire",
        "claudia",
        "elena",
        "elizabeth",
        "emily",
        "emma",
        "hannah",
        "isabel",
        "jane",
        "jennifer",
        "jessica",
        "julia",
        "laura",
        "linda",
        "lucía",
        "maria",
        "marie",
        "mary",
        "maría",
        "monika",
        "nathalie",
        "olivia",
        "patricia",
        "sabine",
        "sarah",
        "susan",
    ),
    ("latin", "male"): (
        "alejandro",
        "andreas",
        "antonio",
        "carlos",
        "charles",
        "daniel",
        "david",
        "françois",
        "george",
        "hans",
        "henry",
        "jacques",
        "james",
        "javier",
        "john",
        "joseph",
        "josé",
        "juan",
        "jürgen",
        "klaus",
        "louis",
        "manuel",
        "michael",
        "nicolas",
        "paul",
        "peter",
        "pierre",
        "richard",
        "robert",
        "stefan",
        "thomas",
        "william",
    ),
    ("cyrillic", "female"): (
        "анна",
        "екатерина",
        "елена",
        "ирина",
        "мария",
        "наталья",
        "ольга",
        "татьяна",
    ),
    ("cyrillic", "male"): (
        "александр",
        "алексей",
        "андрей",
        "владимир",
        "дмитрий",
        "иван",
        "михаил",
        "сергей",
    ),
    ("greek", "female"): (
        "αικατερίνη",
        "βασιλική",
        "δήμητρα",
        "ελένη",
        "μαρία",
        "σοφία",
    ),
    ("greek", "male"): (
        "γεώργιος",
        "δημήτριος",
        "ιωάννης",
        "κωνσταντίνος",
        "νικόλαος",
        "παναγιώτης",
    ),
}
# Honorifics that precede a name, by the gender they imply.
GENDERED_TITLES = {
    "female": (
        "Mrs",
        "Ms",
        "Miss",
        "Frau",
        "Madame",
        "Mme",
        "Mlle",
        "Sra",
        "Srta",
        "Señora",
        "Госпожа",
        "Κυρία",
    ),
    "male": ("Mr", "Herr", "Herrn", "Monsieur", "Sr", "Señor", "Господин", "Κύριος"),
}
TITLES = (*GENDERED_TITLES["female"], *GENDERED_TITLES["male"], "Dr", "Prof")
# Names that are also months, so capitalisation does not disambiguate them.
CALENDAR_NAMES = ("april", "august", "june", "march", "may")
# Self-introduction phrases that precede a name.
INTRODUCTION_PHRASES = (
    "my name is",
    "mein name ist",
    "ich heiße",
    "je m['’]appelle",
    "me llamo",
    "меня зовут",
)
# Lowercase particles that can appear within a name.
NAME_PARTICLES = (
    "da",
    "de",
    "del",
    "der",
    "des",
    "di",
    "du",
    "la",
    "le",
    "van",
    "von",
    "zu",
)
# Street types, grouped by their position in an address.
STREET_TYPES_AFTER_NAME = (
    "Street",
    "St",
    "Avenue",
    "Ave",
    "Road",
    "Rd",
    "Lane",
    "Boulevard",
    "Blvd",
)
STREET_TYPES_AFTER_NUMBER = (
    "rue",
    "avenue",
    "boulevard",
    "allée",
    "chemin",
    "impasse",
    "quai",
)
STREET_TYPES_BEFORE_NAME = (
    "calle",
    "avenida",
    "plaza",
    "paseo",
    "улица",
    r"ул\.",
    "проспект",
)
STREET_SUFFIXES = ("straße", "strasse", r"str\.", "gasse", "allee")
# Stopwords that are capitalised in headings but are not part of a name.
NAME_STOPWORDS = (
    "And",
    "At",
    "By",
    "For",
    "From",
    "Has",
    "In",
    "Is",
    "Of",
    "On",
    "Or",
    "The",
    "To",
    "Was",
    "With",
)

# Scripts that put no space around a number or a foreign word: Thai and Lao, Kana and Han, and Hangul.
UNSPACED_SCRIPT_PATTERN = r"[\u0E00-\u0EFF\u3040-\u9FFF\uAC00-\uD7AF]"
WORD_CHARACTER_PATTERN = rf"[\p{{L}}\p{{N}}_&&[^{UNSPACED_SCRIPT_PATTERN}]]"
START = f"(?<![a-z])(?<!{WORD_CHARACTER_PATTERN})"
END = f"(?!{WORD_CHARACTER_PATTERN})"
NAME_WORD_PATTERN = f"(?!(?:{'|'.join(NAME_STOPWORDS)}){END})" + r"\p{Lu}\p{Ll}\p{L}*+"
# Initials, particles and prefixes such as O' or d' that can precede a name word.
NAME_INFIX_PATTERN = (
    rf"(?:\p{{Lu}}\. ?|(?:{'|'.join(NAME_PARTICLES)}) |[ODdl]['’]){{0,3}}+"
)
TITLE = rf"(?:{'|'.join(TITLES)})\.? "
INTRODUCTION = f"(?iu:{'|'.join(INTRODUCTION_PHRASES)}) "
CAPITALISED_WORD_PATTERN = rf"\p{{Lu}}[\p{{L}}&&[^{UNSPACED_SCRIPT_PATTERN}]]++"
HOUSE_NUMBER_PATTERN = "[1-9][0-9]{0,4}+[A-Za-z]?"
STREET_NAME_PATTERN = f"{NAME_INFIX_PATTERN}{NAME_WORD_PATTERN}(?:[ -]{NAME_INFIX_PATTERN}{NAME_WORD_PATTERN}){{0,2}}"
OCTET = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
HEX_GROUP = "[0-9A-Fa-f]{1,4}"
# Provider-specific API key prefixes, and labels that precede a secret value.
API_KEY_PREFIX_PATTERN = "AKIA|ASIA|AIza|gh[pousr]_|sk-|[ps]k_(?:live|test)_|xox[abps]-"
SECRET_LABEL_PATTERN = (
    r"(?i:token|secret|password|passwd|key)[\"']?[ ]{0,3}[=:][ ]{0,3}[\"']?"
)
SECRET_CHARACTER_PATTERN = "[A-Za-z0-9_/+-]"

# The local part and domain of an email address are matched as separate entities.
EMAIL_LOCAL_PART_PATTERN = rf"(?:{WORD_CHARACTER_PATTERN}[{WORD_CHARACTER_PATTERN}.%+-]{{0,255}}+|{UNSPACED_SCRIPT_PATTERN}{{1,8}}+)@"
DOMAIN_PATTERN = rf"(?:[\p{{L}}\p{{N}}-]{{1,63}}+\.){{1,8}}(?:[\p{{L}}&&[^{UNSPACED_SCRIPT_PATTERN}]]{{2,24}}|{UNSPACED_SCRIPT_PATTERN}{{2}})"

# Entities that can be detected by format alone, in order of precedence.
ENTITY_PATTERNS = {
    "ipv4": rf"(?<![0-9]\.)(?:{OCTET}\.){{3}}{OCTET}(?!\.[0-9])",
    "ipv6": (
        rf"{HEX_GROUP}(?:(?::{HEX_GROUP}){{7}}|(?::{HEX_GROUP}){{1,5}}:(?::{HEX_GROUP}){{1,5}}"
        rf"|(?<=[0-9]):(?::{HEX_GROUP}){{1,6}})"
    ),
    "mac": "[0-9A-Fa-f]{2}(?::[0-9A-Fa-f]{2}){5}",
    "iban": "[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}(?: ?(?![A-Z]{4})[A-Z0-9]{4}){1,6}(?: ?(?=[A-Z]{0,2}[0-9])[A-Z0-9]{1,3})?",
    "card": "[0-9]{16}|[3-6][0-9]{12,18}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}",
    "ssn": "[0-9]{3}-[0-9]{2}-[0-9]{4}",
    "phone": (
        r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
        r"|\+[0-9](?:[ -]?[0-9]){7,14}|0[1-9][0-9]{1,2} [0-9]{3,4} [0-9]{4}|0[1-9](?: [0-9]{2}){4}"
    ),
    "secret": f"(?:{API_KEY_PREFIX_PATTERN}){SECRET_CHARACTER_PATTERN}{{16,}}+",
    "street": (
        f"{HOUSE_NUMBER_PATTERN} {STREET_NAME_PATTERN} (?:{'|'.join(STREET_TYPES_AFTER_NAME)})"
        f"|{HOUSE_NUMBER_PATTERN},? (?iu:{'|'.join(STREET_TYPES_AFTER_NUMBER)}) {STREET_NAME_PATTERN}"
        f"|(?iu:{'|'.join(STREET_TYPES_BEFORE_NAME)}) {STREET_NAME_PATTERN},? {HOUSE_NUMBER_PATTERN}"
        rf"|\p{{Lu}}[\p{{L}}-]{{1,40}}?(?:(?<=..er) )?(?iu:{'|'.join(STREET_SUFFIXES)}) {HOUSE_NUMBER_PATTERN}"
    ),
}
LABELLED_SECRET_PATTERN = rf"(?<=[=:\"'][ ]{{0,3}})(?<={SECRET_LABEL_PATTERN}){SECRET_CHARACTER_PATTERN}{{16,}}+"
# Entity kinds whose spaces, dashes and brackets are formatting rather than part of the value.
GROUPED_NUMBER_KINDS = ("iban", "card", "ssn", "phone")
PHONE_DIGITS = 10
NAME_WORDS_SCHEMA = "array<struct<word: string, role: string>>"


def build_mention_pattern(with_names: bool) -> str:
    """Build a regex matching all pattern-based entities and, if `with_names` is set, any other capitalised word."""
    alternatives = "|".join(
        [
            *ENTITY_PATTERNS.values(),
            LABELLED_SECRET_PATTERN,
            *[CAPITALISED_WORD_PATTERN] * with_names,
        ]
    )
    return rf"{START}(?:{EMAIL_LOCAL_PART_PATTERN}(?={DOMAIN_PATTERN}{END})|(?:(?<=[\p{{L}}\p{{N}}_.%+-]@){DOMAIN_PATTERN}|{alternatives}){END})"


def extract_person_names(text: Column, given_names: Iterable[str]) -> Column:
    """Extract the person names in `text` as an array of (`word`, `role`) structs.

    A name is detected when a title, an introduction or a known given name is followed by capitalised words, unless it
    is part of an address. Words before the last take the title's gender, if any, as their role; all others get `family`.
    """
    given_name_pattern = (
        "|".join(re.escape(name.capitalize()) for name in given_names) or "(?!)"
    )
    next_word_pattern = f"(?:[ -](?!{TITLE}){NAME_INFIX_PATTERN}{NAME_WORD_PATTERN})"
    trigger_pattern = rf"(?=\p{{Lu}})(?:(?:{TITLE})++|(?=(?:{given_name_pattern}){next_word_pattern}))|{INTRODUCTION}"
    person_pattern = f"{START}(?:(?:{ENTITY_PATTERNS['street']}){END}|((?:{trigger_pattern}){NAME_INFIX_PATTERN}{NAME_WORD_PATTERN}{next_word_pattern}*+))"

    def parse_name(mention: Column) -> Column:
        name = F.regexp_replace(mention, f"^(?:(?:{TITLE})++|{INTRODUCTION})", "")
        title_matches = {
            gender: mention.rlike(rf"{START}(?:{'|'.join(titles)})\.? ")
            for gender, titles in GENDERED_TITLES.items()
        }
        implied_genders = [
            F.when(has_title, gender) for gender, has_title in title_matches.items()
        ]

        def tag_words(name_part: Column, role: Column) -> Column:
            words = F.regexp_extract_all(name_part, F.lit(NAME_WORD_PATTERN), 0)
            return F.arrays_zip(words, F.array_repeat(role, F.size(words))).cast(
                NAME_WORDS_SCHEMA
            )

        leading_words = tag_words(
            F.regexp_extract(name, "^.* ", 0),
            F.coalesce(*implied_genders, F.lit("family")),
        )
        return F.concat(
            leading_words, tag_words(F.substring_index(name, " ", -1), F.lit("family"))
        )

    return F.flatten(
        F.transform(
            F.array_distinct(F.regexp_extract_all(text, F.lit(person_pattern), 1)),
            parse_name,
        )
    )


def is_name_continuation(preceding_text: Column) -> Column:
    """Check whether a capitalised word is part of a name, based on the text immediately before it."""
    return preceding_text.rlike(
        rf"{START}(?:{TITLE}|{INTRODUCTION}|{NAME_WORD_PATTERN}[ -]){NAME_INFIX_PATTERN}\z"
    )


def classify_mention(mention: Column) -> Column:
    """Classify a mention that is not a plain word as `mailbox`, `domain` or a key of `ENTITY_PATTERNS`."""
    kind = F.when(mention.endswith("@"), "mailbox")
    for name, pattern in {**ENTITY_PATTERNS, "domain": DOMAIN_PATTERN}.items():
        kind = kind.when(mention.rlike(f"^(?:{pattern})$"), name)
    return kind.otherwise("secret")


def is_plain_word(mention: Column, preceding_text: Column) -> Column:
    """Check whether a mention is an ordinary capitalised word rather than a secret made up only of letters."""
    is_labelled_secret = mention.rlike(
        f"^{SECRET_CHARACTER_PATTERN}{{16}}"
    ) & preceding_text.rlike(rf"{SECRET_LABEL_PATTERN}\z")
    return (
        mention.rlike(rf"^(?!{ENTITY_PATTERNS['secret']})\p{{L}}+$")
        & ~is_labelled_secret
    )


def strip_separators(mention: Column) -> Column:
    return F.regexp_replace(mention, "[^0-9A-Za-z]", "")


def canonicalize_mention(mention: Column, kind: Column) -> Column:
    """Return a mention's canonical form: lowercased, without number separators or a phone country code."""
    national_number = strip_separators(
        F.regexp_replace(mention, r"^\+[0-9]{1,3}(?![0-9])", "")
    )
    value = F.when(kind == "phone", F.right(national_number, F.lit(PHONE_DIGITS)))
    return F.lower(
        value.when(
            kind.isin(*GROUPED_NUMBER_KINDS), strip_separators(mention)
        ).otherwise(mention)
    )
