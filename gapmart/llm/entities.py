"""Regex-based detection of personally identifiable information (PII), evaluated in the JVM."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_except,
    array_join,
    concat,
    lit,
    lower,
    regexp_replace,
    size,
    when,
)

from gapmart.llm.expressions import bind_once, find_all_matches

# Common given names, by script and gender.
GIVEN_NAMES = {
    ("latin", "female"): (
        "alice anna barbara camille carmen charlotte chiara claire elena elizabeth emily emma "
        "fatima francesca giulia hannah isabel jane jennifer jessica julia karen laura linda lisa "
        "lucia margaret maria marie mary monika olivia patricia priya sabine sarah sofia sophie "
        "susan"
    ).split(),
    ("latin", "male"): (
        "ahmed alessandro andrew antonio bob carlos charles daniel david francesco george giovanni "
        "giuseppe jacques james javier john joseph josé juan jürgen klaus luca luis marco matthew "
        "michael miguel mohammed pablo paul peter pierre richard robert stefan steven thomas "
        "william wolfgang"
    ).split(),
    (
        "cyrillic",
        "female",
    ): "анна екатерина елена ирина мария наталья ольга светлана".split(),
    (
        "cyrillic",
        "male",
    ): "александр алексей андрей владимир дмитрий иван михаил сергей".split(),
    ("greek", "female"): "αγγελική βασιλική γεωργία ελένη κατερίνα μαρία σοφία".split(),
    (
        "greek",
        "male",
    ): "βασίλης γιάννης γιώργος δημήτρης κώστας νίκος παναγιώτης".split(),
}

# Honorifics in English, German, French, Spanish and Italian.
_TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Señor Señora Signor Signora".split()

_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_EMAIL_LOCAL_CHAR_PATTERN = r"[\p{L}\p{M}\p{N}._%+-]"
_HOST_LABEL_PATTERN = r"[\p{L}\p{N}][\p{L}\p{M}\p{N}-]*+"
_EMAIL_PATTERN = rf"(?<!{_EMAIL_LOCAL_CHAR_PATTERN}){_EMAIL_LOCAL_CHAR_PATTERN}++@{_HOST_LABEL_PATTERN}(?:\.{_HOST_LABEL_PATTERN}){{1,9}}"

# Numeric identifier patterns, in order of precedence.
_NUMBER_PATTERNS = {
    "account": r"[A-Z]{2}\d\d(?:[A-Z]{0,4}\d{10,26}|(?: [A-Z]{4})?(?: \d{4}){3,7}(?: \d{1,3})?)",
    "card": r"\d{15,16}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "national_id": r"\d{3}-\d\d-\d{4}",
    "ip_address": rf"(?<!\d\.){_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}(?!\.\d)",
    "phone": (
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+\d{1,3}(?:[ .-]?\d){8,12}"
    ),
}
ENTITY_TYPES = ("email", *_NUMBER_PATTERNS, "name")
NUMERIC_ENTITY_TYPES = ("account", "card", "national_id", "phone")

_ANY_NUMBER_PATTERN = "|".join(_NUMBER_PATTERNS.values())
_IDENTIFIER_PATTERN = rf"{_EMAIL_PATTERN}|(?=[\d+(A-Z])(?<![\dA-Za-z])(?:{_ANY_NUMBER_PATTERN})(?![\dA-Za-z])"

_NAME_WORD_PATTERN = r"(?:\p{Lu}['’]|Ma?c)?\p{Lu}\p{Ll}++(?!\p{L})"
_GIVEN_NAME_PATTERN = "|".join(
    name.title() for names in GIVEN_NAMES.values() for name in names
)
_PERSON_PATTERN = (
    r"(?=\p{Lu}\p{Ll}++\.? \p{Lu})(?<!\p{L})"
    rf"(?:(?:{'|'.join(_TITLES)})\.? |(?:{_GIVEN_NAME_PATTERN}) ){{1,4}}"
    rf"{_NAME_WORD_PATTERN}(?:[ -]{_NAME_WORD_PATTERN})?"
)

# A phone number's country code, which is preserved in the text but excluded from the canonical form.
COUNTRY_CODE_PATTERN = r"^\+(?:\d{1,3}(?=\D)|\d*(?=\d{10}$))"


def build_mention_pattern(text: Column) -> Column:
    """Build a per-row regex that matches every PII mention in `text`.

    A person's name is detected as a title or known given name followed by capitalised words. Each
    word of the name is then matched anywhere in the text, so standalone surnames are also found.
    """
    person_names = array_join(find_all_matches(text, _PERSON_PATTERN), " ")
    name_words = array_except(
        find_all_matches(person_names, _NAME_WORD_PATTERN), lit(_TITLES)
    )

    def build_pattern(words: Column) -> Column:
        prefix = rf"{_IDENTIFIER_PATTERN}|(?=\p{{Lu}})(?<!\p{{L}})(?:"
        suffix = r")(?!\p{L})"
        pattern_with_names = concat(lit(prefix), array_join(words, "|"), lit(suffix))
        return when(size(words) > 0, pattern_with_names).otherwise(_IDENTIFIER_PATTERN)

    return bind_once(name_words, build_pattern)


def classify_mention(mention: Column) -> Column:
    """Classify a mention as one of `ENTITY_TYPES`."""
    entity_type = when(mention.contains("@"), "email")
    for type_name, pattern in _NUMBER_PATTERNS.items():
        entity_type = entity_type.when(mention.rlike(f"^(?:{pattern})$"), type_name)
    return entity_type.otherwise("name")


def canonicalize_mention(mention: Column, entity_type: Column) -> Column:
    """Return a mention's canonical form: its digits for numeric types, otherwise lowercase text."""
    digits = regexp_replace(mention, rf"{COUNTRY_CODE_PATTERN}|\D", "")
    return when(entity_type.isin(*NUMERIC_ENTITY_TYPES), digits).otherwise(
        lower(mention)
    )
