"""Replace personal data with keyed surrogates of the same type, gender, script and format.

Every spelling of an entity maps to the same surrogate across the corpus, so references to one
person, address or number stay consistent. Distinct entities get distinct surrogates: each candidate
is checked against all real values and all other surrogates, and regenerated on a collision. Known
given names are instead permuted within their gender and script.

Candidates are derived from an HMAC of the entity, so they are deterministic for a given secret and
cannot be computed without it. The secret is part of the query plan: treat plans and event logs as
confidential, along with the shared folder, which holds the real values during a run. All row
processing runs in the JVM.
"""

import hashlib
import hmac
import string
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    left,
    length,
    lit,
    map_from_arrays,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract,
    repeat,
    reverse,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from gapmart.llm.entities import (
    COUNTRY_CODE_PATTERN,
    NUMERIC_ENTITY_TYPES,
    GIVEN_NAMES,
    canonicalize_mention,
    classify_mention,
    build_mention_pattern,
)
from gapmart.llm.expressions import bind_once, find_all_matches
from gapmart.llm.rows import join_lookup
from gapmart.operators.joins import balanced_lookup
from gapmart.operators.staging import observe, scratch_space

# After this many collisions the value space is nearly full, so each retry is one character longer.
_MAX_SAME_LENGTH_ATTEMPTS = 6


def _char_range(first: str, last: str, step: int = 1) -> str:
    return "".join(map(chr, range(ord(first), ord(last) + 1, step)))


# (character class, replacement alphabet) pairs. The first matching class takes precedence.
_ALPHABETS = (
    (r"\p{N}", string.digits),
    ("[aeiouà-æè-ïò-öø-ü]", "aeiou"),
    ("[аеёиоуыэюя]", "аеиоу"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрстфш"),
    ("[αεηιουωάέήίόύώ]", "αεηιο"),
    (r"\p{IsGreek}", "βγδζθκλμνπρτφχ"),
    (r"\p{IsArabic}", _char_range("ت", "غ")),
    (r"\p{IsHebrew}", _char_range("א", "ת")),
    (r"\p{IsDevanagari}", _char_range("क", "ह")),
    (r"\p{IsThai}", _char_range("ก", "ฮ")),
    (r"\p{IsHiragana}", _char_range("か", "も")),
    (r"\p{IsKatakana}", _char_range("カ", "モ")),
    (r"\p{IsHangul}", _char_range("가", "히", 84)),
    (r"\p{IsHan}", _char_range("一", "龥", 151)),
    (r"\p{L}", "bcdfghjklmnprstvz"),
)

# Slavic, Nordic, Romance and Greek name suffixes, preserved because they indicate gender.
_NAME_SUFFIX_PATTERN = "(?<=...)(?:[oe]va?|sk[ia]|son|dóttir|[ao]|[ое]ва?|ина?|ск(?:ий|ая)|[ая]|[οηα]ς|ου|[ηα])$"
_TLD_PATTERN = r"\.[^.]+$"


def replace_personal_data(
    docs: DataFrame, secret: str, kinds_column: str | None = None
) -> DataFrame:
    """Pseudonymize e-mail addresses, IP addresses, names and identifying numbers in documents.

    Only mentions within `text` are modified; a null text stays null. All rows, including
    duplicates, and all other columns are preserved. If `kinds_column` is set, that column is added
    or overwritten with the kind of each replaced mention. Surrogate assignment shuffles only the
    mentions.
    """
    join_keys = {"doc_id": col("doc_id"), "text_key": xxhash64("text")}
    with scratch_space(docs.sparkSession) as materialize:
        matches = posexplode(
            find_all_matches(col("text"), build_mention_pattern(col("text")))
        )
        mentions = materialize(
            docs.select(*join_keys.values(), matches).toDF(
                *join_keys, "place", "mention"
            )
        )
        mentions = mentions.withColumn("kind", classify_mention(col("mention")))
        mentions = mentions.withColumn(
            "entity", canonicalize_mention(col("mention"), col("kind"))
        )

        surrogates = assign_surrogates(mentions, secret, materialize)
        mapped_mentions = balanced_lookup(mentions, surrogates, ["kind", "entity"])
        change = struct(
            "place", "kind", _format_like_mention(col("mention")).alias("replacement")
        )
        changes = mapped_mentions.select(*join_keys, change.alias("change")).groupBy(
            *join_keys
        )
        sorted_changes = sort_array(collect_set("change")).alias("changes")
        joined = join_lookup(docs, join_keys, changes.agg(sorted_changes))

    text = col("row.text")
    changes = col("changes")
    segments = split(text, build_mention_pattern(text))
    spliced = zip_with(
        segments, changes.replacement, lambda segment, new: concat_ws("", segment, new)
    )
    row = col("row").withField(
        "text", when(changes.isNull(), text).otherwise(array_join(spliced, ""))
    )
    if kinds_column:
        row = row.withField(kinds_column, coalesce(changes.kind, array()))
    return joined.select(row.alias("row")).select("row.*")


def assign_surrogates(
    entities: DataFrame, secret: str, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Assign each distinct (`kind`, `entity`) a `surrogate` that is unique within its kind.

    If candidates collide, the entity that sorts first keeps the candidate and the others retry.
    `materialize` stores the intermediate DataFrames.
    """
    name_mapping = _build_given_name_mapping(secret)
    key_cols = ["kind", "entity"]
    entities = materialize(entities.select(*key_cols).distinct())
    is_given_name = col("entity").isin(*name_mapping)
    name_lookup = map_from_arrays(
        lit(list(name_mapping)), lit(list(name_mapping.values()))
    )
    assigned = [
        entities.filter(is_given_name).withColumn(
            "surrogate", name_lookup[col("entity")]
        )
    ]

    reserved = entities.toDF("kind", "surrogate")
    pending = entities.filter(~is_given_name)
    n_pending, attempt = pending.count(), 0
    while n_pending:
        candidates = materialize(
            pending.withColumn("surrogate", _generate_candidate(secret, attempt))
        )
        available = candidates.join(reserved, reserved.columns, "left_anti")
        available = available.filter(~col("surrogate").isin(*name_mapping))
        accepted = available.groupBy("kind", "surrogate").agg(
            F.min("entity").alias("entity")
        )
        accepted, observation = observe(accepted, rows=count("*"))
        assigned.append(materialize(accepted))
        reserved = reserved.union(assigned[-1].select("kind", "surrogate"))
        pending = candidates.select(*key_cols).join(assigned[-1], key_cols, "left_anti")
        n_pending = n_pending - observation.get["rows"]
        attempt = attempt + 1
    return reduce(DataFrame.unionByName, assigned)


def _build_given_name_mapping(secret: str) -> dict[str, str]:
    """Build a keyed cyclic permutation of the given names within each gender and script."""
    name_mapping = {}
    for names in GIVEN_NAMES.values():
        digests = {
            name: hmac.digest(secret.encode(), name.encode(), "sha256")
            for name in names
        }
        shuffled = sorted(names, key=digests.get)
        name_mapping.update(zip(shuffled, shuffled[1:] + shuffled[:1]))
    return name_mapping


def _generate_candidate(secret: str, attempt: int) -> Column:
    """Generate a candidate surrogate for the row's `kind` and `entity`."""
    kind, entity = col("kind"), col("entity")
    suffix = (
        when(kind == "name", regexp_extract(entity, _NAME_SUFFIX_PATTERN, 0))
        .when(kind == "email", regexp_extract(entity, _TLD_PATTERN, 0))
        .otherwise("")
    )
    stem = left(entity, length(entity) - length(suffix))
    extra_length = max(attempt + 1 - _MAX_SAME_LENGTH_ATTEMPTS, 0)
    template = concat(stem, repeat(left(stem, lit(1)), extra_length))

    def generate_from_seed(seed: Column) -> Column:
        octets = [
            _pick(seed, lit(0), 223) + 1,
            *[_pick(seed, lit(n), 256) for n in (1, 2, 3)],
        ]
        octets += [_pick(seed, lit(4 + n), 256) for n in range(extra_length)]
        substituted = _map_characters(
            template, lambda char, index: _substitute_character(char, seed, index)
        )
        return when(kind == "ip_address", concat_ws(".", *octets)).otherwise(
            bind_once(substituted, finalize)
        )

    def finalize(substituted: Column) -> Column:
        with_suffix = concat(substituted, suffix)
        return when(kind == "card", _with_luhn_check_digit(substituted)).otherwise(
            with_suffix
        )

    return bind_once(
        _hmac(secret, concat_ws(":", kind, lit(str(attempt)), stem)), generate_from_seed
    )


def _hmac(secret: str, message: Column) -> Column:
    """Compute HMAC-SHA-256, keyed with the SHA-256 of the secret."""
    key = hashlib.sha256(secret.encode()).digest().ljust(64, b"\0")
    digest = message.cast("binary")
    for pad in (0x36, 0x5C):
        digest = unhex(
            sha2(concat(lit(bytes(byte ^ pad for byte in key)), digest), 256)
        )
    return digest


def _pick(seed: Column, index: Column, n_choices: int) -> Column:
    return pmod(xxhash64(seed, index), lit(n_choices)).cast("int")


def _substitute_character(character: Column, seed: Column, index: Column) -> Column:
    """Pick a pseudorandom character of the same script and phonetic class; preserve punctuation."""
    branches = [
        when(
            character.rlike(pattern),
            substring(lit(alphabet), _pick(seed, index, len(alphabet)) + 1, 1),
        )
        for pattern, alphabet in _ALPHABETS
    ]
    return coalesce(*branches, character)


def _with_luhn_check_digit(digits: Column) -> Column:
    """Replace the last digit so that the number passes the Luhn check, like a real card number."""
    payload = left(digits, length(digits) - 1)

    def luhn_value(digit: Column, index: Column) -> Column:
        doubled = translate(digit, string.digits, "0246813579")
        return when(index % 2 == 0, doubled).otherwise(digit)

    luhn_values = transform(split(reverse(payload), ""), luhn_value)
    total = aggregate(luhn_values, lit(0), lambda acc, digit: acc + digit.cast("int"))
    return concat(payload, pmod(-total, lit(10)).cast("string"))


def _format_like_mention(mention: Column) -> Column:
    """Format the row's `surrogate` with the case, punctuation and country code of `mention`."""
    surrogate = col("surrogate")
    country_code = regexp_extract(mention, COUNTRY_CODE_PATTERN, 0)
    template = substr(mention, length(country_code) + 1)

    def replace_digit(char: Column, index: Column) -> Column:
        digit_position = regexp_count(left(template, index + 1), lit(r"\d"))
        return when(
            char.rlike(r"\d"), substring(surrogate, digit_position, 1)
        ).otherwise(char)

    def match_case(new: Column, old: Column) -> Column:
        return when(old.rlike(r"\p{Lu}"), upper(new)).otherwise(new)

    overflow = substr(surrogate, length("entity") + 1)
    number = concat(country_code, _map_characters(template, replace_digit), overflow)
    cased = array_join(
        zip_with(split(surrogate, ""), split(mention, ""), match_case), ""
    )
    return when(col("kind").isin(*NUMERIC_ENTITY_TYPES), number).otherwise(cased)


def _map_characters(text: Column, func: Callable[[Column, Column], Column]) -> Column:
    return array_join(transform(split(text, ""), func), "")
