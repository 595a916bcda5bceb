"""Tests for replacing PII with surrogates. All names, addresses and numbers are synthetic."""

import re
import unicodedata

import pytest

from gapmart.llm import queries
from gapmart.llm.entities import GIVEN_NAMES
from gapmart.llm.surrogates import replace_personal_data
from tests.helpers import LARGE_DATA_SETTINGS, collect_sorted_rows, settings
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, read_rows

TEXTS = {
    "email": "Write to Jo.Doe7@Example.org, or jo.doe7@example.org, or 山田@example.jp.",
    "long": "Long." * 40_000 + "x@example.org",
    "phone": "+1 (202) 555-0143, again 202.555.0143, and +44 20 7946 0958",
    "card": "4000 0000 0000 0002 or 4000000000000002",
    "numbers": "000-12-3456 from 192.0.2.1 pays DE00 1234 5678 9012 3456 78.",
    "latin": "Dr. Maria Farrow met John Farrow. Farrow thanked Maria.",
    "cyrillic": "Анна Петрова и Иван Петров",
    "elsewhere": "jo.doe7@example.org",
    "clean": "Maria may ship Version 2.0.1 under the Apache License on 2024-05-17, at 1.2.3.4.5.",
}


def shape(text: str) -> list[str]:
    """Map letters and digits to their script and Unicode category, keeping other characters."""
    return [
        (
            unicodedata.name(char).split()[0] + unicodedata.category(char)
            if char.isalnum()
            else char
        )
        for char in text
    ]


def replace(spark, texts: list, secret: str = "test") -> list:
    replaced_df = replace_personal_data(
        make_documents_df(spark, enumerate(texts)), secret
    )
    return [text for _, text in collect_sorted_rows(replaced_df, "doc_id", "text")]


@pytest.fixture(scope="module")
def replaced(spark) -> dict[str, str]:
    return dict(zip(TEXTS, replace(spark, list(TEXTS.values()))))


@pytest.mark.parametrize("kind", ["email", "long", "phone", "card"])
def test_surrogates_preserve_format_script_and_case(replaced, kind):
    assert shape(replaced[kind]) == shape(TEXTS[kind])
    assert not re.search("(?i)doe7|example|山田|555.0143|7946|0000", replaced[kind])


def test_surrogates_are_consistent_across_spellings_and_documents(replaced):
    first, second, other = re.findall(r"\S+@\S+\w", replaced["email"])
    assert first.lower() == second == replaced["elsewhere"] != other
    first, second, other = (
        re.sub(r"\D", "", part) for part in replaced["phone"].split(",")
    )
    assert first == "1" + second and other.startswith("44")


def test_surrogate_numbers_are_valid_for_their_type(replaced):
    card, repeated_card = replaced["card"].replace(" ", "").split("or")
    luhn_digits = [
        sum(divmod(int(digit) * (1 + n % 2), 10)) for n, digit in enumerate(card[::-1])
    ]
    assert card == repeated_card and sum(luhn_digits) % 10 == 0
    pattern = r"(\d{3}-\d\d-\d{4}) from ([\d.]+) pays (DE\d\d(?: \d{4}){4} \d\d)\."
    numbers = re.fullmatch(pattern, replaced["numbers"]).groups()
    assert not any(number in TEXTS["numbers"] for number in numbers)
    assert [int(octet) < 256 for octet in numbers[1].split(".")] == [True] * 4


def test_surrogate_names_preserve_gender_script_and_coreference(replaced):
    pattern = r"Dr\. (\w+) (\w+) met (\w+) \2\. \2 thanked \1\."
    female_name, surname, male_name = re.fullmatch(pattern, replaced["latin"]).groups()
    assert female_name.lower() in set(GIVEN_NAMES["latin", "female"]) - {"maria"}
    assert male_name.lower() in set(GIVEN_NAMES["latin", "male"]) - {"john"}
    assert surname != "Farrow" and shape(surname) == shape("Farrow")

    female_name, surname, male_name = re.fullmatch(
        r"(\w+) (\w+ов)а и (\w+) \2", replaced["cyrillic"]
    ).groups()
    assert female_name.lower() in GIVEN_NAMES["cyrillic", "female"]
    assert male_name.lower() in GIVEN_NAMES["cyrillic", "male"]
    assert surname != "Петров" and shape(surname) == shape("Петров")


def test_surrogates_depend_on_secret_but_not_query_plan(spark, replaced):
    with settings(spark, LARGE_DATA_SETTINGS):
        assert replace(spark, list(TEXTS.values())) == list(replaced.values())
    assert replace(spark, [TEXTS["elsewhere"]], "another") != [replaced["elsewhere"]]


def test_surrogates_avoid_collisions_when_value_space_is_nearly_exhausted(spark):
    # The inputs use 80 of the 85 possible consonant-vowel names.
    originals = [
        f"Ms {consonant}{vowel}"
        for consonant in "BCDFGHJKLMNPRSTV"
        for vowel in "aeiou"
    ]
    surrogates = replace(spark, originals)
    assert len(set(surrogates)) == len(originals) and not set(surrogates) & set(
        originals
    )


def test_edge_case_rows_and_other_columns_are_unchanged(spark):
    rows = [*enumerate([*EDGE_CASE_TEXTS, TEXTS["clean"]]), (None, "a@b"), (0, None)]
    docs_df = make_documents_df(spark, rows)
    result_rows = replace_personal_data(docs_df, "test").collect()
    assert sorted(result_rows, key=str) == sorted(docs_df.collect(), key=str)


def test_replaces_pii_with_duplicate_ids_and_at_end_of_long_text(spark):
    long_text = "😀 a@example.com " * 20_000 + "192.0.2.1"
    rows = [(1, "192.0.2.1"), (1, "192.0.2.1"), (1, "at 192.0.2.1"), (None, long_text)]
    result_df = replace_personal_data(make_documents_df(spark, rows), "test")
    texts = [text for _, text in collect_sorted_rows(result_df, "doc_id", "text")]
    address = texts[0]
    assert address != "192.0.2.1" and texts[1:3] == [address, f"at {address}"]
    assert (
        texts[3] == f"😀 {texts[3].split()[1]} " * 20_000 + address
        and "example" not in texts[3]
    )


def test_replaces_only_identifiers_in_sample_documents(spark, sample):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\b\d+(?:\.\d+){3}"
    )
    replaced_by_id = dict(
        queries.surrogate_texts(spark, sample).select("doc_id", "text").collect()
    )
    for doc_id, text in read_rows(sample, "documents", "doc_id", "text"):
        assert pii_pattern.split(replaced_by_id[doc_id]) == pii_pattern.split(text)
        assert not any(
            value in replaced_by_id[doc_id] for value in pii_pattern.findall(text)
        )
