"""Tests for fuzzy name matching and connected components, checked against brute-force results."""

import random
from itertools import product

import pytest

from gapmart.operators.linking import assign_connected_components
from gapmart.operators.matching import match_within_one_edit
from gapmart.quality.companies import match_company_names
from gapmart.session import ROWS_PER_TASK_SETTING
from tests.helpers import (
    LARGE_DATA_SETTINGS,
    make_df,
    collect_sorted_rows,
    settings,
    collect_shuffle_metrics,
)


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            substitution_cost = prev_costs[j] + (source_char != target_char)
            costs.append(min(substitution_cost, prev_costs[j + 1] + 1, costs[-1] + 1))
    return costs[-1]


def test_finds_all_matches_within_one_edit(spark):
    words = [
        "".join(letters)
        for size in range(1, 6)
        for letters in product("ABC", repeat=size)
    ]
    lookup_rows = list(enumerate(random.Random(0).choices(words, k=25)))
    expected = []
    for word in words:
        distance, key = min(
            (edit_distance(word, text), key) for key, text in lookup_rows
        )
        if distance <= 1:
            expected.append((word, key, distance))
    matches_df = match_within_one_edit(
        make_df(spark, "text string", [(word,) for word in [*words, "A", None]]),
        make_df(spark, "key long, text string", [*lookup_rows, (-1, None)]),
        "text",
        "key",
    )
    assert collect_sorted_rows(matches_df) == sorted(expected)


@pytest.mark.parametrize("length", [63, 64, 3000])
def test_compares_long_strings_without_truncation(spark, length):
    text = "".join(random.Random(length).choices("ABCDEFGH", k=length))
    expected = {
        text: 0,
        text + "X": 1,
        text[:-1]: 1,
        text[:-1] + "X": 1,
        text[:-2] + "XY": None,
    }
    matches_df = match_within_one_edit(
        make_df(spark, "text string", [(variant,) for variant in expected]),
        make_df(spark, "key long, text string", [(1, text)]),
        "text",
        "key",
    )
    distances = dict(collect_sorted_rows(matches_df, "text", "distance"))
    assert {variant: distances.get(variant) for variant in expected} == expected


def find_closest_matches(spark, texts: list[str], lookup_texts: list[str]):
    return match_within_one_edit(
        make_df(spark, "text string", [(text,) for text in texts]),
        make_df(spark, "key long, text string", list(enumerate(lookup_texts))),
        "text",
        "key",
    )


@pytest.mark.parametrize("ending", ["", "SOCIETACOOPERATIVASOCIALE"])
def test_fuzzy_match_shuffles_bounded_number_of_rows_per_string(spark, ending):
    rng = random.Random(4)
    names = [
        "".join(rng.choices("ABCDEFGH", k=48 - len(ending))) + ending
        for _ in range(1000)
    ]
    shuffles = collect_shuffle_metrics(
        spark, lambda: find_closest_matches(spark, names[:500], names[500:])
    )
    assert len(names) < sum(shuffle.written for shuffle in shuffles) < 12 * len(names)


@pytest.mark.parametrize(
    "pattern", ["{}", "BANCAPOPOLARE{}", "{}COOPERATIVA", "BANCA{}HOLDING"]
)
def test_finds_all_matches_with_common_prefix_or_suffix(spark, pattern):
    stems = [
        "".join(letters) for size in range(7) for letters in product("ABÈ", repeat=size)
    ]
    words = [pattern.format(stem) for stem in stems]
    lookup_texts = [*random.Random(5).choices(words, k=40), words[0]]
    best_matches = {
        word: min(
            (edit_distance(word, text), key) for key, text in enumerate(lookup_texts)
        )
        for word in words
    }
    with settings(spark, {ROWS_PER_TASK_SETTING: "2000"}):
        actual = collect_sorted_rows(
            find_closest_matches(spark, words, lookup_texts), "text", "distance", "key"
        )
    assert actual == sorted(
        (word, *match) for word, match in best_matches.items() if match[0] <= 1
    )


def test_exact_lookup_shuffles_each_name_once(spark):
    names_df = make_df(spark, "company string", [(f"N{n}",) for n in range(100)])
    lookup_df = make_df(
        spark, "company_id long, company string", [(n, f"N{n}") for n in range(60)]
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        shuffles = collect_shuffle_metrics(
            spark, lambda: match_company_names(names_df, lookup_df)
        )
    exact_shuffles = [
        shuffle
        for shuffle in shuffles
        if not {"plain", "company_id"} & set(shuffle.columns)
    ]
    assert (
        sum(
            shuffle.written
            for shuffle in exact_shuffles
            if "company" in str(shuffle.columns)
        )
        == 160
    )


def test_company_matching_handles_null_empty_and_duplicate_names_and_ids(spark):
    names = [
        "acme",
        "acme",
        "Acne",
        "bolt",
        "colts",
        "dyne",
        "dynes",
        "--",
        "",
        None,
        "BOLT",
    ]
    lookup_rows = [
        (1, "ACME"),
        (1, "ACME"),
        (None, "BOLT"),
        (2, "COLT"),
        (None, "DYNE"),
    ]
    matches_df = match_company_names(
        make_df(spark, "company string", [(name,) for name in names]),
        make_df(
            spark,
            "company_id long, company string",
            [*lookup_rows, (3, None), (4, "?")],
        ),
    )
    assert collect_sorted_rows(matches_df) == [
        ("", None, None, None),
        ("--", None, None, None),
        *[("Acne", 1, "ACME", 1)] * 2,
        *[("acme", 1, "ACME", 0)] * 2,
        ("bolt", 2, "COLT", 0),
        ("colts", 2, "COLT", 1),
        ("dyne", None, None, None),
        ("dynes", None, None, None),
    ]


def brute_force_groups(rows: list[tuple]) -> list[tuple]:
    groups: list[tuple[set, set]] = []
    for row_id, *keys in rows:
        members, link_keys = {row_id}, {
            link_key for link_key in enumerate(keys) if link_key[1] is not None
        }
        for group in [group for group in groups if group[1] & link_keys]:
            groups.remove(group)
            members, link_keys = members | group[0], link_keys | group[1]
        groups.append((members, link_keys))
    return sorted(
        (member, min(members), len(members))
        for members, _ in groups
        for member in members
    )


@pytest.mark.parametrize("shape", ["ordered chain", "shuffled chain", "tangle", "hub"])
def test_connected_components_follow_paths_of_any_length(spark, shape):
    rng, num_rows = random.Random(3), 1200
    if shape == "tangle":
        keys = [
            [rng.choice([rng.randrange(700)] * 9 + [None]) for _ in "ab"]
            for _ in range(num_rows)
        ]
    elif shape == "hub":
        keys = [(0 if i % 3 == 0 else i, i // 2) for i in range(num_rows)]
    else:
        keys = [(i // 2, (i + 1) // 2) for i in range(num_rows)]
    row_ids = (
        range(num_rows)
        if shape == "ordered chain"
        else rng.sample(range(-num_rows, num_rows), num_rows)
    )
    rows = [(row_id, *pair) for row_id, pair in zip(row_ids, keys)]
    components_df = assign_connected_components(
        make_df(spark, "id long, name int, code int", rows), "id", ["name", "code"]
    )
    assert collect_sorted_rows(components_df) == brute_force_groups(rows)
