"""Tests that the prefix-filtered Jaccard join matches a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest
from pyspark.sql import DataFrame

from gapmart.llm import jaccard_join, queries
from gapmart.llm.jaccard_join import find_near_duplicate_components, find_similar_pairs
from tests.helpers import LARGE_DATA_SETTINGS, collect_sorted_rows, run_sql, settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents_df,
    generate_text,
    split_words,
)


def make_shingles(text: str | None, width: int) -> set[tuple]:
    words = split_words(ascii_lower(text))
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_similar_pairs(
    texts: list, threshold_percent: int, width: int
) -> list[tuple[int, int]]:
    shingle_sets = list(enumerate(make_shingles(text, width) for text in texts))
    return [
        (left_id, right_id)
        for (left_id, left_set), (right_id, right_set) in combinations(shingle_sets, 2)
        if left_set
        and 100 * len(left_set & right_set)
        >= threshold_percent * len(left_set | right_set)
    ]


def brute_force_components(
    texts: list, threshold_percent: int = 75, width: int = 5
) -> list[tuple]:
    component_ids = list(range(len(texts)))
    for left_id, right_id in brute_force_similar_pairs(texts, threshold_percent, width):
        min_id, max_id = sorted([component_ids[left_id], component_ids[right_id]])
        component_ids = [
            min_id if component_id == max_id else component_id
            for component_id in component_ids
        ]
    return [
        (doc_id, len(make_shingles(text, width)), component_ids[doc_id])
        for doc_id, text in enumerate(texts)
    ]


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = generate_text(
            rng, rng.randrange(2)
        ).split()
    return " ".join(words)


def generate_near_duplicates(rng: random.Random) -> list:
    """Generate chains and clusters of edited copies, texts sharing a passage, and edge cases."""
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE  two\nthree FOUR"]
    shared_passage = generate_text(rng, 60)
    for length in (6, 30, 80, 200):
        variants = [generate_text(rng, length)]
        for _ in range(40):
            variants.append(
                apply_random_edits(rng, rng.choice(variants), rng.randrange(3))
            )
        texts += variants
    texts += [
        f"{shared_passage} {generate_text(rng, rng.randrange(25))}" for _ in range(60)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "plans", [{}, LARGE_DATA_SETTINGS], ids=["broadcast", "shuffled"]
)
def test_components_match_brute_force(spark, plans):
    texts = generate_near_duplicates(random.Random(len(plans)))
    with settings(spark, plans):
        components_df = find_near_duplicate_components(
            make_documents_df(spark, enumerate(texts))
        )
    assert collect_sorted_rows(components_df) == brute_force_components(texts)


def test_finds_all_pairs_for_small_sets_with_small_vocabulary(spark):
    # Many of these sets share a prefix and size but are dissimilar, and many are exactly at the threshold.
    rng = random.Random(2)
    texts = [
        generate_text(rng, rng.randrange(1, 12), vocabulary=16) for _ in range(300)
    ]
    docs_df = make_documents_df(spark, enumerate(texts))
    assert collect_sorted_rows(
        find_near_duplicate_components(docs_df, width=1)
    ) == brute_force_components(texts, width=1)

    endpoints = [
        doc_id for pair in brute_force_similar_pairs(texts, 60, 1) for doc_id in pair
    ]
    membership_df = find_similar_pairs(docs_df, percent=60, width=1).membership
    assert collect_sorted_rows(membership_df, "doc_id", "n_links") == [
        (doc_id, endpoints.count(doc_id)) for doc_id in range(300)
    ]


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng, pair_counts = random.Random(3), []
    base_text = generate_text(rng, 150)
    original_verify = jaccard_join._PrefixIndex.verified

    def count_and_verify(index, pairs_df: DataFrame) -> DataFrame:
        pair_counts.append(pairs_df.count())
        return original_verify(index, pairs_df)

    monkeypatch.setattr(jaccard_join._PrefixIndex, "verified", count_and_verify)
    texts = [apply_random_edits(rng, base_text, 2) for _ in range(3000)]
    components_df = find_near_duplicate_components(
        make_documents_df(spark, enumerate(texts))
    )
    assert collect_sorted_rows(components_df.select("component_id").distinct()) == [
        (0,)
    ]
    assert sum(pair_counts) < 10 * len(texts)


def test_handles_duplicate_rows_null_ids_and_long_texts_with_different_suffixes(spark):
    rng = random.Random(4)
    prefix, suffix_a, suffix_b = (generate_text(rng, 200_000, 10**9) for _ in range(3))
    rows = [
        (1, f"{prefix} {suffix_a}"),
        (2, f"{prefix} {suffix_b}"),
        (3, f"{prefix} {suffix_a} more"),
    ]
    rows += [(4, "same"), (4, "same"), (5, "same"), (None, "same")]
    components_df = find_near_duplicate_components(make_documents_df(spark, rows))
    expected = [(1, 1), (2, 2), (3, 1), (4, 4), (4, 4), (5, 4), (None, None)]
    assert collect_sorted_rows(components_df, "doc_id", "component_id") == expected


def test_sample_documents_match_reference_sql(spark, sample):
    expected = run_sql(queries.NEAR_DUPLICATE_GROUPS_SQL, sample).to_pydict()
    assert collect_sorted_rows(queries.near_duplicate_groups(spark, sample)) == sorted(
        zip(*expected.values())
    )
