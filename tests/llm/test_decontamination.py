"""Tests that the automaton matches the same words as a brute-force n-gram lookup."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from gapmart.llm import queries
from gapmart.llm.decontamination import find_benchmark_passages
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    ascii_lower,
    make_documents_df,
    generate_text,
    read_rows,
)


def tokenize_normalized(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def brute_force_ngram_overlap(
    docs: list[tuple], items: list[tuple], window: int = 13
) -> list[tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize_normalized(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram[words[start : start + window]].add(item_id)
    rows = []
    for doc_id, text in docs:
        words = tokenize_normalized(text)
        hit_positions = set()
        matched_ids = set()
        for width in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - width + 1):
                if (ngram := words[start : start + width]) in item_ids_by_ngram:
                    hit_positions.update(range(start, start + width))
                    matched_ids |= item_ids_by_ngram[ngram]
        rows.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return sorted(rows)


@pytest.mark.parametrize("window", [13, 8])
def test_hits_match_brute_force_with_single_or_multiple_automata(spark, window):
    rng = random.Random(window)
    items = [
        (item_id, generate_text(rng, rng.randrange(6, 40), vocabulary=2))
        for item_id in range(14)
    ]
    items += [items[0], (None, "Hidden, item"), (20, None), (21, "?!"), (22, "É é é")]
    texts = [generate_text(rng, rng.randrange(200), vocabulary=2) for _ in range(80)]
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, "a HIDDEN--item"]))
    rows.append(rows[0])

    docs_df = make_documents_df(spark, rows)
    benchmark_df = make_df(spark, SCHEMAS["benchmark"], items)
    single_automaton_df = find_benchmark_passages(docs_df, benchmark_df, window=window)
    multi_automaton_df = find_benchmark_passages(
        docs_df, benchmark_df, window=window, max_automaton_text_bytes=400
    )
    assert collect_sorted_rows(
        single_automaton_df.drop("spans")
    ) == brute_force_ngram_overlap(rows, items, window)
    assert collect_sorted_rows(multi_automaton_df) == collect_sorted_rows(
        single_automaton_df
    )


def test_spans_index_original_text_in_long_documents(spark):
    # The question and answer are synthetic.
    benchmark_df = make_df(
        spark,
        "item_id string, question string, answer string",
        [("q", "who is it", "é b")],
    )
    text = "😀 filler " * 300_000 + "WHO -- is\nit? It is not. é, B! who is itself"
    docs_df = make_documents_df(spark, [(None, text)])
    (row,) = find_benchmark_passages(
        docs_df, benchmark_df, ["question", "answer"]
    ).collect()
    assert [text[start:end] for start, end in row.spans] == ["WHO -- is\nit", "é, B"]
    assert (row.doc_id, row.n_hit, row.item_ids) == (None, 5, ["q"])


def test_empty_benchmark_produces_no_hits(spark):
    result_df = find_benchmark_passages(
        make_documents_df(spark, [(1, "a b")]), make_df(spark, SCHEMAS["benchmark"], [])
    )
    assert collect_sorted_rows(result_df) == [(1, 2, 0, [], [])]


def test_sample_documents_match_brute_force(spark, sample):
    docs = read_rows(sample, "documents", "doc_id", "text")
    items = read_rows(sample, "benchmark", "item_id", "text")
    expected = []
    for doc_id, n_words, n_hit, item_ids in brute_force_ngram_overlap(docs, items):
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (doc_id, n_words, n_hit, len(item_ids), digest, 20 * n_hit >= n_words > 0)
        )
    assert any(row[-1] for row in expected)
    assert (
        collect_sorted_rows(queries.benchmark_overlap(spark, sample).drop("spans"))
        == expected
    )
