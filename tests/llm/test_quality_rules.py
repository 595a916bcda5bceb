"""Tests for rule counts against a Python reference and the likelihood ratio against its formula."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from gapmart.llm import queries
from gapmart.llm.quality_rules import apply_rules, fit_log_ratios
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_rows,
    split_words,
)


def reference_quality_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_counts_match_reference_and_empty_trusted_set_adds_no_rejections(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b ", "A\n", "#\r\n", " \n", "😀| "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(300)]
    rows = list(
        enumerate(
            [*texts, *EDGE_CASE_TEXTS, generate_text(rng, 150_000, vocabulary=20)]
        )
    )
    rows = [rows[0], *rows, (None, None)]
    docs_df = make_documents_df(spark, rows)
    result_df = apply_rules(docs_df, fit_log_ratios(docs_df, lit(False)))
    expected_counts = [
        (doc_id, *reference_quality_counts(text)) for doc_id, text in rows
    ]
    assert collect_sorted_rows(result_df) == [
        (*row, not row[-1], 0.0) for row in expected_counts
    ]


def test_score_is_mean_smoothed_log_ratio(spark):
    train_df = make_documents_df(spark, [(1, "good text")] * 30 + [(2, "$$$")] * 90)
    log_ratios = fit_log_ratios(train_df, col("doc_id") == 1)
    result_df = apply_rules(
        make_documents_df(spark, [(1, "good text"), (2, "good$$$")]), log_ratios
    )
    good_log_ratio = math.log((30 + 10) / (15 + 10))
    bad_log_ratio = math.log(10 / (45 + 10))
    scores = [score for _, score in collect_sorted_rows(result_df, "doc_id", "score")]
    assert scores == pytest.approx(
        [good_log_ratio, (good_log_ratio + bad_log_ratio + 0) / 3], abs=1e-6
    )


def test_log_ratio_predicts_held_out_quality_labels(spark, sample):
    labels = dict(read_rows(sample, "labels", "doc_id", "quality"))
    rows = read_rows(sample, "documents", "doc_id", "text")
    docs_df = make_documents_df(spark, rows)
    is_trusted = col("doc_id").isin(
        [doc_id for doc_id, label in labels.items() if doc_id % 2 and label]
    )
    result_df = apply_rules(docs_df, fit_log_ratios(docs_df, is_trusted))
    result_df = result_df.filter("doc_id % 2 = 0 AND NOT base_failed")
    is_correct = [
        kept == labels[doc_id]
        for doc_id, kept in collect_sorted_rows(result_df, "doc_id", "kept")
        if doc_id in labels
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 100


def test_sample_documents_match_reference_counts(spark, sample):
    rows = sorted(read_rows(sample, "documents", "doc_id", "text"))
    result_df = queries.quality_verdicts(spark, sample).drop("kept", "score")
    assert collect_sorted_rows(result_df) == [
        (doc_id, *reference_quality_counts(text)) for doc_id, text in rows
    ]
