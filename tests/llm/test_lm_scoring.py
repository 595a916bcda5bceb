"""Tests for the context-mixing language model and its unigram baseline."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from gapmart.llm import context_mixing, queries
from gapmart.llm.context_mixing import CONTEXT_BYTES, ContextMixer, compute_code_lengths
from gapmart.llm.lm_scoring import score_documents, train_language_model
from gapmart.llm.unigrams import fit_unigram_model
from tests.helpers import LARGE_DATA_SETTINGS, collect_sorted_rows, settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents_df,
    read_rows,
    split_words,
)

BASE_COLUMNS = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score")


def tokenize(text: str | None) -> list:
    return [*split_words(ascii_lower(text)), None]


def compute_expected_base_scores(
    rows: list[tuple], train_rows: list[tuple]
) -> list[tuple]:
    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    total, scores = counts.total(), []
    for doc_id, text in rows:
        token_counts = [counts.get(token, 0) for token in tokenize(text)]
        score = sum(
            math.log10((count + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for count in token_counts
        )
        scores.append(
            (
                doc_id,
                len(token_counts),
                sum(map(bool, token_counts)),
                total,
                pytest.approx(score, rel=1e-9),
            )
        )
    return scores


def cost(mixer: ContextMixer, texts: list[bytes]) -> np.ndarray:
    windows = [
        int.from_bytes(
            (b"\n" * CONTEXT_BYTES + text)[offset : offset + CONTEXT_BYTES + 1],
            "little",
        )
        for text in texts
        for offset in range(len(text))
    ]
    lengths = np.array([len(text) for text in texts])
    return compute_code_lengths(
        mixer, np.array(windows, np.uint64), lengths.cumsum() - lengths, lengths
    )


@pytest.fixture(scope="module")
def rows(sample) -> list[tuple]:
    return sorted(read_rows(sample, "documents", "doc_id", "text"))


@pytest.fixture(scope="module")
def model(spark, rows):
    return train_language_model(make_documents_df(spark, rows[:500]), table_bits=18)


@pytest.fixture(scope="module")
def mixer(model) -> ContextMixer:
    return ContextMixer(model.counts.value, model.weights, model.bits)


@pytest.mark.parametrize("start", [b"", b"of th", b"\xff\x00zq" * 70])
def test_next_byte_probabilities_sum_to_one(mixer, start):
    prefix_bits = cost(mixer, [start])[0] if start else 0
    extended_bits = cost(mixer, [start + bytes([byte]) for byte in range(256)])
    assert (2.0 ** (prefix_bits - extended_bits)).sum() == pytest.approx(1, abs=1e-3)


def test_trained_weights_and_online_updates_each_reduce_held_out_code_length(
    mixer, rows, monkeypatch
):
    texts = [" ".join(tokenize(text)[:-1]).encode() for _, text in rows[500:560]]
    adaptive_bits = cost(mixer, texts).sum()
    assert (
        adaptive_bits
        < cost(mixer._replace(weights=context_mixing.init_mixer_weights()), texts).sum()
    )
    monkeypatch.setattr(context_mixing, "_LEARNING_RATE", 0)
    assert adaptive_bits < cost(mixer, texts).sum()


def test_scrambled_texts_have_much_higher_bits_per_byte(spark, model, rows):
    # The scrambled texts are synthetic, made by shuffling the characters of real texts.
    rng = random.Random(0)
    held_out_rows = [row for row in rows[500:600] if len(row[1]) > 500]
    scrambled_rows = [
        (-doc_id, "".join(rng.sample(text, len(text))))
        for doc_id, text in held_out_rows
    ]
    scores_df = score_documents(
        make_documents_df(spark, held_out_rows + scrambled_rows), model
    )
    bits_per_byte = dict(collect_sorted_rows(scores_df, "doc_id", "bits_per_byte"))
    assert all(
        bits_per_byte[-doc_id] > 1.5 * bits_per_byte[doc_id]
        for doc_id, _ in held_out_rows
    )


def test_handles_edge_case_rows_and_vocabulary_too_large_to_broadcast(
    spark, model, rows
):
    edge_case_rows = [
        *enumerate([*EDGE_CASE_TEXTS, "the of " * 500_000]),
        *rows[500:550],
        rows[549],
        (None, "the"),
    ]
    unigrams = fit_unigram_model(
        make_documents_df(spark, rows[:500]).select("text"), max_common_words=50
    )
    scores_df = score_documents(
        make_documents_df(spark, edge_case_rows), model._replace(unigrams=unigrams)
    )
    assert collect_sorted_rows(
        scores_df, *BASE_COLUMNS
    ) == compute_expected_base_scores(edge_case_rows, rows[:500])

    actual = collect_sorted_rows(scores_df, "doc_id", "n_bytes", "score")
    assert actual[0][1:] == actual[1][1:] == actual[2][1:] and actual[0][1] == 1
    assert actual[len(EDGE_CASE_TEXTS)][1] == 3_500_001 and actual[-2] == actual[-3]
    assert all(-math.inf < score < 0 for _, _, score in actual)


def test_unseen_contexts_do_not_collide_with_trained_contexts(mixer):
    # These bytes never occur in UTF-8, so no context of any order was seen in training.
    unseen_windows = np.random.default_rng(0).integers(0xF8, 0x100, (500, 8), np.uint8)
    unseen_windows[:, CONTEXT_BYTES + 1 :] = 0
    bits = compute_code_lengths(
        mixer, unseen_windows.view("<u8").ravel(), np.arange(500), np.ones(500, int)
    )
    assert bits == pytest.approx(8)


@pytest.mark.parametrize("table_bits, options", [(10, {}), (4, LARGE_DATA_SETTINGS)])
def test_scores_are_unchanged_when_contexts_exceed_broadcast_limit(
    spark, rows, table_bits, options
):
    train_df = make_documents_df(spark, rows[:40])
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS, -100),
        *rows[30:60],
        rows[59],
        (None, "the"),
    ]
    docs_df = make_documents_df(spark, edge_case_rows)
    broadcast_scores = collect_sorted_rows(
        score_documents(docs_df, train_language_model(train_df)), "doc_id", "score"
    )
    with settings(spark, options):
        model = train_language_model(train_df, table_bits)
        join_scores = collect_sorted_rows(
            score_documents(docs_df, model), "doc_id", "score"
        )
    assert join_scores == [
        (doc_id, pytest.approx(score, rel=1e-6)) for doc_id, score in broadcast_scores
    ]
    assert (
        len(join_scores) == len(edge_case_rows) and model.rare.count() > 1 << table_bits
    )


def test_empty_training_set_gives_eight_bits_per_byte(spark):
    model = train_language_model(make_documents_df(spark, []), table_bits=4)
    scores_df = score_documents(make_documents_df(spark, [(1, "a b")]), model)
    assert collect_sorted_rows(scores_df, *BASE_COLUMNS, "bits_per_byte") == [
        pytest.approx((1, 3, 0, 0, 0, 8))
    ]


def test_sample_documents_are_scored_using_only_training_fold(spark, sample, rows):
    scores_df = queries.language_model_scores(spark, sample)
    train_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 10]
    assert collect_sorted_rows(
        scores_df, *BASE_COLUMNS
    ) == compute_expected_base_scores(rows, train_rows)
    held_out_pdf = scores_df.where("held_out").toPandas()
    assert (
        len(held_out_pdf) == len(rows) - len(train_rows)
        and held_out_pdf.bits_per_byte.median() < 2.5
    )
