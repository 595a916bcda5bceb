"""Tests for water-filling budget allocation and seeded document resampling."""

import random

import pytest

from gapmart.llm import queries
from gapmart.llm.mixing import (
    count_copies,
    compute_document_sizes,
    plan_mix,
    resample_documents,
    assign_cyclic_weights,
    allocate_source_budgets,
)
from tests.helpers import LARGE_DATA_SETTINGS, make_df, collect_sorted_rows, settings
from tests.llm.corpus import read_rows, with_colliding_columns, split_words

SOURCES_SCHEMA = "source string, source_size long, weight double"


def redistribute_capped_shares(sizes: list[int], weights: list[int]) -> list[float]:
    """Repeatedly cap the targets and redistribute the excess until none exceeds its cap."""
    targets = [1.5 * sum(sizes) * weight / sum(weights) for weight in weights]
    while excess := sum(
        max(target - 2 * size, 0) for target, size in zip(targets, sizes)
    ):
        uncapped_weights = [w * (t < 2 * s) for w, t, s in zip(weights, targets, sizes)]
        shares = [
            excess * weight / sum(uncapped_weights) for weight in uncapped_weights
        ]
        targets = [min(t, 2 * s) + share for t, s, share in zip(targets, sizes, shares)]
    return targets


@pytest.mark.parametrize(
    "share, targets", [(1.5, [20, 200, 1445, 0]), (3, [20, 200, 2000, 0])]
)
def test_redistributes_excess_until_no_source_exceeds_its_cap(spark, share, targets):
    sources = [("a", 10, 5.0), ("b", 100, 2.0), ("c", 1000, 1.0), ("d", 0, 5.0)]
    budgets = collect_sorted_rows(
        allocate_source_budgets(make_df(spark, SOURCES_SCHEMA, sources), share, 2),
        "source",
        "target",
    )
    assert [target for _, target in budgets] == pytest.approx(targets)


def test_sample_mix_meets_targets_regardless_of_query_plan(spark, sample):
    mix_df = queries.source_mix(spark, sample)
    mix_pdf = mix_df.toPandas().sort_values("doc_id")
    doc_rows = sorted(read_rows(sample, "documents", "doc_id", "text"))
    assert list(mix_pdf["size"]) == [len(split_words(text)) for _, text in doc_rows]

    sources_pdf = mix_pdf.groupby("source").agg(
        {"size": "sum", "taken": "sum", "target": "first"}
    )
    weights = [(5, 2, 1)[i % 3] for i in range(len(sources_pdf))]
    assert list(sources_pdf.target) == pytest.approx(
        redistribute_capped_shares(list(sources_pdf["size"]), weights)
    )
    assert list(sources_pdf.taken) == pytest.approx(list(sources_pdf.target), rel=0.05)
    assert (
        mix_pdf.copies.max() == 2
        and mix_pdf.groupby("source").copies.nunique().max() == 2
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        assert collect_sorted_rows(
            queries.source_mix(spark, sample)
        ) == collect_sorted_rows(mix_df)


def test_large_source_approximates_target_and_sample_depends_on_seed(spark):
    rng = random.Random(0)
    rows = [(doc_id, "hot", rng.randint(1, 900)) for doc_id in range(60_000)]
    sizes_df = make_df(spark, "doc_id long, source string, size long", rows)
    weights_df = assign_cyclic_weights(sizes_df, [1])
    sampled_ids = []
    for seed in (1, 2):
        mix_pdf = count_copies(
            sizes_df, plan_mix(sizes_df, weights_df, 0.5, seed=seed)
        ).toPandas()
        assert (mix_pdf["size"] * mix_pdf.copies).sum() == pytest.approx(
            mix_pdf.target[0], rel=1e-4
        )
        sampled_ids.append(set(mix_pdf.doc_id[mix_pdf.copies == 1]))
    assert len(sampled_ids[0] & sampled_ids[1]) == pytest.approx(15_000, rel=0.05)


def test_resampling_handles_null_sources_empty_texts_and_duplicate_rows(spark):
    rows = [(1, "b", "x y"), (1, "b", "x y"), (2, "b", None), (3, "a", " ")]
    rows.append((None, None, "z " * 200_000))
    docs_df = with_colliding_columns(
        make_df(spark, "doc_id long, source string, text string", rows)
    )
    weights_df = assign_cyclic_weights(docs_df, [5, 2, 1])
    assert collect_sorted_rows(weights_df) == [("a", 5), ("b", 2), (None, 1)]

    mix_df = resample_documents(
        docs_df, plan_mix(compute_document_sizes(docs_df), weights_df, budget_share=2)
    )
    assert collect_sorted_rows(mix_df, "doc_id", "epoch") == [
        (1, 1),
        (1, 1),
        (1, 2),
        (1, 2),
        (None, 1),
        (None, 2),
    ]
    assert (
        sorted(mix_df.columns) == sorted(docs_df.columns)
        and mix_df.first().target == "other"
    )
