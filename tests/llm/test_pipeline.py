"""Tests for the pipeline stages and for behaviour shared by all queries."""

import re

import pytest

import corpus_pipeline
from gapmart.llm import queries
from gapmart.llm.settings import read_table
from gapmart.operators.staging import stage
from tests.helpers import (
    LARGE_DATA_SETTINGS,
    get_final_plan,
    make_df,
    collect_sorted_rows,
    settings,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    read_rows,
    with_colliding_columns,
    write_tables,
)

JVM_ONLY_QUERIES = [
    queries.secret_findings,
    queries.surrogate_texts,
    queries.quality_verdicts,
    queries.rendered_chats,
]
OTHER_QUERIES = [
    queries.language_model_scores,
    queries.page_texts,
    queries.source_mix,
    queries.quality_scores,
    queries.benchmark_overlap,
    queries.near_duplicate_groups,
]


@pytest.mark.parametrize(
    "query", [*JVM_ONLY_QUERIES, *OTHER_QUERIES, corpus_pipeline.run]
)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_tables(spark, tmp_path)).collect() == []


@pytest.mark.parametrize("query", JVM_ONLY_QUERIES + OTHER_QUERIES)
def test_all_null_row_returns_one_row(spark, tmp_path, query):
    data_dir = write_tables(spark, tmp_path, **dict.fromkeys(SCHEMAS, [(None,)]))
    assert len(query(spark, data_dir).collect()) == 1


@pytest.mark.parametrize("query", JVM_ONLY_QUERIES)
def test_plan_has_no_python_udfs_or_cross_joins(spark, sample_data, query):
    plan = get_final_plan(query(spark, str(sample_data / "sf0.001")))
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)


def test_quality_filter_keeps_predicted_positives_without_shuffle(spark, sample):
    with settings(spark, LARGE_DATA_SETTINGS):
        docs_df = read_table(spark, sample, "documents")
        filtered_df = corpus_pipeline.drop_low_quality(spark, docs_df, sample)
        plan = get_final_plan(filtered_df)
    assert plan.count("FileScan") == 1 and not re.search("Exchange|Join", plan)
    expected_df = queries.quality_scores(spark, sample).where("predicted = 1")
    assert collect_sorted_rows(filtered_df, "doc_id") == collect_sorted_rows(
        expected_df, "doc_id"
    )


def test_pipeline_catches_injected_defects_and_keeps_clean_documents(
    spark, sample, tmp_path
):
    # The injected documents are synthetic, derived from the sample documents.
    labels = read_rows(sample, "labels", "doc_id", "quality")
    texts = dict(read_rows(sample, "documents", "doc_id", "text"))
    items = read_rows(sample, "benchmark", "item_id", "text")
    high_quality_texts = [
        texts[doc_id]
        for doc_id, quality in labels
        if quality and 1500 < len(texts[doc_id]) < 2500
    ]
    reversed_texts = [
        "\n".join(" ".join(line.split()[::-1]) + "." for line in text.split("\n"))
        for text in high_quality_texts
    ]
    injected_texts = {
        -6: reversed_texts[0],
        -5: reversed_texts[0],
        -4: reversed_texts[0] + " And one more.",
        -3: reversed_texts[1].replace(" ", "$$$ "),
        -2: "\n".join([reversed_texts[2], items[0][1], items[1][1]]),
        -1: reversed_texts[3] + " Write to jo.doe@example.org today.",
    }
    rows = [
        (doc_id, text, "en", "own" if doc_id < 0 else "web", len(text))
        for doc_id, text in (texts | injected_texts).items()
    ]
    data_dir = write_tables(
        spark, tmp_path, documents=rows, labels=labels, benchmark=items
    )

    mix_df = corpus_pipeline.run(spark, data_dir)
    assert mix_df.columns == [*read_table(spark, sample, "documents").columns, "epoch"]
    retained_rows = collect_sorted_rows(
        mix_df.where("doc_id < 0"), "doc_id", "epoch", "text"
    )
    assert [row[:2] for row in retained_rows] == [(-6, 1), (-6, 2), (-1, 1), (-1, 2)]
    assert "jo.doe" not in retained_rows[-1][2] and retained_rows[-1][2].endswith(
        ".org today."
    )
    assert mix_df.where("n_chars <> length(text)").isEmpty()


@pytest.mark.parametrize("name, step", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_preserves_columns(spark, sample, name, step):
    (_, clean_text), *_ = read_rows(sample, "documents", "doc_id", "text")
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, clean_text),
        (50, clean_text),
        (None, clean_text),
    ]
    docs_df = with_colliding_columns(make_df(spark, SCHEMAS["documents"], rows))
    result_df = stage(step(spark, docs_df, sample))
    assert sorted(result_df.columns) == sorted(docs_df.columns)
    assert collect_sorted_rows(
        result_df.select("row", "score", "_salt").distinct()
    ) == [("other",) * 3]

    retained_ids = [doc_id for (doc_id,) in collect_sorted_rows(result_df, "doc_id")]
    if name == "quality_classifier":
        assert retained_ids[-3:] == [50, 50, None]
    elif name == "source_mixing":
        assert set(retained_ids) == {3, 4, 5, 6, 50, None}
    else:
        assert retained_ids == [doc_id for doc_id, _ in rows]
