"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory, and processes the
full output of the previous stage. Stages preserve all input columns, regardless of name, and return
empty output for empty input. Null text is treated as empty but stays null. The classifier scores
each row independently; the other filters treat rows with the same `doc_id` as one document and keep
or drop them together.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from gapmart.llm.decontamination import find_benchmark_passages, is_contaminated
from gapmart.llm.jaccard_join import find_near_duplicate_components
from gapmart.llm.mixing import (
    compute_document_sizes,
    plan_mix,
    resample_documents,
    assign_cyclic_weights,
)
from gapmart.llm.quality_classifier import filter_by_quality, train_classifier
from gapmart.llm.rows import exclude_documents
from gapmart.llm.settings import (
    SOURCE_WEIGHTS,
    is_held_out_label,
    read_table,
    get_surrogate_secret,
)
from gapmart.llm.surrogates import replace_personal_data
from gapmart.operators.staging import scratch_space, stage


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on the labelled documents in `sf_dir`.

    If there are no labels, the classifier accepts nothing and all documents are dropped.
    """
    labels = read_table(spark, sf_dir, "labels").filter(~is_held_out_label())
    classifier = train_classifier(read_table(spark, sf_dir, "documents"), labels)
    return filter_by_quality(docs, classifier)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Texts with no words never match."""
    components = find_near_duplicate_components(docs)
    return exclude_documents(
        docs, components.filter(col("doc_id") != col("component_id"))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text."""
    overlap = find_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))
    return exclude_documents(docs, overlap.filter(is_contaminated()))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data with surrogates and recompute `n_chars` from the new text."""
    pseudonymized = replace_personal_data(docs, get_surrogate_secret(spark))
    return pseudonymized.withColumn("n_chars", length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Emit each document once per `epoch` it is sampled in, dropping documents with no words."""
    sizes = compute_document_sizes(docs)
    return resample_documents(
        docs, plan_mix(sizes, assign_cyclic_weights(sizes, SOURCE_WEIGHTS))
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", hide_personal_data),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, staging results as Parquet on shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_steps, final_step = (step for _, step in STAGES)
    with scratch_space(spark) as materialize:
        for step in upstream_steps:
            docs = materialize(step(spark, docs, sf_dir))
        return stage(final_step(spark, docs, sf_dir))
