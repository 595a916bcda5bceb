"""Queries that run each operator on the tables in a data directory using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    transform,
)

from gapmart.llm.chat_snapshots import render_conversations
from gapmart.llm.decontamination import find_benchmark_passages, is_contaminated
from gapmart.llm.entities import ENTITY_TYPES
from gapmart.llm.expressions import assign_fold
from gapmart.llm.html_extraction import extract_main_text, train_block_classifier
from gapmart.llm.jaccard_join import find_near_duplicate_components
from gapmart.llm.lm_scoring import score_documents, train_language_model
from gapmart.llm.mixing import (
    count_copies,
    compute_document_sizes,
    plan_mix,
    assign_cyclic_weights,
)
from gapmart.llm.quality_classifier import classify, train_classifier
from gapmart.llm.quality_rules import apply_rules, fit_log_ratios
from gapmart.llm.secret_ledger import BASE_RULES, SecretLedger
from gapmart.llm.settings import (
    SOURCE_WEIGHTS,
    is_held_out_label,
    read_table,
    get_surrogate_secret,
)
from gapmart.llm.surrogates import replace_personal_data
from gapmart.operators.joins import prepare_lookup_table
from gapmart.operators.staging import new_staging_path

# DuckDB reference query for `near_duplicate_groups`. Compares all pairs that share a shingle.
NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM texts
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(
        ' ', word, lead(word, 1) OVER own, lead(word, 2) OVER own, lead(word, 3) OVER own,
        lead(word, 4) OVER own
    ) AS shingle
    FROM placed
    WINDOW own AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 5, 0)
), sizes AS MATERIALIZED (
    SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id
), shared AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles AS a JOIN shingles AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id
), links AS MATERIALIZED (
    SELECT one, other
    FROM shared JOIN sizes AS a ON one = a.doc_id JOIN sizes AS b ON other = b.doc_id
    WHERE 100 * shared.n >= 75 * (a.n + b.n - shared.n)
), reached AS (
    SELECT doc_id, doc_id AS member FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON member = one
)
SELECT doc_id, coalesce(max(n), 0) AS n_shingles, min(member) AS component_id
FROM reached LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id
"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a context-mixing model trained on 90% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = assign_fold("doc_id", 10).eqNullSafe(0)
    scores = score_documents(docs, train_language_model(docs.filter(~is_held_out)))
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = read_table(spark, data_dir, "pages")
    texts = extract_main_text(pages, train_block_classifier(pages))
    char_count = length("text").cast("bigint").alias("n_chars")
    return texts.select(
        "page_id", "url", "text", char_count, "n_blocks", "n_kept_blocks"
    )


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Locate the secrets in each document. Reruns with the same `ledger_dir` are incremental.

    `spans` lists all findings as kind:start:end. `base_sha256` is a hash of the base-rule findings.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    ledger = SecretLedger(spark, ledger_dir or new_staging_path(spark, "secret-ledger"))
    ledger.update(docs)

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    base_kinds = [rule.kind for rule in BASE_RULES]
    return ledger.findings(docs).select(
        "doc_id",
        *[
            size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(
            _format_struct_array(filter_findings(*base_kinds), "kind", "start", "end"),
            256,
        ).alias("base_sha256"),
        _format_struct_array(col("findings"), "kind", "start", "end").alias("spans"),
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogates and count the mentions by entity type."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")

    def count_mentions(*kinds: str) -> Column:
        return size(F.filter("kinds", lambda kind: kind.isin(*kinds))).cast("bigint")

    return replace_personal_data(docs, get_surrogate_secret(spark), "kinds").select(
        "doc_id",
        "text",
        count_mentions(*ENTITY_TYPES).alias("n_replaced"),
        *[count_mentions(kind).alias(f"n_{kind}") for kind in ENTITY_TYPES],
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules to all documents, using those labelled good as the trusted set."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    trusted_ids = (
        read_table(spark, data_dir, "labels")
        .filter(col("quality") == 1)
        .select("doc_id")
    )
    flagged_df = docs.join(
        prepare_lookup_table(trusted_ids.distinct().withColumn("good", lit(True))),
        "doc_id",
        "left",
    )
    return apply_rules(docs, fit_log_ratios(flagged_df, col("good")))


def rendered_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as ChatML, excluding any that are a snapshot of a longer one."""
    chats = render_conversations(read_table(spark, data_dir, "conversations"))
    return chats.withColumn(
        "trained_spans", _format_struct_array(col("trained_spans"), "start", "end")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a data mix 1.5 times the corpus size."""
    sizes = compute_document_sizes(read_table(spark, data_dir, "documents"))
    copy_counts = count_copies(
        sizes, plan_mix(sizes, assign_cyclic_weights(sizes, SOURCE_WEIGHTS))
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return copy_counts.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a classifier trained on 75% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out_label())
    scores = classify(docs, train_classifier(docs, labels))
    return scores.select(
        "doc_id", is_held_out_label().alias("held_out"), "score", "predicted"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and report the matching spans."""
    docs, benchmark_items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_passages(docs, benchmark_items).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
        _format_struct_array(col("spans"), "start", "end").alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its cluster of exact and near duplicates."""
    return find_near_duplicate_components(read_table(spark, data_dir, "documents"))


def _format_struct_array(structs: Column, *fields: str) -> Column:
    """Format an array of structs as a string, joining fields by colons and elements by commas."""
    formatted = transform(
        structs, lambda element: concat_ws(":", *[element[name] for name in fields])
    )
    return array_join(formatted, ",")
