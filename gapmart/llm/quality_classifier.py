"""Document quality classifier: gradient-boosted trees with text statistics as the only features."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col

from gapmart.llm.batches import to_list_array, iter_text_chunks
from gapmart.llm.boosting import BoostedTrees, fit_forest
from gapmart.llm.rows import bounded_sample, map_texts, configure_arrow_batch_size
from gapmart.llm.text_statistics import compute_text_statistics

MAX_TRAINING_ROWS = 40_000
DEFAULT_THRESHOLD = 0.7


def train_classifier(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> BoostedTrees:
    """Train the classifier on up to `max_training_rows` labelled documents, sampled by ID hash.

    `labels` has `doc_id` and `quality` columns. Only 0 and 1 are valid labels, and conflicting
    labels for an ID resolve to the minimum. Labels with no matching document are ignored, and
    examples are deduplicated by ID. If the training set is empty, the model always scores 0.5.
    """
    valid_labels = labels.filter(col("quality").isin(0, 1)).select("doc_id", "quality")
    valid_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.min("quality").cast("int").alias("label")
    )
    sampled_labels = broadcast(
        bounded_sample(valid_labels, "doc_id", max_training_rows)
    )
    examples = _texts(docs).join(sampled_labels, "doc_id")

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_chunks(batches):
            features = compute_text_statistics(texts)
            feature_vectors = to_list_array(
                features.ravel(), np.arange(len(texts) + 1) * features.shape[1]
            )
            yield batch.select(["doc_id", "label"]).append_column(
                "numbers", feature_vectors
            )

    features_df = map_texts(
        examples, extract_features, "doc_id long, label int, numbers array<float>"
    )
    deduplicated_df = features_df.groupBy("doc_id", "label").agg(
        F.max("numbers").alias("numbers")
    )
    training_data = deduplicated_df.toArrow().sort_by("doc_id")
    return fit_forest(
        np.array(list(training_data["numbers"].to_numpy())),
        training_data["label"].to_numpy(),
    )


def classify(
    docs: DataFrame, model: BoostedTrees, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return each row's `doc_id`, `score` (0 to 1) and `predicted` (1 if `score >= threshold`).

    Scores the full text in a single pass with no shuffle. Null text is treated as empty, duplicate
    rows are scored separately, and other columns are ignored.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_chunks(batches):
            scores = model.probabilities(compute_text_statistics(texts))
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    scored_df = map_texts(_texts(docs), score_batches, "doc_id long, score double")
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: BoostedTrees, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows that `classify` predicts to be high quality, preserving all columns.

    Each row is scored on its own text within its partition, so no join, broadcast or shuffle is
    needed, regardless of how many rows are filtered out.
    """

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate(
                [
                    model.probabilities(compute_text_statistics(chunk))
                    for _, chunk in chunks
                ]
            )
        )

    configure_arrow_batch_size(docs.sparkSession)
    return docs.filter(score("text") >= threshold)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("bigint"), "text")
