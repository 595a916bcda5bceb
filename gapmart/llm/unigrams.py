"""A unigram language model that scales to any vocabulary size.

Tokens are a text's words, compared by 64-bit hash, plus one end-of-text token. The most frequent
words would be hot keys in a join, so they are broadcast, up to a fixed limit. The rest are joined.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    length,
    lit,
    log10,
    size,
    zeroifnull,
)

from gapmart.llm.batches import (
    lengths_to_offsets,
    hash_words,
    to_list_array,
    iter_text_chunks,
    count_keys,
)
from gapmart.llm.rows import disable_broadcast, map_texts
from gapmart.operators.joins import balanced_lookup
from gapmart.operators.staging import stage

MAX_COMMON_WORDS = 1 << 20
LOOKUP_SCHEMA = "n_words long, common_sum double, other_words array<long>"

_SMOOTHING = 0.1


class UnigramModel(NamedTuple):
    """Broadcast counts of `common` words, a DataFrame of `rare` word counts, and corpus totals."""

    common: Broadcast
    rare: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int


class BroadcastVocabulary:
    """Executor-side index of the broadcast part of the vocabulary."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self._keys = pd.Index(keys)
        self._logs = np.append(np.log10(counts + _SMOOTHING), 0.0)

    def look_up(self, texts: list[bytes]) -> dict[str, np.ndarray | pa.Array]:
        """Return `LOOKUP_SCHEMA` columns: word count, common-word log-count sum and other words."""
        hashes, offsets = hash_words(texts)
        keys = hashes.view(np.int64)
        n_words = np.diff(offsets)
        text_indices = np.repeat(np.arange(len(texts)), n_words)
        vocab_indices = self._keys.get_indexer(keys)
        unmatched_offsets = lengths_to_offsets(
            np.bincount(text_indices[vocab_indices < 0], minlength=len(texts))
        )
        return {
            "n_words": n_words,
            "common_sum": np.bincount(
                text_indices, self._logs[vocab_indices], len(texts)
            ).astype(np.float64),
            "other_words": to_list_array(keys[vocab_indices < 0], unmatched_offsets),
        }


def fit_unigram_model(
    texts: DataFrame, max_common_words: int = MAX_COMMON_WORDS
) -> UnigramModel:
    """Fit a unigram model by counting all tokens in the `text` column."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return count_keys(
            hash_words(chunk).hashes for _, chunk in iter_text_chunks(batches)
        )

    partial_counts = map_texts(texts, count_words, "key long, count long")
    word_counts = stage(
        partial_counts.groupBy("key").agg(F.sum("count").alias("count"))
    )

    frequency_bucket = length(F.bin("count"))
    histogram = (
        word_counts.groupBy(frequency_bucket).agg(count("*"), F.sum("count")).collect()
    )
    n_words = n_tokens = max_rare_bucket = 0
    for bucket, bucket_words, bucket_tokens in sorted(histogram, reverse=True):
        n_words = n_words + bucket_words
        n_tokens = n_tokens + bucket_tokens
        if n_words > max_common_words:
            max_rare_bucket = max(max_rare_bucket, bucket)

    common = word_counts.where(frequency_bucket > max_rare_bucket).toArrow()
    common_broadcast = texts.sparkSession.sparkContext.broadcast(
        [c.to_numpy() for c in common.columns]
    )
    rare = word_counts.where(frequency_bucket <= max_rare_bucket)
    n_texts = texts.count()
    return UnigramModel(
        common_broadcast, rare, n_texts, n_tokens + n_texts, n_words + (n_texts > 0)
    )


def add_base_scores(
    lookup_df: DataFrame, row_id: str, model: UnigramModel
) -> DataFrame:
    """Add `n_tokens`, `n_known`, `train_tokens` and `base_score` to rows of `LOOKUP_SCHEMA`.

    The score sums log10((c + 0.1) / (N + 0.1 * (V + 1))) over the tokens, where c is the token's
    training count, N the total number of training tokens and V the vocabulary size. A token is
    known if c > 0.
    """
    other_words = lookup_df.select(row_id, explode("other_words").alias("key"))
    # A word that is rare in training may still be a hot key in the texts being scored.
    matches = balanced_lookup(
        other_words, disable_broadcast(model.rare), ["key"], "inner"
    )
    gain = F.sum(log10(col("count") / _SMOOTHING + 1).cast("decimal(18, 14)")).cast(
        "double"
    )
    rare_stats = matches.groupBy(row_id).agg(
        count("*").alias("n_rare"), gain.alias("rare_gain")
    )

    text_stats = lookup_df.withColumn("n_others", size("other_words")).drop(
        "other_words"
    )
    n_tokens = col("n_words") + 1
    n_others = col("n_others")
    n_known = col("n_words") - n_others + zeroifnull("n_rare") + int(model.n_texts > 0)
    score = (
        col("common_sum")
        + (n_others * math.log10(_SMOOTHING) + zeroifnull("rare_gain"))
        + math.log10(model.n_texts + _SMOOTHING)
        - n_tokens * math.log10(model.n_tokens + _SMOOTHING * (model.n_distinct + 1))
    )
    return text_stats.join(rare_stats, row_id, "left").withColumns(
        {
            "n_tokens": n_tokens,
            "n_known": n_known,
            "train_tokens": lit(model.n_tokens).cast("bigint"),
            "base_score": score,
        }
    )
