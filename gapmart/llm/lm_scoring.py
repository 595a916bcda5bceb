"""Score documents with a context-mixing language model trained on the corpus.

Each text is normalized by splitting on ASCII whitespace, lowercasing A-Z, following each word with
a space, and appending a line feed as the end-of-text marker. Spark counts every byte window in the
training texts. The bit predictors are sums over those counts; the mixer is trained online on shards
of them, and the per-shard weights are then averaged. `context_mixing` implements the model, and
`contexts` distributes the predictors' counts to the tasks.

A unigram model over the same tokens is also scored, as a baseline.
"""

import math
import re
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftleft,
    xxhash64,
)

from gapmart.llm.batches import (
    CHUNK_BYTES,
    lengths_to_offsets,
    sliding_uint64_view,
    normalize_ascii,
    to_list_array,
    iter_text_chunks,
    iter_chunk_ranges,
    mix64,
    count_keys,
)
from gapmart.llm.context_mixing import (
    NUM_CALIBRATION_BINS,
    CONTEXT_BYTES,
    NUM_GATES,
    CONTEXT_ORDERS,
    ContextCounts,
    ContextMixer,
    count_calibration_bins,
    compute_code_lengths,
    fit_mixer_weights,
    calibrate_bit_costs,
    init_mixer_weights,
)
from gapmart.llm.contexts import (
    apply_with_counts,
    count_contexts,
    join_rare_contexts,
    broadcast_common_contexts,
)
from gapmart.llm.rows import map_texts
from gapmart.llm.unigrams import (
    LOOKUP_SCHEMA,
    BroadcastVocabulary,
    UnigramModel,
    add_base_scores,
    fit_unigram_model,
)
from gapmart.operators.staging import scratch_space, stage

_SHARD_WINDOWS = 250_000
_MIXER_PASSES = 2

# Per-text adaptive state is reset after this many bytes, to bound memory use on very large texts.
_SEGMENT_BYTES = 1 << 20

_CONTEXT_PADDING = b"\n" * CONTEXT_BYTES
_WINDOW_MASK = np.uint64((1 << 8 * (CONTEXT_BYTES + 1)) - 1)
_MULTI_SPACE_PATTERN = re.compile(b"  +")


class LanguageModel(NamedTuple):
    """`ContextMixer` parameters, the unigram baseline, and any `rare` contexts not in `counts`."""

    counts: Broadcast
    weights: np.ndarray
    bits: np.ndarray
    unigrams: UnigramModel
    rare: DataFrame | None


def train_language_model(
    docs: DataFrame, table_bits: int | None = None
) -> LanguageModel:
    """Train on the `text` column. Nulls are treated as empty, and duplicate rows are all counted.

    Every context has its own counts. The most frequent contexts are broadcast, limited by
    `spark.gapmart.broadcastBytes` and, if given, 2 ** `table_bits` contexts. The rest are joined,
    so neither limit affects scores. A model trained on no text assigns eight bits to every byte.
    """
    texts = docs.select("text")
    with scratch_space(docs.sparkSession) as materialize:
        windows = materialize(_count_windows(texts))
        max_common = None if table_bits is None else 1 << table_bits
        counts, rare = broadcast_common_contexts(
            materialize(count_contexts(windows)), max_common
        )

        # Shard by context, so that one shard sees every byte that can follow a given context.
        context_hash = xxhash64(shiftleft("key", 64 - 8 * CONTEXT_BYTES))
        shard_id = pmod(context_hash, lit(windows.count() // _SHARD_WINDOWS + 1))
        shards = windows.withColumn("group", shard_id)
        rare_counts = (
            None
            if rare is None
            else materialize(
                join_rare_contexts(_find_missing_contexts(shards, counts), rare)
            )
        )
        map_shards = partial(apply_with_counts, shards, counts, rare_counts)
        weights = init_mixer_weights()
        for _ in range(_MIXER_PASSES):
            weights = _fit_and_average_weights(map_shards, weights)
        bin_counts = _sum_over_shards(
            map_shards,
            NUM_CALIBRATION_BINS,
            lambda shard_counts, *args: count_calibration_bins(
                shard_counts, weights, *args
            ),
        )
    return LanguageModel(
        counts, weights, calibrate_bit_costs(bin_counts), fit_unigram_model(texts), rare
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id`, the `add_base_scores` columns, and the language model scores.

    `score` is the log10 probability of the whole text, `n_bytes` its normalized length, and
    `bits_per_byte` its encoding cost. A null or empty text is scored as just the end-of-text
    marker. Duplicate rows get equal scores, and other columns are ignored.
    """
    counts = model.counts
    weights = model.weights
    bit_costs = model.bits
    common_vocab = model.unigrams.common

    def score_batches(
        context_counts: ContextCounts, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        mixer = ContextMixer(context_counts, weights, bit_costs)
        vocab = BroadcastVocabulary(*common_vocab.value)
        for rows, texts in iter_text_chunks(batches):
            n_bytes = np.zeros(len(texts), np.int64)
            n_bits = np.zeros(len(texts))
            for windows, starts, lengths, text_indices in _iter_text_segments(texts):
                np.add.at(n_bytes, text_indices, lengths)
                np.add.at(
                    n_bits,
                    text_indices,
                    compute_code_lengths(mixer, windows, starts, lengths),
                )
            columns = {"doc_id": rows["doc_id"], "n_bytes": n_bytes, "n_bits": n_bits}
            yield pa.record_batch(columns | vocab.look_up(texts))

    def score_group(context_counts: ContextCounts, group: pa.Table) -> pa.Table:
        return pa.Table.from_batches(score_batches(context_counts, group.to_batches()))

    schema = f"doc_id long, n_bytes long, n_bits double, {LOOKUP_SCHEMA}"
    docs = docs.select(col("doc_id").cast("bigint"), "text")
    with scratch_space(docs.sparkSession) as materialize:
        if model.rare is None:
            scored = map_texts(
                docs, lambda batches: score_batches(counts.value, batches), schema
            )
        else:
            groups = materialize(_group_with_missing_contexts(docs, counts))
            missing_contexts = groups.select(
                "group", explode("wanted").alias("context")
            )
            rare_counts = materialize(join_rare_contexts(missing_contexts, model.rare))
            scored = apply_with_counts(
                groups.drop("wanted"), counts, rare_counts, score_group, schema
            )
        scored = stage(scored.withColumn("row_id", monotonically_increasing_id()))
    return add_base_scores(scored, "row_id", model.unigrams).select(
        "doc_id",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        (col("n_bits") * -math.log10(2)).alias("score"),
        "n_bytes",
        (col("n_bits") / col("n_bytes")).alias("bits_per_byte"),
    )


class _TextSegments(NamedTuple):
    """Text segments as ranges of `windows`, with the index of each one's text in `owners`."""

    windows: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray


def _iter_text_segments(texts: list[bytes]) -> Iterator[_TextSegments]:
    """Yield one window per byte of normalized text, in chunks of about `CHUNK_BYTES` windows."""
    normalized = [
        _MULTI_SPACE_PATTERN.sub(b" ", normalize_ascii(text) + b" ").lstrip(b" ")
        + b"\n"
        for text in texts
    ]
    view = sliding_uint64_view(
        _CONTEXT_PADDING.join([b"", *normalized, _CONTEXT_PADDING])
    )
    text_offsets = lengths_to_offsets(
        [len(text) + CONTEXT_BYTES for text in normalized]
    )
    text_indices, starts, lengths = np.array(
        [
            (text_index, text_start + offset, min(len(text) - offset, _SEGMENT_BYTES))
            for text_index, (text, text_start) in enumerate(
                zip(normalized, text_offsets.tolist())
            )
            for offset in range(0, len(text), _SEGMENT_BYTES)
        ]
    ).T
    for lo, hi in iter_chunk_ranges(
        np.append(starts, text_offsets[-1]), CHUNK_BYTES * 5 // 4
    ):
        chunk = slice(lo, hi)
        windows = view[starts[lo] : starts[hi - 1] + lengths[hi - 1]] & _WINDOW_MASK
        yield _TextSegments(
            windows, starts[chunk] - starts[lo], lengths[chunk], text_indices[chunk]
        )


def _count_windows(texts: DataFrame) -> DataFrame:
    """Return each distinct byte window as a `key`, with its `count`."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return count_keys(
            np.concatenate(
                [
                    segments.windows[start : start + n]
                    for start, n in zip(segments.starts, segments.lengths)
                ]
            )
            for _, chunk in iter_text_chunks(batches)
            for segments in _iter_text_segments(chunk)
        )

    partial_counts = map_texts(texts, count_partition, "key long, count long")
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def _find_missing_contexts(shards: DataFrame, counts: Broadcast) -> DataFrame:
    """Return each `context` that a `group` of windows needs but that is missing from `counts`."""

    def find_missing(shard: pa.Table) -> pa.Table:
        keys = counts.value.lacking(shard["key"].to_numpy().view(np.uint64))
        return pa.table(
            {"group": pa.repeat(shard["group"][0], len(keys)), "context": keys}
        )

    return shards.groupBy("group").applyInArrow(
        find_missing, "group long, context long"
    )


def _group_with_missing_contexts(docs: DataFrame, counts: Broadcast) -> DataFrame:
    """Assign each chunk a `group` id, listing its contexts missing from `counts` on its first row."""

    def assign_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_group_id = TaskContext.get().partitionId() << 32
        for group_id, (rows, texts) in enumerate(
            iter_text_chunks(batches), first_group_id
        ):
            missing = [
                counts.value.lacking(segments.windows)
                for segments in _iter_text_segments(texts)
            ]
            keys = pd.unique(np.concatenate(missing))
            yield pa.record_batch(
                {
                    "group": np.full(len(texts), group_id, np.int64),
                    "doc_id": rows["doc_id"],
                    "text": rows["text"],
                    "wanted": to_list_array(
                        keys, np.append(0, np.full(len(texts), len(keys)))
                    ),
                }
            )

    return map_texts(
        docs, assign_groups, "group long, doc_id long, text string, wanted array<long>"
    )


def _fit_and_average_weights(
    map_shards: Callable[..., DataFrame], initial_weights: np.ndarray
) -> np.ndarray:
    """Fit each shard from `initial_weights` and apply the precision-weighted average update."""

    def fit_shard(
        counts: ContextCounts, windows: np.ndarray, frequencies: np.ndarray
    ) -> np.ndarray:
        weights, precision = fit_mixer_weights(
            counts, initial_weights, windows, frequencies
        )
        return np.concatenate(
            [precision, precision @ (weights - initial_weights)[..., None]], axis=2
        )

    shape = (NUM_GATES, len(CONTEXT_ORDERS), len(CONTEXT_ORDERS) + 1)
    sums = _sum_over_shards(map_shards, math.prod(shape), fit_shard).reshape(shape)
    return (
        initial_weights
        + np.linalg.solve(sums[..., :-1] + np.eye(len(CONTEXT_ORDERS)), sums[..., -1:])[
            ..., 0
        ]
    )


def _sum_over_shards(
    map_shards: Callable[..., DataFrame],
    size: int,
    shard_fn: Callable[[ContextCounts, np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Apply `shard_fn` to each shard's windows and counts, and sum its `size` values elementwise."""

    def process_shard(counts: ContextCounts, shard: pa.Table) -> pa.Table:
        windows = shard["key"].to_numpy().view(np.uint64)
        order = np.lexsort(
            [windows, mix64(windows << np.uint64(64 - 8 * CONTEXT_BYTES))]
        )
        frequencies = shard["count"].to_numpy().astype(np.float64)
        values = shard_fn(counts, windows[order], frequencies[order])
        return pa.table({"place": np.arange(size), "value": values.ravel()})

    totals = np.zeros(size)
    shard_results = map_shards(process_shard, "place long, value double")
    for index, total in shard_results.groupBy("place").sum("value").collect():
        totals[index] = total
    return totals
