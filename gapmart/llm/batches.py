"""NumPy helpers for processing text within a task: chunking, tokenization and hashing."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACE_BYTE = 0x20
CHUNK_BYTES = 2 << 20

# Lowercases A-Z and maps every ASCII whitespace character to a space.
_NORMALIZE_TABLE = bytes(
    SPACE_BYTE if 0x09 <= byte <= 0x0D else byte for byte in range(256)
).lower()

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


class HashedTokens(NamedTuple):
    """64-bit token hashes for a batch of texts; text i spans `bounds[i]:bounds[i + 1]`."""

    hashes: np.ndarray
    bounds: np.ndarray


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Split batches into chunks of about `CHUNK_BYTES` of text; yield each with its UTF-8 texts.

    This bounds a task's memory use. An oversized text gets its own chunk; null is treated as empty.
    """
    for batch in batches:
        texts = batch[column].cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][
            : len(texts) + 1
        ]
        for start, end in iter_chunk_ranges(offsets, CHUNK_BYTES):
            yield batch[start:end], [
                text or b"" for text in texts[start:end].to_pylist()
            ]


def iter_chunk_ranges(offsets: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield index ranges of consecutive items totalling at most `max_size`, or of a single item."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield start, end
        start = end


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a view whose element i is `data[i:i + 8]` read as a little-endian uint64."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def normalize_ascii(text: bytes) -> bytes:
    """Lowercase A-Z and replace all ASCII whitespace with spaces."""
    return text.translate(_NORMALIZE_TABLE)


def hash_words(texts: list[bytes]) -> HashedTokens:
    """Tokenize on ASCII whitespace, lowercase A-Z, and hash each word in full."""
    data = normalize_ascii(b" ".join([b"", *texts, b" " * 8]))
    in_word = np.frombuffer(data, np.uint8) != SPACE_BYTE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    view = sliding_uint64_view(data)

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        unused_bits = (64 - 8 * np.minimum(remaining, 8)).view(np.uint64)
        return mix64(
            (view[positions] << unused_bits)
            + remaining.view(np.uint64) * _GOLDEN_RATIO_64
        )

    hashes = hash_blocks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    if len(long_words):
        extra_blocks = (lengths[long_words] - 1) >> 3
        block_offsets = lengths_to_offsets(extra_blocks)
        word_idx = np.repeat(long_words, extra_blocks)
        byte_offsets = 8 * (
            np.arange(block_offsets[-1])
            - np.repeat(block_offsets[:-1], extra_blocks)
            + 1
        )
        extra_hashes = hash_blocks(
            starts[word_idx] + byte_offsets, lengths[word_idx] - byte_offsets
        )
        hashes[long_words] += np.add.reduceat(extra_hashes, block_offsets[:-1])
    return HashedTokens(
        hashes,
        np.searchsorted(starts, lengths_to_offsets([len(text) + 1 for text in texts])),
    )


def hash_shingles(words: HashedTokens, width: int) -> HashedTokens:
    """Hash each text's `width`-word shingles. A shorter text with any words yields one shingle."""
    word_counts = np.diff(words.bounds)
    padded = np.concatenate([words.hashes, np.zeros(width, np.uint64)])
    rolling_hashes = np.zeros(len(words.hashes), np.uint64)
    for i in range(width):
        rolling_hashes = (
            rolling_hashes * _GOLDEN_RATIO_64 + padded[i : i + len(rolling_hashes)]
        )

    short_texts = np.flatnonzero((word_counts > 0) & (word_counts < width))
    short_hashes = np.zeros(len(short_texts), np.uint64)
    for i in range(width):
        short_hashes = short_hashes * _GOLDEN_RATIO_64 + padded[
            words.bounds[short_texts] + i
        ] * (i < word_counts[short_texts])
    rolling_hashes[words.bounds[short_texts]] = short_hashes

    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    offsets = lengths_to_offsets(shingle_counts)
    starts = np.arange(offsets[-1]) + np.repeat(
        words.bounds[:-1] - offsets[:-1], shingle_counts
    )
    return HashedTokens(mix64(rolling_hashes[starts]), offsets)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def count_keys(
    chunks: Iterable[np.ndarray], max_keys: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate 64-bit keys within a task into partial `key`, `count` rows for Spark to sum."""
    keys = np.empty(0, np.int64)
    counts = np.empty(0, np.int64)
    for chunk in chunks:
        new_keys, new_counts = np.unique(chunk.view(np.int64), return_counts=True)
        all_keys = np.concatenate([keys, new_keys])
        order = np.argsort(all_keys, kind="stable")
        keys, group_starts = np.unique(all_keys[order], return_index=True)
        counts = np.add.reduceat(
            np.concatenate([counts, new_counts])[order], group_starts
        )
        if len(keys) > max_keys:
            yield pa.record_batch({"key": keys, "count": counts})
            keys, counts = keys[:0], counts[:0]
    yield pa.record_batch({"key": keys, "count": counts})
