"""Language-agnostic document statistics for text quality filtering, computed per chunk of texts."""

import string

import numpy as np

from gapmart.llm.batches import HashedTokens, hash_shingles, hash_words

_BYTE_CLASSES = {
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "blank": b" \t\r\v\f",
    "line_break": b"\n",
    "full_stop": b".",
    "pause": b",;:",
    "exclamation": b"!?",
    "symbol": b"#*$%&@^~=+_\\",
    "markup": b"|<>{}[]/",
    "quote": b"\"'`()-",
    "non_ascii": bytes(range(0x80, 0x100)),
}
_CLASS_NAMES = (*_BYTE_CLASSES, "control")
_BYTE_CLASS_TABLE = bytes(
    next(
        (i for i, members in enumerate(_BYTE_CLASSES.values()) if byte in members),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)
_SENTENCE_ENDS = tuple(end.encode() for end in '.!?"。')
_REPEAT_NGRAM_SIZES = (1, 2, 5)


def compute_text_statistics(texts: list[bytes]) -> np.ndarray:
    """Return one row of finite feature values per text; an empty text yields all zeros."""
    n_bytes = np.array([len(text) for text in texts])
    words = hash_words(texts)
    n_words = np.diff(words.bounds)
    class_counts = np.array([_count_byte_classes(text) for text in texts])
    noise_indices = [
        _CLASS_NAMES.index(name)
        for name in ("exclamation", "symbol", "markup", "control")
    ]
    features = [
        np.log1p(n_bytes),
        np.log1p(n_words),
        _safe_ratio(n_bytes, n_words),
        _safe_ratio(class_counts, n_bytes[:, None]),
        _safe_ratio(class_counts[:, noise_indices].sum(axis=1), n_words),
        _safe_ratio(_count_consecutive_duplicates(words), n_words),
        *[
            _compute_repetition_ratios(hash_shingles(words, n))
            for n in _REPEAT_NGRAM_SIZES
        ],
        np.array([_compute_line_statistics(text) for text in texts]),
    ]
    return np.column_stack(features).astype(np.float32)


def _count_byte_classes(text: bytes) -> np.ndarray:
    class_ids = np.frombuffer(text.translate(_BYTE_CLASS_TABLE), np.uint8)
    return np.bincount(class_ids, minlength=len(_CLASS_NAMES))


def _count_consecutive_duplicates(words: HashedTokens) -> np.ndarray:
    """Count the words in each text that equal the preceding word."""
    text_indices = _token_text_indices(words)
    is_duplicate = (words.hashes[1:] == words.hashes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    return np.bincount(text_indices[1:][is_duplicate], minlength=len(words.bounds) - 1)


def _compute_repetition_ratios(shingles: HashedTokens) -> np.ndarray:
    """Return each text's fraction of duplicate shingles, overall and for the most frequent one."""
    totals = np.diff(shingles.bounds)
    index_bits = len(totals).bit_length()
    key_prefix = _token_text_indices(shingles).view(np.uint64) << np.uint64(
        64 - index_bits
    )
    keys, counts = np.unique(
        key_prefix | shingles.hashes >> np.uint64(index_bits), return_counts=True
    )
    text_indices = (keys >> np.uint64(64 - index_bits)).view(np.int64)
    max_repeats = np.zeros(len(totals), np.int64)
    np.maximum.at(max_repeats, text_indices, counts - 1)
    repeats = totals - np.bincount(text_indices, minlength=len(totals))
    return _safe_ratio(np.column_stack([repeats, max_repeats]), totals[:, None])


def _compute_line_statistics(text: bytes) -> list[float]:
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    if not lines:
        return [0.0] * 4
    distinct_lines = set(lines)
    total_bytes = sum(map(len, lines))
    return [
        total_bytes / len(lines),
        1 - len(distinct_lines) / len(lines),
        1 - sum(map(len, distinct_lines)) / total_bytes,
        sum(line.endswith(_SENTENCE_ENDS) for line in lines) / len(lines),
    ]


def _token_text_indices(tokens: HashedTokens) -> np.ndarray:
    return np.repeat(np.arange(len(tokens.bounds) - 1), np.diff(tokens.bounds))


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
