"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

Texts are normalised by lowercasing A-Z and treating all non-alphanumeric ASCII characters as word
separators. A window is an n-gram of `window` words from a benchmark text; a shorter text counts as
a single window. A document word is a hit if it falls within an occurrence of a window.

Indexing every window would store each benchmark word `window` times. To store each word only once,
items are split into consecutive blocks of half a window, so every window contains a complete block.
Block matches are then extended word by word to the surrounding windows, which keeps results exact.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import islice

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    collect_set,
    count,
    explode,
    flatten,
    get,
    lit,
    nvl,
    octet_length,
    pmod,
    sequence,
    sort_array,
    transform,
    xxhash64,
    zip_with,
)

from gapmart.llm.batches import SPACE_BYTE, iter_text_chunks
from gapmart.llm.expressions import bind_once
from gapmart.llm.rows import map_texts
from gapmart.operators.reshape import make_struct

# The automaton uses roughly 60 bytes of memory per byte of benchmark text.
MAX_AUTOMATON_TEXT_BYTES = 4 << 20

_WORD_PATTERN = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
_NORMALIZE_TABLE = bytes(
    byte if _WORD_PATTERN.match(chr(byte)) else SPACE_BYTE for byte in range(256)
).lower()
_MULTI_SPACE_PATTERN = re.compile(b"  +")

_SPAN_FIELDS = ("first_word", "end_word", "start", "end")
_SCAN_SCHEMA = (
    "doc_id long, text_key long, n_words long, item_ids array<string>, "
    "spans array<struct<first_word: long, end_word: long, start: long, end: long>>"
)


def find_benchmark_passages(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    item_columns: Sequence[str] = ("text",),
    window: int = 13,
    max_automaton_text_bytes: int = MAX_AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit` and the matched `item_ids` and `spans` for each document.

    `item_columns` lists the benchmark's text columns, such as question and answer; windows never
    cross columns. Item IDs are deduplicated and sorted as strings. Spans do not overlap, and give
    `start` (inclusive) and `end` (exclusive) as code point offsets into the original text.

    Documents are scanned once without a shuffle. If the benchmark is too large for one automaton,
    it is hash-partitioned, the documents are scanned once per partition, and the results are merged.

    Null texts and texts without words count as zero words in both inputs. Items with a null ID
    produce hits but are omitted from `item_ids`. Duplicate items have no effect; duplicate documents
    are preserved. Other columns are ignored.
    """
    item_text = explode(array(*item_columns)).alias("text")
    items_df = benchmark_df.select(col("item_id").cast("string"), item_text)
    items_df = items_df.dropna(subset="text").distinct()
    total_bytes = items_df.agg(F.sum(octet_length("text"))).first()[0] or 1
    num_partitions = math.ceil(total_bytes / max_automaton_text_bytes)
    partition_key = pmod(xxhash64("item_id", "text"), lit(num_partitions))

    text_key = xxhash64("text").alias("text_key")
    keyed_df = docs_df.select(col("doc_id").cast("bigint"), text_key, "text")
    scan_dfs = [
        _scan_documents(
            keyed_df,
            _BenchmarkMatcher(
                items_df.filter(partition_key == partition).collect(), window
            ),
        )
        for partition in range(num_partitions)
    ]
    matches_df = scan_dfs[0] if num_partitions == 1 else _merge_scan_results(scan_dfs)
    hit_count = aggregate(
        "spans", lit(0).cast("bigint"), lambda acc, s: acc + s.end_word - s.first_word
    )
    spans = transform("spans", lambda span: span.dropFields("first_word", "end_word"))
    return matches_df.select(
        "doc_id", "n_words", hit_count.alias("n_hit"), "item_ids", spans.alias("spans")
    )


def is_contaminated(min_hit_percent: int = 5) -> Column:
    """Flag `find_benchmark_passages` rows with hits covering at least `min_hit_percent`% of words."""
    return (col("n_hit") > 0) & (100 * col("n_hit") >= min_hit_percent * col("n_words"))


class _BenchmarkMatcher:
    """Aho-Corasick index of benchmark blocks, with each block's context words and source items."""

    def __init__(self, items: Iterable[tuple[str | None, str]], window: int):
        stride = (window + 1) // 2
        context_size = window - stride
        contexts_by_block = defaultdict(lambda: defaultdict(set))
        for item_id, text in items:
            words = _normalize_text(text.encode()).split(" ")[1:-1]
            if 0 < len(words) < window:
                contexts_by_block[" ".join(words)][(), (), len(words)].add(item_id)
                continue
            for start in range(0, len(words) - stride + 1, stride):
                end = start + stride
                before = tuple(reversed(words[max(start - context_size, 0) : start]))
                after = tuple(words[end : end + context_size])
                contexts_by_block[" ".join(words[start:end])][
                    before, after, window
                ].add(item_id)

        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self._blocks = []
        for block, contexts in contexts_by_block.items():
            self._automaton.add_word(f" {block} ", len(self._blocks))
            self._blocks.append(
                (len(block) + 1, block.count(" ") + 1, list(contexts.items()))
            )
        self._automaton.make_automaton()

    def search(self, text: str) -> tuple[list[str], list[list[int]]]:
        """Return the matched item IDs and merged word ranges for a normalised text."""
        item_ids = set()
        ranges = []
        prev_end = 0
        end_word = 0
        for end, block_index in self._automaton.iter(text) if self._blocks else ():
            end_word += text.count(" ", prev_end, end)
            prev_end = end
            length, n_words, contexts = self._blocks[block_index]
            for (before, after, min_words), context_item_ids in contexts:
                left = _count_matching_words_before(text, end - length, before)
                right = _count_matching_words_after(text, end + 1, after)
                if left + n_words + right >= min_words:
                    item_ids |= context_item_ids
                    ranges.append((end_word - n_words - left, end_word + right))
        return sorted(item_ids - {None}), _merge_ranges(ranges)


def _scan_documents(docs_df: DataFrame, matcher: _BenchmarkMatcher) -> DataFrame:
    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span_type = pa.struct([(name, pa.int64()) for name in _SPAN_FIELDS])
        for batch, texts in iter_text_chunks(batches):
            normalized_texts = [_normalize_text(text) for text in texts]
            item_ids, ranges = zip(*map(matcher.search, normalized_texts))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_key": batch["text_key"],
                    "n_words": [text.count(" ") - 1 for text in normalized_texts],
                    "item_ids": pa.array(item_ids, pa.list_(pa.string())),
                    "spans": pa.array(
                        list(map(_add_text_offsets, texts, ranges)), pa.list_(span_type)
                    ),
                }
            )

    return map_texts(docs_df, scan_batches, _SCAN_SCHEMA)


def _merge_scan_results(scan_dfs: list[DataFrame]) -> DataFrame:
    """Merge each document's item IDs and spans across scans, preserving duplicate documents."""
    grouped = reduce(DataFrame.union, scan_dfs).groupBy("doc_id", "text_key", "n_words")
    merged_df = grouped.agg(
        sort_array(array_distinct(flatten(collect_set("item_ids")))).alias("item_ids"),
        flatten(collect_set("spans")).alias("spans"),
        sequence(lit(1), (count("*") / len(scan_dfs)).cast("int")).alias("copies"),
    )

    def sort_boundaries(word_field: str, offset_field: str) -> Column:
        return sort_array(
            transform(
                "spans", lambda s: make_struct(word=s[word_field], at=s[offset_field])
            )
        )

    def merge_spans(boundaries: Column) -> Column:
        # With starts and ends sorted independently, a gap occurs where a start exceeds the previous end.
        starts, ends = boundaries[0], boundaries[1]
        merged_starts = F.filter(
            starts, lambda s, i: (i == 0) | (s.word > get(ends, i - 1).word)
        )
        merged_ends = F.filter(
            ends, lambda e, i: nvl(get(starts, i + 1).word, e.word + 1) > e.word
        )
        return zip_with(merged_starts, merged_ends, _build_span)

    spans = bind_once(
        array(
            sort_boundaries("first_word", "start"), sort_boundaries("end_word", "end")
        ),
        merge_spans,
    )
    return merged_df.withColumn("spans", spans).withColumn("copies", explode("copies"))


def _build_span(opening: Column, closing: Column) -> Column:
    return make_struct(
        first_word=opening.word, end_word=closing.word, start=opening.at, end=closing.at
    )


def _normalize_text(text: bytes) -> str:
    """Return the normalised words, joined and padded with single spaces, one character per byte."""
    return _MULTI_SPACE_PATTERN.sub(
        b" ", b" " + text.translate(_NORMALIZE_TABLE) + b" "
    ).decode("latin-1")


def _count_matching_words_before(text: str, end: int, words: Sequence[str]) -> int:
    for n_matched, word in enumerate(words):
        if not text.endswith(" " + word, 0, end):
            return n_matched
        end -= len(word) + 1
    return len(words)


def _count_matching_words_after(text: str, start: int, words: Sequence[str]) -> int:
    for n_matched, word in enumerate(words):
        if not text.startswith(word + " ", start):
            return n_matched
        start += len(word) + 1
    return len(words)


def _merge_ranges(ranges: list[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _add_text_offsets(
    text: bytes, ranges: list[list[int]]
) -> list[tuple[int, int, int, int]]:
    """Extend each word range with its start and end character offsets in the original text."""
    if not ranges:
        return []
    word_matches = _WORD_PATTERN.finditer(text.decode(errors="replace"))
    n_consumed = 0
    spans = []
    for start, end in ranges:
        first_match = next(islice(word_matches, start - n_consumed, None))
        last_match = (
            next(islice(word_matches, end - start - 2, None))
            if end - start > 1
            else first_match
        )
        spans.append((start, end, first_match.start(), last_match.end()))
        n_consumed = end
    return spans
