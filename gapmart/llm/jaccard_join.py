"""Exact Jaccard similarity self-join on word shingles, using grouped prefix filtering.

Shingles are globally ordered, rarest first. Two sets that meet the threshold must share a shingle
in their prefixes. Documents with the same prefix and size behave identically under every filter, so
they are collapsed into a group. Group pairs are pruned by the size and position filters, and only
the remaining candidates are expanded into member pairs and verified (Bouros, Ge and Mamoulis,
"Spatio-textual similarity joins", 2012).

Each text becomes its set of distinct `width`-word shingles, after splitting on ASCII whitespace and
lowercasing A-Z. A text with fewer words is a single shingle. A null or blank text has an empty set
and never matches. Shingles are compared as 58-bit hashes. Only `doc_id` and `text` are read. Rows
that share an id are treated as one document with the matches of all its texts, and a null id never
matches.
"""

import hashlib
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    bit_count,
    bit_or,
    bitwise_not,
    bool_or,
    coalesce,
    col,
    count,
    expr,
    floor,
    getbit,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
    max_by,
    posexplode,
    sequence,
    shiftright,
    size,
    struct,
    when,
    zeroifnull,
)

from gapmart.llm.batches import (
    HashedTokens,
    lengths_to_offsets,
    hash_shingles,
    hash_words,
    to_list_array,
    iter_text_chunks,
)
from gapmart.llm.rows import disable_broadcast, map_texts
from gapmart.operators.joins import (
    balanced_lookup,
    materialize_with_stats,
    prepare_lookup_table,
)
from gapmart.operators.linking import (
    replace_with_parent,
    find_component_roots,
    normalize_edges,
)
from gapmart.operators.staging import scratch_space, stage

# A token packs a shingle hash (low bits) with its frequency level, the log of its repeat count.
_HASH_BITS = 58
_MAX_FREQUENCY_LEVEL = 31
_FREQUENCY_TABLE_SLOTS = 1 << 23

# Repeats are counted within blocks of this many shingles.
_BLOCK_SHINGLES = 4 << 20

# A set's bitmap has at least one 64-bit word per this many shingles.
_SHINGLES_PER_WORD = 32


class SimilarityJoinResult(NamedTuple):
    """Result of a similarity join, with exact duplicates collapsed to one representative.

    `pairs` has `high`, `low` and `similarity` for all matching representatives of distinct sets.
    `membership` has each row's `doc_id`, `n_shingles`, `representative` (the lowest id with the
    same set) and `n_links` (the number of other rows it matches).
    """

    pairs: DataFrame
    membership: DataFrame


def find_near_duplicate_components(
    docs: DataFrame, percent: int = 75, width: int = 5
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (its component's lowest id).

    Documents are connected if their Jaccard similarity is at least `percent` / 100. Each group is
    first compared with one central group per prefix shingle, which connects a cluster of
    near-duplicates in linear time. All candidate pairs that still span different components are
    then verified, so no edge that could change a component is missed.
    """
    with scratch_space(docs.sparkSession) as materialize:
        index = _PrefixIndex(docs, percent, width, materialize)
        seed_pairs = materialize(index.central_pairs())
        edges = index.verified(seed_pairs).select("high", "low")
        roots = find_component_roots(edges)

        assignments = materialize(
            replace_with_parent(index.cells("member"), roots, "component")
        )
        candidates = index.pairs_across_groups(assignments).union(
            index.pairs_within_groups(assignments)
        )
        cross_edges = index.verified(
            materialize(candidates.subtract(seed_pairs))
        ).select("high", "low")
        if not cross_edges.isEmpty():
            cross_edges = replace_with_parent(
                replace_with_parent(cross_edges, roots, "high"), roots, "low"
            )
            merged_roots = find_component_roots(
                normalize_edges(cross_edges, "high", "low")
            )
            assignments = replace_with_parent(assignments, merged_roots, "component")

        duplicates = assignments.filter(
            (col("copies") > 1) | (col("component") != col("member"))
        )
        joined = balanced_lookup(
            index.rows, duplicates.select("set_key", "component"), ["set_key"]
        )
        component = coalesce("component", "doc_id").alias("component_id")
        return stage(joined.select("doc_id", "n_shingles", component))


def find_similar_pairs(
    docs: DataFrame, percent: int = 75, width: int = 5
) -> SimilarityJoinResult:
    """Return all matching pairs of distinct sets, and each document's match count.

    A cluster of n near-duplicates yields about n * n / 2 pairs. If only the clusters are needed,
    use `find_near_duplicate_components` to avoid that cost.
    """
    with scratch_space(docs.sparkSession) as materialize:
        index = _PrefixIndex(docs, percent, width, materialize)
        inter_group = index.pairs_across_groups(index.cells("group"))
        intra_group = index.pairs_within_groups(index.cells("member"))
        pairs = stage(
            index.verified(materialize(inter_group.union(intra_group).distinct()))
        )

        sets = index.members.select("set_key", "member", "copies")
        symmetric_pairs = pairs.select("high", "low").union(pairs.select("low", "high"))
        neighbors = balanced_lookup(
            symmetric_pairs.toDF("own", "member"), sets, ["member"]
        )
        degrees = neighbors.groupBy(col("own").alias("member")).agg(
            F.sum("copies").alias("others")
        )
        joined = balanced_lookup(
            index.rows, sets.join(degrees, "member", "left"), ["set_key"]
        )
        membership = joined.select(
            "doc_id",
            "n_shingles",
            coalesce("member", "doc_id").alias("representative"),
            (zeroifnull(col("copies") - 1) + zeroifnull("others")).alias("n_links"),
        )
        return SimilarityJoinResult(pairs, stage(membership))


class _PrefixIndex:
    """Intermediate tables for one join. Members and groups are keyed by their lowest document id.

    `rows`: each input row's `doc_id`, `n_shingles` and `set_key`.
    `members`: each distinct set, with its `copies`, its `group` and whether it is `alone` in it.
    `postings`: each prefix `token` that a `group` may share with another, with the group's `size`
    and its `reach`, the largest set size it can match if this is the first shared token.
    """

    def __init__(
        self,
        docs: DataFrame,
        percent: int,
        width: int,
        materialize: Callable[[DataFrame], DataFrame],
    ):
        if not 0 < percent <= 100 or width < 1:
            raise ValueError("percent must be from 1 to 100, and width at least 1")
        self._percent = percent
        self._width = width
        self._keep = materialize
        self._texts = docs.select(col("doc_id").cast("bigint"), "text")
        self._levels = docs.sparkSession.sparkContext.broadcast(
            _levels(self._texts, width)
        )

        signatures = materialize(self._signatures())
        is_matchable = (col("size") > 0) & isnotnull("doc_id")
        set_key = when(is_matchable, col("set_key")).alias("set_key")
        self.rows = signatures.select(
            "doc_id", col("size").alias("n_shingles"), set_key
        )
        self._bitmaps = signatures.select(
            "doc_id", struct("size", "bitmap").alias("summary")
        )

        by_set = signatures.filter(is_matchable).groupBy("set_key", "group_key")
        sets = materialize(
            by_set.agg(F.min("doc_id").alias("member"), count("*").alias("copies"))
        )
        min_member = F.min("member").alias("group")
        groups = sets.groupBy("group_key").agg(min_member, count("*").alias("n"))
        grouped = balanced_lookup(sets, groups.filter(col("n") > 1), ["group_key"])
        group = coalesce("group", "member").alias("group")
        is_singleton = isnull("group").alias("alone")
        self.members = materialize(
            grouped.select("set_key", "member", "copies", is_singleton, group)
        )

        redundant_ids = (
            signatures.filter(is_matchable)
            .select("doc_id")
            .subtract(self.members.select("group"))
        )
        representatives = signatures.filter(is_matchable).join(
            prepare_lookup_table(redundant_ids), "doc_id", "left_anti"
        )
        self.postings = materialize(self._postings(representatives))

    def cells(self, component_col: str) -> DataFrame:
        """Return each `member` and its `group`, with `component` set from one of those columns."""
        return self.members.withColumn("component", col(component_col))

    def central_pairs(self) -> DataFrame:
        """Pair members with their representative, and groups with each token's most central group.

        The earlier a token appears in a prefix, the fewer shingles are unique to that group.
        """
        centrality = struct(col("reach") / col("size"), bitwise_not("group"))
        center = max_by(struct(*_alias_as_other("group", "size", "reach")), centrality)
        centers = self.postings.groupBy("token").agg(
            center.alias("it"), count("*").alias("n")
        )
        centers = centers.filter(col("n") > 1).select("token", "it.*")
        joined = balanced_lookup(
            self.postings, disable_broadcast(centers), ["token"], "inner"
        )
        pairs = joined.filter(_passes_size_and_position_filters()).select(
            "group", "other_group"
        )
        return normalize_edges(
            pairs.union(self.members.select("group", "member")), *pairs.columns
        )

    def pairs_across_groups(self, assignments: DataFrame) -> DataFrame:
        """Return member pairs from different groups and components whose groups pass the filters.

        Each posting is checked against a component's aggregate bounds before it is joined to that
        component's postings, so groups in the same component are never joined to each other.
        """
        non_singletons = assignments.filter(
            ~col("alone") | (col("component") != col("group"))
        )
        group_components = non_singletons.select("group", "component").distinct()
        postings = balanced_lookup(self.postings, group_components, ["group"])
        postings = self._keep(
            postings.withColumn("component", coalesce("component", "group"))
        )
        # The smaller set of a pair must have a `reach` of at least its own size.
        smaller = postings.filter(col("reach") >= col("size"))
        smaller = smaller.select(
            "token", *_alias_as_other("component", "group", "size", "reach")
        )
        join_keys = ["token", "other_component"]
        bounds = smaller.groupBy(*join_keys).agg(
            F.min("other_size").alias("other_size"),
            F.max("other_reach").alias("other_reach"),
        )
        is_candidate = _passes_size_and_position_filters() & (
            col("other_size") <= col("size")
        )

        probes = balanced_lookup(
            postings, disable_broadcast(bounds), ["token"], "inner"
        )
        probes = probes.filter(
            is_candidate & (col("component") != col("other_component"))
        )
        probes = self._keep(probes.drop("other_size", "other_reach"))
        probed = balanced_lookup(
            smaller, probes.select(*join_keys).distinct(), join_keys, "left_semi"
        )
        joined = balanced_lookup(probes, probed, join_keys, "inner")
        return self._expanded(
            joined.filter(is_candidate & (col("group") != col("other_group"))),
            assignments,
        )

    def pairs_within_groups(self, assignments: DataFrame) -> DataFrame:
        """Return member pairs that share a group but belong to different components."""
        group_components = (
            assignments.filter(~col("alone")).select("group", "component").distinct()
        )
        joined = balanced_lookup(
            group_components,
            group_components.toDF("group", "other_component"),
            ["group"],
            "inner",
        )
        component_pairs = joined.filter(col("component") < col("other_component"))
        return self._expanded(
            component_pairs.withColumn("other_group", col("group")), assignments
        )

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return the (`high`, `low`) pairs that meet the threshold, with their `similarity`.

        Full shingle sets are several times larger than the prefixes, so they are built only here,
        and only for pairs that pass the bitmap filter. The Hamming distance between two bitmaps is
        a lower bound on the size of the sets' symmetric difference.
        """
        left, right = col("ours"), col("theirs")
        distance = _bitmap_hamming_distance(left.bitmap, right.bitmap)
        total_size = left.size + right.size
        passes_bitmap_filter = (100 + self._percent) * distance <= (
            100 - self._percent
        ) * total_size
        if not pairs.isEmpty():
            with_bitmaps = _join_pair_summaries(
                pairs, self._keep(_with_pair_roles(self._bitmaps, pairs))
            )
            pairs = self._keep(
                with_bitmaps.filter(passes_bitmap_filter).select("high", "low")
            )
        if pairs.isEmpty():
            return pairs.withColumn("similarity", lit(1.0))

        with_sets = _join_pair_summaries(
            pairs, self._keep(self._sets(_with_pair_roles(self._texts, pairs)))
        )
        sizes = with_sets.select(
            "high",
            "low",
            size(array_intersect("ours", "theirs")).cast("bigint").alias("shared"),
            (size("ours") + size("theirs")).alias("total"),
        )
        intersection = col("shared")
        union = col("total") - col("shared")
        matches = self._keep(sizes).filter(100 * intersection >= self._percent * union)
        return matches.select("high", "low", (intersection / union).alias("similarity"))

    def _expanded(self, pairs: DataFrame, assignments: DataFrame) -> DataFrame:
        left_keys = ["group", "component"]
        right_keys = ["other_group", "other_component"]
        pairs = self._keep(pairs.select(*left_keys, *right_keys).distinct())
        members = materialize_with_stats(
            assignments.filter(~col("alone")).select(*left_keys, "member")
        )
        for keys in (left_keys, right_keys):
            pairs = balanced_lookup(pairs, members.renamed(*keys, "member"), keys)
            pairs = pairs.withColumn(keys[0], coalesce("member", keys[0])).drop(
                "member"
            )
        return normalize_edges(pairs, "group", "other_group")

    def _postings(self, representatives: DataFrame) -> DataFrame:
        tokens = representatives.select(
            "doc_id", "size", posexplode("prefix").alias("place", "token")
        )
        percent = self._percent
        reach = expr(f"(size - place) * {100 + percent} DIV {percent} - size AS reach")
        postings = tokens.select("token", col("doc_id").alias("group"), "size", reach)
        # Most tokens occur only once, or too late in every prefix for the smaller set of a pair. A
        # level-0 token never repeats within a block, so its window partition is small.
        is_rare = shiftright("token", _HASH_BITS) == 0
        token_window = Window.partitionBy("token")
        is_early = bool_or(col("reach") >= col("size")).over(token_window)
        can_match = (count("*").over(token_window) > 1) & is_early
        rare_postings = (
            postings.filter(is_rare)
            .withColumn("keep", can_match)
            .filter("keep")
            .drop("keep")
        )
        return rare_postings.union(postings.filter(~is_rare))

    def _signatures(self) -> DataFrame:
        levels = self._levels
        width = self._width
        percent = self._percent

        def compute_signatures(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows, texts in iter_text_chunks(batches):
                sets = _build_token_sets(texts, width, levels.value)
                sizes = np.array([len(tokens) for tokens in sets], np.int64)
                prefix_lengths = sizes * (100 - percent) // 100 + 1
                prefixes = [
                    tokens[:length] for tokens, length in zip(sets, prefix_lengths)
                ]
                yield pa.record_batch(
                    {
                        "doc_id": rows["doc_id"],
                        "size": sizes,
                        "set_key": [_digest(tokens) for tokens in sets],
                        "group_key": [
                            _digest(np.append(*key_parts))
                            for key_parts in zip(prefixes, sizes)
                        ],
                        "prefix": _pack_list_array(prefixes),
                        "bitmap": _bitmaps(sets, sizes),
                    }
                )

        key_schema = "doc_id long, size long, set_key binary, group_key binary"
        return map_texts(
            self._texts,
            compute_signatures,
            f"{key_schema}, prefix array<long>, bitmap array<long>",
        )

    def _sets(self, docs: DataFrame) -> DataFrame:
        levels, width = self._levels, self._width

        def build_shingle_sets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows, texts in iter_text_chunks(batches):
                tokens = _pack_list_array(_build_token_sets(texts, width, levels.value))
                yield rows.drop_columns("text").append_column("summary", tokens)

        return map_texts(
            docs, build_shingle_sets, "doc_id long, roles int, summary array<long>"
        )


def _levels(texts: DataFrame, width: int) -> np.ndarray:
    """Build a fixed-size table of shingle frequency levels, indexed by hash slot.

    Every text is scanned, but only shingles that repeat within a block are shuffled. Any token
    order gives the same matches; ordering by frequency keeps boilerplate out of the prefixes.
    """

    def flush_block(block: list[np.ndarray]) -> pa.RecordBatch:
        hashes = np.concatenate(block)
        block.clear()
        hashes.sort()
        duplicates = hashes[1:][hashes[1:] == hashes[:-1]]
        slots, counts = np.unique(
            duplicates % _FREQUENCY_TABLE_SLOTS, return_counts=True
        )
        return pa.record_batch({"slot": slots.astype(np.int32), "repeats": counts})

    def count_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = []
        for _, chunk in iter_text_chunks(batches):
            block.append(
                np.concatenate(
                    _sort_and_deduplicate_tokens(_hash_text_shingles(chunk, width))
                )
            )
            if sum(map(len, block)) >= _BLOCK_SHINGLES:
                yield flush_block(block)
        if block:
            yield flush_block(block)

    level = least(floor(log2(F.sum("repeats"))) + 1, lit(_MAX_FREQUENCY_LEVEL)).cast(
        "tinyint"
    )
    slot_counts = map_texts(
        texts.select("text"), count_repeats, "slot int, repeats long"
    )
    slot_levels = slot_counts.groupBy("slot").agg(level.alias("level")).toArrow()
    levels = np.zeros(_FREQUENCY_TABLE_SLOTS, np.int8)
    levels[slot_levels["slot"].to_numpy()] = slot_levels["level"].to_numpy()
    return levels


def _hash_text_shingles(texts: list[bytes], width: int) -> HashedTokens:
    hashes, offsets = hash_shingles(hash_words(texts), width)
    return HashedTokens((hashes >> np.uint64(64 - _HASH_BITS)).view(np.int64), offsets)


def _build_token_sets(
    texts: list[bytes], width: int, levels: np.ndarray
) -> list[np.ndarray]:
    hashes, offsets = _hash_text_shingles(texts, width)
    level = levels[hashes & (_FREQUENCY_TABLE_SLOTS - 1)].astype(np.int64)
    return _sort_and_deduplicate_tokens(
        HashedTokens(hashes | (level << _HASH_BITS), offsets)
    )


def _sort_and_deduplicate_tokens(tokens: HashedTokens) -> list[np.ndarray]:
    values = tokens.hashes
    spans = list(pairwise(tokens.bounds.tolist()))
    for start, end in spans:
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[tokens.bounds] = True
    return [values[start:end][is_first[start:end]] for start, end in spans]


def _bitmaps(sets: list[np.ndarray], sizes: np.ndarray) -> pa.ListArray:
    """Build an XOR bitmap per set: a power-of-two number of words, one bit flipped per token."""
    lengths = 1 << np.ceil(np.log2(sizes // _SHINGLES_PER_WORD + 1)).astype(np.int64)
    offsets = lengths_to_offsets(lengths)
    tokens = np.concatenate(sets)
    words = np.zeros(offsets[-1], np.int64)
    word_indices = np.repeat(offsets[:-1], sizes) + (
        tokens >> 6 & np.repeat(lengths - 1, sizes)
    )
    np.bitwise_xor.at(words, word_indices, 1 << (tokens & 63))
    return to_list_array(words, offsets)


def _bitmap_hamming_distance(left: Column, right: Column) -> Column:
    """Return the Hamming distance after XOR-folding the longer bitmap to the shorter's length."""
    length = least(size(left), size(right))
    zero = lit(0).cast("bigint")

    def fold_word(bitmap: Column, index: Column) -> Column:
        indices = sequence(index, size(bitmap) - 1, length)
        return aggregate(indices, zero, lambda acc, i: acc.bitwiseXOR(bitmap[i]))

    def add_word_distance(acc: Column, index: Column) -> Column:
        return acc + bit_count(
            fold_word(left, index).bitwiseXOR(fold_word(right, index))
        )

    return aggregate(sequence(lit(0), length - 1), zero, add_word_distance)


def _with_pair_roles(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the documents in `pairs` with a `roles` bitmask: bit 0 for `high`, bit 1 for `low`."""
    endpoints = pairs.select(posexplode(F.array("high", "low")).alias("end", "doc_id"))
    roles = endpoints.groupBy("doc_id").agg(bit_or(col("end") + 1).alias("roles"))
    return docs.join(prepare_lookup_table(roles), "doc_id")


def _join_pair_summaries(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Join each pair to the `summary` of both its documents, as `ours` and `theirs`."""
    joined = pairs
    for bit, (id_col, summary_col) in enumerate([("high", "ours"), ("low", "theirs")]):
        side = docs.filter(getbit("roles", lit(bit)) == 1).select("doc_id", "summary")
        joined = balanced_lookup(
            joined,
            disable_broadcast(side.toDF(id_col, summary_col)),
            [id_col],
            "inner",
            pairs,
        )
    return joined


def _digest(tokens: np.ndarray) -> bytes:
    return hashlib.sha256(tokens).digest()[:16]


def _pack_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    return to_list_array(
        np.concatenate(arrays), lengths_to_offsets([len(array) for array in arrays])
    )


def _alias_as_other(*columns: str) -> list[Column]:
    return [col(name).alias(f"other_{name}") for name in columns]


def _passes_size_and_position_filters() -> Column:
    """Return a predicate that combines the size and position filters."""
    return (col("other_size") <= col("reach")) & (col("size") <= col("other_reach"))
