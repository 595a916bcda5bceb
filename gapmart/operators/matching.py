"""Fuzzy-match query strings against stored strings within an edit distance of 1.

Two strings are within one edit if and only if one equals the other with at most one character
deleted, or they are equal after both delete the character at the same position. Both sides
therefore generate these deletion variants and match on equality, with no pairwise comparison.

A string of n characters has n variants, so they are generated after the shuffle. A single edit
leaves either the first or the second half of a stored string unchanged, so it is enough to use
each half as a blocking key and generate variants of the remainder.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    isnotnull,
    isnull,
    least,
    left,
    length,
    lit,
    octet_length,
    overlay,
    right,
    sequence,
    sha2,
    when,
)

from gapmart.operators.joins import split_hot_keys
from gapmart.operators.staging import checkpoint
from gapmart.session import estimate_task_count

# Variants at least as long as a SHA-256 hex digest are compared by their digest.
_DIGEST_LENGTH = 64

# Strings are segmented into `head`, `rest` and `tail`. Rows with the same affixes form a block,
# which is processed in one task.
_AFFIX_COLUMNS = ("head", "tail")

# Blocks too large for one task, such as those sharing a company's legal suffix, are split again.
# After this many splits, their variants are shuffled instead.
_MAX_SPLIT_DEPTH = 2


def match_within_one_edit(
    queries: DataFrame, stored: DataFrame, text_col: str, key: str
) -> DataFrame:
    """Return the best stored `key` and its `distance` for each distinct string that has a match.

    The best match has the smallest edit distance (0 or 1), then the lowest key. No match is missed.
    A string of n characters generates about n rows, each of which takes O(n) time to build.
    """
    combined_df = queries.select(text_col, lit(True).alias("wanted")).unionByName(
        stored.select(text_col, key, lit(0).alias("distance")), allowMissingColumns=True
    )
    best_match_aggs = F.min(key).alias(key), F.min("distance").alias("distance")
    distinct_df = checkpoint(
        combined_df.dropna(subset=text_col)
        .groupBy(text_col)
        .agg(*best_match_aggs, F.max("wanted").alias("wanted"))
    )
    exact_matches = distinct_df.filter("wanted AND distance = 0").drop("wanted")
    # From here on, rows with a key are stored strings and rows with a null key are queries.
    segments = distinct_df.filter(col("wanted") | isnotnull(key)).select(
        *[lit("").alias(affix) for affix in _AFFIX_COLUMNS],
        col(text_col).alias("rest"),
        key
    )
    fuzzy_matches = _find_fuzzy_matches(segments, key).select(
        concat("head", "rest", "tail").alias(text_col), key, lit(1).alias("distance")
    )
    return exact_matches.union(fuzzy_matches).groupBy(text_col).agg(*best_match_aggs)


def _find_fuzzy_matches(
    segments: DataFrame, key: str, remaining_splits: int = _MAX_SPLIT_DEPTH
) -> DataFrame:
    """Return query rows with the keys of matches one edit away, always including the lowest key."""
    split_df = _split_segments(segments, key)
    row_count, variant_count = split_df.agg(
        count("*"), F.sum(length("rest") + 1)
    ).first()
    num_partitions = estimate_task_count(split_df.sparkSession, variant_count or 0)
    regular_df, hot_df = split_hot_keys(
        split_df, _AFFIX_COLUMNS, num_partitions, row_count
    )
    candidates = _filter_shared_blocks(
        regular_df.repartition(num_partitions, *_AFFIX_COLUMNS), key
    )
    matches = _match_variants(
        _generate_deletion_variants(candidates, "rest", "place"), key
    )
    if hot_df is None:
        return matches
    if remaining_splits > 1:
        return matches.union(_find_fuzzy_matches(hot_df, key, remaining_splits - 1))
    hot_variants = _generate_deletion_variants(hot_df, "rest", "place").repartition(
        num_partitions, "variant", *_AFFIX_COLUMNS
    )
    return matches.union(_match_variants(hot_variants, key))


def _split_segments(segments: DataFrame, key: str) -> DataFrame:
    """Emit each row with half of `rest` moved to `head`, and again with half moved to `tail`.

    The stored string determines the length of a half. It may be one character shorter or longer
    than the query, so queries try two lengths.
    """
    head, rest, tail, half_len, is_prefix = map(
        col, ["head", "rest", "tail", "half", "front"]
    )
    shorter_half, exact_half, longer_half = (
        ((length(rest) + delta) / 2).cast("int") for delta in (-1, 0, 1)
    )
    half_lengths = when(isnull(key), array(shorter_half, longer_half)).otherwise(
        array(exact_half)
    )
    remaining_len = length(rest) - half_len
    return (
        segments.withColumn("half", explode(half_lengths))
        .withColumn("front", explode(lit([True, False])))
        .select(
            when(is_prefix, concat(head, left(rest, half_len)))
            .otherwise(head)
            .alias("head"),
            when(is_prefix, right(rest, remaining_len))
            .otherwise(left(rest, remaining_len))
            .alias("rest"),
            when(is_prefix, tail)
            .otherwise(concat(right(rest, half_len), tail))
            .alias("tail"),
            key,
        )
    )


def _filter_shared_blocks(segments: DataFrame, key: str) -> DataFrame:
    """Keep only the blocks that contain both a stored string and a query."""
    block_window = Window.partitionBy(*_AFFIX_COLUMNS)
    is_stored = isnotnull(key)
    has_both_sides = F.min(is_stored).over(block_window) != F.max(is_stored).over(
        block_window
    )
    return segments.withColumn("mixed", has_both_sides).filter("mixed").drop("mixed")


def _match_variants(variants: DataFrame, key: str) -> DataFrame:
    """Return the query variants that match a stored variant, each with its lowest matching key."""
    variant_window = Window.partitionBy("variant", *_AFFIX_COLUMNS).orderBy("place")
    any_position = variant_window.rangeBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    same_position = variant_window.rangeBetween(Window.currentRow, Window.currentRow)
    is_original = col("place") == 0
    match_key = least(
        F.min(key).over(same_position),
        F.min(when(is_original, col(key))).over(any_position),
        when(is_original, F.min(key).over(any_position)),
    )
    matches = variants.withColumn("match", match_key).filter(
        isnull(key) & isnotnull("match")
    )
    return matches.withColumn(key, col("match"))


def _generate_deletion_variants(
    df: DataFrame, text_col: str, position_col: str
) -> DataFrame:
    """Generate every single-character deletion of a string, plus the original at position 0."""
    text = col(text_col)
    position = col(position_col)
    exploded_df = df.dropna(subset=text_col).withColumn(
        position_col, explode(sequence(lit(0), length(text)))
    )
    variant_text = when(position > 0, overlay(text, lit(""), position, 1)).otherwise(
        text
    )
    variant = col("variant")
    short_variant = when(octet_length(variant) < _DIGEST_LENGTH, variant)
    return exploded_df.withColumn("variant", variant_text).withColumn(
        "variant", coalesce(short_variant, sha2(variant, 256), lit(""))
    )
