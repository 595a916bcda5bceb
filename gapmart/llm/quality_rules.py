"""Rule-based quality filtering using count metrics and a trusted-to-raw likelihood ratio.

Tokens are words and runs of ASCII punctuation and line breaks. Unigrams and bigrams are hashed into
a fixed number of buckets, and a multinomial over those buckets is estimated for both the trusted
documents and the raw corpus (Xie et al., "Data selection for language models via importance
resampling", 2023). A document's score is its mean log ratio per n-gram. Everything runs in the JVM.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    arrays_zip,
    broadcast,
    col,
    count,
    count_if,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    ln,
    posexplode,
    posexplode_outer,
    regexp_count,
    regexp_replace,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from gapmart.llm.expressions import (
    WORD_PATTERN,
    bind_once,
    find_all_matches,
    text_or_empty,
)
from gapmart.operators.reshape import explode_structs, make_struct
from gapmart.operators.staging import checkpoint_with_aggregates

NUM_BUCKETS = 1 << 16
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SEPARATOR_PATTERN = r"[\p{Punct}\t-\r]+"
_SYMBOL_PATTERN = "[#*$%&|<>]"
_REPEAT_NGRAM_SIZE = 5

# Pseudocount added to each bucket's trusted count and to its raw count (after scaling the raw
# count to the size of the trusted sample).
_SMOOTHING = 10

# Log ratios are stored as fixed-point integers so that sums do not depend on aggregation order.
_RATIO_SCALE = 1_000_000


def fit_log_ratios(
    docs: DataFrame, is_trusted: Column, is_raw: Column | None = None
) -> DataFrame:
    """Compute the `log_ratio` of trusted to raw frequency per `bucket` in one pass over `text`.

    By default all rows count as raw, including trusted ones. Null flags are treated as false. The
    result has at most `NUM_BUCKETS` rows. If either corpus has no tokens, every log ratio is 0.
    """
    corpus_flags = {
        "trusted": is_trusted,
        "raw": lit(True) if is_raw is None else is_raw,
    }
    flagged_df = docs.select(
        "text", *[flag.alias(name) for name, flag in corpus_flags.items()]
    )
    ngrams_df = _explode_ngrams(flagged_df).dropna(subset="bucket")
    counts_df = ngrams_df.groupBy("bucket").agg(
        *[count_if(name).alias(name) for name in corpus_flags]
    )
    counts_df, totals = checkpoint_with_aggregates(
        counts_df, trusted=F.sum("trusted"), raw=F.sum("raw")
    )
    ratio = lit(1.0)
    if totals["trusted"] and totals["raw"]:
        expected_count = col("raw") * (totals["trusted"] / totals["raw"])
        ratio = (col("trusted") + _SMOOTHING) / (expected_count + _SMOOTHING)
    log_ratio = F.round(ln(ratio) * _RATIO_SCALE).cast("long")
    return counts_df.select("bucket", log_ratio.alias("log_ratio"))


def apply_rules(
    docs: DataFrame, log_ratios: DataFrame, min_score: float = -0.2
) -> DataFrame:
    """Return `doc_id`, the `METRIC_COLUMNS`, `base_failed`, `kept` and `score` for each row.

    Words are split on ASCII whitespace. `word_chars` counts their code points, `n_symbols` counts
    the characters `#*$%&|<>`, `n_dup_lines` counts non-blank lines that duplicate an earlier line,
    and `n_repeat_words` counts words covered by a 5-gram that occurs more than once. A document
    fails the base rules if it has fewer than `MIN_WORDS` words or more than `MAX_REPEATED_PERCENT`
    percent of them are repeated. It is kept if it passes the base rules and its score, in nats per
    n-gram, is at least `min_score`.

    Null text is treated as empty: its metrics and score are 0, and it fails the base rules.
    Duplicate rows are preserved, and other columns are ignored.
    """
    metrics_df = _with_quality_metrics(
        docs.select("doc_id", text_or_empty().alias("text"))
    )
    ngram_ratios_df = _explode_ngrams(metrics_df).join(
        broadcast(log_ratios), "bucket", "left"
    )
    mean_log_ratio = try_divide(F.sum("log_ratio"), count("bucket"))
    scored_df = ngram_ratios_df.groupBy("doc_id", "text_key", *METRIC_COLUMNS).agg(
        zeroifnull(mean_log_ratio / _RATIO_SCALE).alias("score"),
        count_if(zeroifnull("at") + col("extra") == 0).alias("copies"),
    )

    word_count = col("n_words")
    base_failed = (word_count < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * word_count
    )
    is_kept = ~base_failed & (col("score") >= min_score)
    exploded_df = scored_df.withColumn("copy", explode(sequence(lit(1), "copies")))
    return exploded_df.select(
        "doc_id",
        *METRIC_COLUMNS,
        base_failed.alias("base_failed"),
        is_kept.alias("kept"),
        "score",
    )


def _explode_ngrams(docs: DataFrame) -> DataFrame:
    """Explode `text` into one row per n-gram, with columns `bucket`, `at` and `extra`.

    `at` is the index of the n-gram's first token, and `extra` is 0 for unigrams and 1 for bigrams.
    `bucket` is null for the bigram starting at the last token and for empty text.
    """
    token_array = array_remove(
        split(regexp_replace(text_or_empty(), _SEPARATOR_PATTERN, " $0 "), " "), ""
    )
    tokens, first, second = map(col, ("tokens", "first", "second"))
    bigrams = arrays_zip(
        tokens.alias("first"), F.slice(tokens, 2, size(tokens)).alias("second")
    )
    unigram_hash = when(first.isNotNull(), xxhash64(first))
    bigram_hash = when(second.isNotNull(), xxhash64(first, second))
    passthrough_columns = docs.drop("text").columns
    return (
        docs.withColumn("tokens", token_array)
        .select(*passthrough_columns, posexplode_outer(bigrams).alias("at", "pair"))
        .select(*passthrough_columns, "at", "pair.*")
        .select(
            *passthrough_columns,
            "at",
            posexplode(array(unigram_hash, bigram_hash)).alias("extra", "bucket"),
        )
        .withColumn("bucket", col("bucket").bitwiseAND(NUM_BUCKETS - 1))
    )


def _with_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add `text_key` and the `METRIC_COLUMNS`. Steps outside higher-order functions use codegen."""
    text, words, word_hashes, ngram_hashes = map(
        col, ("text", "words", "hashes", "runs")
    )
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    values = (
        size(words),
        length(array_join(words, "")),
        regexp_count(text, lit(_SYMBOL_PATTERN)),
        bind_once(lines, _count_duplicates),
        when(
            _count_duplicates(ngram_hashes) > 0, _count_repeated_words(ngram_hashes)
        ).otherwise(0),
    )
    metrics = make_struct(
        **{name: value.cast("long") for name, value in zip(METRIC_COLUMNS, values)}
    )
    # Build the 5-gram hashes incrementally from the 1-, 2- and 4-gram hashes.
    return (
        docs.withColumn("words", find_all_matches(text, WORD_PATTERN))
        .withColumn("hashes", transform(words, lambda word: xxhash64(word)))
        .withColumn("runs", _combine_ngram_hashes(word_hashes, word_hashes, 1))
        .withColumn("runs", _combine_ngram_hashes(ngram_hashes, ngram_hashes, 2))
        .withColumn("runs", _combine_ngram_hashes(ngram_hashes, word_hashes, 4))
        .select(
            *docs.columns, xxhash64(text).alias("text_key"), explode_structs([metrics])
        )
    )


def _combine_ngram_hashes(
    prefix_hashes: Column, suffix_hashes: Column, prefix_length: int
) -> Column:
    """Hash longer n-grams by combining each prefix hash with that of the suffix following it."""
    num_ngrams = greatest(size(suffix_hashes) - prefix_length, lit(0))
    prefix_hashes = F.slice(prefix_hashes, 1, num_ngrams)
    suffix_hashes = F.slice(suffix_hashes, prefix_length + 1, num_ngrams)

    def rotate_left(value: Column) -> Column:
        return shiftleft(value, prefix_length).bitwiseOR(
            shiftrightunsigned(value, -prefix_length)
        )

    return zip_with(
        prefix_hashes,
        suffix_hashes,
        lambda prefix, suffix: prefix.bitwiseXOR(rotate_left(suffix)),
    )


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_repeated_words(ngram_hashes: Column) -> Column:
    """Count the words covered by a repeated n-gram, given the 64-bit hash of every n-gram."""

    def find_duplicate_positions(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram.key == get(sorted_ngrams, i - 1).key) | (
                ngram.key == get(sorted_ngrams, i + 1).key
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate).at)

    def count_covered_words(positions: Column) -> Column:
        deltas = transform(positions, lambda pos, i: pos - get(positions, i - 1))
        return aggregate(
            deltas,
            lit(0),
            lambda acc, delta: acc + least(delta, lit(_REPEAT_NGRAM_SIZE)),
        )

    indexed_ngrams = transform(
        ngram_hashes, lambda key, pos: make_struct(key=key, at=pos)
    )
    return bind_once(
        bind_once(sort_array(indexed_ngrams), find_duplicate_positions),
        count_covered_words,
    )
