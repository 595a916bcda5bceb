"""Resample sources to target weights using capped water-filling.

Each source is allocated a share of the budget proportional to its weight, capped at `max_epochs`
times its size. The excess is redistributed among the other sources by weight until none exceeds its
cap. A source contributes all its documents for each full epoch, plus a seeded sample for the
fractional epoch.

Sampling selects whole buckets (the `lot` column), assigned by hashing the seed and `doc_id`. The
selection reduces to three numbers per source, so texts are never sorted or grouped by source, and
the same seed gives the same mix regardless of partitioning.

A null source is treated like any other. Documents of size 0 are excluded. Duplicate rows are all
counted and are sampled equally often. Sources with a missing or zero weight are excluded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from gapmart.llm.expressions import WORD_PATTERN, text_or_empty
from gapmart.llm.rows import join_lookup
from gapmart.operators.joins import balanced_lookup, lookup
from gapmart.operators.numbering import add_sequential_ids
from gapmart.operators.staging import checkpoint, checkpoint_with_aggregates

# A source's sampled size is within half a bucket of its target.
_BUCKET_BITS = 14


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `source` and `size` (word count, or 0 for a null text)."""
    word_count = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint")
    return checkpoint(docs.select("doc_id", "source", word_count.alias("size")))


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each source a `weight` by cycling through `pattern`, in code-point order, null last."""
    ranked = add_sequential_ids(
        docs.select("source").distinct(), ["source"], "rank", start=0
    )
    weight = get(
        lit([float(w) for w in pattern]), (col("rank") % len(pattern)).cast("int")
    )
    return ranked.select("source", weight.alias("weight"))


def allocate_source_budgets(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Add each source's `target` size, computed from its `source_size` and `weight`.

    The budget is `budget_share` times the total size. If the caps sum to less, all are reached.
    """
    sources, totals = checkpoint_with_aggregates(sources, size=F.sum("source_size"))
    budget = budget_share * (totals["size"] or 0)
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    water_level, prev_n_capped = 0.0, None
    while True:
        is_capped = cap < weight * water_level
        n_capped, capped_size, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(cap, weight * water_level))
        water_level = max(water_level, (budget - (capped_size or 0)) / uncapped_weight)
        prev_n_capped = n_capped


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.5,
    max_epochs: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Build a per-source sampling plan from `compute_document_sizes` and each source's `weight`.

    Each row has `source_size`, `target`, the number of full `epochs`, and the buckets to sample one
    extra time: those below `first_left_out`, plus `closing_lot`, which best fits the remainder.
    """
    buckets = sizes.groupBy("source", _sampling_bucket(lit(seed)).alias("lot")).agg(
        F.sum("size").alias("size")
    )
    buckets = checkpoint(buckets)
    sources = buckets.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy("source").agg(F.max("weight").alias("weight"))
    weighted = lookup(sources, weights, ["source"])
    targets = allocate_source_budgets(
        weighted.withColumn("weight", greatest("weight", lit(0.0))),
        budget_share,
        max_epochs,
    )
    epochs = zeroifnull(floor(try_divide("target", "source_size")))
    gap = col("target") - epochs * col("source_size")
    plan = targets.withColumns(
        {"epochs": epochs, "seed": lit(seed), "first_left_out": lit(0), "gap": gap}
    )
    for range_bits, step_bits in [
        (_BUCKET_BITS, _BUCKET_BITS // 2),
        (_BUCKET_BITS // 2, 0),
    ]:
        plan = checkpoint(_advance_bucket_cutoff(plan, buckets, range_bits, step_bits))

    abs_error = F.abs(col("size") - col("gap"))
    reduces_error = (col("lot") >= col("first_left_out")) & (abs_error < col("gap"))
    best_fit_bucket = F.min(when(reduces_error, struct(abs_error, "lot"))).lot.alias(
        "closing_lot"
    )
    return (
        balanced_lookup(buckets, plan, ["source"])
        .groupBy(*plan.drop("gap").columns)
        .agg(best_fit_bucket)
    )


def count_copies(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `source`, `size`, `source_size`, `target` and sampled `copies`."""
    joined = join_lookup(sizes, {"source": col("source")}, plan)
    copies = _num_copies(col("row.size") > 0).alias("copies")
    return joined.select(
        "row.doc_id", "source", "row.size", "source_size", "target", copies
    )


def resample_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Apply the plan, emitting each sampled document with all its columns once per 1-based `epoch`.

    An existing `epoch` column in `docs` is replaced.
    """
    joined = join_lookup(docs.drop("epoch"), {"source": col("source")}, plan)
    with_copies = joined.withColumn(
        "copies", _num_copies(text_or_empty("row.text").rlike(WORD_PATTERN))
    )
    epoch = explode(sequence(lit(1), col("copies"))).alias("epoch")
    return with_copies.filter(col("copies") > 0).select("row.*", epoch)


def _advance_bucket_cutoff(
    plan: DataFrame, buckets: DataFrame, range_bits: int, step_bits: int
) -> DataFrame:
    """Advance `first_left_out` past the buckets that fit in `gap`, in steps of 2 ** `step_bits`.

    Only the next 2 ** `range_bits` buckets are considered, which keeps window partitions small.
    """
    cutoff = col("first_left_out")
    size = col("size")
    gap = col("gap")
    candidates = balanced_lookup(buckets, plan, ["source"]).withColumn(
        "lot", col("lot") - cutoff
    )
    candidates = candidates.filter(shiftright("lot", range_bits) == 0)
    start = (cutoff + shiftleft(shiftright("lot", step_bits), step_bits)).alias("start")
    steps = candidates.groupBy("source", "gap", start).agg(F.sum(size).alias("size"))
    remaining = gap - (
        F.sum(size).over(Window.partitionBy("source").orderBy("start")) - size
    )
    cutoff_steps = steps.withColumn("left", remaining).filter(
        (col("left") >= 0) & (col("left") < size)
    )
    joined = lookup(plan, cutoff_steps.select("source", "start", "left"), ["source"])
    updates = {
        "first_left_out": coalesce("start", cutoff),
        "gap": coalesce("left", gap),
    }
    return joined.withColumns(updates).drop("start", "left")


def _sampling_bucket(seed: Column, id_col: str = "doc_id") -> Column:
    return pmod(xxhash64(seed, id_col), lit(1 << _BUCKET_BITS))


def _num_copies(has_words: Column) -> Column:
    bucket = _sampling_bucket(col("seed"), "row.doc_id")
    has_extra_copy = (bucket < col("first_left_out")) | bucket.eqNullSafe(
        col("closing_lot")
    )
    return when(has_words, col("epochs") + has_extra_copy.cast("bigint")).otherwise(0)
