"""Discover the candidate keys and functional dependencies of a table.

The search runs on one staged table: the distinct rows, with a 64-bit hash for each cell. Exact
dependencies are rare in raw extracts, so single-column dependencies may have a few violations.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    getbit,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    row_number,
    shiftleft,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

from gapmart.functions.text import NULL_PLACEHOLDERS
from gapmart.operators.grouping import AggregateFn, aggregate_by_group, has_large_groups
from gapmart.operators.joins import balanced_lookup, materialize_with_stats
from gapmart.operators.staging import stage

# Maximum violations allowed, as a fraction of the number expected for independent columns.
TOLERANCE = 0.2

# Minimum expected violations. At this level, seeing none by chance has odds of about 1 in 3,000.
MIN_EVIDENCE = 8.0

# A natural key's distinct count may be this fraction below that of all descriptive columns.
_KEY_TOLERANCE = 0.02

# Approximate sample sizes for counterexample screening, per column pair and per value.
_SCREENING_SAMPLE_ROWS = 1000
_SCREENING_ROWS_PER_VALUE = 200

_BITS_PER_WORD = 64

# The rule ID, which identifies a determinant, and the hash of the determinant's value.
_RULE_KEY_COLUMNS = ["_rule", "_key"]

# Maps each rule ID to its determinant columns.
_RuleColumns = Mapping[int, tuple[str, ...]]


@dataclass(frozen=True)
class FunctionalDependency:
    """A dependency of `dependent` on the `determinant` columns, violated by `exceptions` rows.

    `values` is the number of distinct usable determinant values. `repeats` counts the distinct
    rows that repeat one of them, and `evidence` is the number of violations expected among those
    rows if the columns were independent.
    """

    determinant: tuple[str, ...]
    dependent: str
    values: int
    exceptions: int
    repeats: int = 0
    evidence: float = math.inf

    def saves_cells(self) -> bool:
        """Return whether a lookup table would remove more redundant cells than its keys add."""
        return self.repeats > self.values * len(self.determinant)


@dataclass(frozen=True)
class DependencyProfile:
    """A table's row count, keys and dependencies. Each column in `keys` is unique and non-null."""

    rows: int
    keys: list[str]
    dependencies: list[FunctionalDependency]
    hashes: DataFrame


def is_usable(value: Column) -> Column:
    """Check that a value can act as a determinant, which nulls and null placeholders cannot."""
    return ~value.cast("string").isin(*NULL_PLACEHOLDERS)


def discover_dependencies(
    df: DataFrame, tolerance: float = TOLERANCE, min_evidence: float = MIN_EVIDENCE
) -> DependencyProfile:
    """Find the key columns, and the dependencies on each non-key column or pair of columns.

    Every exact single-column dependency is found, provided that two distinct rows support it and
    the dependent is not constant. Approximate dependencies require `min_evidence`. So do two-column
    dependencies, which must also be exact and hold for neither column alone. Rows that differ only
    in their key columns do not count as evidence.
    """
    hashes = df.select(*[_hash_cell(field.name, field.dataType) for field in df.schema])
    row_count = hashes.count()
    keys = _find_unique_columns(df, hashes, row_count) if row_count else []
    columns = [name for name in df.columns if name not in keys]
    if not row_count or len(columns) < 2:
        return DependencyProfile(row_count, keys, [], hashes)

    search = _DependencySearch(
        stage(_deduplicate_with_counts(hashes.select(*columns))), columns, tolerance
    )
    single_deps = search.verified(search.possible_singles())
    single_deps = [
        dep for dep in single_deps if dep.evidence >= min_evidence or not dep.exceptions
    ]
    known_deps = {(*dep.determinant, dep.dependent) for dep in single_deps}
    minimal_candidates = [
        candidate
        for candidate in search.unrefuted_pairs()
        if all(
            (name, candidate.dependent) not in known_deps
            for name in candidate.determinant
        )
    ]
    pair_deps = [
        dep
        for dep in search.verified(minimal_candidates)
        if dep.evidence >= min_evidence
    ]
    return DependencyProfile(row_count, keys, single_deps + pair_deps, hashes)


def natural_key(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return a minimal subset of `columns` with about the same distinct count as the full set."""
    key, min_count = list(columns), None
    while len(key) > 1:
        subsets = [[name for name in key if name != dropped] for dropped in key]
        sketches = [
            hll_sketch_agg(xxhash64(*candidate), 16) for candidate in (key, *subsets)
        ]
        current_count, *counts = df.agg(*map(hll_sketch_estimate, sketches)).first()
        min_count = min_count or (1 - _KEY_TOLERANCE) * current_count
        if max(counts) < min_count:
            break
        key = subsets[counts.index(max(counts))]
    return key


def count_distinct_combinations(df: DataFrame, columns: Sequence[str]) -> int:
    """Count the distinct combinations of the given hash columns."""
    return _count_row_copies(df.select(xxhash64(*columns).alias("_row"))).count()


def _hash_cell(name: str, kind: DataType) -> Column:
    """Hash a cell, using the lowest bit to flag whether its value is usable."""
    skip_placeholders = isinstance(
        kind, IntegralType | DateType | TimestampType | TimestampNTZType
    )
    usable = (
        isnotnull(name)
        if skip_placeholders
        else coalesce(is_usable(col(name)), lit(False))
    )
    return shiftleft(xxhash64(name), 1).bitwiseOR(usable.cast("bigint")).alias(name)


def _count_row_copies(df: DataFrame) -> DataFrame:
    return aggregate_by_group(df, df.columns, _aggregate_copies)


def _aggregate_copies(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))


def _deduplicate_with_counts(hashes: DataFrame) -> DataFrame:
    """Deduplicate rows and count `_copies`. If duplicates are few, only they shuffle in full."""
    row_hash = xxhash64(*hashes.columns)
    counts = _count_row_copies(hashes.select(row_hash.alias("_row")))
    duplicate_hashes, strategy, _ = materialize_with_stats(
        counts.filter(col("_copies") > 1).select("_row")
    )
    if strategy != "broadcast":
        return _count_row_copies(hashes)
    unique_df, duplicates_df = (
        hashes.join(broadcast(duplicate_hashes), row_hash == col("_row"), how)
        for how in ("left_anti", "left_semi")
    )
    return unique_df.withColumn("_copies", lit(1)).union(
        _aggregate_copies(duplicates_df)
    )


def _find_unique_columns(df: DataFrame, hashes: DataFrame, rows: int) -> list[str]:
    def count_distinct_usable(name: str) -> int:
        if isinstance(df.schema[name].dataType, IntegralType):
            return _count_distinct_integers(df, name)
        return count_distinct_combinations(hashes.filter(col(name) % 2 != 0), [name])

    sketches = [hll_sketch_agg(name) for name in hashes.columns]
    estimates = hashes.agg(*map(hll_sketch_estimate, sketches)).first()
    return [
        name
        for name, estimate in zip(hashes.columns, estimates)
        if 2 * estimate > rows and count_distinct_usable(name) == rows
    ]


def _count_distinct_integers(df: DataFrame, name: str) -> int:
    """Count a column's distinct integers, packing nearby values into bitmaps for the shuffle."""
    value = col(name).cast("bigint")
    offset = value.bitwiseAND(_BITS_PER_WORD - 1)
    bit = call_function("shiftleft", lit(1).cast("bigint"), offset.cast("int"))
    bits = df.filter(value.isNotNull()).select(
        (value - offset).alias("word"), bit.alias("bit")
    )
    bit_count = F.bit_count(bit_or("bit")).alias("present")
    word_counts = aggregate_by_group(
        bits, ["word"], lambda rows: rows.groupBy("word").agg(bit_count)
    )
    return word_counts.agg(F.sum("present")).first()[0] or 0


class _Candidate(NamedTuple):
    determinant: tuple[str, ...]
    dependent: str


class _DependencySearch:
    """Screens and verifies candidate dependencies against the table's distinct hashed rows."""

    def __init__(self, distinct: DataFrame, columns: list[str], tolerance: float):
        self._columns = columns
        self._tolerance = tolerance
        self._rows = distinct.count()
        cells = array(*columns).alias("_cells")
        row_hash = xxhash64(*columns).alias("_row")
        self._packed = distinct.select(cells, row_hash, "_copies")

        modes = [call_function("approx_top_k", col(name), lit(1)) for name in columns]
        estimates = [hll_sketch_estimate(hll_sketch_agg(name)) for name in columns]
        modes, estimates = distinct.agg(array(*modes), array(*estimates)).first()
        self._estimated_values = dict(zip(columns, estimates))
        mode_counts = [mode[0]["count"] if mode else 0 for mode in modes]
        self._variety = [1 - count / self._rows for count in mode_counts]

    def possible_singles(self) -> list[_Candidate]:
        """Return the single-column candidates, pruning those proven to have too many violations.

        All rows are counted, with each dependent reduced to one bit of its hash. Rows that differ
        in that bit differ in value, so the number of rows with the minority bit is a lower bound
        on the violations for a determinant value.
        """
        determinants = list(combinations(self._columns, 1))
        indices = range(len(self._columns))
        row_count = col("rows")
        words, bit_sums = {}, []
        for idx in indices:
            word = f"_bits{idx // _BITS_PER_WORD}"
            offset = idx % _BITS_PER_WORD
            # Skip the lowest bit, which only flags whether the cell is usable.
            bit = getbit(col("_cells")[idx], lit(1)).cast("bigint")
            words[word] = shiftleft(bit, offset).bitwiseOR(words.get(word, 0))
            bit_sums.append(F.sum(getbit(word, lit(offset))))
        minority_counts = [
            least(col("ones")[idx], row_count - col("ones")[idx]) for idx in indices
        ]

        def count_bits(keyed_df: DataFrame) -> DataFrame:
            counts = F.count("*").alias("rows"), array(*bit_sums).alias("ones")
            return keyed_df.groupBy(*_RULE_KEY_COLUMNS).agg(*counts)

        stats_df = (
            self._per_value(dict(enumerate(determinants)), words, count_bits)
            .filter(row_count > 1)
            .groupBy("_rule")
            .agg(F.sum(row_count - 1), array(*map(F.sum, minority_counts)))
        )
        return [
            _Candidate(determinants[rule_id], name)
            for rule_id, repeats, lower_bounds in sorted(stats_df.collect())
            for name, variation_ratio, min_violations in zip(
                self._columns, self._variety, lower_bounds
            )
            if variation_ratio
            and name not in determinants[rule_id]
            and min_violations <= self._tolerance * (repeats * variation_ratio)
        ]

    def unrefuted_pairs(self) -> list[_Candidate]:
        """Return the two-column candidates that have no counterexample in a sample.

        Two-column dependencies must be exact, so this never drops a valid one. Sampling by row
        captures repeats of frequent values, and sampling by value captures repeats of rare ones.
        """
        modulus = math.ceil(self._rows / _SCREENING_SAMPLE_ROWS)
        determinants = list(combinations(self._columns, 2))
        keyed_df = self._keyed(dict(enumerate(determinants)))
        sample = keyed_df.filter(
            (col("_row") % modulus == 0) | (col("_key") % modulus == 0)
        )
        key_window = Window.partitionBy("_rule", "_key").orderBy("_row")
        sample = sample.withColumn("_rank", row_number().over(key_window))
        cells = col("_cells")
        prev_cells = col("_before")
        changes = [
            count_if(cells[idx] != prev_cells[idx]) for idx in range(len(self._columns))
        ]
        stats_df = (
            sample.filter(col("_rank") <= _SCREENING_ROWS_PER_VALUE)
            .withColumn("_before", lag(cells).over(key_window))
            .dropna(subset="_before")
            .groupBy("_rule")
            .agg(array(*changes))
        )
        violations_by_rule = dict(stats_df.collect())
        zeros = [0] * len(self._columns)
        return [
            _Candidate(determinant, name)
            for rule_id, determinant in enumerate(determinants)
            for name, variation_ratio, violations in zip(
                self._columns, self._variety, violations_by_rule.get(rule_id, zeros)
            )
            if variation_ratio and name not in determinant and not violations
        ]

    def verified(self, candidates: Sequence[_Candidate]) -> list[FunctionalDependency]:
        """Count each candidate's violations over all rows and return the dependencies that hold."""
        if not candidates:
            return []
        by_determinant = defaultdict(list)
        for determinant, dependent in candidates:
            by_determinant[determinant].append(self._columns.index(dependent))
        rules = dict(enumerate(by_determinant))
        dependent_indices = dict(enumerate(by_determinant.values()))

        def count_violations(keyed_df: DataFrame) -> DataFrame:
            arrays_sql = ", ".join(
                f"array({str(indices)[1:-1]})" for indices in dependent_indices.values()
            )
            return (
                keyed_df.withColumn(
                    "_place", explode(expr(f"array({arrays_sql})[_rule]"))
                )
                .groupBy(*_RULE_KEY_COLUMNS, "_place", col("_cells")[col("_place")])
                .agg(F.count("*").alias("rows"), F.sum("_copies").alias("copies"))
                .groupBy(*_RULE_KEY_COLUMNS, "_place")
                .agg(
                    (F.sum("rows") - 1).alias("repeats"),
                    (F.sum("rows") - F.max("rows")).alias("breaks"),
                    (F.sum("copies") - F.max("copies")).alias("exceptions"),
                )
            )

        # Most pairs that pass screening are nearly unique, and so have many candidate dependents.
        high_cardinality_pairs = {
            rule_id: cols
            for rule_id, cols in rules.items()
            if len(cols) > 1 and self._is_fine(cols)
        }
        other_rules = {
            rule_id: cols
            for rule_id, cols in rules.items()
            if rule_id not in high_cardinality_pairs
        }
        parts, singleton_counts = [], {}
        if high_cardinality_pairs:
            repeated_df, singleton_counts = self._repeated(high_cardinality_pairs)
            parts.append(count_violations(repeated_df))
        if other_rules:
            cells = self._only(
                {rule_id: dependent_indices[rule_id] for rule_id in other_rules}
            )
            payload = {"_cells": cells, "_copies": col("_copies")}
            parts.append(self._per_value(other_rules, payload, count_violations))
        stats_df = (
            reduce(DataFrame.union, parts)
            .groupBy("_rule", "_place")
            .agg(F.count("*"), *map(F.sum, ("repeats", "breaks", "exceptions")))
        )
        dependencies = []
        for rule_id, idx, value_count, repeats, violations, exceptions in sorted(
            stats_df.collect()
        ):
            determinant = rules[rule_id]
            evidence = repeats * self._variety[idx]
            if violations <= (
                self._tolerance * evidence if len(determinant) == 1 else 0
            ):
                counts = (
                    value_count + singleton_counts.get(rule_id, 0),
                    exceptions,
                    repeats,
                    evidence,
                )
                dependencies.append(
                    FunctionalDependency(determinant, self._columns[idx], *counts)
                )
        return dependencies

    def _is_fine(self, determinant: Sequence[str]) -> bool:
        """Return whether the determinant may be high-cardinality. Affects the plan, not results."""
        max_cardinality = math.prod(
            self._estimated_values[name] for name in determinant
        )
        return not has_large_groups(self._rows, max_cardinality)

    def _per_value(
        self,
        rules: _RuleColumns,
        payload: Mapping[str, Column],
        aggregate_fn: AggregateFn,
    ) -> DataFrame:
        """Aggregate the `payload` columns by determinant value.

        Low-cardinality determinants aggregate map-side; high-cardinality ones are shuffled once.
        """
        columns = [
            *_RULE_KEY_COLUMNS,
            *[value.alias(name) for name, value in payload.items()],
        ]
        high_cardinality = {
            rule_id: cols for rule_id, cols in rules.items() if self._is_fine(cols)
        }
        low_cardinality = {
            rule_id: cols
            for rule_id, cols in rules.items()
            if rule_id not in high_cardinality
        }
        parts = []
        if high_cardinality:
            parts.append(
                aggregate_by_group(
                    self._keyed(high_cardinality).select(*columns),
                    _RULE_KEY_COLUMNS,
                    aggregate_fn,
                )
            )
        if low_cardinality:
            parts.append(aggregate_fn(self._keyed(low_cardinality).select(*columns)))
        return reduce(DataFrame.union, parts)

    def _repeated(self, rules: _RuleColumns) -> tuple[DataFrame, dict[int, int]]:
        """Return the keyed rows whose value repeats, and each rule's count of singleton values."""
        repeated_key = when(col("_copies") > 1, col("_key")).alias("_key")
        group_sizes = self._per_value(rules, {}, _aggregate_copies)
        key_counts = stage(group_sizes.groupBy("_rule", repeated_key).count())
        singleton_counts = dict(
            key_counts.filter(isnull("_key")).select("_rule", "count").collect()
        )
        repeated_df = key_counts.dropna(subset="_key").select(*_RULE_KEY_COLUMNS)
        return (
            balanced_lookup(
                self._keyed(rules), repeated_df, _RULE_KEY_COLUMNS, "left_semi"
            ),
            singleton_counts,
        )

    def _only(self, dependent_indices: Mapping[int, Sequence[int]]) -> Column:
        """Return `_cells` with all but the rule's dependents zeroed, since zeros compress well."""
        cells = []
        for idx in range(len(self._columns)):
            is_needed = col("_rule").isin(
                [
                    rule_id
                    for rule_id, indices in dependent_indices.items()
                    if idx in indices
                ]
            )
            cells.append(when(is_needed, col("_cells")[idx]).otherwise(0))
        return array(*cells)

    def _keyed(self, rules: _RuleColumns) -> DataFrame:
        """Emit each row once per usable determinant, with ID `_rule` and value hash `_key`.

        Determinants are encoded as data rather than expressions, so the generated code stays
        small regardless of how many there are.
        """
        index_of = self._columns.index
        structs_sql = ", ".join(
            f"({rule_id}, {index_of(cols[0])}, {index_of(cols[-1])})"
            for rule_id, cols in rules.items()
        )
        exploded_rules = inline(expr(f"array({structs_sql})")).alias(
            "_rule", "_first", "_last"
        )
        first, last = (
            col("_cells")[col(index_col)] for index_col in ("_first", "_last")
        )
        usable_df = self._packed.select("*", exploded_rules).filter(
            first.bitwiseAND(last).bitwiseAND(1) == 1
        )
        return usable_df.withColumn("_key", xxhash64(first, last)).drop(
            "_first", "_last"
        )
