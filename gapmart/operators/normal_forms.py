"""Losslessly normalize a table based on its functional dependencies.

Rows that violate a dependency are stored in an exceptions table, which keeps the decomposition
lossless and identifies the records that need cleaning.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, xxhash64

from gapmart.operators.dependencies import FunctionalDependency, is_usable
from gapmart.operators.dimensions import get_latest_rows
from gapmart.operators.grouping import aggregate_by_group
from gapmart.operators.joins import balanced_lookup, compute_table_stats
from gapmart.operators.staging import stage

# Maps each determinant to the dependent columns to move into its lookup table.
Lookups = Mapping[tuple[str, ...], Sequence[str]]


def choose_lookup_tables(dependencies: Sequence[FunctionalDependency]) -> Lookups:
    """Return the lookup tables to extract, in an order in which they can be joined back.

    Each column is assigned to its lowest-cardinality determinant, which eliminates transitive
    dependencies. If two columns determine each other, only one is moved.
    """
    determinant_of: dict[str, tuple[str, ...]] = {}

    def get_lineage(columns: Sequence[str]) -> set[str]:
        return set(columns).union(
            *[
                get_lineage(determinant_of[name])
                for name in columns
                if name in determinant_of
            ]
        )

    for fd in sorted(
        dependencies, key=lambda d: (d.values, d.exceptions, d.determinant)
    ):
        if fd.dependent not in determinant_of and fd.dependent not in get_lineage(
            fd.determinant
        ):
            determinant_of[fd.dependent] = fd.determinant
    determinants = sorted(
        set(determinant_of.values()), key=lambda names: (len(get_lineage(names)), names)
    )
    return {
        key: sorted(name for name in determinant_of if determinant_of[name] == key)
        for key in determinants
    }


def split(df: DataFrame, key: str, lookups: Lookups) -> dict[str, DataFrame]:
    """Split a table into `rows` plus `by_<names>` and `by_<names>_exceptions` per determinant.

    Each lookup table holds the most frequent dependent values for each determinant value. Its
    exceptions table holds the values of the rows that differ, keyed by `key`.
    """
    tables = {"rows": df.drop(*[name for moved in lookups.values() for name in moved])}
    for determinant, moved in lookups.items():
        usable_df = df.select(*determinant, *moved)
        for name in determinant:
            usable_df = usable_df.filter(is_usable(col(name)))
        lookup_df = stage(
            aggregate_by_group(
                usable_df,
                determinant,
                partial(_select_most_frequent, determinant, moved),
            )
        )
        rows = df.select(*dict.fromkeys([key, *determinant, *moved]))
        packed_lookup = compute_table_stats(_packed(lookup_df, determinant, "_usual"))
        joined_df = balanced_lookup(rows, packed_lookup, determinant)
        expected = struct(*[col("_usual")[name].alias(name) for name in moved])
        tables[_lookup_table_name(determinant)] = lookup_df
        tables[f"{_lookup_table_name(determinant)}_exceptions"] = joined_df.filter(
            struct(*moved) != expected
        ).select(key, *moved)
    return tables


def denormalize(
    tables: Mapping[str, DataFrame], key: str, lookups: Lookups
) -> DataFrame:
    """Reconstruct the original table from the output of `split`."""
    rows = df = tables["rows"]
    # Join the exceptions first, while the rows are narrow. These joins share at most one shuffle.
    for index, determinant in enumerate(lookups):
        exceptions_df = tables[f"{_lookup_table_name(determinant)}_exceptions"]
        overrides_df, strategy, _ = compute_table_stats(
            _packed(exceptions_df, [key], f"_own{index}")
        )
        df = df.join(overrides_df.hint(strategy), key, "left").select(
            *df.columns, f"_own{index}"
        )
    for index, (determinant, moved) in enumerate(lookups.items()):
        packed_lookup = compute_table_stats(
            _packed(tables[_lookup_table_name(determinant)], determinant, "_usual")
        )
        keys_from = rows if set(determinant) <= set(rows.columns) else None
        joined_df = balanced_lookup(df, packed_lookup, determinant, keys_from=keys_from)
        values = coalesce(f"_own{index}", "_usual")
        retained_columns = df.drop(f"_own{index}").columns
        df = joined_df.select(
            *retained_columns, *[values[name].alias(name) for name in moved]
        )
    return df


def lost_rows(
    df: DataFrame, tables: Mapping[str, DataFrame], key: str, lookups: Lookups
) -> int:
    """Count the rows that differ between `df` and its reconstruction from `tables`.

    Base table columns that are not join keys are collapsed into one hash to keep the joins narrow.
    """
    join_keys = {key}.union(*lookups)
    payload_columns = [name for name in tables["rows"].columns if name not in join_keys]

    def hash_payload(table: DataFrame) -> DataFrame:
        return (
            table.withColumn("_carried", _row_hash(payload_columns)).drop(
                *payload_columns
            )
            if payload_columns
            else table
        )

    reconstructed_df = denormalize(
        {**tables, "rows": hash_payload(tables["rows"])}, key, lookups
    )
    return count_mismatched_rows(hash_payload(df), reconstructed_df)


def count_mismatched_rows(left_df: DataFrame, right_df: DataFrame) -> int:
    """Count the rows, including duplicates, found in only one of two tables with the same columns.

    Rows are compared by a 64-bit hash. Only the hashes are shuffled, and only if the row counts
    or hash sums differ.
    """
    row_hash = _row_hash(left_df.columns).alias("row")
    hashes_df = left_df.select(row_hash, lit(1).alias("side")).union(
        right_df.select(row_hash, lit(-1))
    )
    checksum_diffs = F.sum("side"), F.sum(col("row").cast("decimal(20)") * col("side"))
    if not any(hashes_df.agg(*checksum_diffs).first()):
        return 0
    count_diffs_df = hashes_df.groupBy("row").agg(F.sum("side").alias("balance"))
    return count_diffs_df.agg(F.sum(F.abs("balance"))).first()[0] or 0


def _select_most_frequent(
    determinant: Sequence[str], moved: Sequence[str], rows: DataFrame
) -> DataFrame:
    counts_df = rows.groupBy(*determinant, *moved).count()
    return get_latest_rows(counts_df, determinant, ["count", *moved]).drop("count")


def _row_hash(columns: Sequence[str]) -> Column:
    return xxhash64(*columns, *map(isnull, columns))


def _packed(df: DataFrame, key: Sequence[str], struct_name: str) -> DataFrame:
    return df.select(*key, struct(*df.drop(*key).columns).alias(struct_name))


def _lookup_table_name(determinant: Sequence[str]) -> str:
    return "by_" + "_and_".join(determinant)
