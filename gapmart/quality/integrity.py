"""Cross-row and cross-table checks: functional dependencies, keys and reconciliation of totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    coalesce,
    col,
    count,
    get,
    isnotnull,
    isnull,
    lit,
    lpad,
    max_by,
    struct,
    when,
    zeroifnull,
)

from gapmart.functions.text import normalize_label
from gapmart.operators.joins import prepare_lookup_table, find_unmapped_values
from gapmart.operators.reshape import (
    union_with_source_label,
    explode_structs,
    make_struct,
)
from gapmart.operators.staging import checkpoint
from gapmart.stars.enrolments import clean_enrolments, is_national_total

# Functional dependencies (determinant, dependent) that the normalised tables assume, by extract.
ASSUMED_DEPENDENCIES = {
    "disclosures": (
        ("company", "sector"),
        ("company", "region"),
        ("registry_code", "company"),
    ),
    "enrolments": (("institution_code", "institution"), ("course_code", "field")),
}

# The columns whose values become members of a sorted dimension, by extract.
LABEL_COLUMNS = {
    "disclosures": ("sector", "region"),
    "enrolments": ("field", "institution"),
}


def find_dependency_violations(
    df: DataFrame, rules: Sequence[tuple[str, str]]
) -> DataFrame:
    """Find non-null determinant values that map to multiple dependent values, in a single scan.

    A null dependent counts as a distinct value.
    """
    pairs = [
        make_struct(rule=rule_index, key_value=col(determinant), value=col(dependent))
        for rule_index, (determinant, dependent) in enumerate(rules)
    ]
    determinants, dependents = (lit(list(names)) for names in zip(*rules))
    return (
        df.select(explode_structs(pairs))
        .dropna(subset="key_value")
        .groupBy("rule", "key_value", "value")
        .count()
        .groupBy("rule", "key_value")
        .agg(count("*").alias("value_count"), F.sum("count").alias("row_count"))
        .filter(col("value_count") > 1)
        .select(
            get(determinants, "rule").alias("determinant"),
            get(dependents, "rule").alias("dependent"),
            "key_value",
            "value_count",
            "row_count",
        )
    )


def find_label_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find labels that differ from the most frequent spelling only in case, padding or punctuation.

    Dimensions do not normalise labels, so each `variant` creates a duplicate of the `usual` member.
    """
    spelling_counts = checkpoint(
        df.unpivot([], list(columns), "column_name", "variant")
        .groupBy("column_name", "variant")
        .agg(count("*").alias("row_count"))
        .withColumn("plain", normalize_label(col("variant")))
    )
    label_keys = ["column_name", "plain"]
    most_frequent = max_by("variant", struct("row_count", "variant"))
    canonical_labels = (
        spelling_counts.groupBy(*label_keys)
        .agg(
            most_frequent.alias("usual"),
            F.max("row_count").alias("usual_row_count"),
            count("*").alias("spellings"),
        )
        .filter(col("spellings") > 1)
    )
    return (
        spelling_counts.join(prepare_lookup_table(canonical_labels), label_keys)
        .filter(col("variant") != col("usual"))
        .select("column_name", "variant", "row_count", "usual", "usual_row_count")
    )


def check_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Check that `key` is a unique, contiguous sequence 1..n.

    Returns `rows_checked` and `violations`: the number of null, non-positive or duplicate keys,
    plus the number of values missing from the sequence. Distinct keys are counted with bitmaps, so
    even a very large fact table shuffles only about one bit per row.
    """
    positive_key = when(col(key) > 0, col(key))
    buckets = df.groupBy(bitmap_bucket_number(positive_key)).agg(
        count("*").alias("rows"),
        bitmap_count(bitmap_construct_agg(bitmap_bit_position(positive_key))).alias(
            "keys"
        ),
        F.max(positive_key).alias("highest"),
    )
    row_count = F.sum("rows")
    distinct_count = F.sum("keys")
    max_key = coalesce(F.max("highest"), lit(0))
    violations = (row_count - distinct_count) + (max_key - distinct_count)
    return buckets.agg(
        row_count.alias("rows_checked"), violations.alias("violations")
    ).fillna(0)


def check_foreign_key(
    df: DataFrame,
    dimension: DataFrame,
    key: str,
    reassigned_keys: DataFrame | None = None,
) -> DataFrame:
    """Check referential integrity, counting the rows with null, dangling and stale keys.

    A null key represents a value missing from the dimension and is not a violation. A dangling key
    has no matching dimension row. A stale key was reassigned after the table was built (listed in
    `reassigned_keys`), or references a dimension row that differs in a shared column.
    """
    shared_cols = [name for name in dimension.columns if name in df.columns]
    key_counts = df.groupBy(key, struct(*shared_cols).alias("stated")).count()
    members = dimension.groupBy(key).agg(F.min(struct(*shared_cols)).alias("member"))
    joined = key_counts.join(members, key, "left")
    is_stale = col("stated") != col("member")
    if reassigned_keys is not None:
        joined = joined.join(
            reassigned_keys.distinct().withColumn("moved", lit(True)), key, "left"
        )
        is_stale |= col("moved") & isnotnull("member")

    def count_rows(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("count"))))

    dangling_count = count_rows(isnotnull(key) & isnull("member"))
    stale_count = count_rows(is_stale)
    return joined.agg(
        count_rows(lit(True)).alias("rows_checked"),
        (dangling_count + stale_count).alias("violations"),
        count_rows(isnull(key)).alias("null_keys"),
        dangling_count.alias("dangling_keys"),
        stale_count.alias("stale_keys"),
    )


def find_unmapped_keys(
    totals: DataFrame,
    statements: DataFrame,
    years: DataFrame,
    fields: DataFrame,
    companies: DataFrame,
) -> DataFrame:
    """Return the years, fields and company names missing from the dimensions, with row counts."""
    unmapped_years = find_unmapped_values(totals, years, "year")
    unmapped_by_dimension = {
        "year": unmapped_years.withColumn(
            "year", lpad(col("year").cast("string"), 4, "0")
        ),
        "field": find_unmapped_values(totals, fields, "field"),
        "company": find_unmapped_values(statements, companies, "company"),
    }
    renamed = {
        name: df.withColumnRenamed(name, "value")
        for name, df in unmapped_by_dimension.items()
    }
    return union_with_source_label(renamed, "dimension")


def totals_reconciliation(enrolments: DataFrame) -> DataFrame:
    """Find published totals that differ from the sum over institutions, by year, course and sex."""
    cleaned = clean_enrolments(enrolments).dropna(subset=["course_code", "students"])
    published = col("published")
    summed = col("summed")
    totals = cleaned.groupBy("year", "course_code", col("sex_code").alias("sex")).agg(
        F.sum(when(is_national_total(), col("students"))).alias("published"),
        F.sum(when(~is_national_total(), col("students"))).alias("summed"),
    )
    status = (
        when(published.isNull(), "no_total")
        .when(summed.isNull(), "no_detail")
        .otherwise("mismatch")
    )
    difference = coalesce(published, lit(0)) - coalesce(summed, lit(0))
    return (
        totals.dropna(subset=["year", "sex"])
        .filter(~published.eqNullSafe(summed))
        .withColumns({"difference": difference, "status": status})
    )
