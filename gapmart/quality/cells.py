"""Cell-level checks for invalid values and for values dropped during cleaning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_size,
    col,
    count,
    lit,
    split,
    translate,
    when,
)

from gapmart.functions.flags import ACCEPTED_FLAGS
from gapmart.functions.numbers import decimal_number
from gapmart.functions.text import NULL_PLACEHOLDERS, NOT_REPORTED, tidy
from gapmart.operators.reshape import make_struct, unpivot_metrics
from gapmart.sources.schemas import AGE_BANDS, METRICS
from gapmart.stars.indicators import parse_flagged_values

HEADCOUNT_METRICS = ("men", "women")

# Excludes `pay_pct`: women's pay is a percentage of men's, so it can exceed 100.
PERCENTAGE_METRICS = (
    "board_pct",
    "management_pct",
    *AGE_BANDS["staff"],
    *AGE_BANDS["board"],
)

# Rounding tolerance: three individually rounded percentages may not sum to exactly 100.
AGE_BAND_SUM_RANGE = (98, 102)


def find_numeric_rejects(statements: DataFrame) -> DataFrame:
    """Return the distinct raw metric values that parse to null, with reason, count and first line.

    Only the `masked` values also appear in the null profile.
    """
    cells = unpivot_metrics(statements, ["line_no"], METRICS).withColumnRenamed(
        "value", "cell"
    )
    rejects = (
        cells.filter(decimal_number(col("cell")).isNull())
        .groupBy("metric", "cell")
        .agg(count("*").alias("row_count"), F.min("line_no").alias("first_line_no"))
    )
    cleaned_text = tidy(col("cell"))
    reason = (
        when(cleaned_text.isin(*NULL_PLACEHOLDERS), "masked")
        .when(cleaned_text == NOT_REPORTED, "not_reported")
        .when(decimal_number(cleaned_text).isNotNull(), "wrapped")
        .when(
            decimal_number(translate(cleaned_text, ",", ".")).isNotNull(),
            "decimal_comma",
        )
        .otherwise("other")
    )
    return rejects.select(
        "metric", "cell", reason.alias("reason"), "row_count", "first_line_no"
    )


def audit_flag_loss(indicators: DataFrame) -> DataFrame:
    """Count the cells, numeric values and values dropped by cleaning, per year and flags."""
    counts = (
        parse_flagged_values(indicators, flag_separator=" ")
        .groupBy("year", "flags")
        .agg(count("*").alias("cells"), count("value").alias("numbers"))
    )
    rejected_flags = array_except(split("flags", " "), lit(list(ACCEPTED_FLAGS)))
    lost_count = when(array_size(rejected_flags) > 0, col("numbers")).otherwise(0)
    return counts.withColumn("lost", lost_count)


def validate_statements(statements: DataFrame) -> DataFrame:
    """Add `violations` and `outcome` (`passed` or `quarantined`) columns to the raw statements.

    Each violation is a struct of `rule`, `subject` and the `observed` value. Raw values are left
    unchanged, and non-numeric values do not violate any rule.
    """
    metrics = (*HEADCOUNT_METRICS, *PERCENTAGE_METRICS)
    parsed = statements.withColumns(
        {f"_{name}": decimal_number(col(name)) for name in metrics}
    )
    values = {name: col(f"_{name}") for name in metrics}

    checks = []
    for name in HEADCOUNT_METRICS:
        checks.append(
            _check_rule("negative_count", name, values[name], values[name] >= 0)
        )
    for name in PERCENTAGE_METRICS:
        checks.append(
            _check_rule("share_range", name, values[name], values[name].between(0, 100))
        )
    for group, (young, middle, old) in AGE_BANDS.items():
        total = values[young] + values[middle] + values[old]
        checks.append(
            _check_rule(
                "band_sum", group, total, F.round(total, 6).between(*AGE_BAND_SUM_RANGE)
            )
        )

    outcome = when(array_size("violations") > 0, "quarantined").otherwise("passed")
    violations = array_compact(array(*checks)).alias("violations")
    return parsed.select(*statements.columns, violations).withColumn("outcome", outcome)


def _check_rule(rule: str, subject: str, observed: Column, is_valid: Column) -> Column:
    return when(~is_valid, make_struct(rule=rule, subject=subject, observed=observed))
