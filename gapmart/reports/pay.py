"""Pay disclosure and pay gap reports. `pay_pct` is women's pay as a percentage of men's."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide

from gapmart.operators.reshape import (
    union_with_source_label,
    explode_structs,
    make_struct,
)
from gapmart.operators.staging import checkpoint
from gapmart.stars.disclosures import COMPANY_NATURAL_KEY

PARITY_PCT = 100.0


def compute_pay_disclosure_rate(statements: DataFrame) -> DataFrame:
    """Compute the count and share of companies that never report pay, per sector and overall."""
    company_counts = statements.groupBy(*COMPANY_NATURAL_KEY).agg(
        count("pay_pct").alias("figures")
    )
    sector_counts = checkpoint(
        company_counts.groupBy("sector").agg(
            count("*").alias("companies"), count_if(col("figures") == 0).alias("silent")
        )
    )
    overall_counts = sector_counts.select(
        lit(None).cast("string").alias("sector"),
        *[
            coalesce(F.sum(column), lit(0)).alias(column)
            for column in ("companies", "silent")
        ],
    )
    counts = union_with_source_label(
        {"sector": sector_counts, "all": overall_counts}, "scope"
    )
    return counts.withColumn("silent_share", try_divide("silent", "companies"))


def compute_pay_gap_direction(
    statements: DataFrame, parity: float = PARITY_PCT
) -> DataFrame:
    """Count the statements `below`, `equal` to and `above` parity. Always returns three rows."""
    pay = col("pay_pct")
    conditions = {"below": pay < parity, "equal": pay == parity, "above": pay > parity}
    counts = statements.agg(
        count(pay).alias("reported"),
        *[
            count_if(condition).alias(direction)
            for direction, condition in conditions.items()
        ],
    )
    structs = [
        make_struct(
            direction=direction,
            statements=col(direction),
            share=try_divide(direction, "reported"),
        )
        for direction in conditions
    ]
    return counts.select(explode_structs(structs))


def compute_pay_range(statements: DataFrame) -> DataFrame:
    """Compute the min and max `pay_pct` per sector, excluding sectors with no reported values."""
    ranges = statements.groupBy("sector").agg(
        F.min("pay_pct").alias("min_pay"),
        F.max("pay_pct").alias("max_pay"),
        count("pay_pct").alias("statements"),
    )
    return ranges.filter(col("statements") > 0)
