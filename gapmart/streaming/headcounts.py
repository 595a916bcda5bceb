"""Incremental headcount totals per sector that support exact retraction of replaced statements.

Adding a double to a sum and later subtracting it leaves a rounding error, which is unbounded for
extreme values. To avoid this, each value is stored as an integer multiple of a power of two, and
the integers are summed as decimals, separately for each exponent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, lit, log2, when

_SEXES = ("women", "men")

# A double's 53 significand bits plus a guard bit for rounding in log2, and its minimum exponent.
_UNIT_BITS = 54
_MIN_DOUBLE_EXPONENT = -1074


def adjust_headcounts(totals: DataFrame | None, signed: DataFrame) -> DataFrame:
    """Add each statement's headcounts, multiplied by `sign`, to the totals by sector, sex and exponent."""
    long_df = signed.unpivot(["sector", "sign"], list(_SEXES), "sex", "figure")
    headcount, sign = col("figure"), col("sign")
    exponent = greatest(
        floor(log2(F.abs(headcount))) - _UNIT_BITS, lit(_MIN_DOUBLE_EXPONENT)
    )
    deltas_df = long_df.select(
        "sector",
        "sex",
        when(headcount.isNotNull(), exponent).alias("power"),
        sign.cast("bigint").alias("statements"),
        (sign * (headcount / F.pow(2.0, exponent)).cast("bigint"))
        .cast("decimal(38, 0)")
        .alias("units"),
    )
    combined_df = deltas_df if totals is None else deltas_df.unionByName(totals)
    sum_exprs = [F.sum(name).alias(name) for name in ("statements", "units")]
    return (
        combined_df.groupBy("sector", "sex", "power")
        .agg(*sum_exprs)
        .filter(col("statements") > 0)
    )


def present_headcounts(totals: DataFrame) -> DataFrame:
    """Return `companies`, `women` and `men` per sector; a sum is null if all its inputs are null."""

    def sum_for_sex(sex: str, value: Column) -> Column:
        return F.sum(when(col("sex") == sex, value))

    headcount = col("units").cast("double") * F.pow(2.0, "power")
    return totals.groupBy("sector").agg(
        sum_for_sex(_SEXES[0], col("statements")).alias("companies"),
        *[sum_for_sex(sex, headcount).alias(sex) for sex in _SEXES],
    )
