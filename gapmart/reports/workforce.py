"""Workforce headcount and age structure reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    get,
    grouping_id,
    lit,
    when,
)

from gapmart.functions.numbers import null_if_out_of_range
from gapmart.operators.reshape import explode_structs, make_struct
from gapmart.sources.schemas import AGE_BANDS


def sector_headcount(statements: DataFrame) -> DataFrame:
    """Sum women and men per sector. Each sum skips nulls independently and is null if all are."""
    return statements.groupBy("sector").agg(
        F.sum("women").alias("women"),
        F.sum("men").alias("men"),
        count("*").alias("statements"),
    )


def compute_star_headcount(
    fact: DataFrame, companies: DataFrame, sectors: DataFrame
) -> DataFrame:
    """Sum women and men per sector from the star schema, aggregating by company before joining."""
    metric, sexes = col("metric"), ("women", "men")
    return (
        fact.filter(metric.isin(*sexes))
        .groupBy("company_id")
        .agg(*[F.sum(when(metric == sex, col("value"))).alias(sex) for sex in sexes])
        .join(companies, "company_id")
        .groupBy("sector_id")
        .agg(*[F.sum(sex).alias(sex) for sex in sexes])
        .join(sectors, "sector_id")
        .select("sector", *sexes)
    )


def build_workforce_cube(statements: DataFrame) -> DataFrame:
    """Aggregate workforce and leadership metrics by sector and region, with all subtotals.

    `level` distinguishes a subtotal from a group whose sector or region is null.
    """
    level_names = lit(["sector_region", "sector", "region", "all"])
    cube = statements.cube("sector", "region").agg(
        grouping_id().alias("grouping"),
        count("*").alias("statements"),
        count_distinct("company").alias("companies"),
        F.sum("women").alias("women"),
        F.sum("men").alias("men"),
        avg("board_pct").alias("mean_board_pct"),
        avg("management_pct").alias("mean_management_pct"),
    )
    level = get(level_names, col("grouping").cast("int"))
    return cube.select(level.alias("level"), "*").drop("grouping")


def compute_age_structure(statements: DataFrame) -> DataFrame:
    """Compute the mean age and age band shares of staff and boards per sector.

    A statement is included for a `body` (staff or board) only if all four of that body's metrics
    are between 0 and 100.
    """
    age_columns = ("mean_age", "under30_pct", "from30_to50_pct", "over50_pct")
    structs = []
    for body, bands in AGE_BANDS.items():
        values = [
            null_if_out_of_range(col(metric)) for metric in (f"{body}_age", *bands)
        ]
        structs.append(make_struct(body=body, **dict(zip(age_columns, values))))
    return (
        statements.select("sector", explode_structs(structs))
        .dropna(subset=age_columns)
        .groupBy("sector", "body")
        .agg(
            count("*").alias("statements"),
            *[avg(name).alias(name) for name in age_columns],
        )
    )
