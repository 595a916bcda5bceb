"""Year-over-year trends in women's shares. Expects one statement per company and year."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, struct, try_divide, when, zeroifnull


def compute_company_trend(statements: DataFrame) -> DataFrame:
    """Compute each statement's workforce, management and board shares and their changes.

    Changes are in percentage points, relative to the company's previous statement.
    """
    company_window = Window.partitionBy("company").orderBy("report_year")
    levels = ("workforce", "management", "board")
    changes = [
        col(f"{level}_pct") - lag(f"{level}_pct").over(company_window)
        for level in levels
    ]
    workforce_pct = _percent(col("women"), col("men") + col("women"))
    return statements.withColumn("workforce_pct", workforce_pct).select(
        "company",
        "report_year",
        "line_no",
        lag("report_year").over(company_window).alias("previous_year"),
        *[f"{level}_pct" for level in levels],
        *[change.alias(f"{level}_change") for level, change in zip(levels, changes)],
    )


def decompose_sector_change(statements: DataFrame) -> DataFrame:
    """Decompose the year-over-year change in women's workforce share per sector into three effects.

    Stayers are companies with valid headcounts in the same sector in both years. `within_effect`
    is the change in their shares weighted by prior-year headcount, `size_effect` comes from changes
    in their headcounts, and `turnover_effect` is the residual from companies entering or leaving.
    """
    women = col("women")
    staff = col("staff")
    year = col("report_year")
    headcounts = statements.withColumn("staff", col("men") + women)
    headcounts = headcounts.filter((col("men") >= 0) & (women >= 0) & (staff > 0))

    def add_previous_year(df: DataFrame, partition_key: str) -> DataFrame:
        window = Window.partitionBy(partition_key).orderBy(year)
        lagged = lag(struct("sector", year, women, staff)).over(window)
        is_consecutive = (lagged.report_year + 1 == year) & lagged.sector.eqNullSafe(
            col("sector")
        )
        return df.withColumn("before", when(is_consecutive, lagged))

    def sum_over_stayers(value: Column) -> Column:
        return F.sum(when(previous.isNotNull(), value))

    previous = col("before")
    change = _percent(women, staff) - _percent(previous.women, previous.staff)
    within_effect = zeroifnull(
        try_divide(F.sum(previous.staff * change), F.sum(previous.staff))
    )
    stayer_pct = _percent(sum_over_stayers(women), sum_over_stayers(staff))
    stayer_change = zeroifnull(
        stayer_pct - _percent(F.sum(previous.women), F.sum(previous.staff))
    )
    sector_totals = (
        add_previous_year(headcounts, "company")
        .groupBy("sector", year)
        .agg(
            F.sum(women).alias("women"),
            F.sum(staff).alias("staff"),
            count(previous).alias("stayers"),
            within_effect.alias("within_effect"),
            (stayer_change - within_effect).alias("size_effect"),
        )
    )
    return (
        add_previous_year(sector_totals, "sector")
        .dropna(subset="before")
        .select(
            "sector",
            year,
            _percent(women, staff).alias("women_pct"),
            change.alias("change"),
            "stayers",
            "within_effect",
            "size_effect",
            (change - col("within_effect") - col("size_effect")).alias(
                "turnover_effect"
            ),
        )
    )


def _percent(numerator: Column, denominator: Column) -> Column:
    return 100 * try_divide(numerator, denominator)
