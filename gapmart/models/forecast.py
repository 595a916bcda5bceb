"""Labour gap forecasts, compared with the actual values published later."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, max_by, try_divide, when

from gapmart.functions.numbers import finite_or_null
from gapmart.operators.reshape import explode_structs, make_struct
from gapmart.reports.labour import get_published_values

LAST_KNOWN_YEAR = 2021
YEARS_AHEAD = 3
MIN_POINTS = 3

# Weight of each year relative to the next. Discounting older years lets the fit track trend changes.
_DISCOUNT_FACTORS = (1.0, 0.9, 0.8, 0.7)

# Ridge penalties, in squared years, that shrink the slope of a short series towards zero.
_SLOPE_PENALTIES = (0.1, 1.0, 10.0)


def forecast_labour_gap(
    indicators: DataFrame,
    last_known_year: int = LAST_KNOWN_YEAR,
    years_ahead: int = YEARS_AHEAD,
) -> DataFrame:
    """Forecast each series from a discounted least-squares trend fitted up to `last_known_year`.

    Each row has the `forecast`, the held-out `actual` value and a naive no-change `baseline`.
    The fit is a plain aggregation, with hyperparameters chosen by `tune_by_backtest`.
    """
    values = get_published_values(indicators)
    discount, penalty = tune_by_backtest(values, last_known_year, years_ahead)
    return _build_forecast_horizons(
        values, last_known_year, years_ahead, [discount]
    ).select(
        "series_key",
        (col("step") + last_known_year).alias("year"),
        "actual",
        "baseline",
        _extrapolate_trend(0, penalty).alias("forecast"),
    )


def tune_by_backtest(
    values: DataFrame, last_known_year: int, years_ahead: int
) -> tuple[float, float]:
    """Return the discount and slope penalty that minimize absolute error on the last known years."""
    backtest_df = _build_forecast_horizons(
        values, last_known_year - years_ahead, years_ahead, _DISCOUNT_FACTORS
    )
    param_grid = list(product(range(len(_DISCOUNT_FACTORS)), _SLOPE_PENALTIES))
    error_exprs = [
        F.sum(finite_or_null(F.abs(_extrapolate_trend(*params) - col("actual"))))
        for params in param_grid
    ]
    errors = [error or 0.0 for error in backtest_df.agg(*error_exprs).first()]
    discount_index, penalty = param_grid[errors.index(min(errors))]
    return _DISCOUNT_FACTORS[discount_index], penalty


def _build_forecast_horizons(
    values: DataFrame, origin: int, years_ahead: int, discounts: Sequence[float]
) -> DataFrame:
    """Return one row per series and `step` after `origin`, with regression sums per discount."""
    time = col("year") - origin
    value = when(time <= 0, col("value"))
    observed_time = when(value.isNotNull(), time)
    trend_stats = []
    for index, discount in enumerate(discounts):
        weight = F.pow(discount, -observed_time)
        factors = {
            "w": 1,
            "wt": time,
            "wv": value,
            "wtt": time * time,
            "wtv": time * value,
        }
        sums = {name: F.sum(weight * factor) for name, factor in factors.items()}
        trend_stats.append(make_struct(**sums).alias(f"line{index}"))

    horizons = range(1, years_ahead + 1)
    series = values.groupBy("series_key").agg(
        count(value).alias("points"),
        max_by(value, observed_time).alias("baseline"),
        *trend_stats,
        *[F.max(when(time == n, col("value"))).alias(f"actual{n}") for n in horizons],
    )
    steps = [make_struct(step=n, actual=col(f"actual{n}")) for n in horizons]
    return series.filter(col("points") >= MIN_POINTS).select(
        "*", explode_structs(steps)
    )


def _extrapolate_trend(discount_index: int, penalty: float) -> Column:
    w, wt, wv, wtt, wtv = (
        col(f"line{discount_index}.{name}") for name in ("w", "wt", "wv", "wtt", "wtv")
    )
    slope = (wtv - try_divide(wt * wv, w)) / (wtt - try_divide(wt * wt, w) + penalty)
    intercept = try_divide(wv - slope * wt, w)
    return coalesce(finite_or_null(intercept + slope * col("step")), col("baseline"))
