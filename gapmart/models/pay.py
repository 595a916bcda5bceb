"""Models of the pay figure, which about half of the companies do not disclose.

Each model takes cleaned statements, trains on those outside the holdout set and scores all of
them, so the holdout rows can be used for evaluation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log1p,
    try_divide,
    when,
    zeroifnull,
)

from gapmart.functions.numbers import finite_or_null, safe_share, null_if_out_of_range
from gapmart.functions.text import normalize_label
from gapmart.models.additive import fit_predict_margins
from gapmart.operators.staging import checkpoint_with_aggregates
from gapmart.reports.pay import PARITY_PCT
from gapmart.sources.schemas import METRICS

PLAUSIBLE_PAY_RANGE = (50.0, 150.0)
HOLDOUT_MODULUS = 5

_CATEGORICAL_FEATURES = ("sector", "region", "listed")
_NUMERIC_FEATURES = tuple(
    name for name in METRICS if name not in ("men", "women", "pay_pct")
)


def impute_pay(statements: DataFrame) -> DataFrame:
    """Predict `estimated_pay` for every statement by ridge regression on its other fields."""
    low, high = PLAUSIBLE_PAY_RANGE
    examples, label_stats = _build_examples(
        statements, null_if_out_of_range(col("pay_pct"), low, high)
    )
    if label_stats["vary"]:
        examples = _with_margins(examples)
        estimate = col("margin")
    else:
        estimate = lit(label_stats["mean"] if label_stats["count"] else PARITY_PCT)
    return examples.select(
        "line_no",
        "held_out",
        col("label").alias("reported_pay"),
        least(greatest(estimate, lit(low)), lit(high)).alias("estimated_pay"),
    )


def disclosure_propensity(statements: DataFrame) -> DataFrame:
    """Estimate each statement's `probability` of reporting pay by logistic regression."""
    return _with_propensity(statements).select(
        "line_no", "held_out", isnotnull("pay_pct").alias("reported"), "probability"
    )


def estimate_selection_bias(statements: DataFrame) -> DataFrame:
    """Compare each sector's mean plausible pay figure with its mean adjusted for non-disclosure.

    `adjusted_mean` uses inverse propensity weighting. This corrects for observed features, but not
    for non-disclosure that depends on pay itself (missing not at random). Weights are not clipped,
    so a few figures can dominate: `effective_figures` is the effective sample size, the number of
    equally weighted figures that would give the same precision.
    """
    pay = null_if_out_of_range(col("pay_pct"), *PLAUSIBLE_PAY_RANGE)
    weight = when(pay.isNotNull(), try_divide(lit(1.0), "probability"))
    reported_mean = avg(pay)
    adjusted_mean = F.sum(weight * pay) / F.sum(weight)
    return (
        _with_propensity(statements)
        .groupBy("sector")
        .agg(
            count("*").alias("statements"),
            count(pay).alias("figures"),
            reported_mean.alias("reported_mean"),
            adjusted_mean.alias("adjusted_mean"),
            (reported_mean - adjusted_mean).alias("bias"),
            (F.sum(weight) ** 2 / F.sum(weight * weight)).alias("effective_figures"),
        )
    )


def _with_propensity(statements: DataFrame) -> DataFrame:
    examples, label_stats = _build_examples(
        statements, isnotnull("pay_pct").cast("double")
    )
    if label_stats["vary"]:
        examples = _with_margins(examples, True)
        estimate = 1 / (1 + exp(-col("margin")))
    else:
        estimate = lit(label_stats["mean"] if label_stats["count"] else 0.5)
    return examples.withColumn("probability", estimate)


def _build_examples(statements: DataFrame, label: Column) -> tuple[DataFrame, dict]:
    """Return the features and label of every statement, along with training set statistics."""
    men, women = (when(col(sex) >= 0, col(sex)) for sex in ("men", "women"))
    numeric_features = {
        "size": finite_or_null(log1p(men + women)),
        "workforce_share": safe_share(women, men),
        **{name: null_if_out_of_range(col(name)) for name in _NUMERIC_FEATURES},
    }
    categorical_features = [
        normalize_label(col(name)).alias(f"{name}_value")
        for name in _CATEGORICAL_FEATURES
    ]
    train_label = when(~col("held_out"), col("label"))
    examples, stats = checkpoint_with_aggregates(
        statements.select(
            "line_no",
            "sector",
            "pay_pct",
            (col("line_no") % HOLDOUT_MODULUS == 0).alias("held_out"),
            label.alias("label"),
            *categorical_features,
            *[feature.alias(name) for name, feature in numeric_features.items()],
        ),
        count=count(train_label),
        mean=avg(train_label),
        vary=F.min(train_label) < F.max(train_label),
        **{
            name: avg(when(train_label.isNotNull(), col(name)))
            for name in numeric_features
        },
    )
    # Centre each numeric feature, impute nulls with the mean and add a missing-value indicator.
    inputs = {}
    for name in numeric_features:
        inputs[f"input_{name}"] = zeroifnull(col(name) - (stats[name] or 0.0))
        inputs[f"input_{name}_missing"] = isnull(name).cast("double")
    return examples.withColumns(inputs), stats


def _with_margins(examples: DataFrame, logistic: bool = False) -> DataFrame:
    numeric_cols = [name for name in examples.columns if name.startswith("input_")]
    train_df = examples.filter(~col("held_out")).dropna(subset="label")
    return fit_predict_margins(
        examples,
        train_df,
        numeric_cols,
        [f"{n}_value" for n in _CATEGORICAL_FEATURES],
        logistic,
    )
