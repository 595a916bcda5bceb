"""Additive regression on a few numeric features and on categorical features of any cardinality.

The numeric weights are a small vector. Each categorical feature has an effects table with one row
per level, which is joined to the data. Weights and effects are fitted by backfitting: each is
refitted in turn on the residuals of the others.
"""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    lit,
    log1p,
    posexplode,
    stddev_pop,
    try_divide,
    var_pop,
    zeroifnull,
)

from gapmart.operators.joins import Measured, balanced_lookup, materialize_with_stats
from gapmart.operators.staging import stage

# Stop when an iteration reduces the mean loss by less than this fraction of the label variance.
_CONVERGENCE_TOLERANCE = 0.001

# Also stop when the improvement is below this fraction of the mean loss's standard error: on small
# datasets the loss keeps decreasing slowly, but only by overfitting.
_MIN_EFFECT_SIZE = 0.2

# Ridge penalty strength as an equivalent number of rows, so its influence fades as the data grows.
_PRIOR_ROWS = 10.0


def fit_predict_margins(
    df: DataFrame,
    train_df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    logistic: bool = False,
) -> DataFrame:
    """Fit a model of `label` on `train_df` and add its `margin` to `df`.

    The margin is the prediction, or its log odds if `logistic` is set. Numeric features must not
    be null. Null is treated as a regular category level, and unseen levels have no effect.
    """
    label, margin = col("label"), col("margin")
    prediction = 1 / (1 + exp(-margin)) if logistic else margin
    hessian = prediction * (1 - prediction) if logistic else lit(1.0)
    residual = label - prediction
    terms = [lit(1.0), *map(col, numeric_cols)]
    loss = log1p(exp(margin * (1 - 2 * label))) if logistic else residual * residual / 2

    # The logistic loss has curvature at most 1/4, so one Hessian bound gives a safe step throughout.
    gram = _compute_gram_matrix(train_df, terms) * (0.25 if logistic else 1)
    n_rows, variance = train_df.agg(count("*"), var_pop(label)).first()
    penalty = _PRIOR_ROWS * gram.diagonal() / n_rows * (np.arange(len(terms)) > 0)
    weights = np.zeros(len(terms))
    effects = {}
    prev_loss = np.inf
    while True:
        scored = _predict_margins(train_df, terms, weights, effects).withColumn(
            "error", residual
        )
        gradient_exprs = [F.sum(term * col("error")) for term in terms]
        mean_loss, loss_std, *neg_gradient = scored.agg(
            avg(loss), stddev_pop(loss), *gradient_exprs
        ).first()
        if not prev_loss - mean_loss > max(
            _CONVERGENCE_TOLERANCE * variance, _MIN_EFFECT_SIZE * loss_std / n_rows**0.5
        ):
            break
        prev_loss = mean_loss
        weights += np.linalg.lstsq(
            gram + np.diag(penalty), neg_gradient - penalty * weights
        )[0]
        for name in categorical_cols:
            scored = _predict_margins(train_df, terms, weights, effects)
            current_effect = (
                zeroifnull(f"{name}_effect") if name in effects else lit(0.0)
            )
            partial_residual = residual + hessian * current_effect
            effects[name] = _fit_category_effects(
                scored, name, partial_residual, hessian, logistic
            )
    return _predict_margins(df, terms, weights, effects)


def _compute_gram_matrix(df: DataFrame, terms: Sequence[Column]) -> np.ndarray:
    exploded = df.select("*", posexplode(array(*terms)).alias("place", "factor"))
    sums = exploded.groupBy("place").agg(
        *[F.sum(col("factor") * term) for term in terms]
    )
    return np.array(sorted(sums.collect()))[:, 1:]


def _predict_margins(
    df: DataFrame,
    terms: Sequence[Column],
    weights: np.ndarray,
    effects: Mapping[str, Measured],
) -> DataFrame:
    joined = df
    contributions = [term * weight for term, weight in zip(terms, weights.tolist())]
    for name, table in effects.items():
        joined = balanced_lookup(joined, table, [name], keys_from=df)
        contributions.append(zeroifnull(f"{name}_effect"))
    return joined.withColumn("margin", sum(contributions[1:], contributions[0]))


def _fit_category_effects(
    df: DataFrame, name: str, residual: Column, hessian: Column, logistic: bool
) -> Measured:
    """Estimate each level's effect, with empirical Bayes shrinkage from between-level variance."""
    sums = df.groupBy(name).agg(
        F.sum(residual).alias("pull"),
        F.sum(hessian).alias("size"),
        F.sum(residual * residual).alias("squares"),
    )
    residual = col("pull")
    hessian_sum = col("size")
    totals = {
        "between": try_divide(residual * residual, hessian_sum),
        "size": hessian_sum,
        "all": col("squares"),
    }
    # Stage instead of checkpointing: a checkpoint retains its size estimate, whose number of digits
    # multiplies with every iteration.
    staged, strategy, stats = materialize_with_stats(
        sums, stage, **{k: F.sum(v) for k, v in totals.items()}
    )
    ss_between = stats["between"] or 0.0
    dof = stats["size"] - stats["rows"]
    # If no level has at least two rows, treat all variation as noise.
    within_var = max(stats["all"] - ss_between, 0.0) / dof if dof > 0 else ss_between
    noise_var = 1.0 if logistic else within_var
    excess_ss = ss_between - noise_var * stats["rows"]
    effect = (
        residual / (hessian_sum + noise_var * stats["size"] / excess_ss)
        if excess_ss > 0
        else lit(0.0)
    )
    return Measured(
        staged.select(name, effect.alias(f"{name}_effect")), strategy, stats
    )
