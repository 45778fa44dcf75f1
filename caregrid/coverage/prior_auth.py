"""Predict prior authorization per listing and score formularies against the expected rate."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    ln,
    log1p,
    sqrt,
    try_divide,
    when,
)

from caregrid.coverage.listings import LISTING_KEY
from caregrid.functions.columns import fill_null
from caregrid.functions.numbers import round_half_even, total
from caregrid.operators.joins import enrich
from caregrid.operators.lineage import materialize

# Pseudo-count, in listings, used to smooth each drug's rate toward the global rate.
_PRIOR_WEIGHT = 2.0
# L2 penalty that shrinks coefficients toward zero until there is enough data to support them.
_RIDGE_PENALTY = 1.0


class HoldoutMetrics(NamedTuple):
    """Mean squared errors on held-out listings; ``None`` if the holdout set is empty."""

    model: float | None
    baseline: float | None


def predict_prior_auth(
    listings: DataFrame, formulary_stats: DataFrame, folds: int = 5
) -> DataFrame:
    """Predict ``pa_probability`` for each listing, holding out every ``folds``-th formulary.

    The estimate starts from the drug's prior authorization rate in the training formularies,
    which is also returned as ``baseline``. A ridge regression then adjusts it for the tier
    relative to the drug's average, the number of listed products and the formulary size.
    Training rows use leave-one-out drug rates to avoid target leakage. Training takes two
    aggregations and no iteration.
    """
    formularies = materialize(
        formulary_stats.select("formulary_id", "formulary_idx", "n_drugs")
    )
    mean_log_size = formularies.agg(avg(ln("n_drugs"))).scalar()
    formulary_features = formularies.select(
        "formulary_id",
        (col("formulary_idx") % folds == folds - 1).alias("held_out"),
        _clamp(ln("n_drugs") - mean_log_size, -0.5, 0.5).alias("breadth"),
    )
    label = when(~col("held_out"), col("pa").cast("double"))
    df = enrich(listings, formulary_features, "formulary_id").withColumn("label", label)
    drug_stats = materialize(
        df.groupBy("rxcui").agg(
            total("label").alias("n_pa"),
            count("label").alias("n_known"),
            avg("tier").alias("usual_tier"),
            avg(log1p("ndc_count")).alias("usual_products"),
        )
    )
    global_rate = drug_stats.agg(
        fill_null(try_divide(F.sum("n_pa"), F.sum("n_known")), 0.0)
    ).first()[0]

    n_pa = col("n_pa") - fill_null("label", 0.0)
    n_labeled = col("n_known") - col("label").isNotNull().cast("int")
    baseline = fill_null(try_divide(n_pa, n_labeled), global_rate)
    prior = (n_pa + _PRIOR_WEIGHT * global_rate) / (n_labeled + _PRIOR_WEIGHT)
    df = enrich(df, drug_stats, "rxcui").withColumns(
        {"baseline": baseline, "prior": prior}
    )

    # Scaling features by the prior's variance makes each effect approximate a shift in log-odds.
    variance = col("prior") * (1 - col("prior"))
    features = [
        col("baseline") - col("prior"),
        variance,
        variance * _clamp(fill_null(col("tier") - col("usual_tier"), 0.0), -2.0, 2.0),
        variance * (log1p("ndc_count") - col("usual_products")),
        variance * col("breadth"),
    ]
    coefficients = _fit_ridge(
        df.filter(~col("held_out")), features, col("label") - col("prior")
    )
    estimate = sum(
        (x * coef for x, coef in zip(features, coefficients)), start=col("prior")
    )
    # Round away floating-point noise caused by nondeterministic summation order across tasks.
    probability = round_half_even(_clamp(estimate, 0.0, 1.0), 6).alias("pa_probability")
    return df.select(*LISTING_KEY, "held_out", "pa", probability, "baseline")


def evaluate_holdout(predictions: DataFrame) -> HoldoutMetrics:
    """Compute the mean squared error of the model and the baseline on held-out formularies."""
    label = col("pa").cast("double")
    mse_exprs = (
        avg(F.pow(col(name) - label, 2)) for name in ("pa_probability", "baseline")
    )
    return HoldoutMetrics(*predictions.filter("held_out").agg(*mse_exprs).first())


def compute_formulary_strictness(predictions: DataFrame) -> DataFrame:
    """Compare observed and expected prior authorization counts for each formulary.

    ``z_score`` is the excess in standard deviations; a high value indicates a strict formulary.
    """
    probability = col("pa_probability")
    observed = count_if("pa")
    expected = F.sum(probability)
    return predictions.groupBy("formulary_id", "held_out").agg(
        count("*").alias("n_drugs"),
        observed.alias("n_pa"),
        expected.alias("expected_pa"),
        try_divide(
            observed - expected, sqrt(F.sum(probability * (1 - probability)))
        ).alias("z_score"),
    )


def _fit_ridge(
    train_df: DataFrame, features: Sequence[Column], target: Column
) -> list[float]:
    """Fit ridge coefficients by solving the normal equations, aggregating their sums in one pass."""
    n_features = len(features)
    design_df = train_df.select(*features, target).toDF(
        *(f"x{i}" for i in range(n_features + 1))
    )
    index_pairs = itertools.product(range(n_features), range(n_features + 1))
    sums = design_df.agg(
        *(total(col(f"x{i}") * col(f"x{j}")) for i, j in index_pairs)
    ).first()
    moments = np.array(sums, dtype=float).reshape(n_features, n_features + 1)
    return np.linalg.solve(
        moments[:, :n_features] + _RIDGE_PENALTY * np.eye(n_features),
        moments[:, n_features],
    ).tolist()


def _clamp(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))
