"""Empirical Bayes shrinkage of small merchants' review rates, using a beta-binomial model fitted on all merchants."""

import math
from collections.abc import Callable
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillwatch.functions.measures import has_merchant, order_measures
from tillwatch.sources.snapshot import Source, read_table
from tillwatch.storage.scratch import materialize

PRIOR_RANGE = (1e-3, 1e6)

# Number of leading terms summed directly; beyond this, Stirling's series is accurate to floating-point precision.
_HEAD = 64


def review_rate_shrinkage(spark: SparkSession, source: Source) -> DataFrame:
    """Shrink each merchant's lifetime review rate toward the prior mean; fewer orders mean stronger shrinkage."""
    purchases = read_table(spark, source, "purchase").filter(has_merchant())
    merchants = materialize(
        purchases.groupBy("merchant_id").agg(*order_measures()).drop("order_value")
    )
    alpha, beta = fit_beta_binomial(merchants, "review_count", "order_count")
    posterior_mean = (col("review_count") + alpha) / (col("order_count") + alpha + beta)
    return merchants.withColumns(
        {
            "prior_alpha": lit(alpha),
            "prior_beta": lit(beta),
            "steady_rate": posterior_mean,
        }
    )


def fit_beta_binomial(
    df: DataFrame, successes_col: str, trials_col: str
) -> tuple[float, float]:
    """Return the maximum likelihood estimates of alpha and beta within ``PRIOR_RANGE``, given per-group counts.

    The histograms of success, failure and trial counts are sufficient statistics. They are computed in one
    pass, so the optimisation never rereads the data. They stay small because n distinct counts require about
    n * n / 2 trials.
    """
    successes, failures, trials = _histograms(
        df, successes_col, f"{trials_col} - {successes_col}", trials_col
    )

    def fit_beta(alpha: float) -> float:
        return _find_maximum(
            lambda beta: failures.slope(beta) - trials.slope(alpha + beta), *PRIOR_RANGE
        )

    def gradient(alpha: float) -> float:
        return successes.slope(alpha) - trials.slope(alpha + fit_beta(alpha))

    def log_likelihood(prior: tuple[float, float]) -> float:
        return (
            successes.level(prior[0])
            + failures.level(prior[1])
            - trials.level(sum(prior))
        )

    # Very different group sizes can make the likelihood multimodal, so refine each local maximum the grid brackets.
    grid = [
        (alpha, gradient(alpha)) for alpha in np.geomspace(*PRIOR_RANGE, 28).tolist()
    ]
    maxima = [
        _find_maximum(gradient, lo, hi)
        for (lo, grad_lo), (hi, grad_hi) in pairwise(grid)
        if grad_lo > 0 >= grad_hi
    ]
    return max(
        ((alpha, fit_beta(alpha)) for alpha in (*maxima, *PRIOR_RANGE)),
        key=log_likelihood,
    )


class _LogRisingFactorialSum:
    """The sum of log(x (x + 1) ... (x + m - 1)) over a histogram of counts m, and its derivative in x."""

    def __init__(self, counts: np.ndarray, weights: np.ndarray):
        self._steps = np.arange(_HEAD)
        self._reaching = np.array(
            [weights[counts > step].sum() for step in self._steps]
        )
        self._rest = counts[counts > _HEAD] - _HEAD
        self._weights = weights[counts > _HEAD]

    def level(self, x: float) -> float:
        start, end = x + _HEAD, x + _HEAD + self._rest
        tail = (start - 0.5) * np.log1p(self._rest / start) + self._rest * (
            np.log(end) - 1
        )
        tail += (1 / end - 1 / start) / 12 - (end**-3 - start**-3) / 360
        return self._reaching @ np.log(x + self._steps) + self._weights @ tail

    def slope(self, x: float) -> float:
        start, end = x + _HEAD, x + _HEAD + self._rest
        tail = np.log1p(self._rest / start) - (1 / end - 1 / start) / 2
        tail += (end**-4 - start**-4) / 120 - (end**-2 - start**-2) / 12
        return self._reaching @ (1 / (x + self._steps)) + self._weights @ tail


def _histograms(df: DataFrame, *count_exprs: str) -> list[_LogRisingFactorialSum]:
    exploded_df = df.selectExpr(
        f"posexplode(array({', '.join(count_exprs)})) AS (kind, value)"
    )
    rows = exploded_df.groupBy("kind", "value").count().collect()
    bins = np.array(sorted(rows), dtype=float).reshape(-1, 3)
    return [
        _LogRisingFactorialSum(*bins[bins[:, 0] == index, 1:].T)
        for index in range(len(count_exprs))
    ]


def _find_maximum(gradient: Callable[[float], float], lo: float, hi: float) -> float:
    """Find the argmax of a unimodal function by log-scale bisection on its gradient."""
    if gradient(lo) <= 0:
        return lo
    if gradient(hi) > 0:
        return hi
    while lo < (mid := math.sqrt(lo * hi)) < hi:
        lo, hi = (mid, hi) if gradient(mid) > 0 else (lo, mid)
    return lo
