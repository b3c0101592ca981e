"""Multivariate anomaly detection on each merchant's last 24 hours, across all ten metrics.

Each metric is expressed as a variance-stabilised deviation from the merchant's baseline, so noise is comparable
for small and large merchants. Deviations are usually correlated: more orders mean more lines and more value.
The score is the Mahalanobis distance under their covariance, so it is high both for large deviations and for
moderate ones that break the usual correlation, such as orders without lines.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    avg,
    col,
    element_at,
    greatest,
    lit,
    posexplode,
    sqrt,
)

from tillwatch.plans.metrics.health import merchant_health
from tillwatch.plans.metrics.totals import METRICS
from tillwatch.sources.snapshot import Source
from tillwatch.storage.scratch import materialize

# The 99.9th percentile of the Mahalanobis distance for a ten-dimensional normal distribution.
ANOMALY_THRESHOLD = 5.44
# Added to every variance so the covariance matrix stays invertible when a metric is constant.
_MIN_VARIANCE = 0.05


def merchant_anomaly_scores(
    spark: SparkSession, source: Source, as_of_ms: int | None = None
) -> DataFrame:
    """Return one row per merchant with metrics; a higher ``anomaly_score`` is more anomalous.

    ``leading_metric`` contributes most to the score, and ``leading_deviation`` is positive if it is above baseline.
    The mean and covariance are fitted on merchants with orders in the last week, then refitted without the
    outliers, which would otherwise mask each other.
    """
    merchants = materialize(
        merchant_health(spark, source, as_of_ms).selectExpr(
            "merchant_id",
            "order_count_7d + order_count_wow > 0 AS is_active",
            f"array({', '.join(map(_deviation_sql, METRICS))}) AS deviations",
        )
    )
    active_merchants = merchants.filter("is_active")
    inliers = _score_merchants(active_merchants, active_merchants).filter(
        "NOT is_unusual"
    )
    leading_position = array_position("parts", array_max("parts")).cast("int")
    return _score_merchants(merchants, inliers).select(
        "merchant_id",
        "anomaly_score",
        "is_unusual",
        element_at(lit(list(METRICS)), leading_position).alias("leading_metric"),
        element_at("deviations", leading_position).alias("leading_deviation"),
    )


def _deviation_sql(metric: str) -> str:
    """Build SQL for a metric's deviation as a difference of square roots, which stabilises the variance of counts."""

    def signed_sqrt(expr: str) -> str:
        return f"signum({expr}) * sqrt(abs({expr}))"

    if metric.endswith("rate"):
        return f"coalesce(2 * sqrt(order_count_now) * ({signed_sqrt(f'{metric}_now')} - {signed_sqrt(f'{metric}_global')}), 0)"
    current, week_total, week_ago = (
        f"coalesce({metric}_{window}, 0)" for window in ("now", "7d", "wow")
    )
    daily_baseline = f"({week_total} - {current} + {week_ago}) / 7"
    # Normalise monetary metrics by the merchant's average order value.
    unit = (
        "abs(order_value_global) / order_count_global"
        if metric.endswith("value")
        else "1"
    )
    return f"coalesce(try_divide(2 * ({signed_sqrt(current)} - {signed_sqrt(daily_baseline)}), sqrt({unit})), 0)"


def _score_merchants(merchants: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Score ``merchants`` by Mahalanobis distance from ``reference_df``; ``parts`` sums to the squared score."""
    means, covariance = _mean_and_covariance(reference_df)
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    precision = (
        eigenvectors / (eigenvalues.clip(min=0) + _MIN_VARIANCE) @ eigenvectors.T
    )
    centred_exprs = [
        f"(deviations[{index}] - {mean!r}D)"
        for index, mean in enumerate(means.tolist())
    ]
    contributions = (
        f"{expr} * ({' + '.join(f'{weight!r}D * {other}' for weight, other in zip(row, centred_exprs))})"
        for expr, row in zip(centred_exprs, precision.tolist())
    )
    squared_distance = aggregate("parts", lit(0.0), lambda acc, x: acc + x)
    return (
        merchants.withColumn("parts", F.expr(f"array({', '.join(contributions)})"))
        .withColumn("anomaly_score", sqrt(greatest(squared_distance, lit(0.0))))
        .withColumn("is_unusual", col("anomaly_score") > ANOMALY_THRESHOLD)
    )


def _mean_and_covariance(merchants: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean vector and covariance matrix of the deviations, or zeros for empty input."""
    indexes = range(len(METRICS))
    second_moments = (f"avg(deviation * deviations[{index}])" for index in indexes)
    rows = (
        merchants.select(
            "deviations", posexplode("deviations").alias("index", "deviation")
        )
        .groupBy("index")
        .agg(avg("deviation"), *map(F.expr, second_moments))
        .collect()
    )
    moments = (
        np.array(sorted(rows)) if rows else np.zeros((len(indexes), len(indexes) + 2))
    )
    means = moments[:, 1]
    return means, moments[:, 2:] - np.outer(means, means)
