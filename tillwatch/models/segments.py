"""Cluster similar merchants into segments for peer comparison."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    lit,
    stddev_pop,
    struct,
)

from tillwatch.plans.metrics.health import merchant_health
from tillwatch.sources.snapshot import Source
from tillwatch.storage.scratch import materialize

_FEATURES = {
    "log_ticket": "ln(order_value_global / order_count_global)",
    "log_basket": "ln(order_line_count_global / order_count_global)",
    "review_rate": "review_rate_global",
    "return_rate": "least(greatest(return_rate_global, 0), 1)",
}


def merchant_segments(
    spark: SparkSession,
    source: Source,
    segments: int = 5,
    starts: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Cluster merchants with positive lifetime value by average order value, basket size, review and return rates.

    Runs k-means ``starts`` times on the standardised features and keeps the model with the lowest training cost.
    Segments are numbered in order of their minimum merchant id.
    """
    feature_exprs = (f"{expr} AS {name}" for name, expr in _FEATURES.items())
    merchants = materialize(
        merchant_health(spark, source)
        .filter("order_value_global > 0")
        .selectExpr("merchant_id", *feature_exprs)
    )
    scaled_cols = _standardise_features(merchants)
    if segments == 1 or not scaled_cols:
        return merchants.withColumn("segment", lit(1))

    features_df = merchants.withColumn("features", array_to_vector(array(*scaled_cols)))
    # Spark's k-means fails unless initialisation finds k distinct points; each init step adds at least one.
    k = features_df.select(*scaled_cols).distinct().limit(segments).count()
    k_means = KMeans(k=k, initSteps=k, maxIter=100, tol=0.01)
    models = (k_means.setSeed(seed + run).fit(features_df) for run in range(starts))
    predictions = min(models, key=lambda model: model.summary.trainingCost).transform(
        features_df
    )
    clusters = sorted(
        predictions.groupBy("prediction").agg(F.min("merchant_id")).collect(),
        key=lambda row: row[1],
    )
    segment = array_position(
        lit([row.prediction for row in clusters]), col("prediction")
    )
    return predictions.select(*merchants.columns, segment.cast("int").alias("segment"))


def _standardise_features(merchants: DataFrame) -> list[Column]:
    """Return the non-constant features, scaled to zero mean and unit variance."""
    stats = (
        struct(avg(name), stddev_pop(name), F.min(name) < F.max(name))
        for name in _FEATURES
    )
    return [
        (col(name) - mean) / stddev
        for name, (mean, stddev, has_variance) in zip(
            _FEATURES, merchants.agg(*stats).first()
        )
        if has_variance
    ]
