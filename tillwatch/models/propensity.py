"""Propensity models for order reviews and return declines.

Both outcomes depend mostly on the merchant's historical rate and on the amount relative to its typical amount.
These are aggregated per merchant and used, with a few simple features, in a logistic regression.
"""

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    pmod,
    rint,
    when,
    zeroifnull,
)

from tillwatch.functions.clock import DAY_MS, HOUR_MS, period_index, resolve_run_time
from tillwatch.functions.measures import is_review, return_outcome
from tillwatch.operators.joins import lookup_join
from tillwatch.plans.metrics.totals import detail_totals
from tillwatch.plans.returns.handling import get_latest_requests
from tillwatch.sources.snapshot import Source, read_table
from tillwatch.storage.scratch import materialize

# Pseudo-count for smoothing each merchant's rate toward the global rate.
_PRIOR_CASES = 15
# Beyond about twelve times the typical amount, a value is more likely a data entry error than a signal.
_MAX_LOG_RATIO = 2.5
_DAY_PARTS = 4
_GRID_STEPS = 10


def review_decision_model(
    spark: SparkSession,
    source: Source,
    as_of_ms: int | None = None,
    scored_days: int = 7,
) -> DataFrame:
    """Predict the review probability of recent orders with a model trained on older orders.

    The probabilities sum to the expected number of reviews.
    """
    as_of_ms = resolve_run_time(as_of_ms)
    orders = (
        read_table(spark, source, "purchase")
        .dropna(subset="timestamp")
        .withColumn("is_review", is_review())
    )
    day_part = pmod(
        period_index("timestamp", 24 // _DAY_PARTS * HOUR_MS), lit(_DAY_PARTS)
    )
    scored = score_cases(
        orders,
        is_training=col("timestamp") < as_of_ms - scored_days * DAY_MS,
        label=col("is_review"),
        size=col("amount"),
        features=[
            col("customer_id").isNull(),
            *(day_part == part for part in range(1, _DAY_PARTS)),
        ],
    )
    return scored.selectExpr(
        "order_id",
        "merchant_id",
        "timestamp",
        "is_review",
        "chance AS review_probability",
    )


def return_decline_model(
    spark: SparkSession,
    source: Source,
    as_of_ms: int | None = None,
    scored_days: int = 28,
) -> DataFrame:
    """Predict the decline probability of recent or undecided returns with a model trained on older decisions."""
    as_of_ms = resolve_run_time(as_of_ms)
    requests = materialize(
        get_latest_requests(read_table(spark, source, "return_request"))
        .join(
            detail_totals(read_table(spark, source, "return_details")),
            "return_id",
            "left",
        )
        .withColumn("outcome", return_outcome())
    )
    is_before_cutoff = col("updated_at").isNotNull() & (
        col("updated_at") < as_of_ms - scored_days * DAY_MS
    )
    scored = score_cases(
        requests,
        is_training=is_before_cutoff & (col("outcome") != "undecided"),
        label=col("outcome") == "declined",
        size=col("return_value"),
        features=[log1p(zeroifnull("articles"))],
    )
    return scored.selectExpr(
        "return_id", "merchant_id", "outcome", "chance AS decline_probability"
    )


def score_cases(
    df: DataFrame,
    is_training: Column,
    label: Column,
    size: Column,
    features: Sequence[Column],
) -> DataFrame:
    """Fit on the training rows and return the other rows with their positive-class probability in ``chance``.

    The labels of the scored rows are never used. ``size`` may be null; the other arguments may not. If the
    training set is missing either class, every row gets the smoothed global rate.
    """
    # Aggregate the logarithms as decimals so that refitting is deterministic.
    log_size = when(size > 0, log(size)).cast("decimal(8,4)")
    df = df.withColumns({"_label": label.cast("int"), "_log_size": log_size})
    training_df = df.filter(is_training)
    scoring_df = df.filter(~is_training)
    merchants = materialize(
        training_df.groupBy("merchant_id").agg(
            count("*").alias("_cases"),
            F.sum("_label").alias("_hits"),
            avg("_log_size").alias("_usual_log_size"),
        )
    )
    total, positives = merchants.agg(
        zeroifnull(F.sum("_cases")), zeroifnull(F.sum("_hits"))
    ).first()
    global_rate = (positives + 1) / (total + 2)
    if positives in (0, total):
        return scoring_df.withColumn("chance", lit(global_rate))

    # Exclude each training row from its own merchant's rate to prevent target leakage.
    leave_one_out = {"_cases": col("_cases") - 1, "_hits": col("_hits") - col("_label")}
    feature_cols = [
        column.cast("double")
        for column in (*_merchant_features(global_rate), *features)
    ]
    # Bin the features and merge similar rows into weighted examples, so iteration cost does not grow with row count.
    binned_cols = {
        f"input_{i}": rint(column * _GRID_STEPS) / _GRID_STEPS
        for i, column in enumerate(feature_cols)
    }
    examples = materialize(
        lookup_join(training_df, merchants, ["merchant_id"])
        .withColumns(leave_one_out)
        .withColumns(binned_cols)
        .groupBy(*binned_cols, col("_label").alias("label"))
        .count()
    )
    regression = LogisticRegression(regParam=2 / total, weightCol="count")
    model = regression.fit(
        examples.withColumn("features", array_to_vector(array(*binned_cols)))
    )
    weights = (
        round(float(weight), 6) for weight in (model.intercept, *model.coefficients)
    )
    log_odds = sum(
        weight * column for weight, column in zip(weights, (lit(1.0), *feature_cols))
    )
    return lookup_join(scoring_df, merchants, ["merchant_id"], "left").withColumn(
        "chance", 1 / (1 + exp(-log_odds))
    )


def _merchant_features(global_rate: float) -> list[Column]:
    smoothed_rate = (zeroifnull("_hits") + _PRIOR_CASES * global_rate) / (
        zeroifnull("_cases") + _PRIOR_CASES
    )
    log_odds_ratio = log(smoothed_rate / (1 - smoothed_rate)) - math.log(
        global_rate / (1 - global_rate)
    )
    log_size_ratio = (col("_log_size") - col("_usual_log_size")).cast("double")
    relative_size = least(
        greatest(zeroifnull(log_size_ratio), lit(-_MAX_LOG_RATIO)), lit(_MAX_LOG_RATIO)
    )
    return [log_odds_ratio, relative_size, log_size_ratio.isNull()]
