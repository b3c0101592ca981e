"""Order amount distributions: outliers and quantiles."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tillwatch.functions.measures import has_merchant
from tillwatch.functions.windows import Windows, aggregate_per_window, unpivot_windows
from tillwatch.operators.joins import lookup_join, union_by_name
from tillwatch.operators.quantiles import exact_quantiles, median_over, value_counts
from tillwatch.operators.skew import split_hot_keys
from tillwatch.sources.snapshot import Source, read_table
from tillwatch.storage.scratch import materialize

_PERCENTS = (50, 90, 99)


def order_amount_outliers(
    spark: SparkSession, source: Source, deviations: float = 20
) -> DataFrame:
    """Find orders more than ``deviations`` median absolute deviations above their merchant's median amount.

    A single outlier can distort a merchant's order value and return rate. Both medians are exact.
    """
    orders = (
        read_table(spark, source, "purchase")
        .filter(has_merchant() & (col("amount") > 0))
        .withColumn("cents", (col("amount") * 100).cast("bigint"))
    )
    regular_orders, skewed_orders = split_hot_keys(orders, "merchant_id")
    return (
        union_by_name(
            _with_medians(regular_orders), _with_medians_skewed(skewed_orders)
        )
        .filter(
            (col("deviation") > 0)
            & (col("cents") - col("median") > col("deviation") * deviations)
        )
        .select(
            "order_id",
            "merchant_id",
            "amount",
            _cents_to_amount("median").alias("median_amount"),
            _cents_to_amount("deviation").alias("median_deviation"),
        )
    )


def _with_medians(orders: DataFrame) -> DataFrame:
    """Add the merchant's ``median`` and median absolute ``deviation``, in cents."""
    with_median = orders.withColumn("median", median_over("cents", "merchant_id"))
    return with_median.withColumn(
        "deviation", median_over("abs(cents - median)", "merchant_id")
    )


def _with_medians_skewed(orders: DataFrame) -> DataFrame:
    """Add the same columns as ``_with_medians`` for merchants too large for a single task."""
    amount_counts = materialize(value_counts(orders, ["merchant_id"], "cents"))
    medians = exact_quantiles(amount_counts, ["merchant_id"], "cents", {"median": 50})
    abs_deviations = lookup_join(amount_counts, medians, ["merchant_id"]).withColumn(
        "distance", expr("abs(cents - median)")
    )
    merchant_stats = exact_quantiles(
        abs_deviations, ["merchant_id", "median"], "distance", {"deviation": 50}
    )
    return lookup_join(orders, merchant_stats, ["merchant_id"])


def approx_order_value_quantiles(
    spark: SparkSession,
    source: Source,
    as_of_ms: int | None = None,
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate the p50, p90 and p99 order amounts per merchant and window using bounded-size sketches.

    Each quantile is an observed amount, with a relative rank error of at most ``1 / accuracy``.
    """
    fractions = ", ".join(str(percent / 100) for percent in _PERCENTS)
    wide_df = (
        read_table(spark, source, "purchase")
        .filter(has_merchant() & col("amount").isNotNull())
        .withColumn("windows", Windows.at(as_of_ms).of("timestamp"))
        .groupBy("merchant_id")
        .agg(
            *aggregate_per_window("amount_count", "count(*)"),
            *aggregate_per_window(
                "quantiles",
                f"percentile_approx(amount, array({fractions}), {accuracy})",
            ),
        )
    )
    quantiles = (
        col("quantiles")[index].alias(f"p{percent}")
        for index, percent in enumerate(_PERCENTS)
    )
    return (
        unpivot_windows(wide_df, ["merchant_id"], ["amount_count", "quantiles"])
        .filter(col("amount_count") > 0)
        .select("merchant_id", "window_name", "amount_count", *quantiles)
    )


def _cents_to_amount(cents_col: str) -> Column:
    return (col(cents_col).cast("decimal(14,0)") / 100).cast("decimal(12,2)")
