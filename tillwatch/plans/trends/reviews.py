"""Changes in the share of orders sent to review."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    lit,
    sqrt,
    struct,
    try_divide,
)

from tillwatch.functions.measures import (
    has_merchant,
    is_review,
    safe_ratio,
    sum_columns,
)
from tillwatch.functions.windows import Windows
from tillwatch.sources.snapshot import Source, read_table


def review_rate_shift_alerts(
    spark: SparkSession,
    source: Source,
    as_of_ms: int | None = None,
    z_limit: float = 3.0,
) -> DataFrame:
    """Compare each merchant's review rate in the last 24 hours with the preceding seven days.

    A two-proportion z-test distinguishes significant shifts from small-sample noise.
    """
    windows = Windows.at(as_of_ms)
    timestamp = col("timestamp")
    counts = _reviews_in_periods(
        read_table(spark, source, "purchase"),
        recent=timestamp >= windows.day_ago,
        base=timestamp.between(windows.eight_days_ago, windows.day_ago - 1),
    )
    recent_orders = col("recent_orders")
    base_orders = col("base_orders")
    pooled_rate = safe_ratio(
        "recent_reviews + base_reviews", "recent_orders + base_orders"
    )
    standard_error = sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / recent_orders + 1 / base_orders)
    )
    recent_rate = safe_ratio("recent_reviews", "recent_orders")
    base_rate = safe_ratio("base_reviews", "base_orders")
    return (
        counts.filter((recent_orders > 0) & (base_orders > 0))
        .select(
            "merchant_id",
            recent_orders,
            base_orders,
            recent_rate.alias("recent_rate"),
            base_rate.alias("base_rate"),
            try_divide(recent_rate - base_rate, standard_error).alias("z_score"),
        )
        .withColumn(
            "is_alert", coalesce(F.round(F.abs("z_score"), 6) >= z_limit, lit(False))
        )
    )


def review_rate_change_drivers(
    spark: SparkSession, source: Source, as_of_ms: int | None = None
) -> DataFrame:
    """Decompose the overall week-over-week change in review rate by merchant.

    ``rate_effect`` comes from the change in a merchant's own rate and ``mix_effect`` from the change in its
    share of all orders. Across all rows, they sum to last week's rate minus the current rate. The result is
    empty if either window has no orders.
    """
    windows = Windows.at(as_of_ms)
    timestamp = col("timestamp")
    counts = _reviews_in_periods(
        read_table(spark, source, "purchase"),
        now=timestamp >= windows.day_ago,
        wow=timestamp.between(windows.eight_days_ago, windows.week_ago),
    )
    overall_counts = counts.agg(
        struct(*sum_columns("now_orders", "wow_orders"))
    ).scalar()
    rate_now = safe_ratio("now_reviews", "now_orders")
    rate_wow = safe_ratio("wow_reviews", "wow_orders")
    return (
        counts.withColumn("overall", overall_counts)
        .filter("overall.now_orders > 0 AND overall.wow_orders > 0")
        .select(
            "merchant_id",
            safe_ratio("now_orders", "overall.now_orders").alias("share_now"),
            safe_ratio("wow_orders", "overall.wow_orders").alias("share_wow"),
            coalesce(rate_now, rate_wow).alias("rate_now"),
            coalesce(rate_wow, rate_now).alias("rate_wow"),
        )
        .withColumn(
            "rate_effect", expr("(rate_wow - rate_now) * (share_wow + share_now) / 2")
        )
        .withColumn(
            "mix_effect", expr("(share_wow - share_now) * (rate_wow + rate_now) / 2")
        )
    )


def _reviews_in_periods(purchase: DataFrame, **period_filters: Column) -> DataFrame:
    """Count ``<period>_orders`` and ``<period>_reviews`` per merchant, reading only the two given periods."""
    in_first_period, in_second_period = period_filters.values()
    return (
        purchase.filter(has_merchant() & (in_first_period | in_second_period))
        .groupBy("merchant_id")
        .agg(
            *(
                count_if(in_period).alias(f"{name}_orders")
                for name, in_period in period_filters.items()
            ),
            *(
                count_if(in_period & is_review()).alias(f"{name}_reviews")
                for name, in_period in period_filters.items()
            ),
        )
    )
