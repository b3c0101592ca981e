"""Individual metric families. They read fewer tables than ``merchant_health``, and most cover more merchants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.functions.measures import cast_decimals_to_double
from tillwatch.functions.windows import Windows, window_columns
from tillwatch.plans.metrics.health import merchant_health
from tillwatch.plans.metrics.totals import (
    line_totals,
    purchase_totals,
    return_totals,
    join_return_details,
    with_rates,
)
from tillwatch.sources.snapshot import Source, read_table

# 2023-11-07 12:00 UTC, two days after daylight saving time ended in New York.
DEFAULT_REPLAY_MS = 1_699_358_400_000
DEFAULT_ZONE = "America/New_York"


def purchase_windows(
    spark: SparkSession, source: Source, as_of_ms: int | None = None
) -> DataFrame:
    """Compute orders, order value, reviews and review rate for every merchant with purchases, reported or not."""
    totals = purchase_totals(
        read_table(spark, source, "purchase"), Windows.at(as_of_ms)
    )
    return cast_decimals_to_double(with_rates(totals, "review_rate"))


def review_windows(
    spark: SparkSession, source: Source, as_of_ms: int | None = None
) -> DataFrame:
    """Count the orders sent to review for every merchant with purchases."""
    return _select_metrics(purchase_windows(spark, source, as_of_ms), "review_count")


def review_rate(
    spark: SparkSession, source: Source, as_of_ms: int | None = None
) -> DataFrame:
    """Compute the share of orders sent to review for every merchant with purchases."""
    return _select_metrics(purchase_windows(spark, source, as_of_ms), "review_rate")


def order_line_windows(
    spark: SparkSession, source: Source, as_of_ms: int | None = None
) -> DataFrame:
    """Count the distinct lines each merchant sold in its own orders, windowed by order timestamp."""
    purchase = read_table(spark, source, "purchase")
    cart_item = read_table(spark, source, "cart_item")
    return line_totals(purchase, cart_item, Windows.at(as_of_ms))


def return_windows(
    spark: SparkSession, source: Source, as_of_ms: int | None = None
) -> DataFrame:
    """Compute return count, return value, approvals and declines for every merchant with returns.

    Return requests without matching details are excluded.
    """
    requests = read_table(spark, source, "return_request")
    details = read_table(spark, source, "return_details")
    return cast_decimals_to_double(
        return_totals(join_return_details(requests, details), Windows.at(as_of_ms))
    )


def return_decision_windows(
    spark: SparkSession, source: Source, as_of_ms: int | None = None
) -> DataFrame:
    """Count approved and declined items for every merchant with returns, windowed by decision time."""
    return _select_metrics(
        return_windows(spark, source, as_of_ms), "approve_count", "decline_count"
    )


def return_rate(
    spark: SparkSession, source: Source, as_of_ms: int | None = None
) -> DataFrame:
    """Compute the ratio of return value to order value for every merchant in ``merchant_health``."""
    return _select_metrics(merchant_health(spark, source, as_of_ms), "return_rate")


def local_calendar_windows(
    spark: SparkSession,
    source: Source,
    as_of_ms: int = DEFAULT_REPLAY_MS,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Compute order count and value as of a past run time, using calendar windows in a local time zone.

    A seven-day window is an hour longer or shorter across a DST transition. Orders after ``as_of_ms`` are excluded.
    """
    timestamp = col("timestamp")
    orders_as_of = read_table(spark, source, "purchase").filter(
        timestamp.isNull() | (timestamp <= as_of_ms)
    )
    totals = purchase_totals(orders_as_of, Windows.in_zone(as_of_ms, zone))
    return cast_decimals_to_double(
        _select_metrics(totals, "order_count", "order_value")
    )


def _select_metrics(df: DataFrame, *metrics: str) -> DataFrame:
    return df.select("merchant_id", *window_columns(*metrics))
