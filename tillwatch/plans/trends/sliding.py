"""Review rates over 24-hour windows that slide hourly, for batch or streaming purchases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, size

from tillwatch.functions.clock import (
    DAY_MS,
    FIRST_PLAUSIBLE_MS,
    HOUR_MS,
    LAST_CALENDAR_MS,
    period_index,
)
from tillwatch.functions.measures import has_merchant, is_review
from tillwatch.operators.skew import task_count

# Default alert thresholds: a window's minimum order count and minimum review rate.
MIN_ORDERS = 10
MIN_RATE = 0.3

_HOURS_PER_DAY = DAY_MS // HOUR_MS


def windows_by_day(purchase: DataFrame) -> DataFrame:
    """Return one row per merchant and ``day`` with the 24 ``windows`` that start on that day.

    Each window holds its start time, order count and review count. For most merchants, a day's 48 counters are
    larger than the raw orders, so the orders are shuffled before aggregation.
    """
    day = period_index("timestamp", DAY_MS)
    window_exprs = (
        f"""struct(day * {DAY_MS} + {start_hour * HOUR_MS} AS window_start_ms,
                   count(*) FILTER (WHERE {in_window}) AS order_count,
                   count(*) FILTER (WHERE is_review AND {in_window}) AS review_count)"""
        for start_hour in range(_HOURS_PER_DAY)
        for in_window in [
            f"hour >= {start_hour} AND hour < {start_hour + _HOURS_PER_DAY}"
        ]
    )
    return (
        purchase.filter(
            has_merchant()
            & col("timestamp").between(FIRST_PLAUSIBLE_MS, LAST_CALENDAR_MS)
        )
        .withColumn("day", explode(array(day - 1, day)))
        .withColumn(
            "hour", period_index("timestamp", HOUR_MS) - col("day") * _HOURS_PER_DAY
        )
        .withColumn("is_review", is_review())
        .repartition(task_count(purchase), "merchant_id", "day")
        .groupBy("merchant_id", "day")
        .agg(expr(f"array({', '.join(window_exprs)})").alias("windows"))
    )


def alerts_by_busy_day(
    daily_windows: DataFrame, min_orders: int = MIN_ORDERS, min_rate: float = MIN_RATE
) -> DataFrame:
    """Filter ``windows_by_day`` output to rows where at least one window reaches ``min_orders``.

    The ``alerts`` column lists the qualifying windows whose review rate is at least ``min_rate``.
    """
    eligible_windows = F.filter(
        "windows", lambda window: window["order_count"] >= max(min_orders, 1)
    )
    alerts = F.filter(
        "busy",
        lambda window: window["review_count"] / window["order_count"] >= min_rate,
    )
    return (
        daily_windows.withColumn("busy", eligible_windows)
        .filter(size("busy") > 0)
        .withColumn("alerts", alerts)
    )
