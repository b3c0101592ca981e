"""Forecast daily orders top-down, allocating a platform-wide forecast by each merchant's recent share.

Most merchants have too few orders to estimate weekly seasonality or trend. The platform has enough for both.
"""

import json

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_from_unix_date,
    expr,
    floor,
    from_json,
    get,
    greatest,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from tillwatch.functions.clock import last_full_day, resolve_run_time
from tillwatch.plans.days import daily_order_counts
from tillwatch.sources.snapshot import Source, read_table
from tillwatch.storage.scratch import materialize

_DAYS_PER_WEEK = 7
_MAX_DAILY_GROWTH = 0.02


def order_volume_forecast(
    spark: SparkSession,
    source: Source,
    as_of_ms: int | None = None,
    half_life_days: float = 14,
) -> DataFrame:
    """Return forecast, actual and previous-week orders per merchant for the last seven complete days.

    The model is fitted on all earlier days, exponentially weighted with a half-life of ``half_life_days``. The
    forecast is the Poisson median, which minimises absolute error. Set ``as_of_ms`` a week ahead to forecast
    the coming days.
    """
    as_of_ms = resolve_run_time(as_of_ms)
    cutoff_day = last_full_day(as_of_ms) - _DAYS_PER_WEEK
    daily_counts = materialize(
        daily_order_counts(read_table(spark, source, "purchase"), as_of_ms)
    )
    # The last training day has age 0, and the forecast days have ages -1 to -7.
    age, orders = col("age"), col("order_count")
    daily_counts = daily_counts.withColumn("age", cutoff_day - col("day"))

    # Collects only one row per calendar day.
    totals = dict(
        daily_counts.filter(age >= 0).groupBy(age).agg(F.sum(orders)).collect()
    )
    platform_totals = np.array(
        [totals.get(age_days, 0) for age_days in range(max(totals, default=0) + 1)],
        dtype=float,
    )
    decay = 0.5 ** (1 / half_life_days)
    weights = decay ** np.arange(len(platform_totals))
    # A new merchant's share is computed only over the days since its first order.
    cumulative_totals = from_json(
        lit(json.dumps(np.cumsum(platform_totals * weights).tolist())), "array<double>"
    )
    share = try_divide(
        F.sum(when(age >= 0, orders * F.pow(decay, age))),
        get(cumulative_totals, F.max(age)),
    )
    forecast_days = [
        struct(
            date_from_unix_date(lit(cutoff_day + horizon)).alias("forecast_date"),
            expr(f"sum(IF(age = {-horizon}, order_count, 0)) AS actual_orders"),
            expr(
                f"sum(IF(age = {_DAYS_PER_WEEK - horizon}, order_count, 0)) AS wow_orders"
            ),
            lit(platform_forecast).alias("platform_orders"),
        )
        for horizon, platform_forecast in enumerate(
            _forecast_platform_week(platform_totals, weights), start=1
        )
    ]
    mean = col("share") * col("platform_orders")
    poisson_median = greatest(floor(mean + 1 / 3 - try_divide(lit(0.02), mean)), lit(0))
    return (
        daily_counts.groupBy("merchant_id")
        .agg(
            F.max(age).alias("oldest"),
            share.alias("share"),
            array(*forecast_days).alias("days"),
        )
        .filter(col("oldest") >= 0)
        .select("merchant_id", "share", inline("days"))
        .withColumn("forecast_orders", poisson_median.cast("double"))
        .drop("share", "platform_orders")
    )


def _forecast_platform_week(
    totals_by_age: np.ndarray, weights: np.ndarray
) -> list[float]:
    """Forecast the next seven daily totals from the trend and each weekday's detrended weighted median.

    Medians make the forecast robust to outliers such as a sales weekend or an outage.
    """
    if len(totals_by_age) < 2 * _DAYS_PER_WEEK:
        return [float(np.average(totals_by_age, weights=weights))] * _DAYS_PER_WEEK
    weekly_growth = np.log1p(totals_by_age[:-_DAYS_PER_WEEK]) - np.log1p(
        totals_by_age[_DAYS_PER_WEEK:]
    )
    trend = np.clip(
        _weighted_median(weekly_growth, weights[:-_DAYS_PER_WEEK]) / _DAYS_PER_WEEK,
        -_MAX_DAILY_GROWTH,
        _MAX_DAILY_GROWTH,
    )
    detrended = totals_by_age * np.exp(trend * np.arange(len(totals_by_age)))
    weekdays = {
        horizon: slice(_DAYS_PER_WEEK - horizon, None, _DAYS_PER_WEEK)
        for horizon in range(1, _DAYS_PER_WEEK + 1)
    }
    return [
        float(
            _weighted_median(detrended[weekday_slice], weights[weekday_slice])
            * np.exp(trend * horizon)
        )
        for horizon, weekday_slice in weekdays.items()
    ]


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    order = np.argsort(values)
    cumulative_weights = np.cumsum(weights[order])
    return values[
        order[np.searchsorted(cumulative_weights, cumulative_weights[-1] / 2)]
    ]
