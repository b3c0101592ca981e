"""Request-level return metrics based on each request's latest state. The report counts articles instead."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_from_unix_date,
    greatest,
    posexplode,
    struct,
    try_subtract,
    when,
    zeroifnull,
)

from tillwatch.functions.clock import (
    DAY_MS,
    last_full_day,
    period_index,
    resolve_run_time,
)
from tillwatch.functions.measures import (
    APPROVED,
    DECLINED,
    has_merchant,
    safe_ratio,
    return_outcome,
)
from tillwatch.functions.windows import Windows, aggregate_per_window, unpivot_windows
from tillwatch.operators.quantiles import exact_quantiles, value_counts
from tillwatch.operators.series import fill_missing_days
from tillwatch.plans.days import filter_complete_days
from tillwatch.plans.metrics.totals import detail_totals
from tillwatch.sources.snapshot import Source, read_table

_AGE_LIMITS_DAYS = (1, 7, 30)


def get_latest_requests(return_request: DataFrame) -> DataFrame:
    """Keep the most recently updated row per return. The other columns break ties deterministically."""
    latest = F.max(struct("updated_at", "review_status", "merchant_id", "initiated_at"))
    return (
        return_request.groupBy("return_id")
        .agg(latest.alias("newest"))
        .select("return_id", "newest.*")
    )


def return_decisions_by_request(
    spark: SparkSession, source: Source, as_of_ms: int | None = None
) -> DataFrame:
    """Compute approved and declined request counts and the approval rate per merchant, windowed by decision time."""
    wide_df = (
        _read_merchant_requests(spark, source)
        .withColumn("windows", Windows.at(as_of_ms).of("updated_at"))
        .groupBy("merchant_id")
        .agg(
            *aggregate_per_window(
                "approved_requests", f"count_if(review_status = {APPROVED})"
            ),
            *aggregate_per_window(
                "declined_requests", f"count_if(review_status = {DECLINED})"
            ),
        )
    )
    return unpivot_windows(
        wide_df, ["merchant_id"], ["approved_requests", "declined_requests"]
    ).withColumn(
        "approval_rate",
        safe_ratio("approved_requests", "approved_requests + declined_requests"),
    )


def return_decision_latency(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean, exact p50, exact p90 and maximum decision latency per merchant and outcome."""
    group_cols = ["merchant_id", "outcome"]
    decided = (
        _read_merchant_requests(spark, source)
        .filter(
            "outcome != 'undecided' AND initiated_at >= 0 AND updated_at >= initiated_at"
        )
        .withColumn("wait_ms", try_subtract("updated_at", "initiated_at"))
    )
    latency_counts = value_counts(decided, group_cols, "wait_ms")
    total_latency = F.sum(
        col("wait_ms").cast("decimal(19,0)") * col("occurrences")
    ).cast("double")
    summary = latency_counts.groupBy(*group_cols).agg(
        F.sum("occurrences").alias("request_count"),
        (total_latency / F.sum("occurrences")).alias("mean_wait_ms"),
    )
    percentiles = {"p50_wait_ms": 50, "p90_wait_ms": 90, "max_wait_ms": 100}
    return summary.join(
        exact_quantiles(latency_counts, group_cols, "wait_ms", percentiles), group_cols
    )


def pending_return_aging(
    spark: SparkSession, source: Source, as_of_ms: int | None = None
) -> DataFrame:
    """Aggregate the count and value of pending requests by merchant and age band."""
    as_of_ms = resolve_run_time(as_of_ms)
    initiated_at = col("initiated_at")
    age_band = when(initiated_at.isNull(), "unknown")
    for days in _AGE_LIMITS_DAYS:
        age_band = age_band.when(
            initiated_at > as_of_ms - days * DAY_MS, f"under_{days}d"
        )
    age_band = age_band.otherwise(f"from_{_AGE_LIMITS_DAYS[-1]}d")
    return (
        _read_merchant_requests(spark, source)
        .filter("outcome = 'undecided'")
        .join(
            detail_totals(read_table(spark, source, "return_details")),
            "return_id",
            "left",
        )
        .groupBy("merchant_id", age_band.alias("age_band"))
        .agg(
            count("*").alias("request_count"),
            count_if(col("articles").isNull()).alias("without_details"),
            zeroifnull(F.sum("return_value")).cast("double").alias("pending_value"),
        )
    )


def open_returns_daily(
    spark: SparkSession, source: Source, as_of_ms: int | None = None
) -> DataFrame:
    """Compute each merchant's end-of-day backlog of undecided requests, for days with a backlog or activity."""
    as_of_ms = resolve_run_time(as_of_ms)
    last_day = last_full_day(as_of_ms)
    closing_day = when(
        col("outcome") != "undecided",
        greatest("day", period_index("updated_at", DAY_MS)),
    )
    cumulative_window = Window.partitionBy("merchant_id").orderBy("day")
    daily_activity = (
        filter_complete_days(
            _read_merchant_requests(spark, source), "initiated_at", as_of_ms
        )
        .select(
            "merchant_id", posexplode(array("day", closing_day)).alias("closes", "day")
        )
        .filter(col("day") <= last_day)
        .groupBy("merchant_id", col("day").cast("int").alias("day"))
        .agg(
            count_if(col("closes") == 0).alias("opened_count"),
            F.sum("closes").alias("closed_count"),
        )
        .withColumn(
            "open_count",
            F.sum(col("opened_count") - col("closed_count")).over(cumulative_window),
        )
    )
    activity_cols = ["opened_count", "closed_count"]
    fill_through_day = when(col("open_count") > 0, last_day).otherwise(col("day"))
    return fill_missing_days(
        daily_activity, "merchant_id", activity_cols, fill_through_day
    ).select(
        "merchant_id",
        date_from_unix_date("day").alias("backlog_date"),
        *activity_cols,
        "open_count",
    )


def _read_merchant_requests(spark: SparkSession, source: Source) -> DataFrame:
    requests = get_latest_requests(read_table(spark, source, "return_request"))
    return requests.filter(has_merchant()).withColumn("outcome", return_outcome())
