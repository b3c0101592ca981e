"""Detect outages and spikes in merchant order traffic."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    greatest,
    lead,
    least,
    lit,
    shiftright,
    sqrt,
)

from tillwatch.functions.clock import (
    FIRST_PLAUSIBLE_MS,
    HOUR_MS,
    last_full_day,
    resolve_run_time,
)
from tillwatch.functions.measures import has_merchant
from tillwatch.operators.joins import lookup_join, union_by_name
from tillwatch.operators.quantiles import (
    BUCKET_BITS,
    exact_quantiles,
    median_over,
    value_counts,
)
from tillwatch.operators.series import fill_missing_days, trailing_sum
from tillwatch.operators.skew import split_hot_keys, task_count
from tillwatch.plans.days import daily_order_counts
from tillwatch.sources.snapshot import Source, read_table


def merchant_traffic_gaps(
    spark: SparkSession,
    source: Source,
    as_of_ms: int | None = None,
    min_gap_ms: int = 6 * HOUR_MS,
    min_factor: float = 20,
) -> DataFrame:
    """Return closed and open order gaps of at least ``min_gap_ms`` and ``min_factor`` times the merchant's median gap."""
    as_of_ms = resolve_run_time(as_of_ms)
    purchase = read_table(spark, source, "purchase")
    valid_orders = purchase.filter(
        has_merchant() & col("timestamp").between(FIRST_PLAUSIBLE_MS, as_of_ms)
    )
    order_times = valid_orders.select("merchant_id", col("timestamp").alias("start_ms"))
    num_partitions = task_count(purchase)
    regular_rows, hot_key_rows = split_hot_keys(
        order_times, "merchant_id", num_partitions
    )
    gap_ms = col("end_ms") - col("start_ms")
    return (
        union_by_name(
            _order_gaps(regular_rows, num_partitions),
            _order_gaps_skewed(hot_key_rows, num_partitions),
        )
        .withColumns(
            {
                "is_open": col("next_ms").isNull(),
                "end_ms": coalesce("next_ms", lit(as_of_ms)),
            }
        )
        .filter((gap_ms >= min_gap_ms) & (gap_ms >= col("usual_gap_ms") * min_factor))
        .select("merchant_id", "start_ms", "end_ms", "usual_gap_ms", "is_open")
    )


def _order_gaps(df: DataFrame, num_partitions: int) -> DataFrame:
    """Return each distinct order time with the merchant's next order time (null for the last) and median gap."""
    gaps = (
        df.repartition(num_partitions, "merchant_id")
        .distinct()
        .withColumn("next_ms", _next_time("start_ms", "merchant_id"))
    )
    return gaps.withColumn(
        "usual_gap_ms", median_over("next_ms - start_ms", "merchant_id")
    )


def _order_gaps_skewed(df: DataFrame, num_partitions: int) -> DataFrame:
    """Compute the same gaps as ``_order_gaps`` for merchants too large for a single task.

    Orders are bucketed into time slices of about 17 minutes. Gaps that cross slice boundaries need only each
    slice's min and max timestamps.
    """
    partition_cols = ["merchant_id", "slice"]
    df = df.distinct().withColumn("slice", shiftright("start_ms", BUCKET_BITS))
    df = df.repartition(num_partitions, *partition_cols)
    within_slice_gaps = df.withColumn(
        "next_ms", _next_time("start_ms", *partition_cols)
    ).dropna()
    cross_slice_gaps = (
        df.groupBy(*partition_cols)
        .agg(F.min("start_ms").alias("first_ms"), F.max("start_ms").alias("start_ms"))
        .withColumn("next_ms", _next_time("first_ms", "merchant_id"))
    )
    gaps = union_by_name(within_slice_gaps, cross_slice_gaps).withColumn(
        "gap_ms", col("next_ms") - col("start_ms")
    )
    gap_counts = value_counts(gaps.dropna(subset="gap_ms"), ["merchant_id"], "gap_ms")
    return lookup_join(
        gaps,
        exact_quantiles(gap_counts, ["merchant_id"], "gap_ms", {"usual_gap_ms": 50}),
        ["merchant_id"],
    )


def _next_time(time_col: str, *partition_cols: str) -> Column:
    return lead(time_col).over(Window.partitionBy(*partition_cols).orderBy(time_col))


def daily_volume_anomalies(
    spark: SparkSession,
    source: Source,
    as_of_ms: int | None = None,
    z_limit: float = 3.0,
    baseline_days: int = 28,
) -> DataFrame:
    """Return days when a merchant's order count is more than ``z_limit`` standard deviations from its trailing mean.

    Days without orders count as 0. The z-score uses a standard deviation of at least 1, so a single order
    does not flag a nearly constant series.
    """
    as_of_ms = resolve_run_time(as_of_ms)
    purchase = read_table(spark, source, "purchase")
    daily_counts = daily_order_counts(purchase, as_of_ms).repartition(
        task_count(purchase), "merchant_id"
    )
    # A zero-order day after an all-zero baseline cannot be an anomaly, so fill gaps only up to the baseline length.
    last_affected_day = least(col("day") + baseline_days, lit(last_full_day(as_of_ms)))
    window_spec = Window.partitionBy("merchant_id").orderBy("day")
    count = col("order_count").cast("decimal(14,0)")
    total = col("total").cast("decimal(18,0)")
    # Scale by the number of days so the deviation and variance stay integral and a z-score of exactly 3 stays 3.
    scaled_deviation = col("order_count") * baseline_days - col("total")
    scaled_stddev = sqrt(col("squares") * baseline_days - total * total)
    return (
        fill_missing_days(
            daily_counts, "merchant_id", ["order_count"], last_affected_day
        )
        .withColumns(
            {
                "first_day": F.min("day").over(window_spec),
                "total": trailing_sum("order_count", window_spec, baseline_days, 1),
                "squares": trailing_sum(count * count, window_spec, baseline_days, 1),
            }
        )
        .filter(col("day") >= col("first_day") + baseline_days)
        .select(
            "merchant_id",
            date_from_unix_date("day").alias("order_date"),
            "order_count",
            (col("total") / baseline_days).alias("baseline_mean"),
            (scaled_stddev / baseline_days).alias("baseline_sd"),
            (scaled_deviation / greatest(scaled_stddev, lit(baseline_days))).alias(
                "z_score"
            ),
        )
        .filter(F.abs("z_score") > z_limit)
    )
