"""Distinct customer counts and cohort retention per merchant."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bool_or,
    col,
    collect_set,
    count,
    date_from_unix_date,
    datediff,
    explode,
    hll_sketch_estimate,
    lead,
    least,
    lit,
    trunc,
    when,
)

from tillwatch.functions.clock import resolve_run_time
from tillwatch.functions.measures import has_merchant, safe_ratio, sum_columns
from tillwatch.functions.windows import Windows, aggregate_per_window, window_columns
from tillwatch.operators.distinct import count_distinct_per_window
from tillwatch.operators.skew import hot_key_salt, task_count
from tillwatch.plans.days import filter_complete_days
from tillwatch.sources.snapshot import Source, read_table

# A HyperLogLog sketch of 2**14 registers takes at most 16 KB and has a standard error of 0.8%.
SKETCH_BITS = 14


def unique_customer_windows(
    spark: SparkSession, source: Source, as_of_ms: int | None = None
) -> DataFrame:
    """Return the exact number of distinct customers per merchant and window."""
    as_of_ms = resolve_run_time(as_of_ms)
    orders = _windowed_orders(spark, source, as_of_ms)
    return count_distinct_per_window(
        orders, ["merchant_id"], "customer_id", "unique_customers"
    )


def approx_unique_customers(
    spark: SparkSession,
    source: Source,
    as_of_ms: int | None = None,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Approximate ``unique_customer_windows``, shuffling bounded-size HLL sketches instead of customer ids."""
    as_of_ms = resolve_run_time(as_of_ms)
    sketches = aggregate_per_window(
        "unique_customers", f"hll_sketch_agg(customer_id, {sketch_bits})"
    )
    estimates = (
        hll_sketch_estimate(name).alias(name)
        for name in window_columns("unique_customers")
    )
    orders = _windowed_orders(spark, source, as_of_ms)
    return (
        orders.groupBy("merchant_id").agg(*sketches).select("merchant_id", *estimates)
    )


def rolling_unique_customers(
    spark: SparkSession,
    source: Source,
    as_of_ms: int | None = None,
    spans: Sequence[int] = (1, 7, 28),
) -> DataFrame:
    """Compute exact distinct customer counts over each trailing span of days, per merchant and day with orders.

    Each order day starts an active interval that ends when the span expires or the customer orders again.
    Counting +1 at the start and -1 at the end of each interval turns the distinct counts into running sums,
    so the cost is independent of the span length.
    """
    as_of_ms = resolve_run_time(as_of_ms)
    purchase = read_table(spark, source, "purchase")
    orders = filter_complete_days(purchase, "timestamp", as_of_ms)
    num_partitions = task_count(purchase)
    salted_key = ["merchant_id", "lane"]
    customer_days = (
        orders.select("merchant_id", "customer_id", "day")
        .withColumn(
            "lane", hot_key_salt(orders, "merchant_id", "customer_id", num_partitions)
        )
        .repartition(num_partitions, *salted_key)
        .distinct()
        .withColumn(
            "next_day",
            lead("day").over(
                Window.partitionBy(*salted_key, "customer_id").orderBy("day")
            ),
        )
    )
    # A zero-length interval ends on the order day, so ends_0 counts the interval starts for all other spans.
    span = col("span")
    daily_deltas = (
        customer_days.withColumn("span", explode(lit([0, *spans])))
        .groupBy(*salted_key, least(col("day") + span, "next_day").alias("day"))
        .agg(
            bool_or(span == 0).alias("traded"),
            *(
                count(when(span == days, col("customer_id"))).alias(f"ends_{days}")
                for days in (0, *spans)
            ),
        )
        .repartition(num_partitions, "merchant_id")
        .groupBy("merchant_id", "day")
        .agg(
            bool_or("traded").alias("traded"),
            *sum_columns(*(f"ends_{days}" for days in (0, *spans))),
        )
    )
    running_window = Window.partitionBy("merchant_id").orderBy("day")
    active_counts = {
        f"customers_{days}d": F.sum(col("ends_0") - col(f"ends_{days}")).over(
            running_window
        )
        for days in spans
    }
    return (
        daily_deltas.withColumns(active_counts)
        .filter("traded")
        .select(
            "merchant_id",
            date_from_unix_date("day").alias("order_date"),
            *active_counts,
        )
    )


def customer_cohort_retention(
    spark: SparkSession, source: Source, as_of_ms: int | None = None
) -> DataFrame:
    """Compute weekly retention per merchant, with cohorts defined by the week of a customer's first order there."""
    as_of_ms = resolve_run_time(as_of_ms)
    # Each customer's set of weeks is bounded by the date range and is partially aggregated before the shuffle.
    active_weeks = (
        filter_complete_days(
            read_table(spark, source, "purchase"), "timestamp", as_of_ms
        )
        .filter(col("customer_id").isNotNull())
        .groupBy("merchant_id", "customer_id")
        .agg(collect_set(trunc(date_from_unix_date("day"), "week")).alias("weeks"))
        .select("merchant_id", array_min("weeks").alias("cohort_week"), "weeks")
        .select("merchant_id", "cohort_week", explode("weeks").alias("week"))
    )
    weeks_later = (datediff("week", "cohort_week") / 7).cast("int")
    # Every customer is active in the cohort's first week, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(
        Window.partitionBy("merchant_id", "cohort_week")
    )
    return (
        active_weeks.groupBy(
            "merchant_id", "cohort_week", weeks_later.alias("weeks_later")
        )
        .agg(count("*").alias("active_customers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", safe_ratio("active_customers", "cohort_size"))
    )


def _windowed_orders(spark: SparkSession, source: Source, as_of_ms: int) -> DataFrame:
    purchase = read_table(spark, source, "purchase").filter(has_merchant())
    return purchase.withColumn("windows", Windows.at(as_of_ms).of("timestamp"))
