"""Order metrics aggregated by hour, day, week and month."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_distinct,
    date_from_unix_date,
    expr,
    least,
    lit,
    struct,
    trunc,
)

from tillwatch.functions.clock import (
    HOUR_MS,
    WEEK_MS,
    in_full_days,
    last_full_day,
    period_index,
    resolve_run_time,
    utc_date,
)
from tillwatch.functions.measures import (
    has_merchant,
    cast_decimals_to_double,
    order_measures,
    order_measure_inputs,
    safe_ratio,
    sum_columns,
    sum_columns_or_zero,
)
from tillwatch.operators.joins import union_by_name
from tillwatch.operators.series import fill_missing_days, trailing_sum
from tillwatch.operators.skew import hot_key_salt, task_count
from tillwatch.plans.days import filter_complete_days
from tillwatch.plans.metrics.totals import join_return_details
from tillwatch.sources.snapshot import Source, read_table

_IS_PERIOD = "period_start IS NOT NULL OR grain = 'all'"


def calendar_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate order count, order value, reviews and distinct customers at the 'week', 'month' and 'all' grains.

    Rows with a null merchant id hold the totals across all merchants. Orders without a date count only in 'all'.
    """
    period_starts = struct(
        *(
            trunc(utc_date("timestamp"), grain).alias(grain)
            for grain in ("week", "month")
        )
    )
    purchase = read_table(spark, source, "purchase")
    orders = purchase.filter(has_merchant()).withColumn("starts", period_starts)
    num_partitions = task_count(purchase)
    measures = ["order_count", "order_value", "review_count"]
    salted_keys = ["merchant_id", "lane"]
    period_keys = ["grain", "period_start"]
    by_merchant = (
        orders.withColumns(
            order_measure_inputs()
            | {
                "lane": hot_key_salt(
                    orders, "merchant_id", "customer_id", num_partitions
                )
            }
        )
        .repartition(num_partitions, *salted_keys)
        .selectExpr(
            "*",
            "stack(3, 'week', starts.week, 'month', starts.month, 'all', NULL) AS (grain, period_start)",
        )
        .filter(_IS_PERIOD)
        .groupBy(*salted_keys, *period_keys)
        .agg(
            *sum_columns(*measures),
            count_distinct("customer_id").alias("unique_customers"),
        )
    )
    # Collect each customer's periods before exploding, so customers are shuffled once rather than once per period.
    customer_orders = orders.filter(col("customer_id").isNotNull())
    customer_periods = customer_orders.groupBy("customer_id").agg(
        collect_set("starts").alias("periods")
    )
    totals = orders.groupBy(array("starts").alias("periods")).agg(*order_measures())
    overall = (
        _explode_periods(union_by_name(totals, customer_periods))
        .groupBy(*period_keys)
        .agg(*sum_columns(*measures), count("customer_id").alias("unique_customers"))
    )
    by_merchant = by_merchant.repartition(num_partitions, "merchant_id").groupBy(
        "merchant_id", *period_keys
    )
    return cast_decimals_to_double(
        union_by_name(
            by_merchant.agg(
                *sum_columns(*measures), *sum_columns_or_zero("unique_customers")
            ),
            overall,
        )
    )


def _explode_periods(df: DataFrame) -> DataFrame:
    """Explode each row into one row per distinct week and month in ``periods``, plus an all-time row."""
    exploded_periods = expr("""inline(concat(
            transform(array_distinct(periods.week), start -> struct('week' AS grain, start AS period_start)),
            transform(array_distinct(periods.month), start -> struct('month' AS grain, start AS period_start)),
            array(struct('all' AS grain, date(NULL) AS period_start))))""")
    return df.select("*", exploded_periods).filter(_IS_PERIOD)


def hourly_wow_series(
    spark: SparkSession, source: Source, as_of_ms: int | None = None
) -> DataFrame:
    """Compare each merchant's hourly orders with the same hour a week earlier, to show when a change began.

    Hours that dropped to zero orders are included. ``count_delta`` is positive for a decrease, as in the report.
    """
    as_of_ms = resolve_run_time(as_of_ms)
    purchase = read_table(spark, source, "purchase")
    # Hours one week apart share a partition, so both aggregations use a single shuffle.
    partition_cols = ["merchant_id", "time_of_week"]
    hourly_totals = (
        filter_complete_days(purchase, "timestamp", as_of_ms)
        .withColumn("hour_ms", period_index("timestamp", HOUR_MS) * HOUR_MS)
        .withColumn("time_of_week", col("hour_ms") % WEEK_MS)
        .repartition(task_count(purchase), *partition_cols)
        .groupBy(*partition_cols, "hour_ms")
        .agg(count("*").alias("orders"), F.sum("amount").alias("value"))
    )
    measures = ["order_count", "order_value", "wow_order_count", "wow_order_value"]
    current_and_wow_rows = expr(
        f"""stack(2, hour_ms, orders, value, NULL, NULL, hour_ms + {WEEK_MS}, NULL, NULL, orders, value)
            AS (hour_ms, {", ".join(measures)})"""
    )
    return cast_decimals_to_double(
        hourly_totals.select(*partition_cols, current_and_wow_rows)
        .filter(in_full_days("hour_ms", as_of_ms))
        .groupBy(*partition_cols, "hour_ms")
        .agg(*sum_columns_or_zero(*measures))
        .withColumn("count_delta", col("wow_order_count") - col("order_count"))
        .drop("time_of_week")
    )


def rolling_rates(
    spark: SparkSession, source: Source, as_of_ms: int | None = None, days: int = 7
) -> DataFrame:
    """Compute review and return rates over the trailing ``days`` for each date whose window has orders or returns."""
    as_of_ms = resolve_run_time(as_of_ms)
    orders = filter_complete_days(
        read_table(spark, source, "purchase"), "timestamp", as_of_ms
    ).withColumns(order_measure_inputs())
    returns = join_return_details(
        filter_complete_days(
            read_table(spark, source, "return_request"), "initiated_at", as_of_ms
        ),
        read_table(spark, source, "return_details"),
    )
    measures = ["order_count", "order_value", "review_count", "return_value"]
    daily_totals = (
        union_by_name(orders, returns)
        .groupBy("merchant_id", "day")
        .agg(*sum_columns_or_zero(*measures))
    )
    last_affected_day = least(col("day") + (days - 1), lit(last_full_day(as_of_ms)))
    window_spec = Window.partitionBy("merchant_id").orderBy("day")
    return cast_decimals_to_double(
        fill_missing_days(daily_totals, "merchant_id", measures, last_affected_day)
        .withColumns(
            {name: trailing_sum(name, window_spec, days - 1) for name in measures}
        )
        .select(
            "merchant_id",
            date_from_unix_date("day").alias("end_date"),
            "order_count",
            "order_value",
            "return_value",
            safe_ratio("review_count", "order_count").alias("review_rate"),
            safe_ratio("return_value", "order_value").alias("return_rate"),
        )
    )
