"""Per-customer activity. Guest accounts make the data heavily skewed by customer id."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, greatest, lag, zeroifnull

from tillwatch.functions.clock import DAY_MS, MINUTE_MS, period_index
from tillwatch.functions.measures import (
    has_merchant,
    cast_decimals_to_double,
    order_measures,
    safe_ratio,
    sum_columns,
)
from tillwatch.operators.joins import union_by_name
from tillwatch.operators.ordering import top_per_group
from tillwatch.operators.series import trailing_sum
from tillwatch.operators.similarity import nearest_sets
from tillwatch.operators.skew import split_hot_keys, task_count
from tillwatch.sources.snapshot import Source, read_table

_MINUTES_PER_DAY = DAY_MS // MINUTE_MS
_TRAILING_24H_SUMS = {
    "orders_24h": "order_count",
    "reviews_24h": "review_count",
    "value_24h": "order_value",
}


def customer_order_velocity(spark: SparkSession, source: Source) -> DataFrame:
    """Compute trailing 24-hour orders, reviews and spend for each customer and order timestamp.

    Includes orders across all merchants, to explain review spikes that a single merchant's data cannot.
    """
    purchase = read_table(spark, source, "purchase")
    num_partitions = task_count(purchase)
    regular_orders, hot_orders = split_hot_keys(
        purchase.filter("customer_id IS NOT NULL AND timestamp >= 0"),
        "customer_id",
        num_partitions,
    )
    regular_velocity = _with_trailing_24h(
        _aggregate_by_order_time(
            regular_orders.repartition(num_partitions, "customer_id")
        ),
        "customer_id",
    )
    velocity = union_by_name(
        regular_velocity,
        _with_trailing_24h_skewed(_aggregate_by_order_time(hot_orders)),
    )
    return cast_decimals_to_double(
        velocity.select(
            "customer_id", "order_ms", *_TRAILING_24H_SUMS, "previous_order_ms"
        )
    )


def _aggregate_by_order_time(orders: DataFrame) -> DataFrame:
    return orders.groupBy("customer_id", col("timestamp").alias("order_ms")).agg(
        *order_measures()
    )


def _with_trailing_24h(
    order_totals: DataFrame, *partition_cols: Column | str
) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy("order_ms")
    trailing_sums = {
        name: trailing_sum(measure, window, DAY_MS)
        for name, measure in _TRAILING_24H_SUMS.items()
    }
    return order_totals.withColumns(
        trailing_sums | {"previous_order_ms": lag("order_ms").over(window)}
    )


def _with_trailing_24h_skewed(order_totals: DataFrame) -> DataFrame:
    """Add trailing 24-hour sums and the previous order time for customers too large for one task.

    A 24-hour window consists of full minutes plus two partial minutes at the same time of day. Full minutes
    are summed from per-minute totals. Partial minutes are summed by partitioning on minute of day, which
    splits each customer into 1,440 groups.
    """
    order_totals = order_totals.withColumn(
        "minute", period_index("order_ms", MINUTE_MS)
    )
    minute_window = Window.partitionBy("customer_id").orderBy("minute")
    full_minute_sums = {
        f"whole_{name}": trailing_sum(measure, minute_window, _MINUTES_PER_DAY - 1, 1)
        for name, measure in _TRAILING_24H_SUMS.items()
    }
    full_minute_totals = (
        order_totals.groupBy("customer_id", "minute")
        .agg(
            F.max("order_ms").alias("last_ms"),
            *sum_columns(*_TRAILING_24H_SUMS.values()),
        )
        .withColumns(
            full_minute_sums | {"earlier_ms": lag("last_ms").over(minute_window)}
        )
        .select("customer_id", "minute", "earlier_ms", *full_minute_sums)
    )
    return (
        _with_trailing_24h(
            order_totals, "customer_id", col("minute") % _MINUTES_PER_DAY
        )
        .join(full_minute_totals, ["customer_id", "minute"])
        .withColumns(
            {name: col(name) + col(f"whole_{name}") for name in _TRAILING_24H_SUMS}
        )
        .withColumn("previous_order_ms", greatest("previous_order_ms", "earlier_ms"))
    )


def top_customers_per_merchant(
    spark: SparkSession, source: Source, customers: int = 5
) -> DataFrame:
    """Return each merchant's top customers by lifetime value, with their share of its total order value."""
    purchase = read_table(spark, source, "purchase").filter(has_merchant())
    customer_totals = (
        purchase.filter(col("customer_id").isNotNull())
        .groupBy("merchant_id", "customer_id")
        .agg(
            count("*").alias("order_count"),
            zeroifnull(F.sum("amount")).alias("order_value"),
        )
    )
    sort_cols = [desc("order_value"), "customer_id"]
    top_customers = top_per_group(
        customer_totals, ["merchant_id"], sort_cols, customers, "customer_rank"
    )
    merchant_totals = purchase.groupBy("merchant_id").agg(
        F.sum("amount").alias("merchant_value")
    )
    return top_customers.join(merchant_totals, "merchant_id").select(
        "merchant_id",
        "customer_rank",
        "customer_id",
        "order_count",
        col("order_value").cast("double"),
        safe_ratio("order_value", "merchant_value").alias("value_share"),
    )


def merchant_customer_overlap(
    spark: SparkSession, source: Source, peers: int = 5
) -> DataFrame:
    """Return each merchant's nearest peers by exact Jaccard similarity of their customer sets."""
    memberships = read_table(spark, source, "purchase").selectExpr(
        "merchant_id AS set_id", "customer_id AS member"
    )
    return nearest_sets(memberships.dropna(), peers).selectExpr(
        "set_id AS merchant_id",
        "rank AS peer_rank",
        "other_id AS other_merchant_id",
        "shared AS shared_customers",
        "similarity",
    )
