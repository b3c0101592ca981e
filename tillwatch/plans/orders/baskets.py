"""Basket sizes, measured in lines per order."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bool_or, col, count, lit

from tillwatch.functions.measures import has_merchant, sum_columns_or_zero
from tillwatch.operators.joins import union_by_name
from tillwatch.plans.lines import line_id_bitmaps
from tillwatch.sources.snapshot import Source, read_table


def basket_size_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Count each merchant's orders by number of own lines, including orders with none."""
    purchase = read_table(spark, source, "purchase").filter(has_merchant())
    orders = purchase.select("merchant_id", "order_id", lit(True).alias("is_order"))
    lines = line_id_bitmaps(read_table(spark, source, "cart_item")).withColumn(
        "own_lines", bit_count("ids")
    )
    # Union and aggregate instead of joining, to avoid skew from very large orders.
    baskets = (
        union_by_name(orders, lines)
        .groupBy("merchant_id", "order_id")
        .agg(bool_or("is_order").alias("is_order"), *sum_columns_or_zero("own_lines"))
        .filter("is_order")
    )
    # Window partitions stay small, since n distinct basket sizes require about n * n / 2 lines.
    total_orders = F.sum("order_count").over(Window.partitionBy("merchant_id"))
    return (
        baskets.groupBy("merchant_id", "own_lines")
        .agg(count("*").alias("order_count"))
        .withColumn("order_share", col("order_count") / total_orders)
    )
