"""Cross-merchant sales: lines sold in another merchant's order. The report excludes these lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tillwatch.functions.measures import has_merchant, sum_columns, sum_columns_or_zero
from tillwatch.operators.components import connected_components
from tillwatch.operators.joins import lookup_join, union_by_name
from tillwatch.plans.lines import line_id_bitmaps, partial_line_counts
from tillwatch.sources.snapshot import Source, read_table
from tillwatch.storage.scratch import materialize


def cross_merchant_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct lines and orders per order merchant and line merchant, where the two differ.

    If several merchants use the same order id, its lines are paired with each of them.
    """
    owners = _order_owners(spark, source)
    return (
        partial_line_counts(
            _cross_merchant_lines(spark, source, owners),
            owners,
            ["order_id"],
            "order_merchant_id",
        )
        .filter(col("order_merchant_id") != col("merchant_id"))
        .groupBy("order_merchant_id", col("merchant_id").alias("line_merchant_id"))
        .agg(*sum_columns("line_count", "order_count"))
    )


def merchant_trade_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group merchants into the connected components of the cross-merchant sales graph.

    This lets a marketplace or chain be monitored as a unit. ``group_id`` is the group's smallest merchant id.
    """
    # All merchants in an order with a cross-merchant line belong to one component. Connecting each to the
    # order's minimum owner id takes one edge per merchant and avoids a cross product of owners and sellers.
    owners = _order_owners(spark, source)
    sellers = _cross_merchant_lines(spark, source, owners)
    co_owners = lookup_join(
        owners, sellers.select("order_id", "lowest").distinct(), ["order_id"]
    )
    edges = sellers.select("merchant_id", "lowest").union(
        co_owners.select("order_merchant_id", "lowest")
    )
    components = connected_components(edges).toDF("merchant_id", "root")

    orders = owners.select(
        col("order_merchant_id").alias("merchant_id"), lit(1).alias("group_order_count")
    )
    members = materialize(
        union_by_name(
            orders, read_table(spark, source, "cart_item").filter(has_merchant())
        )
        .groupBy("merchant_id")
        .agg(*sum_columns_or_zero("group_order_count"))
        .join(components, "merchant_id", "left")
        .withColumn("group_id", coalesce("root", "merchant_id"))
    )
    groups = members.groupBy("group_id").agg(
        count("*").alias("group_size"), *sum_columns("group_order_count")
    )
    return lookup_join(members.select("merchant_id", "group_id"), groups, ["group_id"])


def _order_owners(spark: SparkSession, source: Source) -> DataFrame:
    purchase = read_table(spark, source, "purchase").filter(has_merchant())
    return purchase.select("order_id", col("merchant_id").alias("order_merchant_id"))


def _cross_merchant_lines(
    spark: SparkSession, source: Source, owners: DataFrame
) -> DataFrame:
    """Return line bitmaps whose order has an owner other than the seller, with the minimum owner id as ``lowest``."""
    owner_bounds = owners.groupBy("order_id").agg(
        F.min("order_merchant_id").alias("lowest"),
        F.max("order_merchant_id").alias("highest"),
    )
    lines = lookup_join(
        line_id_bitmaps(read_table(spark, source, "cart_item")),
        owner_bounds,
        ["order_id"],
    )
    return materialize(lines.filter("merchant_id != lowest OR merchant_id != highest"))
