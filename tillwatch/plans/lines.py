"""Joins between cart lines and orders, where either side may contain any number of duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, expr, lit

from tillwatch.functions.measures import has_merchant
from tillwatch.operators.distinct import pack_ids
from tillwatch.operators.joins import lookup_join, union_by_name

# A line belongs to one of its merchant's own orders if a purchase row matches on these columns.
ORDER_JOIN_KEY = ["order_id", "merchant_id"]


def cart_lines(cart_item: DataFrame) -> DataFrame:
    """Return cart rows that have an order and a merchant, with ids renamed to ``line_id`` and ``order_id``."""
    lines = cart_item.withColumnsRenamed(
        {"id": "line_id", "purchase_order": "order_id"}
    )
    return lines.filter(has_merchant() & col("order_id").isNotNull())


def line_id_bitmaps(cart_item: DataFrame) -> DataFrame:
    """Pack the ``cart_lines`` ids of each order and merchant into bitmaps, stored in ``block`` and ``ids``."""
    return pack_ids(cart_lines(cart_item), ORDER_JOIN_KEY, "line_id")


def join_own_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Join lines, as individual rows or bitmap blocks, to the deduplicated orders of the same merchant.

    Apart from ``ORDER_JOIN_KEY``, ``orders`` must contain only low-cardinality columns, such as a window bitmask.
    Deduplication then leaves few rows per order, which limits join fan-out.
    """
    return lines.join(orders.filter(has_merchant()).distinct(), ORDER_JOIN_KEY)


def partial_line_counts(
    blocks: DataFrame, orders: DataFrame, join_keys: Sequence[str], label_col: str
) -> DataFrame:
    """Return partial counts that sum to the distinct ``line_count`` and ``order_count`` per seller and label.

    Use this when an order can have many values of ``label_col``, such as dates. Lines are counted per order before
    the join to labels; only blocks containing a line id shared by multiple orders are joined individually.
    """
    shared_blocks = (
        blocks.groupBy("merchant_id", "block")
        .agg((F.sum(bit_count("ids")) > bit_count(bit_or("ids"))).alias("is_shared"))
        .filter("is_shared")
    )
    blocks = lookup_join(blocks, shared_blocks, ["merchant_id", "block"], "left")
    labels = orders.select(*join_keys, label_col).distinct()
    per_order_counts = (
        blocks.groupBy(*ORDER_JOIN_KEY)
        .agg(
            expr("sum(IF(is_shared, 0, bit_count(ids))) AS line_count"),
            lit(1).alias("order_count"),
        )
        .join(labels, list(join_keys))
    )
    shared_block_counts = (
        blocks.filter("is_shared")
        .join(labels, list(join_keys))
        .groupBy(label_col, "merchant_id", "block")
        .agg(bit_count(bit_or("ids")).alias("line_count"))
    )
    return union_by_name(per_order_counts, shared_block_counts).select(
        label_col, "merchant_id", "line_count", "order_count"
    )
