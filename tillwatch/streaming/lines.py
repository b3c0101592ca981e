"""Join the cart line stream to the purchase stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, when

from tillwatch.functions.measures import has_merchant
from tillwatch.operators.joins import (
    fits_broadcast,
    key_filter,
    lookup_join,
    range_filter,
    union_by_name,
)
from tillwatch.plans.lines import ORDER_JOIN_KEY, cart_lines
from tillwatch.storage.tables import Batch, KeyedTable, StoredTable
from tillwatch.streaming.job import StreamJob

_SCHEMA = "line_id bigint, order_id bigint, merchant_id bigint, order_ms bigint"


class OrderLinesJob(StreamJob):
    """Join each cart line to its order's earliest timestamp, matching on order and merchant.

    Either side may arrive first, with any delay. A stream-stream join would send a very large order to one
    task and could not retract a timestamp, so input rows are buffered in a table and each batch joins the
    affected orders. Other orders produce no changes, so large batches filter by order range to avoid the
    shuffle of an exact key lookup.
    """

    inputs = ("purchase", "cart_item")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        # Rows with a null ``line_id`` are purchases.
        self._arrivals = StoredTable(
            spark, f"{folder}/arrivals", _SCHEMA, sort_by=["order_id"]
        )
        self._matches = KeyedTable(
            spark, f"{folder}/order_lines", _SCHEMA, ["line_id", *ORDER_JOIN_KEY]
        )

    def prepare(self, purchase: DataFrame, cart_item: DataFrame) -> DataFrame:
        orders = purchase.filter(has_merchant()).select(
            *ORDER_JOIN_KEY, col("timestamp").alias("order_ms")
        )
        return union_by_name(cart_lines(cart_item), orders)

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        self._arrivals.append(batch_df, batch)
        batch_keys = self._arrivals.read_batch(batch).select(*ORDER_JOIN_KEY)
        filter_by_batch_keys = (
            key_filter(batch_keys)
            if fits_broadcast(batch_keys)
            else range_filter(batch_keys)
        )
        affected = filter_by_batch_keys(self._arrivals.read_marking(batch))
        previous_order_ms = F.min(when(~col("is_new"), col("order_ms")))
        has_changed = bool_and("is_new") | ~F.min("order_ms").eqNullSafe(
            previous_order_ms
        )
        orders = (
            affected.filter("line_id IS NULL")
            .groupBy(*ORDER_JOIN_KEY)
            .agg(F.min("order_ms").alias("order_ms"), has_changed.alias("has_changed"))
        )
        lines = affected.filter("line_id IS NOT NULL").drop("order_ms")
        matches = lookup_join(lines, orders, ORDER_JOIN_KEY).filter(
            "is_new OR has_changed"
        )
        self._matches.upsert(
            matches.select(*self._matches.schema.names).distinct(), batch
        )

    def read(self) -> DataFrame:
        return self._matches.read()
