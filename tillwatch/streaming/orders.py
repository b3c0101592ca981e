"""Aggregations over the purchase stream that use Spark's built-in state store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, inline

from tillwatch.functions.clock import HOUR_MS, period_index
from tillwatch.functions.measures import (
    has_merchant,
    cast_decimals_to_double,
    order_measures,
    safe_ratio,
)
from tillwatch.plans.trends.sliding import (
    MIN_ORDERS,
    MIN_RATE,
    alerts_by_busy_day,
    windows_by_day,
)
from tillwatch.sources.schemas import SCHEMAS
from tillwatch.storage.tables import Batch, KeyedTable, StoredTable
from tillwatch.streaming.job import AggregateJob


class HourlyOrdersJob(AggregateJob):
    """Aggregate orders, value and reviews per merchant and hour. Late rows update their event-time hour."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        measures = "order_count bigint, order_value decimal(38,2), review_count bigint"
        schema = f"merchant_id bigint, hour_ms bigint, {measures}"
        self.table = KeyedTable(
            spark, f"{folder}/hourly_orders", schema, ["merchant_id", "hour_ms"]
        )

    def prepare(self, purchase: DataFrame) -> DataFrame:
        return (
            purchase.filter(has_merchant() & (col("timestamp") >= 0))
            .groupBy(
                "merchant_id",
                (period_index("timestamp", HOUR_MS) * HOUR_MS).alias("hour_ms"),
            )
            .agg(*order_measures())
        )

    def store(self, batch_df: DataFrame, batch: Batch) -> None:
        self.table.upsert(batch_df, batch)

    def read(self) -> DataFrame:
        return cast_decimals_to_double(self.table.read())


class SlidingReviewAlertsJob(AggregateJob):
    """Alert on high merchant review rates over 24-hour windows that slide hourly.

    The 24 windows that start on the same day share a state row, so an order updates two rows instead of 24.
    Alerts are also stored per day, so upserting a day retracts any alerts invalidated by late data.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_orders: int = MIN_ORDERS,
        min_rate: float = MIN_RATE,
    ):
        super().__init__(spark, folder, min_orders=min_orders, min_rate=min_rate)
        self.min_orders = min_orders
        self.min_rate = min_rate
        alert_type = (
            "struct<window_start_ms: bigint, order_count: bigint, review_count: bigint>"
        )
        schema = f"merchant_id bigint, day bigint, alerts array<{alert_type}>"
        self.table = KeyedTable(
            spark, f"{folder}/review_alerts", schema, ["merchant_id", "day"]
        )

    def prepare(self, purchase: DataFrame) -> DataFrame:
        return windows_by_day(purchase)

    def store(self, batch_df: DataFrame, batch: Batch) -> None:
        # Counts only increase, so a day with no window reaching ``min_orders`` has no alerts to retract.
        self.table.upsert(
            alerts_by_busy_day(batch_df, self.min_orders, self.min_rate), batch
        )

    def read(self) -> DataFrame:
        active_alerts = self.table.read().select("merchant_id", inline("alerts"))
        return active_alerts.withColumn(
            "review_rate", safe_ratio("review_count", "order_count")
        )


class PurchaseDedupJob(AggregateJob):
    """Remove exact duplicates from the purchase stream, no matter how late they arrive.

    ``dropDuplicates`` would send every duplicate of a row to one task, whereas an aggregation combines them
    before the shuffle. The state tracks each row's first and last batch, using the checkpointed batch
    timestamps, and a row is new when the two are equal.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = StoredTable(spark, f"{folder}/purchases", SCHEMAS["purchase"])

    def prepare(self, purchase: DataFrame) -> DataFrame:
        return (
            purchase.withColumn("batch_time", current_timestamp())
            .groupBy(*SCHEMAS["purchase"].names)
            .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
            .filter("is_new")
        )

    def store(self, batch_df: DataFrame, batch: Batch) -> None:
        self.table.append(batch_df, batch)

    def read(self) -> DataFrame:
        return self.table.read()
