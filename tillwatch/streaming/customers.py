"""Classify customers as new or returning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_except,
    array_min,
    col,
    collect_set,
    current_timestamp,
    date_from_unix_date,
    explode,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tillwatch.functions.clock import FIRST_PLAUSIBLE_MS, epoch_day
from tillwatch.storage.tables import Batch, KeyedTable
from tillwatch.streaming.job import AggregateJob

_CUSTOMER_KEY = ["customer_id", "merchant_id"]
# Salting spreads a guest account's daily orders across this many tasks to limit skew.
_SALT_BUCKETS = 16


class NewCustomersJob(AggregateJob):
    """Count new and returning customers per merchant and day.

    A customer is new on their earliest order date by event time, not arrival order, so late data can move
    that date earlier. Spark's state store holds the order dates per customer and merchant, with their batch
    timestamps. Each batch updates only the customers it contains, comparing their dates before and after it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, lanes=_SALT_BUCKETS)
        schema = "day int, merchant_id bigint, new_customers bigint, returning_customers bigint"
        self.table = KeyedTable(
            spark, f"{folder}/daily_customers", schema, ["day", "merchant_id"]
        )

    def prepare(self, purchase: DataFrame) -> DataFrame:
        salt = pmod(xxhash64("order_id", "timestamp"), lit(_SALT_BUCKETS))
        return (
            purchase.filter(col("timestamp") >= FIRST_PLAUSIBLE_MS)
            .select(
                *_CUSTOMER_KEY, epoch_day("timestamp").alias("day"), salt.alias("lane")
            )
            .dropna()
            .dropDuplicates()
            .withColumn("batch_time", current_timestamp())
            .groupBy(*_CUSTOMER_KEY)
            .agg(
                collect_set(struct("day", "batch_time")).alias("visits"),
                F.max("batch_time").alias("now"),
            )
        )

    def store(self, batch_df: DataFrame, batch: Batch) -> None:
        day = col("day")
        prior_days = col("before")
        all_days = col("visits.day")
        new_delta = (day == col("first")).cast("int") - day.eqNullSafe(
            col("first_before")
        ).cast("int")
        is_added_day = ~day.eqNullSafe(col("first_before"))
        deltas = (
            batch_df.withColumn(
                "before",
                F.filter("visits", lambda visit: visit.batch_time < col("now"))["day"],
            )
            .withColumns(
                {"first": array_min(all_days), "first_before": array_min(prior_days)}
            )
            .withColumn(
                "day",
                explode(
                    array_append(
                        array_except(all_days, prior_days), col("first_before")
                    )
                ),
            )
            .withColumns(
                {
                    "new_customers": new_delta,
                    "returning_customers": is_added_day.cast("int") - new_delta,
                }
            )
            .filter("new_customers != 0 OR returning_customers != 0")
        )
        self.table.accumulate(deltas, batch)

    def read(self) -> DataFrame:
        order_date = date_from_unix_date("day").alias("order_date")
        return self.table.read().select(
            "merchant_id", order_date, "new_customers", "returning_customers"
        )
