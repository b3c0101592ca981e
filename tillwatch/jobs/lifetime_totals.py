"""Lifetime purchase totals, updated incrementally without rescanning the full history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillwatch.functions.measures import has_merchant, order_measure_inputs
from tillwatch.operators.joins import key_filter, union_by_name
from tillwatch.sources.schemas import check_schema
from tillwatch.storage.tables import Batch, KeyedTable, StoredTable

_TOTALS_SCHEMA = (
    "merchant_id bigint, order_count bigint, order_value decimal(38,2), review_count bigint, "
    "unique_customers bigint, first_order_ms bigint, last_order_ms bigint"
)


class LifetimeTotals:
    """Per-merchant totals, plus a table of previously seen customers that keeps the distinct count exact."""

    def __init__(self, spark: SparkSession, output: str):
        self._totals = KeyedTable(
            spark, f"{output}/lifetime_totals", _TOTALS_SCHEMA, ["merchant_id"]
        )
        customer_schema = "customer_id bigint, merchant_id bigint"
        self._customers = StoredTable(
            spark,
            f"{output}/lifetime_customers",
            customer_schema,
            sort_by=["customer_id"],
        )

    def merge(self, purchases: DataFrame, batch_name: str) -> None:
        """Merge a batch of purchases. Batches may arrive in any order; an already merged ``batch_name`` is skipped.

        New customers are written first and then counted from the stored batch. An interrupted merge therefore
        completes correctly on retry, even if other batches were merged in between.
        """
        check_schema("purchase", purchases.schema)
        batch = Batch(batch_name)
        if self._totals.has(batch):
            return
        orders = purchases.filter(has_merchant())
        customers = orders.select(*self._customers.schema.names).dropna()
        existing_customers = self._customers.read().transform(key_filter(customers))
        self._customers.append(
            customers.distinct().join(
                existing_customers, customers.columns, "left_anti"
            ),
            batch,
        )
        ts = col("timestamp")
        order_deltas = orders.withColumns(
            order_measure_inputs()
            | {"unique_customers": lit(0), "first_order_ms": ts, "last_order_ms": ts}
        )
        customer_deltas = self._customers.read_batch(batch).withColumn(
            "unique_customers", lit(1)
        )
        self._totals.accumulate(
            union_by_name(order_deltas, customer_deltas),
            batch,
            first_order_ms=F.min,
            last_order_ms=F.max,
        )

    def read(self) -> DataFrame:
        return self._totals.read().withColumn(
            "order_value", col("order_value").cast("double")
        )
