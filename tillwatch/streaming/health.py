"""Incrementally update each merchant's metrics from the four fact table streams."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from tillwatch.functions.windows import Windows, aggregate_per_window, window_columns
from tillwatch.operators.joins import (
    fits_broadcast,
    key_filter,
    range_filter,
    union_by_name,
)
from tillwatch.plans.lines import cart_lines, join_own_lines
from tillwatch.plans.metrics.totals import (
    BASE_METRICS,
    HEALTH_SCHEMA,
    health_rows,
    purchase_totals,
    return_totals,
    join_return_details,
)
from tillwatch.sources.schemas import FACT_TABLES, SCHEMAS
from tillwatch.storage.tables import Batch, KeyedTable, StoredTable
from tillwatch.streaming.job import StreamJob

_TOTALS_SCHEMA = "merchant_id bigint, " + ", ".join(
    f"{name} {'decimal(38,2)' if '_value_' in name else 'bigint'}"
    for name in window_columns(*BASE_METRICS)
)
# Aggregates the rows of one line or return into a bitmask of the windows it first entered in this batch.
_NEW_WINDOWS_SQL = "bit_or(windows) & ~bit_or(IF(is_new OR partner_is_new, 0, windows))"

# Takes a DataFrame of keys and returns a transform that retains at least the rows matching them.
_Lookup = Callable[[DataFrame], Callable[[DataFrame], DataFrame]]


class MerchantHealthJob(StreamJob):
    """Maintain ``merchant_health`` for fixed window bounds over all data received so far.

    A cart line or return detail counts only once its order or request has arrived, so all input rows are
    retained. Each batch looks up the affected lines and returns and updates the totals from the joined pairs
    that include a new row. Other pairs contribute nothing, so large batches filter by id range to avoid the
    shuffle of an exact key lookup.
    """

    inputs = FACT_TABLES

    def __init__(self, spark: SparkSession, folder: str, as_of_ms: int):
        super().__init__(spark, folder, as_of_ms=as_of_ms)
        self._windows = Windows.at(as_of_ms)
        columns = {
            column.name: column for table in FACT_TABLES for column in SCHEMAS[table]
        }
        union_schema = StructType(list(columns.values())).add("table_name", "string")
        # Each fact table has one of these columns as its lookup key.
        lookup_keys = ["order_id", "purchase_order", "return_id"]
        self._arrivals = StoredTable(
            spark, f"{folder}/arrivals", union_schema, "table_name", sort_by=lookup_keys
        )
        self._totals = KeyedTable(
            spark, f"{folder}/totals", _TOTALS_SCHEMA, ["merchant_id"]
        )
        self._metrics = KeyedTable(
            spark, f"{folder}/merchant_health", HEALTH_SCHEMA, ["merchant_id"]
        )

    def prepare(self, *streams: DataFrame) -> DataFrame:
        return union_by_name(
            *(
                df.withColumn("table_name", lit(name))
                for name, df in zip(FACT_TABLES, streams)
            )
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        self._arrivals.append(batch_df, batch)
        new = self._arrivals.read_batch(batch)
        facts = self._arrivals.read_marking(batch)
        order_delta = purchase_totals(_table(new, "purchase"), self._windows)
        lookup = key_filter if fits_broadcast(new) else range_filter
        delta = union_by_name(
            order_delta,
            self._line_gains(new, facts, lookup),
            self._return_gains(new, facts, lookup),
        )
        self._totals.accumulate(delta, batch)
        self._metrics.upsert(health_rows(self._totals.read_batch(batch)), batch)

    def read(self) -> DataFrame:
        return self._metrics.read()

    def _line_gains(
        self, new: DataFrame, facts: DataFrame, lookup: _Lookup
    ) -> DataFrame:
        lines = _affected_lines(new, facts, lookup)
        orders = (
            _table(facts, "purchase", "partner_is_new")
            .transform(lookup(lines.selectExpr("purchase_order AS order_id")))
            .select(
                "order_id",
                "merchant_id",
                self._windows.of("timestamp").alias("windows"),
                "partner_is_new",
            )
        )
        return (
            join_own_lines(orders, cart_lines(lines))
            .groupBy("merchant_id", "line_id")
            .agg(expr(_NEW_WINDOWS_SQL).alias("windows"))
            .groupBy("merchant_id")
            .agg(*aggregate_per_window("order_line_count", "count(*)"))
        )

    def _return_gains(
        self, new: DataFrame, facts: DataFrame, lookup: _Lookup
    ) -> DataFrame:
        affected = facts.transform(lookup(new.select("return_id")))
        requests = _table(affected, "return_request", "is_new")
        details = _table(affected, "return_details", "partner_is_new")
        new_measures = {
            name: expr(f"IF(is_new OR partner_is_new, {name}, NULL)")
            for name in ("return_value", "approve_count", "decline_count")
        }
        joined = join_return_details(requests, details, "partner_is_new").withColumns(
            new_measures
        )
        return return_totals(joined, self._windows, _NEW_WINDOWS_SQL)


def _table(facts: DataFrame, name: str, is_new_alias: str | None = None) -> DataFrame:
    """Select the rows of one fact table, including ``is_new`` as ``is_new_alias`` if given."""
    flag_columns = [col("is_new").alias(is_new_alias)] if is_new_alias else []
    return facts.filter(col("table_name") == name).select(
        *SCHEMAS[name].names, *flag_columns
    )


def _affected_lines(new: DataFrame, facts: DataFrame, lookup: _Lookup) -> DataFrame:
    """Return all rows for line ids that appear in this batch or belong to an order that does."""
    lines = _table(facts, "cart_item", "is_new")
    filter_by_new_orders = lookup(
        _table(new, "purchase").selectExpr("order_id AS purchase_order")
    )
    affected = _table(new, "cart_item").union(
        filter_by_new_orders(_table(facts, "cart_item"))
    )
    return lines.transform(lookup(affected.select("id")))
