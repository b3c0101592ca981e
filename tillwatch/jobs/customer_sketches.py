"""Daily customer sketches for estimating any merchant list's distinct customers without scanning purchases."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    trunc,
)

from tillwatch.functions.clock import midnight_ms, run_date_of, resolve_run_time
from tillwatch.plans.customers.reach import SKETCH_BITS
from tillwatch.plans.days import filter_complete_days
from tillwatch.sources.merchant_lists import list_members
from tillwatch.sources.schemas import check_schema
from tillwatch.sources.snapshot import Source, check_tables, read_table
from tillwatch.storage.scratch import scratch_folder
from tillwatch.storage.tables import StoredTable

_SCHEMA = "merchant_id bigint, order_date date, order_count bigint, customers binary, month_start date"


class CustomerSketches:
    """Exact order counts and HyperLogLog customer sketches per merchant and day."""

    def __init__(self, spark: SparkSession, output: str):
        self._table = StoredTable(
            spark, f"{output}/customer_sketches", _SCHEMA, "month_start"
        )

    def build(
        self, purchases: DataFrame, as_of_ms: int, since: date | None = None
    ) -> None:
        """Write sketches for days complete at ``as_of_ms``. Partitions before the month of ``since`` are unchanged."""
        check_schema("purchase", purchases.schema)
        if since is None:
            self._table.replace(_build_daily_sketches(purchases, as_of_ms))
            return
        first_day = since.replace(day=1)
        days = (
            first_day + timedelta(days=offset)
            for offset in range((run_date_of(as_of_ms) - first_day).days)
        )
        recent = purchases.filter(col("timestamp") >= midnight_ms(first_day))
        self._table.replace_partitions(
            [day for day in days if day.day == 1],
            _build_daily_sketches(recent, as_of_ms),
        )

    def by_list_and_month(self, list_files: DataFrame) -> DataFrame:
        """Return the order count and approximate distinct customer count per merchant list and month."""
        aggregates = F.sum("order_count").alias("order_count"), hll_union_agg(
            "customers"
        ).alias("customers")
        # Pre-aggregate by month so that only one sketch per merchant and month is joined to each list.
        monthly_sketches = (
            self._table.read().groupBy("merchant_id", "month_start").agg(*aggregates)
        )
        return (
            list_members(list_files)
            .join(monthly_sketches, "merchant_id")
            .groupBy("file_id", "month_start")
            .agg(*aggregates)
            .withColumn("unique_customers", hll_sketch_estimate("customers"))
            .drop("customers")
        )


def approx_customer_rollup(
    spark: SparkSession,
    source: Source,
    as_of_ms: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write the daily sketches, then roll them up by merchant list and month."""
    as_of_ms = resolve_run_time(as_of_ms)
    check_tables(spark, source, ["purchase"])
    sketches = CustomerSketches(spark, output or scratch_folder(spark))
    sketches.build(read_table(spark, source, "purchase"), as_of_ms)
    return sketches.by_list_and_month(read_table(spark, source, "merchant_list_file"))


def _build_daily_sketches(purchases: DataFrame, as_of_ms: int) -> DataFrame:
    return (
        filter_complete_days(purchases, "timestamp", as_of_ms)
        .groupBy("merchant_id", date_from_unix_date("day").alias("order_date"))
        .agg(
            count("*").alias("order_count"),
            hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"),
        )
        .withColumn("month_start", trunc("order_date", "month"))
    )
