"""Fact table of base metrics per merchant and day, used by the trend reports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators.skew import shuffle_partitions
from tillwatch.plans.metrics.daily import DAILY_METRICS, daily_facts
from tillwatch.plans.metrics.totals import FactTables, metric_type
from tillwatch.sources.schemas import FACT_TABLES
from tillwatch.sources.snapshot import Source, check_tables
from tillwatch.storage.scratch import scratch_folder
from tillwatch.storage.tables import StoredTable

_SCHEMA = "merchant_id bigint, fact_date date, " + ", ".join(
    f"{name} {metric_type(name)}" for name in DAILY_METRICS
)


def daily_facts_table(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable(spark, f"{output}/merchant_daily_facts", _SCHEMA, "fact_date")


def merchant_daily_facts(
    spark: SparkSession,
    source: Source,
    dates: Sequence[date | None] | None = None,
    output: str | None = None,
) -> DataFrame:
    """Build and return the table, partitioned by date.

    If ``dates`` is given, overwrite only those partitions. A None element selects the null-date partition.
    """
    check_tables(spark, source, FACT_TABLES)
    table = daily_facts_table(spark, output or scratch_folder(spark))
    facts = repartition_by_date(daily_facts(FactTables.read(spark, source), dates))
    if dates:
        table.replace_partitions(dates, facts)
    else:
        table.replace(facts)
    return table.read()


def repartition_by_date(df: DataFrame) -> DataFrame:
    """Range-partition for writing, so low-volume dates produce few files and high-volume dates span several tasks."""
    return df.repartitionByRange(shuffle_partitions(df), "fact_date", "merchant_id")
