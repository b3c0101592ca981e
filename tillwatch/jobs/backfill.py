"""Backfill point-in-time metrics for past run dates."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.functions.clock import run_date_of, resolve_run_time
from tillwatch.plans.metrics.rewind import MAX_RUNS, backfill_health
from tillwatch.plans.metrics.totals import HEALTH_SCHEMA, FactTables
from tillwatch.sources.schemas import FACT_TABLES
from tillwatch.sources.snapshot import Source, check_tables
from tillwatch.storage.scratch import scratch_folder
from tillwatch.storage.tables import StoredTable

logger = logging.getLogger(__name__)

_DEFAULT_DAYS = 30


def backfill_table(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable(
        spark,
        f"{output}/report_backfill",
        f"run_date date, {HEALTH_SCHEMA}",
        "run_date",
    )


def report_backfill(
    spark: SparkSession,
    source: Source,
    first_date: date | None = None,
    last_date: date | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write and return every merchant's metrics as of midnight on each run date, one partition per date.

    Dates are processed in two-month batches, each with one pass over the tables and one commit, so an
    interrupted run keeps its completed batches. Reruns overwrite their dates. Defaults to the 30 days ending today.
    """
    last_date = last_date or run_date_of(resolve_run_time())
    first_date = first_date or last_date - timedelta(days=_DEFAULT_DAYS - 1)
    if last_date < first_date:
        raise ValueError(
            f"the last run date {last_date} is before the first, {first_date}"
        )
    check_tables(spark, source, FACT_TABLES)
    table = backfill_table(spark, output or scratch_folder(spark))
    facts = FactTables.read(spark, source)
    dates = [
        first_date + timedelta(days=offset)
        for offset in range((last_date - first_date).days + 1)
    ]
    for start in range(0, len(dates), MAX_RUNS):
        batch_dates = dates[start : start + MAX_RUNS]
        metrics = backfill_health(facts, batch_dates[0], batch_dates[-1])
        table.replace_partitions(batch_dates, metrics.hint("rebalance", "run_date"))
        logger.info("Stored the run dates %s to %s", batch_dates[0], batch_dates[-1])
    return table.read().filter(col("run_date").between(first_date, last_date))
