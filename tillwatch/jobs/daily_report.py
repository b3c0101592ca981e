"""Scheduled job that builds the daily metrics file and report pages from the source tables and merchant list.

The output folder contains::

    daily_merchant_metrics_<date>.csv    metrics and names of the listed merchants, in list order
    report_pages/                        formatted page lines, partitioned by run date
    missing_merchants/                   list entries without a page, with reasons, partitioned by run date
    empty_runs/<date>-<id>/              list entries from a rerun that produced no pages, with reasons
"""

import logging
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from tillwatch.functions.clock import run_date_of, resolve_run_time
from tillwatch.functions.formatting import page_heading
from tillwatch.operators.ordering import assign_range_slices, with_running_values
from tillwatch.plans.metrics.totals import HEALTH_SCHEMA, HEALTH_TYPES, health_rows
from tillwatch.plans.report.grid import format_cells
from tillwatch.plans.report.targets import report_entries
from tillwatch.sources.csv_file import read_csv_file, write_csv_file
from tillwatch.sources.snapshot import Source
from tillwatch.storage.files import Folder
from tillwatch.storage.scratch import scratch_folder
from tillwatch.storage.tables import StoredTable

logger = logging.getLogger(__name__)

RECORD_SCHEMA = f"{HEALTH_SCHEMA}, merchant_name string"
PAGE_SCHEMA = (
    "page_no bigint, merchant_id bigint, heading string, metric_no int, label string, "
    "cell_now string, cell_7d string, cell_wow string, cell_global string"
)
MISSING_SCHEMA = "list_position bigint, merchant_id bigint, reason string"

_MAX_MISSING_LOGGED = 20


def metrics_file_name(run_date: date) -> str:
    return f"daily_merchant_metrics_{run_date}.csv"


def read_metrics_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a daily metrics file, with the record number as the first column. Empty names are read as null."""
    return read_csv_file(spark, path, StructType.fromDDL(RECORD_SCHEMA))


def report_pages_table(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable(
        spark, f"{output}/report_pages", f"run_date date, {PAGE_SCHEMA}", "run_date"
    )


def missing_merchants_table(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable(
        spark,
        f"{output}/missing_merchants",
        f"run_date date, {MISSING_SCHEMA}",
        "run_date",
    )


def daily_monitoring_report(
    spark: SparkSession,
    source: Source,
    as_of_ms: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write the daily metrics file and pages, and return the pages: ten formatted lines per listed merchant.

    A merchant listed twice gets two pages. Rerunning a date overwrites only that date's outputs. If there are
    no pages, neither output is written and any earlier outputs for the date are preserved.
    ``output`` defaults to a scratch folder.
    """
    as_of_ms = resolve_run_time(as_of_ms)
    output = output or scratch_folder(spark)
    run_date = run_date_of(as_of_ms)
    records = write_metrics_file(spark, source, as_of_ms, output)
    if records is None:
        return spark.createDataFrame([], PAGE_SCHEMA)
    pages = with_running_values(
        records, [], ["list_position"], totals={"page_no": lit(1)}
    ).withColumn("heading", page_heading(col("merchant_name"), col("merchant_id")))
    lines = format_cells(
        pages.orderBy("page_no"), ["page_no", "merchant_id", "heading"]
    )
    table = report_pages_table(spark, output)
    table.replace_partition(run_date, lines)
    return table.read_partition(run_date)


def daily_metrics_csv(
    spark: SparkSession,
    source: Source,
    as_of_ms: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write the daily metrics file without the report pages, then read it back and return its records."""
    as_of_ms = resolve_run_time(as_of_ms)
    output = output or scratch_folder(spark)
    if write_metrics_file(spark, source, as_of_ms, output) is None:
        return spark.createDataFrame([], f"record_no bigint, {RECORD_SCHEMA}")
    return read_metrics_file(
        spark, f"{output}/{metrics_file_name(run_date_of(as_of_ms))}"
    )


def write_metrics_file(
    spark: SparkSession,
    source: Source,
    as_of_ms: int,
    output: str,
    entries: DataFrame | None = None,
) -> DataFrame | None:
    """Write the daily metrics file and the missing merchants. Return the file's rows, or None if there are none.

    For multiple runs over the same tables, it is cheaper to pass precomputed ``entries`` from ``report_entries_at``.
    """
    run_date = run_date_of(as_of_ms)
    entries = assign_range_slices(
        report_entries(spark, source, as_of_ms) if entries is None else entries,
        "list_position",
    )
    n_listed, n_missing = entries.agg(count("*"), count("reason")).first()
    missing_entries = entries.filter(col("reason").isNotNull())
    if n_listed == n_missing and _has_outputs(spark, output, run_date):
        # Write these entries separately, since they would be inconsistent with the earlier run's pages.
        store_empty_run(
            missing_entries.select("list_position", "merchant_id", "reason"),
            n_missing,
            run_date,
            output,
        )
        logger.warning(
            "No listed merchant has data for %s; the earlier outputs of that day still stand",
            run_date,
        )
        return None
    _report_missing(missing_entries, n_missing, run_date, output)
    if n_listed == n_missing:
        logger.warning(
            "No listed merchant has data for %s, so no metrics and no pages are written",
            run_date,
        )
        return None
    records = health_rows(
        entries, *(name for name in entries.columns if name not in HEALTH_TYPES)
    )
    sorted_records = records.orderBy("list_position").select(
        *HEALTH_TYPES, "merchant_name"
    )
    write_csv_file(sorted_records, output, metrics_file_name(run_date))
    logger.info(
        "Wrote %d records to %s/%s",
        n_listed - n_missing,
        output,
        metrics_file_name(run_date),
    )
    return records


def store_empty_run(
    entries: DataFrame, n_entries: int, run_date: date, output: str
) -> None:
    """Write the entries of a run that produced no pages to a new Parquet folder, separate from the daily outputs."""
    if n_entries:
        path = f"{output}/empty_runs/{run_date}-{uuid4().hex}"
        entries.write.parquet(path)
        logger.warning(
            "None of the %d list entries makes a page; all are in %s", n_entries, path
        )


def _has_outputs(spark: SparkSession, output: str, run_date: date) -> bool:
    has_file = Folder(spark, output).has(metrics_file_name(run_date))
    return has_file or report_pages_table(spark, output).has_partition(run_date)


def _report_missing(
    missing_entries: DataFrame, n_missing: int, run_date: date, output: str
) -> None:
    table = missing_merchants_table(missing_entries.sparkSession, output)
    table.replace_partition(run_date, missing_entries)
    if n_missing:
        first_rows = (
            missing_entries.orderBy("list_position")
            .select("merchant_id", "reason")
            .head(_MAX_MISSING_LOGGED)
        )
        preview = ", ".join(
            f"{merchant_id} ({reason})" for merchant_id, reason in first_rows
        )
        logger.warning(
            "No data for %d list entries, beginning with %s; all are in %s",
            n_missing,
            preview,
            table.path,
        )
