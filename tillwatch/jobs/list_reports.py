"""End-to-end job that extracts the live source and builds a report for each manually maintained merchant list.

The output folder contains::

    extracts/        source snapshots used to build the reports
    list_records/    metrics and merchant name for each page, partitioned by run date
    list_pages/      formatted page lines, partitioned by run date
    list_missing/    list entries without a page, with reasons, partitioned by run date
    empty_runs/      list entries from runs that produced no pages, one folder per run
"""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql.functions import col, count, row_number, when

from tillwatch.functions.clock import run_date_of, resolve_run_time
from tillwatch.functions.formatting import page_heading
from tillwatch.jobs.daily_report import PAGE_SCHEMA, RECORD_SCHEMA, store_empty_run
from tillwatch.jobs.extract import extract_snapshot, latest_snapshot
from tillwatch.plans.metrics.totals import health_rows
from tillwatch.plans.report.grid import format_cells
from tillwatch.plans.report.targets import report_entries
from tillwatch.sources.database import Database
from tillwatch.sources.merchant_lists import parse_list_entries
from tillwatch.sources.schemas import check_schema
from tillwatch.sources.snapshot import MissingTableError, Source, read_table
from tillwatch.storage.scratch import materialize, scratch_folder
from tillwatch.storage.tables import StoredTable

logger = logging.getLogger(__name__)

_LINE_SCHEMA = f"file_id bigint, {PAGE_SCHEMA}"
_NO_LIST_MESSAGE = "No merchant list was given, and the source holds none. Name the list files to report on."


class ListReports:
    """Output tables for the list reports, each partitioned by ``run_date``."""

    def __init__(self, spark: SparkSession, output: str):
        def make_table(name: str, schema: str) -> StoredTable:
            return StoredTable(
                spark, f"{output}/{name}", f"run_date date, {schema}", "run_date"
            )

        self.records = make_table(
            "list_records", f"file_id bigint, page_no bigint, {RECORD_SCHEMA}"
        )
        self.pages = make_table("list_pages", _LINE_SCHEMA)
        self.missing = make_table(
            "list_missing", "file_id bigint, entry_no int, token string, reason string"
        )


def source_to_report_run(
    spark: SparkSession,
    source: Database | Source | None,
    lists: DataFrame | None = None,
    output: str | None = None,
    as_of_ms: int | None = None,
) -> DataFrame:
    """Extract a database or folder, build the reports from that extract, and return the pages (ten lines each).

    If ``source`` is None, the latest complete extract in ``output`` is used. ``lists`` must match the
    ``merchant_list_file`` schema and is optional if the source has that table. Every entry whose merchant has a
    metrics row produces a page, including duplicate entries.

    Rerunning a date overwrites its outputs. A run that produces no pages leaves them unchanged, writes its
    entries to a separate folder, and logs the entry count and the path.
    """
    as_of_ms = resolve_run_time(as_of_ms)
    output = output or scratch_folder(spark)
    run_date = run_date_of(as_of_ms)
    tables = ListReports(spark, output)
    extract_dir = f"{output}/extracts"
    targets = parse_list_entries(_read_merchant_lists(spark, source, lists))
    extract = (
        latest_snapshot(spark, extract_dir)
        if source is None
        else extract_snapshot(spark, source, extract_dir)
    )
    reason = when(col("merchant_id").isNull(), "invalid").otherwise(col("reason"))
    entries = report_entries(spark, extract, as_of_ms, targets).withColumn(
        "reason", reason
    )
    counts = Observation()
    entries = materialize(
        entries.observe(
            counts, count("*").alias("listed"), count("reason").alias("missing")
        )
    )
    n_listed = counts.get["listed"]
    n_missing = counts.get["missing"]
    missing_entries = entries.filter(col("reason").isNotNull()).orderBy(
        "file_id", "entry_no"
    )
    if n_listed == n_missing:
        store_empty_run(
            missing_entries.select("file_id", "entry_no", "token", "reason"),
            n_missing,
            run_date,
            output,
        )
        logger.warning(
            "No list has a page for %s, so the outputs of that day stay as they are",
            run_date,
        )
        return spark.createDataFrame([], _LINE_SCHEMA)

    # Each list file is a single source row, which bounds the size of these window partitions.
    page_no = row_number().over(Window.partitionBy("file_id").orderBy("entry_no"))
    records = health_rows(entries, "file_id", "entry_no", "merchant_name").withColumn(
        "page_no", page_no
    )
    tables.missing.replace_partition(run_date, missing_entries)
    tables.records.replace_partition(run_date, records.orderBy("file_id", "page_no"))
    # The stored records already have page numbers, but a scan does not preserve file order, so sort again.
    pages = tables.records.read_partition(run_date).orderBy("file_id", "page_no")
    pages = pages.withColumn(
        "heading", page_heading(col("merchant_name"), col("merchant_id"))
    )
    tables.pages.replace_partition(
        run_date, format_cells(pages, ["file_id", "page_no", "merchant_id", "heading"])
    )
    if n_missing:
        logger.warning(
            "%d of %d list entries make no page; they are in %s",
            n_missing,
            n_listed,
            tables.missing.path,
        )
    return tables.pages.read_partition(run_date)


def _read_merchant_lists(
    spark: SparkSession, source: Database | Source | None, lists: DataFrame | None
) -> DataFrame:
    if lists is not None:
        check_schema("merchant_list_file", lists.schema)
        return lists
    if source is None or isinstance(source, Database):
        raise MissingTableError(_NO_LIST_MESSAGE)
    try:
        return read_table(spark, source, "merchant_list_file")
    except MissingTableError:
        raise MissingTableError(_NO_LIST_MESSAGE) from None
