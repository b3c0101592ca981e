"""Command-line interface. Each command runs once and exits, so any scheduler can invoke it."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillwatch.catalog import QUERIES
from tillwatch.functions.clock import resolve_run_time
from tillwatch.jobs.backfill import report_backfill
from tillwatch.jobs.change_capture import ExtractChanges
from tillwatch.jobs.customer_sketches import CustomerSketches
from tillwatch.jobs.daily_facts import merchant_daily_facts
from tillwatch.jobs.daily_report import daily_monitoring_report
from tillwatch.jobs.extract import extract_snapshot
from tillwatch.jobs.incident_log import merchant_incident_log
from tillwatch.jobs.inputs import find_tables
from tillwatch.jobs.lifetime_totals import LifetimeTotals
from tillwatch.jobs.list_reports import source_to_report_run
from tillwatch.jobs.metrics_history import MetricsHistory
from tillwatch.jobs.restatement import restate_daily_facts
from tillwatch.jobs.return_tracking import ReturnRequestReplica, return_status_history
from tillwatch.jobs.snapshot_load import source_snapshot_load
from tillwatch.plans.metrics.health import merchant_health_single
from tillwatch.plans.report.grid import COLUMN_TITLES, format_cells
from tillwatch.session import build_session
from tillwatch.sources.database import Database
from tillwatch.sources.merchant_lists import (
    lists_from_files,
    targets_from_file,
    targets_from_ids,
)
from tillwatch.sources.schemas import SchemaMismatchError
from tillwatch.sources.snapshot import MissingTableError, read_table
from tillwatch.streaming.activity import MerchantActivityJob
from tillwatch.streaming.customers import NewCustomersJob
from tillwatch.streaming.health import MerchantHealthJob
from tillwatch.streaming.job import read_stream
from tillwatch.streaming.lines import OrderLinesJob
from tillwatch.streaming.orders import (
    HourlyOrdersJob,
    PurchaseDedupJob,
    SlidingReviewAlertsJob,
)
from tillwatch.streaming.returns import ReturnDecisionsJob

_STREAM_JOBS = {
    "merchant-health": MerchantHealthJob,
    "hourly-orders": HourlyOrdersJob,
    "review-alerts": SlidingReviewAlertsJob,
    "purchase-dedup": PurchaseDedupJob,
    "order-lines": OrderLinesJob,
    "return-decisions": ReturnDecisionsJob,
    "new-customers": NewCustomersJob,
    "merchant-activity": MerchantActivityJob,
}


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillwatch").setLevel(logging.INFO)
    spark = build_session(f"tillwatch {options.command}")
    try:
        if getattr(options, "source", None):
            options.source = find_tables(spark, options.source)
        options.run(spark, options)
    except (FileNotFoundError, MissingTableError, SchemaMismatchError) as error:
        raise SystemExit(str(error)) from None


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tillwatch", description="Merchant health metrics, reports and monitoring."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    common_args = {
        "source": {
            "required": True,
            "action": "append",
            "help": "folder of <table>.parquet, of extracts or of a checked load; repeat it for tables that it lacks",
        },
        "output": {
            "required": True,
            "help": "folder in which the job keeps its files and tables",
        },
        "as-of": {
            "type": instant,
            "help": "epoch milliseconds or an ISO time (UTC unless it says); default: now",
        },
    }

    def add_command(
        name: str, handler: Callable[[SparkSession, Namespace], None], *flags: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag in flags:
            subparser.add_argument(f"--{flag}", **common_args[flag])
        return subparser

    merchant_group = add_command(
        "daily-report", _daily_report, "source", "output", "as-of"
    ).add_mutually_exclusive_group()
    merchant_group.add_argument(
        "--merchants",
        type=int,
        nargs="+",
        help="ids to report in place of report_target",
    )
    merchant_group.add_argument(
        "--merchant-list",
        help="file of comma-separated ids to report in place of report_target",
    )
    reports_parser = add_command("list-reports", _list_reports, "output", "as-of")
    reports_parser.add_argument(
        "--lists",
        nargs="+",
        help="files of comma-separated ids; default: merchant_list_file",
    )
    source_group = reports_parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--source",
        action="append",
        help="folder to extract; default: the environment's database",
    )
    source_group.add_argument(
        "--latest-extract",
        action="store_true",
        help="extract nothing, and take the last complete one",
    )
    add_command("merchant", _merchant, "source", "as-of").add_argument(
        "merchant_id", type=int
    )
    query_parser = add_command("query", _query, "source", "as-of")
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of: %(choices)s"
    )
    query_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; default: show its first rows",
    )
    query_parser.add_argument(
        "--set",
        type=setting,
        nargs="+",
        default=[],
        metavar="NAME=VALUE",
        help="its other parameters",
    )
    add_command("extract", _extract, "output")
    changes_parser = add_command("capture-changes", _capture_changes, "output")
    changes_parser.add_argument("old_extract")
    changes_parser.add_argument("new_extract")
    add_command("load", _load, "source", "output", "as-of")
    backfill_parser = add_command("backfill", _backfill, "source", "output")
    backfill_parser.add_argument("first_date", type=date.fromisoformat)
    backfill_parser.add_argument("last_date", type=date.fromisoformat)
    daily_facts_parser = add_command("daily-facts", _daily_facts, "source", "output")
    daily_facts_parser.add_argument(
        "--dates",
        type=fact_date,
        nargs="+",
        help="replace only these dates, or 'undated'",
    )
    add_command("restate-facts", _restate_facts, "source", "output")
    add_command("incident-log", _incident_log, "source", "output", "as-of")
    add_command("metrics-history", _metrics_history, "output").add_argument(
        "files", nargs="+"
    )
    add_command("lifetime-totals", _lifetime_totals, "output").add_argument(
        "deliveries", nargs="+"
    )
    add_command("merge-returns", _merge_returns, "source", "output").add_argument(
        "changes", nargs="*"
    )
    add_command("status-history", _status_history, "source", "output")
    sketches_parser = add_command(
        "customer-sketches", _customer_sketches, "source", "output", "as-of"
    )
    sketches_parser.add_argument(
        "--since",
        type=date.fromisoformat,
        help="keep the months before this date's as they are",
    )
    stream_parser = add_command("stream", _stream, "output", "as-of")
    stream_parser.add_argument(
        "name", choices=_STREAM_JOBS, metavar="NAME", help="one of: %(choices)s"
    )
    stream_parser.add_argument(
        "--inbox",
        required=True,
        help="folder with one subfolder of arriving files per table",
    )
    stream_parser.add_argument(
        "--every",
        help="interval between batches, such as '5 minutes'; default: catch up and stop",
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    stream_parser.add_argument(
        "--source",
        action="append",
        help="snapshot whose requests return-decisions starts from",
    )
    return parser


def instant(text: str) -> int:
    """Parse a digit string or an ISO date or datetime into epoch milliseconds."""
    if text.isdigit():
        return int(text)
    parsed = datetime.fromisoformat(text)
    return round(parsed.replace(tzinfo=parsed.tzinfo or UTC).timestamp() * 1000)


def setting(text: str) -> tuple[str, int | float | str]:
    """Parse 'name=value' into a keyword argument, converting the value to a number if possible."""
    name, value = text.split("=", 1)
    for number_type in (int, float):
        with suppress(ValueError):
            return name, number_type(value)
    return name, value


def fact_date(text: str) -> date | None:
    """Parse an ISO date, or return None for 'undated'."""
    return None if text == "undated" else date.fromisoformat(text)


def _as_of_kwargs(
    target: Callable[..., object], as_of_ms: int | None
) -> dict[str, int | None]:
    """Return ``as_of_ms`` as a keyword argument if the query or job accepts it."""
    return (
        {"as_of_ms": as_of_ms}
        if "as_of_ms" in inspect.signature(target).parameters
        else {}
    )


def _show(df: DataFrame) -> None:
    df.show(truncate=False)


def _daily_report(spark: SparkSession, options: Namespace) -> None:
    """Write the day's metrics file and report pages."""
    if options.merchants:
        options.source["report_target"] = targets_from_ids(spark, options.merchants)
    elif options.merchant_list:
        options.source["report_target"] = targets_from_file(
            spark, options.merchant_list
        )
    elif "report_target" not in options.source:
        raise MissingTableError(
            "The source holds no merchant list. Give one with --merchants or --merchant-list."
        )
    daily_monitoring_report(spark, options.source, options.as_of, options.output)


def _list_reports(spark: SparkSession, options: Namespace) -> None:
    """Extract the source, and write a report for each merchant list from that extract."""
    source = options.source
    if source is None and not options.latest_extract:
        source = Database.from_environment()
    merchant_lists = lists_from_files(spark, options.lists) if options.lists else None
    source_to_report_run(spark, source, merchant_lists, options.output, options.as_of)


def _merchant(spark: SparkSession, options: Namespace) -> None:
    """Show one merchant's report page."""
    health_df = merchant_health_single(
        spark, options.source, options.merchant_id, options.as_of
    )
    _show(
        format_cells(health_df, [])
        .orderBy("metric_no")
        .drop("metric_no")
        .withColumnsRenamed(COLUMN_TITLES)
    )


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run an analysis or a model."""
    query = QUERIES[options.name]
    result_df = query(
        spark,
        options.source,
        **_as_of_kwargs(query, options.as_of),
        **dict(options.set),
    )
    if options.output:
        result_df.write.parquet(options.output)
    else:
        _show(result_df)


def _extract(spark: SparkSession, options: Namespace) -> None:
    """Copy the database named in the environment to a new snapshot, and print its path."""
    print(extract_snapshot(spark, Database.from_environment(), options.output))


def _capture_changes(spark: SparkSession, options: Namespace) -> None:
    """Store the rows that were removed and added between two extracts."""
    changed_keys_df = ExtractChanges(
        spark, options.old_extract, options.new_extract, options.output
    ).capture()
    _show(
        changed_keys_df.groupBy("table_name", "change_type")
        .count()
        .orderBy("table_name", "change_type")
    )


def _load(spark: SparkSession, options: Namespace) -> None:
    """Store checked copies of the fact tables, and their quarantine."""
    _show(
        source_snapshot_load(
            spark, options.source, options.as_of, options.output
        ).orderBy("table_name", "outcome")
    )


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the metrics of a range of past run dates."""
    report_backfill(
        spark, options.source, options.first_date, options.last_date, options.output
    )


def _daily_facts(spark: SparkSession, options: Namespace) -> None:
    """Build the table of metrics per merchant and day."""
    merchant_daily_facts(spark, options.source, options.dates, options.output)


def _restate_facts(spark: SparkSession, options: Namespace) -> None:
    """Correct the stored daily facts by the change log of the returns."""
    _show(restate_daily_facts(spark, options.source, options.output))


def _incident_log(spark: SparkSession, options: Namespace) -> None:
    """Store each merchant's incidents, merged from the outage, volume and review alerts."""
    merchant_incident_log(spark, options.source, options.as_of, options.output)


def _metrics_history(spark: SparkSession, options: Namespace) -> None:
    """Load daily metrics files into the history table, in the given order."""
    history = MetricsHistory(spark, options.output)
    for path in options.files:
        history.load(path)


def _lifetime_totals(spark: SparkSession, options: Namespace) -> None:
    """Merge Parquet deliveries of purchases into the lifetime totals. A path counts only once."""
    totals = LifetimeTotals(spark, options.output)
    for path in options.deliveries:
        totals.merge(spark.read.parquet(path), path.rstrip("/"))


def _merge_returns(spark: SparkSession, options: Namespace) -> None:
    """Apply Parquet batches of changes to the stored requests, which start from the snapshot's."""
    replica = ReturnRequestReplica(spark, options.output)
    replica.start_from(read_table(spark, options.source, "return_request"))
    for path in options.changes:
        replica.merge(spark.read.parquet(path))


def _status_history(spark: SparkSession, options: Namespace) -> None:
    """Store the history of each return's decisions."""
    return_status_history(spark, options.source, options.output)


def _customer_sketches(spark: SparkSession, options: Namespace) -> None:
    """Store the daily customer summaries of all merchants."""
    purchase_df = read_table(spark, options.source, "purchase")
    CustomerSketches(spark, options.output).build(
        purchase_df, resolve_run_time(options.as_of), options.since
    )


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job on arriving Parquet files."""
    job_type = _STREAM_JOBS[options.name]
    if job_type is MerchantHealthJob and options.as_of is None:
        raise SystemExit(
            "merchant-health keeps totals for fixed windows, so it needs --as-of"
        )
    job = job_type(spark, options.output, **_as_of_kwargs(job_type, options.as_of))
    if isinstance(job, ReturnDecisionsJob) and options.source:
        job.start_from(read_table(spark, options.source, "return_request"))
    streams = (
        read_stream(spark, f"{options.inbox}/{table}", table, options.files_per_batch)
        for table in job.inputs
    )
    job.start(*streams, every=options.every).awaitTermination()
