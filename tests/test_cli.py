"""Tests for the CLI commands, run in the shared test Spark session."""

import pytest

from tests.support import assert_same_rows, write_rows
from tests.worked_example import NOW, WORKED_EXAMPLE
from tillwatch.cli import instant, main
from tillwatch.functions.clock import AS_OF_VARIABLE
from tillwatch.jobs.backfill import backfill_table
from tillwatch.jobs.daily_facts import daily_facts_table
from tillwatch.jobs.daily_report import report_pages_table
from tillwatch.jobs.lifetime_totals import LifetimeTotals
from tillwatch.jobs.list_reports import ListReports
from tillwatch.jobs.metrics_history import MetricsHistory
from tillwatch.jobs.return_tracking import ReturnRequestReplica
from tillwatch.streaming.returns import ReturnDecisionsJob


@pytest.fixture
def output(spark, tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.mark.parametrize(
    "text", [str(NOW), "2024-01-31", "2024-01-31T00:00", "2024-01-30T19:00-05:00"]
)
def test_instant_parses_epoch_ms_and_iso_formats(text):
    assert instant(text) == NOW


def test_report_for_selected_merchants_loads_into_history(spark, example, output):
    main(
        [
            "daily-report",
            "--source",
            example,
            "--output",
            output,
            "--as-of",
            "2024-01-31",
            "--merchants",
            "3",
            "1",
        ]
    )
    main(
        [
            "metrics-history",
            f"{output}/daily_merchant_metrics_2024-01-31.csv",
            "--output",
            output,
        ]
    )
    pages_df = report_pages_table(spark, output).read()
    assert_same_rows(
        pages_df.select("page_no", "merchant_id").distinct(), [(1, 3), (2, 1)]
    )
    assert MetricsHistory(spark, output).read().count() == 2


def test_reports_read_from_latest_extract_or_validated_load(
    spark, example, output, tmp_path
):
    (tmp_path / "list.txt").write_text("4, 1")
    main(
        [
            "list-reports",
            "--source",
            example,
            "--output",
            output,
            "--lists",
            str(tmp_path / "list.txt"),
        ]
    )
    assert ListReports(spark, output).pages.read().count() == 20
    extract_args = ["--source", f"{output}/extracts", "--output", output]
    with pytest.raises(SystemExit, match="holds no merchant list"):
        main(["daily-report", *extract_args])
    main(["load", *extract_args])
    with pytest.raises(SystemExit, match="no table merchant"):
        main(
            ["daily-report", "--source", output, "--output", output, "--merchants", "1"]
        )
    main(["daily-report", "--source", output, *extract_args, "--merchants", "1"])
    # The load quarantined two orders: one with a null timestamp and one dated in the future.
    assert (
        report_pages_table(spark, output)
        .read()
        .filter("metric_no = 1")
        .first()
        .cell_global
        == "4"
    )


def test_capture_changes_prints_summary(example, empty, output, capsys):
    main(["capture-changes", empty, example, "--output", output])
    assert "|merchant|I|2|" in capsys.readouterr().out.replace(" ", "")


def test_merchant_command_prints_report_page(spark, example, capsys):
    main(["merchant", "1", "--source", example, "--as-of", "2024-01-31"])
    rows = [
        [cell.strip() for cell in line.split("|")[1:-1]]
        for line in capsys.readouterr().out.splitlines()
    ]
    assert [
        "Metric",
        "Last 24 hours",
        "Last 7 Days",
        "WoW - Last 24 hrs",
        "Lifetime",
    ] in rows
    assert ["Order Value", "$90.00", "$120.00", "-40.00", "$210.00"] in rows


def test_query_as_of_defaults_to_current_time(spark, example, output, monkeypatch):
    monkeypatch.delenv(AS_OF_VARIABLE)
    main(["query", "review_windows", "--source", example, "--output", output])
    assert spark.read.parquet(output).filter("merchant_id = 1").collect() == [
        (1, 0, 0, 0, 3)
    ]


def test_query_accepts_parameter_overrides(spark, example, output):
    main(
        [
            "query",
            "top_customers_per_merchant",
            "--source",
            example,
            "--output",
            output,
            "--set",
            "customers=1",
        ]
    )
    assert spark.read.parquet(output).filter("merchant_id = 1").select(
        "customer_id"
    ).collect() == [(2,)]


def test_passes_date_arguments_to_backfill_and_daily_facts(spark, example, output):
    main(
        [
            "backfill",
            "2024-01-30",
            "2024-01-31",
            "--source",
            example,
            "--output",
            output,
        ]
    )
    main(
        [
            "daily-facts",
            "--dates",
            "2024-01-23",
            "--source",
            example,
            "--output",
            output,
        ]
    )
    assert backfill_table(spark, output).read().count() == 6
    assert daily_facts_table(spark, output).read().count() == 2


def test_lifetime_totals_counts_duplicate_input_path_once(spark, example, output):
    main(
        [
            "lifetime-totals",
            f"{example}/purchase.parquet",
            f"{example}/purchase.parquet",
            "--output",
            output,
        ]
    )
    totals = LifetimeTotals(spark, output).read().collect()
    assert sum(row.order_count for row in totals) == len(WORKED_EXAMPLE["purchase"])


def test_merges_return_changes_in_batch_and_streaming_modes(
    spark, example, output, tmp_path
):
    changes_path = tmp_path / "return_change" / "first.parquet"
    write_rows(changes_path, "return_change", [(1, "D", 3, None, None, None, None)])
    main(["merge-returns", str(changes_path), "--source", example, "--output", output])
    main(
        [
            "stream",
            "return-decisions",
            "--inbox",
            str(tmp_path),
            "--source",
            example,
            "--output",
            f"{output}/stream",
        ]
    )
    assert ReturnRequestReplica(spark, output).read().count() == 2
    assert ReturnDecisionsJob(spark, f"{output}/stream").read().collect() == [
        (1, 1, 0, 1)
    ]


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("load", "purchase"),
        ("status-history", "return_status_history"),
        ("customer-sketches", "customer_sketches"),
        ("incident-log", "merchant_incident_log"),
        ("restate-facts", "daily_fact_corrections"),
    ],
)
def test_snapshot_jobs_write_output_tables(example, output, tmp_path, command, table):
    main([command, "--source", example, "--output", output])
    assert list((tmp_path / "output" / table).rglob("*.parquet"))
