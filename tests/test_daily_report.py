"""Tests for the daily report job, its CSV output, and the history table loaded from those files."""

import csv
import shutil
from datetime import date
from pathlib import Path

import pytest

from tests.support import assert_same_rows, stop_before_commit, write_snapshot
from tests.worked_example import NOW, WORKED_CELLS, WORKED_EXAMPLE
from tillwatch.functions.clock import DAY_MS, HOUR_MS
from tillwatch.jobs.daily_report import (
    daily_metrics_csv,
    daily_monitoring_report,
    missing_merchants_table,
    report_pages_table,
)
from tillwatch.jobs.metrics_history import MetricsHistory
from tillwatch.sources.schemas import SchemaMismatchError

TODAY = date(2024, 1, 31)
YESTERDAY = date(2024, 1, 30)
TODAYS_FILE, YESTERDAYS_FILE = (
    f"daily_merchant_metrics_{day}.csv" for day in (TODAY, YESTERDAY)
)


def records(path: Path) -> list[dict[str, str]]:
    with path.open(newline="", encoding="utf-8") as file:
        return list(csv.DictReader(file))


def write_snapshot_with_targets(snapshot_dir: Path, *merchant_ids: int) -> str:
    return write_snapshot(
        snapshot_dir,
        **WORKED_EXAMPLE | {"report_target": list(enumerate(merchant_ids))},
    )


@pytest.fixture(scope="module")
def finished_run(spark, example, tmp_path_factory) -> Path:
    output = tmp_path_factory.mktemp("report")
    daily_monitoring_report(spark, example, NOW, str(output))
    return output


def test_csv_preserves_merchant_order(finished_run):
    columns = (
        "merchant_id",
        "merchant_name",
        "order_count_global",
        "return_count_global",
    )
    assert [
        [record[column] for column in columns]
        for record in records(finished_run / TODAYS_FILE)
    ] == [
        ["4", "Unknown", "1", ""],
        ["1", "Alpha", "6", "2"],
        ["3", "", "1", ""],
    ]


def test_run_leaves_no_temporary_files(finished_run):
    assert {path.name for path in finished_run.iterdir()} == {
        TODAYS_FILE,
        "report_pages",
        "missing_merchants",
    }


def test_pages_are_stored_in_page_and_metric_order(spark, finished_run):
    headings = {
        4: "Unknown (Merchant ID: 4)",
        1: "Alpha (Merchant ID: 1)",
        3: "N/A (Merchant ID: 3)",
    }
    assert report_pages_table(spark, str(finished_run)).read_partition(
        TODAY
    ).collect() == [
        (page_no, merchant_id, heading, metric_no, label, *cells.split())
        for page_no, (merchant_id, heading) in enumerate(headings.items(), start=1)
        for metric_no, (label, cells) in enumerate(
            WORKED_CELLS[merchant_id].items(), start=1
        )
    ]


def test_targets_without_pages_are_stored_as_missing_merchants(spark, finished_run):
    missing_df = missing_merchants_table(spark, str(finished_run)).read()
    assert_same_rows(
        missing_df, [(TODAY, 4, 2, "no_own_lines"), (TODAY, 5, 5, "no_purchases")]
    )


def test_empty_run_warns_and_writes_only_missing_merchants(spark, tmp_path, caplog):
    output = tmp_path / "output"
    assert daily_monitoring_report(
        spark, write_snapshot_with_targets(tmp_path, 2, 5), NOW, str(output)
    ).isEmpty()
    assert [path.name for path in output.iterdir()] == ["missing_merchants"]
    assert "2 (no_own_lines), 5 (no_purchases)" in caplog.text
    assert "No listed merchant has data" in caplog.text


def test_empty_rerun_preserves_existing_outputs(spark, finished_run, tmp_path, caplog):
    output = shutil.copytree(finished_run, tmp_path / "output")
    original_files = {
        path: path.read_bytes() for path in output.rglob("*") if path.is_file()
    }
    assert daily_monitoring_report(
        spark, write_snapshot_with_targets(tmp_path, *range(5, 40)), NOW, str(output)
    ).isEmpty()
    (empty_run_dir,) = (output / "empty_runs").iterdir()
    assert {
        path: path.read_bytes()
        for path in output.rglob("*")
        if path.is_file() and path.parent != empty_run_dir
    } == original_files
    assert_same_rows(
        spark.read.parquet(str(empty_run_dir)),
        [(i, i + 5, "no_purchases") for i in range(35)],
    )
    assert (
        f"None of the 35 list entries makes a page; all are in {empty_run_dir}"
        in caplog.text
    )
    assert (
        "no_purchases" not in caplog.text
        and "earlier outputs of that day still stand" in caplog.text
    )


def test_rerun_after_crash_overwrites_only_its_run_date(spark, example, tmp_path):
    output = tmp_path / "output"
    daily_monitoring_report(spark, example, NOW - DAY_MS, str(output))
    yesterdays_bytes = (output / YESTERDAYS_FILE).read_bytes()
    with stop_before_commit(2):
        daily_monitoring_report(spark, example, NOW, str(output))

    daily_monitoring_report(
        spark, write_snapshot_with_targets(tmp_path, 1, 1), NOW + HOUR_MS, str(output)
    )

    assert [record["merchant_id"] for record in records(output / TODAYS_FILE)] == [
        "1",
        "1",
    ]
    assert (output / YESTERDAYS_FILE).read_bytes() == yesterdays_bytes
    row_counts_df = (
        report_pages_table(spark, str(output)).read().groupBy("run_date").count()
    )
    assert_same_rows(row_counts_df, [(YESTERDAY, 30), (TODAY, 20)])
    assert missing_merchants_table(spark, str(output)).read_partition(TODAY).isEmpty()


def test_regenerated_csv_overwrites_its_history_partition(
    spark, finished_run, tmp_path
):
    history = MetricsHistory(spark, str(tmp_path))
    (tmp_path / YESTERDAYS_FILE).write_bytes((finished_run / TODAYS_FILE).read_bytes())
    history.load(str(tmp_path / YESTERDAYS_FILE))
    history.load(str(finished_run / TODAYS_FILE))
    updated_row = daily_metrics_csv(
        spark,
        write_snapshot_with_targets(tmp_path / "source", 1, 1),
        NOW + HOUR_MS,
        str(tmp_path),
    ).first()

    with stop_before_commit(1):
        history.load(str(tmp_path / TODAYS_FILE))
    assert history.read().count() == 6

    for _ in range(2):
        history.load(str(tmp_path / TODAYS_FILE))
        assert_same_rows(
            history.read().filter(f"run_date = '{TODAY}'"), [(TODAY, *updated_row[1:])]
        )
        assert history.read().count() == 4


def test_history_rejects_invalid_header_or_filename(spark, finished_run, tmp_path):
    history = MetricsHistory(spark, str(tmp_path))
    valid_csv = (finished_run / TODAYS_FILE).read_text()
    swapped_header_csv = valid_csv.replace(
        "order_count_7d,order_count_wow", "order_count_wow,order_count_7d"
    )
    (tmp_path / TODAYS_FILE).write_text(swapped_header_csv)
    (tmp_path / "metrics.csv").write_text(valid_csv)
    with pytest.raises(SchemaMismatchError):
        history.load(str(tmp_path / TODAYS_FILE))
    with pytest.raises(ValueError, match="not named like"):
        history.load(str(tmp_path / "metrics.csv"))
    assert history.read().isEmpty()
