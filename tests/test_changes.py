"""Tests for daily fact restatement, change data capture between extracts, and the incident log."""

from datetime import date

from tests.support import (
    assert_same_rows,
    stop_before_commit,
    make_table_df,
    write_snapshot,
)
from tests.worked_example import DAY_AGO, NOW, WORKED_EXAMPLE
from tillwatch.functions.clock import DAY_MS, HOUR_MS
from tillwatch.jobs.change_capture import ExtractChanges
from tillwatch.jobs.daily_facts import daily_facts_table, merchant_daily_facts
from tillwatch.jobs.incident_log import (
    incident_table,
    merchant_incident_log,
    merge_overlapping_alerts,
)
from tillwatch.jobs.restatement import restate_daily_facts
from tillwatch.sources.snapshot import read_table


def test_restatement_from_return_tables_is_idempotent_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    requests = [*WORKED_EXAMPLE["return_request"], (4, 9, 0, None, 1)]
    tables = WORKED_EXAMPLE | {
        "return_details": [*WORKED_EXAMPLE["return_details"], (4, 7, 1)]
    }
    updated_request = (2, 3, None, None, 0)
    changes = [
        (2, "U", *updated_request),
        (1, "D", 2, *[None] * 4),
        (3, "D", 4, *[None] * 4),
        (4, "U", *requests[0]),
    ]
    output = str(tmp_path / "output")
    old_snapshot = write_snapshot(
        tmp_path / "old", **tables | {"return_request": requests}
    )
    merchant_daily_facts(spark, old_snapshot, output=output)
    facts = daily_facts_table(spark, output)
    unaffected_partitions = {
        path
        for path in facts.live_folders()
        if path.endswith(("01-22", "01-23", "01-24", "01-31"))
    }
    return_tables = {
        "return_request": requests,
        "return_details": tables["return_details"],
        "return_change": changes * 2,
    }
    source = {
        name: make_table_df(spark, name, rows) for name, rows in return_tables.items()
    }

    with stop_before_commit(2):
        restate_daily_facts(spark, source, output)
    for _ in range(2):
        assert_same_rows(
            restate_daily_facts(spark, source, output),
            [
                (1, date(2024, 1, 30), "return_count", 1.0, 0.0),
                (1, date(2024, 1, 30), "return_value", 4.0, 0.0),
                (3, None, "return_count", 0.0, 1.0),
                (3, None, "return_value", 0.0, 4.0),
                (9, date(1970, 1, 1), "return_count", 1.0, 0.0),
                (9, date(1970, 1, 1), "return_value", 7.0, 0.0),
                (9, None, "approve_count", 1.0, 0.0),
            ],
        )
    new_snapshot = write_snapshot(
        tmp_path / "new",
        **tables | {"return_request": [requests[0], updated_request, requests[2]]},
    )
    assert_same_rows(facts.read(), merchant_daily_facts(spark, new_snapshot))
    assert len(unaffected_partitions) == 4 and unaffected_partitions < set(
        facts.live_folders()
    )


def test_change_capture_skips_unchanged_rows_and_is_idempotent_per_extract_pair(
    spark, tmp_path
):
    old_snapshot = write_snapshot(
        tmp_path / "old", merchant=[(1, "A")] * 3 + [(2, None), (3, "c"), (4, "D")]
    )
    new_snapshot = write_snapshot(
        tmp_path / "new", merchant=[(5, "E"), (3, "C"), (2, None), (1, "A")]
    )
    expected = [(1, "U", 2, 0), (3, "U", 1, 1), (4, "D", 1, 0), (5, "I", 0, 1)]
    changes = ExtractChanges(spark, old_snapshot, new_snapshot, str(tmp_path))
    changes.capture()
    assert_same_rows(changes.capture(), [("merchant", *row) for row in expected])
    assert (
        ExtractChanges(spark, new_snapshot, new_snapshot, str(tmp_path))
        .capture()
        .collect()
        == []
    )
    assert changes.removed("merchant").count() == 4


def test_change_capture_handles_null_duplicate_negative_and_extreme_keys(
    spark, tmp_path
):
    min_long = -(2**63)
    max_long = 2**63 - 1
    unchanged = [(key, 1, 1) for key in (-(10**9), -5, 10**9)]
    old_tables = {
        "merchant": [(min_long, "a"), (None, "b"), *[(2, None)] * 2, (3, "")],
        "cart_item": [*unchanged, (-70_001, 1, 1)],
    }
    new_tables = {
        "merchant": [(max_long, "a"), *[(3, "")] * 3],
        "cart_item": [*unchanged, (70_001, None, None), (None, 1, 1)],
    }
    extracts = write_snapshot(tmp_path / "old", **old_tables), write_snapshot(
        tmp_path / "new", **new_tables
    )
    merchant_changes = [
        (min_long, "D", 1, 0),
        (max_long, "I", 0, 1),
        (None, "U", 1, 0),
        (2, "D", 2, 0),
        (3, "U", 0, 2),
    ]
    cart_item_changes = [(-70_001, "D", 1, 0), (70_001, "I", 0, 1), (None, "U", 0, 1)]
    expected = [("merchant", *row) for row in merchant_changes] + [
        ("cart_item", *row) for row in cart_item_changes
    ]
    assert_same_rows(
        ExtractChanges(spark, *extracts, str(tmp_path)).capture(), expected
    )


def test_merges_adjacent_and_nested_alerts_into_one_incident(spark):
    alerts = [
        (1, 0, 50, "surge"),
        (1, 10, 20, "outage"),
        (1, 50, 60, "outage"),
        (1, 61, 70, "slump"),
    ]
    alerts.append((2, 0, 5, "surge"))
    alerts_df = spark.createDataFrame(
        alerts, "merchant_id long, start_ms long, end_ms long, kind string"
    )
    expected = [
        (1, 0, 60, "outage,surge", 3),
        (1, 61, 70, "slump", 1),
        (2, 0, 5, "surge", 1),
    ]
    assert_same_rows(merge_overlapping_alerts(alerts_df), expected)


def test_incident_counts_orders_in_interval_and_rerun_overwrites_log(
    spark, empty, tmp_path
):
    start_ms, end_ms = NOW - 47 * HOUR_MS, NOW
    order_times = [start_ms - 1, *[DAY_AGO] * 10, end_ms]
    source = write_snapshot(
        tmp_path, purchase=[(1, 1, 1, time_ms, 1, "REVIEW") for time_ms in order_times]
    )
    incidents_df = merchant_incident_log(spark, source, NOW, str(tmp_path))
    assert incidents_df.collect() == [
        (1, start_ms, DAY_AGO + DAY_MS, "review_spike", 24, 10, True)
    ]
    merchant_incident_log(spark, empty, NOW, str(tmp_path))
    assert incident_table(spark, str(tmp_path)).read().isEmpty()
