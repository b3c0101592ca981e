"""Tests that check the merchant health metrics against hand-calculated values."""

from datetime import datetime
from zoneinfo import ZoneInfo

import pytest

from tests.support import assert_same_rows, make_table_df, write_snapshot
from tests.worked_example import DAY_AGO, NOW, WEEK_AGO, WORKED_EXAMPLE
from tillwatch.functions.clock import DAY_MS, HOUR_MS
from tillwatch.functions.windows import Windows
from tillwatch.plans.customers.reach import unique_customer_windows
from tillwatch.plans.metrics.families import (
    order_line_windows,
    purchase_windows,
    return_windows,
)
from tillwatch.plans.metrics.health import merchant_health, merchant_health_single
from tillwatch.sources.schemas import FACT_TABLES, SchemaMismatchError


def get_window_values(row, metric):
    return tuple(row[f"{metric}_{window}"] for window in ("now", "7d", "wow", "global"))


@pytest.fixture(scope="module")
def health(spark, example):
    return {row.merchant_id: row for row in merchant_health(spark, example).collect()}


@pytest.mark.parametrize(
    ("metric", "values"),
    [
        ("order_count", (2, 3, 2, 6)),
        ("order_line_count", (1, 2, 1, 2)),
        ("return_count", (1, 2, 1, 2)),
        ("order_value", (90, 120, 50, 210)),
        ("return_value", (4, 15, 11, 15)),
        ("approve_count", (2, 2, 0, 2)),
        ("decline_count", (0, 0, 0, 0)),
        ("return_rate", (4 / 90, 15 / 120, 11 / 50, 15 / 210)),
        ("review_count", (1, 1, 1, 3)),
        ("review_rate", (1 / 2, 1 / 3, 1 / 2, 1 / 2)),
    ],
)
def test_metrics_respect_window_bounds(health, metric, values):
    assert get_window_values(health[1], metric) == values


def test_merchant_without_own_order_lines_has_purchases_but_no_health_row(
    spark, example, health
):
    assert set(health) == {1, 3, 4}
    assert {row.merchant_id for row in purchase_windows(spark, example).collect()} == {
        1,
        2,
        3,
        4,
    }


def test_merchant_without_returns_has_null_counts_and_zero_rate(health):
    assert get_window_values(health[4], "return_count") == (None,) * 4
    assert get_window_values(health[4], "return_rate") == (0, 0, None, 0)


def test_rate_is_null_when_denominator_is_zero_or_null(health):
    assert get_window_values(health[3], "order_value") == (None, None, 0, 0)
    assert get_window_values(health[3], "return_rate") == (None,) * 4


def test_counts_distinct_customers_per_window(spark, example):
    row = unique_customer_windows(spark, example).filter("merchant_id = 1").first()
    assert get_window_values(row, "unique_customers") == (2, 2, 2, 4)


@pytest.mark.parametrize("merchant_id", [1, 2, 3, 4, 5])
def test_single_merchant_query_matches_full_query(spark, example, health, merchant_id):
    expected = [health[merchant_id]] if merchant_id in health else []
    assert merchant_health_single(spark, example, merchant_id).collect() == expected


def test_cross_merchant_order_lines_are_excluded_for_both_merchants(spark, tmp_path):
    source = write_snapshot(
        tmp_path,
        purchase=[(1, 1, 1, NOW, 1, None), (2, 2, 1, NOW, 1, None)],
        cart_item=[(1, 1, 1), (2, 2, 2), (3, 1, 2), (4, 2, 1)],
    )
    assert_same_rows(
        order_line_windows(spark, source), [(1, 1, 0, 1, 1), (2, 1, 0, 1, 1)]
    )


def test_duplicate_return_id_multiplies_value_but_counts_as_one_return(spark, tmp_path):
    source = write_snapshot(
        tmp_path,
        return_request=[(1, 1, DAY_AGO, DAY_AGO, 2), (1, 1, WEEK_AGO - 1, DAY_AGO, 2)],
        return_details=[(1, "2.50", 2), (1, None, 1), (1, "1.00", None)],
    )
    row = return_windows(spark, source).first()
    assert get_window_values(row, "return_count") == (1, 1, 1, 1)
    assert get_window_values(row, "return_value") == (5, 5, 5, 10)
    assert get_window_values(row, "decline_count") == (6, 6, 0, 6)


def test_max_amounts_and_quantities_do_not_overflow(spark, tmp_path):
    max_quantity = 2**31 - 1
    source = write_snapshot(
        tmp_path,
        return_request=[(1, 1, NOW, NOW, 1)] * 3,
        return_details=[(1, "9999999999.99", max_quantity)] * 5,
    )
    assert (
        return_windows(spark, source).first().return_value_global
        == 15 * 999999999999 * max_quantity / 100
    )


def test_windows_are_relative_to_as_of_time(spark, example):
    row = merchant_health_single(spark, example, 1, as_of_ms=NOW + 7 * DAY_MS).first()
    assert get_window_values(row, "order_count") == (0, 1, 1, 6)


def test_accepts_dataframes_in_place_of_snapshot_path(spark, health):
    table_dfs = {
        table: make_table_df(spark, table, WORKED_EXAMPLE[table])
        for table in FACT_TABLES
    }
    assert_same_rows(merchant_health(spark, table_dfs), health.values())
    with pytest.raises(SchemaMismatchError, match="amount should be decimal"):
        merchant_health(
            spark, table_dfs | {"purchase": table_dfs["purchase"].drop("amount")}
        )


@pytest.mark.parametrize(
    ("local_run_time", "hours_in_seven_days"),
    [
        ("2023-10-17 07:00", 168),
        ("2023-11-07 07:00", 169),  # DST ends within the window
        ("2024-03-12 07:00", 167),  # DST starts within the window
        (
            "2023-11-12 01:30",
            168,
        ),  # Window starts at an ambiguous local time (DST overlap)
        (
            "2024-03-17 02:30",
            167,
        ),  # Window starts at a nonexistent local time (DST gap)
    ],
)
def test_local_windows_handle_dst_transitions(local_run_time, hours_in_seven_days):
    zone = "America/New_York"
    run_ms = (
        int(
            datetime.fromisoformat(local_run_time)
            .replace(tzinfo=ZoneInfo(zone))
            .timestamp()
        )
        * 1000
        + 123
    )
    windows = Windows.in_zone(run_ms, zone)
    assert run_ms - windows.week_ago == hours_in_seven_days * HOUR_MS
    assert run_ms - windows.day_ago == DAY_MS
