"""Tests for report formatting, merchant names and merchant lists."""

import random

import pytest
from pyspark.sql.functions import col, concat_ws, first, lit

from tests.support import assert_same_rows, write_snapshot
from tests.worked_example import WORKED_CELLS
from tillwatch.functions.formatting import (
    format_change,
    format_value,
    format_two_decimals,
)
from tillwatch.operators import joins
from tillwatch.plans.metrics.health import merchant_health
from tillwatch.plans.report import targets
from tillwatch.plans.report.grid import metrics_long, report_cells, top_wow_movers
from tillwatch.plans.report.portfolios import merchant_list_parse
from tillwatch.sources.merchant_lists import targets_from_file


def test_report_cells_match_worked_example(spark, example):
    expected = [
        (merchant_id, metric_no, label, *cells.split())
        for merchant_id, cells_by_label in WORKED_CELLS.items()
        for metric_no, (label, cells) in enumerate(cells_by_label.items(), start=1)
    ]
    assert_same_rows(report_cells(spark, example), expected)


@pytest.mark.parametrize(
    ("value", "metric", "level", "change"),
    [
        (1234567.0, "order_count", "1,234,567", "+1,234,567.00"),
        (0.0, "order_count", "0", "0"),
        (1200.0, "order_value", "$1,200.00", "+1,200.00"),
        (-5.0, "order_value", "-5.00", "-5.00"),
        (0.0, "return_value", "$0.00", "$0.00"),
        (0.125, "review_rate", "0.12%", "+0.12"),
        (0.001, "review_rate", "0.00%", "+0.00"),
        (-0.001, "return_rate", "-0.00", "-0.00"),
        (-0.0, "return_rate", "0.00%", "0.00%"),
        (None, "return_rate", "N/A", "N/A"),
    ],
)
def test_formats_signs_and_units(spark, value, metric, level, change):
    value_col = lit(value).cast("double")
    metric_col = lit(metric)
    assert tuple(
        spark.range(1)
        .select(
            format_value(value_col, metric_col), format_change(value_col, metric_col)
        )
        .first()
    ) == (level, change)


def test_format_two_decimals_rounds_exact_binary_value(spark):
    rng = random.Random(0)
    near_ties = [thousandths / 1000 for thousandths in range(5, 20_000, 10)]
    mixed_magnitudes = [
        rng.random() * 10**exponent for exponent in range(-5, 26) for _ in range(300)
    ]
    numbers_df = spark.createDataFrame(
        [(number,) for number in near_ties + mixed_magnitudes], "number double"
    )
    for number, text in numbers_df.select(
        "number", format_two_decimals(col("number"))
    ).collect():
        assert text == f"{number:,.2f}"


def test_long_format_pivots_back_to_wide_format(spark, odd):
    wide_df = merchant_health(spark, odd)
    long_df = metrics_long(spark, odd).withColumn(
        "name", concat_ws("_", "metric", "window_name")
    )
    pivoted_df = (
        long_df.groupBy("merchant_id")
        .pivot("name", wide_df.columns[1:])
        .agg(first("metric_value"))
    )
    assert sorted(pivoted_df.collect()) == sorted(wide_df.collect())


def test_top_movers_include_merchant_that_stopped_selling(spark, example):
    movers_df = top_wow_movers(spark, example, movers=1).filter(
        "metric = 'order_count'"
    )
    assert_same_rows(
        movers_df.select("direction", "merchant_id", "delta"),
        [("fall", 3, 1.0), ("rise", 4, -1.0)],
    )


def test_distinguishes_unknown_merchant_from_null_name(spark, example):
    names_df = targets.merchant_names(spark, example).filter("list_position <= 3")
    assert_same_rows(
        names_df, [(1, 4, "Unknown", False), (2, 1, "Alpha", True), (3, 3, None, True)]
    )


def test_missing_merchants_include_reason(spark, example):
    assert_same_rows(
        targets.missing_merchants(spark, example),
        [(4, 2, "no_own_lines"), (5, 5, "no_purchases")],
    )


def test_list_above_broadcast_threshold_returns_same_entries(spark, odd, monkeypatch):
    expected = (
        targets.report_entries(spark, odd, 0).collect(),
        targets.missing_merchants(spark, odd).collect(),
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 3)
    assert_same_rows(targets.report_entries(spark, odd, 0), expected[0])
    assert_same_rows(targets.missing_merchants(spark, odd), expected[1])


def test_list_entries_get_first_matching_status(spark, tmp_path):
    source = write_snapshot(
        tmp_path,
        merchant=[(7, "a"), (7, "b")],
        merchant_list_file=[(1, " 7,,\t007\r\n,8,-7,8,٧")],
    )
    assert_same_rows(
        merchant_list_parse(spark, source).drop("file_id"),
        [
            (1, "7", 7, "ok"),
            (2, "007", 7, "repeat"),
            (3, "8", 8, "unknown"),
            (4, "-7", None, "invalid"),
            (5, "8", 8, "repeat"),
            (6, "٧", None, "invalid"),
        ],
    )


def test_targets_from_file_parses_merchant_ids(spark, tmp_path):
    path = tmp_path / "list.txt"
    path.write_text("30, 10,\n20,10,")
    assert_same_rows(
        targets_from_file(spark, str(path)), [(1, 30), (2, 10), (3, 20), (4, 10)]
    )


def test_targets_from_file_rejects_invalid_id(spark, tmp_path):
    path = tmp_path / "list.txt"
    path.write_text("30,1O")
    with pytest.raises(ValueError, match="entry 2 .* '1O'"):
        targets_from_file(spark, str(path))
