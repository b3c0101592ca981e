"""Tests for physical plan properties that determine job performance on large and skewed tables."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support import (
    assert_same_rows,
    final_plan,
    session_settings,
    shuffle_row_counts,
    write_snapshot,
)
from tests.worked_example import EIGHT_DAYS_AGO, NOW
from tillwatch.functions.clock import DAY_MS
from tillwatch.jobs.change_capture import ExtractChanges
from tillwatch.operators import joins
from tillwatch.operators.joins import key_filter, lookup_join
from tillwatch.plans.customers.activity import (
    customer_order_velocity,
    top_customers_per_merchant,
)
from tillwatch.plans.merchants.trade import cross_merchant_lines, merchant_trade_groups
from tillwatch.plans.metrics.daily import daily_facts
from tillwatch.plans.metrics.families import order_line_windows, return_windows
from tillwatch.plans.metrics.health import merchant_health, merchant_health_single
from tillwatch.plans.metrics.totals import FactTables
from tillwatch.plans.orders.decisions import review_audit_sample
from tillwatch.plans.report.grid import top_wow_movers
from tillwatch.plans.report.targets import report_entries, report_entries_at
from tillwatch.plans.trends.periods import calendar_rollup
from tillwatch.plans.trends.reviews import review_rate_shift_alerts
from tillwatch.sources.schemas import SCHEMAS
from tillwatch.sources.snapshot import read_table

ROW_COUNT = 300_000
# Disable automatic broadcast joins and scale the AQE skew join thresholds down to the test data size.
SMALL_SKEW_LIMITS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
}


@pytest.fixture
def generated(spark):
    """Return a factory that builds a source table of ``ROW_COUNT`` rows from one SQL expression of ``id`` per column."""

    def generate_table(table: str, *expressions: object):
        field_exprs = zip(SCHEMAS[table], expressions, strict=True)
        columns = (
            F.expr(str(expr)).cast(field.dataType).alias(field.name)
            for field, expr in field_exprs
        )
        return spark.range(ROW_COUNT, numPartitions=8).select(*columns)

    return generate_table


def get_file_scans(spark, df) -> list[str]:
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        return [line for line in final_plan(df).splitlines() if "FileScan" in line]


def test_merchant_health_plan_avoids_expensive_operators_and_prunes_customer_id(
    spark, sample
):
    plan = final_plan(merchant_health(spark, sample))
    assert not re.search(
        "Python|Expand|Cartesian|NestedLoop|SinglePartition|customer_id", plan
    )
    assert plan.count("FileScan") == 5


def test_merchant_filter_is_pushed_down_to_every_scan_with_merchant_id(spark, example):
    merchant_scans = [
        scan
        for scan in get_file_scans(spark, merchant_health_single(spark, example, 1))
        if "merchant_id" in scan
    ]
    assert len(merchant_scans) == 5 and all(
        "EqualTo(merchant_id,1)" in scan for scan in merchant_scans
    )


def test_tables_bucketed_by_order_join_without_shuffle(spark, sample, tmp_path):
    bucketed_tables = {}
    for table, order_column in (
        ("purchase", "order_id"),
        ("cart_item", "purchase_order"),
    ):
        writer = read_table(spark, sample, table).write.bucketBy(
            8, order_column, "merchant_id"
        )
        writer.saveAsTable(f"bucketed_{table}", path=str(tmp_path / table))
        bucketed_tables[table] = spark.table(f"bucketed_{table}")
    with session_settings(spark, SMALL_SKEW_LIMITS):
        line_counts_df = order_line_windows(spark, bucketed_tables)
        assert not re.search("Exchange.*order", final_plan(line_counts_df))
    assert_same_rows(line_counts_df, order_line_windows(spark, sample))


def test_alerts_scan_only_last_eight_days(spark, sample):
    (scan,) = get_file_scans(spark, review_rate_shift_alerts(spark, sample))
    assert f"GreaterThanOrEqual(timestamp,{EIGHT_DAYS_AGO})" in scan


def test_key_filter_pushes_down_key_range(spark, example):
    keys_df = spark.createDataFrame([(3,), (5,)], "order_id long")
    (scan,) = get_file_scans(
        spark, read_table(spark, example, "purchase").transform(key_filter(keys_df))
    )
    assert (
        "GreaterThanOrEqual(order_id,3)" in scan
        and "LessThanOrEqual(order_id,5)" in scan
    )


def test_key_filter_applies_without_broadcast_above_key_limit(
    spark, example, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 2)
    for ids, is_broadcast in (([3, 5] * 9, True), ([1, 3, 5], False)):
        filter_by_keys = key_filter(
            spark.createDataFrame([(order_id,) for order_id in ids], "order_id long")
        )
        with session_settings(spark, SMALL_SKEW_LIMITS):
            filtered_df = filter_by_keys(read_table(spark, example, "purchase"))
            assert ("Broadcast" in final_plan(filtered_df)) == is_broadcast
        assert {row.order_id for row in filtered_df.collect()} == set(ids)


def test_return_details_are_filtered_by_merchant_before_shuffle(
    spark, example, generated
):
    tables = {name: read_table(spark, example, name) for name in SCHEMAS}
    tables["return_request"] = generated(
        "return_request", "id", f"IF(id % {ROW_COUNT - 1} = 0, 1, 99)", 0, 0, 1
    )
    tables["return_details"] = generated("return_details", "id", 1, 1)
    with session_settings(spark, SMALL_SKEW_LIMITS):
        for result_df in (
            merchant_health_single(spark, tables, 1),
            report_entries(spark, tables, NOW),
        ):
            assert sum(shuffle_row_counts(result_df)) < 200
            assert result_df.filter("merchant_id = 1").first().return_count_global == 2


def test_rollup_shuffles_less_than_twice_its_input_rows(spark, sample):
    assert (
        sum(shuffle_row_counts(calendar_rollup(spark, sample)))
        < 2 * read_table(spark, sample, "purchase").count()
    )


def test_daily_facts_join_returns_once(spark, sample):
    with session_settings(spark, SMALL_SKEW_LIMITS):
        assert (
            len(shuffle_row_counts(daily_facts(FactTables.read(spark, sample)))) <= 15
        )


@pytest.mark.parametrize(
    "query", [top_customers_per_merchant, review_audit_sample, top_wow_movers]
)
def test_top_n_queries_apply_partial_limit_before_shuffle(spark, sample, query):
    assert re.search(r"WindowGroupLimit .* Partial", final_plan(query(spark, sample)))


def test_lookup_join_uses_skew_join_between_aggregations_on_join_key(spark):
    df = spark.range(ROW_COUNT, numPartitions=8).selectExpr(
        "IF(id < 1000, id, 0) AS key", "id"
    )
    joined_df = lookup_join(
        df, df.groupBy("key").agg(F.min("id").alias("least")), ["key"]
    )
    with session_settings(spark, SMALL_SKEW_LIMITS):
        assert "skew=true" in final_plan(
            joined_df.groupBy("key").agg(F.sum(col("id") - col("least")))
        )


def test_hot_order_key_uses_skew_join_without_join_explosion(spark, generated):
    source = {
        "purchase": generated(
            "purchase", "id div 299000", 1, 1, f"{NOW} - id * 10000", 1, "NULL"
        ),
        "cart_item": generated("cart_item", "xxhash64(id)", "id div 299000", 1),
    }
    with session_settings(spark, SMALL_SKEW_LIMITS):
        line_counts_df = order_line_windows(spark, source)
        assert "skew=true" in final_plan(line_counts_df)
    assert line_counts_df.collect() == [(1, 299_000, 299_000, 299_000, ROW_COUNT)]


def test_order_duplicated_across_days_does_not_fan_out_lines(spark, empty, generated):
    facts = FactTables.read(spark, empty)._replace(
        purchase=generated("purchase", 1, 1, 1, f"id * {DAY_MS}", 1, "NULL"),
        cart_item=generated("cart_item", "xxhash64(id)", 1, 1),
    )
    assert daily_facts(facts).groupBy("order_line_count").count().collect() == [
        (ROW_COUNT, ROW_COUNT)
    ]


def test_hot_return_key_does_not_cause_join_explosion(spark, generated):
    source = {
        "return_request": generated("return_request", 1, 1, "id", "id", 1),
        "return_details": generated("return_details", 1, 0.01, 1),
    }
    totals_df = return_windows(spark, source).select(
        "return_count_global", "return_value_global", "approve_count_global"
    )
    assert totals_df.collect() == [(1, ROW_COUNT**2 / 100, ROW_COUNT**2)]


def test_order_with_many_merchants_and_lines_does_not_cause_join_explosion(
    spark, generated
):
    purchase_df = generated("purchase", 1, "id", 1, NOW, 1, "NULL")
    one_seller = {
        "purchase": purchase_df,
        "cart_item": generated("cart_item", "id", 1, -1),
    }
    assert cross_merchant_lines(spark, one_seller).groupBy(
        "line_count"
    ).count().collect() == [(ROW_COUNT, ROW_COUNT)]
    many_sellers = {
        "purchase": purchase_df,
        "cart_item": generated("cart_item", "id", 1, f"id + {ROW_COUNT}"),
    }
    groups_df = (
        merchant_trade_groups(spark, many_sellers).drop("merchant_id").distinct()
    )
    assert groups_df.collect() == [(0, 2 * ROW_COUNT, ROW_COUNT)]


def test_order_velocity_does_not_rescan_window_per_row_for_hot_customer(
    spark, generated
):
    source = {"purchase": generated("purchase", "id", 1, 1, "id * 1000", 1, "NULL")}
    errors_df = customer_order_velocity(spark, source).selectExpr(
        "orders_24h - least(order_ms div 1000, 86400) - 1"
    )
    assert_same_rows(errors_df.distinct(), [(0,)])


def test_batched_runs_reuse_joins_and_match_single_runs(spark, odd):
    as_of_times = [NOW - 2 * DAY_MS, NOW]
    for as_of_ms, entries_df in zip(
        as_of_times, report_entries_at(spark, odd, as_of_times), strict=True
    ):
        assert not re.search(
            "purchase_order|quantity", "".join(get_file_scans(spark, entries_df))
        )
        assert_same_rows(entries_df, report_entries(spark, odd, as_of_ms))


def test_extract_diff_avoids_shuffling_most_unchanged_rows(spark, tmp_path):
    unchanged = [(i, i // 3, 1) for i in range(20_000)]
    removed = [(7, None, 5), (9, 1, 2), (9, 2, 1), (11, 3, 1), (11, 3, 1)]
    added = [(7, 5, None), (9, 1, 1), (9, 2, 2)]
    old_source = write_snapshot(tmp_path / "old", cart_item=unchanged + removed)
    new_source = write_snapshot(tmp_path / "new", cart_item=added + unchanged)
    diff_df = ExtractChanges(
        spark, old_source, new_source, str(tmp_path)
    )._differing_rows("cart_item")
    assert sum(shuffle_row_counts(diff_df)) < 100
    expected = [(*row, False) for row in removed] + [(*row, True) for row in added]
    assert_same_rows(diff_df.select(*SCHEMAS["cart_item"].names, "is_added"), expected)
