"""Tests that per-task hash tables and sorts stay small on large tables, even with few session shuffle partitions."""

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, desc, inline

from tests.support import collect_plan_metrics, session_settings, shuffle_row_counts
from tests.worked_example import NOW
from tillwatch.functions.clock import HOUR_MS, run_date_of
from tillwatch.operators import skew
from tillwatch.plans.customers.activity import customer_order_velocity
from tillwatch.plans.customers.reach import rolling_unique_customers
from tillwatch.plans.metrics.rewind import backfill_health
from tillwatch.plans.metrics.totals import FactTables
from tillwatch.plans.trends.disruptions import (
    daily_volume_anomalies,
    merchant_traffic_gaps,
)
from tillwatch.plans.trends.periods import calendar_rollup, hourly_wow_series
from tillwatch.plans.trends.sliding import windows_by_day

ORDER_COUNT = 4000
TASK_COUNT = 40


@pytest.fixture
def source(spark, monkeypatch) -> Iterator[dict[str, DataFrame]]:
    """Yield one order per hour from 1,000 customers, enough for ``TASK_COUNT`` tasks. Merchant 0 has every other order."""
    monkeypatch.setattr(skew, "ROWS_PER_TASK", ORDER_COUNT // TASK_COUNT)
    purchase_df = spark.range(ORDER_COUNT, numPartitions=2).selectExpr(
        "id AS order_id",
        "id % 2 * (id % 200) AS merchant_id",
        "id % 1000 AS customer_id",
        f"{NOW} - (id + 48) * {HOUR_MS} AS timestamp",
        "CAST(1 AS decimal(12,2)) AS amount",
        "'REVIEW' AS decision",
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield {"purchase": purchase_df}


def count_large_shuffles(df: DataFrame) -> int:
    """Count the shuffles in ``df`` that scale with table size, i.e. have at least ``TASK_COUNT`` partitions."""
    return sum(
        partitions >= TASK_COUNT
        for partitions in collect_plan_metrics(df, "Exchange", "numPartitions")
    )


def test_order_velocity_partitions_scale_with_order_count(spark, source):
    velocity_df = customer_order_velocity(spark, source)
    assert count_large_shuffles(velocity_df) == 1
    assert velocity_df.agg(F.sum("orders_24h"), count("previous_order_ms")).first() == (
        ORDER_COUNT,
        ORDER_COUNT - 1000,
    )


def test_alert_partitions_scale_with_order_count(spark, source):
    windows_df = windows_by_day(source["purchase"])
    for alerts_df in (
        merchant_traffic_gaps(spark, source),
        daily_volume_anomalies(spark, source),
        windows_df,
    ):
        assert count_large_shuffles(alerts_df) >= 1
    assert windows_df.select(inline("windows")).agg(F.sum("review_count")).first() == (
        24 * ORDER_COUNT,
    )


def test_salts_only_hot_keys_and_keeps_customer_rows_together(source):
    orders_df = source["purchase"]
    salted_df = orders_df.withColumn(
        "lane", skew.hot_key_salt(orders_df, "merchant_id", "customer_id", TASK_COUNT)
    )
    assert salted_df.filter("lane != 0").groupBy("merchant_id").agg(
        count_distinct("lane")
    ).collect() == [(0, TASK_COUNT - 1)]
    assert (
        salted_df.select("merchant_id", "customer_id", "lane").distinct().count()
        == 1000
    )


def test_rollup_partitions_scale_with_order_count(spark, source):
    rollup_df = calendar_rollup(spark, source)
    assert count_large_shuffles(rollup_df) == 2
    sorted_totals_df = rollup_df.filter("grain = 'all'").orderBy(desc("order_count"))
    expected = [(None, ORDER_COUNT, 1000), (0, ORDER_COUNT // 2, 500)]
    assert (
        sorted_totals_df.select("merchant_id", "order_count", "unique_customers").head(
            2
        )
        == expected
    )


def test_backfill_partitions_scale_with_order_count(spark, source, empty):
    lines_df = source["purchase"].selectExpr(
        "order_id AS id", "order_id AS purchase_order", "merchant_id"
    )
    facts = FactTables.read(spark, empty)._replace(
        purchase=source["purchase"], cart_item=lines_df.union(lines_df)
    )
    backfill_df = backfill_health(facts, run_date_of(NOW), run_date_of(NOW))
    assert count_large_shuffles(backfill_df) == 4
    assert backfill_df.agg(
        F.sum("order_count_global"), F.sum("order_line_count_global")
    ).first() == (ORDER_COUNT, ORDER_COUNT)


def test_rolling_customer_partitions_scale_with_order_count(spark, source):
    customers_df = rolling_unique_customers(spark, source)
    assert count_large_shuffles(customers_df) == 2
    assert customers_df.agg(
        F.max("customers_1d"), F.max("customers_7d"), F.max("customers_28d")
    ).first() == (12, 84, 336)


def test_hourly_series_uses_single_shuffle_scaled_to_order_count(spark, source):
    hourly_df = hourly_wow_series(spark, source)
    assert count_large_shuffles(hourly_df) == 1 and shuffle_row_counts(hourly_df) == [
        ORDER_COUNT
    ]
    assert hourly_df.agg(F.sum("order_count")).first() == (ORDER_COUNT,)
