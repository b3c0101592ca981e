"""Tests that compare sketch estimates and samples with exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date
from statistics import fmean

import pytest

from tests.support import assert_same_rows, run_sql, make_table_df, write_snapshot
from tests.worked_example import NOW
from tillwatch.functions.clock import midnight_ms
from tillwatch.jobs.customer_sketches import CustomerSketches, approx_customer_rollup
from tillwatch.plans.customers.reach import approx_unique_customers
from tillwatch.plans.orders.amounts import approx_order_value_quantiles
from tillwatch.plans.orders.decisions import review_audit_sample
from tillwatch.sources.snapshot import read_table
from tillwatch.sql_specs import load_sql_spec


@pytest.fixture(scope="module")
def two_large_merchants(tmp_path_factory) -> str:
    """Write a snapshot with enough distinct customers and amounts to force the sketches to compress."""
    purchases = (
        (n, n % 2, n % 70_001, NOW - 1 - n * 5_000, n * n % 99_991, "REVIEW")
        for n in range(150_000)
    )
    return write_snapshot(
        tmp_path_factory.mktemp("large"),
        purchase=purchases,
        merchant_list_file=[(1, "0,1")],
    )


@pytest.fixture(params=["sample", "odd", "empty", "two_large_merchants"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def assert_close_counts(pairs: list[tuple[int, int]]) -> None:
    assert all(
        abs(estimate - exact) <= max(0.1 * exact, 3) and (exact or not estimate)
        for estimate, exact in pairs
    )
    assert sum(
        abs(estimate - exact) > max(0.04 * exact, 1) for estimate, exact in pairs
    ) <= max(0.05 * len(pairs), 1)


def test_approx_unique_customers_is_within_tolerance(spark, source):
    exact = {
        merchant_id: counts
        for merchant_id, *counts in run_sql(
            load_sql_spec("unique_customer_windows"), source
        )[1]
    }
    estimated = {
        merchant_id: counts
        for merchant_id, *counts in approx_unique_customers(spark, source).collect()
    }
    assert estimated.keys() == exact.keys()
    assert_close_counts(
        [
            pair
            for merchant_id in exact
            for pair in zip(estimated[merchant_id], exact[merchant_id])
        ]
    )


def test_approx_customer_rollup_is_within_tolerance(spark, source, tmp_path):
    exact = {
        row[:3]: row[3]
        for row in run_sql(load_sql_spec("customers_by_list_and_month"), source)[1]
    }
    rows = approx_customer_rollup(spark, source, output=str(tmp_path)).collect()
    assert sorted(row[:3] for row in rows) == sorted(exact)
    assert_close_counts([(row.unique_customers, exact[row[:3]]) for row in rows])
    merchant_lists_df = read_table(spark, source, "merchant_list_file")
    rollup_df = CustomerSketches(spark, str(tmp_path)).by_list_and_month(
        merchant_lists_df
    )
    assert_same_rows(rollup_df.drop("unique_customers"), exact)


def test_sketches_refresh_incrementally_from_given_month(spark, tmp_path):
    december = date(2023, 12, 1)
    january = date(2024, 1, 1)

    def make_purchases_df(num_customers: int):
        rows = [
            (1, 1, i, midnight_ms(month), 1, None)
            for month in (december, january)
            for i in range(num_customers)
        ]
        return make_table_df(spark, "purchase", rows)

    sketches = CustomerSketches(spark, str(tmp_path))
    sketches.build(make_purchases_df(1), NOW)
    sketches.build(make_purchases_df(2), NOW, since=date(2024, 1, 20))
    monthly_df = sketches.by_list_and_month(
        make_table_df(spark, "merchant_list_file", [(7, "1")])
    )
    assert_same_rows(monthly_df, [(7, december, 1, 1), (7, january, 2, 2)])


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, source):
    exact = {
        row[:2]: row[2] for row in run_sql(load_sql_spec("sorted_amounts"), source)[1]
    }
    rows = approx_order_value_quantiles(spark, source).collect()
    assert sorted(row[:2] for row in rows) == sorted(exact)
    for row in rows:
        amounts = exact[row[:2]]
        assert row.amount_count == len(amounts) and row.p50 <= row.p90 <= row.p99
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            count_lt = bisect_left(amounts, estimate)
            count_le = bisect_right(amounts, estimate)
            assert count_lt < count_le
            assert (
                count_le >= (quantile - 0.005) * len(amounts) - 1
                and count_lt <= (quantile + 0.005) * len(amounts) + 1
            )


def test_audit_sample_is_uniform_and_weighted_per_merchant(spark, source):
    reviewed_order_ids = defaultdict(set)
    sampled_rows = defaultdict(list)
    relative_ranks = []
    for row in read_table(spark, source, "purchase").collect():
        if row.decision == "REVIEW" and row.merchant_id is not None:
            reviewed_order_ids[row.merchant_id].add(row.order_id)
    for row in review_audit_sample(spark, source).collect():
        sampled_rows[row.merchant_id].append(row)
    assert sampled_rows.keys() == reviewed_order_ids.keys()
    for merchant_id, rows in sampled_rows.items():
        order_ids = sorted(reviewed_order_ids[merchant_id])
        sample_size = min(len(order_ids), 10)
        assert sorted(row.sample_no for row in rows) == list(range(1, sample_size + 1))
        assert len({row.order_id for row in rows}) == sample_size
        assert {(row.reviewed_orders, row.weight) for row in rows} == {
            (len(order_ids), len(order_ids) / sample_size)
        }
        relative_ranks += [
            (order_ids.index(row.order_id) + 0.5) / len(order_ids) for row in rows
        ]
    assert not relative_ranks or abs(fmean(relative_ranks) - 0.5) <= 1.5 / math.sqrt(
        len(relative_ranks)
    )


def test_audit_sample_depends_on_seed_not_row_order_or_duplicates(
    spark, odd, odd_rows, tmp_path
):
    sampled_rows = review_audit_sample(spark, odd).collect()
    reversed_duplicated_source = write_snapshot(
        tmp_path, purchase=odd_rows["purchase"][::-1] * 2
    )
    assert_same_rows(
        review_audit_sample(spark, reversed_duplicated_source), sampled_rows
    )
    assert set(review_audit_sample(spark, odd, seed=1).collect()) != set(sampled_rows)
