"""Tests that streaming results match batch results regardless of micro-batch boundaries, restarts and failures."""

from collections.abc import Callable
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrame

from tests import brute_force
from tests.support import (
    assert_same_rows,
    count_scanned_rows,
    shuffle_row_counts,
    stop_before_commit,
    make_table_df,
    write_rows,
)
from tests.worked_example import NOW, WORKED_EXAMPLE
from tillwatch.functions.clock import DAY_MS, HOUR_MS, run_date_of
from tillwatch.operators import joins
from tillwatch.plans.metrics.health import merchant_health
from tillwatch.storage.tables import Batch
from tillwatch.streaming import health
from tillwatch.streaming.activity import MerchantActivityJob
from tillwatch.streaming.customers import NewCustomersJob
from tillwatch.streaming.health import MerchantHealthJob
from tillwatch.streaming.job import StreamJob, read_stream
from tillwatch.streaming.lines import OrderLinesJob
from tillwatch.streaming.orders import (
    HourlyOrdersJob,
    PurchaseDedupJob,
    SlidingReviewAlertsJob,
)
from tillwatch.streaming.returns import ReturnDecisionsJob


class StreamHarness:
    """Writes input files, one per table per micro-batch, and runs a streaming job from its checkpoint."""

    def __init__(self, job: StreamJob, inbox: Path):
        self.job = job
        self._inbox = inbox
        self._deliveries = 0
        for table in job.inputs:
            (inbox / table).mkdir(parents=True, exist_ok=True)

    def deliver(self, **rows_by_table: list[tuple]) -> None:
        self._deliveries += 1
        for table, table_rows in rows_by_table.items():
            write_rows(
                self._inbox / table / f"{self._deliveries}.parquet", table, table_rows
            )

    def run(self, **rows_by_table: list[tuple]) -> DataFrame:
        self.deliver(**rows_by_table)
        return self.job.catch_up(
            *(
                read_stream(self.job.spark, str(self._inbox / t), t, 1)
                for t in self.job.inputs
            )
        )

    def run_with_stops(
        self, tables: dict[str, list[tuple]], commits_per_batch: int
    ) -> DataFrame:
        """Process the tables in three micro-batches, injecting a failure before each commit of the second."""
        first, second, third = (
            {table: tables[table][offset::3] for table in self.job.inputs}
            for offset in range(3)
        )
        self.run(**first)
        self.deliver(**second)
        for attempt in range(commits_per_batch):
            # Each retry completes one more commit before failing.
            with stop_before_commit(2 if attempt else 1):
                self.run()
        # Treat the last batch as too large to broadcast its keys.
        with mock.patch.object(joins, "MAX_BROADCAST_KEYS", 0):
            return self.run(**third)


@pytest.fixture
def feed(spark, tmp_path):
    def make_harness(job_type: type[StreamJob], **options: int) -> StreamHarness:
        as_of_kwargs = (
            {"as_of_ms": NOW}
            if job_type in (MerchantActivityJob, MerchantHealthJob)
            else {}
        )
        return StreamHarness(
            job_type(spark, str(tmp_path / "job"), **as_of_kwargs, **options),
            tmp_path / "inbox",
        )

    return make_harness


def order(
    timestamp_ms: int | None, decision: str = "APPROVE", order_id: int = 1
) -> tuple:
    return order_id, 1, 1, timestamp_ms, "1.00", decision


def make_single_line_orders(count: int) -> dict[str, list[tuple]]:
    return {
        "purchase": [order(NOW, order_id=row_id) for row_id in range(count)],
        "cart_item": [(row_id, row_id, 1) for row_id in range(count)],
    }


@pytest.mark.parametrize(
    ("job_type", "commits_per_batch", "expected"),
    [
        (HourlyOrdersJob, 1, brute_force.hourly_orders),
        (SlidingReviewAlertsJob, 1, brute_force.review_alerts),
        (PurchaseDedupJob, 1, brute_force.distinct_purchases),
        (MerchantActivityJob, 1, brute_force.merchant_activity),
        (NewCustomersJob, 1, brute_force.new_customers),
        (OrderLinesJob, 2, brute_force.order_lines),
    ],
)
def test_processes_rows_exactly_once_despite_failures(
    feed, odd_rows, job_type, commits_per_batch, expected
):
    result_df = feed(job_type).run_with_stops(odd_rows, commits_per_batch)
    assert_same_rows(
        result_df, expected(*(odd_rows[table] for table in job_type.inputs))
    )


def test_return_decisions_recover_from_failures(spark, feed, odd_rows):
    harness = feed(ReturnDecisionsJob)
    requests_df = make_table_df(spark, "return_request", odd_rows["return_request"])
    with stop_before_commit(2):
        harness.job.start_from(requests_df)
    with pytest.raises(RuntimeError, match="must be started"):
        harness.run()
    harness.job.start_from(requests_df)
    harness.run_with_stops(odd_rows, 2)
    harness.job.start_from(requests_df)
    expected = brute_force.return_decisions(
        odd_rows["return_request"], odd_rows["return_change"]
    )
    assert_same_rows(harness.job.read(), expected)


def test_streaming_metrics_match_batch_metrics_despite_failures(
    spark, feed, odd, odd_rows
):
    assert_same_rows(
        feed(MerchantHealthJob).run_with_stops(odd_rows, 3), merchant_health(spark, odd)
    )


def test_lines_and_details_join_late_arriving_parent_rows(spark, feed, example):
    harness = feed(MerchantHealthJob)
    assert harness.run(
        **{table: WORKED_EXAMPLE[table] for table in ("cart_item", "return_details")}
    ).isEmpty()
    result_df = harness.run(
        **{table: WORKED_EXAMPLE[table] for table in ("purchase", "return_request")}
    )
    assert_same_rows(result_df, merchant_health(spark, example))


def test_small_fact_batch_scans_only_matching_parquet_pages(feed):
    def make_facts(ids: range) -> dict[str, list[tuple]]:
        return {
            "purchase": [order(NOW, order_id=row_id) for row_id in ids],
            "cart_item": [(row_id, row_id, 1) for row_id in ids],
            "return_request": [(row_id, 1, NOW, NOW, 1) for row_id in ids],
            "return_details": [(row_id, 1, 1) for row_id in ids],
        }

    def spy_key_filter(keys_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
        scanned_rows.append(count_scanned_rows(keys_df))
        filter_by_keys = joins.key_filter(keys_df)
        return lambda df: scanned_rows.append(
            count_scanned_rows(filter_by_keys(df))
        ) or filter_by_keys(df)

    harness = feed(MerchantHealthJob)
    scanned_rows = []
    harness.run(**make_facts(range(50_000)))
    with mock.patch.object(health, "key_filter", spy_key_filter):
        assert (
            harness.run(**make_facts(range(49_998, 50_002)))
            .first()
            .order_line_count_global
            == 50_002
        )
    # The deepest lookup depends on two others; each scans one 2,000-row page in addition to the batch's rows.
    assert scanned_rows and max(scanned_rows) < 3 * 2000 + 100


def test_large_fact_batch_avoids_self_lookup_shuffle(feed):
    def spy_accumulate(increments_df: DataFrame, batch: Batch) -> None:
        shuffled_rows.extend(shuffle_row_counts(increments_df))
        original_accumulate(increments_df, batch)

    harness = feed(MerchantHealthJob)
    shuffled_rows = []
    original_accumulate = harness.job._totals.accumulate
    with mock.patch.object(joins, "MAX_BROADCAST_KEYS", 0):
        with mock.patch.object(harness.job._totals, "accumulate", spy_accumulate):
            assert (
                harness.run(**make_single_line_orders(5000))
                .first()
                .order_line_count_global
                == 5000
            )
    assert sum(shuffled_rows) < 4 * 5000 + 100


def test_large_order_line_batch_avoids_self_lookup_shuffle(feed):
    def spy_upsert(matches_df: DataFrame, batch: Batch) -> None:
        shuffled_rows.extend(shuffle_row_counts(matches_df))
        original_upsert(matches_df, batch)

    harness, shuffled_rows = feed(OrderLinesJob), []
    original_upsert = harness.job._matches.upsert
    with mock.patch.object(joins, "MAX_BROADCAST_KEYS", 0), mock.patch.object(
        harness.job._matches, "upsert", spy_upsert
    ):
        assert_same_rows(
            harness.run(**make_single_line_orders(5000)),
            [(n, n, 1, NOW) for n in range(5000)],
        )
    assert sum(shuffled_rows) <= 4 * 5000


def test_late_row_retracts_alert(feed):
    harness = feed(SlidingReviewAlertsJob)
    hour_ms = NOW - 5 * HOUR_MS
    alerts_df = harness.run(
        purchase=[order(hour_ms, "REVIEW")] * 3 + [order(hour_ms)] * 7
    )
    assert_same_rows(
        alerts_df, [(1, hour_ms - offset * HOUR_MS, 10, 3, 0.3) for offset in range(24)]
    )
    assert_same_rows(
        harness.run(purchase=[order(hour_ms - 1)]), [(1, hour_ms, 10, 3, 0.3)]
    )


def test_late_row_merges_two_activity_sessions(feed):
    harness = feed(MerchantActivityJob)
    first_ms = NOW - 18 * HOUR_MS
    last_ms = NOW - 6 * HOUR_MS
    sessions_df = harness.run(purchase=[order(first_ms), order(last_ms)])
    assert_same_rows(
        sessions_df, [(1, first_ms, first_ms, 1, False), (1, last_ms, last_ms, 1, True)]
    )
    assert_same_rows(
        harness.run(purchase=[order(NOW - 12 * HOUR_MS)]),
        [(1, first_ms, last_ms, 3, True)],
    )


def test_lookup_skips_sessions_that_ended_before_batch(spark, feed):
    harness = feed(MerchantActivityJob, pause_ms=1)
    harness.run(purchase=[order(NOW - 10 * i) for i in range(50_000)])
    batch_sessions_df = spark.createDataFrame(
        [(1, NOW - 9)], "merchant_id long, first_ms long"
    )
    merge_candidates_df = harness.job._spells_in_reach(batch_sessions_df)
    assert (
        count_scanned_rows(merge_candidates_df) < 20_000
        and merge_candidates_df.count() == 2
    )


def test_late_row_backdates_customer_first_purchase_date(feed):
    harness = feed(NewCustomersJob)
    assert_same_rows(harness.run(purchase=[order(NOW)]), [(1, run_date_of(NOW), 1, 0)])
    updated_df = harness.run(purchase=[order(NOW - DAY_MS)])
    assert_same_rows(
        updated_df, [(1, run_date_of(NOW - DAY_MS), 1, 0), (1, run_date_of(NOW), 0, 1)]
    )


def test_late_purchase_updates_timestamp_of_matched_lines(feed):
    harness = feed(OrderLinesJob)
    assert_same_rows(
        harness.run(purchase=[order(None)], cart_item=[(7, 1, 1)]), [(7, 1, 1, None)]
    )
    assert_same_rows(
        harness.run(purchase=[order(NOW), order(NOW + 1)]), [(7, 1, 1, NOW)]
    )


def test_restart_rejects_config_incompatible_with_state(feed):
    feed(MerchantActivityJob).run()
    with pytest.raises(ValueError, match="needs a new folder"):
        feed(MerchantActivityJob, pause_ms=HOUR_MS).run()
