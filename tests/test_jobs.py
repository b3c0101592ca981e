"""Tests for reruns, failure recovery and late-arriving data in the batch jobs."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.brute_force import lifetime_totals, merged_requests
from tests.support import (
    assert_same_rows,
    stop_before_commit,
    make_table_df,
    write_snapshot,
)
from tests.worked_example import NOW, WORKED_EXAMPLE
from tillwatch.functions.clock import midnight_ms
from tillwatch.jobs.backfill import backfill_table, report_backfill
from tillwatch.jobs.daily_facts import daily_facts_table, merchant_daily_facts
from tillwatch.jobs.lifetime_totals import LifetimeTotals
from tillwatch.jobs.return_tracking import ReturnRequestReplica, return_status_history
from tillwatch.jobs.snapshot_load import ValidatedTable, source_snapshot_load
from tillwatch.plans.metrics.health import merchant_health
from tillwatch.plans.metrics.rewind import MAX_RUNS
from tillwatch.sources.schemas import SchemaMismatchError
from tillwatch.sources.snapshot import read_table


def tables_as_of(
    tables: dict[str, list[tuple]], as_of_ms: int
) -> dict[str, list[tuple]]:
    def is_visible(timestamp_ms: int | None) -> bool:
        return timestamp_ms is None or timestamp_ms <= as_of_ms

    return tables | {
        "purchase": [row for row in tables["purchase"] if is_visible(row[3])],
        "return_request": [
            (*ids, opened_at, updated_at, status if is_visible(updated_at) else None)
            for *ids, opened_at, updated_at, status in tables["return_request"]
            if is_visible(opened_at)
        ],
    }


def test_interrupted_backfill_completes_on_rerun_and_matches_point_in_time_runs(
    spark, odd, odd_rows, tmp_path
):
    first_batch_end = date(2024, 1, 24)
    start_date = first_batch_end - timedelta(days=MAX_RUNS - 1)
    end_date = date(2024, 2, 3)
    with stop_before_commit(2):
        report_backfill(spark, odd, start_date, end_date, str(tmp_path))
    assert (
        backfill_table(spark, str(tmp_path)).read().agg(F.max("run_date")).first()[0]
        == first_batch_end
    )

    rows_by_date = defaultdict(list)
    for run_date, *row in report_backfill(
        spark, odd, start_date, end_date, str(tmp_path)
    ).collect():
        rows_by_date[run_date].append(row)

    assert len(rows_by_date) == (end_date - start_date).days + 1
    for run_date in (
        start_date,
        first_batch_end,
        first_batch_end + timedelta(days=1),
        end_date,
    ):
        as_of_source = write_snapshot(
            tmp_path / str(run_date), **tables_as_of(odd_rows, midnight_ms(run_date))
        )
        assert_same_rows(
            rows_by_date[run_date],
            merchant_health(spark, as_of_source, midnight_ms(run_date)),
        )


def test_backfill_rejects_reversed_date_range(spark, example):
    with pytest.raises(ValueError, match="before the first"):
        report_backfill(spark, example, date(2024, 1, 2), date(2024, 1, 1))


def test_daily_facts_overwrite_only_requested_date_partitions(
    spark, odd, example, tmp_path
):
    output = str(tmp_path)
    dates = [date(2024, 1, 24), date(2024, 1, 27), date(2024, 1, 30)]
    new_rows = merchant_daily_facts(spark, example, output=output).collect()
    old_rows = merchant_daily_facts(spark, odd, output=output).collect()
    updated_df = merchant_daily_facts(spark, example, dates, output)
    unchanged_rows = [row for row in old_rows if row.fact_date not in dates]
    assert_same_rows(
        updated_df, unchanged_rows + [row for row in new_rows if row.fact_date in dates]
    )
    assert (
        len(daily_facts_table(spark, output).read_partition(dates[0]).inputFiles()) == 1
    )

    null_date_rows = [row for row in new_rows if row.fact_date is None]
    expected = [
        row for row in updated_df.collect() if row.fact_date is not None
    ] + null_date_rows
    assert_same_rows(merchant_daily_facts(spark, example, [None], output), expected)
    assert daily_facts_table(spark, output).read_partition(None).collect() == [
        (1, 1, 60.0, 1, 0, 0, 0.0, 0, 0)
    ]


def test_valid_and_quarantined_rows_reconcile_with_source_after_rerun(
    spark, example, odd, tmp_path
):
    for source in (example, odd):
        source_snapshot_load(spark, source, output=str(tmp_path))
    for name in ("purchase", "return_details"):
        table = ValidatedTable(spark, str(tmp_path), name)
        assert_same_rows(
            table.checked().union(table.quarantine().drop("outcome")),
            read_table(spark, odd, name),
        )
        assert (max(Counter(table.checked().collect()).values()) == 1) == (
            name == "purchase"
        )


@pytest.mark.parametrize(
    ("columns", "fault"),
    [
        (["return_id", "amount"], "is missing"),
        (["return_id", "amount", "bigint(quantity) AS quantity"], "is bigint"),
    ],
)
def test_load_writes_nothing_on_schema_mismatch(
    spark, example, tmp_path, columns, fault
):
    source = tmp_path / "source"
    for name in ("purchase", "cart_item", "return_request"):
        read_table(spark, example, name).write.parquet(f"{source}/{name}.parquet")
    read_table(spark, example, "return_details").selectExpr(*columns).write.parquet(
        f"{source}/return_details.parquet"
    )
    with pytest.raises(
        SchemaMismatchError, match=f"return_details: quantity should be int but {fault}"
    ):
        source_snapshot_load(spark, str(source), output=str(tmp_path / "output"))
    assert not (tmp_path / "output").exists()


def test_query_fails_on_missing_column(spark, example, tmp_path):
    renamed_df = read_table(spark, example, "purchase").withColumnRenamed(
        "decision", "verdict"
    )
    renamed_df.write.parquet(f"{tmp_path}/purchase.parquet")
    with pytest.raises(
        SchemaMismatchError, match="purchase: decision should be string but is missing"
    ):
        merchant_health(spark, str(tmp_path))


def test_lifetime_totals_handle_interrupted_duplicate_and_out_of_order_batches(
    spark, odd_rows, tmp_path
):
    purchases = odd_rows["purchase"]
    batches = {
        batch_id: purchases[start::3] for start, batch_id in enumerate("abc")
    } | {"empty": []}

    def merge_batch(batch_id: str) -> None:
        LifetimeTotals(spark, str(tmp_path)).merge(
            make_table_df(spark, "purchase", batches[batch_id]), batch_id
        )

    merge_batch("empty")
    with stop_before_commit(2):
        merge_batch("b")
    with stop_before_commit(1):
        merge_batch("a")
    for batch_id in "cbcab":
        merge_batch(batch_id)
    assert_same_rows(
        LifetimeTotals(spark, str(tmp_path)).read(), lifetime_totals(purchases)
    )


def test_return_change_merge_is_idempotent_and_order_independent(
    spark, odd_rows, tmp_path
):
    requests = odd_rows["return_request"]
    changes = odd_rows["return_change"]
    batches = [
        make_table_df(spark, "return_change", changes[start::3]) for start in range(3)
    ]
    replica = ReturnRequestReplica(spark, str(tmp_path))
    with pytest.raises(RuntimeError, match="must be started"):
        replica.merge(batches[0])
    replica.start_from(make_table_df(spark, "return_request", requests))
    with stop_before_commit(1):
        replica.merge(batches[1])
    for batch_df in random.Random(0).sample(batches + batches[:1], 4):
        replica.start_from(make_table_df(spark, "return_request", requests))
        replica.merge(batch_df)
    assert_same_rows(replica.read(), merged_requests(requests, changes))


def test_late_update_does_not_restore_deleted_request(spark, tmp_path):
    replica = ReturnRequestReplica(spark, str(tmp_path))
    replica.start_from(
        make_table_df(spark, "return_request", WORKED_EXAMPLE["return_request"])
    )
    replica.merge(
        make_table_df(spark, "return_change", [(9, "D", 1, None, None, None, None)])
    )
    replica.merge(make_table_df(spark, "return_change", [(8, "U", 1, 1, NOW, NOW, 2)]))
    assert {row.return_id for row in replica.read().collect()} == {2, 3}


def test_status_history_detects_reversal_across_delete(spark, tmp_path):
    events = [
        ("I", 0),
        ("U", 1),
        ("U", 1),
        ("D", None),
        ("I", 3),
        ("U", 2),
        ("U", 0),
        ("U", 2),
    ]
    changes = [
        (seq, op, 5, 1, 0, seq * 10, status)
        for seq, (op, status) in enumerate(events, start=1)
    ]
    assert_same_rows(
        return_status_history(
            spark, write_snapshot(tmp_path, return_change=changes * 2)
        ).drop("return_id"),
        [
            (1, "undecided", 1, 2, 10, 1, False),
            (2, "approved", 2, 4, 20, 2, False),
            (3, "deleted", 4, 5, 40, 1, False),
            (4, "undecided", 5, 6, 50, 1, False),
            (5, "declined", 6, 7, 60, 1, True),
            (6, "undecided", 7, 8, 70, 1, False),
            (7, "declined", 8, None, 80, 1, False),
        ],
    )
