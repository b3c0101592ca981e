"""Tests for stored tables and scratch storage."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from queue import Queue
from threading import Event
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    count_scanned_rows,
    session_settings,
    shuffle_row_counts,
    stop_before_commit,
)
from tillwatch.storage.scratch import materialize, scratch_folder
from tillwatch.storage.tables import Batch, KeyedTable, StoredTable

SCHEMA = "key bigint, value bigint"
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(list(rows), SCHEMA)


def test_new_table_is_empty_with_expected_columns(spark, tmp_path):
    df = StoredTable(spark, str(tmp_path / "new"), SCHEMA).read()
    assert (df.columns, df.collect()) == (["key", "value"], [])


def test_uncommitted_write_leaves_table_unchanged(spark, tmp_path, pairs):
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    table.replace(pairs((1, 1)))
    with stop_before_commit(1):
        table.replace(pairs((2, 2)))
    assert_same_rows(table.read(), [(1, 1)])
    table.replace(pairs((3, 3)))
    assert_same_rows(table.read(), [(3, 3)])
    assert_same_rows(spark.read.parquet(*table.live_folders()), [(3, 3)])


def test_replace_preserves_unrelated_files_and_reader_snapshots(spark, tmp_path, pairs):
    (tmp_path / "notes.txt").write_text("kept")
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    table.replace(pairs((1, 1)))
    snapshot_df = table.read()
    table.replace(pairs((2, 2)))
    assert_same_rows(snapshot_df, [(1, 1)])
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_append_is_idempotent_per_batch(spark, tmp_path, pairs):
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    for feed, batch_id in [("a", 0), ("a", 1), ("b", 0), ("a", 0), ("a", 1)]:
        table.append(pairs((ord(feed), batch_id)), Batch(feed, batch_id))
    assert_same_rows(
        table.read_marking(Batch("a", 1)),
        [(97, 0, False), (97, 1, True), (98, 0, False)],
    )
    assert_same_rows(table.read_batch(Batch("a", 1)), [(97, 1)])


def test_concurrent_writer_with_stale_manifest_fails(
    spark, tmp_path, pairs, monkeypatch
):
    first_writer, second_writer = (
        StoredTable(spark, str(tmp_path), SCHEMA) for _ in range(2)
    )
    stale_manifest = second_writer._manifest()
    first_writer.append(pairs((1, 1)))
    monkeypatch.setattr(second_writer, "_manifest", lambda: stale_manifest)
    with pytest.raises(Py4JJavaError, match="already exists"):
        second_writer.append(pairs((2, 2)))
    assert_same_rows(first_writer.read(), [(1, 1)])


def test_partitions_are_overwritten_and_cleared_independently(spark, tmp_path):
    schema = "day date, value bigint"
    table = StoredTable(spark, str(tmp_path), schema, "day")
    table.replace(spark.createDataFrame([(MONDAY, 1), (TUESDAY, 2), (None, 3)], schema))
    table.replace_partition(MONDAY, spark.createDataFrame([(4,)], "value bigint"))
    assert_same_rows(table.read(), [(MONDAY, 4), (TUESDAY, 2), (None, 3)])
    assert all(
        f"day={TUESDAY}" in path for path in table.read_partition(TUESDAY).inputFiles()
    )
    table.replace_partitions(
        [MONDAY, TUESDAY], spark.createDataFrame([(TUESDAY, 5)], schema)
    )
    assert_same_rows(table.read(), [(TUESDAY, 5), (None, 3)])
    assert table.read_partition(None).collect() == [(3,)]
    table.replace_partition(None, spark.createDataFrame([(6,)], "value bigint"))
    assert_same_rows(table.read(), [(TUESDAY, 5), (None, 6)])


def test_upsert_keeps_latest_row_after_compaction(spark, tmp_path, pairs, monkeypatch):
    monkeypatch.setattr(KeyedTable, "MERGE_AT", 3)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    expected = {}
    for batch_id in range(11):
        updates = {batch_id % 4: batch_id, 10 + batch_id: None}
        table.upsert(pairs(*updates.items()), Batch("feed", batch_id))
        expected |= updates
    assert_same_rows(table.read(), expected.items())
    assert_same_rows(
        table.read(pairs((1, 0), (3, 0), (3, 0), (5, 0)).select("key")),
        [(1, 9), (3, 7)],
    )
    base_dir, *delta_dirs = table.live_folders()
    assert "/version=1/" in base_dir and len(delta_dirs) <= 3


def test_small_appends_are_compacted_and_remain_readable_by_batch(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(StoredTable, "MERGE_AT", 3)
    table = StoredTable(
        spark, str(tmp_path), f"{SCHEMA}, half int", "half", sort_by=["key"]
    )
    batch_sizes = [2, 100_000, *[2] * 9]
    for index, size in enumerate(batch_sizes):
        df = spark.range(size, numPartitions=1).selectExpr(
            "xxhash64(id) key", f"{index} value", "id % 2 half"
        )
        table.append(df, Batch(f"feed {index}"))
    versions = {
        folder.split("/version=")[1].split("/")[0] for folder in table.live_folders()
    }
    assert {"1", "2"} < versions and len(versions) <= 5
    assert_same_rows(table.read().groupBy("value").count(), enumerate(batch_sizes))
    assert_same_rows(
        table.read_batch(Batch("feed 3")).select("value", "half"), [(3, 0), (3, 1)]
    )


def test_key_lookup_cost_is_independent_of_table_size(spark, tmp_path, pairs):
    def measure_lookup(num_rows: int) -> tuple[int, int]:
        table = KeyedTable(spark, str(tmp_path / str(num_rows)), SCHEMA, ["key"])
        table.upsert(
            spark.range(num_rows, numPartitions=2).selectExpr(
                f"id * 7919 % {num_rows} AS key", "0 AS value"
            )
        )
        table.upsert(pairs((5, 1)))
        keys_df = pairs((5, 0), (num_rows // 2, 0), (num_rows - 1, 0)).select("key")
        assert_same_rows(table.read(keys_df).select("value"), [(1,), (0,), (0,)])
        return count_scanned_rows(table.read(keys_df)), sum(
            shuffle_row_counts(table.read(keys_df))
        )

    # Scan at most one Parquet page per key in each of the two base files, plus the row upserted later.
    assert all(
        scanned <= 3 * 2 * 2000 + 1 and shuffled == 7
        for scanned, shuffled in map(measure_lookup, (100_000, 1_000_000))
    )


def test_accumulate_sums_unless_aggregation_is_overridden(spark, tmp_path):
    schema = "key bigint, total bigint, least bigint"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"])
    batches = {
        "a": [(1, 1, 5), (1, 2, 7), (2, None, None)],
        "b": [(1, -1, 6), (3, 1, 1)],
    }
    for name in "aba":
        table.accumulate(
            spark.createDataFrame(batches[name], schema), Batch(name), least=F.min
        )
    assert_same_rows(table.read(), [(1, 2, 5), (2, None, None), (3, 1, 1)])


def test_materialize_writes_to_shared_checkpoint_dir(spark, pairs):
    materialized_df = materialize(pairs((1, 2)))
    assert materialized_df.collect() == [(1, 2)]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_concurrent_materialize_calls_restore_session_config(spark, pairs, monkeypatch):
    cleanup_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_write = DataFrameWriter.parquet
    release_events = Queue()
    observed_settings = []

    def blocking_write(*args: object, **kwargs: object) -> None:
        release_event = Event()
        release_events.put(release_event)
        assert release_event.wait(timeout=60)
        observed_settings.append(spark.conf.get(cleanup_key))
        original_write(*args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", blocking_write)
    with session_settings(spark, {cleanup_key: "false"}), ThreadPoolExecutor(2) as pool:
        # Both writes start before either finishes, and they finish in the order they started.
        writes = [
            (
                key,
                pool.submit(materialize, pairs((key, 0))),
                release_events.get(timeout=60),
            )
            for key in (1, 2)
        ]
        for key, future, release_event in writes:
            release_event.set()
            assert future.result().collect() == [(key, 0)]
        assert (observed_settings, spark.conf.get(cleanup_key)) == (
            ["true", "true"],
            "false",
        )


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "spark://host:7077"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    unconfigured_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(unconfigured_spark)
