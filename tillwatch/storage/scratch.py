"""Store intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tillwatch.storage.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_cleanup_lock = Lock()
_previous_cleanup_settings: WeakKeyDictionary[SparkSession, list[str]] = (
    WeakKeyDictionary()
)


def scratch_folder(spark: SparkSession) -> str:
    """Create a scratch directory accessible to all executors. It is deleted when the application exits."""
    return Folder(spark, _shared_folder(spark)).temporary("tillwatch")


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once by writing it to Parquet in scratch space and reading it back.

    This truncates the lineage, allows downstream column pruning, and gives the planner accurate size statistics.
    The upstream shuffle files are no longer needed, so Spark is configured to delete them immediately.
    """
    return _checkpoint_to_parquet(rows, f"{scratch_folder(rows.sparkSession)}/rows")


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the Parquet files when the context exits."""
    folder = Folder(rows.sparkSession, scratch_folder(rows.sparkSession))
    with folder.drafts() as staging_dir:
        yield _checkpoint_to_parquet(rows, f"{folder.path}/{staging_dir}/rows")


def _checkpoint_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    with _shuffle_cleanup_enabled(spark):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup.

    The setting is session-wide, so threads share one stack of its previous values. The last thread to exit
    restores the original value.
    """
    with _cleanup_lock:
        previous_values = _previous_cleanup_settings.setdefault(spark, [])
        previous_values.append(spark.conf.get(_SHUFFLE_CLEANUP_SETTING))
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_values.pop())


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the context exits. Unlike ``materialize``, this is suitable for long-running streams."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.startswith("local"):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
    )
