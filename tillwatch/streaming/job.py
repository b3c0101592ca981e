"""Base classes and shared helpers for streaming jobs."""

import json
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwatch.sources.schemas import SCHEMAS, check_schema
from tillwatch.storage.files import Folder
from tillwatch.storage.tables import Batch, StoredTable

_JOB_METADATA_FILE = "job.json"
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a folder using the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in one folder.

    Spark may replay the last micro-batch after a restart. Each table records its last committed batch, which
    makes writes idempotent and gives exactly-once results.
    """

    # The input tables, in the order that ``start`` expects their streams.
    inputs: ClassVar[tuple[str, ...]] = ("purchase",)
    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, folder: str, **state_params: float):
        """The stored state depends on ``state_params``, so they must not change across restarts."""
        self.spark = spark
        self.folder = folder
        self._identity = {"job": type(self).__name__} | state_params

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '5 minutes'; without one, process available data and stop."""
        for table, stream in zip(self.inputs, streams, strict=True):
            check_schema(table, stream.schema)
        self._claim_folder()
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(
                lambda batch_df, batch_id: self.apply(
                    batch_df, Batch("stream", batch_id)
                )
            )
        )
        with _use_rocksdb_state_store(self.spark):
            return writer.start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(*streams).awaitTermination()
        return self.read()

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``apply``."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the stored result as of the last completed batch."""

    def _claim_folder(self) -> None:
        folder = Folder(self.spark, self.folder)
        if not folder.has(_JOB_METADATA_FILE):
            folder.publish_text(_JOB_METADATA_FILE, json.dumps(self._identity))
        owner = json.loads(folder.read_text(_JOB_METADATA_FILE))
        if owner != self._identity:
            raise ValueError(
                f"{self.folder} holds the state of {owner}; {self._identity} needs a new folder"
            )


class AggregateJob(StreamJob):
    """A streaming aggregation backed by Spark's state store. Each micro-batch contains the updated groups."""

    output_mode = "update"
    table: StoredTable

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        if self.table.has(batch):
            # The table already has this batch, but the state store only advances if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.store(batch_df, batch)

    @abstractmethod
    def store(self, batch_df: DataFrame, batch: Batch) -> None:
        """Write the updated groups to ``table``."""


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this context, unless a provider is already configured."""
    if spark.conf.get(_STATE_STORE_SETTING, None):
        yield
        return
    spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_SETTING)
