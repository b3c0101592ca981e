"""Tables maintained from the change data capture (CDC) log of return requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, max_by, struct

from tillwatch.functions.measures import DELETE
from tillwatch.plans.returns.handling import get_latest_requests
from tillwatch.plans.returns.history import status_runs
from tillwatch.sources.schemas import SCHEMAS, check_schema
from tillwatch.sources.snapshot import Source, check_tables, read_table
from tillwatch.storage.scratch import scratch_folder
from tillwatch.storage.tables import Batch, KeyedTable, StoredTable

INITIAL_BATCH = Batch("start")

_HISTORY_SCHEMA = (
    "return_id bigint, version_no int, state string, from_change_id bigint, to_change_id bigint, "
    "since_ms bigint, change_count bigint, is_reversal boolean"
)


class ReturnRequestReplica:
    """A replica of the return requests, kept in sync by applying the source's inserts, updates and deletes.

    Each row stores the id of its last change, and deleted requests remain as tombstones. Late, duplicate and
    out-of-order changes are therefore safe: a change is applied only if it has a greater ``change_id``.
    """

    def __init__(self, spark: SparkSession, output: str):
        schema = f"{SCHEMAS['return_request'].toDDL()}, last_change_id bigint, is_deleted boolean"
        self._table = KeyedTable(
            spark, f"{output}/return_requests", schema, ["return_id"]
        )

    def start_from(self, return_request: DataFrame) -> None:
        """Initialise the replica with the latest row for each request. Does nothing if already initialised."""
        check_schema("return_request", return_request.schema)
        cdc_defaults = {"last_change_id": lit(None), "is_deleted": lit(False)}
        self._table.upsert(
            get_latest_requests(return_request).withColumns(cdc_defaults), INITIAL_BATCH
        )

    def merge(self, changes: DataFrame) -> None:
        """Apply a batch of ``return_change`` rows atomically."""
        self.store(self.transitions(changes))

    def transitions(self, changes: DataFrame) -> DataFrame:
        """Return the ``before`` (null for a new id) and ``after`` rows for each request with a newer change."""
        check_schema("return_change", changes.schema)
        if not self._table.has(INITIAL_BATCH):
            raise RuntimeError(
                f"{self._table.path} must be started from the requests before it takes changes"
            )
        row_struct = struct(*self._table.schema.names)
        latest_changes = (
            changes.withColumns(
                {
                    "last_change_id": col("change_id"),
                    "is_deleted": col("change_type") == DELETE,
                }
            )
            .groupBy("return_id")
            .agg(max_by(row_struct, "change_id").alias("after"))
        )
        existing_df = self._table.read(changes.select("return_id")).select(
            "return_id", row_struct.alias("before")
        )
        is_newer = coalesce(
            col("after.last_change_id") > col("before.last_change_id"), lit(True)
        )
        return latest_changes.join(existing_df, "return_id", "left").filter(is_newer)

    def store(self, transitions: DataFrame, batch: Batch | None = None) -> None:
        self._table.upsert(transitions.select("after.*"), batch)

    def read(self) -> DataFrame:
        """Return the non-deleted requests. ``last_change_id`` is null for requests that have never changed."""
        return self._table.read().filter("NOT is_deleted").drop("is_deleted")


def return_status_history(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write and return the status history of each return, with reversed decisions flagged."""
    check_tables(spark, source, ["return_change"])
    table = StoredTable(
        spark,
        f"{output or scratch_folder(spark)}/return_status_history",
        _HISTORY_SCHEMA,
    )
    table.replace(status_runs(read_table(spark, source, "return_change")))
    return table.read()
