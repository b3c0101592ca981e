"""Count return decisions from the change data capture (CDC) stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import greatest, when

from tillwatch.functions.measures import has_merchant, return_outcome
from tillwatch.jobs.return_tracking import INITIAL_BATCH, ReturnRequestReplica
from tillwatch.storage.scratch import cached
from tillwatch.storage.tables import Batch, KeyedTable
from tillwatch.streaming.job import StreamJob

_OUTCOME_COUNT_COLUMNS = {
    outcome: f"{outcome}_requests" for outcome in ("approved", "declined", "undecided")
}


class ReturnDecisionsJob(StreamJob):
    """Count approved, declined and undecided return requests per merchant.

    A changed request decrements the count for its old merchant and outcome and increments the new one.
    """

    inputs = ("return_change",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._requests = ReturnRequestReplica(spark, folder)
        schema = ", ".join(
            f"{name} bigint"
            for name in ("merchant_id", *_OUTCOME_COUNT_COLUMNS.values())
        )
        self._counts = KeyedTable(
            spark, f"{folder}/return_decisions", schema, ["merchant_id"]
        )

    def start_from(self, return_request: DataFrame) -> None:
        """Count the requests that exist before the first change. Does nothing the second time."""
        self._requests.start_from(return_request)
        self._counts.accumulate(
            _signed_outcome_counts(self._requests.read(), 1), INITIAL_BATCH
        )

    def prepare(self, return_change: DataFrame) -> DataFrame:
        if not self._counts.has(INITIAL_BATCH):
            raise RuntimeError(
                f"{self.folder} must be started from the requests before it takes changes"
            )
        return return_change

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        with cached(self._requests.transitions(batch_df)) as transitions:
            before, after = (
                transitions.select(f"{side}.*").filter("NOT is_deleted")
                for side in ("before", "after")
            )
            # Commit the counts first: until the replica is updated, a retry computes the same transitions.
            self._counts.accumulate(
                _signed_outcome_counts(before, -1).union(
                    _signed_outcome_counts(after, 1)
                ),
                batch,
            )
            self._requests.store(transitions, batch)

    def read(self) -> DataFrame:
        return self._counts.read().filter(
            greatest(*_OUTCOME_COUNT_COLUMNS.values()) > 0
        )


def _signed_outcome_counts(requests: DataFrame, sign: int) -> DataFrame:
    counts = (
        when(return_outcome() == outcome, sign).otherwise(0).alias(name)
        for outcome, name in _OUTCOME_COUNT_COLUMNS.items()
    )
    return requests.filter(has_merchant()).select("merchant_id", *counts)
