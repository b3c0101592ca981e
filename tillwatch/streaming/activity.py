"""Sessionize each merchant's orders into periods of continuous activity."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    lit,
    unix_millis,
)

from tillwatch.functions.clock import FIRST_PLAUSIBLE_MS, HOUR_MS, period_index
from tillwatch.functions.measures import has_merchant
from tillwatch.operators.joins import union_by_name
from tillwatch.storage.scratch import cached
from tillwatch.storage.tables import Batch, KeyedTable
from tillwatch.streaming.job import StreamJob

_SCHEMA = "merchant_id bigint, first_ms bigint, last_ms bigint, order_count bigint, is_absorbed boolean"


class MerchantActivityJob(StreamJob):
    """Maintain one row per session: a merchant's consecutive orders with no gap longer than ``pause_ms``.

    Orders after ``as_of_ms`` are ignored, and a session is live if it has not timed out by then.
    ``as_of_ms`` defaults to the current time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        pause_ms: int = 6 * HOUR_MS,
        as_of_ms: int | None = None,
    ):
        super().__init__(spark, folder, pause_ms=pause_ms)
        self.pause_ms = pause_ms
        self._now = (
            unix_millis(current_timestamp()) if as_of_ms is None else lit(as_of_ms)
        )
        self._spells = KeyedTable(
            spark,
            f"{folder}/spells",
            _SCHEMA,
            ["merchant_id", "first_ms"],
            sort_by=["last_ms"],
        )

    def prepare(self, purchase: DataFrame) -> DataFrame:
        valid_orders = purchase.filter(
            has_merchant() & col("timestamp").between(FIRST_PLAUSIBLE_MS, self._now)
        )
        return valid_orders.select("merchant_id", "timestamp")

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        # Orders in a time bucket no longer than the session gap always share a session. Pre-aggregating them
        # leaves a few partial sessions per merchant and day to merge, regardless of order volume.
        partials = batch_df.groupBy(
            "merchant_id", period_index("timestamp", self.pause_ms + 1).alias("period")
        ).agg(
            F.min("timestamp").alias("first_ms"),
            F.max("timestamp").alias("last_ms"),
            count("*").alias("order_count"),
        )
        with cached(partials):
            self._spells.upsert(
                self._changed_spells(self._spells_in_reach(partials), partials), batch
            )

    def read(self) -> DataFrame:
        sessions = self._spells.read().filter("NOT is_absorbed").drop("is_absorbed")
        return sessions.withColumn(
            "is_live", col("last_ms") >= self._now - self.pause_ms
        )

    def _spells_in_reach(self, partials: DataFrame) -> DataFrame:
        """Read only the stored sessions that had not timed out before their merchant's earliest partial session."""
        cutoff = (F.min("first_ms") - self.pause_ms).alias("reach_ms")
        cutoffs = partials.groupBy("merchant_id").agg(cutoff)
        is_recent = col("last_ms") >= lit(partials.agg(cutoff).first().reach_ms)
        candidates = self._spells.read(cutoffs.select("merchant_id"), is_recent).join(
            cutoffs, "merchant_id"
        )
        return candidates.filter("last_ms >= reach_ms AND NOT is_absorbed")

    def _changed_spells(self, stored: DataFrame, partials: DataFrame) -> DataFrame:
        """Return new and updated sessions, plus tombstones for the stored sessions merged into them."""
        merchant_window = Window.partitionBy("merchant_id").orderBy(
            "first_ms", "is_stored"
        )
        previous_end = F.max("last_ms").over(
            merchant_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_session_start = coalesce(
            col("first_ms") - previous_end > self.pause_ms, lit(True)
        )
        session_window = Window.partitionBy("merchant_id", "spell_no")
        return (
            union_by_name(
                stored.withColumn("is_stored", lit(True)),
                partials.withColumn("is_stored", lit(False)),
            )
            .withColumn("opens", is_session_start)
            .withColumn("spell_no", count_if("opens").over(merchant_window))
            .withColumns(
                {
                    "is_absorbed": col("first_ms")
                    > F.min("first_ms").over(session_window),
                    "is_untouched": bool_and("is_stored").over(session_window),
                    "last_ms": F.max("last_ms").over(session_window),
                    "order_count": F.sum("order_count").over(session_window),
                }
            )
            .filter("NOT is_untouched AND (opens OR (is_stored AND is_absorbed))")
        )
