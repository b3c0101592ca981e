"""Ranking and running aggregates for groups that may be too large for one task.

A window function sorts an entire group in one task. These operators split each group into contiguous slices,
process the slices in parallel, and propagate one summary row per slice across the slice boundaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    last,
    lit,
    max_by,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillwatch.operators.skew import shuffle_partitions
from tillwatch.storage.scratch import materialize

SLICE_COLUMN = "_slice"


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark pushes a small limit down to each input partition, so a skewed group is never shuffled to one task
    in full. For larger limits, a salted pre-ranking step has the same effect.
    """

    def rank_and_limit(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_cols)
        )
        return candidates.withColumn(rank_col, row_number).filter(
            col(rank_col) <= limit
        )

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salted_df = df.withColumn(
            "_lane", pmod(xxhash64(*df.columns), lit(shuffle_partitions(df)))
        )
        df = rank_and_limit(salted_df, *group_cols, "_lane").drop("_lane", rank_col)
    return rank_and_limit(df, *group_cols)


def assign_range_slices(df: DataFrame, *order_cols: str) -> DataFrame:
    """Range-partition the rows into slices of similar size and add the slice id as ``SLICE_COLUMN``.

    The range boundaries are sampled, so the result is materialized to keep them consistent across reads.
    """
    return materialize(
        df.repartitionByRange(*order_cols).withColumn(
            SLICE_COLUMN, spark_partition_id()
        )
    )


def with_running_values(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    *,
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running values within each group, in ascending order.

    ``totals`` are cumulative sums including the current row, or 0 if there are no values. ``previous`` are the
    last non-null values before the current row. ``group_cols`` must not be null, ``order_cols`` must be unique
    within a group, and ``df`` must have a ``SLICE_COLUMN`` that is non-decreasing in that order.
    """
    totals, previous = totals or {}, previous or {}
    slice_window = Window.partitionBy(*group_cols, SLICE_COLUMN).orderBy(*order_cols)
    cumulative_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    start_values = col("_carried")
    running_cols = {}
    for name, value in totals.items():
        running_cols[name] = zeroifnull(
            F.sum(value).over(cumulative_window)
        ) + zeroifnull(start_values[name])
    for name, value in previous.items():
        running_cols[name] = coalesce(
            last(value, ignorenulls=True).over(preceding_window), start_values[name]
        )
    start_values_df = _slice_start_values(df, group_cols, order_cols, totals, previous)
    return (
        df.join(start_values_df, [*group_cols, SLICE_COLUMN], "left")
        .withColumns(running_cols)
        .drop("_carried")
    )


def _slice_start_values(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    totals: Mapping[str, Column],
    previous: Mapping[str, Column],
) -> DataFrame:
    """Return the running values at the start of each slice, excluding the first slice of each group."""
    sort_key = struct(*order_cols)
    summaries = df.groupBy(*group_cols, SLICE_COLUMN).agg(
        *(F.sum(value).alias(name) for name, value in totals.items()),
        *(
            max_by(value, when(value.isNotNull(), sort_key)).alias(name)
            for name, value in previous.items()
        ),
    )
    preceding_slices = (
        Window.partitionBy(*group_cols)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start_values = struct(
        *(F.sum(name).over(preceding_slices).alias(name) for name in totals),
        *(
            last(name, ignorenulls=True).over(preceding_slices).alias(name)
            for name in previous
        ),
    )
    return (
        summaries.withColumns(
            {
                "_carried": start_values,
                "_is_first": count("*").over(preceding_slices) == 0,
            }
        )
        .filter("NOT _is_first")
        .select(*group_cols, SLICE_COLUMN, "_carried")
    )
