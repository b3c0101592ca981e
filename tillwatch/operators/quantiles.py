"""Exact per-group quantiles of integer columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, shiftright, when

# Each bucket spans 2**20 integers. Any amount in cents, or 30 years in milliseconds, is below 2**40, so
# a task processes at most about a million values per bucket or a million buckets per group.
BUCKET_BITS = 20


def median_over(value_col: str, group_col: str) -> Column:
    """Return a window expression for the lower median of each group. Each group must fit in one task."""
    return expr(
        f"bigint(percentile_disc(0.5) WITHIN GROUP (ORDER BY {value_col}) OVER (PARTITION BY {group_col}))"
    )


def value_counts(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Count the rows per group and value, returning the count as ``occurrences``."""
    return df.groupBy(*group_cols, value_col).agg(count("*").alias("occurrences"))


def exact_quantiles(
    counts: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute the named percentiles for each group using the nearest-rank method.

    ``counts`` must have the schema returned by ``value_counts``, with non-null group keys and integer values.
    Bucket totals locate the bucket containing the target rank, and only that bucket is sorted, so groups can
    be of any size. For an even row count, the 50th percentile is the lower median.
    """
    bucketed = counts.withColumn("_bucket", shiftright(value_col, BUCKET_BITS))
    group_window = Window.partitionBy(*group_cols)
    target_buckets = (
        bucketed.groupBy(*group_cols, "_bucket")
        .agg(F.sum("occurrences").alias("_size"))
        .withColumns(
            {
                "_total": F.sum("_size").over(group_window),
                "_below": F.sum("_size").over(group_window.orderBy("_bucket"))
                - col("_size"),
            }
        )
        .withColumn("_percent", explode(lit(sorted(set(percentiles.values())))))
        .withColumn(
            "_rank", expr("greatest((_total * _percent + 99) div 100, 1) - _below")
        )
        .filter(col("_rank").between(1, col("_size")))
        .select(*group_cols, "_bucket", "_percent", "_rank")
    )
    cumulative_count = F.sum("occurrences").over(
        Window.partitionBy(*group_cols, "_bucket", "_percent").orderBy(value_col)
    )
    return (
        bucketed.join(target_buckets, [*group_cols, "_bucket"])
        .withColumn("_reached", cumulative_count)
        .filter(col("_reached") >= col("_rank"))
        .groupBy(*group_cols)
        .agg(
            *(
                F.min(when(col("_percent") == percentile, col(value_col))).alias(name)
                for name, percentile in percentiles.items()
            )
        )
    )
