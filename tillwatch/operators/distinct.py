"""Exact distinct counts with low shuffle volume."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, shiftright

from tillwatch.functions.windows import aggregate_per_window


def count_distinct_per_window(
    df: DataFrame, group_cols: Sequence[str], value_col: str, metric: str
) -> DataFrame:
    """Count distinct non-null values of ``value_col`` per group and window. ``df`` needs a ``windows`` column."""
    return (
        df.groupBy(*group_cols, value_col)
        .agg(bit_or("windows").alias("windows"))
        .groupBy(*group_cols)
        .agg(*aggregate_per_window(metric, f"count({value_col})"))
    )


def pack_ids(df: DataFrame, group_cols: Sequence[str], id_col: str) -> DataFrame:
    """Pack each group's ids into bitmaps: one row per ``block`` of 64 consecutive values, with the bitmap in ``ids``.

    Sequentially assigned ids and their duplicates are then shuffled as a single row. Within a block,
    ``bit_or`` computes the union of id sets and ``bit_count`` gives the exact cardinality.
    """
    bitmap = expr(f"bit_or(shiftleft(1L, int({id_col} & 63)))")
    return df.groupBy(*group_cols, shiftright(id_col, 6).alias("block")).agg(
        bitmap.alias("ids")
    )
