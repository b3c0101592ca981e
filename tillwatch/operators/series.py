"""Operators for time series aggregated to one row per group and day or period.

The date range bounds the length of each series, so a group fits in one task regardless of its order volume.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lead,
    least,
    lit,
    sequence,
    when,
    zeroifnull,
)


def trailing_sum(
    value: Column | str, window: WindowSpec, start_offset: int, end_offset: int = 0
) -> Column:
    """Sum ``value`` over the range from ``start_offset`` to ``end_offset`` preceding; return 0 if it is empty.

    Spark recomputes a sliding frame for every row. Subtracting two cumulative sums takes a single pass
    and is exact for integers and decimals.
    """

    def cumulative_sum(offset: int) -> Column:
        return zeroifnull(
            F.sum(value).over(window.rangeBetween(Window.unboundedPreceding, -offset))
        )

    return cumulative_sum(end_offset) - cumulative_sum(start_offset + 1)


def fill_missing_days(
    daily: DataFrame, group_col: str, measures: list[str], end_day: Column
) -> DataFrame:
    """Add rows for the missing days in each group, from its first day through ``end_day``.

    ``daily`` must have a day number in ``day``. Added rows have 0 in ``measures`` and forward-fill other columns.
    """
    next_day = lead("day").over(Window.partitionBy(group_col).orderBy("day"))
    return (
        daily.withColumn("_quiet_days", least(next_day - 1, end_day) - col("day"))
        .withColumn("_offset", explode(sequence(lit(0), "_quiet_days")))
        .withColumns(
            {
                name: when(col("_offset") == 0, col(name)).otherwise(0)
                for name in measures
            }
        )
        .withColumn("day", col("day") + col("_offset"))
        .drop("_quiet_days", "_offset")
    )
