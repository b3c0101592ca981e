"""Inputs for daily time series: rows that have a merchant and fall on a complete UTC day."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tillwatch.functions.clock import epoch_day, in_full_days
from tillwatch.functions.measures import has_merchant


def filter_complete_days(df: DataFrame, time_col: str, as_of_ms: int) -> DataFrame:
    """Keep rows with a merchant and a valid timestamp in a complete day, and add the epoch day as ``day``."""
    return df.filter(has_merchant() & in_full_days(time_col, as_of_ms)).withColumn(
        "day", epoch_day(time_col)
    )


def daily_order_counts(purchase: DataFrame, as_of_ms: int) -> DataFrame:
    """Return ``order_count`` per merchant and complete ``day``, omitting days without orders."""
    orders = filter_complete_days(purchase, "timestamp", as_of_ms)
    return orders.groupBy("merchant_id", "day").agg(count("*").alias("order_count"))
