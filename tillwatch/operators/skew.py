"""Helpers for sizing partitions and handling data skew from hot keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, when, xxhash64

from tillwatch.storage.scratch import materialize

# Aggregating and sorting this many narrow rows needs at most a few hundred megabytes per task.
ROWS_PER_TASK = 500_000


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def task_count(df: DataFrame) -> int:
    """Return a partition count targeting ``ROWS_PER_TASK`` rows each, rounded up to a multiple of the core count.

    Adaptive query execution sizes partitions by compressed bytes, a poor estimate of hash table and sort memory,
    and never exceeds ``spark.sql.shuffle.partitions``. Streaming DataFrames use that setting, because they cannot
    be counted and it determines their state partitioning.
    """
    if df.isStreaming:
        return shuffle_partitions(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (df.count() // (ROWS_PER_TASK * cores) + 1) * cores


def split_hot_keys(
    df: DataFrame, key: str, min_partitions: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into regular-key rows and hot-key rows. Keys must not be null.

    A key is hot if its rows exceed half of an average shuffle partition, assuming at least ``min_partitions``
    partitions. Each regular key therefore fits in one task, and the number of hot keys, which are broadcast,
    is less than twice the partition count.
    """
    hot_keys = broadcast(
        materialize(_hot_keys(df, key, max(shuffle_partitions(df), min_partitions)))
    )
    return df.join(hot_keys, key, "left_anti"), df.join(hot_keys, key, "left_semi")


def hot_key_salt(df: DataFrame, key: str, hash_col: str, num_partitions: int) -> Column:
    """Return a salt that hashes ``hash_col`` into ``num_partitions`` buckets for hot keys, and is 0 otherwise.

    Partitioning by key and salt colocates rows with the same key and ``hash_col``, with only a few keys per task.
    """
    hot_keys = [row[key] for row in _hot_keys(df, key, num_partitions).collect()]
    return when(
        col(key).isin(hot_keys), pmod(xxhash64(hash_col), lit(num_partitions))
    ).otherwise(0)


def _hot_keys(df: DataFrame, key: str, num_partitions: int) -> DataFrame:
    counts = df.groupBy(key).count()
    threshold = counts.agg(F.sum("count")).scalar() / (2 * num_partitions)
    return counts.filter(col("count") > threshold).select(key)
