"""Flag duplicate rows without dropping them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, explode, least, lit, sequence

from tillwatch.operators.skew import shuffle_partitions

_CHUNK_ROWS = 10_000


def flag_duplicates(df: DataFrame, chunk_rows: int = _CHUNK_ROWS) -> DataFrame:
    """Add ``is_copy``, which is false for exactly one row in each group of identical rows.

    A ``row_number`` window would shuffle each group to one task, so rows are counted and then replicated instead.
    """
    counts_df = df.groupBy(*df.columns).agg(count("*").alias("_count"))
    return replicate_rows(counts_df, col("_count"), chunk_rows).drop("_count")


def replicate_rows(
    df: DataFrame, repeat_count: Column, chunk_rows: int = _CHUNK_ROWS
) -> DataFrame:
    """Emit each row ``repeat_count`` times, with ``is_copy`` true for all but the first.

    ``repeat_count`` must be positive. Large counts are split into chunks that are repartitioned across tasks.
    """
    chunk_start = col("_start")
    last_index = col("_last")
    counts_df = df.withColumn("_last", repeat_count - 1)
    single_chunk_df = counts_df.filter(last_index < chunk_rows).withColumn(
        "_start", lit(0)
    )
    multi_chunk_df = (
        counts_df.filter(last_index >= chunk_rows)
        .withColumn("_start", explode(sequence(lit(0), last_index, lit(chunk_rows))))
        .repartition(shuffle_partitions(df), *df.columns, chunk_start)
    )
    return (
        single_chunk_df.union(multi_chunk_df)
        .withColumn(
            "_number",
            explode(
                sequence(chunk_start, least(chunk_start + chunk_rows - 1, last_index))
            ),
        )
        .select(*df.columns, (col("_number") > 0).alias("is_copy"))
    )
