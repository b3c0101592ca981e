"""Join and union helpers shared by the plans."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_get,
    broadcast,
    col,
    floor,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tillwatch.operators.distinct import pack_ids
from tillwatch.storage.scratch import materialize

# Maximum number of distinct keys to broadcast (tens of megabytes). Keys are always counted first.
MAX_BROADCAST_KEYS = 1_000_000
# At 64 bits per row, the Bloom filter stays within the same broadcast limit.
_BLOOM_FILTER_BITS = 64 * MAX_BROADCAST_KEYS


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large DataFrame to a lookup table with few rows per key, allowing skew join optimisation.

    Adaptive query execution splits a skewed partition only if the join has its own shuffles: it must not
    reuse the shuffle of the aggregation that built the lookup, and no downstream aggregation may reuse the
    join's. Null-safe equality partitions differently from plain keys, which prevents both. It also means that
    null keys match each other. A lookup that is small at runtime is still broadcast.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def key_filter(keys: DataFrame, ranges: int = 64) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that semi-joins a table to ``keys``, whose first column must hold integers.

    Up to ``ranges`` narrow range predicates on that column are pushed down to the scan. If the table is sorted
    by it, or ids increase over time, only the Parquet pages around the keys are read. The distinct keys are
    broadcast if they are within the broadcast limit; otherwise ``lookup_join`` is used.
    """
    key_count, predicate = _estimate_key_count_and_ranges(keys, ranges)
    if not key_count:
        return lambda df: df.limit(0)
    keys = keys.dropna().distinct()

    def filter_by_keys(df: DataFrame) -> DataFrame:
        if key_count > MAX_BROADCAST_KEYS:
            return lookup_join(df.filter(predicate), keys, keys.columns, "left_semi")
        return (
            df.filter(predicate)
            .join(broadcast(keys), keys.columns, "left_semi")
            .select(*df.columns)
        )

    return filter_by_keys


def range_filter(keys: DataFrame, ranges: int = 16) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that applies only the range predicates of ``key_filter``.

    Skipping the join avoids shuffling the table for large key sets, but rows near the keys also pass. Rows
    with the same value in the first key column are either all kept or all dropped.
    """
    _, predicate = _estimate_key_count_and_ranges(keys, ranges)
    return lambda df: df.filter(predicate)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the row count is within the broadcast key limit."""
    return df.count() <= MAX_BROADCAST_KEYS


def _estimate_key_count_and_ranges(keys: DataFrame, ranges: int) -> tuple[int, str]:
    """Return the approximate distinct key count and a SQL range predicate covering the keys.

    The count is accurate to within a few percent. The keys themselves are not shuffled.
    """
    keys, key_col = keys.dropna(), keys.columns[0]
    approx_count = approx_count_distinct(xxhash64(*keys.columns))
    key_count, min_key, max_key = keys.agg(
        approx_count, F.min(key_col), F.max(key_col)
    ).first()
    if min_key is None:
        return 0, "false"
    bounds = [(min_key, max_key)]
    if ranges > 1:
        bucket_width = (
            1 if key_count <= ranges else (max_key - min_key) // (ranges - 1) + 1
        )
        bucket = floor(col(key_col) / float(bucket_width))
        bounds = (
            keys.groupBy(bucket.alias("part"))
            .agg(F.min(key_col), F.max(key_col))
            .drop("part")
            .collect()
        )
    return key_count, " OR ".join(
        f"{key_col} >= {low} AND {key_col} <= {high}" for low, high in sorted(bounds)
    )


def build_bloom_filter(keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that applies a Bloom filter of ``keys``, for rows too wide to shuffle in a semi-join.

    Each key sets one bit in a broadcast bitmap of bounded size. There are no false negatives, and ten million
    keys give a false positive rate of about 1 in 7. The key columns must have the same types on both sides.
    """
    bit_idx = pmod(xxhash64(*keys.columns), lit(_BLOOM_FILTER_BITS))
    bitmap = broadcast(
        materialize(
            pack_ids(keys.select(bit_idx.alias("bit")), [], "bit").toDF(
                "_block", "_bits"
            )
        )
    )
    is_set = (shiftright(bit_idx, 6) == col("_block")) & (
        bit_get("_bits", (bit_idx % 64).cast("int")) == 1
    )
    return lambda df: df.join(bitmap, is_set, "left_semi")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
