"""A Bloom filter cascade: exact membership tests over a known universe of keys, in a few bytes per listed key.

Level 0 contains the listed keys. Level 1 contains level 0's false positives from the rest of the universe, level 2
contains level 1's false positives from the listed keys, and so on until a level has none. A key is listed if it
matches an odd number of consecutive levels, starting at level 0. See Larisch et al., "CRLite" (2017).
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, bit_or

from tillwatch.llm.batches import map_slices
from tillwatch.storage.scratch import materialize

# A filter's bit array as 64-bit words, and its number of hash functions.
Level = tuple[np.ndarray, int]

MAX_BYTES = 256 << 20
# Each hash function halves the false positive rate. With five, the cascade converges within a few Spark jobs.
_MIN_PROBES = 5


def build_cascade(
    listed: DataFrame, universe: DataFrame, max_bytes: int = MAX_BYTES
) -> list[Level]:
    """Build the levels that separate ``listed`` from the rest of ``universe``. Both need a non-null string ``key``.

    Level 0 is sized to produce about as many false positives as there are listed keys. The cascade therefore grows
    with the list but only logarithmically with the universe, which is scanned twice and never shuffled.
    Raises ``ValueError`` before building a level that would take the total size over ``max_bytes``.
    """
    included_df = materialize(listed.select("key").distinct())
    excluded_df = universe.select("key")
    included_count = included_df.count()
    excluded_count = excluded_df.agg(approx_count_distinct("key")).first()[0]
    levels = []
    while included_count:
        num_hashes = max(_MIN_PROBES, (excluded_count // included_count).bit_length())
        num_words = math.ceil(included_count * num_hashes / math.log(2) / 64)
        if 8 * num_words + sum(bits.nbytes for bits, _ in levels) > max_bytes:
            raise ValueError(
                f"The filter cascade needs more than {max_bytes} bytes; raise max_bytes."
            )
        levels.append(
            (_set_bits(included_df, len(levels), num_words, num_hashes), num_hashes)
        )
        false_positives = _filter_by_level(excluded_df, len(levels) - 1, levels[-1])
        if len(levels) == 1:
            false_positives = false_positives.distinct().join(
                included_df, "key", "left_anti"
            )
        included_df, excluded_df = materialize(false_positives), included_df
        included_count, excluded_count = included_df.count(), included_count
    return levels


def is_listed(levels: Sequence[Level], keys: Sequence[str]) -> np.ndarray:
    """Return whether each key is listed. The result is undefined for keys outside the universe."""
    keys = np.array(keys, dtype=object)
    listed = np.zeros(len(keys), bool)
    candidates = np.arange(len(keys))
    for level_index, level in enumerate(levels):
        candidates = candidates[_might_contain(keys[candidates], level_index, level)]
        listed[candidates] = level_index % 2 == 0
    return listed


def _bit_positions(
    keys: Sequence[str], seed: int, num_words: int, num_hashes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and single-bit mask for each key and each of a level's hash functions."""
    hashes = np.fromiter(
        (xxhash.xxh3_64_intdigest(key.encode(), seed) for key in keys),
        np.uint64,
        len(keys),
    )
    multipliers = np.array(
        [xxhash.xxh3_64_intdigest(b"", hash_no) | 1 for hash_no in range(num_hashes)],
        np.uint64,
    )
    mixed = hashes[:, None] * multipliers
    return ((mixed >> 16) % num_words).astype(np.int64), np.uint64(1) << (mixed >> 58)


def _might_contain(keys: Sequence[str], level_index: int, level: Level) -> np.ndarray:
    bits, num_hashes = level
    indices, masks = _bit_positions(keys, level_index, len(bits), num_hashes)
    return (bits[indices] & masks).all(axis=1)


def _set_bits(
    keys: DataFrame, level_index: int, num_words: int, num_hashes: int
) -> np.ndarray:
    def hash_keys(chunk: pa.Array) -> Iterator[tuple]:
        indices, masks = _bit_positions(
            chunk.to_pylist(), level_index, num_words, num_hashes
        )
        yield indices.ravel(), masks.ravel().view(np.int64)

    word_masks = (
        map_slices(keys, hash_keys, "word long, mask long")
        .groupBy("word")
        .agg(bit_or("mask"))
        .toArrow()
    )
    bits = np.zeros(num_words, np.uint64)
    bits[word_masks[0].to_numpy()] = word_masks[1].to_numpy().view(np.uint64)
    return bits


def _filter_by_level(keys: DataFrame, level_index: int, level: Level) -> DataFrame:
    broadcast_level = keys.sparkSession.sparkContext.broadcast(level)

    def filter_keys(chunk: pa.Array) -> Iterator[tuple]:
        distinct_keys = chunk.unique()
        yield (
            distinct_keys.filter(
                _might_contain(
                    distinct_keys.to_pylist(), level_index, broadcast_level.value
                )
            ),
        )

    return map_slices(keys, filter_keys, "key string")
