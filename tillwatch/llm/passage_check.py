"""Verify candidate passages by the exact Jaccard similarity of their shingle hashes.

A candidate pairs the passages of ``doc_id`` starting at positions ``first`` through ``last`` with the passages
of ``source_id`` at the same positions offset by ``shift``.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, greatest, lit, substring, when

from tillwatch.llm.batches import map_slices, apply_batch_udf
from tillwatch.llm.documents import KEY, key_columns, text_bytes
from tillwatch.llm.shingles import permute_hashes, shingle_hashes
from tillwatch.operators.joins import build_bloom_filter, lookup_join

SOURCE_KEY = ("source_id", "source_hash")
# A candidate's start positions begin within a span of this length and extend at most one passage width beyond it.
CANDIDATE_SPAN = 512

# Shingles are stored in overlapping pages, so each candidate needs only one page regardless of document length.
_PAGE_SIZE = 1 << 14
_SHINGLE_DTYPE = np.dtype("<u4")
_VERIFICATION_SCHEMA = """struct<
    matches: array<struct<start: int, end: int, similarity: double>>, missed: array<int>, digests: array<long>,
    tried: array<int>, verified: array<int>, copied: array<int>
>"""


def shingle_pages(docs: DataFrame, shingle_words: int, width: int) -> DataFrame:
    """Return one row per document ``KEY`` and ``page``, with that page's packed ``shingles``."""

    def build_pages(
        doc_ids: pa.Array, text_hashes: pa.Array, texts: pa.Array
    ) -> Iterator[tuple]:
        hashes, lengths = shingle_hashes(texts.to_pylist(), shingle_words)
        row_indices, page_numbers, contents = [], [], []
        for i, shingles in enumerate(
            np.split((hashes >> 32).astype(_SHINGLE_DTYPE), np.cumsum(lengths)[:-1])
        ):
            for start in range(0, len(shingles) + 1, _PAGE_SIZE):
                row_indices.append(i)
                page_numbers.append(start // _PAGE_SIZE)
                contents.append(
                    shingles[
                        start : start + _PAGE_SIZE + CANDIDATE_SPAN + 2 * width
                    ].tobytes()
                )
        yield doc_ids.take(row_indices), text_hashes.take(
            row_indices
        ), page_numbers, contents

    schema = "doc_id long, text_hash long, page long, shingles binary"
    return map_slices(docs.select(*key_columns(), text_bytes()), build_pages, schema)


def verify_candidates(
    candidates: DataFrame, pages: DataFrame, width: int, similarity: float
) -> DataFrame:
    """Return each materialized candidate's ``matches``, its unmatched starts (``missed``) and their ``digests``.

    A match is a run of verified passages, trimmed to the first and last shingle shared with the source, and carries
    the run's minimum similarity. If a document is its own source, all its passages are reported as missed.

    ``tried``, ``verified`` and ``copied`` hold alternating begin and end boundaries for runs of start positions.
    They cover all passages, similar passages, and passages with exactly their source's shingles, respectively.
    """

    def join_shingles(
        df: DataFrame,
        pages_df: DataFrame,
        id_column: str,
        start: Column,
        end: Column,
        output_column: str,
    ) -> DataFrame:
        item_size = _SHINGLE_DTYPE.itemsize
        filtered_pages = build_bloom_filter(candidates.select(id_column))(pages_df)
        joined = lookup_join(
            df.withColumn("page", floor(start / _PAGE_SIZE)),
            filtered_pages,
            [id_column, "page"],
        )
        shingle_slice = substring(
            "shingles", start % _PAGE_SIZE * item_size + 1, (end - start) * item_size
        )
        return joined.withColumn(output_column, shingle_slice).drop("shingles")

    first = col("first")
    shift = col("shift")
    end = col("last") + width
    source_first = greatest(first + shift, lit(0))
    source_end = when(col("doc_id") == col("source_id"), source_first).otherwise(
        end + shift
    )
    source_pages = pages.withColumnsRenamed(dict(zip(KEY, SOURCE_KEY)))
    pairs = join_shingles(candidates, pages, "doc_id", first, end, "own")
    pairs = join_shingles(
        pairs, source_pages, "source_id", source_first, source_end, "theirs"
    )
    verification = apply_batch_udf(
        partial(_verify_batch, width, similarity),
        _VERIFICATION_SCHEMA,
        "own",
        "theirs",
        first,
        source_first - first - shift,
    )
    return pairs.withColumn("check", verification).select(
        *KEY, *SOURCE_KEY, "shift", "check.*"
    )


def sliding_jaccard(left: np.ndarray, right: np.ndarray, width: int) -> np.ndarray:
    """Return the Jaccard similarity of two equal-length 32-bit sequences for each sliding window of size ``width``."""
    union_size = _sliding_distinct(np.stack([left, right]), width)
    return (
        _sliding_distinct(left[None], width)
        + _sliding_distinct(right[None], width)
        - union_size
    ) / union_size


def _sliding_distinct(sequences: np.ndarray, width: int) -> np.ndarray:
    """Count distinct values in each sliding window of ``width`` columns by counting their first occurrences."""
    length = sequences.shape[1]
    by_value = np.sort(sequences.astype(np.int64) << 31 | np.arange(length), axis=None)
    values = by_value >> 31
    positions = by_value & (1 << 31) - 1
    prev_positions = np.append(
        -1, np.where(values[1:] == values[:-1], positions[:-1], -1)
    )
    increments = np.bincount(
        np.maximum(prev_positions, positions - width) + 1, minlength=length
    )[:length]
    return np.cumsum(increments) - len(sequences) * np.arange(length)


def _verify_batch(
    width: int,
    similarity: float,
    own_rows: pa.Array,
    their_rows: pa.Array,
    firsts: pa.Array,
    skips: pa.Array,
) -> pa.StructArray:
    """Concatenate all rows and verify them in one vectorised pass. ``skips`` holds each source's offset in its row."""
    doc_shingles, source_shingles, is_start, is_comparable, row_starts = (
        _align_shingles(width, own_rows, their_rows, skips)
    )
    positions = np.arange(len(doc_shingles)) + np.repeat(
        firsts.to_numpy() - row_starts[:-1], np.diff(row_starts)
    )
    scores = sliding_jaccard(doc_shingles, source_shingles, width)
    is_verified = is_comparable & (scores >= similarity)

    def find_shared_indices(start: int) -> list[int]:
        source_set = set(source_shingles[start : start + width].tolist())
        return [
            i
            for i, shingle in enumerate(
                doc_shingles[start : start + width].tolist(), start
            )
            if shingle in source_set
        ]

    runs = np.flatnonzero(np.diff(is_verified, prepend=False)).reshape(-1, 2)
    matches = [
        (
            positions[find_shared_indices(start)[0]],
            positions[find_shared_indices(end - 1)[-1]] + 1,
            scores[start:end].min(),
        )
        for start, end in runs.tolist()
    ]
    missed = np.flatnonzero(is_start & ~is_verified)
    prefix_sums = np.cumsum(
        np.append(0, permute_hashes(doc_shingles.astype(np.uint64), 0).view(np.int64))
    )
    match_type = pa.struct(
        {"start": pa.int32(), "end": pa.int32(), "similarity": pa.float64()}
    )
    columns = {
        "matches": (runs[:, 0], pa.array(matches, match_type)),
        "missed": (missed, positions[missed].astype(np.int32)),
        "digests": (missed, prefix_sums[missed + width] - prefix_sums[missed]),
    }
    for name, mask in (
        ("tried", is_start),
        ("verified", is_verified),
        ("copied", is_verified & (scores == 1)),
    ):
        boundaries = np.flatnonzero(np.diff(mask, prepend=False))
        columns[name] = (boundaries, positions[boundaries].astype(np.int32))
    arrays = [
        pa.ListArray.from_arrays(np.searchsorted(indices, row_starts), values)
        for indices, values in columns.values()
    ]
    return pa.StructArray.from_arrays(arrays, list(columns))


def _align_shingles(
    width: int, own_rows: pa.Array, their_rows: pa.Array, skips: pa.Array
) -> tuple[np.ndarray, ...]:
    """Concatenate document and source shingles into aligned arrays, with one padding element after each row.

    Returns both arrays, masks of the passage starts in the document and on both sides, and the row offsets.
    """
    doc_arrays, source_arrays = (
        [np.frombuffer(row, _SHINGLE_DTYPE) for row in rows.to_pylist()]
        for rows in (own_rows, their_rows)
    )
    row_starts = np.cumsum([0, *(len(left) + 1 for left in doc_arrays)])
    doc_shingles, source_shingles = np.zeros((2, row_starts[-1]), _SHINGLE_DTYPE)
    is_start, is_comparable = np.zeros((2, row_starts[-1]), bool)
    for offset, left, right, skip in zip(
        row_starts.tolist(), doc_arrays, source_arrays, skips.to_pylist()
    ):
        right = right[: max(len(left) - skip, 0)]
        (
            doc_shingles[offset:][: len(left)],
            source_shingles[offset + skip :][: len(right)],
        ) = (left, right)
        is_start[offset:][: max(len(left) - width + 1, 0)] = True
        is_comparable[offset + skip :][: max(len(right) - width + 1, 0)] = True
    return doc_shingles, source_shingles, is_start, is_comparable, row_starts
