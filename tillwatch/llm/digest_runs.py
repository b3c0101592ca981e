"""Merge sorted runs of digests with a k-way merge tree.

Each input partition starts as one sorted run. In each round, groups of ``fan_in`` adjacent runs are merged into
one, as in a binomial tree. To avoid sending all data to a single task, each group is also range-partitioned by
digest, and each range is merged separately. After every round there are ``fan_in`` times fewer runs and
``fan_in`` times more ranges, so each task still holds about one input partition's worth of data.
"""

import heapq
import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.llm.batches import SLICE_BYTES, map_slices

# A digest, its content, the smallest id with that content, and the row count.
Entry = tuple[int, bytes, int, int]

_PAGES_SCHEMA = "run int, range int, entries array<struct<digest: long, content: binary, id: long, count: long>>"
_ENTRY_BYTES = 32


def merge_runs(df: DataFrame, fan_in: int) -> DataFrame:
    """Aggregate a stored table by ``digest`` and ``content``, returning the smallest ``id`` and the row ``count``.

    At every level, entries with the same digest are merged only if their contents are byte-identical. A group
    of any size is therefore reduced to a single entry per input page.
    """
    if fan_in < 2:
        raise ValueError("A merge needs a fan-in of at least 2.")
    num_partitions = num_runs = max(df.select("id").rdd.getNumPartitions(), 1)
    ranges = min(fan_in, num_partitions)
    runs_df = df.select(
        spark_partition_id() % num_partitions, "digest", "content", "id"
    )
    pages = map_slices(
        runs_df, partial(_build_initial_pages, fan_in, ranges), _PAGES_SCHEMA
    )
    page_schema = to_arrow_schema(StructType.fromDDL(_PAGES_SCHEMA))
    while True:
        num_runs = math.ceil(num_runs / fan_in)
        ranges = min(ranges * fan_in, num_partitions)
        pages = pages.groupBy("run", "range").applyInArrow(
            _make_page_merger(fan_in, ranges, page_schema), _PAGES_SCHEMA
        )
        if num_runs == 1:
            return pages.select(inline("entries"))


def _build_initial_pages(
    fan_in: int, ranges: int, runs: pa.Array, *columns: pa.Array
) -> Iterator[tuple]:
    entries = sorted(
        (*row, 1) for row in zip(*(column.to_pylist() for column in columns))
    )
    return _paginate(
        _merge_duplicate_entries(entries), runs[0].as_py() // fan_in, ranges
    )


def _make_page_merger(
    fan_in: int, ranges: int, page_schema: pa.Schema
) -> Callable[..., Iterator[pa.RecordBatch]]:
    """Return a function that merges the pages of one (run, range) group and re-keys them for the next round."""

    def merge_pages(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        merged = heapq.merge(
            *(
                _iter_entries(page.values)
                for batch in batches
                for page in batch["entries"]
            )
        )
        for page in _paginate(
            _merge_duplicate_entries(merged), key[0].as_py() // fan_in, ranges
        ):
            yield pa.record_batch(list(page), schema=page_schema)

    return merge_pages


def _iter_entries(page: pa.StructArray, chunk_size: int = 256) -> Iterator[Entry]:
    for start in range(0, len(page), chunk_size):
        yield from zip(
            *(column.to_pylist() for column in page.slice(start, chunk_size).flatten())
        )


def _merge_duplicate_entries(entries: Iterable[Entry]) -> Iterator[Entry]:
    """Merge entries with the same digest and content. The input must be sorted, so the first has the smallest id."""
    for (digest, content), duplicates in groupby(entries, key=itemgetter(0, 1)):
        _, _, min_id, count = next(duplicates)
        yield digest, content, min_id, count + sum(map(itemgetter(3), duplicates))


def _paginate(entries: Iterable[Entry], run_id: int, ranges: int) -> Iterator[tuple]:
    """Partition sorted entries by digest range, and split each range into pages of bounded size."""
    for range_id, range_entries in groupby(
        entries, key=lambda entry: (entry[0] + (1 << 63)) * ranges >> 64
    ):
        page, page_bytes = [], 0
        for entry in range_entries:
            if page_bytes >= SLICE_BYTES:
                yield [run_id], [range_id], [page]
                page, page_bytes = [], 0
            page.append(entry)
            page_bytes += _ENTRY_BYTES + len(entry[1])
        yield [run_id], [range_id], [page]
