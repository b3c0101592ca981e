"""Find the earliest occurrence of each key among records too numerous and small to shuffle as individual rows.

A span (or stretch) records that a document's passages starting at positions ``first`` through ``last`` share a
``key``, derived from the shingle at ``pivot``. Documents are partitioned into shards, and spans are shuffled as
compressed packs, one per destination.

Aggregation runs over a tree of shard groups, each of which hash-partitions its keys into as many partitions as
it has shards. A partition sends one span per key up to the next level and retains the rest until the result
propagates back down. It therefore exchanges packs with at most ``_FAN_OUT`` other partitions and receives at
most that many spans per key, even for a hot key shared by a third of all documents.
"""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tillwatch.llm.batches import map_groups

# ``source_id`` is the smallest document id with this key; ``anchor`` is the key's first pivot in that document.
SPAN_DTYPE = np.dtype(
    [(name, np.int64) for name in ("key", "doc_id", "source_id")]
    + [
        (name, np.int32)
        for name in ("pivot", "first", "last", "anchor", "hash_no", "shard")
    ]
    + [("is_shared", bool)]
)
PACKED_SPANS_SCHEMA = "shard int, pack binary"

# Gives a few dozen spans per pack. With 8 MiB shards, one level covers 32 GiB and two cover 128 TiB.
_FAN_OUT = 4096


def create_spans(**fields: np.ndarray | int) -> np.ndarray:
    spans = np.zeros(len(fields["key"]), SPAN_DTYPE)
    for name, values in fields.items():
        spans[name] = values
    return spans


def find_duplicate_spans(
    df: DataFrame,
    num_shards: int,
    extract_spans: Callable[[pa.Table], np.ndarray],
    finalise: Callable[[np.ndarray], Sequence],
    schema: str,
) -> DataFrame:
    """Extract spans from each ``shard`` of ``df`` and call ``finalise`` on those whose key is in multiple documents.

    ``extract_spans`` must not depend on row order, so that a retried task partitions its spans identically.
    """
    group_sizes = _shard_group_sizes(num_shards)
    root_level = len(group_sizes) - 1
    partitions_per_level = group_sizes[-1]

    def route(level: int, stretches: np.ndarray) -> np.ndarray:
        size = group_sizes[level]
        return (
            level * partitions_per_level
            + stretches["shard"] // size * size
            + stretches["key"] % size
        )

    def aggregate_up(level: int, stretches: np.ndarray) -> tuple:
        stretches, is_first = _propagate_earliest_occurrence(stretches)
        return packed(
            stretches,
            np.where(is_first, route(level + 1, stretches), route(level, stretches)),
        )

    def propagate_down(level: int, stretches: np.ndarray) -> tuple:
        shared_spans = _filter_shared_spans(stretches)
        return packed(shared_spans, route(level - 1, shared_spans))

    def process_shard(shard: int, table: pa.Table) -> tuple:
        spans = extract_spans(table)
        spans["source_id"], spans["anchor"], spans["shard"] = (
            spans["doc_id"],
            spans["pivot"],
            shard,
        )
        return aggregate_up(0, spans)

    def apply_step(
        step: Callable[[int, np.ndarray], tuple],
        level: int,
        partition: int,
        table: pa.Table,
    ) -> Sequence:
        return (
            step(level, unpack_spans(table))
            if partition // partitions_per_level == level
            else table.columns
        )

    packs = map_groups(df, "shard", process_shard, PACKED_SPANS_SCHEMA)
    for step, levels in (
        (aggregate_up, range(1, root_level)),
        (propagate_down, range(root_level, 0, -1)),
    ):
        for level in levels:
            packs = map_groups(
                packs, "shard", partial(apply_step, step, level), PACKED_SPANS_SCHEMA
            )
    return map_groups(
        packs,
        "shard",
        lambda _, table: finalise(_filter_shared_spans(unpack_spans(table))),
        schema,
    )


def packed(
    stretches: np.ndarray, destinations: np.ndarray | None = None
) -> tuple[np.ndarray, list[bytes]]:
    """Compress spans into one pack per destination and return the columns of ``PACKED_SPANS_SCHEMA``.

    Each span's destination defaults to its own shard. Records are transposed so that similar bytes are adjacent.
    """
    destinations = stretches["shard"] if destinations is None else destinations
    order = np.argsort(destinations, kind="stable")
    destination_ids, starts = np.unique(destinations[order], return_index=True)
    span_bytes = stretches.take(order).view(np.uint8).reshape(-1, SPAN_DTYPE.itemsize)
    compress = zstandard.ZstdCompressor(level=1).compress
    return destination_ids, [
        compress(part.T.tobytes()) for part in np.split(span_bytes, starts)[1:]
    ]


def unpack_spans(table: pa.Table) -> np.ndarray:
    """Decompress packs into spans, in a deterministic order that is independent of arrival order."""
    buffers = map(
        zstandard.ZstdDecompressor().decompress, sorted(table["pack"].to_pylist())
    )
    span_bytes = [
        np.frombuffer(buffer, np.uint8).reshape(SPAN_DTYPE.itemsize, -1).T.ravel()
        for buffer in buffers
    ]
    return np.concatenate(span_bytes).view(SPAN_DTYPE)


def _shard_group_sizes(num_shards: int) -> list[int]:
    """Return the number of shards per group at each tree level, from one at the leaves to all at the root."""
    depth = next(depth for depth in count(1) if _FAN_OUT**depth >= num_shards)
    fan_out = next(fan_out for fan_out in count(1) if fan_out**depth >= num_shards)
    return [fan_out**level for level in range(depth + 1)]


def _filter_shared_spans(stretches: np.ndarray) -> np.ndarray:
    resolved, _ = _propagate_earliest_occurrence(stretches)
    return resolved.compress(resolved["is_shared"])


def _propagate_earliest_occurrence(
    stretches: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Propagate each key's earliest occurrence and ``is_shared`` flag to all spans with that key.

    Return the spans sorted by key and a mask marking the first span of each key.
    """
    stretches = stretches.take(np.argsort(stretches["key"], kind="stable"))
    is_first = np.diff(stretches["key"], prepend=~stretches["key"][:1]) != 0
    starts = np.flatnonzero(is_first)
    group_ids = np.cumsum(is_first) - 1
    source_ids = np.minimum.reduceat(stretches["source_id"], starts)[group_ids]
    is_later = stretches["source_id"] != source_ids
    anchors = np.where(is_later, np.iinfo(np.int32).max, stretches["anchor"])
    stretches["source_id"], stretches["anchor"] = (
        source_ids,
        np.minimum.reduceat(anchors, starts)[group_ids],
    )
    stretches["is_shared"] = np.logical_or.reduceat(
        stretches["is_shared"] | is_later, starts
    )[group_ids]
    return stretches, is_first
