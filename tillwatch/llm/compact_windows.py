"""A compact representation of the min-hashes of all passages in a text.

In the Cartesian tree over a text's shingle hashes, each node is the minimum of its range, so every passage that
lies in the range and covers the node has that min-hash. A node and its range form a compact window. Ranges
shorter than a passage are pruned, which leaves about ``2 n / width`` windows for ``n`` shingles. See Peng
et al., "Near-Duplicate Sequence Search at Scale for Large Language Model Memorization Evaluation" (2023).
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa

from tillwatch.llm.batches import iter_slices
from tillwatch.llm.shingles import permute_hashes, shingle_hashes
from tillwatch.llm.stretches import create_spans

# The Fibonacci hashing multiplier (2 ** 32 / golden ratio) and its modular inverse, which exists because it is odd.
_HASH_MULTIPLIER = 0x9E3779B9
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 1 << 32)
_LOW_32_MASK = (1 << 32) - 1
# Bytes of text per forest, small enough for its hashes to stay in the CPU cache.
_FOREST_BYTES = 512 << 10


def compact_windows(
    shingle_words: int, width: int, hashes: int, docs: pa.Table
) -> np.ndarray:
    """Return the windows covering all passages of ``width`` shingles, for each of ``hashes`` hash functions.

    Windows are spans keyed by min-hash. Each passage is in exactly one window per hash function.
    """

    def iter_windows(doc_ids: pa.Array, texts: pa.Array) -> Iterator[np.ndarray]:
        shingles, lengths = shingle_hashes(texts.to_pylist(), shingle_words)
        forest = CartesianForest(lengths)
        for hash_no in range(hashes):
            values = permute_hashes(shingles, hash_no)
            doc_index, low, pivot, high = forest.nodes(values, width)
            yield create_spans(
                key=values[forest.starts[doc_index] + pivot].view(np.int64),
                doc_id=doc_ids.to_numpy()[doc_index],
                pivot=pivot,
                first=np.maximum(low, pivot - width + 1),
                last=np.minimum(pivot, high - width),
                hash_no=hash_no,
            )

    sorted_docs = docs.select(["doc_id", "text"]).sort_by(
        [("doc_id", "ascending"), ("text", "ascending")]
    )
    chunks = (
        chunk
        for batch in sorted_docs.to_batches()
        for chunk in iter_slices(batch, _FOREST_BYTES)
    )
    return np.concatenate(
        [windows for chunk in chunks for windows in iter_windows(*chunk.columns)]
    )


def intersect_windows(hashes: int, min_shared: int, windows: np.ndarray) -> np.ndarray:
    """Return the spans where ``min_shared`` windows from different hash functions overlap, with their keys combined."""
    doc_ids = np.unique(windows["doc_id"])
    windows = windows.take(np.argsort(_global_offsets(doc_ids, windows, "first")))
    windows_by_hash = [
        windows.compress(windows["hash_no"] == hash_no) for hash_no in range(hashes)
    ]
    joined = (
        reduce(partial(_interval_join, doc_ids), subset)
        for subset in combinations(windows_by_hash, min_shared)
    )
    spans = np.concatenate(list(joined))
    spans["is_shared"] = False
    return spans


class CartesianForest:
    """Cartesian trees over concatenated sequences of the given lengths, built level by level.

    Ties are broken by hashed position, which keeps the trees shallow for repetitive text.
    """

    def __init__(self, lengths: np.ndarray):
        self.starts = np.cumsum(lengths) - lengths
        positions = (np.arange(lengths.sum()) - np.repeat(self.starts, lengths)).view(
            np.uint64
        )
        self._ties = np.append(
            positions * _HASH_MULTIPLIER & _LOW_32_MASK, np.uint64(0)
        )
        self._roots = np.stack(
            [np.arange(len(lengths)), np.zeros_like(lengths), lengths], axis=1
        )

    def nodes(self, values: np.ndarray, width: int) -> np.ndarray:
        """Return the sequence, range start, position and range end of each node spanning at least ``width`` values."""
        keys = self._ties.copy()
        ranges = self._roots
        nodes = [np.empty((4, 0), np.int64)]
        keys[:-1] |= values & _LOW_32_MASK << 32
        while len(ranges := ranges[ranges[:, 2] - ranges[:, 1] >= width]):
            sequence, low, high = ranges.T
            min_keys = np.minimum.reduceat(
                keys, (self.starts[sequence, None] + ranges[:, 1:]).ravel()
            )[::2]
            pivot = (min_keys * _HASH_MULTIPLIER_INVERSE & _LOW_32_MASK).view(np.int64)
            nodes.append(np.stack([sequence, low, pivot, high]))
            ranges = np.stack(
                [sequence, low, pivot, sequence, pivot + 1, high], axis=1
            ).reshape(-1, 3)
        return np.concatenate(nodes, axis=1)


def _global_offsets(
    doc_ids: np.ndarray, spans: np.ndarray, endpoint: str
) -> np.ndarray:
    """Return the given endpoint of each span as a global offset, ordered by document and then by position."""
    return np.searchsorted(doc_ids, spans["doc_id"]) << 32 | spans[endpoint]


def _interval_join(
    doc_ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersections of the ``left`` and ``right`` spans. ``right`` must be sorted by global start offset."""
    starts = np.searchsorted(
        np.maximum.accumulate(_global_offsets(doc_ids, right, "last")),
        _global_offsets(doc_ids, left, "first"),
    )
    counts = (
        np.searchsorted(
            _global_offsets(doc_ids, right, "first"),
            _global_offsets(doc_ids, left, "last"),
            "right",
        )
        - starts
    )
    joined = left.repeat(counts)
    candidates = right.take(
        np.arange(len(joined)) - np.repeat(np.cumsum(counts) - counts - starts, counts)
    )
    joined["key"] = (
        permute_hashes(joined["key"].view(np.uint64), 0).view(np.int64)
        ^ candidates["key"]
    )
    joined["first"] = np.maximum(joined["first"], candidates["first"])
    joined["last"] = np.minimum(joined["last"], candidates["last"])
    return joined.compress(joined["first"] <= joined["last"])
