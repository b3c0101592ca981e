"""Group near-duplicate documents using SimHash fingerprints and pigeonhole blocking.

If 64 bits are split into ``b`` blocks, two fingerprints within Hamming distance ``d`` match on at least
``b - d`` blocks. Each combination of that many blocks is therefore used as a join key, and only fingerprints in
the same bucket are compared. See Manku et al., "Detecting Near-Duplicates for Web Crawling" (2007).

Fingerprints are deduplicated first. Oversized buckets are split recursively by applying the same principle to
the bits that vary within the bucket, so no edge is lost and no task receives an unbounded group. Each bucket
emits only the edges needed to connect its members.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    struct,
)

from tillwatch.llm.batches import map_slices, apply_row_udf
from tillwatch.llm.documents import select_docs_with_id, text_bytes
from tillwatch.operators.components import connected_components
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.ordering import top_per_group
from tillwatch.storage.scratch import materialize

_SEED = 42
_VOTE_BATCH_SIZE = 1 << 15
_BUCKET_KEY = ["mask", "shared_bits"]


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shared_blocks: int = 3,
    max_bucket: int = 512,
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``fingerprint`` and ``component_id``, the smallest id in its group.

    Groups are the connected components of fingerprints within Hamming distance ``max_distance``. Join keys use
    ``shared_blocks`` out of ``shared_blocks + max_distance`` blocks. The defaults give 20 keys of about 32 bits,
    which suits billions of documents. Neither ``shared_blocks`` nor ``max_bucket`` affects the result.

    Texts are never truncated. A text shorter than one shingle is treated as a single shingle. Null or blank text
    has fingerprint 0 and is grouped like any other. Rows with a null id are dropped, and rows with the same id
    count as one document with the smallest of their fingerprints. Other columns are ignored, and empty input
    returns an empty DataFrame.
    """
    if max_bucket < 2**max_distance:
        raise ValueError(
            "max_bucket must be at least 2 ** max_distance, or a bucket might not get smaller."
        )
    fingerprinted = select_docs_with_id(docs).select(
        "doc_id", fingerprint(shingle_words).alias("fingerprint")
    )
    doc_fingerprints = materialize(
        fingerprinted.groupBy("doc_id").agg(F.min("fingerprint").alias("fingerprint"))
    )
    nodes = doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    roots = connected_components(
        find_near_duplicate_edges(nodes, max_distance, shared_blocks, max_bucket)
    )
    labels = nodes.join(roots, "node", "left").select(
        "fingerprint", coalesce("root", "node").alias("component_id")
    )
    return lookup_join(doc_fingerprints, labels, ["fingerprint"])


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the first row of each ``simhash_groups`` group, ordered by id and then text, with all its columns."""
    groups = simhash_groups(docs, shingle_words, max_distance)
    root_ids = groups.filter("doc_id = component_id").select("doc_id")
    root_docs = lookup_join(
        docs.select("doc_id", struct("*").alias("doc")),
        root_ids,
        ["doc_id"],
        "left_semi",
    )
    return top_per_group(root_docs, ["doc_id"], ["doc.text"], 1, "place").select(
        "doc.*"
    )


def fingerprint(shingle_words: int) -> Column:
    """Return the SimHash as a signed long: the bits set in over half of the lowercased shingles' XXH64 hashes."""
    return apply_row_udf(
        partial(_compute_fingerprint, shingle_words), "long", text_bytes()
    )


def find_near_duplicate_edges(
    nodes: DataFrame, max_distance: int, shared_blocks: int, max_bucket: int
) -> DataFrame:
    """Return ``node`` edges with the same connectivity as all distinct fingerprint pairs within ``max_distance``."""
    blocks = _split_bits_into_masks(-1, shared_blocks + max_distance)
    masks = [sum(key_blocks) for key_blocks in combinations(blocks, shared_blocks)]
    entries = _assign_buckets(nodes, lit(masks).cast("array<long>"))
    is_oversized = col("size") > max_bucket
    bounded_dfs = []
    while True:
        differing = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
        buckets = entries.groupBy(*_BUCKET_KEY).agg(
            count("*").alias("size"), differing.alias("differing")
        )
        candidates = materialize(
            lookup_join(entries, buckets.filter("size > 1"), _BUCKET_KEY)
        )
        bounded_dfs.append(candidates.filter(~is_oversized))
        oversized = candidates.filter(is_oversized)
        if oversized.isEmpty():
            break
        entries = _assign_buckets(
            oversized,
            apply_row_udf(
                partial(_finer_masks, max_distance), "array<long>", "differing"
            ),
        )
        entries = entries.distinct()
    members = collect_set(struct("fingerprint", "node")).alias("members")
    bucket_members = (
        reduce(DataFrame.union, bounded_dfs)
        .groupBy(*_BUCKET_KEY)
        .agg(members)
        .select("members")
    )
    # The edges depend on batch boundaries, so materialize them before a task retry can mix different edge sets.
    return materialize(
        map_slices(
            bucket_members,
            partial(_verify_candidates, max_distance),
            "node long, root long",
        )
    )


def _compute_fingerprint(shingle_words: int, whole: bytes) -> int:
    words = whole.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingle_count = len(words) - width + 1
    votes = np.zeros(64, np.int64)
    for start in range(0, shingle_count, _VOTE_BATCH_SIZE):
        shingles = map(
            b" ".join,
            zip(
                *(words[i : i + _VOTE_BATCH_SIZE] for i in range(start, start + width))
            ),
        )
        digests = np.frombuffer(
            b"".join(map(xxhash.xxh64_digest, shingles, repeat(_SEED))), np.uint8
        )
        votes += np.unpackbits(digests).reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * votes > shingle_count).tobytes(), "big", signed=True
    )


def _split_bits_into_masks(bits: int, num_masks: int) -> list[int]:
    """Distribute the set bits of a signed long round-robin across ``num_masks`` masks."""
    set_bits = [
        bit
        for bit in (*(1 << position for position in range(63)), -1 << 63)
        if bits & bit
    ]
    return [sum(set_bits[i::num_masks]) for i in range(num_masks)]


def _finer_masks(max_distance: int, differing: int) -> list[int]:
    """Return masks that split a bucket on its ``differing`` bits. Each near-duplicate pair matches on at least one."""
    return [
        ~differing | block
        for block in _split_bits_into_masks(differing, max_distance + 1)
    ]


def _assign_buckets(nodes: DataFrame, masks: Column) -> DataFrame:
    entries = nodes.select("fingerprint", "node", explode(masks).alias("mask"))
    return entries.withColumn("shared_bits", col("fingerprint").bitwiseAND(col("mask")))


def _verify_candidates(max_distance: int, buckets: pa.Array) -> Iterator[tuple]:
    """Compare all pairs in each bucket and link each node to the smallest node in its component within this batch."""
    members = buckets.flatten()
    sizes = buckets.value_lengths().to_numpy()
    fingerprints = members.field("fingerprint").to_numpy().view(np.uint64)
    nodes, node_indices = np.unique(
        members.field("node").to_numpy(), return_inverse=True
    )
    roots = np.arange(len(nodes))
    positions = np.arange(len(fingerprints))
    bucket_ends = np.repeat(np.cumsum(sizes), sizes)
    for offset in range(1, sizes.max()):
        positions = positions[positions + offset < bucket_ends[positions]]
        matches = positions[
            np.bitwise_count(fingerprints[positions] ^ fingerprints[positions + offset])
            <= max_distance
        ]
        roots = _union_roots(
            roots, node_indices[matches], node_indices[matches + offset]
        )
    has_parent = roots != np.arange(len(nodes))
    yield nodes[has_parent], nodes[roots[has_parent]]


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
