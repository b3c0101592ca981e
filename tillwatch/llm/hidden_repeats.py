"""Exact similarity join for passage pairs missed because an earlier, less similar passage has the same key.

Shingles are ordered by their earliest document, descending, which puts rare ones first. Two similar passages
share one of their first few shingles in any fixed order (Bayardo et al., "Scaling Up All Pairs Similarity Search",
2007), so only those pairs are compared. This prefix filter avoids comparing the many passages that combine a
common line with otherwise unique text.

Passages are shuffled in pieces of consecutive start positions. Shingles unique to one document are masked, so pieces
that differ only in such shingles have the same content hash (``kind``) and are searched once.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    first,
    floor,
    lit,
    md5,
    pmod,
    struct,
    unhex,
    when,
    xxhash64,
)

from tillwatch.llm.batches import map_groups
from tillwatch.llm.documents import KEY, key_columns, text_bytes
from tillwatch.llm.passage_check import CANDIDATE_SPAN
from tillwatch.llm.shingles import permute_hashes, shingle_hashes
from tillwatch.llm.stretches import create_spans, find_duplicate_spans
from tillwatch.storage.scratch import materialize, materialized

# Passage states: open ones need a source, matched ones can still be a source, and copies are covered by their original.
_IDLE, _OPEN, _MATCHED, _COPY = range(1, 5)
_BLANK = 0
_STARTS_PER_PIECE = 64
_SOURCE_BATCH_SIZE = 1024
# Tolerance for floating-point error in shingle count thresholds.
_EPSILON = 1e-9
_PIECES_SCHEMA = "doc_id long, first int, shingles binary, is_open binary, asks array<long>, offers array<long>"
_MATCHES_SCHEMA = "kind binary, offset int, source_id long, source_start int"


def find_missed_candidates(
    docs: DataFrame,
    verification_results: DataFrame,
    num_shards: int,
    shingle_words: int,
    width: int,
    similarity: float,
) -> DataFrame:
    """Return candidates pairing unmatched passages with similar earlier passages in ``verification_results``."""
    outcomes = verification_results.select(*KEY, "tried", "verified", "copied")
    rows = docs.select(*key_columns(), text_bytes().alias("text")).unionByName(
        outcomes, allowMissingColumns=True
    )
    span_fn = partial(_shingle_spans, shingle_words, width)
    piece_fn = partial(_build_pieces, width, similarity)
    pieces = find_duplicate_spans(
        rows.select(_shard("doc_id", num_shards), "*"),
        num_shards,
        span_fn,
        piece_fn,
        _PIECES_SCHEMA,
    )
    with (
        materialized(
            pieces.withColumn("kind", unhex(md5(concat("shingles", "is_open"))))
        ) as pieces,
        materialized(_deduplicate_pieces(pieces)) as unique_pieces,
    ):
        return materialize(
            _find_candidates(pieces, unique_pieces, num_shards, width, similarity)
        )


def _shard(column: str, num_shards: int) -> Column:
    return pmod(xxhash64(column), lit(num_shards)).cast("int").alias("shard")


def _deduplicate_pieces(pieces: DataFrame) -> DataFrame:
    """Return one row per ``kind``, with the position of its earliest piece and the document id of its latest."""
    unique_pieces = pieces.groupBy("kind").agg(
        F.min(struct("doc_id", "first")).alias("earliest"),
        F.max("doc_id").alias("latest_id"),
        *(
            first(name).alias(name)
            for name in ("shingles", "is_open", "asks", "offers")
        ),
    )
    return unique_pieces.select("*", "earliest.*").drop("earliest")


def _find_candidates(
    pieces: DataFrame,
    unique_pieces: DataFrame,
    num_shards: int,
    width: int,
    similarity: float,
) -> DataFrame:
    """Search each unique piece once, then align all its occurrences with the earliest matching sources."""
    probes = unique_pieces.selectExpr(
        "explode(asks) AS key", "kind", "latest_id AS id"
    ).withColumn("asks", lit(True))
    entries = probes.union(
        unique_pieces.selectExpr("explode(offers)", "kind", "doc_id", "false")
    )
    bounds = entries.groupBy("key").agg(
        F.min(when(~col("asks"), col("id"))).alias("low"),
        F.max(when(col("asks"), col("id"))).alias("high"),
    )
    eligible_entries = entries.join(bounds.filter("low < high"), "key").filter(
        "if(asks, id > low, id < high)"
    )
    search_input = eligible_entries.join(unique_pieces.drop("asks", "offers"), "kind")
    search_input = search_input.select(
        _shard("key", num_shards),
        "key",
        "asks",
        "kind",
        "id",
        "first",
        "shingles",
        "is_open",
    )
    matches = map_groups(
        search_input,
        "shard",
        partial(_find_earliest_matches, width, similarity),
        _MATCHES_SCHEMA,
    )

    earliest = matches.groupBy("kind", "offset").agg(
        F.min(struct("source_id", "source_start")).alias("source")
    )
    start = col("first") + col("offset")
    return (
        pieces.join(earliest, "kind")
        .filter("source.source_id < doc_id")
        .select(
            "doc_id",
            "source.source_id",
            (col("source.source_start") - start).alias("shift"),
            start.alias("at"),
        )
        .groupBy(
            "doc_id",
            "source_id",
            "shift",
            floor(col("at") / CANDIDATE_SPAN).alias("span"),
        )
        .agg(F.min("at").alias("first"), F.max("at").alias("last"))
        .drop("span")
    )


def _shingle_spans(shingle_words: int, width: int, rows: pa.Table) -> np.ndarray:
    """Return a span per shingle of an open or matched passage, with its offset in the concatenated texts as ``first``.

    Each passage state transition adds a span with the new state in ``hash_no`` and the start position in ``last``.
    """
    outcomes = defaultdict(list)
    for doc_id, text_hash, *runs in _iter_rows(
        rows.select([*KEY, "tried", "verified", "copied"]).drop_null()
    ):
        outcomes[doc_id, text_hash] += zip((_OPEN, _MATCHED, _COPY), runs)
    texts = sorted(
        {
            row
            for row in _iter_rows(rows.select([*KEY, "text"]).drop_null())
            if row[:2] in outcomes
        }
    )
    if not texts:
        return create_spans(key=np.empty(0))
    hashes, lengths = shingle_hashes([text for _, _, text in texts], shingle_words)
    doc_offsets = np.cumsum(lengths) - lengths
    states = np.full(len(hashes), _IDLE, np.int8)
    for row, offset in zip(texts, doc_offsets.tolist()):
        for state, boundaries in sorted(outcomes[row[:2]]):
            for start, end in zip(boundaries[::2], boundaries[1::2]):
                states[offset + start : offset + end] = state
    states[states == _COPY] = _IDLE
    doc_ids = np.array([row[0] for row in texts]).repeat(lengths)

    positions = np.flatnonzero(
        _sliding_sum(np.pad(states != _IDLE, (width - 1, 0)), width)
    )
    shingles = create_spans(
        key=hashes[positions].view(np.int64), doc_id=doc_ids[positions], first=positions
    )
    # A shingle repeated within a passage reduces the passage's set size, so it must not be masked.
    order = np.argsort(shingles["key"], kind="stable")
    shingles["is_shared"][order[1:]] = (np.diff(shingles["key"][order]) == 0) & (
        np.diff(positions[order]) < width
    )

    change_points = np.union1d(
        np.flatnonzero(np.diff(states, prepend=0)), doc_offsets[lengths > 0]
    )
    changes = create_spans(
        key=permute_hashes(change_points.astype(np.uint64), 0).view(np.int64)
        ^ doc_ids[change_points],
        doc_id=doc_ids[change_points],
        first=change_points,
        last=change_points - doc_offsets.repeat(lengths)[change_points],
        hash_no=states[change_points],
        is_shared=True,
    )
    return np.concatenate([shingles, changes])


def _build_pieces(width: int, similarity: float, stretches: np.ndarray) -> list:
    """Return ``_PIECES_SCHEMA`` columns for passages with enough shared shingles to reach the similarity threshold."""
    shingles = stretches.compress(stretches["hash_no"] == 0)
    changes = stretches.compress(stretches["hash_no"] != 0)
    changes = changes.take(np.argsort(changes["first"]))
    keys, first_indices, inverse = np.unique(
        shingles["key"], return_index=True, return_inverse=True
    )
    order = np.argsort(~shingles["source_id"][first_indices], kind="stable")
    keys = np.append(keys[order], _BLANK)
    ranks = -1 - np.arange(stretches["first"].max() + width + 1)
    ranks[shingles["first"]] = np.argsort(order)[inverse]

    starts = np.flatnonzero(
        _sliding_sum(ranks >= 0, width) >= similarity * width - _EPSILON
    )
    starts = starts[starts >= changes["first"][0]]
    change = changes.take(np.searchsorted(changes["first"], starts, "right") - 1)
    starts = starts[change["hash_no"] != _IDLE]
    change = change.compress(change["hash_no"] != _IDLE)
    local_starts = starts - change["first"] + change["last"]
    run_starts = np.flatnonzero(
        (np.diff(starts, prepend=-2) != 1) | (local_starts == 0)
    ).tolist()
    pieces = []
    for run_start, run_end in zip(run_starts, [*run_starts[1:], len(starts)]):
        for i in range(run_start, run_end, _STARTS_PER_PIECE):
            is_open = (
                change["hash_no"][i : min(i + _STARTS_PER_PIECE, run_end)] == _OPEN
            )
            piece_ranks = ranks[starts[i] :][: len(is_open) + width - 1]
            content = keys[np.maximum(piece_ranks, -1)].tobytes(), is_open.tobytes()
            prefixes = _prefix_filter_keys(
                np.sort(sliding_window_view(piece_ranks, width)),
                is_open,
                keys,
                similarity,
            )
            pieces.append(
                (int(change["doc_id"][i]), int(local_starts[i]), *content, *prefixes)
            )
    return _rows_to_columns(pieces, 6)


def _prefix_filter_keys(
    ranks: np.ndarray, is_open: np.ndarray, keys: np.ndarray, similarity: float
) -> tuple[list, list]:
    """Return the probe keys (``asks``) of the open passages and the index keys (``offers``) of all passages.

    The smaller of two similar sets needs a short prefix; the other needs a long one only if it is strictly larger.
    Keys are therefore tagged by case: equal sizes, smaller source, or smaller probe.
    """
    positions = np.cumsum(np.diff(ranks, prepend=ranks[:, :1]) != 0, axis=1)
    sizes = positions[:, -1:] + 1
    is_open = is_open[:, None]
    short_mask, long_mask = (
        (ranks >= 0) & (sizes - positions >= overlap_ratio * sizes - _EPSILON)
        for overlap_ratio in (2 * similarity / (1 + similarity), similarity)
    )
    small_mask = short_mask & (sizes < ranks.shape[1])

    def tag_keys(*masks: np.ndarray) -> list[int]:
        return sorted(
            {
                key ^ tag
                for tag, mask in enumerate(masks)
                for key in set(keys[ranks[mask]].tolist())
            }
        )

    return tag_keys(
        short_mask & is_open, long_mask & is_open, small_mask & is_open
    ), tag_keys(short_mask, small_mask, long_mask)


def _find_earliest_matches(
    width: int, similarity: float, _: int, meetings: pa.Table
) -> list:
    """Return ``_MATCHES_SCHEMA`` columns with the earliest similar source for each open passage and probe key."""
    by_key = defaultdict(lambda: ([], []))
    matches = []
    for key, is_probe, *piece in _iter_rows(
        meetings.select(["key", "asks", "id", "first", "shingles", "is_open", "kind"])
    ):
        by_key[key][is_probe].append(piece)
    for sources, probes in by_key.values():
        doc_ids, first_starts, contents, masks, piece_hashes = zip(
            *sorted(sources), *probes
        )
        counts = np.array(list(map(len, masks)))
        offsets = np.cumsum(counts) - counts
        piece_ids = np.arange(len(counts)).repeat(counts)
        hashes = np.frombuffer(b"".join(contents), np.int64)
        shingle_ids = np.where(
            hashes == _BLANK, 0, np.unique(hashes, return_inverse=True)[1] + 1
        ).astype(np.int32)
        sets = np.sort(
            sliding_window_view(shingle_ids, width)[
                np.arange(len(piece_ids)) + piece_ids * (width - 1)
            ]
        )
        is_duplicate = (np.diff(sets, prepend=0) == 0) & (sets != 0)
        sets[is_duplicate], sizes = 0, width - is_duplicate.sum(axis=1)
        source_ends = offsets[np.searchsorted(doc_ids[: len(sources)], doc_ids)]
        for probe in range(len(sources), len(counts)):
            probe_rows = offsets[probe] + np.flatnonzero(
                np.frombuffer(masks[probe], bool)
            )
            for probe_row, source_row in _first_similar(
                sets, sizes, probe_rows, source_ends[probe], similarity
            ):
                source = piece_ids[source_row]
                start = int(first_starts[source] + source_row - offsets[source])
                matches.append(
                    (
                        piece_hashes[probe],
                        int(probe_row - offsets[probe]),
                        doc_ids[source],
                        start,
                    )
                )
    return _rows_to_columns(matches, 4)


def _first_similar(
    sets: np.ndarray,
    sizes: np.ndarray,
    probe_rows: np.ndarray,
    end: int,
    similarity: float,
) -> Iterator[tuple[int, int]]:
    """Yield each matching probe row with its first similar row before ``end``. Shingle id 0 never matches."""
    vocabulary = np.union1d(sets[probe_rows], 0)
    probe_matrix = np.zeros((len(vocabulary), len(probe_rows)), np.float32)
    probe_matrix[
        np.searchsorted(vocabulary, sets[probe_rows]),
        np.arange(len(probe_rows))[:, None],
    ] = 1
    probe_matrix[0] = 0
    for start in range(0, end, _SOURCE_BATCH_SIZE):
        batch = slice(start, min(start + _SOURCE_BATCH_SIZE, end))
        shared = sets[batch] * np.isin(sets[batch], vocabulary, kind="table")
        min_overlap = (
            similarity / (1 + similarity) * (sizes[batch] + sizes[probe_rows].min())
            - _EPSILON
        )
        candidates = np.flatnonzero(np.count_nonzero(shared, axis=1) >= min_overlap)
        if not len(candidates):
            continue
        source_matrix = np.zeros((len(candidates), len(vocabulary)), np.float32)
        source_matrix[
            np.arange(len(candidates))[:, None],
            np.searchsorted(vocabulary, shared[candidates]),
        ] = 1
        overlap = (source_matrix @ probe_matrix).astype(np.int64)
        is_similar = (
            overlap / (sizes[start + candidates, None] + sizes[probe_rows] - overlap)
            >= similarity
        )
        is_matched = is_similar.any(axis=0)
        yield from zip(
            probe_rows[is_matched],
            start + candidates[is_similar.argmax(axis=0)[is_matched]],
        )
        probe_rows = probe_rows[~is_matched]
        probe_matrix = probe_matrix[:, ~is_matched]
        if not len(probe_rows):
            return


def _sliding_sum(values: np.ndarray, width: int) -> np.ndarray:
    prefix_sums = np.append(0, np.cumsum(values))
    return prefix_sums[width:] - prefix_sums[:-width]


def _iter_rows(table: pa.Table) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in table.columns))


def _rows_to_columns(rows: list[tuple], num_columns: int) -> list[list]:
    return [[row[column] for row in rows] for column in range(num_columns)]
