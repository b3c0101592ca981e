"""Find and remove passages that are near-duplicates of a passage in an earlier document.

1. ``compact_windows`` computes the min-hashes of all passages. Only those shared by multiple documents are kept.
2. Interval joins intersect a document's windows across hash functions. Each intersection is a span of
   passages that have several min-hashes in common, and those min-hashes together form its key.
3. Each span is aligned with the earliest span with the same key, so the number of candidates is linear
   rather than quadratic in the number of documents that share a passage.
4. Each candidate passage is verified by the Jaccard similarity of its shingles.
5. Passages that do not match the earliest span may still duplicate each other. Steps 3 and 4 are rerun
   for them, with a digest of all their shingles as the key.
6. Passages that remain unmatched may be near-duplicates of any later span with the same key, matched or not.
   ``find_missed_candidates`` finds these with an exact similarity join, and they are verified as in step 4.
"""

from contextlib import ExitStack
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_set,
    count_if,
    explode,
    inline_outer,
    isnull,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from tillwatch.llm.batches import apply_row_udf
from tillwatch.llm.compact_windows import compact_windows, intersect_windows
from tillwatch.llm.documents import (
    KEY,
    annotate,
    select_docs_with_id,
    key_columns,
    text_bytes,
)
from tillwatch.llm.hidden_repeats import find_missed_candidates
from tillwatch.llm.passage_check import (
    CANDIDATE_SPAN,
    SOURCE_KEY,
    verify_candidates,
    shingle_pages,
)
from tillwatch.llm.shingles import word_spans
from tillwatch.llm.stretches import (
    PACKED_SPANS_SCHEMA,
    create_spans,
    packed,
    find_duplicate_spans,
    unpack_spans,
)
from tillwatch.operators.joins import build_bloom_filter, union_by_name
from tillwatch.storage.scratch import materialize, materialized

_CANDIDATES_SCHEMA = "doc_id long, source_id long, shift int, first int, last int"
_REMOVAL_SCHEMA = "struct<text: string, spans: array<struct<start: int, end: int>>>"


def find_repeated_passages(
    docs: DataFrame,
    passage_words: int = 50,
    shingle_words: int = 5,
    similarity: float = 0.8,
    hashes: int = 5,
    min_shared: int = 2,
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Find passages that duplicate a passage in a document with a smaller id.

    The output columns are ``KEY``, ``start``, ``end``, ``SOURCE_KEY``, ``source_start`` and ``similarity``.

    Two passages of ``passage_words`` words match if their shingle sets, after ASCII lower-casing, have at least
    the given Jaccard ``similarity``. Consecutive matches are merged into one row, trimmed to the shingles shared
    with the source, and the ``similarity`` column holds their minimum. Positions are 0-based word offsets
    with an exclusive end. Rows for the same document may overlap.

    Passages are candidates if they share ``min_shared`` of ``hashes`` min-hashes; the defaults give 99.3% recall
    at a similarity of 0.8. An exact duplicate is always found unless it contains a repeated shingle. Each
    task processes about ``shard_bytes`` of text at a time, which does not affect the result.

    Texts are searched in full. Null, empty and too-short texts have no passages, and rows with a null id are
    excluded. Rows with the same id never match each other. Other columns are ignored. Empty input gives empty output.
    """
    if not (
        0 < shingle_words <= passage_words
        and 0 < min_shared <= hashes
        and similarity > 0
    ):
        raise ValueError(
            "A passage must hold a shingle, min_shared lie from 1 to hashes, and similarity above 0."
        )
    docs = select_docs_with_id(docs)
    width = passage_words - shingle_words + 1
    num_shards = (
        docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // shard_bytes + 1
    shard = pmod(xxhash64("doc_id"), lit(num_shards)).cast("int").alias("shard")

    def intersect(windows: pa.Table) -> np.ndarray:
        return intersect_windows(hashes, min_shared, unpack_spans(windows))

    texts = (
        docs.select(shard, "doc_id", text_bytes().alias("text"))
        .repartition("shard")
        .distinct()
    )
    windows = find_duplicate_spans(
        texts,
        num_shards,
        partial(compact_windows, shingle_words, width, hashes),
        packed,
        PACKED_SPANS_SCHEMA,
    )
    with ExitStack() as stack:

        def materialize_scoped(df: DataFrame) -> DataFrame:
            return stack.enter_context(materialized(df))

        with materialized(windows) as windows:
            candidates = materialize_scoped(
                find_duplicate_spans(
                    windows,
                    num_shards,
                    intersect,
                    _align_candidates,
                    _CANDIDATES_SCHEMA,
                )
            )
        candidate_docs = build_bloom_filter(
            candidates.select(explode(array("doc_id", "source_id")).alias("doc_id"))
        )(docs)
        pages = materialize_scoped(
            shingle_pages(candidate_docs.distinct(), shingle_words, width)
        )
        results = materialize_scoped(
            verify_candidates(candidates, pages, width, similarity)
        )
        misses = results.filter(size("missed") > 0).select(
            shard, "doc_id", "missed", "digests"
        )
        exact_candidates = find_duplicate_spans(
            misses,
            num_shards,
            partial(_spans_by_digest, width),
            _align_candidates,
            _CANDIDATES_SCHEMA,
        )
        exact_candidates = materialize_scoped(
            exact_candidates.filter("doc_id != source_id")
        )
        results = results.union(
            materialize_scoped(
                verify_candidates(exact_candidates, pages, width, similarity)
            )
        )
        missed_candidates = find_missed_candidates(
            candidate_docs, results, num_shards, shingle_words, width, similarity
        )
        results = results.union(
            verify_candidates(missed_candidates, pages, width, similarity)
        )
        matches = results.select(
            *KEY, *SOURCE_KEY, "shift", inline_outer("matches")
        ).dropna()
        return materialize(
            _merge_overlapping_matches(
                matches.withColumn("end", col("end") + shingle_words - 1)
            )
        )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the passages found by ``find_repeated_passages`` from each ``text``.

    Adds ``cut_spans``, the removed ranges as code point offsets in the original text, and ``is_source``, which flags
    documents that later ones duplicate. Overlapping or adjacent passages are merged, and surrounding whitespace is
    kept. All rows are preserved, and null text stays null. Other columns are preserved unless their names collide
    with the two new ones.
    """
    duplicate_ranges = passages.select(*KEY, array("start", "end").alias("range"))
    ranges_and_sources = union_by_name(
        duplicate_ranges, passages.select(*SOURCE_KEY).toDF(*KEY)
    )
    by_doc = ranges_and_sources.groupBy(*KEY).agg(
        sort_array(collect_set("range")).alias("ranges"),
        bool_or(isnull("range")).alias("is_source"),
    )
    removal = apply_row_udf(
        _remove_word_ranges, _REMOVAL_SCHEMA, make_valid_utf8("doc.text"), "ranges"
    )
    annotated = annotate(
        docs,
        by_doc,
        key_columns(),
        {"cut_spans": removal, "is_source": col("is_source").eqNullSafe(True)},
    )
    return annotated.withColumns(
        {"text": col("cut_spans.text"), "cut_spans": col("cut_spans.spans")}
    )


def _align_candidates(stretches: np.ndarray) -> list[pa.ChunkedArray]:
    """Build candidates by aligning each span's pivot with that of the earliest span with the same key."""
    fields = {
        name: stretches[name] for name in ("doc_id", "source_id", "first", "last")
    }
    shifts = stretches["anchor"] - stretches["pivot"]
    table = pa.table(
        fields | {"shift": shifts, "span": stretches["first"] // CANDIDATE_SPAN}
    )
    later_spans = table.filter(
        (fields["doc_id"] != fields["source_id"]) | (shifts != 0)
    )
    grouped = later_spans.group_by(
        ["doc_id", "source_id", "shift", "span"], use_threads=False
    )
    merged = grouped.aggregate([("first", "min"), ("last", "max")])
    return merged.select(
        ["doc_id", "source_id", "shift", "first_min", "last_max"]
    ).columns


def _spans_by_digest(width: int, misses: pa.Table) -> np.ndarray:
    """Return spans for the unmatched passages, keyed by digest.

    Of identical passages starting in the same ``width``-sized bucket, only the first and last are kept, since they
    cover those in between.
    """
    doc_ids = misses["doc_id"].to_numpy().repeat(pc.list_value_length(misses["missed"]))
    starts, digests = (
        pc.list_flatten(misses[name]).to_numpy() for name in ("missed", "digests")
    )
    spans = create_spans(
        key=digests, doc_id=doc_ids, pivot=starts, first=starts, last=starts
    )
    spans = spans.take(np.lexsort((starts, digests, doc_ids)))
    is_boundary = np.diff([spans["doc_id"], spans["key"], spans["first"] // width]).any(
        axis=0
    )
    return spans.compress(np.append(True, is_boundary) | np.append(is_boundary, True))


def _merge_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Merge overlapping matches that have the same document, source and shift."""
    alignment_key = [*KEY, *SOURCE_KEY, "shift"]
    window = Window.partitionBy(*alignment_key).orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        matches.withColumn("opens", col("start") > prev_max_end)
        .withColumn("passage_no", count_if("opens").over(window))
        .groupBy(*alignment_key, "passage_no")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.min("similarity").alias("similarity"),
        )
        .selectExpr(
            *KEY,
            "start",
            "end",
            *SOURCE_KEY,
            "start + shift AS source_start",
            "similarity"
        )
    )


def _remove_word_ranges(whole: str | None, ranges: list[list[int]] | None) -> tuple:
    """Remove the sorted word ranges and return the remaining text and the removed spans as code point offsets."""
    if not ranges:
        return whole, []
    merged = [ranges[0]]
    for start, end in ranges[1:]:
        if start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    word_offsets = word_spans(np.frombuffer(whole.encode("utf-32-le"), "<u4"))
    spans = [
        (word_offsets[start, 0], word_offsets[end - 1, 1]) for start, end in merged
    ]
    boundaries = [0, *(boundary for span in spans for boundary in span), len(whole)]
    return (
        "".join(
            whole[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        ),
        spans,
    )
