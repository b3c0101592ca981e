"""SentencePiece encoding via a lookup table of the corpus's distinct chunks, and decoding.

A chunk is a word with its leading whitespace markers. As long as no piece crosses a chunk boundary, a text's
token ids are the concatenation of its chunks' ids, so each distinct chunk is tokenised only once per corpus.
The most frequent chunks, which would be hot join keys, are broadcast. Rare chunks are joined to the documents
that contain them and then merged with the common chunks in their original order.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    floor,
    length,
    lit,
    log2,
    sort_array,
    struct,
)
from sentencepiece import SentencePieceProcessor

from tillwatch.llm import varints
from tillwatch.llm.batches import BATCH_BYTES, SLICE_BYTES, map_slices, apply_batch_udf
from tillwatch.llm.documents import KEY, key_columns, text_bytes
from tillwatch.operators.joins import lookup_join
from tillwatch.storage.scratch import materialize

# Converts each list of token ids in a batch to a string.
BatchDecoder = Callable[[pa.Array], list[str]]

_SPACE_MARKER = "▁"
# Contains characters that a normalising model would change or a model without byte fallback would merge.
_VALIDATION_TEXT = "  A ﬁne\tday,\n\n① is   not▁here \n ǅ\U000e0041\U000e0042 "
# Worker memory overhead per common chunk, on top of its bytes and ids: offsets and a hash table slot.
_ENTRY_BYTES = 48
# The hash table is rebuilt for every slice, so use whole batches as slices.
_LOOKUP_BYTES = 2 * BATCH_BYTES


def load_model(path: str | Path) -> SentencePieceProcessor:
    """Load a model from a local file. It must not normalise text or have pieces that cross chunk boundaries."""
    model = SentencePieceProcessor(model_proto=Path(path).read_bytes())
    pieces = map(model.id_to_piece, range(model.get_piece_size()))
    if any(
        _SPACE_MARKER in piece.lstrip(_SPACE_MARKER)
        or ("\n" in piece and len(piece) > 1)
        for piece in pieces
    ):
        raise ValueError(
            f"{path} has pieces that cross white space, so its texts cannot be encoded by chunks."
        )
    packed_ids = b"".join(
        _encode_chunks(model, _split_chunks([_VALIDATION_TEXT.encode()]).flatten())
    )
    if np.frombuffer(packed_ids, _id_type(model)).tolist() != model.encode(
        _VALIDATION_TEXT
    ):
        raise ValueError(
            f"{path} rewrites white space, so its texts cannot be encoded by chunks."
        )
    return model


def encode(
    docs: DataFrame,
    model: SentencePieceProcessor,
    broadcast_bytes: int = 64 << 20,
    **derived_columns: BatchDecoder,
) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``, identical to calling ``model.encode`` on the full text.

    ``broadcast_bytes`` caps the per-worker size of the broadcast chunk table and does not affect the result.
    ``derived_columns`` maps extra column names to functions of the ids, such as one from ``make_decoder``.
    They are computed in the same pass, which avoids a second Python worker.

    Every row is encoded regardless of its id, including duplicates. Null or empty text yields no token ids.
    Other columns are ignored, and empty input returns an empty DataFrame.
    """
    docs = docs.select(*key_columns(), text_bytes().alias("text"))
    chunk_table = materialize(build_chunk_table(docs, model))
    common, rare_table = _split_by_frequency(chunk_table, broadcast_bytes)
    common = docs.sparkSession.sparkContext.broadcast(common)

    rare_schema = "doc_id long, text_hash long, place int, chunk binary"
    rare_chunks = map_slices(
        docs, partial(_rare_chunks, common), rare_schema, _LOOKUP_BYTES
    )
    ids_agg = sort_array(collect_set(struct("place", "ids")))["ids"]
    rare_ids = materialize(
        lookup_join(rare_chunks, rare_table, ["chunk"])
        .groupBy(*KEY)
        .agg(ids_agg.alias("rare_ids"))
    )
    id_type = _id_type(model)

    def assemble_rows(
        doc_ids: pa.Array, sizes: pa.Array, ranks: pa.Array, rare: pa.Array
    ) -> Iterator[tuple]:
        for rows in _batch_by_text_size(sizes):
            ids = _assemble_token_ids(
                common.value, id_type, varints.unpack(ranks.take(rows)), rare.take(rows)
            )
            yield doc_ids.take(rows), ids, *(
                derive(ids) for derive in derived_columns.values()
            )

    ranks_schema = "doc_id long, text_hash long, size long, ranks binary"
    chunk_ranks = map_slices(
        docs, partial(_encode_chunk_ranks, common), ranks_schema, _LOOKUP_BYTES
    )
    joined = lookup_join(chunk_ranks, rare_ids, KEY, "left").select(
        "doc_id", "size", "ranks", "rare_ids"
    )
    output_schema = ", ".join(
        ["doc_id long, ids array<int>", *(f"{name} string" for name in derived_columns)]
    )
    return map_slices(joined, assemble_rows, output_schema)


def decode(encoded: DataFrame, model: SentencePieceProcessor) -> DataFrame:
    """Add a ``decoded`` column by applying ``model.decode`` to each row's ``ids``.

    Null ids are skipped, and a null or empty list decodes to an empty string. An existing ``decoded`` column is
    overwritten; all other columns are preserved.
    """
    return encoded.withColumn(
        "decoded",
        apply_batch_udf(make_decoder(encoded.sparkSession, model), "string", "ids"),
    )


def make_decoder(spark: SparkSession, model: SentencePieceProcessor) -> BatchDecoder:
    """Broadcast the model and return a function that decodes batches of token ids on executors."""
    broadcast_model = spark.sparkContext.broadcast(model)

    def decode_batch(batch: pa.Array) -> list[str]:
        return [
            (
                broadcast_model.value.decode(ids.values.drop_null().to_numpy())
                if ids.is_valid
                else ""
            )
            for ids in batch
        ]

    return decode_batch


def build_chunk_table(docs: DataFrame, model: SentencePieceProcessor) -> DataFrame:
    """Return each distinct ``chunk`` with its occurrence count (``uses``) and packed token ``ids``."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def count_chunks(texts: pa.Array) -> Iterator[tuple]:
        yield _split_chunks(texts.to_pylist()).flatten().value_counts().flatten()

    counts = map_slices(
        docs.select(col("text").cast("binary")),
        count_chunks,
        "chunk binary, uses long",
        _LOOKUP_BYTES,
    )
    ids = apply_batch_udf(
        lambda chunks: _encode_chunks(broadcast_model.value, chunks), "binary", "chunk"
    )
    return (
        counts.groupBy("chunk").agg(F.sum("uses").alias("uses")).withColumn("ids", ids)
    )


def _split_chunks(texts: Iterable[bytes | None]) -> pa.ListArray:
    """Split each text into chunks, starting one at every run of spaces and every newline, which no piece spans.

    The model prepends a space marker to non-empty text and treats a literal marker as a space.
    """
    prefixed = [
        b" " + text.replace(_SPACE_MARKER.encode(), b" ") if text else b""
        for text in texts
    ]
    buffer = np.frombuffer(b"".join([*prefixed, b" "]), np.uint8)
    text_starts = np.cumsum([0, *map(len, prefixed)])
    is_space = buffer == ord(" ")
    is_chunk_start = buffer == ord("\n")
    is_chunk_start[1:] |= is_space[1:] > is_space[:-1]
    is_chunk_start[text_starts] = True
    starts = np.flatnonzero(is_chunk_start).astype(np.int32)
    chunks = pa.Array.from_buffers(
        pa.binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(buffer)]
    )
    return pa.ListArray.from_arrays(np.searchsorted(starts, text_starts), chunks)


def _id_type(model: SentencePieceProcessor) -> str:
    return "<u2" if model.get_piece_size() <= 1 << 16 else "<u4"


def _encode_chunks(model: SentencePieceProcessor, chunks: pa.Array) -> list[bytes]:
    """Encode each chunk as packed ids. A newline prefix absorbs the model's leading marker; both are stripped."""
    prefix_length = len(model.encode("\n"))
    id_type = _id_type(model)
    encoded = model.encode(
        [b"\n" + chunk for chunk in chunks.to_pylist()], num_threads=1
    )
    return [np.array(ids[prefix_length:], id_type).tobytes() for ids in encoded]


def _split_by_frequency(
    chunk_table: DataFrame, max_bytes: int
) -> tuple[pa.Table, DataFrame]:
    """Return the most frequent chunks that fit in ``max_bytes``, collected by descending count, and the rest."""
    frequency_bucket = floor(8 * log2("uses"))
    size_bytes = F.sum(length("chunk") + length("ids") + _ENTRY_BYTES)
    is_common, total_bytes = lit(False), 0
    for bucket, bucket_bytes in sorted(
        chunk_table.groupBy(frequency_bucket).agg(size_bytes).collect(), reverse=True
    ):
        total_bytes += bucket_bytes
        if total_bytes <= max_bytes:
            is_common = frequency_bucket >= bucket
    common = chunk_table.filter(is_common).toArrow().sort_by([("uses", "descending")])
    return common.drop_columns("uses").combine_chunks(), chunk_table.filter(
        ~is_common
    ).drop("uses")


def _rare_chunks(
    common: Broadcast, doc_ids: pa.Array, text_hashes: pa.Array, texts: pa.Array
) -> Iterator[tuple]:
    """Yield the chunks missing from the broadcast table, numbered sequentially within each document."""
    chunks = _split_chunks(texts.to_pylist())
    is_rare = pc.invert(pc.is_in(chunks.values, common.value["chunk"]))
    row_indices = chunks.value_parent_indices().filter(is_rare).to_numpy()
    positions = np.arange(len(row_indices)) - np.searchsorted(row_indices, row_indices)
    yield doc_ids.take(row_indices), text_hashes.take(
        row_indices
    ), positions, chunks.values.filter(is_rare)


def _encode_chunk_ranks(
    common: Broadcast, doc_ids: pa.Array, text_hashes: pa.Array, texts: pa.Array
) -> Iterator[tuple]:
    """Yield each text's size and chunk frequency ranks (0 for rare chunks), to be shuffled instead of the text."""
    chunks = _split_chunks(texts.to_pylist())
    ranks = (
        pc.index_in(chunks.values, common.value["chunk"]).fill_null(-1).to_numpy() + 1
    )
    yield doc_ids, text_hashes, pc.binary_length(texts), varints.pack(
        pa.ListArray.from_arrays(chunks.offsets, ranks)
    )


def _batch_by_text_size(sizes: pa.Array) -> list[np.ndarray]:
    """Split row indices into batches of about ``SLICE_BYTES`` of original text, regardless of encoded size."""
    return np.split(
        np.arange(len(sizes)),
        np.flatnonzero(np.diff(np.cumsum(sizes.to_numpy()) // SLICE_BYTES)) + 1,
    )


def _assemble_token_ids(
    common: pa.Table, id_type: str, ranks: pa.ListArray, rare_ids: pa.Array
) -> pa.Array:
    """Look up the common chunks' ids by rank and fill the remaining positions with ``rare_ids`` in order."""
    indices = ranks.values.to_numpy() - 1
    lookup = pa.concat_arrays([*common["ids"].chunks, rare_ids.flatten()])
    indices[indices < 0] = np.arange(len(common), len(lookup))
    packed_ids = pc.binary_join(
        pa.ListArray.from_arrays(ranks.offsets, lookup.take(indices)), b""
    )
    return pa.array(
        [np.frombuffer(ids, id_type) for ids in packed_ids.to_pylist()]
    ).cast(pa.list_(pa.int32()))
