import hashlib
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest

from tests.llm.support import make_df, random_text, read_rows
from tests.support import assert_same_rows
from tillwatch.llm import pieces, varints
from tillwatch.llm.pieces import build_chunk_table, decode, encode, load_model
from tillwatch.llm.queries import PIECE_MODEL, token_digests


@pytest.fixture(scope="module")
def model_path() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


@pytest.fixture(scope="module")
def model(model_path):
    return load_model(model_path)


def test_sample_matches_sentencepiece(spark, sample, model):
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = {
        row["doc_id"]: model.encode(row["text"])
        for row in read_rows(sample, "documents")
    }
    expected = [
        (n, len(ids), sha256(",".join(map(str, ids))), sha256(model.decode(ids)))
        for n, ids in encoded.items()
    ]
    assert_same_rows(token_digests(spark, sample), expected)


@pytest.mark.parametrize("broadcast_bytes", [0, 20_000, 1 << 30])
def test_edge_case_texts_match_sentencepiece_for_any_broadcast_limit(
    spark, model, broadcast_bytes
):
    rng = random.Random(1)
    fragments = [
        *" \n\t▁\x00\xa0é🦤",
        "  ",
        " " * 17,
        "\r\n",
        "the",
        "ing",
        "<s>",
        "<0x0A>",
        "12",
    ]
    texts = [None, "", " ", "\n", random_text(1, 60_000), "x" * 50_000]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1500)
    ]
    rows = sorted(
        decode(
            encode(make_df(spark, enumerate(texts)), model, broadcast_bytes), model
        ).collect()
    )
    for text, row in zip(texts, rows, strict=True):
        assert row.ids == model.encode(text or "") and row.decoded == model.decode(
            row.ids
        )
        assert row.decoded == (text or "").replace("▁", " ")


def test_highly_compressible_texts_are_unpacked_in_slices(spark, model, monkeypatch):
    monkeypatch.setattr(pieces, "SLICE_BYTES", 1000)
    for texts in (["la " * (50 * n) for n in range(20)], ["", ""]):
        assert_same_rows(
            encode(make_df(spark, enumerate(texts)), model),
            enumerate(model.encode(texts)),
        )


@pytest.mark.parametrize(
    ("lists", "sizes"),
    [
        ([], []),
        ([[], []], [0, 0]),
        ([[0]], [1]),
        ([[0, 127], [], [128, 16383], [16384, 2**31 - 1]], [2, 0, 4, 8]),
    ],
)
def test_varints_use_one_byte_per_seven_bits_and_round_trip(lists, sizes):
    packed = varints.pack(pa.array(lists, pa.list_(pa.int32())))
    assert (
        list(map(len, packed.to_pylist())) == sizes
        and varints.unpack(packed).to_pylist() == lists
    )


def test_chunk_table_has_one_row_per_distinct_chunk(spark, model):
    chunks_df = build_chunk_table(
        make_df(spark, [(1, "to be\nor  be"), (2, "be"), (3, None)]), model
    )
    assert_same_rows(
        chunks_df.select("chunk", "uses"),
        [(b" to", 1), (b" be", 2), (b"\nor", 1), (b"  be", 1)],
    )


def test_handles_null_ids_duplicate_rows_column_collisions_and_empty_input(
    spark, model
):
    rows = [
        (None, "no id"),
        (None, "none either"),
        (1, "twice over"),
        (1, "twice over"),
        (1, "same id"),
    ]
    encoded_df = encode(
        make_df(spark, rows, extra=("ids", "chunk", "text_hash")),
        model,
        broadcast_bytes=0,
    )
    assert_same_rows(
        encoded_df, [(doc_id, model.encode(text)) for doc_id, text in rows]
    )
    ids_df = make_df(
        spark,
        [(None,), ([],), ([None, *model.encode("a b")],)],
        "ids array<int>",
        extra=("decoded",),
    )
    assert_same_rows(decode(ids_df, model).select("decoded"), [("",), ("",), ("a b",)])
    assert decode(encode(make_df(spark, []), model), model).collect() == []


def test_rejects_model_with_pieces_spanning_whitespace(model_path, tmp_path):
    # Build an invalid model by replacing one piece with another of the same length.
    invalid_model = model_path.read_bytes().replace(
        "▁because".encode(), "be▁cause".encode()
    )
    (tmp_path / "crossing.model").write_bytes(invalid_model)
    with pytest.raises(ValueError, match="cross white space"):
        load_model(tmp_path / "crossing.model")
