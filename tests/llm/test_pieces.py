"""Test the Viterbi encoder and the decoder for SentencePiece parity and lossless round trips."""

from __future__ import annotations

import random
import struct
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from spokehouse.llm.piece_model import PieceModel
from spokehouse.llm.pieces import decode_ids, decode_pieces, encode_pieces, encode_texts
from spokehouse.llm.tokenizer_files import tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_invalid_utf8_document,
    make_documents,
    extras_survive,
    generate_text,
    with_clashing_columns,
)


@cache
def bpe_model() -> PieceModel:
    return PieceModel(tokenizer_path().read_bytes())


def make_unigram_model(with_bytes: bool, piece_type: int = 1) -> bytes:
    """Build a small serialized unigram model with synthetic pieces and scores."""

    def pack(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def pack_piece(text: str, score: float, type_id: int) -> bytes:
        return pack(
            1,
            pack(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, type_id]),
        )

    rng = random.Random(7)
    vocab = "▁ a b c ▁a ab bc ca abc ▁ab cab bca éa ▁abca".split()
    pieces = [
        pack_piece("<unk>", 0, 2),
        pack_piece("<s>", 0, 3),
        pack_piece("</s>", 0, 3),
    ]
    pieces += [
        pack_piece(text, -rng.randrange(64, 512) / 64, piece_type) for text in vocab
    ]
    pieces += [pack_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256) if with_bytes]
    return (
        b"".join(pieces)
        + pack(2, b"\x18\x01\x98\x02" + bytes([with_bytes]))
        + pack(3, pack(1, b"identity"))
    )


def assert_matches_sentencepiece(model: PieceModel, texts: list[str]) -> None:
    ids = encode_texts(model, pa.array(texts, pa.string()))
    expected = [model.processor.encode(text) for text in texts]
    assert ids.to_pylist() == expected
    assert decode_ids(model, ids).to_pylist() == [
        model.processor.decode(token_ids) for token_ids in expected
    ]


@settings(max_examples=300, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(st.text() | st.text(" ▁aet\r\n;)=-*", max_size=60), max_size=6))
def test_arbitrary_text_matches_sentencepiece(texts):
    assert_matches_sentencepiece(bpe_model(), texts)


def test_single_and_concatenated_pieces_match_sentencepiece():
    model, rng = bpe_model(), random.Random(1)
    pieces = [
        model.processor.id_to_piece(piece_id) for piece_id in range(len(model.scores))
    ]
    concatenated = ["".join(rng.choices(pieces, k=4)) for _ in range(20_000)]
    char_runs = [char * length + "x" for char in " =-.*a" for length in range(70)]
    long_words = [
        "".join(rng.choices("aeinrst", k=length)) for length in (17, 40, 1000, 140_000)
    ]
    assert_matches_sentencepiece(model, pieces + concatenated + char_runs + long_words)


@pytest.mark.parametrize("with_bytes", [False, True])
def test_unigram_model_selects_most_probable_segmentation(with_bytes):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices("aabbcc  é?", k=rng.randrange(25))) for _ in range(3000)
    ]
    texts += [rng.choice(["é", "a", "ca"]) + "bca" * length for length in range(3, 60)]
    assert_matches_sentencepiece(PieceModel(make_unigram_model(with_bytes)), texts)


def test_rejects_user_defined_pieces():
    with pytest.raises(ValueError, match="user-defined"):
        PieceModel(make_unigram_model(False, piece_type=4))


def test_edge_case_and_long_texts_round_trip(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(500_000, 1),
        "a" * 200_000,
    ]
    encoded_df = encode_pieces(
        with_clashing_columns(make_documents(spark, texts), "ids", "N_Tokens"),
        tokenizer_path(),
    )
    rows = (
        decode_pieces(encoded_df, tokenizer_path(), text="decoded")
        .orderBy("doc_id")
        .collect()
    )
    assert [row.decoded for row in rows] == [text or "" for text in texts]
    assert [row.ids for row in rows] == [
        bpe_model().processor.encode(text or "") for text in texts
    ]
    assert all(
        row.round_trips and row.n_tokens == len(row.ids) and extras_survive(row)
        for row in rows
    )


def test_flags_texts_that_do_not_round_trip(spark):
    df = encode_pieces(
        make_documents(spark, ["a▁b"]).union(make_invalid_utf8_document(spark)),
        tokenizer_path(),
    )
    assert dict(df.select("doc_id", "round_trips").collect()) == {0: False, 1: True}
    assert encode_pieces(make_documents(spark, []), tokenizer_path()).collect() == []


def test_decodes_null_special_and_invalid_ids(spark):
    word_id, byte_id = (
        bpe_model().processor.piece_to_id(piece) for piece in ("▁the", "<0xC3>")
    )
    id_lists = [
        None,
        [],
        [1, word_id, word_id, 2],
        [byte_id],
        [word_id, None, -1, 10**6],
    ]
    decoded_df = decode_pieces(
        spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>"),
        tokenizer_path(),
    )
    assert [row.text for row in decoded_df.collect()] == [
        "",
        "",
        "the the",
        "�",
        "the" + " ⁇ " * 3,
    ]
