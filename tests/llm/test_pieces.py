import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from alertctl.llm.encoding import tokenizer_file
from alertctl.llm.pieces import PieceModel, decode_pieces, encode_pieces
from alertctl.llm.queries import PIECE_MODEL, document_pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    get_physical_plan,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)


def load_sentencepiece_proto():
    return sentencepiece_model_pb2.ModelProto.FromString(
        Path(tokenizer_file(PIECE_MODEL)).read_bytes()
    )


@pytest.fixture(scope="module", params=["merges", "unigram", "unigram without bytes"])
def models(request):
    """Return a PieceModel and its SentencePiece reference. Unigram variants use the public vocabulary with random scores."""
    proto = load_sentencepiece_proto()
    rng = random.Random(0)
    if request.param != "merges":
        proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
        for entry in proto.pieces:
            entry.score = -rng.randrange(16, 256) / 16
    if request.param == "unigram without bytes":
        proto.trainer_spec.byte_fallback = False
        del proto.pieces[3:259]
    return PieceModel(proto.SerializeToString()), SentencePieceProcessor(
        model_proto=proto.SerializeToString()
    )


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_file(PIECE_MODEL))


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.text("aeinrst  ▁=.-1\n\r\tß日🧪", max_size=40) | st.text(max_size=10),
        min_size=1,
        max_size=4,
    )
)
def test_encode_and_decode_match_sentencepiece(models, texts):
    model, reference = models
    encoded = model.encode(texts)
    assert encoded.to_pylist() == [reference.encode(text) for text in texts]
    assert model.decode(encoded) == [
        reference.decode(ids) if ids else "" for ids in encoded.to_pylist()
    ]


def test_common_prefix_is_searched_once(monkeypatch):
    model = PieceModel(load_sentencepiece_proto().SerializeToString())
    visited_chars = []
    original_forward = model._forward

    def forward_spy(stack, character):
        visited_chars.append(character)
        return original_forward(stack, character)

    monkeypatch.setattr(model, "_forward", forward_spy)
    model.encode(["interest internal interest", "inter"])
    assert "".join(visited_chars) == "▁inter" + "est" + "nal"


def test_corpus_encoding_matches_sentencepiece_and_round_trips(
    spark, small_data, library
):
    expected = {
        row["doc_id"]: library.encode(row["text"])
        for row in read_parquet_rows(small_data, "documents")
    }
    pieces_df = document_pieces(spark, small_data)
    assert collect_sorted(pieces_df) == [
        (doc_id, ids, len(ids), True) for doc_id, ids in sorted(expected.items())
    ]
    assert "Exchange" not in get_physical_plan(pieces_df)


def test_edge_case_texts_round_trip(any_spark, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "one",
        generate_text(1, 50_000),
        "ab" * 20_000,
        " " * 100,
        "a literal ▁ mark",
    ]
    docs = with_conflicting_columns(documents(any_spark, texts), "piece_ids", "decoded")
    rows = collect_sorted(
        decode_pieces(
            encode_pieces(docs, tokenizer_file(PIECE_MODEL)),
            tokenizer_file(PIECE_MODEL),
        )
    )
    assert [row.piece_ids for row in rows] == [
        library.encode(text or "") for text in texts
    ]
    assert [row.decoded for row in rows] == [
        (text or "").replace("▁", " ") for text in texts
    ]
    assert [row.doc_id for row in rows if not row.round_trip] == [len(texts) - 1]
    assert {row.annotation for row in rows} == {"extra"}


def test_decode_handles_null_empty_and_invalid_ids(spark, library):
    truncated_utf8_ids = [
        1,
        *library.encode("cut"),
        *(library.piece_to_id(f"<0x{byte:X}>") for byte in "日".encode()[:2]),
        2,
    ]
    encoded = [None, [], truncated_utf8_ids, [None, -1, 32_000], []]
    encoded_df = spark.createDataFrame(
        enumerate(encoded), "doc_id int, piece_ids array<int>"
    )
    decoded = [
        row.decoded
        for row in collect_sorted(
            decode_pieces(encoded_df.coalesce(1), tokenizer_file(PIECE_MODEL))
        )
    ]
    assert decoded == ["", "", library.decode(truncated_utf8_ids), " ⁇ " * 3, ""]


def test_invalid_utf8_bytes_are_replaced(spark, library):
    docs = spark.range(1).select(unhex(lit("61FF62")).cast("string").alias("text"))
    assert encode_pieces(docs, tokenizer_file(PIECE_MODEL)).select("piece_ids").first()[
        0
    ] == library.encode("a�b")


def test_rejects_model_with_pieces_spanning_words():
    proto = load_sentencepiece_proto()
    proto.pieces.add(piece="of▁the")
    with pytest.raises(ValueError, match="span words"):
        PieceModel(proto.SerializeToString())


def test_empty_input_returns_no_rows(spark):
    assert (
        encode_pieces(documents(spark, []), tokenizer_file(PIECE_MODEL)).collect() == []
    )
