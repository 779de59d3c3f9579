import math
import os
import random
import struct
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy import frombuffer, uint8

from tests.helpers import table, values
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tidewatch.llm.piece_model import PieceKind, Piece, PieceModel
from tidewatch.llm.queries import DEFAULT_VOCABULARY, document_pieces
from tidewatch.llm.trie import DoubleArrayTrie
from tidewatch.llm.unigram import UNKNOWN_TEXT, UnigramTokenizer

BASE_PIECES = [
    Piece("<unk>", 0.0, PieceKind.UNKNOWN),
    Piece("<s>", 0.0, PieceKind.CONTROL),
    *(Piece(f"<0x{byte:02X}>", 0.0, PieceKind.BYTE) for byte in range(256)),
]


def make_toy_model(scores, dummy_prefix=True):
    return PieceModel(
        [*BASE_PIECES, *(Piece(*entry) for entry in scores.items())], dummy_prefix
    )


def serialize_unigram_model(model):
    """Serialize ``model`` as a SentencePiece protobuf with byte fallback enabled and whitespace preserved."""

    def encode_bytes_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(piece):
        return encode_bytes_field(1, piece.text.encode()) + struct.pack(
            "<BfBB", 0x15, piece.score, 0x18, piece.kind
        )

    specs = encode_bytes_field(2, b"\x18\x01\x98\x02\x01") + encode_bytes_field(
        3, bytes([0x18, model.dummy_prefix, 0x20, 0])
    )
    return (
        b"".join(encode_bytes_field(1, encode_piece(piece)) for piece in model.pieces)
        + specs
    )


def encode(spark, model, texts):
    encoded = UnigramTokenizer(model).encode_documents(
        documents(spark, enumerate(texts))
    )
    ids, round_trips = zip(*values(encoded, "token_ids", "round_trip", by="doc_id"))
    assert all(round_trips)
    return list(ids)


@pytest.fixture(scope="module")
def public_model():
    return PieceModel.read(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))


@settings(deadline=None, database=None)
@given(st.sets(st.text("a\0ÿ", min_size=1, max_size=4)), st.text("a\0ÿ", max_size=20))
def test_trie_finds_all_key_occurrences(keys, text):
    entries = {key.encode("latin-1"): index for index, key in enumerate(keys)}
    data = text.encode("latin-1")
    matches = DoubleArrayTrie.build(entries).matches(frombuffer(data, uint8))
    occurrences = [
        (pos, key)
        for key in entries
        for pos in range(len(data))
        if data.startswith(key, pos)
    ]
    assert sorted(zip(*matches)) == sorted(
        (pos, pos + len(key), entries[key]) for pos, key in occurrences
    )


def test_selects_most_likely_segmentation_with_byte_fallback(spark):
    model = make_toy_model(
        {
            "▁": -2,
            "a": -5,
            "b": -5,
            "c": -9,
            "▁ab": -3,
            "▁a": -3,
            "bc": -3,
            "aa": -4,
            "▁b": -7,
        }
    )
    pieces = [
        [model.pieces[n].text for n in ids]
        for ids in encode(spark, model, ["abc", "é", "b", "▁", "<s>"])
    ]
    assert pieces == [
        ["▁a", "bc"],
        ["▁", "<0xC3>", "<0xA9>"],
        ["▁b"],
        ["▁", "<0xE2>", "<0x96>", "<0x81>"],
        ["▁", "<0x3C>", "<0x73>", "<0x3E>"],
    ]


@pytest.mark.parametrize(
    ("letters", "dummy_prefix"),
    [("abé", True), ("abé▁", False)],
    ids=["words", "phrases"],
)
def test_token_ids_match_sentencepiece(spark, tmp_path, letters, dummy_prefix):
    rng = random.Random(1)
    vocabulary = sorted(
        {
            rng.choice("abé▁") + "".join(rng.sample(letters, rng.randint(0, 3)))
            for _ in range(60)
        }
    )
    model = make_toy_model(
        {piece: -rng.uniform(1, 9) for piece in vocabulary}, dummy_prefix
    )
    (tmp_path / "toy.model").write_bytes(serialize_unigram_model(model))
    texts = [
        "".join(rng.choices("aabbé  c\n🦀", k=rng.randint(0, 30))) for _ in range(200)
    ]
    reference = sentencepiece.SentencePieceProcessor(
        model_file=str(tmp_path / "toy.model")
    )
    assert encode(
        spark, PieceModel.read(tmp_path / "toy.model"), texts
    ) == reference.encode(texts)


def test_converts_merge_ranks_to_log_probabilities(public_model):
    reference = sentencepiece.SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_VOCABULARY}"
    )
    assert [piece.text for piece in public_model.pieces] == reference.id_to_piece(
        list(range(len(reference)))
    )
    assert sum(
        math.exp(piece.score)
        for piece in public_model.pieces
        if piece.kind == PieceKind.NORMAL
    ) == pytest.approx(1)


def test_job_segmentation_scores_match_sentencepiece_on_sample_documents(
    spark, samples, public_model
):
    texts = (
        pq.read_table(samples / "sf0.001/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    encoded = values(
        document_pieces(spark, str(samples / "sf0.001")), "token_ids", by="doc_id"
    )
    reference = sentencepiece.SentencePieceProcessor(
        model_proto=serialize_unigram_model(public_model)
    )
    assert reference.decode(encoded) == texts
    for actual_ids, reference_ids in zip(encoded, reference.encode(texts)):
        # SentencePiece sums scores in single precision, so it can miss the best segmentation on near-ties.
        actual_score, reference_score = (
            math.fsum(public_model.pieces[n].score for n in ids)
            for ids in (actual_ids, reference_ids)
        )
        assert -1e-9 < actual_score - reference_score < 0.1


def test_edge_case_rows_round_trip(spark, public_model):
    tokenizer = UnigramTokenizer(public_model)
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (7, "a" * 70_000), (8, "  two  spaces  ")])
    )
    encoded = values(
        tokenizer.encode_documents(docs), "doc_id", "n_tokens", "round_trip"
    )
    assert [round_trip for _, _, round_trip in encoded] == [True] * 15
    assert [doc_id for doc_id, count, _ in encoded if not count] == [None, 1, 2]
    assert values(tokenizer.encode_documents(docs.limit(0))) == []
    assert encode(spark, public_model, ["", None]) == [[], []]


def test_decodes_edge_case_token_ids(spark):
    model = make_toy_model({"▁a": -1})
    word_id, lead_byte_id = len(BASE_PIECES), 2 + 0xC3
    id_lists = [None, [], [1, word_id, word_id], [word_id, -1, None], [lead_byte_id]]
    df = table(spark, "n int, ids array<int>", list(enumerate(id_lists)))
    decoded = values(
        df.withColumn("text", UnigramTokenizer(model).decode("ids")), "text", by="n"
    )
    assert decoded == ["", "", "a a", "a" + 2 * UNKNOWN_TEXT, "�"]


def test_rejects_vocabulary_without_byte_pieces():
    with pytest.raises(ValueError, match="every byte"):
        UnigramTokenizer(PieceModel([Piece("a", -1.0)]))
