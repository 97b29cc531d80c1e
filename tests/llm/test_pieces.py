"""Tests for token encoding and decoding: parity with the sentencepiece library and round-trip checks."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import records
from vanewatch.llm.pieces import PieceModel
from vanewatch.llm.queries import PIECE_MODEL, encode_documents
from vanewatch.llm.viterbi import Segmenter


@pytest.fixture(scope="module")
def serialised():
    return Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL).read_bytes()


@pytest.fixture(scope="module")
def model(serialised):
    return PieceModel(serialised)


def build_edge_case_texts():
    rng, alphabets = random.Random(0), [
        "ab ",
        "   a",
        "=-_*#; \r\n",
        "the quick▁é😀🫠\x00梦ла",
        "aeinrst",
    ]
    texts = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randrange(60)))
        for _ in range(3000)
    ]
    return [*texts, "<s> <0x41> <unk>", " " * 100, "a" * 5000, generate_text(1, 3000)]


def test_bpe_token_ids_match_sentencepiece(serialised, model):
    texts = build_edge_case_texts()
    expected = SentencePieceProcessor(model_proto=serialised).encode(texts)
    assert model.encode_batch(pa.array(texts)).to_pylist() == expected


def test_viterbi_search_batches_long_words_of_different_lengths(
    serialised, model, monkeypatch
):
    rng = random.Random(0)
    step_counts = []
    original_search = Segmenter._search

    def search_spy(segmenter, words, transitions):
        step_counts.append(words.shape[1])
        return original_search(segmenter, words, transitions)

    monkeypatch.setattr(Segmenter, "_search", search_spy)
    texts = ["".join(rng.choices("aeinrst", k=length)) for length in range(1, 600)]
    expected = SentencePieceProcessor(model_proto=serialised).encode(texts)
    assert model.encode_batch(pa.array(texts)).to_pylist() == expected
    assert sum(step_counts) < 10 * len(texts[-1])


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_unigram_path_scores_match_sentencepiece(serialised, byte_fallback):
    # Use the public vocabulary with synthetic probabilities.
    proto = ModelProto.FromString(serialised)
    rng = random.Random(0)
    proto.trainer_spec.model_type, proto.trainer_spec.byte_fallback = (
        proto.trainer_spec.UNIGRAM,
        byte_fallback,
    )
    for piece in proto.pieces:
        piece.score = -rng.randrange(64, 512) / 32
        if piece.type == piece.BYTE and not byte_fallback:
            piece.type = piece.CONTROL
    reference = SentencePieceProcessor(model_proto=proto.SerializeToString())
    texts = build_edge_case_texts()
    encoded = (
        PieceModel(proto.SerializeToString()).encode_batch(pa.array(texts)).to_pylist()
    )
    for actual_ids, expected_ids in zip(encoded, reference.encode(texts), strict=True):
        assert reference.decode(actual_ids) == reference.decode(expected_ids)
        assert sum(map(reference.get_score, actual_ids)) == sum(
            map(reference.get_score, expected_ids)
        )


@pytest.mark.parametrize(
    ("model_type", "symbols"),
    [
        ("BPE", ["<turn>", "<turn>user", "[mask]", "\n\n", "abab", "baba"]),
        ("UNIGRAM", ["<turn>", "[mask]"]),
    ],
)
def test_user_defined_symbols_are_not_split_and_match_sentencepiece(
    serialised, model_type, symbols
):
    # Extend the public vocabulary with synthetic special tokens.
    proto = ModelProto.FromString(serialised)
    rng = random.Random(0)
    proto.trainer_spec.model_type = model_type
    if model_type == "UNIGRAM":
        for piece in proto.pieces:
            piece.score = -rng.uniform(2, 16)
    for symbol in symbols:
        proto.pieces.add(piece=symbol, type="USER_DEFINED")
    fragments = [*symbols, "<turn", "user", " the", "mask]", " é", "\n", "🫠"]
    texts = ["".join(rng.choices(fragments, k=i % 12)) for i in range(1000)]
    extended_proto = proto.SerializeToString()
    reference = SentencePieceProcessor(model_proto=extended_proto)
    model = PieceModel(extended_proto)
    encoded = model.encode_batch(pa.array(texts))
    assert (
        encoded.to_pylist() == reference.encode(texts)
        and model.decode_batch(encoded).to_pylist() == texts
    )
    assert set(encoded.flatten().to_pylist()) >= set(
        map(reference.piece_to_id, symbols)
    )
    assert model.encode_batch(pa.array([None, ""])).to_pylist() == [None, []]


def test_decoding_arbitrary_ids_matches_sentencepiece(serialised, model):
    rng = random.Random(0)
    sequences = [
        [rng.randrange(rng.choice([4, 300, 32_000])) for _ in range(i % 9)]
        for i in range(3000)
    ]
    reference = SentencePieceProcessor(model_proto=serialised)
    assert model.decode_batch(pa.array(sequences)).to_pylist() == [
        reference.decode(ids) if ids else "" for ids in sequences
    ]
    assert model.decode_batch(
        pa.array([[None], [-1], [10**6], None])
    ).to_pylist() == [" ⁇ "] * 3 + [None]


def test_edge_case_texts_round_trip(spark, as_at_scale, model):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS))
    decoded_df = docs.select("doc_id", model.decode(model.encode("text")).alias("text"))
    assert [row["text"] for row in records(decoded_df, "doc_id")] == EDGE_CASE_TEXTS


def test_text_with_whitespace_marker_fails_round_trip_check(spark):
    actual = records(
        encode_documents(documents(spark, [None, "", "a b", "a▁b"])), "doc_id"
    )
    assert [(row["ids"], row["n_tokens"], row["round_trip"]) for row in actual] == [
        (None, 0, True),
        ([], 0, True),
        ([264, 287], 2, True),
        ([264, 287], 2, False),
    ]
    assert encode_documents(documents(spark, [])).collect() == []
