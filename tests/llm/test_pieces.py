"""Tests that the transducer's encoding and decoding match the SentencePiece library."""

import random
import struct

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from bunchwatch.llm import jobs, piece_model
from bunchwatch.llm.pieces import decode_pieces, encode_pieces
from bunchwatch.llm.ragged import Ragged
from bunchwatch.llm.tokens import tokenizer_file
from bunchwatch.llm.transducer import decoder_of, encoder_of
from tests.builders import make_df
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_fuzz_strings,
    generate_prose,
)


@pytest.fixture(scope="module")
def model_path():
    return tokenizer_file(jobs.PIECE_MODEL)


def field(field_number, value):
    def encode_varint(n):
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    if isinstance(value, float):
        return encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, bytes):
        return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value
    return encode_varint(field_number << 3) + encode_varint(value)


def make_random_model(
    kind, dummy_prefix=True, remove_extra_whitespace=False, byte_fallback=True
):
    """Build a serialized model with random pieces and scores over a four-character alphabet."""
    rng = random.Random(kind)
    multi_char_pieces = {
        "".join(rng.choices("ab▁é", k=rng.randint(2, 5))) for _ in range(150)
    }
    entries = [("<unk>", 0.0, piece_model.UNKNOWN), ("<s>", 0.0, piece_model.CONTROL)]
    entries += [
        (f"<0x{byte:02X}>", 0.0, piece_model.BYTE)
        for byte in range(256 * byte_fallback)
    ]
    for piece in [*sorted(multi_char_pieces), *"ab▁é"]:
        score = (
            -rng.randint(1, 40)
            if kind == piece_model.BPE
            else -rng.randint(64, 4096) / 256
        )
        entries.append((piece, float(score), piece_model.NORMAL))
    pieces = (
        field(1, text.encode()) + field(2, s) + field(3, k) for text, s, k in entries
    )
    return b"".join(
        [
            *(field(1, piece) for piece in pieces),
            field(2, field(3, kind) + field(35, byte_fallback)),
            field(3, field(3, dummy_prefix) + field(4, remove_extra_whitespace)),
        ]
    )


def assert_same_as_library(model_proto, texts):
    processor = SentencePieceProcessor(model_proto=model_proto)
    expected = processor.encode(texts, num_threads=1)
    ids = encoder_of(model_proto).encode(pa.array(texts))
    assert ids.to_lists().to_pylist() == expected
    assert decoder_of(model_proto).decode(ids) == processor.decode(
        expected, num_threads=1
    )


def test_public_bpe_model_matches_sentencepiece(model_path):
    runs = [character * size for character in " =a-" for size in [*range(70), 100_001]]
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *generate_fuzz_strings(3000),
        *runs,
        generate_prose(0, 3000),
        generate_prose(1, 50, "east"),
    ]
    assert_same_as_library(model_path.read_bytes(), texts)


@pytest.mark.parametrize("kind", [piece_model.UNIGRAM, piece_model.BPE])
@pytest.mark.parametrize(
    ("dummy_prefix", "squeeze"), [(True, False), (False, False), (True, True)]
)
def test_random_models_match_sentencepiece(kind, dummy_prefix, squeeze):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aaabb  éc梦▁", k=rng.randrange(25))) for _ in range(2000)
    ]
    assert_same_as_library(make_random_model(kind, dummy_prefix, squeeze), texts)


@pytest.mark.parametrize("kind", [piece_model.UNIGRAM, piece_model.BPE])
@pytest.mark.parametrize(("squeeze", "fallback"), [(True, False), (False, True)])
def test_models_with_normalization_match_sentencepiece(kind, squeeze, fallback):
    normalizer_proto = SentencePieceNormalizer(
        rule_name="nmt_nfkc_cf"
    ).serialized_model_proto()
    rng = random.Random(0)
    alphabet = [*"aAbe  Ａﬁ㍿¨\n\x01\u0301\u1100\u1161\u11a8\u200b▁", "e\u0301"]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(2000)]
    model_proto = normalizer_proto + make_random_model(kind, True, squeeze, fallback)
    assert_same_as_library(model_proto, texts + generate_fuzz_strings(500))


def test_decoding_random_ids_matches_sentencepiece(model_path):
    rng = random.Random(0)
    rows = [rng.choices(range(400), k=rng.randrange(1, 8)) for _ in range(3000)]
    decoded = decoder_of(model_path.read_bytes()).decode(
        Ragged.of_lists(pa.array(rows))
    )
    assert decoded == SentencePieceProcessor(model_file=str(model_path)).decode(rows)


def test_rejects_model_with_user_defined_pieces():
    user_defined = field(1, field(1, b"<mask>") + field(3, 4))
    with pytest.raises(ValueError, match="user-defined"):
        piece_model.parse_model(make_random_model(piece_model.BPE) + user_defined)


def test_handles_edge_case_rows_and_column_name_collisions(spark, model_path):
    docs = make_df(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2], DOCS_SCHEMA)
    docs = docs.withColumns({"ids": F.lit("old"), "decoded": F.lit(1)}).coalesce(1)
    rows = decode_pieces(encode_pieces(docs, model_path), model_path).collect()
    assert [row.decoded for row in rows] == EDGE_CASE_TEXTS * 2
    assert [row.ids for row in rows[:2]] == [None, []]

    verified_df = encode_pieces(
        make_docs_df(spark, [None, "a b", "a▁b"]), model_path, verify=True
    )
    assert [row.lossless for row in verified_df.sort("doc_id").collect()] == [
        True,
        True,
        False,
    ]
    invalid_ids_df = make_df(spark, [([None, -1, 10**6],)], "ids array<int>")
    assert decode_pieces(invalid_ids_df, model_path).first().decoded == " ⁇ " * 3
    assert encode_pieces(make_docs_df(spark, []), model_path).collect() == []


def test_job_encodes_every_document_losslessly(spark, sample_dir, model_path):
    texts = dict(
        jobs.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    processor = SentencePieceProcessor(model_file=str(model_path))
    rows = jobs.piece_round_trip(spark, sample_dir).collect()
    assert {row.doc_id: row.ids for row in rows} == {
        n: processor.encode(t) for n, t in texts.items()
    }
    assert all(row.lossless for row in rows)
