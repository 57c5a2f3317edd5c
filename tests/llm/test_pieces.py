from __future__ import annotations

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tripflow.llm.pieces import PieceCodec, decode_pieces, encode_pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def codec():
    with open(MODEL, "rb") as file:
        return PieceCodec(file.read())


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


def test_encoding_and_decoding_equal_the_sentencepiece_library(codec, library):
    rng = random.Random(0)
    alphabets = ["ab ", "a", " ", "the inhe", "ErnationalSing ", "  \n\t\xa0é", "a1２ ٣\x1c\x85 !?", "ß漢字😀 x", "=-_ ", "▁ a", "<0x41>s "]
    texts = ["".join(rng.choice(a) for _ in range(rng.randrange(1, 60))) for a in alphabets for _ in range(500)]
    texts += [f"{chr(i)}a {chr(i)}{chr(i)}" for i in range(0x2100)]
    texts += ["", " ", "a<s> b</s><unk>", "x" * 30_000, " " * 5000 + "a", "\x00a\x00"]
    for text in texts:
        ids, expected = codec.encode(text), library.encode(text)
        assert ids.tolist() == expected, text[:80]
        assert codec.decode(ids) == library.decode(expected), text[:80]


def test_decoding_any_ids_equals_the_library(codec, library):
    rng = random.Random(1)
    for _ in range(2000):
        top = rng.choice([10, 300, 32_000])
        ids = [rng.randrange(top) for _ in range(rng.randrange(12))]
        assert codec.decode(np.array(ids, dtype=np.int32)) == library.decode(ids), ids


def test_tables_round_trip(spark, library):
    rows = [(1, " Hello  world\n", "x"), (2, None, None), (3, "", "x"), (None, "null id", "x"), (1, " Hello  world\n", "x"),
            (4, "é " * 60_000, "x")]
    encoded = encode_pieces(spark.createDataFrame(rows, "doc_id long, text string, ids string"), MODEL)
    assert encoded.columns == ["doc_id", "ids"]
    got = decode_pieces(encoded, MODEL).collect()
    assert sorted((r.doc_id or 0, r.ids, r.text) for r in got) == sorted((i or 0, library.encode(t or ""), t or "") for i, t, _ in rows)
    clash = spark.createDataFrame([(1, library.encode("Hello world"), "old"), (2, None, "old")], "n int, ids array<int>, text string")
    assert [tuple(r) for r in decode_pieces(clash, MODEL).select("n", "text").collect()] == [(1, "Hello world"), (2, "")]
    assert encode_pieces(spark.createDataFrame([], "doc_id long, text string"), MODEL).count() == 0
