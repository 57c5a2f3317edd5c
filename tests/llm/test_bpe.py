from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tripflow.llm.bpe import BytePairCodec, decode_ids, encode_texts

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def codec():
    with open(VOCABULARY, encoding="utf-8") as file:
        return BytePairCodec(file.read())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(VOCABULARY)


def test_encoding_and_decoding_equal_the_tokenizers_library(codec, library):
    rng = random.Random(0)
    alphabets = ["ab ", "a", "the inhe", "ErnationalSing ", "  \n\t\xa0é", "a1２ ٣\x1c\x85 !?", "ß漢字😀 x", "=-_ ", "'st ll"]
    texts = ["".join(rng.choice(a) for _ in range(rng.randrange(1, 60))) for a in alphabets for _ in range(500)]
    texts += [f"{chr(i)}a {chr(i)}{chr(i)}" for i in range(0x2100)]
    texts += ["", "a<|endoftext|> b", "<|endoftext|><|endoftext|>", "x" * 30_000, " " * 5000 + "a"]
    for text in texts:
        ids = codec.encode(text)
        expected = library.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == expected, text[:80]
        assert codec.decode(ids) == library.decode(expected, skip_special_tokens=False) == text


def test_decoding_cut_characters_equals_the_library(codec, library):
    rng = random.Random(1)
    for _ in range(300):
        ids = [rng.randrange(50_257) for _ in range(rng.randrange(12))]
        assert codec.decode(np.array(ids, dtype=np.int32)) == library.decode(ids, skip_special_tokens=False)


def test_tables_round_trip(spark, library):
    rows = [(1, "Hello  world\n", "x"), (2, None, None), (3, "", "x"), (None, "null id", "x"), (1, "Hello  world\n", "x"),
            (4, "é " * 60_000, "x")]
    encoded = encode_texts(spark.createDataFrame(rows, "doc_id long, text string, ids string"), VOCABULARY)
    assert encoded.columns == ["doc_id", "ids"]
    got = decode_ids(encoded, VOCABULARY).collect()
    digest = lambda ids: hashlib.sha256(str(ids).encode()).hexdigest()
    assert sorted((r.doc_id or 0, digest(r.ids), r.text) for r in got) == sorted(
        (i or 0, digest(library.encode(t or "", add_special_tokens=False).ids), t or "") for i, t, _ in rows)
    clash = spark.createDataFrame([(1, [15496, 995], "old"), (2, None, "old")], "n int, ids array<int>, text string")
    assert [tuple(r) for r in decode_ids(clash, VOCABULARY).select("n", "text").collect()] == [(1, "Hello world"), (2, "")]
    assert encode_texts(spark.createDataFrame([], "doc_id long, text string"), VOCABULARY).count() == 0
