from __future__ import annotations

import math
import random

import numpy as np
import pytest

from tripflow.llm.language import ORDER, ContextTrees, document_languages, held_out, identify_languages, learn_languages

DOCS = "doc_id long, text string, lang string, score string"


def slow_bits(training, text):
    """PPM method C with exclusion, one byte at a time."""
    follow = {}
    for t in training:
        data = b"\n" * ORDER + t.encode()
        for i in range(ORDER, len(data)):
            for size in range(ORDER + 1):
                seen = follow.setdefault(data[i - size : i], {})
                seen[data[i]] = seen.get(data[i], 0) + 1
    bits, data = 0.0, b"\n" * ORDER + text.encode()
    for i in range(ORDER, len(data)):
        excluded = set()
        for size in range(ORDER, -1, -1):
            seen = {b: n for b, n in follow.get(data[i - size : i], {}).items() if b not in excluded}
            if not seen:
                continue
            mass = sum(seen.values()) + len(seen)
            if data[i] in seen:
                bits -= math.log2(seen[data[i]] / mass)
                break
            bits -= math.log2(len(seen) / mass)
            excluded |= set(seen)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_a_bytewise_coder(spark):
    rng = random.Random(1)
    word = lambda letters: "".join(rng.choice(letters) for _ in range(rng.randrange(1, 5)))
    training = {"aa": [" ".join(word("abc") for _ in range(60)) for _ in range(4)], "bb": [" ".join(word("bcdé") for _ in range(60)) for _ in range(4)]}
    rows = [(1, t, lang, None) for lang, texts in training.items() for t in texts] + [(2, None, "cc", None), (3, "no label", None, None)]
    trees = learn_languages(spark.createDataFrame(rows, DOCS))
    assert trees.languages == ["aa", "bb"]
    for text in ["", "a", "abc cab\n", "zz é ab", "bcd " * 30, *(word("abcdé z") * 3 for _ in range(40))]:
        assert trees.code_lengths(text.encode()) == pytest.approx([slow_bits(training[k], text) for k in ("aa", "bb")])


def test_long_texts_are_coded_whole(spark, monkeypatch):
    trees = learn_languages(spark.createDataFrame([(1, "abc abd " * 50, "aa", None), (2, "xyz " * 50, "bb", None)], DOCS))
    text = b"abc xyz abd " * 500
    whole = trees.code_lengths(text)
    monkeypatch.setattr("tripflow.llm.language._CHUNK", 7)
    assert trees.code_lengths(text) == pytest.approx(whole)


def test_odd_rows(spark):
    trees = learn_languages(spark.createDataFrame([(1, "the cat sat", "en", None), (2, "le chat noir", "fr", None)], DOCS))
    rows = [(1, None, "en", "x"), (2, "", None, "x"), (3, "123 _ ! ½ ² ① Ⅷ", "fr", "x"), (None, "the cat", "fr", None), (5, "chat " * 30_000, None, None)]
    got = {r.doc_id: r for r in identify_languages(spark.createDataFrame(rows, DOCS), trees).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3, None, 5)] == ["und", "und", "und", "en", "fr"]
    assert all(0 <= r.score <= 1 for r in got.values())
    none = learn_languages(spark.createDataFrame([], DOCS))
    assert isinstance(none, ContextTrees) and none.predict("the cat") == ("und", 0.0)
    assert identify_languages(spark.createDataFrame([], DOCS), none).count() == 0


def test_a_language_of_one_huge_text_is_learned(spark):
    rows = [(i, f"the cat sat on mat {i}", "en", None) for i in range(50)] + [(99, "le chat noir " * 5000, "fr", None), (99, "", "fr", None)]
    trees = learn_languages(spark.createDataFrame(rows, DOCS), sample_bytes=1)
    assert trees.languages == ["en", "fr"] and trees.predict("le chat")[0] == "fr"


def test_held_out_accuracy(spark, sf001):
    labels = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").filter(held_out()).collect()}
    rows = [r for r in document_languages(spark, sf001).collect() if r.held_out]
    assert len(rows) == len(labels) > 100
    assert np.mean([r.lang_pred == labels[r.doc_id] for r in rows]) > 0.97
