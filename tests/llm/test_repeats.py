from __future__ import annotations

import random

from tripflow.llm.repeats import remove_repeats, word_hashes

DOCS = "doc_id long, text string, removed string"


def brute_force(rows, window):
    seen, out = {}, {}
    for doc_id, text in sorted({(r[0], r[1]) for r in rows if r[0] is not None}):
        words = (text or "").encode().split()
        gone = set()
        for start in range(len(words) - window + 1):
            if seen.setdefault(tuple(words[start : start + window]), (doc_id, start)) != (doc_id, start):
                gone |= set(range(start, start + window))
        out[doc_id] = (len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode())
    return out


def result(df):
    return {r.doc_id: (r.n_words, sum(s.end - s.start for s in r.removed), r.text) for r in df.collect()}


def test_matches_brute_force(spark):
    rng = random.Random(9)
    text = lambda n, words="abcdefgh": " ".join(rng.choice(words) + rng.choice(words) for _ in range(n))
    shared = [text(rng.randrange(15, 60)) for _ in range(6)]
    rows = []
    for i in range(80):
        parts = [text(rng.randrange(30)), rng.choice(shared), text(rng.randrange(10)), rng.choice(shared)[rng.randrange(20) :]]
        rows.append((500 - i, rng.choice([" ", "\n", "\t "]).join(parts), "x"))
    rows += [(900 + i, shared[0], "x") for i in range(40)] + [(1, "", "x"), (2, "z " * 45, "x"), (3, "z " * 19, None)]
    rows += [(4, text(30_000, "ab"), "x"), (5, "É é x y " * 12, "x"), rows[3]]
    for window in (20, 4):
        assert result(remove_repeats(spark.createDataFrame(rows, DOCS).repartition(4), window=window)) == brute_force(rows, window)


def test_null_ids_texts_and_empty_table(spark):
    long = " ".join(f"w{i}" for i in range(25))
    rows = [(None, long, "x"), (7, long, "x"), (8, None, "x"), (9, long, "x")]
    assert result(remove_repeats(spark.createDataFrame(rows, DOCS))) == {
        None: (25, 0, long), 7: (25, 0, long), 8: (0, 0, ""), 9: (25, 25, "")}
    assert remove_repeats(spark.createDataFrame([], DOCS)).count() == 0


def test_word_hashes_depend_on_the_word_alone(monkeypatch):
    words = [b"a", b"b", b"ab", b"ba", b"aa", "é".encode(), b"x" * 3000, b"a"]
    text = b" " + b" \n\t ".join(words) + b"\r"
    whole = word_hashes(text).tolist()
    assert len(whole) == len(words) and len(set(whole)) == len(set(words)) and whole[0] == whole[-1]
    monkeypatch.setattr("tripflow.llm.repeats._PIECE_BYTES", 5)
    assert word_hashes(text).tolist() == whole
