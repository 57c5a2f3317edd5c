from __future__ import annotations

import random
import re

from tripflow.llm.decontaminate import ItemScanner, find_items

DOCS = "doc_id long, text string, items string"
ITEMS = "item_id long, text string"


def words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force(docs, items, window=10):
    out = {}
    for doc_id, text, *_ in docs:
        have, hit, named = words(text), set(), set()
        for item_id, item in items:
            w = words(item)
            for part in [w[i : i + window] for i in range(max(1, len(w) - window + 1))] if w else []:
                for at in range(len(have) - len(part) + 1):
                    if have[at : at + len(part)] == part:
                        hit |= set(range(at, at + len(part)))
                        named |= {str(item_id)} if item_id is not None else set()
        out[doc_id] = (len(have), sorted(hit), sorted(named))
    return out


def test_matches_brute_force_in_one_or_several_automata(spark):
    rng = random.Random(4)
    sentence = lambda n: " ".join(rng.choice(["Alpha", "beta", "Été", "x1", "go"]) for _ in range(n))
    items = [(i, sentence(rng.randrange(1, 30) if i else 3)) for i in range(12)]
    items += [(50, None), (51, "?!"), (None, "no such name for this passage"), (3, items[3][1]), (52, sentence(10))]
    docs = [(i, " ".join([sentence(8), (rng.choice(items)[1] or "").replace(" ", rng.choice([", ", "-", "\n"])), sentence(8)]), "x")
            for i in range(40)]
    docs += [(100, None, "x"), (101, "", None), (102, "...", "x"), (103, "NO such-name for\tthis passage!", "x"),
             (104, sentence(30_000), "x")]
    expected = brute_force(docs, items)
    tables = spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)
    for automaton_bytes in (500_000, 150):
        rows = find_items(*tables, automaton_bytes=automaton_bytes).collect()
        assert {r.doc_id: (r.n_words, [h.word for h in r.hits], r["items"]) for r in rows} == expected
        texts = {d: t for d, t, _ in docs}
        for r in rows:
            for h in r.hits[:50]:
                assert words(texts[r.doc_id][h.start : h.end]) == [words(texts[r.doc_id])[h.word]]


def test_rows_sharing_an_id_keep_their_own_findings(spark):
    items = [(i, " ".join(f"w{i}x{n}" for n in range(12))) for i in range(8)]
    docs = [(1, "clean words"), (1, items[3][1]), (None, "clean too"), (None, items[4][1]), (1, items[3][1]), (2, None)]
    docs = spark.createDataFrame([(*d, "x") for d in docs], DOCS)
    few, many = ([repr((r.doc_id, r.n_words, len(r.hits), r["items"])) for r in find_items(docs, spark.createDataFrame(items, ITEMS), automaton_bytes=n).collect()]
                 for n in (500_000, 100))
    assert len(few) == 6 and sorted(few) == sorted(many)


def test_empty_tables(spark):
    none = spark.createDataFrame([], ITEMS)
    rows = find_items(spark.createDataFrame([(1, "a b", "x")], DOCS), none).collect()
    assert [(r.n_words, r.hits, r["items"]) for r in rows] == [(2, [], [])]
    assert find_items(spark.createDataFrame([], DOCS), none).count() == 0


def test_items_with_very_many_different_words():
    items = [(str(i), " ".join(f"w{n}" for n in range(i * 100, i * 100 + 100))) for i in range(700)]
    scanner = ItemScanner(items, 10)
    for item_id, text in items[:3] + items[550:560] + items[-3:]:
        n_words, hits, found = scanner.scan(f"Before it: {text.upper()}, unknown")
        assert (n_words, [h["word"] for h in hits], found) == (103, list(range(2, 102)), [item_id])
    assert scanner.scan(" ".join(f"w{n}" for n in range(95, 104)))[1:] == ([], [])
