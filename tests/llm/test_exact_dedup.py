from __future__ import annotations

import hashlib
import re

from compare import assert_rows_equal
from pyspark.sql import functions as F

from tripflow.llm.exact_dedup import exact_duplicates

SCHEMA = "doc_id long, text string, keep_id string"


def brute_force(rows):
    bodies = {}
    normal = [(r[0], re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or "")) for r in rows]
    for doc_id, body in normal:
        bodies.setdefault(body, []).append(doc_id)
    return [(d, min(bodies[b]), len(bodies[b]), d == min(bodies[b]), hashlib.sha256(b.encode()).hexdigest()) for d, b in normal]


ROWS = [(5, "a  b", "x"), (3, "a\t\nb", None), (9, "a b", "x"), (1, "a b ", "x"), (2, None, "x"), (7, "", "x"), (8, " ", "x"),
        (11, "a b", "x"), (12, "long " * 50_000, "x"), (10, "long  " * 50_000, "x"), (4, "\x0b\x0c", "x")]


def test_matches_brute_force_and_ignores_clashing_columns(spark):
    got = exact_duplicates(spark.createDataFrame(ROWS, SCHEMA))
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert_rows_equal([tuple(r) for r in got.collect()], brute_force(ROWS))


def test_texts_that_share_a_hash_stay_apart(spark):
    got = exact_duplicates(spark.createDataFrame(ROWS, SCHEMA), content_hash=lambda c: F.lit("same"))
    assert_rows_equal([tuple(r) for r in got.collect()], brute_force(ROWS))


def test_hot_text_and_empty_table(spark):
    rows = [(i, "copy" if i % 3 else f"own {i}", None) for i in range(3000)]
    got = exact_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert_rows_equal([tuple(r) for r in got.collect()], brute_force(rows))
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_null_and_repeated_ids(spark):
    got = exact_duplicates(spark.createDataFrame([(None, "a"), (4, "a"), (4, "a"), (None, "b")], "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in got.collect()) == [
        (0, 0, 1, True), (0, 4, 3, False), (4, 4, 3, True), (4, 4, 3, True)]
