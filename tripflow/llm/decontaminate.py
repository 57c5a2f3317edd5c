"""Benchmark decontamination: find passages of test items inside documents.

The items' word windows form one Aho-Corasick automaton, and every document is
scanned once for all of them.
"""

from __future__ import annotations

import re
from array import array
from itertools import chain, count, repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.batches import make_once, map_batches
from tripflow.sources.tables import read_data_table

WINDOW_WORDS = 10
#: Bytes of item text that one automaton holds, at about 150 bytes of memory for each.
AUTOMATON_BYTES = 2_000_000

#: Characters to choose from at each place of a word's code; a search step looks through up to so many.
_CODE_BASE = 32
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Lower-cases A-Z and turns every other ASCII byte that is no letter or digit into a space.
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def normal_words(text: str | None) -> list[bytes]:
    """The words of a text: runs of letters, digits and non-ASCII characters, A-Z lower-cased."""
    return (text or "").encode().translate(_NORMAL).split()


def _code(number: int, width: int) -> str:
    """A word's number in ``width`` characters, the first from a range of its own, so that no match starts inside a word."""
    digits = [number // _CODE_BASE**place % _CODE_BASE for place in range(width)]
    return chr(1 + digits[0]) + "".join([chr(1 + _CODE_BASE + d) for d in digits[1:]])


class ItemScanner:
    """Finds the windows of a set of items in a text.

    The automaton reads words as short codes of one width, which take fewer steps
    and less memory than their letters, and tell a word's position from an offset.
    """

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        self.names = [item_id for item_id, _ in items]
        texts = [normal_words(text) for _, text in items]
        different = dict.fromkeys(chain.from_iterable(texts))
        self.width = width = next(n for n in count(1) if _CODE_BASE**n >= len(different))
        self.codes = {w: _code(n, width) for n, w in enumerate(different)}
        numbers: dict[str, int] = {}
        found, owners = array("q"), array("q")
        for item, words in enumerate(texts):
            line = "".join([self.codes[w] for w in words])
            own = {numbers.setdefault(line[start * width : (start + window) * width], len(numbers))
                   for start in range(max(1, len(words) - window + 1) if words else 0)}
            found.extend(own)
            owners.extend([item] * len(own))
        self.lengths = np.fromiter(map(len, numbers), dtype=np.int32, count=len(numbers)) // width
        # The items with window n are owners[ends[n] : ends[n + 1]].
        self.owners = np.asarray(owners)[np.argsort(found, kind="stable")]
        self.ends = np.concatenate([[0], np.cumsum(np.bincount(found, minlength=len(numbers)))]) if found else np.zeros(1, dtype=np.int64)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for part, number in numbers.items():
            self.automaton.add_word(part, number)
        self.automaton.make_automaton()

    def scan(self, text: str | None) -> tuple[int, list[dict[str, int]], list[str]]:
        """The number of words; each word in any window with its offsets in the text as given; the items found."""
        words = normal_words(text)
        if not words or not self.codes:
            return len(words), [], []
        found = list(self.automaton.iter("".join(map(self.codes.get, words, repeat("\0" * self.width)))))
        if not found:
            return len(words), [], []
        hits: set[int] = set()
        for offset, number in found:
            end = (offset + 1) // self.width
            hits.update(range(end - int(self.lengths[number]), end))
        owners = {i for n in {n for _, n in found} for i in self.owners[self.ends[n] : self.ends[n + 1]].tolist()}
        spans = [m.span() for m in _WORD.finditer(text)]
        return (len(words), [{"word": w, "start": spans[w][0], "end": spans[w][1]} for w in sorted(hits)],
                sorted({self.names[i] for i in owners} - {None}))


def _scanner(shared: tuple[list[tuple[str | None, str]], int]) -> ItemScanner:
    return ItemScanner(*shared)


def _scan(docs: DataFrame, items: list[tuple[str | None, str]], window: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast((items, window))

    def step(batch: pa.RecordBatch) -> dict[str, list]:
        scanner = make_once(shared, _scanner)
        found = [scanner.scan(t) for t in batch.column("text").to_pylist()]
        return {"id": batch.column("id"), "n_words": [f[0] for f in found], "hits": [f[1] for f in found],
                "items": [f[2] for f in found]}

    return map_batches(docs, step, f"id {docs.schema['id'].dataType.simpleString()}, n_words long, "
                                   "hits array<struct<word:int,start:int,end:int>>, items array<string>")


def find_items(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW_WORDS,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Find every window of ``window`` consecutive item words in whole documents.

    Returns the id of each row of ``docs``, ``n_words``, ``hits`` (each word
    that lies in an occurrence of a window: its position and its character
    offsets in the original text) and ``items`` (the ids, as strings, of the
    items with such windows).  An item with fewer words is one window.

    The size of the items is measured first.  Up to ``automaton_bytes`` they are
    broadcast as one automaton; more items are dealt to several automata of about
    that size, each of which scans the documents, and the findings are merged.

    Null and empty texts have no words and no hits.  Repeated items count once;
    an item with a null id is searched for but cannot be named.  Empty tables
    give an empty result or no hits.  Other columns are not returned.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    items = items.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).cast("string").alias("text"))
    items = items.filter("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-size // automaton_bytes))
    if parts > 1:
        # Rows that share an id are told apart by their texts while findings are merged.
        docs = docs.withColumn("id", F.struct("id", F.sha2("text", 256).alias("digest")))
    found = None
    for part in range(parts):
        chosen = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part)
        scanned = _scan(docs, [tuple(r) for r in chosen.collect()], window)
        found = scanned if found is None else found.unionByName(scanned)
    if parts > 1:
        merged = {c: F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("hits", "items")}
        # A row that stands in the table several times comes back as often.
        found = found.groupBy("id").agg(F.max("n_words").alias("n_words"), merged["hits"], merged["items"], F.count(F.lit(1)).alias("n"))
        found = found.withColumn("copy", F.explode(F.sequence(F.lit(1), (F.col("n") / parts).cast("int")))).select(
            F.col("id.id").alias("id"), "n_words", "hits", "items")
    return found.withColumnRenamed("id", id_col)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat passages of the benchmark table: one row per document with counts and a digest of the items."""
    found = find_items(read_data_table(spark, data_dir, "documents"), read_data_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
