"""Substring deduplication: remove passages that already occur earlier in the corpus.

Every window of 20 words is kept where it first starts and removed elsewhere.
Windows are matched by hash in two shuffles, so the work grows with the text.
"""

from __future__ import annotations

import functools
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.batches import map_batches, number_lists
from tripflow.session import ensure_checkpoint_dir
from tripflow.sources.tables import read_data_table

WINDOW_WORDS = 20
#: Words of the short sequences that decide which windows are worth comparing.
ANCHOR_WORDS = 5

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SECOND_BASE = np.uint64(0xD6E8FEB86659FD93)
_SPACE = np.isin(np.arange(256), [*b"\t\n\v\f\r "])
#: Low bits of a sequence's hash that hold its position instead while the smallest is sought.
_PLACE = (1 << 20) - 1
_PIECE_BYTES = 1 << 20


def _mix(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ hashes >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ hashes >> np.uint64(29)


_BYTE_VALUE = _mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


@functools.lru_cache(maxsize=32)
def _powers(base: int, bits: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(1 << bits, base, dtype=np.uint64))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of every word, all computed together from running sums over the bytes."""
    found, at = [np.zeros(0, dtype=np.uint64)], 0
    while at < len(text):
        # Pieces end at white space, so that no word is cut.
        piece = text[at : at + _PIECE_BYTES]
        if at + len(piece) < len(text):
            rest = re.compile(rb"[\t-\r ]|\Z").search(text, at + len(piece))
            piece = text[at : rest.end()]
        at += len(piece)
        raw = np.frombuffer(piece, dtype=np.uint8)
        edges = np.flatnonzero(np.diff(~_SPACE[raw], prepend=False, append=False))
        bits = len(raw).bit_length()
        sums = np.zeros(len(raw) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUE[raw] * _powers(int(_BASE), bits)[: len(raw)], out=sums[1:])
        found.append(_mix((sums[edges[1::2]] - sums[edges[::2]]) * _powers(int(_INVERSE), bits)[edges[::2]]))
    return np.concatenate(found)


def _sequences(hashes: np.ndarray, size: int, base: np.uint64 = _BASE) -> np.ndarray:
    """A hash of each run of ``size`` consecutive words; another odd ``base`` gives an independent one."""
    count = len(hashes) - size + 1
    total = np.zeros(count, dtype=np.uint64)
    for at in range(size):
        total = total * base + hashes[at : at + count]
    return _mix(total)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :])


class Windows:
    """The windows of one text, and the anchor of each: the sequence in it with the smallest hash.

    Equal windows have equal anchors, so a window whose anchor occurs once in the
    corpus occurs once itself.
    """

    def __init__(self, text: str | None, window: int):
        self.text = (text or "").encode()
        self.window = window
        self.hashes = word_hashes(self.text)
        self.anchors = np.zeros(0, dtype=np.int64)
        if len(self.hashes) >= window:
            size = min(ANCHOR_WORDS, window)
            self.sequences = _sequences(self.hashes, size)
            places = np.arange(len(self.sequences))
            marked = self.sequences & ~np.uint64(_PLACE) | (places & _PLACE).astype(np.uint64)
            starts = places[: len(self.hashes) - window + 1]
            least = (_smallest(marked, window - size + 1) & np.uint64(_PLACE)).astype(np.int64)
            self.anchors = starts + (least - starts & _PLACE)

    def anchor_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of the anchors, each once."""
        places = np.unique(self.anchors)
        return places, self.sequences[places] if len(places) else self.hashes[:0]

    def shared(self, single: np.ndarray) -> np.ndarray:
        """Starts of the windows whose anchor is not among the anchors that occur once."""
        once = np.zeros(len(self.hashes), dtype=bool)
        once[single] = True
        return np.flatnonzero(~once[self.anchors])

    def without(self, starts: np.ndarray) -> tuple[str, list[dict[str, int]]]:
        """The words outside the windows at ``starts``, and the maximal runs of removed words."""
        words = self.text.split()
        edges = np.zeros(len(words) + 1, dtype=np.int64)
        edges[starts] += 1
        edges[starts + self.window] -= 1
        turns = np.flatnonzero(np.diff(np.cumsum(edges[:-1]) > 0, prepend=False, append=False)).tolist()
        removed = [{"start": a, "end": b} for a, b in zip(turns[::2], turns[1::2])]
        for run in reversed(removed):
            del words[run["start"] : run["end"]]
        return b" ".join(words).decode(), removed


def _signed(hashes: np.ndarray) -> np.ndarray:
    return hashes.astype(np.uint64).view(np.int64)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word covered by a window whose words also start earlier.

    Earlier means in a row with a smaller id, or before in the same text.
    Returns the id, ``n_words``, ``removed`` (maximal runs of removed words as
    ``start`` and ``end`` positions) and ``text``, the other words joined by one
    space.  Words are separated by ASCII white space and compared unchanged, and
    windows are judged on the texts as given.

    1. Each text names its anchors, about one for eight words.  A count finds
       those that occur once, which rules out most windows.
    2. The other windows are grouped by two hashes, 96 bits together, to find
       where each starts first: among 10^13 windows, two different ones are taken
       for equal with a chance below 1 in 1000.  Both groupings aggregate before
       the shuffle, so a passage that a third of the texts share arrives as one
       row per task.
    3. Each text drops the windows that are neither ruled out nor first.

    Null and short texts have no windows and keep their words.  Rows repeated
    under one id are one text, and keep what it keeps.  Rows with a null id take
    no part and stay whole.  Other columns are not returned.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()
    named = docs.filter("id is not null")

    def anchors(batch: pa.RecordBatch) -> dict[str, list]:
        found = [Windows(t, window).anchor_hashes() for t in batch.column("text").to_pylist()]
        rows = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
        return {"anchor": _signed(np.concatenate([f[1] for f in found])), "id": batch.column("id").take(pa.array(rows)),
                "place": np.concatenate([f[0] for f in found]).astype(np.int32)}

    counted = map_batches(named, anchors, f"anchor long, id {id_type}, place int").groupBy("anchor").agg(
        F.count(F.lit(1)).alias("n"), F.min("id").alias("id"), F.min("place").alias("place"))
    single = counted.filter("n = 1").groupBy("id").agg(F.collect_list("place").alias("single")).checkpoint()

    def windows(batch: pa.RecordBatch) -> dict[str, list]:
        hashes, checks, starts, sizes = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int32)], [np.zeros(0, dtype=np.int64)], []
        for row_id, text, known in zip(batch.column("id"), batch.column("text").to_pylist(), number_lists(batch.column("single"))):
            found = Windows(text if row_id.is_valid else None, window)
            shared = found.shared(known)
            if len(shared):
                own, first = np.unique(_sequences(found.hashes, window)[shared], return_index=True)
                hashes.append(own)
                starts.append(shared[first])
                checks.append((_sequences(found.hashes, window, _SECOND_BASE)[starts[-1]] >> np.uint64(32)).astype(np.uint32).view(np.int32))
            sizes.append(len(hashes[-1]) if len(shared) else 0)
        rows = np.repeat(np.arange(len(sizes)), sizes)
        return {"hash": _signed(np.concatenate(hashes)), "check": np.concatenate(checks), "id": batch.column("id").take(pa.array(rows)),
                "start": np.concatenate(starts).astype(np.int32)}

    marked = docs.join(single, "id", "left")
    first = map_batches(marked, windows, f"hash long, check int, id {id_type}, start int").groupBy("hash", "check").agg(
        F.min_by("start", "id").alias("start"), F.min("id").alias("id"))
    kept = first.groupBy("id").agg(F.collect_list("start").alias("first"))

    def remaining(batch: pa.RecordBatch) -> dict[str, list]:
        out: dict[str, list] = {"id": batch.column("id"), "n_words": [], "removed": [], "text": []}
        lists = (number_lists(batch.column(c)) for c in ("single", "first"))
        for row_id, text, known, firsts in zip(batch.column("id"), batch.column("text").to_pylist(), *lists):
            found = Windows(text, window)
            again = np.setdiff1d(found.shared(known), firsts) if row_id.is_valid else found.anchors[:0]
            words, removed = found.without(again)
            out["n_words"].append(len(found.hashes))
            out["removed"].append(removed)
            out["text"].append(words)
        return out

    return map_batches(marked.join(kept, "id", "left"), remaining,
                       f"id {id_type}, n_words long, removed array<struct<start:int,end:int>>, text string").withColumnRenamed("id", id_col)


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed as repeated passages from each document, and a digest of the words that stay."""
    found = remove_repeats(read_data_table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"])
    return found.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("text", 256).alias("kept_sha256"))
