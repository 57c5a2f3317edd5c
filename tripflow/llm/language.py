"""Language identification by prediction by partial matching (PPM).

Each language has a variable-order context tree over bytes with frozen counts.
A text is assigned to the language whose tree encodes it in the fewest bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.batches import make_once, map_batches
from tripflow.sources.tables import read_data_table

#: Bytes of context that a tree looks back on.
ORDER = 4
#: About this many bytes of labelled text are learned from for each language.
SAMPLE_BYTES = 2_000_000
UNKNOWN = "und"

_START = b"\n" * ORDER
_CHUNK = 1 << 20
#: Texts are drawn by which of so many parts their hash falls into.
_PARTS = 1_000_000


def _grams(text: bytes) -> np.ndarray:
    """Every byte of a text with the ORDER bytes before it, as one number."""
    data = np.frombuffer(_START + text, dtype=np.uint8).astype(np.int64)
    grams = np.zeros(len(text), dtype=np.int64)
    for back in range(ORDER + 1):
        grams = grams << 8 | data[back : back + len(text)]
    return grams


class ContextTrees:
    """The context trees of all languages, sharing one set of nodes.

    A node is a byte string of 1 to ORDER + 1 bytes.  As the last bytes of a text
    it is a context, and as a context and the byte after it, a prediction.
    Escapes are estimated as in PPM method C: a context with ``d`` different
    next bytes out of ``n`` escapes with probability d / (n + d).  Bytes that a
    longer context knows are excluded from the shorter ones, so the probabilities
    of all 256 bytes add up to one.
    """

    def __init__(self, languages: list[str], grams: np.ndarray, language: np.ndarray, counts: np.ndarray):
        self.languages = languages
        width = len(languages)
        seen = np.unique(grams & 255)
        self.symbol = np.zeros(256, dtype=np.int64)
        self.symbol[np.union1d(seen, _START[0])] = np.arange(1, len(np.union1d(seen, _START[0])) + 1)
        self.symbols = int(self.symbol.max()) + 1

        before = grams >> 8
        names = [np.zeros(1, dtype=np.int64)]
        self.count = [np.zeros((1, width))]
        self.child: list[np.ndarray] = [np.zeros(0, dtype=np.int32)]
        for size in range(1, ORDER + 2):
            mask = (1 << 8 * size) - 1
            parts = [grams & mask] + ([before & mask] if size <= ORDER else [])
            known = np.unique(np.concatenate(parts))
            names.append(known)
            count = np.zeros((len(known) + 1, width))
            np.add.at(count, (np.searchsorted(known, grams & mask) + 1, language), counts)
            self.count.append(count)
            # child: from the node without its last byte, and that byte, to the node; 0 is no node.
            parent = np.searchsorted(names[size - 1], known >> 8) + 1 if size > 1 else np.zeros(len(known), dtype=np.int64)
            child = np.zeros((len(names[size - 1]) + 1) * self.symbols if size > 1 else self.symbols, dtype=np.int32)
            child[parent * self.symbols + self.symbol[known & 255]] = np.arange(1, len(known) + 1)
            self.child.append(child)

        # For each context: how often it was seen, its different next bytes, and how often the next
        # shorter context was followed by those same bytes.
        self.total, self.distinct, self.excluded = [], [], []
        for size in range(ORDER + 1):
            longer, count = names[size + 1], self.count[size + 1][1:]
            context = np.searchsorted(names[size], longer >> 8) + 1 if size else np.zeros(len(longer), dtype=np.int64)
            rows = len(names[size]) + 1 if size else 1
            shorter = self.count[size][np.searchsorted(names[size], longer & ((1 << 8 * size) - 1)) + 1] if size else count * 0
            for kept, value in ((self.total, count), (self.distinct, count > 0), (self.excluded, shorter * (count > 0))):
                table = np.zeros((rows, width))
                np.add.at(table, context, value)
                kept.append(table)

        # Predictions seen in any language are looked up whole.
        full = names[ORDER + 1]
        at = lambda value, size: np.searchsorted(names[size], value & ((1 << 8 * size) - 1)) + 1
        self.bits = np.zeros((len(full) + 1, width))
        self.bits[1:] = self._bits([None] + [at(full >> 8, s) for s in range(1, ORDER + 1)],
                                   [None] + [at(full, s) for s in range(1, ORDER + 2)])

    def _bits(self, contexts: list, nodes: list) -> np.ndarray:
        """Code length in every language of predictions given as node numbers by size."""
        rows = len(nodes[1])
        bits = np.zeros((rows, len(self.languages)))
        open_ = np.ones_like(bits, dtype=bool)
        excluded, excluded_distinct = np.zeros_like(bits), np.zeros_like(bits)
        for size in range(ORDER, -1, -1):
            context = contexts[size] if size else np.zeros(rows, dtype=np.int64)
            total, distinct = self.total[size][context], self.distinct[size][context]
            count = self.count[size + 1][nodes[size + 1]]
            novel = distinct - excluded_distinct
            mass = total - excluded + novel
            used = open_ & (total > 0) & (mass > 0)
            found = used & (count > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                bits += np.where(found, np.log2(mass) - np.log2(count), np.where(used, np.log2(mass) - np.log2(novel), 0))
            open_ &= ~found
            known = total > 0
            excluded = np.where(known, self.excluded[size][context], 0)
            excluded_distinct = np.where(known, distinct, 0)
        return bits + np.where(open_, np.log2(np.maximum(256 - self.distinct[0][0], 1)), 0)

    def code_lengths(self, text: bytes) -> np.ndarray:
        """Bits that each language needs for a whole text."""
        total = np.zeros(len(self.languages))
        for start in range(0, len(text), _CHUNK):
            before = (_START + text[max(0, start - ORDER) : start])[-ORDER:]
            data = self.symbol[np.frombuffer(before + text[start : start + _CHUNK], dtype=np.uint8)]
            nodes = [None, self.child[1][data]]
            for size in range(2, ORDER + 2):
                nodes.append(self.child[size][nodes[-1][:-1] * self.symbols + data[size - 1 :]])
            total += self.bits[nodes[-1]].sum(axis=0)
            new = np.flatnonzero(nodes[-1] == 0)
            if len(new):
                # The node of a given size that ends at text byte i has number i + ORDER + 1 - size in its list.
                total += self._bits([None] + [nodes[s][new + ORDER - s] for s in range(1, ORDER + 1)],
                                    [None] + [nodes[s][new + ORDER + 1 - s] for s in range(1, ORDER + 2)]).sum(axis=0)
        return total

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language with the shortest code, and its probability if all are equally likely beforehand."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        bits = self.code_lengths(text.encode())
        best = int(np.argmin(bits))
        return self.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", sample_bytes: int = SAMPLE_BYTES) -> ContextTrees:
    """Count contexts in a sample of labelled texts, about ``sample_bytes`` for each language.

    A language with less text is learned from all of it, and one with a few huge
    texts from one of them at least.  Texts are drawn by a hash of their content
    and read whole; the counting runs in the tasks.  Rows without text or
    language are ignored.
    """
    rows = labelled.select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang")).dropna().filter("text != ''")
    part = F.pmod(F.xxhash64("text"), F.lit(_PARTS))
    sizes = rows.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("size"), F.min(part).alias("least")).collect()
    limits = {r.lang: max(_PARTS * min(1.0, sample_bytes / r.size), r.least + 1.0) for r in sizes}
    languages = sorted(limits)
    if not languages:
        return ContextTrees([], *(np.zeros(0, dtype=np.int64) for _ in range(3)))
    drawn = rows.filter(part < F.create_map(*(F.lit(v) for item in limits.items() for v in item))[F.col("lang")])

    def step(batch: pa.RecordBatch) -> dict[str, list]:
        texts, langs = batch.column("text").to_pylist(), batch.column("lang").to_pylist()
        found: dict[str, list] = {"lang": [], "gram": [], "n": []}
        for lang in set(langs):
            grams, n = np.unique(np.concatenate([_grams(t.encode()) for t, own in zip(texts, langs) if own == lang]), return_counts=True)
            found["lang"] += [languages.index(lang)] * len(grams)
            found["gram"] += grams.tolist()
            found["n"] += n.tolist()
        return found

    counted = map_batches(drawn, step, "lang int, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    return ContextTrees(languages, *(counted[c].to_numpy(dtype=np.int64) for c in ("gram", "lang", "n")))


def identify_languages(docs: DataFrame, trees: ContextTrees, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id of every row, ``lang_pred`` and ``score``, from the whole text alone.

    Null texts and texts without a letter are ``und`` with score 0, and so is
    everything if no language was learned.  Other columns are not returned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def step(batch: pa.RecordBatch) -> dict[str, list]:
        known = make_once(shared)
        found = [known.predict(t) for t in batch.column("text").to_pylist()]
        return {"id": batch.column("id"), "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]}

    return map_batches(docs, step, f"id {docs.schema['id'].dataType.simpleString()}, lang_pred string, score double"
                       ).withColumnRenamed("id", id_col)


def held_out(id_col: str = "doc_id") -> Column:
    """True for the quarter of the documents that is kept out of training, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled documents that are not held out."""
    docs = read_data_table(spark, data_dir, "documents")
    trees = learn_languages(docs.filter(~held_out()))
    return identify_languages(docs, trees).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
