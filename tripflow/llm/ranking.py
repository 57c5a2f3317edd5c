"""Ranked lexical search: the best-matching documents for each of many items.

Items share many of their terms.  Sets of terms that several items hold are found
first, so that a document's scores for all items are sums along one graph: each
shared set is added up once, and the items and larger sets that hold it go on
from there.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.llm.batches import map_batches, number_lists
from tripflow.llm.decontaminate import normal_words
from tripflow.session import run_id, work_root
from tripflow.sources.tables import read_data_table

#: Best documents returned for each item.
TOP = 10
#: Bytes of item text that are searched for in one pass over the documents.
PASS_BYTES = 8_000_000
#: Items whose shared terms are looked for together, and numbers held while documents are scored for them.
GRAPH_ITEMS, _SUMS = 1000, 4_000_000

#: The same ranking for the tables ``documents`` and ``benchmark``, every item scored on its own.
RANKED_DOCUMENTS_SQL = r"""
WITH words AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                           '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM documents),
counts AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY ALL),
sizes AS (SELECT doc_id, count(*) AS n FROM words GROUP BY ALL),
total AS (SELECT count(*) AS docs, sum(n)::BIGINT AS terms FROM sizes),
weights AS (
  SELECT term, floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1)))::BIGINT AS w FROM counts, total GROUP BY term),
wanted AS (
  SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                                     '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM benchmark),
scores AS (
  SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * docs) // terms))))::BIGINT AS score
  FROM wanted JOIN weights USING (term) JOIN counts USING (term) JOIN sizes USING (doc_id), total
  GROUP BY ALL HAVING score > 0)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scores QUALIFY rank <= 10
"""


class SharedSums:
    """Adds up values of terms for many items, and those of terms that items share only once."""

    def __init__(self, items: list[set[int]]):
        held = Counter(chain.from_iterable(items))
        #: The terms of all items, in ascending order; rows of sums start with them and go on with the shared sets.
        self.terms = np.array(sorted(held), dtype=np.int64)
        row = {int(term): i for i, term in enumerate(self.terms)}
        # With the terms that most items hold first, what items share mostly lies side by side.
        self.items = [[row[t] for t in sorted(item, key=lambda t: (-held[t], t))] for item in items]
        #: The two rows that each shared set is the sum of.
        self.shared: list[tuple[int, int]] = []
        while chosen := self._most_shared_pairs():
            for item in self.items:
                for i in range(len(item) - 1):
                    if (pair := (item[i], item[i + 1])) in chosen:
                        item[i : i + 2] = [chosen[pair], -1]
                item[:] = [r for r in item if r >= 0]

    def _most_shared_pairs(self) -> dict[tuple[int, int], int]:
        """New rows for neighbouring rows that two or more items hold, each row in one pair at most."""
        chosen, used = {}, set()
        for pair, items in Counter(chain.from_iterable(map(pairwise, self.items))).most_common():
            if items > 1 and used.isdisjoint(pair):
                chosen[pair] = len(self.terms) + len(self.shared)
                self.shared.append(pair)
                used.update(pair)
        return chosen

    def scores(self, terms: np.ndarray, docs: np.ndarray, values: np.ndarray, n_docs: int) -> np.ndarray:
        """The sums for every item (rows) and document (columns), from the values of terms in documents."""
        sums = np.zeros((len(self.terms) + len(self.shared), n_docs), dtype=np.int64)
        at = np.searchsorted(self.terms, terms)
        known = self.terms[np.minimum(at, len(self.terms) - 1)] == terms
        sums[at[known], docs[known]] = values[known]
        for row, (left, right) in enumerate(self.shared, len(self.terms)):
            np.add(sums[left], sums[right], out=sums[row])
        return np.stack([sums[item].sum(axis=0) for item in self.items])


@dataclass
class Search:
    """What tasks need to score documents for some items: their ids, groups of them, and statistics of the corpus."""

    items: pa.Array
    graphs: list[SharedSums]
    weight: np.ndarray
    n_docs: int
    n_terms: int
    top: int

    def values(self, size: np.ndarray, term: np.ndarray, count: np.ndarray) -> np.ndarray:
        """What terms add to the scores of documents with ``size`` terms, in which they occur ``count`` times."""
        length = 10 + (90 * size * self.n_docs) // self.n_terms
        return self.weight[term] * ((1_000_000_000 * count) // (1000 * count + 8 * length))

    def best(self, found: pa.Table) -> pa.Table:
        """The rows with the best scores of each item; of equal scores, those with the smallest ids."""
        order = [("item", "ascending"), ("score", "descending"), ("id", "ascending")]
        found = found.take(pc.sort_indices(found, order, null_placement="at_end"))
        item = found["item"].to_numpy()
        return found.filter(pa.array(np.arange(len(item)) - np.searchsorted(item, item) < self.top))

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Score batches of documents and give the best of them all."""
        kept = None
        # The score of the last of the best documents so far, which others must reach.
        least = np.ones(len(self.items), dtype=np.int64)
        step = max(1, _SUMS // max(len(g.terms) + len(g.shared) + len(g.items) for g in self.graphs))
        for batch in batches:
            found = [kept] if kept else []
            for start in range(0, batch.num_rows, step):
                found.append(self._candidates(batch.slice(start, step), least))
            kept = self.best(pa.concat_tables(found))
            item, score = kept["item"].to_numpy(), kept["score"].to_numpy()
            full = np.flatnonzero(np.bincount(item, minlength=len(least)) == self.top)
            least[full] = score[np.searchsorted(item, full, side="right") - 1]
        if kept:
            yield from kept.set_column(0, "item", self.items.take(kept["item"])).to_batches()

    def _candidates(self, batch: pa.RecordBatch, least: np.ndarray) -> pa.Table:
        """Documents of a batch that may be among the best of an item; raises the least scores."""
        terms = [np.asarray(t, dtype=np.int64) for t in number_lists(batch.column("terms"))]
        doc = np.repeat(np.arange(len(terms)), [len(t) for t in terms])
        term = np.concatenate(terms)
        count = np.concatenate(list(number_lists(batch.column("counts")))).astype(np.int64)
        value = self.values(batch.column("size").to_numpy()[doc], term, count)
        found, first = [], 0
        for graph in self.graphs:
            scores = graph.scores(term, doc, value, len(terms))
            own = least[first : first + len(scores)]
            if len(terms) >= self.top:
                np.maximum(own, np.partition(scores, -self.top, axis=1)[:, -self.top], out=own)
            item, at = np.nonzero(scores >= own[:, None])
            found.append(pa.table({"item": item + first, "id": batch.column("id").take(pa.array(at)), "score": scores[item, at]}))
            first += len(scores)
        return pa.concat_tables(found)


def count_terms(docs: DataFrame, terms: list[bytes]) -> DataFrame:
    """The ``id`` and ``size`` in terms of every row, and how often it holds each of some ``terms``, given by their places."""
    shared = docs.sparkSession.sparkContext.broadcast({term: i for i, term in enumerate(terms)})

    def step(batch: pa.RecordBatch) -> dict[str, list]:
        words = [normal_words(text) for text in batch.column("text").to_pylist()]
        size = np.array([len(w) for w in words], dtype=np.int64)
        number = np.fromiter(map(shared.value.get, chain.from_iterable(words), repeat(-1)), np.int64, size.sum())
        key = np.repeat(np.arange(len(words)), size) * len(terms) + number
        key, counts = np.unique(key[number >= 0], return_counts=True)
        ends = np.searchsorted(key, np.arange(len(words) + 1) * len(terms)).astype(np.int32)
        lists = {"terms": key % len(terms), "counts": counts}
        return {"id": batch.column("id"), "size": size} | {
            name: pa.ListArray.from_arrays(ends, values.astype(np.int32)) for name, values in lists.items()}

    return map_batches(docs, step, f"id {docs.schema['id'].dataType.simpleString()}, size long, terms array<int>, counts array<int>")


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    top: int = TOP,
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """The ``top`` documents with the highest scores for each item: the item's id, ``rank`` from 1, the document's id, ``score``.

    Terms are runs of letters, digits and non-ASCII characters, A-Z lower-cased.
    A document scores for each of the item's terms that it holds, more for rare
    terms and repeated ones and less in long texts, in whole numbers, so that
    scores do not depend on how the work is split.  Equal scores are in order of
    the documents' ids, null last.  Documents that share no term with an item
    are not returned for it.

    Each document is read once for up to ``pass_bytes`` of item text.  Tasks keep
    only their own best documents for each item, and these are ranked together.

    Null and empty texts have no terms.  Rows of items with one id, null
    included, are one item with the terms of all; rows of documents are ranked
    one by one, even if they repeat.  Empty tables give no rows, and other
    columns are not used.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    items = items.select(F.col(item_col).alias("item"), F.col(item_text_col).cast("string").alias("text")).filter("text is not null")
    item_type, id_type = items.schema["item"].dataType.simpleString(), docs.schema["id"].dataType.simpleString()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // pass_bytes)
    found = spark.createDataFrame([], f"item {item_type}, id {id_type}, score long")
    for number in range(passes):
        part = items.filter(F.pmod(F.xxhash64("item"), F.lit(passes)) == number)
        search, counted = _prepare(docs, part, top)
        if search:
            shared = spark.sparkContext.broadcast(search)
            found = found.unionByName(counted.mapInArrow(lambda batches, shared=shared: shared.value.run(batches), found.schema))
    best = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top).select(
        F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")


def _prepare(docs: DataFrame, items: DataFrame, top: int) -> tuple[Search | None, DataFrame | None]:
    """Count the terms of some items in all documents, and plan how to add up the items' scores."""
    terms_of: dict = {}
    for row in items.toLocalIterator():
        terms_of.setdefault(row.item, set()).update(normal_words(row.text))
    terms = sorted(set().union(*terms_of.values()))
    if not terms:
        return None, None
    spark = docs.sparkSession
    folder = f"{work_root(spark)}/terms-{run_id()}"
    count_terms(docs, terms).write.parquet(folder)
    counted = spark.read.parquet(folder)
    n_docs, n_terms = counted.filter("size > 0").agg(F.count(F.lit(1)), F.sum("size")).first()
    holding = np.zeros(len(terms))
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding], dtype=np.int64)
    number = {term: i for i, term in enumerate(terms)}
    sets = [{number[t] for t in item} for item in terms_of.values()]
    graphs = [SharedSums(sets[i : i + GRAPH_ITEMS]) for i in range(0, len(sets), GRAPH_ITEMS)]
    return Search(pa.array(list(terms_of)), graphs, weight, n_docs, n_terms or 1, top), counted


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(read_data_table(spark, data_dir, "documents"), read_data_table(spark, data_dir, "benchmark"))
