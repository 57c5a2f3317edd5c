"""Score documents by masked pseudo-likelihood.

A small network predicts every word from the words on both sides of it.  The sum
of the conditional log-probabilities tells how usual a text is for the corpus.
"""

from __future__ import annotations

import itertools
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.batches import make_once, map_batches
from tripflow.session import ensure_checkpoint_dir
from tripflow.sources.tables import read_data_table

#: Most frequent words that the network tells apart; all others are one rare word to it.
VOCABULARY = 4096
#: Most rare words whose counts are sent to every task; the counts of all others stay in a table and are joined.
COMMON_WORDS = 1 << 17
#: Groups of words that the network chooses between; within a group, words are as likely as they are frequent.
GROUPS = 64
HIDDEN = 16
#: Positions around a word that it is predicted from.
WINDOW = (-2, -1, 1, 2)
#: Training rounds.  Each covers its own part of the corpus, and together they cover all of it once.
ROUNDS = 2
LEARNING_RATE = 0.3
#: Positions that the network looks at together, few enough for their scores to stay in a processor's cache.
_STEP_WORDS = 2048
_MODELS_PER_SUM = 64
_ONES = np.ones(GROUPS, dtype=np.float32)


@dataclass
class Vocabulary:
    """Word numbers by frequency (0 is outside the text, 1 a rare word), their groups and in-group log-probabilities.

    ``within`` goes on after the words that have groups: ``common`` numbers these and the rare words whose counts are in
    memory.  A word in neither is taken for one seen once; if it was seen n times, log n is added from ``counts``, a
    table of ``word`` and ``n``.
    """

    number: dict[bytes, int]
    group: np.ndarray
    within: np.ndarray
    common: dict[bytes, int] = field(default_factory=dict)
    counts: DataFrame | None = None

    def __getstate__(self) -> dict:
        """What tasks get: all but the table."""
        return self.__dict__ | {"counts": None}

    @classmethod
    def of(cls, frequent: list[tuple[str, int]], rare_total: int) -> Vocabulary:
        counts = np.array([0, rare_total, *(n for _, n in frequent)], dtype=float)
        # Frequent words fill the groups from 1 on with about equal shares of the text; rare words are group 0.
        share = np.cumsum(counts[2:]) / max(1, counts[2:].sum())
        group = np.concatenate([[0, 0], 1 + np.minimum((share * (GROUPS - 1)).astype(int), GROUPS - 2)]).astype(np.int64)
        total = np.bincount(group, counts, GROUPS)
        with np.errstate(divide="ignore"):
            within = np.log(counts) - np.log(np.maximum(total[group], 1))
        within[:2] = -math.log(max(1, rare_total))
        return cls({w.encode(): i + 2 for i, (w, _) in enumerate(frequent)}, group, within)

    def numbers(self, text: str | None) -> np.ndarray:
        number = self.number
        return np.array([number.get(w, 1) for w in (text or "").encode().split()], dtype=np.int64)


class WindowNetwork:
    """One hidden layer over the words around a position, and a softmax over word groups."""

    def __init__(self, words: int, weights: np.ndarray | None = None):
        self.shapes = [(len(WINDOW) * words, HIDDEN), (HIDDEN, GROUPS), (GROUPS,)]
        sizes = [math.prod(s) for s in self.shapes]
        if weights is None:
            weights = np.random.default_rng(0).normal(0, 0.1, sum(sizes)).astype(np.float32)
        self.words, self.weights = words, weights.astype(np.float32)
        parts = np.split(self.weights, np.cumsum(sizes)[:-1])
        self.embed, self.out, self.bias = (p.reshape(s) for p, s in zip(parts, self.shapes))
        self._room = np.empty((_STEP_WORDS, GROUPS), dtype=np.float32)

    def around(self, numbers: np.ndarray) -> np.ndarray:
        """For every position, the rows of ``embed`` for the words around it; the word itself is hidden."""
        reach = max(map(abs, WINDOW))
        padded = np.zeros(len(numbers) + 2 * reach, dtype=np.int64)
        padded[reach : reach + len(numbers)] = numbers
        rows = np.empty((len(WINDOW), len(numbers)), dtype=np.int64)
        for i, at in enumerate(WINDOW):
            np.add(padded[reach + at : reach + at + len(numbers)], i * self.words, out=rows[i])
        return rows.T

    def _scores(self, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The hidden layer and the score of every group, at most 0, for up to ``_STEP_WORDS`` positions.

        The scores are held in memory that the next call uses again.
        """
        hidden = self.embed.take(around[:, 0], axis=0)
        for i in range(1, len(WINDOW)):
            hidden += self.embed.take(around[:, i], axis=0)
        np.tanh(hidden, out=hidden)
        scores = np.matmul(hidden, self.out, out=self._room[: len(hidden)])
        scores += self.bias
        scores -= scores.max(axis=1, keepdims=True)
        return hidden, scores

    def forward(self, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The hidden layer and the log-probability of every group."""
        hidden, scores = self._scores(around)
        return hidden, scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))

    def log_probability(self, around: np.ndarray, groups: np.ndarray) -> float:
        """The sum of the log-probabilities of one group at each position."""
        total = 0.0
        for start in range(0, len(groups), _STEP_WORDS):
            chosen = groups[start : start + _STEP_WORDS]
            scores = self._scores(around[start : start + _STEP_WORDS])[1]
            total += float(scores[np.arange(len(chosen)), chosen].sum(dtype=np.float64))
            total -= float(np.log(np.exp(scores, out=scores) @ _ONES).sum(dtype=np.float64))
        return total

    def train(self, around: np.ndarray, groups: np.ndarray) -> None:
        """One step of gradient descent on the mean loss of some positions."""
        hidden, error = self._scores(around)
        step = np.float32(LEARNING_RATE / len(groups))
        np.exp(error, out=error)
        error *= (step / (error @ _ONES))[:, None]
        error[np.arange(len(groups)), groups] -= step
        back = (error @ self.out.T) * (1 - hidden**2)
        self.out -= hidden.T @ error
        self.bias -= error.sum(axis=0)
        rows = around.T.ravel().astype(np.min_scalar_type(len(self.embed)))
        order = np.argsort(rows, kind="stable")
        rows = rows[order]
        starts = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
        # A word's own share of a step is small, so its row moves by the sum over its uses, scaled up.
        self.embed[rows[starts]] -= 8 * np.add.reduceat(back.take(order % len(groups), axis=0), starts)


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """How often each ``word`` occurs in all texts, as ``n``."""

    def step(batch: pa.RecordBatch) -> dict[str, list]:
        counts: Counter = Counter()
        for text in batch.column("text").to_pylist():
            counts.update((text or "").encode().split())
        return {"word": [w.decode() for w in counts], "n": list(counts.values())}

    return map_batches(docs.select(F.col(text_col).cast("string").alias("text")), step, "word string, n long").groupBy("word").agg(
        F.sum("n").alias("n"))


def learn_vocabulary(docs: DataFrame, text_col: str = "text", size: int = VOCABULARY, common: int = COMMON_WORDS) -> Vocabulary:
    """The ``size`` most frequent words and the counts of all others, up to ``common`` of them in memory."""
    ensure_checkpoint_dir(docs.sparkSession)
    counts = count_words(docs, text_col).checkpoint()
    frequent = [(r.word, r.n) for r in counts.orderBy(F.desc("n"), "word").limit(size).collect()]
    words_by_count = sorted(counts.groupBy("n").agg(F.count(F.lit(1))).collect(), reverse=True)
    vocabulary = Vocabulary.of(frequent, sum(n * words for n, words in words_by_count) - sum(n for _, n in frequent))
    # Words seen at least so often fit in memory; a bound on the count needs no sorting of all words.
    sums = itertools.accumulate(words for _, words in words_by_count)
    least = min((n for (n, _), words in zip(words_by_count, sums) if n > 1 and words <= len(frequent) + common), default=math.inf)
    # Frequent words come first, so that those looked up most lie close together in memory.
    known = counts.filter(F.col("n") >= (least if least < math.inf else 1 << 62)).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    rare = [(w, n) for word, n in zip(known["word"].to_pylist(), known["n"].to_pylist()) if (w := word.encode()) not in vocabulary.number]
    vocabulary.common = vocabulary.number | {w: i for i, (w, _) in enumerate(rare, len(vocabulary.group))}
    vocabulary.within = np.concatenate([vocabulary.within, vocabulary.within[1] + np.log([n for _, n in rare])])
    vocabulary.counts = counts.filter((F.col("n") > 1) & (F.col("n") < least))
    return vocabulary


def _weighted_sum(models: DataFrame) -> tuple[np.ndarray, float] | None:
    """Add up models and their word counts in a tree of tasks, each holding one model at a time."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, words = None, 0.0
        for batch in batches:
            for model, n in zip(batch.column("model"), batch.column("words").to_pylist()):
                weights = np.frombuffer(model.as_buffer(), dtype=np.float64)
                total, words = weights + (0 if total is None else total), words + n
        if total is not None:
            yield pa.RecordBatch.from_pydict({"model": [total.tobytes()], "words": [words]})

    # Only their sum comes to the driver, however many tasks there were.
    while (n := models.count()) > 1:
        models = models.repartition(-(-n // _MODELS_PER_SUM)).mapInArrow(add, models.schema).checkpoint()
    rows = models.collect()
    return (sum(np.frombuffer(r.model, dtype=np.float64) for r in rows), sum(r.words for r in rows)) if rows else None


def train_network(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text", rounds: int = ROUNDS) -> WindowNetwork:
    """Train on all texts: tasks start from the same weights, and their results are averaged by words read."""
    ensure_checkpoint_dir(docs.sparkSession)
    network = WindowNetwork(len(vocabulary.group))
    texts = docs.select(F.col(text_col).cast("string").alias("text")).filter("text is not null")
    for part in range(rounds):
        shared = docs.sparkSession.sparkContext.broadcast((vocabulary, network.weights))

        def train(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            known, weights = shared.value
            own, words = WindowNetwork(len(known.group), weights.copy()), 0
            for batch in batches:
                for text in batch.column("text").to_pylist():
                    numbers = known.numbers(text)
                    around, groups = own.around(numbers), known.group[numbers]
                    for start in range(0, len(numbers), _STEP_WORDS):
                        own.train(around[start : start + _STEP_WORDS], groups[start : start + _STEP_WORDS])
                    words += len(numbers)
            if words:
                yield pa.RecordBatch.from_pydict({"model": [(own.weights.astype(np.float64) * words).tobytes()], "words": [float(words)]})

        chosen = texts.filter(F.pmod(F.xxhash64("text"), F.lit(rounds)) == part)
        total = _weighted_sum(chosen.mapInArrow(train, "model binary, words double").checkpoint())
        if total:
            network = WindowNetwork(len(vocabulary.group), total[0] / total[1])
        shared.unpersist()
    return network


def _likelihood_in_memory(text: str | None, vocabulary: Vocabulary, network: WindowNetwork) -> tuple[int, float, list[bytes]]:
    """As ``log_likelihood``, with the words that are not in memory, which are taken for words seen once."""
    words, common = (text or "").encode().split(), vocabulary.common
    numbers = np.array([common.get(w, 1) for w in words], dtype=np.int64)
    total = float(vocabulary.within[numbers].sum())
    others = [words[i] for i in np.flatnonzero(numbers == 1).tolist()]
    numbers[numbers >= len(vocabulary.group)] = 1
    return len(numbers), total + network.log_probability(network.around(numbers), vocabulary.group[numbers]), others


def log_likelihood(text: str | None, vocabulary: Vocabulary, network: WindowNetwork) -> tuple[int, float]:
    """The number of words of a whole text, and the sum of their log-probabilities given the words around each."""
    words, total, others = _likelihood_in_memory(text, vocabulary, network)
    if others and vocabulary.counts is not None:
        seen = Counter(w.decode() for w in others)
        total += sum(seen[r.word] * math.log(r.n) for r in vocabulary.counts.filter(F.col("word").isin(list(seen))).collect())
    return words, total


def _scorer(shared: tuple[Vocabulary, np.ndarray]) -> tuple[Vocabulary, WindowNetwork]:
    vocabulary, weights = shared
    return vocabulary, WindowNetwork(len(vocabulary.group), weights)


def score_documents(docs: DataFrame, vocabulary: Vocabulary, network: WindowNetwork, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id of every row, ``n_words``, ``log_likelihood`` and ``per_word``, its mean.

    A word that was never counted is as likely as one seen once.  Null and
    empty texts have no words, log-likelihood 0 and a null mean.
    Repeated rows and null ids are scored like any other, and other columns are
    not returned.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, network.weights))
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def step(batch: pa.RecordBatch) -> dict[str, list]:
        model = make_once(shared, _scorer)
        found = [_likelihood_in_memory(t, *model) for t in batch.column("text").to_pylist()]
        return {"id": batch.column("id"), "n_words": [f[0] for f in found], "log_likelihood": [f[1] for f in found],
                "others": [b" ".join(f[2]).decode() or None for f in found]}

    scored = map_batches(docs, step, f"id {docs.schema['id'].dataType.simpleString()}, n_words long, log_likelihood double, others string")
    # The rows are stored before their numbers are used twice, since ids may repeat.
    scored = scored.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    others = scored.select("row", F.explode(F.split("others", " ")).alias("word"))
    more = others.join(vocabulary.counts, "word").groupBy("row").agg(F.sum(F.ln("n")).alias("more"))
    total = F.col("log_likelihood") + F.coalesce("more", F.lit(0.0))
    return scored.join(more, "row", "left").select(
        F.col("id").alias(id_col), "n_words", total.alias("log_likelihood"), F.try_divide(total, "n_words").alias("per_word"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudo-likelihood of every document under a network trained on all documents."""
    docs = read_data_table(spark, data_dir, "documents")
    vocabulary = learn_vocabulary(docs)
    return score_documents(docs, vocabulary, train_network(docs, vocabulary))
