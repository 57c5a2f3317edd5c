"""Periodic runs: stretches of text in which the same words come round again and again.

Texts are compared with themselves at sampled positions.  The samples come from
string synchronising sets, one for each doubling of scale: a position is chosen by
the hashes of the words that follow it, so that equal passages are sampled alike.
Two neighbouring samples with equal surroundings propose the distance between
them as a period.  Passages with small periods hold no samples; they are found
before, by direct comparison and at the smaller scales.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.batches import map_batches

#: Fewest words and fewest repetitions of a run.
MIN_WORDS, MIN_REPEATS = 24, 3
#: The smallest scale with samples.  Each scale finds periods from 8 to 16 times its size; smaller ones are compared directly.
_FIRST_SCALE = 4
#: Sizes of compared surroundings as multiples of the scale: each period has one that is as long, but not by a quarter longer.
_SURROUNDINGS = (10, 12, 14, 16)
#: Bytes of text that are searched together, apart from longer texts.
_STEP_BYTES = 4_000_000
_NONE = np.uint64(2**64 - 1)


def _mix(left: np.ndarray, right: np.ndarray | int = 0) -> np.ndarray:
    """A 64-bit hash of each pair of numbers."""
    value = left * np.uint64(0x9E3779B97F4A7C15) + right
    value = (value ^ value >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    value = (value ^ value >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return value ^ value >> np.uint64(31)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    blocks = np.full((-(-len(values) // width), width), _NONE)
    blocks.ravel()[: len(values)] = values
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def _agreement(a: np.ndarray, b: np.ndarray) -> int:
    """How many values two sequences of equal length share from their start on."""
    at, size = 0, 64
    while at < len(a):
        differ = a[at : at + size] != b[at : at + size]
        if differ.any():
            return at + int(differ.argmax())
        at, size = at + size, size * 2
    return len(a)


class RunSearch:
    """Finds the runs of several texts, given as one sequence of numbers with a number of its own after each text.

    The longest texts come first, so that larger scales look at the start of the sequence only.
    """

    def __init__(self, words: np.ndarray, sizes: np.ndarray):
        self.words, self.sizes, self.ends = words, sizes, np.cumsum(sizes + 1)
        #: Start, end and period of each run, and of some stretches that have a multiple of the period.
        self.found = [np.zeros((0, 3), dtype=np.int64)]

    def runs(self) -> np.ndarray:
        """Start, end and smallest period of every stretch that no neighbouring word extends and that repeats often enough."""
        for period in range(1, 8 * _FIRST_SCALE):
            self._compare(period)
        # Hashes of all stretches of a scale's size, and of eight times its size.
        small = large = _mix(self.words.astype(np.uint64))
        size, scale = 1, 1
        while reach := self._reach(8 * MIN_REPEATS * max(scale, _FIRST_SCALE)):
            while size < 8 * scale:
                large, size = _mix(large[:-size], large[size:]), size * 2
            if scale >= _FIRST_SCALE:
                self._propose(small[: reach - scale + 1], large[: reach - 8 * scale + 1], scale)
            small, scale = _mix(small[:-scale], small[scale:]), scale * 2
        found = np.concatenate(self.found)
        found = found[np.lexsort(found.T[::-1])]
        # Of several periods of one stretch, the smallest comes first.
        return found[np.append(True, np.any(found[1:, :2] != found[:-1, :2], axis=1))[: len(found)]]

    def _reach(self, least: int) -> int:
        """How far the texts with at least so many words go."""
        texts = int(np.count_nonzero(self.sizes >= least))
        return int(self.ends[texts - 1]) if texts else 0

    def _add(self, start: np.ndarray, end: np.ndarray, period: np.ndarray | int) -> None:
        found = np.stack([start, end, np.broadcast_to(period, start.shape)], axis=1)
        self.found.append(found[end - start >= MIN_REPEATS * period])

    def _compare(self, period: int) -> None:
        """Find the stretches with a small period."""
        reach = self._reach(MIN_REPEATS * period)
        same = np.flatnonzero(self.words[: max(0, reach - period)] == self.words[period:reach])
        if len(same):
            breaks = np.flatnonzero(np.diff(same) > 1)
            self._add(same[np.append(0, breaks + 1)], same[np.append(breaks, -1)] + 1 + period, period)

    def _samples(self, hashes: np.ndarray, scale: int) -> np.ndarray:
        """A synchronising set: positions chosen by the ``2 * scale`` words from them on.

        There is one among each ``scale`` positions, but for passages with a period of a third of the scale or less.
        """
        start, end, period = np.concatenate(self.found).T
        regular = (3 * period <= scale) & (end - start >= scale) & (end <= len(hashes) + scale)
        change = np.bincount(start[regular], minlength=len(hashes) + 1) - np.bincount(
            end[regular] - scale + 1, minlength=len(hashes) + 1)
        hashes = np.where(np.cumsum(change)[: len(hashes)] > 0, _NONE, hashes)
        least = _smallest(hashes, scale + 1)
        chosen = (least == hashes[: len(least)]) | (least == hashes[scale:])
        return np.flatnonzero(chosen & (least != _NONE))

    def _propose(self, hashes: np.ndarray, large: np.ndarray, scale: int) -> None:
        """Find the runs with periods from 8 to 16 times the scale."""
        samples, proposed = self._samples(hashes, scale), []
        for size in (scale * n for n in _SURROUNDINGS):
            # Samples early in a period are followed by enough of the run, later ones have enough of it around them.
            for before in (0, size // 2):
                at = samples - before
                at = at[(at >= 0) & (at + size - 8 * scale < len(large))]
                key = _mix(large[at], large[at + size - 8 * scale])
                order = np.argsort(key, kind="stable")
                key, at = key[order], at[order]
                near = (key[1:] == key[:-1]) & (np.diff(at) <= size)
                proposed.append(np.diff(at)[near] * len(self.words) + at[:-1][near])
        self._extend(np.unique(np.concatenate(proposed)))

    def _extend(self, proposed: np.ndarray) -> None:
        """Compare words to find how far proposed periods hold; one stretch answers all the proposals in it."""
        words, found, i = self.words, [], 0
        while i < len(proposed):
            period, at = divmod(int(proposed[i]), len(words))
            end = at + period + _agreement(words[at:-period], words[at + period :])
            start = at - _agreement(words[:at][::-1], words[period : at + period][::-1])
            found.append((start, end, period))
            i = np.searchsorted(proposed, period * len(words) + max(end - period, at + 1))
        if found:
            self._add(*np.array(found, dtype=np.int64).T)


def find_runs(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """Start, length and period of every run of ``MIN_WORDS`` words or more in each text, by start, then period."""
    number: defaultdict[bytes, int] = defaultdict()
    number.default_factory = number.__len__
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    sizes = np.array([len(texts[i]) for i in order], dtype=np.int64)
    ends = np.cumsum(sizes + 1)
    words = np.empty(int(ends[-1]) if len(ends) else 0, dtype=np.int64)
    for i, end, size in zip(order, ends.tolist(), sizes.tolist()):
        words[end - 1 - size : end - 1] = np.fromiter(map(number.__getitem__, texts[i]), np.int64, size)
    words[ends - 1] = len(number) + np.arange(len(ends))
    runs = RunSearch(words, sizes).runs()
    runs = runs[runs[:, 1] - runs[:, 0] >= MIN_WORDS]
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for text, (start, end, period) in zip(np.searchsorted(ends, runs[:, 0], side="right").tolist(), runs.tolist()):
        found[order[text]].append((start - int(ends[text] - sizes[text] - 1), end - start, period))
    return [sorted(own, key=lambda run: (run[0], run[2])) for own in found]


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the periodic runs of every whole text and leave only the first repetition of each.

    A run is a stretch of words in which words a certain distance apart, its
    period, are equal, and which no neighbouring word extends.  It has at least
    ``MIN_WORDS`` words and ``MIN_REPEATS`` repetitions of its smallest period.

    Returns the id of each row; ``runs``, each run's ``start`` (its first word,
    from 0), ``length`` and ``period`` in words, by start, then period;
    ``strongest``, the run with the most repetitions (of equal ones the first, then
    that with the smallest period), or null; and ``text``, the words that are
    left, with one space between them.

    Null and empty texts have no runs and give the empty text.  Repeated rows and
    null ids are treated like any other, and other columns are not returned.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def step(batch: pa.RecordBatch) -> dict[str, list]:
        runs, texts = [], []
        for some in _by_size([(text or "").encode() for text in batch.column("text").to_pylist()]):
            words = [text.split() for text in some]
            found = find_runs(words)
            runs += found
            texts += [_without(own, repeated) for own, repeated in zip(words, found)]
        fields = ("start", "length", "period")
        named = [[dict(zip(fields, run)) for run in own] for own in runs]
        strongest = [max(own, key=lambda r: (Fraction(r["length"], r["period"]), -r["start"], -r["period"]), default=None) for own in named]
        return {"id": batch.column("id"), "runs": named, "strongest": strongest, "text": texts}

    run = "struct<start:long,length:long,period:long>"
    return map_batches(docs, step, f"id {docs.schema['id'].dataType.simpleString()}, runs array<{run}>, strongest {run}, text string"
                       ).withColumnRenamed("id", id_col)


def _by_size(texts: list[bytes]) -> Iterator[list[bytes]]:
    """Neighbouring texts together, as many as are searched at once."""
    some, size = [], 0
    for text in texts:
        if some and size + len(text) > _STEP_BYTES:
            yield some
            some, size = [], 0
        some.append(text)
        size += len(text)
    if some:
        yield some


def _without(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words that no run holds after its first period, joined."""
    if runs:
        kept = np.ones(len(words), dtype=bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept).tolist()]
    return b" ".join(words).decode()
