"""Byte-pair encoding and decoding with a published byte-level vocabulary.

Merges are not replayed.  An encoding is exact if and only if each two
neighbouring tokens are what merging their bytes gives, so the encoder takes the
longest token at each position, steps back where a pair is impossible, and needs
time in proportion to the text.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.batches import make_once, map_batches, number_lists
from tripflow.sources.tables import read_data_table

#: Where the vocabulary splits a text before merging: contractions, letters, digits, other signs, white space.
_PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                       r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: No piece reaches over the end of a word, so words are looked up first: a word with the space before it, or white space.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORD = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
#: Encoded words, and pairs of tokens, that a worker remembers before it starts anew, and the longest word it remembers.
_REMEMBERED, _REMEMBERED_CHARS = 250_000, 64


def _byte_of_char() -> dict[str, int]:
    """The byte that each character of the vocabulary file stands for.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, are written as the characters from 256 on.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class TokenBytes:
    """The bytes of every token of a vocabulary in the tokenizers library's JSON format, which is all that decoding needs."""

    def __init__(self, definition: str):
        self._read(json.loads(definition))

    def _read(self, spec: dict) -> dict[int, bytes]:
        """Lay out the bytes of all tokens and return those of the ordinary ones."""
        byte_of = _byte_of_char()
        ordinary = {i: bytes(byte_of[c] for c in token) for token, i in spec["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        table = ordinary | {i: token.encode() for token, i in self.special.items()}
        bytes_of = [table.get(i, b"") for i in range(max(table) + 1)]
        self.size = [len(b) for b in bytes_of]
        self.offsets = np.array([0, *accumulate(self.size)], dtype=np.int64)
        self.blob = np.frombuffer(b"".join(bytes_of), dtype=np.uint8)
        return ordinary

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids, special tokens included; bytes that are no UTF-8 become U+FFFD."""
        starts = self.offsets[ids]
        sizes = self.offsets[ids + 1] - starts
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        return self.blob[np.repeat(starts - ends + sizes, sizes) + np.arange(total)].tobytes().decode("utf-8", "replace")


class BytePairCodec(TokenBytes):
    """Encoder and decoder for a byte-level BPE vocabulary."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        ordinary, ids = self._read(spec), spec["model"]["vocab"]

        #: The two tokens that a token was merged from, and its place in the order of merges (-1: a single byte).
        self.parts: dict[int, tuple[int, int]] = {}
        self.order = [-1] * len(self.size)
        self.merged: dict[tuple[int, int], int] = {}
        for order, merge in enumerate(spec["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair, token = (ids[left], ids[right]), ids[left + right]
            self.merged[pair] = order
            if token not in self.parts:
                self.parts[token], self.order[token] = pair, order

        self.longest = ahocorasick.Automaton()
        reachable = {b: i for i, b in ordinary.items() if len(b) == 1 or i in self.parts}
        for token_bytes, i in reachable.items():
            self.longest.add_word(token_bytes.decode("latin-1"), i)
        self.longest.make_automaton()
        #: The longest token that is a proper prefix of a token.
        self.shorter = [-1] * len(self.size)
        for token_bytes, i in reachable.items():
            self.shorter[i] = next((reachable[token_bytes[:n]] for n in range(len(token_bytes) - 1, 0, -1)
                                    if token_bytes[:n] in reachable), -1)

        self.pairs: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the bytes of two tokens leaves exactly these two."""
        pair = (left, right)
        known = self.pairs.get(pair)
        if known is None:
            if len(self.pairs) >= _REMEMBERED:
                self.pairs.clear()
            known = self.pairs[pair] = self._compatible(left, right)
        return known

    def _compatible(self, left: int, right: int) -> bool:
        # Undo the merges next to the boundary, latest first.  If at some moment the two
        # pieces beside it could have merged before either was used up, they would have.
        until = len(self.merged)
        while True:
            if self.merged.get((left, right), until) < until:
                return False
            if self.order[left] > self.order[right]:
                until, left = self.order[left], self.parts[left][1]
            elif self.order[right] >= 0:
                # Of equal merges the left one comes first, so one across the boundary still precedes this.
                until, right = self.order[right] + 1, self.parts[right][0]
            else:
                return True

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one piece of text, which no merge crosses."""
        line, size, longest, compatible = piece.decode("latin-1"), self.size, self.longest.iter_long, self.compatible
        whole = len(piece)
        closed: set[int] = set()
        tokens: list[int] = []
        at, token = 0, next(longest(line))[1]
        while at < whole:
            end = at + size[token]
            if end not in closed and (not tokens or compatible(tokens[-1], token)):
                tokens.append(token)
                at = end
                if at < whole:
                    token = next(longest(line, at))[1]
            elif self.shorter[token] >= 0:
                token = self.shorter[token]
            else:
                # No token fits here: this position is closed, and the token before it is shortened.
                closed.add(at)
                token = tokens.pop()
                at -= size[token]
        return tokens

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a whole text; a special token's own text becomes that token."""
        found = []
        for n, part in enumerate(self.split_special.split(text or "") if self.split_special else [text or ""]):
            if n % 2:
                found.append(np.int32(self.special[part]).tobytes())
                continue
            for word in _WORD.findall(part):
                ids = self.known.get(word)
                if ids is None:
                    pieces = _PIECE.findall(word)
                    ids = b"".join([self.known.get(p) or self._remember(p, array("i", self.encode_piece(p.encode())).tobytes())
                                    for p in pieces])
                    if len(pieces) > 1:
                        self._remember(word, ids)
                found.append(ids)
        return np.frombuffer(b"".join(found), dtype=np.int32)

    def _remember(self, word: str, ids: bytes) -> bytes:
        if len(word) <= _REMEMBERED_CHARS:
            if len(self.known) >= _REMEMBERED:
                self.known.clear()
            self.known[word] = ids
        return ids


def _share(spark: SparkSession, vocabulary: str):
    """Broadcast a vocabulary file; its size depends on the tokenizer only."""
    with open(vocabulary, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id of every row and the token ``ids`` of its whole text, null counting as empty (no tokens).

    Repeated rows and null ids are encoded like any other row, and other columns are not returned.
    """
    shared = _share(docs.sparkSession, vocabulary)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def step(batch: pa.RecordBatch) -> dict[str, list]:
        codec = make_once(shared, BytePairCodec)
        return {"id": batch.column("id"), "ids": _lists([codec.encode(t) for t in batch.column("text").to_pylist()])}

    return map_batches(docs, step, f"id {docs.schema['id'].dataType.simpleString()}, ids array<int>").withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, vocabulary: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """Add the decoded text to rows of token ids; no ids or null give the empty text.

    A column that already has the name ``text_col`` is replaced.
    """
    shared = _share(encoded.sparkSession, vocabulary)
    kept = [c for c in encoded.columns if c != text_col]
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.select(*kept).schema]

    def step(batch: pa.RecordBatch) -> dict[str, list]:
        tokens = make_once(shared, TokenBytes)
        texts = [tokens.decode(ids) for ids in number_lists(batch.column(ids_col))]
        return {c: batch.column(c) for c in kept} | {text_col: texts}

    return map_batches(encoded.select(*kept), step, ", ".join([*fields, f"`{text_col}` string"]))


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    """One Arrow list per array, without making a Python object of each number."""
    ends = np.array([0, *accumulate(map(len, arrays))], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate(arrays) if arrays else np.array([], dtype=np.int32))


def tokenize_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Encode all documents and decode them again: token counts and digests of the ids and of the decoded text.

    ``vocabulary`` is a tokenizer file, by default ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    decoded = decode_ids(encode_texts(read_data_table(spark, data_dir, "documents"), vocabulary), vocabulary)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
