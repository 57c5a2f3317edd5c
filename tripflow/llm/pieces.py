"""Encoding and decoding with a SentencePiece byte-pair model.

Merges are not replayed over the text.  Every prefix of a word ends in one
certain token of its encoding: the piece that ends there and that merging leaves
apart from the last token of the prefix before it.  A table of these last tokens
is filled in one pass, and the encoding is read from its end backwards.
"""

from __future__ import annotations

import codecs
import math
import os
import re
import struct
from array import array
from collections.abc import Iterator
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.batches import make_once, map_batches, number_lists
from tripflow.sources.tables import read_data_table

#: Types of piece in a model file, and the sign that stands for a space in it.
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_SPACE = "▁"
#: What an unknown piece is decoded to.
_UNKNOWN_TEXT = " ⁇ "
#: Encoded words, and pairs of tokens, that a worker remembers before it starts anew, and the longest word it remembers.
_REMEMBERED, _REMEMBERED_CHARS = 600_000, 64


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The fields of a protocol-buffer message: number and value."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = varint()
        if key & 7 == 0:
            yield key >> 3, varint()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or varint()
            yield key >> 3, message[at : at + size]
            at += size


def _one_each(error: UnicodeError) -> tuple[str, int]:
    """Decode a byte that starts no character to one U+FFFD, and go on with the next byte."""
    return "�", error.start + 1


codecs.register_error("one_each", _one_each)


class PieceTexts:
    """The texts of a model's pieces, which is all that decoding needs."""

    def __init__(self, model: bytes):
        self._read(model)

    def _read(self, model: bytes) -> list[tuple[str, float, int]]:
        """Lay out the texts of all pieces and return each piece with its score and type."""
        parts = list(_fields(model))
        options = {number: dict(_fields(value)) for number, value in parts if number in (2, 3)}
        pieces = []
        for piece in (dict(_fields(value)) for number, value in parts if number == 1):
            pieces.append((piece[1].decode(), struct.unpack("<f", piece.get(2, bytes(4)))[0], piece.get(3, _NORMAL)))
        trained, rules = options.get(2, {}), options.get(3, {})
        if (trained.get(3) != 2 or not trained.get(35) or rules.get(2) or not rules.get(3, 1) or rules.get(4, 1)
                or {kind for _, _, kind in pieces} - {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}):
            raise ValueError("only byte-pair models with byte fallback, a leading space and unchanged text are supported")
        text_of = {_BYTE: lambda p: bytes([int(p[1:-1], 16)]), _CONTROL: lambda p: b"", _UNKNOWN: lambda p: _UNKNOWN_TEXT.encode(),
                   _NORMAL: lambda p: p.replace(_SPACE, " ").encode()}
        texts = [text_of[kind](piece) for piece, _, kind in pieces]
        self.silent = np.array([kind == _CONTROL for _, _, kind in pieces])
        self.offsets = np.array([0, *accumulate(map(len, texts))], dtype=np.int64)
        self.blob = np.frombuffer(b"".join(texts), dtype=np.uint8)
        self.spaced = np.array([kind == _NORMAL and piece.startswith(_SPACE) for piece, _, kind in pieces])
        return pieces

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids without the space that encoding puts first; bytes that are no UTF-8 become U+FFFD."""
        silent = self.silent[ids]
        # Bytes on both sides of a control piece make no character together.
        text = "".join(map(self._joined, np.split(ids, np.flatnonzero(silent)) if silent.any() else [ids]))
        spoken = ids[~silent]
        return text[1:] if len(spoken) and self.spaced[spoken[0]] else text

    def _joined(self, ids: np.ndarray) -> str:
        starts = self.offsets[ids]
        sizes = self.offsets[ids + 1] - starts
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        return self.blob[np.repeat(starts - ends + sizes, sizes) + np.arange(total)].tobytes().decode("utf-8", "one_each")


class PieceCodec(PieceTexts):
    """Encoder and decoder for a SentencePiece byte-pair model."""

    def __init__(self, model: bytes):
        pieces = self._read(model)
        self.byte_id = {int(p[1:-1], 16): i for i, (p, _, kind) in enumerate(pieces) if kind == _BYTE}
        self.id_of = {p.replace(_SPACE, " "): i for i, (p, _, kind) in enumerate(pieces) if kind == _NORMAL}
        self.score = {text: pieces[i][1] for text, i in self.id_of.items()}
        self.size = [0] * len(pieces)
        #: The score of the merge of two tokens.
        self.merged: dict[tuple[int, int], float] = {}
        #: For each piece, the tokens that stand first and last in it while it is merged, with the score of the merge that ends each.
        self.firsts: dict[int, list[tuple[int, float]]] = {}
        self.lasts: dict[int, list[tuple[int, float]]] = {}
        self.ends = ahocorasick.Automaton()
        for text, i in sorted(self.id_of.items(), key=lambda piece: len(piece[0])):
            self._add(text, i)
        self.ends.make_automaton()

        # No piece goes on after a word's last letter with a space, so words can be encoded one by one.
        crossing = any(" " in text.lstrip(" ") for text in self.id_of)
        self.words = re.compile(r".+" if crossing else r" *[^ ]+| +", re.DOTALL)
        #: Whether each piece is compatible with a token before it, as far as known.
        self.fits: list[dict[int, bool]] = [{} for _ in pieces]
        self.learned = 0
        self.known: dict[str, bytes] = {}

    def _add(self, text: str, i: int) -> None:
        """Find out how merging makes a piece from two shorter ones; a piece that it never makes is left out."""
        parts, score = list(text), self.score
        while len(parts) > 2:
            # The pair with the best score is merged first, and of equal ones the leftmost.
            best = max(range(len(parts) - 1), key=lambda k: score.get(parts[k] + parts[k + 1], -math.inf))
            if parts[best] + parts[best + 1] not in score:
                return
            parts[best : best + 2] = [parts[best] + parts[best + 1]]
        self.firsts[i], self.lasts[i] = [(i, -math.inf)], [(i, -math.inf)]
        if len(parts) == 2:
            if any(part not in score or len(part) > 1 and score[part] < score[text] for part in parts):
                raise ValueError(f"the model lacks a part of {text!r} or scores it below the whole")
            left, right = (self.id_of[part] for part in parts)
            self.merged[left, right] = score[text]
            self.firsts[i] += [(left, score[text]), *self.firsts[left][1:]]
            self.lasts[i] += [(right, score[text]), *self.lasts[right][1:]]
        self.size[i] = len(text)
        self.ends.add_word(text, i)

    def _compatible(self, left: int, right: int) -> bool:
        """Whether merging the text of two tokens leaves exactly these two.

        It does unless two tokens that meet at the boundary merge before either is used up; of equal merges, the left one is first.
        """
        merged, firsts = self.merged, self.firsts[right]
        for a, a_ends in self.lasts[left]:
            for b, b_ends in firsts:
                score = merged.get((a, b))
                if score is not None and score > a_ends and score >= b_ends:
                    return False
        return True

    def _learn(self, left: int, right: int) -> bool:
        """Find out whether two tokens are compatible, and remember it."""
        self.learned += 1
        if self.learned % _REMEMBERED == 0:
            for row in self.fits:
                row.clear()
        fits = self.fits[right][left] = self._compatible(left, right)
        return fits

    def encode_word(self, word: str) -> list[int]:
        """Token ids of a part of a text that no merge leaves."""
        fits, size = self.fits, self.size
        # The last token of the encoding up to each character; -1 for no token, for a character that no piece holds, and,
        # in the last place, for the start of the word.
        last = [-1] * (len(word) + 1)
        for at, piece in self.ends.iter(word):
            if last[at] < 0:
                before = last[at - size[piece]]
                if before < 0:
                    last[at] = piece
                else:
                    fit = fits[piece].get(before)
                    if fit or fit is None and self._learn(before, piece):
                        last[at] = piece
        tokens, at = [], len(word) - 1
        while at >= 0:
            piece = last[at]
            if piece < 0:
                tokens += [self.byte_id[b] for b in reversed(word[at].encode())]
                at -= 1
            else:
                tokens.append(piece)
                at -= size[piece]
        tokens.reverse()
        return tokens

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a whole text."""
        words = self.words.findall(" " + text.replace(_SPACE, " ")) if text else []
        found = list(map(self.known.get, words))
        if None in found:
            found = [self.known.get(word) or self._remember(word) if ids is None else ids for word, ids in zip(words, found)]
        return np.frombuffer(b"".join(found), dtype=np.int32)

    def _remember(self, word: str) -> bytes:
        ids = array("i", self.encode_word(word)).tobytes()
        if len(word) <= _REMEMBERED_CHARS:
            if len(self.known) >= _REMEMBERED:
                self.known.clear()
            self.known[word] = ids
        return ids


def _share(spark: SparkSession, model: str):
    """Broadcast a model file; its size depends on the vocabulary only."""
    with open(model, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_pieces(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id of every row and the token ``ids`` of its whole text; null and empty texts have none.

    Repeated rows and null ids are encoded like any other row, and other columns are not returned.
    """
    shared = _share(docs.sparkSession, model)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def step(batch: pa.RecordBatch) -> dict[str, list]:
        codec = make_once(shared, PieceCodec)
        ids = [codec.encode(t) for t in batch.column("text").to_pylist()]
        ends = np.array([0, *accumulate(map(len, ids))], dtype=np.int32)
        return {"id": batch.column("id"), "ids": pa.ListArray.from_arrays(ends, np.concatenate(ids))}

    return map_batches(docs, step, f"id {docs.schema['id'].dataType.simpleString()}, ids array<int>").withColumnRenamed("id", id_col)


def decode_pieces(encoded: DataFrame, model: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """Add the decoded text to rows of token ids; no ids or null give the empty text.

    A column that already has the name ``text_col`` is replaced.
    """
    shared = _share(encoded.sparkSession, model)
    kept = [c for c in encoded.columns if c != text_col]
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.select(*kept).schema]

    def step(batch: pa.RecordBatch) -> dict[str, list]:
        texts = make_once(shared, PieceTexts)
        return {c: batch.column(c) for c in kept} | {text_col: [texts.decode(ids) for ids in number_lists(batch.column(ids_col))]}

    return map_batches(encoded.select(*kept), step, ", ".join([*fields, f"`{text_col}` string"]))


def piece_documents(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Encode all documents and decode them again: token counts and digests of the ids and of the decoded text.

    ``model`` is a model file, by default ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    decoded = decode_pieces(encode_pieces(read_data_table(spark, data_dir, "documents"), model), model)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
