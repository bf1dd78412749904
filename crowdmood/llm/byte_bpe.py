"""Byte-level BPE encoding and decoding of whole texts, by the ranks of a ``tiktoken`` file.

A text is cut by a split pattern, and each piece is encoded on its own.  An
Aho-Corasick automaton over the tokens' bytes, read as Latin-1 letters, finds
the longest token from every place of a piece.  A walk takes these tokens from
left to right, and goes back to shorter ones where two neighbours could not
stand side by side after merging.  Only one row of tokens has no such
neighbours: the one that merging gives.  So the work grows with a piece's
length alone, however long it is.
"""

from __future__ import annotations

import re
from array import array
from base64 import b64decode
from collections.abc import Iterator
from functools import lru_cache
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from .batches import slices, with_column

#: Pieces, and pairs of tokens, after which a Python worker begins to forget those it no longer meets.
REMEMBERED = 300_000
#: The split pattern that byte-level vocabularies of 50,000 tokens are made with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: By that pattern, a space before a word always starts a piece.  So a text without such other
#: spaces is cut at spaces alone, and what lies between them is encoded once.
OTHER_SPACE = re.compile(r" (?:\s|$)")


class ByteBpe:
    """The tokens of a rank file, whose text is ``ranks``, and a split pattern."""

    def __init__(self, ranks: bytes, pattern: str = PATTERN):
        self._ids = {b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self._pieces, self._usual = regex.compile(pattern).findall, pattern == PATTERN
        self.tokens = [b""] * (1 + max(self._ids.values()))
        for token, i in self._ids.items():
            self.tokens[i] = token
        self._size = [*map(len, self.tokens)]
        self._most = max(self._size)
        # Of each token: the longest shorter token that it begins with, and the two that merging joined to make it.
        self._shorter, self._left, self._right = ([-1] * len(self.tokens) for _ in range(3))
        self._merges: dict[int, int] = {}
        self._matches = ahocorasick.Automaton()
        for token, i in sorted(self._ids.items(), key=lambda item: item[1]):
            self._matches.add_word(token.decode("latin-1"), i)
            if len(token) > 1:
                self._add(token, i)
        self._matches.make_automaton()
        self._apart: dict[int, bool] = {}
        self._known: dict[str, bytes] = {}
        self._before: dict[str, bytes] = {}

    def _add(self, token: bytes, i: int) -> None:
        """Find how a token was made from earlier ones."""
        for size in range(len(token) - 1, 0, -1):
            if (left := self._ids.get(token[:size])) is None:
                continue
            if self._shorter[i] < 0:
                self._shorter[i] = left
            right = self._ids.get(token[size:], i)
            if left < i and right < i and self._stay_apart(left, right):
                self._left[i], self._right[i] = left, right
                self._merges[(left << 32) + right] = i
                return
        raise ValueError(f"no merge of earlier tokens gives {token!r}")

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens gives these two tokens again.

        Their own merges are undone from the last to the first.  The tokens that
        then touch must not have a merge that comes before the one undone.
        """
        before = inf
        while self._merges.get((left << 32) + right, inf) >= before:
            if self._left[left] < 0 and self._left[right] < 0:
                return True
            if self._left[right] < 0 or (self._left[left] >= 0 and left > right):
                before, left = left, self._right[left]
            else:  # of equal merges the left one comes first
                before, right = right + 1, self._left[right]
        return False

    def _fits(self, left: int, right: int) -> bool:
        """Whether the tokens can be neighbours, remembered for each pair."""
        pair = (left << 32) + right
        if (known := self._apart.get(pair)) is None:
            known = self._apart[pair] = self._stay_apart(left, right)
        return known

    def encode_piece(self, piece: bytes) -> list[int]:
        """The token ids of one piece."""
        if (whole := self._ids.get(piece)) is not None:
            return [whole]
        letters, fits, longest, size = piece.decode("latin-1"), self._fits, self._matches.iter_long, self._size
        path = [token for _, token in longest(letters)]
        wrong = next((k for k in range(1, len(path)) if not fits(path[k - 1], path[k])), None)
        if wrong is None:
            return path
        token, path, dead = path[wrong], path[:wrong], set()
        at = sum([size[i] for i in path])
        while True:
            end = at + size[token]
            if end not in dead and (not path or fits(path[-1], token)):
                path.append(token)
                if end == len(piece):
                    return path
                at, (_, token) = end, next(longest(letters[end:end + self._most]))
            elif self._shorter[token] >= 0:
                token = self._shorter[token]
            else:  # no token fits here, so the one before must end elsewhere
                dead.add(at)
                token = path.pop()
                at -= size[token]

    def _words(self, text: str) -> list[str]:
        """The text in parts that can be encoded on their own."""
        if not self._usual or OTHER_SPACE.search(text):
            return self._pieces(text)
        first, *others = text.split(" ")
        return [first, *[" " + word for word in others]]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; a null text is empty."""
        cut = [self._words(text or "") for text in texts]
        if len(self._known) > REMEMBERED:
            self._known, self._before = {}, self._known
        if len(self._apart) > 2 * REMEMBERED:
            self._apart.clear()
        known, before = self._known, self._before
        for word in {word for own in cut for word in own} - known.keys():
            if word in before:
                known[word] = before[word]
                continue
            pieces = self._pieces(word)
            for piece in pieces:
                if piece not in known:
                    known[piece] = before.get(piece) or array("I", self.encode_piece(piece.encode())).tobytes()
            known[word] = b"".join([known[piece] for piece in pieces])
        return [b"".join(map(known.__getitem__, own)) for own in cut]

    def decode(self, rows: pa.ListArray) -> pa.BinaryArray:
        """The bytes of each row of token ids; a null row gives null."""
        ids = rows.flatten().to_numpy(zero_copy_only=False)
        ends = np.cumsum(np.append(0, np.take(self._size, ids)))
        counts = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(rows), 0).to_numpy(zero_copy_only=False)))
        data = pa.py_buffer(b"".join(map(self.tokens.__getitem__, ids.tolist())))
        found = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(ends[counts].astype("i8")), data])
        return pc.if_else(rows.is_valid(), found, None).cast(pa.binary())


@lru_cache(maxsize=2)
def vocabulary(ranks: bytes, pattern: str) -> ByteBpe:
    """The vocabulary of a rank file, built once per Python process."""
    return ByteBpe(ranks, pattern)


def read_ranks(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode(df: DataFrame, ranks: bytes, pattern: str = PATTERN, text: str = "text", into: str = "ids") -> DataFrame:
    """Add the token ids of each whole text as an array of integers.

    A null text counts as empty and gets an empty array.  Strings that look like
    special tokens are ordinary text.  A column called ``into`` is replaced, and
    other columns and repeated rows stay as they are.  ``ranks`` is sent to the
    tasks, so the file need not be on every machine.
    """
    sent = df.sparkSession.sparkContext.broadcast(ranks)

    def start():
        bpe = vocabulary(sent.value, pattern)
        return lambda texts: [np.frombuffer(ids, "<u4").astype("i4") for ids in bpe.encode(texts)]

    return with_column(df, into, ArrayType(IntegerType()), text, start)


def decode(df: DataFrame, ranks: bytes, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """Add the bytes that the token ids stand for; null ids give null.

    They are bytes because a token can end within a character.  A column called
    ``into`` is replaced.
    """
    sent = df.sparkSession.sparkContext.broadcast(ranks)
    df = df.select(*[f"`{c}`" for c in df.columns if c != into or c == ids])
    left = [field for field in df.schema.fields if field.name != into]

    source, kept = df.columns.index(ids), [df.columns.index(field.name) for field in left]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary(sent.value, PATTERN)
        for batch in slices(batches):
            columns = [*[batch.column(k) for k in kept], bpe.decode(batch.column(source))]
            yield pa.RecordBatch.from_arrays(columns, names=[*[field.name for field in left], into])

    return df.mapInArrow(run, StructType([*left, StructField(into, BinaryType())]))
