"""Remove passages that an earlier document already has.

A passage counts as repeated if a window of consecutive words occurs in a
document with a smaller key.  Windows are found level by level.  First, every
window is labelled by one window of half its length: of all those in it, the
one with the smallest hash.  Equal windows have equal labels, and neighbours
mostly share one, so a text has few labels.  Only labels that more than one
document has are extended to the full length.  There doubling ends: a longer
repeat consists of repeated windows.

Neighbouring windows with the same label form a run, and runs with the same
words are compared as a whole, so copies of a document cost a row for each run
and not for each word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from xxhash import xxh64_intdigest

from .batches import slices
from .workspace import stored

#: Word hashes that a task remembers; beyond it, it starts afresh.
REMEMBERED = 500_000
BASE = 0x9E3779B97F4A7C15


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[word] = xxh64_intdigest(word)
        return found


class _Hashes:
    """Hashes of any stretch of a text's words, from sums over its beginnings."""

    def __init__(self, base: int = BASE):
        self._base, self._back = base, pow(base, -1, 1 << 64)
        self._powers = self._inverse = np.ones(1, "u8")
        self._words = _WordHashes()

    def read(self, words: list[bytes]) -> None:
        count = len(words)
        if count >= len(self._powers):
            size = 2 * count + 1
            self._powers, self._inverse = (np.concatenate([np.ones(1, "u8"), np.full(size, b, "u8")]).cumprod(dtype="u8")
                                           for b in (self._base, self._back))
        own = np.fromiter(map(self._words.__getitem__, words), "u8", count)
        self._sums = np.concatenate([np.zeros(1, "u8"), np.cumsum(own * self._powers[:count], dtype="u8")])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        mixed = (self._sums[end] - self._sums[start]) * self._inverse[start]
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        return mixed ^ (mixed >> np.uint64(32))


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - (width - reach)], values[width - reach:]) if width > reach else values


def _runs(hashes: _Hashes, count: int, window: int) -> tuple[np.ndarray, ...]:
    """Of each run of windows with one label: label, hash of all its words, first window, number of windows."""
    half = window // 2
    at = np.arange(count - half + 1)
    labels = _lowest(hashes.of(at, at + half), window - half + 1)
    first = np.concatenate([[0], 1 + np.flatnonzero(labels[1:] != labels[:-1])])
    number = np.diff(np.append(first, len(labels)))
    return labels[first].view("i8"), hashes.of(first, first + number - 1 + window).view("i8"), first, number


def split_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, unchanged."""
    return (text or "").encode().split()


SPAN = "label long, whole long, doc long, version int, first long, number long"


def _text_runs(docs: DataFrame, window: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _Hashes()
        for batch in slices(batches):
            found = []
            for doc, version, text in zip(*(c.to_pylist() for c in batch.columns)):
                words = split_words(text)
                if len(words) >= window:
                    hashes.read(words)
                    label, whole, first, number = _runs(hashes, len(words), window)
                    found.append((label, whole, np.full(len(label), doc), np.full(len(label), version, "i4"), first, number))
            if found:
                yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*found)],
                                      names=["label", "whole", "doc", "version", "first", "number"])

    return docs.mapInArrow(run, SPAN)


def _single_windows(runs: DataFrame, window: int) -> DataFrame:
    """The windows of runs, given with their document's text: label, hash, doc, version, first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _Hashes()
        for batch in slices(batches):
            found = []
            for doc, version, text, spans in zip(*(c.to_pylist() for c in batch.columns)):
                hashes.read(split_words(text))
                for span in spans:
                    at = np.arange(span["first"], span["first"] + span["number"])
                    found.append((np.full(len(at), span["label"]), hashes.of(at, at + window).view("i8"),
                                  np.full(len(at), doc), np.full(len(at), version, "i4"), at))
            if found:
                yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*found)],
                                      names=["label", "whole", "doc", "version", "first"])

    return runs.mapInArrow(run, "label long, whole long, doc long, version int, first long")


def _with_least(rows: DataFrame) -> DataFrame:
    """Add ``least``: the smallest key of a document with the same words (label, whole)."""
    # Read back from a table, the keys leave Spark free to split the rows of a very common passage.
    return rows.join(stored(rows.groupBy("label", "whole").agg(F.min("doc").alias("least")), "least"), ["label", "whole"])


def repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    """(doc, version, first, number): runs of windows that an earlier document has too.

    ``docs`` has doc (a long, not null), version (tells apart rows with one key) and text.
    """
    runs = stored(_text_runs(docs, window), "runs")
    repeated = runs.groupBy("label").agg(F.min("doc").alias("least"), F.max("doc").alias("most")).where("most > least")
    runs = stored(_with_least(runs.join(repeated.select("label"), "label", "left_semi")), "repeated-runs")
    copied = runs.where("doc > least").select("doc", "version", "first", "number")
    # What is left to compare are different runs with one label.  The earliest document stands for all that share a run.
    kept = runs.where("doc = least")
    mixed = kept.groupBy("label").agg(F.min("doc").alias("least"), F.max("doc").alias("most")).where("most > least")
    spans = kept.join(mixed.select("label"), "label", "left_semi").groupBy("doc", "version").agg(
        F.collect_set(F.struct("label", "first", "number")).alias("spans"))
    texts = docs.join(spans.hint("shuffle_hash"), ["doc", "version"]).select("doc", "version", "text", "spans")
    single = _with_least(stored(_single_windows(texts, window), "windows")).where("doc > least")
    return copied.unionByName(single.select("doc", "version", "first", F.lit(1).cast("long").alias("number")))


def remove_repeats(df: DataFrame, window: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``kept``, ``n_words`` and ``n_removed`` to each row.

    A word goes if a window of ``window`` consecutive words that covers it also
    starts in a row with a smaller ``key``.  Windows are judged on the texts as
    given.  ``kept`` holds the words that stay, joined by single spaces.  Rows
    with a null key or text are compared with nothing and keep their words (a
    null text has none).  Rows that share a key don't count as earlier than one
    another.
    """
    if window < 2:
        raise ValueError("a window has at least two words")
    added = [StructField("kept", StringType()), StructField("n_words", LongType()), StructField("n_removed", LongType())]
    names = [c for c in df.columns if c not in ("kept", "n_words", "n_removed")]
    rows = df.select(F.struct(*[f"`{c}`" for c in names if c != text]).alias("row"), F.col(key).cast("long").alias("doc"),
                     F.hash(text).alias("version"), F.col(text).alias("text"))
    docs = rows.where("doc is not null and text is not null").select("doc", "version", "text")
    spans = repeated_spans(docs, window).groupBy("doc", "version").agg(F.collect_set(F.struct("first", "number")).alias("spans"))
    joined = rows.join(spans.hint("shuffle_hash"), ["doc", "version"], "left").select("row", "text", "spans")
    schema = StructType([joined.schema["row"], df.schema[text], *added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            kept, counts, removed = [], [], []
            for value, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                words = split_words(value)
                if spans:
                    edge = np.zeros(len(words) + 1, "i8")
                    first = np.array([s["first"] for s in spans])
                    np.add.at(edge, first, 1)
                    np.add.at(edge, first + [s["number"] - 1 + window for s in spans], -1)
                    stay = np.flatnonzero(np.cumsum(edge)[:-1] == 0)
                    left = [words[k] for k in stay]
                else:
                    left = words
                kept.append(b" ".join(left).decode())
                counts.append(len(words))
                removed.append(len(words) - len(left))
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(kept, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
                                  names=schema.names)

    return joined.mapInArrow(run, schema).select(*[
        f"`{c}`" if c == text else f"row.`{c}`" for c in names], *[f.name for f in added])
