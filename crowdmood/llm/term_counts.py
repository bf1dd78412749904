"""Exact counts of all words of large texts, and how the sources of a language differ in them.

Terms are runs of letters: ``A``-``Z``, ``a``-``z`` and everything beyond ASCII.
A task reads texts as bytes and counts their terms in numpy.  Terms of up to 8
and up to 16 bytes become one or two unsigned 64-bit integers, are put in order
by a radix sort, and equal ones then lie side by side.  Longer terms lie in
buckets of their own, by length, and are sorted as bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import small_side
from .batches import slices
from .workspace import stored

#: Bytes of text whose terms a task counts at once.
CHUNK = 8 << 20
#: Values of sources and terms, and pairs of sources, that are compared in one group.
CELLS, PAIRS = 1 << 15, 1 << 20
#: Shares are counted in these parts of a whole, and every count is raised by this much.
WHOLE, RAISED = 1_000_000_000, 5
COUNTED = "lang string, source string, term string, count long, docs long"

_LOWER = np.arange(256, dtype="u1")
_LOWER[ord("A"):ord("Z") + 1] += 32
_IN_TERM = np.array([chr(b).isalpha() or b > 127 for b in range(256)])


def radix_order(words: list[np.ndarray]) -> np.ndarray:
    """The stable order of rows of unsigned 64-bit words, the first word counting most."""
    order = np.arange(len(words[0]))
    for word in reversed(words):
        for shift in range(0, 64, 16):
            digit = ((word >> np.uint64(shift)) & np.uint64(0xFFFF)).astype("u2")
            if len(digit) and (digit != digit[0]).any():
                order = order[np.argsort(digit[order], kind="stable")]  # a radix sort, for 16 bits
    return order


def _packed(data: np.ndarray, start: np.ndarray, size: np.ndarray, width: int) -> list[np.ndarray]:
    """Terms of up to 8 * ``width`` bytes as big-endian words, filled up with zeros."""
    at_each_byte = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))
    words = []
    for k in range(width):
        unused = np.clip(8 * (k + 1) - size, 0, 8).astype("u8") * np.uint64(8)
        word = at_each_byte[start + 8 * k].astype("u8")
        words.append(np.where(unused < 64, word >> (unused % 64) << (unused % 64), np.uint64(0)))
    return words


def count_terms(texts: pa.Array, group: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(group, term, count, documents) in pieces: how often each group's texts hold a term, and how many do.

    ``group`` has a number for each text, in ascending order.
    """
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], "i8")[texts.offset:texts.offset + len(texts) + 1]
    length = int(offsets[-1] - offsets[0])
    if not length:
        return
    text = _LOWER[np.frombuffer(texts.buffers()[2], "u1", length, int(offsets[0]))]
    inside = _IN_TERM[text]
    first, after = inside.copy(), np.append(~inside[1:], True) & inside
    first[1:] &= ~inside[:-1]
    borders = offsets[1:-1] - offsets[0]  # a term ends with its text
    borders = borders[(borders > 0) & (borders < length)]
    first[borders], after[borders - 1] = inside[borders], inside[borders - 1]
    start = np.flatnonzero(first)
    size = np.flatnonzero(after) + 1 - start
    doc = np.searchsorted(offsets[1:] - offsets[0], start, side="right")
    width = np.where(size <= 16, (size + 7) // 8 * 8, 1 << np.ceil(np.log2(np.maximum(size, 1))).astype("i8"))
    data = np.concatenate([text, np.zeros(int(width.max(initial=16)), "u1")])
    for own in np.unique(width):
        rows = np.flatnonzero(width == own)
        if own <= 16:
            words = _packed(data, start[rows], size[rows], int(own) // 8)
            order = radix_order(words)
            words = [word[order] for word in words]
            changed = np.logical_or.reduce([word[1:] != word[:-1] for word in words])
            terms = np.stack(words, axis=1).astype(">u8").view(f"S{own}").ravel()
        else:
            wide = np.lib.stride_tricks.sliding_window_view(data, own)[start[rows]]
            wide[np.arange(own) >= size[rows][:, None]] = 0
            terms = wide.view(f"S{own}").ravel()
            order = np.argsort(terms, kind="stable")
            terms = terms[order]
            changed = terms[1:] != terms[:-1]
        of_doc = doc[rows][order]  # ascending within a term, since the order is stable
        of_group = group[of_doc]
        run = np.flatnonzero(np.append(True, changed | (of_group[1:] != of_group[:-1])))
        new_doc = np.append(True, changed | (of_doc[1:] != of_doc[:-1]))
        yield of_group[run], terms[run], np.diff(np.append(run, len(rows))), np.add.reduceat(new_doc.astype("i8"), run)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def counted(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(held).sort_by([("lang", "ascending"), ("source", "ascending")]).combine_chunks()
        lang, source = rows["lang"].combine_chunks(), rows["source"].combine_chunks()
        other = pc.or_(pc.not_equal(lang[1:], lang[:-1]), pc.not_equal(source[1:], source[:-1]))
        group = np.append(0, np.cumsum(other.to_numpy(zero_copy_only=False)))
        first = np.flatnonzero(np.append(True, np.diff(group) > 0))
        langs, sources = lang.take(pa.array(first)), source.take(pa.array(first))
        for text in rows["text"].chunks:
            for own, term, count, docs in count_terms(text, group):
                terms = pa.array(term, pa.binary()).cast(pa.string())
                own = pa.array(own)
                yield pa.RecordBatch.from_arrays([langs.take(own), sources.take(own), terms, pa.array(count), pa.array(docs)],
                                                 names=["lang", "source", "term", "count", "docs"])

    held, size = [], 0
    for batch in slices(batches):
        held.append(batch)
        size += batch.column("text").nbytes
        if size >= CHUNK:
            yield from counted(held)
            held, size = [], 0
    if held:
        yield from counted(held)


def term_counts(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """(lang, source, term, count, docs): every term of every group of whole texts.

    ``docs`` is the number of texts that hold the term.  Only ``A``-``Z`` are
    lower-cased.  A null text, language or source counts as empty.  Every row
    counts, also a repeated one; other columns are ignored.
    """
    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))])
    return rows.mapInArrow(_count, COUNTED).groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def _share(count: str, total: str, terms: str) -> Column:
    """A raised count's share of all raised counts in billionths, rounded down, plus one; exact at any size."""
    return F.expr(f"CASE WHEN {terms} > 0 THEN 1 + CAST({WHOLE} AS DECIMAL(10, 0)) * CAST({count} + {RAISED} AS DECIMAL(20, 0))"
                  f" DIV CAST({total} + {RAISED} * {terms} AS DECIMAL(20, 0)) ELSE 0 END")


def _distances(rows: pa.Table) -> pa.Table:
    """Summed differences between sources over one block of terms.

    A row without a term has the share of all terms that its source lacks.
    """
    lang, stripe, stripes = (rows[c][0].as_py() for c in ("lang", "stripe", "stripes"))
    known = rows["term"].is_valid()
    usual = rows.filter(pc.invert(known)).sort_by("source")
    rows, sources = rows.filter(known), usual["source"].combine_chunks()
    terms = rows["term"].combine_chunks().dictionary_encode()
    shares = np.repeat(usual["share"].to_numpy()[:, None], len(terms.dictionary), axis=1)
    place = pc.index_in(rows["source"].combine_chunks(), value_set=sources)
    shares[place.to_numpy(zero_copy_only=False), terms.indices.to_numpy(zero_copy_only=False)] = rows["share"].to_numpy()
    own, item = (x.ravel() for x in np.meshgrid(np.arange(stripe, len(sources), stripes), np.arange(len(sources)), indexing="ij"))
    value = np.concatenate([np.abs(shares - shares[k]).sum(axis=1) for k in range(stripe, len(sources), stripes)] or [np.empty(0, "i8")])
    other = own != item
    own, item, value = own[other], item[other], value[other]
    return pa.table({"lang": pa.array([lang] * len(own), pa.string()), "source": sources.take(pa.array(own)),
                     "item": sources.take(pa.array(item)), "value": value.astype("i8")})


def divergence(docs: DataFrame, least_docs: int = 30, ranks: int = 50) -> DataFrame:
    """(lang, source, part, item, value, rank): how the sources of each language differ in their words.

    A language keeps the terms that at least ``least_docs`` of its texts hold.
    Each source, and the language as a whole, gives every kept term a share in
    billionths, from its count plus five.  Part ``pair`` ranks the other sources
    of the language by their summed differences from the source (zero if no term
    is kept).  Part ``term`` has the ``ranks`` terms of the source whose shares
    exceed the language's the most.  Equal values are ranked by item.

    A null text, language or source counts as empty.  Every row counts, also a
    repeated one; an empty table gives no rows, and other columns are ignored.
    """
    counts = stored(term_counts(docs), "term-counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("count").alias("lang_count")).where(F.col("docs") >= least_docs)
    counts = stored(counts.select("lang", "source", "term", "count").join(kept.drop("docs"), ["lang", "term"]), "kept-terms")
    groups = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    groups = groups.join(counts.groupBy("lang", "source").agg(F.sum("count").alias("total")), ["lang", "source"], "left")
    whole = counts.groupBy("lang", "term").agg(F.first("lang_count").alias("n")).groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    sizes = groups.groupBy("lang").agg(F.count("*").alias("sources"))
    groups = groups.join(sizes, "lang").join(whole, "lang", "left").na.fill(0, ["total", "terms", "lang_total"])
    groups = groups.withColumn("blocks", F.ceil(F.greatest(F.lit(1), F.col("terms")) * F.col("sources") / CELLS)).withColumn(
        "stripes", F.ceil(F.col("sources") * F.col("sources") / PAIRS))
    groups = small_side(stored(groups, "term-groups"))
    shares = counts.join(groups, ["lang", "source"]).withColumn("share", _share("count", "total", "terms"))

    best = shares.withColumn("value", F.col("share") - _share("lang_count", "lang_total", "terms")).where("value > 0")
    terms = _ranked(best.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value"))

    columns = ["lang", "source", "term", "share", "block", "stripes"]
    usual = groups.withColumn("share", _share("0", "total", "terms")).withColumn("term", F.lit(None).cast("string"))
    usual = usual.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    cells = shares.withColumn("block", F.pmod(F.xxhash64("term"), F.col("blocks"))).select(columns).unionByName(usual.select(columns))
    cells = cells.withColumn("stripe", F.explode(F.sequence(F.lit(0).cast("long"), F.col("stripes") - 1)))
    pairs = cells.groupBy("lang", "block", "stripe").applyInArrow(_distances, "lang string, source string, item string, value long")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    return _ranked(pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value")).unionByName(terms.where(F.col("rank") <= ranks))


def _ranked(rows: DataFrame) -> DataFrame:
    best_first = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(best_first))
