"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints of 64 bits that differ in at most three bits differ in at
most one bit of one half.  So each half is indexed 32 times, each time with
another bit left out, and fingerprints that share such a variant are compared
in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from xxhash import xxh64_intdigest

from ..session import cut_lineage
from .batches import with_column
from .components import components, small_components

SEED = 42
#: Fingerprints that are compared with one another in one task at once.
BLOCK = 1024


def fingerprint(text: str | None, words: int = 3) -> int:
    """The SimHash of a text's shingles of ``words`` words, repeats included, as a signed integer.

    Case is dropped for A-Z.  A text with fewer words is one shingle, and one
    without words has fingerprint zero.
    """
    # Bytes split at exactly the ASCII white space and lower only A-Z.
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[k:] for k in range(words)))) if len(found) > words else [b" ".join(found)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    ones = np.zeros(64, "i8")
    for start in range(0, len(hashes), 1 << 14):
        part = hashes[start:start + (1 << 14)].view("u1").reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype="i8")
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(df: DataFrame, text: str = "text", words: int = 3, into: str = "fingerprint") -> DataFrame:
    """Add each whole text's fingerprint as a long."""
    return with_column(df, into, LongType(), text, lambda: lambda texts: [fingerprint(t, words) for t in texts])


def _star_links(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Links inside runs of rows with the same group, as stars around each cluster's first row."""
    held = None

    def links(group: np.ndarray, prints: np.ndarray, nodes: np.ndarray) -> pa.RecordBatch:
        a, b, shift = [], [], 1
        while shift < len(group):
            same = np.flatnonzero(group[shift:] == group[:-shift])
            if not len(same):
                break
            near = same[np.bitwise_count(prints[same] ^ prints[same + shift]) <= bits]
            a.append(near)
            b.append(near + shift)
            shift += 1
        a, b = (np.concatenate([np.empty(0, "i8"), *x]) for x in (a, b))
        root = small_components(len(group), a, b)
        own = np.flatnonzero(root != np.arange(len(group)))
        return pa.record_batch([pa.array(nodes[own]), pa.array(nodes[root[own]])], names=["a", "b"])

    for batch in batches:
        group, prints, nodes = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        columns = [group, prints.view("u8"), nodes]  # bits are counted of unsigned numbers
        held = columns if held is None else [np.concatenate(x) for x in zip(held, columns)]
        if len(held[0]) >= 8 * BLOCK:
            whole = np.searchsorted(held[0], held[0][-1])  # the last group may go on in the next batch
            yield links(*(c[:whole] for c in held))
            held = [c[whole:] for c in held]
    if held is not None:
        yield links(*held)


def near_links(prints: DataFrame, bits: int = 3) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints differing in at most ``bits`` (up to 3) bits.

    ``prints`` has one row (fingerprint, node) for each distinct fingerprint.
    Clusters come as stars, not as all their pairs.  A variant that very many
    fingerprints share is compared in blocks, every block with every other.
    """
    if not 0 <= bits <= 3:
        raise ValueError("two halves find differences of up to 3 bits")
    place = F.explode(F.sequence(F.lit(0), F.lit(63))).alias("place")
    half = F.when(F.col("place") < 32, F.col("fingerprint")).otherwise(F.shiftrightunsigned("fingerprint", 32))
    hole = F.expr("~shiftleft(1L, place % 32) & 4294967295L")
    variants = prints.select("fingerprint", "node", place).select(
        "fingerprint", "node", (F.shiftleft(F.col("place").cast("long"), 32) + half.bitwiseAND(hole)).alias("variant"))
    many = F.count("*").over(Window.partitionBy("variant"))
    shared = variants.withColumn("blocks", F.ceil(many / BLOCK)).withColumn("many", many).where("many > 1")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    pairs = shared.withColumn("own", own).withColumn("other", other).select(
        F.xxhash64("variant", F.least("own", "other"), F.greatest("own", "other")).alias("group"), "fingerprint", "node")
    dealt = pairs.repartition("group").sortWithinPartitions("group")
    return dealt.mapInArrow(lambda batches: _star_links(batches, bits), "a long, b long").distinct()


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3, bits: int = 3) -> DataFrame:
    """(key, fingerprint, component_id) of every row; ``key`` is an integer.

    Documents are linked if their fingerprints differ in at most ``bits`` bits;
    component_id is the smallest key that links lead to, the row's own
    included.  Copies are linked once, by their common fingerprint.  A row with
    a null key is linked like any other but never names a component.
    """
    prints = cut_lineage(fingerprints(df.select(key, text), text, words).select(key, "fingerprint"))
    nodes = cut_lineage(prints.groupBy("fingerprint").agg(F.min(key).cast("long").alias("first")))
    near = components(near_links(nodes.select("fingerprint", F.col("fingerprint").alias("node")), bits))
    found = nodes.join(near.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = found.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(found.join(least, "root").select("fingerprint", "component_id"), "fingerprint").select(key, "fingerprint", "component_id")
