"""Pack tokenized documents into as few training sequences as possible.

Only the piece lengths decide how well pieces share sequences, and there are
no more of them than a sequence has tokens.  So Spark counts the pieces of
each length, the plan is made from that small table of counts, and each piece
then finds its place by its rank among pieces of its length.

The plan follows Martello and Toth: a small set of pieces that dominates every
other set with the same longest piece is fixed for good, which shrinks the
problem; best fit packs what remains.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from ..session import cut_lineage
from .batches import slices
from .bpe import vocabulary

#: Pieces of one length that are ranked in one task.
RANKED = 200_000

#: So many sequences that all hold pieces of these lengths.
Pattern = tuple[int, tuple[int, ...]]


def _dominating(lengths: list[int], counts: dict[int, int], longest: int, capacity: int) -> tuple[int, ...] | None:
    """At most three pieces, ``longest`` among them, that no other set with it can better.

    ``lengths`` ascend and have a count above zero.
    """
    def fitting(room: int, taken: tuple[int, ...]) -> int | None:
        for k in range(bisect_right(lengths, room) - 1, -1, -1):
            if counts[lengths[k]] > taken.count(lengths[k]):
                return lengths[k]
        return None

    def smallest(taken: tuple[int, ...], number: int) -> int | None:
        found: list[int] = []
        for length in lengths:
            found += [length] * min(number - len(found), counts[length] - taken.count(length))
            if len(found) == number:
                return sum(found)
        return None

    room, alone = capacity - longest, (longest,)
    second = fitting(room, alone)
    if second is None:
        return alone
    pair = smallest(alone, 2)
    if second == room or pair is None or pair > room:
        return longest, second
    three, third = smallest(alone, 3), fitting(room - second, (longest, second))
    # With at most two more pieces, none of them can be longer than these two, the shorter never above half the room.
    if third is not None and (three is None or three > room) and third >= (fitting(room // 2, alone) or 0):
        return longest, second, third
    return None


def _reduce(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Fix dominating sets, many at once, and take their pieces out of ``counts``."""
    fixed, changed = [], True
    while changed:
        changed = False
        for longest in sorted(counts, reverse=True):
            while counts.get(longest):
                best = _dominating(sorted(counts), counts, longest, capacity)
                if best is None:
                    break
                times = min(counts[x] // best.count(x) for x in best)
                fixed.append((times, best))
                for x in best:
                    counts[x] -= times
                    if not counts[x]:
                        del counts[x]
                changed = True
    return fixed


def _best_fit(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Longest pieces first, each into the fullest sequence that has room for it."""
    patterns: dict[int, list[tuple[int, tuple[int, ...]]]] = {}  # by room left
    rooms: list[int] = []

    def put(room: int, times: int, pieces: tuple[int, ...]) -> None:
        if room not in patterns:
            patterns[room] = []
            insort(rooms, room)
        patterns[room].append((times, pieces))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_right(rooms, length - 1)
            room = rooms[at] if at < len(rooms) else capacity
            each = room // length  # a sequence that took one stays the fullest while it has room
            if at < len(rooms):
                times, pieces = patterns[room].pop()
                if not patterns[room]:
                    del patterns[room], rooms[at]
            else:
                times, pieces = max(1, left // each), ()
            full = min(times, left // each)
            if full:
                put(room - each * length, full, pieces + (length,) * each)
            left -= full * each
            if full < times:
                rest = min(left, each)
                put(room - rest * length, 1, pieces + (length,) * rest)
                left -= rest
                if times - full > 1:
                    put(room, times - full - 1, pieces)
    return [p for own in patterns.values() for p in own]


def plan(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """How to pack ``counts[length]`` pieces of each length (1 to ``capacity``) into sequences."""
    left = {length: n for length, n in counts.items() if n}
    return _reduce(left, capacity) + _best_fit(left, capacity)


class _Places:
    """Where the n-th piece of a length goes, from the plan's patterns."""

    def __init__(self, patterns: list[Pattern]):
        ranges, given, sequence = [], {}, 0
        for times, pieces in patterns:
            offset = 0
            for length in dict.fromkeys(pieces):
                each = pieces.count(length)
                first = given.get(length, 0)
                ranges.append(((length << 44) + first, sequence, each, offset))
                given[length] = first + times * each
                offset += each * length
            sequence += times
        self._first, self._sequence, self._each, self._offset = np.array(sorted(ranges), "i8").reshape(-1, 4).T

    def of(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = (length << 44) + rank
        k = np.searchsorted(self._first, key, "right") - 1
        past = key - self._first[k]
        return self._sequence[k] + past // self._each[k], self._offset[k] + past % self._each[k] * length


def pieces(df: DataFrame, definition: str, capacity: int, end: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each text's ids and ``end``, cut into pieces of ``capacity`` tokens if longer.

    Columns: key, piece (from 0), start, length, ids_crc32.  A null text is empty.
    """
    sent, last = df.sparkSession.sparkContext.broadcast(definition), end.to_bytes(4, "little")
    schema = StructType([df.schema[key], StructField("piece", IntegerType()), *(StructField(c, LongType()) for c in ("start", "length", "ids_crc32"))])
    kinds = [to_arrow_type(f.dataType) for f in schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary(sent.value)
        for batch in slices(batches):
            rows = []
            for name, ids in zip(batch.column(0).to_pylist(), bpe.encode(batch.column(1).to_pylist())):
                ids += last
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at:at + 4 * capacity]
                    rows.append((name, k, at // 4, len(own) // 4, zlib.crc32(own)))
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=schema.names)

    return df.select(key, text).mapInArrow(run, schema)


def pack(cut: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` from 1 to ``capacity``.

    Pieces of one length are ranked in groups of bounded size, so a length
    that many pieces share is spread over many tasks.
    """
    cut = cut_lineage(cut)
    names = [c for c in cut.columns if c not in ("sequence_id", "offset")]
    counts = {r["length"]: r["count"] for r in cut.groupBy("length").count().collect()}  # at most ``capacity`` rows
    sent = cut.sparkSession.sparkContext.broadcast(_Places(plan(counts, capacity)))
    groups = 1 + sum(counts.values()) // RANKED
    dealt = cut.select(*names, F.pmod(F.xxhash64(*[c for c in names if c != "length"]), F.lit(groups)).alias("_group"))
    sizes = dealt.groupBy("length", "_group").agg(F.count("*").alias("_size"))
    earlier = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "_group", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("length", "_group").orderBy(*[c for c in names if c != "length"])
    ranked = (dealt.withColumn("_rank", F.row_number().over(inside)).join(sizes, ["length", "_group"])
              .select(*names, (F.col("_before") + F.col("_rank") - 1).alias("_rank")))
    schema = StructType([*(ranked.schema[c] for c in names), StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(batch.schema.get_field_index(c)).to_numpy(zero_copy_only=False) for c in ("length", "_rank"))
            found = sent.value.of(length.astype("i8"), rank)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, found)], names=schema.names)

    return ranked.mapInArrow(run, schema)
