"""Token ids in seekable compressed files.

A file follows the Zstandard seekable format: independent frames, then a seek
table with the sizes and a checksum of each frame.  Every frame holds whole
documents, as little-endian unsigned 32-bit ids.  Before the seek table, a
skippable frame lists the documents, so a reader finds and decompresses the
frames of the documents it wants alone, and any Zstandard tool can unpack the
plain ids.
"""

from __future__ import annotations

import io
import struct
from collections.abc import Callable, Iterator
from itertools import islice
from typing import Any, BinaryIO

import pyarrow as pa
import pyarrow.compute
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from .batches import ROWS, slices
from .bpe import vocabulary

SEEK_TABLE, SKIPPABLE, FOOTER = 0x184D2A5E, 0x184D2A50, bytes.fromhex("b1ea928f")
#: Bytes of ids in a frame and in a file, before compression; a longer document has its own.
FRAME_BYTES, FILE_BYTES = 1 << 18, 1 << 25


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def file_bytes(documents: pa.Array, tokens: list[bytes], part: int = 0, place: int = 0, frame_bytes: int = FRAME_BYTES) -> bytes:
    """One file; ``part`` and ``place`` say where it stands among the files of its data set."""
    frames, held, lengths, numbers = [], [], [], []
    squeeze = zstandard.ZstdCompressor(level=3, write_checksum=False)
    out = io.BytesIO()

    def close() -> None:
        raw = b"".join(held)
        frames.append((out.write(squeeze.compress(raw)), len(raw), _checksum(raw)))
        held.clear()

    for ids in tokens:
        if held and sum(map(len, held)) + len(ids) > frame_bytes:
            close()
        held.append(ids)
        lengths.append(len(ids) // 4)
        numbers.append(len(frames))
    if held:
        close()
    index = pa.record_batch([documents, pa.array(lengths, pa.int64()), pa.array(numbers, pa.int32())], names=["document", "length", "frame"])
    index = index.replace_schema_metadata({"part": str(part), "place": str(place)})
    with pa.ipc.new_stream(sink := pa.BufferOutputStream(), index.schema) as stream:
        stream.write_batch(index)
    index = squeeze.compress(sink.getvalue().to_pybytes())
    frames.append((out.write(struct.pack("<II", SKIPPABLE, len(index)) + index), 0, _checksum(b"")))
    table = b"".join(struct.pack("<III", *f) for f in frames)
    out.write(struct.pack("<II", SEEK_TABLE, len(table) + 9) + table + struct.pack("<IB", len(frames), 0x80) + FOOTER)
    return out.getvalue()


class TokenFile:
    """Random access to one file, which is anything that can seek and read."""

    def __init__(self, source: BinaryIO):
        self._source = source
        source.seek(-9, io.SEEK_END)
        count, flags, footer = struct.unpack("<IB4s", source.read(9))
        if footer != FOOTER or not flags & 0x80:
            raise ValueError("not a seekable file with checksums")
        source.seek(-9 - 12 * count, io.SEEK_END)
        self._frames, at = [], 0
        for size, length, checksum in struct.iter_unpack("<III", source.read(12 * count)):
            self._frames.append((at, size, length, checksum))
            at += size
        at, size, *_ = self._frames.pop()
        source.seek(at + 8)
        packed = zstandard.ZstdDecompressor().decompress(source.read(size - 8))
        self.index = pa.ipc.open_stream(packed).read_all()
        self.part, self.place = (int(self.index.schema.metadata[k]) for k in (b"part", b"place"))

    def frame(self, number: int) -> bytes:
        at, size, length, checksum = self._frames[number]
        self._source.seek(at)
        raw = zstandard.ZstdDecompressor().decompress(self._source.read(size), max_output_size=length)
        if _checksum(raw) != checksum:
            raise ValueError(f"frame {number} is damaged")
        return raw

    def read(self, wanted: set | None = None) -> Iterator[tuple[Any, int, bytes]]:
        """(document, ids before it in the file, its ids as bytes), of all or the wanted documents."""
        opened, raw, at, before = -1, b"", 0, 0
        columns = (self.index.column(name).to_pylist() for name in ("document", "length", "frame"))
        last = -1
        for document, length, number in zip(*columns):
            if number != last:
                last, at = number, 0
            if wanted is None or document in wanted:
                if opened != number:
                    opened, raw = number, self.frame(number)
                yield document, before, raw[at:at + 4 * length]
            at += 4 * length
            before += length


def write(df: DataFrame, definition: str, path: str, key: str = "doc_id", text: str = "text",
          end: int | None = None, file_limit: int = FILE_BYTES) -> None:
    """Encode each whole text (null: empty), append ``end`` and write files in ascending ``key`` order.

    Spark's text writer stores the files, so they reach any file system that
    Spark knows and a lost task leaves no half file.  Its line end is the
    seekable format's closing magic number.  An empty table writes no file.
    """
    sent = df.sparkSession.sparkContext.broadcast(definition)
    last = b"" if end is None else struct.pack("<I", end)
    kind = to_arrow_type(df.schema[key].dataType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, part, place = vocabulary(sent.value), TaskContext.get().partitionId(), 0
        keys, tokens, size = [], [], 0

        def closed() -> pa.RecordBatch:
            data = file_bytes(pa.array(keys, kind), tokens, part, place)
            return pa.record_batch([pa.array([data.removesuffix(FOOTER)], pa.binary())], names=["file"])

        for batch in slices(batches):
            for name, ids in zip(batch.column(0).to_pylist(), bpe.encode(batch.column(1).to_pylist())):
                if keys and size + len(ids) > file_limit:
                    yield closed()
                    keys, tokens, size, place = [], [], 0, place + 1
                keys.append(name)
                tokens.append(ids + last)
                size += len(ids) + len(last)
        if keys:
            yield closed()

    ordered = df.select(key, text).repartitionByRange(key).sortWithinPartitions(key, text)
    files = ordered.mapInArrow(run, StructType([StructField("file", BinaryType())]))
    (files.select(F.col("file").cast("string")).write.option("encoding", "ISO-8859-1")
     .option("lineSep", FOOTER.decode("latin-1")).option("maxRecordsPerFile", 1).text(path))


def _files(spark: SparkSession, path: str, schema: StructType, rows: Callable[[TokenFile], pa.RecordBatch]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                yield from rows(TokenFile(pa.BufferReader(content.as_buffer())))

    found = spark.read.format("binaryFile").option("pathGlobFilter", "*.txt").load(path).where("length > 0").select("content")
    return found.mapInArrow(run, schema)


def read(spark: SparkSession, path: str, key: StructField, wanted: set | None = None) -> DataFrame:
    """The documents of all files, or the wanted ones: ``key``, ``tokens`` (the ids as bytes),
    ``part`` and ``place`` of the file, and ``before``, the ids that precede them in it."""
    schema = StructType([key, *(StructField(n, t) for n, t in (("tokens", BinaryType()), ("part", IntegerType()),
                                                               ("place", IntegerType()), ("before", LongType())))])
    names, kinds = schema.names, [to_arrow_type(f.dataType) for f in schema]

    def rows(file: TokenFile) -> Iterator[pa.RecordBatch]:
        found = file.read(wanted)
        while some := list(islice(found, ROWS)):
            columns = [(name, ids, file.part, file.place, before) for name, before, ids in some]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*columns), kinds)], names=names)

    return _files(spark, path, schema, rows)


def starts(spark: SparkSession, path: str) -> DataFrame:
    """By ``part`` and ``place`` of a file: ``file_start``, the ids in all files before it.

    One row for each file, not for each document, is added up in order.
    """
    schema = StructType([StructField("part", IntegerType()), StructField("place", IntegerType()), StructField("size", LongType())])

    def rows(file: TokenFile) -> Iterator[pa.RecordBatch]:
        size = pa.compute.sum(file.index["length"]).as_py()
        yield pa.record_batch([pa.array([file.part], pa.int32()), pa.array([file.place], pa.int32()), pa.array([size])], names=schema.names)

    earlier = Window.orderBy("part", "place").rowsBetween(Window.unboundedPreceding, -1)
    return _files(spark, path, schema, rows).select(
        "part", "place", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("file_start"))
