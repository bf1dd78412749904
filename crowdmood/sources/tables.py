"""Readers with declared schemas, and table writers.

Raw tables are read with their declared schema (never inferred), so a bad
file fails loudly instead of silently changing column types.  Parquet, JSON
and CSV (with a header) are supported; CSV text may span lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .. import schemas
from ..session import Scratch


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def path_exists(spark: SparkSession, path: str) -> bool:
    return _path_exists(spark, path)


def read_table(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read one landed table (a file, folder or glob) with a declared schema."""
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "json":
        return reader.json(path)
    if fmt == "csv":
        return reader.csv(path, header=True, multiLine=True, escape='"')
    raise ValueError(f"unsupported format {fmt!r}")


def empty(spark: SparkSession, schema: StructType | str) -> DataFrame:
    return spark.createDataFrame([], schema)


def read_posts(spark, path, fmt="parquet", communities=None) -> DataFrame:
    """Raw forum posts; ``communities`` keeps only those forum sections (exact match)."""
    df = read_table(spark, path, schemas.RAW_POSTS, fmt)
    return df if communities is None else df.filter(F.col("community").isin(list(communities)))


def read_tweets(spark, path, fmt="parquet") -> DataFrame:
    return read_table(spark, path, schemas.RAW_TWEETS, fmt)


def read_coins(spark, path, fmt="parquet") -> DataFrame:
    return read_table(spark, path, schemas.COINS, fmt)


def read_event_windows(spark, path, fmt="parquet") -> DataFrame:
    return read_table(spark, path, schemas.EVENT_WINDOWS, fmt)


def read_raw_candles(spark, path, fmt="parquet") -> DataFrame:
    return read_table(spark, path, schemas.RAW_CANDLES, fmt)


def read_trades(spark, path, fmt="parquet") -> DataFrame:
    return read_table(spark, path, schemas.TRADES, fmt)


def read_emotion_replies(spark, path, fmt="parquet") -> DataFrame:
    return read_table(spark, path, schemas.EMOTION_REPLIES, fmt)


def union_batches(*frames: DataFrame) -> DataFrame:
    """Bag union by column name; duplicates stay."""
    if not frames:
        raise ValueError("union_batches needs at least one frame")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def write_table(df: DataFrame, path: str, partition_by=None, mode: str = "overwrite", fmt: str = "parquet",
                whole: bool = False) -> None:
    """Write a job table.  With ``partition_by`` and ``mode='overwrite'`` only
    the partitions present in ``df`` are replaced (dynamic overwrite), so a
    rerun of one day replaces that day and leaves the others alone.  A job that
    reads all its input sets ``whole``: then partitions that ``df`` lacks go."""
    w = df.write.mode(mode).format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by).option("partitionOverwriteMode", "static" if whole else "dynamic")
    if fmt == "csv":
        w = w.option("header", True)
    w.save(path)


def replace_partitions(df: DataFrame, path: str, by: str, values) -> None:
    """Make the rows of ``df`` the only ones that a table partitioned by ``by`` holds
    for these values; its other partitions keep their files.

    The rows may come from the table itself.  A value that ``df`` has no rows of
    is left with an empty file."""
    spark = df.sparkSession
    with Scratch(spark) as scratch:
        rows = scratch.keep(df)
        write_table(rows, path, partition_by=[by])
        left = {r[0] for r in rows.select(by).distinct().collect()}
        for value in set(values) - left:
            if path_exists(spark, f"{path}/{by}={value}"):
                write_table(rows.drop(by).limit(0), f"{path}/{by}={value}")


def read_written(spark: SparkSession, path: str, schema: StructType | str | None = None, fmt: str = "parquet") -> DataFrame:
    """Read back a job table; a missing table reads as empty when a schema is given."""
    if schema is not None and not _path_exists(spark, path):
        return empty(spark, schema)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        return reader.csv(path, header=True)
    return reader.format(fmt).load(path)
