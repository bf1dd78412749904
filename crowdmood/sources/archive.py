"""The daily bias archive: a ``date,bias`` table that past runs appended to.

The string ``None`` (a day without scored text) is a real category and stays
a string on read; only an empty field is null.  A missing or zero-byte
archive reads as zero rows.  Appends add only dates the archive lacks, so a
rerun after an interrupted run adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..session import Scratch
from .tables import empty, path_exists

ARCHIVE_COLUMNS = ["date", "bias"]


def read_bias_archive(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    if not path_exists(spark, path):
        return empty(spark, schemas.BIAS_ARCHIVE)
    if fmt == "csv":
        # nullValue stays the empty field, so the word None is kept as text.
        return (spark.read.schema(schemas.BIAS_ARCHIVE)
                .option("header", True).option("nullValue", "").csv(path))
    if fmt == "parquet":
        return spark.read.schema(schemas.BIAS_ARCHIVE).parquet(path)
    raise ValueError(f"unsupported archive format {fmt!r}")


def new_archive_rows(archive: DataFrame, batch: DataFrame) -> DataFrame:
    """Rows of ``batch`` (date, bias) whose date the archive does not hold."""
    stored = archive.select("date").where(F.col("date").isNotNull()).distinct()
    return batch.select(*ARCHIVE_COLUMNS).join(stored, "date", "left_anti")


def archive_with_added(spark: SparkSession, landed: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """The landed archive and the days that runs have added under ``path``.

    The landed rows are never copied, so no interrupted run can lose them.  A
    day that the landed archive has by now counts from there alone.
    """
    return landed.select(*ARCHIVE_COLUMNS).unionByName(new_archive_rows(landed, read_bias_archive(spark, path, fmt)))


def append_bias_archive(spark: SparkSession, batch: DataFrame, path: str, fmt: str = "parquet",
                        landed: DataFrame | None = None) -> int:
    """Add the batch's days that neither ``path`` nor the ``landed`` archive has.

    Returns the number of rows added.  An empty batch (or one whose dates are
    all stored) writes nothing.  The new rows are set aside before the write,
    so the append never re-reads the folder it is adding to.
    """
    with Scratch(spark) as scratch:
        stored = read_bias_archive(spark, path, fmt) if landed is None else archive_with_added(spark, landed, path, fmt)
        new = scratch.keep(new_archive_rows(stored, batch))
        n = new.count()
        if n:
            # A batch holds at most one row per new day, so one file per append.
            w = new.coalesce(1).write.mode("append")
            if fmt == "csv":
                w.option("header", True).csv(path)
            else:
                w.parquet(path)
    return n
