"""Token totals of a corpus that changes, kept up to date by differences.

A batch of inserted, revised and deleted documents is counted once.  What it
adds to and takes from the totals is stored as signed rows, so the totals are
their sum, and documents that did not change are never read again.

A batch counts from the moment when its row is appended to the list of
commits.  Repeating a batch that is listed changes nothing, and what a broken
run has left behind is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ..sources.tables import path_exists
from .batches import with_column
from .bpe import vocabulary

COMMIT = "batch string, place long, folder string"
LEDGER = "key long, source string, lang string, version string, tokens long, place long"
TOTALS = "source string, lang string, version string, documents long, tokens long"


def count_tokens(df: DataFrame, definition: str, text: str = "text", into: str = "tokens") -> DataFrame:
    """Add the number of tokens of each whole text; a null text has none."""
    sent = df.sparkSession.sparkContext.broadcast(definition)

    def start() -> Callable[[list], list]:
        bpe = vocabulary(sent.value)
        return lambda texts: [len(ids) // 4 for ids in bpe.encode(texts)]

    return with_column(df, into, LongType(), text, start)


class TokenCounts:
    """Counts kept in a folder that driver and executors share."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def _commits(self) -> dict[str, tuple[int, str]]:
        """Place and folder of each batch, one row for each; of a batch that two runs added, the first counts."""
        path = f"{self._path}/commits"
        if not path_exists(self._spark, path):
            return {}
        first = self._spark.read.schema(COMMIT).parquet(path).groupBy("batch").agg(F.min(F.struct("place", "folder")).alias("c"))
        return {r["batch"]: (r["c"]["place"], r["c"]["folder"]) for r in first.collect()}

    def _read(self, kind: str, schema: str) -> DataFrame:
        folders = [f"{folder}/{kind}" for _, folder in self._commits().values()]
        return self._spark.read.schema(schema).parquet(*folders) if folders else self._spark.createDataFrame([], schema)

    def commit(self, batch: str, changes: DataFrame, definition: str, version: str, key: str = "doc_id") -> bool:
        """Apply a batch once; False if it was applied before.

        ``changes`` has an integer ``key``, text, source, lang and deleted (null:
        false).  A document that is known already is revised, also if its source,
        language or tokenizer ``version`` is new.  Rows of a batch that share a key
        all count, whether or not the batch also deletes it; a later batch with
        that key replaces or deletes them together.  Deleting an unknown document
        changes nothing.  Rows without a key count too, but can never be revised.
        A null source or language is a group.
        """
        done = self._commits()
        if batch in done:
            return False
        place = 1 + max((p for p, _ in done.values()), default=-1)
        folder = f"{self._path}/batches/{uuid.uuid4().hex}"
        rows = changes.select(
            F.col(key).cast("long").alias("key"), "source", "lang", F.when(~F.coalesce("deleted", F.lit(False)), F.col("text")).alias("text"),
            F.coalesce("deleted", F.lit(False)).alias("deleted"))
        counted = count_tokens(rows, definition).drop("text")
        # Deleted documents stay in the ledger without a count.
        now = counted.select("key", "source", "lang", F.lit(version).alias("version"),
                             F.when(~F.col("deleted"), F.col("tokens")).alias("tokens"), F.lit(place).cast("long").alias("place"))
        earlier = self._read("ledger", LEDGER)
        now.write.parquet(f"{folder}/ledger")
        now = self._spark.read.schema(LEDGER).parquet(f"{folder}/ledger")
        group = ["source", "lang", "version"]
        # Summed up first, so that a key which many rows share has few rows in the window.
        held = earlier.join(now.select("key"), "key", "left_semi").groupBy("key", "place", *group).agg(
            F.count("tokens").alias("documents"), F.sum("tokens").alias("tokens"))
        before = held.withColumn("last", F.max("place").over(Window.partitionBy("key"))).where("place = last")
        signed = now.where("tokens is not null").select(*group, F.lit(1).cast("long").alias("documents"), "tokens").unionByName(
            before.where("documents > 0").select(*group, (-F.col("documents")).alias("documents"), (-F.col("tokens")).alias("tokens")))
        totals = signed.groupBy(*group).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        totals.write.parquet(f"{folder}/totals")
        self._spark.createDataFrame([(batch, place, folder)], COMMIT).coalesce(1).write.mode("append").parquet(f"{self._path}/commits")
        return True

    def totals(self) -> DataFrame:
        """Documents and tokens by source, language and tokenizer version; groups without documents are gone."""
        return self._read("totals", TOTALS).groupBy("source", "lang", "version").agg(
            F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents != 0")
