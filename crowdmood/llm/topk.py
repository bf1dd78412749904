"""Exact top-k search by inner product, in three phases with one cutoff for all lists.

A vector's components are cut into lists, each with a part of the score.
First, every task gives the entries that lead the lists of its first vectors;
the k-th best of their whole scores is a safe cutoff, whichever vectors they
are.  A vector that reaches it in all must reach an even share of it in some
list.  So second, the cutoff is sent to all tasks and only entries that reach
their share are collected, and third, their whole scores are worked out and
compared.

The searched vectors stay where they are.  Queries are sent to them, in blocks
of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .vectors import matrix, usable
from .workspace import new_folder, stored

#: Components of the queries that are sent out together (8 bytes each), about.
SENT = 1_000_000
#: Scores that a task holds at once.
HELD = 4_000_000
LISTS = 2
FOUND = "query_id long, vec_id long, score long"


def _best(query: np.ndarray, key: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of each query's ``k`` best keys by their highest scores, of equal ones the smallest keys."""
    order = np.lexsort((-score, key, query))
    again = (query[order][1:] == query[order][:-1]) & (key[order][1:] == key[order][:-1])
    order = order[np.append(True, ~again)[:len(order)]]
    order = order[np.lexsort((key[order], -score[order], query[order]))]
    sorted_query = query[order]
    first = np.searchsorted(sorted_query, sorted_query)
    return order[np.arange(len(order)) - first < k]


class Queries:
    """Queries of one length with their cutoffs, if these are known."""

    def __init__(self, rows: pa.Table, cutoffs: dict[int, int] | None):
        self.keys, self.values = rows["key"].to_numpy(), np.floor(256 * matrix(rows["vector"]))
        self.parts = np.array_split(np.arange(self.values.shape[1]), min(LISTS, self.values.shape[1]))
        # A query with fewer than k leaders has no cutoff: it takes all there is.
        self.cutoffs = None if cutoffs is None else np.array([cutoffs.get(q, -np.inf) for q in self.keys.tolist()])

    def search(self, keys: np.ndarray, values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query keys, found keys and scores among some vectors: of the lists' leaders, or of all that can reach the cutoff."""
        found = []
        for part in self.parts:
            scores = self.values[:, part] @ values[:, part].T
            if self.cutoffs is None:
                lead = np.argpartition(-scores, min(k, len(keys) - 1), axis=1)[:, :k + 1]  # one may be the query itself
                found.append((lead + len(keys) * np.arange(len(self.keys))[:, None]).ravel())
            else:
                found.append(np.flatnonzero(scores >= self.cutoffs[:, None] / len(self.parts)))
        q, c = np.divmod(np.unique(np.concatenate(found)), len(keys))
        q, c = q[self.keys[q] != keys[c]], c[self.keys[q] != keys[c]]
        scores = [np.einsum("ij,ij->i", self.values[q[s:s + 65536]], values[c[s:s + 65536]]) for s in range(0, len(q), 65536)]
        return self.keys[q], keys[c], np.concatenate([np.empty(0), *scores]).astype("i8")


def _search(batches: Iterator[pa.RecordBatch], queries: list[Queries], k: int) -> Iterator[pa.RecordBatch]:
    """Each query's best among a task's vectors; without cutoffs, among the first of them."""
    best = tuple(np.empty(0, "i8") for _ in range(3))
    for batch in batches:
        for asked in queries:
            length = asked.values.shape[1]
            rows = batch.filter(pc.equal(batch["size"], length))
            step = max(1, HELD // max(length, len(asked.keys)))
            for start in range(0, len(rows), step):
                some = rows.slice(start, step)
                new = asked.search(some["key"].to_numpy(), np.floor(256 * matrix(some["vector"])), k)
                best = tuple(np.concatenate(x) for x in zip(best, new))
                best = tuple(x[_best(*best, k)] for x in best)
        if len(batch) and queries[0].cutoffs is None:
            break
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in best], ["query_id", "vec_id", "score"])


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best keys of each query; a key counts with its highest score."""
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return once.withColumn("rank", rank).where(F.col("rank") <= k)


def top_k(df: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows of ``df`` with the highest scores for each query.

    Components x count as floor(256 x), and a score is the integer inner
    product.  Both tables have ``key`` (an integer) and ``vector``.  A row with
    the query's key is not its own answer; equal scores are ranked by key.
    Rows that share a key count as one, in both tables: a key is found once for
    a query, with the highest score that any of their vectors reach together.
    Vectors that are null, empty, of another length than the query or with null
    or non-finite components take no part, nor do rows with a null key.
    """
    def rows(table: DataFrame, name: str) -> DataFrame:
        fit = table.where(usable(vector) & F.col(key).isNotNull())
        return stored(fit.select(F.col(key).cast("long").alias("key"), F.col(vector).alias("vector"), F.size(vector).alias("size")).distinct(), name)

    spark, asked, given = df.sparkSession, rows(queries, "queries"), rows(df, "candidates")
    blocks = 1 + (asked.agg(F.sum("size")).first()[0] or 0) // SENT
    answers = new_folder(spark, "answers")

    def searched(block: pa.Table, cutoffs: dict[int, int] | None) -> DataFrame:
        sizes = pc.unique(block["size"])
        sent = spark.sparkContext.broadcast([Queries(block.filter(pc.equal(block["size"], n)), cutoffs) for n in sizes])
        return given.mapInArrow(lambda batches: _search(batches, sent.value, k), FOUND)

    spark.createDataFrame([], FOUND).write.parquet(answers)
    for number in range(blocks):
        block = asked.where(F.pmod(F.xxhash64("key", "vector"), F.lit(blocks)) == number).toArrow()
        if len(block):
            leaders = _ranked(searched(block, None), k).where(F.col("rank") == k)
            cutoffs = {r["query_id"]: r["score"] for r in leaders.collect()}
            searched(block, cutoffs).write.mode("append").parquet(answers)
    return _ranked(spark.read.schema(FOUND).parquet(answers), k).select("query_id", "rank", "vec_id", "score")
