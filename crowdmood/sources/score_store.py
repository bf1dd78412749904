"""Emotion scores kept by chunk text, so that a model is asked once for each text.

A store belongs to one named scorer.  It holds a digest of each text, its scores
and the month it was posted in; a job reads only the months that it covers.
Texts that the scorer rejected aren't stored and are asked for again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.emotions import emotion_scores, has_text
from ..session import Scratch, cut_lineage
from .tables import read_written, replace_partitions

STORED = "digest string, scores map<string, double>, month date"


def _by_text(chunks: DataFrame) -> DataFrame:
    rows = chunks.where(has_text("chunk"))
    return rows.withColumn("digest", F.sha2("chunk", 256)).withColumn("month", F.trunc("date", "month"))


def _stored(rows: DataFrame, path: str) -> DataFrame:
    """The stored texts of the months that the rows lie in."""
    first, last = rows.agg(F.min("month"), F.max("month")).first()
    kept = read_written(rows.sparkSession, path, STORED)
    return kept.where(F.col("month").between(F.lit(first), F.lit(last)) if first else F.lit(False))


def scores_once(chunks: DataFrame, scorer, path: str, keys=("date", "chunk_no")) -> DataFrame:
    """(keys, label, score) of every chunk with text, as ``emotion_scores`` gives them.

    Only texts that the store under ``path`` lacks are scored, each once, and
    their scores are added to it.  ``keys`` must include ``date``."""
    rows = cut_lineage(_by_text(chunks))
    with Scratch(chunks.sparkSession) as scratch:
        new = rows.join(_stored(rows, path), ["month", "digest"], "left_anti").select("month", "digest", "chunk").dropDuplicates(["month", "digest"])
        scored = emotion_scores(new, scorer, keys=("month", "digest")).groupBy("month", "digest").agg(
            F.map_from_entries(F.collect_list(F.struct("label", "score"))).alias("scores"))
        added = scratch.keep(scored.select("digest", "scores", "month"))
        if not added.isEmpty():
            added.repartition("month").write.mode("append").partitionBy("month").parquet(path)
    # Two runs at one time can both have added a text.
    known = _stored(rows, path).groupBy("month", "digest").agg(F.first("scores").alias("scores"))
    return rows.join(known, ["month", "digest"]).select(*keys, F.explode("scores").alias("label", "score"))


def forget(chunks: DataFrame, path: str) -> None:
    """Remove the scores of these chunks' texts; months without any of them keep their files."""
    rows = _by_text(chunks).select("month", "digest").distinct()
    stored = _stored(rows, path)
    months = [r.month for r in stored.join(rows, ["month", "digest"], "left_semi").select("month").distinct().collect()]
    if months:
        left = stored.where(F.col("month").isin(months)).join(rows, ["month", "digest"], "left_anti")
        replace_partitions(left.select("digest", "scores", "month"), path, "month", months)
