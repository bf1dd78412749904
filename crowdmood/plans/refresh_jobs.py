"""Stored daily biases, brought up to date with each fetch of posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import emotions, posts as P
from ..session import cut_lineage
from ..sources.tables import read_written, replace_partitions
from .inputs import day_chunks

CHUNKS = "date date, chunk_no int, digest string, month date"
BIASES = "date date, bias string, top_emotion string, top_score double, month date"
SCORES = "digest string, scores map<string, double>"


def _replace_days(rows: DataFrame, path: str, days: DataFrame, months: list) -> None:
    """Make ``rows`` all that a table holds of these days; only their months are written."""
    others = read_written(rows.sparkSession, path, rows.schema).where(F.col("month").isin(months)).join(days, "date", "left_anti")
    replace_partitions(others.select(rows.columns).unionByName(rows), path, "month", months)


def _score_new_texts(chunks: DataFrame, path: str, scorer) -> DataFrame:
    """(date, chunk_no, label, score), asking the scorer only for texts without stored scores."""
    spark = chunks.sparkSession
    fresh = chunks.join(read_written(spark, path, SCORES).select("digest"), "digest", "left_anti").dropDuplicates(["digest"])
    scored = cut_lineage(emotions.emotion_scores(fresh, scorer, keys=("digest",)).groupBy("digest").agg(
        F.map_from_entries(F.collect_list(F.struct("label", "score"))).alias("scores")))
    if not scored.isEmpty():
        scored.write.mode("append").parquet(path)
    return chunks.join(read_written(spark, path, SCORES), "digest").select("date", "chunk_no", F.explode("scores").alias("label", "score"))


def daily_bias_refresh(raw_posts: DataFrame, path: str, scorer, stop_words=None, tokenizer=None) -> DataFrame:
    """(date, bias_before, bias_after, n_chunks, n_reused) of each day whose text is new or has changed.

    ``raw_posts`` holds all posts as last fetched.  The folder ``path`` belongs to
    one scorer and keeps the days' chunks (as digests), the scores of each text
    and the daily biases.  The scorer sees each text once, on whichever day and
    in whichever fetch it appears; a text that it rejects isn't stored and is asked
    for again.  Other days keep their biases.  A day that lost all its text leaves
    the tables and has no ``bias_after``.  ``n_reused`` counts the chunks whose text
    any day held before.  Scores of texts that no day holds any more stay.

    The chunks are stored last, so a run that was stopped is made good by the
    next.  One run at a time may use a folder."""
    spark = raw_posts.sparkSession
    chunks = cut_lineage(day_chunks(cut_lineage(P.prepare_posts(raw_posts, stop_words)), tokenizer).select(
        "date", F.col("chunk_no").cast("int").alias("chunk_no"), "chunk", F.sha2("chunk", 256).alias("digest"),
        F.trunc("date", "month").alias("month")))
    chunks_path, scores_path, bias_path = (f"{path}/{name}" for name in ("chunks", "scores", "daily_bias"))
    stored = read_written(spark, chunks_path, CHUNKS)
    key = ["date", "chunk_no", "digest"]
    sides = chunks.select(*key, F.lit(1).alias("side")).unionByName(stored.select(*key, F.lit(-1).alias("side")))
    days = cut_lineage(sides.groupBy(*key).agg(F.sum("side").alias("side")).where("side != 0").select("date").distinct())
    months = [r[0] for r in days.select(F.trunc("date", "month")).distinct().collect()]

    touched = cut_lineage(chunks.join(days, "date", "left_semi"))
    scores = _score_new_texts(touched, scores_path, scorer)
    after = cut_lineage(emotions.bias_of_days(touched, emotions.top_emotion(emotions.emotion_means(scores))).withColumn(
        "month", F.trunc("date", "month")))
    held = stored.select("digest", F.lit(True).alias("held")).distinct()
    counts = touched.join(held, "digest", "left").groupBy("date").agg(F.count("*").alias("n_chunks"), F.count("held").alias("n_reused"))
    before = read_written(spark, bias_path, BIASES).select("date", F.col("bias").alias("bias_before"))
    report = cut_lineage(days.join(before, "date", "left").join(after.select("date", F.col("bias").alias("bias_after")), "date", "left").join(
        counts, "date", "left").select("date", "bias_before", "bias_after", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_chunks", "n_reused")]))
    if months:
        _replace_days(after, bias_path, days, months)
        _replace_days(touched.drop("chunk"), chunks_path, days, months)
    return report
