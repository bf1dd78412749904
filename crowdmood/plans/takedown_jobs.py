"""Withdrawn posts: purge them from everything stored and bring the biases of their days up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import emotions, posts as P
from ..session import Scratch, cut_lineage
from ..sources.score_store import forget
from ..sources.tables import path_exists, read_written, replace_partitions, write_table
from .inputs import Inputs, day_chunks


def _purge_posts(inp: Inputs, flagged: DataFrame, withdrawn: DataFrame) -> None:
    """Take withdrawn posts out of the landed table; days without any keep their files."""
    path, left = inp.work("posts"), P.ingest_posts(flagged.where("not gone"))[0]
    if not path_exists(inp.spark, path):
        write_table(left.repartitionByRange("date", "post_id"), path, partition_by=["date"], whole=True)
        return
    stored = read_written(inp.spark, path, left.schema)
    days = [r.date for r in stored.join(withdrawn, "post_id", "left_semi").select("date").distinct().collect()]
    if days:
        replace_partitions(stored.where(F.col("date").isin(days)).join(withdrawn, "post_id", "left_anti").select(left.columns), path, "date", days)


def _content(rows: DataFrame):
    """A value that tells tables with other rows apart, whatever the order of their rows."""
    return rows.agg(F.count("*"), F.sum(F.xxhash64(*sorted(rows.columns)).cast("decimal(38,0)"))).first()


def _replace_days(inp: Inputs, table: str, days: DataFrame, new: DataFrame, month: bool) -> None:
    """Make ``new`` the rows of these days in a stored table, if it has others now."""
    path = inp.work(table)
    stored = read_written(inp.spark, path, new.schema)
    if _content(stored.join(days, "date", "left_semi").select(new.columns)) == _content(new):
        return
    if not month:  # one row for each day
        with Scratch(inp.spark) as scratch:
            write_table(scratch.keep(stored.join(days, "date", "left_anti").select(new.columns).unionByName(new)), path)
        return
    months = [r[0] for r in days.select(F.trunc("date", "month")).distinct().collect()]
    others = stored.where(F.col("month").isin(months)).join(days, "date", "left_anti")
    replace_partitions(others.select(new.columns).unionByName(new), path, "month", months)


def takedown_rebuild(spark: SparkSession, data_dir: str, scorer=None, tokenizer=None) -> DataFrame:
    """(date, n_purged, n_left, bias_before, bias_after) of every day that loses posts.

    A post is withdrawn once any of its rows says so in place of its text; then
    all its rows go.  Afterwards the landed posts, the chunk scores, the daily
    biases and the scores kept by text hold nothing made from withdrawn posts.
    Only days that lose posts are scored again.  Where nothing is stored yet, the
    tables are built without those posts.  A second run changes no table."""
    inp = Inputs(spark, data_dir)
    raw = inp.posts()
    withdrawn = cut_lineage(P.withdrawn_posts(raw))
    flagged = raw.join(withdrawn.withColumn("gone", F.lit(True)), "post_id", "left").select(*P.RAW_COLUMNS, F.coalesce("gone", F.lit(False)).alias("gone"))
    days = cut_lineage(P.purged_days(flagged))
    dates = days.select("date")
    _purge_posts(inp, flagged, withdrawn)

    prepared = P.prepare_posts(flagged, keep=("gone",))
    held = path_exists(spark, inp.work("daily_bias")) and path_exists(spark, inp.work("chunk_scores"))
    touched = cut_lineage(prepared.join(dates, "date", "left_semi"))
    before = cut_lineage(day_chunks(touched, tokenizer))
    after = cut_lineage(day_chunks((touched if held else prepared).where("not gone"), tokenizer))

    def biases(chunks: DataFrame) -> tuple[DataFrame, DataFrame]:
        scores = cut_lineage(inp.chunk_scores(chunks, scorer))
        return scores, cut_lineage(emotions.bias_of_days(chunks, emotions.top_emotion(emotions.emotion_means(scores))))

    _, old = biases(before)
    scores, new = biases(after)
    scores = scores.withColumn("month", F.trunc("date", "month"))
    if held:
        _replace_days(inp, "chunk_scores", dates, scores, month=True)
        _replace_days(inp, "daily_bias", dates, new, month=False)
    else:
        write_table(scores.repartitionByRange("date", "chunk_no"), inp.work("chunk_scores"), partition_by=["month"], whole=True)
        write_table(new, inp.work("daily_bias"))
    named = scorer or inp.settings.emotion_scorer
    if named is not None and named.name is not None:
        forget(before.join(after, ["date", "chunk"], "left_anti"), inp.score_path(named))
    return days.join(old.select("date", F.col("bias").alias("bias_before")), "date", "left").join(
        new.select("date", F.col("bias").alias("bias_after")), "date", "left")
