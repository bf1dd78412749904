"""Daily-bias jobs: the bias archive, stored emotion replies and the event history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import posts as P, replies as R
from ..operators.emotions import top_emotion as top_of_means
from ..operators.features import date_bounds as bounds_of, price_bias_join as join_prices
from ..operators.trust import bias_robustness as weigh_chunks
from ..sources import archive as A
from ..sources.tables import read_written, union_batches as bag_union, write_table
from .inputs import Inputs, Settings


def bias_archive_read(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).bias_archive()


def emotion_reply_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.emotion_reply_parse(Inputs(spark, data_dir).replies())


def emotion_reply_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.emotion_reply_latest(Inputs(spark, data_dir).replies())


def daily_bias_from_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_bias_from_replies(Inputs(spark, data_dir).replies())


def bias_robustness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many chunks each day's bias hangs on, and its lead over the next one."""
    return weigh_chunks(Inputs(spark, data_dir).replies())


def daily_emotion_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_emotion_mean(Inputs(spark, data_dir).replies())


def top_emotion(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_of_means(R.daily_emotion_mean(Inputs(spark, data_dir).replies()), keys=("run_id", "day"))


def emotion_to_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.reply_emotion_to_bias(top_emotion(spark, data_dir))


def first_run_batch(replies: DataFrame) -> DataFrame:
    """(date, bias) of the earliest scoring run in the replies."""
    daily = R.daily_bias_from_replies(replies)
    first = replies.agg(F.min("run_id").alias("run_id"))
    return daily.join(first, "run_id", "inner").select(F.col("day").alias("date"), "bias")


def bias_archive_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed archive and the first scoring run's daily biases for days that
    it lacks.  New days are stored once, so a rerun adds nothing."""
    inp = Inputs(spark, data_dir)
    path = inp.work("added_biases")
    A.append_bias_archive(spark, first_run_batch(inp.replies()), path, landed=inp.bias_archive())
    return A.archive_with_added(spark, inp.bias_archive(), path)


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored archive plus every run's daily biases, duplicates kept."""
    inp = Inputs(spark, data_dir)
    batch = R.daily_bias_from_replies(inp.replies()).select(F.col("day").alias("date"), "bias")
    return bag_union(inp.bias_archive().select("date", "bias"), batch)


def price_bias_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).history()


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return bounds_of(Inputs(spark, data_dir).bias_archive())


def build_event_history(inp: Inputs) -> str:
    """Resume the event archive and write the history table; returns its path.

    Only posts of event-window days that the archive lacks are cleaned and
    scored, each distinct post once even when windows overlap.  New days are
    stored, then the history (archive joined to daily prices) is rewritten."""
    spark, landed = inp.spark, inp.bias_archive()
    path = inp.work("added_event_biases")
    stored = A.archive_with_added(spark, landed, path).select("date").where(F.col("date").isNotNull()).distinct()
    in_windows = P.event_posts(inp.posts(), inp.windows()).drop("window_name").distinct()
    fresh = (in_windows.withColumn("_d", F.date_from_unix_date(F.floor(F.col("created_utc") / 86400).cast("int")))
             .join(stored.withColumnRenamed("date", "_d"), "_d", "left_anti").drop("_d"))
    A.append_bias_archive(spark, inp.daily_bias(fresh).select("date", "bias"), path, landed=landed)
    history = join_prices(A.archive_with_added(spark, landed, path), inp.daily_prices())
    out = inp.work("history")
    write_table(history, out)
    return out


def event_history_build(spark: SparkSession, data_dir: str, settings: Settings = Settings()) -> DataFrame:
    return read_written(spark, build_event_history(Inputs(spark, data_dir, settings)), schemas.HISTORY)
