"""How far stored data can be relied on: candles against trades, and biases against their single chunks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.rules import NO_BIAS, emotion_to_bias
from ..functions.timeconv import utc_date
from ..session import cut_lineage, small_side
from .replies import CHUNK_KEYS, latest_replies

#: Digits to which sums of scores are compared, so that rounding breaks no tie.
SCORE_DIGITS = 12


def candle_trade_check(candles: DataFrame, trades: DataFrame) -> DataFrame:
    """(symbol, date, n_trades, traded, low, high, volume, n_outside, agrees) of each day with trades.

    ``trades`` holds each valid trade once.  A daily candle is wrong if a trade
    lies outside its range or more was traded than its volume; less proves
    nothing, since trades may be missing.  ``agrees`` is null where the candle
    is absent or too incomplete to tell."""
    daily = candles.where("timeframe = '1d'").groupBy("symbol", utc_date("datetime").alias("date")).agg(
        F.max_by(F.struct("low", "high", "volume"), "datetime").alias("day")).select("symbol", "date", "day.*")
    # One row for each coin and day, whatever the number of trades.
    judged = trades.select("symbol", utc_date("ts").alias("date"), "price", "qty").join(
        small_side(cut_lineage(daily)), ["symbol", "date"], "left")
    outside = (F.col("price") < F.col("low")) | (F.col("price") > F.col("high"))
    ranged = F.col("low").isNotNull() & F.col("high").isNotNull()
    days = judged.groupBy("symbol", "date").agg(
        F.count("*").alias("n_trades"), F.sum("qty").alias("traded"), *[F.max(c).alias(c) for c in ("low", "high", "volume")],
        F.sum(F.when(ranged, outside.cast("long"))).alias("n_outside"))
    return days.withColumn("agrees", ~((F.col("n_outside") > 0) | (F.col("traded") > F.col("volume"))))


def bias_robustness(replies: DataFrame, mapping=None) -> DataFrame:
    """(run_id, day, bias, scored_chunks, n_deciding, lead) of each day with scored chunks.

    ``n_deciding`` counts the chunks without which, each left out alone, the day
    would get another bias.  ``lead`` is the distance of the top emotion's mean to
    the best one that points to another bias, null if there is none.

    A day's sums by label fit in one row; each chunk is taken off them where it
    lies, so the chunks of a long day are never gathered."""
    chunks = cut_lineage(latest_replies(replies).where("win is not null").select(*CHUNK_KEYS, F.col("win.scores").alias("scores")))
    sums = chunks.select("run_id", "day", F.inline("scores")).groupBy("run_id", "day", "label").agg(
        F.sum("score").alias("total"), F.count("*").alias("n")).withColumn("bias", emotion_to_bias("label", mapping))
    sizes = chunks.groupBy("run_id", "day").agg(F.count("*").alias("scored_chunks"))
    ranked = F.struct((-F.col("total")).alias("neg"), "label", "bias")
    days = sums.groupBy("run_id", "day").agg(
        F.collect_list(F.struct("label", "total", "n", "bias")).alias("labels"), F.min(ranked).alias("top")).join(sizes, ["run_id", "day"])
    rivals = F.transform(F.filter("labels", lambda x: x["bias"] != F.col("top.bias")), lambda x: x["total"])
    lead = (-F.col("top.neg") / F.col("scored_chunks")) - F.array_max(rivals) / F.col("scored_chunks")
    days = cut_lineage(days.select("run_id", "day", "labels", F.col("top.bias").alias("bias"), "scored_chunks", lead.alias("lead")))

    own = F.map_from_entries("scores")
    left = F.filter("labels", lambda x: x["n"] > F.map_contains_key(own, x["label"]).cast("int"))
    without = F.array_min(F.transform(left, lambda x: F.struct(
        (-F.round(x["total"] - F.coalesce(F.try_element_at(own, x["label"]), F.lit(0.0)), SCORE_DIGITS)).alias("neg"),
        x["label"].alias("label"), x["bias"].alias("bias"))))["bias"]
    decides = F.coalesce(without, F.lit(NO_BIAS)) != F.col("bias")
    return chunks.join(small_side(days), ["run_id", "day"]).groupBy("run_id", "day").agg(
        F.first("bias").alias("bias"), F.first("scored_chunks").alias("scored_chunks"),
        F.count_if(decides).alias("n_deciding"), F.first("lead").alias("lead"))
