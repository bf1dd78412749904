"""The feature table: prices, crowd bias, similarity to past events, rules
and tweet sentiment per coin-day, plus per-coin standardisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.rules import (
    contrarian_suggestion, emotional_pulse, irrationality_index, risk_level,
)
from .market import price_volume
from .similarity import history_similarity

FEATURE_COLUMNS = ("price", "volume", "similarity_score", "irrationality_index",
                   "emotional_pulse_score", "twitter_sentiment_score")
FEATURE_TABLE_COLUMNS = ("symbol", "date", "bias", "price", "volume", "twitter_sentiment_score",
                         "similarity_score", "irrationality_index", "emotional_pulse_score",
                         "contrarian_suggestion", "risk_adjustment_level")
NEUTRAL_SENTIMENT = 0.5


def price_bias_join(archive: DataFrame, prices: DataFrame) -> DataFrame:
    """History of past event days: distinct stored (date, bias) with a
    non-null bias ('None' is a real value), inner-joined to daily prices."""
    bias = archive.filter(F.col("bias").isNotNull() & F.col("date").isNotNull()).select("date", "bias").distinct()
    return prices.join(bias, "date", "inner").select("symbol", "date", "bias", "price", "volume")


def current_days(candles: DataFrame, daily_bias: DataFrame, start, end) -> DataFrame:
    """Daily prices of ``[start, end]`` joined on date with the day's crowd bias."""
    prices = price_volume(candles, start, end)
    return prices.join(daily_bias.select("date", "bias"), "date", "inner") \
        .select("symbol", "date", "bias", "price", "volume")


def date_bounds(daily_bias: DataFrame) -> DataFrame:
    """One row: first and last date and the number of distinct dates."""
    return daily_bias.agg(F.min("date").alias("start"), F.max("date").alias("end"),
                          F.countDistinct("date").alias("n_days"))


def bias_rules(scored: DataFrame, weights=None) -> DataFrame:
    """Irrationality weight, emotional pulse, contrarian advice and risk level."""
    irr = irrationality_index("bias", weights)
    s = scored.withColumn("irrationality_index", irr)
    s = s.withColumn("emotional_pulse_score", emotional_pulse("similarity_score", "irrationality_index"))
    return s.withColumn("contrarian_suggestion",
                        contrarian_suggestion("bias", "irrationality_index", "emotional_pulse_score")) \
        .withColumn("risk_adjustment_level", risk_level("irrationality_index"))


def reply_advice(daily: DataFrame, archive: DataFrame, prices: DataFrame) -> DataFrame:
    """Contrarian advice per scoring run, coin and day, from the daily biases of
    stored replies (run_id, day, bias, scored_chunks) after the archive's last day.

    Days without a scored chunk say nothing about the mood and give no rows."""
    last = archive.agg(F.max("date")).first()[0]
    days = daily.filter(F.col("scored_chunks") > 0).select("run_id", F.col("day").alias("date"), "bias")
    current = prices.join(days if last is None else days.filter(F.col("date") > F.lit(last)), "date")
    return bias_rules(history_similarity(price_bias_join(archive, prices), current, keep=("run_id",)))


def advice_calibration(advice: DataFrame, prices: DataFrame, days: int = 7) -> DataFrame:
    """Per run, side and pulse threshold (0, 5, ... 100 percent): how many coin-days
    reach it, their mean return ``days`` later, and the share that moved as advised.

    Rows without a price on that later day are left out.  Each row counts once,
    for the highest threshold it reaches; sums over the higher ones give the rest."""
    later = prices.select("symbol", F.date_sub("date", days).alias("date"), F.col("price").alias("later"))
    side = F.when(F.col("bias").isin("FOMO", "Herding"), "SELL").when(F.col("bias").isin("Loss Aversion", "Revenge Trading"), "BUY")
    rows = advice.withColumn("side", side).filter("side is not null and price != 0").join(later, ["symbol", "date"]).withColumn(
        "r", F.col("later") / F.col("price") - 1)
    steps = F.array(*[F.lit(t) for t in range(0, 101, 5)])
    reached = F.array_max(F.filter(steps, lambda t: 100 * F.col("emotional_pulse_score") >= t))
    hit = F.when(F.col("side") == "BUY", F.col("r") > 0).otherwise(F.col("r") < 0)
    counts = rows.groupBy("run_id", "side", reached.alias("threshold_pct")).agg(
        F.count("*").alias("n"), F.sum("r").alias("total"), F.count_if(hit).alias("hits")).filter("threshold_pct is not null")
    grid = advice.select("run_id").distinct().select("run_id", F.explode(F.array(F.lit("BUY"), F.lit("SELL"))).alias("side")).select(
        "run_id", "side", F.explode(steps).alias("threshold_pct"))
    above = Window.partitionBy("run_id", "side").orderBy(F.desc("threshold_pct"))
    found = grid.join(counts, ["run_id", "side", "threshold_pct"], "left").select("run_id", "side", "threshold_pct", *[
        F.coalesce(F.sum(c).over(above), F.lit(0)).alias(c) for c in ("n", "total", "hits")])
    return found.select("run_id", "side", "threshold_pct", F.col("n").cast("long").alias("n_advices"),
                        *[F.when(F.col("n") > 0, F.col(c) / F.col("n")).alias(name) for c, name in (("total", "mean_return"), ("hits", "hit_share"))])


def sentiment_left_join(days: DataFrame, daily_sentiment: DataFrame, default: float = NEUTRAL_SENTIMENT) -> DataFrame:
    """Attach each coin-day's mean tweet sentiment, ``default`` where there is none."""
    s = daily_sentiment.select("symbol", "date", "twitter_sentiment_score")
    return days.join(s, ["symbol", "date"], "left").withColumn(
        "twitter_sentiment_score", F.coalesce(F.col("twitter_sentiment_score"), F.lit(float(default))))


def behavior_features(similar: DataFrame, daily_sentiment: DataFrame, weights=None,
                      default: float = NEUTRAL_SENTIMENT) -> DataFrame:
    """Feature rows from scored days (history_similarity output) and daily sentiment."""
    ruled = bias_rules(similar, weights)
    joined = sentiment_left_join(ruled, daily_sentiment, default)
    return joined.select(*FEATURE_TABLE_COLUMNS)


def scaler_fit(features: DataFrame, cols=FEATURE_COLUMNS, eps: float = 1e-12) -> DataFrame:
    """Per symbol and feature: mean and population deviation; a deviation of 0
    (or below ``eps`` times the mean's magnitude) is stored as 1."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_pop(c).alias(f"{c}__sd")]
    st = features.groupBy("symbol").agg(*aggs)
    for c in cols:
        sd, mu = F.col(f"{c}__sd"), F.col(f"{c}__mean")
        st = st.withColumn(f"{c}__sd", F.when(sd.isNull() | (sd == 0) | (sd < F.abs(mu) * eps), F.lit(1.0)).otherwise(sd))
    return st


def scaler_apply(df: DataFrame, stats: DataFrame, cols=FEATURE_COLUMNS, out: str = "features") -> DataFrame:
    """Add ``out``: the z-scores of ``cols`` in order, with the symbol's stored statistics.

    A symbol without statistics, first seen after they were stored, counts as
    average in every column."""
    j = df.join(stats, "symbol", "left")
    z = F.array(*[F.when(F.col(f"{c}__sd").isNull(), F.lit(0.0)).otherwise(
        (F.col(c) - F.col(f"{c}__mean")) / F.col(f"{c}__sd")) for c in cols])
    drop = [f"{c}__{k}" for c in cols for k in ("mean", "sd")]
    return j.withColumn(out, z).drop(*drop)
