"""Comparing current coin-days with past market-event days of the same coin.

A day is the vector (one-hot bias over the coin's history biases, price,
volume), price and volume scaled by the coin's history minimum and range (a
zero range divides by 1; no clipping).  The similarity of a current day is
its best cosine to any history day of that coin.

History per coin is bounded by the number of archived event days (a few
hundred), not by data volume.  It is reduced once to one row per coin
holding the scaled history as an array; each current day joins that row on
the symbol and takes the maximum with higher-order functions, so no pair
rows are ever produced and nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .posts import window_days


def _safe_range(lo, hi):
    r = hi - lo
    return F.when(r == 0, F.lit(1.0)).otherwise(r)


def history_stats(history: DataFrame) -> DataFrame:
    """Per symbol: sorted distinct biases, and price and volume minimum and range."""
    return history.groupBy("symbol").agg(
        F.array_sort(F.collect_set("bias")).alias("slots"),
        F.min("price").alias("p_min"), _safe_range(F.min("price"), F.max("price")).alias("p_rng"),
        F.min("volume").alias("v_min"), _safe_range(F.min("volume"), F.max("volume")).alias("v_rng"))


def one_hot_bias(history: DataFrame, current: DataFrame) -> DataFrame:
    """``bias_vector``: 1.0 in the slot of the current bias among the coin's
    sorted history biases; an unseen bias is all zeros.  Coins without
    history give no rows."""
    st = history_stats(history).select("symbol", "slots")
    j = current.join(st, "symbol", "inner")
    vec = F.transform("slots", lambda s: F.when(s == F.col("bias"), F.lit(1.0)).otherwise(F.lit(0.0)))
    return j.select("symbol", "date", "bias", vec.alias("bias_vector"))


def min_max_scale(history: DataFrame, current: DataFrame) -> DataFrame:
    """Current prices and volumes scaled by the coin's history range."""
    st = history_stats(history)
    j = current.join(st, "symbol", "inner")
    return j.select("symbol", "date", "price", "volume",
                    ((F.col("price") - F.col("p_min")) / F.col("p_rng")).alias("scaled_price"),
                    ((F.col("volume") - F.col("v_min")) / F.col("v_rng")).alias("scaled_volume"))


def history_similarity(history: DataFrame, current: DataFrame, keep=()) -> DataFrame:
    """Best cosine of each current (symbol, date) to the coin's history days::

        cos = (same + pc*ph + vc*vh) / (sqrt(known + pc^2 + vc^2) * sqrt(1 + ph^2 + vh^2))

    ``same`` is 1 when the biases are equal and ``known`` is 1 when the current
    bias occurs in the coin's history.  An all-zero current vector scores 0.
    The best match may carry another bias and the score may be negative.
    Columns of ``current`` named in ``keep`` are carried along."""
    h = history.filter(F.col("price").isNotNull() & F.col("volume").isNotNull())
    st = history_stats(h)
    scaled = h.join(st, "symbol", "inner").select(
        "symbol", "bias",
        ((F.col("price") - F.col("p_min")) / F.col("p_rng")).alias("ph"),
        ((F.col("volume") - F.col("v_min")) / F.col("v_rng")).alias("vh"))
    packed = scaled.groupBy("symbol").agg(
        F.collect_list(F.struct("bias", "ph", "vh",
                                F.sqrt(1 + F.col("ph") ** 2 + F.col("vh") ** 2).alias("nh"))).alias("hist"))
    ctx = st.join(packed, "symbol", "inner")
    cur = current.filter(F.col("price").isNotNull() & F.col("volume").isNotNull())
    j = cur.join(ctx, "symbol", "inner")
    pc = (F.col("price") - F.col("p_min")) / F.col("p_rng")
    vc = (F.col("volume") - F.col("v_min")) / F.col("v_rng")
    j = j.withColumn("_pc", pc).withColumn("_vc", vc) \
        .withColumn("_known", F.array_contains("slots", F.col("bias")).cast("double"))
    j = j.withColumn("_nc", F.sqrt(F.col("_known") + F.col("_pc") ** 2 + F.col("_vc") ** 2))
    cosines = F.transform("hist", lambda x: (
        F.when(x["bias"] == F.col("bias"), F.lit(1.0)).otherwise(F.lit(0.0))
        + F.col("_pc") * x["ph"] + F.col("_vc") * x["vh"]) / (F.col("_nc") * x["nh"]))
    sim = F.when(F.col("_nc") == 0, F.lit(0.0)).otherwise(F.array_max(cosines))
    return j.select(*keep, "symbol", "date", "bias", "price", "volume", sim.alias("similarity_score"))


def event_analogs(history: DataFrame, current: DataFrame, prices: DataFrame, windows: DataFrame,
                  top: int = 5, horizons=(7, 30)) -> DataFrame:
    """The ``top`` past event days that each current (symbol, date) resembles most, and what came after them.

    Similarity is that of :func:`history_similarity`; of equal ones the later day
    ranks first.  A day stored with several biases counts once, with the bias
    most similar to the current one (of equal ones the first).  ``return_Nd`` is the
    coin's move within N days after the past day, null without both prices;
    ``window_names`` lists the event windows that hold the day."""
    h = history.filter(F.col("price").isNotNull() & F.col("volume").isNotNull())
    st = history_stats(h)
    past = h.groupBy("symbol", "date").agg(F.array_sort(F.collect_set("bias")).alias("biases"), F.first("price").alias("price"),
                                           F.first("volume").alias("volume"))
    for n in horizons:
        later = prices.select("symbol", F.date_sub("date", n).alias("date"), F.col("price").alias("later"))
        change = F.when(F.col("price") != 0, F.col("later") / F.col("price") - 1)
        past = past.join(later, ["symbol", "date"], "left").withColumn(f"return_{n}d", change).drop("later")
    names = window_days(windows.where("start_date <= end_date")).groupBy("date").agg(
        F.array_sort(F.collect_set("window_name")).alias("window_names"))
    past = past.join(names, "date", "left").join(st, "symbol").withColumn(
        "ph", (F.col("price") - F.col("p_min")) / F.col("p_rng")).withColumn("vh", (F.col("volume") - F.col("v_min")) / F.col("v_rng"))
    after = [f"return_{n}d" for n in horizons]
    packed = past.groupBy("symbol").agg(F.collect_list(F.struct(
        "date", "biases", "ph", "vh", F.sqrt(1 + F.col("ph") ** 2 + F.col("vh") ** 2).alias("nh"),
        F.coalesce("window_names", F.array().cast("array<string>")).alias("window_names"), *after)).alias("hist"))

    cur = current.filter(F.col("price").isNotNull() & F.col("volume").isNotNull()).join(st, "symbol").withColumn(
        "_pc", (F.col("price") - F.col("p_min")) / F.col("p_rng")).withColumn("_vc", (F.col("volume") - F.col("v_min")) / F.col("v_rng"))
    known = F.array_contains("slots", F.col("bias")).cast("double")
    cur = cur.select("symbol", "date", "bias", "_pc", "_vc", F.sqrt(known + F.col("_pc") ** 2 + F.col("_vc") ** 2).alias("_nc"))

    def compared(x):
        same = F.array_contains(x["biases"], F.col("bias"))
        cosine = F.when(F.col("_nc") == 0, F.lit(0.0)).otherwise(
            (same.cast("double") + F.col("_pc") * x["ph"] + F.col("_vc") * x["vh"]) / (F.col("_nc") * x["nh"]))
        return F.struct((-cosine).alias("distance"), (-F.unix_date(x["date"])).alias("recent"), x["date"].alias("past_date"),
                        F.when(same, F.col("bias")).otherwise(x["biases"][0]).alias("past_bias"),
                        x["window_names"].alias("window_names"), *[x[c].alias(c) for c in after])

    best = F.slice(F.array_sort(F.transform("hist", compared)), 1, top)
    return cur.join(packed, "symbol").select("symbol", "date", F.posexplode(best).alias("at", "past")).select(
        "symbol", "date", (F.col("at") + 1).alias("rank"), (-F.col("past.distance")).alias("similarity"), "past.past_date",
        "past.past_bias", "past.window_names", *[f"past.{c}" for c in after])
