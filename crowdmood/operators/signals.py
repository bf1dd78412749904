"""From class probabilities to one BUY / SELL / HOLD signal per coin."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timeconv import ts_literal
from .features import scaler_apply
from .models import ModelBundle, class_probabilities, nearest_centre

SIGNAL_SOURCE = "behavioral_analysis"
CLASS_SIGNALS = ("BUY", "SELL", "HOLD")
CONFIDENCE_FLOOR = 0.6


def signal_day(df: DataFrame, pick: str = "earliest") -> DataFrame:
    """The row each coin's signal reports on: its earliest (or latest) date."""
    if pick not in ("earliest", "latest"):
        raise ValueError("pick must be 'earliest' or 'latest'")
    order = F.col("date").asc() if pick == "earliest" else F.col("date").desc()
    w = Window.partitionBy("symbol").orderBy(order)
    return df.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") == 1).drop("_n")


def soft_vote(p_lr: Column, p_rf: Column) -> tuple[Column, Column, Column]:
    """(mean probabilities, first index of their maximum, that maximum)."""
    p = F.zip_with(p_lr, p_rf, lambda a, b: (a + b) / 2)
    top = F.array_max(p)
    cls = (F.array_position(p, top) - 1).cast("int")
    return p, cls, top


def agreement_confidence(confidence: Column, cls: Column, cluster: Column) -> Column:
    """+0.1 when k-means agrees with the vote, -0.1 otherwise, clamped to [0, 1]."""
    adj = F.when(cls == cluster, confidence + 0.1).otherwise(confidence - 0.1)
    return F.least(F.lit(1.0), F.greatest(F.lit(0.0), adj))


def signal_decision(cls: Column, confidence: Column, suggestion: Column) -> Column:
    """Class signal when confident, else the contrarian advice decides; always a string."""
    by_class = F.element_at(F.array(*[F.lit(s) for s in CLASS_SIGNALS]), cls + 1)
    fallback = (F.when(suggestion.contains("BUY"), F.lit("BUY"))
                .when(suggestion.contains("SELL"), F.lit("SELL")).otherwise(F.lit("HOLD")))
    return F.when(confidence >= CONFIDENCE_FLOOR, by_class).otherwise(fallback)


def score_rows(rows: DataFrame, bundle: ModelBundle) -> DataFrame:
    """Standardise with stored statistics, then add cluster, vote, confidence
    and signal for every row."""
    z = scaler_apply(rows, bundle.stats)
    z = z.withColumn("predicted_cluster", nearest_centre("features", bundle.centres))
    z = class_probabilities(bundle.logistic, z, prob_col="_p_lr", out="p_lr")
    z = class_probabilities(bundle.forest, z, prob_col="_p_rf", out="p_rf")
    p, cls, top = soft_vote(F.col("p_lr"), F.col("p_rf"))
    z = z.withColumn("probabilities", p).withColumn("_cls", cls)
    z = z.withColumn("confidence", agreement_confidence(top, F.col("_cls"), F.col("predicted_cluster")))
    return z.withColumn("signal", signal_decision(F.col("_cls"), F.col("confidence"), F.col("contrarian_suggestion")))


def signal_record(decided: DataFrame, as_of) -> DataFrame:
    return decided.select("symbol", "date", "signal", F.lit(SIGNAL_SOURCE).alias("source"), "confidence",
                          ts_literal(as_of).alias("timestamp"), "predicted_cluster", "probabilities")


def predict_trade_signal(features: DataFrame, bundle: ModelBundle, as_of, pick: str = "earliest") -> DataFrame:
    """One signal per coin for its earliest (or latest) feature day."""
    chosen = signal_day(features, pick)
    return signal_record(score_rows(chosen, bundle), as_of)


def signal_outcomes(signals: DataFrame, prices: DataFrame, horizons=(1, 3, 7)) -> DataFrame:
    """Each signal (symbol, date, signal) with the close on its day and
    ``horizons`` days later, the forward returns, and whether a BUY was
    followed by a rise (a SELL by a fall); HOLD and missing prices give null.

    Every signal is expanded to its target days and joined once to the daily
    prices on (symbol, day), then folded back per signal, so there is one
    equi-join on a selective key and no per-coin pairing."""
    hs = [0] + [int(h) for h in horizons]
    targets = signals.select("symbol", "date", "signal",
                             F.explode(F.array(*[F.lit(h) for h in hs])).alias("h"))
    targets = targets.withColumn("target", F.date_add("date", F.col("h")))
    px = prices.select("symbol", F.col("date").alias("target"), "price")
    joined = targets.join(px, ["symbol", "target"], "left")
    out = joined.groupBy("symbol", "date", "signal").agg(
        *[F.max(F.when(F.col("h") == h, F.col("price"))).alias(f"price_{h}d") for h in hs])
    for h in hs[1:]:
        ret = F.when(F.col("price_0d") > 0, F.col(f"price_{h}d") / F.col("price_0d") - 1)
        out = out.withColumn(f"return_{h}d", ret)
        out = out.withColumn(f"hit_{h}d", F.when(F.col("signal") == "BUY", ret > 0)
                             .when(F.col("signal") == "SELL", ret < 0))
    return out.withColumnRenamed("price_0d", "price")
