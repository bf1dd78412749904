"""How the market moves around what the crowd says: prices after tweets, and surges of both."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

HOUR = 3_600_000_000


def _hour(ts) -> Column:
    return F.floor(F.unix_micros(ts) / HOUR)


def with_latest_trade(moments: DataFrame, trades: DataFrame) -> DataFrame:
    """Add ``trade`` (ts, trade_id, price): the symbol's latest trade at or before each row's ``at``.

    Of trades at one time the one with the greatest id counts.  Trades and
    moments meet hour by hour, so a busy coin's trades spread over many tasks.
    Where an hour has no earlier trade, the last one of the hours before it
    counts; that takes one row for each coin and hour."""
    trade = F.struct("ts", "trade_id", "price")
    quotes = cut_lineage(trades.select("symbol", _hour("ts").alias("hour"), trade.alias("trade")))
    asked = moments.select("symbol", _hour("at").alias("hour"), F.struct(*[c for c in moments.columns if c != "symbol"]).alias("moment"))
    both = quotes.unionByName(asked, allowMissingColumns=True)
    order = [F.coalesce("trade.ts", "moment.at"), F.col("moment").isNotNull(), F.col("trade.trade_id")]
    within = Window.partitionBy("symbol", "hour").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("trade", F.last("trade", ignorenulls=True).over(within)).where("moment is not null")
    hours = quotes.groupBy("symbol", "hour").agg(F.max("trade").alias("last")).unionByName(
        asked.select("symbol", "hour").distinct(), allowMissingColumns=True).groupBy("symbol", "hour").agg(F.max("last").alias("last"))
    before = Window.partitionBy("symbol").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("symbol", "hour", F.last("last", ignorenulls=True).over(before).alias("earlier"))
    return found.join(hours, ["symbol", "hour"]).select("symbol", "moment.*", F.coalesce("trade", "earlier").alias("trade"))


def tweet_price_reaction(tweets: DataFrame, trades: DataFrame, hours=(1, 6, 24)) -> DataFrame:
    """(symbol, label, horizon_hours, n_tweets, mean_return, share_up) of scored tweets (symbol, label, created_at).

    For each horizon a tweet is set between the latest trade of that time before
    it (its own moment included) and the latest within that time after it, and
    counts only if both exist.  Tweets of one second share their trades."""
    groups = tweets.groupBy("symbol", "label", "created_at").agg(F.count("*").alias("n"))
    later = F.explode(F.array(*[F.lit(h) for h in (0, *hours)]))
    moments = groups.select("*", later.alias("h")).withColumn("at", F.timestamp_micros(F.unix_micros("created_at") + F.col("h") * HOUR))
    found = with_latest_trade(moments, trades).groupBy("symbol", "label", "created_at", "n").agg(
        *[F.max(F.when(F.col("h") == h, F.col("trade"))).alias(f"at_{h}") for h in (0, *hours)])
    ends = F.inline(F.array(*[F.struct(F.lit(h).alias("horizon_hours"), F.col(f"at_{h}").alias("after")) for h in hours]))
    pairs = found.select("symbol", "label", "created_at", "n", F.col("at_0").alias("before"), ends).where(
        (F.unix_micros("before.ts") >= F.unix_micros("created_at") - F.col("horizon_hours") * HOUR) & (F.col("after.ts") > F.col("created_at")))
    change = F.col("after.price") / F.col("before.price") - 1
    up = F.when(F.col("after.price") > F.col("before.price"), F.col("n")).otherwise(0)
    return pairs.groupBy("symbol", "label", "horizon_hours").agg(
        F.sum("n").alias("n_tweets"), (F.sum(F.col("n") * change) / F.sum("n")).alias("mean_return"), (F.sum(up) / F.sum("n")).alias("share_up"))


def pump_watch(prices: DataFrame, mentions: DataFrame, days: int = 30, surge: int = 3, least: int = 2) -> DataFrame:
    """(symbol, date, mentions, mentions_30d, volume_ratio, return_1d, return_7d): days on which both talk and trade surge.

    ``prices`` has a row for each coin and day with a price, ``mentions``
    (symbol, date, mentions) one for each day with tweets; a missing day has none.
    A day counts if it has at least ``least`` mentions, ``surge`` times the daily
    mean of the ``days`` calendar days before it, and twice their mean volume."""
    both = prices.join(mentions, ["symbol", "date"], "full").withColumn("mentions", F.coalesce("mentions", F.lit(0)))
    by_day = Window.partitionBy("symbol").orderBy(F.unix_date("date"))
    past = by_day.rangeBetween(-days, -1)
    seen = both.withColumn("total", F.coalesce(F.sum("mentions").over(past), F.lit(0))).withColumn(
        "usual", F.avg("volume").over(past)).withColumn("yesterday", F.max("price").over(by_day.rangeBetween(-1, -1))).withColumn(
        "next_week", F.max("price").over(by_day.rangeBetween(7, 7)))
    ratio = F.when(F.col("usual") != 0, F.col("volume") / F.col("usual"))
    return seen.where(F.col("price").isNotNull() & (F.col("mentions") >= least) & (F.col("mentions") * days >= surge * F.col("total")) & (ratio >= 2)).select(
        "symbol", "date", "mentions", F.col("total").alias("mentions_30d"), ratio.alias("volume_ratio"),
        F.when(F.col("yesterday") != 0, F.col("price") / F.col("yesterday") - 1).alias("return_1d"),
        F.when(F.col("price") != 0, F.col("next_week") / F.col("price") - 1).alias("return_7d"))
