"""Exchange jobs: candle landing, daily prices, resampling, quotes and trades."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.scorers import hash_scorer
from ..functions.timeconv import utc_date
from ..operators import market as M
from ..operators import posts as P
from ..operators import swings as Sw
from ..operators import tweets as T
from ..operators.trust import candle_trade_check as check_candles
from ..session import cut_lineage
from ..sources.tables import path_exists, read_written, write_table
from .inputs import Inputs

UTC = dt.timezone.utc


def candle_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    dec = M.candle_decode(Inputs(spark, data_dir).raw_candles())
    return dec.select("symbol", "timeframe", "fetched_at", "valid", "timestamp", "datetime", *M.OHLCV)


def candle_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land decoded candles, upserting into the candle table.

    The table is partitioned by (timeframe, month): candles are few per day
    (one per coin and bucket), so a month keeps files at a useful size.  Only
    the partitions a batch touches are rewritten, each from the stored rows
    plus the batch with the latest fetch per candle winning.  The merged rows
    are checkpointed before the write, so the job never reads the folder it
    is replacing.  Undecodable rows go to quarantine with their reason."""
    inp = Inputs(spark, data_dir)
    good, bad = M.candle_ingest(inp.raw_candles())
    path = inp.work("candles")
    batch = good.withColumn("month", F.trunc(utc_date("datetime"), "month"))
    if path_exists(spark, path):
        stored = read_written(spark, path, batch.schema)
        touched = batch.select("timeframe", "month").distinct()
        merged = M.upsert_candles(stored.join(touched, ["timeframe", "month"], "left_semi").drop("month"),
                                  batch.drop("month")).withColumn("month", F.trunc(utc_date("datetime"), "month"))
        batch = cut_lineage(merged)
    write_table(batch, path, partition_by=["timeframe", "month"])
    write_table(bad, inp.work("candles_quarantine"))
    return read_written(spark, path, batch.schema).select("symbol", "timeframe", "timestamp", "datetime", *M.OHLCV, "fetched_at")


def trade_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land trades once each, partitioned by UTC date; bad prints go to quarantine.

    Replays collapse map-side before the de-duplication shuffle, so a hot
    replayed id never fills one task; the unique trades are then
    range-partitioned by (date, trade id), so a busy day spreads over
    several tasks and each task writes a narrow span of date folders."""
    inp = Inputs(spark, data_dir)
    good, bad = M.trade_ingest(inp.trades())
    path = inp.work("trades")
    write_table(good.repartitionByRange("date", "trade_id"), path, partition_by=["date"], whole=True)
    write_table(bad, inp.work("trades_quarantine"))
    return read_written(spark, path, good.schema).select("trade_id", "symbol", "ts", "price", "qty", "side", "received_at", "date")


def price_volume(spark: SparkSession, data_dir: str, start=dt.date(2024, 3, 1), end=dt.date(2024, 4, 30)) -> DataFrame:
    return M.price_volume(Inputs(spark, data_dir).candles(), start, end)


def daily_price_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily prices, from finer candles where no usable daily candle exists."""
    return M.daily_price_fill(Inputs(spark, data_dir).candles())


def candle_refetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranges of missing, incomplete or unfinished candles, to be fetched again."""
    return M.candle_refetch_list(cut_lineage(Inputs(spark, data_dir).candles()))


def candle_trade_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each day's candle agrees with the coin's actual trades."""
    inp = Inputs(spark, data_dir)
    return check_candles(inp.candles(), inp.valid_trades())


def event_window_finder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each coin's great rallies and crashes, and how far event windows and posts cover them."""
    inp = Inputs(spark, data_dir)
    swings = cut_lineage(Sw.price_swings(inp.daily_prices()))
    return Sw.swing_coverage(swings, inp.windows(), P.post_keyword_search(inp.posts()))


def ohlcv_resample(spark: SparkSession, data_dir: str, timeframe: str = "1h") -> DataFrame:
    return M.ohlcv_resample(Inputs(spark, data_dir).valid_trades(), timeframe)


def daily_returns(spark: SparkSession, data_dir: str, window: int = 7) -> DataFrame:
    """Daily close-to-close returns and 7-day realized volatility per coin."""
    return M.daily_returns(Inputs(spark, data_dir).daily_prices(), window)


def sentiment_price_lag(spark: SparkSession, data_dir: str, days: int = 30, min_pairs: int = 10,
                        scorer=None) -> DataFrame:
    """Per coin and day, the trailing 30-day correlation of daily tweet
    sentiment (all searched tweets, signed score) with the next day's return,
    to see whether the crowd's tone has been leading the price."""
    inp = Inputs(spark, data_dir)
    scorer = hash_scorer() if scorer is None else scorer
    sentiment = T.daily_tweet_sentiment(T.tweet_sentiment(inp.searched_tweets(per_coin=False), scorer))
    return M.sentiment_price_lag(sentiment, inp.daily_prices(), days, min_pairs)


def latest_ticker(spark: SparkSession, data_dir: str, as_of=dt.datetime(2025, 3, 15, tzinfo=UTC)) -> DataFrame:
    return M.latest_ticker(Inputs(spark, data_dir).candles(), as_of)


def candle_slice(spark: SparkSession, data_dir: str, limit: int = 100,
                 since=dt.datetime(2025, 1, 1, tzinfo=UTC), timeframe: str = "4h") -> DataFrame:
    return M.candle_slice(Inputs(spark, data_dir).candles(), limit, since, timeframe)


def trade_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.trade_price_quantiles(Inputs(spark, data_dir).valid_trades())


def symbol_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.symbol_forms(Inputs(spark, data_dir).coins())
