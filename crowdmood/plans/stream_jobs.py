"""Streaming jobs over a data folder: each runs its stream until it has
caught up with the landed files and returns the maintained table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..streaming.candles_stream import trade_candles_stream as candles_from_trades
from ..streaming.posts_stream import post_ingest_stream as land_posts
from ..streaming.sentiment_stream import tweet_sentiment_stream as live_sentiment
from .inputs import Inputs


def post_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return land_posts(spark, inp.path("forum_posts"), inp.work("stream_posts"),
                      inp.work("checkpoints", "post_ingest_stream"))


def tweet_sentiment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return live_sentiment(spark, inp.path("tweets"), inp.coins(), inp.work("stream_scored_tweets"),
                          inp.work("stream_daily_sentiment"), inp.work("checkpoints", "tweet_sentiment_stream"))


def trade_candles_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return candles_from_trades(spark, inp.path("trades"), inp.work("stream_candles_1m"),
                               inp.work("stream_late_trades"), inp.work("checkpoints", "trade_candles_stream"),
                               finished_table=inp.work("stream_finished_candles_1m"))
