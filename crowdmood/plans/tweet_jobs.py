"""Short-message jobs: search terms, search, time modes, caps and sentiment.

The sentiment scorer defaults to the deterministic hash scorer (label = the
one of BEARISH, BULLISH, NEUTRAL with the highest hash value); pass a
model-backed scorer for real runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from ..functions.scorers import hash_scorer
from ..operators import reactions as Re, tweets as T
from ..sources.tables import read_written, write_table
from .inputs import Inputs, Settings

RANGE_START = dt.date(2025, 6, 1)
RANGE_END = dt.date(2025, 6, 8)


def coin_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.coin_search_terms(Inputs(spark, data_dir).coins())


def coin_search_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.coin_search_query(Inputs(spark, data_dir).coins())


def tweet_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).searched_tweets()


def tweet_time_modes(spark: SparkSession, data_dir: str, start=RANGE_START, end=RANGE_END, archive: bool = False,
                     as_of=None, max_tweets: int | None = 100) -> DataFrame:
    found = Inputs(spark, data_dir).searched_tweets(*T.time_bounds(start, end, archive, as_of))
    return T.tweet_time_modes(found, start, end, archive, as_of, max_tweets)


def newest_tweets(spark: SparkSession, data_dir: str, max_tweets: int = 100) -> DataFrame:
    ranked = T.newest_tweets(Inputs(spark, data_dir).searched_tweets(), max_tweets, with_rank=True)
    return ranked.select("symbol", "tweet_id", "created_at", ranked["rank"].cast("int").alias("rank"))


def tweet_sentiment(spark: SparkSession, data_dir: str, scorer=None) -> DataFrame:
    scorer = hash_scorer() if scorer is None else scorer
    return T.tweet_sentiment(Inputs(spark, data_dir).searched_tweets(per_coin=False), scorer)


def daily_tweet_sentiment(spark: SparkSession, data_dir: str, scorer=None) -> DataFrame:
    return T.daily_tweet_sentiment(tweet_sentiment(spark, data_dir, scorer))


def scored_range(inp: Inputs) -> DataFrame:
    """The newest tweets of each coin in the settings' range, with their sentiment."""
    s = inp.settings
    found = inp.searched_tweets(s.tweets_start, s.tweets_end, per_coin=s.max_tweets is not None)
    capped = T.tweet_time_modes(found, s.tweets_start, s.tweets_end, max_tweets=s.max_tweets)
    return T.tweet_sentiment(capped, inp.sentiment_scorer())


def analyzed_tweets(spark: SparkSession, data_dir: str, settings: Settings = Settings()) -> DataFrame:
    """Searched, capped and scored tweets of a range; written as the scored
    tweet table the features read."""
    inp = Inputs(spark, data_dir, settings)
    out = inp.work("scored_tweets")
    write_table(scored_range(inp), out)
    return read_written(spark, out, schemas.SCORED_TWEETS)


def coin_mention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return T.coin_mention_counts(inp.tweets(), inp.coins())


def tweet_price_reaction(spark: SparkSession, data_dir: str, scorer=None) -> DataFrame:
    """How a coin's traded price moved after bullish, bearish and neutral tweets
    that name it; shared slang names no coin."""
    inp = Inputs(spark, data_dir)
    named = T.tweet_search(inp.tweets(), inp.coins(), slang=(), per_coin=False)
    return Re.tweet_price_reaction(T.tweet_sentiment(named, scorer or hash_scorer()), inp.valid_trades())


def pump_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a coin's mentions and traded volume surge together, the mark of
    a coordinated pump, with the price move that day and in the week after."""
    inp = Inputs(spark, data_dir)
    counts = T.coin_mention_counts(inp.tweets(), inp.coins(), slang=())
    return Re.pump_watch(inp.daily_prices(), counts.select("symbol", "date", counts["n_tweets"].alias("mentions")))


def tweet_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land tweets: one row per id, partitioned by UTC date; null ids or times
    go to quarantine.  Reruns give the same table.  Copies collapse
    map-side before the de-duplication shuffle; the unique tweets are
    range-partitioned by (date, id) so busy days spread over tasks."""
    inp = Inputs(spark, data_dir)
    good, bad = T.ingest_tweets(inp.tweets())
    out = inp.work("tweets")
    write_table(good.repartitionByRange("date", "tweet_id"), out, partition_by=["date"], whole=True)
    write_table(bad, inp.work("tweets_quarantine"))
    return read_written(spark, out, good.schema).select("tweet_id", "text", "created_at", "lang", "is_retweet", "date")
