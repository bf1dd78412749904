"""Declared schemas of the raw inputs and of the tables the jobs write."""

from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DoubleType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampType,
)


def _s(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


RAW_POSTS = _s(("post_id", StringType()), ("community", StringType()), ("created_utc", DoubleType()),
               ("title", StringType()), ("selftext", StringType()))
RAW_TWEETS = _s(("tweet_id", LongType()), ("text", StringType()), ("created_at", TimestampType()),
                ("lang", StringType()), ("is_retweet", BooleanType()))
COINS = _s(("symbol", StringType()), ("coin_name", StringType()), ("ticker", StringType()))
EVENT_WINDOWS = _s(("window_name", StringType()), ("start_date", DateType()), ("end_date", DateType()))
RAW_CANDLES = _s(("symbol", StringType()), ("timeframe", StringType()), ("fetched_at", TimestampType()),
                 ("payload", StringType()))
BIAS_ARCHIVE = _s(("date", DateType()), ("bias", StringType()))
TRADES = _s(("trade_id", LongType()), ("symbol", StringType()), ("ts", TimestampType()), ("price", DoubleType()),
            ("qty", DoubleType()), ("side", StringType()), ("received_at", TimestampType()))
EMOTION_REPLIES = _s(("request_id", LongType()), ("run_id", LongType()), ("day", DateType()),
                     ("chunk_no", IntegerType()), ("requested_at", TimestampType()), ("status", IntegerType()),
                     ("reply", StringType()))

CANDLES = _s(("symbol", StringType()), ("timeframe", StringType()), ("timestamp", LongType()),
             ("datetime", TimestampType()), ("open", DoubleType()), ("high", DoubleType()),
             ("low", DoubleType()), ("close", DoubleType()), ("volume", DoubleType()),
             ("fetched_at", TimestampType()))
PRICES = _s(("symbol", StringType()), ("date", DateType()), ("price", DoubleType()), ("volume", DoubleType()))
DAILY_BIAS = _s(("date", DateType()), ("bias", StringType()), ("top_emotion", StringType()),
                ("top_score", DoubleType()))
HISTORY = _s(("symbol", StringType()), ("date", DateType()), ("bias", StringType()), ("price", DoubleType()),
             ("volume", DoubleType()))
SCORED_TWEETS = _s(("symbol", StringType()), ("tweet_id", LongType()), ("text", StringType()),
                   ("label", StringType()), ("score", DoubleType()), ("created_at", TimestampType()))
CHUNKS = _s(("date", DateType()), ("chunk_no", IntegerType()), ("chunk", StringType()),
            ("n_tokens", IntegerType()))
CHUNK_SCORES = _s(("date", DateType()), ("chunk_no", IntegerType()), ("label", StringType()),
                  ("score", DoubleType()))
SIGNALS = _s(("symbol", StringType()), ("date", DateType()), ("signal", StringType()), ("source", StringType()),
             ("confidence", DoubleType()), ("timestamp", TimestampType()), ("predicted_cluster", IntegerType()),
             ("probabilities", ArrayType(DoubleType())))
