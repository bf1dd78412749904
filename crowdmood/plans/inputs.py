"""Access to the landed input tables of one data folder."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timeconv import as_date, epoch_seconds
from ..operators import chunks, emotions, market, posts as P, tweets as T
from ..operators.features import price_bias_join
from ..functions.scorers import hash_scorer
from ..session import cut_lineage, job_dir, table_path
from ..sources import archive, score_store, tables


@dataclass(frozen=True)
class Settings:
    """What a run scores texts with, and the days that it covers (ends included).

    Without scorers the hash scorer stands in; without a tokenizer chunks hold
    words.  Tweets from ``tweets_start`` to just before ``tweets_end`` are scored,
    the newest ``max_tweets`` of each coin (None: all).  Models learn from the
    days up to ``train_end``.
    """

    start: dt.date = dt.date(2025, 6, 1)
    end: dt.date = dt.date(2025, 6, 30)
    train_end: dt.date = dt.date(2025, 6, 20)
    tweets_start: dt.date = dt.date(2025, 6, 1)
    tweets_end: dt.date = dt.date(2025, 6, 8)
    max_tweets: int | None = 100
    emotion_scorer: object = None
    sentiment_scorer: object = None
    tokenizer: object = None
    stop_words: object = None

    @staticmethod
    def until(as_of, **others) -> "Settings":
        """The 30 days up to ``as_of``: the first 20 train, tweets come from the first week."""
        return Settings(**others).ending(as_of)

    def ending(self, last) -> "Settings":
        """The same settings for the 30 days up to ``last``."""
        end = as_date(last)
        start = end - dt.timedelta(days=29)
        return replace(self, start=start, end=end, train_end=start + dt.timedelta(days=19),
                       tweets_start=start, tweets_end=start + dt.timedelta(days=7))


@dataclass
class Inputs:
    spark: SparkSession
    data_dir: str
    settings: Settings = Settings()
    fmt: str = "parquet"

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)

    def work(self, *parts: str) -> str:
        return job_dir(self.spark, self.data_dir, *parts)

    def posts(self) -> DataFrame:
        return tables.read_posts(self.spark, self.path("forum_posts"), self.fmt)

    def tweets(self) -> DataFrame:
        return tables.read_tweets(self.spark, self.path("tweets"), self.fmt)

    def coins(self) -> DataFrame:
        return tables.read_coins(self.spark, self.path("coins"), self.fmt)

    def windows(self) -> DataFrame:
        return tables.read_event_windows(self.spark, self.path("event_windows"), self.fmt)

    def raw_candles(self) -> DataFrame:
        return tables.read_raw_candles(self.spark, self.path("raw_candles"), self.fmt)

    def trades(self) -> DataFrame:
        return tables.read_trades(self.spark, self.path("trades"), self.fmt)

    def replies(self) -> DataFrame:
        return tables.read_emotion_replies(self.spark, self.path("emotion_replies"), self.fmt)

    def bias_archive(self) -> DataFrame:
        return archive.read_bias_archive(self.spark, self.path("bias_archive"), self.fmt)

    # Derived inputs shared by several jobs (lazy; nothing is written).

    def candles(self) -> DataFrame:
        return market.candle_ingest(self.raw_candles())[0]

    def daily_prices(self) -> DataFrame:
        return market.daily_prices(self.candles())

    def history(self) -> DataFrame:
        return price_bias_join(self.bias_archive(), self.daily_prices())

    def valid_trades(self) -> DataFrame:
        return market.trade_ingest(self.trades())[0]

    def searched_tweets(self, since=None, before=None, per_coin: bool = True) -> DataFrame:
        return T.tweet_search(self.tweets(), self.coins(), since=since, before=before, per_coin=per_coin)

    def sentiment_scorer(self):
        return self.settings.sentiment_scorer or hash_scorer()

    def chunk_scores(self, chunks: DataFrame, scorer=None, keys=("date", "chunk_no")) -> DataFrame:
        """Emotion scores of chunks; those of a scorer with a name are kept for all jobs."""
        scorer = scorer or self.settings.emotion_scorer or hash_scorer()
        if scorer.name is None:
            return emotions.emotion_scores(chunks, scorer, keys=keys)
        return score_store.scores_once(chunks, scorer, self.score_path(scorer), keys)

    def score_path(self, scorer) -> str:
        return self.work("text_scores", scorer.name)

    def daily_bias(self, raw_posts: DataFrame) -> DataFrame:
        s = self.settings
        return daily_bias_of_posts(raw_posts, None, s.stop_words, s.tokenizer, self.chunk_scores)


def posts_between_dates(raw_posts: DataFrame, start, end) -> DataFrame:
    """Posts whose UTC date lies in ``[start, end]`` (pushed to the scan as
    epoch-second bounds)."""
    lo = epoch_seconds(as_date(start))
    hi = epoch_seconds(as_date(end)) + 86_400
    return raw_posts.filter((F.col("created_utc") >= lo) & (F.col("created_utc") < hi))


def day_chunks(prepared: DataFrame, tokenizer=None) -> DataFrame:
    """Chunks of each day's posts: whitespace tokens by default, or subword
    tokens of a caller-supplied tokenizer factory."""
    if tokenizer is None:
        return chunks.post_chunks(prepared)
    return chunks.subword_chunks(prepared, tokenizer)


def daily_bias_of_posts(raw_posts: DataFrame, scorer=None, stop_words=None, tokenizer=None, score=None) -> DataFrame:
    """(date, bias, top_emotion, top_score) for every day with cleaned posts.

    ``score`` gives the scores of chunks; by default the scorer is asked."""
    score = score or (lambda chunks: emotions.emotion_scores(chunks, scorer or hash_scorer()))
    # The chunker reads the cleaned posts twice, and the chunks give both the
    # scores and the days (a day with a cleaned post has a chunk): with both set
    # down once, the raw posts are read and cleaned once.
    ch = cut_lineage(day_chunks(cut_lineage(P.prepare_posts(raw_posts, stop_words)), tokenizer))
    scores = score(ch)
    top = emotions.top_emotion(emotions.emotion_means(scores))
    return emotions.bias_of_days(ch, top)
