"""Short messages: coin search terms, search, time modes, caps and sentiment."""

from __future__ import annotations

import datetime as dt
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.scorers import SENTIMENT_LABELS, BatchScorer, ColumnScorer
from ..functions.search import SLANG_TERMS, coin_name, match_key, own_terms, tweet_tokens
from ..functions.timeconv import as_utc_datetime, ts_literal, utc_date
from ..session import small_side

SEARCH_COLUMNS = ["symbol", "tweet_id", "text", "created_at"]


def coin_search_terms(coins: DataFrame, slang=SLANG_TERMS) -> DataFrame:
    """(symbol, term): each coin's distinct terms, case-sensitive."""
    name = coin_name()
    terms = F.array_distinct(F.concat(own_terms(name, F.col("ticker")), F.array(*[F.lit(s) for s in slang])))
    return (coins.select("symbol", F.explode(terms).alias("term"))
            .filter(F.col("term").isNotNull()).distinct())


def coin_search_query(coins: DataFrame, slang=SLANG_TERMS) -> DataFrame:
    """(symbol, query): terms sorted by code point, joined with ' OR ' in
    brackets, then the English-only, no-retweet filters."""
    name = coin_name()
    terms = F.array_sort(F.array_distinct(F.filter(
        F.concat(own_terms(name, F.col("ticker")), F.array(*[F.lit(s) for s in slang])), lambda t: t.isNotNull())))
    return coins.select("symbol", F.concat(F.lit("("), F.array_join(terms, " OR "),
                                           F.lit(") -is:retweet lang:en")).alias("query"))


def term_keys(coins: DataFrame, slang=SLANG_TERMS) -> DataFrame:
    """(symbol, key, slang_only): normalised match keys of each coin; a key is
    slang-only when none of the coin's own terms has it."""
    own = (coins.select("symbol", F.explode(own_terms(coin_name(), F.col("ticker"))).alias("term"))
           .select("symbol", match_key("term").alias("key"), F.lit(0).alias("slang")))
    sl = coins.select("symbol", F.explode(F.array(*[F.lit(s) for s in slang]).cast("array<string>")).alias("term")) \
        .select("symbol", match_key("term").alias("key"), F.lit(1).alias("slang"))
    return (own.unionByName(sl).filter(F.col("key").isNotNull() & (F.col("key") != ""))
            .groupBy("symbol", "key").agg((F.min("slang") == 1).alias("slang_only")))


def _eligible(raw_tweets: DataFrame) -> DataFrame:
    """English original tweets with an id."""
    return raw_tweets.filter((F.col("lang") == "en") & (F.col("is_retweet") == F.lit(False))
                             & F.col("tweet_id").isNotNull())


def _mentions(raw_tweets: DataFrame, coins: DataFrame, slang=SLANG_TERMS) -> DataFrame:
    """(tweet_id, text, created_at, own, shared): each English original tweet that
    mentions a coin, once, with the coins named by a term of their own and those
    that only slang stands for.

    A slang tweet matches every coin.  So coins stay in lists: there is no row for
    each tweet and coin to shuffle, and each tweet's words are looked up once,
    where the shuffle for repeated rows has put it."""
    def symbols(which):
        return F.array_sort(F.collect_set(F.when(which, F.col("symbol"))))

    keys = small_side(term_keys(coins, slang).groupBy("key").agg(
        symbols(~F.col("slang_only")).alias("own"), symbols(F.col("slang_only")).alias("shared")))
    # Tokens hold no white space, so only the '#' and the case are left to normalise.
    token_key = lambda t: F.lower(F.when(F.startswith(t, F.lit("#")), F.substr(t, F.lit(2))).otherwise(t))
    toks = F.array_distinct(F.filter(F.transform(tweet_tokens("text"), token_key), lambda k: k != ""))
    tweets = _eligible(raw_tweets).select("tweet_id", "text", "created_at").dropDuplicates(["tweet_id"])
    found = tweets.select("*", F.explode(toks).alias("key")).join(keys, "key").groupBy("tweet_id", "text", "created_at").agg(
        F.array_distinct(F.flatten(F.collect_list("own"))).alias("own"), F.flatten(F.collect_list("shared")).alias("shared"))
    return found.withColumn("shared", F.array_except("shared", "own"))


def tweet_search(raw_tweets: DataFrame, coins: DataFrame, slang=SLANG_TERMS, since=None, before=None,
                 per_coin: bool = True) -> DataFrame:
    """English original tweets mentioning each coin by a term, one row per
    (symbol, tweet_id).  Tokens are runs of letters, digits and '#'; a token
    matches a term after dropping one leading '#' and ignoring case.  Repeated
    tweet rows (same id) count once.  With ``since`` or ``before`` only tweets of
    that time are searched; rows with one id are copies, so the raw rows are
    filtered, as far down as the scan.  Without ``per_coin`` each tweet has one
    row, with all its coins in ``symbols``."""
    if since is not None:
        raw_tweets = raw_tweets.filter(F.col("created_at") >= ts_literal(since))
    if before is not None:
        raw_tweets = raw_tweets.filter(F.col("created_at") < ts_literal(before))
    found = _mentions(raw_tweets, coins, slang).select(F.concat("own", "shared").alias("symbols"), *SEARCH_COLUMNS[1:])
    return found.select(F.explode("symbols").alias("symbol"), *SEARCH_COLUMNS[1:]) if per_coin else found


def coin_mention_counts(raw_tweets: DataFrame, coins: DataFrame, slang=SLANG_TERMS) -> DataFrame:
    """Per (symbol, UTC day): distinct matching tweets, and those matching only through slang."""
    def marked(symbols, slang_only):
        return F.transform(symbols, lambda s: F.struct(s.alias("symbol"), F.lit(slang_only).alias("slang_only")))

    per_tweet = _mentions(raw_tweets, coins, slang).select("created_at", F.inline(F.concat(marked("own", 0), marked("shared", 1))))
    return (per_tweet.groupBy("symbol", utc_date("created_at").alias("date"))
            .agg(F.count(F.lit(1)).alias("n_tweets"), F.sum("slang_only").cast("long").alias("n_slang_only")))


def newest_tweets(tweets: DataFrame, max_tweets: int | None = 100, with_rank: bool = False) -> DataFrame:
    """The newest ``max_tweets`` per symbol (created_at desc, then tweet_id desc).
    ``None`` keeps all.  A small limit runs as a per-partition group limit
    before the shuffle, so no symbol's whole history is sorted in one task."""
    if max_tweets is None and not with_rank:
        return tweets
    w = Window.partitionBy("symbol").orderBy(F.col("created_at").desc(), F.col("tweet_id").desc())
    ranked = tweets.withColumn("rank", F.row_number().over(w))
    if max_tweets is not None:
        ranked = ranked.filter(F.col("rank") <= int(max_tweets))
    return ranked if with_rank else ranked.drop("rank")


def time_bounds(start=None, end=None, archive: bool = False, as_of=None, lookback_days: int = 7):
    """The range ``[lo, hi)`` that the given bounds choose.

    * archive: needs both bounds;
    * start and end: ``[start, end)``;
    * end only: ``[end - 7 days, end)``;
    * start only: ``[start, as_of)``;
    * neither: ``[as_of - 7 days, as_of)``.
    """
    if archive and (start is None or end is None):
        raise ValueError("archive mode needs both start and end")
    if end is None and as_of is None:
        raise ValueError("as_of is required when end is not given")
    hi = as_utc_datetime(as_of if end is None else end)
    return as_utc_datetime(start) if start is not None else hi - dt.timedelta(days=lookback_days), hi


def tweet_time_modes(tweets: DataFrame, start=None, end=None, archive: bool = False, as_of=None,
                     max_tweets: int | None = 100, lookback_days: int = 7) -> DataFrame:
    """Restrict searched tweets to the range of :func:`time_bounds`, then keep
    the newest ``max_tweets`` per symbol (500 in archive mode)."""
    lo, hi = time_bounds(start, end, archive, as_of, lookback_days)
    ranged = tweets.filter((F.col("created_at") >= ts_literal(lo)) & (F.col("created_at") < ts_literal(hi)))
    return newest_tweets(ranged, 500 if archive else max_tweets)


def _argmax_label(scores):
    """First label (in the given order) with the highest score."""
    best_label, best = scores[0]
    for lab, sc in scores[1:]:
        best_label = F.when(sc > best, F.lit(lab) if isinstance(lab, str) else lab).otherwise(best_label)
        best = F.greatest(best, sc)
    return best_label, best


def tweet_sentiment(tweets: DataFrame, scorer, labels=SENTIMENT_LABELS) -> DataFrame:
    """Top label and its score for each tweet's raw text, a row per coin and tweet.

    A tweet that names several coins may have a row for each, or one row with all
    ``symbols``; its text is scored once.  The second form needs no join."""
    if "symbols" in tweets.columns:
        scored = _with_sentiment(tweets, scorer, labels).withColumn("symbol", F.explode("symbols"))
    else:
        texts = tweets.select("tweet_id", "text").dropDuplicates(["tweet_id"])
        scored = tweets.join(_with_sentiment(texts, scorer, labels).drop("text"), "tweet_id")
    return scored.select("symbol", "tweet_id", "text", "label", "score", "created_at")


def _with_sentiment(texts: DataFrame, scorer, labels) -> DataFrame:
    """``texts`` with the label and score of each ``text``."""
    if isinstance(scorer, ColumnScorer):
        scored = [(lab, scorer.score(F.col("text"), lab).cast("double")) for lab in labels]
        label, score = _argmax_label([(F.lit(lab), sc) for lab, sc in scored])
        return texts.select("*", label.alias("label"), score.alias("score"))
    if isinstance(scorer, BatchScorer):
        factory, size = scorer.factory, scorer.batch_size

        @F.pandas_udf("label string, score double")
        def top(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            model = factory()
            for text in batches:
                replies = [reply for start in range(0, len(text), size) for reply in model(text.iloc[start:start + size].tolist())]
                yield pd.DataFrame({"label": [r["label"] for r in replies], "score": [float(r["score"]) for r in replies]})

        return texts.withColumn("_top", top("text")).select(*texts.columns, "_top.label", "_top.score")
    raise TypeError("scorer must be a ColumnScorer or a BatchScorer")


def daily_tweet_sentiment(scored: DataFrame) -> DataFrame:
    """Mean score per (symbol, UTC day): plain (label ignored) and signed
    (``0.5 + d*score/2`` with d = +1 bullish, -1 bearish, 0 neutral)."""
    d = F.when(F.col("label") == "BULLISH", 1.0).when(F.col("label") == "BEARISH", -1.0).otherwise(0.0)
    return (scored.groupBy("symbol", utc_date("created_at").alias("date"))
            .agg(F.avg("score").alias("twitter_sentiment_score"),
                 F.avg(F.lit(0.5) + d * F.col("score") / 2).alias("signed_score"),
                 F.count(F.lit(1)).alias("n_tweets")))


def ingest_tweets(raw_tweets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One typed row per tweet id (latest created_at, then greatest text, if
    copies ever differ) with its UTC date, and the rows set aside (null id or
    null time, a plain filter of the input).  Copies collapse map-side in the
    partial aggregation, before any shuffle."""
    bad = raw_tweets.filter(F.col("tweet_id").isNull() | F.col("created_at").isNull()) \
        .withColumn("reason", F.when(F.col("tweet_id").isNull(), "missing tweet_id").otherwise("missing created_at"))
    good = raw_tweets.filter(F.col("tweet_id").isNotNull() & F.col("created_at").isNotNull())
    best = good.groupBy("tweet_id").agg(
        F.max(F.struct("created_at", "text", "lang", "is_retweet")).alias("r"))
    out = best.select("tweet_id", F.col("r.text").alias("text"), F.col("r.created_at").alias("created_at"),
                      F.col("r.lang").alias("lang"), F.col("r.is_retweet").alias("is_retweet"),
                      utc_date(F.col("r.created_at")).alias("date"))
    return out, bad
