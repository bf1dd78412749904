"""Hand-derived cases for text cleaning, keyword search and coin search terms.

The posts, tweets and coins below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crowdmood.functions.scorers import BatchScorer, hash_scorer
from crowdmood.functions.text import clean_text, matches_keywords
from crowdmood.operators import posts as P, tweets as T

CLEAN_CASES = [
    ("I love $BTC and ETH-USD!!! https://x.io/a 100x", "love x"),
    ("BTC-USDT btc-usd", "btcusdt btcusd"),
    ("Don't buy-the-dip", "dont buythedip"),
    ("HTTP://A.io www.b.io", "httpaio wwwbio"),
    ("moon  moon \U0001F680", "moon moon \U0001F680"),
    ("the 123 $DOGE", ""),
    ("BTC-USD ETH-USD SOL-USD ok", "ok"),
    ("price ١٢٣ up", "price"),          # Arabic-Indic digits are digits
    ("a b moon", "b moon"),                   # Unicode spaces split words
    ("curly “quotes” stay", "curly “quotes” stay"),
    ("İstanbul", "i̇stanbul"),                # lower-case as Python does
]


@pytest.mark.parametrize("raw,want", CLEAN_CASES)
def test_clean_text(spark, raw, want):
    got = spark.createDataFrame([(raw,)], "t string").select(clean_text("t").alias("c")).first()["c"]
    assert got == want


def test_clean_text_with_custom_stop_words(spark):
    df = spark.createDataFrame([("the moon is near",)], "t string")
    assert df.select(clean_text("t", stop_words=["moon"]).alias("c")).first()["c"] == "the is near"
    assert df.select(clean_text("t", stop_words=[]).alias("c")).first()["c"] == "the moon is near"


@pytest.mark.parametrize("text,hit", [
    ("To the MOON", True), ("moonshot soon", False), ("crpto!", True), ("#HODL", True),
    ("Bitcoin2024", False), ("nothing here", False), ("ath-high", True), (None, False),
])
def test_keyword_match_is_whole_word_ignoring_case(spark, text, hit):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(matches_keywords("t").alias("m")).first()["m"] is hit


def _raw_posts(spark, rows):
    return spark.createDataFrame(rows, "post_id string, community string, created_utc double, title string, "
                                       "selftext string")


def test_posts_in_range_end_is_midnight(spark):
    end = 1704153600.0  # 2024-01-02 00:00:00 UTC
    rows = [("a", "c", end, "t", None), ("b", "c", end + 1, "t", None), ("c", "c", end - 86400, "t", None)]
    got = {r.post_id for r in P.posts_in_range(_raw_posts(spark, rows), "2024-01-01", "2024-01-02").collect()}
    assert got == {"a", "c"}


def test_prepare_posts_drops_empty_and_keeps_repeats(spark):
    rows = [("a", "c", 0.0, "the 123 $DOGE", None), ("b", "c", 86399.0, "moon", ""),
            ("b", "c", 86399.0, "moon", ""), ("c", "c", 86400.0, "Moon", "lambo")]
    got = sorted(tuple(r) for r in P.prepare_posts(_raw_posts(spark, rows)).select("post_id", "date", "post").collect())
    assert [(p, str(d), t) for p, d, t in got] == [
        ("b", "1970-01-01", "moon"), ("b", "1970-01-01", "moon"), ("c", "1970-01-02", "moon lambo")]


def test_event_window_join_overlapping_windows(spark):
    windows = spark.createDataFrame([("A", "2024-01-01", "2024-01-10"), ("B", "2024-01-05", "2024-01-20")],
                                    "window_name string, start_date string, end_date string") \
        .select("window_name", F.to_date("start_date").alias("start_date"), F.to_date("end_date").alias("end_date"))
    jan5, jan10 = 1704412800.0, 1704844800.0
    posts = _raw_posts(spark, [("p1", "c", jan5 + 60, "moon", None), ("p2", "c", jan10, "moon", None),
                               ("p3", "c", jan10 + 1, "moon", None), ("p4", "c", 0.0, "moon", None)])
    got = sorted((r.window_name, r.post_id) for r in P.event_window_join(posts, windows).collect())
    assert got == [("A", "p1"), ("A", "p2"), ("B", "p1"), ("B", "p2"), ("B", "p3")]


def _coins(spark, rows):
    return spark.createDataFrame(rows, "symbol string, coin_name string, ticker string")


@pytest.mark.parametrize("name,ticker,count,contains", [
    ("Bitcoin", "BTC", 21, ["bitcoin", "BITCOIN", "#BitcoinPrice", "itcoin", "bitcoi"]),
    ("Ethereum", "ETH", 23, ["3thereum", "#ETH"]),
    (None, "BTC", 14, ["tc", "bc", "bt", "#BTCPrice"]),
])
def test_coin_search_terms(spark, name, ticker, count, contains):
    terms = {r.term for r in T.coin_search_terms(_coins(spark, [("X/USDT", name, ticker)])).collect()}
    assert len(terms) == count
    assert set(contains) <= terms


def test_coin_search_query_is_sorted_and_bracketed(spark):
    q = T.coin_search_query(_coins(spark, [("BTC/USDT", None, "BTC")])).first()["query"]
    assert q.startswith("(#BTC OR #BTCPrice OR BTC OR DYOR OR FOMO OR HODL")
    assert q.endswith(" OR tc) -is:retweet lang:en")


def test_tweet_search_matches_tokens_and_filters(spark):
    import datetime as dt

    ts = dt.datetime(2025, 6, 1, 12, 0)
    tweets = spark.createDataFrame([
        (1, "$btc to the moon", ts, "en", False),        # ticker through a cashtag token, and slang
        (2, "#Bitcoin rally", ts, "en", False),
        (3, "bitcoin", ts, "de", False),                 # not English
        (4, "RT @x: bitcoin", ts, "en", True),           # retweet
        (5, "bitcoins everywhere", ts, "en", False),     # not a whole token
        (1, "$btc to the moon", ts, "en", False),        # repeated row
    ], "tweet_id long, text string, created_at timestamp, lang string, is_retweet boolean")
    coins = _coins(spark, [("BTC/USDT", "Bitcoin", "BTC"), ("ETH/USDT", "Ethereum", "ETH")])
    got = sorted((r.symbol, r.tweet_id) for r in T.tweet_search(tweets, coins).collect())
    assert got == [("BTC/USDT", 1), ("BTC/USDT", 2), ("ETH/USDT", 1)]
    counts = {(r.symbol, r.n_tweets, r.n_slang_only) for r in T.coin_mention_counts(tweets, coins).collect()}
    assert counts == {("BTC/USDT", 2, 0), ("ETH/USDT", 1, 1)}


def test_a_tweet_of_many_coins_stays_one_row_until_it_is_scored(spark):
    ts = dt.datetime(2025, 6, 1, 12, 0)
    tweets = spark.createDataFrame([(1, "$btc to the moon", ts, "en", False), (2, "#Bitcoin rally", ts, "en", False), (3, "nothing", ts, "en", False),
                                    (1, "$btc to the moon", ts, "en", False)],  # made up, as is the reply below
                                   "tweet_id long, text string, created_at timestamp, lang string, is_retweet boolean")
    coins = _coins(spark, [(f"{t}/USDT", n, t) for t, n in (("BTC", "Bitcoin"), ("ETH", "Ethereum"), ("SOL", "Solana"))])
    found = T.tweet_search(tweets, coins, per_coin=False)
    assert {(r.tweet_id, *sorted(r.symbols)) for r in found.collect()} == {(1, "BTC/USDT", "ETH/USDT", "SOL/USDT"), (2, "BTC/USDT")}
    assert found.count() == 2
    model = BatchScorer(lambda: lambda texts: [{"label": "BULLISH", "score": len(t) / 100} for t in texts])
    for scorer in (model, hash_scorer()):
        whole, by_coin = (T.tweet_sentiment(T.tweet_search(tweets, coins, per_coin=p), scorer).collect() for p in (False, True))
        assert len(whole) == 4 and sorted(whole) == sorted(by_coin)


def test_a_post_is_cleaned_once(spark):
    raw = spark.createDataFrame([("a", "c", 1.0, "t", "s")], "post_id string, community string, created_utc double, title string, selftext string")
    plan = P.prepare_posts(raw)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("(?U)http") == 1


def test_tweet_time_modes(spark):
    import datetime as dt

    base = dt.datetime(2025, 6, 10)
    rows = [("S", i, "t", base - dt.timedelta(days=i)) for i in range(10)]
    df = spark.createDataFrame(rows, "symbol string, tweet_id long, text string, created_at timestamp")

    def ids(d):
        return sorted(r.tweet_id for r in d.collect())

    assert ids(T.tweet_time_modes(df, "2025-06-05", "2025-06-08")) == [3, 4, 5]
    assert ids(T.tweet_time_modes(df, end="2025-06-08")) == [3, 4, 5, 6, 7, 8, 9]
    assert ids(T.tweet_time_modes(df, start="2025-06-08", as_of="2025-06-10")) == [1, 2]
    assert ids(T.tweet_time_modes(df, as_of="2025-06-10", max_tweets=2)) == [1, 2]
    with pytest.raises(ValueError):
        T.tweet_time_modes(df, start="2025-06-01", archive=True)
