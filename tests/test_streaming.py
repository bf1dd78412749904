"""Streaming jobs: files arriving over time, restarts from the checkpoint and
a re-run of the last batch give each row once.

The posts, tweets and trades below are made up for the tests.
"""

import datetime as dt
import glob
import os

from crowdmood import schemas
from crowdmood.operators import posts as P
from crowdmood.streaming.candles_stream import trade_candles_stream
from crowdmood.streaming.posts_stream import post_ingest_stream
from crowdmood.streaming.sentiment_stream import tweet_sentiment_stream


def _land(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))


def _forget_last_batch(checkpoint):
    """Drop the newest commit marker so the next start re-runs that batch."""
    commits = sorted(glob.glob(os.path.join(checkpoint, "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_post_stream_lands_each_version_once(spark, scratch_dir):
    src, table, ckpt = (os.path.join(scratch_dir, x) for x in ("src", "posts", "ckpt"))
    first = [("a", "c", 86400.0, "moon lambo", None), ("b", "c", 90000.0, "the", None)]
    second = first + [("a", "c", 86400.0, "moon lambo", "EDIT: rekt"), ("c", "c", 0.0, "HODL", "")]
    _land(spark, first, schemas.RAW_POSTS, src, "part=1")
    post_ingest_stream(spark, src, table, ckpt)
    _land(spark, second, schemas.RAW_POSTS, src, "part=2")
    post_ingest_stream(spark, src, table, ckpt)
    _forget_last_batch(ckpt)
    got = post_ingest_stream(spark, src, table, ckpt)
    want = P.prepare_posts(spark.createDataFrame(second, schemas.RAW_POSTS))
    assert sorted(map(tuple, got.select("post_id", "date", "post", "created_at").collect())) == \
        sorted(map(tuple, want.select("post_id", "date", "post", "created_at").collect()))


def test_tweet_stream_counts_a_tweet_once_and_heals_days(spark, scratch_dir):
    src, scored, daily, ckpt = (os.path.join(scratch_dir, x) for x in ("src", "scored", "daily", "ckpt"))
    coins = spark.createDataFrame([("BTC/USDT", "Bitcoin", "BTC")], schemas.COINS)
    t = dt.datetime(2025, 6, 1, 12)
    first = [(1, "BTC up", t, "en", False), (2, "bitcoin down", t, "en", False)]
    second = [(2, "bitcoin down", t, "en", False), (3, "#BTC flat", t + dt.timedelta(days=1), "en", False)]
    _land(spark, first, schemas.RAW_TWEETS, src, "part=1")
    tweet_sentiment_stream(spark, src, coins, scored, daily, ckpt)
    _land(spark, second, schemas.RAW_TWEETS, src, "part=2")
    tweet_sentiment_stream(spark, src, coins, scored, daily, ckpt)
    _forget_last_batch(ckpt)
    got = tweet_sentiment_stream(spark, src, coins, scored, daily, ckpt)
    assert sorted((r.date.day, r.n_tweets) for r in got.collect()) == [(1, 2), (2, 1)]


def test_trade_candles_stream_drops_late_trades_and_replays(spark, scratch_dir):
    src, table, late, ckpt = (os.path.join(scratch_dir, x) for x in ("src", "candles", "late", "ckpt"))
    t = dt.datetime(2025, 1, 1, 10, 0, 5)
    rows = [
        (1, "S", t, 10.0, 1.0, "buy", t),
        (2, "S", t + dt.timedelta(seconds=20), 11.0, 2.0, "buy", t + dt.timedelta(minutes=3)),
        (3, "S", t + dt.timedelta(seconds=30), 9.0, 1.0, "buy", t + dt.timedelta(minutes=11)),   # too late
        (1, "S", t, 10.0, 1.0, "buy", t),                                                      # replay
        (4, "S", t + dt.timedelta(minutes=1), 12.0, 1.0, "sell", t + dt.timedelta(minutes=1)),
    ]
    finished = os.path.join(scratch_dir, "finished")
    _land(spark, rows, schemas.TRADES, src, "part=1")
    got = trade_candles_stream(spark, src, table, late, ckpt, finished_table=finished)
    candles = sorted(got.collect(), key=lambda r: r.datetime)
    assert [(r.datetime.minute, r.open, r.close, r.high, r.low, r.volume, r.n_trades) for r in candles] == [
        (0, 10.0, 11.0, 11.0, 10.0, 3.0, 2), (1, 12.0, 12.0, 12.0, 12.0, 1.0, 1)]
    assert [r.trade_id for r in spark.read.parquet(late).collect()] == [3]
    assert not os.path.exists(finished)          # nothing is final yet
    _forget_last_batch(os.path.join(ckpt, "candles"))
    again = trade_candles_stream(spark, src, table, late, ckpt, finished_table=finished)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, got.collect()))
    # a trade half an hour later closes the first two minutes, each appended once
    later = t + dt.timedelta(minutes=30)
    _land(spark, [(7, "S", later, 13.0, 1.0, "buy", later)], schemas.TRADES, src, "part=2")
    trade_candles_stream(spark, src, table, late, ckpt, finished_table=finished)
    _forget_last_batch(os.path.join(ckpt, "candles"))
    trade_candles_stream(spark, src, table, late, ckpt, finished_table=finished)
    done = sorted((r.datetime.minute, r.n_trades) for r in spark.read.parquet(finished).collect())
    assert done == [(0, 2), (1, 1)]


def test_a_day_of_trades_and_candles_is_one_file_and_replays_leave_it(spark, scratch_dir):
    src, table, late, ckpt = (os.path.join(scratch_dir, x) for x in ("src", "candles", "late", "ckpt"))
    start = dt.datetime(2025, 1, 1)
    times = [start + dt.timedelta(hours=5 * k) for k in range(40)]
    rows = [(k, None if k == 7 else "S", t, 10.1 + k, 0.1, "buy", t) for k, t in enumerate(times)]
    for part in range(4):
        _land(spark, rows[part::4], schemas.TRADES, src, f"part={part}")
    got = trade_candles_stream(spark, src, table, late, ckpt)
    assert sorted(r.datetime for r in got.collect()) == [t for k, t in enumerate(times) if k != 7]
    days = len({t.date() for t in times})
    files = sorted(glob.glob(os.path.join(table, "day=*", "*.parquet")))
    assert len(files) == len(glob.glob(os.path.join(f"{table}_trades", "day=*", "*.parquet"))) == days
    _forget_last_batch(os.path.join(ckpt, "candles"))
    trade_candles_stream(spark, src, table, late, ckpt)
    assert sorted(glob.glob(os.path.join(table, "day=*", "*.parquet"))) == files
