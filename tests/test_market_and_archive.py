"""Candle decoding and landing, trades, resampling, and the bias archive.

The candles (including the deliberately malformed payloads), trades and
archive rows below are made up for the tests.
"""

import datetime as dt
import os

from pyspark.sql import functions as F

from crowdmood.operators import market as M
from crowdmood.sources import archive as A
from crowdmood.sources.tables import write_table

FETCHED = dt.datetime(2025, 1, 2)


def _raw(spark, payloads, fetched=FETCHED):
    rows = [("BTC/USDT", "1d", fetched, p) for p in payloads]
    return spark.createDataFrame(rows, "symbol string, timeframe string, fetched_at timestamp, payload string")


def test_candle_decode_values_and_invalid_rows(spark):
    payloads = [
        '[1735689600000, "100.5", 110, 90, "105", 12]',
        '[1735689600000, "NaN", "n/a", null, 105, 1]',
        '[1735689600000, 1, 2, 3, 4]',                    # five elements
        '[1735689600000, 1, 2, 3, 4, 5',                   # cut off
        'null',
        '[1735689600000.5, 1, 2, 3, 4, 5]',               # open time not an integer
        '["1735689600000", 1, 2, 3, 4, 5]',               # numeric string is fine
    ]
    rows = M.candle_decode(_raw(spark, payloads)).collect()
    assert [r.valid for r in rows] == [True, True, False, False, False, False, True]
    assert (rows[0].open, rows[0].high, rows[0].close) == (100.5, 110.0, 105.0)
    assert (rows[1].open, rows[1].high, rows[1].low, rows[1].close) == (None, None, None, 105.0)
    assert rows[0].datetime == dt.datetime(2025, 1, 1)
    assert all(r.timestamp is None and r.close is None for r in rows[2:6])


def test_candle_ingest_keeps_the_latest_fetch(spark):
    early = _raw(spark, ['[1735689600000, 1, 1, 1, 1, 1]'], FETCHED)
    late = _raw(spark, ['[1735689600000, 2, 2, 2, 2, 2]'], FETCHED + dt.timedelta(hours=1))
    bad = _raw(spark, ['oops'])
    good, quarantine = M.candle_ingest(early.unionByName(late).unionByName(bad))
    assert [r.close for r in good.collect()] == [2.0]
    assert [r.reason for r in quarantine.collect()] == ["not a JSON array"]


def _trades(spark, rows):
    return spark.createDataFrame(rows, "trade_id long, symbol string, ts timestamp, price double, qty double, "
                                       "side string, received_at timestamp")


def test_trade_ingest_and_hourly_candles(spark):
    t0 = dt.datetime(2025, 1, 1, 10, 0, 0)
    rows = [
        (1, "S", t0, 10.0, 1.0, "buy", t0),
        (1, "S", t0, 10.0, 1.0, "buy", t0),                              # replay
        (2, "S", t0, 12.0, 2.0, "sell", t0),                             # same time as 1: later id closes
        (3, "S", t0 + dt.timedelta(minutes=30), 8.0, 1.0, "buy", t0),
        (4, "S", t0 + dt.timedelta(minutes=40), 0.0, 1.0, "buy", t0),    # bad print
        (5, "S", t0 + dt.timedelta(minutes=50), None, 1.0, "buy", t0),
        (6, "S", t0 + dt.timedelta(hours=1), 9.0, 3.0, "buy", t0),
    ]
    good, bad = M.trade_ingest(_trades(spark, rows))
    assert sorted(r.trade_id for r in good.collect()) == [1, 2, 3, 6]
    assert sorted(r.trade_id for r in bad.collect()) == [4, 5]
    candles = sorted(M.ohlcv_resample(good).collect(), key=lambda r: r.timestamp)
    first = candles[0]
    assert (first.open, first.high, first.low, first.close, first.volume, first.n_trades) == (10.0, 12.0, 8.0, 8.0, 4.0, 3)
    assert first.datetime == t0 and first.timestamp == int(t0.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    assert (candles[1].open, candles[1].n_trades) == (9.0, 1)


def test_latest_ticker_and_slice(spark):
    payloads = [f'[{1735689600000 + d * 86400000}, {d}, {d}, {d}, {d}, {d}]' for d in range(5)]
    candles, _ = M.candle_ingest(_raw(spark, payloads))
    assert M.latest_ticker(candles, dt.datetime(2025, 1, 3, 12)).first()["close"] == 2.0
    assert M.latest_ticker(candles, dt.datetime(2024, 1, 1)).count() == 0
    first = [r.close for r in M.candle_slice(candles, limit=2, since=dt.datetime(2025, 1, 2)).orderBy("datetime").collect()]
    assert first == [1.0, 2.0]
    last = [r.close for r in M.candle_slice(candles, limit=2).orderBy("datetime").collect()]
    assert last == [3.0, 4.0]


def test_trade_price_quantiles_are_close_to_exact(spark):
    t0 = dt.datetime(2025, 1, 1)
    prices = [100.0 + i * 0.01 for i in range(1000)]
    rows = [(i, "S", t0, p, 1.0, "buy", t0) for i, p in enumerate(prices)]
    row = M.trade_price_quantiles(_trades(spark, rows)).first()
    assert row.n_trades == 1000
    assert abs(row.p50 - prices[499]) <= 0.01 * 10 + 1e-9
    assert abs(row.p99 - prices[989]) <= 0.01 * 10 + 1e-9


def test_archive_csv_keeps_none_and_appends_new_dates_once(spark, scratch_dir):
    path = os.path.join(scratch_dir, "archive")
    batch = spark.createDataFrame([(dt.date(2024, 1, 1), "None"), (dt.date(2024, 1, 2), None),
                                   (dt.date(2024, 1, 3), "FOMO")], "date date, bias string")
    assert A.read_bias_archive(spark, path, "csv").count() == 0
    assert A.append_bias_archive(spark, batch, path, "csv") == 3
    again = batch.union(spark.createDataFrame([(dt.date(2024, 1, 3), "Herding")], "date date, bias string"))
    assert A.append_bias_archive(spark, again, path, "csv") == 0
    got = sorted(A.read_bias_archive(spark, path, "csv").collect())
    assert [(r.date.day, r.bias) for r in got] == [(1, "None"), (2, None), (3, "FOMO")]


def test_zero_byte_archive_reads_as_empty(spark, scratch_dir):
    path = os.path.join(scratch_dir, "archive.csv")
    open(path, "w").close()
    assert A.read_bias_archive(spark, path, "csv").count() == 0


def test_dynamic_overwrite_replaces_only_written_days(spark, scratch_dir):
    path = os.path.join(scratch_dir, "table")
    first = spark.createDataFrame([(dt.date(2024, 1, 1), 1), (dt.date(2024, 1, 2), 2)], "date date, v int")
    write_table(first, path, partition_by=["date"])
    write_table(spark.createDataFrame([(dt.date(2024, 1, 2), 20)], "date date, v int"), path, partition_by=["date"])
    got = sorted((r.date.day, r.v) for r in spark.read.parquet(path).collect())
    assert got == [(1, 1), (2, 20)]


def test_resample_finer_candles(spark):
    base = 1735689600000  # 2025-01-01 00:00 UTC
    payloads = [f'[{base + h * 14400000}, {h + 1}, {h + 10}, {h}, {h + 2}, 1]' for h in range(8)]
    rows = [("BTC/USDT", "4h", FETCHED, p) for p in payloads]
    raw = spark.createDataFrame(rows, "symbol string, timeframe string, fetched_at timestamp, payload string")
    candles, _ = M.candle_ingest(raw)
    days = sorted(M.resample_candles(candles, "1d", source_timeframe="4h").collect(), key=lambda r: r.timestamp)
    assert [(r.open, r.high, r.low, r.close, r.volume, r.n_candles) for r in days] == [
        (1.0, 15.0, 0.0, 7.0, 6.0, 6), (7.0, 17.0, 6.0, 9.0, 2.0, 2)]
    assert days[0].datetime == dt.datetime(2025, 1, 1) and days[0].timeframe == "1d"


def test_csv_and_json_sources_round_trip(spark, scratch_dir):
    """Tweets and posts read back from CSV (quoted text spanning lines) and
    JSON with their declared schemas."""
    from crowdmood.sources import tables

    tweets = [(1, 'gm "frens"\nto the moon', dt.datetime(2025, 6, 1, 9, 30), "en", False),
              (2, "plain, with comma", dt.datetime(2025, 6, 2), None, True)]
    df = spark.createDataFrame(tweets, "tweet_id long, text string, created_at timestamp, lang string, "
                                       "is_retweet boolean")
    csv_path, json_path = os.path.join(scratch_dir, "tweets_csv"), os.path.join(scratch_dir, "posts_json")
    df.coalesce(1).write.option("header", True).option("escape", '"').csv(csv_path)
    back = tables.read_tweets(spark, csv_path, fmt="csv").orderBy("tweet_id").collect()
    assert [tuple(r) for r in back] == tweets
    posts = [("a", "CryptoMarkets", 1.5, "moon", None), ("b", "Other", 2.0, "t", "body")]
    spark.createDataFrame(posts, "post_id string, community string, created_utc double, title string, "
                                 "selftext string").write.json(json_path)
    kept = tables.read_posts(spark, json_path, fmt="json", communities=["CryptoMarkets"]).collect()
    assert [tuple(r) for r in kept] == [posts[0]]


def test_time_conversions(spark):
    from crowdmood.functions import timeconv as tc

    df = spark.createDataFrame([(1704067200.5, 1704067200500, "2024-01-01T00:00:00Z", dt.date(2024, 1, 2))],
                               "s double, ms long, iso string, d date")
    row = df.select(tc.seconds_to_timestamp(F.col("s")).alias("a"), tc.millis_to_timestamp(F.col("ms")).alias("b"),
                    tc.utc_date_of_seconds("s").alias("c"), tc.date_to_epoch_millis("d").alias("e"),
                    tc.to_epoch_millis(tc.millis_to_timestamp(F.col("ms"))).alias("f")).first()
    assert row.a == row.b == dt.datetime(2024, 1, 1, 0, 0, 0, 500000)
    assert row.c == dt.date(2024, 1, 1)
    assert row.e == 1704153600000 and row.f == 1704067200500
    isos = spark.createDataFrame([("2024-01-01T00:00:00Z",), ("2024-01-01T02:00:00+02:00",), ("2024-01-01 00:00:00",),
                                  ("2024-01-01",), ("not a time",)], "t string")
    got = [r.x for r in isos.select(tc.iso_to_timestamp("t").alias("x")).collect()]
    assert got == [dt.datetime(2024, 1, 1)] * 4 + [None]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        shifted = [r.x for r in isos.select(F.unix_micros(tc.iso_to_timestamp("t")).alias("x")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == [1704067200000000] * 4 + [None]


def _brute_corr(xs, ys):
    n = len(xs)
    mx, my = sum(xs) / n, sum(ys) / n
    sxy = sum((x - mx) * (y - my) for x, y in zip(xs, ys))
    sxx = sum((x - mx) ** 2 for x in xs)
    syy = sum((y - my) ** 2 for y in ys)
    return None if sxx == 0 or syy == 0 else sxy / (sxx * syy) ** 0.5


def test_sentiment_price_lag_against_a_direct_computation(spark):
    d0 = dt.date(2025, 1, 1)
    def day(i):
        return d0 + dt.timedelta(days=i)
    # Made-up closes: day 5 is missing (no pair for day 4 or 5), day 8 has a zero close
    # (no return from it), and a second coin whose sentiment never changes.
    closes = {i: 100.0 + 3 * i + (i % 3) for i in range(20) if i != 5}
    closes[8] = 0.0
    prices = [("AAA", day(i), p, 1.0) for i, p in closes.items()]
    prices += [("BBB", day(i), 50.0 + i, 1.0) for i in range(20)]
    sent = [("AAA", day(i), 0.3 + 0.05 * ((i * 7) % 5), 2) for i in range(20)]
    sent += [("BBB", day(i), 0.5, 1) for i in range(20)]
    sent += [("CCC", day(i), 0.4, 1) for i in range(3)]      # a coin without prices
    pdf = spark.createDataFrame(prices, "symbol string, date date, price double, volume double")
    sdf = spark.createDataFrame(sent, "symbol string, date date, signed_score double, n_tweets long")
    got = {(r["symbol"], r["date"]): r for r in M.sentiment_price_lag(sdf, pdf, days=7, min_pairs=3).collect()}

    score = {(s, d): x for s, d, x, _ in sent}
    nxt = {}
    for s, d, p, _ in prices:
        after = [q for t, e, q, _ in prices if t == s and e == d + dt.timedelta(days=1)]
        if after and p > 0:
            nxt[(s, d)] = after[0] / p - 1
    want = {k for k in nxt if k in score}
    assert set(got) == want
    for (s, d), row in got.items():
        keys = [k for k in want if k[0] == s and d - dt.timedelta(days=6) <= k[1] <= d]
        assert row["n_pairs"] == len(keys)
        assert abs(row["next_day_return"] - nxt[(s, d)]) < 1e-12
        expect = _brute_corr([score[k] for k in keys], [nxt[k] for k in keys]) if len(keys) >= 3 else None
        if expect is None:
            assert row["correlation"] is None
        else:
            assert abs(row["correlation"] - expect) < 1e-9


def test_bias_forward_returns_against_direct_lookups(spark):
    d0 = dt.date(2025, 3, 1)

    def day(i):
        return d0 + dt.timedelta(days=i)

    # Made-up closes: AAA misses day 4 (day 3 has no 1-day return, day 1 no 3-day one),
    # BBB has a zero close on day 2; day 6 has no bias row and day 7 a null bias.
    closes = {("AAA", i): 10.0 + i * (1 if i % 2 else -0.5) for i in range(10) if i != 4}
    closes.update({("BBB", i): (0.0 if i == 2 else 20.0 - i) for i in range(10)})
    biases = {i: ("FOMO" if i < 3 else "Herding") for i in range(10) if i != 6}
    biases[7] = None
    pdf = spark.createDataFrame([(s, day(i), p, 1.0) for (s, i), p in closes.items()],
                                "symbol string, date date, price double, volume double")
    bdf = spark.createDataFrame([(day(i), b) for i, b in biases.items()], "date date, bias string")
    got = {(r["bias"], r["symbol"]): r.asDict() for r in M.bias_forward_returns(bdf, pdf, (1, 3)).collect()}

    want = {}
    for (s, i), p in closes.items():
        b = biases.get(i)
        if b is None:
            continue
        acc = want.setdefault((b, s), {"n_days": 0, 1: [], 3: []})
        acc["n_days"] += 1
        for h in (1, 3):
            q = closes.get((s, i + h))
            if q is not None and p > 0:
                acc[h].append(q / p - 1)
    assert set(got) == set(want)
    for key, acc in want.items():
        row = got[key]
        assert row["n_days"] == acc["n_days"]
        for h in (1, 3):
            rs = acc[h]
            assert row[f"n_{h}d"] == len(rs)
            if rs:
                assert abs(row[f"mean_return_{h}d"] - sum(rs) / len(rs)) < 1e-12
                assert abs(row[f"up_share_{h}d"] - sum(r > 0 for r in rs) / len(rs)) < 1e-12
            else:
                assert row[f"mean_return_{h}d"] is None and row[f"up_share_{h}d"] is None
