"""Stored tables after takedowns, repeated runs, stops and empty input.

All rows and scorers are made up for the tests.
"""

import datetime as dt
import glob
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from crowdmood import schemas
from crowdmood.functions.rules import EMOTION_LABELS
from crowdmood.functions.scorers import BatchScorer
from crowdmood.operators import market as M, models as Mo, reactions as Re
from crowdmood.plans import feature_jobs, market_jobs, model_jobs, post_jobs, takedown_jobs, tweet_jobs
from crowdmood.plans.inputs import Inputs, Settings
from crowdmood.sources.score_store import forget, scores_once
from crowdmood.sources.tables import replace_partitions
from crowdmood.streaming.candles_stream import trade_candles_stream
from crowdmood.streaming.sentiment_stream import tweet_sentiment_stream
from support import norm_rows, scale_dir

DAY = dt.date(2025, 6, 1)
TABLES = {"forum_posts": schemas.RAW_POSTS, "tweets": schemas.RAW_TWEETS, "coins": schemas.COINS, "raw_candles": schemas.RAW_CANDLES,
          "trades": schemas.TRADES, "event_windows": schemas.EVENT_WINDOWS, "bias_archive": schemas.BIAS_ARCHIVE}


def land(spark, folder, **tables):
    """Write landed tables; those not given are empty."""
    for name, schema in TABLES.items():
        rows = tables.get(name, [])
        rows = spark.createDataFrame(rows, schema) if isinstance(rows, list) else rows
        rows.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def files(folder):
    return {path: os.stat(path).st_mtime_ns for path in glob.glob(f"{folder}/**/*.parquet", recursive=True)}


def counting_scorer(spark, name):
    asked = spark.sparkContext.accumulator(0)

    def model():
        def score(texts):
            asked.add(len(texts))
            return [{label: hashlib.md5(f"{text}{label}".encode()).digest()[0] / 256 for label in EMOTION_LABELS} for text in texts]
        return score

    return BatchScorer(model, name=name), asked


def test_only_the_named_partitions_are_replaced(spark, scratch_dir):
    path = os.path.join(scratch_dir, "table")
    days = [DAY + dt.timedelta(days=k) for k in range(4)]
    replace_partitions(spark.createDataFrame([(k, d) for k, d in enumerate(days)], "n int, date date"), path, "date", days)
    before = files(f"{path}/date={days[0]}")
    table = spark.read.schema("n int, date date").parquet(path)
    replace_partitions(table.where("n = 2").withColumn("n", F.lit(9)), path, "date", days[1:3])
    assert sorted(map(tuple, spark.read.schema("n int, date date").parquet(path).collect())) == [(0, days[0]), (3, days[3]), (9, days[2])]
    assert files(f"{path}/date={days[0]}") == before


def test_a_named_scorer_sees_each_text_once(spark, scratch_dir):
    scorer, asked = counting_scorer(spark, "count")
    rows = [(DAY, 0, "a"), (DAY, 1, "b"), (DAY, 2, "a"), (DAY, 3, " "), (dt.date(2025, 7, 1), 0, "a")]
    chunks, path = spark.createDataFrame(rows, "date date, chunk_no int, chunk string"), os.path.join(scratch_dir, "scores")
    first = norm_rows(scores_once(chunks.where("chunk_no < 1"), scorer, path).collect())
    assert asked.value == 2 and sum(first.values()) == 2 * len(EMOTION_LABELS)
    again = scores_once(chunks, scorer, path).collect()
    assert asked.value == 3 and len(again) == 4 * len(EMOTION_LABELS) and not first - norm_rows(again)
    july = files(f"{path}/month=2025-07-01")
    forget(chunks.where("date < '2025-07-01' and chunk = 'a'"), path)
    assert files(f"{path}/month=2025-07-01") == july
    scores_once(chunks, scorer, path).collect()
    assert asked.value == 4


def test_jobs_share_the_scores_of_a_named_scorer(spark):
    scorer, asked = counting_scorer(spark, f"jobs-{os.getpid()}")
    folder, settings = scale_dir("0.01"), Settings(emotion_scorer=scorer)
    post_jobs.daily_bias(spark, folder, scorer)
    seen = asked.value
    assert 0 < seen <= post_jobs.token_chunks(spark, folder).count()
    assert feature_jobs.behavior_features(spark, folder, settings).count() > 0
    assert model_jobs.predict_trade_signal(spark, folder, settings=settings).count() > 0
    assert asked.value == seen


def test_withdrawn_posts_leave_every_stored_table(spark, scratch_dir):
    def post(key, day, title, text):
        return key, "c", 86400.0 * day + 60, title, text

    kept = [post("a", 1, "moon lambo", "soon"), post("b", 2, "hodl forever", None), post("e", 40, "bear market", "fear")]
    gone = [post("c", 1, "secret plan", "buy"), post("c", 1, "secret plan", " [deleted]\n"), post("d", 3, "rumour", "[removed]"), post("d", 3, "rumour", "text")]
    land(spark, scratch_dir, forum_posts=kept + gone)
    inp = Inputs(spark, scratch_dir)
    post_jobs.post_ingest(spark, scratch_dir)
    post_jobs.daily_bias(spark, scratch_dir)
    whole = {r.date.day + 31 * (r.date.month - 1): r.bias for r in spark.read.parquet(inp.work("daily_bias")).collect()}
    february = files(inp.work("chunk_scores", "month=1970-02-01"))
    scorer, _ = counting_scorer(spark, "takedown")
    found = {r.date.day: r for r in takedown_jobs.takedown_rebuild(spark, scratch_dir).collect()}
    assert {d: (r.n_purged, r.n_left, r.bias_before) for d, r in found.items()} == {2: (1, 1, whole[2]), 4: (1, 0, whole[4])}
    assert found[2].bias_after is not None and found[4].bias_after is None
    assert {r.post_id for r in spark.read.parquet(inp.work("posts")).collect()} == {"a", "b", "e"}

    land(spark, os.path.join(scratch_dir, "clean"), forum_posts=kept)
    clean = Inputs(spark, os.path.join(scratch_dir, "clean"))
    post_jobs.daily_bias(spark, clean.data_dir)
    for table in ("daily_bias", "chunk_scores"):
        assert norm_rows(spark.read.parquet(inp.work(table)).collect()) == norm_rows(spark.read.parquet(clean.work(table)).collect())
    assert files(inp.work("chunk_scores", "month=1970-02-01")) == february
    stored = files(inp.work())
    assert norm_rows(takedown_jobs.takedown_rebuild(spark, scratch_dir).collect()) == norm_rows(found.values())
    assert files(inp.work()) == stored

    takedown_jobs.takedown_rebuild(spark, scratch_dir, scorer)
    left = {r.digest for r in spark.read.parquet(inp.score_path(scorer)).collect()}
    clean_texts = {hashlib.sha256(r.chunk.encode()).hexdigest() for r in post_jobs.token_chunks(spark, clean.data_dir).collect()}
    assert left <= clean_texts


def test_a_stopped_refit_leaves_the_published_bundle(spark, scratch_dir, monkeypatch):
    rows = spark.createDataFrame([("S", DAY + dt.timedelta(days=k), *[float((k * (c + 1)) % 7) for c in range(6)]) for k in range(20)],
                                 "symbol string, date date, " + ", ".join(f"{c} double" for c in Mo.FEATURE_COLUMNS))
    bundle, _ = Mo.train_bundle(rows, n_init=1, n_trees=3)
    path = os.path.join(scratch_dir, "bundle")
    stop = type(bundle.forest).save

    def fail(*_):
        raise OSError("stopped")

    for known in (False, True):
        monkeypatch.setattr(type(bundle.forest), "save", fail)
        with pytest.raises(OSError):
            bundle.save(path)
        assert Mo.ModelBundle.is_complete(spark, path) == known
        monkeypatch.setattr(type(bundle.forest), "save", stop)
        if not known:
            bundle.save(path)
    assert Mo.ModelBundle.load(spark, path).centres == bundle.centres


def until(spark, folder, last):
    """The landed tables as they were at the end of a day."""
    inp, end = Inputs(spark, scale_dir("0.01")), dt.datetime.combine(last + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    opened = F.get_json_object("payload", "$[0]").try_cast("double")
    land(spark, folder, forum_posts=inp.posts().where(F.col("created_utc") < end.timestamp()), tweets=inp.tweets().where(F.col("created_at") < F.lit(end)),
         coins=inp.coins(), bias_archive=inp.bias_archive(), raw_candles=inp.raw_candles().where(opened < end.timestamp() * 1000))
    return folder


def test_later_rows_change_no_signal_and_other_days_stay(spark, scratch_dir):
    first, last = dt.date(2025, 6, 3), dt.date(2025, 6, 4)
    folder = until(spark, scratch_dir, last)
    then = norm_rows(model_jobs.signal_backfill(spark, folder, last, last).select("symbol", "date", "signal", "confidence").collect())
    now = model_jobs.signal_backfill(spark, scale_dir("0.01"), last, last).select("symbol", "date", "signal", "confidence")
    assert sum(then.values()) > 0 and then == norm_rows(now.collect())
    may = model_jobs.signal_backfill(spark, folder, dt.date(2025, 5, 24), first)
    assert {r.date.month for r in may.collect()} == {5, 6} and max(r.date for r in may.collect()) <= first
    stored = spark.read.parquet(Inputs(spark, folder).work("signal_backfill"))
    assert norm_rows(stored.where(F.col("date") == F.lit(last)).select("symbol", "date", "signal", "confidence").collect()) == then


def test_a_quarter_of_the_backtest_knows_nothing_later(spark, scratch_dir):
    end = dt.date(2024, 6, 30)
    then = model_jobs.walk_forward_backtest(spark, until(spark, scratch_dir, end), end=end).collect()
    now = model_jobs.walk_forward_backtest(spark, scale_dir("0.01"), end=end).collect()
    assert then and norm_rows(then) == norm_rows(now)
    assert {r.month.month for r in then} == {4, 5, 6} and all(r.date >= r.month for r in then)
    for r in then:
        side = {"BUY": 1, "SELL": -1, "HOLD": 0}[r.signal]
        assert r.strategy_return == pytest.approx(side * (r.exit_price / r.entry_price - 1))
    assert model_jobs.quarters_after(dt.date(2023, 11, 5), dt.date(2024, 7, 1)) == [dt.date(2024, m, 1) for m in (1, 4, 7)]


def test_jobs_give_empty_tables_for_empty_input(spark, scratch_dir):
    land(spark, scratch_dir)
    for job in (post_jobs.post_ingest, post_jobs.daily_bias, tweet_jobs.tweet_ingest, tweet_jobs.analyzed_tweets, tweet_jobs.tweet_price_reaction,
                tweet_jobs.pump_watch, market_jobs.candle_ingest, market_jobs.trade_ingest, feature_jobs.behavior_features, feature_jobs.standardize,
                post_jobs.event_vocabulary, takedown_jobs.takedown_rebuild, model_jobs.signal_backfill):
        for _ in range(2):
            assert job(spark, scratch_dir).count() == 0, job.__name__


def test_streams_go_on_after_a_file_with_nothing_to_store(spark, scratch_dir):
    at = dt.datetime(2025, 6, 1, 12)
    coins = spark.createDataFrame([("BTC/USDT", "Bitcoin", "BTC")], schemas.COINS)
    for part, text in enumerate(["no coin here", "BTC up"]):
        spark.createDataFrame([(part, text, at, "en", False)], schemas.RAW_TWEETS).write.parquet(f"{scratch_dir}/tweets/part={part}")
        got = tweet_sentiment_stream(spark, f"{scratch_dir}/tweets", coins, *[f"{scratch_dir}/{name}" for name in ("scored", "daily", "tweet_progress")])
        assert got.count() == part
    for part, late in enumerate([60, 0]):
        row = (part, "S", at, 5.0, 1.0, "buy", at + dt.timedelta(minutes=late))
        spark.createDataFrame([row], schemas.TRADES).write.parquet(f"{scratch_dir}/trades/part={part}")
        got = trade_candles_stream(spark, f"{scratch_dir}/trades", *[f"{scratch_dir}/{name}" for name in ("candles", "late", "trade_progress")],
                                   finished_table=f"{scratch_dir}/finished")
        assert got.count() == part


def test_times_outside_the_calendar_are_set_aside(spark):
    raw = spark.createDataFrame([("S", "1d", dt.datetime(2025, 1, 1), f"[{ms}, 1, 2, 3, 4, 5]") for ms in (1735689600000, 1735689600000 * 10 ** 6, -10 ** 17)],
                                schemas.RAW_CANDLES)
    good, bad = M.candle_ingest(raw)
    assert [r.datetime for r in good.collect()] == [dt.datetime(2025, 1, 1)]
    assert [r.reason for r in bad.collect()] == ["open_ms out of range"] * 2


def test_settings_of_a_day_early_in_a_month_use_no_later_day():
    august = Settings.until("2025-08-05")
    assert (august.start, august.train_end, august.tweets_end, august.end) == (dt.date(2025, 7, 7), dt.date(2025, 7, 26), dt.date(2025, 7, 14), dt.date(2025, 8, 5))


def test_prices_before_and_after_tweets_follow_trade_times(spark):
    t = dt.datetime(2025, 6, 1, 12)
    hour = dt.timedelta(hours=1)
    trades = [(1, t - hour, 10.0), (2, t, 20.0), (3, t, 30.0), (4, t + hour, 60.0), (5, t + 5 * hour, 15.0), (6, t + 30 * hour, 1.0)]
    trades = spark.createDataFrame([(k, "S", ts, price) for k, ts, price in trades], "trade_id long, symbol string, ts timestamp, price double")
    tweets = [("S", "BULLISH", t), ("S", "BULLISH", t), ("S", "BEARISH", t + 3 * hour), ("S", "NEUTRAL", t - 2 * hour), ("T", "BULLISH", t)]
    got = Re.tweet_price_reaction(spark.createDataFrame(tweets, "symbol string, label string, created_at timestamp"), trades).collect()
    assert {(r.label, r.horizon_hours): (r.n_tweets, round(r.mean_return, 6), r.share_up) for r in got} == {
        ("BULLISH", 1): (2, 1.0, 1.0), ("BULLISH", 6): (2, -0.5, 0.0), ("BULLISH", 24): (2, -0.5, 0.0),
        ("BEARISH", 6): (1, -0.75, 0.0), ("BEARISH", 24): (1, -0.75, 0.0)}
